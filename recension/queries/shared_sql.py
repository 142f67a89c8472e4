"""DuckDB SQL fragments shared by the `_sql` modules. They favour readability over performance."""

from collections.abc import Iterable, Sequence

from recension.crime import REPORTS

COLUMNS = ", ".join(REPORTS.columns)
TRACKED_COLUMNS = ", ".join(REPORTS.tracked)

DEDUPED_SNAPSHOTS = """(
    SELECT * FROM report_snapshots WHERE id IS NOT NULL
    QUALIFY line_num = max(line_num) OVER (PARTITION BY file_date, id))"""

STAGED_DAYS = """(
    SELECT file_date, row_number() OVER w AS step, lag(file_date) OVER w AS day_before,
           min(line_num) AS first_line, max(line_num) AS last_line
    FROM report_snapshots GROUP BY file_date WINDOW w AS (ORDER BY file_date))"""

# History rows with their version number (`n`) and the report's total version count (`versions`).
VERSIONS = """(
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY start_date, row_id) AS n,
           count(*) OVER (PARTITION BY id) AS versions
    FROM report_history)"""

CHANGED_RECORDS = """(
    SELECT * FROM report_history WHERE id IN (SELECT id FROM report_history GROUP BY id HAVING count(*) > 1))"""

# Self-joins that pair an older row `a` with a newer row `b`.
REVISIONS = f"{VERSIONS} a JOIN {VERSIONS} b ON b.id = a.id AND b.n = a.n + 1"
FIRST_AND_LAST_VERSIONS = (
    f"{VERSIONS} a JOIN {VERSIONS} b ON b.id = a.id AND a.n = 1 AND b.n = b.versions"
)
CONSECUTIVE_SNAPSHOT_ROWS = f"{DEDUPED_SNAPSHOTS} b ASOF JOIN {DEDUPED_SNAPSHOTS} a ON b.id = a.id AND b.file_date > a.file_date"


def each(template: str, columns: Iterable[str], separator: str = ", ") -> str:
    """Format `template` once per column, substituting the column name for {c}, and join the results."""
    return separator.join(template.format(c=column) for column in columns)


def any_changed_sql(columns: Iterable[str], operator: str = "<>") -> str:
    return f"coalesce({each(f'a.{{c}} {operator} b.{{c}}', columns, ' OR ')}, false)"


def as_text_sql(alias: str, column: str) -> str:
    column_ref = f"{alias}.{column}"
    format_exprs = {
        "timestamp_ntz": f"strftime({column_ref}, '%Y-%m-%d %H:%M:%S')",
        "double": f"printf('%.9f', {column_ref})",
    }
    return format_exprs.get(REPORTS.types[column], f"CAST({column_ref} AS VARCHAR)")


def code_match_sql(code_expr: str, codes_alias: str = "c") -> str:
    return f"({code_expr} = {codes_alias}.iucr OR {code_expr} = lpad({codes_alias}.iucr, 4, '0'))"


def offence_class_sql(code_expr: str, codes_table: str = "offence_codes") -> str:
    return f"""(
        SELECT CASE WHEN bool_or(c.index_code = 'I') THEN 'index'
                    WHEN count(*) > 0 THEN 'non-index' ELSE 'unknown' END
        FROM {codes_table} c WHERE {code_match_sql(code_expr)})"""


def usable(alias: str) -> str:
    return f"""(abs({alias}.latitude) <= 90 AND abs({alias}.longitude) <= 180
                AND NOT ({alias}.latitude = 0 AND {alias}.longitude = 0))"""


DISTANCE_METRES = """(12742000 * asin(sqrt(least(1,
    pow(sin(radians(b.latitude - a.latitude) / 2), 2)
    + cos(radians(a.latitude)) * cos(radians(b.latitude)) * pow(sin(radians(b.longitude - a.longitude) / 2), 2)
))))"""


def history_after_load_sql(
    records_sql: str,
    days_sql: str,
    history_sql: str = "(SELECT * FROM report_history LIMIT 0)",
    key: Sequence[str] = REPORTS.key,
    changed: str = any_changed_sql(REPORTS.tracked),
) -> str:
    """Build SQL for the SCD Type 2 history after loading `records_sql` for the dates in `days_sql` into `history_sql`.

    A recursive CTE finds each record's next version: the earliest later row that differs from the current one.
    """
    join_condition = each("a.{c} = b.{c}", key, " AND ")
    key_columns = ", ".join(key)
    last_missing_date = f"""(
        SELECT CAST(max(d.file_date) AS TIMESTAMP) FROM days d
        WHERE NOT EXISTS (SELECT 1 FROM records b WHERE {join_condition} AND b.file_date = d.file_date))"""
    return f"""(
    WITH RECURSIVE
    stored AS {history_sql},
    days AS (
        SELECT file_date, sum(last_line - first_line + 1) OVER (ORDER BY file_date) - last_line AS shift
        FROM {days_sql}),
    records AS (SELECT * FROM {records_sql} JOIN days USING (file_date)),
    next_change AS (
        SELECT {each("a.{c}", key)}, a.file_date, min(b.file_date) AS next_date
        FROM records a JOIN records b ON {join_condition} AND b.file_date > a.file_date WHERE {changed} GROUP BY ALL),
    first_change AS (
        SELECT {key_columns}, min(file_date) AS file_date, true AS is_new
        FROM records ANTI JOIN stored USING ({key_columns}) GROUP BY {key_columns}
        UNION ALL
        SELECT {each("a.{c}", key)}, min(b.file_date), false
        FROM stored a JOIN records b ON {join_condition} WHERE a.current_flag AND {changed}
        GROUP BY {each("a.{c}", key)}),
    opened AS (
        SELECT * FROM first_change
        UNION ALL
        SELECT {key_columns}, next_date, false FROM opened JOIN next_change USING ({key_columns}, file_date))
    SELECT a.* REPLACE (
        IF(a.current_flag AND b.file_date IS NOT NULL, CAST(b.file_date AS TIMESTAMP), a.end_date) AS end_date,
        a.current_flag AND b.file_date IS NULL AS current_flag,
        a.deleted_flag OR {last_missing_date} IS NOT NULL AS deleted_flag,
        coalesce({last_missing_date}, a.deleted_on) AS deleted_on)
    FROM stored a LEFT JOIN first_change b ON {join_condition}
    UNION ALL
    SELECT CAST((SELECT coalesce(max(row_id), 0) FROM stored) + shift + line_num AS BIGINT),
           CAST(file_date AS TIMESTAMP), CAST(next_date AS TIMESTAMP), next_date IS NULL,
           coalesce({last_missing_date} > file_date, false), IF({last_missing_date} > file_date, {last_missing_date}, NULL),
           IF(is_new, 1, NULL), IF(is_new, 'reports-' || file_date || '.csv', NULL), {COLUMNS}
    FROM (FROM opened JOIN records USING ({key_columns}, file_date) LEFT JOIN next_change USING ({key_columns}, file_date)) a)"""
