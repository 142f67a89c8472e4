"""DuckDB SQL equivalents of the queries in `snapshots`."""

from collections.abc import Sequence

from recension.crime import REPORTS
from recension.queries.shared_sql import (
    CONSECUTIVE_SNAPSHOT_ROWS,
    COLUMNS,
    DEDUPED_SNAPSHOTS,
    DISTANCE_METRES,
    STAGED_DAYS,
    TRACKED_COLUMNS,
    VERSIONS,
    each,
    any_changed_sql,
    usable,
)

_IS_DISTINCT_FROM = "IS DISTINCT FROM"


def _changed_rows_sql(columns: Sequence[str]) -> str:
    return f"""
    SELECT b.*, concat_ws(',', {each("IF(bool_or(a.{c} <> b.{c}), '{c}', NULL)", columns)}) AS changed_columns
    FROM report_history a JOIN {DEDUPED_SNAPSHOTS} b ON a.id = b.id
    WHERE a.current_flag AND {any_changed_sql(columns)} GROUP BY ALL"""


DUPLICATE_RANK = """
SELECT *, CAST(row_number() OVER (PARTITION BY file_date, id ORDER BY line_num DESC) AS INTEGER) AS dup_ver
FROM report_snapshots WHERE id IS NOT NULL"""

DEDUP_KEEP_LAST = f"SELECT * FROM {DEDUPED_SNAPSHOTS}"

KEY_INTEGRITY_AUDIT = f"""
SELECT file_date, id, IF(id IS NULL, 'null id', 'repeated id') AS problem, count(*) AS copies,
       min(line_num) AS first_line, max(line_num) AS last_line,
       count(DISTINCT ({COLUMNS})) AS variants, count(DISTINCT ({TRACKED_COLUMNS})) AS tracked_variants
FROM report_snapshots GROUP BY file_date, id HAVING id IS NULL OR count(*) > 1"""

NEW_RECORDS = (
    f"SELECT * FROM {DEDUPED_SNAPSHOTS} WHERE id NOT IN (SELECT id FROM report_history)"
)

CHANGED_ROWS = _changed_rows_sql(REPORTS.tracked)

ALL_COLUMN_CHANGED_ROWS = _changed_rows_sql(REPORTS.values)

MISSING_RECORDS = f"""
SELECT file_date, id, count(*) AS versions, count(*) FILTER (deleted_flag) AS flagged_versions,
       max(deleted_on) AS last_deleted_on
FROM (SELECT *, unnest((SELECT list(file_date) FROM {STAGED_DAYS})) AS file_date FROM report_history)
ANTI JOIN report_snapshots USING (file_date, id) GROUP BY file_date, id"""

SNAPSHOT_CHANGE_FEED = f"""
SELECT coalesce(b.file_date, a.day_after) AS file_date,
       CASE WHEN a.id IS NULL THEN 'insert' WHEN b.id IS NULL THEN 'delete' ELSE 'update' END AS op,
       IF(op = 'update', concat_ws(',', {each("IF(a.{c} IS DISTINCT FROM b.{c}, '{c}', NULL)", REPORTS.values)}),
          NULL) AS changed_columns,
       {each("IF(b.id IS NULL, a.{c}, b.{c}) AS {c}", REPORTS.columns)}
FROM (SELECT s.*, d.file_date AS day_after FROM {DEDUPED_SNAPSHOTS} s JOIN {STAGED_DAYS} d ON d.day_before = s.file_date) a
FULL JOIN {DEDUPED_SNAPSHOTS} b ON b.id = a.id AND b.file_date = a.day_after
WHERE {any_changed_sql(REPORTS.columns, _IS_DISTINCT_FROM)}"""

SNAPSHOT_FROM_FEED = f"""
SELECT {COLUMNS} FROM report_feed QUALIFY file_date = max(file_date) OVER (PARTITION BY id) AND op <> 'delete'"""

ARCHIVE_FROM_FEED = f"""
SELECT day AS file_date, row_number() OVER (PARTITION BY day ORDER BY id) AS line_num, {COLUMNS}
FROM (FROM (SELECT *, unnest((SELECT list(DISTINCT file_date) FROM report_feed)) AS day FROM report_feed)
      WHERE file_date <= day QUALIFY file_date = max(file_date) OVER (PARTITION BY day, id))
WHERE op <> 'delete'"""

LOCATION_CORRECTIONS = f"""
SELECT b.id, b.file_date, a.file_date AS previous_date, a.block AS old_block, b.block AS new_block,
       IF({usable("a")} AND {usable("b")}, {DISTANCE_METRES}, NULL) AS metres, {any_changed_sql(["district"])} AS district_changed
FROM {CONSECUTIVE_SNAPSHOT_ROWS} WHERE {any_changed_sql(["block", "latitude", "longitude"], _IS_DISTINCT_FROM)}"""

_COLUMN_COMPARISONS = each(
    "struct_pack(column_name := '{c}', filled := a.{c} IS NULL, blanked := b.{c} IS NULL, "
    "differs := a.{c} IS DISTINCT FROM b.{c})",
    REPORTS.values,
)

UNVERSIONED_EDITS = f"""
SELECT file_date, column_name, column_name IN ({each("'{c}'", REPORTS.tracked)}) AS tracked,
       count(*) FILTER (d.filled) AS filled, count(*) FILTER (d.blanked) AS blanked,
       count(*) FILTER (NOT d.filled AND NOT d.blanked) AS altered
FROM (SELECT b.file_date, unnest([{_COLUMN_COMPARISONS}], recursive := true)
      FROM {VERSIONS} a JOIN {DEDUPED_SNAPSHOTS} b ON a.id = b.id
      WHERE a.n = a.versions AND NOT {any_changed_sql(REPORTS.tracked)}) d
WHERE differs GROUP BY file_date, column_name"""

UPDATE_STAMP_RELIABILITY = f"""
SELECT *, reports / sum(reports) OVER (PARTITION BY file_date, edit) AS share
FROM (SELECT b.file_date,
             CASE WHEN {any_changed_sql(REPORTS.tracked, _IS_DISTINCT_FROM)} THEN 'tracked'
                  WHEN {any_changed_sql([c for c in REPORTS.values if c != "updated_on"], _IS_DISTINCT_FROM)} THEN 'untracked'
                  ELSE 'none' END AS edit,
             CASE WHEN a.updated_on IS NULL OR b.updated_on IS NULL THEN 'unknown'
                  WHEN b.updated_on > a.updated_on THEN 'later'
                  WHEN b.updated_on < a.updated_on THEN 'earlier' ELSE 'same' END AS stamp,
             count(*) AS reports
      FROM {CONSECUTIVE_SNAPSHOT_ROWS} GROUP BY ALL)"""

PRESENCE_GAPS = f"""
WITH absences AS (
    FROM (SELECT DISTINCT id, unnest((SELECT list(file_date) FROM {STAGED_DAYS})) AS file_date FROM {DEDUPED_SNAPSHOTS})
    ANTI JOIN report_snapshots USING (id, file_date))
SELECT g.id, min(g.file_date) AS first_absent, a.file_date AS last_seen, CAST(count(*) AS INTEGER) AS days_absent,
       b.file_date AS returned_on, IF(b.id IS NULL, NULL, {any_changed_sql(REPORTS.tracked)}) AS returned_changed
FROM absences g
ASOF JOIN {DEDUPED_SNAPSHOTS} a ON g.id = a.id AND g.file_date > a.file_date
ASOF LEFT JOIN {DEDUPED_SNAPSHOTS} b ON g.id = b.id AND g.file_date < b.file_date
GROUP BY ALL"""


def _column_profile_sql(column: str) -> str:
    text_expr = column if REPORTS.types[column] == "string" else "CAST(NULL AS VARCHAR)"
    return f"""(
    WITH held AS (SELECT DISTINCT file_date, {column} AS value FROM report_snapshots WHERE value IS NOT NULL),
    kept AS (
        SELECT d.file_date, count(*) AS kept_values
        FROM {STAGED_DAYS} d JOIN held a ON a.file_date = d.day_before
        JOIN held b ON b.file_date = d.file_date AND b.value = a.value GROUP BY ALL),
    counts AS (
        SELECT file_date, '{column}' AS column_name, count(*) AS row_count,
               count(*) FILTER ({column} IS NULL) AS null_count, count(*) FILTER ({text_expr} = '') AS empty_count,
               count(DISTINCT {column}) AS distinct_count, CAST(max(length({text_expr})) AS INTEGER) AS max_length
        FROM report_snapshots GROUP BY file_date)
    SELECT counts.*,
           IF(row_number() OVER w > 1, distinct_count - coalesce(kept_values, 0), NULL) AS new_values,
           lag(distinct_count) OVER w - coalesce(kept_values, 0) AS lost_values
    FROM counts LEFT JOIN kept USING (file_date) WINDOW w AS (ORDER BY file_date))"""


SNAPSHOT_PROFILE = " UNION ALL ".join(map(_column_profile_sql, REPORTS.columns))
