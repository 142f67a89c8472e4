"""DuckDB SQL reference implementations of the queries in `files`."""

from recension.crime import CODES, REPORTS
from recension.queries.shared_sql import COLUMNS, code_match_sql, history_after_load_sql
from recension.spec import TableSpec

_CSV_FIELD_PATTERN = '("(?:[^"]|"")*"|[^",]*)'

# SQL templates that parse a field's raw text {t} into each type, returning null if parsing fails.
_PARSE_TEMPLATES = {
    "string": "{t}",
    "int": "IF(regexp_full_match({t}, '[+-]?[0-9]+'), TRY_CAST({t} AS INTEGER), NULL)",
    "bigint": "IF(regexp_full_match({t}, '[+-]?[0-9]+'), TRY_CAST({t} AS BIGINT), NULL)",
    "double": "IF(regexp_full_match({t}, '[-+.0-9eE]+'), TRY_CAST({t} AS DOUBLE), NULL)",
    "boolean": """CASE WHEN lower({t}) IN ('true', 't', 'yes', 'y', '1') THEN true
                       WHEN lower({t}) IN ('false', 'f', 'no', 'n', '0') THEN false END""",
    "timestamp_ntz": """CASE length({t}) WHEN 22 THEN try_strptime({t}, '%m/%d/%Y %I:%M:%S %p')
                        WHEN 19 THEN try_strptime({t}, ['%Y-%m-%d %H:%M:%S', '%Y-%m-%dT%H:%M:%S']) END""",
}


def _file_date_sql(spec: TableSpec) -> str:
    return f"TRY_CAST(regexp_extract(filename, '^{spec.prefix}-(\\d{{4}}-\\d\\d-\\d\\d)[.]csv$', 1) AS DATE)"


def _parsed_records_sql(lines_table: str, spec: TableSpec) -> str:
    """Return SQL that parses non-header lines into typed, numbered records, with errors in `fault` and `column_name`."""
    fields = list(enumerate(spec.fields, start=1))
    typed_columns = ", ".join(
        f"{_PARSE_TEMPLATES[field.type].format(t=f'texts[{i}]')} AS {field.name}"
        for i, field in fields
    )
    checks = [
        *(
            f"WHEN texts[{i}] IS NOT NULL AND {f.name} IS NULL THEN ['value', '{f.name}']"
            for i, f in fields
        ),
        *(
            f"WHEN length({f.name}) > {f.limit} THEN ['length', '{f.name}']"
            for f in spec.fields
            if f.limit
        ),
        *(f"WHEN {name} IS NULL THEN ['null id', '{name}']" for name in spec.key),
    ]
    return f"""(
    WITH numbered AS (
        SELECT filename, pos, {_file_date_sql(spec)} AS file_date, try(decode(line_bytes)) || ',' AS line,
               row_number() OVER (PARTITION BY filename ORDER BY pos) - 1 AS line_num
        FROM {lines_table}),
    split AS (
        SELECT *, [IF(t LIKE '"%', replace(t[2:-2], '""', '"'), nullif(t, ''))
                   FOR t IN regexp_extract_all(line, '{_CSV_FIELD_PATTERN},', 1)] AS texts
        FROM numbered WHERE line_num > 0),
    judged AS (
        SELECT *, CASE WHEN line IS NULL THEN ['encoding']
                       WHEN NOT regexp_full_match(line, '(?:{_CSV_FIELD_PATTERN},){{{len(fields)}}}') THEN ['shape']
                       {" ".join(checks)} END AS finding
        FROM (SELECT *, {typed_columns} FROM split))
    SELECT *, finding[1] AS fault, finding[2] AS column_name FROM judged)"""


_REPORT_RECORDS = _parsed_records_sql("report_lines", REPORTS)
_LAST_LOADED_DATE = "(SELECT coalesce(max(file_date), '-infinity') FROM load_ledger WHERE etl_status = 'success')"

SNAPSHOT_FILE_VALIDATION = f"""
SELECT filename, count(pos) AS records,
       count(*) FILTER (fault = 'encoding') AS bad_encoding, count(*) FILTER (fault = 'shape') AS bad_shape,
       count(*) FILTER (fault = 'value') AS bad_value, count(*) FILTER (fault = 'length') AS too_long,
       count(*) FILTER (fault = 'null id') AS null_id,
       CASE WHEN bad_encoding > 0 THEN 'failed - encoding error'
            WHEN count(fault) > 0 THEN 'failed - data format error' ELSE 'success' END AS etl_status
FROM (SELECT DISTINCT filename FROM report_lines) LEFT JOIN {_REPORT_RECORDS} USING (filename)
GROUP BY filename"""

_REPORT_FILES = f"""(
    SELECT *, {_file_date_sql(REPORTS)} AS file_date, 1 AS first_line, records AS last_line
    FROM ({SNAPSHOT_FILE_VALIDATION}) WHERE file_date IS NOT NULL)"""
_VALID_FILES = f"(FROM {_REPORT_FILES} WHERE etl_status = 'success')"

SNAPSHOT_FILE_STAGING = f"""
SELECT file_date, line_num, {COLUMNS} FROM {_REPORT_RECORDS} WHERE file_date IS NOT NULL
QUALIFY count(fault) OVER (PARTITION BY filename) = 0"""

MALFORMED_LINE_QUARANTINE = f"""
SELECT filename, pos, line_num, fault, column_name FROM {_REPORT_RECORDS} WHERE fault IS NOT NULL"""

_CODE_RECORDS = _parsed_records_sql("code_lines", CODES)
_INVALID_CODE_FILES = f"""(
    SELECT filename FROM {_CODE_RECORDS}
    GROUP BY filename HAVING count(fault) > 0 OR count(DISTINCT iucr) < count(*))"""

CODE_LIST_REFRESH = f"""
WITH listed AS (
    SELECT {", ".join(CODES.columns)} FROM {_CODE_RECORDS}
    WHERE file_date IS NOT NULL AND filename NOT IN {_INVALID_CODE_FILES}
    QUALIFY file_date = max(file_date) OVER (PARTITION BY iucr))
SELECT * FROM listed UNION ALL SELECT * FROM offence_codes ANTI JOIN listed USING (iucr)"""

_DEDUPED_RECORDS = f"""(
    FROM ({SNAPSHOT_FILE_STAGING}) QUALIFY line_num = max(line_num) OVER (PARTITION BY file_date, id))"""

ARCHIVE_REBUILD = (
    f"SELECT * FROM {history_after_load_sql(_DEDUPED_RECORDS, _VALID_FILES)}"
)

_UNBLOCKED_FILES = f"(FROM {_VALID_FILES} WHERE 'codes-' || file_date || '.csv' NOT IN {_INVALID_CODE_FILES})"

ARCHIVE_TO_REPORTS = f"""
WITH listed AS (
    SELECT iucr, index_code FROM {_CODE_RECORDS} WHERE file_date IS NOT NULL AND filename NOT IN {_INVALID_CODE_FILES}
    QUALIFY file_date = max(file_date) OVER (PARTITION BY iucr)),
revised AS (FROM {history_after_load_sql(_DEDUPED_RECORDS, _UNBLOCKED_FILES)} QUALIFY count(*) OVER (PARTITION BY id) > 1)
SELECT id, start_date, deleted_on, h.iucr, c.iucr AS listed_iucr, index_code,
       count(DISTINCT [index_code]) OVER report > 1
       AND bool_or(coalesce(index_code, '') IN ('I', 'N')) OVER report AS reclassified
FROM revised h JOIN listed c ON {code_match_sql("h.iucr")} WINDOW report AS (PARTITION BY id)"""

_LOADABLE_DAY = f"""(
    FROM {_VALID_FILES} WHERE file_date = DATE '2025-01-10' AND file_date > {_LAST_LOADED_DATE}
    AND 'codes-2025-01-10.csv' IN (SELECT filename FROM code_lines EXCEPT {_INVALID_CODE_FILES}))"""

DAILY_LOAD = f"SELECT * FROM {history_after_load_sql(_DEDUPED_RECORDS, _LOADABLE_DAY, '(FROM report_history)')}"

HISTORY_AFTER_OUTSTANDING_FILES = history_after_load_sql(
    _DEDUPED_RECORDS,
    f"(FROM {_VALID_FILES} WHERE file_date > {_LAST_LOADED_DATE})",
    "(FROM report_history)",
)

CATCH_UP_AFTER_STOP = f"""
WITH caught_up AS (
    SELECT *, IF(row_id IN (SELECT row_id FROM report_history), '-infinity', start_date) AS loaded_on
    FROM {HISTORY_AFTER_OUTSTANDING_FILES}),
effects AS (
    SELECT file_date,
           count(*) FILTER (loaded_on = file_date AND dup_ver = 1) AS new_ids,
           count(*) FILTER (loaded_on = file_date AND dup_ver IS NULL) AS changed_ids,
           count(DISTINCT id) AS known_ids, count(id) AS history_rows
    FROM {_VALID_FILES} LEFT JOIN caught_up ON loaded_on <= file_date GROUP BY file_date),
present AS (SELECT file_date, count(*) AS ids FROM {_DEDUPED_RECORDS} GROUP BY file_date)
SELECT filename, file_date, etl_status, new_ids, changed_ids, known_ids - coalesce(ids, 0) AS absent_ids,
       history_rows
FROM {_REPORT_FILES} LEFT JOIN effects USING (file_date) LEFT JOIN present USING (file_date)
WHERE file_date > {_LAST_LOADED_DATE}"""

PENDING_SNAPSHOT_FILES = f"""
WITH files AS (
    SELECT filename, {_file_date_sql(REPORTS)} AS file_date, count(*) - 1 AS records
    FROM report_lines GROUP BY filename),
states AS (
    SELECT *, (SELECT count(*) FROM load_ledger l WHERE l.file_date = f.file_date) AS attempts,
           EXISTS (FROM code_lines c WHERE c.filename = 'codes-' || f.file_date || '.csv') AS has_code_file,
           CASE WHEN file_date IS NULL THEN 'ignored'
                WHEN file_date IN (SELECT file_date FROM load_ledger WHERE etl_status = 'success') THEN 'loaded'
                WHEN file_date < {_LAST_LOADED_DATE} THEN 'too old' ELSE 'pending' END AS state
    FROM files f)
SELECT *, CAST(IF(state = 'pending', count(*) FILTER (state = 'pending') OVER (ORDER BY file_date), NULL)
               AS INTEGER) AS load_order
FROM states"""

LEDGER_GAPS = """
WITH calendar AS (
    SELECT CAST(unnest(generate_series(min(file_date), max(file_date), INTERVAL 1 DAY)) AS DATE) AS file_date
    FROM load_ledger),
unloaded AS (
    SELECT file_date, file_date - CAST(row_number() OVER (ORDER BY file_date) AS INTEGER) AS stretch
    FROM calendar WHERE file_date NOT IN (SELECT file_date FROM load_ledger WHERE etl_status = 'success'))
SELECT min(file_date) AS gap_start, max(file_date) AS gap_end, CAST(count(DISTINCT file_date) AS INTEGER) AS days,
       count(etl_status) AS failed_attempts, CAST(count(*) - count(etl_status) AS INTEGER) AS untried_days,
       first(etl_status ORDER BY date_added DESC NULLS LAST, etl_status DESC) AS last_status
FROM unloaded LEFT JOIN load_ledger USING (file_date) GROUP BY stretch"""
