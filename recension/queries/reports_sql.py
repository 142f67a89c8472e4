"""DuckDB SQL equivalents of the queries in `reports`."""

from recension.crime import REPORTS, SUMMARY_COLUMNS
from recension.queries.shared_sql import (
    CHANGED_RECORDS,
    as_text_sql,
    code_match_sql,
    each,
)

_CHANGED_RECORDS_WITH_CODES = (
    f"{CHANGED_RECORDS} h JOIN offence_codes c ON {code_match_sql('h.iucr')}"
)
_ORDER_BY_UPDATE = "ORDER BY h.updated_on NULLS LAST, h.start_date, c.iucr"
_OFFENCE_COLUMNS = "h.iucr, h.primary_type || ' - ' || h.description AS description, h.fbi_code, c.index_code"

REPORT_LOAD_COVERAGE = """
SELECT min(file_date) AS first_date, max(file_date) AS last_date,
       coalesce(strftime(first_date, '%B %-d, %Y'), 'No data') AS start_date,
       coalesce(strftime(last_date, '%B %-d, %Y'), 'No data') AS end_date
FROM load_ledger"""

_CHANGED_FIELD_LABELS = ", ".join(
    f"IF(count(DISTINCT [{column}]) > 1, '{label}', NULL)"
    for column, label in REPORTS.labels.items()
)

REPORT_CHANGE_LIST = f"""
SELECT id, {each("max({c}) AS {c}", SUMMARY_COLUMNS)}, count(*) AS change_count,
       concat_ws(', ', {_CHANGED_FIELD_LABELS}) AS changed_fields, contains(changed_fields, 'IUCR Code') AS code_changed
FROM {CHANGED_RECORDS} GROUP BY id"""

_FIELDS = [
    (label, f"h.{column}", as_text_sql("h", column))
    for column, label in REPORTS.labels.items()
]
_FIELDS.insert(5, ("Index crime?", *["IF(c.index_code = 'I', 'Yes', 'No')"] * 2))

REPORT_RECORD_DETAIL = " UNION ALL ".join(
    f"""
    SELECT id, {field_no} AS field_no, '{label}' AS field, list({text_expr} {_ORDER_BY_UPDATE}) AS field_values,
           count(DISTINCT [{value_expr}]) > 1 AS varies
    FROM {_CHANGED_RECORDS_WITH_CODES} GROUP BY id"""
    for field_no, (label, value_expr, text_expr) in enumerate(_FIELDS, start=1)
)

REPORT_DELETED_RECORDS = f"""
SELECT id, CAST(row_number() OVER (PARTITION BY id ORDER BY h.start_date, c.iucr) AS INTEGER) AS position,
       {_OFFENCE_COLUMNS}, orig_date, deleted_on
FROM {_CHANGED_RECORDS_WITH_CODES} WHERE deleted_flag"""

REPORT_RECLASSIFIED = f"""
SELECT id, CAST(row_number() OVER (PARTITION BY id {_ORDER_BY_UPDATE}) AS INTEGER) AS position, {_OFFENCE_COLUMNS}, updated_on
FROM {_CHANGED_RECORDS_WITH_CODES} WINDOW report AS (PARTITION BY id)
QUALIFY count(DISTINCT [c.index_code]) OVER report > 1 AND bool_or(c.index_code IN ('I', 'N')) OVER report"""

REPORT_GROUPED_HISTORY = f"""
SELECT id, {each("list({c} ORDER BY start_date) AS {c}", ["row_id", "deleted_flag", "deleted_on", *REPORTS.values])}
FROM {CHANGED_RECORDS} GROUP BY id"""

HISTORY_FEED_PAGE = f"""
SELECT CAST(row_number() OVER (ORDER BY sort_value DESC NULLS LAST, id) AS INTEGER) AS position, *,
       (SELECT count(*) FROM {CHANGED_RECORDS}) AS total_count
FROM (SELECT id, last(updated_on ORDER BY start_date) AS sort_value, list(row_id ORDER BY start_date) AS row_ids
      FROM {CHANGED_RECORDS} GROUP BY id)
QUALIFY position <= 500"""

_LABELLED_COLUMNS = ", ".join(
    f"{column} AS {label.lower().replace(' ', '_')}"
    for column, label in REPORTS.labels.items()
)

CHANGED_VERSIONS_PAGE = f"""
SELECT row_number() OVER (ORDER BY id, start_date) AS position, {_LABELLED_COLUMNS}, count(*) OVER () AS row_count,
       CAST(ceil(row_count / 100) AS BIGINT) AS page_count
FROM {CHANGED_RECORDS} QUALIFY position BETWEEN 101 AND 200"""


def _first_page_sql(query: str) -> str:
    return f"""
    SELECT row_number() OVER (ORDER BY id) AS position, *, count(*) OVER () AS row_count,
           CAST(ceil(row_count / 100) AS BIGINT) AS page_count
    FROM ({query}) QUALIFY position <= 100"""


def _json_arrays_sql(query: str, *timestamp_columns: str) -> str:
    base_fields = each(
        "'{c}', {c}", ["id", "iucr", "description", "fbi_code", "index_code"]
    )
    timestamp_fields = each(
        "'{c}', replace(strftime({c}, '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '')",
        timestamp_columns,
    )
    return f"""
    SELECT id, '[' || string_agg(json_object({base_fields}, {timestamp_fields}), ',' ORDER BY position) || ']' AS versions_json
    FROM ({query}) GROUP BY id"""


CHANGE_LIST_PAGE = _first_page_sql(REPORT_CHANGE_LIST)

DELETED_RECORDS_PAGE = _first_page_sql(
    _json_arrays_sql(REPORT_DELETED_RECORDS, "orig_date", "deleted_on")
)

RECLASSIFIED_PAGE = _first_page_sql(_json_arrays_sql(REPORT_RECLASSIFIED, "updated_on"))

RECORD_LOOKUP = """
SELECT CAST(row_number() OVER (ORDER BY updated_on NULLS LAST, start_date) AS INTEGER) AS position, *
FROM report_history WHERE id = (SELECT id FROM report_history GROUP BY id ORDER BY count(*) DESC, id LIMIT 1)"""
