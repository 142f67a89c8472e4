"""DuckDB SQL equivalents of the queries in `versions`."""

from recension.crime import REPORTS
from recension.queries.shared_sql import (
    CHANGED_RECORDS,
    COLUMNS,
    DEDUPED_SNAPSHOTS,
    REVISIONS,
    STAGED_DAYS,
    VERSIONS,
    any_changed_sql,
    history_after_load_sql,
)

_STORED_HISTORY = "(FROM report_history)"
_UNLOADED_DAYS = f"FROM {STAGED_DAYS} WHERE CAST(file_date AS TIMESTAMP) > ALL (SELECT start_date FROM report_history)"
_ANY_TRACKED_EDIT = any_changed_sql(REPORTS.tracked, "IS DISTINCT FROM")

HISTORY_INITIAL_LOAD = f"SELECT * FROM {history_after_load_sql(DEDUPED_SNAPSHOTS, f'(FROM {STAGED_DAYS} WHERE step = 1)')}"

APPLY_SNAPSHOT = f"SELECT * FROM {history_after_load_sql(DEDUPED_SNAPSHOTS, f'({_UNLOADED_DAYS} ORDER BY step LIMIT 1)', _STORED_HISTORY)}"

REPLAY_SNAPSHOTS = f"SELECT * FROM {history_after_load_sql(DEDUPED_SNAPSHOTS, f'({_UNLOADED_DAYS})', _STORED_HISTORY)}"

CHANGED_RECORDS_REFRESH = f"SELECT * FROM {CHANGED_RECORDS}"

ALL_COLUMN_DATED_LOAD = f"""
SELECT row_id, start_date, end_date - INTERVAL 1 DAY AS end_date, current_flag, {COLUMNS}
FROM {history_after_load_sql(DEDUPED_SNAPSHOTS, STAGED_DAYS, changed=any_changed_sql(REPORTS.values))}"""

REPLAY_NULL_SAFE = f"""
SELECT * EXCLUDE (row_id, dup_ver, source_filename)
FROM {history_after_load_sql(DEDUPED_SNAPSHOTS, STAGED_DAYS, changed=_ANY_TRACKED_EDIT)}"""

REPLAY_WITH_REVIVAL = f"""
WITH vanished AS (
    SELECT id, CAST(file_date AS TIMESTAMP) AS vanished_on
    FROM (SELECT id, max(file_date) AS day_before FROM report_snapshots GROUP BY id)
    JOIN {STAGED_DAYS} USING (day_before))
SELECT start_date, end_date, current_flag, vanished_on IS NOT NULL AS deleted_flag, vanished_on AS deleted_on,
       {COLUMNS}
FROM {history_after_load_sql(DEDUPED_SNAPSHOTS, STAGED_DAYS)} LEFT JOIN vanished USING (id)"""

_DEDUPED_CASE_SNAPSHOTS = """(
    FROM report_snapshots WHERE district IS NOT NULL AND case_number IS NOT NULL
    QUALIFY line_num = max(line_num) OVER (PARTITION BY file_date, district, case_number))"""
_CASE_HISTORY = history_after_load_sql(
    _DEDUPED_CASE_SNAPSHOTS,
    STAGED_DAYS,
    key=["district", "case_number"],
    changed=any_changed_sql(["id", "block", "iucr", "arrest"]),
)

REPLAY_BY_COMPOSITE_KEY = f"""
SELECT district, case_number, start_date, end_date, current_flag, deleted_flag, deleted_on,
       id, block, iucr, arrest
FROM {_CASE_HISTORY}"""

BACKFILL_MISSED_SNAPSHOT = f"""
SELECT id, start_date,
       CASE WHEN a.row_id IS NULL THEN 'added' WHEN b.row_id IS NULL THEN 'removed' ELSE 'redated' END AS action,
       a.end_date AS old_end_date, b.end_date AS new_end_date
FROM {history_after_load_sql(DEDUPED_SNAPSHOTS, f"(FROM {STAGED_DAYS} WHERE file_date <> DATE '2025-01-03')")} a
FULL JOIN {history_after_load_sql(DEDUPED_SNAPSHOTS, STAGED_DAYS)} b USING (id, start_date)
WHERE a.row_id IS NULL OR b.row_id IS NULL OR a.end_date IS DISTINCT FROM b.end_date"""

HISTORY_AS_OF = f"""
SELECT DISTINCT ON (id) row_id, start_date, {COLUMNS} FROM report_history
WHERE start_date <= TIMESTAMP '2024-07-01' AND (end_date IS NULL OR end_date > TIMESTAMP '2024-07-01')
ORDER BY start_date DESC"""

HISTORY_ROLLBACK = """
SELECT * REPLACE (
    IF(end_date < TIMESTAMP '2024-10-01', end_date, NULL) AS end_date,
    current_flag OR coalesce(end_date >= TIMESTAMP '2024-10-01', false) AS current_flag,
    deleted_flag AND coalesce(deleted_on < TIMESTAMP '2024-10-01', true) AS deleted_flag,
    IF(deleted_on < TIMESTAMP '2024-10-01', deleted_on, NULL) AS deleted_on)
FROM report_history WHERE start_date < TIMESTAMP '2024-10-01'"""

HISTORY_INTEGRITY_AUDIT = f"""
SELECT row_id, 'last not current' AS problem, id FROM {VERSIONS} WHERE n = versions AND NOT current_flag
UNION ALL SELECT row_id, 'current not last', id FROM {VERSIONS} WHERE n < versions AND current_flag
UNION ALL SELECT row_id, 'flag mismatch', id FROM report_history WHERE current_flag <> (end_date IS NULL)
UNION ALL SELECT row_id, 'reversed', id FROM report_history WHERE end_date < start_date
UNION ALL SELECT a.row_id, 'overlap', a.id FROM {REVISIONS} WHERE coalesce(a.end_date > b.start_date, true)
UNION ALL SELECT a.row_id, 'gap', a.id FROM {REVISIONS} WHERE b.start_date > a.end_date + INTERVAL 60 SECOND
UNION ALL SELECT b.row_id, 'no change', b.id FROM {REVISIONS} WHERE NOT {_ANY_TRACKED_EDIT}"""

HISTORY_REPAIR = f"""
SELECT * REPLACE (lead(start_date) OVER w AS end_date, lead(start_date) OVER w IS NULL AS current_flag)
FROM report_history WHERE row_id NOT IN (SELECT b.row_id FROM {REVISIONS} WHERE NOT {_ANY_TRACKED_EDIT})
WINDOW w AS (PARTITION BY id ORDER BY start_date, row_id)"""

CURRENT_VERSIONS = "SELECT * FROM report_history WHERE current_flag"

DELETED_VERSIONS = """
SELECT *, (SELECT count(*) FROM report_history b WHERE b.id = a.id) AS versions,
       EXISTS (FROM report_history b WHERE b.id = a.id AND b.start_date > a.start_date AND NOT b.deleted_flag)
           AS returned_changed
FROM report_history a WHERE deleted_flag"""
