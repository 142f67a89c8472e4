"""DuckDB SQL batch equivalents of the queries in `streams`."""

from recension.queries.codes_sql import FINAL_CODE_LIST
from recension.queries.files_sql import HISTORY_AFTER_OUTSTANDING_FILES
from recension.queries.shared_sql import (
    COLUMNS,
    DEDUPED_SNAPSHOTS,
    VERSIONS,
    offence_class_sql,
)

STREAM_SNAPSHOT_FILES = f"""
SELECT * EXCLUDE (row_id, dup_ver, source_filename) FROM {HISTORY_AFTER_OUTSTANDING_FILES}"""

STREAM_CODE_UPSERTS = (
    f"SELECT * EXCLUDE (file_date), file_date AS last_listed FROM {FINAL_CODE_LIST}"
)

STREAM_LATEST_RECORDS = f"""
FROM (SELECT DISTINCT ON (id) {COLUMNS} FROM report_snapshots ORDER BY file_date DESC, line_num DESC)
JOIN (SELECT id, min(file_date) AS first_seen, max(file_date) AS last_seen,
             CAST(count(DISTINCT file_date) AS INTEGER) AS days_seen, count(*) AS lines_seen
      FROM report_snapshots GROUP BY id) USING (id)"""

STREAM_RECLASSIFICATION_ALERTS = f"""
SELECT id, new_iucr, old_iucr, IF(old_class = 'index', 'downgrade', 'upgrade') AS direction
FROM (SELECT DISTINCT id, b.iucr AS new_iucr, a.iucr AS old_iucr,
             {offence_class_sql("a.iucr")} AS old_class, {offence_class_sql("b.iucr")} AS new_class
      FROM {VERSIONS} a JOIN report_snapshots b USING (id) WHERE n = versions)
WHERE old_class <> new_class AND 'unknown' NOT IN (old_class, new_class)"""

STREAM_WEEKLY_CLASS_COUNTS = f"""
SELECT file_date, CAST(date_trunc('week', orig_date) AS DATE) AS week_start, offence_class,
       count(DISTINCT id) AS reports, count(DISTINCT id) FILTER (arrest) AS arrests
FROM (SELECT *, {offence_class_sql("s.iucr")} AS offence_class FROM report_snapshots s)
WHERE id IS NOT NULL AND orig_date IS NOT NULL GROUP BY ALL"""

STREAM_ARREST_FLIPS = f"""
SELECT id, CAST(count(*) FILTER (flip AND s.arrest) AS INTEGER) AS added,
       CAST(count(*) FILTER (flip AND NOT s.arrest) AS INTEGER) AS withdrawn,
       min(file_date) FILTER (flip) AS first_flip, max(file_date) FILTER (flip) AS last_flip,
       last(s.arrest ORDER BY file_date) AS arrest
FROM (SELECT *, arrest <> lag(arrest) OVER (PARTITION BY id ORDER BY file_date) AS flip
      FROM {DEDUPED_SNAPSHOTS} WHERE arrest IS NOT NULL) s
GROUP BY id HAVING bool_or(flip)"""
