"""DuckDB SQL equivalents of the queries in `places`."""

from recension.crime import REPORTS
from recension.queries.shared_sql import (
    DEDUPED_SNAPSHOTS,
    DISTANCE_METRES,
    STAGED_DAYS,
    VERSIONS,
    any_changed_sql,
    usable,
)

_FIRST_DAY_RECORDS = (
    f"(FROM {DEDUPED_SNAPSHOTS} JOIN {STAGED_DAYS} USING (file_date) WHERE step = 1)"
)
_NUMBER_PATTERN = r" *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+) *"
_POINT = f"""
       IF(regexp_full_match(location, '[(]{_NUMBER_PATTERN},{_NUMBER_PATTERN}[)]'),
          struct_pack(x := TRY_CAST(trim(split_part(location, ',', 1), '( ') AS DOUBLE),
                      y := TRY_CAST(trim(split_part(location, ',', 2), ') ') AS DOUBLE)), NULL)"""

MASTER_INDEX_APPEND = f"""
SELECT id, (SELECT coalesce(max(row_id), 0) FROM report_history) + line_num - first_line + 1 AS dataset_row_id,
       'crime_reports' AS dataset_name, CAST(file_date AS TIMESTAMP) AS start_date,
       CAST(NULL AS TIMESTAMP) AS end_date, true AS current_flag,
       {_POINT} AS location,
       latitude, longitude, orig_date AS obs_date, CAST(NULL AS TIMESTAMP) AS obs_ts
FROM {_FIRST_DAY_RECORDS} WHERE id NOT IN (SELECT id FROM report_history)"""

MASTER_INDEX_EXPIRE = f"""
WITH replaced AS (
    SELECT row_id AS dataset_row_id, 'crime_reports' AS dataset_name, last_day
    FROM report_history
    JOIN (SELECT DISTINCT a.id, CAST(b.file_date - 1 AS TIMESTAMP) AS last_day
          FROM report_history a JOIN {_FIRST_DAY_RECORDS} b ON a.id = b.id
          WHERE a.current_flag AND {any_changed_sql(REPORTS.values)}) USING (id)
    WHERE current_flag)
SELECT m.* REPLACE (coalesce(last_day, end_date) AS end_date, current_flag AND last_day IS NULL AS current_flag)
FROM master_index m LEFT JOIN replaced USING (dataset_row_id, dataset_name)"""

INDEXED_DATED_LOAD = f"FROM ({MASTER_INDEX_EXPIRE}) UNION ALL SELECT * EXCLUDE (id) FROM ({MASTER_INDEX_APPEND})"

MASTER_INDEX_REBUILD = f"""
FROM master_index WHERE dataset_name <> 'crime_reports'
UNION ALL
SELECT row_id, 'crime_reports', start_date, end_date, current_flag, {_POINT}, latitude, longitude, orig_date, NULL
FROM {VERSIONS} WHERE n = 1"""

MASTER_INDEX_AUDIT = f"""
WITH named AS (
    SELECT dataset_row_id AS row_id, count(*) AS entries, list(current_flag) AS flags
    FROM master_index WHERE dataset_name = 'crime_reports' GROUP BY ALL),
joined AS (FROM named FULL JOIN {VERSIONS} USING (row_id))
SELECT row_id, 'orphan' AS problem, id, entries FROM joined WHERE id IS NULL
UNION ALL SELECT row_id, 'repeated', id, entries FROM joined WHERE entries > 1
UNION ALL SELECT row_id, 'unindexed', id, 0 FROM joined WHERE n = 1 AND entries IS NULL
UNION ALL SELECT row_id, IF(current_flag, 'wrongly closed', 'stale open'), id, entries FROM joined
WHERE list_contains(flags, NOT current_flag)"""

MASTER_INDEX_GRID_COUNTS = f"""
SELECT *, observations / sum(observations) OVER (PARTITION BY cell_lat, cell_lon, month) AS share
FROM (SELECT CAST(floor(latitude * 100) AS INTEGER) AS cell_lat,
             CAST(floor(longitude * 100) AS INTEGER) AS cell_lon,
             CAST(date_trunc('month', obs_date) AS DATE) AS month, dataset_name,
             count(DISTINCT dataset_row_id) AS observations
      FROM master_index m WHERE current_flag AND obs_date IS NOT NULL AND {usable("m")} GROUP BY ALL)"""

MASTER_INDEX_NEARBY = f"""
SELECT a.dataset_row_id AS report_row_id, b.dataset_name, count(DISTINCT b.dataset_row_id) AS nearby,
       min({DISTANCE_METRES}) AS nearest_metres
FROM master_index a JOIN master_index b
ON b.obs_date BETWEEN a.obs_date - INTERVAL 24 HOUR AND a.obs_date + INTERVAL 24 HOUR
WHERE a.dataset_name = 'crime_reports' AND b.dataset_name <> 'crime_reports'
AND {usable("a")} AND {usable("b")} AND {DISTANCE_METRES} <= 250
GROUP BY ALL"""
