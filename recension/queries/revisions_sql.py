"""DuckDB SQL equivalents of the queries in `revisions`."""

from recension.crime import REPORTS
from recension.queries.shared_sql import (
    REVISIONS,
    VERSIONS,
    as_text_sql,
    offence_class_sql,
    each,
    usable,
)

_COLUMN_COMPARISONS = ", ".join(
    f"""struct_pack(column_name := '{c}', tracked := {c in REPORTS.tracked}, old_value := {as_text_sql("a", c)},
                    new_value := {as_text_sql("b", c)}, differs := a.{c} IS DISTINCT FROM b.{c})"""
    for c in REPORTS.values
)

FIELD_CHANGE_LOG = f"""
SELECT * EXCLUDE (differs)
FROM (SELECT b.id, b.start_date, unnest([{_COLUMN_COMPARISONS}], recursive := true) FROM {REVISIONS}) WHERE differs"""

_MONTH = "CAST(date_trunc('month', start_date) AS DATE)"

FIELD_CHANGE_FREQUENCY = f"""
SELECT month, column_name, count(*) AS edits, count(DISTINCT id) AS reports,
       count(*) FILTER (old_value IS NULL) AS filled, count(*) FILTER (new_value IS NULL) AS blanked,
       count(*) FILTER (list_has_all([column_name, 'updated_on'], together)) AS alone, edits / revisions AS share
FROM (SELECT *, {_MONTH} AS month, list(column_name) OVER (PARTITION BY id, start_date) AS together
      FROM ({FIELD_CHANGE_LOG}))
JOIN (SELECT {_MONTH} AS month, count(*) AS revisions FROM {VERSIONS} WHERE n > 1 GROUP BY ALL) USING (month)
GROUP BY month, column_name, revisions"""

LOAD_ACTIVITY = f"""
WITH starts AS (SELECT CAST(start_date AS DATE) AS started, n FROM {VERSIONS})
SELECT load_date,
       (SELECT count(*) FROM starts WHERE n = 1 AND started = load_date) AS new_reports,
       (SELECT count(*) FROM starts WHERE n > 1 AND started = load_date) AS revisions,
       (SELECT count(*) FROM starts WHERE n = 1 AND started <= load_date) AS known_reports,
       (SELECT count(*) FROM starts WHERE n > 1 AND started BETWEEN load_date - 6 AND load_date) AS revisions_7d,
       (SELECT count(*) FROM load_ledger WHERE file_date = load_date) AS attempts,
       (SELECT count(*) FROM load_ledger WHERE file_date = load_date AND etl_status = 'success') AS successes
FROM (SELECT started AS load_date FROM starts UNION SELECT file_date FROM load_ledger)"""

ARREST_STATUS_UPDATES = """
WITH flips AS (
    SELECT *, CAST(date_diff('day', CAST(orig_date AS DATE), CAST(start_date AS DATE)) AS INTEGER) AS days
    FROM report_history WHERE arrest IS NOT NULL
    QUALIFY arrest <> lag(arrest) OVER (PARTITION BY id ORDER BY start_date, row_id))
SELECT * EXCLUDE (lags), lags[(len(lags) + 1) // 2] AS median_days, lags[(9 * len(lags) + 9) // 10] AS p90_days
FROM (SELECT primary_type, count(*) FILTER (arrest) AS added, count(*) FILTER (NOT arrest) AS withdrawn,
             count(DISTINCT id) AS reports, list(days ORDER BY days) FILTER (arrest AND days IS NOT NULL) AS lags
      FROM flips GROUP BY primary_type)"""

DATE_CORRECTIONS = f"""
SELECT b.id, b.start_date, a.orig_date AS old_date, b.orig_date AS new_date,
       (epoch_us(new_date) - epoch_us(old_date)) // 1000000 AS shift_seconds,
       strftime(old_date, '%Y-%m') <> strftime(new_date, '%Y-%m') AS crosses_month,
       year(old_date) <> year(new_date) AS crosses_year, coalesce(b.year <> year(new_date), false) AS year_stale
FROM {REVISIONS} WHERE a.orig_date <> b.orig_date"""

REVERTED_EDITS = " UNION ALL ".join(
    f"""(
    SELECT id, '{c}' AS column_name, start_date AS changed_at, lead(start_date) OVER w AS reverted_at,
           lag({as_text_sql("runs", c)}) OVER w AS original_value, {as_text_sql("runs", c)} AS interim_value
    FROM (FROM {VERSIONS} WHERE {c} IS NOT NULL
          QUALIFY {c} IS DISTINCT FROM lag({c}) OVER (PARTITION BY id ORDER BY n)) runs
    WINDOW w AS (PARTITION BY id ORDER BY n) QUALIFY lag({c}) OVER w = lead({c}) OVER w)"""
    for c in REPORTS.tracked
)

BULK_EDIT_DAYS = f"""
SELECT *, median(edits) OVER (PARTITION BY column_name ORDER BY load_date
                              ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) AS baseline,
       coalesce(edits >= 5 AND edits > 5 * baseline, false) AS is_bulk
FROM (SELECT load_date, column_name, count(id) AS edits
      FROM (SELECT DISTINCT CAST(start_date AS DATE) AS load_date,
                   unnest([{each("'{c}'", REPORTS.tracked)}]) AS column_name FROM report_history)
      LEFT JOIN (SELECT *, CAST(start_date AS DATE) AS load_date FROM ({FIELD_CHANGE_LOG}))
      USING (load_date, column_name) GROUP BY ALL)"""

REISSUED_RECORDS = f"""
SELECT DISTINCT ON (a.id) a.id AS deleted_id, b.id AS new_id, a.case_number, b.start_date AS reissued_at,
       a.iucr AS old_iucr, b.iucr AS new_iucr,
       coalesce(a.block = b.block AND a.orig_date = b.orig_date, false) AS same_scene
FROM {VERSIONS} a JOIN {VERSIONS} b ON b.case_number = a.case_number AND b.id <> a.id
WHERE a.n = a.versions AND a.deleted_flag AND b.n = 1 AND b.start_date > a.start_date AND a.case_number <> ''
ORDER BY b.start_date, b.id"""

DELETION_RATES = f"""
WITH latest AS (FROM {VERSIONS} WHERE n = versions)
SELECT level, primary_type, district, count(*) AS reports, count(*) FILTER (deleted_flag) AS deleted,
       count(*) FILTER (deleted_flag AND n > 1) AS deleted_after_revision, deleted / reports AS rate
FROM (SELECT 'both' AS level, primary_type, district, deleted_flag, n FROM latest
      UNION ALL SELECT 'type', primary_type, NULL, deleted_flag, n FROM latest
      UNION ALL SELECT 'district', NULL, district, deleted_flag, n FROM latest
      UNION ALL SELECT 'all', NULL, NULL, deleted_flag, n FROM latest)
GROUP BY level, primary_type, district"""

PUBLICATION_LAG_TRIANGLE = f"""
SELECT *, CAST(sum(reports) OVER (PARTITION BY incident_month ORDER BY lag_months) AS BIGINT) AS cumulative,
       cumulative / sum(reports) OVER (PARTITION BY incident_month) AS completeness
FROM (SELECT CAST(date_trunc('month', orig_date) AS DATE) AS incident_month,
             CAST(date_diff('month', orig_date, start_date) AS INTEGER) AS lag_months, count(*) AS reports
      FROM {VERSIONS} WHERE n = 1 AND orig_date IS NOT NULL
      AND CAST(start_date AS DATE) > (SELECT CAST(min(start_date) AS DATE) FROM report_history) GROUP BY ALL)"""

MOST_REVISED_BLOCKS = f"""
SELECT district,
       CAST(row_number() OVER (PARTITION BY district ORDER BY revisions DESC, block) AS INTEGER) AS position,
       block, reports, revised_reports, revisions
FROM (SELECT district, block, count(*) AS reports, count(*) FILTER (versions > 1) AS revised_reports,
             CAST(sum(versions - 1) AS BIGINT) AS revisions
      FROM {VERSIONS} WHERE n = 1 AND district IS NOT NULL AND block IS NOT NULL GROUP BY ALL)
WHERE revisions > 0 QUALIFY position <= 10"""

TIME_TO_FIRST_REVISION = f"""
WITH durations AS (
    SELECT {offence_class_sql("a.iucr")} AS offence_class, b.id IS NOT NULL AS was_revised,
           CAST(CAST(coalesce(b.start_date, (SELECT max(start_date) FROM report_history)) AS DATE)
                - CAST(a.start_date AS DATE) AS INTEGER) AS days
    FROM {VERSIONS} a LEFT JOIN {VERSIONS} b ON b.id = a.id AND b.n = 2 WHERE a.n = 1)
SELECT *, product(1 - revised / at_risk) OVER (PARTITION BY offence_class ORDER BY days) AS survival
FROM (SELECT offence_class, days,
             (SELECT count(*) FROM durations o WHERE o.offence_class = d.offence_class AND o.days >= d.days)
                 AS at_risk,
             count(*) AS revised
      FROM durations d WHERE was_revised GROUP BY offence_class, days)"""

# Connected components: given `nodes` and bidirectional `links`, `root` is the smallest node in each component.
_COMPONENT_ROOTS_CTE = """
reach AS (
    SELECT node, node AS root FROM nodes WHERE node NOT IN (SELECT target FROM links WHERE source < target)
    UNION SELECT target, root FROM reach JOIN links ON source = node WHERE target > root),
roots AS (SELECT node, min(root) AS root FROM reach GROUP BY node)"""

LINKED_REPORT_GROUPS = f"""
WITH RECURSIVE
nodes AS (SELECT id AS node, deleted_flag FROM {VERSIONS} WHERE n = versions),
links AS (
    SELECT a.id AS source, b.id AS target FROM report_history a JOIN report_history b USING (case_number)
    WHERE case_number <> ''
    UNION SELECT a.id, b.id FROM report_history a JOIN report_history b USING (block, orig_date) WHERE block <> ''),
{_COMPONENT_ROOTS_CTE}
SELECT node AS id, root AS group_id, count(*) OVER w AS group_size,
       count(*) FILTER (deleted_flag) OVER w AS deleted_ids
FROM nodes JOIN roots USING (node) WINDOW w AS (PARTITION BY root)"""

REVISION_HOTSPOTS = f"""
WITH RECURSIVE
cells AS (
    SELECT CAST(floor(latitude * 500) AS INTEGER) AS cell_lat, CAST(floor(longitude * 500) AS INTEGER) AS cell_lon,
           count(*) AS reports, count(*) FILTER (versions > 1) AS revised
    FROM {VERSIONS} v WHERE n = 1 AND {usable("v")} GROUP BY ALL),
nodes AS (
    SELECT *, row_number() OVER (ORDER BY cell_lat, cell_lon) AS node FROM cells
    WHERE revised * (SELECT sum(reports) FROM cells) > reports * (SELECT sum(revised) FROM cells)),
links AS (
    SELECT a.node AS source, b.node AS target FROM nodes a JOIN nodes b
    ON b.cell_lat BETWEEN a.cell_lat - 1 AND a.cell_lat + 1 AND abs(a.cell_lon - b.cell_lon) <= 1),
{_COMPONENT_ROOTS_CTE}
SELECT c.* EXCLUDE (node), r.cell_lat AS hotspot_lat, r.cell_lon AS hotspot_lon,
       count(*) OVER (PARTITION BY root) AS hotspot_cells
FROM nodes c JOIN roots USING (node) JOIN nodes r ON r.node = root"""
