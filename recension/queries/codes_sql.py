"""DuckDB SQL reference implementations of the queries in `codes`."""

from recension.crime import CODES
from recension.queries.shared_sql import (
    FIRST_AND_LAST_VERSIONS,
    DEDUPED_SNAPSHOTS,
    REVISIONS,
    VERSIONS,
    offence_class_sql,
    code_match_sql,
    any_changed_sql,
)


def code_list_as_of(date_expr: str) -> str:
    """Return SQL for the stored code list after upserting all code snapshots up to and including `date_expr`."""
    return f"""(
        FROM (FROM code_snapshots UNION ALL BY NAME FROM offence_codes) l
        WHERE l.file_date IS NULL OR l.file_date <= {date_expr}
        QUALIFY row_number() OVER (PARTITION BY l.iucr ORDER BY l.file_date DESC NULLS LAST) = 1)"""


FINAL_CODE_LIST = code_list_as_of("DATE 'infinity'")

PADDED_CODE_LOOKUP = f"""
SELECT file_date, line_num, id, s.iucr, c.iucr AS listed_iucr, c.* EXCLUDE (iucr),
       IF(index_code = 'I', 'Yes', 'No') AS index_crime
FROM report_snapshots s JOIN offence_codes c ON {code_match_sql("s.iucr")}"""

CODE_LIST_HISTORY = f"""
SELECT b.* EXCLUDE (file_date), b.file_date AS valid_from,
       lead(b.file_date) OVER (PARTITION BY b.iucr ORDER BY b.file_date) AS valid_to,
       valid_to IS NULL AS current_flag
FROM code_snapshots b ASOF LEFT JOIN code_snapshots a ON b.iucr = a.iucr AND b.file_date > a.file_date
WHERE {any_changed_sql(CODES.columns, "IS DISTINCT FROM")}"""

_NORMALIZE_CODE_TEMPLATE = "translate(ltrim(trim({}, ' '), '0'), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')"

UNMATCHED_CODES = f"""
SELECT u.iucr, CAST(count(c.iucr) AS INTEGER) AS matches, versions, reports,
       count(DISTINCT [c.index_code]) > 1 AS class_conflict, IF(matches = 0, meant, NULL) AS suggestion
FROM (SELECT iucr, count(*) AS versions, count(DISTINCT id) AS reports,
             (SELECT min(c.iucr) FROM offence_codes c
              WHERE {_NORMALIZE_CODE_TEMPLATE.format("c.iucr")} = {_NORMALIZE_CODE_TEMPLATE.format("h.iucr")}) AS meant
      FROM report_history h GROUP BY iucr) u
LEFT JOIN offence_codes c ON {code_match_sql("u.iucr")}
GROUP BY u.iucr, versions, reports, meant HAVING matches <> 1"""

CODE_UPDATE_IMPACT = f"""
FROM (SELECT row_id, id, iucr, orig_date, {offence_class_sql("h.iucr")} AS old_class,
             {offence_class_sql("h.iucr", FINAL_CODE_LIST)} AS new_class
      FROM report_history h WHERE current_flag AND NOT deleted_flag)
WHERE old_class <> new_class"""

CLASS_ON_FILE_DATE = f"""
SELECT *, count(*) AS reports
FROM (SELECT file_date, {offence_class_sql("s.iucr", code_list_as_of("s.file_date"))} AS class_then,
             {offence_class_sql("s.iucr", FINAL_CODE_LIST)} AS class_now
      FROM {DEDUPED_SNAPSHOTS} s)
GROUP BY ALL"""

RECLASSIFICATION_MATRIX = f"""
WITH pairs AS (
    SELECT a.iucr AS old_iucr, b.iucr AS new_iucr, count(*) AS moves, count(DISTINCT a.id) AS reports
    FROM {REVISIONS} WHERE a.iucr <> b.iucr GROUP BY ALL)
SELECT p.old_iucr, p.new_iucr, {offence_class_sql("p.old_iucr")} AS old_class, {offence_class_sql("p.new_iucr")} AS new_class,
       p.moves, p.reports, p.moves / sum(p.moves) OVER (PARTITION BY p.old_iucr) AS share,
       p.moves - coalesce(back.moves, 0) AS net_moves
FROM pairs p LEFT JOIN pairs back ON back.old_iucr = p.new_iucr AND back.new_iucr = p.old_iucr"""

DOWNGRADE_RATE_ROLLUP = f"""
WITH outcomes AS (
    SELECT a.district, a.beat, {offence_class_sql("b.iucr")} = 'non-index' AS fell
    FROM {FIRST_AND_LAST_VERSIONS} WHERE {offence_class_sql("a.iucr")} = 'index'),
areas AS (
    SELECT level, district, beat, count(*) AS index_reports, count(*) FILTER (fell) AS downgraded,
           downgraded / index_reports AS rate
    FROM (SELECT 'beat' AS level, * FROM outcomes
          UNION ALL SELECT 'district', district, NULL, fell FROM outcomes
          UNION ALL SELECT 'city', NULL, NULL, fell FROM outcomes)
    GROUP BY level, district, beat)
SELECT * EXCLUDE (p), IF(p IN (0, 1), NULL, (rate - p) / sqrt(p * (1 - p) / index_reports)) AS z_score
FROM (SELECT *, (SELECT rate FROM areas WHERE level = 'city') AS p FROM areas)"""

INDEX_COUNT_RESTATEMENT = f"""
WITH cuts AS (
    SELECT as_of, lag(as_of) OVER (ORDER BY as_of) AS cut_before
    FROM (SELECT DISTINCT last_day(start_date) + 1 AS as_of FROM report_history)),
classed AS (SELECT id, n, start_date, orig_date, {offence_class_sql("v.iucr")} AS class FROM {VERSIONS} v),
standing AS (
    FROM cuts JOIN classed ON start_date < as_of QUALIFY n = max(n) OVER (PARTITION BY as_of, id)),
counts AS (
    SELECT as_of, cut_before, CAST(year(b.orig_date) AS INTEGER) AS report_year, count(*) AS reports,
           count(*) FILTER (b.class = 'index') AS index_reports,
           count(*) FILTER (a.class = 'index' AND b.class = 'non-index') AS downgraded,
           count(*) FILTER (a.class = 'non-index' AND b.class = 'index') AS upgraded
    FROM standing b JOIN classed a ON a.id = b.id AND a.n = 1 WHERE b.orig_date IS NOT NULL GROUP BY ALL)
SELECT b.* EXCLUDE (cut_before),
       IF(b.cut_before IS NULL, NULL, b.index_reports - coalesce(a.index_reports, 0)) AS index_change
FROM counts b LEFT JOIN counts a ON a.as_of = b.cut_before AND a.report_year = b.report_year"""
