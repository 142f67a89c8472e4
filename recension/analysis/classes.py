"""Reclassifications between index offences, which count toward national statistics, and non-index offences."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recension.crime import REPORTS
from recension.functions.columns import alias_columns
from recension.functions.compare import varies
from recension.operators.codes import (
    offence_class_agg_sql,
    build_code_variants,
    upsert,
    with_offence_classes,
)
from recension.operators.copies import deduplicate_snapshots
from recension.operators.history import VERSION_ORDER, History
from recension.plans.sizes import broadcast_if_small

DOWNGRADED = "(old_class = 'index' AND new_class = 'non-index')"
UPGRADED = "(old_class = 'non-index' AND new_class = 'index')"

# Normalize a code by trimming spaces, stripping leading zeros and uppercasing ASCII letters.
_NORMALIZED_CODE = f"translate(trim(LEADING '0' FROM trim(iucr)), '{ascii_lowercase}', '{ascii_uppercase}')"


def get_initial_index_offences(
    history: History, codes: DataFrame, *columns: str
) -> DataFrame:
    """Return `columns` from the first version of each report that began as an index offence, plus `downgraded`."""
    records = history.per_record(first=["iucr", *columns], last=["iucr"])
    return (
        with_offence_classes(
            records, codes, old_class="first.iucr", new_class="last.iucr"
        )
        .filter("old_class = 'index'")
        .selectExpr(
            *(f"first.{name}" for name in columns), f"{DOWNGRADED} AS downgraded"
        )
    )


def build_reclassification_matrix(history: History, codes: DataFrame) -> DataFrame:
    """Count the transitions between offence codes. The window functions process only one row per code pair."""
    transitions = (
        history.revisions(["iucr"])
        .filter("old.iucr <> iucr")
        .groupBy(*alias_columns(old_iucr="old.iucr", new_iucr="iucr"))
        .agg(*alias_columns(moves="count(*)", reports="count(DISTINCT id)"))
    )
    unordered_pair_window = (
        "PARTITION BY least(old_iucr, new_iucr), greatest(old_iucr, new_iucr)"
    )
    return with_offence_classes(
        transitions, codes, old_class="old_iucr", new_class="new_iucr"
    ).selectExpr(
        "old_iucr",
        "new_iucr",
        "old_class",
        "new_class",
        "moves",
        "reports",
        "moves / sum(moves) OVER (PARTITION BY old_iucr) AS share",
        f"2 * moves - sum(moves) OVER ({unordered_pair_window}) AS net_moves",
    )


def compute_downgrade_rates(history: History, codes: DataFrame) -> DataFrame:
    """Compute index offence downgrade rates by beat, district and city, with z-scores against the citywide rate."""
    area_rates = (
        get_initial_index_offences(history, codes, "district", "beat")
        .rollup("district", "beat")
        .agg(
            *alias_columns(
                level="CASE grouping_id() WHEN 0 THEN 'beat' WHEN 1 THEN 'district' ELSE 'city' END",
                index_reports="count(*)",
                downgraded="count_if(downgraded)",
            )
        )
        .selectExpr(
            "level",
            "district",
            "beat",
            "index_reports",
            "downgraded",
            "downgraded / index_reports AS rate",
        )
    )
    city_rate = area_rates.agg(F.expr("max(IF(level = 'city', rate, NULL))")).scalar()
    z_score = "try_divide(rate - city, sqrt(city * (1 - city) / index_reports))"
    return (
        area_rates.withColumn("city", city_rate)
        .withColumn("z_score", F.expr(z_score))
        .drop("city")
    )


def index_count_restatement(history: History, codes: DataFrame) -> DataFrame:
    """Compute point-in-time counts per report year, as of the end of each month that had a load.

    Each version is valid for an interval of month ends. Versions with the same interval are aggregated before
    the month ends are exploded, so the exploded size depends only on the calendar, not on the record count.
    """
    versions = history.rows.select(
        "id",
        "iucr",
        *VERSION_ORDER,
        *alias_columns(
            report_year="year(orig_date)",
            since="add_months(trunc(date(start_date), 'month'), 1)",
        ),
    )
    month_ends = versions.agg(F.sort_array(F.collect_set("since"))).scalar()
    sort_key = f"struct({', '.join(VERSION_ORDER)})"
    monthly_versions = (
        history.groups.cluster(versions)
        .groupBy("id", "since")
        .agg(
            *alias_columns(
                first_iucr=f"min_by(iucr, {sort_key})",
                last=f"max_by(struct(iucr, report_year), {sort_key})",
            )
        )
        .select("id", "since", "first_iucr", "last.*")
    )
    record_window = Window.partitionBy("id").orderBy("since")
    intervals = monthly_versions.withColumns(
        {
            "until": F.lead("since").over(record_window),
            "first_iucr": F.first("first_iucr").over(record_window),
        }
    )
    count_exprs = {
        "reports": "count(*)",
        "index_reports": "count_if(new_class = 'index')",
        "downgraded": f"count_if({DOWNGRADED})",
        "upgraded": f"count_if({UPGRADED})",
    }
    return (
        with_offence_classes(
            intervals.filter("report_year IS NOT NULL"),
            codes,
            old_class="first_iucr",
            new_class="iucr",
        )
        .groupBy("report_year", "since", "until")
        .agg(*alias_columns(**count_exprs))
        .withColumn("month_ends", month_ends)
        .selectExpr("*", "posexplode(month_ends) AS (step, as_of)")
        .filter("as_of >= since AND (as_of < until) IS NOT FALSE")
        .groupBy("step", "as_of", "report_year")
        .agg(*alias_columns(**{name: f"sum({name})" for name in count_exprs}))
        .selectExpr(
            "*",
            "lag(struct(step, index_reports)) OVER (PARTITION BY report_year ORDER BY step) AS old",
        )
        .selectExpr(
            "as_of",
            "report_year",
            *count_exprs,
            "IF(step > 0, index_reports - IF(old.step = step - 1, old.index_reports, 0), NULL) AS index_change",
        )
    )


def find_unmatched_codes(history: History, codes: DataFrame) -> DataFrame:
    """Find report codes with zero or multiple matches in the code list, suggesting a likely code for unmatched ones."""
    match_counts = (
        build_code_variants(codes)
        .groupBy("iucr")
        .agg(*alias_columns(matches="int(count(*))", conflict=varies("index_code")))
    )
    suggestions = codes.groupBy(*alias_columns(loose=_NORMALIZED_CODE)).agg(
        *alias_columns(suggestion="min(iucr)")
    )
    return (
        history.rows.join(broadcast_if_small(match_counts), "iucr", "left")
        .filter("matches IS DISTINCT FROM 1")
        .groupBy(
            "iucr",
            *alias_columns(
                matches="coalesce(matches, 0)", class_conflict="conflict IS TRUE"
            ),
        )
        .agg(*alias_columns(versions="count(*)", reports="count(DISTINCT id)"))
        .withColumn("loose", F.expr(f"IF(matches = 0, {_NORMALIZED_CODE}, NULL)"))
        .join(broadcast_if_small(suggestions), "loose", "left")
        .select(
            "iucr", "matches", "versions", "reports", "class_conflict", "suggestion"
        )
    )


def compute_code_update_impact(
    history: History, codes: DataFrame, code_updates: DataFrame
) -> DataFrame:
    """Return the active versions whose class changes solely from upserting the dated `code_updates` into `codes`."""
    active_versions = history.rows.filter("current_flag AND NOT deleted_flag").select(
        "row_id", "id", "iucr", "orig_date"
    )
    with_old_class = with_offence_classes(active_versions, codes, old_class="iucr")
    return with_offence_classes(
        with_old_class, upsert(codes, code_updates), new_class="iucr"
    ).filter("old_class <> new_class")


def compare_daily_and_final_classes(
    snapshots: DataFrame, codes: DataFrame, code_updates: DataFrame
) -> DataFrame:
    """Count each day's reports by their class in that day's code list and in the final code list.

    Before the join, reports are aggregated by day and code, and the code lists are reduced to their class changes.
    """
    daily_code_counts = (
        deduplicate_snapshots(snapshots, REPORTS)
        .groupBy("file_date", "iucr")
        .agg(*alias_columns(reports="count(*)"))
    )
    code_window = Window.partitionBy("iucr").orderBy("since")
    class_struct = F.struct("index_code")
    class_intervals = (
        code_updates.withColumnRenamed("file_date", "since")
        .unionByName(codes, allowMissingColumns=True)
        .withColumn("same_class", F.lag(class_struct).over(code_window) == class_struct)
        .filter("same_class IS NOT TRUE")
        .withColumn("until", F.lead("since").over(code_window))
    )
    is_effective = (
        "(since <= file_date) IS NOT FALSE AND (file_date < until) IS NOT FALSE"
    )
    return (
        daily_code_counts.join(
            broadcast_if_small(build_code_variants(class_intervals)), "iucr", "left"
        )
        .groupBy("file_date", "iucr", "reports")
        .agg(
            *alias_columns(
                class_then=offence_class_agg_sql(
                    f"listed_iucr IS NOT NULL AND {is_effective}"
                ),
                class_now=offence_class_agg_sql(
                    "listed_iucr IS NOT NULL AND until IS NULL"
                ),
            )
        )
        .groupBy("file_date", "class_then", "class_now")
        .agg(*alias_columns(reports="sum(reports)"))
    )
