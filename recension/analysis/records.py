"""Report lifecycle analyses: publication lag, time to first revision and deletions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recension.functions.columns import alias_columns
from recension.operators.codes import with_offence_classes
from recension.operators.history import History
from recension.plans import along
from recension.plans.groups import SkewAwareGroups, top_n_per_group


def reissued_records(history: History) -> DataFrame:
    """Match each deleted report to the next report published under the same case number.

    Deletion and first-publication events are scanned per case in reverse chronological order, and each deletion
    takes the last publication seen. This avoids a pairwise self-join, regardless of case size.
    """
    columns = [
        "case_number",
        "start_date",
        "iucr",
        "block",
        "orig_date",
        "deleted_flag",
    ]
    events = (
        history.per_record(first=columns, last=columns)
        .selectExpr(
            "id",
            "stack(2, true, first, false, IF(last.deleted_flag, last, NULL)) AS (published, version)",
        )
        .selectExpr("id", "published", "version.*")
        .filter("case_number <> ''")
    )
    # On timestamp ties, deletions sort first and the lowest published id sorts last.
    newest_first = ["TIMESTAMP_NTZ '2000-01-01' - start_date", "published", "~id"]
    publication = "IF(published, struct(id, start_date, iucr, block, orig_date), NULL)"
    case_groups = SkewAwareGroups(
        history.rows.filter("case_number <> ''"), ["case_number"]
    )
    return (
        case_groups.scan(events, newest_first, new=along.last_non_null(publication))
        .filter("NOT published AND new IS NOT NULL")
        .select(
            *alias_columns(
                deleted_id="id",
                new_id="new.id",
                case_number="case_number",
                reissued_at="new.start_date",
                old_iucr="iucr",
                new_iucr="new.iucr",
                same_scene="(block = new.block AND orig_date = new.orig_date) IS TRUE",
            )
        )
    )


def compute_deletion_rates(history: History) -> DataFrame:
    """Compute the share of deleted reports by primary type, by district, by both and overall."""
    level = "CASE grouping_id() WHEN 0 THEN 'both' WHEN 1 THEN 'type' WHEN 2 THEN 'district' ELSE 'all' END"
    count_exprs = {
        "reports": "count(*)",
        "deleted": "count_if(deleted_flag)",
        "deleted_after_revision": "count_if(deleted_flag AND versions > 1)",
    }
    return (
        history.per_record(last=["primary_type", "district", "deleted_flag"])
        .select("versions", "last.*")
        .cube("primary_type", "district")
        .agg(*alias_columns(level=level, **count_exprs))
        .selectExpr(
            "level",
            "primary_type",
            "district",
            *count_exprs,
            "deleted / reports AS rate",
        )
    )


def build_publication_lag_triangle(history: History) -> DataFrame:
    """Compute cumulative report counts by incident month and publication lag, excluding the initial load's backlog."""
    first_load_date = history.rows.agg(F.expr("date(min(start_date))")).scalar()
    month_window = "PARTITION BY incident_month"
    return (
        history.earliest()
        .filter(
            F.col("orig_date").isNotNull()
            & (F.expr("date(start_date)") != first_load_date)
        )
        .groupBy(
            *alias_columns(
                incident_month="trunc(date(orig_date), 'month')",
                lag_months="12 * (year(start_date) - year(orig_date)) + month(start_date) - month(orig_date)",
            )
        )
        .agg(*alias_columns(reports="count(*)"))
        .selectExpr(
            "*", f"sum(reports) OVER ({month_window} ORDER BY lag_months) AS cumulative"
        )
        .selectExpr(
            "*", f"cumulative / sum(reports) OVER ({month_window}) AS completeness"
        )
    )


def find_most_revised_blocks(history: History, per_district: int = 10) -> DataFrame:
    """Return each district's top blocks by revision count, using the location in each report's first version."""
    block_counts = (
        history.per_record(first=["district", "block"])
        .select("versions", "first.*")
        .filter("district IS NOT NULL AND block IS NOT NULL")
        .groupBy("district", "block")
        .agg(
            *alias_columns(
                reports="count(*)",
                revised_reports="count_if(versions > 1)",
                revisions="sum(versions - 1)",
            )
        )
        .filter("revisions > 0")
    )
    top_blocks = top_n_per_group(
        block_counts,
        ["district"],
        [F.desc("revisions"), "block"],
        per_district,
        "position",
    )
    return top_blocks.select(
        "district", "position", "block", "reports", "revised_reports", "revisions"
    )


def draw_audit_sample(
    history: History, per_stratum: int = 20, seed: int = 0
) -> DataFrame:
    """Draw a random sample of changed reports, stratified by primary type, with sampling weights.

    The reports with the lowest hash of seed and id are selected, so the sample does not depend on partitioning.
    """
    population = (
        history.per_record(last=["primary_type"])
        .filter("versions > 1")
        .selectExpr("id", "last AS stratum")
    )
    stratum_sizes = population.groupBy("stratum").agg(
        *alias_columns(stratum_size="count(id)")
    )
    sample_hash = F.xxhash64(F.lit(seed).cast("bigint"), "id")
    return (
        top_n_per_group(
            population, ["stratum"], [sample_hash, "id"], per_stratum, "draw"
        )
        .join(stratum_sizes, "stratum")
        .selectExpr(
            "stratum.primary_type",
            "draw",
            "id",
            "stratum_size",
            f"stratum_size / least(stratum_size, {per_stratum}) AS weight",
        )
    )


def get_first_revisions(history: History) -> DataFrame:
    """Return each record's first version with `revised_at` (the start of its second version) and `observed_until`."""
    versions = history.scan(
        position=along.position(), next=along.following("start_date")
    )
    return (
        versions.filter("position = 1")
        .selectExpr(*history.rows.columns, "next.start_date AS revised_at")
        .withColumn("observed_until", history.rows.agg(F.max("start_date")).scalar())
    )


def estimate_time_to_first_revision(history: History, codes: DataFrame) -> DataFrame:
    """Estimate the Kaplan-Meier survival curve of days to first revision for each offence class."""
    durations = (
        with_offence_classes(get_first_revisions(history), codes, offence_class="iucr")
        .groupBy(
            "offence_class",
            *alias_columns(
                days="datediff(coalesce(revised_at, observed_until), start_date)"
            ),
        )
        .agg(*alias_columns(reports="count(*)", revised="count(revised_at)"))
    )
    # The window functions process only one row per class and duration.
    class_window = Window.partitionBy("offence_class").orderBy("days")
    return (
        durations.selectExpr(
            "offence_class",
            "days",
            "sum(reports) OVER (PARTITION BY offence_class ORDER BY days DESC) AS at_risk",
            "revised",
        )
        .filter("revised > 0")
        .withColumn(
            "survival", F.product(F.expr("1 - revised / at_risk")).over(class_window)
        )
    )
