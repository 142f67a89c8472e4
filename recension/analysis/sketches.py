"""Approximate statistics from bounded-size sketches, which can be stored daily and merged without rescanning rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recension.functions.columns import alias_columns, struct_sql
from recension.functions.compare import all_not_null
from recension.functions.text import string_literal
from recension.operators.diff import edits
from recension.operators.history import History
from recension.spec import TableSpec

# 2^14 HyperLogLog registers give a standard error of 0.8%.
_DISTINCT_PRECISION = 14
# 2^15 retained hashes give similarity estimates a standard error of at most 0.003.
_OVERLAP_PRECISION = 15
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000
# This many counters keep the error in a frequent value's count below 0.0003 of the total row count.
_FREQUENT_ITEMS_CAPACITY = 10_000

# Larger sketches use a two-level aggregation so that no single task has to merge every partial sketch.
_SHARD = "spark_partition_id() % 256 AS _shard"


def distinct_sketches(snapshots: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per day and column with the `non_null` count and a HyperLogLog `sketch` of the values."""
    # Hash the values first, because the sketch would otherwise ignore empty strings.
    column_structs = (
        struct_sql(
            column_name=string_literal(name),
            non_null=f"count({name})",
            sketch=f"hll_sketch_agg(IF({name} IS NULL, NULL, xxhash64({name})), {_DISTINCT_PRECISION})",
        )
        for name in columns
    )
    daily_sketches = snapshots.groupBy("file_date").agg(
        *alias_columns(columns=f"array({', '.join(column_structs)})")
    )
    return daily_sketches.selectExpr("file_date", "inline(columns)")


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct counts per day and column. Rows with a null `file_date` cover all days combined."""
    return sketches.groupingSets(
        [["file_date", "column_name"], ["column_name"]], "file_date", "column_name"
    ).agg(
        *alias_columns(
            non_null="sum(non_null)",
            distinct_estimate="hll_sketch_estimate(hll_union_agg(sketch))",
        )
    )


def content_sketches(snapshots: DataFrame, spec: TableSpec) -> DataFrame:
    """Return one row per day with a Theta `sketch` of the distinct combinations of key and tracked columns."""
    # xxhash64 skips nulls, so include a null indicator for each column.
    hash_inputs = ", ".join(
        f"{name} IS NULL, {name}" for name in (*spec.key, *spec.tracked)
    )
    return (
        snapshots.filter(all_not_null(spec.key))
        .selectExpr("file_date", f"xxhash64({hash_inputs}) AS content", _SHARD)
        .groupBy("file_date", "_shard")
        .agg(*alias_columns(sketch=f"theta_sketch_agg(content, {_OVERLAP_PRECISION})"))
        .groupBy("file_date")
        .agg(*alias_columns(sketch=f"theta_union_agg(sketch, {_OVERLAP_PRECISION})"))
    )


def estimate_snapshot_overlap(sketches: DataFrame) -> DataFrame:
    """Estimate the Jaccard `similarity` of every pair of days. Cost scales with the number of days, not rows."""
    date_pairs = (
        sketches.selectExpr("file_date AS later_date")
        .withColumn("dates", sketches.agg(F.collect_list("file_date")).scalar())
        .selectExpr(
            "explode(filter(dates, day -> day < later_date)) AS earlier_date",
            "later_date",
        )
    )
    # Also intersect with the union so that both estimates are based on the same sample of hashes.
    intersection = "theta_intersection(theta_intersection(earlier, later), either)"
    return (
        date_pairs.join(
            sketches.selectExpr("file_date AS earlier_date", "sketch AS earlier"),
            "earlier_date",
        )
        .join(
            sketches.selectExpr("file_date AS later_date", "sketch AS later"),
            "later_date",
        )
        .withColumn(
            "either", F.expr(f"theta_union(earlier, later, {_OVERLAP_PRECISION})")
        )
        .selectExpr(
            "earlier_date",
            "later_date",
            f"theta_sketch_estimate({intersection}) / theta_sketch_estimate(either) AS similarity",
        )
    )


def estimate_revision_lag_quantiles(
    history: History, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate percentiles of the lag in days from incident to edit for each tracked column."""
    revisions = (
        history.revisions(history.spec.tracked)
        .filter("orig_date IS NOT NULL")
        .withColumn(
            "lag",
            F.expr("((start_date - orig_date) DIV INTERVAL 1 MICROSECOND) / 86400e6"),
        )
    )
    percentile_array = (
        f"array({', '.join(str(int(percentile)) for percentile in percentiles)})"
    )
    probabilities = [percentile / 100 for percentile in percentiles]
    return (
        edits(revisions, history.spec.tracked, null_safe=False)
        .groupBy("column_name")
        .agg(
            F.count("*").alias("edits"),
            F.percentile_approx("lag", probabilities, _QUANTILE_ACCURACY).alias("lags"),
        )
        .selectExpr("column_name", "edits", "posexplode(lags) AS (i, lag_days)")
        .selectExpr(
            "column_name", f"{percentile_array}[i] AS percentile", "edits", "lag_days"
        )
    )


def find_frequent_values(
    df: DataFrame, column: str, min_share: float = 0.005
) -> DataFrame:
    """Find every value that makes up at least `min_share` of a column's non-null rows, and none below `0.8 * min_share`.

    Uses a frequent-items sketch per task to avoid shuffling all distinct values.
    """
    if not 30 / _FREQUENT_ITEMS_CAPACITY <= min_share <= 1:
        raise ValueError(
            f"min_share must lie between {30 / _FREQUENT_ITEMS_CAPACITY} and 1"
        )
    threshold = 0.9 * min_share
    top_k = f"approx_top_k_estimate(approx_top_k_combine(sketch, {_FREQUENT_ITEMS_CAPACITY}), {int(2 / threshold)})"
    return (
        df.filter(f"{column} IS NOT NULL")
        .selectExpr(column, _SHARD)
        .groupBy("_shard")
        .agg(
            *alias_columns(
                sketch=f"approx_top_k_accumulate({column}, {_FREQUENT_ITEMS_CAPACITY})",
                rows="count(*)",
            )
        )
        .groupBy(F.lit(column).alias("column_name"))
        .agg(*alias_columns(top=top_k, total_rows="sum(rows)"))
        .selectExpr(f"inline(top) AS ({column}, estimated_rows)", "total_rows")
        .filter(f"estimated_rows >= {threshold}D * total_rows")
    )
