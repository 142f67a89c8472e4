"""K-means clustering of police beats by their report revision patterns."""

from math import dist

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recension.functions.columns import alias_columns
from recension.operators.history import History
from recension.plans import along
from recension.plans.groups import SkewAwareGroups
from recension.plans.scratch import checkpoint

# Boolean features of a report, as aggregates over its versions.
_FEATURES = {
    "revised": "count(*) > 1",
    "recoded": "min(iucr) <> max(iucr)",
    "arrest": "min(arrest) <> max(arrest)",
    "deleted": "bool_or(deleted_flag)",
}
_SHARE_COLUMNS = [f"{feature}_share" for feature in _FEATURES]

# K-means has converged when no centroid moves further than this.
_TOLERANCE = 2e-4


def cluster_beats_by_revisions(history: History, num_clusters: int = 4) -> DataFrame:
    """Return each beat's shares of revised, recoded, arrest-changed and deleted reports, and its k-means `cluster`.

    Lloyd's algorithm is initialized with equal-sized buckets of beats ordered by revised share, and no iteration
    increases the cost. The result is therefore deterministic and at least as good as that initial split, which
    random initialization, as in MLlib, cannot guarantee. Each iteration is one aggregation that collects only
    the centroids.
    """
    beats = checkpoint(
        history.per_record(first=["beat"], **_FEATURES)
        .filter("first.beat IS NOT NULL")
        .groupBy("first.beat")
        .agg(
            *alias_columns(
                reports="count(*)",
                **{
                    f"{feature}_share": f"count_if({feature}) / count(*)"
                    for feature in _FEATURES
                },
            )
        )
    )
    num_beats, num_distinct_points = beats.agg(
        F.count("*"), F.count_distinct(*_SHARE_COLUMNS)
    ).first()
    k = min(num_clusters, num_distinct_points)
    assignments = _assign_initial_clusters(beats, num_beats, k)
    centroids = _compute_centroids(assignments)
    while k:
        assignments = _assign_nearest_centroid(beats, centroids)
        new_centroids = _compute_centroids(assignments)
        if len(new_centroids) < k:
            # Reseed an empty cluster with the beat that is furthest from its centroid.
            new_centroids.append(
                list(
                    assignments.orderBy(F.desc("misfit"), "beat")
                    .select(*_SHARE_COLUMNS)
                    .first()
                )
            )
        elif max(map(dist, centroids, new_centroids)) <= _TOLERANCE:
            break
        centroids = new_centroids
    return assignments.select(*beats.columns, "cluster")


def _assign_initial_clusters(
    beats: DataFrame, num_beats: int, num_clusters: int
) -> DataFrame:
    """Bucket beats by revised share, like `ntile`: sizes differ by at most one, with the larger buckets first."""
    base_size, remainder = divmod(num_beats, num_clusters) if num_clusters else (1, 0)
    single_group = beats.withColumn("city", F.lit(0))
    ordered = SkewAwareGroups(single_group, ["city"]).scan(
        single_group, ["revised_share", "beat"], place=along.position()
    )
    bucket_sql = f"greatest((place - 1) DIV {base_size + 1}, (place - 1 - {remainder}) DIV {base_size})"
    return ordered.withColumn("cluster", F.expr(f"int({bucket_sql})"))


def _compute_centroids(assignments: DataFrame) -> list[list[float]]:
    return [
        list(row[1:])
        for row in sorted(assignments.groupBy("cluster").avg(*_SHARE_COLUMNS).collect())
    ]


def _assign_nearest_centroid(
    beats: DataFrame, centroids: list[list[float]]
) -> DataFrame:
    """Add the index of each beat's nearest centroid as `cluster`, and the squared distance to it as `misfit`."""
    centroids_sql = ", ".join(
        f"array({', '.join(f'{share!r}D' for share in centroid)})"
        for centroid in centroids
    )
    distance_sql = " + ".join(
        f"pow({share} - centre[{i}], 2)" for i, share in enumerate(_SHARE_COLUMNS)
    )
    nearest_sql = f"array_min(transform(array({centroids_sql}), (centre, i) -> struct({distance_sql} AS misfit, i AS cluster)))"
    return beats.selectExpr("*", f"{nearest_sql} AS best").select(
        *beats.columns, "best.*"
    )
