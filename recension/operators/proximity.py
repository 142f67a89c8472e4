"""Spatiotemporal join that counts other datasets' observations near each crime report.

A default address can account for a large share of all entries, so entries at the same coordinates are not joined
individually. Observations are pre-aggregated into *spots*, keyed by dataset, coordinates and time bucket, and
reports are joined to nearby spots on a spatial grid. Spots fully inside a report's time window are summed directly
after that join. A report-spot pair is only retained for a dense spot that partially overlaps the window, and its
count is then looked up from a running total. The result is exact.
"""

from datetime import timedelta
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recension.functions import geo
from recension.functions.columns import alias_columns, struct_sql
from recension.operators.master_index import IS_REPORT
from recension.plans import along
from recension.plans.groups import SkewAwareGroups
from recension.plans.scratch import stored

_SPOT = [
    "dataset_name",
    "spot_latitude",
    "spot_longitude",
    "period",
    "roamer",
    "instant",
]

# Spots with at most this many distinct timestamps are split into one spot per timestamp,
# so no time window can partially overlap them.
_QUIET_MOMENTS = 16


def count_nearby_observations(
    master_index: DataFrame,
    metres: float = 250,
    within: timedelta = timedelta(hours=24),
) -> DataFrame:
    """Return the `nearby` row count and `nearest_metres` for each report entry and each other dataset."""
    if metres < 0 or within <= timedelta(0):
        raise ValueError(
            "the distance must not be negative and the time span must be positive"
        )
    within_micros = within // timedelta(microseconds=1)
    entries = master_index.filter(
        f"obs_date IS NOT NULL AND {geo.HAS_VALID_COORDINATES}"
    ).selectExpr(
        "dataset_name",
        "dataset_row_id",
        "latitude",
        "longitude",
        "(obs_date - TIMESTAMP_NTZ '1970-01-01') DIV INTERVAL 1 MICROSECOND AS moment",
    )
    observations = stored(
        _aggregate_observations(entries.filter(f"NOT {IS_REPORT}"), within_micros)
    )
    lookups = _build_range_lookups(
        entries.filter(IS_REPORT), observations, metres, within_micros
    )
    pending_lookup_key = (
        f"IF(settled, NULL, struct({', '.join(_SPOT)}, from_start, moment))"
    )
    totals = stored(
        lookups.groupBy(
            "report_row_id", "dataset_name", *alias_columns(visit=pending_lookup_key)
        ).agg(
            *alias_columns(
                seen="sum(spot_size)", spot_size="max(spot_size)", metres="min(metres)"
            )
        )
    )

    # A window is as long as a time bucket, so it covers a prefix or a suffix of a spot. A report with several
    # entries counts the longest prefix and the longest suffix, which together may cover the whole spot.
    prefix_count = "max(IF(from_start, observed, 0))"
    suffix_count = "max(IF(from_start, 0, spot_size - observed))"
    pending_lookups = totals.filter("visit IS NOT NULL").select(
        "report_row_id", "visit.*", "spot_size", "metres"
    )
    return (
        _with_running_count(pending_lookups, observations)
        .groupBy("report_row_id", *_SPOT)
        .agg(
            *alias_columns(
                seen=f"least(max(spot_size), {prefix_count} + {suffix_count})",
                metres="min(metres)",
            )
        )
        .unionByName(
            totals.filter("visit IS NULL").drop("visit", "spot_size"),
            allowMissingColumns=True,
        )
        .groupBy("report_row_id", "dataset_name")
        .agg(
            *alias_columns(
                nearby="sum(IF(roamer IS NULL, seen, 0)) + count(DISTINCT roamer)",
                nearest_metres="min(metres)",
            )
        )
    )


def _with_site_count(entries: DataFrame) -> DataFrame:
    """Deduplicate entries and add `_sites`, the number of distinct (location, time) pairs per source row."""
    groups = SkewAwareGroups(entries, ["dataset_name", "dataset_row_id"])
    return groups.scan(
        groups.cluster(entries).distinct(),
        ["moment", "latitude", "longitude"],
        _sites=along.group_size(),
    )


def _aggregate_observations(entries: DataFrame, within_micros: int) -> DataFrame:
    """Count distinct `observations` per spot and timestamp.

    A source row with entries at several locations or times must only be counted once, so it gets separate
    spots with its row id in `roamer`.
    """
    spot_columns = alias_columns(
        spot_latitude="latitude",
        spot_longitude="longitude",
        period=_time_bucket_sql("moment", within_micros),
        roamer="IF(_sites > 1, dataset_row_id, NULL)",
    )
    counts = stored(
        _with_site_count(entries)
        .groupBy("dataset_name", *spot_columns, "moment")
        .agg(*alias_columns(observations="count(*)"))
    )
    with_group_size = SkewAwareGroups(counts, _SPOT[:-1]).scan(
        counts, ["moment"], _moments=along.group_size()
    )
    return with_group_size.withColumn(
        "instant", F.expr(f"IF(_moments <= {_QUIET_MOMENTS}, moment, NULL)")
    ).drop("_moments")


def _build_range_lookups(
    reports: DataFrame, observations: DataFrame, metres: float, within_micros: int
) -> DataFrame:
    """Return one row per report entry and spot that has an observation within the distance and time limits.

    `moment` is the end of the window if the window covers the start of the spot (`from_start`), and otherwise
    the instant before the window begins. `settled` is true if the whole spot is in range and no other lookup
    can double-count any of it.
    """
    # A grid cell is wider than the search sphere around a spot, so the sphere only intersects the 2 x 2 x 2
    # cells starting at its minimum corner.
    padded_radius = f"{metres + 1}D"
    min_cell = {
        axis: f"floor(({coordinate} - {padded_radius}) / (2 * {padded_radius}))"
        for axis, coordinate in geo.to_cartesian(
            "spot_latitude", "spot_longitude"
        ).items()
    }
    candidate_cells = (
        struct_sql(x=f"x + {x}", y=f"y + {y}", z=f"z + {z}")
        for x, y, z in product((0, 1), repeat=3)
    )
    spots = observations.groupBy(*_SPOT).agg(
        *alias_columns(
            spot_size="sum(observations)", first="min(moment)", last="max(moment)"
        )
    )
    spots = spots.select("*", *alias_columns(**min_cell)).selectExpr(
        *spots.columns, f"inline(array({', '.join(candidate_cells)}))"
    )

    report_cell = {
        axis: f"floor({coordinate} / (2 * {padded_radius}))"
        for axis, coordinate in geo.to_cartesian("latitude", "longitude").items()
    }
    window_columns = alias_columns(
        report_row_id="dataset_row_id",
        since=f"moment - {within_micros}L",
        until=f"moment + {within_micros}L",
    )
    report_windows = (
        stored(_with_site_count(reports))
        .select(
            "latitude",
            "longitude",
            "_sites",
            *window_columns,
            *alias_columns(**report_cell),
        )
        .selectExpr(
            "*",
            f"explode(array({_time_bucket_sql('since', within_micros)}, {_time_bucket_sql('until', within_micros)})) AS period",
        )
    )
    return (
        SkewAwareGroups(report_windows, [*report_cell, "period"])
        # Force a sort-merge join: Spark's size estimate ignores the 8x explode, so a broadcast is unsafe.
        .shuffle_join(report_windows, spots.hint("merge"))
        .filter("since <= last AND until >= first")
        .select(
            *_SPOT,
            "report_row_id",
            "spot_size",
            *alias_columns(
                metres=geo.haversine_metres(
                    "latitude", "longitude", "spot_latitude", "spot_longitude"
                ),
                settled="since <= first AND until >= last AND _sites = 1 AND roamer IS NULL",
                from_start="since <= first",
                moment="IF(since <= first, until, since - 1)",
            ),
        )
        .filter(f"metres <= {metres}D")
    )


def _with_running_count(lookups: DataFrame, observations: DataFrame) -> DataFrame:
    """Add `observed` to each lookup: the running count of its spot's observations up to its `moment`."""
    combined = lookups.unionByName(observations, allowMissingColumns=True)
    running_counts = SkewAwareGroups(combined, _SPOT).scan(
        combined,
        ["moment", "report_row_id"],
        observed=along.running_sum("coalesce(observations, 0)"),
    )
    return running_counts.filter("report_row_id IS NOT NULL")


def _time_bucket_sql(moment: str, within_micros: int) -> str:
    """Return SQL for the start of the time bucket containing `moment`."""
    return f"{moment} - pmod({moment}, {2 * within_micros}L)"
