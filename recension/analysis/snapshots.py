"""Analyses of daily snapshots, covering changes that the version history does not capture."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recension.crime import REPORTS
from recension.functions import geo
from recension.functions.columns import alias_columns, struct_sql
from recension.functions.compare import any_column_differs
from recension.functions.text import to_canonical_string, string_literal
from recension.operators.copies import deduplicate_partitioned_by_key
from recension.operators.diff import edits, pair_with_previous_rows, with_day_sequence
from recension.operators.history import History
from recension.spec import TableSpec

# Number of days packed into each bitmask. Bit 0 is reserved for the last day of the previous mask.
_DAYS_PER_MASK = 62


def location_corrections(snapshots: DataFrame) -> DataFrame:
    """Find reports whose block or coordinates changed between consecutive appearances, with the distance moved."""
    location_columns = ["block", "latitude", "longitude"]
    flagged_snapshots = snapshots.withColumn(
        "usable", F.expr(geo.HAS_VALID_COORDINATES)
    )
    distance = geo.haversine_metres(
        "old.latitude", "old.longitude", "latitude", "longitude"
    )
    return (
        pair_with_previous_rows(
            flagged_snapshots,
            REPORTS,
            ["file_date", "district", "usable", *location_columns],
        )
        .filter(any_column_differs(location_columns, null_safe=True))
        .select(
            "id",
            "file_date",
            *alias_columns(
                previous_date="old.file_date",
                old_block="old.block",
                new_block="block",
                metres=f"IF(usable AND old.usable, {distance}, NULL)",
                district_changed="(old.district <> district) IS TRUE",
            ),
        )
    )


def find_unversioned_edits(snapshots: DataFrame, history: History) -> DataFrame:
    """Count, per day and column, the differences from the latest stored versions that a load would not record."""
    spec = history.spec
    latest_versions = history.latest().select(
        *history.key, F.struct(*spec.values).alias("old")
    )
    unversioned_changes = (
        deduplicate_partitioned_by_key(snapshots, spec)
        .join(latest_versions, history.key)
        .filter(
            f"{any_column_differs(spec.values, null_safe=True)} AND NOT {any_column_differs(spec.tracked, null_safe=False)}"
        )
    )
    return (
        edits(
            unversioned_changes,
            spec.values,
            null_safe=True,
            was_null=lambda name: f"old.{name} IS NULL",
            is_null=lambda name: f"{name} IS NULL",
        )
        .groupBy(
            "file_date",
            "column_name",
            F.col("column_name").isin(*spec.tracked).alias("tracked"),
        )
        .agg(
            *alias_columns(
                filled="count_if(was_null)",
                blanked="count_if(is_null)",
                altered="count_if(was_null = is_null)",
            )
        )
    )


def compute_update_timestamp_reliability(snapshots: DataFrame) -> DataFrame:
    """Count each day's reports by edit type (tracked, untracked or none) and by how `updated_on` changed."""
    untracked_columns = [
        name for name in REPORTS.values if name not in (*REPORTS.tracked, "updated_on")
    ]
    edit_type = f"""
        CASE WHEN {any_column_differs(REPORTS.tracked, null_safe=True)} THEN 'tracked'
             WHEN {any_column_differs(untracked_columns, null_safe=True)} THEN 'untracked' ELSE 'none' END"""
    timestamp_change = """
        CASE WHEN updated_on > old.updated_on THEN 'later' WHEN updated_on = old.updated_on THEN 'same'
             WHEN updated_on < old.updated_on THEN 'earlier' ELSE 'unknown' END"""
    return (
        pair_with_previous_rows(snapshots, REPORTS, REPORTS.values)
        .groupBy("file_date", *alias_columns(edit=edit_type, stamp=timestamp_change))
        .agg(*alias_columns(reports="count(*)"))
        .selectExpr(
            "*", "reports / sum(reports) OVER (PARTITION BY file_date, edit) AS share"
        )
    )


def find_presence_gaps(snapshots: DataFrame, spec: TableSpec) -> DataFrame:
    """Find each run of consecutive staged days in which a record was missing, and whether it reappeared with changes."""
    record_window = Window.partitionBy(*spec.key).orderBy("file_date")
    return (
        with_day_sequence(deduplicate_partitioned_by_key(snapshots, spec), snapshots)
        .withColumn(
            "next",
            F.lead(F.struct("_day", "file_date", *spec.tracked)).over(record_window),
        )
        .select(
            *spec.key,
            *alias_columns(
                first_absent="_next_date",
                last_seen="file_date",
                days_absent="int(coalesce(next._day - 1, _days) - _day)",
                returned_on="next.file_date",
                returned_changed=f"IF(next IS NULL, NULL, {any_column_differs(spec.tracked, '', 'next.', null_safe=False)})",
            ),
        )
        .filter("days_absent > 0")
    )


def profile_snapshots(snapshots: DataFrame, spec: TableSpec) -> DataFrame:
    """Profile each column per day: null, empty-string and distinct counts, plus the values added and removed."""
    column_structs = (
        struct_sql(
            column_name=string_literal(name),
            row_count="count(*)",
            null_count=f"count(*) - count({name})",
            empty_count=f"count_if({name} = '')" if data_type == "string" else "0L",
            max_length=f"max(length({name}))" if data_type == "string" else "int(NULL)",
        )
        for name, data_type in spec.types.items()
    )
    return (
        snapshots.groupBy("file_date")
        .agg(*alias_columns(columns=f"array({', '.join(column_structs)})"))
        .selectExpr("file_date", "posexplode(columns) AS (column, counts)")
        .join(_compute_value_churn(snapshots, spec), ["file_date", "column"])
        .select(
            "file_date",
            "counts.column_name",
            "counts.row_count",
            "counts.null_count",
            "counts.empty_count",
            "distinct_count",
            "counts.max_length",
            "new_values",
            "lost_values",
        )
    )


def _compute_value_churn(snapshots: DataFrame, spec: TableSpec) -> DataFrame:
    """Compute exact counts of distinct, added and removed values per day and column index.

    One aggregation builds a bitmask of the days on which each value appears. Values are then counted by
    bitmask, so they are shuffled once and never sorted or joined.
    """
    date_bits = F.broadcast(
        snapshots.select("file_date")
        .distinct()
        .selectExpr("file_date", "row_number() OVER (ORDER BY file_date) AS day")
        .selectExpr(
            "*",
            f"explode(sequence((day - 1) DIV {_DAYS_PER_MASK}, day DIV {_DAYS_PER_MASK})) AS _mask",
        )
        .selectExpr(
            "file_date",
            "_mask",
            f"int(day - _mask * {_DAYS_PER_MASK}) AS _bit",
            "day = 1 AS _first",
        )
    )
    value_exprs = ", ".join(
        to_canonical_string(name, data_type) for name, data_type in spec.types.items()
    )
    current_bit = "bit_get(days, _bit)"
    previous_bit = "bit_get(days, _bit - 1)"
    return (
        snapshots.join(date_bits, "file_date")
        .selectExpr(
            "_mask", "_bit", f"posexplode(array({value_exprs})) AS (column, value)"
        )
        .groupBy("_mask", "column", "value")
        .agg(*alias_columns(days="bit_or(shiftleft(1L, _bit))"))
        .groupBy("_mask", "column", "days")
        .agg(*alias_columns(values="count(value)"))
        .join(date_bits.filter("_bit > 0"), "_mask")
        .groupBy("file_date", "column")
        .agg(
            *alias_columns(
                distinct_count=f"sum(values * {current_bit})",
                new_values=f"sum(values * int({current_bit} > {previous_bit})) FILTER (WHERE NOT _first)",
                lost_values=f"sum(values * int({current_bit} < {previous_bit})) FILTER (WHERE NOT _first)",
            )
        )
    )
