"""Skew-aware joins and window functions for keys that may account for a large share of all rows.

Hot keys are detected by sampling the key columns. If there are none, every method uses the standard plan;
otherwise their rows are spread across many tasks. Sampling only affects the plan: results are always exact.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recension.plans.along import WindowColumn
from recension.plans.scratch import stored
from recension.plans.sizes import has_shuffle, is_small, estimate_size_bytes

MAX_GROUP_ROWS_SETTING = "spark.recension.maxGroupRows"
_DEFAULT_MAX_GROUP_ROWS = 100_000

# Hot-key metadata (keys, slice boundaries, carries) is broadcast up to this size; above it, a salted join is used.
HOT_KEY_BYTES_SETTING = "spark.recension.hotKeyBytes"
_DEFAULT_HOT_KEY_BYTES = 16 * 1024 * 1024

# A group at the skew threshold yields about this many sampled rows and is split into a quarter as many slices.
_SAMPLED_ROWS = 32
_SAMPLED_ROWS_PER_SLICE = 4
# Beyond this many slices per task, splitting a group further does not improve load balancing.
_SLICES_PER_TASK = 8

_TOP_N_SALT_BUCKETS = 64


@dataclass(frozen=True)
class _HotGroups:
    """Hot-key statistics. `table` holds each `_key`, its slice count (`_slices`) and rows per slice (`_slice_rows`)."""

    table: DataFrame
    most_slices: int


class SkewAwareGroups:
    """Skew-aware operations on `rows` grouped by `keys`. Methods accept `rows` or any DataFrame derived from it."""

    def __init__(self, rows: DataFrame, keys: Sequence[str]):
        self._rows = rows
        self.keys = list(keys)

    def cluster(self, rows: DataFrame) -> DataFrame:
        """Repartition by key unless it is skewed, so later steps on the same or finer keys share one shuffle."""
        return rows.repartition(*self.keys) if self._hot is None else rows

    def split(self, rows: DataFrame) -> tuple[DataFrame, DataFrame | None]:
        """Return the rows of groups that fit in one task and the rows of hot groups (None if there are none)."""
        if self._hot is None:
            return rows, None
        flagged_df = self._attach(rows, self._hot.table)
        cold_df, hot_df = (
            flagged_df.filter(f"_slices IS {check}").select(*rows.columns)
            for check in ("NULL", "NOT NULL")
        )
        return cold_df, hot_df

    def join(self, rows: DataFrame, other: DataFrame, how: str = "inner") -> DataFrame:
        """Join on the key (inner, left, semi or anti). Broadcast `other` if it is small, else use `shuffle_join`."""
        if is_small(other):
            return rows.join(F.broadcast(other), self.keys, how)
        return self.shuffle_join(rows, other, how)

    def shuffle_join(
        self, rows: DataFrame, other: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join on the key, salting hot-key rows and replicating their matches in `other` for each salt value."""
        if how not in ("inner", "left", "semi", "anti"):
            raise ValueError(f"a {how} join cannot be salted")
        if self._hot is None:
            return rows.join(other, self.keys, how)
        # Salt by input partition ID: it is stable across task retries and also spreads out identical rows.
        slice_counts_df = self._hot.table.select("_key", "_slices")
        salted_df = self._attach(rows, slice_counts_df).withColumn(
            "_salt", F.expr("spark_partition_id() % coalesce(_slices, 1)")
        )
        replicated_df = self._attach(other, slice_counts_df).withColumn(
            "_salt", F.expr("explode(sequence(0, coalesce(_slices, 1) - 1))")
        )
        return (
            salted_df.drop("_slices")
            .join(replicated_df.drop("_slices"), [*self.keys, "_salt"], how)
            .drop("_salt")
        )

    def scan(
        self, rows: DataFrame, order: Sequence[str], **columns: WindowColumn
    ) -> DataFrame:
        """Add window columns over each group, ordered by the SQL expressions in `order` (ascending, nulls first).

        Rows that tie on `order` stay in the same slice, so it should uniquely identify rows within a group.
        """
        sort_cols = [F.expr(expr) for expr in order]
        if self._hot is None:
            group_window = Window.partitionBy(*self.keys).orderBy(*sort_cols)
            return rows.withColumns(
                {name: column.within(group_window) for name, column in columns.items()}
            )

        # Boundaries and carries each re-read a few columns, so materialize the input to avoid repeating a shuffle.
        rows = stored(rows) if has_shuffle(rows) else rows
        sort_key = F.struct(
            *(col.alias(f"term_{i}") for i, col in enumerate(sort_cols))
        )
        num_boundaries = 2 * self._hot.most_slices
        with_boundaries_df = self._attach(rows, self._draw_cuts(rows, sort_key))
        carries_df = self._carries(
            _assign_slices(
                with_boundaries_df.filter("_cuts IS NOT NULL"), sort_key, num_boundaries
            ),
            sort_key,
            columns,
        )
        slice_window = Window.partitionBy(*self.keys, "_slice").orderBy(*sort_cols)
        partial_df = _assign_slices(
            with_boundaries_df, sort_key, num_boundaries
        ).withColumn(
            "_within",
            F.struct(
                *(
                    column.within(slice_window).alias(name)
                    for name, column in columns.items()
                )
            ),
        )
        combined_cols = {
            name: column.combine(F.col(f"_within.{name}"), F.col(f"_carry.{name}"))
            for name, column in columns.items()
        }
        return (
            self._attach(partial_df, carries_df, "_slice")
            .withColumns(combined_cols)
            .drop("_slice", "_within", "_carry")
        )

    @cached_property
    def _hot(self) -> _HotGroups | None:
        if is_small(self._rows):
            return None
        threshold = self._setting(MAX_GROUP_ROWS_SETTING, _DEFAULT_MAX_GROUP_ROWS)
        sample_threshold = min(_SAMPLED_ROWS, threshold)
        num_slices_sql = f"least(ceil(count / {_SAMPLED_ROWS_PER_SLICE}), {_SLICES_PER_TASK * self._tasks})"
        hot_keys_df = stored(
            self._rows.select(self._key)
            .sample(sample_threshold / threshold, seed=0)
            .groupBy("_key")
            .count()
            .filter(f"count >= {sample_threshold}")
            .withColumn("_slices", F.expr(num_slices_sql))
            .selectExpr(
                "_key",
                "_slices",
                f"ceil(count * {threshold / sample_threshold}D / _slices) AS _slice_rows",
            )
        )
        largest_group = hot_keys_df.orderBy(F.desc("_slices")).first()
        return (
            _HotGroups(hot_keys_df, largest_group["_slices"]) if largest_group else None
        )

    @property
    def _tasks(self) -> int:
        return int(self._rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def _setting(self, name: str, default: int) -> int:
        return int(self._rows.sparkSession.conf.get(name, str(default)))

    @property
    def _key(self) -> Column:
        """The key columns as a single struct, which makes joins on them null-safe."""
        return F.struct(*self.keys).alias("_key")

    def _attach(
        self, rows: DataFrame, metadata_df: DataFrame, *extra_keys: str
    ) -> DataFrame:
        join_keys = ["_key", *extra_keys]
        metadata_cols = [name for name in metadata_df.columns if name not in join_keys]
        keyed_df = rows.select("*", self._key)
        if estimate_size_bytes(metadata_df) <= self._setting(
            HOT_KEY_BYTES_SETTING, _DEFAULT_HOT_KEY_BYTES
        ):
            metadata_df = F.broadcast(metadata_df)
        elif not extra_keys:
            # Hot-key rows cannot be identified before this join, so salt all rows.
            num_salts = min(self._hot.most_slices, self._tasks)
            keyed_df = keyed_df.withColumn("_lane", F.spark_partition_id() % num_salts)
            metadata_df = metadata_df.withColumn(
                "_lane", F.expr(f"explode(sequence(0, {num_salts - 1}))")
            )
            join_keys.append("_lane")
        return keyed_df.join(metadata_df, join_keys, "left").select(
            *rows.columns, *metadata_cols
        )

    def _draw_cuts(self, rows: DataFrame, sort_key: Column) -> DataFrame:
        """Return the sorted slice boundaries for each hot group.

        Boundaries are sampled from the rows, so slices are balanced regardless of the value distribution.
        """
        return stored(
            self._attach(
                rows.select(*self.keys, sort_key.alias("_place")), self._hot.table
            )
            .filter(F.xxhash64(*self.keys, "_place") % F.col("_slice_rows") == 0)
            .groupBy(self._key)
            .agg(F.sort_array(F.collect_set("_place")).alias("_cuts"))
        )

    def _carries(
        self, hot_df: DataFrame, sort_key: Column, columns: dict[str, WindowColumn]
    ) -> DataFrame:
        """Return one row per slice with its carry: the contribution of the group's other slices to each column."""
        summaries_df = hot_df.groupBy(*self.keys, "_slice").agg(
            *(column.summary(sort_key).alias(name) for name, column in columns.items())
        )
        carry_window = Window.partitionBy(*self.keys).orderBy("_slice")
        carry = F.struct(
            *(
                column.carry(F.col(name), carry_window).alias(name)
                for name, column in columns.items()
            )
        )
        return stored(summaries_df.select(self._key, "_slice", carry.alias("_carry")))


def _assign_slices(rows: DataFrame, sort_key: Column, num_boundaries: int) -> DataFrame:
    """Replace `_cuts` with `_slice`, the number of boundaries at or before the row (null outside hot groups).

    Runs a binary search over at least the first `num_boundaries` boundaries, using one projection per step so
    that it stays within code generation.
    """
    rows = rows.withColumn("_slice", F.expr("IF(_cuts IS NULL, NULL, 0)"))
    for bit in reversed(range(num_boundaries.bit_length())):
        reached_boundary = (
            F.expr(f"try_element_at(_cuts, _slice + {1 << bit})") <= sort_key
        )
        rows = rows.withColumn(
            "_slice", F.col("_slice") + F.when(reached_boundary, 1 << bit).otherwise(0)
        )
    return rows.drop("_cuts")


def first_per_group(
    rows: DataFrame, keys: Sequence[str], *order: Column | str
) -> DataFrame:
    """Return the first row of each group.

    Spark applies the rank limit in every map task before the shuffle (a partial WindowGroupLimit), so even
    the largest group shuffles only one row per task.
    """
    return _rank_and_limit(rows, keys, order, 1, "_rank").drop("_rank")


def top_n_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the top `limit` rows per group, numbered in `rank_col`. Ranks within salt buckets first to limit skew."""
    salted_df = rows.withColumn(
        "_salt", F.pmod(F.xxhash64(*rows.columns), F.lit(_TOP_N_SALT_BUCKETS))
    )
    candidates_df = _rank_and_limit(
        salted_df, [*keys, "_salt"], order, limit, rank_col
    ).drop("_salt", rank_col)
    return _rank_and_limit(candidates_df, keys, order, limit, rank_col)


def _rank_and_limit(
    rows: DataFrame, keys: Sequence[str], order: Sequence, limit: int, rank_col: str
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*order)
    return rows.withColumn(rank_col, F.row_number().over(window)).filter(
        f"{rank_col} <= {limit}"
    )
