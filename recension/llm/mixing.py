"""Mix data sources to target weights using capped water-filling.

A word budget is allocated across sources by weight. A source that would be repeated more than `max_epochs` times is
capped, and its excess is redistributed to the others by weight until no source exceeds its cap. Each target is then
met with full epochs over the source plus one partial epoch, which samples documents in a seeded order.

The plan has one row per source, holding the cutoff for that partial epoch. A document's copy count therefore depends
only on its ID and source, and no text is shuffled as long as the plan is small enough to broadcast.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recension.llm.texts import word_count
from recension.plans import along
from recension.plans.groups import SkewAwareGroups
from recension.plans.ordered import with_global_window_columns
from recension.plans.scratch import stored

# Number of leading sampling-hash bits used to bucket documents into bands. Only one band per source needs sorting.
_BAND_BITS = 10


@dataclass(frozen=True)
class Mixture:
    """A sampling plan giving each document's copy count. Rows with the same source and ID get the same count."""

    sizes: DataFrame
    plan: DataFrame
    seed: int

    def sources(self) -> DataFrame:
        """Return the word count (`source_size`), `weight` and `target` of each `source`."""
        return self.plan.select("origin.source", "source_size", "weight", "target")

    def documents(self) -> DataFrame:
        """Return each document's word count (`size`), source size and target, sampled words (`taken`) and `copies`."""
        return self._with_copies(self.sizes).selectExpr(
            "doc_id",
            "size",
            "source_size",
            "target",
            "size * copies AS taken",
            "copies",
            "origin.source",
        )

    def apply(self, docs: DataFrame) -> DataFrame:
        """Return the mixed dataset, with each row of the planned documents repeated by its copy count."""
        with_copies = self._with_copies(
            docs.select(F.struct("*").alias("row"), *_sampling_columns(self.seed))
        )
        return with_copies.select(
            "row", F.expr("explode(array_repeat(0, int(copies)))")
        ).select("row.*")

    def _with_copies(self, df: DataFrame) -> DataFrame:
        in_partial_epoch = (
            "band < last_band OR (band = last_band AND ticket <= last_ticket)"
        )
        with_plan = SkewAwareGroups(df, ["origin"]).join(df, self.plan)
        return with_plan.withColumn(
            "copies", F.expr(f"passes + IF({in_partial_epoch}, 1, 0)")
        )


def plan_mixture(
    docs: DataFrame,
    weights: DataFrame,
    volume: float = 1.0,
    max_epochs: float = 2.0,
    seed: int = 0,
) -> Mixture:
    """Plan a mixture with `volume` times the total word count of `docs` (`doc_id`, `source`, `text`).

    `weights` has columns `source` and `weight`. Null is treated as a regular source. Weights are summed per source,
    and sources without a positive weight are excluded. If the caps make the volume unreachable, every weighted source
    is sampled at its cap. Each source's word count is within half a document of its target. The result is
    deterministic for a given seed, regardless of partitioning.
    """
    sizes = stored(
        docs.select("doc_id", word_count().alias("size"), *_sampling_columns(seed))
    )
    bands = stored(sizes.groupBy("origin", "band").agg(F.sum("size").alias("size")))
    source_weights = (
        weights.filter("weight > 0")
        .groupBy(_null_safe_source_key())
        .agg(F.sum("weight").cast("double").alias("weight"))
    )
    source_sizes = bands.groupBy("origin").agg(F.sum("size").alias("source_size"))
    sources = stored(
        source_sizes.join(source_weights, "origin", "left").fillna({"weight": 0.0})
    )

    targets = _water_fill(sources, volume, max_epochs).withColumns(
        {
            "passes": F.expr(
                "IF(source_size = 0, 0, bigint(round(target)) DIV source_size)"
            ),
            "remainder": F.expr("try_mod(bigint(round(target)), source_size)"),
        }
    )
    return Mixture(
        sizes,
        stored(
            targets.join(
                _find_partial_epoch_cutoffs(sizes, bands, targets), "origin", "left"
            )
        ),
        seed,
    )


def assign_round_robin_weights(
    docs: DataFrame, weight_cycle: Sequence[float]
) -> DataFrame:
    """Assign weights round-robin to the distinct sources, sorted by code point with nulls last."""
    ranked = with_global_window_columns(
        docs.select("source").distinct(),
        ["source IS NULL", "source"],
        place=along.position(),
    )
    weight_index = ((F.col("place") - 1) % len(weight_cycle)).cast("int")
    return ranked.select(
        "source",
        F.lit([float(weight) for weight in weight_cycle])[weight_index].alias("weight"),
    )


def _null_safe_source_key() -> Column:
    """Wrap `source` in a struct so that null sources match in joins."""
    return F.struct("source").alias("origin")


def _sampling_columns(seed: int) -> list[Column]:
    """Return the source key, sampling hash (`ticket`) and `band` columns. Documents with no ID are hashed by text."""
    sampling_hash = F.xxhash64(
        F.lit(seed), "doc_id", F.when(F.col("doc_id").isNull(), F.col("text"))
    )
    return [
        _null_safe_source_key(),
        sampling_hash.alias("ticket"),
        F.shiftright(sampling_hash, 64 - _BAND_BITS).alias("band"),
    ]


def _water_fill(sources: DataFrame, volume: float, max_epochs: float) -> DataFrame:
    """Add each source's `target`. Each iteration caps more sources and raises the level (words per unit weight)."""
    weight = F.col("weight")
    size = F.col("source_size")
    level, prev_capped_words = 0.0, None
    while True:
        is_capped = weight * level >= max_epochs * size
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum(size),
            F.sum(F.when(is_capped, size).otherwise(0)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if not uncapped_weight or capped_words == prev_capped_words:
            return sources.withColumn(
                "target", F.least(weight * level, max_epochs * size)
            )
        level = max(
            level, (volume * total_words - max_epochs * capped_words) / uncapped_weight
        )
        prev_capped_words = capped_words


def _find_partial_epoch_cutoffs(
    sizes: DataFrame, bands: DataFrame, targets: DataFrame
) -> DataFrame:
    """Return the inclusive cutoff (`last_band`, `last_ticket`) of each source's partial epoch.

    A document is included if more than half of it fits in the remaining budget. `last_ticket` is null if the epoch
    ends at the start of the band.
    """
    preceding_words = F.sum("size").over(
        Window.partitionBy("origin").orderBy("band")
    ) - F.col("size")
    cutoff_bands = stored(
        bands.join(targets.filter("remainder > 0"), "origin")
        .select(
            "origin",
            "band",
            "size",
            (F.col("remainder") - preceding_words).alias("room"),
        )
        .filter("room >= 0 AND room < size")
        .drop("size")
    )
    sizes_by_hash = stored(
        SkewAwareGroups(sizes, ["origin", "band"])
        .join(sizes, cutoff_bands)
        .groupBy("origin", "band", "room", "ticket")
        .agg(F.sum("size").alias("size"))
    )
    return (
        SkewAwareGroups(sizes_by_hash, ["origin"])
        .scan(sizes_by_hash, ["ticket"], filled=along.running_sum("size"))
        .groupBy("origin", F.col("band").alias("last_band"))
        .agg(
            F.expr("max(IF(2 * filled - size < 2 * room, ticket, NULL))").alias(
                "last_ticket"
            )
        )
    )
