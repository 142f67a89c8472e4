"""Hamming similarity join of 64-bit fingerprints using anchor points (Afrati et al., "Fuzzy Joins Using MapReduce").

The anchors are the codewords of a covering code. Each fingerprint is assigned to its nearest anchor as a *home* and
replicated as a *visitor* to every anchor within the covering radius plus the threshold. By the triangle inequality,
it reaches the nearest anchor of each of its neighbours, so comparing homes with visitors per anchor finds every pair.

A code over all 64 bits would need about 10,000 replicas per fingerprint for a threshold of 3, so the code is applied
to each half: of 3 differing bits, one half has at most 1. The perfect Hamming code of length 31 (radius 1; the lowest
bit is ignored) has 2^26 anchors, of which at most 16 lie within 1 + 1 bits. Larger thresholds use quarters or eighths
with shorter Hamming codes, which have far fewer anchors.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recension.llm.tasks import distribute_library
from recension.plans.groups import SkewAwareGroups
from recension.plans.scratch import stored

TILE_SIZE = 4096

_SAMPLES_PER_TILE_SIDE = 64
_COMPARE_BATCH_SIZE = 256
_MAX_PENDING_EDGES = 1_000_000


def find_hamming_edges(
    fingerprints: DataFrame, max_distance: int, tile_side: int = TILE_SIZE
) -> DataFrame:
    """Return edges (`a`, `b`) that connect distinct `fingerprint` values within `max_distance` bits.

    The edges have the same connected components as the full set of matching pairs. Skewed anchors are split into
    tiles of about `tile_side` homes and visitors to spread the work across tasks. Each task reduces its edges to a
    spanning forest, so a dense cluster does not emit all of its pairs.
    """
    distribute_library(fingerprints.sparkSession)
    assignments = assign_anchors(fingerprints, max_distance).selectExpr(
        "anchor",
        "fingerprint",
        "explode(IF(nearest, array(true, false), array(false))) AS home",
    )
    skewed_anchors = stored(_find_skewed_anchors(fingerprints, max_distance, tile_side))
    grid_rows, grid_cols = (F.greatest(name, F.lit(1)) for name in ("rows", "columns"))
    salt = F.xxhash64("fingerprint")
    is_home = F.col("home")
    fingerprint = F.col("fingerprint")
    tiles = (
        SkewAwareGroups(assignments, ["anchor"])
        .join(assignments, skewed_anchors, "left")
        .withColumn(
            "each",
            F.explode(
                F.sequence(
                    F.lit(0), F.when(is_home, grid_cols).otherwise(grid_rows) - 1
                )
            ),
        )
        .groupBy(
            "anchor",
            F.when(is_home, F.pmod(salt, grid_rows) * grid_cols + F.col("each"))
            .otherwise(F.col("each") * grid_cols + F.pmod(salt, grid_cols))
            .alias("tile"),
        )
        .agg(
            F.collect_list(F.when(is_home, fingerprint)).alias("homes"),
            F.collect_list(F.when(~is_home, fingerprint)).alias("visitors"),
        )
    )
    # Each pair appears at both fingerprints' nearest anchors, so checking home < visitor is sufficient.
    candidate_tiles = tiles.filter("array_min(homes) < array_max(visitors)").select(
        "homes", "visitors"
    )
    return candidate_tiles.mapInArrow(
        partial(_compare_tiles, max_distance=max_distance), "a bigint, b bigint"
    )


def assign_anchors(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return one row per `fingerprint` and `anchor` within two bits of one of its parts, with a `nearest` flag.

    A word's syndrome is the XOR of the positions of its set bits, and codewords have syndrome 0. Flipping the bits
    at positions i and i XOR syndrome therefore yields a codeword, and no other change of up to two bits does.
    """
    if not 0 <= max_distance <= 15:
        raise ValueError("the distance must be from 0 to 15 bits")
    num_parts = next(n for n in (2, 4, 8) if max_distance // n <= 1)
    width = 64 // num_parts
    parity_masks = [
        sum(1 << pos for pos in range(width) if pos >> bit & 1)
        for bit in range(width.bit_length() - 1)
    ]
    syndrome = " | ".join(
        f"shiftleft(bit_count(word & {mask}L) & 1, {bit})"
        for bit, mask in enumerate(parity_masks)
    )
    codeword = (
        "shiftright(word ^ shiftleft(1L, place) ^ shiftleft(1L, place ^ syndrome), 1)"
    )
    return (
        fingerprints.selectExpr(
            "fingerprint", f"explode(sequence(0, {num_parts - 1})) AS part"
        )
        .withColumn(
            "word",
            F.expr(f"shiftright(fingerprint, part * {width}) & {(1 << width) - 1}L"),
        )
        .withColumn("syndrome", F.expr(syndrome))
        .withColumn("place", F.expr(f"explode(sequence(0, {width - 1}))"))
        .filter("place = 0 OR place < (place ^ syndrome)")
        .selectExpr(
            "fingerprint",
            f"{codeword} * {num_parts} + part AS anchor",
            "place = 0 AS nearest",
        )
    )


def _find_skewed_anchors(
    fingerprints: DataFrame, max_distance: int, tile_side: int
) -> DataFrame:
    """Return the anchors that need more than one tile, with the `rows` and `columns` of their tile grid.

    Sizes are estimated from a sample so that the full set of assignments is shuffled only once. Any grid pairs every
    home with every visitor, so estimation error affects tile sizes but not which pairs are found.
    """
    samples_per_side = min(_SAMPLES_PER_TILE_SIDE, tile_side)
    return (
        assign_anchors(
            fingerprints.sample(samples_per_side / tile_side, seed=0), max_distance
        )
        .groupBy("anchor")
        .agg(
            F.ceil(F.count_if("nearest") / samples_per_side).alias("rows"),
            F.ceil(F.count("*") / samples_per_side).alias("columns"),
        )
        .filter("columns > 1")
    )


def _compare_tiles(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    pending_edges, num_pending = [], 0
    for batch in batches:
        for homes, visitors in zip(batch["homes"], batch["visitors"], strict=True):
            for edges in _find_edges(
                homes.values.to_numpy(), visitors.values.to_numpy(), max_distance
            ):
                pending_edges.append(edges)
                num_pending += edges.shape[1]
                if num_pending >= _MAX_PENDING_EDGES:
                    yield _build_spanning_forest(np.hstack(pending_edges))
                    pending_edges, num_pending = [], 0
    if pending_edges:
        yield _build_spanning_forest(np.hstack(pending_edges))


def _find_edges(
    homes: np.ndarray, visitors: np.ndarray, max_distance: int
) -> Iterator[np.ndarray]:
    for start in range(0, len(homes), _COMPARE_BATCH_SIZE):
        chunk = homes[start : start + _COMPARE_BATCH_SIZE]
        home_idx, visitor_idx = np.nonzero(
            np.bitwise_count((chunk[:, None] ^ visitors).view(np.uint64))
            <= max_distance
        )
        edges = np.stack([chunk[home_idx], visitors[visitor_idx]])
        if (is_ascending := edges[0] < edges[1]).any():
            yield edges[:, is_ascending]


def _build_spanning_forest(edges: np.ndarray) -> pa.RecordBatch:
    """Link each node directly to the smallest node in its connected component, using hooking and pointer jumping."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    root = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while (root != root[root]).any():
            root = root[root]
        endpoints = root[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    has_parent = root != np.arange(len(nodes))
    return pa.record_batch({"a": nodes[has_parent], "b": nodes[root[has_parent]]})
