"""Directly addressable codes (Brisaboa, Ladra and Navarro, 2013).

Each value is split into chunks, least significant bits first. Level k stores the k-th chunk of every value that has
one, a continuation bitmap, and a rank directory counting the set bits before each bitmap block. The rank of a value's
continuation bit is its index in the next level, so random access takes a few lookups and decodes no other values.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

WIDTHS = (8, 4, 4, 8, 8)

_BLOCK_WORDS = 8
# Values encoded per batch. A multiple of 8, so that each batch is byte-aligned in both the chunks and the bitmap.
_BATCH_SIZE = 256 * 1024


@dataclass(frozen=True)
class Level:
    """One DAC level: bit-packed `width`-bit chunks, a continuation bitmap in 64-bit words, and its rank directory."""

    width: int
    chunks: np.ndarray
    continues: np.ndarray
    ranks: np.ndarray

    @classmethod
    def of(cls, width: int, values: np.ndarray) -> "Level":
        """Build a level from the lowest `width` bits of each value."""
        chunks_per_byte = 8 // width
        batches = _split_into_batches(values)
        packed = np.zeros(-(-len(values) // chunks_per_byte), np.uint8)
        for batch, target in zip(
            batches,
            _split_into_batches(packed, _BATCH_SIZE // chunks_per_byte),
            strict=True,
        ):
            lanes = _pad_to_matrix(
                batch.astype(np.uint8) & (1 << width) - 1, chunks_per_byte
            )
            for lane in range(chunks_per_byte):
                target |= lanes[:, lane] << lane * width
        bitmap = np.concatenate(
            [np.packbits(batch >= 1 << width, bitorder="little") for batch in batches]
        )
        blocks = _pad_to_matrix(bitmap, 8 * _BLOCK_WORDS).view("<u8")
        popcounts = np.bitwise_count(blocks).sum(axis=1)
        return cls(
            width,
            packed,
            blocks.ravel(),
            (np.cumsum(popcounts) - popcounts).astype("<u4"),
        )

    def chunks_at(self, indices: np.ndarray) -> np.ndarray:
        bit_offsets = indices * self.width
        return (
            self.chunks[bit_offsets >> 3] >> (bit_offsets & 7) & (1 << self.width) - 1
        ).astype(np.uint32)

    def continues_at(self, indices: np.ndarray) -> np.ndarray:
        return (
            self.continues[indices >> 6] >> (indices & 63).astype(np.uint64) & 1
        ).astype(bool)

    def rank(self, indices: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each index."""
        word_indices = indices >> 6
        lower_bits = (
            self.continues[word_indices] & (1 << (indices & 63).astype(np.uint64)) - 1
        )
        rank = self.ranks[word_indices // _BLOCK_WORDS].astype(
            np.int64
        ) + np.bitwise_count(lower_bits)
        for offset in range(1, _BLOCK_WORDS):
            in_block = word_indices % _BLOCK_WORDS >= offset
            rank[in_block] += np.bitwise_count(
                self.continues[word_indices[in_block] - offset]
            )
        return rank

    def unpacked(self, count: int, start: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """Unpack `count` chunks and their continuation bits from index `start`, for sequential reads."""
        chunks_per_byte = 8 // self.width
        stop = start + count
        packed = self.chunks[start // chunks_per_byte : stop // chunks_per_byte + 1]
        lanes = [
            packed >> shift & (1 << self.width) - 1 for shift in range(0, 8, self.width)
        ]
        bits = np.unpackbits(
            self.continues.view(np.uint8)[start // 8 : stop // 8 + 1], bitorder="little"
        )
        return np.column_stack(lanes).ravel()[start % chunks_per_byte :][:count], bits[
            start % 8 :
        ][:count].view(bool)


def encode(values: np.ndarray, widths: Sequence[int] = WIDTHS) -> list[Level]:
    """Encode unsigned integers into levels with the given chunk widths. Empty levels are omitted."""
    if not set(widths) <= {1, 2, 4, 8}:
        raise ValueError("a chunk has 1, 2, 4 or 8 bits")
    levels = []
    for width in widths:
        if not len(values):
            break
        levels.append(Level.of(width, values))
        values = np.concatenate(
            [
                batch[batch >= 1 << width] >> width
                for batch in _split_into_batches(values)
            ]
        )
    if len(values):
        raise ValueError(f"a number has more than {sum(widths)} bits")
    return levels


def decode_at(levels: Sequence[Level], indices: np.ndarray) -> np.ndarray:
    """Decode the values at the given indices."""
    if not len(indices):
        return np.zeros(0, np.uint32)
    level = levels[0]
    values = level.chunks_at(indices)
    has_next = level.continues_at(indices)
    values[has_next] |= (
        decode_at(levels[1:], level.rank(indices[has_next])) << level.width
    )
    return values


def decode(levels: Sequence[Level], count: int, start: int = 0) -> np.ndarray:
    """Decode `count` values from index `start`. Their chunks are contiguous, so each level needs one rank query."""
    if not count:
        return np.zeros(0, np.uint32)
    level = levels[0]
    chunks, has_next = level.unpacked(count, start)
    values = chunks.astype(np.uint32)
    continued = np.flatnonzero(has_next)
    values[continued] |= (
        decode(levels[1:], len(continued), level.rank(np.array([start])).item())
        << level.width
    )
    return values


def _split_into_batches(
    values: np.ndarray, batch_size: int = _BATCH_SIZE
) -> list[np.ndarray]:
    return [
        values[start : start + batch_size]
        for start in range(0, len(values), batch_size)
    ]


def _pad_to_matrix(values: np.ndarray, num_columns: int) -> np.ndarray:
    return np.concatenate(
        [values, np.zeros(-len(values) % num_columns, values.dtype)]
    ).reshape(-1, num_columns)
