"""File format for token ids stored as directly addressable codes (DACs). A training loader needs only NumPy to read it.

Each file is an `array_files` container with these arrays:

    place          the writing task's partition id and the file's index within it; the sort key for files
    doc_ids        the document ids in order, with `has_id` false where the id is null
    bounds         the start offset of each document's tokens, followed by the end offset of the last
    symbols        the token ids by descending frequency; each token is encoded as its index in this list
    widths         the bits per chunk at each level
    chunks_K, continues_K, ranks_K    level K of the codes
"""

from collections.abc import Sequence

import numpy as np

from recension.llm import array_files, dac

_MAGIC = b"TOKDAC01"
_LEVEL_PARTS = ("chunks", "continues", "ranks")


def pack_token_file(
    sort_key: tuple[int, int],
    doc_ids: Sequence[int | None],
    offsets: np.ndarray,
    token_chunks: Sequence[np.ndarray],
    widths: Sequence[int] = dac.WIDTHS,
) -> bytes:
    """Serialize a token file. `token_chunks` are consecutive chunks of the token ids, split at arbitrary points."""
    vocab_size = 1 + max(
        (int(chunk.max(initial=0)) for chunk in token_chunks), default=0
    )
    counts = sum(
        (np.bincount(chunk, minlength=vocab_size) for chunk in token_chunks),
        np.zeros(vocab_size, np.int64),
    )
    ids_by_frequency = np.argsort(-counts, kind="stable")
    token_to_code = np.argsort(ids_by_frequency).astype(np.min_scalar_type(vocab_size))
    levels = dac.encode(_encode_tokens(token_chunks, token_to_code), widths)
    arrays = {
        "place": np.array(sort_key, "<i8"),
        "doc_ids": np.array([doc_id or 0 for doc_id in doc_ids], "<i8"),
        "has_id": np.array([doc_id is not None for doc_id in doc_ids], bool),
        "bounds": offsets.astype("<i8"),
        "symbols": ids_by_frequency[: np.count_nonzero(counts)].astype("<u4"),
        "widths": np.array([level.width for level in levels], np.uint8),
    }
    arrays |= {
        f"{part}_{k}": getattr(level, part)
        for k, level in enumerate(levels)
        for part in _LEVEL_PARTS
    }
    return array_files.pack_arrays(_MAGIC, arrays)


def _encode_tokens(
    token_chunks: Sequence[np.ndarray], token_to_code: np.ndarray
) -> np.ndarray:
    """Map all chunks to a single array of codes, filled in place to avoid holding a second copy in memory."""
    codes = np.empty(sum(map(len, token_chunks)), token_to_code.dtype)
    start = 0
    for chunk in token_chunks:
        codes[start : start + len(chunk)] = token_to_code[chunk]
        start += len(chunk)
    return codes


class TokenFile:
    """Zero-copy reader for a token file. Positions are relative to the file's first token."""

    def __init__(self, buffer):
        arrays = array_files.unpack_arrays(_MAGIC, buffer)
        self.place = tuple(arrays["place"].tolist())
        self.doc_ids = np.ma.masked_array(arrays["doc_ids"], ~arrays["has_id"])
        self.bounds = arrays["bounds"]
        self._symbols = arrays["symbols"]
        self._levels = [
            dac.Level(width, *(arrays[f"{part}_{k}"] for part in _LEVEL_PARTS))
            for k, width in enumerate(arrays["widths"].tolist())
        ]

    @classmethod
    def open(cls, path: str) -> "TokenFile":
        """Memory-map a local file, so only the pages that are accessed get loaded."""
        return cls(np.memmap(path, np.uint8, "r"))

    def __len__(self) -> int:
        return int(self.bounds[-1])

    def take(self, positions: Sequence[int] | np.ndarray) -> np.ndarray:
        """Return the token ids at the given positions, in constant time per position."""
        positions = np.asarray(positions, np.int64)
        if len(positions) and not 0 <= positions.min() <= positions.max() < len(self):
            raise IndexError(f"the file has {len(self)} tokens")
        return self._symbols[dac.decode_at(self._levels, positions)]

    def tokens(self, start: int = 0, stop: int | None = None) -> np.ndarray:
        """Return the token ids in `[start, stop)`, or all of them by default. Only that range is decoded."""
        stop = len(self) if stop is None else stop
        if not 0 <= start <= stop <= len(self):
            raise IndexError(f"the file has {len(self)} tokens")
        return self._symbols[dac.decode(self._levels, stop - start, start)]
