"""Byte-level BPE vocabulary and merge rules, with an exact implementation of the merge algorithm.

Each word starts as a sequence of byte tokens. The lowest-ranked adjacent pair (leftmost on ties) is merged
repeatedly until no merge rule applies.
"""

import heapq
import json

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from recension.llm.texts import (
    unflatten_bytes,
    unflatten_lists,
    flatten_bytes,
    flatten_lists,
)

SHORT_WORD_BYTES = 64

# Vocabulary files map these bytes to the same code points, and all other bytes to consecutive ones from U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_CHAR_TO_BYTE = {chr(byte): byte for byte in _PRINTABLE_BYTES} | {
    chr(0x100 + index): byte
    for index, byte in enumerate(sorted(set(range(256)) - set(_PRINTABLE_BYTES)))
}


class ByteVocabulary:
    """Vocabulary parsed from `tokenizers` JSON. Settings that cannot be reproduced exactly are rejected."""

    def __init__(self, tokenizer_json: str | bytes):
        config = json.loads(tokenizer_json)
        _check_supported(config)
        vocab = config["model"]["vocab"]
        added_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        self.special_tokens = {
            content.encode(): token_id for content, token_id in added_tokens.items()
        }

        id_to_bytes = {
            token_id: _token_to_bytes(token)
            for token, token_id in (*vocab.items(), *added_tokens.items())
        }
        # Append an empty token as the placeholder for unknown ids.
        self._bytes = pa.array(
            [
                id_to_bytes.get(token_id, b"")
                for token_id in range(max(id_to_bytes) + 2)
            ],
            pa.binary(),
        )
        self._byte_ids = np.array(
            [vocab[char] for char in sorted(_CHAR_TO_BYTE, key=_CHAR_TO_BYTE.get)],
            np.int32,
        )

        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in config["model"]["merges"]
        ]
        self._no_rank = len(merges)
        self._merged = np.array(
            [vocab[left + right] for left, right in merges], np.int32
        )
        self._rank_of = {
            vocab[left] << 32 | vocab[right]: rank
            for rank, (left, right) in enumerate(merges)
        }
        self._pairs = np.array([*sorted(self._rank_of), np.iinfo(np.int64).max])
        self._ranks = np.array(
            [self._rank_of.get(pair, self._no_rank) for pair in self._pairs.tolist()],
            np.int32,
        )
        self._byte_ranks = self._ranks_of(
            self._byte_ids[:, None], self._byte_ids[None, :]
        )

    def merge(self, words: pa.Array) -> pa.ListArray:
        """Return token ids for non-empty words. Short words are vectorized; long words each take O(n log n)."""
        is_long = pc.binary_length(words).to_numpy() > SHORT_WORD_BYTES
        short_ids = self._merge_short(words.filter(~is_long))
        long_ids = pa.array(
            [self._merge_long(word) for word in words.filter(is_long).to_pylist()],
            short_ids.type,
        )
        indices = np.concatenate([np.flatnonzero(~is_long), np.flatnonzero(is_long)])
        return pa.concat_arrays([short_ids, long_ids]).take(np.argsort(indices))

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of ids to text. Unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD."""
        ids, offsets = flatten_lists(id_lists)
        unk_id = len(self._bytes) - 1
        data, token_offsets = flatten_bytes(
            self._bytes.take(np.where((ids >= 0) & (ids < unk_id), ids, unk_id))
        )
        texts = unflatten_bytes(data, token_offsets[offsets])
        try:
            return texts.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array(
                [text.decode(errors="replace") for text in texts.to_pylist()],
                pa.string(),
            )

    def _merge_short(self, words: pa.Array) -> pa.ListArray:
        """Apply one merge per word per pass until none remain. `ranks[i]` is the merge rank of tokens i and i + 1."""
        data, offsets = flatten_bytes(words)
        ids = self._byte_ids[data]
        ranks = self._byte_ranks[data, np.roll(data, -1)]
        ranks[offsets[1:] - 1] = self._no_rank
        while len(ids):
            best = np.minimum.reduceat(
                ranks.astype(np.int64) << 32 | np.arange(len(ranks)), offsets[:-1]
            )
            has_merge = best >> 32 < self._no_rank
            if not has_merge.any():
                break
            pos = best[has_merge] & 0xFFFFFFFF
            ids[pos], ranks[pos] = self._merged[ranks[pos]], self._no_rank
            ids = np.delete(ids, pos + 1)
            ranks = np.delete(ranks, pos + 1)
            pos -= np.arange(len(pos))
            offsets[1:] -= np.cumsum(has_merge)
            changed = np.concatenate(
                [
                    pos[pos > offsets[:-1][has_merge]] - 1,
                    pos[pos + 1 < offsets[1:][has_merge]],
                ]
            )
            ranks[changed] = self._ranks_of(ids[changed], ids[changed + 1])
        return unflatten_lists(ids, offsets)

    def _ranks_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left.astype(np.int64) << 32 | right
        indices = np.searchsorted(self._pairs, pairs)
        return np.where(
            self._pairs[indices] == pairs, self._ranks[indices], self._no_rank
        )

    def _merge_long(self, word: bytes) -> list[int]:
        """Merge using a heap of candidate pairs over a linked list of tokens. Removed tokens and sentinels are -1."""
        ids = [-1, *self._byte_ids[np.frombuffer(word, np.uint8)].tolist(), -1]
        prev_pos = list(range(-1, len(ids) - 1))
        next_pos = list(range(1, len(ids) + 1))

        def get_rank(pos: int) -> int | None:
            return self._rank_of.get(ids[pos] << 32 | ids[next_pos[pos]])

        heap = sorted(
            rank << 32 | pos
            for pos in range(1, len(word))
            if (rank := get_rank(pos)) is not None
        )
        while heap:
            rank, pos = divmod(heapq.heappop(heap), 1 << 32)
            if get_rank(pos) != rank:
                continue
            removed_pos = next_pos[pos]
            ids[pos], ids[removed_pos] = int(self._merged[rank]), -1
            next_pos[pos], prev_pos[next_pos[removed_pos]] = next_pos[removed_pos], pos
            for pair_pos in (prev_pos[pos], pos):
                if (rank := get_rank(pair_pos)) is not None:
                    heapq.heappush(heap, rank << 32 | pair_pos)
        return [token_id for token_id in ids if token_id >= 0]


def _token_to_bytes(token: str) -> bytes:
    return (
        bytes(map(_CHAR_TO_BYTE.get, token))
        if _CHAR_TO_BYTE.keys() >= set(token)
        else token.encode()
    )


def _check_supported(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    decoder = config["decoder"] or {}
    unsupported = [
        (model["type"], pre_tokenizer.get("type"), decoder.get("type"))
        != ("BPE", "ByteLevel", "ByteLevel"),
        config["normalizer"]
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True),
        *(
            model.get(name)
            for name in (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            )
        ),
        *(
            token[name]
            for token in config["added_tokens"]
            for name in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if any(unsupported):
        raise ValueError(
            "only plain byte-level BPE is supported: no normalizer, prefix space, dropout or affixes"
        )
