"""A word-to-token-ID lexicon, stored as a minimal acyclic subsequential transducer (Mihov and Maurel, 2001).

A word's bytes plus an end marker define a path, and the outputs along that path are its token IDs. Each ID is emitted
as soon as the input prefix determines it. Equivalent states are then merged, so words share suffixes as well as
prefixes. The transducer is stored as four flat arrays that are searched in place in a memory-mapped file.
"""

from collections.abc import Mapping, Sequence
from itertools import chain, groupby
from os.path import commonprefix

import numpy as np
import pyarrow as pa

from recension.llm import array_files
from recension.llm.texts import (
    lengths_to_offsets,
    concat_lists,
    unflatten_lists,
    flatten_bytes,
)

_MAGIC = b"LEXFST01"
_END_LABEL = 256
_NUM_LABELS = 257

_Arc = tuple[int, tuple[int, ...], int]


def compile_lexicon(entries: Mapping[bytes, Sequence[int]]) -> bytes:
    """Compile entries into the bytes of a lexicon file. Recurses once per byte of a word, so words must be short."""
    states: dict[tuple[_Arc, ...], int] = {(): 0}

    def build_state(
        words: list[tuple[bytes, tuple[int, ...]]], depth: int, num_emitted: int
    ) -> int:
        """Return the state for sorted words that share `depth` leading bytes and have emitted `num_emitted` IDs."""
        arcs = []
        for label, group in groupby(
            words, key=lambda entry: entry[0][depth : depth + 1]
        ):
            group = list(group)
            output = tuple(commonprefix([ids[num_emitted:] for _, ids in group]))
            target = (
                build_state(group, depth + 1, num_emitted + len(output)) if label else 0
            )
            arcs.append((label[0] if label else _END_LABEL, output, target))
        return states.setdefault(tuple(sorted(arcs)), len(states))

    root = build_state(
        sorted((word, tuple(ids)) for word, ids in entries.items()), 0, 0
    )
    arcs = [
        (state * _NUM_LABELS + label, output, target)
        for state_arcs, state in states.items()
        for label, output, target in state_arcs
    ]
    arrays = {
        "root": np.array([root], "<i8"),
        "keys": np.array([key for key, _, _ in arcs], "<i8"),
        "targets": np.array([target for _, _, target in arcs], "<i4"),
        "output_bounds": lengths_to_offsets(
            [len(output) for _, output, _ in arcs]
        ).astype("<i4"),
        "outputs": np.fromiter(
            chain.from_iterable(output for _, output, _ in arcs), "<i4"
        ),
    }
    return array_files.pack_arrays(_MAGIC, arrays)


class Lexicon:
    """A compiled lexicon backed by any buffer. Arcs are sorted by state and label."""

    def __init__(self, buffer):
        arrays = array_files.unpack_arrays(_MAGIC, buffer)
        self._root = int(arrays["root"][0])
        self._keys = arrays["keys"]
        self._targets = arrays["targets"]
        self._outputs = unflatten_lists(arrays["outputs"], arrays["output_bounds"])

    @property
    def state_count(self) -> int:
        return self._root + 1

    def look_up(self, words: pa.Array) -> tuple[np.ndarray, pa.ListArray]:
        """Return the indices and token IDs of the words found. Traversal is vectorized, one byte per step."""
        data, offsets = flatten_bytes(words)
        labels = np.insert(data.astype(np.int64), offsets[1:], _END_LABEL)
        active = np.arange(len(words) if len(self._keys) else 0)
        pos = offsets[active] + active
        state = np.full(len(active), self._root)
        found = np.zeros(len(words), bool)
        word_indices = [active[:0]]
        arcs = [active[:0]]
        while len(active):
            key = state * _NUM_LABELS + labels[pos]
            arc = np.minimum(np.searchsorted(self._keys, key), len(self._keys) - 1)
            has_arc = self._keys[arc] == key
            at_end = labels[pos] == _END_LABEL
            word_indices.append(active)
            arcs.append(arc)
            found[active[has_arc & at_end]] = True
            can_advance = has_arc & ~at_end
            active = active[can_advance]
            pos = pos[can_advance] + 1
            state = self._targets[arc[can_advance]].astype(np.int64)

        word_indices = np.concatenate(word_indices)
        arcs = np.concatenate(arcs)
        word_indices, arcs = (
            word_indices[found[word_indices]],
            arcs[found[word_indices]],
        )
        outputs = self._outputs.take(arcs[np.argsort(word_indices, kind="stable")])
        return np.flatnonzero(found), concat_lists(
            outputs, lengths_to_offsets(np.diff(offsets)[found] + 1)
        )
