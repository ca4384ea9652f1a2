"""Word-to-token-id lookup using a minimal acyclic finite-state transducer (Mihov and Maurel, 2001).

Each arc consumes one byte and emits the longest common prefix of the remaining ids of all words
reachable through it. Once outputs are pushed towards the start state, equivalent states are merged,
so words share both prefixes and suffixes. The compiled form is a single array of 32-bit integers
that needs no deserialisation, so all workers on a machine share one memory-mapped copy.
"""

from collections.abc import Mapping, Sequence
from itertools import chain, groupby
from os.path import commonprefix

import numpy as np
import pyarrow as pa

from tillbook.llm.arrays import (
    find_sorted,
    flatten_strings,
    unflatten_lists,
    lengths_to_offsets,
    concat_ranges,
    stable_argsort,
)

# End-of-word label, appended after a word's last byte.
_END_LABEL = 256
_NUM_LABELS = 257


def compile_lexicon(word_to_ids: Mapping[bytes, Sequence[int]]) -> bytes:
    """Compile a word-to-ids mapping into a serialised transducer.

    The layout is: start state, arc count, arc keys, arc targets, output offsets, outputs.
    """
    states: dict[tuple, int] = {(): 0}

    def build_state(
        entries: list[tuple[bytes, tuple]], depth: int, n_emitted: int
    ) -> int:
        arcs = []
        for byte, group in groupby(entries, lambda entry: entry[0][depth : depth + 1]):
            child_entries = list(group)
            common_ids = (
                commonprefix([ids for _, ids in child_entries])
                if len(child_entries) > 1
                else child_entries[0][1]
            )
            target = (
                build_state(child_entries, depth + 1, len(common_ids)) if byte else 0
            )
            arcs.append(
                (byte[0] if byte else _END_LABEL, target, common_ids[n_emitted:])
            )
        return states.setdefault(tuple(sorted(arcs)), len(states))

    start_state = build_state(
        sorted((word, tuple(ids)) for word, ids in word_to_ids.items()), 0, 0
    )
    keys = [
        state * _NUM_LABELS + label
        for arcs, state in states.items()
        for label, _, _ in arcs
    ]
    targets = [target for arcs in states for _, target, _ in arcs]
    outputs = [output for arcs in states for _, _, output in arcs]
    offsets = lengths_to_offsets([len(output) for output in outputs]).tolist()
    return np.fromiter(
        chain([start_state, len(keys)], keys, targets, offsets, *outputs), "<i4"
    ).tobytes()


class Lexicon:
    """A compiled lexicon, memory-mapped from a local file."""

    def __init__(self, path: str):
        buffer = np.asarray(np.memmap(path, "<i4", mode="r"))
        self._start, self.n_arcs = buffer[:2].tolist()
        section_offsets = np.cumsum([self.n_arcs, self.n_arcs, self.n_arcs + 1])
        self._keys, self._targets, self._offsets, self._outputs = np.split(
            buffer[2:], section_offsets
        )

    def look_up(self, words: pa.Array) -> tuple[np.ndarray, pa.Array]:
        """Return a mask of the words found in the lexicon, and the token ids of those words.

        The traversal is vectorised: each iteration advances all remaining words by one arc.
        """
        data, offsets = flatten_strings(words)
        labels = np.insert(data.astype(np.int32), offsets[1:], _END_LABEL)
        word_idx = np.arange(len(words))
        pos = offsets[:-1] + word_idx
        state = np.full(len(words), self._start, np.int32)
        found = np.zeros(len(words), bool)
        traversed = [(word_idx[:0], word_idx[:0])]
        while len(word_idx):
            arc_idx = find_sorted(self._keys, state * _NUM_LABELS + labels[pos])
            word_idx = word_idx[arc_idx >= 0]
            pos = pos[arc_idx >= 0]
            arc_idx = arc_idx[arc_idx >= 0]
            traversed.append((word_idx, arc_idx))
            active = labels[pos] != _END_LABEL
            found[word_idx[~active]] = True
            word_idx = word_idx[active]
            pos = pos[active] + 1
            state = self._targets[arc_idx[active]]

        word_idx, arc_idx = map(np.concatenate, zip(*traversed, strict=True))
        output_lengths = self._offsets[arc_idx + 1] - self._offsets[arc_idx]
        emitting_idx = np.flatnonzero(found[word_idx] & (output_lengths > 0))
        emitting_idx = emitting_idx[stable_argsort(word_idx[emitting_idx])]
        ids = self._outputs[
            concat_ranges(
                self._offsets[arc_idx[emitting_idx]], output_lengths[emitting_idx]
            )
        ]
        lengths = np.bincount(
            word_idx[emitting_idx], output_lengths[emitting_idx], len(words)
        ).astype(np.int64)
        return found, unflatten_lists(ids, lengths[found])
