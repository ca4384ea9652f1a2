"""Blockwise suffix sorting with a difference cover, based on Kärkkäinen, "Fast BWT in Small Space" (2007).

The sample of suffixes that start in the cover, about a seventh of the total, is ranked once. For any
two suffixes, some shift of less than one period moves both into the cover. If their first ``PERIOD``
bytes are equal, two sample ranks therefore break the tie, however long their common prefix is. This
lets the suffix array be produced one bucket at a time, without ever being fully materialized.
"""

from collections.abc import Iterator

import numpy as np

from tillbook.llm.arrays import (
    changes,
    stable_argsort,
    string_change_mask,
    sliding_window_values,
)

# A difference cover: every residue modulo the period is the difference of two of these values.
PERIOD = 64
DIFFERENCE_COVER = (0, 1, 2, 5, 14, 16, 34, 42, 59)

SUFFIXES_PER_BUCKET = 1 << 16

_IN_COVER = np.isin(
    (np.arange(PERIOD)[:, None] + np.arange(PERIOD)) % PERIOD, DIFFERENCE_COVER
)
# For each pair of residues, the smallest shift that moves both into the cover.
_COVER_SHIFT = (_IN_COVER[:, None, :] & _IN_COVER[None, :, :]).argmax(axis=2)
# For each residue in the cover, its index in DIFFERENCE_COVER.
_COVER_INDEX = np.cumsum(_IN_COVER[0]) - 1


def _sample_index(positions: np.ndarray) -> np.ndarray:
    return (
        positions // PERIOD * len(DIFFERENCE_COVER)
        + _COVER_INDEX[positions & (PERIOD - 1)]
    )


def _in_multi_item_run(run_starts: np.ndarray) -> np.ndarray:
    """Return a mask of the items in runs longer than one, given a mask of run starts."""
    return ~(run_starts & np.append(run_starts[1:], True))


class SuffixSorter:
    """Sorts the suffixes of one text, storing only the text and the ranks of the cover sample."""

    def __init__(self, text: np.ndarray):
        self._length = len(text)
        padded = np.concatenate([text, np.zeros(PERIOD, np.uint8)])
        self._heads = sliding_window_values(padded, ">u8")
        self._periods = sliding_window_values(padded, f"S{PERIOD}")
        self._ranks = self._rank_sample()

    def _by_first_period(self, suffixes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sort suffixes by their first ``PERIOD`` bytes, and return them with a mask of where each run of ties starts."""
        heads = self._heads[suffixes].astype(np.uint64)
        order = np.argsort(heads)
        suffixes = suffixes[order]
        head_starts = changes(heads[order])
        prefixes = self._periods[suffixes]
        run_ids = np.cumsum(head_starts)
        run_starts = string_change_mask(prefixes)
        unsorted = np.flatnonzero(np.bincount(run_ids[run_starts])[run_ids] > 1)
        order = unsorted[np.argsort(prefixes[unsorted], kind="stable")]
        suffixes[unsorted], run_starts[unsorted] = suffixes[order], string_change_mask(
            prefixes[order]
        )
        return suffixes, run_starts

    def _rank_sample(self) -> np.ndarray:
        """Rank the sample suffixes by prefix doubling.

        Positions past the end of the text get decreasing negative ranks, so that a shorter suffix
        sorts before a longer one that continues with zero bytes.
        """
        positions = (
            np.arange(0, self._length + PERIOD, PERIOD)[:, None] + DIFFERENCE_COVER
        ).ravel()
        ranks = -1 - np.arange(len(positions))
        ordered, run_starts = self._by_first_period(positions[positions < self._length])
        samples = _sample_index(ordered)
        indices = np.arange(len(ordered))
        offset = len(DIFFERENCE_COVER)
        while len(samples):
            ranks[samples] = np.maximum.accumulate(indices * run_starts)
            tied = _in_multi_item_run(run_starts)
            samples = samples[tied]
            indices = indices[tied]
            run_ids = np.cumsum(run_starts[tied])
            next_samples = samples + offset
            next_ranks = np.where(
                next_samples < len(ranks),
                ranks.take(next_samples, mode="clip"),
                -1 - next_samples,
            )
            next_ranks -= next_ranks.min(initial=0)
            keys = run_ids * (next_ranks.max(initial=0) + 1) + next_ranks
            order = stable_argsort(keys)
            samples = samples[order]
            run_starts = changes(keys[order])
            offset = 2 * offset
        return ranks

    def _break_tie(self, suffixes: np.ndarray, others: np.ndarray) -> np.ndarray:
        """Compare suffixes whose first ``PERIOD`` bytes are equal, returning -1, 0 or 1 for each pair."""
        shift = _COVER_SHIFT[suffixes & (PERIOD - 1), others & (PERIOD - 1)]
        return np.sign(
            self._ranks[_sample_index(suffixes + shift)]
            - self._ranks[_sample_index(others + shift)]
        )

    def _sort_bucket(
        self, suffixes: np.ndarray, rng: np.random.Generator
    ) -> np.ndarray:
        """Sort by the first ``PERIOD`` bytes, then quicksort all runs of ties at once using the sample ranks."""
        suffixes, run_starts = self._by_first_period(suffixes)
        indices = np.arange(len(suffixes))
        while (tied := _in_multi_item_run(run_starts)).any():
            indices = indices[tied]
            run_starts = run_starts[tied]
            tied_suffixes = suffixes[indices]
            run_ids = np.cumsum(run_starts) - 1
            run_offsets = np.flatnonzero(run_starts)
            pivots = tied_suffixes[
                run_offsets
                + rng.integers(1 << 62) % np.diff(run_offsets, append=len(indices))
            ]
            keys = 3 * run_ids + 1 + self._break_tie(tied_suffixes, pivots[run_ids])
            order = np.argsort(keys, kind="stable")
            suffixes[indices], run_starts = tied_suffixes[order], changes(keys[order])
        return suffixes

    def _split(
        self, suffixes: np.ndarray, max_size: int, rng: np.random.Generator
    ) -> list[np.ndarray]:
        """Range-partition suffixes into buckets, using splitters sampled from among them."""
        heads = self._heads[suffixes].astype(np.uint64)
        if heads.min() < heads.max():
            splitters = np.sort(rng.choice(heads, 2 * len(suffixes) // max_size))
            bucket_ids = np.searchsorted(splitters[splitters < heads.max()], heads) + (
                heads == heads.max()
            )
        else:
            splitter = rng.choice(suffixes, 1)
            chunks = np.array_split(suffixes, len(suffixes) // max_size)
            bucket_ids = np.concatenate(
                [self._follows(chunk, splitter) for chunk in chunks]
            )
        return np.split(
            suffixes[stable_argsort(bucket_ids)],
            np.cumsum(np.bincount(bucket_ids))[:-1],
        )

    def _follows(self, suffixes: np.ndarray, splitter: np.ndarray) -> np.ndarray:
        prefixes = self._periods[suffixes]
        splitter_prefix = self._periods[splitter]
        return np.where(
            prefixes == splitter_prefix,
            self._break_tie(suffixes, splitter) > 0,
            prefixes > splitter_prefix,
        )

    def buckets(
        self, suffixes: np.ndarray, max_size: int = SUFFIXES_PER_BUCKET
    ) -> Iterator[np.ndarray]:
        """Yield the given suffix positions in lexicographic order, in buckets of at most ``max_size``."""
        rng, stack = np.random.default_rng(0), [suffixes]
        while stack:
            bucket = stack.pop()
            if len(bucket) > max_size:
                stack += reversed(self._split(bucket, max_size, rng))
            elif len(bucket):
                yield self._sort_bucket(bucket, rng)
