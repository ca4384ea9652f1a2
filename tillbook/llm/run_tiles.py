"""Split texts into tiles for each band of periods, and find periodic repetition within a tile.

Word ``i`` *matches* at period ``q`` if it equals word ``i + q``. A run is a long interval of such
matches, so if boundaries are spaced closely enough, every run has a match at a boundary. A forward
and a backward Z-function from that boundary then give the extent of the matches for all periods in
the band at once (Main and Lorentz, 1984).
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd

from tillbook.llm.arrays import (
    changes,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    stable_argsort,
)

# Maximum width of the word n-grams used to rule out regions without repetition.
_NGRAM_WIDTH = 4
_NO_OCCURRENCE = np.iinfo(np.int64).max
_WORD_SENTINEL = -1


class PeriodBand(NamedTuple):
    """The periods in ``[least, 2 * least)``. Runs with these periods have at least ``stride`` matches."""

    least: int
    stride: int

    @property
    def limit(self) -> int:
        return 2 * self.least


class Tiles(NamedTuple):
    """Tiles as word offsets within a block: the range of boundaries, and the range of words including overlap."""

    text: np.ndarray
    first_boundary: np.ndarray
    core_end: np.ndarray
    first_word: np.ndarray
    end: np.ndarray


class Tiling:
    """Splits a block of texts, given as concatenated word codes, into tiles.

    Within a run, every n-gram recurs within one period. Regions where this does not hold get no tiles,
    so ordinary prose is skipped. N-grams are compared exactly, so a text's tiles do not depend on
    the other texts in its block.
    """

    def __init__(self, codes: np.ndarray, n_words: np.ndarray, min_stride: int):
        self._n_words = n_words
        self._offsets = lengths_to_offsets(n_words)
        ngrams, self._width = codes.astype(np.int64), 1
        while 2 * self._width <= min(_NGRAM_WIDTH, min_stride):
            half_codes = pd.factorize(ngrams)[0] if self._width > 1 else ngrams
            ngrams = half_codes * len(half_codes) + np.roll(half_codes, -self._width)
            self._width = 2 * self._width
        order = stable_argsort(ngrams)
        has_next = ~changes(ngrams[order])[1:]
        positions = order[:-1][has_next]
        next_positions = order[1:][has_next]
        in_same_text = (
            next_positions + self._width
            <= np.repeat(self._offsets[1:], n_words)[positions]
        )
        self._gaps = np.full(len(codes), _NO_OCCURRENCE)
        self._gaps[positions[in_same_text]] = (next_positions - positions)[in_same_text]

    def tiles(self, band: PeriodBand, tile_words: int) -> Tiles:
        edges = np.flatnonzero(
            np.diff(self._gaps < band.limit, prepend=False, append=False)
        )
        starts = edges[::2]
        ends = edges[1::2] + self._width - 1
        text_ids = np.searchsorted(self._offsets, starts, "right") - 1
        is_long_enough = (ends - starts >= band.stride) & (
            self._n_words[text_ids] >= band.stride + band.least
        )
        starts = starts[is_long_enough]
        ends = ends[is_long_enough]
        text_ids = text_ids[is_long_enough]

        core_size = max(tile_words // band.stride, 1) * band.stride
        n_tiles = (ends - starts - band.stride) // core_size + 1
        region_ids = lengths_to_segment_ids(n_tiles)
        first_word = starts[region_ids] + core_size * concat_ranges(0, n_tiles)
        core_end = np.minimum(first_word + core_size, ends[region_ids])
        end = np.minimum(core_end + band.stride, ends[region_ids]) + band.limit
        end = np.minimum(end, self._offsets[text_ids[region_ids] + 1])
        return Tiles(
            text_ids[region_ids],
            first_word + band.stride - 1,
            np.minimum(core_end, end),
            first_word,
            end,
        )


def z_function(words: list[int], shift_limit: int) -> dict[int, int]:
    """Map each shift in ``[1, shift_limit)`` to the common prefix length of ``words`` and ``words[shift:]``, if nonzero."""
    lengths, left, right = {}, 0, 0
    for shift in [
        shift for shift, word in enumerate(words[1:shift_limit], 1) if word == words[0]
    ]:
        length = min(lengths[shift - left], right - shift) if shift < right else 1
        while shift + length < len(words) and words[length] == words[shift + length]:
            length += 1
        lengths[shift] = length
        if shift + length > right:
            left, right = shift, shift + length
    return lengths


def _primitive_periods(z_values: dict[int, int]) -> Iterator[int]:
    """Yield the Z-function shifts whose prefix is primitive, i.e. not an exact repetition of a shorter one."""
    periods = iter(z_values)
    min_period = next(periods, None)
    for shift in z_values:
        while min_period + z_values[min_period] < shift:
            min_period = next(periods)
        if min_period == shift or shift % min_period:
            yield shift


def _fragments_at_boundary(
    words: list[int], boundary: int, band: PeriodBand
) -> Iterator[tuple[int, int, int]]:
    forward_z = z_function(
        words[boundary : boundary + band.limit + band.stride], band.limit
    )
    periods = [
        period for period in _primitive_periods(forward_z) if period >= band.least
    ]
    if not periods:
        return
    reversed_words = words[boundary - band.stride + 1 : boundary + periods[-1] + 1][
        ::-1
    ]
    boundary_index = band.stride + 1 + periods[-1]
    backward_z = z_function(
        [*reversed_words[-band.stride :], _WORD_SENTINEL, *reversed_words],
        boundary_index,
    )
    for period in periods:
        start = boundary + 1 - backward_z[boundary_index - period]
        end = boundary + forward_z[period]
        if end - start >= band.stride:
            yield period, start, end


def find_fragments(
    words: list[int], boundaries: range, band: PeriodBand
) -> Iterator[tuple[int, int, int]]:
    """Yield ``period, start, end`` for each interval of matches in a tile that may be part of a run."""
    open_intervals = {}
    for boundary in boundaries:
        for period, start, end in _fragments_at_boundary(words, boundary, band):
            open_start, open_end = open_intervals.get(period, (start, end))
            if open_end < start:
                yield period, open_start, open_end
                open_start = start
            open_intervals[period] = open_start, end
    yield from ((period, *interval) for period, interval in open_intervals.items())
