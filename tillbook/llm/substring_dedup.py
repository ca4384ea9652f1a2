"""Exact substring deduplication: remove long byte strings that occur more than once, using suffix arrays.

Only suffixes that share their first ``min_bytes`` bytes, their *window*, need to be co-located. Suffixes
are therefore partitioned into shards by their window's *anchor* (minimizer), the smallest hash of a short
substring within it. Adjacent suffixes usually share an anchor and are shuffled as one *piece* of text, which
keeps the shuffle to a few times the corpus size. Each shard is sorted blockwise with a difference cover
(``suffix_sort``), and adjacent suffixes in that order with equal windows are the duplicates.

Shard sizes are computed before the shuffle to detect skew. A shard oversized by a very common passage is
spread over many tasks, and its pieces are repartitioned by longer anchors, and finally by the whole window.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import chain, repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    ceil,
    coalesce,
    col,
    collect_set,
    expr,
    get,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    regexp_extract,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
    zip_with,
)

from tillbook.llm.arrays import (
    BLOCK_BYTES,
    unflatten_strings,
    changes,
    distinct,
    flatten_strings,
    splitmix64,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    string_change_mask,
    sliding_window_values,
)
from tillbook.llm.cells import (
    CELL_SCHEMA,
    Columns,
    ColumnBatch,
    map_text_blocks,
    reduce_cells,
)
from tillbook.llm.corpus import (
    DOCUMENT_KEY,
    ShuffleCleanupStaging,
    join_on_document_key,
    document_key_columns,
    num_partitions_for,
    materialize_result,
    total,
    text_or_empty,
    with_row_struct,
)
from tillbook.llm.routes import Route
from tillbook.llm.suffix_sort import SuffixSorter
from tillbook.operators.rows import let, make_struct

MIN_BYTES = 200
SHARD_BYTES = 4 << 20

# A row with a null text is a repeated span. A row with a text is a piece that still has to be searched.
_SPANS_SCHEMA = "id_key long, text_key long, start long, end long, text binary"

# Anchor length in each partitioning round, as a percentage of the window. Later rounds use the whole window.
_ANCHOR_PERCENTS = (16, 64, 92)
# A shard is oversized if it exceeds this multiple of its expected size.
_SHARD_OVERFLOW_FACTOR = 3
# Number of windows hashed at a time, chosen so that the working set fits in the CPU cache.
_WINDOWS_PER_CHUNK = 1 << 15
_PIECES_PER_BATCH = 1 << 17
# Target size of a lane (salt bucket): the bytes a task handles at a time when it only forwards pieces.
_LANE_BYTES = 2 * BLOCK_BYTES
_HASH_BASE = 0x9E3779B97F4A7C15


class _Pieces(NamedTuple):
    """Runs of consecutive suffixes, each with its document key, start offset, byte length and anchor."""

    id_key: np.ndarray
    text_key: np.ndarray
    start: np.ndarray
    length: np.ndarray
    anchor: np.ndarray


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


@dataclass(frozen=True)
class _SuffixPartitioner:
    """Partitions suffixes into shards for one round. Equal windows always map to the same shard."""

    window: int
    anchor: int
    n_shards: int
    seed: int

    def _anchors(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the window positions at which the anchor changes, and the anchor at each."""
        chunk_bytes = _WINDOWS_PER_CHUNK + self.window - 1
        powers = _powers(_HASH_BASE, chunk_bytes)
        inverse_powers = _powers(pow(_HASH_BASE, -1, 2**64), chunk_bytes)
        positions, anchors = [], []
        for chunk_start in range(0, len(data) - self.window + 1, _WINDOWS_PER_CHUNK):
            chunk = data[chunk_start : chunk_start + chunk_bytes]
            sums = np.zeros(len(chunk) + 1, np.uint64)
            np.cumsum(chunk * powers[: len(chunk)], out=sums[1:])
            hashes = (sums[self.anchor :] - sums[: -self.anchor]) * inverse_powers[
                : len(sums) - self.anchor
            ]
            min_hashes = _sliding_minimum(
                splitmix64(hashes + self.seed), self.window - self.anchor + 1
            )
            changed = np.flatnonzero(changes(min_hashes))
            positions.append(chunk_start + changed)
            anchors.append(min_hashes[changed])
        changed = changes(np.concatenate(anchors))
        return np.concatenate(positions)[changed], np.concatenate(anchors)[changed]

    def _runs(self, data: np.ndarray, offsets: np.ndarray) -> Columns:
        """Return the text index, start, byte length and anchor of each run of a text's windows that share an anchor."""
        positions, anchors = self._anchors(data)
        ends = np.maximum(offsets[1:] - self.window + 1, offsets[:-1])
        bounds = distinct(np.concatenate([positions, offsets, ends]))[0]
        text_idx = np.searchsorted(offsets, bounds[:-1], "right") - 1
        n_windows = np.diff(bounds) * (bounds[:-1] < ends[text_idx])
        # Only periodic text keeps an anchor for longer than a window; such runs are split into equal parts.
        n_parts = -(-n_windows // self.window)
        run_idx = lengths_to_segment_ids(n_parts)
        part_offset = concat_ranges(0, n_parts) * self.window
        length = (
            np.minimum(n_windows[run_idx] - part_offset, self.window) + self.window - 1
        )
        starts = bounds[run_idx] + part_offset
        return (
            text_idx[run_idx],
            starts,
            length,
            splitmix64(anchors[np.searchsorted(positions, starts, "right") - 1]),
        )

    def cut(
        self, rows: pa.RecordBatch
    ) -> Iterator[tuple[_Pieces, pa.Array, np.ndarray]]:
        """Split the rows into pieces, and yield them in batches with their texts and shard ids.

        Two copies are enough to prove that a piece repeats. Further copies in a batch are emitted
        without their text, so that heavy duplication adds little to the shuffle.
        """
        data, offsets = flatten_strings(rows["text"])
        if len(data) < self.window:
            return
        id_key, text_key, start = (
            rows[name].to_numpy() for name in (*DOCUMENT_KEY, "start")
        )
        content = data.tobytes()
        runs = self._runs(data, offsets)
        for batch_start in range(0, len(runs[0]), _PIECES_PER_BATCH):
            row, run_start, length, anchor = (
                column[batch_start : batch_start + _PIECES_PER_BATCH] for column in runs
            )
            position = start[row] + run_start - offsets[row]
            pieces = _Pieces(
                id_key[row],
                text_key[row],
                position,
                length,
                (anchor >> 32).astype(np.uint32),
            )
            texts = _keep_first_two_copies(
                content, run_start, run_start + length, pieces.anchor
            )
            yield pieces, texts, (anchor % self.n_shards).astype(np.int64)

    def weigh(self, rows: pa.RecordBatch) -> Iterator[ColumnBatch]:
        for _, texts, shard in self.cut(rows):
            shards, inverse = distinct(shard)
            yield {
                "shard": shards,
                "size": np.bincount(inverse, _byte_lengths(texts)).astype(np.int64),
            }

    def send(self, rows: pa.RecordBatch, route: Route) -> Iterator[ColumnBatch]:
        """Route pieces to their shards. Pieces without text need no co-location, so they are spread over all shards."""
        for pieces, texts, anchor_shard in self.cut(rows):
            spread_shard = (
                pieces.id_key + pieces.text_key + pieces.start
            ) % self.n_shards
            yield from route.deal(
                np.where(_byte_lengths(texts) > 0, anchor_shard, spread_shard),
                [*pieces, texts],
                origin=0,
            )

    def receive(self, target: int, received: Columns) -> ColumnBatch:
        """Search a shard for repeats. A negative target is part of an oversized shard, whose pieces pass through."""
        pieces = _Pieces(*received[:-1])
        texts = received[-1]
        if target >= 0:
            return self._find_repeats(pieces, texts)
        columns = {name: getattr(pieces, name) for name in (*DOCUMENT_KEY, "start")}
        return {
            **columns,
            "end": pieces.start + pieces.length,
            "text": pc.if_else(_byte_lengths(texts) > 0, texts, None),
        }

    def _find_repeats(self, pieces: _Pieces, texts: pa.Array) -> ColumnBatch:
        """Return the spans covered by a shard's repeated windows. At most two copies of a piece are sorted."""
        sizes = _byte_lengths(texts)
        candidates = np.flatnonzero(self._has_rival(pieces, texts) & (sizes > 0))
        text, offsets = flatten_strings(texts.take(candidates))
        text, offsets = flatten_strings(
            _keep_first_two_copies(
                text.tobytes(), offsets[:-1], offsets[1:], pieces.anchor[candidates]
            )
        )
        sizes[candidates] = np.diff(offsets)
        candidates = candidates[sizes[candidates] > 0]
        offsets = lengths_to_offsets(sizes[candidates])
        repeated = _mark_repeated_windows(
            text,
            concat_ranges(offsets[:-1], sizes[candidates] - self.window + 1),
            self.window,
        )

        run_start, run_end = (
            np.flatnonzero(np.diff(repeated, prepend=False, append=False))
            .reshape(-1, 2)
            .T
        )
        candidate_idx = np.searchsorted(offsets, run_start, "right") - 1
        duplicates = np.flatnonzero(sizes == 0)
        piece_idx = np.concatenate([candidates[candidate_idx], duplicates])
        start = pieces.start[piece_idx] + np.concatenate(
            [run_start - offsets[candidate_idx], np.zeros_like(duplicates)]
        )
        length = np.concatenate(
            [run_end - run_start + self.window - 1, pieces.length[duplicates]]
        )
        keys = {name: getattr(pieces, name)[piece_idx] for name in DOCUMENT_KEY}
        return {
            **keys,
            "start": start,
            "end": start + length,
            "text": pa.nulls(len(start), pa.binary()),
        }

    def _has_rival(self, pieces: _Pieces, texts: pa.Array) -> np.ndarray:
        """Return a mask of the pieces that may have a repeated window: they share an anchor or may repeat internally.

        All windows of a piece overlap in its middle, so two can be equal only if the middle occurs again.
        """
        inverse = distinct(pieces.anchor)[1]
        window = self.window
        middle_repeats = [
            text.find(text[len(text) - window : window], len(text) - window + 1) >= 0
            for text in texts.to_numpy(zero_copy_only=False)
        ]
        return (np.bincount(inverse)[inverse] > 1) | middle_repeats


def _keep_first_two_copies(
    content: bytes, starts: np.ndarray, ends: np.ndarray, anchors: np.ndarray
) -> pa.Array:
    """Slice ``content`` at the given bounds, leaving a slice empty if it has already occurred twice.

    Equal slices have equal anchors, so only slices whose anchor occurs more than twice are counted.
    """
    inverse = distinct(anchors)[1]
    seen, texts, offsets = {}, bytearray(), [0]
    for start, end, is_common in zip(
        starts.tolist(), ends.tolist(), np.bincount(inverse)[inverse] > 2, strict=True
    ):
        text, n_copies = content[start:end], 1
        if is_common:
            n_copies = seen[text] = seen.get(text, 0) + 1
        if n_copies <= 2:
            texts += text
        offsets.append(len(texts))
    return unflatten_strings(texts, np.array(offsets))


def _byte_lengths(texts: pa.Array) -> np.ndarray:
    return np.diff(flatten_strings(texts)[1])


def _mark_repeated_windows(
    text: np.ndarray, suffixes: np.ndarray, window: int
) -> np.ndarray:
    """Return a mask of the byte positions whose suffix has the same window as a neighbour in the suffix array."""
    repeated = np.zeros(len(text), bool)
    previous = suffixes[:0]
    for bucket in SuffixSorter(text).buckets(suffixes):
        ordered = np.concatenate([previous, bucket])
        previous = bucket[-1:]
        duplicates = np.flatnonzero(
            ~string_change_mask(sliding_window_values(text, f"S{window}")[ordered])
        )
        repeated[ordered[duplicates]] = repeated[ordered[duplicates - 1]] = True
    return repeated


def _plan_deal(
    pieces: DataFrame, window: int, percent: int, shard_bytes: int, seed: int
) -> _SuffixPartitioner:
    anchor_bytes = max(1, window * percent // 100)
    n_windows = octet_length("text") - window + 1
    # The minimum of w sliding hashes changes about every (w + 1) / 2 steps.
    n_pieces = 1 + (n_windows - 1) / ((window - anchor_bytes + 2) / 2)
    expected_bytes = total(
        pieces.filter(n_windows > 0), ceil(n_windows + n_pieces * (window - 1))
    )
    return _SuffixPartitioner(
        window, anchor_bytes, num_partitions_for(expected_bytes, shard_bytes), seed
    )


def _in_lanes(
    cells: DataFrame, oversized_shards: DataFrame, span: int, shard_bytes: int
) -> DataFrame:
    """Salt the cells of each group of ``span`` shards into lanes, with extra lanes for oversized shards' ``excess``."""
    excess = oversized_shards.groupBy(expr(f"shard div {span}").alias("target")).agg(
        F.sum("size").alias("excess")
    )
    n_lanes = ceil((coalesce("excess", lit(0)) + span * shard_bytes) / _LANE_BYTES)
    return cells.join(excess, "target", "left").withColumn(
        "lane", pmod(xxhash64("origin"), n_lanes)
    )


def _route_to_shards(
    pieces: DataFrame,
    partitioner: _SuffixPartitioner,
    oversized_shards: DataFrame,
    shard_bytes: int,
) -> DataFrame:
    """Pack the pieces into cells keyed by shard. Each lane of an oversized shard gets its own negative target."""
    route = Route.between(
        num_partitions_for(partitioner.n_shards * shard_bytes, _LANE_BYTES),
        partitioner.n_shards,
        n_sums=None,
    )
    cells = map_text_blocks(pieces, partial(partitioner.send, route=route), CELL_SCHEMA)
    cells = cells.withColumn("origin", monotonically_increasing_id())
    while not route.is_direct:
        cells = route.relay(_in_lanes(cells, oversized_shards, route.span, shard_bytes))
        route = route.onward
    salted_target = when(
        isnotnull("excess"), xxhash64("target", "lane").bitwiseOR(-(2**63))
    )
    return _in_lanes(cells, oversized_shards, 1, shard_bytes).select(
        coalesce(salted_target, "target").alias("target"), "origin", "data"
    )


def _search_shards(
    staging: ShuffleCleanupStaging,
    pieces: DataFrame,
    partitioner: _SuffixPartitioner,
    shard_bytes: int,
) -> tuple[DataFrame, DataFrame | None]:
    """Return the spans found in shards that fit in a task, and the pieces of oversized shards, or None if there are none.

    The table of oversized shards is materialized, so Spark broadcasts it only when it is small.
    """
    sizes = (
        map_text_blocks(pieces, partitioner.weigh, "shard long, size long")
        .groupBy("shard")
        .agg(F.sum("size").alias("size"))
    )
    oversized_shards = staging.write(
        sizes.filter(col("size") > _SHARD_OVERFLOW_FACTOR * shard_bytes)
    )
    cells = _route_to_shards(pieces, partitioner, oversized_shards, shard_bytes)
    results = staging.write(
        reduce_cells(cells, partitioner.n_shards, partitioner.receive, _SPANS_SCHEMA)
    )
    return results.filter(isnull("text")).drop("text"), (
        None if oversized_shards.isEmpty() else results.dropna(subset="text")
    )


def _merged(spans: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent spans into maximal intervals.

    Each window is reported once, so spans that start later also end later.
    """

    def merge_intervals(sorted_spans: Column) -> Column:
        first_spans = F.filter(
            sorted_spans,
            lambda span, i: (i == 0)
            | (span["start"] > get(sorted_spans, i - 1)["end"]),
        )
        last_spans = F.filter(
            sorted_spans,
            lambda span, i: coalesce(
                span["end"] < get(sorted_spans, i + 1)["start"], lit(True)
            ),
        )
        return zip_with(
            first_spans,
            last_spans,
            lambda first, last: make_struct(start=first["start"], end=last["end"]),
        )

    spans_by_doc = spans.groupBy(*DOCUMENT_KEY).agg(
        collect_set(struct("start", "end")).alias("spans")
    )
    return spans_by_doc.withColumn("spans", let(sort_array("spans"), merge_intervals))


def find_repeated_spans(
    docs: DataFrame, min_bytes: int = MIN_BYTES, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Add a ``spans`` column with the maximal ``[start, end)`` ranges of repeated UTF-8 bytes.

    A byte is repeated if it lies in a substring of ``min_bytes`` that also occurs at another position, in
    the same text or another, overlapping or not. Substrings never cross text boundaries.
    Null and short texts have no spans. Every row counts as a separate text, so a duplicate row is covered
    entirely, and ids may be null or non-unique. Very long texts are searched in full, and empty input gives
    empty output. ``shard_bytes`` controls the task size and does not affect the result.
    """
    if min_bytes < 2 or shard_bytes < 4 * min_bytes:
        raise ValueError(
            "A repeat needs two bytes at least, and a shard room for four repeats."
        )
    pieces = docs.select(
        *document_key_columns(),
        lit(0).cast("long").alias("start"),
        text_or_empty().cast("binary").alias("text"),
    )
    span_dfs = []
    anchor_percents = chain(_ANCHOR_PERCENTS, repeat(100))
    with ShuffleCleanupStaging(docs.sparkSession) as staging:
        while pieces is not None:
            partitioner = _plan_deal(
                pieces,
                min_bytes,
                next(anchor_percents),
                shard_bytes,
                seed=len(span_dfs),
            )
            spans, pieces = _search_shards(staging, pieces, partitioner, shard_bytes)
            span_dfs.append(spans)
        merged = materialize_result(_merged(reduce(DataFrame.union, span_dfs)))
    return join_on_document_key(docs, merged).withColumn(
        "spans", coalesce("spans", array())
    )


def _text_outside_spans(
    text: Column, spans: Column, trim: Callable[[Column], Column]
) -> Column:
    """Concatenate the parts of a text outside its spans, applying ``trim`` to each. The casts preserve every byte."""

    def join_parts(content: Column) -> Column:
        starts = array_prepend(spans["end"], lit(0).cast("long"))
        ends = array_append(spans["start"], octet_length(content).cast("long"))
        parts = zip_with(
            starts,
            ends,
            lambda start, end: let(
                content.substr((start + 1).cast("int"), (end - start).cast("int")), trim
            ),
        )
        return array_join(parts.cast("array<string>"), "")

    return let(text.cast("binary"), join_parts)


def _trim_partial_characters(part: Column) -> Column:
    """Strip incomplete UTF-8 sequences from both ends of a binary value."""

    def count_partial_bytes(edge_bytes: Column, pattern: str) -> Column:
        return (F.length(regexp_extract(F.hex(edge_bytes), pattern, 0)) / 2).cast("int")

    n_leading = count_partial_bytes(part.substr(1, 3), "^(?:[89AB].)*")
    n_trailing = count_partial_bytes(part.substr(-3, 3), "(?:[C-F].|[EF]...|F.....)$")
    return part.substr(n_leading + 1, octet_length(part) - n_leading - n_trailing)


def with_kept_bytes(
    docs: DataFrame, min_bytes: int = MIN_BYTES, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Add ``spans`` as in ``find_repeated_spans``, and ``kept_bytes`` with all the bytes outside those spans."""
    kept_bytes = _text_outside_spans(text_or_empty(), col("spans"), lambda part: part)
    return find_repeated_spans(docs, min_bytes, shard_bytes).withColumn(
        "kept_bytes", kept_bytes.cast("binary")
    )


def remove_repeated_spans(
    docs: DataFrame, min_bytes: int = MIN_BYTES, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Remove the spans found by ``find_repeated_spans`` from each row's ``text``.

    If a span starts or ends inside a multi-byte character, the whole character is removed. A null text stays null.
    """
    with_spans = find_repeated_spans(with_row_struct(docs), min_bytes, shard_bytes)
    text = col("row.text")
    deduped_text = when(
        size("spans") > 0,
        _text_outside_spans(text, col("spans"), _trim_partial_characters),
    ).otherwise(text)
    return with_spans.select(
        col("row").withField("text", deduped_text).alias("row")
    ).select("row.*")
