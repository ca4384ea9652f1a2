"""Detecting and collapsing consecutive repetitions of any period in text.

A *run* is a maximal span of words with smallest period ``q``, meaning that words ``q`` positions
apart are equal. Each text is exploded into overlapping tiles, once per octave (power-of-two band) of
periods. Tiles are rebalanced across the cluster and processed independently (see ``run_tiles``). The
resulting fragments are shuffled by document and period, then merged into complete runs. A text that
produces no tiles has no runs, and is neither materialised nor shuffled.
"""

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import count, takewhile

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count_if,
    flatten,
    greatest,
    inline,
    isnull,
    lit,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    transform,
    when,
    zeroifnull,
)

from tillbook.llm.arrays import (
    extract_words,
    flatten_strings,
    is_whitespace,
    unflatten_lists,
    lengths_to_offsets,
    concat_ranges,
    iter_text_blocks,
)
from tillbook.llm.cells import ColumnBatch, make_table_converter, map_text_blocks
from tillbook.llm.corpus import (
    DOCUMENT_KEY,
    columns_except,
    document_key_columns,
    materialize_result,
    text_or_empty,
    with_row_struct,
    split_on_whitespace,
)
from tillbook.llm.run_tiles import PeriodBand, Tiles, Tiling, find_fragments
from tillbook.operators.groups import union_all
from tillbook.operators.rows import let

_TILES_SCHEMA = """id_key long, text_key long, least_period long, first_word long, first_boundary long,
            core_end long, words array<int>"""
_FRAGMENT_COLUMNS = (*DOCUMENT_KEY, "period", "start", "end")
# Matches each word with its leading whitespace, and finally any trailing whitespace in the text.
_WORD_WITH_LEADING_SPACE = r"\s*\S*"


@dataclass(frozen=True)
class RepetitionConfig:
    """A run needs at least ``min_words`` words and ``min_repeats`` periods. ``tile_words`` does not affect results."""

    min_words: int = 24
    min_repeats: int = 3
    tile_words: int = 4096

    def __post_init__(self):
        if self.min_repeats < 2:
            raise ValueError("A run must hold its period at least twice.")

    def octave(self, min_period: int) -> PeriodBand:
        min_matches = max(
            self.min_words - (2 * min_period - 1), (self.min_repeats - 1) * min_period
        )
        return PeriodBand(min_period, min_matches)

    def octaves(self, n_words: int) -> list[PeriodBand]:
        """Return the period bands in which a text of ``n_words`` words can contain a run."""
        periods = takewhile(
            lambda period: period * self.min_repeats <= n_words,
            (2**power for power in count()),
        )
        return [self.octave(period) for period in periods]


DEFAULT_REPETITION = RepetitionConfig()


def _tile_texts(
    texts: pa.Array, repetition: RepetitionConfig
) -> tuple[np.ndarray, np.ndarray, dict[PeriodBand, Tiles]]:
    """Return a block's dictionary-encoded words, the word count of each text, and the tiles for each period band."""
    data, offsets = flatten_strings(texts)
    words, n_words = extract_words(data, offsets, ~is_whitespace(data))
    codes = words.dictionary_encode().indices.to_numpy()
    tiling = Tiling(
        codes, n_words, min(band.stride for band in repetition.octaves(sys.maxsize))
    )
    tiles_by_band = {
        band: tiling.tiles(band, repetition.tile_words)
        for band in repetition.octaves(n_words.max())
    }
    return codes, n_words, tiles_by_band


def _has_tiles(repetition: RepetitionConfig) -> Column:
    @arrow_udf("boolean")
    def has_tiles(texts: pa.Array) -> pa.Array:
        mask = np.zeros(len(texts), bool)
        for block in iter_text_blocks(texts):
            for tiles in _tile_texts(texts[block], repetition)[2].values():
                mask[block][tiles.text] = True
        return pa.array(mask)

    return has_tiles(text_or_empty())


def _split_into_tiles(
    repetition: RepetitionConfig, docs: pa.RecordBatch
) -> Iterator[ColumnBatch]:
    """Yield one row per tile. Tiles are self-contained, since their codes are equal exactly when the words are."""
    codes, n_words, tiles_by_band = _tile_texts(docs["text"], repetition)
    for band, tiles in tiles_by_band.items():
        sizes = tiles.end - tiles.first_word
        yield {
            **{name: docs[name].take(tiles.text) for name in DOCUMENT_KEY},
            "least_period": [band.least] * len(sizes),
            "first_word": tiles.first_word - lengths_to_offsets(n_words)[tiles.text],
            "first_boundary": tiles.first_boundary - tiles.first_word,
            "core_end": tiles.core_end - tiles.first_word,
            "words": unflatten_lists(
                codes[concat_ranges(tiles.first_word, sizes)], sizes
            ),
        }


def _find_tile_fragments(
    tiles_df: DataFrame, repetition: RepetitionConfig
) -> DataFrame:
    """Find each tile's fragments: ranges ``[start, end)`` whose words equal those one ``period`` later."""
    schema = ", ".join(f"{name} long" for name in _FRAGMENT_COLUMNS)
    to_table = make_table_converter(schema)

    def process_tile(tile: dict, words: list[int]) -> Iterator[tuple]:
        band = repetition.octave(tile["least_period"])
        offset = tile["first_word"]
        boundaries = range(tile["first_boundary"], tile["core_end"], band.stride)
        for period, start, end in find_fragments(words, boundaries, band):
            yield tile["id_key"], tile["text_key"], period, offset + start, offset + end

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tiles_with_words = zip(
                batch.drop_columns("words").to_pylist(), batch["words"], strict=True
            )
            fragments = [
                row
                for tile, words in tiles_with_words
                for row in process_tile(tile, words.values.to_numpy().tolist())
            ]
            if fragments:
                yield from to_table(
                    dict(
                        zip(
                            _FRAGMENT_COLUMNS, zip(*fragments, strict=True), strict=True
                        )
                    )
                ).to_batches()

    return tiles_df.hint("rebalance").mapInArrow(process_batches, schema)


def _max_preceding_end(window: WindowSpec) -> Column:
    return F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))


def _merge_fragments(
    fragments_df: DataFrame, repetition: RepetitionConfig
) -> DataFrame:
    """Merge overlapping or adjacent fragments with the same period into runs covering ``[start, end)``."""
    window = Window.partitionBy(*DOCUMENT_KEY, "period").orderBy("start", "end")
    # Duplicate rows produce identical fragments, which are deduplicated before the shuffle.
    flagged_df = fragments_df.distinct().withColumn(
        "opens", col("start") > _max_preceding_end(window)
    )
    numbered_df = flagged_df.withColumn("run", count_if("opens").over(window))
    runs_df = numbered_df.groupBy(*DOCUMENT_KEY, "period", "run").agg(
        F.min("start").alias("start"), (F.max("end") + col("period")).alias("end")
    )
    min_length = greatest(
        lit(repetition.min_words), repetition.min_repeats * col("period")
    )
    return runs_df.withColumn("length", col("end") - col("start")).filter(
        col("length") >= min_length
    )


def _aggregate_runs_by_document(runs_df: DataFrame) -> DataFrame:
    """Collect each document's ``runs`` and the ``spans`` of words that remain after collapsing them.

    The array sizes are bounded by the text length, since a text has fewer runs than words.
    """
    drop_start = col("start") + col("period")
    keep_start = zeroifnull(
        _max_preceding_end(Window.partitionBy(*DOCUMENT_KEY).orderBy(drop_start, "end"))
    )
    span = when(keep_start < drop_start, array(keep_start, drop_start))
    last_span = array(F.max("end"), lit(None))
    return (
        runs_df.withColumn("span", span)
        .groupBy(*DOCUMENT_KEY)
        .agg(
            sort_array(collect_list(struct("start", "period", "length"))).alias("runs"),
            array_append(sort_array(collect_list("span")), last_span).alias("spans"),
        )
    )


def _words_in_spans(spans: Column, words: Column) -> Column:
    def slice_span(span: Column) -> Column:
        start = span[0].cast("int")
        end = coalesce(span[1], size(words)).cast("int")
        return F.slice(words, start + 1, end - start)

    return flatten(transform(spans, slice_span))


def _with_runs(docs: DataFrame, repetition: RepetitionConfig) -> DataFrame:
    """Return each ``row`` struct and its ``text``, plus ``runs`` and retained ``spans`` (both null if it has no runs)."""
    rows_df = with_row_struct(docs)
    has_tiles = _has_tiles(repetition)
    candidates_df = materialize_result(
        rows_df.filter(has_tiles).select(*document_key_columns(), "row")
    ).withColumn("text", col("row.text"))
    tiles_df = map_text_blocks(
        candidates_df.select(*DOCUMENT_KEY, text_or_empty().alias("text")),
        partial(_split_into_tiles, repetition),
        _TILES_SCHEMA,
    )
    runs_df = materialize_result(
        _aggregate_runs_by_document(
            _merge_fragments(_find_tile_fragments(tiles_df, repetition), repetition)
        )
    )

    # Force a sort-merge join: the runs table grows with the corpus, so it must not be broadcast.
    return union_all(
        candidates_df.join(runs_df.hint("merge"), list(DOCUMENT_KEY), "left"),
        rows_df.filter(~has_tiles),
    )


def find_runs(
    docs: DataFrame, repetition: RepetitionConfig = DEFAULT_REPETITION
) -> DataFrame:
    """Add ``runs``, each with ``start``, ``period`` and ``length`` in words, and the ``collapsed`` text.

    Words are split on ASCII whitespace, compared exactly and indexed from 0. Runs are sorted by start
    and then period, and may overlap. ``collapsed`` drops the words after the first period of each run
    and joins the rest with single spaces.

    Null or blank text has no runs and collapses to an empty string. A very long text is tiled by one
    task, and its tiles are processed in parallel. Ids may be null, duplicate rows each get the same
    result, and empty input returns no rows.
    """
    annotated_df = _with_runs(docs, repetition)
    words = split_on_whitespace(text_or_empty())
    retained_words = when(isnull("spans"), words).otherwise(
        let(words, partial(_words_in_spans, col("spans")))
    )
    new_columns = {
        "runs": coalesce("runs", array()),
        "collapsed": array_join(retained_words, " "),
    }
    return annotated_df.withColumns(new_columns).select(
        *(f"row.{name}" for name in columns_except(docs, list(new_columns))),
        *new_columns,
    )


def collapse_runs(
    docs: DataFrame, repetition: RepetitionConfig = DEFAULT_REPETITION
) -> DataFrame:
    """Remove the words that ``find_runs`` drops from each text, along with their leading whitespace.

    The remaining text keeps its line breaks, paragraphs and indentation. Null texts, texts without
    runs and all other columns are unchanged.
    """
    words_with_whitespace = regexp_extract_all("text", lit(_WORD_WITH_LEADING_SPACE), 0)
    collapsed_text = array_join(
        let(words_with_whitespace, partial(_words_in_spans, col("spans"))), ""
    )
    text = when(isnull("spans"), col("text")).otherwise(collapsed_text)
    return _with_runs(docs, repetition).select(
        inline(array(col("row").withField("text", text)))
    )
