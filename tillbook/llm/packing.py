"""Packing documents into training sequences of bounded length, splitting only those that are too long.

Bin packing is planned globally on the histogram of piece lengths, whose size is bounded by the
sequence capacity (see ``bin_patterns``). Spark ranks the pieces of each length, and a piece's rank
determines its sequence and offset. The result is therefore independent of how the corpus is
partitioned, and no pieces are collected to the driver.
"""

from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from tillbook.llm.arrays import (
    unflatten_strings,
    flatten_lists,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    segment_sums,
)
from tillbook.llm.bin_patterns import BinPattern, bin_count_lower_bound, pack_sizes
from tillbook.llm.cells import ColumnBatch, map_text_blocks
from tillbook.llm.corpus import (
    ShuffleCleanupStaging,
    columns_except,
    materialize_result,
    text_or_empty,
)
from tillbook.llm.vocabulary import Vocabulary, split_words
from tillbook.operators.sequences import Sequences

# Limits the size of the collected histogram and the broadcast packing plan.
MAX_CAPACITY = 1 << 20

_SLOT_COLUMNS = (
    "length",
    "first_rank",
    "end_rank",
    "first_sequence",
    "per_sequence",
    "first_offset",
)
_PLACEMENT_COLUMNS = ("sequence_id", "offset")


@dataclass(frozen=True)
class PackingConfig:
    """Maximum tokens per sequence (``capacity``) and the end-of-document token (``end_id``)."""

    capacity: int
    end_id: int

    def __post_init__(self):
        if not 0 < self.capacity <= MAX_CAPACITY:
            raise ValueError(f"The capacity must be from 1 to {MAX_CAPACITY}.")


@dataclass(frozen=True)
class PackingReport:
    """Packing statistics. ``padding`` counts unused tokens; ``fewest_possible`` is a lower bound on ``sequences``."""

    pieces: int
    tokens: int
    sequences: int
    padding: int
    fewest_possible: int


def split_into_pieces(
    docs: DataFrame, vocabulary: Vocabulary, config: PackingConfig
) -> DataFrame:
    """Tokenise and split documents, returning ``doc_id, piece, start, length, packed_ids`` for each piece.

    A document that fits in a sequence is a single piece. A longer one is split into full-capacity
    pieces, except that the first may be shorter. Token ids are packed as little-endian unsigned 32-bit
    integers. Null or empty text yields only the end token. Long texts are not truncated, and each is
    encoded by a single task. Document ids may be null, duplicate rows each produce their own pieces,
    empty input returns no rows, and other columns are ignored.
    """

    def split_block(block: pa.RecordBatch) -> Iterator[ColumnBatch]:
        words, n_words = split_words(block["text"])
        ids, n_ids_per_word = flatten_lists(
            vocabulary.encode_words(words.dictionary).take(words.indices)
        )
        n_ids = segment_sums(n_ids_per_word, n_words)
        ids = np.insert(ids.astype("<u4"), lengths_to_offsets(n_ids)[1:], config.end_id)

        n_full_pieces = n_ids // config.capacity
        first_length = n_ids % config.capacity + 1
        doc_idx = lengths_to_segment_ids(n_full_pieces + 1)
        piece_idx = concat_ranges(0, n_full_pieces + 1)
        length = np.where(piece_idx == 0, first_length[doc_idx], config.capacity)
        yield {
            "doc_id": block["doc_id"].take(doc_idx),
            "piece": piece_idx,
            "start": first_length[doc_idx] + piece_idx * config.capacity - length,
            "length": length,
            "packed_ids": unflatten_strings(
                ids, ids.itemsize * lengths_to_offsets(length)
            ).cast(pa.binary()),
        }

    texts_df = docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
    return map_text_blocks(
        texts_df,
        split_block,
        "doc_id long, piece int, start long, length long, packed_ids binary",
    )


def _build_slot_table(patterns: Sequence[BinPattern]) -> pa.Table:
    """Build one row per pattern and piece length, giving its range of ranks and its first sequence and offset."""
    slots, ranks, first_sequence = [], Counter(), 0
    for items, n_sequences in patterns:
        offset = 0
        for length, per_sequence in items:
            slots.append(
                (
                    length,
                    ranks[length],
                    ranks[length] + per_sequence * n_sequences,
                    first_sequence,
                    per_sequence,
                    offset,
                )
            )
            ranks[length] += per_sequence * n_sequences
            offset += per_sequence * length
        first_sequence += n_sequences
    return pa.table(
        list(np.array(slots, np.int64).reshape(-1, len(_SLOT_COLUMNS)).T), _SLOT_COLUMNS
    )


def _length_or_zero(config: PackingConfig) -> Column:
    """Map null and out-of-range lengths to 0, so that they cannot inflate the histogram."""
    length = col("length").cast("long")
    return when(length.between(1, config.capacity), length).otherwise(0).alias("length")


def assign_to_sequences(pieces: DataFrame, config: PackingConfig) -> DataFrame:
    """Add a zero-based ``sequence_id`` and an ``offset`` to rows with a ``length`` from 1 to the capacity.

    Each sequence is filled contiguously from offset 0. Pieces of equal length are ordered by row hash,
    which also interleaves the sources. They are ranked in range partitions, so skew towards a single
    length is not a problem. Null or out-of-range lengths raise an error.
    """
    spark = pieces.sparkSession
    rows_df = pieces.select(
        _length_or_zero(config),
        struct("*").alias("row"),
        xxhash64(struct("*").cast("string")).alias("turn"),
        monotonically_increasing_id().alias("row_no"),
    )
    with ShuffleCleanupStaging(spark) as staging:
        rows_df = staging.write(rows_df)
        patterns = pack_sizes(
            dict(rows_df.groupBy("length").count().collect()), config.capacity
        )
        by_length = Sequences.of(rows_df, ["length"], ["turn", "row_no"])

    ranked_df = by_length.with_running_total("rank", lit(1))
    joined_df = ranked_df.join(
        broadcast(spark.createDataFrame(_build_slot_table(patterns))), "length"
    )
    return joined_df.filter("first_rank < rank AND rank <= end_rank").selectExpr(
        *(f"row.{name}" for name in columns_except(pieces, _PLACEMENT_COLUMNS)),
        "first_sequence + (rank - first_rank - 1) div per_sequence AS sequence_id",
        "first_offset + (rank - first_rank - 1) % per_sequence * length AS offset",
    )


def packing_report(pieces: DataFrame, config: PackingConfig) -> PackingReport:
    """Compute packing statistics for ``assign_to_sequences`` in one aggregation, without assigning any rows.

    If ``sequences`` equals ``fewest_possible``, the packing is provably optimal for these pieces.
    Empty input returns zeros, duplicate rows are each counted, and null or out-of-range lengths raise
    an error.
    """
    histogram = dict(pieces.groupBy(_length_or_zero(config)).count().collect())
    n_sequences = sum(
        pattern.bins for pattern in pack_sizes(histogram, config.capacity)
    )
    n_tokens = sum(length * n for length, n in histogram.items())
    padding = n_sequences * config.capacity - n_tokens
    lower_bound = bin_count_lower_bound(histogram, config.capacity)
    return PackingReport(
        sum(histogram.values()), n_tokens, n_sequences, padding, lower_bound
    )


def pack_documents(
    docs: DataFrame, vocabulary: Vocabulary, config: PackingConfig
) -> DataFrame:
    """Pack documents, returning ``sequence_id, n_tokens, packed_ids, pieces`` for each sequence.

    Each entry in ``pieces`` has the ``offset, length, doc_id`` and ``piece`` number needed to build an
    attention mask. Documents are handled as in ``split_into_pieces``. Assignments are computed without
    the token data, which is joined back afterwards.
    """
    numbered_df = split_into_pieces(docs, vocabulary, config).withColumn(
        "piece_no", monotonically_increasing_id()
    )
    pieces = materialize_result(numbered_df)
    assignments_df = assign_to_sequences(
        pieces.select("piece_no", "length"), config
    ).drop("length")
    sorted_pieces = sort_array(
        collect_list(struct("offset", "length", "doc_id", "piece", "packed_ids"))
    )
    by_sequence = pieces.join(assignments_df, "piece_no").groupBy("sequence_id")
    return by_sequence.agg(
        F.sum("length").alias("n_tokens"), sorted_pieces.alias("content")
    ).select(
        "sequence_id",
        "n_tokens",
        aggregate(
            "content.packed_ids", lit(b""), lambda acc, ids: concat(acc, ids)
        ).alias("packed_ids"),
        transform("content", lambda piece: piece.dropFields("packed_ids")).alias(
            "pieces"
        ),
    )
