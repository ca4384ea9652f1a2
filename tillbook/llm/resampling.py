"""Select documents that resemble a target corpus by importance resampling (Xie et al., 2023).

Both corpora are modelled as bags of word n-grams, hashed into buckets with CRC-32. Each bucket has a
target-to-source log probability ratio, and a document's weight is the mean log ratio of its features.
Adding Gumbel noise and taking the top scores then samples without replacement, in proportion to
``exp(weight)``. Log ratios and noise are integers in thousandths of a nat, so sums are exact.

The texts are scanned twice and never shuffled. Each distinct feature in a text block is hashed once
(``crc_matrices``), and its bucket is mapped back to all its occurrences.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    concat_ws,
    conv,
    floor,
    isnotnull,
    left,
    lit,
    ln,
    monotonically_increasing_id,
    sha2,
    struct,
    when,
)

from tillbook.llm.arrays import (
    extract_words,
    flatten_strings,
    lengths_to_offsets,
    concat_ranges,
    segment_sums,
    iter_text_blocks,
)
from tillbook.llm.cells import ColumnBatch, map_text_blocks
from tillbook.llm.corpus import (
    DOCUMENT_KEY,
    document_key_columns,
    doc_id_from_key,
    materialize_result,
    text_or_empty,
)
from tillbook.llm.crc_matrices import crc32
from tillbook.operators.sequences import Sequences

# Limits the size of the counts collected to the driver and the log ratios sent to every task.
MAX_BUCKETS = 1 << 22

_UNITS_PER_NAT = 1000
_METRIC_FIELDS = ("n_words", "n_features", "weight")
_IS_WORD_BYTE = np.array([byte > 127 or chr(byte).isalnum() for byte in range(256)])


@dataclass(frozen=True)
class ResamplingConfig:
    """Settings for sampling a ``share`` of the documents with at least ``min_words`` words, rounded down.

    Features are n-grams of 1 to ``width`` words, hashed into ``buckets`` buckets. Words are runs of ASCII
    letters, digits and non-ASCII characters, with A-Z lowercased.
    """

    share: float = 0.1
    min_words: int = 20
    width: int = 2
    buckets: int = 10_000
    seed: int = 0

    def __post_init__(self):
        if not (
            0 <= self.share <= 1 and self.width > 0 and 0 < self.buckets <= MAX_BUCKETS
        ):
            raise ValueError(
                f"Give a share from 0 to 1, a positive width, and 1 to {MAX_BUCKETS} buckets."
            )


def _hash_features(
    texts: pa.Array, config: ResamplingConfig
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the flattened bucket ids and per-text feature counts for each n-gram width, starting at 1."""
    data, offsets = flatten_strings(pc.ascii_lower(texts))
    words, n_words = extract_words(data, offsets, _IS_WORD_BYTE[data])
    for width in range(1, config.width + 1):
        n_features = np.maximum(n_words - width + 1, 0)
        starts = concat_ranges(lengths_to_offsets(n_words)[:-1], n_features)
        parts = [words.take(starts + offset) for offset in range(width)]
        features = pc.binary_join_element_wise(
            *parts, pa.scalar(b" ", words.type)
        ).dictionary_encode()
        yield (crc32(features.dictionary) % config.buckets)[
            features.indices.to_numpy()
        ], n_features


def bucket_counts(df: DataFrame, config: ResamplingConfig) -> np.ndarray:
    """Count the features in each hash bucket across the ``text`` column."""

    def count_block(block: pa.RecordBatch) -> Iterator[ColumnBatch]:
        for buckets, _ in _hash_features(block["text"], config):
            counts = np.bincount(buckets)
            yield {"bucket": np.flatnonzero(counts), "n": counts[counts > 0]}

    partial_counts_df = map_text_blocks(
        df.select(text_or_empty().alias("text")), count_block, "bucket long, n long"
    )
    nonzero_counts = (
        partial_counts_df.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    )
    totals = np.zeros(config.buckets, np.int64)
    totals[nonzero_counts["bucket"].to_numpy()] = nonzero_counts["n"].to_numpy()
    return totals


def bucket_log_ratios(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Compute each bucket's target-to-source log probability ratio, with add-one smoothing."""
    source, target = source + 1.0, target + 1.0
    return np.floor(
        _UNITS_PER_NAT * np.log(target * source.sum() / (source * target.sum()))
    ).astype(np.int64)


def _compute_metrics(
    texts: pa.Array, log_ratios: np.ndarray, config: ResamplingConfig
) -> pa.Array:
    counts, sums = zip(
        *(
            (n, segment_sums(log_ratios[buckets], n))
            for buckets, n in _hash_features(texts, config)
        ),
        strict=True,
    )
    return pa.StructArray.from_arrays(
        [counts[0], sum(counts), sum(sums) // np.maximum(sum(counts), 1)],
        _METRIC_FIELDS,
    )


def _gumbel_noise(seed: int) -> Column:
    digest = sha2(concat_ws("", lit(f"{seed}:"), doc_id_from_key()), 256)
    uniform = (conv(left(digest, lit(8)), 16, 10).cast("long") + 0.5) / 2**32
    return floor(-_UNITS_PER_NAT * ln(-ln(uniform)))


def _score_documents(
    docs: DataFrame,
    target_df: DataFrame,
    config: ResamplingConfig,
    *passthrough_cols: Column,
) -> DataFrame:
    log_ratios = bucket_log_ratios(
        bucket_counts(docs, config), bucket_counts(target_df, config)
    )

    @arrow_udf(", ".join(f"{name} long" for name in _METRIC_FIELDS))
    def metrics_udf(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _compute_metrics(texts[block], log_ratios, config)
                for block in iter_text_blocks(texts)
            ]
        )

    metrics_df = docs.select(
        *document_key_columns(),
        *passthrough_cols,
        metrics_udf(text_or_empty()).alias("measures"),
    )
    score = (col("measures.weight") + _gumbel_noise(config.seed)).alias("score")
    scored_df = metrics_df.select(
        "*", "measures.*", score, monotonically_increasing_id().alias("row_no")
    )
    return materialize_result(scored_df.drop("measures"))


def _with_rank(scored_df: DataFrame, config: ResamplingConfig) -> DataFrame:
    """Add ``rank``. Only rows at or above the cutoff score are sorted, in range partitions.

    The cutoff comes from a score histogram that is small enough to collect: 64-bit counts and 32 bits
    of noise allow fewer than 120,000 distinct scores.
    """
    is_eligible = col("n_words") >= config.min_words
    histogram = sorted(
        scored_df.filter(is_eligible).groupBy("score").count().collect(), reverse=True
    )
    sample_size = math.floor(Fraction(str(config.share)) * sum(n for _, n in histogram))
    cumulative_histogram = zip(
        histogram, accumulate(n for _, n in histogram), strict=True
    )
    cutoff = next(
        (
            score
            for (score, _), running_total in cumulative_histogram
            if running_total >= sample_size
        ),
        0,
    )

    is_candidate = is_eligible & (col("score") >= cutoff)
    candidates_df = scored_df.filter(is_candidate).withColumn(
        "shortfall", -col("score")
    )
    ordered = Sequences.of(candidates_df, [], ["shortfall", *DOCUMENT_KEY, "row_no"])
    numbered_df = ordered.with_running_total("rank", lit(1)).drop("shortfall")
    ranked_df = numbered_df.withColumn(
        "rank", when(col("rank") <= sample_size, col("rank"))
    )
    return ranked_df.unionByName(
        scored_df.filter(~is_candidate), allowMissingColumns=True
    )


def importance_ranks(
    docs: DataFrame, target_df: DataFrame, config: ResamplingConfig
) -> DataFrame:
    """Return ``doc_id, n_words, n_features, weight, score, rank`` for each input row.

    ``target_df`` only needs a ``text`` column. Ranks start at 1 in descending score order and are null
    for unsampled rows. Ties are broken by ascending id (nulls first), then by text hash. The noise
    depends only on the seed and the id, and is the same for all null ids.

    Null or blank text has no features and weight 0. A long text is processed in full by a single task.
    Duplicate rows are counted separately and get consecutive ranks. An empty target is treated as
    uniform, empty input gives empty output, and other columns are ignored.
    """
    return _with_rank(_score_documents(docs, target_df, config), config).select(
        doc_id_from_key(), *_METRIC_FIELDS, "score", "rank"
    )


def resample(
    docs: DataFrame, target_df: DataFrame, config: ResamplingConfig
) -> DataFrame:
    """Return the rows sampled by ``importance_ranks``, with all their columns unchanged."""
    ranked_df = _with_rank(
        _score_documents(docs, target_df, config, struct("*").alias("row")), config
    )
    return ranked_df.filter(isnotnull("rank")).select("row.*")


def kl_divergence(
    target_df: DataFrame, docs: DataFrame, config: ResamplingConfig
) -> float:
    """Compute the Kullback-Leibler divergence KL(target || docs) of the bucket distributions, in nats.

    The reduction from a corpus to its sample shows whether resampling worked, and allows comparing
    configurations without training on each sample. Texts are counted in full, duplicates included, and
    nulls are treated as empty. Add-one smoothing applies as for the log ratios, so an empty table is uniform.
    """
    target_counts, corpus_counts = (
        bucket_counts(df, config) + 1.0 for df in (target_df, docs)
    )
    return float(
        np.average(
            np.log(
                target_counts
                * corpus_counts.sum()
                / (corpus_counts * target_counts.sum())
            ),
            weights=target_counts,
        )
    )
