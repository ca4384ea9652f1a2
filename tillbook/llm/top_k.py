"""Exact top-k search by inner product, using distributed histogram selection.

Vectors are packed into blocks once. The first pass scores every query against every block and
returns only histograms, which bin scores by their leading bits. The histograms are summed to find
the bin of each query's k-th score. Later passes use more bits until that bin is a single value, and
a final pass keeps the scores above it and breaks ties at it by id. From the second pass on, a query
is sent only to blocks with a score in or above its bin. The full score matrix is never stored or collected.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    col,
    desc,
    floor,
    forall,
    greatest,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    transform,
    when,
)

from tillbook.llm.arrays import flatten_lists, lengths_to_segment_ids, concat_ranges
from tillbook.llm.cells import (
    ColumnBatch,
    make_table_converter,
    serialize_cell,
    deserialize_cell,
)
from tillbook.llm.corpus import (
    ShuffleCleanupStaging,
    explode_partition_ids,
    num_partitions_for,
    materialize_result,
)
from tillbook.operators.rows import compute_once

_EXACT_DOUBLE_LIMIT = 2.0**52
_INT64_INFO = np.iinfo(np.int64)
_POWERS_OF_TWO = 2 ** np.arange(63)
_SCORES_PER_BATCH = 1 << 20

_BINS_SCHEMA = "query_no long, low long, n long, block int"
_CANDIDATES_SCHEMA = (
    "query_no long, query_id long, vec_id long, score long, beyond byte"
)


def quantize_embeddings(
    embeddings: DataFrame, scale: int = 256, column: str = "embedding"
) -> DataFrame:
    """Return ``vec_id`` and a ``vector`` of ``floor(scale * x)``, stored as doubles to avoid integer overflow.

    Rows are dropped if the id, the vector or any component is null, or if any component is not finite.
    """

    def quantize(component: Column) -> Column:
        scaled = component.cast("double") * scale
        return when(F.abs(scaled) < _EXACT_DOUBLE_LIMIT, floor(scaled)).otherwise(
            scaled
        )

    df = embeddings.select(col("vec_id").cast("long"), col(column).alias("given"))
    checked_df = compute_once(
        df, finite=forall("given", lambda component: F.abs(component) < math.inf)
    )
    valid_df = checked_df.filter("vec_id IS NOT NULL AND finite")
    return valid_df.select("vec_id", transform("given", quantize).alias("vector"))


def _pack_vectors(df: DataFrame, *columns: str) -> DataFrame:
    """Serialize ``columns`` and the vectors into one ``block, data`` row per block and part, sorted by the first column."""

    def pack_group(key, group):
        group = group.sort_by(columns[0])
        values, lengths = flatten_lists(group["vector"].combine_chunks())
        data = serialize_cell(
            [*(group[name].to_numpy() for name in columns), values, lengths]
        )
        return pa.table(
            {"block": pa.array([key[0].as_py()], pa.int32()), "data": [data]}
        )

    return df.groupBy("block", "part").applyInArrow(
        pack_group, "block int, data binary"
    )


def _to_matrix(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    matrix = np.zeros((len(lengths), lengths.max()), values.dtype)
    matrix[lengths_to_segment_ids(lengths), concat_ranges(0, lengths)] = values
    return matrix


def _inner_products(
    left: np.ndarray, right: np.ndarray
) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Yield batches of rows with their exact inner products, clipped to int64, and the sign of any overflow.

    Doubles are exact while the product of two vectors' norms is in their exact range. Other pairs use Python integers.
    """
    to_int = np.frompyfunc(int, 1, 1)
    floats = [side.astype(np.float64) for side in (left, right)]
    batch_size = max(1, _SCORES_PER_BATCH // len(right))
    with np.errstate(over="ignore", invalid="ignore"):
        left_norms, right_norms = (np.linalg.norm(side, axis=1) for side in floats)
        for rows in (
            slice(start, start + batch_size)
            for start in range(0, len(left), batch_size)
        ):
            scores = (floats[0][rows] @ floats[1].T).astype(np.int64)
            overflow_sign = np.zeros(scores.shape, np.int8)
            for row in np.flatnonzero(
                ~(left_norms[rows] * right_norms.max() < _EXACT_DOUBLE_LIMIT)
            ):
                is_large = ~(left_norms[rows][row] * right_norms < _EXACT_DOUBLE_LIMIT)
                exact = to_int(right[is_large]) @ to_int(left[rows][row])
                scores[row, is_large] = clipped = exact.clip(
                    _INT64_INFO.min, _INT64_INFO.max
                )
                overflow_sign[row, is_large] = np.sign(exact - clipped)
            yield rows, scores, overflow_sign


class _ScoreBatch(NamedTuple):
    """Scores of a batch of queries against one block.

    ``beyond`` is the sign of any int64 overflow. ``counted`` excludes self-matches and scores below a query's ``low``.
    """

    query_no: np.ndarray
    query_id: np.ndarray
    low: np.ndarray
    block: int
    vec_id: np.ndarray
    scores: np.ndarray
    beyond: np.ndarray
    counted: np.ndarray


def _iter_score_batches(
    block: int, asked: bytes, offered: bytes
) -> Iterator[_ScoreBatch]:
    (query_no, query_id, low, *queries), (vec_id, *vectors) = deserialize_cell(
        asked
    ), deserialize_cell(offered)
    left = _to_matrix(*queries)
    right = _to_matrix(*vectors)
    n_dims = min(left.shape[1], right.shape[1])
    for rows, scores, overflow_sign in _inner_products(
        left[:, :n_dims], right[:, :n_dims]
    ):
        is_candidate = (query_id[rows, None] != vec_id) & (scores >= low[rows, None])
        yield _ScoreBatch(
            query_no[rows],
            query_id[rows],
            low[rows],
            block,
            vec_id,
            scores,
            overflow_sign,
            is_candidate,
        )


def _bin_lower_bound(scores: np.ndarray, bits: int) -> np.ndarray:
    """Return the lower bound of each score's bin: the lowest value with the same leading bits."""
    shift = np.maximum(
        np.searchsorted(_POWERS_OF_TWO, np.maximum(scores, ~scores), "right") - bits, 0
    )
    return scores >> shift << shift


def _histogram(k: int, bits: int, strip: _ScoreBatch) -> ColumnBatch:
    """Count each query's scores per non-empty bin. Bins below this block's k-th score cannot matter and are pruned."""
    kth_idx = max(len(strip.vec_id) - k, 0)
    threshold = _bin_lower_bound(
        np.partition(np.where(strip.counted, strip.scores, _INT64_INFO.min), kth_idx)[
            :, kth_idx
        ],
        bits,
    )
    row, column = np.nonzero(strip.counted & (strip.scores >= threshold[:, None]))
    bins = {
        "query_no": strip.query_no[row],
        "low": _bin_lower_bound(strip.scores[row, column], bits),
    }
    counts = (
        pa.table(bins)
        .group_by(list(bins), use_threads=False)
        .aggregate([([], "count_all")])
    )
    return {
        **{name: counts[name] for name in bins},
        "n": counts["count_all"],
        "block": [strip.block] * len(counts),
    }


def _top_k_candidates(k: int, strip: _ScoreBatch) -> ColumnBatch:
    """Return the scores above each query's k-th score, plus the first ``k`` ties for each overflow sign."""
    selected = strip.counted & (strip.scores > strip.low[:, None])
    for sign in (-1, 0, 1) if strip.beyond.any() else (0,):
        tied = (
            strip.counted
            & (strip.scores == strip.low[:, None])
            & (strip.beyond == sign)
        )
        selected |= tied & (tied.cumsum(axis=1) <= k)
    row, column = np.nonzero(selected)
    query_columns = {"query_no": strip.query_no[row], "query_id": strip.query_id[row]}
    return {
        **query_columns,
        "vec_id": strip.vec_id[column],
        "score": strip.scores[selected],
        "beyond": strip.beyond[selected],
    }


def _score_blocks(
    packed_queries: DataFrame,
    blocks: DataFrame,
    reducer: Callable[[_ScoreBatch], ColumnBatch],
    schema: str,
) -> DataFrame:
    """Score packed queries against their target blocks, and apply ``reducer`` to each batch of scores."""
    to_table = make_table_converter(schema)

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pair in batch.to_pylist():
                results = pa.concat_tables(
                    to_table(reducer(score_batch))
                    for score_batch in _iter_score_batches(**pair)
                )
                yield from results.combine_chunks().to_batches()

    # Scoring costs far more than the data size suggests, so Spark must not coalesce these partitions.
    n_partitions = int(blocks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    left, right = (
        side.repartition(n_partitions, "block")
        for side in (packed_queries.toDF("block", "asked"), blocks)
    )
    return left.join(right.toDF("block", "offered").hint("merge"), "block").mapInArrow(
        score_partition, schema
    )


def _find_kth_bins(histograms: DataFrame, k: int) -> DataFrame:
    """Return each query's ``low``: the bin of its k-th score, or of its lowest if it has fewer than ``k``."""
    bins = histograms.groupBy("query_no", "low").agg(F.sum("n").alias("n"))
    n_above = F.sum("n").over(
        Window.partitionBy("query_no").orderBy(desc("low"))
    ) - col("n")
    return (
        bins.withColumn("above", n_above)
        .filter(col("above") < k)
        .groupBy("query_no")
        .agg(F.min("low").alias("low"))
    )


def top_k(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    block_rows: int = 16_384,
    bin_bits: int = 10,
) -> DataFrame:
    """Return each query's ``k`` highest inner products as ``query_id, rank, vec_id, score``.

    Both inputs need ``vec_id`` and an integer-valued ``vector``, as produced by ``quantize_embeddings``. A query
    is scored against every row except those with its own id, and returns them all if there are fewer than ``k``.
    Ties go to the smaller id. Scores are exact; ``OverflowError`` is raised if a score in the result does not
    fit in 64 bits. Shorter vectors are zero-padded. Duplicate queries are deduplicated, while each row of a
    duplicate vector gets its own rank. Empty input gives no rows. ``block_rows`` and ``bin_bits`` control
    the task and histogram sizes, and do not affect the result.
    """
    if min(k, block_rows, bin_bits) < 1:
        raise ValueError("k, block_rows and bin_bits must be positive.")
    row_id = monotonically_increasing_id()
    with ShuffleCleanupStaging(vectors.sparkSession) as staging:
        vectors = staging.write(
            vectors.select("vec_id", "vector", row_id.alias("vector_no"))
        )
        distinct_queries = queries.select(
            col("vec_id").alias("query_id"), "vector"
        ).distinct()
        queries = staging.write(distinct_queries.withColumn("query_no", row_id))
        n_blocks, n_parts = (
            num_partitions_for(side.count(), block_rows) for side in (vectors, queries)
        )
        partitioned_vectors = vectors.withColumns(
            {"block": pmod(F.hash("vector_no"), lit(n_blocks)), "part": lit(0)}
        )
        blocks = staging.write(_pack_vectors(partitioned_vectors, "vec_id"))

        def pack_queries(df: DataFrame) -> DataFrame:
            partitioned_queries = df.withColumn(
                "part", pmod(F.hash("query_no"), lit(n_parts))
            )
            return _pack_vectors(partitioned_queries, "query_no", "query_id", "low")

        all_queries = staging.write(
            pack_queries(
                queries.withColumns({"block": lit(0), "low": lit(int(_INT64_INFO.min))})
            )
        )
        packed_queries, bits, bits_needed = (
            all_queries.select(explode_partition_ids(n_blocks), "data"),
            0,
            _INT64_INFO.bits,
        )
        while bits < bits_needed:
            bits += bin_bits
            build_histogram = partial(_histogram, k, bits)
            histograms = staging.write(
                _score_blocks(packed_queries, blocks, build_histogram, _BINS_SCHEMA)
            )
            kth_bins = staging.write(_find_kth_bins(histograms, k))
            bits_needed = (
                kth_bins.agg(F.max(greatest("low", bitwise_not("low")))).first()[0] or 0
            ).bit_length()
            max_bins = histograms.groupBy("query_no", "block").agg(
                F.max("low").alias("reach")
            )
            packed_queries = pack_queries(
                max_bins.join(kth_bins, "query_no")
                .filter("reach >= low")
                .join(queries, "query_no")
            )

        candidates = _score_blocks(
            packed_queries, blocks, partial(_top_k_candidates, k), _CANDIDATES_SCHEMA
        )
        rank_window = Window.partitionBy("query_no").orderBy(
            desc("score"), desc("beyond"), "vec_id"
        )
        ranked = materialize_result(
            candidates.withColumn("rank", row_number().over(rank_window)).filter(
                col("rank") <= k
            )
        )
    if overflow_row := ranked.filter("beyond != 0").first():
        raise OverflowError(
            f"The score of query {overflow_row.query_id} and vector {overflow_row.vec_id} does not fit 64 bits."
        )
    return ranked.select("query_id", "rank", "vec_id", "score")
