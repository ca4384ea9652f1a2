"""An n-gram language model with Katz backoff (Katz, 1987), trained and applied on Spark.

    P(w | h) = c*(h w) / c(h)           if the n-gram h w was seen,
               backoff(h) * P(w | h')   otherwise, where h' is h without its first word.

``c*`` is the Good-Turing discounted count, and each backoff weight normalizes its context's
probabilities to sum to one. The mass freed by unigram discounting goes to the unknown word. Nothing
is pruned. A text is tokenized into words, with A-Z lowercased, followed by one end token, which also
serves as the context of the first word.

The model consists of two sharded tables. ``words`` is partitioned by word hash and assigns each word
an id. ``grams`` is partitioned by an n-gram's last two words, so that an n-gram is co-located with
its suffixes and the continuations of a frequent word are spread across all shards. Each block of
documents pre-aggregates or deduplicates its n-grams before the shuffle, as does each intermediate
relay (see ``routes``).
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64

from tillbook.llm.arrays import (
    distinct,
    find_sorted,
    unflatten_lists,
    deduplicate_rows,
    splitmix64,
    take_or_zero,
    concat_ranges,
    segment_sums,
)
from tillbook.llm.cells import (
    CELL_SCHEMA,
    Columns,
    ColumnBatch,
    cogroup_cells,
    map_cells,
    make_cell_row,
    reduce_cells,
)
from tillbook.llm.corpus import (
    ShuffleCleanupStaging,
    document_key_columns,
    doc_id_from_key,
    num_partitions_for,
    materialize_result,
    total,
)
from tillbook.llm.routes import Route, restore_request_order
from tillbook.llm.word_blocks import WordBlock, store_word_blocks
from tillbook.storage.scratch import Staging

# Counts above this are considered reliable and are not discounted.
MAX_DISCOUNTED_COUNT = 5
# Added to every context's count, so it can still back off when none of its continuations are discounted.
RESERVED_MASS = 0.01

_END_TOKEN_HASH = np.zeros(1, np.uint64)
# Reserved ids for padding before the start of a text, and for out-of-vocabulary words.
_VOID, _UNKNOWN, _FIRST_ID = 0, 1, 2

_COUNT_SHARD_SCHEMA = f"{CELL_SCHEMA}, size long, spectrum array<long>"
_SCORES_SCHEMA = (
    "id_key long, n_tokens long, n_known long, base_score double, score double"
)


def good_turing_discounts(count_of_counts: Sequence[int]) -> list[float]:
    """Return the amount subtracted from an n-gram seen 0, 1, ... times; the last entry covers all higher counts.

    ``count_of_counts[r]`` is the number of n-grams seen r times. Where it is too noisy to give a
    discounted count between 0 and r, the count is not discounted.
    """
    cutoff = MAX_DISCOUNTED_COUNT + 1
    correction = (
        cutoff * count_of_counts[cutoff] / count_of_counts[1]
        if count_of_counts[1]
        else 1
    )
    discounts = [0.0] * (cutoff + 1)
    for count in range(1, cutoff):
        if count_of_counts[count] and correction < 1:
            turing_estimate = (
                (count + 1) * count_of_counts[count + 1] / count_of_counts[count]
            )
            discounted = (turing_estimate - count * correction) / (1 - correction)
            discounts[count] = count - discounted if 0 < discounted < count else 0.0
    return discounts


def _count_of_counts(counts: np.ndarray) -> list[int]:
    cutoff = MAX_DISCOUNTED_COUNT + 1
    return np.bincount(counts[counts <= cutoff], minlength=cutoff + 1).tolist()


class _SentenceBlock(NamedTuple):
    """A block of texts with end tokens appended, plus each distinct token's id, count and log backoff weight."""

    id_key: np.ndarray
    lengths: np.ndarray
    codes: np.ndarray
    ids: np.ndarray
    counts: np.ndarray
    backoffs: np.ndarray

    def grams(self, order: int) -> list[np.ndarray]:
        """Return the n-gram ending at each token as columns: its id, the previous token's id, and so on."""
        tokens = self.ids[self.codes]
        position = concat_ranges(0, self.lengths)
        return [
            np.where(position + 1 >= lag, np.roll(tokens, lag), _VOID)
            for lag in range(order)
        ]


class _NgramLevel(NamedTuple):
    """The n-grams of one length in a shard. Each key encodes the suffix's index and the first word's id."""

    keys: np.ndarray
    counts: np.ndarray
    backoffs: np.ndarray


@dataclass(frozen=True)
class ModelStatistics:
    """Global model statistics needed by every task. ``spectra`` holds the count-of-counts per n-gram length."""

    order: int
    n_tokens: int
    word_shards: int
    gram_shards: int
    n_types: int = 0
    id_limit: int = _FIRST_ID
    spectra: Sequence[Sequence[int]] = ()

    def freed(self, length: int, counts: np.ndarray) -> np.ndarray:
        return np.array(good_turing_discounts(self.spectra[length - 1])).take(
            counts, mode="clip"
        )

    def discounted(self, length: int, counts: np.ndarray) -> np.ndarray:
        return counts - self.freed(length, counts)

    def unknown_count(self) -> float:
        return (
            float(np.dot(self.spectra[0], good_turing_discounts(self.spectra[0])))
            + RESERVED_MASS
        )

    def shard_of(self, ngrams: Columns) -> np.ndarray:
        return (
            splitmix64(
                splitmix64(ngrams[0].view(np.uint64)) + ngrams[1].view(np.uint64)
            )
            % self.gram_shards
        )

    def levels(self, shard: Columns) -> list[_NgramLevel]:
        """Decode a shard into trie levels, from last words to the longest n-grams. Sorted keys are delta-encoded."""
        columns = iter(shard or [np.zeros(0, dtype) for dtype in "qqqf"] * self.order)
        return [
            _NgramLevel(np.cumsum(deltas) * self.id_limit + word_ids, counts, backoffs)
            for deltas, word_ids, counts, backoffs in zip(*[columns] * 4, strict=True)
        ]

    def columns(self, levels: Sequence[_NgramLevel]) -> Columns:
        """Encode trie levels as shard columns; the inverse of ``levels``."""
        columns = []
        for level in levels:
            suffixes, word_ids = np.divmod(level.keys, self.id_limit)
            columns += (
                np.diff(suffixes, prepend=0),
                word_ids,
                level.counts,
                level.backoffs,
            )
        return columns

    def find(self, levels: Sequence[_NgramLevel], ngrams: Columns) -> list[np.ndarray]:
        """Return the index of each n-gram's last word, last two words and so on in its level, or -1 if absent."""
        indices = [0]
        for level, word_ids in zip(levels, ngrams, strict=False):
            indices.append(
                find_sorted(level.keys, indices[-1] * self.id_limit + word_ids)
            )
        return indices[1:]


@dataclass(frozen=True)
class KatzModel:
    """A trained model. Its tables are stored in the shared checkpoint directory."""

    statistics: ModelStatistics
    words: DataFrame
    grams: DataFrame
    tokens_per_shard: int


def _append_end_tokens(block: Columns) -> WordBlock:
    block = WordBlock(*block)
    return block._replace(
        lengths=block.lengths + 1,
        codes=np.insert(block.codes, np.cumsum(block.lengths), len(block.vocabulary)),
        vocabulary=np.concatenate([block.vocabulary, _END_TOKEN_HASH]),
    )


def _sum_count_of_counts(shards: DataFrame, n_lengths: int) -> list[list[int]]:
    width = MAX_DISCOUNTED_COUNT + 2
    sums = shards.agg(
        *(F.sum(col("spectrum")[i]) for i in range(n_lengths * width))
    ).first()
    return np.reshape([value or 0 for value in sums], (n_lengths, width)).tolist()


def _count_words(blocks: DataFrame, n_shards: int) -> DataFrame:
    """Build shards of word hashes, counts and log backoffs, most frequent first so that most ids are small."""
    route = Route.between(blocks.count(), n_shards, n_sums=1)

    def count_block(block_id: int, block: Columns) -> Iterator[ColumnBatch]:
        block = _append_end_tokens(block)
        return route.deal(
            block.vocabulary % n_shards,
            [np.bincount(block.codes), block.vocabulary],
            block_id,
        )

    def merge_counts(shard_id: int, partials: Columns) -> ColumnBatch:
        hashes, inverse = np.unique(partials[1], return_inverse=True)
        counts = np.bincount(inverse, partials[0]).astype(np.int64)
        order = np.argsort(-counts, kind="stable")
        columns = hashes[order], counts[order], np.zeros(len(order), np.float32)
        return make_cell_row(
            shard_id,
            [*columns, np.array([shard_id])],
            size=len(order),
            spectrum=_count_of_counts(counts),
        )

    return reduce_cells(
        route.carry(map_cells(blocks, count_block)),
        n_shards,
        merge_counts,
        _COUNT_SHARD_SCHEMA,
    )


def _encode_sentences(
    blocks: DataFrame, words: DataFrame, n_shards: int, tokens_per_shard: int
) -> DataFrame:
    """Look up the id, count and log backoff weight of each block's distinct words."""
    route = Route.between(blocks.count(), n_shards)

    def build_requests(block_id: int, block: Columns) -> Iterator[ColumnBatch]:
        hashes = _append_end_tokens(block).vocabulary
        return route.deal(hashes % n_shards, [hashes], block_id)

    def look_up_words(shard: Columns, requests: Columns) -> Columns:
        hashes, counts, backoffs, shard_id = shard or [
            np.zeros(0, dtype) for dtype in "Qqfq"
        ]
        ranks = pd.Index(hashes).get_indexer(requests[0])
        ids = np.where(
            ranks < 0, _UNKNOWN, _FIRST_ID + ranks * n_shards + shard_id.sum()
        )
        return ids, take_or_zero(counts, ranks), take_or_zero(backoffs, ranks)

    def encode_block(block_id: int, block: Columns, responses: Columns) -> ColumnBatch:
        block = _append_end_tokens(block)
        word_columns = restore_request_order(block.vocabulary % n_shards, responses)
        return make_cell_row(
            block_id,
            [block.id_key, block.lengths, block.codes, *word_columns],
            size=len(block.codes),
        )

    n_replicas = num_partitions_for(
        total(blocks, "n_distinct"), n_shards * tokens_per_shard
    )
    responses = route.answer_from(
        words, map_cells(blocks, build_requests), look_up_words, n_replicas
    )
    return cogroup_cells(
        blocks, responses, route.n_origins, encode_block, f"{CELL_SCHEMA}, size long"
    )


def _count_ngrams(sentences: DataFrame, stats: ModelStatistics) -> DataFrame:
    """Build shards of n-gram counts. Only the longest n-grams are shuffled; shorter ones are aggregated from them."""
    route = Route.between(sentences.count(), stats.gram_shards, n_sums=1)

    def count_block(block_id: int, block: Columns) -> Iterator[ColumnBatch]:
        block = _SentenceBlock(*block)
        (*ngrams, word_counts), inverse = deduplicate_rows(
            *block.grams(stats.order), block.counts[block.codes]
        )
        return route.deal(
            stats.shard_of(ngrams),
            [np.bincount(inverse), word_counts, *ngrams],
            block_id,
        )

    def merge_counts(shard_id: int, partials: Columns) -> ColumnBatch:
        counts, word_counts, *ngrams = partials
        levels, indices = [], 0
        for word_ids in ngrams:
            keys, indices = distinct(indices * stats.id_limit + word_ids)
            sums = np.bincount(indices, counts).astype(np.int64)
            if not levels:
                sums[indices] = word_counts
            levels.append(_NgramLevel(keys, sums, np.zeros(len(keys), np.float32)))
        unpadded_counts = (
            level.counts[level.keys % stats.id_limit != _VOID] for level in levels[1:]
        )
        count_of_counts = [
            n
            for level_counts in unpadded_counts
            for n in _count_of_counts(level_counts)
        ]
        return make_cell_row(
            shard_id,
            stats.columns(levels),
            size=len(levels[-1].keys),
            spectrum=count_of_counts,
        )

    return reduce_cells(
        route.carry(map_cells(sentences, count_block)),
        stats.gram_shards,
        merge_counts,
        _COUNT_SHARD_SCHEMA,
    )


def _context_sums(
    stats: ModelStatistics, shard: Columns, length: int
) -> tuple[Columns, Columns]:
    """Return the contexts of a shard's n-grams of one length, with two partial sums over their continuations.

    The sums are the count freed by discounting, and the lower-order discounted count.
    """
    levels = stats.levels(shard)[:length]
    counts = levels[-1].counts
    lower_discounted = stats.discounted(length - 1, levels[-2].counts)[
        levels[-1].keys // stats.id_limit
    ]
    context, indices = [], np.arange(len(counts))
    for level in reversed(levels[1:]):
        indices, word_ids = np.divmod(level.keys[indices], stats.id_limit)
        context.insert(0, word_ids)
    context, indices = deduplicate_rows(*context)
    is_unpadded = context[-1] != _VOID
    sums = [
        np.bincount(indices, weights)[is_unpadded]
        for weights in (stats.freed(length, counts), lower_discounted)
    ]
    return [word_ids[is_unpadded] for word_ids in context], sums


def _log_backoffs(
    indices: np.ndarray,
    sums: Columns,
    counts: np.ndarray,
    lower_counts: np.ndarray | int,
) -> np.ndarray:
    """Return log10 of the mass each context leaves for unseen words, divided by their lower-order mass."""
    freed, lower_discounted = (
        np.bincount(indices, weights, len(counts)) for weights in sums
    )
    unseen_mass = (freed + RESERVED_MASS) / (counts + RESERVED_MASS)
    lower_unseen_mass = (lower_counts - lower_discounted + RESERVED_MASS) / (
        lower_counts + RESERVED_MASS
    )
    return np.log10(unseen_mass / lower_unseen_mass).astype(np.float32)


def _compute_word_backoffs(
    words: DataFrame, ngrams: DataFrame, stats: ModelStatistics
) -> DataFrame:
    route = Route.between(stats.gram_shards, stats.word_shards, n_sums=2)

    def emit_context_sums(source_id: int, shard: Columns) -> Iterator[ColumnBatch]:
        (ids,), sums = _context_sums(stats, shard, 2)
        ranks, target_ids = np.divmod(ids - _FIRST_ID, stats.word_shards)
        return route.deal(target_ids, [*sums, ranks], source_id)

    def update_backoffs(
        target_id: int, shard: Columns, partials: Columns
    ) -> ColumnBatch:
        hashes, counts, _, shard_id = shard
        backoffs = _log_backoffs(partials[2], partials[:2], counts, stats.n_tokens)
        return make_cell_row(target_id, [hashes, counts, backoffs, shard_id])

    return cogroup_cells(
        words,
        route.carry(map_cells(ngrams, emit_context_sums)),
        stats.word_shards,
        update_backoffs,
    )


def _compute_ngram_backoffs(
    ngrams: DataFrame, stats: ModelStatistics, length: int
) -> DataFrame:
    """Compute the backoff weights for contexts of the given length."""
    route = Route.between(stats.gram_shards, stats.gram_shards, n_sums=2)

    def emit_context_sums(source_id: int, shard: Columns) -> Iterator[ColumnBatch]:
        context, sums = _context_sums(stats, shard, length + 1)
        return route.deal(stats.shard_of(context), [*sums, *context], source_id)

    def update_backoffs(
        target_id: int, shard: Columns, partials: Columns
    ) -> ColumnBatch:
        if not partials:
            return make_cell_row(target_id, shard)
        levels = stats.levels(shard)
        lower_level, level = levels[length - 2 : length]
        indices = stats.find(levels, partials[2:])[-1]
        lower_counts = lower_level.counts[level.keys // stats.id_limit]
        level.backoffs[:] = _log_backoffs(
            indices, partials[:2], level.counts, lower_counts
        )
        return make_cell_row(target_id, stats.columns(levels))

    return cogroup_cells(
        ngrams,
        route.carry(map_cells(ngrams, emit_context_sums)),
        stats.gram_shards,
        update_backoffs,
    )


def _build_count_model(
    staging: Staging, docs: DataFrame, order: int, tokens_per_shard: int
) -> KatzModel:
    """Build a model with all counts populated and backoff weights initialized to 1."""
    with ShuffleCleanupStaging(docs.sparkSession) as sentence_staging:
        with ShuffleCleanupStaging(docs.sparkSession) as block_staging:
            blocks = store_word_blocks(block_staging, docs)
            n_tokens = total(blocks, col("n_words") + col("n_docs"))
            word_shards = num_partitions_for(
                total(blocks, "n_distinct"), tokens_per_shard
            )
            words = staging.write(_count_words(blocks, word_shards))
            sentences = sentence_staging.write(
                _encode_sentences(blocks, words, word_shards, tokens_per_shard)
            )
        n_types, max_shard_size = (
            value or 0 for value in words.agg(F.sum("size"), F.max("size")).first()
        )
        gram_shards = num_partitions_for(n_tokens, tokens_per_shard)
        id_limit = _FIRST_ID + max_shard_size * word_shards
        stats = ModelStatistics(
            order, n_tokens, word_shards, gram_shards, n_types, id_limit
        )
        ngrams = staging.write(_count_ngrams(sentences, stats))
    count_of_counts = _sum_count_of_counts(words, 1) + _sum_count_of_counts(
        ngrams, order - 1
    )
    return KatzModel(
        replace(stats, spectra=count_of_counts), words, ngrams, tokens_per_shard
    )


def train_katz(
    docs: DataFrame, order: int = 3, tokens_per_shard: int = 1_200_000
) -> KatzModel:
    """Train on the full text of every row. Null text is treated as empty, and duplicate rows are each counted.

    With empty input, the model contains only the unknown word, with probability 1.
    ``tokens_per_shard`` controls task size and does not affect results.
    """
    if order < 2:
        raise ValueError("A backoff model needs an order of 2 or more.")
    with ShuffleCleanupStaging(docs.sparkSession) as staging:
        count_model = _build_count_model(staging, docs, order, tokens_per_shard)
        stats, ngrams = count_model.statistics, count_model.grams
        words = materialize_result(
            _compute_word_backoffs(count_model.words, ngrams, stats)
        )
        for length in range(2, order):
            ngrams = _compute_ngram_backoffs(
                ngrams if length == 2 else staging.write(ngrams), stats, length
            )
        return replace(count_model, words=words, grams=materialize_result(ngrams))


def _log_probabilities(
    stats: ModelStatistics, counts: Columns, backoffs: Columns, position: np.ndarray
):
    """Evaluate the Katz backoff recursion, vectorized over all tokens.

    ``counts`` and ``backoffs`` describe the n-grams ending at each token, shortest first.
    A token's context is the n-gram ending at the previous token.
    """
    length, seen = len(counts), counts[-1] > 0
    discounted = np.where(
        seen, stats.discounted(length, counts[-1]), stats.unknown_count()
    )
    if length == 1:
        return np.log10(discounted / (stats.n_tokens + RESERVED_MASS))
    lower_order = _log_probabilities(stats, counts[:-1], backoffs, position)
    direct = np.log10(discounted / (np.roll(counts[-2], 1) + RESERVED_MASS))
    backed_off = np.roll(backoffs[length - 2], 1) + lower_order
    return np.where(
        position + 2 < length, lower_order, np.where(seen, direct, backed_off)
    )


def _score_sentences(
    sentences: DataFrame, model: KatzModel, per_token: bool
) -> DataFrame:
    stats = model.statistics
    route = Route.between(sentences.count(), stats.gram_shards)

    def build_requests(block_id: int, block: Columns) -> Iterator[ColumnBatch]:
        ngrams, _ = deduplicate_rows(*_SentenceBlock(*block).grams(stats.order))
        return route.deal(stats.shard_of(ngrams), ngrams, block_id)

    def look_up_ngrams(shard: Columns, ngrams: Columns) -> Columns:
        levels = stats.levels(shard)
        matches = list(zip(levels, stats.find(levels, ngrams), strict=True))[1:]
        counts = [take_or_zero(level.counts, indices) for level, indices in matches]
        return counts + [
            take_or_zero(level.backoffs, indices) for level, indices in matches[:-1]
        ]

    def score_block(_: int, block: Columns, responses: Columns) -> ColumnBatch:
        block = _SentenceBlock(*block)
        ngrams, inverse = deduplicate_rows(*block.grams(stats.order))
        responses = [
            column[inverse]
            for column in restore_request_order(stats.shard_of(ngrams), responses)
        ]
        counts = [block.counts[block.codes], *responses[: stats.order - 1]]
        backoffs = [block.backoffs[block.codes], *responses[stats.order - 1 :]]
        scores = _log_probabilities(
            stats, counts, backoffs, concat_ranges(0, block.lengths)
        )
        base_scores = np.log10(
            (counts[0] + 0.5) / (stats.n_tokens + 0.5 * (stats.n_types + 1))
        )
        return {
            "id_key": block.id_key,
            "n_tokens": block.lengths,
            "n_known": segment_sums(counts[0] > 0, block.lengths),
            "base_score": segment_sums(base_scores, block.lengths),
            "score": segment_sums(scores, block.lengths),
            "token_scores": unflatten_lists(scores, block.lengths),
        }

    n_replicas = num_partitions_for(
        total(sentences, "size"), stats.gram_shards * model.tokens_per_shard
    )
    responses = route.answer_from(
        model.grams, map_cells(sentences, build_requests), look_up_ngrams, n_replicas
    )
    schema = (
        f"{_SCORES_SCHEMA}, token_scores array<double>" if per_token else _SCORES_SCHEMA
    )
    return cogroup_cells(sentences, responses, route.n_origins, score_block, schema)


def _score_batch(docs: DataFrame, model: KatzModel, per_token: bool) -> DataFrame:
    with ShuffleCleanupStaging(docs.sparkSession) as sentence_staging:
        with ShuffleCleanupStaging(docs.sparkSession) as block_staging:
            blocks = store_word_blocks(block_staging, docs)
            encoded = _encode_sentences(
                blocks,
                model.words,
                model.statistics.word_shards,
                model.tokens_per_shard,
            )
            sentences = sentence_staging.write(encoded)
        return materialize_result(_score_sentences(sentences, model, per_token))


def score_texts(
    docs: DataFrame, model: KatzModel, per_token: bool = False, passes: int = 3
) -> DataFrame:
    """Return one row per input row: ``doc_id, n_tokens, n_known, base_score, score``.

    ``score`` is the log10 probability of the full text and its end token, and ``base_score`` is the
    same under a unigram model with add-half smoothing. ``per_token`` adds the per-token terms of
    ``score`` as ``token_scores``. Null text is treated as empty, so it has one token. Ids may be null
    or duplicated, and other columns are ignored. Long texts are not truncated, and empty input
    produces no rows.

    Documents are scored in ``passes`` sequential batches. More passes read the model more often but
    need less scratch disk space, and do not affect results.
    """
    batch_id = pmod(xxhash64(*document_key_columns()), lit(passes))
    scored_batches = [
        _score_batch(docs.where(batch_id == i), model, per_token) for i in range(passes)
    ]
    scores = reduce(DataFrame.union, scored_batches)
    return scores.select(doc_id_from_key(), *scores.columns[1:])
