"""Build each document's shingle set, ordered from rare to common, and its prefix for prefix filtering.

Under any global ordering, two sets with Jaccard similarity at least t share one of the first
``n - ceil(t * n) + 1`` elements of each (Chaudhuri et al., 2006). Rare-first order reduces false candidates.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import xxhash
from pyspark.sql import DataFrame

from tillbook.llm.arrays import (
    changes,
    distinct,
    unflatten_lists,
    splitmix64,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    segment_sums,
)
from tillbook.llm.cells import Columns, ColumnBatch, cogroup_cells, map_cells
from tillbook.llm.corpus import ShuffleCleanupStaging, num_partitions_for, total
from tillbook.llm.routes import Route, restore_request_order
from tillbook.llm.word_blocks import WordBlock, store_word_blocks
from tillbook.storage.scratch import Staging

_PREFIX_SCHEMA = """id_key long, text_key long, n_shingles long, set_id string,
               neighbourhood long, n_prefix long, shared array<long>"""

_CODE_BITS = 32
_CLASS_BITS = 6


def _build_shingle_sets(
    block: WordBlock, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the block's sorted distinct shingle hashes and its distinct (document index, shingle index) pairs."""
    words = block.vocabulary[block.codes]
    offsets = lengths_to_offsets(block.lengths)
    counts = np.maximum(block.lengths - width + 1, block.lengths > 0)
    starts = concat_ranges(offsets[:-1], counts)
    doc_ends = np.repeat(offsets[1:], counts)
    hashes = np.zeros(len(starts), np.uint64)
    for i in range(width):
        hashes = np.where(
            starts + i < doc_ends,
            splitmix64(hashes + words.take(starts + i, mode="clip")),
            hashes,
        )
    shingles, codes = np.unique(hashes, return_inverse=True)
    pairs = np.sort(lengths_to_segment_ids(counts) << _CODE_BITS | codes)
    pairs = pairs[changes(pairs)]
    return shingles, pairs >> _CODE_BITS, pairs & ((1 << _CODE_BITS) - 1)


def _shard_of(shingles: np.ndarray, n_shards: int) -> np.ndarray:
    return (shingles >> 32) * n_shards >> 32


def _frequency_classes(asked: Columns) -> Columns:
    """Return ``floor(log2(document frequency))`` for each requested shingle."""
    counts, keys = asked
    inverse = distinct(keys)[1]
    return [np.log2(np.bincount(inverse, counts)).astype(np.uint8)[inverse]]


def _build_prefix_rows(
    block: WordBlock,
    sorted_shingles: np.ndarray,
    freq_classes: np.ndarray,
    sizes: np.ndarray,
    threshold: Fraction,
) -> ColumnBatch:
    """Build a block's prefix rows from its concatenated shingle sets and their frequency classes."""
    starts = lengths_to_offsets(sizes)[:-1]
    n_unique = segment_sums(freq_classes == 0, sizes)
    min_overlap = -(-sizes * threshold.numerator // threshold.denominator)
    n_prefix = np.maximum(np.minimum(sizes - min_overlap + 1, sizes) - n_unique, 0)

    set_ids = [None] * len(sizes)
    neighbourhoods = [None] * len(sizes)
    seen = set()
    n_shared = np.zeros_like(sizes)
    for doc in np.flatnonzero(n_prefix).tolist():
        set_ids[doc] = xxhash.xxh3_128_hexdigest(
            sorted_shingles[starts[doc] : starts[doc] + sizes[doc]]
        )
        if set_ids[doc] not in seen:
            seen.add(set_ids[doc])
            shared_start = starts[doc] + n_unique[doc]
            neighbourhoods[doc] = int(
                sorted_shingles[
                    shared_start
                    + freq_classes[shared_start : shared_start + n_prefix[doc]].argmax()
                ]
            )
            n_shared[doc] = sizes[doc] - n_unique[doc]
    return {
        "id_key": block.id_key,
        "text_key": block.text_key,
        "n_shingles": sizes,
        "set_id": set_ids,
        "neighbourhood": neighbourhoods,
        "n_prefix": n_prefix,
        "shared": unflatten_lists(
            sorted_shingles[concat_ranges(starts + n_unique, n_shared)], n_shared
        ),
    }


def store_prefixes(
    staging: Staging,
    docs: DataFrame,
    width: int,
    threshold: Fraction,
    shingles_per_shard: int,
) -> DataFrame:
    """Write one row per document with its key, ``n_shingles`` and the columns needed for a similarity join.

    A shingle unique to one document cannot match, so only the ``shared`` shingles are listed, of which
    the first ``n_prefix`` are in the prefix. ``neighbourhood`` is the most frequent of those prefix
    shingles, and ``set_id`` is a digest of the whole set. ``set_id`` is null if the prefix has no shared
    shingle; ``neighbourhood`` is null for later duplicates of a set within a block.

    Document frequencies are counted across the corpus using a truncated hash. A collision can only
    inflate a shingle's frequency, and does so for all documents alike, so no similar pair is missed.
    """
    with ShuffleCleanupStaging(docs.sparkSession) as temp_staging:
        blocks_df = store_word_blocks(temp_staging, docs)
        n_shards = num_partitions_for(total(blocks_df, "n_words"), shingles_per_shard)
        route = Route.between(blocks_df.count(), n_shards, n_sums=1)

        def count_shingles(block_id: int, block: Columns) -> Iterator[ColumnBatch]:
            shingles, _, codes = _build_shingle_sets(WordBlock(*block), width)
            counts = np.bincount(codes).astype(np.uint32)
            return route.deal(
                _shard_of(shingles, n_shards),
                [counts, shingles.astype(np.uint32)],
                block_id,
            )

        def build_prefixes(_: int, block: Columns, responses: Columns) -> ColumnBatch:
            block = WordBlock(*block)
            shingles, doc_indices, codes = _build_shingle_sets(block, width)
            (freq_classes,) = restore_request_order(
                _shard_of(shingles, n_shards), responses or [np.zeros(0, np.uint8)]
            )
            codes = np.sort(
                (doc_indices << _CLASS_BITS | freq_classes[codes]) << _CODE_BITS | codes
            )
            codes &= (1 << _CODE_BITS) - 1
            sizes = np.bincount(doc_indices, minlength=len(block.lengths))
            return _build_prefix_rows(
                block,
                shingles.view(np.int64)[codes],
                freq_classes[codes],
                sizes,
                threshold,
            )

        frequencies_df = temp_staging.write(
            route.answer_together(
                map_cells(blocks_df, count_shingles), _frequency_classes
            )
        )
        return staging.write(
            cogroup_cells(
                blocks_df,
                frequencies_df,
                route.n_origins,
                build_prefixes,
                _PREFIX_SCHEMA,
            )
        )
