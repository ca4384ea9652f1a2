"""Encode documents as blocks of hashed words, the storage and shuffle format of the n-gram operators."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import monotonically_increasing_id

from tillbook.llm.arrays import (
    flatten_strings,
    is_whitespace,
    splitmix64,
    concat_ranges,
    sliding_window_values,
)
from tillbook.llm.cells import CELL_SCHEMA, ColumnBatch, map_text_blocks, make_cell_row
from tillbook.llm.corpus import document_key_columns, text_or_empty
from tillbook.storage.scratch import Staging

_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


class WordBlock(NamedTuple):
    """Dictionary-encoded documents: ``lengths`` holds word counts and ``codes`` indexes ``vocabulary``."""

    id_key: np.ndarray
    text_key: np.ndarray
    lengths: np.ndarray
    codes: np.ndarray
    vocabulary: np.ndarray


def _hash_byte_ranges(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash each byte range from its length and all of its 8-byte chunks."""
    windows = sliding_window_values(
        np.concatenate([data, np.zeros(8, np.uint8)]), "<u8"
    )

    def hash_chunk(pos: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        return splitmix64(
            (windows[pos] & _LOW_BYTE_MASKS.take(remaining, mode="clip"))
            + splitmix64(remaining.view(np.uint64))
        )

    hashes = hash_chunk(starts, lengths)
    long_idx = np.flatnonzero(lengths > 8)
    n_extra_chunks = (lengths[long_idx] - 1) // 8
    range_idx = np.repeat(long_idx, n_extra_chunks)
    chunk_offsets = 8 * concat_ranges(1, n_extra_chunks)
    np.add.at(
        hashes,
        range_idx,
        hash_chunk(
            starts[range_idx] + chunk_offsets, lengths[range_idx] - chunk_offsets
        ),
    )
    return hashes


def _hash_words(docs: pa.RecordBatch) -> Iterator[ColumnBatch]:
    data, offsets = flatten_strings(pc.ascii_lower(docs["text"]))
    is_boundary = np.diff(is_whitespace(data), prepend=True, append=True)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    is_word = ~is_whitespace(data[boundaries[:-1]])
    starts = boundaries[:-1][is_word]
    codes, vocabulary = pd.factorize(
        _hash_byte_ranges(data, starts, np.diff(boundaries)[is_word])
    )
    lengths = np.diff(np.searchsorted(starts, offsets))
    block = WordBlock(
        docs["id_key"].to_numpy(),
        docs["text_key"].to_numpy(),
        lengths,
        codes,
        vocabulary,
    )
    yield make_cell_row(
        0, block, n_docs=len(docs), n_words=len(codes), n_distinct=len(vocabulary)
    )


def store_word_blocks(staging: Staging, docs: DataFrame) -> DataFrame:
    """Write the documents to staging as one cell per block, with ``n_docs``, ``n_words`` and ``n_distinct``.

    Text is split on ASCII whitespace, A-Z is lowercased, and each word is identified by a 64-bit
    hash. Block IDs are assigned at write time, so a task retry cannot change them.
    """
    texts = docs.select(*document_key_columns(), text_or_empty().alias("text"))
    blocks = map_text_blocks(
        texts, _hash_words, f"{CELL_SCHEMA}, n_docs long, n_words long, n_distinct long"
    )
    return staging.write(blocks.withColumn("target", monotonically_increasing_id()))
