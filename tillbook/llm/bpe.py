"""BPE encoding and decoding, with a lexicon of frequent words to speed up encoding.

Spark counts words across all documents. The most frequent are encoded once and compiled into a
transducer (``lexicon``), which every executor memory-maps. Words in the lexicon skip normalization,
splitting and merging; all others fall back to exact BPE merging. The lexicon therefore affects only
performance: token IDs always match those of the ``tokenizers`` library without added special tokens.
"""

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, coalesce, col, desc

from tillbook.llm.arrays import (
    unflatten_strings,
    balanced_slices,
    flatten_lists,
    unflatten_lists,
    lengths_to_offsets,
    segment_sums,
    iter_text_blocks,
)
from tillbook.llm.cells import ColumnBatch, map_text_blocks
from tillbook.llm.corpus import ShuffleCleanupStaging, text_or_empty
from tillbook.llm.lexicon import Lexicon, compile_lexicon
from tillbook.llm.vocabulary import CODE_POINT_TO_BYTE, Vocabulary, split_words
from tillbook.storage.scratch import new_folder

MAX_LEXICON_WORDS = 100_000
# Longer words always fall back to BPE merging. Together with the word limit, this bounds the lexicon size.
_MAX_ENTRY_BYTES = 48
_IDS_PER_BLOCK = 1 << 20


def _count_words(docs: pa.RecordBatch) -> Iterator[ColumnBatch]:
    words, _ = split_words(docs["text"])
    is_short = pc.binary_length(words.dictionary).to_numpy() <= _MAX_ENTRY_BYTES
    yield {
        "word": words.dictionary.filter(is_short),
        "n": np.bincount(words.indices.to_numpy())[is_short],
    }


def find_frequent_words(docs: DataFrame, limit: int) -> pa.Array:
    """Return up to ``limit`` of the most frequent words that occur at least twice.

    The frequency cutoff is computed first from a histogram of the highest counts, so at most
    ``limit`` words are collected to the driver. Words tied at the cutoff are all excluded.
    """
    partial_counts = map_text_blocks(
        docs.select(text_or_empty().alias("text")), _count_words, "word binary, n long"
    )
    with ShuffleCleanupStaging(docs.sparkSession) as staging:
        word_counts = staging.write(
            partial_counts.groupBy("word").agg(F.sum("n").alias("n")).filter("n > 1")
        )
        histogram = (
            word_counts.groupBy("n")
            .count()
            .orderBy(desc("n"))
            .limit(limit + 1)
            .collect()
        )
        cumulative_words = np.cumsum([n_words for _, n_words in histogram])
        cutoff = next(
            (
                n
                for (n, _), total in zip(histogram, cumulative_words, strict=True)
                if total > limit
            ),
            0,
        )
        return (
            word_counts.filter(col("n") > cutoff)
            .select("word")
            .toArrow()["word"]
            .combine_chunks()
        )


def distribute_lexicon(
    docs: DataFrame, vocabulary: Vocabulary, n_words: int = MAX_LEXICON_WORDS
) -> str:
    """Compile a lexicon of frequent words, distribute it to all executors, and return its file name."""
    words = find_frequent_words(docs, n_words)
    entries = dict(
        zip(words.to_pylist(), vocabulary.encode_words(words).to_pylist(), strict=True)
    )
    folder = new_folder(docs.sparkSession, "lexicon")
    file_name = f"lexicon-{uuid.uuid4().hex}.bin"
    folder.create(file_name, compile_lexicon(entries))
    docs.sparkSession.sparkContext.addFile((folder / file_name).uri())
    return file_name


def _encode_block(
    texts: pa.Array, vocabulary: Vocabulary, lexicon: Lexicon
) -> pa.Array:
    words, words_per_text = split_words(texts)
    in_lexicon, lexicon_encodings = lexicon.look_up(words.dictionary)
    encodings = pa.concat_arrays(
        [
            lexicon_encodings,
            vocabulary.encode_words(words.dictionary.filter(~in_lexicon)),
        ]
    )
    encoding_indices = (
        np.where(
            in_lexicon,
            np.cumsum(in_lexicon),
            len(lexicon_encodings) + np.cumsum(~in_lexicon),
        )
        - 1
    )
    ids, tokens_per_word = flatten_lists(
        encodings.take(encoding_indices[words.indices.to_numpy()])
    )
    return unflatten_lists(ids, segment_sums(tokens_per_word, words_per_text))


def _encode_blocks(
    batches: Iterator[pa.Array], vocabulary: Vocabulary, lexicon_name: str
) -> Iterator[pa.Array]:
    lexicon = Lexicon(SparkFiles.get(lexicon_name))
    for texts in batches:
        yield from (
            _encode_block(texts[block], vocabulary, lexicon)
            for block in iter_text_blocks(texts)
        )


def encode(
    docs: DataFrame, vocabulary: Vocabulary, lexicon_name: str | None = None
) -> DataFrame:
    """Add an ``ids`` column with the token IDs of each text, without shuffling the documents.

    ``lexicon_name`` must come from ``distribute_lexicon`` for this vocabulary and session; by default
    a lexicon is built from ``docs``. Null text is treated as empty and produces no IDs. Invalid UTF-8
    is read as U+FFFD. Special token strings in the text are encoded as those tokens. Rows are encoded
    independently, long texts are never split or truncated, and empty input produces empty output.
    """
    lexicon_name = lexicon_name or distribute_lexicon(docs, vocabulary)

    @arrow_udf("array<int>")
    def encode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from _encode_blocks(batches, vocabulary, lexicon_name)

    return docs.withColumn("ids", encode_udf(text_or_empty()))


def _decode_block(ids: pa.Array, vocabulary: Vocabulary) -> pa.Array:
    flat_ids = ids.flatten().fill_null(-1).to_numpy()
    tokens = vocabulary.tokens.take(
        pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(vocabulary.tokens)))
    )
    lengths = segment_sums(
        tokens.is_valid().to_numpy(zero_copy_only=False),
        pc.list_value_length(ids).to_numpy(),
    )
    joined = pc.binary_join(
        unflatten_lists(tokens.drop_null(), lengths),
        "" if vocabulary.decodes_bytes else " ",
    )
    if not vocabulary.decodes_bytes:
        return joined
    byte_strings = (
        text.translate(CODE_POINT_TO_BYTE).encode("latin-1")
        for text in joined.to_pylist()
    )
    return pa.array(
        [text.decode(errors="replace") for text in byte_strings], pa.string()
    )


def _decode_blocks(
    batches: Iterator[pa.Array], vocabulary: Vocabulary
) -> Iterator[tuple[pa.Array, pa.Array]]:
    """Yield token ID lists with their decoded texts, in blocks with a bounded number of IDs."""
    for ids in batches:
        for block in balanced_slices(
            pc.list_value_length(ids).to_numpy(), _IDS_PER_BLOCK
        ):
            yield ids[block], _decode_block(ids[block], vocabulary)


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add a ``decoded`` column with the text of ``ids``, keeping special tokens.

    If the tokenizer file defines no decoder, the raw tokens are joined with spaces. A null list is
    treated as empty, and null or out-of-vocabulary IDs are skipped.
    """

    @arrow_udf("string")
    def decode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from (texts for _, texts in _decode_blocks(batches, vocabulary))

    return df.withColumn("decoded", decode_udf(coalesce("ids", array())))


def encode_and_decode(
    docs: DataFrame, vocabulary: Vocabulary, lexicon_name: str | None = None
) -> DataFrame:
    """Encode and then decode in a single Python worker, adding ``packed_ids`` and ``decoded``.

    IDs are packed in the token file format: little-endian unsigned 32-bit integers.
    """
    lexicon_name = lexicon_name or distribute_lexicon(docs, vocabulary)
    output_cols = ["packed_ids", "decoded"]

    @arrow_udf("packed_ids binary, decoded string")
    def round_trip_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids, texts in _decode_blocks(
            _encode_blocks(batches, vocabulary, lexicon_name), vocabulary
        ):
            flat_ids, lengths = flatten_lists(ids)
            packed_ids = unflatten_strings(
                flat_ids.astype("<u4"), 4 * lengths_to_offsets(lengths)
            ).cast(pa.binary())
            yield pa.StructArray.from_arrays([packed_ids, texts], output_cols)

    result_struct = round_trip_udf(text_or_empty())
    return docs.withColumns({name: result_struct[name] for name in output_cols})
