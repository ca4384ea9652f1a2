"""Exact token counting that skips BPE merges for pre-tokens known to be a single token.

A string in the vocabulary does not always encode as one token, because the merges may split it differently.
Each vocabulary string is therefore encoded once up front, and takes the fast path only if it gives one token.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from tillbook.llm.arrays import segment_sums, iter_text_blocks
from tillbook.llm.corpus import text_or_empty
from tillbook.llm.vocabulary import CODE_POINT_TO_BYTE, Vocabulary, split_words


def find_single_token_words(vocabulary: Vocabulary) -> pa.Array:
    """Return all pre-tokens that are verified to encode as exactly one token."""
    suffix = vocabulary.word_end
    alphabet = set(map(chr, CODE_POINT_TO_BYTE))
    tokens = vocabulary.tokens.drop_null().to_pylist()
    words = [
        token.removesuffix(suffix)
        for token in tokens
        if token.endswith(suffix) and token != suffix
    ]
    candidates = [
        *filter(alphabet.issuperset, words),
        *vocabulary.added_letters.values(),
    ]
    return pa.array(candidates, pa.string()).filter(
        vocabulary.merge(candidates)[1] == 1
    )


def _count_block_tokens(
    texts: pa.Array, vocabulary: Vocabulary, single_token_words: pa.Array
) -> np.ndarray:
    words, words_per_text = split_words(texts)
    pre_tokens, pre_tokens_per_word = vocabulary.pre_tokens(words.dictionary)
    pre_tokens = pa.array(pre_tokens, pa.string()).dictionary_encode()
    needs_merge = ~pc.is_in(pre_tokens.dictionary, single_token_words).to_numpy(
        zero_copy_only=False
    )
    counts = np.ones(len(needs_merge), np.int64)
    counts[needs_merge] = vocabulary.merge(
        pre_tokens.dictionary.filter(needs_merge).to_pylist()
    )[1]
    tokens_per_word = segment_sums(
        counts[pre_tokens.indices.to_numpy()], pre_tokens_per_word
    )
    return segment_sums(tokens_per_word[words.indices.to_numpy()], words_per_text)


def count_tokens(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add an ``n_tokens`` column that matches the ``tokenizers`` library's count without added special tokens.

    Runs in a single scan with no shuffle. A null text is treated as empty and has zero tokens. Invalid
    UTF-8 is decoded as U+FFFD. A special token string within a text counts as one token. Rows are counted
    independently, very long texts are not truncated, and empty input gives empty output.
    """
    single_token_words = find_single_token_words(vocabulary)

    @arrow_udf("long")
    def n_tokens(texts: pa.Array) -> pa.Array:
        counts = [
            _count_block_tokens(texts[block], vocabulary, single_token_words)
            for block in iter_text_blocks(texts)
        ]
        return pa.array(np.concatenate(counts))

    return docs.withColumn("n_tokens", n_tokens(text_or_empty()))
