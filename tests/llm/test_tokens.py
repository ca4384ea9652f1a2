import hashlib
import json
import struct
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from tests.llm.made_up import (
    create_documents_df,
    edge_case_documents,
    generate_text,
    count_column_values,
)
from tillbook.llm import bpe, queries
from tillbook.llm.arrays import BLOCK_BYTES
from tillbook.llm.lexicon import Lexicon, compile_lexicon
from tillbook.llm.token_counts import count_tokens, find_single_token_words
from tillbook.llm.vocabulary import Vocabulary, split_words, resolve_tokenizer_path

_EDGE_CASE_STRINGS = [
    *(
        " ",
        "  ",
        "\n",
        "\t",
        "\xa0",
        "\x85",
        "\u1680",
        "\u2003",
        "\u205f",
        "\u3000",
        "\x1c",
        "\u200b",
    ),
    *(
        "'s",
        "'LL",
        "'",
        "Σ",
        "İ",
        "ß",
        "e\u0301",
        "\u0301",
        "한",
        "\u1112\u1161",
        "🙂",
        "²",
        "12",
        "à",
        "”",
    ),
    *(
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
        "</w>",
        "the",
        "aaaaa",
        "!!",
        "ab" * 40,
    ),
]
_TEXT_STRATEGY = st.lists(
    st.sampled_from(_EDGE_CASE_STRINGS) | st.text(max_size=5), max_size=12
).map("".join)


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def tokenizers(request):
    path = resolve_tokenizer_path(request.param)
    return Vocabulary(path), Tokenizer.from_file(path)


def reference_token_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def build_lexicon(directory, entries):
    (directory / "lexicon").write_bytes(compile_lexicon(entries))
    return Lexicon(directory / "lexicon")


@settings(deadline=None, max_examples=400)
@given(text=_TEXT_STRATEGY)
def test_per_word_encoding_matches_reference_tokenizer(tokenizers, text):
    vocabulary, tokenizer = tokenizers
    words, _ = split_words(pa.array([text]))
    assert vocabulary.encode_words(
        words.dictionary_decode()
    ).flatten().to_pylist() == reference_token_ids(tokenizer, text)


def test_simple_words_match_reference_tokenizer_across_code_points(tokenizers):
    vocabulary, tokenizer = tokenizers
    templates = (
        "{0}",
        " {0}",
        " a{0}{0}.",
        " {0}Σ?",
        "é{0}s,",
        " {0}\u0301!",
        "  {0};:",
    )
    words = [
        template.format(chr(code_point))
        for code_point in range(0x600)
        for template in templates
    ]
    encoded = vocabulary.encode_words(pa.array(words, pa.binary()))
    assert encoded.to_pylist() == [
        reference_token_ids(tokenizer, word) for word in words
    ]


@settings(deadline=None)
@given(
    entries=st.dictionaries(
        st.text("ab\0ÿ", max_size=5), st.lists(st.integers(0, 3), max_size=4)
    ),
    others=st.lists(st.text("ab\0ÿ", max_size=6)),
)
def test_lexicon_lookup_finds_exactly_the_compiled_entries(
    tmp_path_factory, entries, others
):
    lexicon = build_lexicon(
        tmp_path_factory.mktemp("lexicon"),
        {word.encode(): ids for word, ids in entries.items()},
    )
    lookup_words = [*others, *entries]
    found, ids = lexicon.look_up(pa.array(lookup_words, pa.string()))
    assert found.tolist() == [word in entries for word in lookup_words]
    assert ids.to_pylist() == [
        entries[word] for word in lookup_words if word in entries
    ]


def test_lexicon_shares_suffixes_of_words_with_different_ids(tmp_path):
    stems = [b"walk", b"jump", b"play"]
    suffixes = [b"ing", b"ed", b"s"]
    entries = {
        stem + suffix: [i, 10 + j]
        for i, stem in enumerate(stems)
        for j, suffix in enumerate(suffixes)
    }
    assert (
        build_lexicon(tmp_path, entries).n_arcs == len(b"".join(stems + suffixes)) + 1
    )


def test_ids_decoded_text_and_counts_match_reference_tokenizer(spark, tokenizers):
    vocabulary, tokenizer = tokenizers
    rows = edge_case_documents() + [
        (1, "".join(_EDGE_CASE_STRINGS)),
        (2, " ".join(_EDGE_CASE_STRINGS) * 2),
        (3, generate_text(3, 9000).replace(" ", "")),
    ]
    docs = create_documents_df(spark, rows)
    encoded_df = bpe.encode(
        docs, vocabulary, bpe.distribute_lexicon(docs, vocabulary, n_words=500)
    )
    result_rows = count_tokens(bpe.decode(encoded_df, vocabulary), vocabulary).collect()
    assert Counter((row.doc_id, row.text) for row in result_rows) == Counter(rows)
    for row in result_rows:
        ids = reference_token_ids(tokenizer, row.text)
        assert (row.ids, row.n_tokens) == (ids, len(ids))
        assert row.decoded == tokenizer.decode(ids, skip_special_tokens=False)
        assert row.decoded == (row.text or "") or not vocabulary.decodes_bytes


def test_round_trip_handles_edge_cases_and_text_larger_than_block(spark, tokenizers):
    vocabulary, tokenizer = tokenizers
    word = " " + "international" * 4
    n_words = BLOCK_BYTES // 50
    docs = create_documents_df(
        spark, [*edge_case_documents(), (1, word * n_words)]
    ).withColumn("decoded", lit(0))
    conf_before = spark.conf.getAll
    result_rows = bpe.encode_and_decode(docs, vocabulary).collect()
    assert (
        len(result_rows) == len(edge_case_documents()) + 1
        and conf_before.items() <= spark.conf.getAll.items()
    )
    for row in result_rows:
        ids = (
            reference_token_ids(tokenizer, word) * n_words
            if row.doc_id == 1
            else reference_token_ids(tokenizer, row.text)
        )
        assert (row.packed_ids, row.ids) == (
            struct.pack(f"<{len(ids)}I", *ids),
            "extra",
        )
        assert row.decoded == tokenizer.decode(ids, skip_special_tokens=False)


def test_decode_skips_null_and_out_of_range_ids(spark, tokenizers):
    vocabulary, tokenizer = tokenizers
    ids_df = spark.createDataFrame(
        [(None,), ([],), ([600, None, -1, 10**6, 127],)], "ids array<int>"
    )
    assert [row.decoded for row in bpe.decode(ids_df, vocabulary).collect()] == [
        "",
        "",
        tokenizer.decode([600, 127]),
    ]


def test_empty_input_returns_no_rows(spark, tokenizers):
    vocabulary = tokenizers[0]
    docs = create_documents_df(spark, [])
    assert not count_tokens(
        bpe.decode(bpe.encode(docs, vocabulary), vocabulary), vocabulary
    ).collect()
    assert not bpe.encode_and_decode(docs, vocabulary).collect()


def test_frequent_words_exclude_ties_that_would_exceed_limit(spark):
    docs = create_documents_df(spark, [(1, " a a a a b b b c c"), (2, " d d e")])
    assert [
        sorted(bpe.find_frequent_words(docs, limit).to_pylist()) for limit in (3, 9)
    ] == [
        [b" a", b" b"],
        [b" a", b" b", b" c", b" d"],
    ]


def write_modified_tokenizer(directory, modify_model):
    spec = json.loads(
        Path(resolve_tokenizer_path("word_bpe_49k.json")).read_text(encoding="utf-8")
    )
    modify_model(spec["model"])
    (directory / "changed.json").write_text(json.dumps(spec))
    return str(directory / "changed.json")


def test_single_token_words_exclude_entries_unreachable_by_merges(tmp_path):
    path = write_modified_tokenizer(tmp_path, lambda model: model["merges"].pop())
    single_token_words = find_single_token_words(Vocabulary(path)).to_pylist()
    assert "jekyll</w>" in Tokenizer.from_file(path).get_vocab()
    assert "jekyll" not in single_token_words and "the" in single_token_words


def test_rejects_unsupported_tokenizer(tmp_path):
    with pytest.raises(ValueError, match="supported"):
        Vocabulary(
            write_modified_tokenizer(tmp_path, lambda model: model.update(dropout=0.1))
        )


def test_queries_match_reference_tokenizer(spark, corpus_dir, sample_documents):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path("word_bpe_49k.json"))
    expected_digests = []
    expected_counts = []
    for doc_id, text in sample_documents:
        ids = reference_token_ids(tokenizer, text)
        payloads = (
            struct.pack(f"<{len(ids)}I", *ids),
            tokenizer.decode(ids, skip_special_tokens=False).encode(),
        )
        expected_digests.append(
            (
                doc_id,
                len(ids),
                *(hashlib.sha256(payload).hexdigest() for payload in payloads),
            )
        )
        expected_counts.append((doc_id, len(text.encode()), len(ids), len(ids) > 2048))
    round_trips_df = queries.token_round_trips(spark, corpus_dir)
    counts_df = queries.token_counts(spark, corpus_dir)
    assert (
        round_trips_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("there_and_back(")
        == 1
    )
    assert count_column_values(
        round_trips_df, "doc_id", "n_tokens", "ids_sha256", "decoded_sha256"
    ) == Counter(expected_digests)
    assert count_column_values(
        counts_df, "doc_id", "n_bytes", "n_tokens", "over_limit"
    ) == Counter(expected_counts)
