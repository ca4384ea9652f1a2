import math
import zlib
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import brute_force
from tests.llm.made_up import (
    create_documents_df,
    edge_case_documents,
    generate_text,
    count_column_values,
)
from tillbook.llm import queries
from tillbook.llm.arrays import BLOCK_BYTES
from tillbook.llm.crc_matrices import crc32
from tillbook.llm.resampling import (
    ResamplingConfig,
    kl_divergence,
    importance_ranks,
    resample,
)

RESULT_COLUMNS = ("doc_id", "n_features", "weight", "score", "rank")
TARGET_SYLLABLES = "ba be bi"


@settings(deadline=None)
@given(st.lists(st.tuples(st.binary(max_size=70), st.sampled_from([1, 1, 2, 64]))))
def test_crc32_matches_zlib_for_any_length(parts):
    strings = [chunk * n_repeats for chunk, n_repeats in parts]
    assert crc32(pa.array([b"skipped", *strings])[1:]).tolist() == list(
        map(zlib.crc32, strings)
    )


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize(
    ("percent", "min_words", "width", "buckets"), [(29, 20, 3, 10_000), (100, 0, 1, 7)]
)
def test_ranks_match_brute_force(spark, percent, min_words, width, buckets):
    rows = (
        edge_case_documents()
        + [(n, generate_text(n, n % 50)) for n in range(150)]
        + [(200, "It's A_b-c,d`e{f}@9:Z[0/")] * 2
    )
    target_texts = [None, "", generate_text("target", 500), "WORD word"]
    target_df = create_documents_df(spark, list(enumerate(target_texts))).drop("doc_id")
    result_df = importance_ranks(
        create_documents_df(spark, rows),
        target_df,
        ResamplingConfig(percent / 100, min_words, width, buckets, 5),
    )
    expected = brute_force.rank_by_importance(
        rows, target_texts, percent, min_words, width, buckets, 5
    )
    assert count_column_values(result_df, *RESULT_COLUMNS) == Counter(expected)


@pytest.mark.usefixtures("many_partitions")
def test_ties_break_by_smaller_id_and_duplicates_can_be_partially_sampled(spark):
    rows = [(n, "same") for n in range(3000)] + [(7, "same")] * 3000
    result_df = importance_ranks(
        create_documents_df(spark, rows),
        create_documents_df(spark, []),
        ResamplingConfig(0.5, 1, 1),
    )
    expected = brute_force.rank_by_importance(rows, [], 50, 1, 1, 10_000, 0)
    assert (
        0 < sum(rank is not None for doc_id, *_, rank in expected if doc_id == 7) < 3000
    )
    assert count_column_values(result_df, *RESULT_COLUMNS) == Counter(expected)


def test_texts_and_words_larger_than_block_are_not_truncated(spark):
    rows = [
        (1, "ñx" * (BLOCK_BYTES // 2) + " end"),
        (2, f"{'long' * 25} " * (BLOCK_BYTES // 80) + "end"),
    ]
    result_df = importance_ranks(
        create_documents_df(spark, rows, 1),
        create_documents_df(spark, [(0, "end")]),
        ResamplingConfig(0.5, 1, 1),
    )
    assert count_column_values(result_df, *RESULT_COLUMNS) == Counter(
        brute_force.rank_by_importance(rows, ["end"], 50, 1, 1, 10_000, 0)
    )


def test_resample_favors_target_distribution_and_leaves_rows_unchanged(spark):
    rows = [
        (
            n,
            (
                generate_text(n, 80, TARGET_SYLLABLES)
                if n % 5 == 0
                else generate_text(n, 80)
            ),
        )
        for n in range(500)
    ]
    docs = create_documents_df(spark, rows)
    sampled_df = resample(
        docs,
        create_documents_df(
            spark, [(0, generate_text("target", 100_000, TARGET_SYLLABLES))]
        ),
        ResamplingConfig(),
    )
    assert sampled_df.columns == docs.columns
    sample = count_column_values(sampled_df, "doc_id", "text", "rank")
    assert sample.total() == 50 and sample <= Counter((*row, "extra") for row in rows)
    assert sum(doc_id % 5 == 0 for doc_id, *_ in sample) >= 35


def test_kl_divergence_matches_definition_and_is_zero_for_identical_inputs(spark):
    def compute_bucket_probabilities(words):
        counts = Counter(zlib.crc32(word.encode()) % 7 for word in words)
        return [(counts[bucket] + 1) / (len(words) + 7) for bucket in range(7)]

    unigram_config = ResamplingConfig(width=1, buckets=7)
    target_df = create_documents_df(spark, [(1, "A a b")])
    docs = create_documents_df(spark, [(1, "c d"), (1, "c d"), (None, "a"), (2, None)])
    expected = sum(
        p * math.log(p / q)
        for p, q in zip(
            compute_bucket_probabilities("aab"),
            compute_bucket_probabilities("cdcda"),
            strict=True,
        )
    )
    assert kl_divergence(target_df, docs, unigram_config) == pytest.approx(expected)
    assert (
        kl_divergence(target_df, target_df, unigram_config)
        == kl_divergence(docs.limit(0), docs.limit(0), unigram_config)
        == 0
    )


def test_empty_input_returns_no_rows(spark):
    assert not importance_ranks(
        create_documents_df(spark, []),
        create_documents_df(spark, []),
        ResamplingConfig(),
    ).collect()


@pytest.mark.parametrize(
    "wrong", [{"share": 1.5}, {"width": 0}, {"buckets": 0}, {"buckets": 2**30}]
)
def test_rejects_invalid_config(wrong):
    with pytest.raises(ValueError):
        ResamplingConfig(**wrong)


def test_query_matches_brute_force(spark, corpus_dir, sample_documents):
    target_texts = pq.read_table(f"{corpus_dir}/benchmark.parquet")["text"].to_pylist()
    result_df = queries.benchmark_like_sample(spark, corpus_dir)
    assert result_df.dtypes == [(name, "bigint") for name in RESULT_COLUMNS]
    expected = brute_force.rank_by_importance(
        sample_documents, target_texts, 10, 20, 1, 10_000, 2024
    )
    assert count_column_values(result_df, "*") == Counter(expected)
