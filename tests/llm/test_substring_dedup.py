import hashlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import brute_force
from tests.llm.made_up import (
    create_documents_df,
    replace_random_words,
    edge_case_documents,
    generate_text,
    count_column_values,
)
from tillbook.llm import queries, substring_dedup
from tillbook.llm.substring_dedup import remove_repeated_spans, with_kept_bytes
from tillbook.llm.suffix_sort import DIFFERENCE_COVER, PERIOD, SuffixSorter

_REPETITIVE_BYTES_STRATEGY = st.lists(
    st.tuples(
        st.sampled_from([b"\0", b"a", b"ab", b"\xff\0", b"abcab", bytes(range(70))]),
        st.integers(1, 90),
    ),
    max_size=6,
).map(lambda runs: b"".join((unit * n_repeats)[:400] for unit, n_repeats in runs))


def test_difference_cover_generates_every_residue():
    assert {
        (a - b) % PERIOD for a in DIFFERENCE_COVER for b in DIFFERENCE_COVER
    } == set(range(PERIOD))


@settings(deadline=None, max_examples=150)
@given(
    _REPETITIVE_BYTES_STRATEGY | st.binary(max_size=200),
    st.integers(1, 3),
    st.sampled_from([7, 100, 10_000]),
)
def test_concatenated_buckets_form_suffix_array(unit, n_repeats, max_bucket_size):
    text = unit * n_repeats
    buckets = list(
        SuffixSorter(np.frombuffer(text, np.uint8)).buckets(
            np.arange(len(text)), max_bucket_size
        )
    )
    assert all(len(bucket) <= max_bucket_size for bucket in buckets)
    assert [offset for bucket in buckets for offset in bucket] == sorted(
        range(len(text)), key=lambda offset: text[offset:]
    )


def build_corpus(min_length):
    """Build a corpus with near duplicates, repeats at the length threshold, and repeats within and across document boundaries."""
    passage = "".join(map(str, range(1000, 1200)))
    at_threshold = passage[:min_length]
    below_threshold = passage[250 : 249 + min_length]
    cross_boundary = passage[500 : 500 + min_length]
    return [
        *(
            (n, replace_random_words(generate_text(n % 3, 150), n, n % 4))
            for n in range(24)
        ),
        *(
            (
                50 + n,
                f"{sep}{at_threshold}{sep} {generate_text(sep, 9)} {sep}{below_threshold}{sep}",
            )
            for n, sep in enumerate("<>")
        ),
        (
            60,
            f"{generate_text('inner', 70)} | {generate_text('between', 40)} / {generate_text('inner', 70)}",
        ),
        *[
            (61, cross_boundary[: min_length // 2]),
            (62, cross_boundary[min_length // 2 :]),
            (63, cross_boundary),
        ],
        *[(70, f"Ä{'東' * 90}é"), (71, f"Ą{'東' * 90}è")],
    ]


def assert_equals_brute_force(result_df, rows, min_length):
    spans = brute_force.find_repeated_spans([text for _, text in rows], min_length)
    expected = [
        (doc_id, doc_spans, b"".join(brute_force.split_around_spans(text, doc_spans)))
        for (doc_id, text), doc_spans in zip(rows, spans, strict=True)
    ]
    actual = [
        (row.doc_id, tuple(map(tuple, row.spans)), bytes(row.kept_bytes))
        for row in result_df.collect()
    ]
    assert Counter(actual) == Counter(expected)


@pytest.mark.parametrize("length", [200, 25])
def test_spans_match_brute_force(spark, length):
    rows = build_corpus(length) + edge_case_documents()
    assert_equals_brute_force(
        with_kept_bytes(create_documents_df(spark, rows), length), rows, length
    )


def build_corpus_with_common_passage():
    common_passage = generate_text("common", 12)
    return build_corpus(40) + [
        (
            100 + n,
            f"{generate_text(n + 9, 8)} {common_passage} {generate_text(-n - 999, 8)}",
        )
        for n in range(300)
    ]


def test_oversized_shards_are_repartitioned_without_data_loss(
    spark, many_partitions, monkeypatch
):
    plan_calls = []
    original_plan = substring_dedup._plan_deal
    monkeypatch.setattr(
        substring_dedup,
        "_plan_deal",
        lambda *args, **kwargs: plan_calls.append(args)
        or original_plan(*args, **kwargs),
    )
    rows = build_corpus_with_common_passage()
    assert_equals_brute_force(
        with_kept_bytes(create_documents_df(spark, rows, 6), 40, shard_bytes=600),
        rows,
        40,
    )
    assert len(plan_calls) > 2


def test_routing_through_relays_and_lanes_is_lossless_and_collects_no_shards(
    spark, relays, monkeypatch
):
    rows = build_corpus_with_common_passage()
    collect_results = []
    docs = create_documents_df(spark, rows, 6)
    with monkeypatch.context() as patch:
        original_collect = type(docs).collect
        patch.setattr(substring_dedup, "_LANE_BYTES", 8000)
        patch.setattr(
            type(docs),
            "collect",
            lambda df: collect_results.append(original_collect(df))
            or collect_results[-1],
        )
        result_df = with_kept_bytes(docs, 40, shard_bytes=2000)
    assert len(collect_results) > 1 and {
        len(collected_rows) for collected_rows in collect_results
    } == {1}
    assert_equals_brute_force(result_df, rows, 40)


def test_span_removal_keeps_valid_utf8_and_preserves_other_columns(spark):
    rows = build_corpus(200) + edge_case_documents()
    spans = brute_force.find_repeated_spans([text for _, text in rows], 200)
    expected = [
        (
            doc_id,
            text
            and "".join(
                part.decode(errors="ignore")
                for part in brute_force.split_around_spans(text, doc_spans)
            ),
        )
        for (doc_id, text), doc_spans in zip(rows, spans, strict=True)
    ]
    docs = create_documents_df(spark, rows)
    deduplicated_df = remove_repeated_spans(docs)
    assert deduplicated_df.columns == docs.columns
    assert count_column_values(deduplicated_df, "doc_id", "text", "spans") == Counter(
        (*row, "extra") for row in expected
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, "short"), (2, "short")], [(1, generate_text("unique", 100))]]
)
def test_corpus_without_repeated_spans_is_unchanged(spark, rows):
    assert_equals_brute_force(
        with_kept_bytes(create_documents_df(spark, rows)), rows, 200
    )


def test_query_matches_brute_force(spark, corpus_dir, sample_documents):
    expected = []
    spans = brute_force.find_repeated_spans([text for _, text in sample_documents], 200)
    for (doc_id, text), doc_spans in zip(sample_documents, spans, strict=True):
        n_bytes = len(text.encode())
        kept_bytes = b"".join(brute_force.split_around_spans(text, doc_spans))
        expected.append(
            (
                doc_id,
                n_bytes,
                n_bytes - len(kept_bytes),
                len(doc_spans),
                hashlib.sha256(kept_bytes).hexdigest(),
            )
        )
    result_df = queries.repeated_substrings(spark, corpus_dir)
    assert result_df.schema.simpleString() == (
        "struct<doc_id:bigint,n_bytes:bigint,n_removed:bigint,n_spans:bigint,kept_sha256:string>"
    )
    assert count_column_values(result_df, "*") == Counter(expected)
