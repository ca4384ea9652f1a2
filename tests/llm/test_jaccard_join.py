import random
from collections import Counter
from itertools import combinations

import pytest

from tests.llm import brute_force
from tests.llm.made_up import (
    create_documents_df,
    replace_random_words,
    edge_case_documents,
    generate_text,
    count_column_values,
)
from tillbook.llm import queries
from tillbook.llm.jaccard_join import (
    SimilarityConfig,
    _deduplicate_sets,
    drop_near_duplicates,
    jaccard_components,
    jaccard_join,
    jaccard_link_counts,
)
from tillbook.storage.scratch import Staging

COLUMNS = ("doc_id", "n_shingles", "component_id")


def near_duplicate_documents():
    """Return near-duplicates above and below the threshold, a transitive chain, and pairs at exactly 0.8 and 0.9."""
    rows = [
        (n, replace_random_words(generate_text(n % 4, 60 + 30 * (n % 4)), n, n % 7))
        for n in range(120)
    ]
    chain_words = generate_text("chain", 160).split()
    rows += [(200 + n, " ".join(chain_words[3 * n : 3 * n + 100])) for n in range(15)]
    for first_id, lengths in {
        300: (12, 11),
        310: (11, 10),
        320: (14, 12),
        330: (13, 11),
    }.items():
        unique_words = [f"w{first_id}x{n}" for n in range(20)]
        rows += [
            (first_id + n, " ".join(unique_words[:length]))
            for n, length in enumerate(lengths)
        ]
    return rows


@pytest.mark.parametrize(("width", "threshold"), [(3, 0.9), (5, 0.8)])
def test_components_match_brute_force(spark, width, threshold):
    rows = near_duplicate_documents() + edge_case_documents()
    result_df = jaccard_components(
        create_documents_df(spark, rows), SimilarityConfig(width, threshold)
    )
    assert count_column_values(result_df, *COLUMNS) == Counter(
        brute_force.find_connected_components(rows, width, threshold)
    )


def test_components_match_brute_force_with_relay_shuffle(spark, relays):
    rows = near_duplicate_documents()
    result_df = jaccard_components(
        create_documents_df(spark, rows, partitions=7),
        SimilarityConfig(3, 0.9, shingles_per_shard=400),
    )
    assert count_column_values(result_df, *COLUMNS) == Counter(
        brute_force.find_connected_components(rows, 3, 0.9)
    )


def test_components_match_brute_force_when_cluster_spans_many_tiles(
    spark, many_partitions
):
    large_cluster = [
        (1000 + n, replace_random_words(generate_text("crowd", 120), n, n % 4))
        for n in range(300)
    ]
    rows = near_duplicate_documents() + large_cluster
    small_task_config = SimilarityConfig(
        3, 0.9, shingles_per_shard=5000, shingles_per_tile=6000
    )
    result_df = jaccard_components(
        create_documents_df(spark, rows, partitions=5), small_task_config
    )
    assert count_column_values(result_df, *COLUMNS) == Counter(
        brute_force.find_connected_components(rows, 3, 0.9)
    )


def test_template_variants_are_replicated_only_to_tiles_sharing_a_slot_value(spark):
    rng = random.Random(0)
    template = [generate_text(part, 12) for part in range(8)]
    variants = [[(part, rng.randrange(8000)) for part in template] for _ in range(8000)]
    rows = [
        (n, " ".join(f"{part} {value}" for part, value in variant))
        for n, variant in enumerate(variants)
    ]
    n_overlapping_pairs = sum(
        n * (n - 1)
        for n in Counter(
            slot_value for variant in variants for slot_value in variant
        ).values()
    )
    with Staging(spark) as staging:
        _, shingle_sets = _deduplicate_sets(
            staging, create_documents_df(spark, rows), SimilarityConfig(3, 0.75)
        )
        groups_df = shingle_sets.groups(shingle_sets.light)
        assert groups_df.select("tile").distinct().count() > 60
        assert (
            0
            < shingle_sets.candidates(groups_df).count()
            <= n_overlapping_pairs
            < 9 * len(rows)
        )


def test_join_returns_each_link_between_distinct_sets_once(spark):
    rows = near_duplicate_documents()
    members_df, links_df = jaccard_join(
        create_documents_df(spark, rows),
        SimilarityConfig(3, 0.7, shingles_per_tile=3000),
    )
    text_by_id = dict(rows)
    shingle_sets = {
        row.set_id or row.doc_id: brute_force.shingles(text_by_id[row.doc_id], 3)
        for row in members_df.collect()
    }
    expected = [
        (
            *sorted([a, b]),
            len(shingle_sets[a] & shingle_sets[b])
            / len(shingle_sets[a] | shingle_sets[b]),
        )
        for a, b in combinations(shingle_sets, 2)
        if brute_force.meets_jaccard_threshold(shingle_sets[a], shingle_sets[b], 0.7)
    ]
    assert len(expected) > 200
    assert count_column_values(links_df, "set_a", "set_b", "jaccard") == Counter(
        expected
    )


@pytest.mark.parametrize(
    "rows",
    [near_duplicate_documents() + edge_case_documents(), []],
    ids=["families", "empty"],
)
def test_link_counts_match_brute_force(spark, rows):
    shingle_sets = [brute_force.shingles(text, 3) for _, text in rows]
    expected = [
        (
            doc_id,
            len(shingles),
            (
                sum(
                    brute_force.meets_jaccard_threshold(shingles, other, 0.8)
                    for other in shingle_sets
                )
                - 1
                if shingles
                else 0
            ),
        )
        for (doc_id, _), shingles in zip(rows, shingle_sets, strict=True)
    ]
    result_df = jaccard_link_counts(
        create_documents_df(spark, rows),
        SimilarityConfig(3, 0.8, shingles_per_tile=3000),
    )
    assert count_column_values(result_df, "doc_id", "n_shingles", "n_links") == Counter(
        expected
    )


def test_drop_near_duplicates_keeps_one_row_per_component(spark):
    text = generate_text("family", 200)
    expected_rows = [
        (1, text),
        (3, generate_text("alone", 50)),
        (4, None),
        (5, ""),
        (6, "same"),
        (None, generate_text("no id", 30)),
    ]
    duplicate_rows = [
        (2, replace_random_words(text, 1, 1)),
        (None, text),
        (6, "same"),
        (7, "SAME"),
    ]
    docs_df = create_documents_df(spark, duplicate_rows + expected_rows)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert count_column_values(deduplicated_df, "doc_id", "text") == Counter(
        expected_rows
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " ")]])
def test_corpus_without_words_has_no_links(spark, rows):
    result_df = jaccard_components(create_documents_df(spark, rows))
    assert count_column_values(result_df, *COLUMNS) == Counter(
        (doc_id, 0, doc_id) for doc_id, _ in rows
    )


def test_query_matches_brute_force(spark, corpus_dir, sample_documents):
    result_df = queries.near_duplicate_components(spark, corpus_dir)
    assert result_df.dtypes[:3] == [(name, "bigint") for name in COLUMNS]
    assert count_column_values(result_df, *COLUMNS) == Counter(
        brute_force.find_connected_components(sample_documents, 3, 0.9)
    )
