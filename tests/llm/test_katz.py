import random
import zlib

import pytest

from tests.llm import brute_force
from tests.llm.made_up import create_documents_df, edge_case_documents
from tillbook.llm import queries
from tillbook.llm.katz import good_turing_discounts, score_texts, train_katz

COLUMNS = ("doc_id", "n_tokens", "n_known", "base_score", "score")
VOCABULARY = [f"w{rank}" for rank in range(400)]


def generate_zipf_texts(seed, n_texts):
    rng = random.Random(seed)
    weights = [(rank + 1) ** -1.3 for rank in range(len(VOCABULARY))]
    return [
        (n, " ".join(rng.choices(VOCABULARY, weights, k=rng.randint(0, 40))))
        for n in range(n_texts)
    ]


def assert_scores(result_df, rows, reference_model):
    def sort_key(row):
        return str(row[:3]), round(row[3], 3)

    actual = sorted(map(tuple, result_df.select(*COLUMNS).collect()), key=sort_key)
    expected = sorted(
        ((doc_id, *reference_model.scores(text)) for doc_id, text in rows), key=sort_key
    )
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert [row[3] for row in actual] == pytest.approx(
        [row[3] for row in expected], rel=1e-10
    )
    assert [row[4] for row in actual] == pytest.approx(
        [row[4] for row in expected], rel=1e-6
    )


def test_total_discount_equals_singleton_count():
    spectrum = [0, 1000, 300, 140, 80, 50, 35]
    discounts = good_turing_discounts(spectrum)
    assert sum(
        n * discount for n, discount in zip(spectrum, discounts, strict=True)
    ) == pytest.approx(1000)
    assert discounts[0] == discounts[-1] == 0


@pytest.mark.parametrize(
    "spectrum", [[0] * 7, [0, 5, 0, 0, 0, 0, 0], [0, 1, 9, 9, 9, 9, 9]]
)
def test_degenerate_spectrum_is_not_discounted(spectrum):
    assert not any(good_turing_discounts(spectrum))


@pytest.mark.parametrize(
    ("order", "tokens_per_shard"), [(2, 10**6), (3, 1500), (4, 9000)]
)
def test_scores_match_brute_force(spark, order, tokens_per_shard):
    training = generate_zipf_texts("training", 150) + edge_case_documents()
    eval_rows = (
        generate_zipf_texts("new", 60) + training + [(999, "never seen w0 w1 before")]
    )
    model = train_katz(create_documents_df(spark, training), order, tokens_per_shard)
    result_df = score_texts(
        create_documents_df(spark, eval_rows), model, passes=order - 1
    )
    assert_scores(
        result_df,
        eval_rows,
        brute_force.KatzReferenceModel([text for _, text in training], order),
    )


def test_scores_match_brute_force_with_relay_shuffle(spark, relays):
    training = generate_zipf_texts("training", 150) + [(None, None), (7, "")]
    eval_rows = generate_zipf_texts("new", 60) + [(999, "never seen w0 w1 before")]
    model = train_katz(create_documents_df(spark, training, 7), tokens_per_shard=100)
    assert model.statistics.word_shards > 5 and model.statistics.gram_shards > 25
    result_df = score_texts(create_documents_df(spark, eval_rows, 7), model, passes=1)
    assert_scores(
        result_df,
        eval_rows,
        brute_force.KatzReferenceModel([text for _, text in training], 3),
    )


def test_probabilities_sum_to_one_for_each_context(spark):
    training = generate_zipf_texts("training", 150) + [(0, "always the same")] * 9
    known_words = sorted({word for _, text in training for word in text.split()})
    contexts = [
        "",
        "w0",
        "w0 w0",
        "w1 w0",
        "w9 w8",
        "always the",
        "unseen w0",
        "w0 unseen",
    ]
    rows = [
        (n, f"{context} {word}")
        for n, context in enumerate(contexts)
        for word in (*known_words, "new", "")
    ]
    model = train_katz(create_documents_df(spark, training), tokens_per_shard=400)
    probability_sums = [0.0] * len(contexts)
    for row in score_texts(
        create_documents_df(spark, rows), model, per_token=True, passes=1
    ).collect():
        probability_sums[row.doc_id] += (
            10 ** row.token_scores[len(contexts[row.doc_id].split())]
        )
    assert probability_sums == pytest.approx([1.0] * len(contexts), abs=1e-6)


@pytest.mark.parametrize("training", [[], [(1, None)], [(1, "la " * 50)]])
def test_scores_match_brute_force_with_degenerate_training_data(spark, training):
    rows = [(1, "la la li"), (2, None)]
    result_df = score_texts(
        create_documents_df(spark, rows),
        train_katz(create_documents_df(spark, training), tokens_per_shard=5),
    )
    assert_scores(
        result_df,
        rows,
        brute_force.KatzReferenceModel([text for _, text in training], 3),
    )


def test_scoring_empty_input_returns_no_rows(spark):
    model = train_katz(create_documents_df(spark, [(1, "la li")]), order=2)
    assert not score_texts(create_documents_df(spark, []), model, passes=1).collect()


def test_query_matches_brute_force_and_beats_unigram_baseline_on_held_out_texts(
    spark, corpus_dir, sample_documents
):
    held_out_ids = {
        doc_id
        for doc_id, _ in sample_documents
        if zlib.crc32(str(doc_id).encode()) % 5 == 1
    }
    reference_model = brute_force.KatzReferenceModel(
        [text for doc_id, text in sample_documents if doc_id not in held_out_ids], 3
    )
    result_df = queries.language_model_scores(spark, corpus_dir)
    assert result_df.schema.simpleString() == (
        "struct<doc_id:bigint,held_out:boolean,n_tokens:bigint,n_known:bigint,train_tokens:bigint,"
        "base_score:double,score:double>"
    )
    assert_scores(result_df, sample_documents, reference_model)
    held_out_rows = result_df.filter("held_out").collect()
    assert {(row.doc_id, row.train_tokens) for row in held_out_rows} == {
        (doc_id, reference_model.followers[()].total()) for doc_id in held_out_ids
    }
    assert sum(row.score for row in held_out_rows) > sum(
        row.base_score for row in held_out_rows
    )
