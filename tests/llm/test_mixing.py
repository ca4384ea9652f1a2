import math
import zlib
from collections import Counter

import numpy as np
import pytest

from tests.llm import brute_force
from tests.llm.made_up import (
    create_documents_df,
    edge_case_documents,
    generate_text,
    count_column_values,
)
from tillbook.llm import queries
from tillbook.llm.corpus import read_table
from tillbook.llm.mixing import MixtureConfig, fit_mixture, mix_to_targets, mixing_rates

SYLLABLES = {"web": "ba be bi bo", "code": "ka ke ki ko", "books": "ma me mi mo"}
DOMAIN_BY_DOC_ID = dict(enumerate(["web"] * 350 + ["code"] * 100 + ["books"] * 50))
SINGLE_DOMAIN_DOCS = [
    (n, generate_text(n, 30 + n % 40, SYLLABLES[domain]))
    for n, domain in DOMAIN_BY_DOC_ID.items()
]
MIXED_DOMAIN_DOCS = [
    (
        600 + n,
        f"{generate_text(n, 20, SYLLABLES['code'])} {generate_text(n, 20, SYLLABLES['books'])}",
    )
    for n in range(40)
]


@pytest.fixture
def labels(spark):
    valid_labels = [(n, domain) for n, domain in DOMAIN_BY_DOC_ID.items() if n % 2]
    edge_case_labels = [
        (1, "web"),
        (None, "web"),
        (2, None),
        (4, "unasked"),
        (10**6, "code"),
    ]
    return spark.createDataFrame(
        valid_labels + edge_case_labels, "doc_id long, domain string"
    )


def expected_shares(rows):
    tokens_by_domain = Counter()
    for row in rows:
        tokens_by_domain.update(
            {
                domain: row.rate * row.n_tokens * share
                for domain, share in row.membership.items()
            }
        )
    return {
        domain: domain_tokens / sum(row.n_tokens for row in rows)
        for domain, domain_tokens in tokens_by_domain.items()
    }


def most_likely_domain(row):
    return max(row.membership, key=row.membership.get)


def test_expected_token_shares_match_targets(spark, labels):
    rows = (
        SINGLE_DOMAIN_DOCS
        + MIXED_DOMAIN_DOCS
        + [row for row in edge_case_documents() if len(row[1] or "") < 5000]
    )
    config = MixtureConfig(
        {"web": 2, "code": 1, "books": 1, "never_labelled": 5}, budget=0.8
    )
    result_rows = mixing_rates(
        create_documents_df(spark, rows), labels, config
    ).collect()
    assert Counter((row.doc_id, row.n_tokens) for row in result_rows) == Counter(
        (doc_id, len(brute_force.words(text))) for doc_id, text in rows
    )
    assert expected_shares(result_rows) == pytest.approx(
        {"web": 0.4, "code": 0.2, "books": 0.2}, abs=1e-3
    )
    assert all(
        0 <= row.rate <= 4 and abs(row.copies - row.rate) < 1 for row in result_rows
    )
    assert sum(row.copies for row in result_rows) == pytest.approx(
        sum(row.rate for row in result_rows), rel=0.08
    )
    assert all(sum(row.membership.values()) == pytest.approx(1) for row in result_rows)
    assert all(
        most_likely_domain(row) == DOMAIN_BY_DOC_ID[row.doc_id]
        for row in result_rows
        if row.doc_id in DOMAIN_BY_DOC_ID
    )
    assert (
        sum(
            0.1 < row.membership["code"] < 0.9
            for row in result_rows
            if row.doc_id in dict(MIXED_DOMAIN_DOCS)
        )
        > 20
    )


def fit_reference_naive_bayes(examples, domains, evidence):
    """Fit naive Bayes on unhashed words and return a function mapping a text to its posterior over domains."""
    word_counts = [
        Counter(
            word for text, label in examples if label == domain for word in text.split()
        )
        for domain in domains
    ]
    totals = np.array([counts.total() for counts in word_counts])

    def posterior(text):
        likelihoods = (
            np.array([counts[word] for counts in word_counts]) / totals
            for word in text.split()
        )
        log_likelihood = sum(
            np.log(0.9 * probs + 0.1 * probs.mean())
            for probs in likelihoods
            if probs.any()
        )
        unnormalized = totals * np.exp(
            (log_likelihood - log_likelihood.max())
            * min(1, evidence / len(text.split()))
        )
        return unnormalized / unnormalized.sum()

    return posterior


def test_evidence_posteriors_and_rates_match_reference(spark):
    rows = SINGLE_DOMAIN_DOCS + MIXED_DOMAIN_DOCS
    domains = sorted(SYLLABLES)
    weights = np.array([0.2, 0.3, 0.5])
    noisy_labels = {
        n: "web" if n % 7 == 0 else domain for n, domain in DOMAIN_BY_DOC_ID.items()
    }
    config = MixtureConfig(
        dict(zip(domains, weights.tolist(), strict=True)),
        features=2**31 - 1,
        max_steps=3,
    )
    labels_df = spark.createDataFrame(
        list(noisy_labels.items()), "doc_id long, domain string"
    )
    rates_df, report = fit_mixture(create_documents_df(spark, rows), labels_df, config)

    folds = {True: [], False: []}
    for n, text in SINGLE_DOMAIN_DOCS:
        folds[zlib.crc32(b"%d" % n) % 5 == 0].append((text, noisy_labels[n]))

    def validation_loss(evidence):
        posterior = fit_reference_naive_bayes(folds[False], domains, evidence)
        return -sum(
            math.log(posterior(text)[domains.index(domain)])
            for text, domain in folds[True]
        )

    assert (report.evidence, report.steps, report.converged) == (
        min([1, 2, 4, 8, 16], key=validation_loss),
        3,
        False,
    )
    posterior = fit_reference_naive_bayes(
        folds[False] + folds[True], domains, report.evidence
    )
    memberships = np.array([posterior(text) for _, text in rows])
    token_counts = np.array([len(t.split()) for _, t in rows])
    rates = np.ones(len(rows))
    for _ in range(3):
        residuals = (rates * token_counts) @ memberships - weights * token_counts.sum()
        rates = np.maximum(
            rates - memberships @ (residuals / (token_counts @ memberships)), 0
        )
    result_rows = sorted(rates_df.select("doc_id", "membership", "rate").collect())
    assert np.array(
        [list(map(row.membership.get, domains)) for row in result_rows]
    ) == pytest.approx(memberships)
    assert [row.rate for row in result_rows] == pytest.approx(rates.tolist())
    assert list(report.expected.values()) == pytest.approx(
        (rates * token_counts) @ memberships
    )


def test_upsamples_underrepresented_domain_to_its_target(spark, labels):
    rates_df, report = fit_mixture(
        create_documents_df(spark, SINGLE_DOMAIN_DOCS[:350] + SINGLE_DOMAIN_DOCS[-18:]),
        labels,
        MixtureConfig({"web": 1, "books": 1}),
    )
    rows = rates_df.collect()
    assert expected_shares(rows) == pytest.approx({"web": 0.5, "books": 0.5}, abs=1e-3)
    assert (
        report.converged
        and report.largest_miss < 1e-3
        and max(row.rate for row in rows) > 9
    )


def test_clips_rates_to_bounds_when_target_is_infeasible(spark, labels, caplog):
    config = MixtureConfig({"web": 0, "code": 0, "books": 1}, max_rate=2)
    docs_df = create_documents_df(
        spark,
        SINGLE_DOMAIN_DOCS + [(700, generate_text("long", 40_000, SYLLABLES["web"]))],
    )
    mixed_df = mix_to_targets(docs_df, labels, config)
    assert mixed_df.columns == docs_df.columns
    book_rows = [
        (*row, "extra")
        for row in SINGLE_DOMAIN_DOCS
        if DOMAIN_BY_DOC_ID[row[0]] == "books"
    ]
    assert count_column_values(mixed_df, "doc_id", "text", "rate") == Counter(
        book_rows * 2
    )
    assert "misses its targets" in caplog.text


@pytest.mark.parametrize("rows", [[], [(1, None), (800, "nobody labelled this")]])
def test_rates_default_to_budget_without_labelled_words(spark, labels, rows):
    rates_df = mixing_rates(
        create_documents_df(spark, rows), labels, MixtureConfig({"web": 1}, budget=2)
    )
    assert count_column_values(rates_df, "doc_id", "rate", "copies") == Counter(
        (doc_id, 2.0, 2) for doc_id, _ in rows
    )


@pytest.mark.parametrize(
    "settings",
    [
        {"targets": {}},
        {"targets": {"web": -1}},
        {"targets": {"web": 1}, "budget": 9, "max_rate": 4},
    ],
)
def test_rejects_invalid_config(settings):
    with pytest.raises(ValueError):
        MixtureConfig(**settings)


def test_query_meets_targets_and_predicts_language_of_unlabelled_documents(
    spark, sample_root
):
    data_dir = str(sample_root / "sf0.01")
    result_df = queries.mixture_rates(spark, data_dir)
    assert "Python" not in result_df._jdf.queryExecution().executedPlan().toString()
    assert expected_shares(result_df.collect()) == pytest.approx(
        queries.TRAINING_MIX.targets, abs=0.01
    )
    unlabelled_df = result_df.join(
        read_table(spark, data_dir, "labels"), "doc_id", "left_anti"
    )
    rows = (
        unlabelled_df.join(read_table(spark, data_dir, "documents"), "doc_id")
        .filter("n_tokens >= 20")
        .collect()
    )
    rows_with_language = [
        row for row in rows if most_likely_domain(row) != queries.LOW_QUALITY
    ]
    assert len(rows_with_language) > 0.8 * len(rows)
    assert sum(
        most_likely_domain(row) == row.lang for row in rows_with_language
    ) > 0.97 * len(rows_with_language)
