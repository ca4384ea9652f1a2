import random
from collections import Counter
from itertools import pairwise

from tests.llm import brute_force
from tests.llm.made_up import (
    create_documents_df,
    edge_case_documents,
    generate_text,
    count_column_values,
)
from tillbook.llm import queries
from tillbook.llm.corpus import read_table
from tillbook.llm.quality import (
    REPEATED_PASSAGES,
    RULES,
    TOO_SHORT,
    QualityRule,
    drop_low_quality,
    evaluate_quality,
    order_by_rejections_per_cost,
    plan_cascade,
)

METRIC_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
WORDS = generate_text("junk", 80).split()

# Synthetic low-quality texts, each built to fail exactly one rule.
LOW_QUALITY_TEXTS = {
    "too_short": " ".join(WORDS[:19]),
    "repeated_passages": " ".join(WORDS[:30] * 2),
    "repeated_lines": "\n".join(
        f"{word}\nmenu\nhome\nshop" for word in dict.fromkeys(WORDS)
    ),
    "stutter": " ".join(f"{word} {word}" for word in WORDS),
    "symbols": " ".join(f"{word}$$" for word in WORDS),
    "few_letters": " ".join(f"{word} {1000 + n}" for n, word in enumerate(WORDS)),
    "shouting": " ".join(WORDS).upper(),
    "word_length": " ".join(word * 6 for word in WORDS),
}


def test_metrics_match_brute_force(spark):
    rng = random.Random(0)
    random_texts = [
        "".join(rng.choices(["a ", "b ", "a\n", "#\r\n"], [9, 3, 1, 1], k=n % 60))
        for n in range(300)
    ]
    rows = [
        *enumerate([*random_texts, *LOW_QUALITY_TEXTS.values(), "a " * 8, "a " * 9]),
        *edge_case_documents(),
    ]
    evaluated_df = evaluate_quality(
        create_documents_df(spark, rows), report=METRIC_COLUMNS
    )
    expected = Counter(
        (doc_id, *brute_force.compute_base_metrics(text)) for doc_id, text in rows
    )
    assert count_column_values(evaluated_df, "doc_id", *METRIC_COLUMNS) == expected


def test_each_rule_rejects_its_low_quality_text_and_keeps_clean_texts(spark):
    clean_rows = [(100 + n, generate_text(n, 20 + 50 * n)) for n in range(9)]
    docs = create_documents_df(
        spark, [*enumerate(LOW_QUALITY_TEXTS.values()), *clean_rows, (None, None)]
    )
    reasons = dict(
        evaluate_quality(docs)
        .filter("NOT kept")
        .select("doc_id", "rejected_by")
        .collect()
    )
    assert reasons == {**dict(enumerate(LOW_QUALITY_TEXTS)), None: "too_short"}
    filtered_df = drop_low_quality(docs, RULES[::-1])
    assert filtered_df.columns == docs.columns
    assert count_column_values(filtered_df, "doc_id", "text", "kept") == Counter(
        (*row, "extra") for row in clean_rows
    )


def test_rejection_rate_excludes_documents_rejected_by_earlier_rules():
    rules = [QualityRule(name, None) for name in ("dear", "cheap", "shadowed")]
    outcomes = {
        (False, True, True): 50,
        (True, False, False): 10,
        (False, False, False): 40,
    }
    steps = order_by_rejections_per_cost(rules, [100, 1, 2], outcomes)
    assert [(step.rule.name, step.rejected) for step in steps] == [
        ("cheap", 0.5),
        ("dear", 0.2),
        ("shadowed", 0),
    ]


def test_cascade_orders_cheaper_rule_first_by_measured_cost(spark):
    too_long = QualityRule("too_long", lambda doc: doc["n_words"] > 1000)
    docs = create_documents_df(
        spark, [(n, generate_text(n, 1500) * 2) for n in range(40)]
    )
    first, second = plan_cascade(docs, [REPEATED_PASSAGES, too_long])
    assert (first.rule, first.rejected) == (too_long, 1)
    assert first.nanoseconds < second.nanoseconds


def test_rules_short_circuit_after_rejection(spark):
    division_rule = QualityRule("divides_by_words", lambda doc: 1 / doc["n_words"] > 1)
    docs = create_documents_df(spark, [(1, ""), (2, generate_text(2, 30))])
    assert count_column_values(
        drop_low_quality(docs, [TOO_SHORT, division_rule], sample_size=0), "doc_id"
    ) == {(2,): 1}


def test_empty_input_returns_no_rows(spark):
    assert not evaluate_quality(create_documents_df(spark, [])).collect()


def reference_verdicts(text):
    """Compute the expected ``(base_failed, kept)`` flags for a text in pure Python."""
    words, (n_words, n_chars, n_symbols, n_dup_lines, n_repeat_words) = (
        brute_force.words(text),
        brute_force.compute_base_metrics(text),
    )
    n_lines = sum(bool(brute_force.words(line)) for line in (text or "").split("\n"))
    base_failed = n_words < 20 or 10 * n_repeat_words > 3 * n_words
    other_failures = [
        2 * n_dup_lines > n_lines,
        10 * sum(word == next_word for word, next_word in pairwise(words))
        > 3 * n_words,
        10 * n_symbols > n_words,
        5 * sum(not any(map(str.isalpha, word)) for word in words) > 2 * n_words,
        5
        * sum(
            any(a.isupper() and b.isupper() for a, b in pairwise(word))
            for word in words
        )
        > 2 * n_words,
        not 2 * n_words <= n_chars <= 15 * n_words,
    ]
    return base_failed, not base_failed and not any(other_failures)


def test_query_verdicts_match_reference(spark, tmp_path, sample_documents):
    rows = [
        *sample_documents,
        *enumerate(LOW_QUALITY_TEXTS.values()),
        *edge_case_documents(),
    ]
    create_documents_df(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    actual = count_column_values(
        queries.quality_verdicts(spark, str(tmp_path)), "doc_id", "base_failed", "kept"
    )
    assert actual == Counter(
        (doc_id, *reference_verdicts(text)) for doc_id, text in rows
    )


def test_query_agrees_with_labels_without_python_udfs_or_shuffle(spark, sample_root):
    data_dir = str(sample_root / "sf0.01")
    result_df = queries.quality_verdicts(spark, data_dir)
    assert result_df.dtypes == [
        (name, "bigint") for name in ("doc_id", *METRIC_COLUMNS)
    ] + [(name, "boolean") for name in ("base_failed", "kept")]
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Exchange" not in plan
    outcomes = count_column_values(
        result_df.join(read_table(spark, data_dir, "labels"), "doc_id"),
        "base_failed",
        "quality",
        "kept",
    )
    assert not outcomes[True, 0, True] and not outcomes[True, 1, True]
    assert outcomes[False, 1, False] <= 0.01 * outcomes[False, 1, True]
    assert outcomes[False, 0, True] <= 0.05 * outcomes[False, 0, False]
