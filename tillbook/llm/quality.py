"""Quality rules, applied as a short-circuit cascade of built-in expressions.

Each rule's cost and rejection rate are measured on a sample. The rules are then ordered by rejections
per unit cost and chained in one ``CASE``, so evaluation stops at the first rule that rejects a
document. The sample only affects rule order, never whether a document is kept.
"""

from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat_ws,
    count,
    get,
    inline,
    isnull,
    least,
    length,
    lit,
    reflect,
    regexp_count,
    sequence,
    size,
    sort_array,
    split,
    transform,
    when,
    xxhash64,
)

from tillbook.llm.corpus import columns_except, text_or_empty, split_on_whitespace
from tillbook.operators.rows import let, make_struct

_REPEAT_WINDOW_WORDS = 8


def _count_duplicates(items: Column) -> Column:
    return let(items, lambda arr: size(arr) - size(array_distinct(arr)))


def _count_duplicate_lines(text: Column) -> Column:
    return _count_duplicates(
        F.filter(split(text, "\n"), lambda line: line.rlike(r"\S"))
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by an eight-word window that occurs more than once in the text."""
    starts = sequence(lit(0), size(words) - _REPEAT_WINDOW_WORDS)

    def get_window(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(_REPEAT_WINDOW_WORDS)]

    def find_repeated_starts(sorted_windows: Column) -> Column:
        def is_duplicate(window: Column, i: Column) -> Column:
            return window["words"].isin(
                get(sorted_windows, i - 1)["words"], get(sorted_windows, i + 1)["words"]
            )

        return sort_array(F.filter(sorted_windows, is_duplicate)["start"])

    def count_covered_words(repeated_starts: Column) -> Column:
        increments = transform(
            repeated_starts,
            lambda start, i: least(
                start - get(repeated_starts, i - 1), lit(_REPEAT_WINDOW_WORDS)
            ),
        )
        return aggregate(increments, lit(0), lambda acc, x: acc + x)

    hashes = transform(starts, lambda start: xxhash64(*get_window(start)))
    windows = transform(
        starts,
        lambda start: make_struct(
            words=concat_ws(" ", *get_window(start)), start=start
        ),
    )
    exact_count = let(
        let(sort_array(windows), find_repeated_starts), count_covered_words
    )
    # Distinct hashes imply distinct windows, so most texts can skip the sort.
    return (
        when(size(words) <= _REPEAT_WINDOW_WORDS, 0)
        .when(_count_duplicates(hashes) == 0, 0)
        .otherwise(exact_count)
    )


def _regex_counter(pattern: str) -> Callable[[Column, Column], Column]:
    return lambda text, words: regexp_count(text, lit(pattern))


# Metrics available to rules, each computed from a text and its words.
METRICS: Mapping[str, Callable[[Column, Column], Column]] = {
    "n_words": lambda text, words: size(words),
    "word_chars": lambda text, words: length(array_join(words, "")),
    "n_symbols": _regex_counter(r"[#*$%&|<>]"),
    "n_lines": _regex_counter(r"\S[^\n]*+"),
    "n_dup_lines": lambda text, words: _count_duplicate_lines(text),
    "n_repeat_words": lambda text, words: _count_repeated_words(words),
    "n_letterless_words": _regex_counter(r"(?<!\S)[^\s\p{L}]++(?!\S)"),
    "n_shouted_words": _regex_counter(r"\p{Lu}\p{Lu}\S*+"),
    "n_stuttered_words": lambda text, words: size(
        F.filter(words, lambda word, i: word == get(words, i - 1))
    ),
}


@dataclass(frozen=True)
class DocumentMetrics:
    """Lookup of a document's metrics by name. Metrics not precomputed in ``known`` are evaluated at each use."""

    text: Column
    words: Column
    known: Mapping[str, Column] = field(default_factory=dict)

    def __getitem__(self, name: str) -> Column:
        if name in self.known:
            return self.known[name]
        return METRICS[name](self.text, self.words).cast("long")

    def exceeds(
        self, numerator: str, percent: int, denominator: str = "n_words"
    ) -> Column:
        return 100 * self[numerator] > percent * self[denominator]


@dataclass(frozen=True)
class QualityRule:
    """A named predicate that is true for documents to reject; null is treated as false."""

    name: str
    rejects: Callable[[DocumentMetrics], Column]


TOO_SHORT = QualityRule("too_short", lambda doc: doc["n_words"] < 20)
REPEATED_PASSAGES = QualityRule(
    "repeated_passages", lambda doc: doc.exceeds("n_repeat_words", 30)
)

RULES = (
    TOO_SHORT,
    REPEATED_PASSAGES,
    QualityRule(
        "repeated_lines", lambda doc: doc.exceeds("n_dup_lines", 50, "n_lines")
    ),
    QualityRule("stutter", lambda doc: doc.exceeds("n_stuttered_words", 30)),
    QualityRule("symbols", lambda doc: doc.exceeds("n_symbols", 10)),
    QualityRule("few_letters", lambda doc: doc.exceeds("n_letterless_words", 40)),
    QualityRule("shouting", lambda doc: doc.exceeds("n_shouted_words", 40)),
    QualityRule(
        "word_length",
        lambda doc: ~doc["word_chars"].between(2 * doc["n_words"], 15 * doc["n_words"]),
    ),
)


@dataclass(frozen=True)
class RuleEstimate:
    """A rule's time per document and its rejection rate among documents that pass earlier rules."""

    rule: QualityRule
    nanoseconds: float
    rejected: float


def _bind_metrics(
    report: Sequence[str], build_expr: Callable[[DocumentMetrics], Column]
) -> Column:
    """Apply ``build_expr`` to a document's metrics, computing its words and the ``report`` metrics only once."""

    def bind_words(words: Column) -> Column:
        lazy_metrics = DocumentMetrics(text_or_empty(), words)

        def bind_values(values: Column) -> Column:
            return build_expr(
                replace(
                    lazy_metrics,
                    known={name: values[i] for i, name in enumerate(report)},
                )
            )

        return let(array(*(lazy_metrics[name] for name in report)), bind_values)

    return let(split_on_whitespace(text_or_empty()), bind_words)


def order_by_rejections_per_cost(
    rules: Sequence[QualityRule],
    costs: Sequence[float],
    outcome_counts: Mapping[tuple[bool, ...], int],
) -> list[RuleEstimate]:
    """Order rules greedily by how many of the remaining documents they reject per unit cost.

    ``outcome_counts`` maps per-rule rejection flags to sampled document counts. Ties go to the cheaper rule.
    """
    pending, remaining, estimates = list(range(len(rules))), dict(outcome_counts), []
    while pending:
        rejections = {
            i: sum(n for fails, n in remaining.items() if fails[i]) for i in pending
        }
        best = max(pending, key=lambda i: (rejections[i] / costs[i], -costs[i]))
        estimates.append(
            RuleEstimate(
                rules[best],
                costs[best],
                rejections[best] / max(1, sum(remaining.values())),
            )
        )
        pending.remove(best)
        remaining = {fails: n for fails, n in remaining.items() if not fails[best]}
    return estimates


def plan_cascade(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    report: Sequence[str] = (),
    sample_size: int = 1000,
) -> list[RuleEstimate]:
    """Profile each rule on about ``sample_size`` documents and order the rules by rejections per unit cost.

    Timestamps are taken on the executors between rules, so timings exclude scheduling and I/O.
    """
    clock = reflect(lit("java.lang.System"), lit("nanoTime")).cast("long")

    def profile_rules(doc: DocumentMetrics) -> Column:
        predicates = [
            lit(False),
            *(coalesce(rule.rejects(doc), lit(False)) for rule in rules),
        ]
        return array(
            *(make_struct(fails=predicate, clock=clock) for predicate in predicates)
        )

    sample_df = docs.select("text").sample(
        min(1.0, sample_size / max(1, docs.count())), seed=0
    )
    timings_df = sample_df.select(_bind_metrics(report, profile_rules).alias("laps"))
    timestamps = col("laps.clock")
    duration_aggs = [
        F.sum(timestamps[i + 1] - timestamps[i]) for i in range(len(rules))
    ]

    outcome_counts, nanoseconds = Counter(), Counter()
    for fails, n_docs, *durations in (
        timings_df.groupBy("laps.fails").agg(count("*"), *duration_aggs).collect()
    ):
        outcome_counts[tuple(fails[1:])] = n_docs
        nanoseconds.update(dict(enumerate(durations)))
    costs = [
        max(1.0, nanoseconds[i] / max(1, outcome_counts.total()))
        for i in range(len(rules))
    ]
    return order_by_rejections_per_cost(rules, costs, outcome_counts)


def _first_failed_rule(cascade: Sequence[RuleEstimate], doc: DocumentMetrics) -> Column:
    rule_name = when(lit(False), "")
    for estimate in cascade:
        rule_name = rule_name.when(estimate.rule.rejects(doc), estimate.rule.name)
    return rule_name


def evaluate_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    report: Sequence[str] = (),
    sample_size: int = 1000,
) -> DataFrame:
    """Add ``kept``, ``rejected_by`` and the ``METRICS`` named in ``report``, without a shuffle.

    ``rejected_by`` is the first rule in the cascade that a document fails, so it can vary between runs
    for documents that fail several rules. Null text is treated as empty, with no words. Rows are
    evaluated independently, regardless of other columns or duplicates. Long texts are not
    truncated, and empty input gives empty output.
    """
    cascade = plan_cascade(docs, rules, report, sample_size)
    result = _bind_metrics(
        report,
        lambda doc: make_struct(
            **doc.known, rejected_by=_first_failed_rule(cascade, doc)
        ),
    )
    passthrough_cols = columns_except(docs, [*report, "rejected_by", "kept"])
    return docs.select(*passthrough_cols, inline(array(result))).withColumn(
        "kept", isnull("rejected_by")
    )


def drop_low_quality(
    docs: DataFrame, rules: Sequence[QualityRule] = RULES, sample_size: int = 1000
) -> DataFrame:
    """Return the rows that ``evaluate_quality`` marks as kept, with their columns unchanged."""
    cascade = plan_cascade(docs, rules, (), sample_size)
    return docs.filter(
        isnull(_bind_metrics((), lambda doc: _first_failed_rule(cascade, doc)))
    )
