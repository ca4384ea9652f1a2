"""Mixing a corpus to target weights when documents belong to domains only by degrees.

A naive Bayes classifier, learnt from labelled documents and tempered on held-out ones, gives each
document a posterior over the domains. A document with n tokens, posterior p and rate r is expected to
add ``r * n * p[d]`` tokens to domain d. The rates are fitted by projected gradient descent on the
squared misses of those totals. They stay distributed: a step is one aggregation that returns one
number per domain. Everything here is a built-in expression.
"""

import logging
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    array_repeat,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    crc32,
    exp,
    explode,
    expr,
    floor,
    get,
    greatest,
    isnotnull,
    least,
    lit,
    ln,
    log,
    map_from_arrays,
    pmod,
    posexplode_outer,
    shiftrightunsigned,
    transform,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from tillbook.functions.json_text import nested_literal
from tillbook.llm.corpus import (
    DOCUMENT_KEY,
    ShuffleCleanupStaging,
    join_on_document_key,
    document_key_columns,
    materialize_result,
    text_or_empty,
    with_row_struct,
    split_on_whitespace,
)
from tillbook.storage.scratch import Staging

logger = logging.getLogger(__name__)

# A feature's share of a domain is moved this far towards its mean share of all. Unlike added
# counts, that favours no domain for having few labels.
_SMOOTHING = 0.1
# Naive Bayes grows overconfident with length, so a document's mean evidence counts as so many words
# at most. The last is no limit. Held-out losses this close count as equal, and the softer one wins.
_EVIDENCE_CANDIDATES = (1, 2, 4, 8, 16, 32, 64, 128, 256, 1024, 2**31)
_LOSS_TOLERANCE = 1e-4
_HOLDOUT_MODULUS = 5
# A domain that misses its target by more than this share of the mix is warned of.
_TARGET_MISS_TOLERANCE = 0.01


@dataclass(frozen=True)
class MixtureConfig:
    """The mix that is wanted, and how it is fitted.

    ``targets`` weighs the domains. ``budget`` is the size of the mix as a multiple of the corpus's
    tokens. Rates have no ceiling unless ``max_rate`` gives one. The classifier learns from at most
    ``max_labelled`` labelled ids and has ``features`` hashed words, which bounds both of the tables
    that are broadcast. The descent has converged once a step moves the totals by under ``tolerance``
    of the mix; if ``max_steps`` come first, the report says so.
    """

    targets: Mapping[str, float]
    budget: float = 1.0
    max_rate: float = math.inf
    max_labelled: int = 20_000
    features: int = 1 << 16
    max_steps: int | None = None
    tolerance: float = 1e-4
    seed: int = 0

    def __post_init__(self):
        if (
            min(self.targets.values(), default=-1) < 0
            or not 0 <= self.budget <= self.max_rate
        ):
            raise ValueError(
                "Give domains with weights of 0 or more, and a budget up to the highest rate."
            )
        if self.tolerance <= 0:
            raise ValueError("The tolerance must be positive.")


class MixtureReport(NamedTuple):
    """Each domain's ``wanted`` and ``expected`` tokens, the fitted ``evidence``, and how the descent ended."""

    wanted: dict[str, float]
    expected: dict[str, float]
    evidence: int
    steps: int
    converged: bool

    @property
    def largest_miss(self) -> float:
        """The largest residual of a domain, as a share of the whole mix."""
        misses = (
            abs(self.expected[domain] - tokens)
            for domain, tokens in self.wanted.items()
        )
        return max(misses, default=0.0) / (sum(self.wanted.values()) or 1.0)


def _hashed_feature(mixture: MixtureConfig) -> Column:
    return when(isnotnull("word"), pmod(F.hash("word"), lit(mixture.features))).alias(
        "feature"
    )


class _Classifier(NamedTuple):
    """The log prior of each domain that has labelled words, and every feature's log ``likelihoods``."""

    priors: dict[str, float]
    likelihoods: DataFrame

    @classmethod
    def of(cls, counts: DataFrame) -> "_Classifier":
        totals = dict(sorted(counts.groupBy("domain").sum("count").collect()))

        def share(domain: str) -> Column:
            return (
                F.sum(when(col("domain") == domain, col("count")).otherwise(0))
                / totals[domain]
            )

        priors = {
            domain: math.log(n_words / sum(totals.values()))
            for domain, n_words in totals.items()
        }
        overall = sum(share(domain) / len(totals) for domain in totals)
        likelihoods = [
            log((1 - _SMOOTHING) * share(domain) + _SMOOTHING * overall)
            for domain in totals
        ]
        return cls(
            priors,
            counts.groupBy("feature").agg(
                _double_array(likelihoods).alias("likelihoods")
            ),
        )

    def summed(self, docs: DataFrame, mixture: MixtureConfig, *keep: str) -> DataFrame:
        """Per document key: ``n_rows``, ``n_tokens`` and each domain's mean log likelihood of a word.

        A document's words are summed in the task that reads it, so one row per document is shuffled.
        """
        keyed = docs.select(
            *document_key_columns(),
            *keep,
            split_on_whitespace(text_or_empty()).alias("words"),
        )
        words = keyed.select(
            *DOCUMENT_KEY, *keep, posexplode_outer("words").alias("place", "word")
        )
        features = words.select(*DOCUMENT_KEY, *keep, "place", _hashed_feature(mixture))
        looked_up = features.join(broadcast(self.likelihoods), "feature", "left")
        means = (
            try_divide(F.sum(col("likelihoods")[at]), count("place"))
            for at in range(len(self.priors))
        )
        summed = looked_up.groupBy(*DOCUMENT_KEY, *keep).agg(
            count_if(coalesce("place", lit(0)) == 0).alias("n_rows"),
            count("place").alias("n_words"),
            _double_array([zeroifnull(mean) for mean in means]).alias("means"),
        )
        return summed.withColumn("n_tokens", expr("n_words div n_rows"))

    def with_posterior(self, summed: DataFrame, evidence: Column) -> DataFrame:
        weight = least("n_tokens", evidence)
        priors = _double_array(list(self.priors.values()))
        logits = zip_with("means", priors, lambda own, prior: prior + own * weight)
        odds = transform("logits", lambda logit: exp(logit - array_max("logits")))
        posterior = transform(
            "odds", lambda own: own / aggregate("odds", lit(0.0), lambda a, b: a + b)
        )
        return (
            summed.withColumn("logits", logits)
            .withColumn("odds", odds)
            .withColumn("posterior", posterior)
        )


def _tune_evidence(
    trial: _Classifier, held_out: DataFrame, mixture: MixtureConfig
) -> int:
    """The evidence under which held-out labels are likeliest; no limit if there are none."""
    summed = trial.summed(
        held_out.filter(col("domain").isin(*trial.priors)), mixture, "domain"
    )
    tried = summed.withColumn("evidence", explode(lit(list(_EVIDENCE_CANDIDATES))))
    own = get(
        "posterior",
        array_position(
            nested_literal(list(trial.priors), "array<string>"), col("domain")
        )
        - 1,
    )
    scored = trial.with_posterior(tried, col("evidence")).groupBy("evidence")
    losses = dict(scored.agg(avg(-ln(own + math.ulp(0)))).collect())
    good = (
        evidence
        for evidence, loss in losses.items()
        if loss <= min(losses.values()) + _LOSS_TOLERANCE
    )
    return min(good, default=_EVIDENCE_CANDIDATES[-1])


def _train_classifier(
    staging: Staging, docs: DataFrame, labels: DataFrame, mixture: MixtureConfig
) -> tuple[_Classifier, int]:
    known = (
        labels.select("doc_id", "domain")
        .filter(col("domain").isin(*mixture.targets))
        .distinct()
    )
    sample = known.orderBy(xxhash64("doc_id"), "domain").limit(mixture.max_labelled)
    held_out = (
        crc32(col("doc_id").cast("string").cast("binary")) % _HOLDOUT_MODULUS == 0
    )
    examples = docs.select("doc_id", "text").join(broadcast(sample), "doc_id")
    examples = staging.write(examples.withColumn("held_out", held_out))
    words = examples.select(
        "domain",
        "held_out",
        explode(split_on_whitespace(text_or_empty())).alias("word"),
    )
    counts = staging.write(
        words.groupBy("domain", "held_out", _hashed_feature(mixture)).count()
    )
    trial = _Classifier.of(counts.filter("NOT held_out"))
    return _Classifier.of(counts), _tune_evidence(
        trial, examples.filter("held_out"), mixture
    )


def _double_array(values: Sequence[Column | float]) -> Column:
    return array(*map(lit, values)).cast("array<double>")


def _sampling_rate(steps: list[list[float]], mixture: MixtureConfig) -> Column:
    """A document's rate after the given steps, each of which is the gradient per domain."""

    def descend(rate: Column, step: Column) -> Column:
        slope = sum(
            (col("posterior")[at] * step[at] for at in range(len(steps[0]))), lit(0.0)
        )
        return least(greatest(rate - slope, lit(0.0)), lit(float(mixture.max_rate)))

    start = lit(float(mixture.budget))
    return (
        aggregate(nested_literal(steps, "array<array<double>>"), start, descend)
        if steps
        else start
    )


def _fit_rates(
    classified: DataFrame, domains: Sequence[str], evidence: int, mixture: MixtureConfig
) -> tuple[list[list[float]], MixtureReport]:
    """The steps of projected gradient descent, from a uniform rate.

    Each domain's squared miss is divided by its supply, and each document's gradient by its tokens.
    The curvature is then at most 1, so steps of length 1 converge; where memberships are pure, at once.
    """

    def expected(rate: Column) -> list[float]:
        given = classified.select(
            "posterior", (col("n_rows") * col("n_tokens") * rate).alias("tokens")
        )
        shares = [
            F.sum(col("tokens") * col("posterior")[at]) for at in range(len(domains))
        ]
        return given.agg(_double_array(shares)).first()[0]

    weights = [mixture.targets[domain] for domain in domains]
    supply = expected(lit(1.0))
    steps, totals, converged = (
        [],
        [mixture.budget * have for have in supply],
        not sum(weights),
    )
    targets = (
        totals
        if converged
        else [sum(totals) * weight / sum(weights) for weight in weights]
    )
    while not converged and len(steps) != mixture.max_steps:
        steps.append(
            [
                (got - want) / max(have, 1.0)
                for got, want, have in zip(totals, targets, supply, strict=True)
            ]
        )
        before, totals = totals, expected(_sampling_rate(steps, mixture))
        converged = math.dist(before, totals) <= mixture.tolerance * sum(targets)
    wanted, reached = (
        dict(zip(domains, tokens, strict=True)) for tokens in (targets, totals)
    )
    return steps, MixtureReport(wanted, reached, evidence, len(steps), converged)


def fit_mixture(
    docs: DataFrame, labels: DataFrame, mixture: MixtureConfig
) -> tuple[DataFrame, MixtureReport]:
    """``mixing_rates``, together with the report on how closely they meet the targets."""
    with ShuffleCleanupStaging(docs.sparkSession) as staging:
        classifier, evidence = _train_classifier(staging, docs, labels, mixture)
        classified = classifier.with_posterior(
            classifier.summed(docs, mixture), lit(evidence)
        )
        classified = materialize_result(
            classified.select(*DOCUMENT_KEY, "n_rows", "n_tokens", "posterior")
        )
    steps, report = _fit_rates(classified, list(classifier.priors), evidence, mixture)
    unlabelled = [
        domain
        for domain, weight in mixture.targets.items()
        if weight and domain not in report.wanted
    ]
    if (
        unlabelled
        or not report.converged
        or report.largest_miss > _TARGET_MISS_TOLERANCE
    ):
        logger.warning(
            "The mix misses its targets: %s; without labels: %s", report, unlabelled
        )

    chance = (
        shiftrightunsigned(xxhash64(*DOCUMENT_KEY, lit(mixture.seed)), 11) / 2.0**53
    )
    rated = classified.select(
        *DOCUMENT_KEY,
        "n_tokens",
        map_from_arrays(
            nested_literal(list(classifier.priors), "array<string>"), "posterior"
        ).alias("membership"),
        _sampling_rate(steps, mixture).alias("rate"),
    )
    return (
        join_on_document_key(
            docs, rated.withColumn("copies", floor(col("rate") + chance))
        ),
        report,
    )


def mixing_rates(
    docs: DataFrame, labels: DataFrame, mixture: MixtureConfig
) -> DataFrame:
    """Add ``n_tokens``, ``membership`` (domain to posterior), the fitted ``rate`` and ``copies``.

    ``labels`` gives a ``domain`` for some ``doc_id``. Tokens are words. ``copies`` is the rate
    rounded up or down at random, by a hash of the id, the text and the seed.

    Labels that are null or name no target are ignored. A target without labelled words is left
    out, and the others are scaled up; if none is left, every rate is the budget. Targets that the
    rates cannot meet are approached as closely as least squares allows. Either is logged as a
    warning. A null or blank text has no tokens and the prior as its membership, and a very long one
    counts whole. Repeated rows each count and get the same values. An empty table stays empty.
    """
    return fit_mixture(docs, labels, mixture)[0]


def mix_to_targets(
    docs: DataFrame, labels: DataFrame, mixture: MixtureConfig
) -> DataFrame:
    """The mix itself: every row, unchanged, as often as ``mixing_rates`` says."""
    rated = mixing_rates(with_row_struct(docs), labels, mixture)
    repeated = rated.select(
        "row", explode(array_repeat(lit(0), col("copies").cast("int")))
    )
    return repeated.select("row.*")
