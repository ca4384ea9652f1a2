"""Predict the probability that the gateway declines a card attempt, using pre-response features."""

from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    bool_or,
    col,
    exp,
    lit,
    unwrap_udt,
    zip_with,
)

from tillbook.functions.dates import parse_gateway_time
from tillbook.functions.json_text import nested_literal
from tillbook.models.evaluation import Evaluation, build_evaluation
from tillbook.operators.groups import min_row_per_key
from tillbook.operators.rows import compute_once
from tillbook.reports.payments import APPROVED
from tillbook.storage.scratch import materialize

_ATTEMPT_KEY = ["terminal", "seq_num", "fecha"]
_CATEGORICAL_COLUMNS = ["etiqueta", "card_name", "acquirer_name", "transaction_name"]
_FEATURES = [*_CATEGORICAL_COLUMNS, "terminal", "hour", "weekday", "log_amount"]
_NUM_HASH_FEATURES = 1 << 14


def _prepare_attempts(history: DataFrame) -> DataFrame:
    """Deduplicate to one row per attempt, with its features and the ``declined`` label."""
    with_time = compute_once(history, time=parse_gateway_time("fecha_transaccion"))
    complete_rows = with_time.dropna(
        subset=["terminal", "seq_num", "codigo_respuesta", "time"]
    )
    attempts = min_row_per_key(
        complete_rows.withColumn("fecha", col("time").cast("date")),
        _ATTEMPT_KEY,
        ["time", "monto", *_CATEGORICAL_COLUMNS],
        bool_or(col("codigo_respuesta") != APPROVED).alias("declined"),
    )
    return attempts.selectExpr(
        "* EXCEPT (time, monto)",
        "string(hour(time)) AS hour",
        "string(weekday(time)) AS weekday",
        "log1p(abs(monto)) AS log_amount",
        "monto IS NULL AS no_amount",
    )


def _decline_probability(model: LogisticRegressionModel) -> Column:
    """Return the predicted probability as a column expression over the sparse ``features``.

    ``model.transform`` would serialize the training summary, and with it the SparkSession, into the
    tasks, which fails once the session has observed any metric.
    """
    weights = nested_literal(model.coefficients.toArray().tolist(), "array<double>")
    features = unwrap_udt("features")
    terms = zip_with(
        features["indices"], features["values"], lambda i, x: weights[i] * x
    )
    margin = aggregate(terms, lit(model.intercept), lambda acc, term: acc + term)
    return 1 / (1 + exp(-margin))


def predict_declines(history: DataFrame, cutoff: date) -> Evaluation:
    """Fit a logistic regression on attempts before ``cutoff`` and score those on or after it."""
    hasher = FeatureHasher(
        inputCols=[*_FEATURES, "no_amount"],
        outputCol="features",
        numFeatures=_NUM_HASH_FEATURES,
    )
    attempts = hasher.transform(materialize(_prepare_attempts(history)))
    labelled = attempts.withColumn("label", col("declined").cast("double"))
    is_training = col("fecha") < lit(cutoff)
    train = labelled.filter(is_training)
    test = labelled.filter(~is_training)

    score = lit(0.5)
    if not train.isEmpty():
        estimator = LogisticRegression(family="binomial", regParam=0.01, tol=1e-4)
        score = _decline_probability(estimator.fit(train))
    scored = test.select(*_ATTEMPT_KEY, "declined", score.alias("score"), "label")

    auc = None
    if scored.select("declined").distinct().count() == 2:
        auc = BinaryClassificationEvaluator(rawPredictionCol="score").evaluate(scored)
    return build_evaluation("card declines", scored.drop("label"), area_under_roc=auc)
