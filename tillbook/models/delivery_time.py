"""Predict delivery time from features available when the order is placed."""

from datetime import date

from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    count,
    greatest,
    lit,
    percentile_approx,
    split,
)

from tillbook.functions.dates import parse_local_time, wall_clock_seconds
from tillbook.models.evaluation import Evaluation, build_evaluation
from tillbook.operators.groups import min_row_per_key
from tillbook.storage.scratch import materialize
from tillbook.versions import ORDER_KEY

# The fallback estimate when there is no training data, and the lower bound on model predictions.
DEFAULT_MINUTES = 45.0
_MIN_MINUTES = 1.0

_CATEGORICAL_COLUMNS = ["etiqueta", "metodo_entrega", "forma_pago", "pedido_programado"]
_FEATURES = [
    *_CATEGORICAL_COLUMNS,
    "id_local",
    "hour",
    "weekday",
    "dishes",
    "log_dishes",
    "log_total",
]
_NUM_HASH_FEATURES = 1 << 14


def _prepare_delivered_orders(history: DataFrame) -> DataFrame:
    """Deduplicate to one row per delivered order, with its features and the ``minutes`` label."""
    orders = min_row_per_key(
        history.dropna(subset=ORDER_KEY),
        ORDER_KEY,
        [
            *_CATEGORICAL_COLUMNS,
            "total_pedido",
            array_size(split("articulos", ",")).alias("dishes"),
        ],
        F.min(parse_local_time("fecha_pedido")).alias("placed"),
        F.max(parse_local_time("entregado_el")).alias("delivered"),
    )
    duration_seconds = wall_clock_seconds(col("delivered")) - wall_clock_seconds(
        col("placed")
    )
    delivered_orders = orders.withColumn("minutes", duration_seconds / 60).filter(
        "minutes > 0"
    )
    return delivered_orders.selectExpr(
        *ORDER_KEY,
        *_CATEGORICAL_COLUMNS,
        "minutes",
        "date(placed) AS day",
        "string(hour(placed)) AS hour",
        "string(weekday(placed)) AS weekday",
        "string(dishes) AS dishes",
        "ln(dishes) AS log_dishes",
        "log1p(abs(total_pedido)) AS log_total",
    )


def predict_minutes(history: DataFrame, cutoff: date) -> Evaluation:
    """Fit a robust regression on orders before ``cutoff`` and predict those on or after it.

    The baseline always predicts the median delivery time of the training orders.
    """
    hasher = FeatureHasher(
        inputCols=_FEATURES, outputCol="features", numFeatures=_NUM_HASH_FEATURES
    )
    orders = hasher.transform(materialize(_prepare_delivered_orders(history)))
    is_training = col("day") < lit(cutoff)
    train = orders.filter(is_training)
    test = orders.filter(~is_training)

    n_orders, median = train.agg(count("*"), percentile_approx("minutes", 0.5)).first()
    median, predicted = median or DEFAULT_MINUTES, lit(median or DEFAULT_MINUTES)
    if n_orders > 1:
        # Huber loss is robust to outliers, such as orders closed days late, that would skew least squares.
        model = LinearRegression(
            labelCol="minutes", loss="huber", regParam=0.001, tol=1e-4
        ).fit(train)
        test = model.transform(test)
        predicted = greatest("prediction", lit(_MIN_MINUTES))

    predictions = test.select(*ORDER_KEY, "minutes", predicted.alias("predicted"))
    errors = predictions.selectExpr(
        "avg(abs(predicted - minutes)) AS error",
        f"avg(abs({median} - minutes)) AS baseline_error",
    )
    return build_evaluation("delivery time", predictions, **errors.first().asDict())
