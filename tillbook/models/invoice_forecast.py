"""Forecast each branch's daily invoice count as its recent level times a weekday factor."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    datediff,
    explode,
    expr,
    sequence,
    try_divide,
    weekday,
    when,
    zeroifnull,
)

from tillbook.models.evaluation import Evaluation, build_evaluation
from tillbook.storage.scratch import materialize
from tillbook.versions import get_non_stub_invoices

HORIZON_DAYS = 14

_HALF_LIFE_DAYS = 56
# Weight of the chain-wide weekday prior, expressed in weeks of a branch's own data.
_CHAIN_PRIOR_WEEKS = 12


def _daily_counts(history: DataFrame, horizon_days: int) -> DataFrame:
    """Return the zero-filled ``actual`` invoice count per branch and day, from the branch's first invoice on.

    ``age`` is the number of days before the training cutoff, and is negative in the holdout period.
    """
    invoices = get_non_stub_invoices(history, "etiqueta").withColumnRenamed(
        "fecha_documento", "fecha"
    )
    counts = materialize(
        invoices.groupBy("etiqueta", "fecha").agg(count("*").alias("actual"))
    )
    last_day = counts.agg(F.max("fecha")).scalar()
    date_ranges = (
        counts.groupBy("etiqueta")
        .agg(F.min("fecha").alias("first"))
        .withColumn("last", last_day)
    )
    calendar = date_ranges.filter(datediff("last", "first") >= horizon_days).select(
        "etiqueta", "last", explode(sequence("first", "last")).alias("fecha")
    )
    daily_counts = calendar.join(counts, ["etiqueta", "fecha"], "left").fillna(
        {"actual": 0}
    )
    return daily_counts.withColumn("age", datediff("last", "fecha") - horizon_days)


def _weekday_forecasts(daily_counts: DataFrame) -> DataFrame:
    """Compute ``baseline`` and ``forecast`` per branch and weekday, using only the training period."""
    is_training = col("age") >= 0
    actual = col("actual")
    weight = when(is_training, F.pow(0.5, col("age") / _HALF_LIFE_DAYS)).otherwise(0)
    weekday_stats = daily_counts.groupBy("etiqueta", "weekday").agg(
        count_if(is_training).alias("days"),
        F.sum(when(is_training, actual).otherwise(0)).alias("sold"),
        F.sum(weight).alias("recent_days"),
        F.sum(weight * actual).alias("recent_sold"),
    )
    by_branch = Window.partitionBy("etiqueta")
    weekday_stats = weekday_stats.withColumn(
        "baseline", F.sum("sold").over(by_branch) / F.sum("days").over(by_branch)
    )
    chain_factors = weekday_stats.groupBy("weekday").agg(
        expr("coalesce(try_divide(sum(sold), sum(days * baseline)), 1) AS chain_factor")
    )
    factor_sql = f"(sold / baseline + {_CHAIN_PRIOR_WEEKS} * chain_factor) / (days + {_CHAIN_PRIOR_WEEKS})"
    factors = weekday_stats.join(broadcast(chain_factors), "weekday").withColumn(
        "factor", expr(factor_sql)
    )
    expected_days = F.sum(col("recent_days") * col("factor")).over(by_branch)
    level = zeroifnull(try_divide(F.sum("recent_sold").over(by_branch), expected_days))
    return factors.select(
        "etiqueta", "weekday", "baseline", (level * col("factor")).alias("forecast")
    )


def forecast_invoices(
    history: DataFrame, horizon_days: int = HORIZON_DAYS
) -> Evaluation:
    """Forecast the last ``horizon_days`` as a holdout set and evaluate against a per-branch mean baseline."""
    daily_counts = _daily_counts(history, horizon_days).withColumn(
        "weekday", weekday("fecha")
    )
    holdout = daily_counts.filter("age < 0").join(
        _weekday_forecasts(daily_counts), ["etiqueta", "weekday"]
    )
    predictions = materialize(
        holdout.select("etiqueta", "fecha", "actual", "baseline", "forecast")
    )
    errors = predictions.selectExpr(
        "avg(abs(forecast - actual)) AS error",
        "avg(abs(baseline - actual)) AS baseline_error",
    )
    return build_evaluation("invoice forecast", predictions, **errors.first().asDict())
