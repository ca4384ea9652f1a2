"""Predictions for held-out rows. Each query logs its model's evaluation metrics."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillbook.models.card_declines import predict_declines
from tillbook.models.delivery_time import predict_minutes
from tillbook.models.file_routing import predict_file_feeds
from tillbook.models.invoice_forecast import forecast_invoices
from tillbook.queries.common import read_lake
from tillbook.sources.inputs import read_input

# Card attempts and orders on or after this date form the holdout set.
CUTOFF = date(2026, 2, 1)


def learn_file_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each lake file's feed from its content alone, so that misnamed files can be routed."""
    return predict_file_feeds(read_lake(spark, data_dir)).predictions


def forecast_branch_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each branch's daily invoice count two weeks ahead, for staffing and to detect missing journals."""
    return forecast_invoices(read_input(spark, data_dir, "fiscal_history")).predictions


def predict_card_declines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that the gateway declines each recent card attempt."""
    return predict_declines(
        read_input(spark, data_dir, "gateway_history"), CUTOFF
    ).predictions


def predict_delivery_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the duration of each recent delivery as of the time it was ordered."""
    return predict_minutes(
        read_input(spark, data_dir, "delivery_history"), CUTOFF
    ).predictions
