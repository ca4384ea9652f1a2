"""Shared helpers for the built-in queries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillbook.mail.mailbox import Mailbox
from tillbook.plans.runs import RunContext
from tillbook.sources.inputs import read_input
from tillbook.storage.scratch import new_folder
from tillbook.storage.warehouse import Warehouse

# Fallback date for undated mail. It is fixed so that query results are reproducible.
RUN_DATE = date(2026, 6, 1)


def new_run() -> RunContext:
    return RunContext(run_date=RUN_DATE)


def new_warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse(spark, new_folder(spark, "warehouse").path)


def read_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "lake_objects")


def read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "mail_messages")


def read_mailbox(spark: SparkSession, data_dir: str) -> Mailbox:
    return Mailbox.read(spark, data_dir)
