"""Schemas and readers for the input tables, each stored as ``<name>.parquet`` in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.storage.folders import Folder
from tillbook.tables import DELIVERY_ROW, FISCAL_ROW, GATEWAY_ROW

OBJECTS_SCHEMA = "path string, content binary, updated_at timestamp"

# Spark does not support recursive schemas, so each child of the root MIME part is stored as a JSON string.
MESSAGES_SCHEMA = """
    id string, label_ids array<string>, received_at timestamp,
    payload struct<mimeType: string, filename: string,
                   headers: array<struct<name: string, value: string>>,
                   body: struct<data: string, attachmentId: string>, parts: array<string>>"""

INPUT_SCHEMAS = {
    "branches": "list_pos bigint, etiqueta string",
    "mail_labels": "id string, name string",
    "mail_messages": MESSAGES_SCHEMA,
    "mail_attachments": "msg_id string, attachment_id string, data string",
    "lake_objects": OBJECTS_SCHEMA,
    "archive_objects": OBJECTS_SCHEMA,
    "load_ledger": "feed string, filename string",
    "staged_lines": "batch_id bigint, line_no int, line string",
    "fiscal_history": FISCAL_ROW,
    "gateway_history": GATEWAY_ROW,
    "delivery_history": DELIVERY_ROW,
}


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_input_or_empty(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table, or return an empty DataFrame if it does not exist yet, as in a new installation."""
    if Folder(spark, f"{data_dir}/{name}.parquet").exists():
        return read_input(spark, data_dir, name)
    if not Folder(spark, data_dir).exists():
        raise FileNotFoundError(data_dir)
    return spark.createDataFrame([], INPUT_SCHEMAS[name]).limit(0)
