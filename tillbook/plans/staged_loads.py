"""Load JSON lines into the invoice table, with lenient per-batch or strict per-line validation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    isnotnull,
    isnull,
    lit,
    min_by,
    when,
)

from tillbook.operators.groups import union_all
from tillbook.operators.lookup import salted_left_join
from tillbook.sources.json_lines import validate_json_lines
from tillbook.storage.scratch import Staging
from tillbook.storage.warehouse import Warehouse
from tillbook.tables import FISCAL_ROW, REFUSED_LINES, STAGED_BATCHES, STAGED_INVOICES


def conform_and_append(lines: DataFrame, warehouse: Warehouse) -> int:
    """Load each batch of ``batch_id, line_no, line`` atomically and return the number of rows added.

    Unknown keys are dropped. A single malformed line or invalid value rejects its entire batch.
    Each batch's row count, or its first error, is written to the staged batches table.
    """
    line_error = when(col("malformed"), "not a JSON object").otherwise(
        concat(lit("bad value for "), "bad_value")
    )
    validated = validate_json_lines(lines, FISCAL_ROW).withColumn("fault", line_error)
    with Staging(warehouse.spark) as staging:
        rows = staging.write(validated.select(*STAGED_INVOICES.columns, "fault"))
        error_line_no = when(isnotnull("fault"), col("line_no"))
        first_error = concat(
            lit("line "),
            F.min(error_line_no),
            lit(": "),
            min_by("fault", error_line_no),
        )
        rows_loaded = when(count("fault") == 0, count("line_no")).otherwise(0)
        batches = union_all(rows, lines.select("batch_id")).groupBy("batch_id")
        report = staging.write(
            batches.agg(rows_loaded.alias("rows_loaded"), first_error.alias("error"))
        )
        rejected_batches = report.filter(isnotnull("error"))
        accepted_rows = salted_left_join(rows, rejected_batches, ["batch_id"]).filter(
            isnull("error")
        )
        with warehouse.batch() as batch:
            batch.write(STAGED_BATCHES, report)
            return batch.write(STAGED_INVOICES, accepted_rows)


def validate_and_append(lines: DataFrame, warehouse: Warehouse) -> tuple[int, int]:
    """Insert lines that strictly match the table schema, and quarantine the rest with a rejection reason.

    Returns the inserted and rejected line counts.
    """
    rejection_reason = (
        when(col("malformed"), "malformed")
        .when(isnotnull("unknown_key"), "unknown_key")
        .when(isnotnull("bad_value"), "bad_value")
    )
    validation_cols = {
        "outcome": rejection_reason,
        "field": coalesce("unknown_key", "bad_value"),
        "line": when(isnotnull(rejection_reason), col("line")),
    }
    with Staging(warehouse.spark) as staging:
        validated = staging.write(
            validate_json_lines(lines, FISCAL_ROW).withColumns(validation_cols)
        )
        with warehouse.batch() as batch:
            inserted_count = batch.write(
                STAGED_INVOICES, validated.filter(isnull("outcome"))
            )
            rejected_count = batch.write(
                REFUSED_LINES, validated.filter(isnotnull("outcome"))
            )
    return inserted_count, rejected_count


def read_line_outcomes(warehouse: Warehouse) -> DataFrame:
    """Return ``batch_id, line_no, outcome, field`` for every inserted or rejected line."""
    key_cols = ["batch_id", "line_no"]
    inserted = warehouse.read(STAGED_INVOICES).selectExpr(
        *key_cols, "'inserted' AS outcome"
    )
    return union_all(warehouse.read(REFUSED_LINES).drop("line"), inserted)
