"""Audits of the fiscal table: sequence gaps, refunds without a matching sale, and control totals."""

from collections.abc import Mapping
from itertools import starmap

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    isnotnull,
    lit,
    ltrim,
    when,
)

from tillbook.extract.receipts import CREDIT_NOTE
from tillbook.functions.amounts import (
    cents,
    parse_counter,
    overflows_money_type,
    sum_cents,
)
from tillbook.functions.dates import truncate_to_month
from tillbook.operators.groups import min_row_per_key, union_all
from tillbook.operators.lookup import salted_left_join
from tillbook.operators.rows import compute_once, make_struct
from tillbook.operators.sequences import Sequences
from tillbook.storage.scratch import materialize
from tillbook.versions import deduplicate_documents, deduplicate_invoices

_SEQUENCE_KEY = ["serial_impresora", "tipo_documento"]
_REFUND_KEY_COLUMNS = ["refunded_serial", "refunded_number"]


def find_sequence_gaps(history: DataFrame) -> DataFrame:
    """Find the ranges of missing document numbers per printer and document type.

    Each document emits a row for its own number and another for the next number. A single
    aggregation then finds the gap boundaries, so only those few rows need to be sorted.
    """
    numbered = compute_once(history, own=parse_counter("num_documento"))
    stacked = numbered.dropna(subset=["serial_impresora", "own"]).selectExpr(
        *_SEQUENCE_KEY,
        "stack(2, own, fecha_documento, NULL, own + 1, NULL, fecha_documento) AS (number, here, below)",
    )
    positions = stacked.groupBy(*_SEQUENCE_KEY, "number").agg(
        F.min("here").alias("date_here"), F.max("below").alias("date_below")
    )
    boundaries = Sequences.of(
        positions.filter("date_here IS NULL OR date_below IS NULL"),
        _SEQUENCE_KEY,
        ["number"],
    )
    gap_ends = boundaries.with_previous("date_below").filter(
        "previous.date_below IS NOT NULL"
    )
    return gap_ends.selectExpr(
        *_SEQUENCE_KEY,
        "previous.number AS first_missing",
        "number - 1 AS last_missing",
        "number - previous.number AS missing",
        "previous.date_below AS date_before",
        "date_here AS date_after",
    )


def _refund_key(serial: Column, number_column: str) -> dict[str, Column]:
    return dict(
        zip(_REFUND_KEY_COLUMNS, [serial, ltrim(number_column, lit("0"))], strict=True)
    )


def match_credit_notes(history: DataFrame) -> DataFrame:
    """Match each credit note to the invoice it refunds, and flag whether total refunds exceed that invoice."""
    join_key = _refund_key(
        coalesce("serial_control", "serial_impresora"), "num_factura_origen"
    )
    deduped_notes = deduplicate_documents(
        history.filter(col("tipo_documento") == CREDIT_NOTE), "total"
    )
    note_columns = ["serial_impresora", "num_documento", "fecha_documento", "total"]
    credit_notes = materialize(
        deduped_notes.withColumns(join_key).select(*_REFUND_KEY_COLUMNS, *note_columns)
    )
    credit_totals = credit_notes.groupBy(*_REFUND_KEY_COLUMNS).agg(
        sum_cents("total").alias("credited")
    )

    keyed_invoices = deduplicate_invoices(history, "total").withColumns(
        _refund_key(col("serial_impresora"), "num_documento")
    )
    refunded_invoices = min_row_per_key(
        keyed_invoices.join(credit_totals, _REFUND_KEY_COLUMNS),
        _REFUND_KEY_COLUMNS,
        [
            col("num_documento").alias("invoice_number"),
            col("serial_impresora").alias("invoice_serial"),
            col("fecha_documento").alias("invoice_date"),
            cents("total").alias("invoice_total"),
            "is_stub",
            "credited",
        ],
    )
    return salted_left_join(
        credit_notes, refunded_invoices, _REFUND_KEY_COLUMNS
    ).selectExpr(
        "serial_impresora",
        "num_documento",
        "invoice_serial",
        "invoice_number",
        "invoice_total",
        "credited",
        "datediff(fecha_documento, invoice_date) AS days_after",
        """CASE WHEN invoice_number IS NULL THEN 'orphan'
                WHEN is_stub OR invoice_total IS NULL THEN 'unknown_total'
                WHEN credited > invoice_total THEN 'over_credited'
                ELSE 'ok' END AS status""",
    )


def monthly_control_totals(documents: DataFrame) -> DataFrame:
    """Compute control totals per month, document type and branch. Any rewrite of the table must preserve them."""
    return documents.groupBy(
        truncate_to_month("fecha_documento").alias("month"),
        "tipo_documento",
        "etiqueta",
    ).agg(
        count("*").alias("n_rows"),
        count_distinct("filename").alias("source_files"),
        sum_cents("total").alias("total"),
        F.max("processed_at").alias("last_processed_at"),
    )


def profile_amount_ranges(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Profile each source's populated amount columns: value range, overflow count and a file with an overflow.

    A sum in a report is null if any of its amounts overflows the money type; use this to locate those amounts.
    """

    def unpivot_amounts(source: str, df: DataFrame) -> DataFrame:
        structs = [
            make_struct(field=lit(name), amount=name)
            for name, dtype in df.dtypes
            if dtype == "double"
        ]
        return df.select(
            lit(source).alias("source"), "filename", inline(array(*structs))
        )

    amounts = union_all(*starmap(unpivot_amounts, sources.items())).filter(
        isnotnull("amount")
    )
    return amounts.groupBy("source", "field").agg(
        count("*").alias("amounts"),
        F.min("amount").alias("lowest"),
        F.max("amount").alias("highest"),
        count_if(overflows_money_type("amount")).alias("oversized"),
        F.min(when(overflows_money_type("amount"), col("filename"))).alias(
            "first_file"
        ),
    )
