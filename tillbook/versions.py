"""Deduplication of records that were sent or loaded more than once."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, lit, struct, unix_micros

from tillbook.extract.old_journals import is_stub
from tillbook.extract.receipts import INVOICE
from tillbook.feeds import ORDERS
from tillbook.lake import extract_feed_rows
from tillbook.operators.groups import max_row_per_key, min_row_per_key
from tillbook.schemas import parse_column_types
from tillbook.tables import CURRENT_ORDERS, FISCAL_ROW

INVOICE_KEY = ["serial_impresora", "num_documento"]
ORDER_KEY = ["id_local", "nro_pedido"]
FISCAL_COLUMNS = list(parse_column_types(FISCAL_ROW))

ORDER_SUMMARY_COLUMNS = [
    "fecha_pedido",
    "estado_pedido",
    "tiene_reclamos",
    "es_pagadero",
    "pagado",
    "total_pedido",
    "comision",
    "monto_pago",
    "etiqueta",
]
# An order's current version is the one that sorts highest on these columns.
ORDER_RANK_COLUMNS = [
    "version_at",
    "from_lake",
    "filename",
    "row_no",
    *ORDER_SUMMARY_COLUMNS,
]

_DOCUMENT_KEY = ["tipo_documento", *INVOICE_KEY]


def deduplicate_documents(history: DataFrame, *columns: str) -> DataFrame:
    """Return one row per fiscal document that has a printer serial, with its number of ``copies``.

    Prefer full rows over recovery stubs, then the latest load, then the row that sorts first. Pass the
    required ``columns`` to prune later schema columns from the shuffle; those cannot affect the result.
    """
    last_index = max(map(FISCAL_COLUMNS.index, columns or FISCAL_COLUMNS))
    value_columns = [
        name for name in FISCAL_COLUMNS[: last_index + 1] if name not in _DOCUMENT_KEY
    ]
    rank_columns = [
        is_stub().alias("is_stub"),
        (-unix_micros("processed_at")).alias("age"),
    ]
    with_serial = history.filter(isnotnull("serial_impresora"))
    copy_count = count("*").alias("copies")
    return min_row_per_key(
        with_serial, _DOCUMENT_KEY, [*rank_columns, *value_columns], copy_count
    ).drop("age")


def deduplicate_invoices(history: DataFrame, *columns: str) -> DataFrame:
    """Apply ``deduplicate_documents`` to invoices only. ``is_stub`` flags those that have only a stub."""
    return deduplicate_documents(
        history.filter(col("tipo_documento") == INVOICE), *columns
    )


def get_non_stub_invoices(history: DataFrame, *columns: str) -> DataFrame:
    """Like ``deduplicate_invoices``, without stubs. Stubs never outrank full rows, so they are filtered out first."""
    return deduplicate_invoices(history.filter(~is_stub()), *columns)


def deduplicate_journal_invoices(
    invoices: DataFrame, columns: list[str], *aggregations: Column
) -> DataFrame:
    """Return the first copy, by filename and receipt number, of each journal invoice that has a printer serial."""
    with_serial = invoices.filter(isnotnull("serial_impresora"))
    return min_row_per_key(
        with_serial, INVOICE_KEY, ["filename", "receipt_no", *columns], *aggregations
    )


def deduplicate_journal_invoices_with_stats(invoices: DataFrame) -> DataFrame:
    """Like ``deduplicate_journal_invoices``, adding the number of ``copies`` and a ``conflicting`` flag."""
    date_and_total = struct("fecha_documento", "total")
    columns = ["fecha_documento", "hora_documento", "rif_cliente", "total", "etiqueta"]
    copies = count("*")
    conflicting = F.min(date_and_total) != F.max(date_and_total)
    deduped = deduplicate_journal_invoices(
        invoices, columns, copies.alias("copies"), conflicting.alias("conflicting")
    )
    return deduped.select(
        *INVOICE_KEY, *columns, "filename", "receipt_no", "copies", "conflicting"
    )


def deduplicate_z_reports(reports: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate day-close reports by printer and report ID, keeping the copy whose filename sorts first."""
    return min_row_per_key(
        reports, ["serial_impresora", "id_reporte_z"], ["filename", *columns]
    )


def _filter_orders_with_keys(orders: DataFrame) -> DataFrame:
    return orders.filter("id_local != '' AND nro_pedido != ''")


def get_stored_order_versions(history: DataFrame) -> DataFrame:
    """Return previously loaded orders, versioned by load time."""
    version_columns = [
        "processed_at AS version_at",
        "false AS from_lake",
        "CAST(NULL AS int) AS row_no",
    ]
    return _filter_orders_with_keys(history).selectExpr("*", *version_columns)


def get_lake_order_versions(lake: DataFrame) -> DataFrame:
    """Return the orders in the lake's exports, versioned by the time their file was stored."""
    orders = _filter_orders_with_keys(
        extract_feed_rows(lake, ORDERS, keep=["updated_at"])
    )
    return orders.withColumnRenamed("updated_at", "version_at").withColumn(
        "from_lake", lit(True)
    )


def get_latest_orders(versions: DataFrame) -> DataFrame:
    """Return the latest version of each order. The remaining columns break ties on ``ORDER_RANK_COLUMNS``."""
    remaining_columns = set(versions.columns) - {*ORDER_KEY, *ORDER_RANK_COLUMNS}
    tiebreakers = [name for name in CURRENT_ORDERS.columns if name in remaining_columns]
    return max_row_per_key(
        versions,
        ORDER_KEY,
        ORDER_RANK_COLUMNS + tiebreakers,
        count("*").alias("versions"),
    )
