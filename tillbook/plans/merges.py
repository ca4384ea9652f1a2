"""Upserts and rewrites for tables that hold one row per document or order."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull, struct, when

from tillbook.extract.old_journals import is_stub
from tillbook.feeds import INVOICES
from tillbook.lake import extract_feed_rows
from tillbook.plans.runs import RunContext, until_committed
from tillbook.storage.commits import Claim
from tillbook.storage.scratch import materialize
from tillbook.storage.warehouse import Table, Warehouse
from tillbook.tables import (
    CURRENT_INVOICES,
    CURRENT_ORDERS,
    DOCUMENTS_WITHOUT_SERIAL,
    FISCAL_DOCUMENTS,
)
from tillbook.versions import (
    FISCAL_COLUMNS,
    INVOICE_KEY,
    ORDER_RANK_COLUMNS,
    deduplicate_documents,
    deduplicate_journal_invoices,
    get_latest_orders,
)


@until_committed
def merge(
    warehouse: Warehouse,
    table: Table,
    source: DataFrame,
    compared: Sequence[str],
    wins: Column,
) -> DataFrame:
    """Upsert a source with one row per key into a keyed table, writing only changed rows.

    An existing row is updated if the ``wins`` condition is true. The condition can reference the
    target row's ``compared`` columns through the ``stored`` struct. Returns the source with an
    ``action`` column: inserted, updated or kept. Retries if a concurrent merge writes any of the
    same keys.
    """
    snapshot = warehouse.snapshot(table)
    target = snapshot.since(0).select(*table.key, struct(*compared).alias("stored"))
    action = when(isnull("stored"), "inserted").when(wins, "updated").otherwise("kept")
    joined = source.join(target, list(table.key), "left")
    merge_result = materialize(joined.withColumn("action", action).drop("stored"))
    warehouse.append(
        table,
        merge_result.filter("action != 'kept'"),
        Claim(table.key, snapshot.commit_no),
    )
    return merge_result


def with_merge_actions(
    warehouse: Warehouse, table: Table, merge_result: DataFrame, *extra_cols: str
) -> DataFrame:
    """Return the full table after a ``merge``, with the action applied to each row."""
    actions = merge_result.select(*table.key, "action", *extra_cols)
    return (
        warehouse.read(table)
        .join(actions, list(table.key), "left")
        .fillna({"action": "kept"})
    )


def rewrite_fiscal_table(history: DataFrame, warehouse: Warehouse) -> None:
    """Rewrite the table with one row per document, storing rows without a printer serial separately."""
    documents, without_serial = map(
        warehouse.snapshot, (FISCAL_DOCUMENTS, DOCUMENTS_WITHOUT_SERIAL)
    )
    with warehouse.batch() as batch:
        batch.rewrite(documents, documents.live, deduplicate_documents(history))
        batch.rewrite(
            without_serial,
            without_serial.live,
            history.filter(isnull("serial_impresora")),
        )


def upsert_lake_invoices(
    lake: DataFrame, warehouse: Warehouse, run: RunContext | None = None
) -> DataFrame:
    """Upsert lake invoices into the current invoices, inserting new ones and replacing stubs."""
    value_cols = [
        c for c in FISCAL_COLUMNS if c not in (*INVOICE_KEY, "filename", "processed_at")
    ]
    source = (run or RunContext()).stamp(
        deduplicate_journal_invoices(extract_feed_rows(lake, INVOICES), value_cols)
    )
    return merge(
        warehouse, CURRENT_INVOICES, source, ["etiqueta"], is_stub("stored.etiqueta")
    )


def upsert_orders(versions: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Upsert delivery order versions into the current orders, keeping the latest version of each."""
    is_newer = struct(*ORDER_RANK_COLUMNS) > col("stored")
    return merge(
        warehouse,
        CURRENT_ORDERS,
        get_latest_orders(versions),
        ORDER_RANK_COLUMNS,
        is_newer,
    )
