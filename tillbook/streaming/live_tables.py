"""Tables maintained by stateful streaming queries. Each micro-batch writes only the rows it changed.

State grows with the number of documents processed, so ``build_session`` uses the RocksDB state store.
"""

from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, substring, when
from pyspark.sql.streaming import StreamingQuery

from tillbook.feeds import DAY_CLOSES, INVOICES
from tillbook.functions.amounts import cents, sum_cents
from tillbook.lake import read_day_close_reports, extract_feed_rows
from tillbook.mail.alerts import ALERT_COLUMNS, transfer_alerts
from tillbook.mail.mailbox import Mailbox
from tillbook.operators.groups import min_row_per_key, union_all
from tillbook.reports.payments import transfer_key
from tillbook.storage.scratch import Staging
from tillbook.storage.warehouse import Warehouse
from tillbook.streaming.arrivals import start
from tillbook.tables import (
    HOURLY_CHANGES,
    PRINTER_DAYS,
    SALES_POSTINGS,
    TRANSFERS,
    TRANSFERS_BY_LABEL_SET,
)
from tillbook.versions import INVOICE_KEY, deduplicate_journal_invoices

_ALERT_ROW_COLUMNS = ["msg_id", *ALERT_COLUMNS]
_HOUR_KEY = ["etiqueta", "fecha", "hour"]
_POSTING_COLUMNS = [*INVOICE_KEY, *_HOUR_KEY, "total"]


def _update_transfers(
    mailbox: Mailbox, warehouse: Warehouse, changed: DataFrame
) -> None:
    """Upsert the changed alert counts and re-aggregate the affected transfers."""
    with Staging(warehouse.spark) as staging:
        changed = staging.write(changed)
        if not warehouse.append(TRANSFERS_BY_LABEL_SET, changed):
            return
        alert_counts = warehouse.read(TRANSFERS_BY_LABEL_SET).join(
            changed, "transfer_key", "left_semi"
        )
        pending = replace(
            mailbox, messages=staging.write(alert_counts.drop("etiqueta"))
        ).pending(staging.write)
        alerts = F.sum("alerts").alias("alerts")
        warehouse.append(
            TRANSFERS,
            min_row_per_key(
                pending, TRANSFERS.key, [*_ALERT_ROW_COLUMNS, "etiqueta"], alerts
            ),
        )


def stream_transfers(
    mailbox: Mailbox, warehouse: Warehouse, run_date: date, *, every: str | None = None
) -> StreamingQuery:
    """Maintain one row per bank transfer, deduplicating repeated and late alerts.

    The state counts each transfer's alerts per label list. Each micro-batch then resolves those
    lists the same way batch jobs do, so the mailbox can have any number of labels.
    """
    alerts = transfer_alerts(
        mailbox.messages, run_date, mailbox.bank_senders, keep=["label_ids"]
    )
    keyed = alerts.withColumn("transfer_key", transfer_key())
    alert_counts = min_row_per_key(
        keyed,
        TRANSFERS_BY_LABEL_SET.key,
        _ALERT_ROW_COLUMNS,
        count("*").alias("alerts"),
    )
    return start(
        alert_counts,
        warehouse,
        "transfers",
        partial(_update_transfers, mailbox, warehouse),
        every,
    )


def stream_printer_days(
    objects: DataFrame, warehouse: Warehouse, *, every: str | None = None
) -> StreamingQuery:
    """Track, per printer and day, whether the day-close report or the journal is still missing."""
    file_columns = ["feed", "filename", "updated_at", "serial_impresora"]
    file_days = union_all(
        read_day_close_reports(objects, ["updated_at"]).selectExpr(
            *file_columns, "fecha_reporte AS fecha"
        ),
        extract_feed_rows(objects, INVOICES, ["updated_at"]).selectExpr(
            *file_columns, "fecha_documento AS fecha"
        ),
    )
    files = file_days.dropna(subset="serial_impresora").dropDuplicates(
        ["filename", *PRINTER_DAYS.key]
    )
    is_report = col("feed") == DAY_CLOSES.name
    stored_at = col("updated_at")
    printer_days = files.groupBy(*PRINTER_DAYS.key).agg(
        count_if(is_report).alias("z_files"),
        count_if(~is_report).alias("journal_files"),
        F.min(when(is_report, stored_at)).alias("first_z"),
        F.min(when(~is_report, stored_at)).alias("first_journal"),
    )
    status = printer_days.selectExpr(
        "*",
        """CASE WHEN z_files = 0 THEN 'no_z' WHEN journal_files = 0 THEN 'no_journal'
                ELSE 'complete' END AS state""",
        "if(state = 'complete', greatest(first_z, first_journal), NULL) AS completed_at",
    )
    return start(
        status,
        warehouse,
        "printer_days",
        partial(warehouse.append, PRINTER_DAYS),
        every,
    )


def _post_invoice_deltas(warehouse: Warehouse, touched: DataFrame) -> None:
    """Post the delta between these invoices' current values and their existing postings.

    If an invoice's first copy has changed, it is reversed from its old hour and posted to its new
    one. This is idempotent: a replayed micro-batch yields no delta and posts nothing.
    """
    date_range = Observation()
    observed = touched.observe(
        date_range, F.min("earliest").alias("from"), F.max("latest").alias("to")
    )
    with Staging(warehouse.spark) as staging:
        current = staging.write(
            observed.select(*_POSTING_COLUMNS, lit(1).alias("sign"))
        )
        # The state tracks the date range of all copies, so postings outside it can be skipped.
        in_date_range = col("fecha").between(
            date_range.get["from"], date_range.get["to"]
        )
        postings = warehouse.read(SALES_POSTINGS).filter(in_date_range)
        reversals = postings.join(current, INVOICE_KEY, "left_semi").withColumn(
            "sign", -col("sign")
        )
        net_postings = (
            union_all(current, reversals)
            .groupBy(*_POSTING_COLUMNS)
            .agg(F.sum("sign").alias("sign"))
        )
        deltas = staging.write(net_postings.filter("sign != 0"))
        hourly_deltas = deltas.groupBy(*_HOUR_KEY).agg(
            F.sum("sign").alias("invoices"),
            sum_cents(col("sign") * col("total")).alias("total"),
        )
        with warehouse.batch() as batch:
            batch.write(SALES_POSTINGS, deltas)
            batch.write(HOURLY_CHANGES, hourly_deltas)


def stream_sales(
    objects: DataFrame, warehouse: Warehouse, *, every: str | None = None
) -> StreamingQuery:
    """Maintain the data behind ``read_hourly_sales``, handling late, overlapping and resent journals."""
    invoices = extract_feed_rows(objects, INVOICES).withColumns(
        {
            "fecha": col("fecha_documento"),
            "hour": substring("hora_documento", 1, 2).try_cast("int"),
            "total": cents("total"),
        }
    )
    date_bounds = [F.min("fecha").alias("earliest"), F.max("fecha").alias("latest")]
    deduplicated = deduplicate_journal_invoices(
        invoices, [*_HOUR_KEY, "total"], *date_bounds
    )
    return start(
        deduplicated,
        warehouse,
        "hourly_sales",
        partial(_post_invoice_deltas, warehouse),
        every,
    )


def read_hourly_sales(warehouse: Warehouse) -> DataFrame:
    """Return the invoice count and sales total per branch and hour, as of the latest micro-batch."""
    by_hour = warehouse.read(HOURLY_CHANGES).groupBy(*_HOUR_KEY)
    hourly_totals = by_hour.agg(
        F.sum("invoices").alias("invoices"), sum_cents("total").alias("total")
    )
    return hourly_totals.filter("invoices > 0")
