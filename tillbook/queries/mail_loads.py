"""Queries that load pending mail into the lake or directly into typed tables."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tillbook import feeds
from tillbook.feeds import LAKE_FEEDS, MAIL_FEEDS, Feed
from tillbook.mail.attachments import ALL_EXTENSIONS, fetch
from tillbook.mail.mailbox import Mailbox
from tillbook.operators.groups import union_all
from tillbook.plans import all_routes
from tillbook.plans import ingest_mail as ingest
from tillbook.plans import sync_mail as sync
from tillbook.plans.attachment_index import refresh_attachment_index
from tillbook.plans.drills import FailingWarehouse, simulate_restart
from tillbook.plans.lake_arrivals import process_arrivals
from tillbook.plans.open_mail import get_pending_mail
from tillbook.plans.process_lake import process_lake
from tillbook.queries.common import RUN_DATE, new_run, new_warehouse, read_mailbox
from tillbook.reports import intake
from tillbook.sources.inputs import read_input
from tillbook.storage.scratch import Staging
from tillbook.storage.warehouse import Warehouse
from tillbook.tables import (
    LANDED_FILES,
    LANDING_LOG,
    MAIL_MARKS,
    REJECTS,
    ZELLE_PAYMENTS,
)


def land_attachments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the business attachments of pending mail to the lake, and return the outcome for each."""
    mailbox = read_mailbox(spark, data_dir)
    lake = read_input(spark, data_dir, "lake_objects")
    landing_log = ingest.land_attachments(
        mailbox, lake, new_warehouse(spark), new_run()
    )
    return landing_log.select(
        "msg_id", "part_no", "etiqueta", "path", "outcome", "size", "sha256"
    )


def load_transfer_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load pending bank transfer alerts into the payments table."""
    warehouse = new_warehouse(spark)
    ingest.load_transfer_alerts(read_mailbox(spark, data_dir), warehouse, new_run())
    return warehouse.read(ZELLE_PAYMENTS).drop("received_hour")


def ingest_mail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land attachments, load alerts and mark messages as processed; return the counters per branch."""
    mailbox = read_mailbox(spark, data_dir)
    lake = read_input(spark, data_dir, "lake_objects")
    report = ingest.ingest_mail(mailbox, lake, new_warehouse(spark), run=new_run())
    return report.counters.drop("load_error", "duracion_s", "run_id", "processed_at")


def ingest_mail_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt an ingest before it marks messages as processed, rerun it twice, and summarize each message."""
    mailbox = read_mailbox(spark, data_dir)
    lake = read_input(spark, data_dir, "lake_objects")
    warehouse = new_warehouse(spark)
    simulate_restart(
        lambda target: ingest.ingest_mail(mailbox, lake, target, run=new_run()),
        warehouse,
        should_stop=lambda written_tables: MAIL_MARKS in written_tables,
    )
    return intake.summarize_ingested_messages(warehouse)


def ingest_mail_load_failure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest with a simulated write failure on the payments table, then retry; return both runs' counters."""
    mailbox = read_mailbox(spark, data_dir)
    lake = read_input(spark, data_dir, "lake_objects")
    warehouse, run_counters = new_warehouse(spark), []
    for run_no, target in enumerate(
        [FailingWarehouse(warehouse, ZELLE_PAYMENTS), warehouse], start=1
    ):
        counters = ingest.ingest_mail(mailbox, lake, target, run=new_run()).counters
        counts_expr = "* EXCEPT (load_error, status, duracion_s, run_id, processed_at)"
        load_failed_expr = "load_error IS NOT NULL AS load_failed"
        run_counters.append(
            counters.selectExpr(
                f"{run_no} AS run_no", counts_expr, load_failed_expr, "status"
            )
        )
    return union_all(*run_counters)


def _load_mail_via_lake(
    mailbox: Mailbox, data_dir: str, lake_feeds: Sequence[Feed]
) -> DataFrame:
    spark = mailbox.messages.sparkSession
    lake = read_input(spark, data_dir, "lake_objects")
    warehouse = new_warehouse(spark)
    ingest.ingest_mail(mailbox, lake, warehouse, run=new_run())
    ledger = read_input(spark, data_dir, "load_ledger")
    process_lake(
        ingest.whole_lake(lake, warehouse), warehouse, ledger, feeds=lake_feeds
    )

    row_counts = (
        intake.read_row_sources(warehouse, lake_feeds)
        .groupBy("feed", "filename", "etiqueta")
        .count()
    )
    landed_files = (
        warehouse.read(LANDING_LOG)
        .filter("outcome = 'uploaded'")
        .selectExpr("path AS filename", "msg_id")
    )
    return row_counts.join(landed_files, "filename", "left").selectExpr(
        "feed",
        "filename",
        "etiqueta",
        "msg_id IS NOT NULL AS from_mail",
        "count AS n_rows",
    )


def mail_to_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest mail into the lake, then load the lake into tables; return each file's row count and origin."""
    return _load_mail_via_lake(read_mailbox(spark, data_dir), data_dir, LAKE_FEEDS)


def mail_to_warehouse_all_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``mail_to_warehouse``, also routing CSV statements and batch details through the lake."""
    mailbox = replace(read_mailbox(spark, data_dir), landed_endings=ALL_EXTENSIONS)
    return _load_mail_via_lake(mailbox, data_dir, feeds.ALL_LAKE_FEEDS)


def process_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the lake, ingest mail, then load only the newly landed files; return the incremental load's counters."""
    lake, ledger = (
        read_input(spark, data_dir, name) for name in ("lake_objects", "load_ledger")
    )
    warehouse = new_warehouse(spark)
    process_lake(lake, warehouse, ledger)
    ingest.ingest_mail(read_mailbox(spark, data_dir), lake, warehouse, run=new_run())
    counters = process_arrivals(LANDED_FILES, warehouse, ledger).counters
    return counters.drop("load_error", "duracion_s", "run_id", "processed_at")


def _sync_feed(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    warehouse = new_warehouse(spark)
    sync.sync_mail(read_mailbox(spark, data_dir), warehouse, [feed.name])
    return warehouse.read(feed.table)


def sync_z_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load Z reports from pending mail directly into their table."""
    return _sync_feed(spark, data_dir, feeds.DAY_CLOSES)


def sync_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load invoice journals from pending mail directly into the invoice table."""
    return _sync_feed(spark, data_dir, feeds.INVOICES)


def sync_credit_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load credit notes from pending mail, preferring a message's NDC files to its NC files."""
    return _sync_feed(spark, data_dir, feeds.MAIL_CREDIT_NOTES)


def sync_megasoft_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load card gateway workbooks from pending mail directly into the gateway table."""
    return _sync_feed(spark, data_dir, feeds.GATEWAY)


def sync_delivery_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load delivery exports from pending mail directly into the delivery order table."""
    return _sync_feed(spark, data_dir, feeds.MAIL_ORDERS)


def sync_ubii_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load batch detail workbooks from pending mail, one typed row per card transaction."""
    return _sync_feed(spark, data_dir, feeds.BATCH_DETAILS)


def sync_credicard_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load JSON card statements from pending mail directly into their table."""
    return _sync_feed(spark, data_dir, feeds.MAIL_JSON_STATEMENTS)


def sync_platco_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load Latin-1 CSV card statements from pending mail, skipping the preamble and footer."""
    return _sync_feed(spark, data_dir, feeds.CSV_STATEMENTS)


def sync_mail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load pending mail into all eight tables, and return the run's counters per feed."""
    counters = sync.sync_mail(
        read_mailbox(spark, data_dir), new_warehouse(spark)
    ).counters
    return counters.select(
        "feed", "mensajes", "procesados", "cargados", "errores", "status"
    )


def sync_mail_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt a sync between writing rows and marking messages, rerun it twice, and list the processed messages."""
    mailbox = read_mailbox(spark, data_dir)
    warehouse = new_warehouse(spark)
    tracked_tables = {MAIL_MARKS, *(feed.table for feed in MAIL_FEEDS)}
    simulate_restart(
        lambda target: sync.sync_mail(mailbox, target),
        warehouse,
        should_stop=lambda written_tables: len(written_tables & tracked_tables) > 1,
    )
    return intake.summarize_synced_messages(warehouse)


def sync_missed_attachments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the attachments that a full sync skips because an earlier feed marks their message as processed."""
    warehouse = new_warehouse(spark)
    sync.sync_mail(
        read_mailbox(spark, data_dir), warehouse, take=sync.FeedSelection.LATER_FEEDS
    )
    files = intake.count_rows_per_file(warehouse, MAIL_FEEDS).filter(
        "outcome != 'unfetched'"
    )
    return files.selectExpr(
        "gmail_msg_id AS msg_id", "part_no", "feed", "etiqueta", "filename", "n_rows"
    )


def quarantine_mail_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every file, receipt and row that the feeds reject from pending mail, with the rejection reason."""
    warehouse = new_warehouse(spark)
    sync.sync_mail(
        read_mailbox(spark, data_dir), warehouse, take=sync.FeedSelection.ALL_FEEDS
    )
    return warehouse.read(REJECTS).selectExpr(
        "feed",
        "gmail_msg_id AS msg_id",
        "part_no",
        "filename",
        "item_no",
        "level",
        "reason",
    )


def run_all_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the sync, ingest and lake load twice against the same warehouse, and count rows per source and route."""
    lake, ledger = (
        read_input(spark, data_dir, name) for name in ("lake_objects", "load_ledger")
    )
    mailbox = read_mailbox(spark, data_dir)
    warehouse = new_warehouse(spark)
    for _ in range(2):
        all_routes.run_all_routes(mailbox, lake, warehouse, ledger, RUN_DATE)
    return intake.count_rows_by_route(warehouse)


def _fetch_pending_payloads(mailbox: Mailbox, warehouse: Warehouse) -> DataFrame:
    staging = Staging(warehouse.spark)
    pending_mail = get_pending_mail(mailbox, warehouse, staging)
    parts = pending_mail.selectExpr(
        "msg_id", "etiqueta", "received_at", "inline(attachments)"
    )
    return fetch(
        parts,
        mailbox.attachments,
        staging.write,
        refresh_attachment_index(mailbox.attachments, warehouse),
    )


def pending_attachment_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the exported attachments, and use the index to fetch only those of pending mail."""
    payloads = _fetch_pending_payloads(
        read_mailbox(spark, data_dir), new_warehouse(spark)
    )
    return payloads.select(
        "msg_id", "part_no", "etiqueta", "filename", "status", "size", "sha256"
    )


def mail_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the messages still pending after a sync and an ingest, and so retried on every run, with the cause."""
    mailbox = read_mailbox(spark, data_dir)
    warehouse = new_warehouse(spark)
    sync.sync_mail(mailbox, warehouse)
    ingest.ingest_mail(
        mailbox, read_input(spark, data_dir, "lake_objects"), warehouse, run=new_run()
    )
    return intake.classify_mail_backlog(
        _fetch_pending_payloads(mailbox, warehouse), mailbox.landed_endings
    )
