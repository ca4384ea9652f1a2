"""Queries that load lake files into typed tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit, octet_length

from tillbook import feeds
from tillbook.feeds import LAKE_FEEDS, Feed
from tillbook.lake import select_feed_files
from tillbook.operators.groups import union_all
from tillbook.plans import process_lake as job
from tillbook.plans.drills import RacingWarehouse, simulate_restart
from tillbook.plans.feed_loads import load_feed
from tillbook.plans.maintenance import divide_lake
from tillbook.queries.common import new_run, new_warehouse, read_lake
from tillbook.reports.intake import summarize_lake_backlog, read_row_sources
from tillbook.sources.inputs import read_input
from tillbook.tables import DIVIDED_LAKE, LAKE_RUNS, REJECTS

# Progressively broader load requests, simulating an operator working through a backlog.
CATCH_UP_REQUESTS = (
    {"etiqueta": "NORTE", "fecha": "2026/03/02"},
    {"etiqueta": "NORTE", "tipo": "Facturas"},
    {"tipo": "repz"},
    {"fecha": "2026/03/03"},
    {},
)

_COUNTER_COLUMNS = [
    "feed",
    "archivos",
    "skipped",
    "errores",
    "registros",
    "cargados",
    "status",
]


def _run_full_load(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    warehouse = new_warehouse(spark)
    load_feed(
        select_feed_files(read_lake(spark, data_dir), feed), feed, warehouse, new_run()
    )
    return warehouse.read(feed.table).drop("part_no")


def _read_lake_and_ledger(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_input(spark, data_dir, "lake_objects"), read_input(
        spark, data_dir, "load_ledger"
    )


def load_z_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all Z reports, one 111-column row per valid file."""
    return _run_full_load(spark, data_dir, feeds.DAY_CLOSES)


def load_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all invoice journals, one typed row per receipt with a document number and a valid date."""
    return _run_full_load(spark, data_dir, feeds.INVOICES)


def load_credit_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all credit note journals, including each note's reference to the refunded invoice."""
    return _run_full_load(spark, data_dir, feeds.CREDIT_NOTES)


def load_ubii_settlements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all card settlement workbooks, one typed row per settled batch."""
    return _run_full_load(spark, data_dir, feeds.SETTLEMENTS)


def load_delivery_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all delivery exports, one typed row per order line."""
    return _run_full_load(spark, data_dir, feeds.ORDERS)


def load_megasoft_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all card gateway workbooks, skipping the variable-length preamble above the header row."""
    return _run_full_load(spark, data_dir, feeds.GATEWAY)


def load_credicard_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all JSON card statements, one typed row per transaction."""
    return _run_full_load(spark, data_dir, feeds.JSON_STATEMENTS)


def quarantine_lake_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every file, receipt and row rejected by a full lake load, with the rejection reason."""
    warehouse = new_warehouse(spark)
    job.process_lake(read_input(spark, data_dir, "lake_objects"), warehouse)
    return warehouse.read(REJECTS).select(
        "feed", "filename", "item_no", "level", "reason"
    )


def process_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every new lake file into its feed's table, and return the run's counters per feed."""
    lake, ledger = _read_lake_and_ledger(spark, data_dir)
    return job.process_lake(lake, new_warehouse(spark), ledger).counters.select(
        _COUNTER_COLUMNS
    )


def process_divided_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition the lake by feed and day, then run ``process_lake``, scanning only partitions with new files."""
    (lake, ledger), warehouse = _read_lake_and_ledger(spark, data_dir), new_warehouse(
        spark
    )
    divide_lake(lake, warehouse)
    return job.process_lake(
        warehouse.read(DIVIDED_LAKE), warehouse, ledger
    ).counters.select(_COUNTER_COLUMNS)


def lake_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lake files and bytes that the next load must read, per feed and day."""
    lake, ledger = _read_lake_and_ledger(spark, data_dir)
    return summarize_lake_backlog(
        lake.withColumn("size", octet_length("content")), ledger
    )


def process_lake_by_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``process_lake``, detecting new files by content so that exports reusing a filename also load."""
    lake, ledger = _read_lake_and_ledger(spark, data_dir)
    report = job.process_lake(lake, new_warehouse(spark), ledger, by_content=True)
    return report.counters.select(_COUNTER_COLUMNS)


def process_lake_scoped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a sequence of loads filtered by branch, day and feed against the same warehouse."""
    lake, ledger = _read_lake_and_ledger(spark, data_dir)
    warehouse = new_warehouse(spark)
    reports = [
        job.process_lake(lake, warehouse, ledger, **scope)
        for scope in CATCH_UP_REQUESTS
    ]
    columns = ["feed", "archivos", "skipped", "errores", "cargados", "status"]
    return union_all(
        *(
            report.counters.select(lit(request_no).alias("request_no"), *columns)
            for request_no, report in enumerate(reports, start=1)
        )
    )


def process_lake_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt a lake load after its first table, rerun it twice, and count the rows per file."""
    lake, ledger = _read_lake_and_ledger(spark, data_dir)
    warehouse = new_warehouse(spark)
    tracked_tables = {LAKE_RUNS, *(feed.table for feed in LAKE_FEEDS)}
    simulate_restart(
        lambda target: job.process_lake(lake, target, ledger),
        warehouse,
        should_stop=lambda written_tables: len(written_tables & tracked_tables) > 1,
    )
    rows_by_file = read_row_sources(warehouse, LAKE_FEEDS).groupBy("feed", "filename")
    return rows_by_file.agg(count("*").alias("n_rows"))


def process_lake_overlapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Race a branch load against a full load, rerun the full load, and count rows per file to show no duplicates."""
    (lake, ledger), warehouse = _read_lake_and_ledger(spark, data_dir), new_warehouse(
        spark
    )
    feed_tables = [feed.table for feed in LAKE_FEEDS]
    racing_wh = RacingWarehouse(
        warehouse,
        feed_tables,
        lambda wh: job.process_lake(lake, wh, ledger, etiqueta="NORTE"),
    )
    for target in (racing_wh, warehouse):
        job.process_lake(lake, target, ledger)
    return (
        read_row_sources(warehouse, LAKE_FEEDS)
        .groupBy("feed", "filename")
        .agg(count("*").alias("n_rows"))
    )
