"""Maintenance jobs: compact tables, partition the lake by feed and day, and reprocess files under new rules."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, octet_length

from tillbook import feeds
from tillbook.extract.rejects import filter_accepted, rejected
from tillbook.extract.tenders import KNOWN_TENDERS
from tillbook.lake import as_source_files, classify_files
from tillbook.operators.groups import union_all
from tillbook.plans.feed_loads import summarize_file_outcomes
from tillbook.plans.runs import RunContext, until_committed
from tillbook.sources.lakes import Lake, as_lake
from tillbook.sources.parquet_files import STORED_IN
from tillbook.storage.commits import Claim
from tillbook.storage.scratch import Staging
from tillbook.storage.warehouse import Batch, Snapshot, Table, Warehouse
from tillbook.tables import DIVIDED_LAKE, FILE_KEY, FILE_LOG, REJECTS

logger = logging.getLogger(__name__)

_JOURNAL_FEEDS = (feeds.INVOICES, feeds.CREDIT_NOTES)


@dataclass(frozen=True)
class CompactionResult:
    table: str
    files_before: int
    rows: int
    files_after: int


def compact_table(warehouse: Warehouse, table: Table) -> CompactionResult:
    """Compact a table into fewer files, partitioned by month if it is dated. Safe to run alongside loads."""

    def count_files() -> int:
        return len(warehouse.read(table).inputFiles())

    result = CompactionResult(
        table.name, count_files(), warehouse.compact(table), count_files()
    )
    logger.info("%s", result)
    return result


@until_committed
def divide_lake(lake: DataFrame | Lake, warehouse: Warehouse) -> int:
    """Copy new lake files into ``DIVIDED_LAKE``, partitioned by feed and day, and return the number copied.

    Loads from that table read only the partitions that contain new files, and do not stage file content.
    """
    lake = as_lake(lake)
    path_claim = Claim(("path",), warehouse.commit_no())
    listing = lake.listing.select("path", "updated_at", STORED_IN)
    with Staging(warehouse.spark) as staging:
        new_files = lake.with_content(
            staging.write(
                listing.join(warehouse.read(DIVIDED_LAKE), "path", "left_anti")
            )
        )
        files = classify_files(new_files, feeds.ALL_LAKE_FEEDS).withColumn(
            "size", octet_length("content")
        )
        return warehouse.append(DIVIDED_LAKE, files, path_claim)


def _replace_file_rows(
    batch: Batch, snapshot: Snapshot, filenames: DataFrame, new_rows: DataFrame
) -> None:
    """Replace all rows from the given files with ``new_rows``, rewriting only the batches that contain them."""
    stored_files = snapshot.stored(snapshot.live).select("batch", "filename").distinct()
    matched_files = stored_files.join(filenames, "filename", "left_semi")
    affected = [
        row["batch"] for row in matched_files.select("batch").distinct().collect()
    ]
    batch.claims[snapshot.table] = Claim(FILE_KEY, snapshot.commit_no)
    batch.rewrite(
        snapshot,
        affected,
        union_all(
            snapshot.current(affected).join(filenames, "filename", "left_anti"),
            new_rows,
        ),
    )


def replay_journals(
    lake: DataFrame | Lake,
    warehouse: Warehouse,
    tenders: Sequence[str] = KNOWN_TENDERS,
    run: RunContext | None = None,
) -> int:
    """Reparse every journal in the lake, whether already loaded or not, and return the accepted row count.

    All stored invoices, credit notes, rejects and log entries whose ``filename`` matches a journal path
    are replaced in a single commit. Other rows are unchanged, so the replay is idempotent. It must be
    retried if it raises a ``Conflict`` with a concurrent rewrite or journal load.
    """
    lake, run = as_lake(lake), run or RunContext()
    feed_filters = [(feed, col("feed") == feed.name) for feed in _JOURNAL_FEEDS]
    is_journal = col("feed").isin([feed.name for feed in _JOURNAL_FEEDS])
    journals = (
        classify_files(lake.listing)
        .filter(is_journal)
        .select("path", "feed", "etiqueta", STORED_IN)
    )
    with Staging(warehouse.spark) as staging, warehouse.batch() as batch:
        journals = staging.write(journals)
        fetched = as_source_files(
            lake.with_content(journals),
            "content",
            octet_length("content").alias("size"),
        )
        files = staging.write(fetched, ["feed"])
        parsed = (
            feed.parse(files.drop("size").filter(in_feed), tenders=tenders)
            for feed, in_feed in feed_filters
        )
        items = staging.write(union_all(*parsed).drop("tenders"), ["feed"])
        accepted = run.stamp(filter_accepted(items))
        replacements = {
            feed.table: accepted.filter(in_feed) for feed, in_feed in feed_filters
        }
        replacements[REJECTS] = run.stamp(rejected(items, feeds.INVOICES.position))
        replacements[FILE_LOG] = run.stamp(summarize_file_outcomes(files, items))
        for table, new_rows in replacements.items():
            _replace_file_rows(
                batch, warehouse.snapshot(table), files.select("filename"), new_rows
            )
        return accepted.count()
