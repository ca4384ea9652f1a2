"""Load routed files into their feed tables. Shared by all lake and mail jobs, both batch and streaming."""

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import col, concat_ws, expr, isnotnull, lit, nullif

from tillbook.extract.rejects import rejected
from tillbook.feeds import Feed
from tillbook.functions.paths import basename
from tillbook.lake import get_loaded_basenames, with_skipped_flag
from tillbook.operators.groups import union_all
from tillbook.plans.runs import (
    RunContext,
    create_counters_df,
    format_error,
    run_concurrently,
)
from tillbook.storage.commits import Claim, Conflict
from tillbook.storage.scratch import Staging
from tillbook.storage.warehouse import Batch, Warehouse
from tillbook.tables import FILE_KEY, FILE_LOG, REJECTS, SOURCE_FILE_COLUMNS

logger = logging.getLogger(__name__)

ContentFetcher = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class FeedLoadResult:
    """Counts committed by one feed in a run. If ``error`` is set, some or all files are left for the next run."""

    files_read: int = 0
    files_failed: int = 0
    rows_parsed: int = 0
    rejects: int = 0
    rows_loaded: int = 0
    error: str | None = None


def summarize_file_outcomes(files: DataFrame, items: DataFrame) -> DataFrame:
    """Return one summary row per file, including files that produced no items."""
    item_outcomes = items.selectExpr(
        *SOURCE_FILE_COLUMNS,
        "reject IS NULL AS is_accepted",
        "CASE WHEN reject.is_error THEN reject.reason END AS error",
    )
    metadata_columns = [
        name for name in ("size", "received_hour") if name in files.columns
    ]
    return (
        union_all(
            item_outcomes, files.selectExpr(*SOURCE_FILE_COLUMNS, *metadata_columns)
        )
        .groupBy(*SOURCE_FILE_COLUMNS)
        .agg(
            expr("if(count(error) > 0, 'failed', 'read') AS outcome"),
            expr("count_if(is_accepted) AS n_rows"),
            expr("count_if(NOT is_accepted) AS n_rejects"),
            *(expr(f"max({name}) AS {name}") for name in ("error", *metadata_columns)),
        )
    )


def _write_items(
    batch: Batch,
    files: DataFrame,
    items: DataFrame,
    feed: Feed,
    run: RunContext,
    read_commit: int | None,
) -> tuple[FeedLoadResult, DataFrame]:
    """Write the files' rows, rejects and log entries to a batch. Return the load result and the stored items."""
    metrics = Observation()
    if read_commit is not None:
        batch.claims[feed.table] = Claim(FILE_KEY, read_commit)
    rows_loaded, items = batch.write_split(feed.table, run.stamp(items), "reject")
    items = items.withColumn("feed", lit(feed.name))
    file_log = summarize_file_outcomes(files, items).observe(
        metrics,
        expr("count_if(outcome = 'read') AS files_read"),
        expr("count(error) AS files_failed"),
        expr("coalesce(sum(n_rows), 0) AS rows_parsed"),
        expr("coalesce(sum(n_rejects), 0) AS rejects"),
    )
    batch.write(FILE_LOG, run.stamp(file_log))
    if metrics.get["rejects"]:
        batch.write(REJECTS, run.stamp(rejected(items, feed.position)))
    return FeedLoadResult(**metrics.get, rows_loaded=rows_loaded), items


def _commit_non_conflicting(
    files: DataFrame,
    items: DataFrame,
    feed: Feed,
    warehouse: Warehouse,
    run: RunContext,
    read_commit: int,
) -> FeedLoadResult:
    """Commit the parsed items of files whose basenames have not been loaded since ``read_commit``.

    Files that share a basename with a concurrent load may no longer be new, so the next run re-evaluates them.
    """
    snapshot = warehouse.snapshot(feed.table)
    newly_loaded = get_loaded_basenames(
        snapshot.since(read_commit).withColumn("feed", lit(feed.name))
    )
    candidates = files.select(
        "feed", "filename", basename("filename").alias("basename")
    )
    with Staging(warehouse.spark) as staging:
        conflicting = staging.write(
            with_skipped_flag(candidates, newly_loaded)
            .filter("skipped")
            .select("filename")
        )
        files, items = (
            df.join(conflicting, "filename", "left_anti") for df in (files, items)
        )
        if files.isEmpty():
            return FeedLoadResult()
        with warehouse.batch() as batch:
            return _write_items(batch, files, items, feed, run, snapshot.commit_no)[0]


def load_feed(
    files: DataFrame,
    feed: Feed,
    warehouse: Warehouse,
    run: RunContext,
    fetch_content: ContentFetcher | None = None,
    read_commit: int | None = None,
    keep_uncontested: bool = False,
) -> FeedLoadResult:
    """Parse and write the files once, committing their rows, rejects and log entries atomically.

    ``fetch_content`` supplies ``content`` for files that lack it. ``read_commit`` is the commit at which
    the files were selected as not yet loaded; a ``Conflict`` is raised if another job has loaded any of
    them since. With ``keep_uncontested``, the conflict is reported as the result's error instead, and files
    with non-conflicting names are still committed so that they need not be parsed again.
    """
    contents = (fetch_content(files) if fetch_content else files).selectExpr(
        *SOURCE_FILE_COLUMNS, "content"
    )
    try:
        with warehouse.batch() as batch:
            result, items = _write_items(
                batch, files, feed.parse(contents), feed, run, read_commit
            )
            batch.outlives_conflict = keep_uncontested
    except Conflict as conflict:
        if not batch.outlives_conflict:
            raise
        try:
            result = replace(
                _commit_non_conflicting(
                    files, items, feed, warehouse, run, read_commit
                ),
                error=format_error(conflict),
            )
        finally:
            batch.discard()
    logger.log(
        logging.WARNING if result.error else logging.INFO,
        "%s: %s",
        feed.table.name,
        result,
    )
    return result


def load_feeds(
    files: DataFrame,
    feeds: Sequence[Feed],
    warehouse: Warehouse,
    run: RunContext,
    read_commit: int,
    fetch_content: ContentFetcher | None = None,
    keep_uncontested: bool = False,
) -> dict[str, FeedLoadResult]:
    """Load staged files that are partitioned by feed. Feeds run concurrently and fail independently."""

    def try_load(feed: Feed) -> FeedLoadResult:
        try:
            feed_files = files.filter(col("feed") == feed.name)
            return load_feed(
                feed_files,
                feed,
                warehouse,
                run,
                fetch_content,
                read_commit,
                keep_uncontested,
            )
        except Exception as exc:
            logger.exception("%s could not be loaded", feed.table.name)
            return FeedLoadResult(error=format_error(exc))

    results = run_concurrently(
        warehouse.spark, [partial(try_load, feed) for feed in feeds]
    )
    return {feed.name: result for feed, result in zip(feeds, results, strict=True)}


def count_by_feed(name: str, feeds: Sequence[Feed], condition: str = "true") -> Column:
    """Build an observable metric that counts the rows matching ``condition`` per feed."""
    counts = ", ".join(
        f"'{f.name}', count_if(feed = '{f.name}' AND {condition})" for f in feeds
    )
    return expr(f"map({counts}) AS {name}")


def collect_load_errors(
    results: Mapping[str, FeedLoadResult],
    warehouse: Warehouse,
    run: RunContext,
    start_commit: int,
) -> DataFrame:
    """Return ``source, error`` for each file and table that failed in a run that began at ``start_commit``."""
    source = concat_ws(": ", nullif("gmail_msg_id", lit("")), "filename")
    failed_files = run.own(warehouse.read(FILE_LOG, since=start_commit)).filter(
        isnotnull("error")
    )
    file_errors = failed_files.select(source.alias("source"), "error")
    table_errors = [
        {"source": name, "error": result.error}
        for name, result in results.items()
        if result.error
    ]
    return (
        union_all(file_errors, create_counters_df(warehouse.spark, table_errors))
        if table_errors
        else file_errors
    )
