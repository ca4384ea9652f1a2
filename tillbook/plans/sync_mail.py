"""Load pending mail attachments directly into warehouse tables, bypassing the lake."""

from collections import Counter
from collections.abc import Iterable, Sequence
from dataclasses import replace
from enum import Enum

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import array_contains, col, count, expr, lit

from tillbook.feeds import MAIL_FEEDS, Feed, select_feeds
from tillbook.mail.attachments import fetch
from tillbook.mail.mailbox import Mailbox
from tillbook.mail.routing import (
    as_source_files,
    match_attachments_to_feeds,
    with_fetch_status,
)
from tillbook.plans.attachment_index import refresh_attachment_index
from tillbook.plans.feed_loads import (
    FeedLoadResult,
    count_by_feed,
    collect_load_errors,
    load_feeds,
)
from tillbook.plans.open_mail import get_pending_mail
from tillbook.plans.runs import (
    RunContext,
    RunReport,
    create_counters_df,
    finish_run,
    run_concurrently,
    until_committed,
)
from tillbook.storage.commits import Claim
from tillbook.storage.scratch import Staging
from tillbook.storage.warehouse import Warehouse
from tillbook.tables import FILE_LOG, MAIL_MARKS, SOURCE_FILE_COLUMNS, SYNC_RUNS

# High-water mark: every attachment in the file log up to this commit has been marked done.
_MARKED_CURSOR = "sync_mail.marked"


class FeedSelection(Enum):
    """Which feeds to load when a message has attachments for several.

    Selects the first feed that can fetch its files, only the feeds after it, or all feeds.
    """

    FIRST_FEED = "first"
    LATER_FEEDS = "later"
    ALL_FEEDS = "all"


def _get_pending_matches(
    mailbox: Mailbox,
    warehouse: Warehouse,
    feeds: Sequence[Feed],
    take: FeedSelection,
    staging: Staging,
) -> DataFrame:
    """Match pending attachments to feeds. ``closed`` matches are kept only to determine feed precedence."""
    mail = get_pending_mail(
        mailbox, warehouse, staging, () if take is FeedSelection.FIRST_FEED else feeds
    )
    matches = match_attachments_to_feeds(mail, feeds, "received_hour", "marked_by")
    matches = matches.withColumn(
        "closed", array_contains("marked_by", col("feed"))
    ).drop("marked_by")
    return (
        matches if take is FeedSelection.LATER_FEEDS else matches.filter("NOT closed")
    )


def _is_selected(take: FeedSelection) -> Column:
    if take is FeedSelection.ALL_FEEDS:
        return lit(True)
    return expr(
        "reached" if take is FeedSelection.FIRST_FEED else "NOT reached AND NOT closed"
    )


def _build_fetch_failure_log(files: DataFrame) -> DataFrame:
    """Build one log entry per message and feed whose fetch failed, naming the first failing file."""
    return files.filter("at_fault").selectExpr(
        *SOURCE_FILE_COLUMNS, "'unfetched' AS outcome", "status || ' data' AS error"
    )


def _load_attachments(
    mailbox: Mailbox,
    warehouse: Warehouse,
    feeds: Sequence[Feed],
    take: FeedSelection,
    run: RunContext,
    start_commit_no: int,
) -> dict[str, FeedLoadResult]:
    """Load the rows of pending attachments without marking their messages done."""
    results, observation = (
        dict.fromkeys((feed.name for feed in feeds), FeedLoadResult()),
        Observation(),
    )
    with Staging(warehouse.spark) as staging:
        steps = (
            lambda: _get_pending_matches(mailbox, warehouse, feeds, take, staging),
            lambda: refresh_attachment_index(mailbox.attachments, warehouse),
        )
        matches, index = run_concurrently(warehouse.spark, steps)
        routes = with_fetch_status(
            fetch(matches, mailbox.attachments, staging.write, index)
        ).filter(_is_selected(take))
        source_files = as_source_files(
            routes, "size", "received_hour", "fetched", "at_fault", "status"
        )
        metrics = count_by_feed("files", feeds, "fetched"), count_by_feed(
            "faults", feeds, "at_fault"
        )
        files = staging.write(source_files.observe(observation, *metrics), ["feed"])
        fetched_counts = observation.get["files"]
        failure_counts = observation.get["faults"]
        if any(failure_counts.values()):
            warehouse.append(FILE_LOG, run.stamp(_build_fetch_failure_log(files)))
        active_feeds = [feed for feed in feeds if fetched_counts[feed.name]]
        results |= load_feeds(
            files.filter("fetched"), active_feeds, warehouse, run, start_commit_no
        )
    return {
        name: replace(result, files_failed=result.files_failed + failure_counts[name])
        for name, result in results.items()
    }


@until_committed
def _mark_loaded(
    warehouse: Warehouse, feeds: Sequence[Feed], run: RunContext
) -> Counter[str]:
    """Write a done mark for each loaded message and feed, and return the mark counts by feed.

    The cursor is committed with the marks, so each call reads only new file log entries.
    """
    file_log = warehouse.snapshot(FILE_LOG)
    cursor = warehouse.cursor(_MARKED_CURSOR)
    if not file_log.batches_since(cursor):
        return Counter()
    loaded_files = file_log.since(cursor).filter(
        "part_no IS NOT NULL AND outcome != 'unfetched'"
    )
    messages = loaded_files.groupBy(
        col("gmail_msg_id").alias("msg_id"), "feed", "etiqueta", "received_hour"
    )
    marks = run.stamp(messages.agg(count("*").alias("files")))
    observation = Observation()
    with warehouse.batch() as batch:
        batch.write(
            MAIL_MARKS, marks.observe(observation, count_by_feed("marks", feeds))
        )
        batch.claims[MAIL_MARKS] = Claim(("msg_id", "feed"), file_log.commit_no)
        batch.cursors[_MARKED_CURSOR] = file_log.commit_no
    return Counter(observation.get["marks"])


def sync_once(
    mailbox: Mailbox,
    warehouse: Warehouse,
    feeds: Sequence[Feed],
    take: FeedSelection,
    run: RunContext,
) -> tuple[dict[str, FeedLoadResult], Counter[str]]:
    """Load attachments, then mark their messages done, and return load results and mark counts by feed.

    Any marks left unwritten by an interrupted run are recovered first.
    """
    start_commit_no = warehouse.commit_no()
    recovered_counts = _mark_loaded(warehouse, feeds, run)
    results = _load_attachments(mailbox, warehouse, feeds, take, run, start_commit_no)
    return results, recovered_counts + _mark_loaded(warehouse, feeds, run)


def sync_mail(
    mailbox: Mailbox,
    warehouse: Warehouse,
    modulos: Iterable[str] = (),
    *,
    take: FeedSelection = FeedSelection.FIRST_FEED,
    feeds: Sequence[Feed] = MAIL_FEEDS,
    run: RunContext | None = None,
) -> RunReport:
    """Load pending mail attachments, mark the messages done, and return a report with one row per feed.

    ``modulos`` names the feeds to run (case-insensitive); if empty, all feeds run. By default the
    feeds share one done mark, so once a feed fetches from a message, attachments for other feeds
    are skipped. Use ``take`` to load those as well, or only those.
    """
    selected_feeds = select_feeds(feeds, modulos)
    run = run or RunContext()
    start_commit_no = warehouse.commit_no()
    results, mark_counts = sync_once(mailbox, warehouse, selected_feeds, take, run)
    counters = [
        {
            "feed": name,
            "mensajes": mark_counts[name],
            "procesados": result.rows_parsed,
            "cargados": result.rows_loaded,
            "errores": result.files_failed,
            "load_error": result.error,
        }
        for name, result in results.items()
    ]
    return finish_run(
        run,
        warehouse,
        SYNC_RUNS,
        create_counters_df(warehouse.spark, counters),
        collect_load_errors(results, warehouse, run, start_commit_no),
        ok=not any(row["errores"] or row["load_error"] for row in counters),
    )
