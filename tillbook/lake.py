"""The file lake: what each file is, and whether it has been loaded.

A lake is a frame of ``path, content, updated_at`` with unique paths. Decisions are taken on
paths and hashes, so that contents are not shuffled for them.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    date_from_unix_date,
    expr,
    isnotnull,
    lit,
    sha2,
    substring_index,
    unix_date,
    when,
)

from tillbook.extract.day_closes import parse_report_headers
from tillbook.extract.receipts import CREDIT_NOTE, INVOICE
from tillbook.extract.rejects import filter_accepted
from tillbook.feeds import (
    CREDIT_NOTES,
    DAY_CLOSES,
    INVOICES,
    LAKE_FEEDS,
    Feed,
    name_matches,
)
from tillbook.functions.paths import (
    basename,
    extract_branch,
    extract_date_folders,
    folder_date,
)
from tillbook.operators.lookup import salted_left_join
from tillbook.storage.scratch import materialize


def match_feed(path: Column | str, feeds: Sequence[Feed] = LAKE_FEEDS) -> Column:
    """The first feed that the file's name fits, else null."""
    name = basename(path)
    return coalesce(
        *(when(name_matches(name, feed.names), feed.name) for feed in feeds)
    )


def classify_files(lake: DataFrame, feeds: Sequence[Feed] = LAKE_FEEDS) -> DataFrame:
    """Add ``basename``, ``etiqueta``, ``folder_date`` and ``feed``, all from the path."""
    return lake.withColumns(
        {
            "basename": basename("path"),
            "etiqueta": extract_branch("path"),
            "folder_date": folder_date("path"),
            "feed": match_feed("path", feeds),
        }
    )


def filter_by_scope(
    lake: DataFrame, etiqueta: str | None = None, fecha: str | None = None
) -> DataFrame:
    """The files under one branch folder, one ``yyyy/MM/dd`` day, or both.

    A prefix test reaches Parquet's statistics, and a packed lake's partitions are pruned too.
    """
    path = col("path")
    if etiqueta:
        prefix = f"{etiqueta}/{fecha}/" if fecha else f"{etiqueta}/"
        lake = lake.filter(
            path.startswith(prefix) & (substring_index(path, "/", 1) == etiqueta)
        )
        if "etiqueta" in lake.columns:
            lake = lake.filter(col("etiqueta") == extract_branch(lit(etiqueta)))
    if fecha:
        lake = lake.filter(
            path.contains(f"/{fecha}/") & (extract_date_folders(path) == fecha)
        )
        if "folder_date" in lake.columns:
            lake = lake.filter(
                col("folder_date").eqNullSafe(folder_date(lit(f"/{fecha}/")))
            )
    return lake


def folder_dates_metric() -> Column:
    """An observable metric, ``days``: the distinct values of ``folder_date``, which the calendar bounds."""
    return collect_set(unix_date("folder_date")).alias("days")


def filter_by_folder_dates(files: DataFrame, days: Sequence[int]) -> DataFrame:
    """The files of some ``folder_days``, and those of no day. A stored ``folder_date`` spares reading the others."""
    day = col("folder_date") if "folder_date" in files.columns else folder_date("path")
    return files.filter(
        day.isNull() | day.isin([date_from_unix_date(lit(number)) for number in days])
    )


def as_source_files(classified: DataFrame, *more: Column | str) -> DataFrame:
    """Lake files with the provenance that their rows will carry."""
    provenance = [
        "path AS filename",
        "'' AS gmail_msg_id",
        "CAST(NULL AS int) AS part_no",
    ]
    return classified.select("feed", "etiqueta", *map(expr, provenance), *more)


def select_feed_files(
    lake: DataFrame, *feeds: Feed, keep: Sequence[str] = ()
) -> DataFrame:
    """The files of some feeds, ready for an extractor, with further columns to ``keep``."""
    wanted = col("feed").isin([feed.name for feed in feeds])
    return as_source_files(classify_files(lake).filter(wanted), "content", *keep)


def extract_feed_rows(
    lake: DataFrame, feed: Feed, keep: Sequence[str] = ()
) -> DataFrame:
    """The rows that loading all of a feed's files would give."""
    return filter_accepted(feed.parse(select_feed_files(lake, feed, keep=keep)))


def select_journals(lake: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Invoice and credit-note journals from one scan, each with the ``kind`` of its receipts."""
    kind = when(col("feed") == INVOICES.name, INVOICE).otherwise(CREDIT_NOTE)
    return select_feed_files(lake, INVOICES, CREDIT_NOTES, keep=keep).withColumn(
        "kind", kind
    )


def read_day_close_reports(lake: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """The lake's valid day-closes, with their text and header."""
    return filter_accepted(
        parse_report_headers(select_feed_files(lake, DAY_CLOSES, keep=keep))
    )


def get_loaded_basenames(ledger: DataFrame) -> DataFrame:
    """The distinct ``feed, basename`` of a ledger of ``feed, filename``.

    Lake loads record paths and mail loads bare names; the basename is common to both.
    """
    names = ledger.select("feed", basename("filename").alias("basename"))
    return names.filter(col("basename") != "").distinct()


def with_skipped_flag(files: DataFrame, names: DataFrame) -> DataFrame:
    """Add ``skipped``: whether ``loaded_names`` has the file's name for its feed."""
    # An export with a fixed name can make up much of the lake.
    known = salted_left_join(
        files, names.withColumn("skipped", lit(True)), ["feed", "basename"]
    )
    return known.withColumn("skipped", isnotnull("skipped"))


def plan_load_by_name(
    lake: DataFrame,
    ledger: DataFrame,
    feeds: Sequence[Feed] = LAKE_FEEDS,
    keep: Sequence[str] = (),
    store: Callable[[DataFrame], DataFrame] = lambda rows: rows,
) -> DataFrame:
    """``path, feed, basename, skipped`` for each file with a feed. No content is read.

    The classified paths are needed twice. With a ``store`` for them, the lake is scanned only once.
    """
    files = store(
        classify_files(lake, feeds).select("path", "feed", "basename", *keep)
    ).filter(isnotnull("feed"))
    return with_skipped_flag(files, get_loaded_basenames(ledger)).select(
        *files.columns, "skipped"
    )


def with_content_hash(files: DataFrame) -> DataFrame:
    return files.withColumn("sha256", sha2("content", 256))


def plan_load_by_content(
    hashes: DataFrame, ledger: DataFrame, feeds: Sequence[Feed] = LAKE_FEEDS
) -> DataFrame:
    """``path, feed, sha256, decision, hidden_by_name`` for each ``path, sha256`` with a feed.

    A file is ``loaded`` if the ledger has its very path. Files equal in feed, branch, name and
    content are twins: a ``duplicate`` has a twin that is loaded or has a smaller path. The rest
    are ``new``, and ``hidden_by_name`` if ``decide_by_name`` would skip them all the same.
    """
    twin_key = ["feed", "etiqueta", "basename", "sha256"]
    hashed = (
        classify_files(hashes, feeds)
        .filter(isnotnull("feed"))
        .select("path", *twin_key)
    )
    loaded = ledger.selectExpr("feed", "filename AS path", "true AS loaded").distinct()
    files = materialize(hashed.join(loaded, ["feed", "path"], "left"))

    to_load = when(count("loaded") == 0, F.min("path"))
    twins = files.groupBy(*twin_key).agg(to_load.alias("twin_to_load"))
    named = with_skipped_flag(twins, get_loaded_basenames(ledger))
    is_new = col("path").eqNullSafe(col("twin_to_load"))
    decision = when(col("loaded"), "loaded").when(is_new, "new").otherwise("duplicate")
    return salted_left_join(files, named, twin_key).select(
        "path",
        "feed",
        "sha256",
        decision.alias("decision"),
        (is_new & col("skipped")).alias("hidden_by_name"),
    )
