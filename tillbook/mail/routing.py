"""Route attachments to feeds by filename."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_min,
    array_size,
    coalesce,
    col,
    collect_list,
    inline,
    isnull,
    lit,
    struct,
    when,
)

from tillbook.extract.rejects import filter_accepted
from tillbook.feeds import Feed, name_matches
from tillbook.mail.attachments import fetch, with_attachment_list
from tillbook.mail.mailbox import Mailbox
from tillbook.operators.rows import make_struct
from tillbook.storage.scratch import materialize


def _feed_attachments(feed: Feed) -> Column:
    def filter_by_filename(pattern: str) -> Column:
        return F.filter(
            "attachments", lambda part: name_matches(part["filename"], pattern)
        )

    files = filter_by_filename(feed.names)
    if feed.fallback_names is None:
        return files
    return when(array_size(files) > 0, files).otherwise(
        filter_by_filename(feed.fallback_names)
    )


def matching_feed_names(feeds: Sequence[Feed]) -> Column:
    """Return the names of the feeds that match at least one of a message's ``attachments``."""
    return array_compact(
        array(
            *(
                when(array_size(_feed_attachments(feed)) > 0, feed.name)
                for feed in feeds
            )
        )
    )


def match_attachments_to_feeds(
    messages: DataFrame, feeds: Sequence[Feed], *extra_cols: str
) -> DataFrame:
    """Return one row per entry in ``attachments`` and feed whose filename rule it matches."""
    feed_structs = [
        make_struct(
            feed=lit(feed.name), feed_no=lit(feed_no), files=_feed_attachments(feed)
        )
        for feed_no, feed in enumerate(feeds)
    ]
    message_feeds = messages.select(
        "msg_id", "etiqueta", *extra_cols, inline(array(*feed_structs))
    )
    return message_feeds.select(
        "msg_id", "etiqueta", *extra_cols, "feed", "feed_no", inline("files")
    )


def claims(messages: DataFrame, feeds: Sequence[Feed]) -> DataFrame:
    """Return the distinct attachment-to-feed matches for raw labelled messages, which may have duplicates."""
    return match_attachments_to_feeds(with_attachment_list(messages), feeds).distinct()


def with_fetch_status(matches: DataFrame) -> DataFrame:
    """Add ``fetched``, ``at_fault`` and ``reached`` to feed matches that have a payload ``status``.

    Fetching is all-or-nothing per message and feed, and the first file that fails is flagged
    ``at_fault``. In a run with a single shared processed flag, a feed is ``reached`` only if no
    earlier feed has fetched files from the message.
    """
    # Each window partition holds the parts of one message, which all came from a single input row.
    message_window = Window.partitionBy("msg_id")
    feed_no = col("feed_no")
    match_struct = struct(
        "feed_no", "part_no", "filename", "etiqueta", "status", "attachment_id"
    )
    failures = collect_list(when(col("status") != "ok", match_struct)).over(
        message_window
    )
    first_failure = array_min(
        F.filter("faults", lambda failure: failure["feed_no"] == feed_no)
    )
    status_cols = {
        "fetched": isnull(first_failure),
        "at_fault": match_struct.eqNullSafe(first_failure),
    }
    flagged = (
        matches.withColumn("faults", failures).withColumns(status_cols).drop("faults")
    )
    first_fetched_feed_no = F.min(when(col("fetched"), feed_no)).over(message_window)
    return flagged.withColumn(
        "reached", feed_no <= coalesce(first_fetched_feed_no, feed_no)
    )


def as_source_files(routes: DataFrame, *extra_cols: str) -> DataFrame:
    """Select the content of routed attachments and the provenance columns for their parsed rows."""
    provenance_cols = [
        "feed",
        "etiqueta",
        "filename",
        "msg_id AS gmail_msg_id",
        "part_no",
    ]
    return routes.selectExpr(*provenance_cols, "content", *extra_cols)


def preview_pending_rows(
    mailbox: Mailbox, feeds: Sequence[Feed]
) -> dict[str, DataFrame]:
    """Return the rows each feed would produce if synced alone. Nothing is loaded or marked processed."""
    routes = with_fetch_status(
        fetch(claims(mailbox.pending(), feeds), mailbox.attachments, materialize)
    )
    files = materialize(as_source_files(routes.filter("fetched")), ["feed"])
    return {
        feed.name: filter_accepted(feed.parse(files.filter(col("feed") == feed.name)))
        for feed in feeds
    }
