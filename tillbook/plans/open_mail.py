"""Incremental state for pending mail, so that run cost scales with the backlog, not the mailbox's history.

Each export file is read once, by the first run that discovers it. A single commit writes the required
fields of its pending messages to the ``open_mail`` table and records the file in a manifest. Later runs
read that table, drop messages that have since been marked done, and add messages from new files. Full
payloads are read only for new messages without a done mark.
"""

import hashlib
from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    array_union,
    coalesce,
    col,
    collect_set,
    count_if,
    explode,
    first,
    isnotnull,
    lit,
    min_by,
    size,
    transform,
    when,
)

from tillbook.feeds import Feed
from tillbook.mail.attachments import with_attachment_list
from tillbook.mail.headers import BANK_SENDERS, with_headers
from tillbook.mail.mailbox import Mailbox
from tillbook.mail.routing import matching_feed_names
from tillbook.operators.groups import union_all
from tillbook.operators.rows import make_struct
from tillbook.plans.mail_history import MailHistory, received_hour
from tillbook.plans.manifests import update_manifest
from tillbook.plans.runs import until_committed
from tillbook.sources.parquet_files import ParquetFiles
from tillbook.storage.scratch import Staging
from tillbook.storage.warehouse import Snapshot, Table, Warehouse
from tillbook.tables import MAIL_MARKS, MESSAGE_FILES, OPEN_MAIL

_MESSAGE_COLUMNS = (
    "label_ids",
    "received_at",
    "written_on",
    "banco",
    "attachments",
    "nodes",
)


def _summarize_messages(
    messages: DataFrame, mailbox: Mailbox, *extra_cols: str
) -> DataFrame:
    """Summarize messages that have attachments or come from a bank, keeping bodies only for bank mail."""
    is_from_bank = isnotnull("banco")
    parsed = with_headers(
        messages.filter(~mailbox.surely_done()), date.min, mailbox.bank_senders
    )
    relevant = with_attachment_list(parsed, bodies=is_from_bank).filter(
        is_from_bank | (size("attachments") > 0)
    )
    bodies = transform(
        "nodes",
        lambda node: make_struct(
            **{name: node[name] for name in ("part_no", "mime_type", "data")}
        ),
    )
    derived_cols = {
        "written_on": when(col("date_ok"), col("msg_date")),
        "nodes": when(is_from_bank, bodies),
    }
    return relevant.withColumns(derived_cols).select(
        "msg_id", *_MESSAGE_COLUMNS, *extra_cols
    )


def _marks_for_messages(messages: DataFrame, marks: Snapshot) -> DataFrame:
    """Look up the done marks of these messages, which may be re-exported long after being marked."""
    return MailHistory(messages.selectExpr("id AS msg_id", "received_at")).of(marks)


def _filter_pending(
    mail: DataFrame, marks: DataFrame, mailbox: Mailbox, by_feeds: Sequence[Feed]
) -> DataFrame:
    """Return pending messages, using one shuffle to deduplicate them, resolve labels and apply done marks."""
    labelled = mail.withColumn("label_id", explode("label_ids")).join(
        mailbox.label_roles(), "label_id", "left"
    )
    mark_rows = marks.selectExpr(
        "msg_id", "feed", "feed IS NULL AS done", "string(NULL) AS file"
    )
    previously_marked_by = (
        first("marked_by", True) if "marked_by" in mail.columns else lit(None)
    )
    merged = (
        union_all(labelled, mark_rows)
        .groupBy("msg_id")
        .agg(
            *(first(name, True).alias(name) for name in _MESSAGE_COLUMNS),
            min_by("etiqueta", "list_pos").alias("etiqueta"),
            array_union(
                collect_set("feed"), coalesce(previously_marked_by, array())
            ).alias("marked_by"),
            collect_set("file").alias("files"),
            count_if("done").alias("done"),
        )
    )
    if by_feeds:
        is_pending = size(array_except(matching_feed_names(by_feeds), "marked_by")) > 0
    else:
        is_pending = size("marked_by") == 0
    return merged.filter(isnotnull("label_ids") & (col("done") == 0) & is_pending).drop(
        "done"
    )


def _get_state_tables(
    mailbox: Mailbox, by_feeds: Sequence[Feed]
) -> tuple[Table, Table]:
    """Return the open mail and manifest tables. Jobs with different pending criteria get separate tables."""
    if mailbox.bank_senders == BANK_SENDERS and not by_feeds:
        return OPEN_MAIL, MESSAGE_FILES
    senders = [(bank, *addresses) for bank, addresses in mailbox.bank_senders.items()]
    rules = [(feed.name, feed.names, feed.fallback_names) for feed in by_feeds]
    digest = hashlib.sha256(repr((senders, rules)).encode()).hexdigest()[:12]
    return tuple(
        replace(table, name=f"{table.name}_{digest}")
        for table in (OPEN_MAIL, MESSAGE_FILES)
    )


@until_committed
def _refresh_open_mail(
    export: ParquetFiles,
    mailbox: Mailbox,
    warehouse: Warehouse,
    staging: Staging,
    by_feeds: Sequence[Feed],
) -> DataFrame:
    table, manifest = _get_state_tables(mailbox, by_feeds)
    snapshot = warehouse.snapshot(table)
    marks = warehouse.snapshot(MAIL_MARKS)
    cursor = warehouse.cursor(table.name)
    mail = snapshot.since(0).select(
        "msg_id", *_MESSAGE_COLUMNS, "marked_by", explode("files").alias("file")
    )
    new_marks = marks.since(cursor)
    with warehouse.batch() as batch:
        new_rows, removed_files = update_manifest(
            export, warehouse.snapshot(manifest), batch
        )
        if removed_files is not None:
            mail = mail.join(removed_files, "file", "left_anti")
        if new_rows is not None:
            if marks.live:
                new_marks = union_all(new_marks, _marks_for_messages(new_rows, marks))
                done_ids = new_marks.filter(
                    "feed IS NULL" if by_feeds else "true"
                ).selectExpr("msg_id AS id")
                unmarked = (
                    new_rows.drop("payload")
                    .filter(~mailbox.surely_done())
                    .join(done_ids, "id", "left_anti")
                )
                new_rows = export.fetch(unmarked, ["id"], "payload")
            mail = union_all(mail, _summarize_messages(new_rows, mailbox, "file"))
        pending = _filter_pending(mail, new_marks, mailbox, by_feeds)
        if not batch.written and not marks.batches_since(cursor):
            return staging.write(pending)
        batch.rewrite(snapshot, snapshot.live, pending)
        batch.cursors[table.name] = marks.commit_no
    return warehouse.read(table)


def get_pending_mail(
    mailbox: Mailbox,
    warehouse: Warehouse,
    staging: Staging,
    by_feeds: Sequence[Feed] = (),
) -> DataFrame:
    """Return the pending messages of the mailbox's branches, as stored in ``OPEN_MAIL``, with ``received_hour``.

    By default, any done mark completes a message. With ``by_feeds``, it needs a mark from every feed
    that matches one of its attachments. Messages that are not a plain Parquet scan, such as those
    from a stream, are processed directly and no state is persisted for them.
    """
    export = ParquetFiles.behind(mailbox.messages)
    if export:
        mail = _refresh_open_mail(export, mailbox, warehouse, staging, by_feeds)
    else:
        marks = _marks_for_messages(mailbox.messages, warehouse.snapshot(MAIL_MARKS))
        mail = staging.write(
            _filter_pending(
                _summarize_messages(mailbox.messages, mailbox), marks, mailbox, by_feeds
            )
        )
    return (
        mail.filter(isnotnull("etiqueta"))
        .drop("files")
        .withColumn("received_hour", received_hour())
    )
