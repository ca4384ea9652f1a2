"""Queries that inspect the mailbox: branches, headers, MIME parts, bodies, alerts and attachments."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.feeds import MAIL_FEEDS
from tillbook.functions.paths import has_extension
from tillbook.mail import mime
from tillbook.mail.alerts import transfer_alerts
from tillbook.mail.attachments import (
    explode_attachments,
    fetch,
    with_digests,
    with_status,
)
from tillbook.mail.bodies import with_body
from tillbook.mail.headers import with_headers
from tillbook.mail.mailbox import Mailbox
from tillbook.mail.routing import claims, with_fetch_status
from tillbook.mail.threads import assign_threads
from tillbook.queries.common import RUN_DATE, read_mailbox, read_messages
from tillbook.sources.csv_files import explode_csv
from tillbook.sources.inputs import read_input
from tillbook.storage.scratch import materialize


def message_branches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's branch and whether it is processed or still pending."""
    messages = Mailbox.read(spark, data_dir).labelled()
    return messages.selectExpr("id AS msg_id", "etiqueta", "done", "pending").distinct()


def message_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's sender, date in its original time zone, and originating bank, if any."""
    messages = with_headers(read_input(spark, data_dir, "mail_messages"), RUN_DATE)
    return messages.selectExpr(
        "id AS msg_id", "sender", "msg_date", "date_ok", "banco"
    ).distinct()


def mime_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each message's MIME tree, of any depth, into ordered parts."""
    return mime.mime_parts(read_messages(spark, data_dir))


def mail_body_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each message's body text from its plain text part, falling back to HTML."""
    messages = with_body(mime.with_nodes(read_messages(spark, data_dir), bodies=True))
    return messages.selectExpr("id AS msg_id", "source", "body").dropDuplicates(
        ["msg_id"]
    )


def parse_transfer_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the payer, amount, date, confirmation code and memo of every transfer alert, pending or not."""
    return transfer_alerts(read_messages(spark, data_dir), RUN_DATE)


def mail_threads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each message to a thread, grouping replies and resends with the original message."""
    return assign_threads(read_input(spark, data_dir, "mail_messages"))


def attachment_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size and hash of every attachment, flagging missing or corrupt payloads."""
    parts = explode_attachments(read_messages(spark, data_dir))
    payloads = with_digests(parts, read_input(spark, data_dir, "mail_attachments"))
    return payloads.select("msg_id", "part_no", "filename", "status", "size", "sha256")


def route_attachments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each pending attachment to its feeds, and flag whether a full sync fetches and reaches it."""
    mailbox = read_mailbox(spark, data_dir)
    routes = with_fetch_status(
        with_status(claims(mailbox.pending(), MAIL_FEEDS), mailbox.attachments)
    )
    return routes.select(
        "msg_id", "part_no", "feed", "etiqueta", "filename", "fetched", "reached"
    )


def csv_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every CSV attachment into records and fields."""
    parts = explode_attachments(read_messages(spark, data_dir)).filter(
        has_extension("filename", "csv")
    )
    files = fetch(parts, read_input(spark, data_dir, "mail_attachments"), materialize)
    return explode_csv(
        files.filter("status = 'ok'").select("msg_id", "part_no", "content")
    )
