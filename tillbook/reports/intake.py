"""Ingestion reports for the lake and the tables: latency, completeness and row counts."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    isnotnull,
    isnull,
    lit,
    max_by,
    octet_length,
    posexplode_outer,
    sha2,
    when,
)

from tillbook.extract.receipts import identify_receipts
from tillbook.extract.rejects import filter_accepted
from tillbook.extract.tenders import deserialize_receipt_tenders
from tillbook.feeds import LAKE_FEEDS, MAIL_FEEDS, SETTLEMENTS, Feed
from tillbook.functions.amounts import sum_cents
from tillbook.functions.paths import has_extension
from tillbook.lake import (
    read_day_close_reports,
    plan_load_by_name,
    match_feed,
    select_journals,
)
from tillbook.mail.attachments import (
    select_lake_attachments,
    with_attachment_list,
    with_digests,
)
from tillbook.mail.headers import with_headers
from tillbook.mail.mailbox import Mailbox
from tillbook.operators.groups import union_all
from tillbook.operators.lookup import salted_left_join
from tillbook.storage.scratch import materialize
from tillbook.storage.warehouse import Warehouse
from tillbook.tables import (
    FILE_LOG,
    LANDED_FILES,
    LANDING_LOG,
    MAIL_MARKS,
    SOURCE_FILE_COLUMNS,
    ZELLE_PAYMENTS,
)

# A file is late if it was mailed more than this many days after its latest document date.
GRACE_DAYS = 1


def mailing_delays(lake: DataFrame) -> DataFrame:
    """Summarize the lag in days from each file's latest document to its mailing date, per branch and fiscal feed."""
    file_key = ["etiqueta", "feed", "filename", "folder_date"]
    receipts = filter_accepted(
        identify_receipts(select_journals(lake, ["folder_date"]), col("kind"))
    )
    document_dates = union_all(
        read_day_close_reports(lake, ["folder_date"]).selectExpr(
            *file_key, "fecha_reporte AS day"
        ),
        receipts.selectExpr(*file_key, "fecha_documento AS day"),
    )
    by_file = document_dates.filter(isnotnull("folder_date")).groupBy(*file_key)
    lags = by_file.agg(datediff("folder_date", F.max("day")).alias("lag"))
    return lags.groupBy("etiqueta", "feed").agg(
        count("*").alias("files"),
        count_if(col("lag") > GRACE_DAYS).alias("late_files"),
        F.max("lag").alias("max_lag_days"),
        avg("lag").alias("mean_lag_days"),
    )


def check_lake_completeness(
    mailbox: Mailbox, lake: DataFrame, run_date: date
) -> DataFrame:
    """Check whether the lake holds an identical copy of each business attachment of processed mail.

    Files are compared by SHA-256 to avoid shuffling their contents on either side of the join.
    """
    processed_mail = mailbox.labelled().filter("done AND etiqueta IS NOT NULL")
    messages = with_attachment_list(with_headers(processed_mail, run_date))
    parts = select_lake_attachments(messages, endings=mailbox.landed_endings).distinct()
    attachment_hashes = with_digests(parts, mailbox.attachments).select(
        "msg_id", "part_no", "path", "sha256"
    )
    lake_hashes = lake.select("path", sha2("content", 256).alias("stored_sha256"))
    return salted_left_join(
        materialize(attachment_hashes), lake_hashes, ["path"]
    ).selectExpr(
        "msg_id",
        "part_no",
        "path",
        """CASE WHEN stored_sha256 IS NULL THEN 'absent' WHEN sha256 IS NULL THEN 'unchecked'
                WHEN sha256 = stored_sha256 THEN 'same' ELSE 'different' END AS state""",
    )


def read_row_sources(warehouse: Warehouse, feeds: Sequence[Feed]) -> DataFrame:
    """Return the source file of every row in the feeds' tables, with ``n_rows`` set to 1."""
    return union_all(
        *(
            warehouse.read(feed.table).select(
                lit(feed.name).alias("feed"),
                *SOURCE_FILE_COLUMNS[1:],
                lit(1).alias("n_rows"),
            )
            for feed in feeds
        )
    )


def count_rows_per_file(warehouse: Warehouse, feeds: Sequence[Feed]) -> DataFrame:
    """Return each logged file's latest ``size`` and ``outcome``, and the ``n_rows`` actually stored in its table."""
    file_log = warehouse.read(FILE_LOG).select(
        *SOURCE_FILE_COLUMNS, "size", "outcome", "processed_at"
    )
    latest_values = (
        max_by(column, "processed_at").alias(column) for column in ("size", "outcome")
    )
    return (
        union_all(file_log, read_row_sources(warehouse, feeds))
        .groupBy(*SOURCE_FILE_COLUMNS)
        .agg(*latest_values, count("n_rows").alias("n_rows"))
    )


def count_rows_by_route(warehouse: Warehouse) -> DataFrame:
    """Count the rows stored from each file and message, by ingestion ``route``."""
    row_sources = read_row_sources(warehouse, (*MAIL_FEEDS, SETTLEMENTS))
    routed_rows = row_sources.withColumn(
        "route", when(isnull("part_no"), "process").otherwise("sync")
    )
    alerts = warehouse.read(ZELLE_PAYMENTS).selectExpr(
        "'ingest' AS route",
        "'alerts' AS feed",
        "'' AS filename",
        "gmail_msg_id",
        "etiqueta",
    )
    return (
        union_all(alerts, routed_rows)
        .groupBy(*alerts.columns)
        .agg(count("*").alias("n_rows"))
    )


def summarize_lake_backlog(files: DataFrame, ledger: DataFrame) -> DataFrame:
    """Count total and new files and bytes per feed and day.

    ``files`` must have ``path`` and ``size`` columns. A file is new if its name has not been loaded yet.
    """
    is_new = ~col("skipped")
    return (
        plan_load_by_name(
            materialize(files.select("path", "size")),
            ledger,
            keep=["folder_date", "size"],
        )
        .groupBy("feed", "folder_date")
        .agg(
            count("*").alias("files"),
            F.sum("size").alias("bytes"),
            count_if(is_new).alias("new_files"),
            F.sum(when(is_new, col("size")).otherwise(0)).alias("new_bytes"),
        )
    )


def classify_mail_backlog(
    payloads: DataFrame, landed_extensions: Sequence[str]
) -> DataFrame:
    """Assign a ``cause`` to each message that no route has marked as processed, based on its attachments.

    The first matching cause applies: ``missing`` (an attachment is absent but may still arrive),
    ``invalid`` (an attachment is corrupt), ``has_paths`` (the paths of its business files already
    exist in the lake) or ``unwanted`` (it has no business files).
    """
    by_message = payloads.groupBy("msg_id", "etiqueta", "received_at")
    cause = (
        when(bool_or(col("status") == "missing"), "missing")
        .when(bool_or(col("status") == "invalid"), "invalid")
        .when(bool_or(has_extension("filename", *landed_extensions)), "has_paths")
        .otherwise("unwanted")
    )
    return by_message.agg(count("*").alias("attachments"), cause.alias("cause"))


def summarize_synced_messages(
    warehouse: Warehouse, feeds: Sequence[Feed] = MAIL_FEEDS
) -> DataFrame:
    """Return each message a feed marked as processed, with its ``files`` and the ``n_rows`` in that feed's table."""
    rows_by_message = read_row_sources(warehouse, feeds).groupBy(
        col("gmail_msg_id").alias("msg_id"), "feed"
    )
    processed_markers = warehouse.read(MAIL_MARKS).filter(isnotnull("feed"))
    row_counts = processed_markers.join(
        rows_by_message.agg(count("*").alias("n_rows")), ["msg_id", "feed"], "left"
    )
    return row_counts.fillna({"n_rows": 0}).select(
        "msg_id", "feed", "etiqueta", "files", "n_rows"
    )


def summarize_ingested_messages(warehouse: Warehouse) -> DataFrame:
    """Count the ``files`` and ``alerts`` stored from each message, and flag whether it is ``marked`` as processed."""
    ingested_records = union_all(
        warehouse.read(LANDED_FILES).select("msg_id", "etiqueta", "path"),
        warehouse.read(ZELLE_PAYMENTS).selectExpr(
            "gmail_msg_id AS msg_id", "etiqueta", "id"
        ),
        warehouse.read(MAIL_MARKS).select("msg_id", "etiqueta", "run_id"),
    )
    return ingested_records.groupBy("msg_id", "etiqueta").agg(
        count("path").alias("files"),
        count("id").alias("alerts"),
        (count("run_id") > 0).alias("marked"),
    )


def compare_file_totals(
    before: DataFrame, after: DataFrame, replayed_files: DataFrame
) -> DataFrame:
    """Compare row counts and tendered amounts per source file between two snapshots of the fiscal rows."""

    def explode_payments(df: DataFrame, snapshot: str) -> DataFrame:
        payments = df.select(
            "filename",
            posexplode_outer(deserialize_receipt_tenders("medios_pago")["monto"]),
        )
        is_first = coalesce("pos", lit(0)) == 0
        return payments.select(
            "filename", is_first.alias(f"row_{snapshot}"), col("col").alias(snapshot)
        )

    replay_flags = replayed_files.select("filename", lit(True).alias("replayed"))
    by_file = union_all(
        explode_payments(before, "before"),
        explode_payments(after, "after"),
        replay_flags,
    ).groupBy("filename")
    return by_file.agg(
        (count("replayed") > 0).alias("replayed"),
        *(
            count_if(f"row_{snapshot}").alias(f"rows_{snapshot}")
            for snapshot in ("before", "after")
        ),
        *(
            sum_cents(snapshot).alias(f"tendered_{snapshot}")
            for snapshot in ("before", "after")
        ),
    ).filter("rows_before + rows_after > 0")


def build_lake_inventory(
    objects: DataFrame, warehouse: Warehouse, feeds: Sequence[Feed] = LAKE_FEEDS
) -> DataFrame:
    """List each lake file with its size, hash, load outcome and row count, and whether it arrived by mail."""
    files = objects.select(
        "path",
        octet_length("content").cast("bigint").alias("size"),
        sha2("content", 256).alias("sha256"),
        match_feed("path", feeds).alias("feed"),
    )
    landed_files = (
        warehouse.read(LANDING_LOG)
        .filter("outcome = 'uploaded'")
        .select("path", "msg_id")
    )
    load_results = count_rows_per_file(warehouse, feeds).filter(isnull("part_no"))
    load_results = load_results.selectExpr("filename AS path", "outcome", "n_rows")
    return (
        files.join(landed_files, "path", "left")
        .join(load_results, "path", "left")
        .selectExpr(
            *files.columns[:3],
            "msg_id IS NOT NULL AS from_mail",
            "feed",
            "coalesce(outcome, if(feed IS NULL, 'ignored', 'skipped')) AS outcome",
            "coalesce(n_rows, 0) AS n_rows",
        )
    )
