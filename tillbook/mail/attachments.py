"""List message attachments, fetch their content and build their data lake paths."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    inline,
    isnotnull,
    isnull,
    lag,
    octet_length,
    sha2,
    struct,
    transform,
    when,
)

from tillbook.functions.encodings import is_urlsafe_base64, urlsafe_base64_bytes
from tillbook.functions.paths import has_extension, build_lake_path
from tillbook.mail.mime import with_nodes
from tillbook.operators.groups import union_all
from tillbook.operators.rows import make_struct
from tillbook.sources.parquet_files import STORED_IN, ParquetFiles

# Extensions of the business files that are ingested into the lake.
INGESTED_EXTENSIONS = ("txt", "xlsx", "xls", "json")
ALL_EXTENSIONS = (*INGESTED_EXTENSIONS, "csv")

PAYLOAD_KEY = ["msg_id", "attachment_id"]

# Takes distinct parts and returns those present in the export, with their ``stored_in`` location.
PayloadLocator = Callable[[DataFrame], DataFrame]


def _attachment_list() -> Column:
    """Return ``(part_no, filename, attachment_id)`` for the non-root ``nodes`` with an attachment ID."""
    attachment_nodes = F.filter(
        "nodes", lambda node: (node["part_no"] > 0) & (node["attachment_id"] != "")
    )
    fields = "part_no", "filename", "attachment_id"
    return transform(
        attachment_nodes,
        lambda node: make_struct(**{name: node[name] for name in fields}),
    )


def with_attachment_list(
    messages: DataFrame, bodies: Column | bool = False
) -> DataFrame:
    """Add the ``msg_id``, ``nodes`` and ``attachments`` columns."""
    attachment_cols = {"msg_id": col("id"), "attachments": _attachment_list()}
    return with_nodes(messages, bodies).withColumns(attachment_cols)


def explode_attachments(messages: DataFrame) -> DataFrame:
    """Return one row per attachment of each distinct message."""
    return (
        with_attachment_list(messages)
        .select("msg_id", inline("attachments"))
        .distinct()
    )


def select_lake_attachments(
    messages: DataFrame,
    *extra_cols: str,
    endings: tuple[str, ...] = INGESTED_EXTENSIONS
) -> DataFrame:
    """Return the business attachments of dated, labelled messages, each with its lake ``path``."""
    parts = messages.select(
        "msg_id", "etiqueta", "msg_date", *extra_cols, inline("attachments")
    )
    business_files = parts.filter(has_extension("filename", *endings))
    return business_files.withColumn(
        "path", build_lake_path("etiqueta", "msg_date", "filename")
    )


def _payload_status(is_decodable: Column) -> Column:
    return when(isnull("data"), "missing").when(is_decodable, "ok").otherwise("invalid")


def _decode_payloads(payloads: DataFrame) -> DataFrame:
    """Replace ``data`` with ``status`` (ok, missing or invalid) and, if ok, ``content, size, sha256``."""
    metadata_cols = {
        "status": _payload_status(isnotnull("content")),
        "size": octet_length("content").cast("bigint"),
        "sha256": sha2("content", 256),
    }
    return (
        payloads.withColumn("content", urlsafe_base64_bytes(col("data")))
        .withColumns(metadata_cols)
        .drop("data")
    )


def _join_payload_metadata(parts: DataFrame, metadata: DataFrame) -> DataFrame:
    return parts.join(metadata.distinct(), PAYLOAD_KEY, "left").fillna(
        {"status": "missing"}
    )


def with_status(parts: DataFrame, attachments: DataFrame) -> DataFrame:
    """Add each part's ``status`` without decoding its payload."""
    status = _payload_status(is_urlsafe_base64(col("data")))
    return _join_payload_metadata(
        parts, attachments.select(*PAYLOAD_KEY, status.alias("status"))
    )


def with_digests(parts: DataFrame, attachments: DataFrame) -> DataFrame:
    """Add each part's ``status``, ``size`` and ``sha256`` without shuffling its content."""
    return _join_payload_metadata(
        parts,
        _decode_payloads(attachments.select(*PAYLOAD_KEY, "data")).drop("content"),
    )


def with_locations(parts: DataFrame, locations: DataFrame) -> DataFrame:
    """Add each part's ``stored_in`` location by scanning all keys in ``locations``."""
    matches = locations.select(*PAYLOAD_KEY, STORED_IN).join(parts, PAYLOAD_KEY)
    return matches.groupBy(*parts.columns).agg(F.min(STORED_IN).alias(STORED_IN))


def fetch(
    parts: DataFrame,
    attachments: DataFrame,
    materializer: Callable[[DataFrame], DataFrame],
    locator: PayloadLocator | None = None,
) -> DataFrame:
    """Add ``content`` and the ``with_digests`` columns to distinct parts.

    Parquet-backed attachments are looked up in a stored index through ``locator``, or else by
    scanning their keys, and only the row groups that contain a requested part are read. Any other
    DataFrame is scanned once. The content is then shuffled once, by message, and later windows over
    a message reuse that partitioning.
    """
    parquet_files = ParquetFiles.behind(attachments)
    parts = materializer(parts)
    if parquet_files:
        payloads = parquet_files.fetch(
            (
                locator(parts)
                if locator
                else with_locations(parts, parquet_files.located())
            ),
            PAYLOAD_KEY,
            "data",
        )
    else:
        payloads = attachments.select(*PAYLOAD_KEY, "data").join(parts, PAYLOAD_KEY)
    # Union in a null-data row for every part; it survives deduplication only if no payload was found.
    part = struct(*parts.columns)
    previous_part = lag(part).over(
        Window.partitionBy("msg_id").orderBy(part, isnull("data"))
    )
    deduplicated = (
        union_all(payloads, parts)
        .withColumn("is_copy", part.eqNullSafe(previous_part))
        .filter("NOT is_copy")
    )
    return _decode_payloads(deduplicated.drop("is_copy"))
