"""Persistent index that maps each attachment key to its location in the export.

The index is bucketed and sorted by message, with small row groups. A lookup reads about one row group per
requested message and live batch, regardless of index size or how the requested keys are distributed.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr
from pyspark.sql.types import StructType

from tillbook.mail.attachments import PAYLOAD_KEY, PayloadLocator, with_locations
from tillbook.operators.groups import union_all
from tillbook.plans.manifests import update_manifest
from tillbook.sources.arrow_files import can_open
from tillbook.sources.parquet_files import STORED_IN, ParquetFiles, look_up
from tillbook.storage.warehouse import Snapshot, Warehouse
from tillbook.tables import ATTACHMENT_FILES, ATTACHMENT_INDEX

_BUCKET_EXPR = "pmod(hash(msg_id), 16)"


def _lookup_locations(index: Snapshot, parts: DataFrame) -> DataFrame:
    """Look up attachment locations in the index.

    Pending mail is mostly recent, so the newest batch is searched first and older ones only for unmatched keys.
    """
    uri = index.folder.uri()
    if not can_open(uri):
        return with_locations(parts, index.since(0))
    batch_uris = [f"{uri}/batch={name}" for name in reversed(index.live)]
    location_field = StructType.fromDDL(index.table.ddl)[STORED_IN]
    return look_up(
        parts,
        batch_uris,
        expr(f"'bucket=' || {_BUCKET_EXPR}"),
        PAYLOAD_KEY,
        location_field,
    )


def refresh_attachment_index(
    attachments: DataFrame, warehouse: Warehouse
) -> PayloadLocator | None:
    """Index the keys of new export files, drop those of removed files, and return a locator for the index.

    Returns ``None`` if ``attachments`` is not a plain Parquet scan.
    """
    export = ParquetFiles.behind(attachments)
    if export is None:
        return None
    index = warehouse.snapshot(ATTACHMENT_INDEX)
    with warehouse.batch() as batch:
        new_rows, removed = update_manifest(
            export, warehouse.snapshot(ATTACHMENT_FILES), batch
        )
        added = (
            []
            if new_rows is None
            else [
                new_rows.selectExpr(
                    *PAYLOAD_KEY, STORED_IN, f"{_BUCKET_EXPR} AS bucket"
                )
            ]
        )
        if removed is not None:
            retained = (
                index.since(0)
                .withColumn("file", col(STORED_IN)["file"])
                .join(removed, "file", "left_anti")
            )
            batch.rewrite(index, index.live, union_all(retained, *added))
        elif added:
            batch.write(ATTACHMENT_INDEX, *added)
    return partial(_lookup_locations, warehouse.snapshot(ATTACHMENT_INDEX))
