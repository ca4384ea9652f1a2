"""File manifests that track which files of a growing export have been read."""

from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, lit, when

from tillbook.sources.parquet_files import STORED_IN, ParquetFiles
from tillbook.storage.warehouse import Batch, Snapshot


class FileChanges(NamedTuple):
    """Changes to an export since its manifest was last updated.

    ``new_rows`` holds the rows of new files with their storage location, and ``gone`` lists each
    removed ``file``. Either is None if there are no such files. A replaced file appears in both.
    """

    new_rows: DataFrame | None
    gone: DataFrame | None


def update_manifest(
    export: ParquetFiles, manifest: Snapshot, batch: Batch
) -> FileChanges:
    """Diff the export's files against the manifest and update the manifest within the batch.

    The caller writes its results to the same batch, so each file is processed exactly once.
    Files are identified by name, size and modification time, so new files with old timestamps are
    detected too. A known file is opened only if its modification time is in the new files' range.
    """
    key_cols = list(manifest.table.key)
    known_files = (
        manifest.since(0).filter("present").select(*key_cols, lit(True).alias("known"))
    )
    joined = (
        export.listing()
        .withColumn("listed", lit(True))
        .join(known_files, key_cols, "full")
    )
    changes = joined.filter("listed IS NULL OR known IS NULL").withColumn(
        "present", isnotnull("listed")
    )

    observation = Observation()
    modified = when(col("present"), col("modified"))
    metrics = (
        F.min(modified).alias("first"),
        F.max(modified).alias("last"),
        count("known").alias("gone"),
    )
    changes = batch.write_and_read(
        manifest.table, changes.observe(observation, *metrics)
    )
    removed_files = (
        changes.filter("NOT present").select("file")
        if observation.get["gone"]
        else None
    )
    if observation.get["first"] is None:
        return FileChanges(None, removed_files)
    rows = export.located(
        (observation.get["first"], observation.get["last"])
    ).withColumn("file", col(STORED_IN)["file"])
    return FileChanges(
        (
            rows.join(changes.filter("present"), "file", "left_semi")
            if manifest.live
            else rows
        ),
        removed_files,
    )
