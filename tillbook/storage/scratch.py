"""Intermediate tables stored in the cluster's shared checkpoint directory, so they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tillbook.storage.folders import Folder, NewFolder

_current_scope: ContextVar[NewFolder | None] = ContextVar("scratch_scope", default=None)


def _checkpoint_root(spark: SparkSession) -> str:
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if root:
        return root
    if context.master.split("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="tillbook-"))
    return context.getCheckpointDir()


def new_folder(spark: SparkSession, prefix: str) -> NewFolder:
    """A name that nothing uses yet, under ``spark.checkpoint.dir``."""
    return (_current_scope.get() or Folder(spark, _checkpoint_root(spark))).new_child(
        f"{prefix}-{uuid.uuid4().hex}"
    )


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the intermediate data that the block staged in the checkpoint directory.

    Write or collect any lazy results that depend on this data within the block.
    """
    folder = new_folder(spark, "scope")
    token = _current_scope.set(folder)
    try:
        yield
    finally:
        _current_scope.reset(token)
        folder.remove()


class Staging:
    """A staging area for DataFrames that are read several times. As a context manager, it deletes them on exit."""

    def __init__(self, spark: SparkSession):
        self._folder = new_folder(spark, "staging")

    def __enter__(self) -> "Staging":
        return self

    def __exit__(self, *_) -> None:
        self._folder.remove()

    def write(self, rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Write the rows to Parquet and read them back.

        This truncates their lineage and gives Spark accurate size statistics, so a later join
        broadcasts them only if they are actually below the session's broadcast threshold.
        """
        path = (self._folder / uuid.uuid4().hex).path
        rows.write.partitionBy(*partition_by).parquet(path)
        return self._folder.spark.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Stage rows that a lazy result depends on. Like a checkpoint, the files persist unless in a ``scratch_scope``."""
    return Staging(rows.sparkSession).write(rows, partition_by)
