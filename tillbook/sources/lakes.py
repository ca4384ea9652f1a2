"""Data lake backends. Jobs select files from a lake's ``listing`` and then fetch their content.

Every backend does this in a fixed number of Spark jobs, without collecting paths to the driver.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, lit, xxhash64

from tillbook.operators.groups import union_all
from tillbook.sources.lake_tree import list_tree, read_files, spread_by_path
from tillbook.sources.parquet_files import STORED_IN, ParquetFiles
from tillbook.storage.scratch import materialize

# A lake table that has any of these columns is assumed to be partitioned by them.
_PARTITION_COLUMNS = ("feed", "etiqueta", "folder_date")


class Lake(ABC):
    """A collection of files with unique paths.

    ``lies_by_feed`` means the lake is partitioned by feed, so one feed can be read without scanning the others.
    ``is_read_evenly`` means the selected files are balanced across tasks, regardless of where they are stored.
    """

    lies_by_feed = False
    is_read_evenly = False

    @property
    @abstractmethod
    def listing(self) -> DataFrame:
        """One row per file: ``path``, ``updated_at`` and the opaque, backend-specific locator ``stored_in``."""

    @abstractmethod
    def with_content(self, selected: DataFrame) -> DataFrame:
        """Replace ``stored_in`` with ``content`` in materialized rows of the listing."""


@dataclass(frozen=True)
class DataFrameLake(Lake):
    """A lake backed by any DataFrame with ``path`` and ``content``, scanned once with partition pruning."""

    objects: DataFrame
    divided_by: Sequence[str] = ()

    @property
    def lies_by_feed(self) -> bool:
        return "feed" in self.divided_by

    @cached_property
    def _located(self) -> DataFrame:
        # Hash all partition columns into one join key, so pruning applies to combinations and null partitions match.
        return self.objects.withColumn(STORED_IN, xxhash64(lit(0), *self.divided_by))

    @property
    def listing(self) -> DataFrame:
        return self._located.drop("content")

    def with_content(self, selected: DataFrame) -> DataFrame:
        objects = self._located
        if self.divided_by:
            # At most one row per partition. Dynamic partition pruning requires a filter on the broadcast side.
            partitions = selected.filter(col("path") >= "").select(STORED_IN).distinct()
            objects = objects.join(broadcast(partitions), STORED_IN, "left_semi")
        return objects.select("path", "content").join(selected.drop(STORED_IN), "path")


@dataclass(frozen=True)
class ParquetLake(Lake):
    """A lake backed by an unpartitioned Parquet table. Only row groups containing a selected file are read."""

    files: ParquetFiles

    @cached_property
    def listing(self) -> DataFrame:
        return self.files.located().drop("content")

    def with_content(self, selected: DataFrame) -> DataFrame:
        return self.files.fetch(selected, ["path"], "content")


@dataclass(frozen=True)
class DirectoryLake(Lake):
    """A directory tree of raw files. The listing is a snapshot from first access; only selected files are opened."""

    spark: SparkSession
    root: str

    is_read_evenly = True

    @cached_property
    def listing(self) -> DataFrame:
        return materialize(list_tree(self.spark, self.root)).withColumn(
            STORED_IN, lit(self.root)
        )

    def with_content(self, selected: DataFrame) -> DataFrame:
        return read_files(spread_by_path(selected.drop(STORED_IN)), self.root)


@dataclass(frozen=True)
class UnionLake(Lake):
    """A union of several lakes that delegates reads to each underlying backend."""

    parts: Sequence[Lake]

    @cached_property
    def listing(self) -> DataFrame:
        return union_all(
            *(
                lake.listing.selectExpr(
                    "path",
                    "updated_at",
                    f"struct({STORED_IN} AS part{index}) AS {STORED_IN}",
                )
                for index, lake in enumerate(self.parts)
            )
        )

    def with_content(self, selected: DataFrame) -> DataFrame:
        content_dfs = []
        for index, lake in enumerate(self.parts):
            locator = col(STORED_IN)[f"part{index}"]
            content_dfs.append(
                lake.with_content(
                    selected.filter(locator.isNotNull()).withColumn(STORED_IN, locator)
                )
            )
        return union_all(*content_dfs)


def as_lake(lake: DataFrame | Lake) -> Lake:
    if isinstance(lake, Lake):
        return lake
    partition_columns = [name for name in _PARTITION_COLUMNS if name in lake.columns]
    files = None if partition_columns else ParquetFiles.behind(lake)
    return ParquetLake(files) if files else DataFrameLake(lake, partition_columns)
