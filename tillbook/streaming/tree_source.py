"""A streaming source that lists a directory tree of raw files.

Spark's built-in file source skips empty files and names starting with an underscore or a dot, and
tracks seen files on the driver. This source lists the tree on the executors at every trigger and emits
all paths, regardless of age; the state store then identifies the new ones. Files are never opened.
"""

import sys
import time
import zlib
from collections.abc import Iterator
from itertools import batched

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

from tillbook.sources.arrow_files import open_subtree
from tillbook.sources.lake_tree import UNFINISHED
from tillbook.storage.folders import Folder

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Every task lists the branch and year folders. Month folders are hash-partitioned across tasks.
_LISTING_SPLIT_DEPTH = 3
_FILES_PER_BATCH = 10_000


class _DirectoryStreamReader(DataSourceStreamReader):
    def __init__(self, uri: str, tasks: int):
        self._uri, self._tasks = uri, tasks

    def initialOffset(self) -> dict:
        return {"polled_at": 0}

    def latestOffset(self) -> dict:
        return {"polled_at": time.time_ns()}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        return [InputPartition(task_id) for task_id in range(self._tasks)]

    def _own_files(self, task_id: int) -> Iterator[fs.FileInfo]:
        file_system = open_subtree(self._uri)
        folders = [("", 1)]
        while folders:
            folder, depth = folders.pop()
            for entry in file_system.get_file_info(
                fs.FileSelector(folder, allow_not_found=True)
            ):
                is_assigned = (
                    depth > _LISTING_SPLIT_DEPTH
                    or zlib.crc32(entry.path.encode()) % self._tasks == task_id
                )
                if entry.is_file and is_assigned:
                    yield entry
                elif entry.type == fs.FileType.Directory and entry.path != UNFINISHED:
                    folders += (
                        [(entry.path, depth + 1)]
                        if is_assigned or depth < _LISTING_SPLIT_DEPTH
                        else []
                    )

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        for files in batched(self._own_files(partition.value), _FILES_PER_BATCH):
            yield pa.record_batch(
                {
                    "path": [file.path for file in files],
                    "size": [file.size for file in files],
                }
            )


class _DirectoryDataSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "tillbook_tree"

    def schema(self) -> str:
        return "path string, size bigint"

    def streamReader(self, schema) -> _DirectoryStreamReader:
        return _DirectoryStreamReader(self.options["uri"], int(self.options["tasks"]))


def poll_directory(
    spark: SparkSession, root: str, tasks: int | None = None
) -> DataFrame:
    """Return a stream that emits the relative ``path`` and ``size`` of every file under ``root`` at each trigger.

    The directory does not have to exist yet. ``tasks`` sets the listing parallelism (default: one per core).
    """
    spark.dataSource.register(_DirectoryDataSource)
    options = {
        "uri": Folder(spark, root).uri(),
        "tasks": tasks or spark.sparkContext.defaultParallelism,
    }
    return (
        spark.readStream.format(_DirectoryDataSource.name()).options(**options).load()
    )
