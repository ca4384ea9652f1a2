"""Selective reads from a large, unpartitioned Parquet table (late materialization).

Rows are first filtered on small columns, with each row's physical location tracked in ``stored_in``.
The selected rows are then grouped by file, and tasks read a large column at only those locations.
The large column is never shuffled or broadcast, and the read takes one stage for any number of rows.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, unix_micros
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructField, StructType

from tillbook.sources.arrow_files import (
    can_open,
    lookup_first_matches,
    resolve_uri,
    take_rows,
)

STORED_IN = "stored_in"
_BUCKET_FOLDER_COLUMN = "bucket_folder"


def _target_parallelism(spark: SparkSession) -> int:
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def repartition_across_cores(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition across all cores. Each row triggers file I/O, so it costs far more than its size suggests."""
    return df.repartition(_target_parallelism(df.sparkSession), *keys)


def look_up(
    requests_df: DataFrame,
    roots: Sequence[str],
    bucket_folder: Column,
    keys: Sequence[str],
    field: StructField,
) -> DataFrame:
    """Return the requested rows that exist in a bucketed table, adding ``field`` from the first root that matches.

    Under each root, a row can only be in its ``bucket_folder``, whose files are sorted by the first key.
    Each task handles a range of the requested keys and reads only the row groups that may contain them. Spark's
    predicate pushdown could do this for only a few keys, since they would all have to be collected to the driver.
    """
    arrow_field = pa.field(field.name, to_arrow_type(field.dataType))

    def lookup_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            requests = batch.drop_columns(_BUCKET_FOLDER_COLUMN)
            end = 0
            for bucket, group in groupby(batch[_BUCKET_FOLDER_COLUMN].to_pylist()):
                start, end = end, end + len(list(group))
                yield from lookup_first_matches(
                    requests[start:end],
                    [f"{root}/{bucket}" for root in roots],
                    keys,
                    arrow_field,
                )

    partitioned = requests_df.withColumn(
        _BUCKET_FOLDER_COLUMN, bucket_folder
    ).repartitionByRange(
        _target_parallelism(requests_df.sparkSession), _BUCKET_FOLDER_COLUMN, *keys
    )
    return partitioned.sortWithinPartitions(_BUCKET_FOLDER_COLUMN, *keys).mapInArrow(
        lookup_partition, StructType([*requests_df.schema, field])
    )


def _modification_time() -> Column:
    return unix_micros("_metadata.file_modification_time")


@dataclass(frozen=True)
class ParquetFiles:
    """A Parquet file or directory. The listing is not cached, so each method sees the files present when called."""

    spark: SparkSession
    path: str
    schema: StructType

    @classmethod
    def behind(cls, df: DataFrame) -> "ParquetFiles | None":
        """Return the source files of ``df`` if it is a plain Parquet scan of one path that Arrow can open."""
        plan = df._jdf.queryExecution().analyzed()
        if (
            plan.nodeName() != "LogicalRelation"
            or plan.relation().toString() != "parquet"
        ):
            return None
        roots = plan.relation().location().rootPaths()
        options = plan.relation().options()
        if roots.size() != 1 or options.keys().mkString() != "path":
            return None
        uri = roots.head().toString()
        if not can_open(uri):
            return None
        return cls(df.sparkSession, re.sub(r"[\\{}\[\]*?]", r"\\\g<0>", uri), df.schema)

    def listing(self) -> DataFrame:
        """List each ``file`` with its ``size`` and ``modified`` time in epoch microseconds, without opening it."""
        files = self.spark.read.format("binaryFile").load(self.path)
        file_columns = col("_metadata.file_path").alias("file"), col("length").alias(
            "size"
        )
        return files.select(*file_columns, _modification_time().alias("modified"))

    def located(self, modified_range: tuple[int, int] | None = None) -> DataFrame:
        """Read the rows with a ``stored_in`` locator, skipping files modified outside ``modified_range`` if given."""
        df = self.spark.read.schema(self.schema).parquet(self.path)
        if modified_range:
            df = df.where(_modification_time().between(*modified_range))
        locator_fields = "_metadata.file_path AS file, _metadata.file_block_start AS block, _metadata.row_index AS row"
        return df.withColumn(STORED_IN, expr(f"struct({locator_fields})"))

    def fetch(
        self, requests_df: DataFrame, keys: Sequence[str], column: str
    ) -> DataFrame:
        """Replace ``stored_in`` with ``column`` from the row it points to, failing if the ``keys`` do not match."""
        field = self.schema[column]
        arrow_type = to_arrow_type(field.dataType)

        def fetch_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                locators = batch[STORED_IN]
                requests = batch.drop_columns(STORED_IN)
                offset = 0
                for file, group in groupby(locators.field("file").to_pylist()):
                    file_system, path = resolve_uri(unquote(file))
                    row_indices = locators.field("row")[
                        offset : offset + len(list(group))
                    ].to_numpy()
                    with file_system.open_input_file(path) as source:
                        for fetched in take_rows(source, [*keys, column], row_indices):
                            requested, offset = requests[
                                offset : offset + len(fetched)
                            ], offset + len(fetched)
                            if any(
                                fetched[key].to_pylist() != requested[key].to_pylist()
                                for key in keys
                            ):
                                raise RuntimeError(
                                    f"{file} changed while it was being read."
                                )
                            yield requested.append_column(
                                column, fetched[column].cast(arrow_type)
                            )

        partitioned = repartition_across_cores(
            requests_df, f"{STORED_IN}.file", f"{STORED_IN}.block"
        ).sortWithinPartitions(STORED_IN)
        return partitioned.mapInArrow(
            fetch_partition, StructType([*requests_df.drop(STORED_IN).schema, field])
        )
