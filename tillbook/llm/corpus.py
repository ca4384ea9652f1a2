"""Shared helpers for corpus operators: word splitting, document keys and staging tables."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lit,
    nullif,
    regexp_extract_all,
    sequence,
    struct,
    xxhash64,
)

from tillbook.llm.arrays import BLOCK_BYTES
from tillbook.storage.scratch import Staging

# Composite key that identifies documents even when IDs are null or reused. Duplicate rows share a key.
DOCUMENT_KEY = ("id_key", "text_key")
_NULL_ID_SENTINEL = -(2**63)

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

_settings_lock = Lock()
_shuffle_cleanup_state: dict[SparkSession, tuple[str, int]] = {}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table for the predefined queries, and limit the session's Arrow batch size."""
    limit_arrow_batch_size(spark)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit(""))


def split_on_whitespace(text: Column) -> Column:
    """Split text on ASCII whitespace into non-empty words."""
    return regexp_extract_all(text, lit(r"\S+"), 0)


def document_key_columns() -> list[Column]:
    id_key = coalesce(col("doc_id").cast("long"), lit(_NULL_ID_SENTINEL))
    return [id_key.alias("id_key"), xxhash64(text_or_empty()).alias("text_key")]


def doc_id_from_key() -> Column:
    return nullif("id_key", lit(_NULL_ID_SENTINEL)).alias("doc_id")


def with_row_struct(docs: DataFrame) -> DataFrame:
    """Select ``doc_id``, ``text`` and a ``row`` struct that nests all columns to avoid name collisions."""
    return docs.select("doc_id", "text", struct("*").alias("row"))


def columns_except(docs: DataFrame, excluded: Sequence[str]) -> list[str]:
    """Return the backtick-quoted names of all columns whose lowercase name is not in ``excluded``."""
    return [
        f"`{name.replace('`', '``')}`"
        for name in docs.columns
        if name.lower() not in excluded
    ]


def join_on_document_key(docs: DataFrame, attributes: DataFrame) -> DataFrame:
    """Left join ``attributes``, which must have at most one row per document key, onto the documents."""
    joined = (
        with_row_struct(docs)
        .select(*document_key_columns(), "row")
        .join(attributes, list(DOCUMENT_KEY), "left")
    )
    added_cols = attributes.drop(*DOCUMENT_KEY).columns
    return joined.select(
        *(f"row.{name}" for name in columns_except(docs, added_cols)), *added_cols
    )


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to ``BLOCK_BYTES``, unless the session already sets a limit.

    With the 64 MB default, several copies of each batch are held off-heap. This mutates the session
    config without affecting results, so applications call it and operators never do.
    ``build_session`` already applies the limit.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, BLOCK_BYTES)


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup, restoring the original setting when the last thread exits the context."""
    with _settings_lock:
        original_value, ref_count = _shuffle_cleanup_state.get(
            spark, (spark.conf.get(_SHUFFLE_CLEANUP_CONF), 0)
        )
        _shuffle_cleanup_state[spark] = original_value, ref_count + 1
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        with _settings_lock:
            original_value, ref_count = _shuffle_cleanup_state.pop(spark)
            if ref_count > 1:
                _shuffle_cleanup_state[spark] = original_value, ref_count - 1
            else:
                spark.conf.set(_SHUFFLE_CLEANUP_CONF, original_value)


class ShuffleCleanupStaging(Staging):
    """Staging that deletes each table's shuffle files as soon as the table is written.

    Peak disk usage of a multi-step job is then that of its largest step, not the sum of all steps.
    """

    def write(self, df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        with _shuffle_cleanup_enabled(df.sparkSession):
            return super().write(df, partition_by)


def materialize_result(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame that a lazy result depends on.

    Like a checkpoint, the staged files persist unless they are written inside a ``scratch_scope``.
    """
    return ShuffleCleanupStaging(df.sparkSession).write(df)


def total(df: DataFrame, column: Column | str) -> int:
    return df.agg(F.sum(column)).first()[0] or 0


def num_partitions_for(total_size: int, partition_size: int) -> int:
    """Return the number of partitions needed to hold ``total_size``, with a minimum of one."""
    return max(1, -(-total_size // partition_size))


def explode_partition_ids(n_partitions: int) -> Column:
    """Return a generator expression that replicates each row once per zero-based partition ID."""
    return explode(sequence(lit(0), lit(n_partitions - 1)))
