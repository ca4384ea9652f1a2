"""SparkSession factory with configuration tuned for these jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A megabyte of compressed documents takes seconds to parse, so even a small row group gets its own task.
    "spark.sql.files.openCostInBytes": "256k",
    # A row may hold a whole file, so the default batch size of 4096 rows could exceed a task's memory.
    "spark.sql.parquet.columnarReaderBatchSize": "512",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
    # Streaming queries keep state for every path or document, so the state store must be off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Running all feeds generates more classes than fit in the default codegen cache of 100 entries.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a SparkSession. ``SETTINGS`` affects performance and memory use, not results."""
    builder = SparkSession.builder.appName("tillbook")
    return builder.config(map={**SETTINGS, **(settings or {})}).getOrCreate()
