"""Test helpers for checking which data a job reads and how much work it performs."""

import os
import uuid
from pathlib import Path

import pyarrow.parquet as pq


def corrupt_parquet_files(folder):
    """Corrupt every Parquet file under a folder so that reading it fails, preserving its size and timestamps."""
    for file in Path(getattr(folder, "path", folder)).rglob("*.parquet"):
        if file.is_file():
            original_stat = file.stat()
            file.write_bytes(b"?" * original_stat.st_size)
            os.utime(file, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))


def corrupt_row_groups(folder, column, keep_values):
    """Corrupt each row group under a folder with none of ``keep_values`` in ``column``; return the intact row count."""
    n_intact_rows = 0
    for file in Path(folder.path).rglob("*.parquet"):
        with pq.ParquetFile(file) as parquet_file, open(file, "r+b") as raw_file:
            for group_index in range(parquet_file.num_row_groups):
                row_group = parquet_file.metadata.row_group(group_index)
                if not keep_values.isdisjoint(
                    parquet_file.read_row_group(group_index, [column])[
                        column
                    ].to_pylist()
                ):
                    n_intact_rows += row_group.num_rows
                    continue
                for chunk in map(row_group.column, range(row_group.num_columns)):
                    raw_file.seek(
                        chunk.dictionary_page_offset or chunk.data_page_offset
                    )
                    raw_file.write(b"\xff" * chunk.total_compressed_size)
    return n_intact_rows


def count_spark_jobs(spark, action):
    """Run ``action`` and return the number of Spark jobs it triggers."""
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    return len(sc.statusTracker().getJobIdsForGroup(job_group_id))


def _walk_plan(plan):
    if plan.nodeName() == "AdaptiveSparkPlan":
        yield from _walk_plan(plan.executedPlan())
    elif plan.nodeName().endswith("QueryStage"):
        yield from _walk_plan(plan.plan())
    else:
        yield plan
        for child_index in range(plan.children().size()):
            yield from _walk_plan(plan.children().apply(child_index))


def get_plan_metrics(df, metric_name, node_name="Scan parquet"):
    """Return a metric's value for each ``node_name`` node in the executed plan. ``df`` must be collected first."""
    nodes = _walk_plan(df._jdf.queryExecution().executedPlan())
    return [
        node.metrics().apply(metric_name).value()
        for node in nodes
        if node.nodeName().strip() == node_name
    ]
