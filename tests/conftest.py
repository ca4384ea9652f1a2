"""Shared fixtures: a local Spark session and the sample tables with edge-case rows appended."""

import os
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.awkward_rows import build_edge_case_rows
from tillbook.session import build_session
from tillbook.storage.warehouse import Warehouse


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        {
            # Retry a failed task once to mimic task retries on a cluster.
            "spark.master": "local[*,2]",
            "spark.driver.memory": "6g",
            # Tests run many tiny jobs, where the optimizing JIT compiler (C2) only adds overhead.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(sample_root, tmp_path_factory):
    """Sample tables plus edge-case rows. Set ``TEST_TABLES`` to use another scale factor, such as sf0.1."""
    source_dir = sample_root / os.environ.get("TEST_TABLES", "sf0.01")
    output_dir = tmp_path_factory.mktemp("tables")
    for name, rows in build_edge_case_rows().items():
        sample_table = pq.read_table(source_dir / f"{name}.parquet")
        edge_case_table = pa.Table.from_pylist(rows, sample_table.schema)
        pq.write_table(
            pa.concat_tables([sample_table, edge_case_table]),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def configure(spark):
    """Override Spark session config for one test and restore it on teardown."""
    original_settings = {}

    def apply_settings(settings):
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield apply_settings
    for name, value in original_settings.items():
        spark.conf.set(name, value)


@pytest.fixture
def many_partitions(configure):
    """Disable AQE partition coalescing and automatic broadcast joins so small tables behave like large ones."""
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
