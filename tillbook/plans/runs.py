"""Run context, run reports, and retry and concurrency helpers."""

import logging
import uuid
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from contextvars import copy_context
from dataclasses import dataclass, field
from datetime import UTC, date, datetime
from functools import cached_property, wraps

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tillbook.storage.commits import Conflict
from tillbook.storage.warehouse import Table, Warehouse

logger = logging.getLogger(__name__)

_MAX_ATTEMPTS = 5


@dataclass(frozen=True)
class RunContext:
    """The run ID and timestamp shared by all rows of a run, so that task retries are deterministic.

    ``run_date`` is the fallback date for mail whose own date cannot be parsed.
    """

    run_id: str = field(default_factory=lambda: str(uuid.uuid4()))
    started_at: datetime = field(default_factory=lambda: datetime.now(UTC))
    run_date: date = field(default_factory=lambda: datetime.now(UTC).date())

    @cached_property
    def _stamps(self) -> dict[str, Column]:
        return {"run_id": lit(self.run_id), "processed_at": lit(self.started_at)}

    def stamp(self, df: DataFrame) -> DataFrame:
        return df.withColumns(self._stamps)

    def own(self, df: DataFrame) -> DataFrame:
        """Filter to the rows written by this run."""
        return df.filter(col("run_id") == self.run_id)


@dataclass(frozen=True)
class RunReport:
    """The result of a run. ``status`` is OK, or PARCIAL if ``errors`` has any ``source, error`` rows."""

    run_id: str
    status: str
    duration_s: float
    counters: DataFrame
    errors: DataFrame


def format_error(exc: Exception) -> str:
    return f"{type(exc).__name__}: {exc}"


def until_committed(step: Callable) -> Callable:
    """Retry a step on ``Conflict``, up to ``_MAX_ATTEMPTS`` attempts. It must read, then commit only once."""

    @wraps(step)
    def wrapper(*args, **kwargs):
        for _ in range(_MAX_ATTEMPTS - 1):
            with suppress(Conflict):
                return step(*args, **kwargs)
        return step(*args, **kwargs)

    return wrapper


def run_concurrently(
    spark: SparkSession, steps: Sequence[Callable[[], object]]
) -> list:
    """Run independent steps concurrently so their Spark jobs share the cluster, and return their results."""
    with ThreadPoolExecutor(max(len(steps), 1)) as pool:
        # Each thread needs its own copy of the caller's job properties.
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
    return [future.result() for future in futures]


def create_counters_df(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Create a small DataFrame from counters already computed on the driver."""
    return spark.createDataFrame(pa.Table.from_pylist(rows))


def finish_run(
    run: RunContext,
    warehouse: Warehouse,
    table: Table,
    counters: DataFrame,
    errors: DataFrame,
    ok: bool,
) -> RunReport:
    """Persist the run's counters with its ID, status and duration, run warehouse maintenance, and return the report."""
    status = "OK" if ok else "PARCIAL"
    duration_s = (datetime.now(UTC) - run.started_at).total_seconds()
    status_cols = {"status": lit(status), "duracion_s": lit(duration_s)}
    with warehouse.batch() as batch:
        stored_counters = batch.write_and_read(
            table, run.stamp(counters).withColumns(status_cols).coalesce(1)
        )
    warehouse.tidy()
    logger.info(
        "%s: run %s ended %s after %.1f s", table.name, run.run_id, status, duration_s
    )
    return RunReport(run.run_id, status, duration_s, stored_counters, errors)
