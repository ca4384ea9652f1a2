"""Fault injection for testing recovery of real jobs: crashes, concurrent commits and table write failures."""

import logging
from collections.abc import Callable, Collection, Iterable, Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame
from pyspark.sql.functions import raise_error

from tillbook.storage.folders import Folder
from tillbook.storage.warehouse import Batch, Table, Warehouse

logger = logging.getLogger(__name__)


class _SimulatedCrash(BaseException):
    """Extends ``BaseException`` so that it bypasses the jobs' error handling, as a real crash would."""


class _CrashingWarehouse(Warehouse):
    def __init__(self, warehouse: Warehouse, should_stop: Callable[[set[Table]], bool]):
        super().__init__(warehouse.spark, warehouse.root.path)
        self._should_stop = should_stop
        self._written: set[Table] = set()
        self._lock = Lock()

    def _check(self, written_tables: Iterable[Table] = ()) -> None:
        with self._lock:
            self._written.update(written_tables)
            if self._should_stop(self._written):
                raise _SimulatedCrash

    @contextmanager
    def batch(self) -> Iterator[Batch]:
        self._check()
        with super().batch() as batch:
            yield batch
            self._check(batch.written)


class _FailingBatch(Batch):
    def __init__(self, root: Folder, failing_table: Table):
        super().__init__(root)
        self._broken = failing_table

    def write(self, table: Table, df: DataFrame) -> int:
        if table == self._broken:
            df = df.withColumn(
                table.columns[0], raise_error(f"{table.name} is out of service")
            )
        return super().write(table, df)


class FailingWarehouse(Warehouse):
    """Wraps a warehouse so that every task that writes a row to ``failing_table`` fails."""

    def __init__(self, warehouse: Warehouse, failing_table: Table):
        super().__init__(warehouse.spark, warehouse.root.path)
        self._broken = failing_table

    def _new_batch(self) -> Batch:
        return _FailingBatch(self.root, self._broken)


class RacingWarehouse(Warehouse):
    """Wraps a warehouse so that ``competing_job`` runs to completion just before the first commit to ``tables``."""

    def __init__(
        self,
        warehouse: Warehouse,
        tables: Collection[Table],
        competing_job: Callable[[Warehouse], object],
    ):
        super().__init__(warehouse.spark, warehouse.root.path)
        self._plain = warehouse
        self._contested = set(tables)
        self._waiting = [competing_job]
        self._lock = Lock()

    @contextmanager
    def batch(self) -> Iterator[Batch]:
        with super().batch() as batch:
            yield batch
            with self._lock:
                if self._waiting and self._contested & batch.written.keys():
                    self._waiting.pop()(self._plain)


def run_until_crash(
    job: Callable[[Warehouse], object],
    warehouse: Warehouse,
    should_stop: Callable[[set[Table]], bool],
) -> bool:
    """Run a job until ``should_stop`` is true for the tables written so far. Return whether it was stopped.

    The batch that triggers the stop is left written but uncommitted, as it would be after a real crash.
    """
    try:
        job(_CrashingWarehouse(warehouse, should_stop))
    except _SimulatedCrash:
        return True
    return False


def simulate_restart(
    job: Callable[[Warehouse], object],
    warehouse: Warehouse,
    should_stop: Callable[[set[Table]], bool],
) -> None:
    """Interrupt a job, run it to completion from persisted state alone, then rerun it to exercise idempotency."""
    if not run_until_crash(job, warehouse, should_stop):
        logger.warning(
            "The job wrote too little to be stopped, so no restart was rehearsed."
        )
    job(warehouse)
    job(warehouse)
