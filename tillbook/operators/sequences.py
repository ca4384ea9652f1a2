"""Ordered window functions for sequences too large for a single task.

A regular window sends all rows of a key to one task. Here, rows are range-partitioned into slices
of roughly equal size, windows run within each slice, and one summary row per slice boundary carries
the result into the next slice. Keys must not be null, and ``order`` must be unique within a key.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count_if,
    isnotnull,
    isnull,
    lag,
    least,
    lit,
    posexplode,
    spark_partition_id,
    struct,
    zeroifnull,
)

from tillbook.storage.scratch import materialize

_UNBOUNDED_PRECEDING = Window.unboundedPreceding


@dataclass(frozen=True)
class Sequences:
    """Range-partitioned rows that form one ordered sequence per key."""

    sliced: DataFrame
    keys: Sequence[str]
    order: Sequence[str]

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> "Sequences":
        # Range boundaries are sampled, so materialize the result to keep slice assignments stable.
        sliced = df.repartitionByRange(*keys, *order).withColumn(
            "slice", spark_partition_id()
        )
        return cls(materialize(sliced), keys, order)

    def with_previous(self, *columns: str) -> DataFrame:
        """Add ``previous``, a struct of the preceding row's ordering columns and ``columns``."""
        return self._with_previous(*columns).drop("slice")

    def with_running_total(self, name: str, value: Column) -> DataFrame:
        """Add the cumulative sum of ``value`` within each sequence, including the current row."""
        slice_sums = self.sliced.groupBy(*self.keys, "slice").agg(
            F.sum(value).alias("sum")
        )
        offsets = slice_sums.withColumn(
            "carried", F.sum("sum").over(self._earlier_slices())
        )
        running_total = F.sum(value).over(self._up_to_row()) + zeroifnull("carried")
        return (
            self._joined(offsets)
            .withColumn(name, running_total)
            .drop("slice", "carried")
        )

    def runs(self, column: str, *measures: Column) -> DataFrame:
        """Aggregate runs of consecutive rows with the same ``column`` value, numbered from 1 in ``run``.

        A run that spans slices produces one row per slice, which the caller must combine.
        """
        is_run_start = ~col(column).eqNullSafe(col(f"previous.{column}")) | isnull(
            "previous"
        )
        change_count = count_if(is_run_start).over(self._up_to_row())
        with_changes = self._with_previous(column).withColumn("changes", change_count)
        partial_runs = with_changes.groupBy(*self.keys, "slice", "changes", column).agg(
            *measures
        )
        ordered_runs = Sequences(materialize(partial_runs), self.keys, ["changes"])
        return ordered_runs.with_running_total("run", least("changes", lit(1))).drop(
            "changes"
        )

    def _within_slice(self) -> WindowSpec:
        return Window.partitionBy(*self.keys, "slice").orderBy(*self.order)

    def _up_to_row(self) -> WindowSpec:
        return self._within_slice().rowsBetween(_UNBOUNDED_PRECEDING, Window.currentRow)

    def _earlier_slices(self) -> WindowSpec:
        return (
            Window.partitionBy(*self.keys)
            .orderBy("slice")
            .rangeBetween(_UNBOUNDED_PRECEDING, -1)
        )

    def _joined(self, carryover: DataFrame) -> DataFrame:
        join_keys = [*self.keys, "slice"]
        boundary_rows = carryover.select(*join_keys, "carried").filter(
            isnotnull("carried")
        )
        # Safe to broadcast: only one key can span each slice boundary, so there are fewer rows than slices.
        return self.sliced.join(broadcast(boundary_rows), join_keys, "left")

    def _with_previous(self, *columns: str) -> DataFrame:
        row = struct(*self.order, *columns)
        keyed_row = struct(*self.keys, row.alias("row"))
        first_and_last = array(F.min(keyed_row), F.max(keyed_row))
        per_slice = self.sliced.groupBy("slice").agg(first_and_last.alias("ends"))
        endpoints = per_slice.select("slice", posexplode("ends")).select(
            "slice", "pos", "col.*"
        )
        carryover = endpoints.withColumn(
            "carried", F.max("row").over(self._earlier_slices())
        ).filter("pos = 0")
        previous = coalesce(lag(row).over(self._within_slice()), "carried")
        return self._joined(carryover).withColumn("previous", previous).drop("carried")
