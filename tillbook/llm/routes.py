"""Multi-hop shuffle that routes records to any number of shards while keeping cells large.

The numbers of blocks and shards both grow with the corpus, so one cell per (block, shard) pair would
eventually hold a single record. Instead, each task emits at most ``FAN_OUT`` cells. With more shards
than that, a cell covers a range of shards. A *relay* receives one range's cells from one *lane* (a hash
bucket of origins), about one block of records, and repartitions them into narrower ranges. Each hop is
one Spark shuffle: two hops reach a million shards, and three a billion.

Relays also combine records with equal keys, so a word found in every block reaches its shard once per lane.
Responses return through the same relays, which fan them out to every requester.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, xxhash64

from tillbook.llm.arrays import (
    changes,
    deduplicate_rows,
    lengths_to_offsets,
    stable_argsort,
)
from tillbook.llm.cells import (
    CELL_SCHEMA,
    Columns,
    ColumnBatch,
    make_table_converter,
    concat_cells,
    merge_cells,
    grouped,
    count_records,
    create_compressor,
    deserialize_cells,
    serialize_cell,
)
from tillbook.llm.corpus import explode_partition_ids, num_partitions_for

FAN_OUT = 1024

# Keep batches small: each one sent to Spark is held in several copies, in Python, in the JVM and off-heap.
_BYTES_PER_SEND = 1 << 20


@dataclass(frozen=True)
class Route:
    """A routing plan from ``n_origins`` origins to ``n_targets`` targets. A first-hop cell covers ``span`` targets.

    The first ``n_sums`` columns of a record are additive values, and the rest form its key. Records with the
    same target and key may be combined in transit by summing their values. ``n_sums=None`` disables combining.
    """

    n_origins: int
    n_targets: int
    n_sums: int | None
    fan_out: int
    span: int

    @classmethod
    def between(cls, n_origins: int, n_targets: int, n_sums: int | None = 0) -> "Route":
        """Build a route with the fewest hops that ``FAN_OUT`` allows, all with the same fan-out."""
        n_hops = next(hops for hops in count(1) if FAN_OUT**hops >= n_targets)
        fan_out = next(width for width in count(1) if width**n_hops >= n_targets)
        return cls(n_origins, n_targets, n_sums, fan_out, fan_out ** (n_hops - 1))

    @property
    def is_direct(self) -> bool:
        return self.span == 1

    @property
    def onward(self) -> "Route":
        """The route for the remaining hops, whose origins are this hop's lanes."""
        return replace(
            self,
            n_origins=num_partitions_for(self.n_origins, self.fan_out),
            span=self.span // self.fan_out,
        )

    def deal(
        self, targets: np.ndarray, columns: Columns, origin: int
    ) -> Iterator[ColumnBatch]:
        """Partition records into first-hop cells, preserving record order within each target.

        A cell that covers a range of targets has an extra leading column of delta-encoded target ids.
        """
        order = stable_argsort(targets)
        sorted_targets = targets[order].astype(np.int64, copy=False)
        starts = np.flatnonzero(changes(sorted_targets // self.span)).tolist()
        compressor = create_compressor()
        cells = {}
        batch_bytes = 0
        for start, end in pairwise([*starts, len(order)]):
            target = int(sorted_targets[start]) // self.span
            records = [column.take(order[start:end]) for column in columns]
            if not self.is_direct:
                records.insert(
                    0, _delta_encode(sorted_targets[start:end], target * self.span)
                )
            cells[target] = serialize_cell(records, compressor)
            batch_bytes += len(cells[target])
            if batch_bytes >= _BYTES_PER_SEND or end == len(order):
                yield {
                    "target": list(cells),
                    "origin": [origin] * len(cells),
                    "data": list(cells.values()),
                }
                cells, batch_bytes = {}, 0

    def _pooled(
        self, target: int, cells: pa.Table
    ) -> tuple[np.ndarray, Columns, np.ndarray]:
        """Combine a relay's cells, returning final targets, records and each input record's index in the result."""
        target_offsets, *columns = concat_cells(
            [
                [np.cumsum(deltas), *records]
                for deltas, *records in deserialize_cells(cells)
            ]
        )
        if self.n_sums is None:
            return (
                target * self.span + target_offsets,
                columns,
                np.arange(len(target_offsets)),
            )
        values, keys = columns[: self.n_sums], columns[self.n_sums :]
        (target_offsets, *unique_keys), inverse = deduplicate_rows(
            target_offsets, *(key.astype(np.int64, copy=False) for key in keys)
        )
        sums = [
            np.bincount(inverse, column).astype(np.result_type(column, np.int64))
            for column in values
        ]
        keys = [
            column.astype(key.dtype, copy=False)
            for column, key in zip(unique_keys, keys, strict=True)
        ]
        return target * self.span + target_offsets, sums + keys, inverse

    def _in_lanes(self, cells: DataFrame) -> DataFrame:
        return cells.withColumn(
            "lane", pmod(xxhash64("origin"), lit(self.onward.n_origins))
        )

    def _relays(self, cells: DataFrame) -> GroupedData:
        n_relays = num_partitions_for(self.n_targets, self.span) * self.onward.n_origins
        return grouped(
            cells.select("target", "lane", "origin", "data"), n_relays, "target", "lane"
        )

    def relay(self, cells: DataFrame) -> DataFrame:
        """Repartition this hop's cells, which must have a ``lane`` column, into the next hop's cells."""
        to_table = make_table_converter(CELL_SCHEMA)

        def forward_cells(key, incoming_cells):
            targets, records, _ = self._pooled(key[0].as_py(), incoming_cells)
            return pa.concat_tables(
                map(to_table, self.onward.deal(targets, records, key[1].as_py()))
            )

        return self._relays(cells).applyInArrow(forward_cells, CELL_SCHEMA)

    def carry(self, cells: DataFrame) -> DataFrame:
        """Route first-hop cells through all relays, so that each output cell has a single target."""
        return (
            cells
            if self.is_direct
            else self.onward.carry(self.relay(self._in_lanes(cells)))
        )

    def _there_and_back(
        self, requests_df: DataFrame, respond: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Route requests out and responses back. Relays are stateless, so they recombine requests to match responses."""
        if self.is_direct:
            return respond(requests_df)
        to_table = make_table_converter(CELL_SCHEMA)
        lane_requests_df = self._in_lanes(requests_df)

        def fan_out_responses(key, requests, responses):
            targets, _, inverse = self._pooled(key[0].as_py(), requests)
            aligned_responses = restore_request_order(targets, merge_cells(responses))
            return to_table(
                _build_response_cells(
                    key[0].as_py(),
                    requests,
                    [column[inverse] for column in aligned_responses],
                )
            )

        responses_df = self.onward._there_and_back(
            self.relay(lane_requests_df), respond
        )
        lane_responses_df = responses_df.selectExpr(
            f"origin div {self.fan_out} AS target", "target AS lane", "origin", "data"
        )
        return (
            self._relays(lane_requests_df)
            .cogroup(self._relays(lane_responses_df))
            .applyInArrow(fan_out_responses, CELL_SCHEMA)
        )

    def answer_together(
        self, requests_df: DataFrame, handler: Callable[[Columns], Columns]
    ) -> DataFrame:
        """Apply ``handler`` to all requests for each target, and address each response to its request's origin."""
        to_table = make_table_converter(CELL_SCHEMA)

        def handle_requests(key, requests):
            return to_table(
                _build_response_cells(
                    key[0].as_py(), requests, handler(merge_cells(requests))
                )
            )

        return self._there_and_back(
            requests_df,
            lambda routed_df: grouped(routed_df, self.n_targets, "target").applyInArrow(
                handle_requests, CELL_SCHEMA
            ),
        )

    def answer_from(
        self,
        shards_df: DataFrame,
        requests_df: DataFrame,
        handler: Callable[[Columns, Columns], Columns],
        n_replicas: int,
    ) -> DataFrame:
        """Look up each request in its target's shard with ``handler``, and address the response to its origin.

        Origins are spread across ``n_replicas`` replicas of each shard, so that a small table can serve a
        large corpus. A missing shard is passed to ``handler`` with no columns.
        """
        to_table = make_table_converter(CELL_SCHEMA)

        def handle_requests(key, shard, requests):
            if not requests.num_rows:
                return to_table({})
            return to_table(
                _build_response_cells(
                    key[0].as_py(),
                    requests,
                    handler(merge_cells(shard), merge_cells(requests)),
                )
            )

        def respond(routed_df: DataFrame) -> DataFrame:
            replicated_df = shards_df.select(
                "target",
                "origin",
                "data",
                explode_partition_ids(n_replicas).alias("copy"),
            )
            salted_df = routed_df.withColumn(
                "copy", pmod(F.hash("origin"), lit(n_replicas))
            )
            shard_groups, request_groups = (
                grouped(df, self.n_targets * n_replicas, "target", "copy")
                for df in (replicated_df, salted_df)
            )
            return shard_groups.cogroup(request_groups).applyInArrow(
                handle_requests, CELL_SCHEMA
            )

        return self._there_and_back(requests_df, respond)


def _delta_encode(sorted_values: np.ndarray, base: int) -> np.ndarray:
    deltas = sorted_values - base
    deltas[1:] = sorted_values[1:] - sorted_values[:-1]
    return deltas


def _build_response_cells(
    origin: int, requests: pa.Table, responses: Columns
) -> ColumnBatch:
    order = np.argsort(requests["origin"].to_numpy())
    compressor = create_compressor()
    offsets = lengths_to_offsets(
        [count_records(requests["data"][row].as_py()) for row in order]
    )
    data = [
        serialize_cell([column[start:end] for column in responses], compressor)
        for start, end in pairwise(offsets)
    ]
    return {
        "target": requests["origin"].take(order),
        "origin": [origin] * len(data),
        "data": data,
    }


def restore_request_order(targets: np.ndarray, responses: Columns) -> list[np.ndarray]:
    """Reorder merged responses to match the original order of the requests sent to ``targets``."""
    inverse = np.empty(len(targets), np.int64)
    inverse[stable_argsort(targets)] = np.arange(len(targets))
    return [column[inverse] for column in responses]
