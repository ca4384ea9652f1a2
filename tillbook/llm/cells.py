"""Shuffle per-token records in compressed batches.

One Spark row per token or n-gram would shuffle many times the size of the corpus. Instead, each task
serializes all of its records for one destination into a single row, called a *cell*: ``target`` is the
destination, ``origin`` is the source, and ``data`` holds the records as compressed columns.
Spark groups the cells by target. Document blocks and table shards are also stored as cells.
A ``routes.Route`` partitions records into cells.
"""

import struct
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillbook.llm.arrays import (
    unflatten_strings,
    flatten_strings,
    lengths_to_offsets,
    iter_text_blocks,
)
from tillbook.llm.corpus import num_partitions_for

CELL_SCHEMA = "target long, origin long, data binary"

# Numeric columns are NumPy arrays; binary columns are Arrow arrays.
Columns = Sequence[np.ndarray | pa.Array]
ColumnBatch = Mapping[str, Sequence]

GROUPS_PER_TASK = 8

# Smaller byte planes are not worth the overhead of a separate entropy coding table.
_LARGE_PLANE_BYTES = 512
# Cell header: the number of arrays, followed by each array's type code, length and number of byte planes.
_N_ARRAYS, _ARRAY = "<H", "<cIB"
# Type code for string data. The string lengths are stored in the preceding array.
_STRING_TYPE_CODE = b"S"


def _split_byte_planes(column: np.ndarray) -> np.ndarray:
    """Split values into byte planes, least significant first, dropping all-zero high-order planes."""
    unsigned = np.ascontiguousarray(column).view(f"<u{column.itemsize}")
    n_planes = -(-int(unsigned.max(initial=0)).bit_length() // 8)
    return unsigned.view(np.uint8).reshape(-1, column.itemsize).T[:n_planes]


def _iter_typed_arrays(columns: Columns) -> Iterator[tuple[bytes, np.ndarray]]:
    for column in columns:
        if isinstance(column, np.ndarray):
            yield column.dtype.char.encode(), column
        else:
            data, offsets = flatten_strings(column)
            yield from ((b"q", np.diff(offsets)), (_STRING_TYPE_CODE, data))


def create_compressor() -> zstandard.ZstdCompressor:
    return zstandard.ZstdCompressor(level=1)


def serialize_cell(
    columns: Columns, compressor: zstandard.ZstdCompressor | None = None
) -> bytes:
    """Serialize columns, which may differ in length, as compressed byte planes.

    Pass a shared ``compressor`` when serializing many small cells.
    """
    typed_planes = [
        (type_code, _split_byte_planes(array))
        for type_code, array in _iter_typed_arrays(columns)
    ]
    chunks = [struct.pack(_N_ARRAYS, len(typed_planes))]
    chunks += (
        struct.pack(_ARRAY, type_code, planes.shape[1], len(planes))
        for type_code, planes in typed_planes
    )
    stream = (compressor or create_compressor()).compressobj(
        sum(planes.size for _, planes in typed_planes)
    )
    for _, planes in typed_planes:
        if planes.shape[1] < _LARGE_PLANE_BYTES:
            chunks.append(stream.compress(planes.tobytes()))
            continue
        for plane in planes:
            chunks += stream.compress(plane.copy()), stream.flush(
                zstandard.COMPRESSOBJ_FLUSH_BLOCK
            )
    return b"".join([*chunks, stream.flush()])


def _parse_header(data: bytes) -> tuple[list[tuple[bytes, int, int]], int]:
    """Return a cell's header entries and the offset of its compressed payload."""
    start = struct.calcsize(_N_ARRAYS)
    end = start + struct.unpack_from(_N_ARRAYS, data)[0] * struct.calcsize(_ARRAY)
    return list(struct.iter_unpack(_ARRAY, data[start:end])), end


def count_records(data: bytes) -> int:
    return _parse_header(data)[0][0][1]


def deserialize_cell(data: bytes) -> list[np.ndarray | pa.Array]:
    header, payload_offset = _parse_header(data)
    planes = np.frombuffer(zstandard.decompress(data[payload_offset:]), np.uint8)
    columns = []
    for type_code, length, n_planes in header:
        array = np.zeros(
            length, np.uint8 if type_code == _STRING_TYPE_CODE else type_code.decode()
        )
        for plane in array.view(np.uint8).reshape(length, array.itemsize).T[:n_planes]:
            plane[:], planes = planes[:length], planes[length:]
        columns.append(
            unflatten_strings(array, lengths_to_offsets(columns.pop()))
            if type_code == _STRING_TYPE_CODE
            else array
        )
    return columns


def make_cell_row(target: int, columns: Columns, **extra_fields: object) -> ColumnBatch:
    row = {
        "target": target,
        "origin": target,
        "data": serialize_cell(columns),
        **extra_fields,
    }
    return {name: [value] for name, value in row.items()}


def deserialize_cells(cells: pa.Table) -> list[Columns]:
    """Deserialize each cell into its columns, ordered by ``origin``."""
    pa.default_memory_pool().release_unused()
    return [
        deserialize_cell(cells["data"][i].as_py())
        for i in np.argsort(cells["origin"].to_numpy())
    ]


def concat_cells(cells: Sequence[Columns]) -> Columns:
    """Concatenate deserialized cells column by column. Returns an empty list if there are no cells."""
    return [
        (
            np.concatenate(chunks)
            if isinstance(chunks[0], np.ndarray)
            else pa.concat_arrays(chunks)
        )
        for chunks in zip(*cells, strict=True)
    ]


def merge_cells(cells: pa.Table) -> Columns:
    return concat_cells(deserialize_cells(cells))


def make_table_converter(schema: str) -> Callable[[ColumnBatch], pa.Table]:
    """Return a function that converts a ``ColumnBatch`` to an Arrow table matching the Spark DDL schema."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return lambda batch: (
        pa.table(dict(batch), arrow_schema) if batch else arrow_schema.empty_table()
    )


def grouped(cells: DataFrame, n_groups: int, *keys: str) -> GroupedData:
    """Group cells by ``keys``, repartitioning first if the session's shuffle partitions would each get too many groups."""
    n_partitions = num_partitions_for(n_groups, GROUPS_PER_TASK)
    if n_partitions > int(cells.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        cells = cells.repartition(n_partitions, *keys)
    return cells.groupBy(*keys)


def map_text_blocks(
    df: DataFrame, func: Callable[[pa.RecordBatch], Iterable[ColumnBatch]], schema: str
) -> DataFrame:
    """Apply ``func`` to blocks of rows, each holding a bounded amount of ``text``."""
    to_table = make_table_converter(schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in iter_text_blocks(batch["text"]):
                for result in func(batch[block]):
                    yield from to_table(result).to_batches()

    return df.mapInArrow(process_batches, schema)


def map_cells(
    cells: DataFrame, func: Callable[[int, Columns], Iterable[ColumnBatch]]
) -> DataFrame:
    """Flat-map each cell to new cells by calling ``func`` with its target and deserialized columns."""
    to_table = make_table_converter(CELL_SCHEMA)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for target, data in zip(batch["target"], batch["data"], strict=True):
                for result in func(target.as_py(), deserialize_cell(data.as_py())):
                    yield from to_table(result).to_batches()

    return cells.select("target", "data").mapInArrow(process_batches, CELL_SCHEMA)


def reduce_cells(
    cells: DataFrame,
    n_targets: int,
    func: Callable[[int, Columns], ColumnBatch],
    schema: str,
) -> DataFrame:
    """Group cells by target and call ``func`` with each target and all the records routed to it."""
    to_table = make_table_converter(schema)
    return grouped(cells, n_targets, "target").applyInArrow(
        lambda key, group: to_table(func(key[0].as_py(), merge_cells(group))), schema
    )


def cogroup_cells(
    stored_cells: DataFrame,
    cells: DataFrame,
    n_targets: int,
    func: Callable[[int, Columns, Columns], ColumnBatch],
    schema: str = CELL_SCHEMA,
) -> DataFrame:
    """Cogroup by target and call ``func`` with the target, its stored cell's columns and the records routed to it."""
    to_table = make_table_converter(schema)

    def process_group(key, stored_group, incoming_group):
        return to_table(
            func(
                key[0].as_py(),
                deserialize_cell(stored_group["data"][0].as_py()),
                merge_cells(incoming_group),
            )
        )

    cogrouped = grouped(
        stored_cells.select("target", "data"), n_targets, "target"
    ).cogroup(grouped(cells, n_targets, "target"))
    return cogrouped.applyInArrow(process_group, schema)
