"""Executor-side file access through PyArrow file systems."""

import re
import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.dataset as ds
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def resolve_uri(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a URI in ``Folder.uri`` format to an Arrow file system and path."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), re.sub("^file:/+", "/", uri)
    base_uri, path = re.fullmatch(
        r"(?s)([^/]*(?://[^/]*)?)(.*)", re.sub("^s3[an]:", "s3:", uri)
    ).groups()
    file_system, root_path = fs.FileSystem.from_uri(f"{base_uri}/")
    return file_system, root_path.rstrip("/") + path


def can_open(uri: str) -> bool:
    """Return whether Arrow can access a URI. Spark may support file systems that Arrow does not."""
    try:
        file_system, path = resolve_uri(uri)
        file_system.get_file_info(path)
    except (pa.ArrowException, OSError):
        return False
    return True


def open_subtree(uri: str) -> fs.FileSystem:
    """Return a file system rooted at the given directory."""
    file_system, path = resolve_uri(uri)
    return fs.SubTreeFileSystem(path, file_system)


def take_rows(
    source: pa.NativeFile, columns: Sequence[str], row_indices: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield the Parquet rows at the ascending ``row_indices`` in small batches, skipping other row groups."""
    file = pq.ParquetFile(source, buffer_size=1 << 20)
    offsets = np.cumsum(
        [
            0,
            *(
                file.metadata.row_group(row_group).num_rows
                for row_group in range(file.num_row_groups)
            ),
        ]
    )
    for row_group, indices in enumerate(
        np.split(row_indices, np.searchsorted(row_indices, offsets[1:]))
    ):
        batches = (
            file.iter_batches(64, [row_group], columns, use_threads=False)
            if len(indices)
            else ()
        )
        indices = indices - offsets[row_group]
        while len(indices):
            batch = next(batches)
            n_in_batch = np.searchsorted(indices, len(batch))
            if n_in_batch:
                yield batch.take(indices[:n_in_batch])
            indices = indices[n_in_batch:] - len(batch)


def _read_matching_rows(
    uri: str, columns: Sequence[str], values: pa.Array
) -> Iterator[pa.RecordBatch]:
    """Yield the Parquet rows whose first column is in ``values``. A missing directory yields nothing."""
    file_system, path = resolve_uri(uri)
    entries = file_system.get_file_info(fs.FileSelector(path, allow_not_found=True))
    if files := sorted(entry.path for entry in entries if entry.extension == "parquet"):
        dataset = ds.dataset(files, filesystem=file_system)
        predicate = ds.field(columns[0]).isin(values)
        yield from filter(
            len,
            dataset.to_batches(
                columns=list(columns), filter=predicate, use_threads=False
            ),
        )


def _composite_key(batch: pa.RecordBatch, keys: Sequence[str]) -> pa.Array:
    """Concatenate string key columns into one key, length-prefixing each part to avoid collisions."""
    parts = (
        part.cast(pa.string())
        for key in keys
        for part in (pc.binary_length(batch[key]), batch[key])
    )
    return pc.binary_join_element_wise(*parts, ":")


def lookup_first_matches(
    requests: pa.RecordBatch,
    folders: Sequence[str],
    keys: Sequence[str],
    value_field: pa.Field,
) -> Iterator[pa.RecordBatch]:
    """Yield the ``requests`` whose string ``keys`` match in any folder, adding ``value_field`` from the first match.

    Row groups are pruned by their statistics, using the first key of the rows that are still unmatched.
    """
    for folder in folders:
        request_keys = _composite_key(requests, keys)
        for candidates in _read_matching_rows(
            folder, [*keys, value_field.name], requests[keys[0]].unique()
        ):
            match_indices = pc.index_in(
                request_keys, _composite_key(candidates, keys), skip_nulls=True
            )
            values = (
                candidates[value_field.name]
                .take(match_indices.drop_null())
                .cast(value_field.type)
            )
            if len(values):
                yield requests.filter(match_indices.is_valid()).append_column(
                    value_field, values
                )
            requests = requests.filter(match_indices.is_null())
            request_keys = request_keys.filter(match_indices.is_null())
            if not len(requests):
                return
