"""Vectorized CRC-32 over arrays of byte strings.

Strings of equal length form the rows of a byte matrix, and their CRC registers are updated together,
one column at a time. Long strings would produce matrices with few rows and many columns, so only
each string's prefix is bucketed by length. The rest is split into fixed-width chunks, whose
registers can be combined afterwards because CRC is linear.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from tillbook.llm.arrays import (
    changes,
    flatten_strings,
    lengths_to_offsets,
    concat_ranges,
    stable_argsort,
)

# The reflected CRC-32 polynomial used by zlib.
_POLYNOMIAL = np.uint32(0xEDB88320)
_ALL_ONES = np.uint32(0xFFFFFFFF)
_CHUNK_BYTES = 64


def _build_crc_table() -> np.ndarray:
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = (table >> 1) ^ (table & 1) * _POLYNOMIAL
    return table


_CRC_TABLE = _build_crc_table()


def _update_registers(registers: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    """Update each CRC register with the bytes in the corresponding matrix row."""
    for column in np.ascontiguousarray(matrix.T):
        registers = _CRC_TABLE[registers.astype(np.uint8) ^ column] ^ (registers >> 8)
    return registers


_BYTE_SHIFTS = np.arange(0, 32, 8, dtype=np.uint32)[:, None]
# Lookup table for advancing each of a register's four bytes through one chunk of zeros.
_CHUNK_SHIFT_TABLE = _update_registers(
    np.arange(256, dtype=np.uint32) << _BYTE_SHIFTS,
    np.zeros((1, _CHUNK_BYTES), np.uint8),
)


def _shift_by_chunk(registers: np.ndarray) -> np.ndarray:
    register_bytes = (registers >> _BYTE_SHIFTS) & 0xFF
    return np.bitwise_xor.reduce(
        np.take_along_axis(_CHUNK_SHIFT_TABLE, register_bytes, axis=1)
    )


def _compute_registers_by_length(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, initial: int
) -> np.ndarray:
    """Compute the CRC register for each byte range, batching ranges of equal length into one matrix."""
    registers = np.full(len(starts), initial, np.uint32)
    order = stable_argsort(lengths)
    for bucket_start, bucket_end in pairwise(
        [*np.flatnonzero(changes(lengths[order])), len(order)]
    ):
        indices = order[bucket_start:bucket_end]
        matrix = sliding_window_view(data, lengths[indices[0]])[starts[indices]]
        registers[indices] = _update_registers(registers[indices], matrix)
    return registers


def crc32(strings: pa.Array) -> np.ndarray:
    """Return the unsigned CRC-32 checksum of each string's bytes."""
    data, offsets = flatten_strings(strings)
    n_chunks, prefix_lengths = np.divmod(np.diff(offsets), _CHUNK_BYTES)
    registers = _compute_registers_by_length(
        data, offsets[:-1], prefix_lengths, _ALL_ONES
    )

    chunk_starts = np.repeat(
        offsets[:-1] + prefix_lengths, n_chunks
    ) + _CHUNK_BYTES * concat_ranges(0, n_chunks)
    chunk_registers = _compute_registers_by_length(
        data, chunk_starts, np.full(len(chunk_starts), _CHUNK_BYTES), 0
    )
    first_chunk = lengths_to_offsets(n_chunks)
    pending = np.flatnonzero(n_chunks)
    for chunk_index in range(n_chunks.max(initial=0)):
        pending = pending[n_chunks[pending] > chunk_index]
        registers[pending] = (
            _shift_by_chunk(registers[pending])
            ^ chunk_registers[first_chunk[pending] + chunk_index]
        )
    return registers ^ _ALL_ONES
