"""NumPy and Arrow array helpers for code that runs on executors."""

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Approximate amount of text a task processes at a time. A longer text is processed whole.
BLOCK_BYTES = 8 << 20

_GOLDEN_RATIO = 0x9E3779B97F4A7C15


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each contiguous segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def lengths_to_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the lengths of contiguous segments."""
    return np.repeat(np.arange(len(lengths)), lengths)


def segment_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum the values in each segment. Empty segments sum to zero."""
    sums = np.zeros(len(lengths), np.result_type(values, np.int64))
    non_empty = lengths > 0
    sums[non_empty] = np.add.reduceat(
        values, lengths_to_offsets(lengths)[:-1][non_empty], dtype=sums.dtype
    )
    return sums


def changes(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def string_change_mask(strings: np.ndarray) -> np.ndarray:
    """Compute ``changes`` for long fixed-width byte strings, comparing several bytes at a time."""
    word_size = math.gcd(strings.itemsize, 8)
    words = strings.view(f"u{word_size}").reshape(-1, strings.itemsize // word_size)
    is_run_start = np.ones(len(strings), bool)
    is_run_start[1:] = (words[1:] != words[:-1]).any(axis=1)
    return is_run_start


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return the indices that stably sort an array of non-negative integers.

    Keys of up to 16 bits use NumPy's radix sort. Wider keys are packed with their index into an
    int64 when both fit, because sorting the packed values is three times as fast as ``argsort``.
    """
    key_bits = int(keys.max(initial=0)).bit_length()
    index_bits = len(keys).bit_length()
    if key_bits <= 16 or key_bits + index_bits > 63:
        return np.argsort(
            keys.astype(np.uint16) if key_bits <= 16 else keys, kind="stable"
        )
    return np.sort(keys.astype(np.int64) << index_bits | np.arange(len(keys))) & (
        (1 << index_bits) - 1
    )


def distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted unique keys and the inverse indices into them. Keys must be non-negative."""
    order = stable_argsort(keys)
    sorted_keys = keys[order]
    is_first = changes(sorted_keys)
    inverse = np.empty(len(keys), np.int64)
    inverse[order] = np.cumsum(is_first) - 1
    return sorted_keys[is_first], inverse


def deduplicate_rows(*columns: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """Deduplicate rows of non-negative integers before a shuffle, returning columns and inverse indices.

    A single sort on the first column and a row hash makes duplicates adjacent. Hash collisions can
    leave some duplicates in the output, but distinct rows are never merged.
    """
    hashes = np.zeros(len(columns[0]), np.uint64)
    for column in columns:
        hashes = (hashes + column.view(np.uint64)) * _GOLDEN_RATIO
    order = stable_argsort(
        np.minimum(columns[0], 2**20 - 1) << 22 | (hashes >> 42).view(np.int64)
    )
    columns = [column[order] for column in columns]
    is_first = np.logical_or.reduce([changes(column) for column in columns])
    inverse = np.empty(len(order), np.int64)
    inverse[order] = np.cumsum(is_first) - 1
    return [column[is_first] for column in columns], inverse


def find_sorted(sorted_keys: np.ndarray, query_keys: np.ndarray) -> np.ndarray:
    """Return the index of each query key in ``sorted_keys``, or -1 if it is not found."""
    if not len(sorted_keys):
        return np.full(len(query_keys), -1)
    indices = np.minimum(np.searchsorted(sorted_keys, query_keys), len(sorted_keys) - 1)
    return np.where(sorted_keys[indices] == query_keys, indices, -1)


def take_or_zero(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return the values at the given indices, with zero where the index is -1."""
    return np.append(values, values.dtype.type(0))[indices]


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit values with the bijective SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def flatten_strings(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the texts' concatenated bytes, and their offsets into it."""
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def sliding_window_values(data: np.ndarray, kind: str) -> np.ndarray:
    """Return a zero-copy view with one value of dtype ``kind`` starting at each byte offset."""
    return np.ndarray(len(data) - np.dtype(kind).itemsize + 1, kind, data, strides=(1,))


def is_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the ASCII whitespace bytes."""
    return (data == 32) | (data - np.uint8(9) <= 4)


def unflatten_strings(data: np.ndarray | bytes, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. Inverse of ``flatten_strings``."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def extract_words(
    data: np.ndarray, offsets: np.ndarray, word_mask: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Split ``flatten_strings`` output into words, which are runs of bytes selected by ``word_mask``.

    Returns a flat array of all words and the word count of each text.
    """
    is_word_start = word_mask.copy()
    is_word_start[1:] &= ~word_mask[:-1]
    text_starts = offsets[offsets < len(data)]
    is_word_start[text_starts] = word_mask[text_starts]
    word_bytes = data[word_mask]
    words = unflatten_strings(
        word_bytes, np.append(np.flatnonzero(is_word_start[word_mask]), len(word_bytes))
    )
    return words, np.diff(np.searchsorted(np.flatnonzero(is_word_start), offsets))


def flatten_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated values of an Arrow list array and the length of each list."""
    return lists.flatten().to_numpy(), pc.list_value_length(lists).to_numpy().astype(
        np.int64
    )


def unflatten_lists(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.Array:
    """Build an Arrow list array from values and lengths. Inverse of ``flatten_lists``."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def balanced_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split items into the fewest evenly sized slices whose total size is roughly at most ``limit``."""
    offsets = lengths_to_offsets(sizes + 1)
    split_points = np.linspace(0, offsets[-1], -(-offsets[-1] // limit) + 1)
    for start, end in pairwise(
        np.unique(np.searchsorted(offsets, split_points)).tolist()
    ):
        yield slice(start, end)


def iter_text_blocks(texts: pa.Array) -> Iterator[slice]:
    """Yield slices of up to roughly ``BLOCK_BYTES``, releasing unused Arrow memory to the OS after each."""
    # Allow some headroom, because a batch capped at the block size is only closed once it exceeds the cap.
    for block in balanced_slices(
        pc.binary_length(texts).to_numpy(), BLOCK_BYTES * 9 // 8
    ):
        yield block
        pa.default_memory_pool().release_unused()
