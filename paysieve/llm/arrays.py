"""Executor-side NumPy and Arrow helpers for ragged arrays and hashing, shared by the operators."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4 * 1024 * 1024
HASH_CHUNK_BYTES = 1 << 17

HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def iter_slices(values: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield one or more consecutive row slices of about ``limit`` bytes or list elements each."""
    length_fn = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    sizes = length_fn(values).fill_null(0).to_numpy()
    starts = run_starts(sizes_to_offsets(sizes)[:-1] // limit).tolist() or [0]
    return (slice(start, stop) for start, stop in pairwise([*starts, len(values)]))


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each item, followed by the end offset of the last one."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive rows that are equal in all ``columns``."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for values in columns:
        is_start[1:] |= values[1:] != values[:-1]
    return is_start.nonzero()[0]


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_binary_array(offsets: np.ndarray, values: np.ndarray) -> pa.BinaryArray:
    """Like ``to_list_array``, but store each list as raw bytes, which Spark treats as opaque."""
    buffers = map(pa.py_buffer, ((offsets * values.itemsize).astype(np.int32), values))
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, [None, *buffers])


def from_list_array(
    column: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return ``(offsets, values)`` for a numeric list array. Inverse of ``to_list_array``."""
    sizes = pc.list_value_length(column).fill_null(0).to_numpy()
    return sizes_to_offsets(sizes), pc.list_flatten(column).to_numpy()


def to_python_list(column: pa.Array | pa.ChunkedArray) -> list:
    """Convert many short strings to a list, avoiding ``to_pylist``'s per-value Arrow scalars."""
    return column.to_numpy(zero_copy_only=False).tolist()


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on 64-bit integers with good bit mixing."""
    mixed = values ^ (values >> np.uint64(30))
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def window_hashes(symbols: np.ndarray, width: int) -> np.ndarray:
    """Compute a 64-bit rolling hash per ``width``-symbol window. Cost is independent of width."""
    powers, inverse_powers = _hash_powers()
    hashes = []
    for start in range(0, len(symbols) - width + 1, HASH_CHUNK_BYTES - width + 1):
        chunk = symbols[start : start + HASH_CHUNK_BYTES]
        prefix_sums = np.zeros(len(chunk) + 1, np.uint64)
        np.cumsum(chunk * powers[: len(chunk)], out=prefix_sums[1:])
        window_sums = prefix_sums[width:] - prefix_sums[:-width]
        hashes.append(splitmix64(window_sums * inverse_powers[: len(window_sums)]))
    return np.concatenate(hashes) if hashes else np.empty(0, np.uint64)


@cache
def _hash_powers() -> tuple[np.ndarray, np.ndarray]:
    inverse = pow(int(HASH_MULTIPLIER), -1, 1 << 64)
    return tuple(
        np.cumprod(np.full(HASH_CHUNK_BYTES, b, np.uint64))
        for b in (HASH_MULTIPLIER, inverse)
    )
