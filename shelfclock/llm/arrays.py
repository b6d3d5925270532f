"""NumPy and Arrow helpers for code that runs on executors."""

import math
from collections.abc import Callable, Hashable, Iterable, Iterator
from functools import wraps
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MAX_SLICE_BYTES = 4 << 20

_CACHE_LINE_BYTES = 64
# Large enough for NumPy to request huge pages from the OS.
_SLAB_BYTES = 16 << 20


class BufferPool:
    """A pool of named, cache-line-aligned buffers that are reused for cache locality."""

    def __init__(self, dtype: np.dtype):
        self._dtype = np.dtype(dtype)
        self._free = b""
        self._stretches = {}
        self._last = {}

    def array(self, name: Hashable, *shape: int) -> np.ndarray:
        """Return an uninitialized array, invalidating the previous array with the same name."""
        view = self._last.get(name)
        if view is None or view.shape != shape:
            size = math.prod(shape)
            if view is None or len(self._stretches[name]) < size:
                # Over-allocate, since the requested size can vary between calls.
                self._stretches[name] = self._allot(2 * size)
            view = self._last[name] = self._stretches[name][:size].reshape(shape)
        return view

    def _allot(self, size: int) -> np.ndarray:
        n_bytes = size * self._dtype.itemsize
        if len(self._free) < n_bytes + _CACHE_LINE_BYTES:
            self._free = np.empty(
                max(_SLAB_BYTES, n_bytes + _CACHE_LINE_BYTES), np.uint8
            )
        padding = -self._free.ctypes.data % _CACHE_LINE_BYTES
        buffer, self._free = np.split(self._free[padding:], [n_bytes])
        return buffer.view(self._dtype)


def with_small_ufunc_buffer(function: Callable) -> Callable:
    """Shrink the ufunc buffer so NumPy processes rows of a few hundred values without copying."""

    @wraps(function)
    def wrapper(*args, **kwargs):
        # Exiting ``errstate`` also restores the buffer size.
        with np.errstate():
            np.setbufsize(256)
            return function(*args, **kwargs)

    return wrapper


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal rows."""
    is_run_start = np.arange(len(columns[0])) == 0
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_run_start)


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand group sizes into each element's group index and its position within the group."""
    group_ids = np.repeat(np.arange(len(counts)), counts)
    return (
        group_ids,
        np.arange(len(group_ids)) - (np.cumsum(counts) - counts)[group_ids],
    )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 mixing function."""
    bits = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    bits = (bits ^ bits >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    bits = (bits ^ bits >> 27) * np.uint64(0x94D049BB133111EB)
    return (bits ^ bits >> 31).view(np.int64)


def slice_batches(
    batches: Iterable[pa.RecordBatch],
    column: str = "text",
    max_bytes: int = MAX_SLICE_BYTES,
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with at most ``max_bytes`` of ``column`` data, plus one value."""
    for batch in batches:
        end_offsets = np.cumsum(pc.binary_length(batch[column]).to_numpy())
        for start, stop in pairwise(
            [*find_run_starts(end_offsets // max_bytes), len(batch)]
        ):
            yield batch.slice(start, stop - start)


def to_binary(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the slices of ``values`` between consecutive ``bounds``."""
    offsets = (bounds * values.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def from_binary(
    column: pa.Array, dtype: np.dtype | str
) -> tuple[np.ndarray, np.ndarray]:
    """Invert ``to_binary``, returning values and bounds for a null-free string or binary column."""
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        column.offset : column.offset + len(column) + 1
    ]
    values = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]].view(dtype)
    return values, (bounds - bounds[0]) // values.itemsize
