"""NumPy data structures for batch processing: ragged arrays and a hash index over 64-bit keys."""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Odd multipliers: 2^64 divided by the golden ratio, and the two SplitMix64 finaliser constants.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(keys: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to unsigned 64-bit keys."""
    keys = (keys ^ (keys >> np.uint64(30))) * _MIX_MULTIPLIERS[0]
    keys = (keys ^ (keys >> np.uint64(27))) * _MIX_MULTIPLIERS[1]
    return keys ^ (keys >> np.uint64(31))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the total length."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of consecutive equal rows."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = columns[0][1:] != columns[0][:-1]
    for column in columns[1:]:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(is_boundary)


def bounded_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield row slices with total size at most ``limit``; an oversized row gets its own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


class Ragged(NamedTuple):
    """Variable-length rows in a flat array: row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_binary(
        cls, rows: pa.Array, dtype: np.dtype | type | str = np.uint8
    ) -> "Ragged":
        """View an Arrow string or binary array as ``dtype`` values. Nulls become empty rows."""
        rows = rows.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = rows.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(rows) + 1, 8 * rows.offset)
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(
            dtype
        )
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    def to_binary(self) -> pa.Array:
        """Return the bytes of each row as an Arrow binary array."""
        values = np.ascontiguousarray(self.values)
        buffers = [
            None,
            pa.py_buffer(self.offsets * values.itemsize),
            pa.py_buffer(values),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self.offsets) - 1, buffers)

    def to_lists(self) -> pa.Array:
        """Return the rows as an Arrow list array."""
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def lengths(self) -> np.ndarray:
        """Return the number of values in each row."""
        return np.diff(self.offsets)

    def row_numbers(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.lengths())

    def rows(self) -> Iterator[np.ndarray]:
        """Iterate over the rows as views."""
        return (
            self.values[start:stop] for start, stop in pairwise(self.offsets.tolist())
        )

    def sums(self, dtype: type) -> np.ndarray:
        """Sum each row independently, so neighbouring rows cannot affect the result."""
        non_empty = self.lengths() > 0
        sums = np.zeros((len(non_empty), *self.values.shape[1:]), dtype)
        sums[non_empty] = np.add.reduceat(
            self.values, self.offsets[:-1][non_empty], dtype=dtype
        )
        return sums


class KeyIndex:
    """An open-addressing hash table mapping unsigned 64-bit keys to their insertion index."""

    def __init__(self, capacity: int) -> None:
        # Empty slots hold -1, which indexes the extra sentinel key. The load factor is below 1/4.
        self.keys = np.zeros(capacity + 1, np.uint64)
        self.size = 0
        self.slots = np.full(4 << capacity.bit_length(), -1, np.int32)

    def add(self, keys: np.ndarray) -> "KeyIndex":
        """Insert keys, which must not already be in the index."""
        pending = self.size + np.arange(len(keys))
        positions = self._home(keys)
        self.keys[pending], self.size = keys, self.size + len(keys)
        while pending.size:
            is_free = self.slots[positions] < 0
            self.slots[positions[is_free]] = pending[is_free]
            collided = self.slots[positions] != pending
            pending = pending[collided]
            positions = (positions[collided] + 1) % len(self.slots)
        return self

    def _home(self, keys: np.ndarray) -> np.ndarray:
        return (
            (keys * GOLDEN_GAMMA) >> np.uint64(65 - len(self.slots).bit_length())
        ).view(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Return the insertion index of each key, or -1 if it is missing."""
        positions = self._home(keys)
        indices = self.slots.take(positions)
        pending = np.flatnonzero((indices >= 0) & (self.keys.take(indices) != keys))
        positions = positions[pending]
        while pending.size:
            positions = (positions + 1) % len(self.slots)
            indices[pending] = entries = self.slots[positions]
            collided = (entries >= 0) & (self.keys[entries] != keys[pending])
            pending = pending[collided]
            positions = positions[collided]
        return indices
