"""Utilities for processing batches of text as flat NumPy arrays.

A batch is stored as a contiguous array of values plus an `offsets` array of length `num_rows + 1`.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def sizes_to_offsets(sizes: np.ndarray | Sequence[int]) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def rows_of(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate `arange(start, start + size)` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def changes(*columns: np.ndarray) -> np.ndarray:
    """Return a mask marking the first row and every row that differs from the previous one."""
    changed = np.arange(len(columns[0])) == 0
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return changed


def find_group_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of groups of consecutive equal rows."""
    return np.append(np.flatnonzero(changes(*columns)), len(columns[0]))


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield slices of consecutive rows whose total size is at most `limit`. An oversized row gets its own slice."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of a string or binary array, which must not contain nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack the raw bytes of each row's values into one element of an Arrow binary array."""
    buffers = [
        None,
        pa.py_buffer(offsets * values.itemsize),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def unpacked(column: pa.ChunkedArray, dtype: type) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a binary column into values and offsets. Inverse of `to_binary_array`."""
    data, offsets = to_byte_buffer(column.cast(pa.large_binary()).combine_chunks())
    return data.view(dtype), offsets // np.dtype(dtype).itemsize


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_code_points(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Convert strings to a flat array of code points and its offsets."""
    return np.frombuffer(
        "".join(texts).encode("utf-32-le"), np.uint32
    ), sizes_to_offsets([len(text) for text in texts])


def all_characters() -> np.ndarray:
    """Return every code point as a string, for building lookup tables indexed by code point."""
    return np.arange(0x110000, dtype=np.uint32).view("U1")


def runs(mask: np.ndarray, boundaries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end of each run of true values in `mask`, splitting runs at `boundaries`."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[1:] & mask[:-1]
    continues_run[boundaries] = False
    return (
        np.flatnonzero(mask & ~continues_run[:-1]),
        np.flatnonzero(mask & ~continues_run[1:]) + 1,
    )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 permutation to unsigned 64-bit values."""
    values = values + _GOLDEN_RATIO
    values ^= values >> 30
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def sliding_integer_view(data: np.ndarray, dtype: type = np.uint64) -> np.ndarray:
    """Return a sliding-window view that reads one `dtype` integer at each byte offset, zero-padded past the end."""
    return np.ndarray(
        len(data), dtype, np.concatenate([data, np.zeros(8, np.uint8)]), strides=(1,)
    )


def hash_byte_ranges(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Compute a 64-bit hash over all bytes of each range, regardless of its length."""
    words = sliding_integer_view(data)
    sizes = ends - starts
    hashes = words[starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)]
    if len(long_rows := np.flatnonzero(sizes > 8)):
        tail_counts = (sizes[long_rows] - 1) >> 3
        word_indices = ranges(1, tail_counts)
        positions = np.repeat(starts[long_rows], tail_counts) + 8 * word_indices
        tail_words = (
            words[positions]
            & _LOW_BYTE_MASKS[
                np.minimum(np.repeat(ends[long_rows], tail_counts) - positions, 8)
            ]
        )
        hashes[long_rows] += np.add.reduceat(
            splitmix64(tail_words + word_indices.view(np.uint64) * _GOLDEN_RATIO),
            sizes_to_offsets(tail_counts)[:-1],
        )
    return splitmix64(hashes + sizes.view(np.uint64) * _GOLDEN_RATIO)


class HashTable:
    """A linear-probing hash table with vectorized lookups, mapping distinct 64-bit keys to 32-bit values."""

    def __init__(self, keys: np.ndarray, values: np.ndarray, absent: int):
        self.absent = absent
        self._bits = max(16, (4 * len(keys)).bit_length())
        self._keys = np.zeros(1 << self._bits, np.uint64)
        self._values = np.full(1 << self._bits, absent, np.int32)
        slots = self._first_slots(keys)
        while len(keys):
            is_free = self._values[slots] == absent
            self._keys[slots[is_free]] = keys[is_free]
            inserted = is_free & (self._keys[slots] == keys)
            self._values[slots[inserted]] = values[inserted]
            keys = keys[~inserted]
            values = values[~inserted]
            slots = self._next_slots(slots[~inserted])

    def _first_slots(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * _GOLDEN_RATIO) >> (64 - self._bits)).view(np.int64)

    def _next_slots(self, slots: np.ndarray) -> np.ndarray:
        return (slots + 1) & (len(self._keys) - 1)

    def __getitem__(self, keys: np.ndarray) -> np.ndarray:
        slots = self._first_slots(keys)
        values = self._values[slots]
        pending = np.flatnonzero((values != self.absent) & (self._keys[slots] != keys))
        slots = slots[pending]
        while len(pending):
            slots = self._next_slots(slots)
            values[pending] = slot_values = self._values[slots]
            is_collision = (slot_values != self.absent) & (
                self._keys[slots] != keys[pending]
            )
            pending = pending[is_collision]
            slots = slots[is_collision]
        return values
