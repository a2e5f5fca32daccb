"""Arrays and priority queues that spill to disk when they exceed a memory budget.

Like Spark's own spill files, these files live in the executor's scratch space and belong to a single task attempt.
They are anonymous, deleted on close and never read by another task, so a lost executor costs only a retry.
"""

from __future__ import annotations

import io
import os
import tempfile
from collections.abc import Iterator
from typing import BinaryIO

import numpy as np

from clicktrail.llm.arrays import changes, slice_by_size

# Approximate memory per item used by the temporary arrays of one vectorised step.
_STEP_BYTES_PER_ITEM = 512


class Workspace:
    """Holds a memory budget and tracks the number of bytes spilled to disk."""

    def __init__(self, memory_bytes: int):
        self.memory_bytes = memory_bytes
        self.array_bytes = memory_bytes // 8
        self.step = max(16, memory_bytes // _STEP_BYTES_PER_ITEM)
        self.spilled_bytes = 0

    def spill_file(self) -> BinaryIO:
        return tempfile.TemporaryFile(
            dir=os.environ.get("SPARK_LOCAL_DIRS", "").split(",")[0] or None
        )

    def zeros(self, size: int, dtype: np.dtype | type) -> np.ndarray:
        """Allocate a zero-filled array, memory-mapped if it is larger than `array_bytes`."""
        if size * np.dtype(dtype).itemsize <= self.array_bytes:
            return np.zeros(size, dtype)
        with self.spill_file() as file:
            return np.asarray(np.memmap(file, dtype, "w+", shape=size))

    def steps(self, size: int) -> list[slice]:
        """Split `range(size)` into slices small enough to process in memory."""
        return [
            slice(start, min(start + self.step, size))
            for start in range(0, size, self.step)
        ]


class GrowingArray:
    """An append-only array that spills to disk once it exceeds the workspace's `array_bytes`."""

    def __init__(self, dtype: np.dtype | type, workspace: Workspace):
        self.size = 0
        self._dtype = np.dtype(dtype)
        self._workspace = workspace
        self._store: BinaryIO = io.BytesIO()

    def extend(self, values: np.ndarray) -> None:
        self.size += len(values)
        if (
            isinstance(self._store, io.BytesIO)
            and self.size * self._dtype.itemsize > self._workspace.array_bytes
        ):
            buffered, self._store = self._store.getvalue(), self._workspace.spill_file()
            self._store.write(buffered)
        self._store.write(values.astype(self._dtype, copy=False).tobytes())

    def finished(self) -> np.ndarray:
        """Return all values as a read-only array. No values can be appended afterwards."""
        with self._store as store:
            if isinstance(store, io.BytesIO):
                return np.frombuffer(store.getvalue(), self._dtype)
            store.flush()
            return np.asarray(np.memmap(store, self._dtype, "r", shape=self.size))


def stable_order(keys: np.ndarray) -> np.ndarray:
    """Return a stable argsort of integer keys, using the fastest NumPy sort for their range."""
    if not len(keys):
        return np.zeros(0, np.int64)
    min_key = keys.min()
    index_bits = len(keys).bit_length()
    key_range = int(keys.max()) - int(min_key)
    if key_range < 1 << 16:
        return np.argsort(
            (keys - min_key).astype(np.min_scalar_type(key_range)), kind="stable"
        )
    if key_range.bit_length() + index_bits > 63:
        return np.argsort(keys, kind="stable")
    return np.sort(
        (keys.astype(np.int64) - min_key << index_bits) | np.arange(len(keys))
    ) & ((1 << index_bits) - 1)


def dense_ranks(keys: np.ndarray) -> np.ndarray:
    """Return the zero-based dense rank of each integer key."""
    order = stable_order(keys)
    ranks = np.empty(len(keys), np.int64)
    ranks[order] = np.cumsum(changes(keys.take(order))) - 1
    return ranks


class SpillingQueue:
    """A monotone priority queue of integer tuples, pushed and popped in bulk.

    A tuple's first field is its key, and equal keys are popped in FIFO order. `bounds` range-partitions the keys into
    buckets; a bucket spanning several keys must never hold more than `batch` tuples. Each bucket is a list of sorted
    runs in columnar layout. New runs spill to disk once the queue uses a quarter of the memory budget.
    """

    def __init__(
        self,
        bounds: np.ndarray,
        batch: int,
        width: int,
        dtype: type,
        workspace: Workspace,
    ):
        self._bounds, self._workspace = bounds, workspace
        self._width, self._dtype = width, np.dtype(dtype)
        self._batch_bytes = batch * width * self._dtype.itemsize
        self._buckets: list[list[np.ndarray | range]] = [[] for _ in bounds[1:]]
        self._held_bytes = 0
        self._file: BinaryIO | None = None

    def push(self, *fields: np.ndarray) -> None:
        """Add tuples already sorted by key. No key may fall in a bucket before the one being drained."""
        tuples = np.stack(fields, dtype=self._dtype)
        offsets = np.searchsorted(tuples[0], self._bounds)
        if (
            fits_in_memory := self._held_bytes + tuples.nbytes
            <= self._workspace.memory_bytes // 4
        ):
            self._held_bytes += tuples.nbytes
        nonempty = np.flatnonzero(offsets[1:] > offsets[:-1])
        for bucket, start, stop in zip(
            nonempty.tolist(),
            offsets[nonempty].tolist(),
            offsets[nonempty + 1].tolist(),
        ):
            run = tuples[:, start:stop].flatten().view(np.uint8)
            self._buckets[bucket].append(run if fits_in_memory else self._spill(run))

    def drain(self) -> Iterator[tuple[np.ndarray, int | None]]:
        """Yield batches, as one array per field, until the queue is empty, including tuples pushed while draining.

        A batch that contains its entire bucket is paired with the bucket's upper bound: no smaller key remains in
        the queue. Other batches are paired with None.
        """
        try:
            for bucket, upper_bound in enumerate(self._bounds[1:].tolist()):
                while pending_runs := self._buckets[bucket]:
                    self._buckets[bucket] = []
                    batch_slices = list(
                        slice_by_size(
                            np.array([len(run) for run in pending_runs]),
                            self._batch_bytes,
                        )
                    )
                    for batch_slice in batch_slices:
                        tuples = np.hstack(
                            [self._take(run) for run in pending_runs[batch_slice]]
                        )
                        if upper_bound - self._bounds[bucket] > 1:
                            tuples = tuples.take(stable_order(tuples[0]), axis=1)
                        yield tuples, upper_bound if len(batch_slices) == 1 else None
        finally:
            if self._file:
                self._file.close()

    def _spill(self, data: np.ndarray) -> range:
        self._file = self._file or self._workspace.spill_file()
        start = self._file.seek(0, os.SEEK_END)
        self._workspace.spilled_bytes += self._file.write(data)
        return range(start, start + len(data))

    def _take(self, run: np.ndarray | range) -> np.ndarray:
        if isinstance(run, range):
            self._file.seek(run.start)
            run = self._file.read(len(run))
        else:
            self._held_bytes -= len(run)
        return np.frombuffer(run, self._dtype).reshape(self._width, -1)
