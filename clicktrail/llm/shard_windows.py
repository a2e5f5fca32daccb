"""Use a suffix array to flag the windows in a shard that also occur in an earlier document.

A shard is read and emitted as a stream of text segments. Its bytes, other columns and suffix array are stored in a
workspace that spills to disk, so the shard can be much larger than the task's memory.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from clicktrail.llm import arrays
from clicktrail.llm.induced_sorting import build_suffix_array
from clicktrail.llm.spill import GrowingArray, Workspace

MAX_DOC_ID = np.iinfo(np.int64).max


class WindowFlags(NamedTuple):
    """A batch of segments (`stretches`) with two per-byte masks.

    `repeated` marks the starts of windows that also occur under a smaller id, and `novel` the starts of all others.
    """

    stretches: pa.Table
    repeated: np.ndarray
    novel: np.ndarray


def flag_duplicate_windows(
    batches: Iterable[pa.RecordBatch], window_size: int, workspace: Workspace
) -> Iterator[WindowFlags]:
    """Yield every segment exactly once with its duplicate flags, in batches of bounded size.

    Each segment has a `doc_id`, at least `window_size` `bytes`, and any other fixed-width columns. Nulls are not allowed.
    """
    text_buffer = GrowingArray(np.uint8, workspace)
    offset_buffer = GrowingArray(np.int64, workspace)
    offset_buffer.extend(np.zeros(1))
    column_buffers: dict[str, GrowingArray] = {}
    for table in _rebatch_by_bytes(batches, workspace.array_bytes):
        data, offsets = arrays.unpacked(table["bytes"], np.uint8)
        offset_buffer.extend(text_buffer.size + offsets[1:])
        text_buffer.extend(data)
        for name in table.drop_columns("bytes").column_names:
            values = table[name].to_numpy()
            column_buffers.setdefault(
                name, GrowingArray(values.dtype, workspace)
            ).extend(values)
    if not text_buffer.size:
        return

    data = text_buffer.finished()
    offsets = offset_buffer.finished()
    columns = {name: values.finished() for name, values in column_buffers.items()}
    is_repeated = _repeated_window_mask(
        data, offsets, columns["doc_id"], window_size, workspace
    )
    for rows, byte_slice, local_offsets in _parts(offsets, workspace):
        fields = {name: values[rows] for name, values in columns.items()}
        segments = pa.table(
            {**fields, "bytes": arrays.to_binary_array(data[byte_slice], local_offsets)}
        )
        yield WindowFlags(
            segments,
            is_repeated[byte_slice],
            _window_start_mask(local_offsets, window_size) & ~is_repeated[byte_slice],
        )


def _rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.Table]:
    """Regroup rows into tables with one to two times `target_bytes` of text.

    The last table may be smaller, and a table containing an oversized segment may be larger.
    """
    buffered, buffered_bytes = [], 0
    for batch in batches:
        sizes = pc.binary_length(batch["bytes"]).to_numpy()
        for rows in arrays.slice_by_size(sizes, target_bytes):
            buffered.append(batch[rows])
            buffered_bytes += int(sizes[rows].sum())
            if buffered_bytes >= target_bytes:
                yield pa.Table.from_batches(buffered)
                buffered, buffered_bytes = [], 0
    if buffered:
        yield pa.Table.from_batches(buffered)


def _window_start_mask(offsets: np.ndarray, window_size: int) -> np.ndarray:
    """Return a mask of the byte positions where a full window fits within the segment."""
    mask = np.ones(offsets[-1], bool)
    for distance_from_end in range(1, window_size):
        mask[offsets[1:] - distance_from_end] = False
    return mask


def _parts(
    offsets: np.ndarray, workspace: Workspace
) -> Iterator[tuple[slice, slice, np.ndarray]]:
    """Yield (row slice, byte slice, local offsets) for each batch of segments that fits in a workspace step."""
    for step in workspace.steps(len(offsets) - 1):
        for batch in arrays.slice_by_size(
            np.diff(offsets[step.start : step.stop + 1]), workspace.step
        ):
            start = step.start + batch.start
            stop = step.start + batch.stop
            yield slice(start, stop), slice(offsets[start], offsets[stop]), offsets[
                start : stop + 1
            ] - offsets[start]


def _repeated_window_mask(
    data: np.ndarray,
    offsets: np.ndarray,
    doc_ids: np.ndarray,
    window_size: int,
    workspace: Workspace,
) -> np.ndarray:
    """Return a mask of the positions whose window also occurs in a segment with a smaller id."""
    suffix_array, lcp = build_suffix_array(data, window_size, workspace)
    segment_by_position = workspace.zeros(len(data), suffix_array.dtype)
    for rows, byte_slice, local_offsets in _parts(offsets, workspace):
        segment_by_position[byte_slice] = np.where(
            _window_start_mask(local_offsets, window_size),
            rows.start + arrays.rows_of(local_offsets),
            -1,
        )

    min_doc_ids = workspace.zeros(len(data) // 2 + 1, np.int64)
    is_repeated = workspace.zeros(len(data), bool)
    min_doc_ids[:] = MAX_DOC_ID

    def mark_duplicates(batch: slice, group_offset: int) -> np.ndarray:
        """Group suffixes by window, flag those above their group's minimum doc id so far, and return the group ids."""
        matches_prev = np.append(
            lcp[batch.start : batch.stop + 1] >= window_size, False
        )[: batch.stop - batch.start + 1]
        grouped_idx = np.flatnonzero(matches_prev[:-1] | matches_prev[1:])
        positions = suffix_array[batch].take(grouped_idx)
        group_ids = group_offset + np.cumsum(~matches_prev.take(grouped_idx))
        segment_idx = segment_by_position.take(positions)
        valid_idx = np.flatnonzero(segment_idx >= 0)
        window_groups = group_ids.take(valid_idx)
        window_doc_ids = doc_ids.take(segment_idx.take(valid_idx))
        np.minimum.at(min_doc_ids, window_groups, window_doc_ids)
        is_repeated.put(
            positions.take(valid_idx[window_doc_ids > min_doc_ids.take(window_groups)]),
            True,
        )
        return group_ids

    # A group that crosses a batch boundary may have a smaller id in a later batch, so the batch's tail is rechecked.
    n_groups, pending_tails = 0, []
    for batch in workspace.steps(len(data)):
        group_ids = mark_duplicates(batch, n_groups)
        n_groups = int(group_ids[-1]) if len(group_ids) else n_groups
        if batch.stop < len(data) and lcp[batch.stop] >= window_size:
            start = batch.stop - np.count_nonzero(group_ids == n_groups)
            pending_tails.append(
                (slice(start, batch.stop), n_groups - int(lcp[start] < window_size))
            )
    for batch, group_offset in pending_tails:
        mark_duplicates(batch, group_offset)
    return is_repeated
