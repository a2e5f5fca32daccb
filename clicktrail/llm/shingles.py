"""Word shingle sets, with similarity sketches and exact intersection sizes."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from clicktrail.llm import arrays

_EMPTY_BIN = np.iinfo(np.uint64).max

# Maximum number of cells of the set-by-shingle incidence matrix to multiply at once.
_MAX_MATRIX_CELLS = 1 << 22


def _shingle_words(
    words: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return one array per word position in a shingle, plus per-text offsets. Short texts are zero-padded."""
    n_words = np.diff(offsets)
    padded_offsets = offsets + width * np.arange(len(offsets))
    padded = np.zeros(padded_offsets[-1], words.dtype)
    padded[arrays.ranges(padded_offsets[:-1], n_words)] = words
    n_shingles = np.maximum(n_words - width + 1, n_words > 0)
    starts = arrays.ranges(padded_offsets[:-1], n_shingles)
    return [
        padded[position:].take(starts) for position in range(width)
    ], arrays.sizes_to_offsets(n_shingles)


def _distinct_per_row(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    for start, stop in pairwise(offsets.tolist()):
        values[start:stop].sort()
    distinct_idx = np.flatnonzero(arrays.changes(values, arrays.rows_of(offsets)))
    return values[distinct_idx], np.searchsorted(distinct_idx, offsets)


def hashed_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingles as 64-bit hashes that are consistent across tasks."""
    data, offsets = arrays.to_byte_buffer(pc.ascii_lower(texts))
    starts, ends = arrays.runs(
        (data != 0x20) & ((data < 0x09) | (data > 0x0D)), offsets
    )
    word_columns, offsets = _shingle_words(
        arrays.hash_byte_ranges(data, starts, ends),
        np.searchsorted(starts, offsets),
        width,
    )
    hashes = word_columns[0]
    for word_hashes in word_columns[1:]:
        hashes = arrays.splitmix64(hashes) ^ word_hashes
    return _distinct_per_row(hashes, offsets)


def numbered_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingles as collision-free integer ids, comparable only within this call."""
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    is_word = pc.binary_length(tokens.flatten()).to_numpy() > 0
    word_ids = (
        tokens.flatten()
        .dictionary_encode()
        .indices.to_numpy()[is_word]
        .astype(np.int64)
        + 1
    )
    word_columns, offsets = _shingle_words(
        word_ids, arrays.sizes_to_offsets(is_word)[tokens.offsets.to_numpy()], width
    )
    shingle_ids = word_columns[0]
    for next_word_ids in word_columns[1:]:
        shingle_ids = pd.factorize(shingle_ids << 32 | next_word_ids)[0]
    return _distinct_per_row(shingle_ids, offsets)


def similarity_sketches(
    hashes: np.ndarray, offsets: np.ndarray, n_bins: int
) -> np.ndarray:
    """Compute a sketch of `n_bins` bins per set, using fast similarity sketching (Dahlgaard, Knudsen and Thorup).

    Each round assigns every element to one bin. A bin keeps its minimum value, with earlier rounds comparing lower.
    The first `n_bins` rounds choose bins by hash; each of the next `n_bins` assigns all elements to a single bin, so
    every bin of a non-empty set gets filled. A set is skipped once its sketch is full. The probability that two sets
    match in a bin is their Jaccard similarity, and the match count is as concentrated as with independent bins.
    """
    sketches = np.full((len(offsets) - 1, n_bins), _EMPTY_BIN)
    rows = arrays.rows_of(offsets)
    is_incomplete = np.diff(offsets) > 0
    for round_idx, seed in enumerate(
        arrays.splitmix64(np.arange(2 * n_bins, dtype=np.uint64))
    ):
        if not len(rows):
            break
        round_hashes = arrays.splitmix64(hashes ^ seed)
        bins = (
            ((round_hashes & 0xFFFFFF) * n_bins >> 24).view(np.int64)
            if round_idx < n_bins
            else round_idx - n_bins
        )
        np.minimum.at(
            sketches.ravel(),
            rows * n_bins + bins,
            round_hashes >> 24 | np.uint64(round_idx << 40),
        )
        is_incomplete[is_incomplete] = sketches[is_incomplete].max(axis=1) == _EMPTY_BIN
        if not (is_active := is_incomplete[rows]).all():
            hashes, rows = hashes[is_active], rows[is_active]
    return sketches


def band_keys(sketches: np.ndarray, n_bands: int) -> np.ndarray:
    """Return one LSH key per band of each sketch. Keys are seeded by band index, so they differ across bands."""
    keys = np.arange(n_bands, dtype=np.uint64)
    for bins in np.split(sketches, sketches.shape[1] // n_bands, axis=1):
        keys = arrays.splitmix64(keys) ^ bins
    return arrays.splitmix64(keys).view(np.int64)


def intersection_sizes(
    shingle_ids: np.ndarray, offsets: np.ndarray, n_left: int
) -> np.ndarray:
    """Count the shingles each of the first `n_left` sets shares with every other set. The diagonal is undefined."""
    n_sets = len(offsets) - 1
    rows = arrays.rows_of(offsets)
    # Keep only shingles that occur in at least two sets, including one on the left side.
    counts = np.bincount(shingle_ids)
    is_shared = (counts > 1) & (
        np.bincount(shingle_ids[: offsets[n_left]], minlength=len(counts)) > 0
    )
    rows = rows[is_shared[shingle_ids]]
    columns = (np.cumsum(is_shared) - 1)[shingle_ids[is_shared[shingle_ids]]]
    n_columns = int(is_shared.sum())
    batch_size = max(1, _MAX_MATRIX_CELLS // n_sets)
    intersections = np.zeros((n_left, n_sets), np.int32)
    for start in range(0, n_columns, batch_size):
        in_batch = (columns >= start) & (columns < start + batch_size)
        incidence = np.zeros((n_sets, min(batch_size, n_columns - start)), np.float32)
        incidence[rows[in_batch], columns[in_batch] - start] = 1
        intersections += (incidence[:n_left] @ incidence.T).astype(np.int32)
    return intersections
