"""An inverted index segment: the term and term-pair posting lists for a bounded number of documents."""

from __future__ import annotations

from dataclasses import dataclass, fields
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from clicktrail.llm import arrays

# Segment-local document ids are 16 bits wide.
DOC_BITS = 16
MAX_DOCUMENTS = (1 << DOC_BITS) - 1

_PROBE_BATCH_SIZE = 1 << 20

# Segment arrays that are serialized as raw bytes, with their dtypes.
_PACKED_DTYPES = {
    "doc_ids": np.int64,
    "sizes": np.uint16,
    "maxima": np.int32,
    "docs": np.uint16,
    "impacts": np.int32,
    "pair_sizes": np.uint16,
    "pair_maxima": np.int64,
    "pair_docs": np.uint16,
}
SEGMENT_SCHEMA = ", ".join(f"{name} binary" for name in ("terms", *_PACKED_DTYPES))


class TermCounts(NamedTuple):
    """The distinct `terms` in a batch of texts. Per term, `docs` holds sorted document ids and `counts` the frequencies."""

    terms: pa.Array
    sizes: np.ndarray
    docs: np.ndarray
    counts: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TermCounts:
        """Tokenize and count terms. A term is a run of ASCII alphanumeric or non-ASCII characters, with A-Z lowercased."""
        data, offsets = arrays.to_byte_buffer(pc.ascii_lower(texts))
        is_token_byte = (
            (data - np.uint8(ord("a")) < 26)
            | (data - np.uint8(ord("0")) < 10)
            | (data >= 0x80)
        )
        starts, ends = arrays.runs(is_token_byte, offsets)
        tokens = arrays.to_binary_array(
            data[is_token_byte], arrays.sizes_to_offsets(ends - starts)
        ).dictionary_encode()
        doc_offsets = np.searchsorted(starts, offsets)
        keys = np.sort(
            tokens.indices.to_numpy().astype(np.int64) << DOC_BITS
            | arrays.rows_of(doc_offsets)
        )
        group_offsets = arrays.find_group_offsets(keys)
        keys = keys[group_offsets[:-1]]
        return cls(
            tokens.dictionary,
            np.bincount(keys >> DOC_BITS),
            keys.astype(np.uint16),
            np.diff(group_offsets),
            np.diff(doc_offsets),
        )


class TermPairs(NamedTuple):
    """Term pairs with their own posting lists. Each row of `ends` holds a pair's two indices into `terms` and `weights`."""

    terms: pa.Array
    weights: np.ndarray
    ends: np.ndarray


def find_term_indices(lookup_terms: pa.Array, terms: pa.Array) -> np.ndarray:
    """Return the index in `terms` of each distinct lookup term, or -1. The hash table is built on `lookup_terms` only."""
    matches = pc.index_in(terms, lookup_terms).fill_null(-1).to_numpy()
    indices = np.full(len(lookup_terms), -1)
    indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
    return indices


@dataclass(frozen=True)
class Segment:
    """Posting lists stored contiguously, with their lengths in `sizes` and `pair_sizes`.

    A term's list is sorted by document and stores `impacts` that exclude the term weight, along with their maximum.
    A pair's list is the intersection of its terms' lists, sorted by descending weighted joint impact, with its maximum.
    """

    terms: pa.Array
    doc_ids: np.ndarray
    sizes: np.ndarray
    maxima: np.ndarray
    docs: np.ndarray
    impacts: np.ndarray
    pair_sizes: np.ndarray
    pair_maxima: np.ndarray
    pair_docs: np.ndarray

    @classmethod
    def of(
        cls,
        doc_ids: np.ndarray,
        term_counts: TermCounts,
        impacts: np.ndarray,
        pairs: TermPairs,
    ) -> Segment:
        maxima = np.maximum.reduceat(
            impacts, arrays.sizes_to_offsets(term_counts.sizes)[:-1]
        )
        return cls(
            term_counts.terms,
            doc_ids,
            term_counts.sizes,
            maxima,
            term_counts.docs,
            impacts,
            *_build_pair_postings(term_counts, impacts, pairs),
        )

    def to_row(self) -> pa.RecordBatch:
        packed = {
            name: [getattr(self, name).astype(dtype).tobytes()]
            for name, dtype in _PACKED_DTYPES.items()
        }
        joined_terms = pc.binary_join(
            pa.ListArray.from_arrays([0, len(self.terms)], self.terms), b" "
        )
        return pa.record_batch({"terms": joined_terms, **packed})

    @classmethod
    def from_row(cls, row: pa.RecordBatch) -> Segment:
        packed = (
            np.frombuffer(row[field.name][0].as_buffer(), _PACKED_DTYPES[field.name])
            for field in fields(cls)[1:]
        )
        return cls(pc.split_pattern(row["terms"], " ").flatten(), *packed)


def _build_pair_postings(
    term_counts: TermCounts, impacts: np.ndarray, pairs: TermPairs
) -> tuple[np.ndarray, ...]:
    """Return the sizes, maxima and documents of all pair lists, probing each longer list with the shorter one's documents."""
    offsets = arrays.sizes_to_offsets(term_counts.sizes)
    term_indices = find_term_indices(pairs.terms, term_counts.terms)
    keys = arrays.rows_of(offsets) << DOC_BITS | term_counts.docs
    sizes = np.append(term_counts.sizes, 0)[term_indices]
    shorter, longer = np.take_along_axis(
        pairs.ends, np.argsort(sizes[pairs.ends], axis=1), axis=1
    ).T
    pair_sizes = np.zeros(len(shorter), np.int64)
    maxima = np.zeros(len(shorter), np.int64)
    docs = [term_counts.docs[:0]]
    for batch in arrays.slice_by_size(sizes[shorter], _PROBE_BATCH_SIZE):
        pair_ids = np.repeat(np.arange(batch.start, batch.stop), sizes[shorter[batch]])
        shorter_pos = arrays.ranges(
            offsets[term_indices[shorter[batch]]], sizes[shorter[batch]]
        )
        probe_keys = (
            term_indices[longer[pair_ids]] << DOC_BITS | term_counts.docs[shorter_pos]
        )
        longer_pos = np.searchsorted(keys, probe_keys)
        is_match = keys.take(longer_pos, mode="clip") == probe_keys
        pair_ids = pair_ids[is_match]
        shorter_pos = shorter_pos[is_match]
        longer_pos = longer_pos[is_match]
        joint_impacts = (
            pairs.weights[shorter[pair_ids]] * impacts[shorter_pos]
            + pairs.weights[longer[pair_ids]] * impacts[longer_pos]
        )
        np.add.at(pair_sizes, pair_ids, 1)
        np.maximum.at(maxima, pair_ids, joint_impacts)
        docs.append(
            term_counts.docs[shorter_pos[np.lexsort((-joint_impacts, pair_ids))]]
        )
    return pair_sizes, maxima, np.concatenate(docs)
