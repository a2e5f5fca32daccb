"""MaxScore with term-pair bounds: top-k retrieval over a sequence of segments without scoring most documents.

Query terms are sorted by weight. The longest prefix of low-weight terms that cannot together reach the score threshold
is non-essential: their posting lists generate no candidates and are only probed for documents that can still qualify.
Their contribution is bounded by their maximum scores. Two terms rarely peak in the same document, so when the index has
a posting list for the pair, its joint maximum replaces the sum of the two maxima. This tighter bound makes more lists
non-essential and prunes candidates earlier.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from clicktrail.llm import arrays
from clicktrail.llm.postings import Segment, find_term_indices


class Query(NamedTuple):
    """A single query. `terms` holds indices into the block's terms, sorted by ascending weight. Each entry of `pairs`
    holds the pair's id in the index, followed by two indices into `terms` in ascending order.
    """

    terms: Sequence[int]
    pairs: Sequence[tuple[int, int, int]]


class QueryBlock(NamedTuple):
    """A batch of queries searched together, with the distinct terms and weights across the batch."""

    terms: pa.Array
    weights: np.ndarray
    queries: Sequence[Query]


def score_upper_bounds(
    term_maxima: Sequence[int], pair_maxima: Sequence[tuple[int, int, int]]
) -> list[int]:
    """Return upper bounds on the score contribution of the first 0, 1, 2, ... terms.

    Each entry of `pair_maxima` is a joint maximum followed by its two term indices. Whether a document contains both
    terms or only one, they contribute at most the largest of the three maxima. Pairs are selected greedily by how much
    they reduce the bound, using each term at most once.
    """
    increments = list(term_maxima)
    paired_terms = set()
    reductions = (
        (
            term_maxima[a]
            + term_maxima[b]
            - max(pair_max, term_maxima[a], term_maxima[b]),
            a,
            b,
        )
        for pair_max, a, b in pair_maxima
    )
    for reduction, first, second in sorted(reductions, reverse=True):
        if first not in paired_terms and second not in paired_terms:
            paired_terms.update((first, second))
            increments[second] -= reduction
    return list(accumulate(increments, initial=0))


class _PostingLists:
    """A segment's posting lists for the terms of a query block."""

    def __init__(self, segment: Segment, block: QueryBlock):
        term_indices = find_term_indices(block.terms, segment.terms)
        starts = arrays.sizes_to_offsets(segment.sizes)[term_indices]
        sizes = np.append(segment.sizes, 0)[term_indices]
        self._segment = segment
        self._weights = block.weights
        self._spans = list(map(slice, starts.tolist(), (starts + sizes).tolist()))
        self._pair_offsets = arrays.sizes_to_offsets(segment.pair_sizes)
        self.maxima = (
            block.weights * np.append(segment.maxima, 0)[term_indices]
        ).tolist()
        self.pair_maxima = segment.pair_maxima.tolist()
        self.postings_read = 0

    def summed(self, terms: Sequence[int]) -> tuple[np.ndarray, np.ndarray]:
        """Return the documents matching any of `terms`, with their scores summed over those terms."""
        scores = np.zeros(len(self._segment.doc_ids), np.int64)
        for term in terms:
            span = self._spans[term]
            scores[self._segment.docs[span]] += (
                self._weights[term] * self._segment.impacts[span]
            )
            self.postings_read += span.stop - span.start
        docs = np.flatnonzero(scores)
        return docs.astype(np.uint16), scores[docs]

    def probed(self, term: int, docs: np.ndarray) -> np.ndarray | int:
        """Look up the term's score contribution for each of `docs`."""
        if not self.maxima[term]:
            return 0
        posting_docs = self._segment.docs[self._spans[term]]
        impacts = self._segment.impacts[self._spans[term]]
        positions = posting_docs[:-1].searchsorted(docs)
        self.postings_read += len(docs)
        return (
            self._weights[term] * impacts[positions] * (posting_docs[positions] == docs)
        )

    def heads(self, pairs: Sequence[int], depth: int) -> np.ndarray:
        """Return the distinct documents among the top `depth` entries of each pair's posting list."""
        sizes = np.minimum(self._segment.pair_sizes[pairs].astype(np.int64), depth)
        return np.unique(
            self._segment.pair_docs[arrays.ranges(self._pair_offsets[pairs], sizes)]
        )


class TopKCollector:
    """Tracks each query's top-k `ids` and `scores`, best first. Each segment's results raise the threshold for the next."""

    def __init__(self, block: QueryBlock, depth: int):
        self._block, self._depth = block, depth
        self.ids = [np.zeros(0, np.int64)] * len(block.queries)
        self.scores = list(self.ids)
        self.postings_read = 0

    def add(self, segment: Segment) -> None:
        postings = _PostingLists(segment, self._block)
        for query_idx, query in enumerate(self._block.queries):
            is_full = len(self.scores[query_idx]) == self._depth
            threshold = (
                int(self.scores[query_idx][-1])
                if is_full
                else self._opening_bar(postings, query)
            )
            docs, scores = _score_above_threshold(postings, query, threshold)
            if len(docs):
                ids = np.concatenate([self.ids[query_idx], segment.doc_ids[docs]])
                scores = np.concatenate([self.scores[query_idx], scores])
                top_k = np.lexsort((ids, -scores))[: self._depth]
                self.ids[query_idx], self.scores[query_idx] = ids[top_k], scores[top_k]
        self.postings_read += postings.postings_read

    def _opening_bar(self, postings: _PostingLists, query: Query) -> int:
        """Return a safe initial threshold: the k-th best score among the top documents of the query's pair lists."""
        docs = postings.heads([pair for pair, _, _ in query.pairs], self._depth)
        if len(docs) < self._depth:
            return 1
        scores = sum(
            (postings.probed(term, docs) for term in query.terms),
            np.zeros(len(docs), np.int64),
        )
        return max(int(np.sort(scores)[-self._depth]), 1)


def _score_above_threshold(
    postings: _PostingLists, query: Query, threshold: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return exactly the documents scoring at least `threshold`, with their scores. Ties are kept, as a smaller id wins."""
    pair_maxima = [
        (postings.pair_maxima[pair], first, second)
        for pair, first, second in query.pairs
    ]
    bounds = score_upper_bounds(
        [postings.maxima[term] for term in query.terms], pair_maxima
    )
    n_unscored_terms = bisect_left(bounds, threshold) - 1
    docs, scores = postings.summed(
        [term for term in query.terms[n_unscored_terms:] if postings.maxima[term]]
    )
    while True:
        is_candidate = scores >= threshold - bounds[n_unscored_terms]
        docs = docs[is_candidate]
        scores = scores[is_candidate]
        if not n_unscored_terms or not len(docs):
            return docs, scores
        n_unscored_terms -= 1
        scores += postings.probed(query.terms[n_unscored_terms], docs)
