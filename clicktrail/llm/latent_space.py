"""TF-IDF passage vectors for a corpus and a benchmark, and their latent space via distributed randomised SVD."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from clicktrail.llm import arrays
from clicktrail.llm.frames import sum_over_texts

# Words are hashed into TERMS buckets. The matrix has a column for each benchmark term and for the most frequent corpus
# terms, which occur often enough for the SVD to relate them. Beyond MAX_COLUMNS, rare terms share columns.
TERMS = 1 << 20
CORPUS_COLUMNS = 1 << 12
MAX_COLUMNS = (1 << 15) - 1

SLICE_BYTES = 1 << 18
_BLOCKS_AT_ONCE = 4096

# The most frequent terms would dominate the latent dimensions and make all passages in a language look similar. They
# are treated as stop terms and get no column, provided their document frequency reaches about _STOP_DOCUMENTS.
STOP_TERMS = 128
_STOP_DOCUMENTS = 100

# UTF-8 lead bytes of Latin-1 symbols, of symbols from U+2000 onwards, and of ideographs and kana.
_LATIN_SIGNS = 0xC2
_GENERAL_SIGNS = 0xE2
_IDEOGRAPHS = range(0xE3, 0xEA)


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return lower-cased word hashes and per-text offsets. A word is an alphanumeric run or a single ideograph."""
    data, offsets = arrays.to_byte_buffer(pc.utf8_lower(texts))
    is_word_byte = (
        (data - np.uint8(ord("a")) < 26)
        | (data - np.uint8(ord("0")) < 10)
        | (data >= 0x80)
    )
    latin_starts = np.flatnonzero(data == _LATIN_SIGNS)
    wide_starts = np.flatnonzero(data >= _GENERAL_SIGNS)
    is_symbol = (data[wide_starts] == _GENERAL_SIGNS) | (
        (data[wide_starts] == _IDEOGRAPHS.start) & (data[wide_starts + 1] == 0x80)
    )
    is_word_byte[latin_starts[:, None] + np.arange(2)] = False
    is_word_byte[wide_starts[is_symbol, None] + np.arange(3)] = False
    ideograph_starts = wide_starts[data[wide_starts] < _IDEOGRAPHS.stop]
    starts, ends = arrays.runs(
        is_word_byte, np.concatenate([offsets, ideograph_starts, ideograph_starts + 3])
    )
    return arrays.hash_byte_ranges(data, starts, ends), np.searchsorted(starts, offsets)


def to_term_ids(words: np.ndarray) -> np.ndarray:
    return (words & (TERMS - 1)).astype(np.int32)


def compute_idf(texts: DataFrame) -> np.ndarray:
    """Compute the smoothed inverse document frequency of every term across all texts."""

    def add_doc_frequencies(total: np.ndarray, batch: pa.Array) -> None:
        words, offsets = hash_words(batch)
        doc_term_keys = arrays.rows_of(offsets) * TERMS + to_term_ids(words)
        doc_term_keys = np.sort(
            doc_term_keys.astype(np.min_scalar_type(len(batch) * TERMS))
        )
        np.add.at(
            total, doc_term_keys[arrays.changes(doc_term_keys)] & (TERMS - 1), 1.0
        )
        total[TERMS] += len(batch)

    counts = sum_over_texts(texts, add_doc_frequencies, (TERMS + 1,), SLICE_BYTES)
    return (1 + np.log((1 + counts[TERMS]) / (1 + counts[:TERMS]))).astype(np.float32)


@dataclass(frozen=True)
class Vocabulary:
    """The IDF weight and matrix column (0 if none) of each term. An extra zero-weight term pads a text's last block."""

    weights: np.ndarray
    columns: np.ndarray
    column_weights: np.ndarray
    stop_terms: np.ndarray

    @classmethod
    def of(cls, benchmark_terms: np.ndarray, idf: np.ndarray) -> Vocabulary:
        seen_terms = np.flatnonzero(idf < idf.max())
        frequent_terms = seen_terms[
            np.argsort(idf[seen_terms], kind="stable")[:CORPUS_COLUMNS]
        ]
        is_stop = idf[frequent_terms[:STOP_TERMS]] < idf.max() - np.log(_STOP_DOCUMENTS)
        terms = np.union1d(benchmark_terms, frequent_terms)
        stop_terms = frequent_terms[:STOP_TERMS][is_stop & (len(terms) > is_stop.sum())]
        terms = np.setdiff1d(terms, stop_terms)
        terms, positions = terms[np.argsort(idf[terms], kind="stable")], np.arange(
            len(terms)
        )
        positions[MAX_COLUMNS:] = CORPUS_COLUMNS + positions[MAX_COLUMNS:] % (
            MAX_COLUMNS - CORPUS_COLUMNS
        )
        columns = np.zeros(TERMS + 1, np.uint16)
        columns[terms] = 1 + positions
        terms_per_column = np.bincount(columns[terms]).clip(1)
        column_weights = (
            np.bincount(columns[terms], idf[terms]) / terms_per_column
        ).astype(np.float32)
        return cls(
            np.append(idf, np.float32(0)), columns, column_weights[:, None], stop_terms
        )

    @cached_property
    def _stop_weights(self) -> np.ndarray:
        weights = np.zeros_like(self.weights)
        weights[self.stop_terms] = self.weights[self.stop_terms]
        return weights

    def stop_norms(self, terms: np.ndarray) -> np.ndarray:
        """Return the TF-IDF norm of each row of a term ID matrix, counting only stop terms."""
        return _tfidf_norms(terms, self._stop_weights)


@dataclass(frozen=True)
class Passages:
    """Rows of the TF-IDF matrix. Texts are split into blocks of words, and two consecutive blocks form a passage.

    `scales` has one entry per block except the last: the inverse norm of the passage starting there, or 0 if none does.
    `starts` holds the index of that passage's first word across all texts, and `texts` the index of its source text.
    """

    terms: np.ndarray
    columns: np.ndarray
    scales: np.ndarray
    starts: np.ndarray
    texts: np.ndarray

    @cached_property
    def _by_block(self) -> tuple[np.ndarray, np.ndarray]:
        """The block and column indices of each word that has a column, sorted by block."""
        positions = np.flatnonzero(self.columns)
        return positions // self.columns.shape[1], self.columns.take(positions)

    @cached_property
    def _by_column(self) -> tuple[np.ndarray, np.ndarray]:
        """The column and block indices of each word that has a column, sorted by column."""
        blocks, columns = self._by_block
        order = np.argsort(columns, kind="stable")
        return columns[order], blocks[order]

    @cached_property
    def _column_offsets(self) -> np.ndarray:
        return arrays.sizes_to_offsets(
            np.bincount(self._by_column[0], minlength=MAX_COLUMNS + 1)
        )

    def times(self, weighted_matrix: np.ndarray) -> np.ndarray:
        """Multiply by a matrix that has one row per TF-IDF column, already scaled by that column's weight."""
        block_sums = np.zeros((len(self.columns), weighted_matrix.shape[1]), np.float32)
        _scatter_add_rows(block_sums, *self._by_block, weighted_matrix)
        return (block_sums[:-1] + block_sums[1:]) * self.scales[:, None]

    def add_transposed_times(self, rows: np.ndarray, total: np.ndarray) -> None:
        """Add the transpose times `rows` (one row per passage) to `total`, without applying the column weights."""
        block_sums = np.zeros((len(self.columns), rows.shape[1]), np.float32)
        block_sums[1:] = rows = rows * self.scales[:, None]
        block_sums[:-1] += rows
        _scatter_add_rows(total, *self._by_column, block_sums)

    def sharing(
        self,
        query_columns: np.ndarray,
        gains: np.ndarray,
        passages: np.ndarray,
        candidate_mask: np.ndarray,
    ) -> tuple[np.ndarray, ...]:
        """Return the row, passage and summed `gains` wherever a passage has two or more words in a query row's columns.

        `gains` is shaped like `query_columns`. `candidate_mask` has the same rows and selects the `passages` to check.
        """
        starts, stops = (
            self._column_offsets[shift:].take(query_columns.ravel()) for shift in (0, 1)
        )
        blocks = self._by_column[1].take(arrays.ranges(starts, stops - starts))
        candidate_mask = np.pad(candidate_mask, ((0, 0), (0, 1)))
        slots = np.full(len(self.columns) + 1, len(passages))
        slots[passages + 1] = np.arange(len(passages))
        row_starts = np.repeat(
            np.arange(query_columns.size)
            // query_columns.shape[1]
            * candidate_mask.shape[1],
            stops - starts,
        )
        gains = np.repeat(gains.ravel(), stops - starts)
        match_counts = np.zeros(candidate_mask.size, np.int32)
        gain_sums = np.zeros(candidate_mask.size, gains.dtype)
        # A block ends one passage and starts the next. The last slot is a sentinel for those not in `passages`.
        for shift in (0, 1):
            cells = row_starts + slots[shift:].take(blocks)
            hits = np.flatnonzero(candidate_mask.take(cells))
            np.add.at(match_counts, cells := cells.take(hits), np.int32(1))
            np.add.at(gain_sums, cells, gains.take(hits))
        rows, matched_slots = np.divmod(
            matched_cells := np.flatnonzero(match_counts > 1), candidate_mask.shape[1]
        )
        return rows, passages[matched_slots], gain_sums[matched_cells]

    def terms_in(self, passages: np.ndarray) -> np.ndarray:
        """Return the term IDs of the given passages, one row per passage."""
        return np.hstack([self.terms[passages], self.terms[passages + 1]])


def _tfidf_norms(terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return the L2 norm of the weighted term counts in each row of a term ID matrix."""
    sorted_terms = np.sort(terms, axis=1).ravel()
    is_run_start = arrays.changes(sorted_terms)
    is_run_start[:: terms.shape[1]] = True
    run_starts = np.flatnonzero(is_run_start)
    tfidf = np.diff(run_starts, append=len(sorted_terms)) * weights.take(
        sorted_terms.take(run_starts)
    )
    return np.sqrt(np.bincount(run_starts // terms.shape[1], tfidf * tfidf))


def _scatter_add_rows(
    total: np.ndarray, targets: np.ndarray, sources: np.ndarray, matrix: np.ndarray
) -> None:
    """Apply `total[target] += matrix[source]` for sorted targets, batching those that occur equally often."""
    group_offsets = arrays.find_group_offsets(targets)
    count_order = np.argsort(np.diff(group_offsets))
    group_starts = group_offsets[count_order]
    counts = np.diff(group_offsets)[count_order]
    for start, stop in pairwise(arrays.find_group_offsets(counts).tolist()):
        batch_starts = group_starts[start:stop]
        total[targets[batch_starts]] += matrix.take(
            sources[batch_starts + np.arange(counts[start])[:, None]], axis=0
        ).sum(axis=0)


def iter_passages(
    words: np.ndarray, offsets: np.ndarray, block_words: int, vocabulary: Vocabulary
) -> Iterator[Passages]:
    """Yield all passages of the given texts in bounded batches. A text shorter than a passage is padded to one."""
    word_counts = np.diff(offsets)
    block_offsets = arrays.sizes_to_offsets(
        np.maximum(-(-word_counts // block_words), 2)
    )
    terms = np.full(block_offsets[-1] * block_words, TERMS, np.int32)
    terms[arrays.ranges(block_offsets[:-1] * block_words, word_counts)] = to_term_ids(
        words
    )
    terms = terms.reshape(-1, block_words)
    text_indices = arrays.rows_of(block_offsets)
    starts = (
        offsets[text_indices] + arrays.ranges(0, np.diff(block_offsets)) * block_words
    )

    for first_block in range(0, len(terms) - 1, _BLOCKS_AT_ONCE):
        chunk = slice(first_block, first_block + _BLOCKS_AT_ONCE + 1)
        norms = _tfidf_norms(
            np.hstack([terms[chunk][:-1], terms[chunk][1:]]), vocabulary.weights
        )
        is_passage = (text_indices[chunk][:-1] == text_indices[chunk][1:]) & (norms > 0)
        scales = np.divide(
            1, norms, out=np.zeros(len(norms), np.float32), where=is_passage
        )
        yield Passages(
            terms[chunk],
            vocabulary.columns.take(terms[chunk]),
            scales,
            starts[chunk][:-1],
            text_indices[chunk][:-1],
        )


def fit_latent_basis(
    texts: DataFrame,
    block_words: int,
    iter_benchmark_passages: Callable[[], Iterable[Passages]],
    vocabulary: Vocabulary,
    rank: int,
    passes: int = 1,
) -> np.ndarray:
    """Return the leading right singular vectors of the passage matrix, weighting corpus and benchmark equally.

    For the passage matrix A, each pass multiplies a thin random matrix by A'A. Each task adds the partial product for
    its passages, so neither A nor its left singular vectors are materialised. Additional `passes` are power
    iterations; an initial iteration uses only the benchmark and needs no corpus scan. The singular vectors are then
    recovered with the Nyström method (Halko, Martinsson and Tropp).
    """
    weights = vocabulary.column_weights

    def mean_product(total: np.ndarray) -> np.ndarray:
        return (total * weights)[1:] / max(total[0, 0], 1)

    def add_partial_product(
        total: np.ndarray, passages: Passages, weighted_probe: np.ndarray
    ) -> None:
        passages.add_transposed_times(passages.times(weighted_probe), total)
        # No term maps to column 0, so its first cell can hold the passage count.
        total[0, 0] += np.count_nonzero(passages.scales)

    def apply_weights(probe: np.ndarray) -> np.ndarray:
        return np.pad(probe, ((1, 0), (0, 0))).astype(np.float32) * weights

    def multiply_benchmark_gram(weighted_probe: np.ndarray) -> np.ndarray:
        total = np.zeros(weighted_probe.shape)
        for passages in iter_benchmark_passages():
            add_partial_product(total, passages, weighted_probe)
        return mean_product(total)

    def multiply_corpus_gram(weighted_probe: np.ndarray) -> np.ndarray:
        broadcast_inputs = texts.sparkSession.sparkContext.broadcast(
            (vocabulary, weighted_probe)
        )

        def add_batch(total: np.ndarray, batch: pa.Array) -> None:
            for passages in iter_passages(
                *hash_words(batch), block_words, broadcast_inputs.value[0]
            ):
                add_partial_product(total, passages, broadcast_inputs.value[1])

        return mean_product(
            sum_over_texts(texts, add_batch, weighted_probe.shape, SLICE_BYTES)
        )

    product = multiply_benchmark_gram(
        apply_weights(
            np.random.default_rng(0).standard_normal((len(weights) - 1, rank + 8))
        )
    )
    for _ in range(passes):
        probe = np.linalg.qr(product).Q
        product = multiply_benchmark_gram(apply_weights(probe)) + multiply_corpus_gram(
            apply_weights(probe)
        )
    # The shift keeps the core matrix positive definite when there are fewer passages than dimensions.
    product += 1e-5 * np.linalg.norm(product) * probe
    core = probe.T @ product
    factor = np.linalg.solve(np.linalg.cholesky((core + core.T) / 2), product.T).T
    return np.pad(
        np.linalg.svd(factor, full_matrices=False).U[:, :rank], ((1, 0), (0, 0))
    ).astype(np.float32)
