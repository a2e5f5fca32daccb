"""Detect verbatim and paraphrased benchmark items in a corpus using latent semantic retrieval.

Documents and items are split into overlapping fixed-size passages, weighted by TF-IDF and projected into a shared
latent space fitted by randomised SVD. A document passage with high cosine similarity to an item passage is a candidate,
and its surrounding words are verified against the item by longest common subsequence (LCS) and by answer matching.
Item passages are stored in an IVF index, so each document passage probes only the nearest cells.
Quotations made of common words have low cosine similarity, so item n-grams are also looked up exactly.
The corpus is scanned three times (frequencies, SVD and search), and no text is shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from clicktrail.llm import arrays
from clicktrail.llm.cells import IvfIndex
from clicktrail.llm.frames import (
    quoted_col,
    checkpoint_table,
    valid_utf8_text,
    with_kernel_columns,
    anti_join_ids,
)
from clicktrail.llm.latent_space import (
    SLICE_BYTES,
    Passages,
    Vocabulary,
    compute_idf,
    fit_latent_basis,
    iter_passages,
    to_term_ids,
    hash_words,
)
from clicktrail.llm.word_overlap import (
    PositionalIndex,
    NGramIndex,
    common_subsequence,
    weighted_lcs,
    has_common_ngram,
)

_LEAK = "item_id bigint, evidence string, overlap double, cosine double"
_PAIRS_AT_ONCE = 4096
_WORDS_AT_ONCE = 1 << 18
_TRIAL_REWORDINGS = 2048

# Exceeds the float32 error of a cosine similarity, so rounding never causes an upper bound to prune a valid pair.
_ROUNDING = 1e-4


@dataclass(frozen=True)
class LeakSearchConfig:
    """Settings for candidate retrieval and leak verification.

    Passages have `2 * block_words` words. A passage is retrieved if its cosine similarity to an item passage reaches
    `min_latent_cosine` in the `rank`-dimensional space, and confirmed if they share two non-stop words and their exact
    cosine reaches `min_cosine`. The passage and its context are then compared with an *item window*: a span of twice
    the passage length around the item passage, or the whole item if shorter. The evidence for a leak is

    - `verbatim` if the text contains `verbatim_words` consecutive words of the item, or all of a shorter item;
    - `paraphrase` if the words matched in order account for at least `paraphrase_overlap` of the window's total
      inverse document frequency (IDF), so that function words alone cannot trigger a match;
    - `answer` if they account for at least `answer_overlap` and the item's answer appears nearby.

    The last two also require `min_words` words in common. No verbatim leak is missed; the others depend on retrieval.
    The number of IVF cells probed is calibrated so that a `cell_recall` fraction of synthetic paraphrases, which keep
    half of an item's words, retrieve that item. A value of 1 compares each passage with every item.
    The latent space is fitted once. Items are broadcast in shards of about `index_bytes`, with one search pass each.
    """

    block_words: int = 16
    rank: int = 96
    svd_passes: int = 1
    cell_recall: float = 0.95
    min_latent_cosine: float = 0.1
    min_cosine: float = 0.2
    verbatim_words: int = 13
    paraphrase_overlap: float = 0.6
    answer_overlap: float = 0.4
    closing_words: int = 4
    min_words: int = 10
    index_bytes: int = 8 << 20

    def __post_init__(self) -> None:
        if not 1 <= self.verbatim_words <= 2 * self.block_words:
            raise ValueError("a verbatim run must fit in a passage")
        if not 0 <= self.cell_recall <= 1:
            raise ValueError("a recall lies between 0 and 1")


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    config: LeakSearchConfig = LeakSearchConfig(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    answer_column: str | None = None,
) -> DataFrame:
    """Return one row per `docs` row and item found in it: `doc_id`, `item_id`, `evidence`, `overlap` and `cosine`.

    `benchmark` must have an integer `item_id` and a `text` column. Answers are read from `answer_column`; an item
    without one falls back to its last words. Matching ignores case and punctuation.

    Null texts are treated as empty and never match, and long texts are not truncated. Null ids are passed through.
    Identical items and duplicate rows are each reported. Other columns are ignored, and the result is empty if either
    input is empty.
    """
    texts = docs.select(
        quoted_col(id_column).alias("doc_id"),
        valid_utf8_text(text_column).alias("text"),
    )
    answer = valid_utf8_text(answer_column) if answer_column else lit("")
    items = benchmark.select(
        col("item_id").cast("bigint"),
        valid_utf8_text("text").alias("text"),
        answer.alias("answer"),
    )
    items = items.distinct()
    total_bytes = (
        items.selectExpr("sum(16 + octet_length(text) + octet_length(answer))").first()[
            0
        ]
        or 0
    )
    shard_ids = range(math.ceil(total_bytes / config.index_bytes))

    @lru_cache(maxsize=1)
    def load_shard(shard_id: int) -> _BenchmarkItems:
        return _BenchmarkItems.of(
            items.where(
                f"pmod(xxhash64(item_id, text), {len(shard_ids)}) = {shard_id}"
            ).toArrow()
        )

    def iter_item_passages() -> Iterator[Passages]:
        for shard in map(load_shard, shard_ids):
            yield from iter_passages(
                shard.words, shard.offsets, config.block_words, vocabulary
            )

    leak_dfs = [
        texts.limit(0).selectExpr(
            "doc_id", f"inline(CAST(array() AS array<struct<{_LEAK}>>))"
        )
    ]
    item_terms = reduce(
        np.union1d,
        (to_term_ids(shard.words) for shard in map(load_shard, shard_ids)),
        np.zeros(0, np.int32),
    )
    if len(item_terms):
        vocabulary = Vocabulary.of(item_terms, compute_idf(texts.select("text")))
        svd_args = (
            config.block_words,
            iter_item_passages,
            vocabulary,
            config.rank,
            config.svd_passes,
        )
        projection = (
            fit_latent_basis(texts.select("text"), *svd_args)
            * vocabulary.column_weights
        )
        indexes = (
            _BenchmarkIndex.build(shard, vocabulary, projection, config)
            for shard in map(load_shard, shard_ids)
            if shard.ids
        )
        leak_dfs += (_search(texts, index) for index in indexes)
    return reduce(DataFrame.union, leak_dfs)


def contamination_report(
    docs: DataFrame, leaks: DataFrame, *, id_column: str = "doc_id"
) -> DataFrame:
    """Return one row per `docs` row: `doc_id`, `contaminated`, `n_items`, and the highest-overlap leak or nulls.

    Ties resolve to the smallest item id. Rows with the same id, including null, are evaluated as one document.
    """
    top_leak = expr(
        "min_by(struct(item_id, evidence, overlap, cosine), struct(-overlap, item_id)) AS best"
    )
    per_doc = leaks.groupBy(col("doc_id").alias("leaky_id")).agg(
        expr("count(DISTINCT array(item_id)) AS n"), top_leak
    )
    doc_ids = docs.select(quoted_col(id_column).alias("doc_id"))
    return doc_ids.join(per_doc, expr("doc_id <=> leaky_id"), "left").selectExpr(
        "doc_id", "n IS NOT NULL AS contaminated", "coalesce(n, 0) AS n_items", "best.*"
    )


def drop_contaminated(
    docs: DataFrame, leaks: DataFrame, *, id_column: str = "doc_id"
) -> DataFrame:
    """Return the rows that `contamination_report` does not flag, with all their columns."""
    return anti_join_ids(docs, checkpoint_table(leaks.select("doc_id")), id_column)


def _search(texts: DataFrame, index: _BenchmarkIndex) -> DataFrame:
    """Find leaks for one benchmark shard. The result is checkpointed so no executor holds two shards at once."""
    broadcast_index = texts.sparkSession.sparkContext.broadcast(index)
    schema = f"leaks array<struct<{_LEAK}>>"
    with_leaks = with_kernel_columns(
        texts,
        col("text"),
        lambda batch: [broadcast_index.value.leaks(batch)],
        schema,
        SLICE_BYTES,
    )
    leaks = checkpoint_table(with_leaks.selectExpr("doc_id", "inline(leaks)"))
    broadcast_index.destroy()
    return leaks


class _BenchmarkItems(NamedTuple):
    """The items in a shard that have at least one word, with the hashed words of their texts and answers."""

    ids: list[int | None]
    words: np.ndarray
    offsets: np.ndarray
    answers: np.ndarray
    answer_offsets: np.ndarray

    @classmethod
    def of(cls, items: pa.Table) -> _BenchmarkItems:
        items = items.filter(
            np.diff(hash_words(items["text"].combine_chunks())[1]) > 0
        ).sort_by("item_id")
        texts, answers = (
            hash_words(items[name].combine_chunks()) for name in ("text", "answer")
        )
        return cls(items["item_id"].to_pylist(), *texts, *answers)

    def answered(self, closing_words: int) -> _BenchmarkItems:
        """Return a copy in which each missing answer defaults to the item's last `closing_words` words."""
        answer_sizes = np.diff(self.answer_offsets)
        fallback_sizes = np.minimum(np.diff(self.offsets), closing_words)
        starts = np.where(
            answer_sizes,
            len(self.words) + self.answer_offsets[:-1],
            self.offsets[1:] - fallback_sizes,
        )
        sizes = np.where(answer_sizes, answer_sizes, fallback_sizes)
        answers = np.append(self.words, self.answers)[arrays.ranges(starts, sizes)]
        return self._replace(
            answers=answers, answer_offsets=arrays.sizes_to_offsets(sizes)
        )


class _QueryPassages(NamedTuple):
    """Item passages used as queries, one per row: latent `vectors`, `terms` and their TF-IDF weights (`entries`)."""

    vectors: np.ndarray
    terms: np.ndarray
    entries: np.ndarray
    stop_norms: np.ndarray
    items: np.ndarray
    stretch_starts: np.ndarray
    stretch_sizes: np.ndarray

    def reworded(self, count: int) -> tuple[np.ndarray, np.ndarray]:
        """Sample `count` passages and return their indices and terms, about half replaced by another passage's."""
        rng = np.random.default_rng(0)
        source_ids, noise_ids = rng.integers(len(self.terms), size=(2, count))
        return source_ids, np.where(
            rng.random((count, self.terms.shape[1])) < 0.5,
            self.terms[source_ids],
            self.terms[noise_ids],
        )


@dataclass(frozen=True)
class _BenchmarkIndex:
    """Search index for one benchmark shard.

    Holds the query passages (`probes`) in the latent space, and an n-gram index (`runs`) that maps each n-gram to the
    query passage it starts in.
    """

    search: LeakSearchConfig
    vocabulary: Vocabulary
    projection: np.ndarray
    items: _BenchmarkItems
    probes: _QueryPassages
    cells: IvfIndex
    runs: NGramIndex

    @classmethod
    def build(
        cls,
        items: _BenchmarkItems,
        vocabulary: Vocabulary,
        projection: np.ndarray,
        config: LeakSearchConfig,
    ) -> _BenchmarkIndex:
        batches = []
        for passages in iter_passages(
            items.words, items.offsets, config.block_words, vocabulary
        ):
            rows = np.flatnonzero(passages.scales)
            fields = (
                passages.times(projection),
                passages.scales,
                passages.starts,
                passages.texts,
            )
            batches.append(
                (passages.terms_in(rows), *(field[rows] for field in fields))
            )
        terms, vectors, scales, starts, item_indices = map(
            np.concatenate, zip(*batches)
        )
        # Projection loses part of a query's norm. Dividing by the squared norm makes an exact copy score 1 at any rank.
        vectors /= (vectors * vectors).sum(axis=1, keepdims=True).clip(1e-12)
        latest_start = items.offsets[item_indices + 1] - 4 * config.block_words
        window_starts = np.maximum(
            np.minimum(starts - config.block_words, latest_start),
            items.offsets[item_indices],
        )
        tfidf = vocabulary.weights[terms] * scales[:, None]
        stop_norms = vocabulary.stop_norms(terms) * scales
        window_sizes = np.minimum(
            items.offsets[item_indices + 1] - window_starts, 4 * config.block_words
        )
        queries = _QueryPassages(
            vectors, terms, tfidf, stop_norms, item_indices, window_starts, window_sizes
        )
        target_ids, perturbed_terms = queries.reworded(_TRIAL_REWORDINGS)
        calibration_vectors = sum(
            projection[columns] for columns in vocabulary.columns[perturbed_terms].T
        )
        ivf_index = IvfIndex.of(vectors).calibrated(
            calibration_vectors, target_ids, config.cell_recall
        )

        item_sizes = np.diff(items.offsets)
        ngram_sizes = np.minimum(item_sizes, config.verbatim_words)
        ngram_starts = arrays.ranges(items.offsets[:-1], item_sizes - ngram_sizes + 1)
        ngram_query_ids = np.searchsorted(starts, ngram_starts, "right") - 1
        ngram_index = NGramIndex(
            items.words,
            ngram_starts,
            np.repeat(ngram_sizes, item_sizes - ngram_sizes + 1),
            ngram_query_ids,
        )
        return cls(
            config,
            vocabulary,
            projection,
            items.answered(config.closing_words),
            queries,
            ivf_index,
            ngram_index,
        )

    def leaks(self, texts: pa.Array) -> list[list[tuple]]:
        """Return, for each text, the strongest match for every item it leaks."""
        words, offsets = hash_words(texts)
        best_leaks: list[dict] = [{} for _ in range(len(texts))]
        for text_idx, query_id, first, stop, cosine in self._candidates(words, offsets):
            item_idx = self.probes.items[query_id]
            start = self.probes.stretch_starts[query_id]
            context = words[first:stop]
            window = self.items.words[
                start : start + self.probes.stretch_sizes[query_id]
            ]
            answer = self.items.answers[
                self.items.answer_offsets[item_idx] : self.items.answer_offsets[
                    item_idx + 1
                ]
            ]
            if match := self._verify(window, answer, context):
                leak = (item_id := self.items.ids[item_idx], *match, min(cosine, 1.0))
                best_leaks[text_idx][item_id] = max(
                    leak,
                    best_leaks[text_idx].get(item_id, leak),
                    key=lambda row: row[2:],
                )
        return [list(leaks.values()) for leaks in best_leaks]

    def _candidates(
        self, words: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[int, int, int, int, float]]:
        """Yield (text index, query index, context start, context stop, max cosine) for each candidate group.

        A group is up to four consecutive candidate passages that match the same item window.
        """
        positional_index = PositionalIndex(to_term_ids(words))
        answer_sizes = np.diff(self.items.answer_offsets)
        for passages in iter_passages(
            words, offsets, self.search.block_words, self.vocabulary
        ):
            chunk_ids = (passages.starts - offsets[passages.texts]) // (
                4 * self.search.block_words
            )
            for query_ids, rows in self._pairs(passages, words):
                order = np.lexsort((rows, self.probes.stretch_starts[query_ids]))
                query_ids, rows = query_ids[order], rows[order]
                run_ids = np.cumsum(np.diff(rows, prepend=0) > 1)
                bounds = arrays.find_group_offsets(
                    self.probes.stretch_starts[query_ids],
                    passages.texts[rows],
                    run_ids,
                    chunk_ids[rows],
                )
                first, last = rows[bounds[:-1]], rows[bounds[1:] - 1]
                max_cosines = np.maximum.reduceat(
                    self._cosines(passages, query_ids, rows), bounds[:-1]
                )
                text_indices, query_ids = passages.texts[first], query_ids[bounds[:-1]]
                margins = (
                    self.probes.stretch_sizes[query_ids]
                    + answer_sizes[self.probes.items[query_ids]]
                )
                first = np.maximum(
                    passages.starts[first] - margins, offsets[text_indices]
                )
                stop = np.minimum(
                    passages.starts[last] + 2 * self.search.block_words + margins,
                    offsets[text_indices + 1],
                )
                for batch in arrays.slice_by_size(margins, _WORDS_AT_ONCE):
                    is_candidate = self._may_leak(
                        positional_index, query_ids[batch], first[batch], stop[batch]
                    )
                    yield from zip(
                        *(
                            field[batch][is_candidate].tolist()
                            for field in (
                                text_indices,
                                query_ids,
                                first,
                                stop,
                                max_cosines,
                            )
                        )
                    )

    def _may_leak(
        self,
        words: PositionalIndex,
        query_ids: np.ndarray,
        first: np.ndarray,
        stop: np.ndarray,
    ) -> np.ndarray:
        """Return a mask of the word ranges that match their query, ignoring word order. It has no false negatives."""

        def lookup_terms(
            item_words: np.ndarray, starts: np.ndarray, sizes: np.ndarray
        ) -> tuple[np.ndarray, ...]:
            terms = to_term_ids(item_words[arrays.ranges(starts, sizes)])
            range_ids = np.repeat(np.arange(len(sizes)), sizes)
            return (
                terms,
                range_ids,
                words.within(terms, first[range_ids], stop[range_ids]),
            )

        config = self.search
        sizes = self.probes.stretch_sizes[query_ids]
        terms, range_ids, is_present = lookup_terms(
            self.items.words, self.probes.stretch_starts[query_ids], sizes
        )
        weights = self.vocabulary.weights.take(terms)
        overlap = (
            np.bincount(range_ids, weights * is_present)
            / np.bincount(range_ids, weights)
            + _ROUNDING
        )
        starts, ends = arrays.runs(is_present, arrays.sizes_to_offsets(sizes))
        verbatim_ids = range_ids[starts][
            ends - starts >= np.minimum(sizes[range_ids[starts]], config.verbatim_words)
        ]

        answer_starts, answer_ends = (
            self.items.answer_offsets[self.probes.items[query_ids] + shift]
            for shift in (0, 1)
        )
        _, range_ids, is_present = lookup_terms(
            self.items.answers,
            answer_starts,
            (answer_ends - answer_starts) * (overlap >= config.answer_overlap),
        )
        is_candidate = overlap >= config.answer_overlap
        is_candidate[range_ids[~is_present]] = False
        is_candidate[verbatim_ids] = True
        return is_candidate | (overlap >= config.paraphrase_overlap)

    def _pairs(
        self, passages: Passages, words: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield non-empty batches of (query, passage) pairs: first by cosine similarity, then by shared n-gram."""
        if not len(rows := np.flatnonzero(passages.scales)):
            return
        yield from self._near(passages)
        starts = passages.starts[rows]
        for query_ids, positions in self.runs.find(
            words, starts[0], starts[-1] + 2 * self.search.block_words
        ):
            if len(
                pair_keys := np.unique(
                    query_ids * len(rows)
                    + np.searchsorted(starts, positions, "right")
                    - 1
                )
            ):
                yield pair_keys // len(rows), rows[pair_keys % len(rows)]

    def _near(self, passages: Passages) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the pairs retrieved by latent cosine similarity and confirmed by the exact cosine.

        The latent cosine is an estimate, and an upper bound on the exact cosine prunes nearly all the pairs it
        retrieves: terms with a vocabulary column are summed, and stop words add at most the product of their two norms.
        """
        latent_vectors = passages.times(self.projection)
        vocabulary = self.vocabulary
        stop_norms = (
            vocabulary.stop_norms(passages.terms_in(np.arange(len(latent_vectors))))
            * passages.scales
        )
        for cell_query_ids, passage_rows in self.cells.meetings(latent_vectors):
            cell_queries = _QueryPassages(
                *(field[cell_query_ids] for field in self.probes)
            )
            retrieved = (
                cell_queries.vectors @ latent_vectors[passage_rows].T
                >= self.search.min_latent_cosine
            )
            term_scores = cell_queries.entries * vocabulary.weights.take(
                cell_queries.terms
            )
            query_ids, rows, partial_scores = passages.sharing(
                vocabulary.columns.take(cell_queries.terms),
                term_scores,
                passage_rows,
                retrieved,
            )
            upper_bounds = (
                partial_scores * passages.scales[rows]
                + cell_queries.stop_norms[query_ids] * stop_norms[rows]
            )
            is_candidate = upper_bounds + _ROUNDING >= self.search.min_cosine
            query_ids = cell_query_ids[query_ids[is_candidate]]
            rows = rows[is_candidate]
            if (
                is_similar := self._cosines(passages, query_ids, rows)
                >= self.search.min_cosine
            ).any():
                yield query_ids[is_similar], rows[is_similar]

    def _cosines(
        self, passages: Passages, query_ids: np.ndarray, rows: np.ndarray
    ) -> np.ndarray:
        """Compute each pair's exact TF-IDF cosine over all terms, independent of other items and the latent space."""
        cosines = passages.scales[rows]
        for start in range(0, len(rows), _PAIRS_AT_ONCE):
            batch = slice(start, start + _PAIRS_AT_ONCE)
            query_terms = np.ascontiguousarray(self.probes.terms[query_ids[batch]].T)
            counts = np.zeros(query_terms.shape, np.min_scalar_type(len(query_terms)))
            for terms in np.ascontiguousarray(passages.terms_in(rows[batch]).T):
                counts += (query_terms == terms).view(np.uint8)
            products = (
                self.probes.entries[query_ids[batch]].T
                * self.vocabulary.weights.take(query_terms)
                * counts
            )
            cosines[batch] *= products.sum(axis=0)
        return cosines

    def _verify(
        self, window: np.ndarray, answer: np.ndarray, context: np.ndarray
    ) -> tuple[str, float] | None:
        config = self.search
        ngram_size = min(self.search.verbatim_words, len(window))
        lcs_length = common_subsequence(window.tolist(), context.tolist())
        if lcs_length < min(config.min_words, ngram_size):
            return None
        weights = self.vocabulary.weights[to_term_ids(window)].astype(np.float64)
        overlap = (
            1.0
            if lcs_length == len(window)
            else weighted_lcs(window, weights / weights.sum(), context)
        )
        if has_common_ngram(window, context, ngram_size):
            return "verbatim", overlap
        if lcs_length < config.min_words:
            return None
        if overlap >= config.paraphrase_overlap:
            return "paraphrase", overlap
        if overlap >= config.answer_overlap and has_common_ngram(
            answer, context, len(answer)
        ):
            return "answer", overlap
        return None
