"""Ranked lexical search: exact top-k retrieval from a persisted BM25 index, using MaxScore with term-pair bounds.

The index is partitioned by document. Building it scans the texts twice, to count terms and to write segments, and
shuffles only the counts. A frequent term's posting list is therefore spread across all segments, and a search shuffles
only each task's top-k documents.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import reduce
from itertools import pairwise
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    col,
    desc,
    explode,
    expr,
    lit,
    regexp_extract_all,
    translate,
)

from clicktrail.llm import arrays
from clicktrail.llm.frames import (
    quoted_col,
    configure_arrow_kernels,
    release_buffers,
    checkpoint_table,
    valid_utf8_text,
)
from clicktrail.llm.max_score import Query, QueryBlock, TopKCollector
from clicktrail.llm.postings import (
    MAX_DOCUMENTS,
    SEGMENT_SCHEMA,
    Segment,
    TermCounts,
    TermPairs,
)
from clicktrail.operators.counting import top_n_per_group
from clicktrail.sources.storage import Location, scratch

SEGMENT_BYTES = 12_000_000
QUERY_BLOCK_BYTES = 8 << 20
MAX_PAIRS = 20_000

# Longer terms are excluded from pairs to bound the size of the pair table. They are still searchable.
_MAX_PAIRED_TERM_LENGTH = 64

_TERM_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_METADATA_FILE = "index.json"
_FAN_IN = 512

# Keep files small: a reader loads all rows of a file at once, and each row is a whole segment.
_SEGMENT_WRITE_OPTIONS = {
    "maxRecordsPerFile": 4,
    "compression": "zstd",
    "parquet.enable.dictionary": False,
}


@dataclass(frozen=True)
class Bm25:
    """Fixed-point BM25, so that scores and ties are exact. k1 is given in tenths and b in hundredths."""

    k1_tenths: int = 8
    b_percent: int = 90

    def __post_init__(self) -> None:
        if self.k1_tenths < 0 or not 0 <= self.b_percent <= 100:
            raise ValueError(
                "k1 cannot be negative, and b lies between 0 and 100 hundredths"
            )

    @staticmethod
    def weight(n_documents: int) -> str:
        """Return a SQL expression for a term's IDF in thousandths, based on the document frequency column `df`."""
        return f"floor(1000 * ln({2 * n_documents + 2}D / (2 * df + 1)))"

    def impacts(
        self, term_counts: TermCounts, n_documents: int, n_terms: int
    ) -> np.ndarray:
        """Return each posting's saturated term frequency, in millionths."""
        relative_lengths = [
            self.b_percent * length * n_documents // n_terms
            for length in term_counts.lengths.tolist()
        ]
        length_norms = self.k1_tenths * (
            100 - self.b_percent + np.array(relative_lengths, np.int64)
        )
        return (
            1_000_000_000
            * term_counts.counts
            // (1000 * term_counts.counts + length_norms[term_counts.docs])
        )


@dataclass(frozen=True)
class LexicalIndex:
    """A reusable search index, stored as a folder with the tables `lexicon`, `pairs` and `segments`."""

    folder: Location

    @classmethod
    def build(
        cls,
        docs: DataFrame,
        query_log: DataFrame,
        folder: Location | None = None,
        scoring: Bm25 = Bm25(),
        *,
        id_column: str = "doc_id",
        text_column: str = "text",
        max_pairs: int = MAX_PAIRS,
        segment_bytes: int = SEGMENT_BYTES,
    ) -> LexicalIndex:
        """Index all documents into a new `folder`, or into scratch storage that lasts until the application ends.

        `query_log` holds representative queries with the schema that `search` expects. Terms that are adjacent when a
        query is sorted by weight form a pair, and the `max_pairs` most frequent pairs get a posting list. Pairs speed
        up searches without affecting results.

        IDs are integers. Rows with a null ID could not be identified in results, so they are neither indexed nor
        counted; the same goes for texts that are null or have no terms. Duplicate rows are separate documents, long
        texts are not truncated, and other columns are ignored. Empty input produces an index that matches nothing.
        """
        spark = docs.sparkSession
        configure_arrow_kernels(spark)
        folder = folder or scratch(spark)
        texts = docs.select(
            quoted_col(id_column).cast("bigint").alias("doc_id"),
            valid_utf8_text(text_column).alias("text"),
        )
        texts = texts.where("doc_id IS NOT NULL")

        def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for _, term_counts in _iter_segment_term_counts(batches, segment_bytes):
                # Terms never contain a space, so these sentinel rows can carry the document count and total length.
                terms = pa.concat_arrays(
                    [term_counts.terms, pa.array([b" documents", b" terms"])]
                ).cast(pa.string())
                totals = (
                    np.count_nonzero(term_counts.lengths),
                    term_counts.lengths.sum(),
                )
                yield pa.record_batch(
                    {"term": terms, "df": np.append(term_counts.sizes, totals)}
                )

        doc_freqs = (
            texts.mapInArrow(count_terms, "term string, df bigint")
            .groupBy("term")
            .agg(expr("sum(df) AS df"))
        )
        doc_freqs = checkpoint_table(doc_freqs)
        totals = dict(doc_freqs.where("term IN (' documents', ' terms')").collect())
        n_documents = totals.get(" documents", 0)
        n_terms = totals.get(" terms", 0)
        lexicon = (folder / "lexicon").write_table(
            doc_freqs.where("NOT startswith(term, ' ')").selectExpr(
                "*", f"{scoring.weight(n_documents)} AS weight"
            )
        )
        pairs = (folder / "pairs").write_table(
            _most_frequent_pairs(_extract_query_terms(query_log), lexicon, max_pairs)
        )
        broadcast_pairs = spark.sparkContext.broadcast(_load_term_pairs(pairs))

        def build_segments(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for doc_ids, term_counts in _iter_segment_term_counts(
                batches, segment_bytes
            ):
                impacts = scoring.impacts(term_counts, n_documents, n_terms)
                yield Segment.of(
                    doc_ids, term_counts, impacts, broadcast_pairs.value
                ).to_row()

        segments = texts.mapInArrow(build_segments, SEGMENT_SCHEMA)
        segments.write.options(**_SEGMENT_WRITE_OPTIONS).parquet(
            (folder / "segments").path
        )
        broadcast_pairs.destroy()
        (folder / _METADATA_FILE).write_json(
            {"n_documents": n_documents, "n_terms": n_terms, **asdict(scoring)}
        )
        return cls(folder)

    def search(
        self, queries: DataFrame, depth: int = 10, block_bytes: int = QUERY_BLOCK_BYTES
    ) -> DataFrame:
        """Return each query's top `depth` documents with a positive score, as `item_id`, `rank`, `doc_id` and `score`.

        `queries` has an integer `item_id` and a `text`; other columns are ignored. Terms are deduplicated per query.
        Rows with the same ID, including null, form one query, and a query with no indexed terms returns no rows. Ties
        are broken by ascending `doc_id`. Queries are broadcast in blocks of about `block_bytes`, one block at a time.
        """
        if depth < 1:
            raise ValueError("a search returns one document per query at least")
        if not (self.folder / _METADATA_FILE).exists():
            raise FileNotFoundError(f"a complete index in {self.folder.path}")
        configure_arrow_kernels(queries.sparkSession)
        terms = checkpoint_table(
            _with_term_weights(
                _extract_query_terms(queries), (self.folder / "lexicon").read_table()
            )
        )
        total_bytes = terms.selectExpr("sum(24 + octet_length(term))").first()[0] or 0
        n_blocks = math.ceil(total_bytes / block_bytes)
        pairs = _load_term_pairs((self.folder / "pairs").read_table())

        results = [terms.limit(0).selectExpr("item_id", "0L AS doc_id", "0L AS score")]
        for block in range(n_blocks):
            results.append(
                self._search_block(
                    terms.where(f"pmod(xxhash64(item_id), {n_blocks}) = {block}"),
                    pairs,
                    depth,
                )
            )
        ranked = top_n_per_group(
            reduce(DataFrame.union, results), ["item_id"], "score DESC, doc_id", depth
        )
        return ranked.selectExpr("item_id", "int(place) AS rank", "doc_id", "score")

    def _search_block(
        self, terms: DataFrame, pairs: TermPairs, depth: int
    ) -> DataFrame:
        """Return the top documents per query and task group, checkpointed so that the broadcast can be destroyed."""
        broadcast_block = self.folder.spark.sparkContext.broadcast(
            build_query_block(terms.toArrow(), pairs)
        )

        def search_segments(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            item_ids, block = broadcast_block.value
            collector = TopKCollector(block, depth)
            for batch in batches:
                for row in range(len(batch)):
                    collector.add(Segment.from_row(batch[row : row + 1]))
            if len(
                query_indices := np.repeat(
                    np.arange(len(item_ids)), list(map(len, collector.ids))
                )
            ):
                yield pa.record_batch(
                    {
                        "item_id": item_ids.take(query_indices),
                        "doc_id": np.concatenate(collector.ids),
                        "score": np.concatenate(collector.scores),
                        "branch": np.full(
                            len(query_indices),
                            TaskContext.get().partitionId() // _FAN_IN,
                        ),
                    }
                )

        segments = self.folder.spark.read.schema(SEGMENT_SCHEMA).parquet(
            (self.folder / "segments").pattern
        )
        hits = segments.mapInArrow(
            search_segments,
            "item_id bigint, doc_id bigint, score bigint, branch bigint",
        )
        top_hits = checkpoint_table(
            top_n_per_group(
                hits, ["item_id", "branch"], "score DESC, doc_id", depth
            ).drop("branch", "place")
        )
        broadcast_block.destroy()
        return top_hits


def _iter_segment_term_counts(
    batches: Iterator[pa.RecordBatch], segment_bytes: int
) -> Iterator[tuple[np.ndarray, TermCounts]]:
    """Yield the document IDs and term counts of each segment that has terms. A text never spans segments."""
    for batch in batches:
        sizes = np.diff(arrays.to_byte_buffer(batch["text"])[1]).clip(
            math.ceil(segment_bytes / MAX_DOCUMENTS)
        )
        for segment_slice in arrays.slice_by_size(sizes, segment_bytes):
            term_counts = TermCounts.of(batch["text"][segment_slice])
            if len(term_counts.terms):
                yield batch["doc_id"][segment_slice].to_numpy(), term_counts
        release_buffers()


def _extract_query_terms(queries: DataFrame) -> DataFrame:
    lowercased = translate(valid_utf8_text("text"), ascii_uppercase, ascii_lowercase)
    terms = array_distinct(regexp_extract_all(lowercased, lit(_TERM_PATTERN), 0))
    return queries.select(
        col("item_id").cast("bigint"), explode(terms).alias("term")
    ).distinct()


def _with_term_weights(terms: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Join query terms to their lexicon weights, dropping terms that cannot contribute to a score."""
    return terms.join(lexicon.where("weight > 0"), "term").select(
        "item_id", "term", "weight"
    )


def _most_frequent_pairs(
    terms: DataFrame, lexicon: DataFrame, max_pairs: int
) -> DataFrame:
    window = "OVER (PARTITION BY item_id ORDER BY weight, term)"
    adjacent_pairs = _with_term_weights(
        terms.where(f"octet_length(term) <= {_MAX_PAIRED_TERM_LENGTH}"), lexicon
    ).selectExpr(
        f"array(term, lead(term) {window}) AS terms",
        f"array(weight, lead(weight) {window}) AS weights",
    )
    pair_counts = (
        adjacent_pairs.where("terms[1] IS NOT NULL").groupBy("terms", "weights").count()
    )
    return (
        pair_counts.orderBy(desc("count"), "weights", "terms")
        .limit(max_pairs)
        .drop("count")
    )


def _load_term_pairs(pairs: DataFrame) -> TermPairs:
    """Collect the stored term pairs to the driver, numbering them in sorted term order."""
    sorted_pairs = sorted(
        zip(
            *(
                values.to_pylist()
                for values in pairs.select("terms", "weights").toArrow().columns
            )
        )
    )
    weights = {
        term: weight
        for terms, pair_weights in sorted_pairs
        for term, weight in zip(terms, pair_weights)
    }
    term_to_index = {term: index for index, term in enumerate(weights)}
    term_indices = np.array(
        [[term_to_index[term] for term in terms] for terms, _ in sorted_pairs], np.int64
    ).reshape(-1, 2)
    return TermPairs(
        pa.array(list(weights), pa.binary()),
        np.array(list(weights.values()), np.int64),
        term_indices,
    )


def build_query_block(terms: pa.Table, pairs: TermPairs) -> tuple[pa.Array, QueryBlock]:
    """Return the query IDs and a block of queries with their pairs, from a table of `item_id`, `term` and `weight`."""
    terms = terms.sort_by(
        [(name, "ascending") for name in ("item_id", "weight", "term")]
    )
    encoded_items = (
        terms["item_id"].combine_chunks().dictionary_encode(null_encoding="encode")
    )
    encoded_terms = terms["term"].combine_chunks().cast(pa.binary()).dictionary_encode()
    term_ids = encoded_terms.indices.to_numpy()
    weights = np.zeros(len(encoded_terms.dictionary), np.int64)
    weights[term_ids] = terms["weight"].to_numpy()

    term_to_id = {
        term: term_id
        for term_id, term in enumerate(encoded_terms.dictionary.to_pylist())
    }
    pairs_by_term = defaultdict(list)
    pair_term_ids = [term_to_id.get(term) for term in pairs.terms.to_pylist()]
    for pair_id, (low_weight_index, high_weight_index) in enumerate(
        pairs.ends.tolist()
    ):
        pairs_by_term[pair_term_ids[low_weight_index]].append(
            (pair_id, pair_term_ids[high_weight_index])
        )

    def build_query(query_terms: list[int]) -> Query:
        positions = {term: position for position, term in enumerate(query_terms)}
        candidate_pairs = (
            (pair_id, positions[term], positions.get(other))
            for term in query_terms
            for pair_id, other in pairs_by_term.get(term, ())
        )
        return Query(
            query_terms, [entry for entry in candidate_pairs if entry[2] is not None]
        )

    query_offsets = arrays.find_group_offsets(encoded_items.indices.to_numpy()).tolist()
    queries = [
        build_query(term_ids[start:stop].tolist())
        for start, stop in pairwise(query_offsets)
    ]
    return encoded_items.dictionary, QueryBlock(
        encoded_terms.dictionary, weights, queries
    )
