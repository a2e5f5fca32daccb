import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from clicktrail.llm.lexical_search import Bm25, LexicalIndex, build_query_block
from clicktrail.llm.max_score import Query, TopKCollector, score_upper_bounds
from clicktrail.llm.postings import Segment, TermCounts, TermPairs
from clicktrail.llm.queries import ranked_lexical_search
from clicktrail.llm.queries_sql import LEXICAL_SEARCH_SQL
from clicktrail.operators.counting import create_literal_df
from tests.comparison import sort_rows, rows_of
from tests.llm import brute_force
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    make_prose,
    with_conflicting_columns,
)


def queries(spark, rows):
    return create_literal_df(spark, list(rows), "item_id bigint, text string")


def make_zipf_texts(seed: int, count: int, min_words: int, max_words: int) -> list[str]:
    rng = random.Random(seed)
    vocabulary = [f"w{rank}" for rank in range(1, 400)]
    weights = [1 / rank for rank in range(1, 400)]
    return [
        " ".join(rng.choices(vocabulary, weights, k=rng.randint(min_words, max_words)))
        for _ in range(count)
    ]


def test_query_matches_reference_sql(spark, corpus_tables, stated):
    result = ranked_lexical_search(spark, corpus_tables)
    assert (result.columns, rows_of(result)) == stated(LEXICAL_SEARCH_SQL)
    assert [dtype for _, dtype in result.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
    ]


def test_bm25_score_matches_hand_computed_value(spark):
    """With N = 2 and L = 4, 'a' has IDF weight floor(1000 ln 2) = 693 and length norm m = 10 + 90 * 3 * 2 div 4 = 145."""
    queries_df = queries(spark, [(5, "A, a!")])
    result = LexicalIndex.build(
        documents(spark, {1: "a b a", 2: "b", 3: "?"}), queries_df
    ).search(queries_df)
    assert rows_of(result) == [(5, 1, 1, 693 * (2 * 10**9 // (2_000 + 8 * 145)))]


def test_persisted_multi_segment_index_answers_logged_and_unseen_queries_in_blocks(
    spark, output
):
    texts = make_zipf_texts(1, 900, 1, 80)
    rows = list(enumerate([*texts, *[texts[7]] * 450]))
    random.Random(2).shuffle(rows)
    query_texts = dict(enumerate([texts[7], *make_zipf_texts(3, 60, 1, 25)]))
    docs = documents(spark, rows).repartition(3)
    LexicalIndex.build(
        docs,
        queries(spark, query_texts.items()).where("item_id < 30"),
        output,
        segment_bytes=20_000,
    )
    assert (output / "segments").read_table().count() > 6
    for top_k, block_bytes in ((10, 8_000), (1, 1 << 20)):
        result = LexicalIndex(output).search(
            queries(spark, query_texts.items()), top_k, block_bytes
        )
        assert rows_of(result) == brute_force.top_k_matches(rows, query_texts, top_k)


def test_ranking_matches_brute_force_on_edge_case_documents_and_queries(spark):
    long_text = make_prose(1, 200_000)
    rows = [
        *enumerate(
            [*EDGE_CASE_TEXTS, None, "İ ΟΔΟΣ οδος", "x" * 5_000, long_text + " needle"]
        ),
        (3, EDGE_CASE_TEXTS[3]),
    ]
    query_texts = {
        **dict(
            enumerate(
                [
                    *EDGE_CASE_TEXTS,
                    None,
                    "οδος",
                    "X" * 5_000,
                    "needle",
                    long_text[:40_000],
                ]
            )
        ),
        None: "we",
    }
    queries_df = with_conflicting_columns(
        queries(spark, [*query_texts.items(), (3, EDGE_CASE_TEXTS[3])]),
        "term",
        "weight",
        "score",
    )
    docs = with_conflicting_columns(
        documents(spark, [*rows, (None, "we needle")]), "term", "df", "rank"
    )
    assert rows_of(
        LexicalIndex.build(docs, queries_df).search(queries_df)
    ) == sort_rows(brute_force.top_k_matches(rows, query_texts))


def test_indexes_batch_exceeding_segment_document_limit(spark):
    docs = spark.range(70_000, numPartitions=1).selectExpr(
        "id AS doc_id", "if(id > 69996, 'a', 'b') AS text"
    )
    queries_df = queries(spark, [(1, "a")])
    conf_key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    spark.conf.set(conf_key, 100_000)
    try:
        index = LexicalIndex.build(docs, queries_df)
    finally:
        spark.conf.unset(conf_key)
    assert rows_of(index.search(queries_df), "doc_id") == [
        (69_997,),
        (69_998,),
        (69_999,),
    ]


def test_empty_inputs_return_no_matches_and_incomplete_index_raises(spark, output):
    queries_df = queries(spark, [(1, "a b")])
    empty_queries_df = queries(spark, [])
    assert (
        LexicalIndex.build(documents(spark, {}), queries_df)
        .search(queries_df)
        .isEmpty()
    )
    assert (
        LexicalIndex.build(documents(spark, {1: "a", 2: "c"}), empty_queries_df)
        .search(empty_queries_df)
        .isEmpty()
    )
    with pytest.raises(FileNotFoundError):
        LexicalIndex(output).search(queries_df)


@given(
    st.lists(
        st.lists(st.integers(0, 9), min_size=5, max_size=5), min_size=1, max_size=8
    )
)
def test_score_upper_bounds_hold_for_every_document_and_never_exceed_summed_term_maxima(
    impacts,
):
    impacts = np.array(impacts)
    term_maxima = impacts.max(axis=0).tolist()
    pair_maxima = [
        (
            max((row[a] + row[b] for row in impacts if row[a] and row[b]), default=0),
            a,
            b,
        )
        for a, b in combinations(range(5), 2)
    ]
    bounds = score_upper_bounds(term_maxima, pair_maxima)
    assert bounds == sorted(bounds) and (impacts.cumsum(axis=1) <= bounds[1:]).all()
    assert (np.cumsum(term_maxima) >= bounds[1:]).all()


def test_pair_postings_are_intersections_and_reduce_reads_without_changing_results():
    texts = make_zipf_texts(4, 4_000, 5, 60)
    query_terms = [set(text.split()) for text in make_zipf_texts(5, 40, 8, 20)]
    doc_terms = [set(text.split()) for text in texts]
    weights = {
        term: int(1000 * np.log(4_000 / sum(term in words for words in doc_terms)))
        for term in set().union(*query_terms)
    }
    terms = sorted(weights, key=lambda term: (weights[term], term))
    query_term_ids = [sorted(map(terms.index, query)) for query in query_terms]
    pair_term_ids = np.array(
        sorted({pair for query in query_term_ids for pair in zip(query, query[1:])})
    )
    pairs = TermPairs(
        pa.array(terms, pa.binary()),
        np.array([weights[term] for term in terms]),
        pair_term_ids,
    )

    def build_segment(start: int) -> Segment:
        term_counts = TermCounts.of(pa.array(texts[start : start + 500]))
        segment = Segment.of(
            np.arange(start, start + 500),
            term_counts,
            Bm25().impacts(term_counts, 4_000, 130_000),
            pairs,
        )
        return Segment.from_row(segment.to_row())

    segments = [build_segment(start) for start in range(0, 4_000, 500)]
    posting_lists = np.split(
        segments[0].pair_docs, np.cumsum(segments[0].pair_sizes)[:-1]
    )
    for (a, b), postings in zip(pair_term_ids, posting_lists, strict=True):
        assert sorted(postings) == [
            doc
            for doc, words in enumerate(doc_terms[:500])
            if {terms[a], terms[b]} <= words
        ]

    rows = [
        (item_id, term, weights[term])
        for item_id, query in enumerate(query_terms)
        for term in query
    ]
    _, block = build_query_block(
        pa.table(list(zip(*rows)), ["item_id", "term", "weight"]), pairs
    )
    with_pairs = TopKCollector(block, 10)
    without_pairs = TopKCollector(
        block._replace(queries=[Query(q.terms, []) for q in block.queries]), 10
    )
    for segment in segments:
        with_pairs.add(segment)
        without_pairs.add(segment)
    np.testing.assert_array_equal(
        [with_pairs.ids, with_pairs.scores], [without_pairs.ids, without_pairs.scores]
    )
    total_postings = sum(
        len(query & words) for query in query_terms for words in doc_terms
    )
    assert with_pairs.postings_read < without_pairs.postings_read < total_postings
