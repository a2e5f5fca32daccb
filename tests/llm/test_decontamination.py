"""Tests for benchmark decontamination. All benchmark items and answers here are synthetic."""

import math
import random
import re
from collections import Counter
from dataclasses import replace
from unittest import mock

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from clicktrail.llm import decontamination, latent_space
from clicktrail.llm.decontamination import (
    LeakSearchConfig,
    contamination_report,
    drop_contaminated,
    find_leaks,
)
from clicktrail.llm.frames import checkpoint_table
from clicktrail.llm.queries import benchmark_decontamination
from clicktrail.llm.word_overlap import (
    PositionalIndex,
    common_subsequence,
    weighted_lcs,
)
from clicktrail.operators.counting import create_literal_df
from clicktrail.sources.tables import table_path
from tests.comparison import rows_of
from tests.llm import brute_force
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    documents,
    replace_words,
    make_prose,
    with_conflicting_columns,
    words,
)


def make_benchmark(spark, items):
    return create_literal_df(
        spark, list(items), "item_id bigint, text string, answer string"
    )


def embed_in_prose(passage, seed):
    return (
        f"{make_prose(seed, 40 + seed % 16)} {passage} {make_prose(-seed - 9_000, 60)}"
    )


@given(
    st.lists(st.integers(0, 4), max_size=90), st.lists(st.integers(0, 5), max_size=90)
)
def test_lcs_and_weighted_lcs_match_brute_force(left, right):
    assert common_subsequence(left, right) == brute_force.common_subsequence(
        left, right
    )
    weights = [1.0 + word**2 for word in left]
    lcs_weight = weighted_lcs(*map(np.array, (left, weights, right)))
    assert lcs_weight == brute_force.heaviest_subsequence(left, weights, right)


@given(st.lists(st.integers(0, 3), max_size=12))
def test_positional_index_range_lookup_matches_linear_scan(terms):
    lookups = [
        (term, low, high)
        for term in range(5)
        for high in range(len(terms) + 1)
        for low in range(high + 1)
    ]
    actual = PositionalIndex(np.array(terms, np.int32)).within(*np.array(lookups).T)
    assert actual.tolist() == [term in terms[low:high] for term, low, high in lookups]


def test_hash_words_ignores_case_and_punctuation_and_splits_ideographs():
    hashes, offsets = latent_space.hash_words(
        pa.array(["“École”,\xa0NO.5 — 漢字。", "école no 5 漢 字"])
    )
    assert offsets.tolist() == [0, 5, 10] and hashes[:5].tolist() == hashes[5:].tolist()


def test_distributed_svd_matches_top_singular_values_of_dense_matrix(spark):
    topics = ["ab cd".split(), "ef gh".split(), "ij kl".split()]
    corpus = [make_prose(seed, 40, topics[seed % 3]) for seed in range(30)]
    items = [make_prose(seed, 16, topics[seed % 3]) for seed in range(100, 109)]
    texts = documents(spark, enumerate(corpus)).select("text").repartition(3)
    hashes, offsets = latent_space.hash_words(pa.array(items))
    vocabulary = latent_space.Vocabulary.of(
        latent_space.to_term_ids(hashes), latent_space.compute_idf(texts)
    )
    benchmark = list(latent_space.iter_passages(hashes, offsets, 8, vocabulary))
    basis = latent_space.fit_latent_basis(
        texts, 8, lambda: benchmark, vocabulary, rank=3, passes=4
    )

    hashes, _ = latent_space.hash_words(pa.array(items + corpus))
    columns = dict(
        zip(
            " ".join(items + corpus).split(),
            vocabulary.columns[latent_space.to_term_ids(hashes)],
        )
    )
    doc_freq = Counter(word for text in corpus for word in set(text.split()))

    def build_tfidf_matrix(passages):
        rows = np.zeros((len(passages), len(basis)))
        for row, passage in zip(rows, passages):
            tfidf = {
                word: n * (1 + np.log(31 / (1 + doc_freq[word])))
                for word, n in Counter(passage).items()
            }
            for word in tfidf:
                row[columns[word]] = tfidf[word] / np.linalg.norm(list(tfidf.values()))
        return rows / np.sqrt(len(passages))

    windows = [
        text.split()[start : start + 16] for text in corpus for start in range(0, 32, 8)
    ]
    dense = np.vstack(
        [
            build_tfidf_matrix(windows),
            build_tfidf_matrix([item.split() for item in items]),
        ]
    )
    np.testing.assert_allclose(
        np.linalg.norm(dense @ basis, axis=0), np.linalg.svdvals(dense)[:3], rtol=0.01
    )


def test_query_flags_exactly_the_documents_containing_a_benchmark_item(
    spark, corpus_tables, corpus_texts
):
    def normalize(text):
        return " ".join(re.findall(r"\w+", text.lower()))

    items = [
        normalize(text)
        for text in pq.read_table(table_path(corpus_tables, "benchmark"))[
            "text"
        ].to_pylist()
    ]
    expected = [
        (doc_id, any(item in normalize(text) for item in items))
        for doc_id, text in sorted(corpus_texts.items())
    ]
    assert (
        rows_of(
            benchmark_decontamination(spark, corpus_tables), "doc_id", "contaminated"
        )
        == expected
    )
    assert any(is_contaminated for _, is_contaminated in expected)


def test_detects_each_evidence_type_and_ignores_near_misses(spark):
    item = make_prose(1, 40)
    long_item = make_prose(2, 400)
    answer = "forty two"
    half_replaced = replace_words(item, range(0, 40, 2), "h")
    passages = {
        1: item.upper().replace(" ", ", "),
        2: " ".join(item.split()[10:26]),
        3: " ".join(long_item.split()[200:240]),
        4: replace_words(item, range(0, 40, 4), "p"),
        5: f"{half_replaced} {answer}",
        6: half_replaced,
        7: " ".join(reversed(item.split())),
        8: " ".join(item.split()[:8]) + f" {answer}",
        9: "too short to tell",
    }
    docs = documents(
        spark,
        {
            doc_id: embed_in_prose(passage, 100 + doc_id)
            for doc_id, passage in passages.items()
        },
    )
    benchmark = make_benchmark(
        spark,
        [(10, item, answer), (20, long_item, None), (30, "too short to tell", None)],
    )
    assert rows_of(
        find_leaks(docs, benchmark, answer_column="answer"),
        "doc_id",
        "item_id",
        "evidence",
    ) == [
        (1, 10, "verbatim"),
        (2, 10, "verbatim"),
        (3, 20, "verbatim"),
        (4, 10, "paraphrase"),
        (5, 10, "answer"),
        (9, 30, "verbatim"),
    ]


def test_short_item_requires_full_verbatim_match(spark):
    items = {
        size: " ".join(f"w{size}n{pos}" for pos in range(size)) for size in range(1, 13)
    }
    passages = items | {
        20: replace_words(items[9], [4], "p"),
        21: items[9].replace(" ", " and ", 1),
        22: items[9][5:],
    }
    docs = documents(
        spark,
        {
            doc_id: embed_in_prose(passage, doc_id)
            for doc_id, passage in passages.items()
        },
    )
    leaks = find_leaks(docs, make_benchmark(spark, items.items()))
    assert rows_of(leaks, "doc_id", "item_id", "evidence") == [
        (size, size, "verbatim") for size in items
    ]


def test_supports_single_word_benchmark(spark):
    leaks = find_leaks(
        documents(spark, {1: "a", 2: "b"}), make_benchmark(spark, [(1, "a")])
    )
    assert rows_of(leaks, "doc_id", "evidence") == [(1, "verbatim")]


def test_recall_holds_with_more_items_than_dimensions_and_multiple_index_blocks(spark):
    items = {
        item_id: make_prose(item_id, 14 + item_id % 46) for item_id in range(1, 1_201)
    }
    leaked = {
        item_id: replace_words(item, range(2, 60, 5) if item_id % 2 else (), "p")
        for item_id, item in items.items()
        if item_id % 3
    }
    texts = {
        item_id: embed_in_prose(leaked.get(item_id, ""), 2_000 + item_id)
        for item_id in items
    }
    leaks = find_leaks(
        documents(spark, texts),
        make_benchmark(spark, items.items()),
        LeakSearchConfig(index_bytes=150_000),
    )
    actual = set(rows_of(leaks, "doc_id", "item_id"))
    expected = {(item_id, item_id) for item_id in leaked}
    assert {pair for pair in expected if pair[0] % 2 == 0} <= actual <= expected
    assert len(actual) >= 0.99 * len(leaked)


def test_common_words_count_as_leak_only_in_verbatim_run(spark):
    common_words = [f"common{pos}" for pos in range(26)]
    item = " ".join(
        [
            *common_words[:13],
            *(f"rare{pos} {word}" for pos, word in enumerate(common_words[13:])),
        ]
    )
    passages = {
        1: " ".join(common_words[:13]),
        2: replace_words(item, [6, *range(13, 39, 2)], "p"),
        3: " ".join([*common_words[9:], "forty two"]),
        4: " ".join(common_words[9:]),
    }
    passages |= {doc_id: " ".join(reversed(common_words)) for doc_id in range(5, 300)}
    docs = documents(
        spark,
        {
            doc_id: embed_in_prose(passage, doc_id)
            for doc_id, passage in passages.items()
        },
    )
    leaks = find_leaks(
        docs, make_benchmark(spark, [(1, item, "forty two")]), answer_column="answer"
    )
    actual = rows_of(leaks, "doc_id", "evidence", "cosine")
    assert [row[:2] for row in actual] == [(1, "verbatim")]
    assert all(0 < cosine < LeakSearchConfig().min_cosine for *_, cosine in actual)


def test_retrieval_recalls_brute_force_leaks_and_is_required_for_non_verbatim_matches(
    spark,
):
    rng = random.Random(0)
    items = {item_id: words(item_id, rng.randint(10, 64)) for item_id in range(300)}
    texts = {}
    for item_id, item in items.items():
        keep_rate, max_gap = rng.uniform(0.4, 1), rng.randint(0, 6)
        sampled_words = [
            word
            for pos, word in enumerate(item)
            if pos < len(item) - 4 and rng.random() < keep_rate
        ]
        gapped_words = [
            token
            for word in sampled_words
            for token in (word, *["gap"] * rng.randint(0, max_gap))
        ]
        prefix, suffix = (
            ["pad"] * rng.choice([0, rng.randint(1, 90)]) for _ in range(2)
        )
        texts[item_id] = prefix + gapped_words + item[-4:] * (item_id % 2) + suffix

    doc_freq = Counter(word for text in texts.values() for word in set(text))

    def classify_evidence(item, context):
        def contains(ngram):
            return f" {' '.join(ngram)} " in f" {' '.join(context)} "

        if any(
            contains(item[start : start + 13])
            for start in range(max(len(item) - 12, 1))
        ):
            return "quoted"
        weights = [1 + math.log(301 / (1 + doc_freq[word])) for word in item]
        min_overlap = 0.4 if contains(item[-4:]) else 0.6
        shared_words = [word for word in context if word in item]
        meets_threshold = brute_force.heaviest_subsequence(
            item, weights, shared_words
        ) >= min_overlap * sum(weights)
        return (
            "reworded"
            if meets_threshold and common_subsequence(item, shared_words) >= 10
            else None
        )

    def find_expected_leaks(width, *evidence_types):
        return {
            (item_id, item_id)
            for item_id, item in items.items()
            for start in range(0, max(len(texts[item_id]) - 16, 1), 16)
            if classify_evidence(
                item,
                texts[item_id][
                    max(start - len(item) - 4, 0) : start + width + len(item) + 4
                ],
            )
            in evidence_types
        }

    docs = documents(spark, {doc_id: " ".join(text) for doc_id, text in texts.items()})
    benchmark = make_benchmark(
        spark, [(item_id, " ".join(item)) for item_id, item in items.items()]
    )
    with_retrieval, without_retrieval = (
        set(rows_of(find_leaks(docs, benchmark, config), "doc_id", "item_id"))
        for config in (LeakSearchConfig(), LeakSearchConfig(min_latent_cosine=1e9))
    )
    reworded = find_expected_leaks(32, "reworded") - (
        quoted := find_expected_leaks(32, "quoted")
    )
    assert (
        without_retrieval
        == quoted
        <= with_retrieval
        <= find_expected_leaks(80, "quoted", "reworded")
    )
    assert len(reworded) > 100 and len(with_retrieval & reworded) >= 0.9 * len(reworded)


@pytest.mark.parametrize("max_columns", [latent_space.MAX_COLUMNS, 300])
def test_cosine_bound_pruning_matches_exhaustive_comparison(monkeypatch, max_columns):
    monkeypatch.setattr(latent_space, "CORPUS_COLUMNS", 200)
    monkeypatch.setattr(latent_space, "MAX_COLUMNS", max_columns)
    rng = np.random.default_rng(0)
    corpus, items = (
        [" ".join(f"w{n % 900}" for n in rng.zipf(1.1, size)) for _ in range(150)]
        for size in (70, 30)
    )
    hashes, offsets = latent_space.hash_words(pa.array(corpus))
    counts = np.bincount(latent_space.to_term_ids(hashes), minlength=latent_space.TERMS)
    benchmark_items = decontamination._BenchmarkItems.of(
        pa.table({"item_id": range(150), "text": items, "answer": [""] * 150})
    )
    weights = (1 + np.log((1 + len(hashes)) / (1 + counts))).astype(np.float32)
    vocabulary = latent_space.Vocabulary.of(
        latent_space.to_term_ids(benchmark_items.words), weights
    )
    basis = np.linalg.qr(
        rng.standard_normal((len(vocabulary.column_weights), 24))
    ).Q.astype(np.float32)
    index = decontamination._BenchmarkIndex.build(
        benchmark_items,
        vocabulary,
        basis * vocabulary.column_weights,
        LeakSearchConfig(),
    )
    (passages,) = latent_space.iter_passages(hashes, offsets, 16, vocabulary)

    probes, rows = np.nonzero(
        index.probes.vectors @ passages.times(index.projection).T >= 0.1
    )
    probe_cols = vocabulary.columns[index.probes.terms[probes]]
    passage_cols = vocabulary.columns[passages.terms_in(rows)]
    shared_counts = (
        (probe_cols[:, :, None] == passage_cols[:, None]) & (probe_cols[:, :, None] > 0)
    ).sum(axis=(1, 2))
    is_near = (shared_counts >= 2) & (index._cosines(passages, probes, rows) >= 0.2)
    actual = {pair for batch in index._near(passages) for pair in zip(*batch)}
    assert actual == set(zip(probes[is_near], rows[is_near]))
    assert len(vocabulary.stop_terms) and 100 < len(actual) < (shared_counts >= 2).sum()


@pytest.fixture(scope="module")
def topical(spark):
    """Return an index of 4,000 items across 20 topics, and 600 texts that each reword one item to a varying degree."""
    rng = random.Random(3)
    topics = [
        [f"{syllable}{topic}" for syllable in SYLLABLES[:6]] for topic in range(20)
    ]
    items = {
        item_id: make_prose(item_id, rng.randint(8, 32), topics[item_id % 20])
        for item_id in range(4_000)
    }
    texts = {}
    for item_id in range(600):
        size = len(items[item_id].split())
        reworded = replace_words(
            items[item_id],
            rng.sample(range(size - 4), rng.randint(0, (size - 4) * 2 // 3)),
            "p",
        )
        texts[item_id] = (
            f"{make_prose(-item_id - 5_000, 30 + item_id % 16, topics[item_id % 20])} {reworded} {make_prose(1, 20)}"
        )
    with mock.patch.object(
        decontamination, "_search", wraps=decontamination._search
    ) as search_spy:
        find_leaks(documents(spark, texts), make_benchmark(spark, items.items()))
    return search_spy.call_args.args[1], pa.array(texts.values())


def test_ivf_probing_recalls_paraphrases_found_by_exhaustive_search(topical):
    def find_paraphrases(search_index):
        leaks_by_text = enumerate(search_index.leaks(texts))
        return {
            (text, item)
            for text, leaks in leaks_by_text
            for item, evidence, *_ in leaks
            if evidence != "verbatim"
        }

    index, texts = topical
    exhaustive = find_paraphrases(
        replace(index, cells=replace(index.cells, visits=len(index.cells.centres)))
    )
    assert index.cells.visits <= len(index.cells.centres) / 2 and len(exhaustive) > 150
    assert (approximate := find_paraphrases(index)) <= exhaustive and len(
        approximate
    ) >= 0.95 * len(exhaustive)


def test_bag_of_words_prefilter_reduces_comparisons_without_losing_leaks(topical):
    index, texts = topical
    with mock.patch.object(
        decontamination, "common_subsequence", wraps=common_subsequence
    ) as lcs_spy:
        prefiltered_leaks = index.leaks(texts)
        prefiltered_calls = lcs_spy.call_count
        with mock.patch.object(
            type(index), "_may_leak", lambda _, words, probes, *ranges: probes >= 0
        ):
            assert index.leaks(texts) == prefiltered_leaks
    assert {leak[1] for leaks in prefiltered_leaks for leak in leaks} == {
        "verbatim",
        "paraphrase",
        "answer",
    }
    assert prefiltered_calls < (lcs_spy.call_count - prefiltered_calls) / 2


def test_handles_edge_case_rows_ties_and_conflicting_columns(spark):
    item = " ".join(words(1, 20))
    rows = [
        (None, item),
        (1, item),
        (1, item),
        (2, f"{make_prose(2, 200_000)} {item}"),
        (3, None),
    ]
    docs = with_conflicting_columns(
        documents(spark, [*rows, *((4, text) for text in EDGE_CASE_TEXTS)]),
        "leaks",
        "item_id",
    )
    leaks = checkpoint_table(
        find_leaks(
            docs,
            make_benchmark(
                spark, [(8, item), (7, item), (7, item), (9, None), (None, "")]
            ),
        )
    )
    assert rows_of(
        contamination_report(docs, leaks),
        "doc_id",
        "contaminated",
        "n_items",
        "item_id",
    ) == [
        *((doc_id, True, 2, 7) for doc_id in (None, 1, 1, 2)),
        (3, False, 0, None),
        *[(4, False, 0, None)] * len(EDGE_CASE_TEXTS),
    ]
    clean_df = drop_contaminated(docs, leaks)
    assert clean_df.columns == docs.columns and set(rows_of(clean_df, "doc_id")) == {
        (3,),
        (4,),
    }


@pytest.mark.parametrize(
    ("texts", "items"),
    [({}, [(1, make_prose(1, 20))]), ({1: "text"}, []), ({1: "?"}, [(1, "?")])],
)
def test_finds_no_leaks_without_documents_or_usable_items(spark, texts, items):
    assert find_leaks(documents(spark, texts), make_benchmark(spark, items)).isEmpty()
