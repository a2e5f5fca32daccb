import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import expr, spark_partition_id

from clicktrail.llm import arrays, shingles
from clicktrail.llm.components import connected_components
from clicktrail.llm.near_copies import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
    join_tile_texts,
)
from clicktrail.llm.queries import minhash_near_dedup
from clicktrail.operators.counting import create_literal_df
from tests.comparison import rows_of
from tests.llm import brute_force
from tests.llm.texts import (
    documents,
    replace_words,
    make_prose,
    with_conflicting_columns,
    words,
)


def expected_rows(texts, width):
    reference = brute_force.near_copies(texts, width)
    return sorted(
        (doc_id, size, component, doc_id == component)
        for doc_id, (size, component) in reference.items()
    )


@given(
    st.lists(st.text("aAbÉé \t\x0b\xa0\x1c", max_size=25), min_size=2, max_size=5),
    st.integers(1, 5),
)
def test_shingle_set_and_intersection_sizes_match_brute_force(texts, width):
    shingle_sets = [brute_force.shingles(text, width) for text in texts]
    for build_sets in (shingles.hashed_sets, shingles.numbered_sets):
        assert np.diff(build_sets(pa.array(texts), width)[1]).tolist() == list(
            map(len, shingle_sets)
        )
    overlaps = shingles.intersection_sizes(
        *shingles.numbered_sets(pa.array(texts), width), n_left=1
    )
    assert overlaps[0, 1:].tolist() == [
        len(shingle_sets[0] & other) for other in shingle_sets[1:]
    ]


@pytest.mark.parametrize("union", [5, 50, 5_000])
def test_sketches_have_no_empty_bins_and_estimate_jaccard_similarity(union):
    elements = arrays.splitmix64(np.arange(200 * union, dtype=np.uint64)).reshape(
        200, union
    )
    full_sketches, subset_sketches = (
        shingles.similarity_sketches(
            elements[:, :size].ravel(), size * np.arange(201), 240
        )
        for size in (union, union * 4 // 5)
    )
    estimates = (full_sketches == subset_sketches).mean(axis=1)
    assert subset_sketches.max() < np.iinfo(np.uint64).max
    assert abs(estimates.mean() - 0.8) < 0.01 and estimates.std() < 1.15 * np.sqrt(
        0.8 * 0.2 / 240
    )
    assert (
        (
            shingles.band_keys(full_sketches, 48)
            == shingles.band_keys(subset_sketches, 48)
        )
        .any(axis=1)
        .all()
    )


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(5)
    path = rng.sample(range(100), 100)
    edges = [*zip(path, path[1:]), *((999, leaf) for leaf in range(200, 900)), (7, 7)]
    edges += [tuple(rng.sample(range(1_000, 1_200), 2)) for _ in range(110)]
    expected = brute_force.components({node for edge in edges for node in edge}, edges)
    assert rows_of(
        connected_components(create_literal_df(spark, edges, "a bigint, b bigint"))
    ) == sorted(expected.items())


def test_query_matches_brute_force(spark, corpus_tables, corpus_texts):
    assert rows_of(minhash_near_dedup(spark, corpus_tables)) == expected_rows(
        corpus_texts, 4
    )


def test_threshold_is_exact_and_grouping_is_transitive(spark):
    unique_words = [f"w{i}" for i in range(300)]
    chain_words = words(2, 200)
    long_text = make_prose(3, 150_000)
    texts = {
        1: " ".join(unique_words[:104]),
        2: " ".join(unique_words[:84]).upper(),
        3: " ".join(unique_words[150:254]),
        4: " ".join(unique_words[150:233]),
        **{
            20 - step: "\n".join(chain_words[8 * step : 8 * step + 100])
            for step in range(10)
        },
        30: "two words",
        31: " TWO\twords ",
        32: "two words more",
        33: "É",
        34: "é",
        **dict(enumerate([None, None, "", " \n"], 40)),
        50: long_text,
        51: replace_words(long_text, range(0, 150_000, 100), "a"),
        52: long_text[: len(long_text) // 2],
    }
    expected = expected_rows(texts, 5)
    assert rows_of(find_near_duplicates(documents(spark, texts))) == expected
    assert [row[0] for row in expected if not row[-1]] == [2, *range(12, 21), 31, 51]


def test_finds_duplicates_across_tiles_of_large_candidate_group(spark):
    """Clusters share a template but only match internally, so most edges are outside the pivot's component."""
    rng = random.Random(7)
    template = make_prose(4, 200)
    texts = []
    for cluster in range(14):
        variant = replace_words(
            template, rng.sample(range(200), rng.randint(1, 6)), f"f{cluster}"
        )
        texts += [
            replace_words(variant, rng.sample(range(200), n_edits), f"m{cluster}")
            for n_edits in (0, 0, 2, 3, 5)
        ]
    texts = dict(zip(rng.sample(range(1_000), len(texts)), texts))
    result_df = find_near_duplicates(
        documents(spark, texts), SimilarityConfig(bands=40, band_size=1, tile_members=3)
    )
    assert rows_of(result_df) == expected_rows(texts, 5)


def test_handles_null_ids_duplicate_ids_and_conflicting_columns(spark):
    rows = [(None, "a b"), (1, "a b"), (1, "a b"), (2, "a b"), (3, "c"), (3, "c")]
    docs = with_conflicting_columns(
        documents(spark, rows), "pivot", "bands", "component", "kept"
    )
    groups = rows_of(find_near_duplicates(docs), "doc_id", "component_id")
    assert groups == [(None, None), (1, 1), (1, 1), (2, 1), (3, 3), (3, 3)]
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns and rows_of(deduped_df, "doc_id") == [
        (None,),
        (1,),
        (1,),
        (3,),
        (3,),
    ]


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(documents(spark, {})).isEmpty()


def test_text_join_spreads_skewed_pivot_across_partitions(spark, as_if_large):
    """With one tile per member, the pivot's own rows make up a quarter of the join."""
    members_df = spark.range(60_000).selectExpr(
        "id AS doc_id", "if(id % 3 = 0, 0, id - id % 3 + 1) AS pivot"
    )
    sizes_df = members_df.groupBy("pivot").agg(
        expr("count(*) AS n_rows"), expr("count(*) - 1 AS tiles")
    )
    tiled_df = join_tile_texts(
        members_df, sizes_df, members_df.selectExpr("doc_id", "string(doc_id) AS text")
    )
    partition_sizes = [
        size for _, size in tiled_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 60_000 + 19_998 and max(partition_sizes) < 0.2 * sum(
        partition_sizes
    )
