import random
from itertools import combinations
from unittest import mock

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import spark_partition_id

from clicktrail.llm import simhash
from clicktrail.llm.frames import checkpoint_table
from clicktrail.llm.queries import simhash_near_dedup
from clicktrail.llm.simhash import (
    SimHashConfig,
    find_hamming_pairs,
    drop_simhash_duplicates,
    simhash_groups,
    with_fingerprints,
)
from clicktrail.operators.counting import create_literal_df
from tests.comparison import rows_of
from tests.llm import brute_force
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    replace_words,
    make_prose,
    with_conflicting_columns,
)


def expected_groups(texts: dict) -> list[tuple]:
    fingerprints = {doc_id: brute_force.simhash(text) for doc_id, text in texts.items()}
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
    ]
    return sorted(
        (doc_id, fingerprints[doc_id], label)
        for doc_id, label in brute_force.components(fingerprints, edges).items()
    )


def signed(value: int) -> int:
    return (value + 2**63) % 2**64 - 2**63


def test_query_matches_brute_force(spark, corpus_tables, corpus_texts):
    assert rows_of(simhash_near_dedup(spark, corpus_tables)) == [
        (doc_id, f"{value:016x}", label, doc_id == label)
        for doc_id, value, label in expected_groups(corpus_texts)
    ]


@given(st.text("aB \n\x0b\x1cé🙂", max_size=40), st.integers(1, 4), st.integers(1, 9))
def test_fingerprint_is_independent_of_slice_size(text, width, slice_bytes):
    with mock.patch.object(simhash, "_SLICE_BYTES", slice_bytes):
        assert SimHashConfig(width).fingerprint(text.encode()) == signed(
            brute_force.simhash(text, width)
        )


def test_single_shingle_matches_spark_xxhash64_and_tied_bits_are_zero(spark):
    fingerprints_df = with_fingerprints(
        documents(spark, {1: "Ab\tÇ  d", 2: "a b c d"})
    ).orderBy("doc_id")
    one_shingle_hash, two_shingle_hash = spark.sql(
        "SELECT xxhash64('ab Ç d'), xxhash64('a b c') & xxhash64('b c d')"
    ).first()
    assert [row.fingerprint for row in fingerprints_df.collect()] == [
        one_shingle_hash,
        two_shingle_hash,
    ]


def test_grouping_is_transitive_and_edge_case_texts_are_fully_fingerprinted(spark):
    base_text = make_prose(1, 3_000)
    long_text = make_prose(2, 250_000)
    variants = [
        replace_words(base_text, range(0, 20 * n_edits, 20), "new")
        for n_edits in range(60)
    ]
    texts = dict(
        enumerate([*variants, *EDGE_CASE_TEXTS, None, long_text, long_text[:1_000_000]])
    )
    actual = rows_of(
        simhash_groups(documents(spark, texts)), "doc_id", "fingerprint", "component_id"
    )
    assert actual == [
        (doc_id, signed(value), label)
        for doc_id, value, label in expected_groups(texts)
    ]
    assert any(
        ((value ^ actual[label][1]) % 2**64).bit_count() > 2
        for _, value, label in actual
    )


@pytest.mark.parametrize(
    ("max_distance", "bucket_rows"), [(0, 4), (1, 8), (2, 8), (3, 64)]
)
def test_splits_oversized_buckets_without_losing_pairs(
    spark, max_distance, bucket_rows
):
    rng = random.Random(max_distance)
    centre = rng.getrandbits(64)
    bit_positions = [*range(8), *rng.sample(range(8, 63), 12), 63]
    values = {
        signed(
            centre
            ^ sum(1 << bit for bit in rng.sample(bit_positions, rng.randint(0, 4)))
        )
        for _ in range(600)
    }
    values |= {signed(rng.getrandbits(64)) for _ in range(200)} | {0, -1, 1, -(2**63)}
    df = create_literal_df(spark, [(value,) for value in values], "fingerprint bigint")
    assert set(
        rows_of(find_hamming_pairs(df, max_distance, bucket_rows))
    ) == brute_force.close_pairs(values, max_distance)


def test_avoids_all_pairs_comparison_when_fingerprints_share_half_their_bits(spark):
    """A single bucket holding every fingerprint would produce 20 billion candidate pairs."""
    fingerprints = random.Random(0).sample(range(2**32), 200_000)
    values = set(fingerprints)
    probes = set(fingerprints[:3_000])
    pairs_df = find_hamming_pairs(
        checkpoint_table(
            create_literal_df(
                spark, [(value,) for value in fingerprints], "fingerprint bigint"
            )
        ),
        2,
    )
    xor_masks = [1 << a | 1 << b for a in range(32) for b in range(a + 1)]
    expected = {
        tuple(sorted((a, a ^ mask)))
        for a in probes
        for mask in xor_masks
        if a ^ mask in values
    }
    assert (
        expected
        and {pair for pair in rows_of(pairs_df) if probes.intersection(pair)}
        == expected
    )


def test_spreads_skewed_text_across_partitions(spark, as_if_large):
    docs = spark.range(1, 30_001, numPartitions=8).selectExpr(
        "id AS doc_id", "string(if(id % 3 = 0, 0, id)) AS text"
    )
    groups_df = simhash_groups(docs)
    partition_sizes = [
        size for _, size in groups_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 30_000 and max(partition_sizes) < 0.2 * sum(
        partition_sizes
    )
    assert groups_df.where("component_id = 3").count() == 10_000


def test_handles_null_ids_duplicate_ids_and_conflicting_columns(spark):
    rows = [
        (None, "a"),
        (None, "b"),
        (1, "a"),
        (1, "a"),
        (2, "A"),
        (2, "c"),
        (3, " a "),
    ]
    docs = with_conflicting_columns(
        documents(spark, rows), "fingerprint", "component_id", "kept", "salt", "n_rows"
    )
    assert rows_of(simhash_groups(docs), "doc_id", "component_id", "kept") == [
        (None, None, True),
        (None, 1, False),
        (1, 1, True),
        (1, 1, True),
        (2, 1, False),
        (2, 2, True),
        (3, 1, False),
    ]
    deduped_df = drop_simhash_duplicates(docs)
    assert (
        deduped_df.columns == docs.columns
        and rows_of(deduped_df, "doc_id", "text") == rows[:-1]
    )


def test_empty_input_returns_no_rows_and_invalid_config_raises(spark):
    assert simhash_groups(documents(spark, {})).isEmpty()
    with pytest.raises(ValueError):
        SimHashConfig(shingle_words=0)
