import numpy as np
import pytest

from clicktrail.llm.cells import TARGET_CELL_SIZE, MIN_PROBED_CELLS, IvfIndex


def make_vectors(count, topics, seed=0):
    """Generate random vectors in `topics` clusters, or unclustered vectors if `topics` is 0."""
    rng = np.random.default_rng(seed)
    vectors = rng.standard_normal((count, 48), np.float32)
    if topics:
        vectors += (
            2 * rng.standard_normal((topics, 48), np.float32)[np.arange(count) % topics]
        )
    return vectors


def make_noisy_queries(vectors, seed):
    rng = np.random.default_rng(seed)
    target_ids = rng.integers(len(vectors), size=1_500)
    return (
        vectors[target_ids] + rng.standard_normal((len(target_ids), 48), np.float32),
        target_ids,
    )


def count_candidate_pairs(index, queries):
    pair_counts = np.zeros((len(index.home), len(queries)), np.int8)
    for vector_ids, query_ids in index.meetings(queries):
        assert len(vector_ids) <= 2 * TARGET_CELL_SIZE
        pair_counts[np.ix_(vector_ids, query_ids)] += 1
    return pair_counts


@pytest.mark.parametrize(("topics", "most_compared"), [(60, 0.1), (0, 0.5)])
def test_held_out_queries_reach_calibrated_recall(topics, most_compared):
    vectors = make_vectors(6_000, topics)
    index = IvfIndex.of(vectors, size=64).calibrated(
        *make_noisy_queries(vectors, 1), recall=0.95
    )
    queries, target_ids = make_noisy_queries(vectors, 2)
    pair_counts = count_candidate_pairs(index, queries)
    assert pair_counts[target_ids, np.arange(len(target_ids))].mean() >= 0.93
    assert pair_counts.max() == 1 and pair_counts.mean() < most_compared


def test_candidates_per_query_grow_sublinearly_on_clustered_vectors():
    def mean_candidates_per_query(count):
        vectors = make_vectors(count, topics=count // 50)
        index = IvfIndex.of(vectors, size=64).calibrated(
            *make_noisy_queries(vectors, 1), recall=0.95
        )
        return (
            count_candidate_pairs(index, make_noisy_queries(vectors, 2)[0])
            .sum(axis=0)
            .mean()
        )

    assert mean_candidates_per_query(8_000) < 1.5 * mean_candidates_per_query(1_000)


@pytest.mark.parametrize(
    ("count", "recall"),
    [(1, 0.0), (MIN_PROBED_CELLS * TARGET_CELL_SIZE, 0.0), (3_000, 1.0)],
)
def test_small_index_or_full_recall_compares_every_pair_once(count, recall):
    vectors = make_vectors(count, topics=10)
    index = IvfIndex.of(vectors).calibrated(*make_noisy_queries(vectors, 1), recall)
    assert (count_candidate_pairs(index, make_noisy_queries(vectors, 2)[0]) == 1).all()


@pytest.mark.parametrize("value", [0.0, 1.0])
def test_identical_vectors_share_one_cell_scanned_in_bounded_batches(value):
    vectors = np.full((2_000, 48), value, np.float32)
    index = IvfIndex.of(vectors).calibrated(vectors[:5], np.arange(5), recall=0.9)
    assert (
        len(index.centres) == 1
        and (count_candidate_pairs(index, vectors[:3]) == 1).all()
    )
