from collections import Counter
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql.functions import expr, spark_partition_id

from clicktrail.models.forest import (
    TASKS_PER_CORE,
    BootstrapSample,
    ForestModel,
    ForestSettings,
    _iter_feature_matrices,
)
from clicktrail.models.sweep import Experiment, scorecard_of
from clicktrail.models.trees import LEAF, Tree, fit_tree, average_tree_probabilities
from clicktrail.operators.features import (
    CURRENT,
    LABEL,
    NUMERIC_PREDICTORS,
    PREDICTORS,
    build_features,
    select_model_input,
)
from clicktrail.plans.training import write_sweep
from clicktrail.sources.storage import materialize
from tests.comparison import rows_of
from tests.samples import make_click_log_df, season


def moves(spark, count, **columns):
    """Build `count` rows whose predictors and label default to 1, with `columns` as SQL overrides over `id`."""
    return materialize(
        spark.range(count).selectExpr(
            *(
                f"bigint({columns.get(name, 1)}) AS {name}"
                for name in (*PREDICTORS, LABEL)
            )
        )
    )


class AllFeaturesRng:
    """RNG stub that disables feature subsampling, so every node considers all features."""

    random = staticmethod(np.zeros)


def gini(*label_groups: list[int]) -> float:
    return sum(
        len(labels) - sum(count**2 for count in Counter(labels).values()) / len(labels)
        for labels in label_groups
    )


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(
            *(
                st.integers(*bounds)
                for bounds in ((1, 3), (1, 2), (-2, 6), (0, 2), (0, 2))
            )
        ),
        min_size=1,
    ),
    st.sampled_from([None, 0, 2]),
    st.booleans(),
)
def test_every_tree_node_matches_brute_force_search(rows, max_depth, use_all_features):
    """Each row has two categorical features, two numeric features and a label."""

    def split_rows(node_rows, predictor, threshold):
        right = [
            row
            for row in node_rows
            if (
                row[predictor] == threshold
                if predictor < 2
                else row[predictor] > threshold
            )
        ]
        return [row for row in node_rows if row not in right], right

    def compute_impurity(*split):
        return gini(*([row[-1] for row in child] for child in split_rows(*split)))

    values = np.array(rows, np.float32).T[:-1].copy()
    labels = np.array(rows)[:, -1]
    tree = fit_tree(
        values,
        labels,
        [3, 2],
        3,
        max_depth,
        AllFeaturesRng() if use_all_features else np.random.default_rng(1),
    )
    nodes, thresholds, expected_probs = [(rows, 0)], iter(tree.cuts), {}
    for (node_rows, depth), predictor in zip(nodes, tree.predictors, strict=True):
        valid_splits = {
            (index, row[index])
            for row in node_rows
            for index in range(4)
            if all(split_rows(node_rows, index, row[index]))
        }
        label_counts = Counter(row[-1] for row in node_rows)
        assert (predictor == LEAF) == (
            len(label_counts) == 1 or depth == max_depth or not valid_splits
        )
        if predictor == LEAF:
            expected_probs |= dict.fromkeys(
                node_rows, [label_counts[label] / len(node_rows) for label in range(3)]
            )
            continue
        threshold, candidates = next(thresholds), [
            split
            for split in valid_splits
            if use_all_features or split[0] == predictor >= 2
        ]
        assert all(
            compute_impurity(node_rows, predictor, threshold)
            <= compute_impurity(node_rows, *candidate) + 1e-9
            for candidate in candidates
        )
        left, right = split_rows(node_rows, predictor, threshold)
        assert predictor < 2 or 2 * threshold == max(
            row[predictor] for row in left
        ) + min(row[predictor] for row in right)
        nodes += [(left, depth + 1), (right, depth + 1)]
    np.testing.assert_allclose(
        tree.votes(values, 2), [expected_probs[row] for row in rows], atol=1e-6
    )


def test_each_node_samples_sqrt_of_feature_count():
    """One of 100 encoded features determines the label and each node samples 10, so about 10% of roots split on it."""
    rng = np.random.default_rng(0)
    values = np.array(
        [*rng.integers(1, 50, (2, 400)), *rng.random((2, 400))], np.float32
    )
    root_predictors = [
        fit_tree(values, values[3] > 0.5, [49, 49], 2, 1, rng).predictors[0]
        for _ in range(1_000)
    ]
    assert root_predictors.count(3) == pytest.approx(100, abs=30)


def test_validation_log_loss_matches_spark_ml_random_forest(spark):
    features = materialize(build_features(make_click_log_df(spark, season(100))))
    train_df = select_model_input(features, "train")
    validation_df = select_model_input(features, "validation")
    forest = ForestModel.fit(train_df, ForestSettings(trees=60, max_depth=8))
    one_hot = [
        f"double({name} = {level})"
        for name, levels in forest.encoding.levels.items()
        for level in levels
    ]
    columns = {
        "features": array_to_vector(
            expr(f"array({', '.join([*one_hot, *NUMERIC_PREDICTORS])})")
        ),
        "label": expr(f"{LABEL} - 1D"),
    }
    spark_ml_model = RandomForestClassifier(numTrees=60, maxDepth=8, seed=1).fit(
        train_df.withColumns(columns)
    )
    predictions = spark_ml_model.transform(validation_df.withColumns(columns))
    spark_ml_loss = MulticlassClassificationEvaluator(metricName="logLoss").evaluate(
        predictions
    )
    assert scorecard_of(forest, validation_df)["log_loss"] == pytest.approx(
        spark_ml_loss, rel=0.05
    )


def test_task_count_scales_with_cores_without_changing_forest(spark):
    train_df = moves(
        spark,
        3_000,
        price="id % 37",
        colour="id % 14 + 1",
        **{LABEL: "pmod(hash(id), 4) + 1"},
    )
    forest_settings = ForestSettings(trees=24, max_rows=500)
    coalesced_sample, repartitioned_sample = (
        BootstrapSample.of(df, forest_settings)
        for df in (train_df.coalesce(1), train_df.repartition(7))
    )
    partition_counts = [
        coalesced_sample.bags(cores).select(spark_partition_id()).distinct().count()
        for cores in (1, 3, 1_000)
    ]
    assert partition_counts == [TASKS_PER_CORE, 3 * TASKS_PER_CORE, 24]
    tree_table = coalesced_sample.grow(None, cores=1).table
    assert (
        tree_table == repartitioned_sample.grow(None, cores=4).table
        and len(set(tree_table["cuts"].to_pylist())) == 24
    )


def test_bootstrap_samples_duplicates_proportionally_at_configured_bag_size(spark):
    train_df = moves(
        spark,
        30_000,
        price="if(id % 3 = 0, 0, id)",
        **{LABEL: "if(id % 3 = 0, 4, id DIV 3 % 3 + 1)"},
    )
    bootstrap = BootstrapSample.of(train_df, ForestSettings(trees=10, max_rows=3_000))
    bag_sizes = [
        size
        for _, size in rows_of(
            bootstrap.bags().groupBy("tree").agg(expr("sum(length(examples))"))
        )
    ]
    assert len(bag_sizes) == 10 and max(bag_sizes) < 1.15 * min(bag_sizes)
    assert bootstrap.drawn.selectExpr("sum(draws)").first()[0] == pytest.approx(
        30_000, rel=0.02
    )
    assert [
        stump.shares[3] for stump in bootstrap.grow(max_depth=0).trees
    ] == pytest.approx([1 / 3] * 10, abs=0.03)


def test_learns_rare_pattern_covering_one_row_per_thousand(spark):
    columns = {
        CURRENT: "pmod(hash(id), 4) + 1",
        "page": "id % 3 + 1",
        "price": "id % 2",
    }
    columns["country"] = "if(id % 1001 = 0, 47, id % 5 + 1)"
    columns[LABEL] = f"if(id % 1001 = 0, 4, {columns[CURRENT]})"
    forest = ForestModel.fit(moves(spark, 50_000, **columns), ForestSettings(trees=30))
    test_df = moves(spark, 20, **columns | {"country": 47})
    assert rows_of(forest.predict(test_df), "predicted_class") == [(4,)] * 20


def test_fit_samples_max_rows_from_entire_table(spark):
    train_df = moves(spark, 8_000, price="id", **{LABEL: "id DIV 2000 + 1"})
    forest = ForestModel.fit(train_df, ForestSettings(trees=5, max_rows=40))
    assert sum(len(tree.predictors) for tree in forest.trees) < 5 * 2 * 40
    stumps = ForestModel.fit(
        train_df, ForestSettings(trees=5, max_rows=40, max_depth=0)
    ).trees
    assert np.mean([stump.shares for stump in stumps], axis=0).min() > 0.05


def test_trials_are_fitted_and_timed_separately_and_depth_can_exceed_twenty(
    spark, output
):
    """The label depends only on the country, and each split can isolate only one country."""
    df = moves(spark, 940, country="id % 47 + 1", **{LABEL: "id % 47 % 4 + 1"})
    features = df.selectExpr("*", "explode(array('train', 'validation')) AS split")
    write_sweep(features, output, Experiment(forest=ForestSettings(trees=1)))
    trials = (output / "trials.json").read_json()
    assert len({trial["fit_seconds"] for trial in trials}) == 5
    unlimited_depth_accuracy, limited_depth_accuracy = (
        trial["accuracy"]
        for trial in trials
        if trial["candidate_id"] == "random_forest"
    )
    assert unlimited_depth_accuracy > limited_depth_accuracy


def test_raises_if_forest_exceeds_broadcast_limit(spark, monkeypatch):
    train_df = moves(spark, 40, **{LABEL: "id % 4 + 1"})
    monkeypatch.setattr("clicktrail.models.forest.MAX_BROADCAST_BYTES", 10)
    with pytest.raises(ValueError, match="too large"):
        ForestModel.fit(train_df, ForestSettings(trees=1)).predict(train_df)


def test_scoring_deduplicates_rows_and_matches_per_row_probabilities(monkeypatch):
    monkeypatch.setattr("clicktrail.models.trees._WALKERS", 7)
    rng = np.random.default_rng(0)
    values = rng.integers(1, 4, (3, 500)).astype(np.float32)
    trees = [
        fit_tree(values, rng.integers(0, 3, 500), [3, 3], 3, None, rng)
        for _ in range(3)
    ]
    per_row_probs = [
        np.mean([tree.votes(row[:, None], 2)[0] for tree in trees], axis=0)
        for row in values.T
    ]
    with mock.patch.object(
        Tree, "votes", autospec=True, side_effect=Tree.votes
    ) as votes_spy:
        np.testing.assert_allclose(
            average_tree_probabilities(trees, values, 2), per_row_probs, atol=1e-6
        )
    assert [call.args[1].shape for call in votes_spy.call_args_list] == [(3, 27)] * 3


def test_scoring_groups_batches_into_bounded_chunks(monkeypatch):
    monkeypatch.setattr("clicktrail.models.forest.SCORED_AT_ONCE", 4)
    chunks = _iter_feature_matrices(
        (pa.array([start, start + 1]),) for start in range(0, 10, 2)
    )
    assert [np.hstack(chunk)[0].tolist() for chunk in chunks] == [
        [0, 1, 2, 3],
        [4, 5, 6, 7],
        [8, 9],
    ]
