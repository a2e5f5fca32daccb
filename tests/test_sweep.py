"""Tests that a hyperparameter sweep caches completed trials and refits only missing or corrupt ones."""

from dataclasses import replace
from pathlib import Path

import pytest

from clicktrail.models import sweep
from clicktrail.models.forest import ForestSettings
from clicktrail.models.sweep import Experiment, run_trials
from clicktrail.operators.features import build_features, select_model_input
from clicktrail.sources.storage import materialize
from tests.samples import make_click_log_df, season

GRID_EXPERIMENT = Experiment(
    c_values=(0.5, 1.0), forest_depths=(4, 2), forest=ForestSettings(trees=4)
)


@pytest.fixture(scope="module")
def splits(spark):
    features = materialize(build_features(make_click_log_df(spark, season(15))))
    return select_model_input(features, "train"), select_model_input(
        features, "validation"
    )


def test_resumed_sweep_refits_only_incomplete_or_corrupt_trials(
    spark, splits, output, monkeypatch
):
    original_score = sweep.scorecard_of
    scheduler_pools = []

    def score_or_fail(model, *args):
        scheduler_pools.append(
            spark.sparkContext.getLocalProperty("spark.scheduler.pool")
        )
        if (
            model.hyperparameters.get("c") == 1.0
            or model.hyperparameters.get("max_depth") == 4
        ):
            raise ConnectionError("stopped")
        return original_score(model, *args)

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(sweep, "scorecard_of", score_or_fail)
        run_trials(*splits, GRID_EXPERIMENT, output)
    assert (
        len(set(scheduler_pools)) == 5
        and spark.sparkContext.getConf().get("spark.scheduler.mode") == "FAIR"
    )

    resumed_trials = run_trials(
        *(df.repartition(3) for df in splits), GRID_EXPERIMENT, output
    )
    assert [trial.reused for trial in resumed_trials] == [
        True,
        True,
        False,
        False,
        True,
    ]

    Path(resumed_trials[3].folder.path, "parameters/trees.parquet").write_bytes(
        b"deliberately damaged"
    )
    expanded_trials = run_trials(
        *splits, replace(GRID_EXPERIMENT, forest_depths=(2, 4, 1)), output
    )
    assert [trial.reused for trial in expanded_trials] == [
        True,
        True,
        True,
        True,
        False,
        False,
    ]
    assert expanded_trials[3].seconds == resumed_trials[4].seconds
    assert (
        expanded_trials[4].scorecard["confusion"]
        == resumed_trials[3].scorecard["confusion"]
    )
    assert expanded_trials[3].load_model().hyperparameters["max_depth"] == 2


def test_trials_are_not_reused_when_input_data_changes(splits, output):
    train_df, validation_df = splits
    small_experiment = replace(GRID_EXPERIMENT, c_values=(0.5,), forest_depths=(1,))
    run_trials(train_df, validation_df, small_experiment, output)
    for changed_splits in (
        (train_df.where("price > 10"), validation_df),
        (train_df, validation_df.where("price > 20")),
    ):
        assert not any(
            trial.reused
            for trial in run_trials(*changed_splits, small_experiment, output)
        )
