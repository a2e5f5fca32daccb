"""Tests for using the models as Spark ML pipeline stages."""

from pathlib import Path

import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import SQLTransformer

from clicktrail.cli import SUCCESS, main
from clicktrail.contract import ORDER
from clicktrail.errors import GateFailure
from clicktrail.models.stages import ClickPredictors, ForestLearner, TransitionLearner
from clicktrail.models.transition import TransitionModel
from clicktrail.operators.features import LABEL
from clicktrail.plans.chains import fit_pipelines, load_pipeline
from clicktrail.plans.clean_table import CleanTable
from clicktrail.plans.runs import get_latest_output
from clicktrail.queries import modelling
from clicktrail.queries.inputs_sql import TRANSITIONS_CTE
from clicktrail.session import run_concurrently
from clicktrail.sources.storage import VersionStore, materialize
from tests.comparison import rows_of, run_sql
from tests.samples import make_click_log_df, season, session

PREDICTION_COLUMNS = (
    "session_key",
    ORDER,
    "predicted_class",
    "p_1",
    "p_2",
    "p_3",
    "p_4",
)


def test_transition_model_composes_with_other_stages_and_round_trips(spark, output):
    april_clicks = [*session(1, [1, 1, 2, 1, 2]), *session(2, [1, 4], price=99)]
    clicks_df = make_click_log_df(spark, [*april_clicks, *session(3, [1, 3], month=7)])
    price_stage = SQLTransformer(
        statement="SELECT *, price < 50 AS cheap FROM __THIS__ WHERE price < 99"
    )
    confidence_stage = SQLTransformer(
        statement="SELECT *, array_max(probabilities) > 0.6 AS sure FROM __THIS__"
    )
    model = Pipeline(
        stages=[
            price_stage,
            ClickPredictors(),
            TransitionLearner(predictionCol="guess"),
            confidence_stage,
        ]
    ).fit(clicks_df)
    model.save(output.path)

    july_predictions_df = PipelineModel.load(output.path).transform(
        clicks_df.where("month = 7")
    )
    assert rows_of(
        july_predictions_df,
        ORDER,
        "cheap",
        "is_latest",
        LABEL,
        "probabilities",
        "guess",
        "sure",
    ) == [
        (1, True, False, 3, [1 / 3, 2 / 3, 0, 0], 2.0, True),
        (2, True, True, None, [0.5, 0.5, 0, 0], 1.0, False),
    ]
    evaluator = MulticlassClassificationEvaluator(
        predictionCol="guess", labelCol=LABEL, metricName="accuracy"
    )
    assert (
        evaluator.evaluate(
            model.transform(clicks_df).where("month = 4 AND NOT is_latest")
        )
        == 0.75
    )


def test_estimator_persists_params_and_accepts_param_map(spark, output):
    ForestLearner(numTrees=3, maxDepth=None).save(output.path)
    estimator = ForestLearner.load(output.path)
    model = estimator.fit(
        ClickPredictors().transform(make_click_log_df(spark, season(8))),
        {estimator.maxRows: 50},
    )
    assert model.classifier.hyperparameters == {
        "trees": 3,
        "max_depth": None,
        "seed": 42,
        "max_rows": 50,
    }


def test_saved_pipeline_scores_standalone_and_fails_on_reload_mismatch_or_tampering(
    spark, output, monkeypatch
):
    clean_table = CleanTable.write(
        make_click_log_df(spark, season(4)), output / "clean"
    )
    pipelines = {"plain": Pipeline(stages=[ClickPredictors(), TransitionLearner()])}
    model_dir = (
        fit_pipelines(clean_table, output / "fitted", pipelines) / "chains/plain"
    )
    assert (
        main(
            [
                "score-clicks",
                model_dir.path,
                clean_table.folder.path,
                (output / "scored").path,
            ]
        )
        == SUCCESS
    )
    predictions_df = (get_latest_output(output / "scored") / "predictions").read_table()
    assert rows_of(predictions_df.selectExpr("count(*)", "count_if(is_latest)")) == [
        (len(season(4)), 20)
    ]

    with monkeypatch.context() as patch, pytest.raises(
        GateFailure, match="differently"
    ):
        patch.setattr(
            TransitionModel,
            "load",
            lambda folder: TransitionModel([1, 2, 3, 4], [[1] * 4] * 4),
        )
        fit_pipelines(clean_table, output / "forgetful", pipelines)
    assert VersionStore(output / "forgetful").latest() is None

    next(Path(model_dir.path).rglob("transitions.json")).write_text("{}")
    with pytest.raises(GateFailure) as exc_info:
        load_pipeline(model_dir)
    assert exc_info.value.rules == ["model_artifact_untrusted"]


def test_each_pipeline_scores_all_held_out_clicks_and_matches_standalone_model(
    spark, small_shop_tables
):
    standalone_queries = {
        "baseline_transition": modelling.transition_model_predict,
        "logistic_regression": modelling.logistic_regression,
        "random_forest": modelling.random_forest,
    }
    tasks = (
        lambda query=query: materialize(query(spark, small_shop_tables))
        for query in standalone_queries.values()
    )
    pipeline_df, *expected_dfs = run_concurrently(
        spark, lambda: modelling.model_chain_job(spark, small_shop_tables), *tasks
    )
    sql = f"WITH {TRANSITIONS_CTE} SELECT session_key, click_order, next_main_category IS NULL FROM steps WHERE month > 6"
    for candidate_id, expected_df in zip(standalone_queries, expected_dfs):
        candidate_df = pipeline_df.where(f"candidate_id = '{candidate_id}'")
        assert rows_of(candidate_df, "session_key", ORDER, "is_latest") == sorted(
            run_sql(sql, small_shop_tables)[1]
        )
        actual_by_key, expected_rows = {
            row[:2]: row[2:] for row in rows_of(candidate_df, *PREDICTION_COLUMNS)
        }, rows_of(expected_df, *PREDICTION_COLUMNS)
        np.testing.assert_allclose(
            [actual_by_key[row[:2]] for row in expected_rows],
            [row[2:] for row in expected_rows],
            atol=1e-6,
        )


def test_returns_no_rows_without_training_labels(spark, empty_tables):
    assert modelling.model_chain_job(spark, empty_tables).isEmpty()
