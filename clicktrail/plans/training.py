"""Training stage: build and audit features from the clean table, compare models, then test and save the best one."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from typing import Any

from pyspark.sql import DataFrame

from clicktrail.contract import SHOP_CONTRACT, TEST, TRAIN, VALIDATION, Contract
from clicktrail.errors import GateFailure
from clicktrail.functions.literals import sql_literal
from clicktrail.functions.numeric import METRIC_DECIMALS
from clicktrail.models.sweep import Experiment, Trial, run_trials, trials_to_df
from clicktrail.operators.audit import AUDIT_SPARK_CONF, leakage_audit
from clicktrail.operators.evaluation import (
    MODEL_KEY,
    METRIC_COLUMNS,
    rank_candidates,
    compute_scorecards,
    with_rounded_scores,
    with_weakest_class,
)
from clicktrail.operators.features import (
    COLUMN_ROLES,
    FEATURE_INPUTS,
    build_features_from_blocks,
    select_model_input,
    split_manifest,
)
from clicktrail.plans.clean_table import CleanTable
from clicktrail.plans.provenance import (
    MODEL_OUTPUTS,
    verify_provenance,
    publish_model,
    compute_table_sha256,
    evaluate_and_save_model,
)
from clicktrail.plans.runs import job_output, require_outputs
from clicktrail.session import run_concurrently, using_defaults
from clicktrail.sources.storage import Location

TRIAL_STORE_DIR = "trials"
TRAINING_OUTPUTS = (
    *MODEL_OUTPUTS,
    "column_roles.json",
    "split_manifest.json",
    "leakage_audit.json",
    "experiment.json",
    "trials.json",
    "ranking",
)


def write_features(features: DataFrame, folder: Location) -> DataFrame:
    """Write the feature table, partitioned by split, and its column roles. Return the table read back from storage."""
    stored_df = (folder / "features").write_table(features, partition_by=["split"])
    (folder / "column_roles.json").write_json(COLUMN_ROLES)
    return stored_df


def write_audit(
    features: DataFrame,
    clicks: DataFrame,
    folder: Location,
    contract: Contract = SHOP_CONTRACT,
) -> dict[str, Any]:
    """Audit a stored feature table for leakage and write the check results with an overall `passed` flag."""
    with using_defaults(folder.spark, AUDIT_SPARK_CONF):
        checks = [
            check.asDict()
            for check in leakage_audit(features, clicks, contract).collect()
        ]
    audit = {"passed": all(check["passed"] for check in checks), "checks": checks}
    (folder / "leakage_audit.json").write_json(audit)
    return audit


def write_sweep(
    features: DataFrame,
    folder: Location,
    experiment: Experiment,
    contract: Contract = SHOP_CONTRACT,
    trial_store: Location | None = None,
) -> list[Trial]:
    """Write the experiment settings, run the sweep, and write each trial's metrics, confusion matrix and timings.

    Trials are persisted in `trial_store` so that a restart can reuse them, or under `folder` if no store is given.
    """
    (folder / "experiment.json").write_json(
        {
            "classes": contract.classes,
            "primary_metric": "macro_f1",
            "trials": experiment.settings(),
        }
    )
    train_df = select_model_input(features, TRAIN)
    validation_df = select_model_input(features, VALIDATION)
    trials = run_trials(
        train_df,
        validation_df,
        experiment,
        trial_store or folder / TRIAL_STORE_DIR,
        contract,
    )
    (folder / "trials.json").write_json([trial.record() for trial in trials])
    return trials


def _write_audited_features(
    clean: CleanTable, folder: Location, contract: Contract
) -> tuple[DataFrame, int]:
    """Write the feature table and return it with its row count. Raise `GateFailure` if the leakage audit fails."""
    features = write_features(
        build_features_from_blocks(clean.blocks(FEATURE_INPUTS), contract), folder
    )
    audit, splits = run_concurrently(
        folder.spark,
        partial(write_audit, features, clean.clicks(), folder, contract),
        split_manifest(features, contract).collect,
    )
    (folder / "split_manifest.json").write_json(
        {split["split"]: split.asDict() for split in splits}
    )
    if failed := {
        check["check_name"]: check for check in audit["checks"] if not check["passed"]
    }:
        remedy = (
            "See leakage_audit.json; among other things, every split needs every label."
        )
        raise GateFailure(
            "train",
            failed,
            f"the leakage audit fails {list(failed)}",
            remedy,
            list(failed.values()),
        )
    return features, sum(split["labelled_rows"] for split in splits)


def _write_ranking(trials: Sequence[Trial], folder: Location) -> Trial:
    """Write the validation ranking and return the best trial, locking in the selection before any test row is scored."""
    ranking_df = (folder / "ranking").write_table(
        rank_candidates(trials_to_df(folder.spark, trials))
    )
    (best_key,) = ranking_df.where("place = 1").selectExpr(*MODEL_KEY).collect()
    return next(trial for trial in trials if (trial.family, trial.trial_no) == best_key)


def write_training(
    clean: CleanTable,
    folder: Location,
    experiment: Experiment,
    contract: Contract = SHOP_CONTRACT,
    codebook: DataFrame | None = None,
    trial_store: Location | None = None,
) -> dict[str, Any]:
    """Write `TRAINING_OUTPUTS` to `folder`. The caller must validate the clean table before and the model after."""
    clean_sha256 = compute_table_sha256(clean.folder / "clean")
    features, feature_count = _write_audited_features(clean, folder, contract)
    best_trial = _write_ranking(
        write_sweep(features, folder, experiment, contract, trial_store), folder
    )
    selection = {
        "selected_candidate_id": best_trial.family,
        "trial_no": best_trial.trial_no,
    }
    model_metadata = evaluate_and_save_model(
        best_trial.load_model(),
        best_trial.scorecard,
        clean,
        folder,
        codebook,
        selection,
        contract,
        clean_sha256,
    )
    test_macro_f1 = round(model_metadata["metrics"][TEST]["macro_f1"], METRIC_DECIMALS)
    return {"row_count": feature_count, **selection, "test_macro_f1": test_macro_f1}


def verify_training_outputs(folder: Location, clean: CleanTable) -> int:
    """Require all training outputs and verify the saved model. Return the number of test rows rescored."""
    require_outputs("model_gate", folder, TRAINING_OUTPUTS)
    return verify_provenance(folder, clean)


def train_models(
    clean: CleanTable,
    output: Location,
    experiment: Experiment | None = None,
    contract: Contract = SHOP_CONTRACT,
    codebook: DataFrame | None = None,
) -> Location:
    """Run the training stage with its input and output quality gates, and return the output folder."""
    with job_output(output, "train") as folder:
        clean.require("train", contract)
        write_training(
            clean,
            folder,
            experiment or Experiment(),
            contract,
            codebook,
            output / TRIAL_STORE_DIR,
        )
        require_outputs("model_gate", folder, TRAINING_OUTPUTS)
        publish_model(folder, clean)
        return folder


def evaluate_holdout(
    predictions: DataFrame, output: Location, contract: Contract = SHOP_CONTRACT
) -> DataFrame:
    """Select the best logged model on the validation split, record it, then evaluate only that model on the test split.

    Returns one row of metrics, or no rows if no model is selected or the selected model has no test rows.
    """
    with job_output(output, "holdout") as folder:
        ranking_df = rank_candidates(
            compute_scorecards(
                predictions.where(f"split = '{VALIDATION}'"), MODEL_KEY, contract
            )
        )
        best_model = next(iter(ranking_df.where("place = 1").collect()), None)
        (folder / "winner.json").write_json(best_model and best_model.asDict())

        model_filter = (
            " AND ".join(
                f"{name} = {sql_literal(best_model[name])}" for name in MODEL_KEY
            )
            if best_model
            else "false"
        )
        scorecards_df = compute_scorecards(
            predictions.where(f"split = '{TEST}' AND {model_filter}"),
            MODEL_KEY,
            contract,
        )
        metrics_df = with_weakest_class(with_rounded_scores(scorecards_df)).selectExpr(
            "*",
            f"double({best_model.macro_f1 if best_model else 'NULL'}) AS validation_macro_f1",
        )
        stored_df = (folder / "test_metrics").write_table(metrics_df)
        return stored_df.selectExpr(
            *MODEL_KEY,
            "validation_macro_f1",
            "examples",
            *METRIC_COLUMNS,
            "weakest_class",
            "weakest_f1",
        )
