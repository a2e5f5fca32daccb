"""End-to-end pipelines with quality gates. Stages persist their outputs, so an interrupted run can be resumed."""

from __future__ import annotations

from functools import partial
from typing import Any

from pyspark.sql import DataFrame

from clicktrail.contract import SHOP_CONTRACT, Contract
from clicktrail.errors import GateFailure
from clicktrail.models.sweep import Experiment
from clicktrail.operators.export_checks import ExportValidation
from clicktrail.operators.features import FEATURE_INPUTS, build_features_from_blocks
from clicktrail.operators.integrity import TableFingerprint
from clicktrail.plans.clean_table import CleanTable
from clicktrail.plans.description import DESCRIPTION_OUTPUTS, write_descriptive_outputs
from clicktrail.plans.intake import write_failure_reports
from clicktrail.plans.runs import Run, reporting_failures, require_outputs
from clicktrail.plans.training import (
    TRIAL_STORE_DIR,
    verify_training_outputs,
    write_features,
    write_training,
)
from clicktrail.session import run_concurrently
from clicktrail.sources.storage import Location

STAGES = ("prepare", "describe", "describe_gate", "train", "model_gate", "manifest")


def _run_prepare_stage(
    lines: DataFrame, contract: Contract, folder: Location
) -> dict[str, Any]:
    validation = ExportValidation.of(lines, contract, folder)
    (months,), (data_line_count, rejected_file_count) = run_concurrently(
        folder.spark,
        lambda: validation.passing_sessions()
        .selectExpr("collect_set(month)")
        .collect()[0],
        lambda: validation.files.selectExpr(
            "coalesce(sum(data_lines), 0)", "count_if(NOT passes)"
        ).collect()[0],
    )
    if missing_months := sorted(set(contract.months) - set(months)):
        write_failure_reports(validation, folder)
        message = f"no accepted click is from months {missing_months}; {rejected_file_count} files were refused"
        raise GateFailure(
            "prepare",
            ["month_coverage"],
            message,
            f"Supply those months; see also {folder.path}/refused_files.",
        )
    return {"row_count": data_line_count, "refused_files": rejected_file_count}


def _run_describe_gate(described: Location, contract: Contract) -> dict[str, Any]:
    require_outputs("describe_gate", described, DESCRIPTION_OUTPUTS)
    return {"row_count": CleanTable(described).require("describe_gate", contract)}


def run_full_pipeline(
    run: Run,
    lines: DataFrame,
    codebook: DataFrame,
    pinned_input_sha256: str | None = None,
    experiment: Experiment | None = None,
    contract: Contract = SHOP_CONTRACT,
) -> dict[str, Any]:
    """Validate, describe and train, then return the manifest. A failed gate writes a failure report and raises."""
    experiment = experiment or Experiment()
    with reporting_failures(run.folder, "prepare"):
        input_fingerprint, codebook_fingerprint = run_concurrently(
            run.folder.spark,
            lambda: TableFingerprint.of(lines),
            lambda: TableFingerprint.of(codebook),
        )
        if pinned_input_sha256 not in (None, input_fingerprint.sha256):
            message = f"the input's hash is {input_fingerprint.sha256}, not the pinned {pinned_input_sha256}"
            raise GateFailure(
                "prepare",
                ["input_hash"],
                message,
                "Supply the pinned files, or pin the new hash.",
            )

    prepare_folder = run.stage(
        "prepare",
        partial(_run_prepare_stage, lines, contract),
        made_from=[input_fingerprint.sha256, contract.to_dict()],
    )

    def run_describe_stage(folder: Location) -> dict[str, Any]:
        validation = ExportValidation.load(lines, contract, prepare_folder)
        return write_descriptive_outputs(
            validation.rows,
            lambda: validation,
            codebook,
            input_fingerprint.sha256,
            folder,
            contract,
        )

    describe_folder = run.stage(
        "describe",
        run_describe_stage,
        made_from=[prepare_folder.name, codebook_fingerprint.sha256],
    )
    run.gate("describe_gate", partial(_run_describe_gate, describe_folder, contract))
    train_folder = run.stage(
        "train",
        lambda folder: write_training(
            CleanTable(describe_folder),
            folder,
            experiment,
            contract,
            codebook,
            run.folder / TRIAL_STORE_DIR,
        ),
        made_from=[describe_folder.name, experiment.settings()],
    )
    run.gate(
        "model_gate",
        lambda: {
            "row_count": verify_training_outputs(
                train_folder, CleanTable(describe_folder)
            )
        },
    )
    train_summary = {
        name: run.stages["train"][name]
        for name in ("selected_candidate_id", "test_macro_f1")
    }
    return run.finish(input_sha256=input_fingerprint.sha256, **train_summary)


def run_feature_pipeline(
    run: Run,
    lines: DataFrame,
    contract: Contract = SHOP_CONTRACT,
    clean_only: bool = False,
) -> None:
    """Write the clean table, then the feature table, then the manifest.

    `clean_only` stops after the clean table, so that it can be inspected before resuming the run.
    """

    def run_clean_stage(folder: Location) -> dict[str, Any]:
        validation = ExportValidation.of(lines, contract)
        clean_table, _ = run_concurrently(
            folder.spark,
            lambda: CleanTable.write(validation.accepted_clicks(), folder, contract),
            lambda: write_failure_reports(validation, folder),
        )
        return {"row_count": clean_table.pins().row_count}

    def run_features_stage(clean_table: CleanTable, folder: Location) -> dict[str, Any]:
        clean_table.require("features", contract, all_months=False)
        return {
            "row_count": write_features(
                build_features_from_blocks(
                    clean_table.blocks(FEATURE_INPUTS), contract
                ),
                folder,
            ).count()
        }

    input_sha256 = TableFingerprint.of(lines).sha256
    clean_folder = run.stage(
        "clean", run_clean_stage, made_from=[input_sha256, contract.to_dict()]
    )
    if not clean_only:
        run.stage(
            "features",
            partial(run_features_stage, CleanTable(clean_folder)),
            made_from=clean_folder.name,
        )
        run.finish(input_sha256=input_sha256)
