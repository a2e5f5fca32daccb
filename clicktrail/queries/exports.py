"""Queries over raw export files, read from the `export_lines` table."""

from __future__ import annotations

import uuid
from contextlib import suppress
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from clicktrail.errors import GateFailure
from clicktrail.operators.counting import create_literal_df
from clicktrail.operators.export_checks import ExportValidation
from clicktrail.operators.lookup import join_lookup, materialize_lookup
from clicktrail.operators.ordering import with_row_numbers
from clicktrail.plans.clean_table import CleanTable
from clicktrail.plans.description import describe_exports
from clicktrail.plans.full_run import STAGES, run_full_pipeline, run_feature_pipeline
from clicktrail.plans.graded_intake import grade_exports
from clicktrail.plans.growing_description import IncrementalDescriptiveStats
from clicktrail.plans.intake import clean_exports, validate_exports
from clicktrail.plans.runs import (
    MANIFEST_FILE,
    Run,
    RunAlreadyCompletedError,
    get_latest_output,
)
from clicktrail.plans.summaries import read_summaries
from clicktrail.queries.inputs import codebook, export_lines
from clicktrail.severities import LENIENT
from clicktrail.sources import exports
from clicktrail.sources.storage import VersionStore, create_shared_folder

NUM_LOADS = 5


def _new_run_id() -> str:
    return f"run-{uuid.uuid4().hex[:12]}"


def normalize_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each file's raw headers with their normalized column names and any collisions."""
    return exports.header_cells(export_lines(spark, data_dir))


def parse_export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each data line into typed columns using its file's header."""
    return exports.parse_lines(export_lines(spark, data_dir))


def export_file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hash, size and shape of each file."""
    return exports.export_inventory(export_lines(spark, data_dir))


def validate_raw_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each file and return the stored report of all contract violations."""
    return validate_exports(
        export_lines(spark, data_dir), create_shared_folder(spark, "validate-raw")
    )


def graded_validation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each file's issues by severity and its stored row count.

    Unexpected products, display codes and countries are non-blocking.
    """
    return grade_exports(
        export_lines(spark, data_dir),
        create_shared_folder(spark, "graded-validation"),
        LENIENT,
    )


def cleaning_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile row counts by cleaning step for each valid file, showing that no rows are lost."""
    return ExportValidation.of(export_lines(spark, data_dir)).ledger()


def clean_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the clean table from the valid files and return it once written and revalidated."""
    return clean_exports(
        export_lines(spark, data_dir), create_shared_folder(spark, "clean")
    ).read()


def describe_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the descriptive stage and read its five summaries back from their CSV files."""
    return read_summaries(
        describe_exports(
            export_lines(spark, data_dir),
            codebook(spark, data_dir),
            create_shared_folder(spark, "describe"),
            _new_run_id(),
        )
    )


def incremental_describe_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign files to five loads, round-robin in name order, and return the five stored summaries after each load."""
    lines_df = export_lines(spark, data_dir)
    stats = IncrementalDescriptiveStats(
        create_shared_folder(spark, "incremental-describe")
    )
    numbered_files_df, is_small = materialize_lookup(
        with_row_numbers(
            lines_df.select("file_name").distinct(), ["file_name"], "file_no"
        )
    )

    def load_and_summarize(load_no: int) -> DataFrame:
        files_df = numbered_files_df.where(
            f"(file_no - 1) % {NUM_LOADS} + 1 = {load_no}"
        ).select("file_name")
        batch_df = join_lookup(
            lines_df,
            files_df,
            ["file_name"],
            "left_semi",
            spread_by=["line_no"],
            small=is_small,
        )
        version = stats.load(batch_df, codebook(spark, data_dir))
        return read_summaries(version).selectExpr(f"{load_no}L AS load_no", "*")

    return reduce(DataFrame.union, map(load_and_summarize, range(1, NUM_LOADS + 1)))


def full_run_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline with quality gates and return each stage's status and row count, plus the manifest's results."""
    run = Run(create_shared_folder(spark, "full-run"), _new_run_id())
    with suppress(GateFailure):
        run_full_pipeline(run, export_lines(spark, data_dir), codebook(spark, data_dir))
    passed_stages = {
        name: (stage["row_count"], None, None) for name, stage in run.stages.items()
    }
    if (run.folder / MANIFEST_FILE).exists():
        manifest = (run.folder / MANIFEST_FILE).read_json()
        passed_stages["manifest"] = (
            None,
            manifest["selected_candidate_id"],
            manifest["test_macro_f1"],
        )
    statuses = ["passed"] * len(passed_stages) + ["failed"] + ["blocked"] * len(STAGES)
    rows = [
        (stage_no, name, status, *passed_stages.get(name, (None,) * 3))
        for stage_no, (name, status) in enumerate(zip(STAGES, statuses), 1)
    ]
    outcome_ddl = "selected_candidate_id string, test_macro_f1 double"
    return create_literal_df(
        spark,
        rows,
        f"stage_no bigint, stage string, status string, row_count bigint, {outcome_ddl}",
    )


def restart_run_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored state after three attempts of one run: stopped after cleaning, completed, then rejected."""
    output = create_shared_folder(spark, "restart-run")
    run_id = _new_run_id()
    rows = []
    folder = output / run_id
    for attempt in (1, 2, 3):
        try:
            run_feature_pipeline(
                Run(output, run_id),
                export_lines(spark, data_dir),
                clean_only=attempt == 1,
            )
            outcome = "completed" if (folder / MANIFEST_FILE).exists() else "stopped"
        except RunAlreadyCompletedError:
            outcome = "refused"
        clean_count = CleanTable(get_latest_output(folder / "clean")).read().count()
        features_version = VersionStore(folder / "features").latest()
        feature_count = (
            (features_version / "features").read_table().count()
            if features_version
            else 0
        )
        rows.append(
            (
                attempt,
                outcome,
                clean_count,
                feature_count,
                (folder / MANIFEST_FILE).exists(),
            )
        )
    return create_literal_df(
        spark,
        rows,
        "attempt bigint, outcome string, clean_rows bigint, feature_rows bigint, manifest_present boolean",
    )
