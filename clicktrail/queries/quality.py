"""Queries that profile, validate and clean the raw `click_log`, and verify the integrity of stored files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clicktrail.contract import CANONICAL_SORT_COLUMNS
from clicktrail.errors import GateFailure
from clicktrail.operators import integrity, labels, profiling, sequences, validation
from clicktrail.operators.cleaning import to_clean_table_schema, clean_clicks
from clicktrail.operators.counting import create_literal_df
from clicktrail.operators.tree_hashes import hash_content_ranges, compute_tree_hashes
from clicktrail.plans.intake import ingest_log_strict, clean_log_with_quarantine
from clicktrail.plans.updates import CorrectedClicks
from clicktrail.queries.inputs import click_log, codebook
from clicktrail.sources.csv_tables import export_sorted_csv, read_sorted_csv
from clicktrail.sources.storage import create_shared_folder
from clicktrail.sources.tables import read_table

ARTIFACT_RANGE_BYTES = 16_384


def raw_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw log: shape, nulls, cardinalities, ranges, duplicates, session count and rows per month."""
    return profiling.profile(click_log(spark, data_dir))


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of high-cardinality columns, per split and overall, without shuffling rows."""
    return profiling.estimate_cardinalities(click_log(spark, data_dir))


def validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each failed data contract rule with a sample of the violating values."""
    return validation.build_validation_report(click_log(spark, data_dir))


def session_order_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sessions with an invalid click sequence, with counts of duplicate and missing click orders."""
    return sequences.find_session_order_errors(click_log(spark, data_dir))


def draft_contract_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the violations each draft contract in `contract_rules` would produce."""
    return validation.evaluate_draft_contracts(
        click_log(spark, data_dir), read_table(spark, data_dir, "contract_rules")
    )


def codebook_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that `codebook` covers exactly the allowed codes, and report unlabelled codes in the log."""
    return labels.check_codebook_coverage(
        click_log(spark, data_dir), codebook(spark, data_dir)
    )


def table_fingerprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a checksum of the rows, per split and overall, independent of row order and file layout."""
    return integrity.compute_split_fingerprints(click_log(spark, data_dir))


def artifact_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size, hash and modification time of each file in `artifact_files`."""
    return integrity.build_file_inventory(read_table(spark, data_dir, "artifact_files"))


def artifact_tree_hashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the tree hash of each file in `artifact_files` using 16 KiB byte ranges."""
    return compute_tree_hashes(
        hash_content_ranges(
            read_table(spark, data_dir, "artifact_files"), ARTIFACT_RANGE_BYTES
        )
    )


def artifact_integrity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verify `artifact_files` against `artifact_manifest`, marking each ok, missing, empty, mismatched or unlisted."""
    manifest_df = read_table(spark, data_dir, "artifact_manifest")
    return integrity.check_against_manifest(
        manifest_df, artifact_inventory(spark, data_dir)
    )


def clean_click_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated rows of valid sessions, with their session key."""
    return to_clean_table_schema(clean_clicks(click_log(spark, data_dir)))


def quarantine_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows quarantined during cleaning, each with its rejection reason."""
    _, quarantined_df = clean_log_with_quarantine(
        click_log(spark, data_dir), create_shared_folder(spark, "quarantine-sessions")
    )
    return quarantined_df.selectExpr("line_id", "session_key", "reason", "bad_columns")


def strict_run_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the log in strict mode, where any issue rejects the whole batch, and return the run result."""
    log_df = click_log(spark, data_dir)
    try:
        result = (
            "PASS",
            None,
            log_df.count(),
            0,
            "",
            False,
            ingest_log_strict(log_df, create_shared_folder(spark, "strict-run"))
            .pins()
            .row_count,
        )
    except GateFailure as error:
        result = (
            "FAIL",
            error.step,
            log_df.count(),
            len(error.issues),
            ",".join(error.rules),
            True,
            0,
        )
    schema = (
        "status string, failed_step string, input_rows bigint, issue_count bigint, validation_rules string, "
        "downstream_blocked boolean, clean_rows_written bigint"
    )
    return create_literal_df(spark, [result], schema)


def canonical_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the clean clicks to a deterministic CSV and read them back with row numbers in canonical order."""
    folder = create_shared_folder(spark, "canonical-export")
    export_sorted_csv(
        clean_click_table(spark, data_dir), folder, CANONICAL_SORT_COLUMNS
    )
    return read_sorted_csv(folder)


def resend_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest valid version of each session in `resent_clicks` and return the updated clean table."""
    corrected_clicks = CorrectedClicks(create_shared_folder(spark, "resend-upsert"))
    corrected_clicks.initialize(clean_clicks(click_log(spark, data_dir)))
    corrected_clicks.apply(read_table(spark, data_dir, "resent_clicks"))
    return corrected_clicks.table.read()
