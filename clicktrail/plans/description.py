"""The descriptive stage: builds a data profile, the clean table, metrics and five summaries from raw export files."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from typing import Any

from pyspark.sql import DataFrame

from clicktrail.contract import CLICK_COLUMNS, SHOP_CONTRACT, Contract
from clicktrail.operators.export_checks import ExportValidation
from clicktrail.operators.headline import DescriptiveStats, compute_headline_metrics
from clicktrail.operators.integrity import TableFingerprint
from clicktrail.operators.profiling import profile
from clicktrail.plans.clean_table import CleanTable
from clicktrail.plans.intake import write_failure_reports, write_ledger
from clicktrail.plans.runs import Run
from clicktrail.plans.summaries import SUMMARY_NAMES, summary_path, write_summaries
from clicktrail.session import run_concurrently
from clicktrail.sources.exports import ExportBatch
from clicktrail.sources.storage import Location, materialize

DESCRIPTION_OUTPUTS = (
    "raw_profile",
    "ledger",
    "metrics.json",
    *map(summary_path, SUMMARY_NAMES),
)


def write_descriptive_outputs(
    rows: DataFrame,
    validate: Callable[[], ExportValidation],
    codebook: DataFrame,
    input_sha256: str,
    folder: Location,
    contract: Contract = SHOP_CONTRACT,
) -> dict[str, Any]:
    """Write the clean table and `DESCRIPTION_OUTPUTS` to `folder`. Metrics are written only if the table is valid.

    Profiling depends only on the typed `rows`, so it runs concurrently with `validate`. The ledger and failure
    reports depend only on the validation results, so they are written concurrently with the clean table.
    """

    def clean_and_describe(validation: ExportValidation) -> dict[str, Any]:
        clean_table = CleanTable.write(validation.accepted_clicks(), folder, contract)
        row_count, records = run_concurrently(
            folder.spark,
            lambda: clean_table.require("describe", contract, all_months=False),
            lambda: DescriptiveStats.of(
                clean_table.blocks(), codebook, contract
            ).records(),
        )
        hashes = {
            "input_sha256": input_sha256,
            "clean_sha256": clean_table.pins().sha256,
        }
        metrics = {
            "contract_version": contract.version,
            "headline": compute_headline_metrics(records),
            **records,
        }
        (folder / "metrics.json").write_json({**hashes, **metrics})
        write_summaries(records, folder)
        return {"row_count": row_count, **hashes}

    def validate_and_describe() -> dict[str, Any]:
        validation = validate()
        report_writers = (
            partial(write, validation, folder)
            for write in (write_ledger, write_failure_reports)
        )
        return run_concurrently(
            folder.spark, partial(clean_and_describe, validation), *report_writers
        )[0]

    def write_profile() -> None:
        (folder / "raw_profile").write_table(
            profile(rows.selectExpr(*CLICK_COLUMNS), contract)
        )

    return run_concurrently(folder.spark, validate_and_describe, write_profile)[0]


def describe_exports(
    lines: DataFrame,
    codebook: DataFrame,
    output: Location,
    run_id: str,
    contract: Contract = SHOP_CONTRACT,
) -> Location:
    """Run the descriptive stage standalone and return its output folder. Missing months are allowed."""
    run = Run(output, run_id)

    def parse_exports() -> tuple[ExportBatch, DataFrame]:
        exports = ExportBatch.of(lines, contract)
        return exports, materialize(exports.rows())

    (exports, rows), input_fingerprint, codebook_fingerprint = run_concurrently(
        output.spark,
        parse_exports,
        lambda: TableFingerprint.of(lines),
        lambda: TableFingerprint.of(codebook.coalesce(1)),
    )
    validate = partial(ExportValidation.of_rows, exports, rows)
    folder = run.stage(
        "describe",
        lambda folder: write_descriptive_outputs(
            rows, validate, codebook, input_fingerprint.sha256, folder, contract
        ),
        made_from=[
            input_fingerprint.sha256,
            codebook_fingerprint.sha256,
            contract.to_dict(),
        ],
    )
    run.finish(input_sha256=input_fingerprint.sha256)
    return folder
