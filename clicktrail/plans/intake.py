"""Ingestion jobs that build a clean table. On invalid data they reject the file, the session or the entire input."""

from __future__ import annotations

from pyspark.sql import DataFrame

from clicktrail.contract import SHOP_CONTRACT, Contract
from clicktrail.errors import GateFailure
from clicktrail.operators.cleaning import quarantine
from clicktrail.operators.export_checks import ExportValidation
from clicktrail.operators.validation import build_validation_report
from clicktrail.plans.clean_table import CleanTable
from clicktrail.plans.runs import job_output
from clicktrail.session import run_concurrently
from clicktrail.sources.storage import Location


def validate_exports(
    lines: DataFrame, output: Location, contract: Contract = SHOP_CONTRACT
) -> DataFrame:
    """Validate every export file, then write and return the `issues` table."""
    with job_output(output, "validate") as folder:
        return (folder / "issues").write_table(
            ExportValidation.of(lines, contract, keep_rows=False).issues()
        )


def write_failure_reports(screening: ExportValidation, folder: Location) -> None:
    """Write `refused_files`, with one JSON line per rejected file."""
    screening.failure_reports().write.json((folder / "refused_files").path)


def write_ledger(screening: ExportValidation, folder: Location) -> None:
    (folder / "ledger").write_table(screening.ledger())


def write_clean_outputs(screening: ExportValidation, folder: Location) -> CleanTable:
    """Write the accepted clicks as a clean table, along with the cleaning `ledger` and the rejected-file reports."""
    clean_table, _, _ = run_concurrently(
        folder.spark,
        lambda: CleanTable.write(
            screening.accepted_clicks(), folder, screening.exports.contract
        ),
        lambda: write_ledger(screening, folder),
        lambda: write_failure_reports(screening, folder),
    )
    return clean_table


def clean_exports(
    lines: DataFrame, output: Location, contract: Contract = SHOP_CONTRACT
) -> CleanTable:
    """Clean export files, rejecting in full any file that violates the contract. Missing months are allowed."""
    with job_output(output, "clean") as folder:
        clean_table = write_clean_outputs(ExportValidation.of(lines, contract), folder)
        clean_table.require("clean", contract, all_months=False)
        return clean_table


def clean_log_with_quarantine(
    click_log: DataFrame, output: Location, contract: Contract = SHOP_CONTRACT
) -> tuple[CleanTable, DataFrame]:
    """Clean a click log, routing invalid rows and their sessions to `quarantine`. No rows are dropped."""
    with job_output(output, "quarantine") as folder:
        result = quarantine(click_log, contract)
        clean_table, quarantined_df, input_count = run_concurrently(
            output.spark,
            lambda: CleanTable.write(result.clean, folder, contract),
            lambda: (folder / "quarantine").write_table(result.quarantined),
            click_log.count,
        )
        counts = {
            "input_rows": input_count,
            "clean_rows": clean_table.pins().row_count,
            "quarantined_rows": quarantined_df.count(),
        }
        if counts["clean_rows"] + counts["quarantined_rows"] != input_count:
            raise GateFailure(
                "quarantine",
                ["rows_preserved"],
                f"the outputs do not add up: {counts}",
                "Make line_id unique.",
            )
        (folder / "row_counts.json").write_json(counts)
        return clean_table, quarantined_df


def ingest_log_strict(
    click_log: DataFrame, output: Location, contract: Contract = SHOP_CONTRACT
) -> CleanTable:
    """Ingest a click log only if it fully satisfies the contract. Otherwise raise one error listing every issue."""
    with job_output(output, "prepare") as folder:
        violations = sorted(build_validation_report(click_log, contract).collect())
        expectations = contract.expectations()
        if issues := [
            {**issue.asDict(), "expected": expectations[issue.rule, issue.column_name]}
            for issue in violations
        ]:
            message = "; ".join(
                f"{issue['rule']} {issue['column_name']}: {issue['offenders']}"
                for issue in issues
            )
            remediation = "Correct the listed columns at the source and deliver the whole log again."
            raise GateFailure(
                "prepare",
                (issue["rule"] for issue in issues),
                message,
                remediation,
                issues,
            )
        return CleanTable.write(click_log, folder, contract)
