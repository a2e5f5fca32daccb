"""Severity-based validation: fatal issues reject a file, while all other issues are only reported."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from clicktrail.contract import SHOP_CONTRACT, Contract
from clicktrail.operators.export_checks import ExportValidation, build_rejection_reports
from clicktrail.plans.runs import job_output
from clicktrail.session import run_concurrently
from clicktrail.severities import ALL_FATAL, LEVELS, Severities
from clicktrail.sources.storage import Location

_STATUS_SQL = "CASE WHEN fatal_count > 0 THEN 'FAIL' WHEN issue_count > 0 THEN 'PASS (warnings only)' ELSE 'PASS' END"


def grade_exports(
    lines: DataFrame,
    output: Location,
    severities: Severities = ALL_FATAL,
    contract: Contract = SHOP_CONTRACT,
) -> DataFrame:
    """Validate each export file independently against all rules, and load every file that has no fatal issues.

    Writes `issues`, one report per rejected file to `refused_files`, and the typed but uncorrected rows of all other
    files to `rows`. Returns the persisted `files` table: each file's status, its issue counts by severity, and the
    number of its rows that were read back, both in total and violating a column rule.
    """
    with job_output(output, "validate") as folder:
        validation = ExportValidation.of(lines, contract)
        issues = (folder / "issues").write_table(
            validation.described_issues(severities)
        )
        severity_aggs = (
            expr(f"count_if(severity = '{level}') AS {level}_count") for level in LEVELS
        )
        issues_by_file = (
            validation.files.select("file_name")
            .join(issues, "file_name", "left")
            .groupBy("file_name")
        )
        issue_counts = issues_by_file.agg(
            expr("count(rule) AS issue_count"), *severity_aggs
        )

        rejected_file_issues = issues.join(
            issue_counts.where("fatal_count > 0"), "file_name", "left_semi"
        )
        rows, _ = run_concurrently(
            output.spark,
            lambda: (folder / "rows").write_table(
                validation.rows_of(issue_counts.where("fatal_count = 0"))
            ),
            lambda: build_rejection_reports(rejected_file_issues).write.json(
                (folder / "refused_files").path
            ),
        )
        row_counts = rows.groupBy("file_name").agg(
            expr("count(*) AS loaded_rows"),
            expr(f"count_if(NOT {contract.is_valid()}) AS flagged_rows"),
        )
        file_stats = issue_counts.join(row_counts, "file_name", "left").fillna(0)
        return (folder / "files").write_table(
            file_stats.selectExpr(
                "file_name", f"{_STATUS_SQL} AS status", *file_stats.columns[1:]
            )
        )
