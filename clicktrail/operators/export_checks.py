"""Per-file validation of raw exports, and extraction of clicks from the files that pass.

A file passes if its headers are unique and complete, every data line is a valid row and every session's click order
is exactly 1..n. Validation runs in the same pass as parsing, which also counts the violations in rejected files.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from clicktrail.contract import (
    CANONICAL_SORT_COLUMNS,
    CLEAN_COLUMNS,
    CLICK_COLUMNS,
    ORDER,
    SESSION_COLUMNS,
    SHOP_CONTRACT,
    Contract,
)
from clicktrail.functions.literals import sql_literal_list
from clicktrail.functions.sessions import HAS_SESSION_SQL
from clicktrail.operators.blocks import BLOCK, block_index_sql
from clicktrail.operators.bloom import BloomFilter
from clicktrail.operators.counting import count_by
from clicktrail.operators.lookup import fits_broadcast, join_lookup, materialize_lookup
from clicktrail.operators.ordering import with_exclusive_running_total
from clicktrail.operators.sequences import IS_OUT_OF_SEQUENCE, HAS_DUPLICATE_ORDER
from clicktrail.operators.validation import (
    Check,
    check_names_sql,
    build_column_checks,
    failed_checks,
    summarize_sessions_and_failures,
    summarize_offenders,
)
from clicktrail.severities import ALL_FATAL, Severities
from clicktrail.sources.exports import ExportBatch
from clicktrail.sources.storage import Location, materialize, scratch

_FILE_SESSION_KEY = (*SESSION_COLUMNS, "file_name")

# Unit used to report each rule's violation count. Rules not listed here default to "cell(s)".
_OFFENDER_UNITS = {
    "unread_file": "file",
    "header_collision": "name(s)",
    "missing_column": "absent header",
    "null_values": "empty cell(s)",
    "dtype": "non-integer cell(s)",
    "duplicate_rows": "line(s)",
    "duplicate_click_order": "session(s)",
    "click_order_sequence": "session(s)",
}

# Cleaning steps in order, each mapped to a SQL expression for its affected row count.
_LEDGER_STEPS = {
    "parse_and_validate": "0L",
    "normalize_column_names": "0L",
    "reject_full_row_duplicates": "0L",
    "derive_session_key": "data_lines",
    "canonical_sort": "coalesce(moved_rows, 0)",
    "order_output_columns": "0L",
}


@dataclass(frozen=True)
class ExportValidation:
    """Exports parsed once into typed `rows`, `findings` per session and failed check, and a pass/fail flag per file."""

    exports: ExportBatch
    rows: DataFrame
    findings: DataFrame

    @classmethod
    def of(
        cls,
        lines_df: DataFrame,
        contract: Contract = SHOP_CONTRACT,
        folder: Location | None = None,
        keep_rows: bool = True,
    ) -> ExportValidation:
        """Validate export lines, saving tables to `folder` if given. Pass/fail results alone don't need `keep_rows`."""
        folder = folder or scratch(lines_df.sparkSession)
        exports = ExportBatch.of(lines_df, contract)
        rows_df = (
            (folder / "rows").write_table(exports.rows())
            if keep_rows
            else exports.rows()
        )
        return cls.of_rows(exports, rows_df, folder)

    @classmethod
    def of_rows(
        cls, exports: ExportBatch, rows_df: DataFrame, folder: Location | None = None
    ) -> ExportValidation:
        """Validate exports that have already been parsed into typed rows."""
        folder = folder or scratch(rows_df.sparkSession)
        checks = _build_cell_checks(exports.contract)
        summary_df = summarize_sessions_and_failures(
            rows_df, checks, ["file_name"]
        ).selectExpr(
            *_FILE_SESSION_KEY,
            "check_no",
            "lines",
            f"{HAS_SESSION_SQL} AND {HAS_DUPLICATE_ORDER} AS repeats",
            f"{HAS_SESSION_SQL} AND {IS_OUT_OF_SEQUENCE} AS broken",
        )
        findings_df, is_broadcastable = materialize_lookup(
            summary_df, (folder / "findings").write_table
        )
        if is_broadcastable:
            # Data small enough to broadcast fits in one partition, which avoids shuffles in later session-level steps.
            findings_df = findings_df.coalesce(1)
        cell_issue_sql = (
            f"struct({', '.join(check_names_sql(checks))}, lines AS offenders)"
        )
        violations_df = findings_df.groupBy("file_name").agg(
            expr(
                f"collect_list({cell_issue_sql}) FILTER (WHERE check_no IS NOT NULL) AS cell_issues"
            ),
            expr("count(check_no) AS failed_checks"),
            expr("count_if(check_no IS NULL) AS sessions"),
            expr("count_if(repeats) AS repeating_sessions"),
            expr("count_if(broken) AS broken_sessions"),
        )
        pass_condition = "colliding_names = 0 AND array_min(positions) > 0 AND failed_checks = 0 AND broken_sessions = 0"
        file_stats_df = exports.files.join(violations_df, "file_name", "left").fillna(
            0, violations_df.columns[2:]
        )
        files_df = (folder / "files").write_table(
            file_stats_df.selectExpr("*", f"{pass_condition} AS passes")
        )
        return cls(replace(exports, files=files_df), rows_df, findings_df)

    @classmethod
    def load(
        cls, lines_df: DataFrame, contract: Contract, folder: Location
    ) -> ExportValidation:
        """Load the validation results that `of` wrote to `folder` for the same lines."""
        files_df, rows_df, findings_df = (
            (folder / name).read_table() for name in ("files", "rows", "findings")
        )
        return cls(
            ExportBatch(lines_df, files_df, fits_broadcast(files_df), contract),
            rows_df,
            findings_df,
        )

    @property
    def files(self) -> DataFrame:
        """One row per file, with columns including `passes`, `data_lines`, `column_count` and `sessions`."""
        return self.exports.files

    def _of_files(
        self,
        df: DataFrame,
        files_df: DataFrame,
        spread_by: Sequence[str] = ("line_no",),
    ) -> DataFrame:
        file_names_df = files_df.select("file_name")
        return join_lookup(
            df,
            file_names_df,
            ["file_name"],
            "left_semi",
            spread_by=spread_by,
            small=self.exports.few_files,
        )

    def rows_of(self, files_df: DataFrame) -> DataFrame:
        """Return the typed rows of the given validated files, with file_name and line_no."""
        return self._of_files(
            self.rows.selectExpr("file_name", "line_no", *CLICK_COLUMNS), files_df
        )

    def passing_rows(self) -> DataFrame:
        return self.rows_of(self.files.where("passes"))

    def passing_sessions(self) -> DataFrame:
        """Return the session columns, file_name and `lines` count for each session in a passing file."""
        return self._of_files(
            self.findings.selectExpr(*_FILE_SESSION_KEY, "lines"),
            self.files.where("passes"),
            SESSION_COLUMNS,
        )

    def accepted_clicks(self) -> DataFrame:
        """Return the passing rows, deduplicating re-exported sessions by keeping the greatest file name."""
        return drop_superseded_sessions(
            self.passing_rows(), self.passing_sessions()
        ).selectExpr(*CLICK_COLUMNS)

    def faults(self) -> DataFrame:
        """Return the `issues` of failing files, each with a human-readable `expected` description."""
        expectations = (
            (f"{rule} {name}", text)
            for (rule, name), text in self.exports.contract.expectations().items()
        )
        expected_sql = f"map({sql_literal_list(chain(*expectations))})[rule || ' ' || column_name] AS expected"
        return self.issues().where("rule != 'pass'").selectExpr("*", expected_sql)

    def described_issues(self, severities: Severities = ALL_FATAL) -> DataFrame:
        """Return `faults` with a severity, a message and `observed` (the first invalid values, or a count)."""
        keys = ["file_name", "rule", "column_name"]
        checks = build_column_checks(self.exports.contract.rules)
        invalid_values_df = (
            failed_checks(self.rows, checks, ["file_name"])
            .where("value IS NOT NULL")
            .distinct()
        )
        violations_df = materialize(
            invalid_values_df.selectExpr(
                "file_name", *check_names_sql(checks), "value", "1L AS weight"
            )
        )
        issues_df = self.faults().join(
            summarize_offenders(violations_df, keys).drop("offenders"), keys, "left"
        )
        count_text_sql = f"offenders || ' ' || coalesce(map({sql_literal_list(chain(*_OFFENDER_UNITS.items()))})[rule], 'cell(s)')"
        column_suffix_sql = "if(column_name = '', '', ' in ' || column_name)"
        return issues_df.selectExpr(
            "file_name",
            f"{severities.of_issue()} AS severity",
            *keys[1:],
            "offenders",
            f"coalesce(observed, {count_text_sql}) AS observed",
            "expected",
            f"concat(rule, ' fails for ', {count_text_sql}, {column_suffix_sql}, '; expected ', expected, '.') AS message",
        )

    def failure_reports(self) -> DataFrame:
        return build_rejection_reports(self.faults())

    def issues(self) -> DataFrame:
        """Return the violation count per file, failed rule and column. Valid files get one row with rule 'pass'.

        A header collision suppresses all other checks for the file, a missing column suppresses that column's checks,
        and a type error suppresses its value rule. Session checks apply only if the key and order columns are readable.
        """
        duplicate_issues_sql = f"if(copies > 0, array({_issue_struct_sql('duplicate_rows', '', 'copies')}), array())"
        files_df = self.files.join(self._repeated_lines(), "file_name", "left")
        files_df = files_df.selectExpr(
            "*",
            f"concat(coalesce(cell_issues, array()), {duplicate_issues_sql}) AS found",
        ).selectExpr(
            "*",
            f"filter(array({sql_literal_list(CLICK_COLUMNS)}), (name, slot) -> positions[slot] = 0) AS missing",
            "filter(found, issue -> issue.rule = 'dtype').column_name AS mistyped",
        )
        is_reportable_sql = (
            "NOT array_contains(missing, issue.column_name) "
            "AND (issue.rule IN ('dtype', 'null_values') OR NOT array_contains(mistyped, issue.column_name))"
        )
        order_issues_sql = (
            f"array({_issue_struct_sql('duplicate_click_order', ORDER, 'repeating_sessions')}, "
            f"{_issue_struct_sql('click_order_sequence', ORDER, 'broken_sessions')})"
        )
        keys_readable_sql = f"NOT arrays_overlap(concat(missing, mistyped), array({sql_literal_list(CANONICAL_SORT_COLUMNS)}))"
        issues_sql = f"""
            CASE WHEN passes THEN array({_issue_struct_sql("pass", "", "0")})
                 WHEN unread THEN array({_issue_struct_sql("unread_file", "", "1")})
                 WHEN colliding_names > 0 THEN array({_issue_struct_sql("header_collision", "", "colliding_names")})
                 ELSE concat(
                     transform(missing, name -> struct('missing_column' AS rule, name AS column_name, 1L AS offenders)),
                     filter(found, issue -> {is_reportable_sql}),
                     filter({order_issues_sql}, issue -> issue.offenders > 0 AND {keys_readable_sql}))
            END"""
        return files_df.selectExpr("file_name", f"inline({issues_sql})")

    def _repeated_lines(self) -> DataFrame:
        """Count duplicate lines per file. Passing files are skipped, as a duplicate would fail the click order check."""
        line_counts_df = count_by(
            self.exports.where("NOT passes").data_lines(),
            ["file_name", "text"],
            "times",
        )
        return (
            line_counts_df.where("times > 1")
            .groupBy("file_name")
            .agg(expr("sum(times - 1) AS copies"))
        )

    def ledger(self) -> DataFrame:
        """Return an audit log per passing file: rows affected by each cleaning step, and the input and output shapes.

        This avoids a sort: a row's sorted position is its click_order plus the row count of the file's earlier sessions.
        """
        rows_df = self.passing_rows().selectExpr(
            "file_name", "line_no", *CANONICAL_SORT_COLUMNS
        )
        row_offsets_df = with_exclusive_running_total(
            rows_df, ["file_name"], ["line_no"], "1L", "lines_before"
        )
        session_offsets_df = with_exclusive_running_total(
            self.passing_sessions(),
            ["file_name"],
            CANONICAL_SORT_COLUMNS[:-1],
            "lines",
            "start",
        )
        session_blocks_df = session_offsets_df.selectExpr(
            "*", f"explode(sequence(0L, {block_index_sql('lines')})) AS {BLOCK}"
        )
        positions_df = row_offsets_df.selectExpr(
            "*", f"{block_index_sql()} AS {BLOCK}"
        ).join(session_blocks_df, [*_FILE_SESSION_KEY, BLOCK])
        sort_stats_df = positions_df.groupBy("file_name").agg(
            expr("count(*) AS output_rows"),
            expr(f"count_if(lines_before + 1 != start + {ORDER}) AS moved_rows"),
        )
        steps_sql = ", ".join(
            f"{step_no}L, '{step}', {affected_rows_sql}"
            for step_no, (step, affected_rows_sql) in enumerate(
                _LEDGER_STEPS.items(), 1
            )
        )
        return (
            self.files.where("passes")
            .join(sort_stats_df, "file_name", "left")
            .selectExpr(
                "file_name",
                f"stack({len(_LEDGER_STEPS)}, {steps_sql}) AS (step_no, step, affected_rows)",
                "data_lines AS input_rows",
                "coalesce(output_rows, 0) AS output_rows",
                "column_count AS input_columns",
                f"{len(CLEAN_COLUMNS)}L AS output_columns",
                "sessions",
            )
        )


def drop_superseded_sessions(
    clicks_df: DataFrame, file_sessions_df: DataFrame
) -> DataFrame:
    """Keep only the clicks from each session's latest export, defined as the greatest file_name containing it.

    `file_sessions_df` has one row per session and file. If the superseded sessions are too many to broadcast, a
    Bloom filter lets most other sessions' clicks bypass the join and its shuffle.
    """
    latest_file_sql = (
        f"max(file_name) OVER (PARTITION BY {', '.join(SESSION_COLUMNS)}) AS newest"
    )
    older_exports_df = (
        file_sessions_df.selectExpr(*_FILE_SESSION_KEY, latest_file_sql)
        .where("file_name != newest")
        .drop("newest")
    )
    superseded_df, is_broadcastable = materialize_lookup(older_exports_df)

    def exclude_superseded(df: DataFrame) -> DataFrame:
        return join_lookup(
            df,
            superseded_df,
            _FILE_SESSION_KEY,
            "left_anti",
            spread_by=[ORDER],
            small=is_broadcastable,
        )

    if is_broadcastable:
        return exclude_superseded(clicks_df)
    bloom_filter = BloomFilter.of_sessions(superseded_df)
    return exclude_superseded(bloom_filter.passing(clicks_df)).unionByName(
        bloom_filter.failing(clicks_df)
    )


def build_rejection_reports(issues_df: DataFrame) -> DataFrame:
    """Aggregate issues into one report per rejected file, with its failed rules, issue details and remedy."""
    detail_cols = [
        "rule",
        "column_name",
        *issues_df.drop("file_name", "rule", "column_name").columns,
    ]
    return issues_df.groupBy("file_name").agg(
        expr("'FAIL' AS status"),
        expr("sort_array(collect_set(rule)) AS validation_rules"),
        expr(f"sort_array(collect_list(struct({', '.join(detail_cols)}))) AS issues"),
        expr("'Export the file again; none of its rows were loaded.' AS remedy"),
    )


def _build_cell_checks(contract: Contract) -> list[Check]:
    """Build the contract's checks for typed rows. A null caused by a failed integer cast counts as a type error."""
    checks = []
    for check in build_column_checks(contract.rules):
        mistyped_col = f"mistyped_{check.column_name}"
        if (
            check.rule == "null_values"
            and contract.rule(check.column_name).dtype == "bigint"
        ):
            checks.append(Check("dtype", check.column_name, mistyped_col))
            checks.append(
                Check(
                    "null_values",
                    check.column_name,
                    f"{check.fails} AND NOT {mistyped_col}",
                )
            )
        else:
            checks.append(check)
    return checks


def _issue_struct_sql(rule: str, column_name: str, count_sql: str) -> str:
    return f"struct('{rule}' AS rule, '{column_name}' AS column_name, bigint({count_sql}) AS offenders)"
