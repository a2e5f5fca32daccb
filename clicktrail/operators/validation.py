"""Validate a click table against a contract. A failed check never stops the others, and no rows are modified."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from itertools import batched
from typing import NamedTuple

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql.functions import broadcast, expr

from clicktrail.contract import (
    CANONICAL_SORT_COLUMNS,
    CLICK_COLUMNS,
    ORDER,
    SESSION_COLUMNS,
    SHOP_CONTRACT,
    ColumnRule,
    Contract,
)
from clicktrail.functions.literals import sql_literal_list, sql_string_literal
from clicktrail.functions.sessions import HAS_SESSION_SQL, SESSION_KEY_SQL
from clicktrail.operators.counting import (
    build_value_grid,
    create_literal_df,
    top_n_per_group,
)
from clicktrail.operators.duplicates import DuplicateHashes, repeated_rows
from clicktrail.operators.lookup import materialize_lookup
from clicktrail.operators.sequences import (
    IS_SHORT_SEQUENCE,
    IS_OUT_OF_SEQUENCE,
    DUPLICATE_CHECK_TOTALS,
    HAS_DUPLICATE_ORDER,
    build_order_bitmaps,
    repeated_orders,
    summarize_sequences,
    summarize_order_bitmaps,
)
from clicktrail.session import observed
from clicktrail.severities import ALL_FATAL, Severities

MAX_OFFENDER_SAMPLES = 8
DAILY_QUALITY_SCHEMA = (
    "arrival_date date, row_count bigint, null_rows bigint, allowed_values_rows bigint, range_rows bigint, "
    "pattern_rows bigint, invalid_rows bigint"
)

_ACCEPTED_TYPES = {
    "bigint": ("bigint", "int", "smallint", "tinyint"),
    "string": ("string",),
}
_OFFENDER_SCHEMA = "rule string, column_name string, value string, weight bigint"
_ENTRY_KEYS = (*SESSION_COLUMNS, "check_no", "value")
_CHECKS_PER_WORD = 63


class Check(NamedTuple):
    """A validation rule on a column, with a SQL predicate that is true for failing rows."""

    rule: str
    column_name: str
    fails: str


def build_column_checks(rules: Iterable[ColumnRule]) -> list[Check]:
    return [
        Check(name, rule.name, predicate)
        for rule in rules
        for name, predicate in rule.breaches().items()
    ]


def _failed_check_indices_sql(checks: Sequence[Check]) -> str:
    """Return SQL for an array holding the index of each check a row fails, and null for each check it passes."""
    return f"array({', '.join(f'if({check.fails}, {index}L, NULL)' for index, check in enumerate(checks))})"


def _checked_value_sql(checks: Sequence[Check]) -> str:
    cases = (
        f"WHEN {index} THEN string({check.column_name})"
        for index, check in enumerate(checks)
    )
    return f"CASE check_no {' '.join(cases)} END"


def check_names_sql(
    checks: Sequence[Check], index_expr: str = "check_no"
) -> tuple[str, str]:
    """Return SQL expressions that look up a check's rule and column_name by its index in `checks`."""
    return tuple(
        f"get(array({sql_literal_list(getattr(check, name) for check in checks)}), int({index_expr})) AS {name}"
        for name in ("rule", "column_name")
    )


def failed_checks(
    df: DataFrame, checks: Sequence[Check], keys: Sequence[str] = ()
) -> DataFrame:
    """Return one row per input row and failed check: `keys`, check_no (the index in `checks`) and the value as a string."""
    invalid_df = df.where(" OR ".join(check.fails for check in checks))
    failures = invalid_df.selectExpr(
        "*", f"explode({_failed_check_indices_sql(checks)}) AS check_no"
    ).where("check_no IS NOT NULL")
    return failures.selectExpr(
        *keys, "check_no", f"{_checked_value_sql(checks)} AS value"
    )


def summarize_sessions_and_failures(
    df: DataFrame,
    checks: Sequence[Check],
    keys: Sequence[str] = (),
    by_value: bool = False,
) -> DataFrame:
    """Compute, per `keys` and in one pass, a `summarize_sequences` row for each session and a row for each failed check.

    Session rows have a null `check_no`, and failure rows have null session columns. Both hold their row count in `lines`.
    With `by_value`, failures are counted per offending `value`.
    """
    entries = _explode_check_entries(df, checks, keys, by_value)
    return summarize_sequences(
        entries, [*SESSION_COLUMNS, *keys, "check_no", "value"], {"lines": "1L"}
    )


def _explode_check_entries(
    df: DataFrame, checks: Sequence[Check], keys: Sequence[str], by_value: bool
) -> DataFrame:
    """Explode each row into one entry with its session and order, plus one per failed check with check_no and value.

    Each predicate appears only once, as a bit in a bitmask. Repeating it would push Spark's generated code past the
    JVM method size limit.
    """
    bitmasks = {
        f"failed_{mask_index}": " | ".join(
            f"if({check.fails}, {1 << bit}L, 0L)" for bit, check in enumerate(batch)
        )
        for mask_index, batch in enumerate(batched(checks, _CHECKS_PER_WORD))
    }
    flagged_df = df.selectExpr(
        "*", *(f"{mask_sql} AS {name}" for name, mask_sql in bitmasks.items())
    )
    check_indices = ", ".join(f"{index}L" for index in range(len(checks)))
    candidates_sql = f"explode(if({' | '.join(bitmasks)} = 0, array(NULL), array(NULL, {check_indices}))) AS check_no"
    cases = " ".join(
        f"WHEN {mask_index} THEN {name}" for mask_index, name in enumerate(bitmasks)
    )
    is_failed = f"bit_get(CASE check_no DIV {_CHECKS_PER_WORD} {cases} END, int(check_no % {_CHECKS_PER_WORD})) = 1"
    return (
        flagged_df.selectExpr("*", candidates_sql)
        .where(f"check_no IS NULL OR {is_failed}")
        .selectExpr(
            *keys,
            "check_no",
            f"if(check_no IS NULL, NULL, {_checked_value_sql(checks) if by_value else "''"}) AS value",
            *(
                f"if(check_no IS NULL, {name}, NULL) AS {name}"
                for name in CANONICAL_SORT_COLUMNS
            ),
        )
    )


def failed_rules(contract: Contract = SHOP_CONTRACT) -> str:
    """Return SQL for an array of the `(rule, column_name)` pairs that a row fails."""
    issues = ", ".join(
        f"if({check.fails}, struct('{check.rule}' AS rule, '{check.column_name}' AS column_name), NULL)"
        for check in build_column_checks(contract.rules)
    )
    return f"array_compact(array({issues}))"


def find_schema_issues(
    df: DataFrame, contract: Contract = SHOP_CONTRACT
) -> dict[str, str]:
    """Map each contract column whose values cannot be validated to the reason: missing_column or dtype."""
    dtypes = dict(df.dtypes)
    return {
        rule.name: "dtype" if rule.name in dtypes else "missing_column"
        for rule in contract.rules
        if dtypes.get(rule.name) not in _ACCEPTED_TYPES[rule.dtype]
    }


def _get_applicable_checks(
    schema_issues: Mapping[str, str], contract: Contract
) -> list[Check]:
    """Return the checks to run. Columns with schema issues keep only the null check, which a missing column never fails."""
    return [
        c
        for c in build_column_checks(contract.rules)
        if c.rule == "null_values" or c.column_name not in schema_issues
    ]


def words_and_failures(
    clicks: DataFrame, contract: Contract = SHOP_CONTRACT
) -> DataFrame:
    """Return each session's order bitmaps and a row per failed check and value. Both are pre-aggregated before the shuffle."""
    schema_issues = find_schema_issues(clicks, contract)
    placeholders = {
        name: f"nvl2({name}, 0L, NULL)" if name in clicks.columns else "0L"
        for name in schema_issues
    }
    conformed_df = clicks.selectExpr(
        *(f"{placeholders.get(name, name)} AS {name}" for name in CLICK_COLUMNS)
    )
    entries = _explode_check_entries(
        conformed_df,
        _get_applicable_checks(schema_issues, contract),
        keys=(),
        by_value=True,
    )
    return build_order_bitmaps(entries, _ENTRY_KEYS, DUPLICATE_CHECK_TOTALS)


@dataclass(frozen=True)
class ValidationScan:
    """The result of one pass over `clicks`: the contract `months` present and materialized `evidence` of all violations.

    `evidence` is the output of `words_and_failures` without the short, valid sessions, so it is small for most tables.
    """

    clicks: DataFrame
    evidence: DataFrame
    months: Sequence[int]
    contract: Contract

    @classmethod
    def of(
        cls, clicks: DataFrame, contract: Contract = SHOP_CONTRACT
    ) -> ValidationScan:
        clicks, observation = (
            clicks.selectExpr(
                *(name for name in CLICK_COLUMNS if name in clicks.columns)
            ),
            Observation(),
        )
        months_metric = expr(
            f"collect_set(if(month IN ({sql_literal_list(contract.months)}), month, NULL)) AS months"
        )
        bitmaps = words_and_failures(clicks, contract).observe(
            observation, months_metric
        )
        evidence, is_small = materialize_lookup(
            bitmaps.where(f"{IS_SHORT_SEQUENCE} IS NOT TRUE")
        )
        return cls(
            clicks,
            evidence.coalesce(1) if is_small else evidence,
            observed(observation).get("months", []),
            contract,
        )

    def offenders(self, require_all_months: bool = True) -> DataFrame:
        """Return each value, session, month and duplicate that violates the contract, as `(rule, column_name, value, weight)`.

        A distinct value, session key or month has weight 1. Nulls and duplicates have a null value and their count as weight.
        """
        schema_issues = find_schema_issues(self.clicks, self.contract)
        dtypes = dict(self.clicks.dtypes)
        table_issues = [
            (rule, name, dtypes.get(name), 1) for name, rule in schema_issues.items()
        ]
        if require_all_months and "month" not in schema_issues:
            missing_months = (
                month for month in self.contract.months if month not in self.months
            )
            table_issues += [
                ("month_coverage", "month", str(month), 1) for month in missing_months
            ]
        offenders_df = _extract_offenders(self.evidence, schema_issues, self.contract)
        if dtypes:
            offenders_df = offenders_df.union(
                self.repeated_rows().selectExpr(
                    "'duplicate_rows'", "''", "string(NULL)", "count - 1"
                )
            )
        return (
            offenders_df.union(
                create_literal_df(
                    offenders_df.sparkSession, table_issues, _OFFENDER_SCHEMA
                )
            )
            if table_issues
            else offenders_df
        )

    def repeated_rows(self) -> DataFrame:
        """Return each duplicated row with its `count`. Duplicates share a session and order, so `evidence` locates them."""
        if (
            not find_schema_issues(self.clicks, self.contract)
            .keys()
            .isdisjoint(CANONICAL_SORT_COLUMNS)
        ):
            return repeated_rows(self.clicks)
        key_hash = expr(
            f"xxhash64({', '.join(f'bigint({name})' for name in CANONICAL_SORT_COLUMNS)})"
        )
        candidate_hashes = repeated_orders(
            self.evidence.where("check_no IS NULL")
        ).select(key_hash)
        return repeated_rows(self.clicks, DuplicateHashes(key_hash, candidate_hashes))


def _extract_offenders(
    evidence: DataFrame, schema_issues: Mapping[str, str], contract: Contract
) -> DataFrame:
    def build_offender_sql(
        condition: str, rule: str, column_name: str, value: str, weight: str
    ) -> str:
        entry = f"struct({rule} AS rule, {column_name} AS column_name, {value} AS value, {weight} AS weight)"
        return f"if({condition}, {entry}, NULL)"

    has_session = (
        HAS_SESSION_SQL
        if schema_issues.keys().isdisjoint(CANONICAL_SORT_COLUMNS)
        else "false"
    )
    entries = (
        build_offender_sql(
            "check_no IS NOT NULL",
            "rule",
            "column_name",
            "value",
            "if(value IS NULL, lines, 1L)",
        ),
        build_offender_sql(
            f"{has_session} AND {IS_OUT_OF_SEQUENCE}",
            "'click_order_sequence'",
            f"'{ORDER}'",
            SESSION_KEY_SQL,
            "1L",
        ),
        build_offender_sql(
            f"{has_session} AND {HAS_DUPLICATE_ORDER}",
            "'duplicate_click_order'",
            f"'{ORDER}'",
            SESSION_KEY_SQL,
            "1L",
        ),
    )
    summary_df = summarize_order_bitmaps(evidence, _ENTRY_KEYS, ["lines"])
    labelled_df = summary_df.selectExpr(
        "*", *check_names_sql(_get_applicable_checks(schema_issues, contract))
    )
    return labelled_df.selectExpr(f"inline(array({', '.join(entries)}))").where(
        "rule IS NOT NULL"
    )


def summarize_offenders(offenders_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate distinct, weighted values by `keys` into an `offenders` count and the first few `observed` values."""
    samples = top_n_per_group(
        offenders_df.where("value IS NOT NULL"), keys, "value", MAX_OFFENDER_SAMPLES
    )
    combined_df = offenders_df.selectExpr(
        *keys, "string(NULL) AS value", "weight"
    ).union(samples.selectExpr(*keys, "value", "0L"))
    issues = combined_df.groupBy(*keys).agg(
        expr("sum(weight) AS offenders"),
        expr("sort_array(collect_list(value)) AS shown"),
    )
    suffix_sql = "if(offenders > size(shown), concat(' (+', offenders - size(shown), ' more)'), '')"
    observed_sql = f"if(size(shown) > 0, concat('{{', array_join(shown, ', '), '}}', {suffix_sql}), NULL)"
    return issues.selectExpr(*keys, "offenders", f"{observed_sql} AS observed")


def build_validation_report(
    clicks: DataFrame,
    contract: Contract = SHOP_CONTRACT,
    require_all_months: bool = True,
    severities: Severities = ALL_FATAL,
) -> DataFrame:
    """Return one row per failed rule and column, with its severity, offender count and first few values in lexical order.

    The table is scanned twice: once for all checks, and once to fully compare the few rows that share a session and order.
    """
    offenders_df = ValidationScan.of(clicks, contract).offenders(require_all_months)
    issues = summarize_offenders(offenders_df, ["rule", "column_name"])
    return issues.selectExpr(
        "rule",
        "column_name",
        f"{severities.of_issue()} AS severity",
        "offenders",
        "observed",
    )


def _parse_draft_rule(spark: SparkSession, draft: Row, dtype: str) -> ColumnRule:
    if draft.match_pattern is not None:
        try:
            build_value_grid(spark).selectExpr(
                f"'' RLIKE {sql_string_literal(draft.match_pattern)}"
            ).collect()
        except PySparkException as error:
            raise ValueError(
                f"malformed pattern for {draft.column_name}: {draft.match_pattern!r}"
            ) from error
    if dtype == "string":
        return ColumnRule(
            draft.column_name, dtype, draft.nulls_allowed, pattern=draft.match_pattern
        )
    allowed_values = draft.allowed_values and [
        value for value in draft.allowed_values if value is not None
    ]
    return ColumnRule(
        draft.column_name,
        dtype,
        draft.nulls_allowed,
        allowed_values,
        draft.min_value,
        draft.max_value,
        draft.match_pattern,
    )


def evaluate_draft_contracts(
    clicks: DataFrame, drafts: DataFrame, contract: Contract = SHOP_CONTRACT
) -> DataFrame:
    """Count the rows and values that each draft contract's rules would reject, in a single pass over the clicks.

    `drafts` is a config table with one row per contract_version and column_name; it is compiled into predicates.
    """
    spark = clicks.sparkSession
    checks: list[Check] = []
    rule_rows = []
    for draft in drafts.distinct().collect():
        if draft.column_name not in CLICK_COLUMNS:
            rule_rows.append(
                (draft.contract_version, draft.column_name, "missing_column", None)
            )
            continue
        for check in build_column_checks(
            [_parse_draft_rule(spark, draft, contract.rule(draft.column_name).dtype)]
        ):
            if check not in checks:
                checks.append(check)
            rule_rows.append(
                (
                    draft.contract_version,
                    check.column_name,
                    check.rule,
                    checks.index(check),
                )
            )

    failures = (
        failed_checks(clicks, checks)
        if checks
        else create_literal_df(spark, [], "check_no bigint, value string")
    )
    counts = failures.groupBy("check_no").agg(
        expr("count(*) AS row_total"), expr("count(DISTINCT value) AS value_total")
    )
    rules_df = create_literal_df(
        spark,
        rule_rows,
        "contract_version string, column_name string, rule string, check_no bigint",
    )
    return rules_df.join(broadcast(counts), "check_no", "left").selectExpr(
        "contract_version",
        "column_name",
        "rule",
        "if(check_no IS NULL, NULL, coalesce(row_total, 0)) AS offending_rows",
        "if(check_no IS NULL, NULL, coalesce(value_total, 0)) AS offending_values",
        "check_no IS NOT NULL AND row_total IS NULL AS passed",
    )


def compute_daily_quality(
    click_log: DataFrame, contract: Contract = SHOP_CONTRACT
) -> DataFrame:
    """Count total rows and rows failing each rule type per arrival date. `click_log` may be a streaming DataFrame."""
    checks = build_column_checks(contract.rules)
    rule_by_metric = {
        "null_rows": "null_values",
        "allowed_values_rows": "allowed_values",
        "range_rows": "range",
        "pattern_rows": "pattern",
    }
    flags = click_log.selectExpr(
        "CAST(received_at AS DATE) AS arrival_date",
        *(
            f"{' OR '.join(c.fails for c in checks if c.rule == rule) or 'false'} AS {name}"
            for name, rule in rule_by_metric.items()
        ),
    )
    return flags.groupBy("arrival_date").agg(
        expr("count(*) AS row_count"),
        *(expr(f"count_if({name}) AS {name}") for name in rule_by_metric),
        expr(f"count_if({' OR '.join(rule_by_metric)}) AS invalid_rows"),
    )
