"""Data leakage checks that validate every row of a feature table against the clean clicks it was built from."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from clicktrail.contract import (
    CATEGORY_COLUMN,
    ORDER,
    SESSION_COLUMNS,
    SHOP_CONTRACT,
    UNKNOWN_SPLIT,
    Contract,
)
from clicktrail.functions.literals import sql_literal_list
from clicktrail.functions.numeric import score_for_class
from clicktrail.functions.sessions import SESSION_KEY_SQL, split_for_month
from clicktrail.operators.blocks import BLOCK, BLOCK_KEY, SessionBlocks, block_index_sql
from clicktrail.operators.counting import build_value_grid
from clicktrail.operators.features import (
    FEATURE_COLUMNS,
    FEATURE_INPUTS,
    ID_COLUMNS,
    LABEL,
    PREDICTORS,
    build_features_from_blocks,
    split_manifest,
)

# Column name substrings that indicate leakage from future clicks.
FORBIDDEN_NAME_PARTS = ("future", "final", "next_", "last_", "session_length")
MIN_ROWS_PER_SPLIT = 4

# Lets click-level joins reuse the block partitioning. Otherwise Spark shuffles the rebuilt features again.
AUDIT_SPARK_CONF = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}

_CLICK_KEY = [*SESSION_COLUMNS, ORDER]
_BLOCK_CLICK_KEY = [*SESSION_COLUMNS, "home_block", ORDER]


def _with_expected_labels(clicks: DataFrame) -> DataFrame:
    """Return each click's key with the category at the next click_order, independently of the feature window code."""
    stacked = clicks.selectExpr(
        *SESSION_COLUMNS,
        f"stack(2, {ORDER}, NULL, {ORDER} - 1, {CATEGORY_COLUMN}) AS ({ORDER}, label)",
    )
    paired = stacked.groupBy(*_CLICK_KEY).agg(
        expr("max(label) AS expected_label"), expr("any(label IS NULL) AS clicked")
    )
    return paired.where("clicked").selectExpr(
        *_CLICK_KEY, "expected_label", "expected_label IS NULL AS is_last"
    )


def find_label_errors(labelled: DataFrame, clicks: DataFrame) -> DataFrame:
    """Return the rows where a labelled table disagrees with the click sequence.

    `finding` is final_click_kept, row_missing, wrong_label or, for a row with no matching clean click, unknown_click.
    """
    expected = _with_expected_labels(clicks)
    actual = labelled.selectExpr(
        *_CLICK_KEY, f"{LABEL} AS stated_label", "true AS stated"
    )
    finding_sql = """
        CASE WHEN is_last IS NULL THEN 'unknown_click'
             WHEN is_last THEN if(stated, 'final_click_kept', NULL)
             WHEN stated IS NULL THEN 'row_missing'
             WHEN stated_label IS DISTINCT FROM expected_label THEN 'wrong_label'
        END"""
    compared = expected.join(actual, _CLICK_KEY, "full").selectExpr(
        f"{SESSION_KEY_SQL} AS session_key",
        ORDER,
        f"{finding_sql} AS finding",
        "stated_label",
        "expected_label",
    )
    return compared.where("finding IS NOT NULL")


def find_forbidden_columns(
    columns: Sequence[str], predictors: Sequence[str] = PREDICTORS
) -> list[str]:
    """Return undeclared columns, and predictors whose names suggest leakage from future clicks."""
    declared = {*ID_COLUMNS, *predictors, "split", LABEL}
    return [
        name
        for name in columns
        if name not in declared
        or (name in predictors and any(part in name for part in FORBIDDEN_NAME_PARTS))
    ]


def leakage_audit(
    features: DataFrame,
    clicks: DataFrame,
    contract: Contract = SHOP_CONTRACT,
    build: Callable[[DataFrame], DataFrame] | None = None,
    predictors: Sequence[str] = PREDICTORS,
) -> DataFrame:
    """Run six leakage checks and return `(check_name, severity, checked, violations, passed)` for each.

    Both inputs should be materialized. The features are rebuilt with each session's last category perturbed, which
    must change the session's last label and none of the predictors. Pass `build` if the features were built from
    `clicks` by a custom function.
    """
    split_months = features.select("split", "month").distinct()
    is_wrong_split = f"split IS DISTINCT FROM {split_for_month(contract=contract)} OR split = '{UNKNOWN_SPLIT}'"
    has_insufficient_data = (
        f"labelled_rows < {MIN_ROWS_PER_SPLIT} OR NOT all_classes_present"
    )
    checks = [
        _run_sequence_checks(
            features,
            clicks,
            contract,
            build,
            [name for name in predictors if name in features.columns],
        ),
        build_value_grid(features.sparkSession).selectExpr(
            "'no_forbidden_future_columns'",
            f"{len(features.columns)}L",
            f"{len(find_forbidden_columns(features.columns, predictors))}L",
        ),
        split_months.selectExpr(
            "'month_split_boundaries_exact'", "count(*)", f"count_if({is_wrong_split})"
        ),
        split_manifest(features, contract).selectExpr(
            "'splits_have_all_classes_and_rows'",
            "count(*)",
            f"count_if({has_insufficient_data})",
        ),
    ]
    return reduce(DataFrame.union, checks).selectExpr(
        "check_name",
        "'fatal' AS severity",
        "checked",
        "violations",
        "violations = 0 AS passed",
    )


def _perturb_last_category(clicks: DataFrame, contract: Contract) -> SessionBlocks:
    """Change each session's last category, and add the original next-click category as `expected_label`.

    The last overlap row past a block boundary also looks like a final click, but is too far ahead to affect any label.
    """
    blocks = SessionBlocks.of(clicks.select(*_CLICK_KEY, *FEATURE_INPUTS))
    window = f"OVER (PARTITION BY {', '.join(BLOCK_KEY)} ORDER BY {ORDER})"
    expected_label_sql = f"if(lead({ORDER}) {window} - 1 = {ORDER}, lead({CATEGORY_COLUMN}) {window}, NULL) AS expected_label"
    rotated_category = score_for_class(
        f"array({sql_literal_list([*contract.classes[1:], contract.classes[0]])})",
        CATEGORY_COLUMN,
        contract.classes,
    )
    labelled = blocks.rows.selectExpr("*", expected_label_sql, f"{BLOCK} AS home_block")
    perturbed = labelled.withColumn(
        CATEGORY_COLUMN,
        expr(f"if(expected_label IS NULL, {rotated_category}, {CATEGORY_COLUMN})"),
    )
    return replace(blocks, rows=perturbed)


def _run_sequence_checks(
    features: DataFrame,
    clicks: DataFrame,
    contract: Contract,
    build: Callable[[DataFrame], DataFrame] | None,
    predictors: Sequence[str],
) -> DataFrame:
    """Run the three row-level checks. They share one shuffle by block, so long sessions do not cause skew."""
    blocks = _perturb_last_category(clicks, contract)
    predictor_struct = f"struct({', '.join(predictors)})"
    if build:
        perturbed = blocks.clicks()
        rebuilt_features = build(
            perturbed.select(*_CLICK_KEY, *FEATURE_INPUTS)
        ).selectExpr(*_CLICK_KEY, f"{predictor_struct} AS rebuilt", LABEL)
        rebuilt = perturbed.join(rebuilt_features.hint("merge"), _CLICK_KEY, "left")
    else:
        rebuilt_features = build_features_from_blocks(
            blocks,
            contract,
            (*FEATURE_COLUMNS, "home_block", "expected_label"),
            keep_last=True,
        )
        rebuilt = rebuilt_features.selectExpr(
            "*", f"if({LABEL} IS NULL, NULL, {predictor_struct}) AS rebuilt"
        )
    expected = rebuilt.selectExpr(
        *_BLOCK_CLICK_KEY,
        "expected_label",
        "expected_label IS NULL AS is_last",
        "rebuilt",
        f"{LABEL} AS rebuilt_label",
    )
    actual = features.selectExpr(
        *_CLICK_KEY,
        f"{block_index_sql()} AS home_block",
        f"{predictor_struct} AS stored",
        LABEL,
    )
    compared = expected.join(actual, _BLOCK_CLICK_KEY, "full")
    session_stats = compared.groupBy(*SESSION_COLUMNS).agg(
        expr("count(is_last) AS clicks"),
        expr("count(stored) AS feature_rows"),
        expr(
            f"count_if(stored IS NOT NULL AND ({LABEL} = expected_label) IS NOT TRUE) AS wrong_labels"
        ),
        expr("count_if(stored IS NOT NULL AND is_last) AS last_clicks_kept"),
        expr("count_if(stored != rebuilt) AS moved_predictors"),
        expr(
            f"max(if(rebuilt_label != expected_label, {ORDER}, 0)) AS last_moved_label"
        ),
    )
    check_exprs = {
        "target_shift_within_session": (
            "coalesce(sum(feature_rows), 0)",
            "coalesce(sum(wrong_labels), 0)",
        ),
        "final_clicks_removed": (
            "count(*)",
            "count_if(last_clicks_kept > 0 OR feature_rows != clicks - 1)",
        ),
        "past_aggregates_no_future_leak": (
            "count_if(clicks > 1)",
            "count_if(clicks > 1 AND (moved_predictors > 0 OR last_moved_label != clicks - 1))",
        ),
    }
    check_structs = ", ".join(
        f"struct('{name}' AS check_name, {checked} AS checked, {violations} AS violations)"
        for name, (checked, violations) in check_exprs.items()
    )
    return session_stats.selectExpr(f"array({check_structs}) AS checks").selectExpr(
        "inline(checks)"
    )
