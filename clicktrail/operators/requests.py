"""Validate scoring requests: check each predictor's domain, then the consistency of the session history."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from clicktrail.contract import (
    CATEGORY_COLUMN,
    NO_CATEGORY,
    SHOP_CONTRACT,
    ColumnRule,
    Contract,
)
from clicktrail.functions.numeric import safe_divide
from clicktrail.operators.features import (
    CATEGORICAL_PREDICTORS,
    CURRENT,
    PREVIOUS_CATEGORY,
)
from clicktrail.operators.validation import Check, build_column_checks

# Upper bounds for the price and click counts in a request.
MAX_PRICE = 1000
MAX_CLICKS = 500

_HISTORY_CHECKS = (
    Check(
        "history_inconsistent",
        "distinct_categories_so_far",
        "distinct_categories_so_far > clicks_so_far",
    ),
    Check(
        "history_inconsistent",
        "count_current_category_so_far",
        "count_current_category_so_far > clicks_so_far",
    ),
    Check(
        "history_inconsistent",
        PREVIOUS_CATEGORY,
        f"({PREVIOUS_CATEGORY} = {NO_CATEGORY}) != (clicks_so_far = 1)",
    ),
)


def build_request_rules(contract: Contract = SHOP_CONTRACT) -> list[ColumnRule]:
    """Build a validation rule for each predictor. Rules for categorical predictors come from the contract."""
    return [
        replace(contract.rule(CATEGORY_COLUMN), name=CURRENT),
        ColumnRule(PREVIOUS_CATEGORY, allowed_values=(NO_CATEGORY, *contract.classes)),
        *(
            contract.rule(name)
            for name in CATEGORICAL_PREDICTORS
            if name not in (CURRENT, PREVIOUS_CATEGORY)
        ),
        ColumnRule("price", min_value=1, max_value=MAX_PRICE),
        ColumnRule("clicks_so_far", min_value=1, max_value=MAX_CLICKS),
        ColumnRule(
            "distinct_categories_so_far", min_value=1, max_value=len(contract.classes)
        ),
        ColumnRule("count_current_category_so_far", min_value=1, max_value=MAX_CLICKS),
    ]


def _build_field_checks(contract: Contract) -> list[Check]:
    def get_rule_name(check: Check) -> str:
        if check.rule == "null_values":
            return "missing_field"
        return (
            "invalid_category"
            if check.column_name in CATEGORICAL_PREDICTORS
            else "out_of_range"
        )

    return [
        check._replace(rule=get_rule_name(check))
        for check in build_column_checks(build_request_rules(contract))
    ]


def valid_request_predicate(contract: Contract = SHOP_CONTRACT) -> str:
    """Return a SQL predicate that is true for requests that can be scored. It never evaluates to null."""
    return f"(NOT coalesce({' OR '.join(check.fails for check in (*_build_field_checks(contract), *_HISTORY_CHECKS))}, true))"


def filter_valid_requests(
    requests: DataFrame, contract: Contract = SHOP_CONTRACT
) -> DataFrame:
    return requests.where(valid_request_predicate(contract))


def get_rejected_requests(
    requests: DataFrame, contract: Contract = SHOP_CONTRACT
) -> DataFrame:
    """Return invalid requests with their `issues`. History issues are reported only if all field checks pass."""

    def build_issues_sql(checks) -> str:
        issues = ", ".join(
            f"if({predicate}, struct('{column}' AS column_name, '{rule}' AS rule, bigint({column}) AS observed), NULL)"
            for rule, column, predicate in checks
        )
        return f"array_compact(array({issues}))"

    invalid_df = requests.where(f"NOT {valid_request_predicate(contract)}").withColumn(
        "issues", expr(build_issues_sql(_build_field_checks(contract)))
    )
    return invalid_df.withColumn(
        "issues",
        expr(f"if(size(issues) > 0, issues, {build_issues_sql(_HISTORY_CHECKS)})"),
    )


def compute_request_drift(requests: DataFrame, train_df: DataFrame) -> DataFrame:
    """Compare the frequency of each categorical predictor's codes between the training data and the requests."""
    combined_df = train_df.selectExpr(*CATEGORICAL_PREDICTORS, "true AS trained").union(
        requests.selectExpr(*CATEGORICAL_PREDICTORS, "false")
    )
    counts = (
        combined_df.unpivot(
            "trained", list(CATEGORICAL_PREDICTORS), "predictor", "code"
        )
        .groupBy("predictor", "code")
        .agg(
            expr("count_if(trained) AS train_rows"),
            expr("count_if(NOT trained) AS request_rows"),
        )
    )
    share_exprs = (
        f"{safe_divide(f'{source}_rows', f'sum({source}_rows) OVER (PARTITION BY predictor)')} AS {source}_share"
        for source in ("train", "request")
    )
    return counts.selectExpr("*", *share_exprs, "train_rows = 0 AS unseen")
