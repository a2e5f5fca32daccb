"""Ratios, percentages and rounding. Arguments and results are Spark SQL expressions."""

from __future__ import annotations

from collections.abc import Sequence

from clicktrail.functions.literals import sql_literal_list

REPORT_DECIMALS = 4
METRIC_DECIMALS = 6


def safe_divide(numerator: str, denominator: str) -> str:
    """Return `numerator / denominator`, or 0 if the denominator is zero or either operand is null."""
    return f"coalesce(try_divide({numerator}, {denominator}), 0D)"


def round_half_even(value: str, decimals: int = REPORT_DECIMALS) -> str:
    """Round `value` to `decimals` places using half-even (banker's) rounding."""
    return f"bround({value}, {decimals})"


def percent(numerator: str, denominator: str) -> str:
    """Return the rounded percentage. Multiplies before dividing so floating-point error does not shift exact ties."""
    return round_half_even(safe_divide(f"100D * ({numerator})", denominator))


def argmax_class(scores: str, classes: Sequence[int]) -> str:
    """Return the class with the highest value in the `scores` array. Ties resolve to the first class."""
    return f"get(array({sql_literal_list(classes)}), int(array_position({scores}, array_max({scores}))) - 1)"


def class_index(code: str, classes: Sequence[int]) -> str:
    """Return the zero-based index of `code` in `classes`, or -1 if it is not found."""
    return f"(int(array_position(array({sql_literal_list(classes)}), {code})) - 1)"


def score_for_class(scores: str, code: str, classes: Sequence[int]) -> str:
    """Return the element of the `scores` array for class `code`, or null if there is none."""
    return f"get({scores}, {class_index(code, classes)})"


def stickiness_grade(same_category_pct: str) -> str:
    """Map the percentage of same-category transitions to 'strongly', 'moderately' or 'weakly'."""
    return f"CASE WHEN {same_category_pct} >= 70 THEN 'strongly' WHEN {same_category_pct} >= 50 THEN 'moderately' ELSE 'weakly' END"
