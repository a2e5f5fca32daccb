"""Severity levels for validation issues. Only fatal issues block data from moving downstream."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from clicktrail.contract import CLICK_COLUMNS

FATAL, WARNING, INFO = LEVELS = ("fatal", "warning", "info")
ANY_COLUMN = "*"

# Files with colliding headers or hidden names produce no rows, so those two rules are always fatal.
CONFIGURABLE_RULES = (
    "missing_column",
    "dtype",
    "null_values",
    "allowed_values",
    "range",
    "pattern",
    "duplicate_rows",
    "duplicate_click_order",
    "click_order_sequence",
    "month_coverage",
)


@dataclass(frozen=True)
class Severities:
    """A level by rule and then by column, as in `{"pattern": {"*": "info"}, "range": {"price": "warning"}}`.

    A named column goes before `ANY_COLUMN`, and whatever is not set is fatal. They never change which issues are found.
    """

    levels: Mapping[str, Mapping[str, str]] = field(default_factory=dict)

    def __post_init__(self) -> None:
        for rule, column_levels in self.levels.items():
            if rule not in CONFIGURABLE_RULES:
                raise ValueError(
                    f"a severity can be set for {CONFIGURABLE_RULES}, not for {rule!r}"
                )
            for column, level in column_levels.items():
                if column not in (ANY_COLUMN, *CLICK_COLUMNS) or level not in LEVELS:
                    raise ValueError(
                        f"{rule} needs a click column or '*' and one of {LEVELS}, not {column}: {level}"
                    )

    def of_issue(self) -> str:
        """Return a SQL expression that maps a row's `rule` and `column_name` to a severity level."""
        column_cases, wildcard_cases = [], []
        for rule, column_levels in self.levels.items():
            for column, level in column_levels.items():
                if column == ANY_COLUMN:
                    wildcard_cases.append(f"WHEN rule = '{rule}' THEN '{level}'")
                else:
                    column_cases.append(
                        f"WHEN rule = '{rule}' AND column_name = '{column}' THEN '{level}'"
                    )
        return (
            f"CASE {' '.join(column_cases + wildcard_cases)} ELSE '{FATAL}' END"
            if column_cases or wildcard_cases
            else f"'{FATAL}'"
        )


ALL_FATAL = Severities()

_DISPLAY_ATTRIBUTES = dict.fromkeys(
    ("colour", "location", "model_photography", "price", "price_2", "page"), WARNING
)

# Accepts files with valid sessions and categories, even if product, display or country values are invalid.
LENIENT = Severities(
    {
        "pattern": {ANY_COLUMN: INFO},
        "allowed_values": _DISPLAY_ATTRIBUTES,
        "range": {**_DISPLAY_ATTRIBUTES, "country": INFO},
    }
)
