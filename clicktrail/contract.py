"""The data contract: click columns, their validation rules, and the months assigned to each split."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from typing import Any

from clicktrail.functions.literals import sql_literal_list, sql_string_literal

ORDER = "click_order"
CATEGORY_COLUMN = "page_1_main_category"
PRODUCT_COLUMN = "page_2_clothing_model"

CLICK_COLUMNS = (
    "year",
    "month",
    "day",
    ORDER,
    "country",
    "session_id",
    CATEGORY_COLUMN,
    PRODUCT_COLUMN,
    "colour",
    "location",
    "model_photography",
    "price",
    "price_2",
    "page",
)
CLEAN_COLUMNS = (*CLICK_COLUMNS, "session_key")
CANONICAL_SORT_COLUMNS = ("year", "month", "day", "session_id", ORDER)

# The most selective column comes first, so sorting by this key rarely has to compare the others.
SESSION_COLUMNS = ("session_id", "day", "month", "year")
ATTRIBUTE_COLUMNS = tuple(
    name for name in CLICK_COLUMNS if name not in CANONICAL_SORT_COLUMNS
)

TRAIN, VALIDATION, TEST = SPLITS = ("train", "validation", "test")
UNKNOWN_SPLIT = "unknown"

# Sentinel category used where there is no click: before a session's first click or after its last.
NO_CATEGORY = 0


@dataclass(frozen=True)
class ColumnRule:
    """Validation constraints for one column. Bounds are inclusive; `pattern` is anchored at the start of the value."""

    name: str
    dtype: str = "bigint"
    nullable: bool = False
    allowed_values: tuple[int, ...] | None = None
    min_value: int | None = None
    max_value: int | None = None
    pattern: str | None = None

    def __post_init__(self) -> None:
        if self.allowed_values is not None:
            object.__setattr__(
                self, "allowed_values", tuple(sorted(set(self.allowed_values)))
            )

    def breaches(self) -> dict[str, str]:
        """Return SQL predicates that match invalid rows, keyed by rule name. A null violates only `null_values`."""
        predicates = {}
        if not self.nullable:
            predicates["null_values"] = f"{self.name} IS NULL"
        if self.allowed_values:
            predicates["allowed_values"] = (
                f"{self.name} NOT IN ({sql_literal_list(self.allowed_values)})"
            )
        elif self.allowed_values is not None:
            predicates["allowed_values"] = f"{self.name} IS NOT NULL"
        bounds = (("<", self.min_value), (">", self.max_value))
        out_of_range = [
            f"{self.name} {op} {int(bound)}"
            for op, bound in bounds
            if bound is not None
        ]
        if out_of_range:
            predicates["range"] = f"({' OR '.join(out_of_range)})"
        if self.pattern is not None:
            anchored_pattern = sql_string_literal(rf"\A(?:{self.pattern})")
            predicates["pattern"] = (
                f"CAST({self.name} AS STRING) NOT RLIKE {anchored_pattern}"
            )
        return predicates

    def codes(self) -> Sequence[int]:
        """Return all values the rule allows. Requires either `allowed_values` or both bounds."""
        low, high = self.min_value, self.max_value
        if self.allowed_values is None:
            if low is None or high is None:
                raise ValueError(f"the rule for {self.name} allows codes without end")
            return range(low, high + 1)
        return [
            code
            for code in self.allowed_values
            if (low is None or low <= code) and (high is None or code <= high)
        ]

    def is_broken(self) -> str:
        """Return a null-safe SQL predicate that matches rows violating any constraint of this rule."""
        return f"coalesce({' OR '.join(self.breaches().values()) or 'false'}, false)"


@dataclass(frozen=True)
class Contract:
    """One rule per click column, in schema order, and the months of the chronological splits."""

    rules: tuple[ColumnRule, ...]
    split_months: Mapping[str, tuple[int, ...]]
    version: str = "1.0"

    def __post_init__(self) -> None:
        if tuple(rule.name for rule in self.rules) != CLICK_COLUMNS:
            raise ValueError(
                f"a contract needs one rule for each of {CLICK_COLUMNS}, in that order"
            )
        if any(rule.nullable for rule in self.rules):
            raise ValueError("click columns cannot be nullable")
        if not self.classes or min(self.classes) <= NO_CATEGORY:
            raise ValueError(
                f"{CATEGORY_COLUMN} needs a list of allowed values, all above {NO_CATEGORY}"
            )
        if self.rule(ORDER).min_value != 1:
            raise ValueError(f"{ORDER} must start at 1")
        if set(self.split_months) != set(SPLITS):
            raise ValueError(f"split_months needs exactly the keys {SPLITS}")
        if len(self.months) != sum(map(len, self.split_months.values())) or not all(
            self.split_months.values()
        ):
            raise ValueError("every split needs months of its own")

    def rule(self, name: str) -> ColumnRule:
        return self.rules[CLICK_COLUMNS.index(name)]

    def with_rule(self, rule: ColumnRule) -> Contract:
        """Return a copy in which `rule` replaces the existing rule for its column."""
        return replace(
            self,
            rules=tuple(
                rule if existing.name == rule.name else existing
                for existing in self.rules
            ),
        )

    @property
    def classes(self) -> tuple[int, ...]:
        """The category codes in ascending order. Probability arrays and confusion matrices follow this order."""
        return self.rule(CATEGORY_COLUMN).allowed_values or ()

    @property
    def months(self) -> tuple[int, ...]:
        return tuple(
            sorted({month for months in self.split_months.values() for month in months})
        )

    @property
    def schema(self) -> str:
        return ", ".join(f"{rule.name} {rule.dtype}" for rule in self.rules)

    def is_valid(self, columns: Sequence[str] = CLICK_COLUMNS) -> str:
        """Return a null-safe SQL predicate that matches rows with no nulls or rule violations in `columns`."""
        return f"(NOT ({' OR '.join(self.rule(name).is_broken() for name in columns)}))"

    def expectations(self) -> dict[tuple[str, str], str]:
        """Return readable expectations keyed by (rule, column). Rules on whole rows or headers use the column ''."""
        expectations = {
            ("header_collision", ""): "headers that stay distinct when normalized",
            ("unread_file", ""): "a file name that starts with neither '_' nor '.'",
            ("duplicate_rows", ""): "no row twice",
            ("duplicate_click_order", ORDER): "no order twice in a session",
            ("click_order_sequence", ORDER): "the orders 1..n in every session",
            (
                "month_coverage",
                "month",
            ): f"rows of each of the months {list(self.months)}",
        }
        for rule in self.rules:
            bounds = (("at least", rule.min_value), ("at most", rule.max_value))
            descriptions = {
                "missing_column": "a column of this name",
                "dtype": f"values of type {rule.dtype}",
                "null_values": "a value in every row",
                "allowed_values": f"one of {list(rule.allowed_values or ())}",
                "range": " and ".join(
                    f"{label} {bound}" for label, bound in bounds if bound is not None
                ),
                "pattern": f"text that matches {rule.pattern}",
            }
            expectations |= {
                (name, rule.name): descriptions[name]
                for name in ("missing_column", "dtype", *rule.breaches())
            }
        return expectations

    def to_dict(self) -> dict[str, Any]:
        return asdict(self)

    @classmethod
    def from_dict(cls, data: Mapping[str, Any]) -> Contract:
        return cls(
            rules=tuple(ColumnRule(**rule) for rule in data["rules"]),
            split_months={
                split: tuple(months) for split, months in data["split_months"].items()
            },
            version=data["version"],
        )


def _code_range(max_code: int) -> tuple[int, ...]:
    return tuple(range(1, max_code + 1))


# The column domains and split months of the shop's April-August 2008 click data.
SHOP_CONTRACT = Contract(
    rules=(
        ColumnRule("year", min_value=2008, max_value=2008),
        ColumnRule("month", allowed_values=(4, 5, 6, 7, 8)),
        ColumnRule("day", min_value=1, max_value=31),
        ColumnRule(ORDER, min_value=1),
        ColumnRule("country", min_value=1, max_value=47),
        ColumnRule("session_id", min_value=1),
        ColumnRule(CATEGORY_COLUMN, allowed_values=_code_range(4)),
        ColumnRule(PRODUCT_COLUMN, dtype="string", pattern=r"[A-P][0-9]+\z"),
        ColumnRule("colour", allowed_values=_code_range(14)),
        ColumnRule("location", allowed_values=_code_range(6)),
        ColumnRule("model_photography", allowed_values=_code_range(2)),
        ColumnRule("price", min_value=1),
        ColumnRule("price_2", allowed_values=_code_range(2)),
        ColumnRule("page", allowed_values=_code_range(5)),
    ),
    split_months={TRAIN: (4, 5, 6), VALIDATION: (7,), TEST: (8,)},
)
