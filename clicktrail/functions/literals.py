"""Format Python values as Spark SQL literals."""

from __future__ import annotations

from collections.abc import Iterable


def sql_string_literal(value: str) -> str:
    """Quote and escape `value` as a SQL string literal, also guarding against `${...}` variable substitution."""
    escaped = value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\u007B")
    return f"'{escaped}'"


def sql_literal(value: str | int | float) -> str:
    """Format `value` as a STRING, BIGINT or DOUBLE literal."""
    if isinstance(value, str):
        return sql_string_literal(value)
    return f"{float(value)!r}D" if isinstance(value, float) else f"{int(value)}L"


def sql_literal_list(values: Iterable[str | int | float]) -> str:
    """Format `values` as comma-separated literals for use in `IN (...)` and `array(...)`."""
    return ", ".join(map(sql_literal, values))
