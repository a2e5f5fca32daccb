"""Write the five CSV summaries of the descriptive stage and read them back by name."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from typing import Any, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from clicktrail.errors import MissingSummaryError, UnknownSummary
from clicktrail.sources.csv_tables import read_csv, write_small_csv
from clicktrail.sources.storage import Location

_SUMMARY_COLUMN_TYPES = {
    "place": "bigint",
    "item": "string",
    "label": "string",
    "amount": "bigint",
    "pct": "double",
}


class _SummarySpec(NamedTuple):
    """A summary's source table, its `item` format string, and the source columns for the remaining fields."""

    table: str
    item: str
    label: str | None
    amount: str
    pct: str | None


_SUMMARY_SPECS = {
    "main_category_frequency": _SummarySpec(
        "categories", "{code}", "label", "click_count", "share_pct"
    ),
    "clicks_per_session_buckets": _SummarySpec(
        "depth_buckets", "{bucket}", None, "sessions", None
    ),
    "transition_matrix_pct": _SummarySpec(
        "transitions", "{from_code}->{to_code}", None, "moves", "probability_pct"
    ),
    "top_countries": _SummarySpec(
        "countries", "{code}", "label", "click_count", "share_pct"
    ),
    "month_coverage": _SummarySpec(
        "months", "{month}", None, "click_count", "share_pct"
    ),
}

SUMMARY_NAMES = tuple(_SUMMARY_SPECS)
SUMMARIZED_TABLES = tuple(spec.table for spec in _SUMMARY_SPECS.values())


def summary_path(name: str) -> str:
    """Return a summary's path relative to the descriptive stage's output folder."""
    if name not in _SUMMARY_SPECS:
        raise UnknownSummary(
            f"there is no summary {name!r}; the summaries are {', '.join(SUMMARY_NAMES)}"
        )
    return f"summaries/{name}.csv"


def write_summaries(
    records: Mapping[str, Sequence[Mapping[str, Any]]], folder: Location
) -> None:
    """Write each summary to a single CSV file from the ordered rows of the `SUMMARIZED_TABLES`."""
    for name, (table, item_template, *source_cols) in _SUMMARY_SPECS.items():
        rows = [
            (rank, item_template.format(**row), *map(row.get, source_cols))
            for rank, row in enumerate(records[table], 1)
        ]
        write_small_csv(folder / summary_path(name), list(_SUMMARY_COLUMN_TYPES), rows)


def read_summary(folder: Location, name: str) -> DataFrame:
    """Read one stored summary as `(place, item, label, amount, pct)`, without reading other files or recomputing it.

    Raises `UnknownSummary` unless `name` exactly matches one of `SUMMARY_NAMES`, and `MissingSummaryError` if
    the file is missing or zero bytes long. A header-only file returns an empty DataFrame.
    """
    file = folder / summary_path(name)
    if not file.size_bytes():
        raise MissingSummaryError(f"{file.path} is missing or empty")
    return read_csv(
        file,
        StructType.fromDDL(", ".join(map(" ".join, _SUMMARY_COLUMN_TYPES.items()))),
    )


def read_summaries(folder: Location) -> DataFrame:
    """Return the union of all five summaries as `(summary, item, label, amount, pct)`."""
    summary_dfs = (
        read_summary(folder, name).selectExpr(f"'{name}' AS summary", "*").drop("place")
        for name in SUMMARY_NAMES
    )
    return reduce(DataFrame.union, summary_dfs)
