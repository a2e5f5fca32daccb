"""Descriptive tables and headline metrics from a single pass over the clicks, plus reconciliation of reported values."""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from clicktrail.contract import (
    CATEGORY_COLUMN,
    CLICK_COLUMNS,
    ORDER,
    PRODUCT_COLUMN,
    SHOP_CONTRACT,
    Contract,
)
from clicktrail.functions.numeric import percent
from clicktrail.functions.text import parse_decimal
from clicktrail.operators import describe, transitions
from clicktrail.operators.blocks import SessionBlocks
from clicktrail.operators.counting import count_by, create_literal_df
from clicktrail.operators.features import CURRENT, LABEL
from clicktrail.operators.lookup import materialize_lookup
from clicktrail.session import run_concurrently

SALE_CATEGORY = 4
METRIC_TOLERANCE = 1e-9

# Grouping sets to count. `depth` is set only on a session's last click, so counting it counts sessions.
_GROUPING_SETS = {
    "moves": (CATEGORY_COLUMN, LABEL),
    "products": (CATEGORY_COLUMN, PRODUCT_COLUMN),
    "sessions": ("month", "day", "depth"),
    "countries": ("country", "null_cells", "repeated"),
    "prices": ("price", "price_2"),
    "codes": describe.CODED_COLUMNS,
}
_GROUPING_COLUMNS = tuple(
    dict.fromkeys(name for names in _GROUPING_SETS.values() for name in names)
)
_DATE_COLUMNS = ("year", "month", "day")
_COLUMN_TYPES = {
    PRODUCT_COLUMN: "string",
    "null_cells": "int",
    "repeated": "boolean",
    "tally": "string",
}

DAILY_COUNTS_SCHEMA = ", ".join(
    f"{name} {_COLUMN_TYPES.get(name, 'bigint')}"
    for name in (*_GROUPING_COLUMNS, "year", "tally", "click_count")
)

# The contract's allowed codes bound the size of these sets, so each is processed in one task without a shuffle.
_BOUNDED_GROUPING_SETS = ("moves", "countries", "codes")

# Descriptive tables, grouped by the action that collects them. Tables in a group share their label lookups.
_COLLECT_GROUPS = (
    ("session_depth", "depth_buckets", "months", "transitions"),
    ("price", "price_histogram", "product_letters", "spread"),
    ("categories", "stickiness", "letter_anomalies"),
    ("countries", "codes"),
)
DESCRIPTIVE_TABLES = tuple(name for group in _COLLECT_GROUPS for name in group)

_HEADLINE_TABLES = (
    "session_depth",
    "months",
    "categories",
    "stickiness",
    "countries",
    "price",
    "letter_anomalies",
    "spread",
)

RecordsByTable = Mapping[str, Sequence[Mapping[str, Any]]]


def _tallies(
    blocks: SessionBlocks, contract: Contract, extra_keys: Sequence[str] = ()
) -> DataFrame:
    clicks = transitions.with_next_category(
        blocks.shifted(next_order=(ORDER, 1)), contract
    ).selectExpr(
        "*",
        f"if({LABEL} IS NULL, {ORDER}, NULL) AS depth",
        f"{' + '.join(f'int({name} IS NULL)' for name in CLICK_COLUMNS)} AS null_cells",
        f"next_order <=> {ORDER} AS repeated",
    )
    when_clauses = " ".join(
        f"WHEN {' + '.join(f'grouping({name})' for name in names)} = 0 THEN '{set_name}'"
        for set_name, names in _GROUPING_SETS.items()
    )
    columns, *grouping_sets = (
        list(dict.fromkeys((*names, *extra_keys)))
        for names in (_GROUPING_COLUMNS, *_GROUPING_SETS.values())
    )
    return clicks.groupingSets(grouping_sets, *columns).agg(
        expr(f"CASE {when_clauses} END AS tally"), expr("count(*) AS click_count")
    )


def aggregate_daily_counts(
    blocks: SessionBlocks, contract: Contract = SHOP_CONTRACT
) -> DataFrame:
    """Aggregate the `DescriptiveStats` counts per session date. No session spans two dates, so they are additive."""
    return _tallies(blocks, contract, _DATE_COLUMNS)


@dataclass(frozen=True)
class DescriptiveStats:
    """Materialized counts of the clean clicks, used to derive every descriptive table without rereading the clicks.

    When `small` is true, the counts fit the broadcast limit and no table requires a shuffle.
    """

    counts: DataFrame
    small: bool
    codebook: DataFrame
    contract: Contract

    @classmethod
    def of(
        cls,
        blocks: SessionBlocks,
        codebook: DataFrame,
        contract: Contract = SHOP_CONTRACT,
    ) -> DescriptiveStats:
        return cls(*materialize_lookup(_tallies(blocks, contract)), codebook, contract)

    @classmethod
    def merged(
        cls,
        daily_counts: DataFrame,
        codebook: DataFrame,
        contract: Contract = SHOP_CONTRACT,
    ) -> DescriptiveStats:
        """Merge the output of `aggregate_daily_counts` into statistics covering all of its dates."""
        masked_df = daily_counts.withColumns(
            {
                name: expr(f"if(tally = 'sessions', {name}, NULL)")
                for name in _DATE_COLUMNS
            }
        )
        return cls(
            *materialize_lookup(
                count_by(masked_df, [*_GROUPING_COLUMNS, "tally"], "click_count")
            ),
            codebook,
            contract,
        )

    def _tally(self, set_name: str) -> DataFrame:
        counts = self.counts.where(f"tally = '{set_name}'").selectExpr(
            *_GROUPING_SETS[set_name], "click_count"
        )
        return (
            counts.coalesce(1)
            if self.small or set_name in _BOUNDED_GROUPING_SETS
            else counts
        )

    def _moves(self) -> DataFrame:
        return (
            self._tally("moves")
            .where(f"{LABEL} IS NOT NULL")
            .toDF(CURRENT, LABEL, "moves")
        )

    def _sessions(self) -> DataFrame:
        return (
            self._tally("sessions")
            .where("depth IS NOT NULL")
            .withColumnRenamed("click_count", "sessions")
        )

    def _spread(self) -> DataFrame:
        single_click_sql, sessions_sql = (
            f"sum(if({condition}, click_count, 0))"
            for condition in ("depth = 1", "depth > 0")
        )
        return (self.counts.coalesce(1) if self.small else self.counts).selectExpr(
            "array_sort(collect_set(month)) AS months",
            "bigint(size(collect_set(day))) AS days",
            "bigint(size(collect_set(colour))) AS colours",
            f"count(DISTINCT {PRODUCT_COLUMN}) AS products",
            f"coalesce({single_click_sql}, 0) AS single_click_sessions",
            f"{percent(single_click_sql, sessions_sql)} AS single_click_session_pct",
            "coalesce(sum(null_cells * click_count), 0) AS null_cells",
            "coalesce(sum(if(repeated, click_count, 0)), 0) AS repeats",
        )

    def tables(self, names: Sequence[str] = DESCRIPTIVE_TABLES) -> dict[str, DataFrame]:
        """Build the named descriptive tables. Each has at most a few dozen rows."""
        codebook, contract = self.codebook, self.contract
        builders = {
            "session_depth": lambda: describe.compute_depth_statistics(
                self._sessions()
            ),
            "depth_buckets": lambda: describe.depth_buckets(self._sessions()),
            "months": lambda: describe.month_coverage(self._sessions()),
            "categories": lambda: describe.compute_category_frequency(
                self._tally("moves"), codebook, contract
            ),
            "transitions": lambda: transitions.compute_transition_shares(
                self._moves(), contract
            ),
            "stickiness": lambda: transitions.compute_category_stickiness(
                self._moves(), codebook, contract
            ),
            "countries": lambda: describe.top_countries(
                self._tally("countries"), codebook
            ),
            "codes": lambda: describe.compute_code_frequency(
                self._tally("codes"), codebook
            ),
            "price": lambda: describe.price_summary(
                self._tally("prices"), few_prices=self.small
            ),
            "price_histogram": lambda: describe.price_histogram(
                self._tally("prices"), few_prices=self.small
            ),
            "product_letters": lambda: describe.count_product_prefixes(
                self._tally("products")
            ),
            "letter_anomalies": lambda: describe.find_prefix_anomalies(
                self._tally("products"), codebook
            ),
            "spread": self._spread,
        }
        return {name: builders[name]() for name in names}

    def records(self, names: Sequence[str] = DESCRIPTIVE_TABLES) -> RecordsByTable:
        """Collect the rows of the named tables, sorting each table by its columns from left to right."""
        row_json_sql = "to_json(struct(*), map('ignoreNullFields', 'false'))"

        def collect_group(group: Sequence[str]) -> list[tuple[str, str]]:
            json_dfs = (
                df.selectExpr(f"'{name}'", row_json_sql)
                for name, df in self.tables(group).items()
            )
            return reduce(DataFrame.union, json_dfs).collect()

        groups = filter(
            None,
            ([name for name in group if name in names] for group in _COLLECT_GROUPS),
        )
        records_by_table = defaultdict(list)
        for group_rows in run_concurrently(
            self.counts.sparkSession,
            *(partial(collect_group, group) for group in groups),
        ):
            for name, row_json in group_rows:
                records_by_table[name].append(json.loads(row_json))
        return {
            name: sorted(records_by_table[name], key=lambda row: list(row.values()))
            for name in names
        }

    def headline(self) -> DataFrame:
        """Return the result of `compute_headline_metrics` as a single-row DataFrame."""
        metrics = compute_headline_metrics(self.records(_HEADLINE_TABLES))
        type_by_suffix = {
            "pct": "double",
            "mean": "double",
            "median": "double",
            "label": "string",
            "list": "string",
        }
        schema = ", ".join(
            f"`{name}` {type_by_suffix.get(name.rpartition('_')[2], 'bigint')}"
            for name in metrics
        )
        return create_literal_df(
            self.counts.sparkSession, [list(metrics.values())], schema
        )


def compute_headline_metrics(records: RecordsByTable) -> dict[str, Any]:
    """Compute the metrics quoted in reports. With no clicks, counts and percentages are 0 and the rest are null."""
    (depth,), (stickiness,), (price,), (spread,) = map(
        records.get, ("session_depth", "stickiness", "price", "spread")
    )
    top_country, prefix_anomaly = (
        next(iter(records[name]), {}) for name in ("countries", "letter_anomalies")
    )
    busiest_month = next(
        (month for month in records["months"] if month["is_busiest"]), {}
    )
    categories = {
        row["code"]: row for row in records["categories"] if row["click_count"]
    }
    top_category = max(
        categories.values(),
        key=lambda row: (row["click_count"], -row["code"]),
        default={},
    )
    top_transition = stickiness if depth["sessions"] else {}
    return {
        "rows": price["click_count"],
        "sessions": depth["sessions"],
        "clicks": price["click_count"],
        "target_rows": stickiness["moves"],
        "months_count": len(spread["months"]),
        "months_list": str(spread["months"]) if depth["sessions"] else None,
        "days_count": spread["days"],
        "distinct_countries": top_country.get("distinct_countries", 0),
        "distinct_products": spread["products"],
        "distinct_colours": spread["colours"],
        "clicks_per_session_mean": depth["depth_mean"],
        "clicks_per_session_median": depth["depth_median"],
        "clicks_per_session_max": depth["depth_max"],
        "single_click_session_pct": spread["single_click_session_pct"],
        "top_category_code": top_category.get("code"),
        "top_category_label": top_category.get("label"),
        "top_category_share_pct": top_category.get("share_pct", 0.0),
        "sale_category_share_pct": categories.get(SALE_CATEGORY, {}).get(
            "share_pct", 0.0
        ),
        "next_same_category_pct": stickiness["same_pct"],
        "strongest_transition_from_label": top_transition.get("from_label"),
        "strongest_transition_to_label": top_transition.get("to_label"),
        "strongest_transition_prob_pct": stickiness["switch_pct"],
        "top_country_code": top_country.get("code"),
        "top_country_label": top_country.get("label"),
        "top_country_share_pct": top_country.get("share_pct", 0.0),
        "busiest_month": busiest_month.get("month"),
        "busiest_month_clicks": busiest_month.get("click_count", 0),
        "busiest_month_share_pct": busiest_month.get("share_pct", 0.0),
        "price_min": price["price_min"],
        "price_max": price["price_max"],
        "price_median": price["price_median"],
        "price_above_category_avg_pct": price["above_category_avg_pct"],
        "null_total": spread["null_cells"],
        "duplicate_rows": spread["repeats"],
        "first_letter_mismatch_count": prefix_anomaly.get("mismatch_total", 0),
    }


def reconcile_metrics(
    claims: DataFrame, actuals: DataFrame, section: str = "headline"
) -> DataFrame:
    """Compare each claim `(claim_id, metric_ref, stated)` with the single row of metrics in `actuals`.

    The verdict is match, mismatch or unknown_metric. `metric_ref` is `<section>.<column>`, with an optional `file#`
    prefix. Numbers must match within a tolerance; strings must match exactly.
    """
    stack_args = ", ".join(
        f"'{section}.{name}', "
        + (
            f"double(NULL), `{name}`"
            if dtype == "string"
            else f"double(`{name}`), string(NULL)"
        )
        for name, dtype in actuals.dtypes
    )
    metrics = actuals.selectExpr(
        f"stack({len(actuals.columns)}, {stack_args}) AS (metric, actual_number, actual_text)"
    )
    match_sql = f"abs({parse_decimal('stated')} - actual_number) <= {METRIC_TOLERANCE}D OR stated = actual_text"
    verdict_sql = f"CASE WHEN metric IS NULL THEN 'unknown_metric' WHEN {match_sql} THEN 'match' ELSE 'mismatch' END"
    joined_df = claims.join(
        broadcast(metrics),
        expr("metric = substring(metric_ref, instr(metric_ref, '#') + 1)"),
        "left",
    )
    return joined_df.selectExpr(
        "claim_id", f"{verdict_sql} AS verdict", "actual_number", "actual_text"
    )
