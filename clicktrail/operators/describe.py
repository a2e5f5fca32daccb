"""Descriptive statistics for clean clicks and their sessions.

Each function first aggregates its input to counts, so it also accepts pre-aggregated rows weighted by `click_count`
(clicks) or `sessions` (sessions). Unpartitioned windows only process one row per code, month or letter.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from clicktrail.contract import (
    CATEGORY_COLUMN,
    ORDER,
    PRODUCT_COLUMN,
    SESSION_COLUMNS,
    SHOP_CONTRACT,
    Contract,
)
from clicktrail.functions.literals import sql_literal_list
from clicktrail.functions.numeric import percent, round_half_even
from clicktrail.functions.sessions import (
    DEPTH_BUCKETS,
    SESSION_KEY_SQL,
    depth_bucket,
    split_for_month,
)
from clicktrail.operators.blocks import SessionBlocks
from clicktrail.operators.counting import count_by, fill_missing_counts
from clicktrail.operators.labels import with_label, with_row_labels
from clicktrail.operators.ordering import with_running_total
from clicktrail.sources.storage import materialize

CODED_COLUMNS = ("colour", "location", "model_photography", "price_2", "page")
ABOVE_CATEGORY_AVERAGE = "price_2 = 1"

_CLICK_SHARE_SQL = f"{percent('click_count', 'sum(click_count) OVER ()')} AS share_pct"


def summarize_sessions(
    blocks: SessionBlocks, contract: Contract = SHOP_CONTRACT
) -> DataFrame:
    """Return one row per session with its depth, distinct counts, entry and exit category, and category switches."""
    clicks_df = blocks.shifted(next_category=(CATEGORY_COLUMN, 1)).clicks()
    distinct_categories_sql = " + ".join(
        f"max(bigint({CATEGORY_COLUMN} = {code}))" for code in contract.classes
    )
    measures = {
        "click_count": "count(*)",
        "distinct_categories": distinct_categories_sql,
        "distinct_products": f"count(DISTINCT {PRODUCT_COLUMN})",
        "entry_category": f"max(if({ORDER} = 1, {CATEGORY_COLUMN}, NULL))",
        "exit_category": f"max(if(next_category IS NULL, {CATEGORY_COLUMN}, NULL))",
        "switches": f"count_if(next_category != {CATEGORY_COLUMN})",
    }
    sessions_df = clicks_df.groupBy(*SESSION_COLUMNS).agg(
        *(expr(f"{sql} AS {name}") for name, sql in measures.items())
    )
    return sessions_df.selectExpr(
        f"{SESSION_KEY_SQL} AS session_key",
        f"{split_for_month(contract=contract)} AS split",
        *measures,
    )


def _quantile_sql(value_col: str, fraction: float) -> str:
    """Return SQL for an exact, linearly interpolated quantile, for use in `_compute_weighted_statistics`."""
    position = f"({fraction} * (overall.size - 1))"
    lower, upper = (
        f"min({value_col}) FILTER (WHERE reached > {round_fn}({position}))"
        for round_fn in ("floor", "ceil")
    )
    return round_half_even(
        f"{lower} + ({upper} - {lower}) * double(max({position} % 1))"
    )


def _mean(value_col: str, weight_col: str, window: str = "") -> str:
    return (
        f"sum(double({value_col}) * {weight_col}) {window} / sum({weight_col}) {window}"
    )


def _overall_stats_sql(value_col: str, weight_col: str, window: str = "") -> str:
    return f"struct(sum({weight_col}) {window} AS size, {_mean(value_col, weight_col, window)} AS mean) AS overall"


def _compute_weighted_statistics(
    ranked_df: DataFrame,
    value_col: str,
    weight_col: str,
    extra_measures: Mapping[str, str],
) -> DataFrame:
    """Compute the frequency-weighted count, min, max, mean, exact median and population standard deviation.

    Each row must also have `reached`, the inclusive cumulative weight, and `overall`, the total weight and mean.
    """
    measures = {
        weight_col: f"coalesce(sum({weight_col}), 0)",
        f"{value_col}_min": f"min({value_col})",
        f"{value_col}_max": f"max({value_col})",
        f"{value_col}_mean": round_half_even(_mean(value_col, weight_col)),
        f"{value_col}_median": _quantile_sql(value_col, 0.5),
        f"{value_col}_std": round_half_even(
            f"sqrt(sum(pow({value_col} - overall.mean, 2) * {weight_col}) / sum({weight_col}))"
        ),
        **extra_measures,
    }
    return ranked_df.selectExpr(*(f"{sql} AS {name}" for name, sql in measures.items()))


def compute_depth_statistics(sessions_df: DataFrame) -> DataFrame:
    """Return one row of summary statistics for session `depth`. Percentiles are exact and interpolated.

    An unpartitioned window is safe here because n clicks produce at most sqrt(2n) distinct depths.
    """
    percentile_exprs = {
        f"depth_p{percentile}": _quantile_sql("depth", percentile / 100)
        for percentile in (90, 99)
    }
    ranked_df = count_by(sessions_df, ["depth"], "sessions").selectExpr(
        "*",
        "sum(sessions) OVER (ORDER BY depth) AS reached",
        _overall_stats_sql("depth", "sessions", "OVER ()"),
    )
    return _compute_weighted_statistics(
        ranked_df, "depth", "sessions", percentile_exprs
    )


def depth_buckets(sessions_df: DataFrame) -> DataFrame:
    """Count sessions per depth bucket, including empty buckets."""
    counts_df = count_by(
        sessions_df.withColumn("bucket", expr(depth_bucket("depth"))),
        ["bucket"],
        "sessions",
    )
    return fill_missing_counts(counts_df, bucket=tuple(DEPTH_BUCKETS)).selectExpr(
        f"array_position(array({sql_literal_list(DEPTH_BUCKETS)}), bucket) AS bucket_no",
        "bucket",
        "sessions",
    )


def month_coverage(sessions_df: DataFrame) -> DataFrame:
    """Return clicks, sessions and traffic share per month. Ties for `is_busiest` go to the earliest month."""
    by_month = count_by(sessions_df, ["month", "depth"], "sessions").groupBy("month")
    totals_df = by_month.agg(
        expr("sum(depth * sessions) AS click_count"), expr("sum(sessions) AS sessions")
    )
    return totals_df.selectExpr(
        "*",
        _CLICK_SHARE_SQL,
        "row_number() OVER (ORDER BY click_count DESC, month) = 1 AS is_busiest",
    )


def compute_category_frequency(
    clicks_df: DataFrame, codebook_df: DataFrame, contract: Contract = SHOP_CONTRACT
) -> DataFrame:
    """Return the click count and share of every category in the contract, including those with no clicks."""
    counts_df = count_by(clicks_df, [CATEGORY_COLUMN], "click_count").withColumnRenamed(
        CATEGORY_COLUMN, "code"
    )
    labelled_df = with_label(
        fill_missing_counts(counts_df, code=contract.classes),
        codebook_df,
        CATEGORY_COLUMN,
    )
    return labelled_df.selectExpr("code", "label", "click_count", _CLICK_SHARE_SQL)


def compute_code_frequency(
    clicks_df: DataFrame, codebook_df: DataFrame, columns: Sequence[str] = CODED_COLUMNS
) -> DataFrame:
    """Return the click count and share of each observed code in `columns`, whose combined cardinality should be low."""
    codes_df = count_by(clicks_df, columns, "click_count").unpivot(
        "click_count", list(columns), "column_name", "code"
    )
    share_sql = percent(
        "click_count", "sum(click_count) OVER (PARTITION BY column_name)"
    )
    labelled_df = with_row_labels(
        count_by(codes_df, ["column_name", "code"], "click_count"), codebook_df
    )
    return labelled_df.selectExpr(
        "column_name", "code", "label", "click_count", f"{share_sql} AS share_pct"
    )


def top_countries(
    clicks_df: DataFrame, codebook_df: DataFrame, limit: int = 15
) -> DataFrame:
    """Return the top countries by click count, breaking ties by lowest code. Shares are relative to all clicks."""
    ranked_df = count_by(clicks_df, ["country"], "click_count").selectExpr(
        "bigint(row_number() OVER (ORDER BY click_count DESC, country)) AS place",
        "country AS code",
        "click_count",
        _CLICK_SHARE_SQL,
        "count(*) OVER () AS distinct_countries",
    )
    labelled_df = with_label(
        ranked_df.where(f"place <= {int(limit)}"), codebook_df, "country"
    )
    return labelled_df.select(
        "place", "code", "label", "click_count", "share_pct", "distinct_countries"
    )


def price_summary(clicks_df: DataFrame, few_prices: bool = False) -> DataFrame:
    """Return one row of click-weighted price statistics. The above-average flag is read from the data, not recomputed.

    Prices are ranked in parallel by default. Set `few_prices` to use a single window if cardinality is known to be low.
    """
    extra_measures = {
        "distinct_prices": "count(DISTINCT price)",
        "above_category_avg_pct": percent(
            f"sum(if({ABOVE_CATEGORY_AVERAGE}, click_count, 0))", "sum(click_count)"
        ),
    }
    counts_df = count_by(clicks_df, ["price", "price_2"], "click_count")
    if few_prices:
        running_total_sql = "sum(click_count) OVER (ORDER BY price, price_2) AS reached"
        ranked_df = counts_df.selectExpr(
            "*",
            running_total_sql,
            _overall_stats_sql("price", "click_count", "OVER ()"),
        )
        return _compute_weighted_statistics(
            ranked_df, "price", "click_count", extra_measures
        )
    ranked_df = with_running_total(
        counts_df, ["price", "price_2"], "click_count", "reached"
    )
    overall_stats = ranked_df.selectExpr(
        _overall_stats_sql("price", "click_count")
    ).scalar()
    return _compute_weighted_statistics(
        ranked_df.withColumn("overall", overall_stats),
        "price",
        "click_count",
        extra_measures,
    )


def price_histogram(
    clicks_df: DataFrame, bins: int = 20, few_prices: bool = False
) -> DataFrame:
    """Count clicks in equal-width bins from the min to the max price. A single distinct price gets a one-dollar range.

    Bins include their lower edge, and the last also includes its upper edge. Binning uses integer arithmetic.
    Set `few_prices` to compute the min and max with a single window if cardinality is known to be low.
    """
    counts_df = count_by(clicks_df, ["price"], "click_count")
    if few_prices:
        price_range = expr("struct(min(price) OVER () AS lo, max(price) OVER () AS hi)")
    else:
        counts_df = materialize(counts_df)
        price_range = counts_df.selectExpr(
            "struct(min(price) AS lo, max(price) AS hi)"
        ).scalar()
    prices_df = counts_df.withColumn("extremes", price_range).selectExpr(
        "price", "click_count", "extremes.*"
    )
    bin_index_sql = f"if(lo = hi, {bins // 2}, least((CAST(price - lo AS DECIMAL(20)) * {bins}) DIV (hi - lo), {bins - 1}))"
    binned_df = prices_df.selectExpr(
        "if(lo = hi, lo - 0.5D, lo) AS low",
        "if(lo = hi, hi + 0.5D, hi) AS high",
        f"{bin_index_sql} AS slot",
        "click_count",
    )
    bin_counts_sql = ", ".join(
        f"sum(if(slot = {bin_index}, click_count, 0))" for bin_index in range(bins)
    )
    histogram_df = binned_df.groupBy("low", "high").agg(
        expr(f"array({bin_counts_sql}) AS counts")
    )
    return histogram_df.selectExpr(
        "*", "posexplode(counts) AS (slot, click_count)"
    ).selectExpr(
        "slot + 1L AS bin_no",
        f"low + slot * (high - low) / {bins} AS lower_edge",
        f"if(slot = {bins - 1}, high, low + (slot + 1) * (high - low) / {bins}) AS upper_edge",
        "click_count",
    )


def count_product_prefixes(clicks_df: DataFrame) -> DataFrame:
    """Count clicks and distinct products by the first letter of the product code."""
    by_prefix = count_by(clicks_df, [PRODUCT_COLUMN], "click_count").groupBy(
        expr(f"left({PRODUCT_COLUMN}, 1) AS letter")
    )
    totals_df = by_prefix.agg(
        expr("sum(click_count) AS click_count"), expr("count(*) AS distinct_products")
    )
    return totals_df.selectExpr("*", "sum(distinct_products) OVER () AS all_products")


def find_prefix_anomalies(clicks_df: DataFrame, codebook_df: DataFrame) -> DataFrame:
    """Return each category's most common product prefix (ties broken alphabetically) and count mismatching clicks."""
    prefixes_df = clicks_df.withColumn(
        "letter", expr(f"left({PRODUCT_COLUMN}, 1)")
    ).withColumnRenamed(CATEGORY_COLUMN, "code")
    by_category = count_by(prefixes_df, ["code", "letter"], "click_count").groupBy(
        "code"
    )
    totals_df = by_category.agg(
        expr("min_by(letter, struct(-click_count, letter)) AS modal_letter"),
        expr("sum(click_count) AS click_count"),
        expr("sum(click_count) - max(click_count) AS deviating_rows"),
    )
    return with_label(totals_df, codebook_df, CATEGORY_COLUMN).selectExpr(
        "code",
        "label",
        "modal_letter",
        "click_count",
        "deviating_rows",
        "sum(deviating_rows) OVER () AS mismatch_total",
    )
