"""Descriptive statistics for the clean clicks in `click_log`: sessions, categories, countries and prices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clicktrail.contract import CATEGORY_COLUMN, PRODUCT_COLUMN
from clicktrail.operators import describe, headline, labels, profiling
from clicktrail.operators.cleaning import (
    build_clean_blocks,
    clean_clicks,
    get_valid_sessions,
)
from clicktrail.queries.inputs import click_log, codebook
from clicktrail.sources.tables import read_table


def decode_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up display labels for the coded columns of every row, including invalid rows."""
    prefixes = {
        CATEGORY_COLUMN: "category",
        **{name: name for name in ("country", *describe.CODED_COLUMNS)},
    }
    decoded_df = labels.decode_columns(
        click_log(spark, data_dir), codebook(spark, data_dir), prefixes, ["line_id"]
    )
    return decoded_df.selectExpr(
        "line_id",
        *(f"{prefix}_label" for prefix in prefixes.values()),
        "category_display",
        "page_display",
    )


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each session: click count, distinct categories and products, and entry and exit categories."""
    return describe.summarize_sessions(
        build_clean_blocks(
            click_log(spark, data_dir), [CATEGORY_COLUMN, PRODUCT_COLUMN]
        )
    )


def headline_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single row with the headline metrics used in reports."""
    return headline.DescriptiveStats.of(
        build_clean_blocks(click_log(spark, data_dir)), codebook(spark, data_dir)
    ).headline()


def reconcile_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each value in `stated_figures` against the headline metrics recomputed from the clicks."""
    return headline.reconcile_metrics(
        read_table(spark, data_dir, "stated_figures"), headline_metrics(spark, data_dir)
    )


def session_depth_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact summary statistics for clicks per session."""
    return describe.compute_depth_statistics(
        get_valid_sessions(click_log(spark, data_dir))
    )


def session_depth_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sessions per depth bucket."""
    return describe.depth_buckets(get_valid_sessions(click_log(spark, data_dir)))


def month_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return click count, session count and traffic share per month, flagging the busiest month."""
    return describe.month_coverage(get_valid_sessions(click_log(spark, data_dir)))


def category_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the click count and share for each main category."""
    return describe.compute_category_frequency(
        clean_clicks(click_log(spark, data_dir), [CATEGORY_COLUMN]),
        codebook(spark, data_dir),
    )


def coded_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return labelled frequency tables for the five low-cardinality coded columns."""
    return describe.compute_code_frequency(
        clean_clicks(click_log(spark, data_dir), describe.CODED_COLUMNS),
        codebook(spark, data_dir),
    )


def top_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 countries by click count."""
    return describe.top_countries(
        clean_clicks(click_log(spark, data_dir), ["country"]), codebook(spark, data_dir)
    )


def price_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact summary statistics for the prices of viewed products."""
    return describe.price_summary(
        clean_clicks(click_log(spark, data_dir), ["price", "price_2"])
    )


def price_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clicks in 20 equal-width price bins."""
    return describe.price_histogram(clean_clicks(click_log(spark, data_dir), ["price"]))


def approx_depth_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of session depth and price per month."""
    return profiling.estimate_quantiles(
        build_clean_blocks(click_log(spark, data_dir), ["price"])
    )
