"""Product queries: code prefixes, session reach and navigation paths."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clicktrail.contract import CATEGORY_COLUMN, PRODUCT_COLUMN
from clicktrail.operators import absorption, describe, products, profiling
from clicktrail.operators.cleaning import build_clean_blocks, clean_clicks
from clicktrail.queries.inputs import click_log, codebook
from clicktrail.sources.storage import create_shared_folder


def _load_product_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    return products.count_product_transitions(
        build_clean_blocks(click_log(spark, data_dir), [PRODUCT_COLUMN])
    )


def product_prefix_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clicks and distinct products by the first letter of the product code."""
    return describe.count_product_prefixes(
        clean_clicks(click_log(spark, data_dir), [PRODUCT_COLUMN])
    )


def prefix_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clicks per category whose product prefix differs from the category's most common prefix."""
    return describe.find_prefix_anomalies(
        clean_clicks(click_log(spark, data_dir), [CATEGORY_COLUMN, PRODUCT_COLUMN]),
        codebook(spark, data_dir),
    )


def product_next_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each product, return the five other products most often viewed next."""
    return products.find_top_next_views(_load_product_transitions(spark, data_dir))


def product_co_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each product, return the ten other products most often viewed in the same session."""
    return products.find_top_co_views(
        clean_clicks(click_log(spark, data_dir), [PRODUCT_COLUMN])
    )


def product_remaining_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the expected number of remaining clicks after a view of each product."""
    return absorption.compute_expected_remaining_clicks(
        _load_product_transitions(spark, data_dir)
    )


def frequent_product_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent sequences of three consecutive product views."""
    return products.find_frequent_paths(
        build_clean_blocks(click_log(spark, data_dir), [PRODUCT_COLUMN])
    )


def approx_product_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct sessions that viewed each product from stored sketches, one per product and load."""
    sketches_df = profiling.build_reach_sketches(click_log(spark, data_dir))
    return profiling.estimate_product_reach(
        (create_shared_folder(spark, "approx-product-reach") / "reach").write_table(
            sketches_df, partition_by=["load"]
        )
    )
