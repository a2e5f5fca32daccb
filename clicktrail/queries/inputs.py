"""Input DataFrames shared by the queries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from clicktrail.contract import CATEGORY_COLUMN
from clicktrail.functions.sessions import split_filter
from clicktrail.operators.cleaning import build_clean_blocks
from clicktrail.operators.transitions import build_category_transitions
from clicktrail.sources.tables import read_table


def click_log(spark: SparkSession, data_dir: str, *splits: str) -> DataFrame:
    """Read the raw click log, optionally filtered to the given splits.

    Sessions never span months, so filtering by split keeps them intact.
    """
    clicks_df = read_table(spark, data_dir, "click_log")
    return clicks_df.where(split_filter(*splits)) if splits else clicks_df


def codebook(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "codebook")


def export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "export_lines")


def build_clean_transitions(
    clicks_df: DataFrame, columns: Sequence[str] = ()
) -> DataFrame:
    """Build category transitions for valid sessions, including `columns` from each transition's source click."""
    return build_category_transitions(
        build_clean_blocks(clicks_df, [CATEGORY_COLUMN, *columns])
    )
