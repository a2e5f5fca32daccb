"""Queries on category transitions within sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clicktrail.contract import CATEGORY_COLUMN
from clicktrail.operators import transitions
from clicktrail.operators.cleaning import build_clean_blocks
from clicktrail.queries.inputs import build_clean_transitions, click_log, codebook
from clicktrail.sources.tables import read_table


def transition_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transition count and percentage for each pair of current and next category."""
    return transitions.build_transition_matrix(
        build_clean_transitions(click_log(spark, data_dir)), codebook(spark, data_dir)
    )


def transition_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the transition percentages into a labelled matrix, overall and per split."""
    return transitions.pivot_transition_matrix(
        build_clean_transitions(click_log(spark, data_dir)), codebook(spark, data_dir)
    )


def category_stickiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the same-category transition rate and the most probable category switch."""
    return transitions.compute_category_stickiness(
        build_clean_transitions(click_log(spark, data_dir)), codebook(spark, data_dir)
    )


def segment_stickiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the same-category transition rate by country, page and product attribute."""
    return transitions.compute_segment_stickiness(
        build_clean_transitions(click_log(spark, data_dir), transitions.SEGMENT_COLUMNS)
    )


def monthly_transition_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the drift of each month's transition distribution from that of the training months."""
    return transitions.compute_monthly_drift(
        build_clean_transitions(click_log(spark, data_dir))
    )


def category_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count runs of consecutive same-category clicks by length and by whether they end in a switch or an exit."""
    return transitions.count_category_runs(
        build_clean_blocks(click_log(spark, data_dir), [CATEGORY_COLUMN])
    )


def category_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast category probabilities up to 20 clicks ahead, including the probability that the session has ended."""
    return transitions.forecast_categories(
        build_clean_blocks(click_log(spark, data_dir), [CATEGORY_COLUMN])
    )


def event_transition_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transition matrix of event types in `events`, sessionized by user and day."""
    events_df = (
        read_table(spark, data_dir, "events")
        .dropna()
        .distinct()
        .selectExpr("*", "CAST(ts AS DATE) AS day")
    )
    return transitions.compute_event_transitions(
        events_df, ["user_id", "day"], ["ts", "event_id", "event_type"], "event_type"
    )
