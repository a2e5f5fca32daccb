"""Queries that replay a stored table through a streaming job in micro-batches and return the job's output."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from clicktrail.queries.inputs import export_lines
from clicktrail.queries.modelling import save_transition_model
from clicktrail.sources.storage import Location, create_shared_folder
from clicktrail.sources.tables import SCHEMAS, table_path
from clicktrail.streaming.arrivals import replay_as_stream, replay_whole_files
from clicktrail.streaming.intake import ClickIngest, ExportIngest, QualityMonitor
from clicktrail.streaming.scoring import RequestScoring
from clicktrail.streaming.sessions import (
    SessionFeatures,
    SessionProgress,
    TransitionCounts,
)


def _replay_table(
    spark: SparkSession, data_dir: str, table_name: str = "click_log"
) -> DataFrame:
    return replay_as_stream(
        Location(spark, table_path(data_dir, table_name)), SCHEMAS[table_name]
    )


def _read_deliveries(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    return spark.read.schema(SCHEMAS["export_lines"]).parquet(*paths)


def stream_click_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the click stream and return the deduplicated valid clicks."""
    job = ClickIngest(create_shared_folder(spark, "stream-click-ingest"))
    job.catch_up(_replay_table(spark, data_dir))
    return job.clicks()


def stream_export_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ingestion log showing whether each export file was loaded or rejected on arrival."""
    job = ExportIngest(
        create_shared_folder(spark, "stream-export-gate"), read_lines=_read_deliveries
    )
    job.catch_up(replay_whole_files(export_lines(spark, data_dir)))
    return job.register()


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count data contract violations per arrival date."""
    job = QualityMonitor(create_shared_folder(spark, "stream-quality-monitor"))
    job.catch_up(_replay_table(spark, data_dir))
    return job.daily_counts()


def stream_session_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session's depth and whether its click sequence is complete."""
    job = SessionProgress(create_shared_folder(spark, "stream-session-progress"))
    job.catch_up(_replay_table(spark, data_dir))
    return job.sessions()


def stream_transition_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the category transition matrix over all valid clicks."""
    job = TransitionCounts(create_shared_folder(spark, "stream-transition-counts"))
    job.catch_up(_replay_table(spark, data_dir))
    return job.matrix()


def stream_session_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute session history features for each click whose preceding clicks have all arrived."""
    job = SessionFeatures(create_shared_folder(spark, "stream-session-features"))
    job.catch_up(_replay_table(spark, data_dir))
    return job.features()


def stream_request_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score requests with the saved transition model and count them by date and predicted category (0 if rejected)."""
    _, model_folder = save_transition_model(spark, data_dir)
    job = RequestScoring(
        create_shared_folder(spark, "stream-request-scoring"), model_folder
    )
    job.catch_up(_replay_table(spark, data_dir, "scoring_requests"))
    return job.daily_counts()
