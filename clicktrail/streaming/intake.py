"""Streaming ingestion and data quality monitoring for clicks and export files."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from clicktrail.contract import CLICK_COLUMNS, SHOP_CONTRACT, Contract
from clicktrail.operators.cleaning import to_clean_table_schema
from clicktrail.operators.export_checks import ExportValidation
from clicktrail.operators.lookup import join_lookup
from clicktrail.operators.validation import (
    DAILY_QUALITY_SCHEMA,
    compute_daily_quality,
    failed_rules,
)
from clicktrail.plans.intake import write_failure_reports
from clicktrail.session import run_concurrently
from clicktrail.sources.exports import read_export_files, skipped_file_placeholders
from clicktrail.sources.files import list_hidden_files
from clicktrail.sources.storage import Location
from clicktrail.sources.tables import SCHEMAS
from clicktrail.streaming.base import StreamJob, cached, latest_by

_FILE_STATUS_SCHEMA = "file_name string, status string, data_lines bigint, loaded_rows bigint, loaded_sessions bigint"


class ClickIngest(StreamJob):
    """Deduplicates valid clicks, however late duplicates arrive, and stores every invalid row with its failed rules."""

    def transform(self, stream: DataFrame) -> DataFrame:
        flagged_df = stream.selectExpr(
            "*", f"if({self.contract.is_valid()}, NULL, line_id) AS rejected_line"
        )
        return flagged_df.dropDuplicates([*CLICK_COLUMNS, "rejected_line"])

    def write_batch(self, batch: DataFrame, folder: Location, batch_id: int) -> None:
        with cached(batch):
            (folder / "clicks").write_table(
                to_clean_table_schema(batch.where("rejected_line IS NULL"))
            )
            rejected_df = batch.where("rejected_line IS NOT NULL").drop("rejected_line")
            (folder / "rejects").write_table(
                rejected_df.selectExpr(
                    "*", f"{failed_rules(self.contract)} AS failed_rules"
                )
            )

    def clicks(self) -> DataFrame:
        return self.batches.read_all(
            "clicks", f"{self.contract.schema}, session_key string"
        ).drop("version")

    def rejects(self) -> DataFrame:
        return self.batches.read_all(
            "rejects",
            f"{SCHEMAS['click_log']}, failed_rules array<struct<rule string, column_name string>>",
        ).drop("version")


class QualityMonitor(StreamJob):
    """Maintains contract violation counts by arrival date. The streaming state holds one row per day."""

    def __init__(self, output: Location, contract: Contract = SHOP_CONTRACT):
        super().__init__(output, contract)
        self.days = self.change_log(
            "days", DAILY_QUALITY_SCHEMA, latest_by(["arrival_date"])
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return compute_daily_quality(stream, self.contract)

    def write_batch(self, batch: DataFrame, folder: Location, batch_id: int) -> None:
        self.days.append(batch, folder, batch_id)

    def daily_counts(self) -> DataFrame:
        return self.days.read()


class ExportIngest(StreamJob):
    """Validates each incoming export file independently, loading valid files and reporting on the rest.

    The stream contains only file paths. `read_lines` reads each batch's paths into export lines, so a large file
    can be split across tasks. A file name that has already been loaded is never loaded again. Spark's file source
    ignores hidden files, so each batch also lists those in `inbox` and rejects them by name.
    """

    def __init__(
        self,
        output: Location,
        contract: Contract = SHOP_CONTRACT,
        read_lines: Callable[
            [SparkSession, Sequence[str]], DataFrame
        ] = read_export_files,
        inbox: Location | None = None,
    ):
        super().__init__(output, contract)
        self.read_lines, self.inbox = read_lines, inbox
        self.files = self.change_log(
            "register", _FILE_STATUS_SCHEMA, latest_by(["file_name"])
        )

    def write_batch(self, batch: DataFrame, folder: Location, batch_id: int) -> None:
        # Deduplicate the paths: Spark's file source repeats them when one contains a character such as '['.
        spark = folder.spark
        paths = sorted({row.path for row in batch.collect()})
        lines_df = skipped_file_placeholders(
            spark, list_hidden_files(self.inbox, nested=False) if self.inbox else []
        )
        if paths:
            lines_df = self.read_lines(spark, paths).union(lines_df)
        loaded_files_df = (
            self.files.changes().where("status = 'loaded'").select("file_name")
        )
        validation = ExportValidation.of(
            join_lookup(
                lines_df,
                loaded_files_df,
                ["file_name"],
                "left_anti",
                spread_by=["line_no"],
            ),
            self.contract,
        )
        file_status_df = validation.files.selectExpr(
            "file_name",
            "if(passes, 'loaded', 'refused') AS status",
            "data_lines",
            "if(passes, data_lines, 0) AS loaded_rows",
            "if(passes, sessions, 0) AS loaded_sessions",
        )
        run_concurrently(
            spark,
            lambda: (folder / "clicks").write_table(validation.passing_rows()),
            lambda: write_failure_reports(validation, folder),
            lambda: self.files.append(file_status_df, folder, batch_id),
        )

    def clicks(self) -> DataFrame:
        return self.batches.read_all(
            "clicks", f"file_name string, line_no bigint, {self.contract.schema}"
        ).drop("version")

    def register(self) -> DataFrame:
        """Return one row per file name with its status and its loaded row and session counts."""
        return self.files.read()
