"""Descriptive statistics that are updated incrementally as export files arrive, without a full recompute."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from clicktrail.contract import (
    ATTRIBUTE_COLUMNS,
    CLICK_COLUMNS,
    ORDER,
    SESSION_COLUMNS,
    SHOP_CONTRACT,
    Contract,
)
from clicktrail.errors import GateFailure
from clicktrail.operators.blocks import SessionBlocks
from clicktrail.operators.export_checks import (
    ExportValidation,
    build_rejection_reports,
    drop_superseded_sessions,
)
from clicktrail.operators.headline import (
    DAILY_COUNTS_SCHEMA,
    DescriptiveStats,
    aggregate_daily_counts,
)
from clicktrail.operators.integrity import TableFingerprint, portable_digest_sql
from clicktrail.operators.lookup import join_lookup, materialize_lookup
from clicktrail.plans.runs import job_output
from clicktrail.plans.summaries import SUMMARIZED_TABLES, write_summaries
from clicktrail.session import run_concurrently
from clicktrail.sources.dated_log import DatePartitionedLog, collect_session_dates
from clicktrail.sources.storage import Location, VersionStore, short_lived_scratch

LOAD_RECORD = "load.json"

_FILE_SCHEMA = "file_name string, digest string, loaded boolean"


def _keep_latest_exports(clicks: DataFrame) -> DataFrame:
    """Deduplicate sessions across valid files, keeping each session's clicks from the greatest file_name."""
    return drop_superseded_sessions(clicks, clicks.where(f"{ORDER} = 1")).select(
        *CLICK_COLUMNS, "file_name"
    )


@dataclass(frozen=True)
class IncrementalDescriptiveStats:
    """Accepted clicks and daily counts, both partitioned by session date, and the five summaries as of each load.

    A load recomputes only the dates its files affect, using the clicks stored for those dates. The summaries are then
    merged from the counts of all dates, and match a single batch run over all files regardless of arrival order.
    """

    folder: Location
    contract: Contract = SHOP_CONTRACT

    @property
    def versions(self) -> VersionStore:
        return VersionStore(self.folder)

    @property
    def _clicks(self) -> DatePartitionedLog:
        return DatePartitionedLog(
            self.versions,
            "clicks",
            f"{self.contract.schema}, file_name string",
            _keep_latest_exports,
        )

    @property
    def _tallies(self) -> DatePartitionedLog:
        return DatePartitionedLog(self.versions, "tallies", DAILY_COUNTS_SCHEMA)

    def files(self) -> DataFrame:
        """Return every file processed so far: its file_name, the `digest` of its lines, and whether it was `loaded`."""
        return self.versions.read_latest("files", _FILE_SCHEMA)

    def clicks(self, dates: Sequence[str] | None = None) -> DataFrame:
        """Return accepted clicks with their file_name, optionally filtered to session `dates` such as '2008-4-1'."""
        return _keep_latest_exports(self._clicks.changes(dates))

    def description(
        self, codebook: DataFrame, dates: Sequence[str] | None = None
    ) -> DescriptiveStats:
        """Build the descriptive statistics for `dates` (default: all) from the daily counts alone."""
        return DescriptiveStats.merged(
            self._tallies.changes(dates), codebook, self.contract
        )

    def load(self, lines: DataFrame, codebook: DataFrame) -> Location:
        """Load export files atomically and return the version that contains the current summaries.

        Files already processed with the same name and content are skipped. If no files remain and the codebook is
        unchanged, nothing is written. A rejected file can be corrected and resubmitted. A loaded file is immutable,
        since only a greater file name supersedes a session; a modified copy is rejected with the rule file_changed.
        """
        latest_version = self.versions.latest()
        previous_load = latest_version and (latest_version / LOAD_RECORD).read_json()
        if (
            previous_load
            and Contract.from_dict(previous_load["contract"]) != self.contract
        ):
            message = f"the description in {self.folder.path} was begun under another contract"
            raise GateFailure(
                "describe",
                ["same_contract"],
                message,
                "Use that contract, or begin a new description.",
            )
        with short_lived_scratch():
            (incoming_files, is_small), codebook_sha256 = run_concurrently(
                self.folder.spark,
                lambda: materialize_lookup(self._arrivals(lines)),
                lambda: TableFingerprint.of(codebook).sha256,
            )
            if (
                previous_load
                and previous_load["codebook_sha256"] == codebook_sha256
                and incoming_files.isEmpty()
            ):
                return latest_version
            with job_output(self.folder, "describe") as version:
                new_files = incoming_files.where("NOT changed").select("file_name")
                new_lines = join_lookup(
                    lines,
                    new_files,
                    ["file_name"],
                    "left_semi",
                    spread_by=["line_no"],
                    small=is_small,
                )
                validation = ExportValidation.of(new_lines, self.contract)
                dates, _ = run_concurrently(
                    self.folder.spark,
                    lambda: self._describe(validation, codebook, version),
                    lambda: self._record(validation, incoming_files, version),
                )
                load_metadata = {
                    "recounted_dates": dates,
                    "codebook_sha256": codebook_sha256,
                    "contract": self.contract.to_dict(),
                }
                (version / LOAD_RECORD).write_json(load_metadata)
                return version

    def _arrivals(self, lines: DataFrame) -> DataFrame:
        """Return the unprocessed files with their digests. `changed` flags modified copies of already loaded files."""
        digest = expr(
            f"string(sum({portable_digest_sql(lines, ['line_no', 'line_text'])})) AS offered"
        )
        files_with_history = (
            lines.groupBy("file_name")
            .agg(digest)
            .join(self.files().hint("merge"), "file_name", "left")
        )
        file_status = files_with_history.groupBy("file_name", "offered").agg(
            expr("count_if(digest = offered) AS repeats"),
            expr("count_if(loaded) > 0 AS changed"),
        )
        return file_status.where("repeats = 0").selectExpr(
            "file_name", "offered AS digest", "changed"
        )

    def _describe(
        self, validation: ExportValidation, codebook: DataFrame, version: Location
    ) -> list[str]:
        """Write the valid files' clicks, the recomputed daily counts and the summaries. Return the affected dates."""
        dates = collect_session_dates(validation.passing_sessions())
        new_clicks = validation.passing_rows().select(*CLICK_COLUMNS, "file_name")

        def recompute_daily_counts() -> None:
            latest_clicks = _keep_latest_exports(
                self._clicks.changes(dates).drop("version").union(new_clicks)
            )
            blocks = SessionBlocks.of(
                latest_clicks.select(*SESSION_COLUMNS, ORDER, *ATTRIBUTE_COLUMNS),
                reach=1,
            )
            self._tallies.write(
                aggregate_daily_counts(blocks, self.contract), version, whole=dates
            )

        if dates:
            run_concurrently(
                self.folder.spark,
                recompute_daily_counts,
                lambda: self._clicks.append(new_clicks, version, dates),
            )
        stats = DescriptiveStats.merged(
            self._tallies.changes(including=version), codebook, self.contract
        )
        write_summaries(stats.records(SUMMARIZED_TABLES), version)
        return dates

    def _record(
        self, validation: ExportValidation, incoming_files: DataFrame, version: Location
    ) -> None:
        """Write the list of processed files, and a report for each file rejected by this load."""
        file_results = incoming_files.join(validation.files, "file_name", "left")
        processed_files = file_results.selectExpr(
            "file_name", "digest", "passes IS TRUE AS loaded"
        )
        changed_file_issues = incoming_files.where("changed").selectExpr(
            "file_name",
            "'file_changed'",
            "''",
            "1L",
            "'the content loaded under this name, or a greater name'",
        )
        run_concurrently(
            self.folder.spark,
            lambda: (version / "files").write_table(
                self.files().union(processed_files).hint("rebalance")
            ),
            lambda: build_rejection_reports(
                validation.faults().union(changed_file_issues)
            ).write.json((version / "refused_files").path),
        )
