"""Incremental table updates: upsert corrected sessions from the source and apply batches of new clicks."""

from __future__ import annotations

import hashlib
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from clicktrail.contract import (
    CLICK_COLUMNS,
    ORDER,
    SESSION_COLUMNS,
    SHOP_CONTRACT,
    SPLITS,
    Contract,
)
from clicktrail.functions.sessions import HAS_SESSION_SQL
from clicktrail.operators.cleaning import to_clean_table_schema, validate_sessions
from clicktrail.operators.counting import create_literal_df
from clicktrail.operators.features import (
    CURRENT,
    FEATURE_SCHEMA,
    LABEL,
    build_features_from_log,
)
from clicktrail.operators.integrity import TableFingerprint, portable_digest_sql
from clicktrail.operators.lookup import join_lookup
from clicktrail.plans.runs import job_output
from clicktrail.session import run_concurrently
from clicktrail.sources.dated_log import (
    COMPACTION_THRESHOLD,
    DatePartitionedLog,
    collect_session_dates,
)
from clicktrail.sources.session_table import SessionSet, SessionTable
from clicktrail.sources.storage import Location, VersionStore, materialize

_RESEND_KEY = (*SESSION_COLUMNS, "resend_id")
_RECEIVED_COLUMNS = ("line_id", *CLICK_COLUMNS)

# Row predicate for each feature table count. Sessions are counted by their first row.
_COUNT_PREDICATES = {
    "feature_rows": "true",
    "sessions": f"{ORDER} = 1",
    "same_category_rows": f"{LABEL} = {CURRENT}",
}


@dataclass(frozen=True)
class CorrectedClicks:
    """A clean click table with upserts of resent sessions. `resend_id` is null for sessions from the initial load."""

    folder: Location
    contract: Contract = SHOP_CONTRACT
    compact_at: int = COMPACTION_THRESHOLD

    @property
    def table(self) -> SessionTable:
        schema = f"{self.contract.schema}, session_key string, resend_id bigint"
        return SessionTable(VersionStore(self.folder), schema, self.compact_at)

    def is_started(self) -> bool:
        return self.table.versions.latest() is not None

    def initialize(self, clicks: DataFrame) -> None:
        """Write the initial clean clicks, unless the table is already initialized."""
        if not self.is_started():
            with job_output(self.folder, "initialize") as version:
                self.table.write(
                    version, to_clean_table_schema(clicks, "bigint(NULL) AS resend_id")
                )

    def apply(self, resent_df: DataFrame) -> Location:
        """Upsert each session whose latest valid resend is newer than the stored one.

        This makes the operation idempotent and order-independent. Invalid resends are written, with a reason, to the
        `unusable` table in the returned version.
        """
        with job_output(self.folder, "resend") as version:
            resends_df = materialize(
                resent_df.selectExpr("resend_id", *CLICK_COLUMNS).distinct()
            )
            validation_df = materialize(
                validate_sessions(
                    resends_df.where(HAS_SESSION_SQL), _RESEND_KEY, self.contract
                )
            )

            run_concurrently(
                self.folder.spark,
                lambda: self._upsert(resends_df, validation_df, version),
                lambda: (version / "unusable").write_table(
                    _get_rejected_rows(resends_df, validation_df)
                ),
            )
            return version

    def _upsert(
        self, resends_df: DataFrame, validation_df: DataFrame, version: Location
    ) -> None:
        valid_df = validation_df.where("session_fault IS NULL")
        first_clicks_df = self.table.read(collect_session_dates(valid_df)).where(
            f"{ORDER} = 1 AND resend_id IS NOT NULL"
        )
        stored_df = first_clicks_df.selectExpr(
            *SESSION_COLUMNS, "resend_id AS stored_id"
        )
        latest_df = valid_df.groupBy(*SESSION_COLUMNS).agg(
            expr("max(resend_id) AS resend_id")
        )
        newer_df = latest_df.join(stored_df, list(SESSION_COLUMNS), "left").where(
            "stored_id IS NULL OR resend_id > stored_id"
        )
        upsert_keys_df = materialize(newer_df.drop("stored_id"))
        updates_df = join_lookup(
            resends_df,
            upsert_keys_df,
            _RESEND_KEY,
            "left_semi",
            spread_by=CLICK_COLUMNS,
        )
        self.table.write(
            version,
            to_clean_table_schema(updates_df, "resend_id"),
            SessionSet.of(upsert_keys_df),
        )


def _get_rejected_rows(resends_df: DataFrame, validation_df: DataFrame) -> DataFrame:
    """Return rows from invalid resends and rows without a session key, each with its rejection `reason`."""
    invalid_df = validation_df.where("session_fault IS NOT NULL")
    joined_df = join_lookup(
        resends_df, invalid_df, _RESEND_KEY, "left", spread_by=CLICK_COLUMNS
    )
    reason_expr = f"if({HAS_SESSION_SQL}, session_fault, 'invalid_row') AS reason"
    return joined_df.selectExpr(*resends_df.columns, reason_expr).where(
        "reason IS NOT NULL"
    )


def _deduplicate_clicks(clicks: DataFrame) -> DataFrame:
    return clicks.groupBy(*CLICK_COLUMNS).agg(expr("min(line_id) AS line_id"))


@dataclass(frozen=True)
class IncrementalFeatureTable:
    """A feature table that always equals a full rebuild from the batches applied so far.

    A late-arriving click can extend a session, fill a gap in it or invalidate it. Every batch is therefore retained,
    and only the affected sessions are rebuilt from their full click history.
    """

    folder: Location
    contract: Contract = SHOP_CONTRACT
    compact_at: int = COMPACTION_THRESHOLD

    @property
    def table(self) -> SessionTable:
        return SessionTable(VersionStore(self.folder), FEATURE_SCHEMA, self.compact_at)

    @property
    def _clicks(self) -> DatePartitionedLog:
        schema = f"line_id bigint, {self.contract.schema}"
        return DatePartitionedLog(
            self.table.versions, "clicks", schema, _deduplicate_clicks, self.compact_at
        )

    def applied(self) -> dict[str, int]:
        """Map each applied batch name to the latest version it produced."""
        versions = self.table.versions.published()
        return {
            (folder / "batch.json").read_json()["name"]: version_no
            for version_no, folder in versions.items()
        }

    def apply(
        self,
        name: str,
        batch_df: DataFrame,
        fingerprint: TableFingerprint | None = None,
    ) -> None:
        """Atomically apply a batch of click log rows. Pass `fingerprint`, if known, to avoid recomputing it.

        A batch is skipped only if one with the same name and identical rows has already been applied. Overlapping
        batches are safe because clicks are deduplicated.
        """
        batch_df = batch_df.select(*_RECEIVED_COLUMNS)
        fingerprint = fingerprint or TableFingerprint.of(batch_df)
        # Each version that attempts this batch writes a marker here, so the idempotency check reads no other versions.
        attempts_dir = (
            self.folder
            / "attempts"
            / hashlib.sha256(f"{fingerprint.sha256} {name}".encode()).hexdigest()
        )
        if any(map(self.table.versions.is_published, attempts_dir.matches("*"))):
            return
        with job_output(self.folder, "refresh") as version:
            # A session whose key violates the contract can never become valid.
            clicks = batch_df.where(self.contract.is_valid(SESSION_COLUMNS))
            affected_sessions = SessionSet.of(clicks)
            split_counts, _ = run_concurrently(
                self.folder.spark,
                lambda: self._rebuild(clicks, affected_sessions, version),
                lambda: self._clicks.append(clicks, version, affected_sessions.dates),
            )
            record = {
                "name": name,
                "row_count": fingerprint.row_count,
                "sha256": fingerprint.sha256,
                "held": split_counts,
            }
            (version / "batch.json").write_json(record)
            (attempts_dir / version.name).write_bytes(b"")

    def _rebuild(
        self, clicks: DataFrame, affected_sessions: SessionSet, version: Location
    ) -> dict[str, dict[str, int]]:
        """Replace the affected sessions' feature rows and return the per-split totals, updated from the delta alone."""
        history_df = materialize(
            affected_sessions.rows_in(
                self._clicks.changes(affected_sessions.dates).drop("version"),
                ["line_id"],
            )
        )
        # Only sessions with previously received clicks can have feature rows to replace.
        existing_sessions = replace(
            SessionSet.of(history_df), dates=affected_sessions.dates
        )
        deleted_df = self.table.write(
            version,
            build_features_from_log(clicks.union(history_df), self.contract),
            existing_sessions,
        )
        inserted_df = self.table.written_by(version, affected_sessions.dates)
        changes_df = inserted_df.selectExpr("*", "1 AS sign").union(
            deleted_df.selectExpr("*", "-1")
        )
        agg_exprs = (
            expr(f"sum(if({predicate}, sign, 0)) AS {name}")
            for name, predicate in _COUNT_PREDICATES.items()
        )
        deltas = changes_df.groupBy("split").agg(*agg_exprs).collect()
        latest_version = self.table.versions.latest()
        split_counts = (
            (latest_version / "batch.json").read_json()["held"]
            if latest_version
            else {}
        )
        for delta in deltas:
            split_counts[delta.split] = {
                name: split_counts.get(delta.split, {}).get(name, 0) + delta[name]
                for name in _COUNT_PREDICATES
            }
        return split_counts

    def apply_by_month(self, log_df: DataFrame) -> None:
        """Apply one batch per calendar month of `received_at`, oldest first."""
        months_df = log_df.groupBy(expr("trunc(received_at, 'month')")).agg(
            expr("count(*)"),
            expr(f"string(sum({portable_digest_sql(log_df, _RECEIVED_COLUMNS)}))"),
        )
        for month_start, row_count, digest in sorted(months_df.collect()):
            start_sql = f"TIMESTAMP_NTZ '{month_start}'"
            batch_df = log_df.where(
                f"received_at >= {start_sql} AND received_at < {start_sql} + INTERVAL 1 MONTH"
            )
            self.apply(
                month_start.isoformat().removesuffix("-01"),
                batch_df,
                TableFingerprint(_RECEIVED_COLUMNS, row_count, digest),
            )

    def growth(self) -> DataFrame:
        """Return the table's feature row, session and same-category row counts per split after each applied batch."""
        records = (
            (folder / "batch.json").read_json()
            for folder in self.table.versions.published().values()
        )
        rows = [
            (
                name,
                split,
                *(
                    split_counts.get(split, {}).get(metric, 0)
                    for metric in _COUNT_PREDICATES
                ),
            )
            for name, split_counts in {
                record["name"]: record["held"] for record in records
            }.items()
            for split in SPLITS
        ]
        metrics_ddl = ", ".join(f"{metric} bigint" for metric in _COUNT_PREDICATES)
        return create_literal_df(
            self.folder.spark, rows, f"batch string, split string, {metrics_ddl}"
        )
