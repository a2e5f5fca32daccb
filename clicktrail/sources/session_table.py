"""A stored table of clicks or feature rows that supports upserting whole sessions without a full rewrite."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from clicktrail.contract import ORDER, SESSION_COLUMNS
from clicktrail.operators.blocks import BLOCK, BLOCK_KEY, block_index_sql
from clicktrail.operators.bloom import BloomFilter
from clicktrail.operators.lookup import fits_broadcast, join_lookup
from clicktrail.session import run_concurrently
from clicktrail.sources.dated_log import (
    COMPACTION_THRESHOLD,
    DatePartitionedLog,
    collect_session_dates,
)
from clicktrail.sources.storage import Location, VersionStore, materialize

SESSION_SCHEMA = ", ".join(f"{name} bigint" for name in SESSION_COLUMNS)


@dataclass(frozen=True)
class SessionSet:
    """The sessions affected by a batch and their dates, used to look up their rows in a much larger history table."""

    sessions: DataFrame
    small: bool
    dates: Sequence[str]

    @classmethod
    def of(cls, df: DataFrame) -> SessionSet:
        """Build a set from the distinct sessions in `df`, whose session columns must satisfy the contract."""
        return cls.listed_in(df.select(*SESSION_COLUMNS).distinct())

    @classmethod
    def listed_in(cls, sessions: DataFrame) -> SessionSet:
        """Build a set from one row per session. `rows_in` joins any extra columns onto the rows it returns."""
        sessions_df = materialize(sessions)
        can_broadcast, dates = run_concurrently(
            sessions_df.sparkSession,
            lambda: fits_broadcast(sessions_df),
            lambda: collect_session_dates(sessions_df),
        )
        return cls(sessions_df, can_broadcast, dates)

    def rows_in(
        self, history: DataFrame, spread_by: Sequence[str] = (ORDER,)
    ) -> DataFrame:
        """Return the rows of `history` that belong to these sessions.

        If the set is too large to broadcast, a Bloom filter drops most non-matching rows before the shuffle.
        """
        extra_columns = self.sessions.drop(*SESSION_COLUMNS).columns
        candidates_df = (
            history
            if self.small
            else BloomFilter.of_sessions(self.sessions).passing(history)
        )
        # Prefer a semi join: Spark would push a caller's anti join below an inner join, onto the full history.
        how = "inner" if extra_columns else "left_semi"
        matched_df = join_lookup(
            candidates_df,
            self.sessions,
            SESSION_COLUMNS,
            how,
            spread_by=spread_by,
            small=self.small,
        )
        return matched_df.select(*history.columns, *extra_columns)

    def rows_outside(self, history: DataFrame) -> DataFrame:
        """Return the rows of `history` that do not belong to these sessions."""
        return join_lookup(
            history,
            self.sessions,
            SESSION_COLUMNS,
            "left_anti",
            spread_by=[ORDER],
            small=self.small,
        )


@dataclass(frozen=True)
class SessionTable:
    """A merge-on-read table in which each version adds rows and tombstones, replacing whole sessions atomically.

    Tombstones are keyed by session and block, so a long session does not become a hot key for readers. A date that
    reaches `compact_at` parts is compacted to its live rows, with no tombstones. Reading a date therefore opens
    fewer than twice that many parts, regardless of how many batches have updated it.
    """

    versions: VersionStore
    schema: str
    compact_at: int = COMPACTION_THRESHOLD

    @property
    def _added(self) -> DatePartitionedLog:
        return DatePartitionedLog(
            self.versions, "rows", self.schema, compact_at=self.compact_at
        )

    @property
    def _retired(self) -> DatePartitionedLog:
        schema = f"{SESSION_SCHEMA}, {BLOCK} bigint, added_in bigint"
        return DatePartitionedLog(
            self.versions, "retired", schema, compact_at=self.compact_at
        )

    def _live(
        self, dates: Sequence[str] | None, session_filter: SessionSet | None = None
    ) -> DataFrame:
        """Return rows without a tombstone, optionally filtered by session, with their version as `added_in`."""
        df = self._added.changes(dates).withColumnRenamed("version", "added_in")
        if session_filter:
            df = session_filter.rows_in(df).select(*df.columns)
        with_block_df = df.selectExpr("*", f"{block_index_sql()} AS {BLOCK}")
        return with_block_df.join(
            self._retired.changes(dates), [*BLOCK_KEY, "added_in"], "left_anti"
        ).select(*df.columns)

    def read(self, dates: Sequence[str] | None = None) -> DataFrame:
        """Read the table as of the latest published version, optionally limited to `dates`."""
        return self._live(dates).drop("added_in")

    def written_by(self, folder: Location, dates: Sequence[str]) -> DataFrame:
        """Return the rows for `dates` that `write` stored for the pending version in `folder`."""
        return self._added.written_by(folder, dates)

    def write(
        self,
        folder: Location,
        df: DataFrame,
        replaced_sessions: SessionSet | None = None,
    ) -> DataFrame:
        """Add `df` to the pending version in `folder` and tombstone all existing rows of `replaced_sessions`.

        Returns the rows superseded by the `written_by` rows: those tombstoned, plus all rows of any compacted date.
        """
        if not replaced_sessions:
            self._added.write(df, folder)
            return self.read([])
        dates_to_compact = sorted(
            {
                *self._added.crowded(replaced_sessions.dates),
                *self._retired.crowded(replaced_sessions.dates),
            }
        )
        compacted_df = self.read(dates_to_compact)
        if dates_to_compact:
            df = df.unionByName(replaced_sessions.rows_outside(compacted_df))

        def write_tombstones() -> DataFrame:
            stale_df = self._live(
                [
                    date
                    for date in replaced_sessions.dates
                    if date not in dates_to_compact
                ],
                replaced_sessions,
            )
            tombstones_df = stale_df.selectExpr(
                *SESSION_COLUMNS, f"{block_index_sql()} AS {BLOCK}", "added_in"
            ).distinct()
            self._retired.write(tombstones_df, folder, whole=dates_to_compact)
            return stale_df.drop("added_in")

        deleted_df, _ = run_concurrently(
            folder.spark,
            write_tombstones,
            lambda: self._added.write(df, folder, whole=dates_to_compact),
        )
        return deleted_df.union(compacted_df)
