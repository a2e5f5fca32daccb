"""A versioned change log partitioned by session date, so that a batch's cost scales with the dates it affects.

The layout is `<table>/session_date=2008-4-1/written_by=<version folder>/`. The date is the top-level partition, so
reading some dates never lists or opens the others, however long the history. Rows become visible once their version
is published.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cache

from pyspark.sql import DataFrame

from clicktrail.functions.literals import sql_literal_list
from clicktrail.session import using_defaults
from clicktrail.sources.storage import (
    MAX_ROWS_PER_FILE,
    Location,
    VersionStore,
    parse_version_number,
)

SESSION_DATE_EXPR = "concat_ws('-', year, month, day)"

COMPACTION_THRESHOLD = 32

# Marks a part as a snapshot, which supersedes all earlier parts for the same date.
_SNAPSHOT_SUFFIX = "-all"

# Each date gets its own file regardless of size, so there is no need to coalesce small shuffle partitions.
_WRITE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k"}


def collect_session_dates(df: DataFrame) -> list[str]:
    """Collect the distinct session dates. Year, month and day must satisfy the contract, which bounds the result."""
    return sorted(df.selectExpr(f"collect_set({SESSION_DATE_EXPR})").first()[0])


def date_predicate(dates: Sequence[str]) -> str:
    """Return a SQL predicate that matches rows with one of the given session dates."""
    return f"({SESSION_DATE_EXPR} IN ({sql_literal_list(dates)}))" if dates else "false"


@dataclass(frozen=True)
class DatePartitionedLog:
    """A table with year, month and day columns, stored alongside the versions that publish its rows.

    If `merge` is given, it must reduce rows to one per key. A date that reaches `compact_at` parts is then compacted
    into a single snapshot.
    """

    versions: VersionStore
    name: str
    schema: str
    merge: Callable[[DataFrame], DataFrame] | None = None
    compact_at: int = COMPACTION_THRESHOLD

    @property
    def root(self) -> Location:
        return self.versions.root / self.name

    def changes(
        self, dates: Sequence[str] | None = None, including: Location | None = None
    ) -> DataFrame:
        """Read the unmerged published rows for `dates` (all dates by default), with a `version` column.

        Pass an in-progress version as `including` to also read its unpublished rows.
        """
        return self._read(self._parts(dates, including))

    def written_by(self, version: Location, dates: Sequence[str]) -> DataFrame:
        """Read the rows that the in-progress version wrote for `dates`, including its snapshots."""
        latest_parts = {
            date: paths[0] for date, paths in self._parts(dates, version).items()
        }
        return self._read(
            {
                date: [path]
                for date, path in latest_parts.items()
                if version.name in path
            }
        ).drop("version")

    def read(self) -> DataFrame:
        return self.merge(self.changes())

    def crowded(self, dates: Sequence[str]) -> list[str]:
        """Return the dates that would reach the `compact_at` threshold with one more part."""
        return [
            date
            for date, parts in self._parts(dates).items()
            if len(parts) + 1 >= self.compact_at
        ]

    def append(
        self, df: DataFrame, version: Location, dates: Sequence[str] = ()
    ) -> None:
        """Append rows for the in-progress version, compacting any of `dates` that reach the threshold."""
        dates_to_compact = self.crowded(dates) if self.merge else []
        if dates_to_compact:
            incoming_df = df.where(date_predicate(dates_to_compact)).selectExpr(
                "*", f"{parse_version_number(version.name)}L AS version"
            )
            merged_df = self.merge(
                self.changes(dates_to_compact).unionByName(incoming_df)
            )
            df = df.where(f"NOT {date_predicate(dates_to_compact)}").unionByName(
                merged_df
            )
        self.write(df, version, whole=dates_to_compact)

    def write(
        self, df: DataFrame, version: Location, whole: Sequence[str] = ()
    ) -> None:
        """Write rows for the in-progress version.

        Dates in `whole` are written as snapshots that supersede all earlier parts, even if they have no rows.
        """
        written_by_expr = f"if({date_predicate(whole)}, '{version.name}{_SNAPSHOT_SUFFIX}', '{version.name}') AS written_by"
        partitioned_df = df.selectExpr(
            "*", written_by_expr, f"{SESSION_DATE_EXPR} AS session_date"
        ).hint("rebalance", "session_date")
        writer = partitioned_df.write.mode("append").option(
            "maxRecordsPerFile", MAX_ROWS_PER_FILE
        )
        with using_defaults(df.sparkSession, _WRITE_SETTINGS):
            writer.parquet(self.root.path, partitionBy=["session_date", "written_by"])
        for date in whole:
            if not (
                snapshot_dir := self.root
                / f"session_date={date}/written_by={version.name}{_SNAPSHOT_SUFFIX}"
            ).exists():
                (snapshot_dir / "_SUCCESS").write_bytes(b"")

    def _parts(
        self, dates: Sequence[str] | None, including: Location | None = None
    ) -> dict[str, list[str]]:
        """Map each date to its published part paths, newest first, back to its latest snapshot. Skips older parts."""
        is_visible = cache(
            lambda name: (including and name == including.name)
            or self.versions.is_published(name)
        )
        parts_by_date = defaultdict(list)
        completed_dates = set()
        for date_pattern in ["*"] if dates is None else dates:
            for path in self.root.matches(
                f"session_date={date_pattern}/written_by=*", last_first=True
            ):
                date, written_by = (
                    segment.partition("=")[2] for segment in path.split("/")
                )
                if date not in completed_dates and is_visible(
                    written_by.removesuffix(_SNAPSHOT_SUFFIX)
                ):
                    parts_by_date[date].append(path)
                    if written_by.endswith(_SNAPSHOT_SUFFIX):
                        completed_dates.add(date)
                if date_pattern in completed_dates:
                    break
        return parts_by_date

    def _read(self, parts_by_date: dict[str, list[str]]) -> DataFrame:
        if not parts_by_date:
            return self.versions.read_parts([], self.schema)
        reader = self.root.spark.read.schema(
            f"{self.schema}, session_date string, written_by string"
        )
        patterns = [
            (self.root / path).pattern
            for paths in parts_by_date.values()
            for path in paths
        ]
        df = reader.option("basePath", self.root.path).parquet(*patterns)
        version_expr = (
            "bigint(substring(substring_index(written_by, '-', 1), 2)) AS version"
        )
        return df.where(
            f"session_date IN ({sql_literal_list(parts_by_date)})"
        ).selectExpr(*df.columns[:-2], version_expr)
