"""Streaming jobs with exactly-once output: each micro-batch is published atomically as one version."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from clicktrail.contract import SHOP_CONTRACT, Contract
from clicktrail.session import using_defaults
from clicktrail.sources.dated_log import DatePartitionedLog
from clicktrail.sources.storage import Location, VersionStore, short_lived_scratch

# Late data is always accepted, so there is no watermark to evict state. RocksDB keeps it on disk and off the heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class StreamJob(ABC):
    """Base class for jobs that store their checkpoint and results in `output` and resume from it on restart."""

    snapshot_every = 32

    def __init__(self, output: Location, contract: Contract = SHOP_CONTRACT):
        self.output = output
        self.contract = contract
        self.batches = VersionStore(output / "batches")

    def change_log(
        self, name: str, schema: str, merge: Callable[[DataFrame], DataFrame]
    ) -> ChangeLog:
        """Declare a small keyed table maintained by this job."""
        return ChangeLog(self.batches, name, schema, merge, self.snapshot_every)

    def dated_log(
        self, name: str, schema: str, merge: Callable[[DataFrame], DataFrame]
    ) -> DatePartitionedLog:
        """Declare a date-partitioned table of sessions. Each batch reads and compacts only the dates it affects."""
        return DatePartitionedLog(
            self.batches, name, schema, merge, self.snapshot_every
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before `write_batch`."""
        return stream

    @abstractmethod
    def write_batch(self, batch: DataFrame, folder: Location, batch_id: int) -> None:
        """Write all outputs of one micro-batch to `folder`."""

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query, triggering every `interval` (e.g. '1 minute'). If None, process available data and stop."""
        writer = (
            self.transform(stream)
            .writeStream.outputMode("update")
            .foreachBatch(self._publish)
        )
        writer = (
            writer.trigger(processingTime=interval)
            if interval
            else writer.trigger(availableNow=True)
        )
        with using_defaults(self.output.spark, _STATE_SETTINGS):
            return writer.option(
                "checkpointLocation", (self.output / "checkpoint").path
            ).start()

    def catch_up(self, stream: DataFrame) -> None:
        """Process all available data and block until it has been written."""
        self.start(stream).awaitTermination()

    def _publish(self, batch: DataFrame, batch_id: int) -> None:
        if self.batches.has(batch_id):
            # This batch was published before a restart. It must still be consumed to update the state store.
            batch.write.format("noop").mode("append").save()
            return
        with short_lived_scratch(), self.batches.publishing(batch_id) as folder:
            self.write_batch(batch, folder, batch_id)


@contextmanager
def cached(batch: DataFrame) -> Iterator[None]:
    """Persist a micro-batch across multiple writes so that its stateful operators run only once."""
    batch.persist()
    try:
        yield
    finally:
        batch.unpersist()


@dataclass(frozen=True)
class ChangeLog:
    """A keyed table stored as per-batch changes, which `merge` reduces to one row per key.

    A snapshot of the merged table is written every `snapshot_every` batches, so readers can skip older changes.
    """

    batches: VersionStore
    name: str
    schema: str
    merge: Callable[[DataFrame], DataFrame]
    snapshot_every: int

    def changes(self) -> DataFrame:
        """Return the latest snapshot and all subsequent changes, unmerged, with a `version` column."""
        parts = []
        for folder in self.batches.newest_first():
            snapshot = folder / f"{self.name}_snapshot"
            if snapshot.exists():
                parts.append(snapshot)
                break
            parts.append(folder / self.name)
        return self.batches.read_parts(parts, self.schema)

    def read(self) -> DataFrame:
        return self.merge(self.changes())

    def append(self, changes_df: DataFrame, folder: Location, batch_id: int) -> None:
        """Write a batch's changes to the pending version in `folder`, plus a snapshot if one is due."""
        (folder / self.name).write_table(changes_df)
        if (batch_id + 1) % self.snapshot_every == 0:
            written_df = self.batches.read_parts([folder / self.name], self.schema)
            (folder / f"{self.name}_snapshot").write_table(
                self.merge(self.changes().union(written_df))
            )


def latest_by(key_columns: Sequence[str]) -> Callable[[DataFrame], DataFrame]:
    """Return a merge function for upserts that keeps the row with the latest version for each key."""

    def merge(changes_df: DataFrame) -> DataFrame:
        value_columns = [
            name for name in changes_df.columns if name not in (*key_columns, "version")
        ]
        return changes_df.groupBy(*key_columns).agg(
            *(expr(f"max_by({name}, version) AS {name}") for name in value_columns)
        )

    return merge
