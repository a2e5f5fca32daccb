"""Versioned output storage on any file system that Spark supports.

Outputs are never overwritten. A job writes each version to a new folder and publishes it atomically with a
marker file, so readers never see a partial version and a failed job leaves the previous version intact.
"""

from __future__ import annotations

import json
import re
import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import closing, contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from functools import cache
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from clicktrail.session import is_local

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Keeps part files well below 2 GB, the largest file that a single task can load for hashing.
MAX_ROWS_PER_FILE = 5_000_000

# Transfer in chunks: bytes are sent between Python and the JVM as text, using over ten times their size in memory.
_TRANSFER_BYTES = 1 << 18

_SCHEMA_FILE = "_schema.json"
_PUBLISHED_MARKER = "_PUBLISHED"

_scoped_scratch_dirs: ContextVar[list[Location] | None] = ContextVar(
    "short_lived_scratch", default=None
)


def _random_token() -> str:
    return uuid.uuid4().hex[:12]


def escape_glob(path: str) -> str:
    """Escape glob metacharacters in a path. Spark's readers treat every path as a glob pattern."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


@dataclass(frozen=True)
class Location:
    """A file or folder, identified by a local path or a URI such as hdfs:// or s3a://."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        return self.path.rstrip("/").rpartition("/")[2]

    @property
    def pattern(self) -> str:
        """The glob-escaped path to pass to Spark's readers."""
        return escape_glob(self.path)

    def _hadoop(self) -> tuple[Any, Any]:
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def qualified(self) -> str:
        """Return the absolute, percent-encoded URI, as reported by Spark's file sources."""
        fs, path = self._hadoop()
        return fs.makeQualified(path).toUri().toString()

    def absolute(self) -> str:
        """Return the absolute path with its scheme, without percent-encoding."""
        fs, path = self._hadoop()
        return fs.makeQualified(path).toString()

    def exists(self) -> bool:
        fs, path = self._hadoop()
        return fs.exists(path)

    def size_bytes(self) -> int:
        """Return the total size of this file or folder in bytes, or 0 if it does not exist."""
        fs, path = self._hadoop()
        return fs.getContentSummary(path).getLength() if fs.exists(path) else 0

    def is_file(self) -> bool:
        fs, path = self._hadoop()
        return fs.isFile(path)

    def _glob(self, pattern: str) -> Sequence[Any]:
        fs, path = (Location(self.spark, self.pattern) / pattern)._hadoop()
        return fs.globStatus(path) or ()

    def has_match(self, pattern: str) -> bool:
        return bool(self._glob(pattern))

    def matches(self, pattern: str, last_first: bool = False) -> Iterator[str]:
        """Lazily yield the relative paths under this folder that match a glob pattern, sorted by name."""
        statuses = self._glob(pattern)
        depth = pattern.count("/") + 1
        for index in (
            reversed(range(len(statuses))) if last_first else range(len(statuses))
        ):
            yield "/".join(statuses[index].getPath().toString().split("/")[-depth:])

    def sha256(self) -> str:
        """Compute this file's SHA-256 digest by streaming it through the driver JVM."""
        fs, path = self._hadoop()
        with closing(fs.open(path)) as stream:
            return getattr(
                self.spark._jvm, "org.apache.commons.codec.digest.DigestUtils"
            ).sha256Hex(stream)

    def read_bytes(self) -> bytes:
        fs, path = self._hadoop()
        with closing(fs.open(path)) as stream:
            return b"".join(iter(lambda: stream.readNBytes(_TRANSFER_BYTES), b""))

    def write_bytes(self, content: bytes) -> None:
        """Create this file atomically. Raises FileExistsError if it already exists."""
        fs, path = self._hadoop()
        temp_path = path.suffix(f".{_random_token()}.draft")
        with closing(fs.create(temp_path, False)) as stream:
            for offset in range(0, len(content), _TRANSFER_BYTES):
                stream.write(content[offset : offset + _TRANSFER_BYTES])
        if fs.exists(path) or not fs.rename(temp_path, path):
            fs.delete(temp_path, False)
            raise FileExistsError(self.path)

    def copy_to(self, target: Location) -> None:
        """Copy this file to `target` by streaming it through the driver JVM."""
        copy = getattr(self.spark._jvm, "org.apache.hadoop.fs.FileUtil").copy
        copy(
            *self._hadoop(),
            *target._hadoop(),
            False,
            self.spark._jsc.hadoopConfiguration(),
        )

    def read_json(self) -> Any:
        return json.loads(self.read_bytes())

    def write_json(self, document: Any) -> None:
        self.write_bytes(
            (
                json.dumps(document, indent=2, ensure_ascii=False, default=str) + "\n"
            ).encode()
        )

    def write_table(
        self, table: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write a new Parquet table and return a DataFrame that reads it back."""
        table.write.option("maxRecordsPerFile", MAX_ROWS_PER_FILE).parquet(
            self.path, partitionBy=list(partition_by)
        )
        if not partition_by:
            return self.spark.read.schema(table.schema).parquet(self.pattern)
        self.record_schema(table.schema)
        return self.read_as(table.schema)

    def record_schema(self, schema: StructType) -> None:
        """Save the schema to a sidecar file.

        Partitioning loses the column order, and an empty partitioned or bucketed table has no data files.
        """
        (self / _SCHEMA_FILE).write_json(schema.jsonValue())

    def recorded_schema(self) -> StructType | None:
        return (
            StructType.fromJson((self / _SCHEMA_FILE).read_json())
            if (self / _SCHEMA_FILE).exists()
            else None
        )

    def read_table(self) -> DataFrame:
        """Read a Parquet table with the schema it was written with."""
        schema = self.recorded_schema()
        return self.read_as(schema) if schema else self.spark.read.parquet(self.pattern)

    def read_as(self, schema: StructType) -> DataFrame:
        """Read a Parquet table with a known schema, avoiding a schema inference job."""
        return (
            self.spark.read.schema(schema)
            .parquet(self.pattern)
            .selectExpr(*schema.names)
        )


def parse_version_number(folder_name: str) -> int:
    return int(folder_name[1:].partition("-")[0])


@dataclass(frozen=True)
class VersionStore:
    """Numbered version folders under `root`. Only published versions are visible. Assumes a single writer."""

    root: Location

    def published(self) -> dict[int, Location]:
        """Return the published folders keyed by version number, in ascending order."""
        names = (
            path.partition("/")[0]
            for path in self.root.matches(f"v[0-9]*/{_PUBLISHED_MARKER}")
        )
        return {parse_version_number(name): self.root / name for name in names}

    def is_published(self, folder_name: str) -> bool:
        return (self.root / folder_name / _PUBLISHED_MARKER).exists()

    def has(self, version: int) -> bool:
        """Return whether the given version has been published."""
        return self.root.has_match(f"v{version:09d}-*/{_PUBLISHED_MARKER}")

    def newest_first(self) -> Iterator[Location]:
        """Iterate over the published versions from newest to oldest, checking their marker files lazily."""
        return (
            self.root / name
            for name in self.root.matches("v[0-9]*", last_first=True)
            if self.is_published(name)
        )

    def latest(self) -> Location | None:
        return next(self.newest_first(), None)

    def next_number(self) -> int:
        latest = self.latest()
        return parse_version_number(latest.name) + 1 if latest else 1

    @contextmanager
    def publishing(self, version: int | None = None) -> Iterator[Location]:
        """Yield a new version folder and publish it if the `with` block exits without an error."""
        folder = (
            self.root
            / f"v{self.next_number() if version is None else version:09d}-{_random_token()}"
        )
        yield folder
        (folder / _PUBLISHED_MARKER).write_bytes(b"")

    def read_all(self, table: str, schema: str) -> DataFrame:
        """Read `table` across all published versions, adding a `version` column."""
        return self.read_parts(
            [folder / table for folder in self.published().values()], schema
        )

    def read_latest(self, table: str, schema: str) -> DataFrame:
        """Read `table` from the latest published version, or return an empty DataFrame if there is none."""
        latest = self.latest()
        return self.read_parts([latest / table] if latest else [], schema).drop(
            "version"
        )

    def read_parts(self, parts: Sequence[Location], schema: str) -> DataFrame:
        """Read unpartitioned tables from zero or more versions into one DataFrame, adding a `version` column."""
        spark = self.root.spark
        if not parts:
            return spark.sql(
                f"SELECT inline(CAST(array() AS ARRAY<STRUCT<{schema}, version bigint>>)) LIMIT 0"
            )
        folder_name_sql = "substring_index(_metadata.file_path, '/', -3)"
        version_sql = f"bigint(substring(substring_index({folder_name_sql}, '-', 1), 2)) AS version"
        return (
            spark.read.schema(schema)
            .parquet(*(part.pattern for part in parts))
            .selectExpr("*", version_sql)
        )


@cache
def _local_temp_folder() -> str:
    return tempfile.mkdtemp(prefix="clicktrail-")


def create_shared_folder(spark: SparkSession, purpose: str) -> Location:
    """Return a unique `clicktrail-<purpose>-<token>` location under the cluster's shared checkpoint directory.

    The checkpoint directory may be unset only in local mode, which then falls back to a temporary directory
    without changing the session's configuration.
    """
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not checkpoint_dir and not is_local(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    return (
        Location(spark, checkpoint_dir or _local_temp_folder())
        / f"clicktrail-{purpose}-{uuid.uuid4().hex}"
    )


def _remove_scratch(folder: Location) -> None:
    fs, path = folder._hadoop()
    fs.delete(path, True)


def scratch(spark: SparkSession) -> Location:
    """Create a shared folder for intermediate tables.

    It is deleted when the enclosing `short_lived_scratch` block exits, or otherwise when the application ends.
    """
    folder = create_shared_folder(spark, "scratch")
    fs, path = folder._hadoop()
    fs.mkdirs(path)
    if (scratch_dirs := _scoped_scratch_dirs.get()) is None:
        fs.deleteOnExit(path)
    else:
        scratch_dirs.append(folder)
    return folder


@contextmanager
def short_lived_scratch() -> Iterator[None]:
    """Delete the scratch folders created in the `with` block on exit, so they do not accumulate across batches."""
    scratch_dirs: list[Location] = []
    token = _scoped_scratch_dirs.set(scratch_dirs)
    try:
        yield
    finally:
        _scoped_scratch_dirs.reset(token)
        for folder in scratch_dirs:
            _remove_scratch(folder)


def materialize(table: DataFrame) -> DataFrame:
    """Compute a DataFrame once for reuse, writing it to shared storage so that it survives executor loss."""
    return (scratch(table.sparkSession) / "table").write_table(table)


def estimate_size_bytes(table: DataFrame) -> int:
    """Return the optimizer's size estimate, which is the file size for a scan but a large overestimate after a join."""
    return int(str(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


class IterationCheckpointer:
    """Checkpoints the result of each iteration, deleting the previous checkpoint once the new one is written."""

    def __init__(self) -> None:
        self._previous: Location | None = None

    def store(self, table: DataFrame) -> DataFrame:
        folder = scratch(table.sparkSession)
        checkpointed_df = (folder / "table").write_table(table)
        if self._previous:
            _remove_scratch(self._previous)
        self._previous = folder
        return checkpointed_df
