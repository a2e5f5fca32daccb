"""Bucketed, sorted Parquet tables that avoid a shuffle for windows and joins on the bucket keys.

Spark normally reads bucketing metadata from its catalog. This module stores it next to the data files instead, and
registers a catalog entry only while writing or opening a table. The folder can therefore be moved, and any
application can read it.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession

from clicktrail.functions.literals import sql_string_literal
from clicktrail.sources.storage import MAX_ROWS_PER_FILE, Location

_METADATA_FILE = "_buckets.json"

# When false, Spark treats the table location as a literal path rather than a glob pattern.
_GLOB_PATHS_OPTION = "__globPaths__"


@dataclass(frozen=True)
class BucketSpec:
    """Bucketing layout: rows are hashed on `keys` into `count` buckets and sorted by `sort_by` within each file."""

    count: int
    keys: Sequence[str]
    sort_by: Sequence[str]

    @classmethod
    def for_session(
        cls, spark: SparkSession, keys: Sequence[str], sort_by: Sequence[str]
    ) -> BucketSpec:
        """Create a spec with one bucket per shuffle partition, since that setting is already tuned to the data size."""
        conf_keys = (
            "spark.sql.shuffle.partitions",
            "spark.sql.sources.bucketing.maxBuckets",
        )
        return cls(
            min(int(spark.conf.get(conf_key)) for conf_key in conf_keys), keys, sort_by
        )

    def arranged(self, df: DataFrame) -> DataFrame:
        """Repartition to one partition per bucket. Otherwise every task would write a file for every bucket."""
        return df.repartition(self.count, *self.keys)

    def write(self, location: Location, partitioned_df: DataFrame) -> None:
        """Write a new bucketed table. Any Parquet reader can read it; `read_bucketed` also restores the bucketing."""
        if location.exists():
            raise FileExistsError(location.path)
        writer = (
            partitioned_df.write.bucketBy(self.count, *self.keys)
            .sortBy(*self.sort_by)
            .option(_GLOB_PATHS_OPTION, False)
        )
        with _temp_table_name(location.spark) as table_name:
            writer.saveAsTable(
                table_name,
                "parquet",
                path=location.absolute(),
                maxRecordsPerFile=MAX_ROWS_PER_FILE,
            )
        location.record_schema(partitioned_df.schema)
        (location / _METADATA_FILE).write_json(asdict(self))


def read_bucketed(location: Location) -> tuple[DataFrame, BucketSpec] | None:
    """Read a table written by `BucketSpec.write`.

    Returns the DataFrame, with one partition per bucket, and its bucket spec, or None for any other table.
    """
    if not (location / _METADATA_FILE).exists():
        return None
    spec = BucketSpec(**(location / _METADATA_FILE).read_json())
    columns_ddl = ", ".join(
        f"`{field.name}` {field.dataType.simpleString()}"
        for field in location.recorded_schema()
    )
    with _temp_table_name(location.spark) as table_name:
        location.spark.sql(
            f"CREATE TABLE {table_name} ({columns_ddl}) USING parquet OPTIONS ('{_GLOB_PATHS_OPTION}' = 'false') "
            f"CLUSTERED BY ({', '.join(spec.keys)}) SORTED BY ({', '.join(spec.sort_by)}) "
            f"INTO {int(spec.count)} BUCKETS LOCATION {sql_string_literal(location.absolute())}"
        )
        df = location.spark.table(table_name)
    # Columns qualified with the table name do not match the scan's output partitioning, so a union would lose the
    # bucketing. Alias them to drop the qualifier; the metadata stops the optimizer from removing the aliases.
    return (
        df.select(
            *(
                df[column].alias(column, metadata={"bucketed": True})
                for column in df.columns
            )
        ),
        spec,
    )


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit. The table is external, so its files are preserved."""
    table_name = f"clicktrail_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
