"""Streaming file sources, and helpers that replay stored tables as streams for backfills."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamReader

from clicktrail.sources.files import count_input_files
from clicktrail.sources.storage import MAX_ROWS_PER_FILE, Location, scratch

REPLAY_BATCHES = 3


def _file_stream_reader(folder: Location, files_per_batch: int) -> DataStreamReader:
    # By default, Spark ignores new files that were modified more than a week before the latest file it has seen.
    return folder.spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )


def read_parquet_stream(
    folder: Location, schema: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream the rows of Parquet files arriving in a folder, using the given schema."""
    return (
        _file_stream_reader(folder, files_per_batch).schema(schema).parquet(folder.path)
    )


def read_path_stream(folder: Location, files_per_batch: int = 1000) -> DataFrame:
    """Stream the `path` of each file arriving in a folder without opening it. Hidden files are ignored."""
    schema = "path string, modificationTime timestamp, length bigint, content binary"
    return (
        _file_stream_reader(folder, files_per_batch)
        .format("binaryFile")
        .schema(schema)
        .load(folder.path)
        .select("path")
    )


def replay_as_stream(
    source: Location, schema: str, num_batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Replay a Parquet table as a stream of approximately `num_batches` micro-batches.

    A table with enough files is read in place. Otherwise, it is first copied into smaller files.
    """
    spark = source.spark
    df = spark.read.schema(schema).parquet(source.path)
    if count_input_files(df) < num_batches:
        rows_per_file = min(
            math.ceil(
                df.count() / (num_batches * spark.sparkContext.defaultParallelism)
            ),
            MAX_ROWS_PER_FILE,
        )
        source = scratch(spark) / "arrivals"
        df.write.option("maxRecordsPerFile", rows_per_file).parquet(source.path)
        df = spark.read.schema(schema).parquet(source.path)
    return read_parquet_stream(
        source, schema, math.ceil(count_input_files(df) / num_batches)
    )


def replay_whole_files(
    lines_df: DataFrame, num_batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Replay export lines as a stream of Parquet partition paths, keeping each export file in a single partition."""
    staging = scratch(lines_df.sparkSession)
    partitioned_df = lines_df.selectExpr(
        "*", f"pmod(xxhash64(file_name), {num_batches}) AS delivery"
    )
    (staging / "lines").write_table(partitioned_df, partition_by=["delivery"])
    for batch_id in range(num_batches):
        partition = staging / "lines" / f"delivery={batch_id}"
        (staging / "notices" / f"{batch_id}.txt").write_bytes(
            partition.path.encode() if partition.exists() else b""
        )
    return (
        lines_df.sparkSession.readStream.option("maxFilesPerTrigger", 1)
        .text((staging / "notices").path)
        .toDF("path")
    )
