"""Deterministic CSV I/O (header, commas, LF, UTF-8): the same rows always produce byte-identical output."""

from __future__ import annotations

import csv
import io
import math
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from clicktrail.operators.integrity import TableFingerprint
from clicktrail.operators.ordering import with_row_numbers
from clicktrail.sources.files import folder_inventory
from clicktrail.sources.storage import Location

ROWS_PER_FILE = 100_000

# Spark only pads part file numbers to five digits. Within a group of this size they have equal width and sort by name.
FILES_PER_FOLDER = 10_000

_FILE_GROUP_COLUMN = "file_group"
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "lineSep": "\n",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_METADATA_FILE = "export.json"


def read_csv(folder: Location, schema: StructType) -> DataFrame:
    """Read CSV written by this module. A header or value that does not match the schema fails the read."""
    # The default nullValue would read quoted empty strings as null, in addition to empty cells.
    reader = folder.spark.read.options(
        **_CSV_OPTIONS,
        multiLine=True,
        enforceSchema=False,
        mode="FAILFAST",
        nullValue="\0",
    )
    return reader.csv(folder.pattern, schema=schema, recursiveFileLookup=True)


def write_small_csv(
    file: Location, header: Sequence[str], rows: Iterable[Sequence[object]]
) -> None:
    """Write a small set of rows from the driver to a single file that round-trips through `read_csv`."""
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="\n").writerow(header)
    csv.writer(buffer, lineterminator="\n", quoting=csv.QUOTE_STRINGS).writerows(rows)
    file.write_bytes(buffer.getvalue().encode())


def _partition_by_file(
    numbered_df: DataFrame, rows_per_file: int, files: int
) -> DataFrame:
    """Repartition numbered rows to one partition per output file.

    The rows are already sorted, so each contiguous run is shuffled as a single compressed value.
    """

    def serialize_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
        for batch in batches:
            file_numbers = (batch["row_no"].to_numpy() - 1) // rows_per_file
            for file_no in np.unique(file_numbers):
                buffer = io.BytesIO()
                with pa.ipc.new_stream(buffer, batch.schema, options=options) as writer:
                    writer.write_batch(batch.filter(file_numbers == file_no))
                yield pa.record_batch(
                    {
                        "file_no": pa.array([file_no], pa.int32()),
                        "run": [buffer.getvalue()],
                    }
                )

    def deserialize_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for run in batch["run"]:
                yield from pa.ipc.open_stream(run.as_py())

    runs_df = numbered_df.mapInArrow(serialize_runs, "file_no int, run binary")
    return runs_df.repartitionById(files, "file_no").mapInArrow(
        deserialize_runs, numbered_df.schema
    )


def export_sorted_csv(
    df: DataFrame,
    folder: Location,
    order_by: Sequence[str],
    rows_per_file: int = ROWS_PER_FILE,
    files_per_folder: int = FILES_PER_FOLDER,
) -> dict:
    """Write a DataFrame of any size to `folder/csv` with a `row_no` column, globally sorted in file name order.

    Files have a fixed row count and are grouped into numbered subfolders. File boundaries come from row numbers
    rather than sampling, so the output is deterministic. `folder/files` lists each file's hash and size. The export
    metadata, including path, hash, size, row count and columns, is saved and returned.
    """
    numbered_df = with_row_numbers(df, order_by, "row_no")
    row_count = numbered_df.count()
    file_no_expr = f"(row_no - 1) DIV {rows_per_file}"
    partitioned_df = _partition_by_file(
        numbered_df, rows_per_file, max(math.ceil(row_count / rows_per_file), 1)
    )
    if row_count:
        grouped_df = partitioned_df.withColumn(
            _FILE_GROUP_COLUMN,
            expr(f"lpad(string({file_no_expr} DIV {files_per_folder}), 10, '0')"),
        )
        writer = grouped_df.sortWithinPartitions(
            _FILE_GROUP_COLUMN, "row_no"
        ).write.partitionBy(_FILE_GROUP_COLUMN)
    else:
        writer = partitioned_df.write
    writer.options(**_CSV_OPTIONS, maxRecordsPerFile=0).csv((folder / "csv").path)

    inventory_df = (folder / "files").write_table(folder_inventory(folder / "csv"))
    fingerprint = TableFingerprint.of(
        inventory_df.selectExpr("split(file_path, '-')[1] AS file_no", "sha256")
    )
    metadata = {
        "path": (folder / "csv").path,
        "sha256": fingerprint.sha256,
        "size_bytes": inventory_df.selectExpr("coalesce(sum(size_bytes), 0)").collect()[
            0
        ][0],
        "files": fingerprint.row_count,
        "rows": row_count,
        "columns": numbered_df.columns,
        "schema": numbered_df.schema.jsonValue(),
    }
    (folder / _METADATA_FILE).write_json(metadata)
    return metadata


def read_sorted_csv(folder: Location) -> DataFrame:
    """Read an export using its saved schema, so that string columns are not inferred as other types."""
    return read_csv(
        folder / "csv",
        StructType.fromJson((folder / _METADATA_FILE).read_json()["schema"]),
    )
