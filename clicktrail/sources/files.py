"""List, hash and copy all files under a folder, including the empty and hidden files that Spark skips."""

from __future__ import annotations

import hashlib
import itertools
import re
import sys
from collections.abc import Collection, Iterator, Sequence

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from clicktrail.functions.literals import sql_string_literal
from clicktrail.functions.text import percent_decode
from clicktrail.operators.counting import create_literal_df
from clicktrail.operators.tree_hashes import split_into_byte_ranges
from clicktrail.sources.byte_ranges import (
    RANGE_BYTES,
    can_stream,
    streaming_copy,
    streaming_sha256,
)
from clicktrail.sources.storage import Location

_MAX_READING_TASKS = 100_000
_SCHEME_AND_HOST = r"^[^/]*:(//[^/]*)?"

# File names that Spark treats as hidden, and the subset written by the storage layer: markers and checksums.
_HIDDEN_FILE_GLOB = "{_*,.*,*._COPYING_}"
_MARKER_FILE_PATTERN = re.compile(r"_SUCCESS|_PUBLISHED|\..+\.crc")


def list_input_files(df: DataFrame) -> DataFrame:
    """Return the `uri` of every input file of a DataFrame, including empty files. The list stays in the JVM."""
    spark, jvm = df.sparkSession, df.sparkSession._jvm
    uris = getattr(jvm, "scala.collection.immutable.ArraySeq").unsafeWrapArray(
        df._jdf.inputFiles()
    )
    java_dataset = spark._jsparkSession.createDataset(
        uris, getattr(jvm, "org.apache.spark.sql.Encoders").STRING()
    )
    return DataFrame(java_dataset.toDF(), spark).toDF("uri")


def count_input_files(df: DataFrame) -> int:
    return len(df._jdf.inputFiles())


def list_hidden_files(
    folder: Location, nested: bool = True, markers: bool = False
) -> list[str]:
    """Return the relative paths of files that Spark skips because they or a parent folder have a hidden name.

    Assumes there are few such files. Marker and checksum files are excluded unless `markers` is set.
    """
    hidden_paths: set[str] = set()
    for depth in itertools.count() if nested else [0]:
        if not folder.has_match("*/" * depth + "*"):
            break
        for path in folder.matches("*/" * depth + _HIDDEN_FILE_GLOB):
            if not markers and _MARKER_FILE_PATTERN.fullmatch((folder / path).name):
                continue
            if (folder / path).is_file():
                hidden_paths.add(path)
            elif nested:
                hidden_paths.update(
                    f"{path}/{subpath}"
                    for subpath in _walk_files(folder / path, markers)
                )
    return sorted(hidden_paths)


def _walk_files(folder: Location, markers: bool = False) -> Iterator[str]:
    for name in folder.matches("*"):
        if not (folder / name).is_file():
            yield from (
                f"{name}/{subpath}" for subpath in _walk_files(folder / name, markers)
            )
        elif markers or not _MARKER_FILE_PATTERN.fullmatch(name):
            yield name


def _read_visible_files(folder: Location, tolerant: bool = False) -> DataFrame:
    reader = folder.spark.read.format("binaryFile").options(
        recursiveFileLookup=True, ignoreCorruptFiles=tolerant
    )
    return reader.load(folder.pattern)


def _relative_path_expr(
    folder: Location, uri_column: str = "_metadata.file_path"
) -> str:
    """Return a SQL expression that converts a file URI to a path relative to `folder`."""
    root = re.sub(_SCHEME_AND_HOST, "", folder.qualified()).rstrip("/")
    encoded_path_expr = f"substring(regexp_replace({uri_column}, {sql_string_literal(_SCHEME_AND_HOST)}, ''), {len(root) + 2})"
    return f"{percent_decode(encoded_path_expr)} AS file_path"


def _list_files(
    folder: Location,
    visible_df: DataFrame,
    hidden_rows: Sequence[tuple[str, int, str | None]],
) -> DataFrame:
    """Return (file_path, size_bytes, sha256) rows for `_aggregate_by_file` without reading any file contents."""
    return (
        visible_df.selectExpr(
            _relative_path_expr(folder),
            "length AS size_bytes",
            "string(NULL) AS sha256",
        )
        .union(
            list_input_files(visible_df).selectExpr(
                _relative_path_expr(folder, "uri"), "0L", "NULL"
            )
        )
        .union(
            create_literal_df(
                folder.spark,
                hidden_rows,
                "file_path string, size_bytes bigint, sha256 string",
            )
        )
    )


def _aggregate_by_file(metadata_df: DataFrame) -> DataFrame:
    return metadata_df.groupBy("file_path").agg(
        expr("max(size_bytes) AS size_bytes"),
        expr("max(if(size_bytes > 0, sha256, NULL)) AS sha256"),
    )


def _repartition_by_folder_size(
    df: DataFrame, folder: Location, range_bytes: int
) -> DataFrame:
    """Repartition based on the folder size rather than the DataFrame size, since each row triggers heavy I/O."""
    return df.repartition(
        min(folder.size_bytes() // range_bytes + 1, _MAX_READING_TASKS)
    )


def folder_inventory(
    folder: Location, tolerant: bool = False, range_bytes: int = RANGE_BYTES
) -> DataFrame:
    """Return the relative file_path, size_bytes and sha256 of every file under a folder, excluding marker files.

    Empty files have a null hash. Unreadable files raise an error, or get a null hash if `tolerant` is set. Files of
    up to `range_bytes` are loaded into memory; larger ones are streamed where supported (see `can_stream`).
    """
    max_in_memory_bytes = (
        range_bytes
        if can_stream(folder) and folder.size_bytes() > range_bytes
        else sys.maxsize
    )
    visible_df = _read_visible_files(folder, tolerant)
    hidden_sizes = {
        path: (folder / path).size_bytes() for path in list_hidden_files(folder)
    }
    hidden_rows = [
        (
            path,
            size,
            (
                file_sha256(folder / path, tolerant)
                if size <= max_in_memory_bytes
                else None
            ),
        )
        for path, size in hidden_sizes.items()
    ]
    listing_df = _list_files(folder, visible_df, hidden_rows)
    small_files_df = visible_df.where(f"length <= {max_in_memory_bytes}").selectExpr(
        _relative_path_expr(folder), "length", "sha2(content, 256)"
    )
    metadata_df = listing_df.union(small_files_df)
    if max_in_memory_bytes == range_bytes:
        large_files_df = _repartition_by_folder_size(
            listing_df.where(f"size_bytes > {range_bytes}"), folder, range_bytes
        )
        sha256_col = streaming_sha256(folder, "file_path", "0", "size_bytes", tolerant)
        metadata_df = metadata_df.union(large_files_df.withColumn("sha256", sha256_col))
    return _aggregate_by_file(metadata_df)


def range_inventory(
    folder: Location, tolerant: bool = False, range_bytes: int = RANGE_BYTES
) -> DataFrame:
    """Like `folder_inventory`, but with one row per byte range: file_path, range_no, first_byte, size_bytes, sha256.

    An empty file has one range. A file's ranges are hashed in parallel, so large files do not cause stragglers.
    """
    hidden_rows = [
        (path, (folder / path).size_bytes(), None) for path in list_hidden_files(folder)
    ]
    ranges_df = split_into_byte_ranges(
        _aggregate_by_file(
            _list_files(folder, _read_visible_files(folder), hidden_rows)
        ).drop("sha256"),
        range_bytes,
    )
    return _repartition_by_folder_size(ranges_df, folder, range_bytes).withColumn(
        "sha256",
        streaming_sha256(folder, "file_path", "first_byte", "size_bytes", tolerant),
    )


def copy_folder(
    source: Location,
    target: Location,
    exclude: Collection[str] = (),
    range_bytes: int = RANGE_BYTES,
) -> None:
    """Recursively copy a folder, skipping the files and subfolders whose relative paths are in `exclude`.

    If the folder is larger than `range_bytes` and both locations support streaming (see `can_stream`), executors
    copy the visible files and the driver copies only the few hidden ones.
    """
    excluded_prefixes = tuple(f"{path}/" for path in exclude)
    if can_stream(source) and can_stream(target) and source.size_bytes() > range_bytes:
        include_predicate = " AND ".join(
            f"NOT startswith(file_path || '/', {sql_string_literal(prefix)})"
            for prefix in excluded_prefixes
        )
        files_df = (
            list_input_files(_read_visible_files(source))
            .selectExpr(_relative_path_expr(source, "uri"))
            .where(include_predicate or "true")
        )
        copied_df = _repartition_by_folder_size(files_df, source, range_bytes).select(
            streaming_copy(source, target, "file_path")
        )
        copied_df.write.save(format="noop", mode="append")
        remaining_paths = list_hidden_files(source, markers=True)
    else:
        remaining_paths = _walk_files(source, markers=True)
    for path in remaining_paths:
        if not f"{path}/".startswith(excluded_prefixes):
            (source / path).copy_to(target / path)


def file_sha256(file: Location, tolerant: bool = False) -> str | None:
    """Return the SHA-256 of a small file. If it is unreadable, raise an error, or return None if `tolerant` is set."""
    try:
        return file.sha256()
    except Py4JJavaError:
        if not tolerant:
            raise
        return None


def folder_sha256(folder: Location, tolerant: bool = False) -> str:
    """Return a SHA-256 over the relative paths and hashes of a small folder's files. Copies have the same hash."""
    checksum_lines = (
        f"{file_sha256(folder / path, tolerant)}  {path}\n"
        for path in sorted(_walk_files(folder))
    )
    return hashlib.sha256("".join(checksum_lines).encode()).hexdigest()
