"""Streaming byte-range hashing and file copying on executors.

Spark's binaryFile source loads each file fully into memory. Tasks therefore open files through Arrow file systems,
which get their credentials from the executor environment.
"""

from __future__ import annotations

import hashlib
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem, copy_files
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, expr

from clicktrail.sources.storage import Location

RANGE_BYTES = 32 << 20

_BUFFER_BYTES = 1 << 20

# Maps each supported Hadoop URI scheme to its Arrow equivalent.
_ARROW_SCHEMES = {
    "file": "file",
    "hdfs": "hdfs",
    "viewfs": "viewfs",
    "s3": "s3",
    "s3a": "s3",
    "gs": "gs",
}


def can_stream(folder: Location) -> bool:
    return folder.qualified().partition(":")[0] in _ARROW_SCHEMES


def _arrow_uri(folder: Location) -> str:
    if not can_stream(folder):
        raise ValueError(
            f"tasks can read byte ranges on {list(_ARROW_SCHEMES)}, but not in {folder.path}"
        )
    scheme, _, rest = folder.qualified().partition(":")
    return f"{_ARROW_SCHEMES[scheme]}:{quote(rest, safe='%/:@')}"


def streaming_copy(source: Location, target: Location, path_expr: str) -> Column:
    """Return a column that copies each row's file from `source` to the same relative path under `target`.

    `path_expr` is a SQL expression for the relative path, which is also the value of the column.
    """
    uris = _arrow_uri(source), _arrow_uri(target)

    @arrow_udf("string")
    def copy_batch(paths: pa.Array) -> pa.Array:
        (source_fs, source_root), (target_fs, target_root) = map(
            FileSystem.from_uri, uris
        )
        for path in paths.to_pylist():
            target_fs.create_dir(f"{target_root}/{path}".rpartition("/")[0])
            copy_files(
                f"{source_root}/{path}",
                f"{target_root}/{path}",
                source_fs,
                target_fs,
                use_threads=False,
            )
        return paths

    return copy_batch.asNondeterministic()(expr(path_expr))


def streaming_sha256(
    folder: Location,
    path_expr: str,
    offset_expr: str,
    size_expr: str,
    tolerant: bool = False,
) -> Column:
    """Return a column with the SHA-256 of a byte range of a file under `folder`.

    The path, offset and size are SQL expressions. An empty range yields null. A range that cannot be read in full
    raises an error, or yields null if `tolerant` is set.
    """
    uri = _arrow_uri(folder)

    def hash_range(
        fs: FileSystem, path: str, offset: int, remaining_bytes: int
    ) -> str | None:
        hasher = hashlib.sha256()
        try:
            with fs.open_input_file(path) as file:
                file.seek(offset)
                while remaining_bytes:
                    if not (buffer := file.read(min(remaining_bytes, _BUFFER_BYTES))):
                        raise OSError(f"{path} has become shorter since it was listed")
                    hasher.update(buffer)
                    remaining_bytes -= len(buffer)
        except OSError:
            if tolerant:
                return None
            raise
        return hasher.hexdigest()

    @arrow_udf("string")
    def hash_batch(paths: pa.Array, offsets: pa.Array, sizes: pa.Array) -> pa.Array:
        fs, root = FileSystem.from_uri(uri)
        ranges = zip(paths.to_pylist(), offsets.to_pylist(), sizes.to_pylist())
        digests = [
            hash_range(fs, f"{root}/{path}", offset, size) if size else None
            for path, offset, size in ranges
        ]
        return pa.array(digests, pa.string())

    return hash_batch.asNondeterministic()(
        *map(expr, (path_expr, offset_expr, size_expr))
    )
