"""Compute Merkle tree hashes of files from the SHA-256 of their byte ranges, which can be hashed in parallel.

Each node is the SHA-256 of its children's hex digests, concatenated in order. A node with one child reuses that digest,
so a single-range file hashes to its plain SHA-256. Hashes are comparable only when they use the same range size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

FAN_IN = 1024


def split_into_byte_ranges(files: DataFrame, range_bytes: int) -> DataFrame:
    """Return one row per byte range, with the range's range_no, first_byte and size_bytes. Empty files get one range."""
    range_no_sql = f"explode(sequence(0L, greatest(size_bytes - 1, 0) DIV {int(range_bytes)})) AS range_no"
    return files.selectExpr("*", range_no_sql).selectExpr(
        *files.drop("size_bytes").columns,
        "range_no",
        f"range_no * {int(range_bytes)} AS first_byte",
        f"least(size_bytes - range_no * {int(range_bytes)}, {int(range_bytes)}) AS size_bytes",
    )


def hash_content_ranges(files: DataFrame, range_bytes: int) -> DataFrame:
    """Hash each byte range of a `(file_path, content)` table. Null or empty content gives one range with a null hash."""
    sized_df = files.selectExpr(
        "file_path",
        "content",
        "bigint(coalesce(octet_length(content), 0)) AS size_bytes",
    )
    digest_sql = "if(size_bytes > 0, sha2(substring(content, int(first_byte + 1), int(size_bytes)), 256), NULL) AS sha256"
    return (
        split_into_byte_ranges(sized_df, range_bytes)
        .selectExpr("*", digest_sql)
        .drop("content")
    )


def compute_tree_hashes(ranges: DataFrame, fan_in: int = FAN_IN) -> DataFrame:
    """Return each file's size_bytes, number of `ranges` and `tree_sha256`, which is null if any range hash is null.

    The tree has two levels of `fan_in` children below the root, so no task collects all the digests of a large file.
    """
    child_digests = (
        "array_join(sort_array(collect_list(struct(place, digest))).digest, '')"
    )
    parent_digest = f"CASE WHEN count(*) = 1 THEN {child_digests} ELSE sha2({child_digests}, 256) END"
    nodes = ranges.selectExpr(
        "file_path",
        "range_no AS place",
        "size_bytes",
        "1L AS ranges",
        "sha256 AS digest",
    )
    for parent_index in (f"place DIV {int(fan_in)}", f"place DIV {int(fan_in)}", "0L"):
        parents = nodes.groupBy("file_path", expr(f"{parent_index} AS parent")).agg(
            expr("sum(size_bytes) AS size_bytes"),
            expr("sum(ranges) AS ranges"),
            expr(f"if(count(digest) = count(*), {parent_digest}, NULL) AS digest"),
        )
        nodes = parents.withColumnRenamed("parent", "place")
    return nodes.selectExpr(
        "file_path", "size_bytes", "ranges", "digest AS tree_sha256"
    )


def find_changed_ranges(previous_df: DataFrame, current_df: DataFrame) -> DataFrame:
    """Diff two range tables, returning the file_path, first_byte and change of each added, removed or altered range."""
    change_sql = """
        CASE WHEN was.size_bytes IS NULL THEN 'added'
             WHEN now.size_bytes IS NULL THEN 'removed'
             WHEN was.size_bytes != now.size_bytes OR was.sha256 IS DISTINCT FROM now.sha256 THEN 'altered'
        END"""
    joined_df = previous_df.alias("was").join(
        current_df.alias("now"), ["file_path", "first_byte"], "full"
    )
    return joined_df.selectExpr(
        "file_path", "first_byte", f"{change_sql} AS change"
    ).where("change IS NOT NULL")
