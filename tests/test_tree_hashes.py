"""Tests for hashing files by byte range, so that no task loads a large file into memory."""

import hashlib
import random
from pathlib import Path

import pytest
from pyspark.sql.functions import spark_partition_id

from clicktrail.operators.tree_hashes import compute_tree_hashes
from clicktrail.plans.verification import write_inventory
from clicktrail.session import using_defaults
from clicktrail.sources.files import folder_inventory, range_inventory
from clicktrail.sources.storage import Location, materialize
from tests.comparison import rows_of

FILE_CONTENTS = {
    "large é+%20.bin": random.Random(1).randbytes(10_050),
    "exact": b"x" * 2_000,
    "small": b"abc",
    "empty": b"",
    "_hidden/large": b"y" * 1_001,
}


@pytest.fixture
def folder(spark, tmp_path) -> Location:
    for name, content in FILE_CONTENTS.items():
        (path := tmp_path / "fichiers [été] 5%" / name).parent.mkdir(
            parents=True, exist_ok=True
        )
        path.write_bytes(content)
    return Location(spark, str(tmp_path / "fichiers [été] 5%"))


def sha256(content: bytes) -> str | None:
    return hashlib.sha256(content).hexdigest() if content else None


def tree_hash(content: bytes, fan_in: int) -> str | None:
    nodes = [
        sha256(content[start : start + 1_000])
        for start in range(0, len(content), 1_000)
    ] or [None]
    for group_size in (fan_in, fan_in, len(nodes)):
        groups = [
            nodes[start : start + group_size]
            for start in range(0, len(nodes), group_size)
        ]
        nodes = [
            group[0] if len(group) == 1 else sha256("".join(group).encode())
            for group in groups
        ]
    return nodes[0]


def test_tree_hash_is_distributed_across_tasks_and_matches_reference(folder):
    ranges_df = materialize(
        range_inventory(folder, range_bytes=1_000).withColumn(
            "task", spark_partition_id()
        )
    )
    assert (
        ranges_df.where("file_path LIKE 'large%'").select("task").distinct().count() > 8
    )
    assert rows_of(compute_tree_hashes(ranges_df, fan_in=2)) == sorted(
        (name, len(data), -(-len(data) // 1_000) or 1, tree_hash(data, 2))
        for name, data in FILE_CONTENTS.items()
    )


def test_large_file_sha256_is_computed_without_loading_whole_file(spark, folder):
    with using_defaults(spark, {"spark.sql.sources.binaryFile.maxLength": "1000"}):
        actual = rows_of(folder_inventory(folder, range_bytes=1_000))
    assert actual == sorted(
        (name, len(content), sha256(content)) for name, content in FILE_CONTENTS.items()
    )


def test_file_truncated_after_listing_has_null_tree_hash(folder):
    ranges_df = range_inventory(folder, tolerant=True, range_bytes=1_000)
    Path(folder.path, "_hidden/large").write_bytes(b"y" * 1_000)
    assert rows_of(
        compute_tree_hashes(ranges_df).where("tree_sha256 IS NULL"), "file_path"
    ) == [("_hidden/large",), ("empty",)]


def test_next_inventory_reports_changed_byte_ranges(folder, output):
    write_inventory(folder, output, range_bytes=1_000)
    Path(folder.path, "exact").write_bytes(b"x" * 1_500 + b"!" + b"x" * 600)
    Path(folder.path, "small").unlink()
    assert rows_of((write_inventory(folder, output) / "changes").read_table()) == [
        ("exact", 1_000, "altered"),
        ("exact", 2_000, "added"),
        ("small", 0, "removed"),
    ]
