import random
from pathlib import Path
from unittest import mock

import pytest

from clicktrail.contract import CANONICAL_SORT_COLUMNS, SHOP_CONTRACT, ColumnRule
from clicktrail.operators.cleaning import to_clean_table_schema, clean_clicks
from clicktrail.operators.counting import create_literal_df
from clicktrail.operators.integrity import TableFingerprint
from clicktrail.session import run_concurrently
from clicktrail.sources.csv_tables import (
    _partition_by_file,
    export_sorted_csv,
    read_sorted_csv,
)
from clicktrail.sources.storage import (
    CHECKPOINT_SETTING,
    IterationCheckpointer,
    VersionStore,
    scratch,
    short_lived_scratch,
)
from tests.comparison import rows_of
from tests.samples import MAX_BIGINT, click, make_click_log_df, season
from tests.test_buckets import count_shuffled_rows


def test_version_is_visible_only_after_publish(spark, output):
    versions = VersionStore(output)
    assert (
        versions.latest() is None
        and rows_of(versions.read_all("numbers", "id bigint")) == []
    )
    for start in (0, 10):
        with versions.publishing() as folder:
            (folder / "numbers").write_table(spark.range(start, start + 2))
    with pytest.raises(RuntimeError), versions.publishing() as folder:
        (folder / "numbers").write_table(spark.range(20, 22))
        raise RuntimeError("stopped before publishing")

    assert rows_of(versions.read_latest("numbers", "id bigint")) == [(10,), (11,)]
    assert rows_of(versions.read_all("numbers", "id bigint")) == [
        (0, 1),
        (1, 1),
        (10, 2),
        (11, 2),
    ]


def test_write_json_does_not_overwrite_existing_file(output):
    (output / "note.json").write_json({"é": 1})
    with pytest.raises(FileExistsError):
        (output / "note.json").write_json({})
    assert (output / "note.json").read_json() == {"é": 1}


@pytest.mark.parametrize("size", [0, 1, 1 << 18, (1 << 20) + 1])
def test_bytes_round_trip_across_chunk_boundaries(output, size):
    content = random.Random(size).randbytes(size)
    (output / "content.bin").write_bytes(content)
    assert (
        (output / "content.bin").read_bytes()
        == Path(output.path, "content.bin").read_bytes()
        == content
    )


def test_scratch_dirs_are_created_under_shared_checkpoint_dir(spark):
    folder = scratch(spark)
    assert folder.path.startswith(spark.conf.get(CHECKPOINT_SETTING))
    assert folder != scratch(spark)


def test_scratch_raises_on_cluster_without_checkpoint_dir():
    cluster_spark = mock.Mock()
    cluster_spark.conf.get.return_value = (
        cluster_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    cluster_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        scratch(cluster_spark)


def test_short_lived_scratch_removes_only_dirs_created_in_its_scope(spark):
    existing_dir = scratch(spark)
    with short_lived_scratch():
        scoped_dirs = [scratch(spark), *run_concurrently(spark, lambda: scratch(spark))]
    assert existing_dir.exists() and not any(folder.exists() for folder in scoped_dirs)


def test_iteration_checkpointer_keeps_only_latest_checkpoint(spark):
    checkpointer = IterationCheckpointer()
    first_df = checkpointer.store(spark.range(3))
    files = [Path(uri.removeprefix("file:")) for uri in first_df.inputFiles()]
    assert rows_of(checkpointer.store(first_df.selectExpr("id + 1 AS id"))) == [
        (1,),
        (2,),
        (3,),
    ]
    assert files and not any(path.exists() for path in files)


def test_fingerprint_ignores_row_order_but_not_duplicates_or_null_position(spark):
    def compute_fingerprint(*rows):
        return TableFingerprint.of(create_literal_df(spark, rows, "a bigint, b bigint"))

    assert compute_fingerprint((1, None), (2, 3)) == compute_fingerprint(
        (2, 3), (1, None)
    )
    assert compute_fingerprint((1, None)) != compute_fingerprint((None, 1))
    assert (
        compute_fingerprint((1, 2), (1, 2)).digest
        != compute_fingerprint((3, 4), (3, 4)).digest
    )


def test_csv_export_is_globally_sorted_and_deterministic(spark, output):
    clicks = to_clean_table_schema(make_click_log_df(spark, season(12)))
    first = export_sorted_csv(
        clicks,
        output / "first",
        CANONICAL_SORT_COLUMNS,
        rows_per_file=40,
        files_per_folder=4,
    )
    second = export_sorted_csv(
        clicks.repartition(7),
        output / "second",
        CANONICAL_SORT_COLUMNS,
        rows_per_file=40,
    )
    file_contents = [
        path.read_bytes() for path in sorted(Path(first["path"]).glob("*/part-*"))
    ]
    assert file_contents == [
        path.read_bytes() for path in sorted(Path(second["path"]).glob("*/part-*"))
    ]
    assert {content.count(b"\n") for content in file_contents[:-1]} == {41} and len(
        list(Path(first["path"]).glob("*/"))
    ) > 2
    assert (first["sha256"], first["size_bytes"], first["files"]) == (
        second["sha256"],
        sum(map(len, file_contents)),
        len(file_contents),
    )

    csv_rows = [
        line.split(",")
        for content in file_contents
        for line in content.decode().split("\n")[1:-1]
    ]
    assert [int(row[0]) for row in csv_rows] == list(
        range(1, first["rows"] + 1)
    ) and len(file_contents) > 10
    sort_keys = [
        [int(row[first["columns"].index(name)]) for name in CANONICAL_SORT_COLUMNS]
        for row in csv_rows
    ]
    assert sort_keys == sorted(sort_keys)


def test_csv_round_trip_preserves_edge_case_strings(spark, output):
    text_df = create_literal_df(
        spark,
        list(enumerate(["007", "", None, ' a, "b" ', "two\nlines", "back\\", "é"])),
        "id bigint, text string",
    )
    export_sorted_csv(text_df, output, ["id"])
    assert rows_of(read_sorted_csv(output).drop("row_no")) == rows_of(text_df)


def test_partition_by_file_shuffles_contiguous_row_ranges(spark):
    partitioned_df = _partition_by_file(
        spark.range(1, 1_001, numPartitions=2).toDF("row_no"),
        rows_per_file=300,
        files=4,
    )
    assert count_shuffled_rows(partitioned_df) == 5
    assert rows_of(partitioned_df.selectExpr("row_no", "spark_partition_id()")) == [
        (i + 1, i // 300) for i in range(1_000)
    ]


def test_export_preserves_boundary_values_and_excludes_invalid_codes(spark, output):
    contract = SHOP_CONTRACT.with_rule(
        ColumnRule("price", min_value=1, max_value=MAX_BIGINT)
    )
    contract = contract.with_rule(ColumnRule("location", min_value=-3, max_value=3))
    boundary_click = click(
        country=47,
        colour=14,
        location=-3,
        model_photography=2,
        price=MAX_BIGINT,
        price_2=2,
        page=5,
    )
    log_df = make_click_log_df(
        spark,
        [
            boundary_click,
            click(session_id=2, country=65),
            click(session_id=3, colour=-1),
        ],
    )
    export_sorted_csv(
        to_clean_table_schema(clean_clicks(log_df, contract=contract)),
        output,
        CANONICAL_SORT_COLUMNS,
    )
    assert rows_of(read_sorted_csv(output).drop("row_no")) == rows_of(
        to_clean_table_schema(make_click_log_df(spark, [boundary_click]))
    )
