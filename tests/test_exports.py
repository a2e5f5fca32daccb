"""Tests for reading export files from a folder. All files, including the malformed ones, are synthetic."""

import hashlib

import pytest

from clicktrail.contract import CLICK_COLUMNS
from clicktrail.operators.export_checks import ExportValidation
from clicktrail.session import using_defaults
from clicktrail.sources.exports import (
    export_inventory,
    normalize_columns,
    parse_lines,
    read_export_files,
)
from tests.comparison import rows_of
from tests.samples import (
    HEADER,
    RAW_HEADERS,
    as_line,
    click,
    make_export_lines,
    season,
    session,
    table,
)


def test_multi_split_read_preserves_line_numbers_and_bytes(spark, tmp_path):
    contents = {
        "large.csv": "".join(
            f"{line}\n" for line in [HEADER, *map(as_line, season(60))]
        ),
        "marked é+1 [copy] 100%.csv": f"\ufeff{HEADER}\r\n\r\n{as_line(click())}\r\n",
    }
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content.encode())

    small_split_conf = {
        "spark.sql.files.maxPartitionBytes": "9000",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "1",
    }
    with using_defaults(spark, small_split_conf):
        lines = read_export_files(spark, [str(tmp_path / name) for name in contents])
        inventory = rows_of(
            export_inventory(lines), "file_name", "size_bytes", "sha256"
        )
    assert rows_of(lines) == [
        (name, *line)
        for name, content in contents.items()
        for line in enumerate(content.split("\n")[:-1], 1)
    ]
    assert inventory == [
        (name, len(text.encode()), hashlib.sha256(text.encode()).hexdigest())
        for name, text in contents.items()
    ]


def test_rejects_empty_file_and_accepts_missing_trailing_newline(spark, tmp_path):
    (tmp_path / "empty.csv").write_text("")
    (tmp_path / "unended.csv").write_text(f"{HEADER}\n{as_line(click())}")
    files = ExportValidation.of(read_export_files(spark, [str(tmp_path)])).files
    assert rows_of(files, "file_name", "passes", "data_lines") == [
        ("empty.csv", False, 0),
        ("unended.csv", True, 1),
    ]


def test_rejects_hidden_files_by_name_and_ignores_success_marker(spark, tmp_path):
    for name in ("a.csv", "_b.csv", ".c.csv", "d.csv._COPYING_", "_SUCCESS"):
        (tmp_path / name).write_text(f"{HEADER}\n")
    assert rows_of(
        ExportValidation.of(read_export_files(spark, [str(tmp_path)])).issues(),
        "file_name",
        "rule",
    ) == [
        (".c.csv", "unread_file"),
        ("_b.csv", "unread_file"),
        ("a.csv", "pass"),
        ("d.csv._COPYING_", "unread_file"),
    ]


def test_parses_only_plain_integer_literals(spark):
    expected_by_cell = {
        " +07 ": 7,
        "-3": -3,
        "9" * 18: 10**18 - 1,
        "": None,
        "3.0": None,
        "$12": None,
        "1" * 19: None,
        "\t1": None,
        " ": None,
    }
    lines = table(
        spark,
        "export_lines",
        make_export_lines(
            "prices.csv", [click(price=cell) for cell in expected_by_cell]
        ),
    )
    assert rows_of(parse_lines(lines), "line_no", "price", "bad_cells") == [
        (line_no, value, int(value is None and cell != ""))
        for line_no, (cell, value) in enumerate(expected_by_cell.items(), 2)
    ]


def test_ledger_counts_rows_reordered_by_sort(spark):
    first, second, third = session(2, [1, 1, 1])
    lines = table(
        spark,
        "export_lines",
        make_export_lines("a.csv", [second, "", first, third, click(session_id=10)]),
    )
    assert rows_of(
        ExportValidation.of(lines).ledger(),
        "step_no",
        "affected_rows",
        "output_rows",
        "sessions",
    ) == [
        (step_no, affected, 4, 2)
        for step_no, affected in enumerate([0, 0, 0, 4, 2, 0], 1)
    ]


def test_dataframe_columns_are_normalized_like_headers(spark):
    raw_df = spark.range(1).selectExpr(*["id"] * len(RAW_HEADERS)).toDF(*RAW_HEADERS)
    assert tuple(normalize_columns(normalize_columns(raw_df)).columns) == CLICK_COLUMNS
    with pytest.raises(ValueError, match="same name"):
        normalize_columns(
            spark.range(1).selectExpr("id AS `price 2`", "id AS `Price  2 `")
        )
