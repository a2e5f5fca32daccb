"""Test profiles, file reports and counts on a small dataset against hand-computed results, without reference SQL.

month  session  categories     products
4      1        1 1 1 1 1 2    A1 A1 A1 A1 A1 B2     (first click is duplicated)
7      2        1 1 2          A1 A2 B2              (colour 3; other sessions use 1)
4      3        1              A1                    (invalid: page is null)
"""

import math
from datetime import date, timedelta

import pytest

from clicktrail.contract import PRODUCT_COLUMN
from clicktrail.queries import catalogue, exports, modelling, quality, streams, traffic
from tests.comparison import assert_same_rows, rows_of
from tests.samples import (
    START_TIME,
    to_log_rows,
    click,
    make_export_lines,
    request,
    session,
    write_tables,
)

# The published SHA-256 test vector for "abc".
ABC_SHA256 = "ba7816bf8f01cfea414140de5dae2223b00361a396177a9cb410ff61f20015ad"


def with_products(clicks, products):
    return [
        {**row, PRODUCT_COLUMN: product}
        for row, product in zip(clicks, products.split(), strict=True)
    ]


TABLES = {
    "click_log": to_log_rows(
        [
            *with_products(session(1, [1, 1, 1, 1, 1, 2]), "A1 A1 A1 A1 A1 B2"),
            *with_products(session(2, [1, 1, 2], month=7, colour=3), "A1 A2 B2"),
            click(),
            click(session_id=3, page=None),
        ]
    ),
    "codebook": [{"column_name": "colour", "code": 3, "label": "red"}],
    "export_lines": make_export_lines(
        "a.csv", [], header="Order; Price (2);price_2;\N{KELVIN SIGN}İLO É"
    ),
    "scoring_requests": [
        request(1),
        request(1),
        request(2, requested_at=START_TIME + timedelta(1)),
        request(3, page=6),
    ],
    "artifact_files": [
        {"file_path": path, "modified_at": START_TIME, "content": content}
        for path, content in {
            "same": b"abc",
            "other": b"abc",
            "cut": b"abc",
            "blank": b"",
            "extra": None,
        }.items()
    ],
    "artifact_manifest": [
        {
            "file_path": path,
            "run_id": "r",
            "sha256": "0" if path == "other" else ABC_SHA256,
            "size_bytes": 3 + (path == "cut"),
        }
        for path in ("same", "other", "cut", "blank", "lost")
    ],
}

# Maps each query to (row filter, columns to compare, expected rows).
EXPECTED = {
    quality.raw_profile: (
        "item IN ('', '4', '7', 'colour') OR amount > 0 AND measure = 'nulls'",
        "*",
        [
            ("rows", "", 11),
            ("columns", "", 14),
            ("null_total", "", 1),
            ("full_row_duplicates", "", 1),
            ("session_count", "", 3),
            ("month_distribution", "4", 8),
            ("month_distribution", "7", 3),
            ("nulls", "page", 1),
            ("nulls", "colour", 0),
            ("cardinality", "colour", 2),
            ("min", "colour", 1),
            ("max", "colour", 3),
        ],
    ),
    exports.normalize_headers: (
        "true",
        "cell_no column_name collides in_contract",
        [
            (1, "click_order", False, True),
            (2, "price_2", True, True),
            (3, "price_2", True, True),
            (4, "ki_lo", False, False),
        ],
    ),
    traffic.coded_frequency: (
        "column_name IN ('colour', 'page')",
        "*",
        [
            ("colour", 1, "1", 6, 66.6667),
            ("colour", 3, "red", 3, 33.3333),
            ("page", 1, "1", 9, 100.0),
        ],
    ),
    catalogue.product_prefix_counts: ("true", "*", [("A", 7, 2, 3), ("B", 2, 1, 3)]),
    catalogue.frequent_product_paths: ("true", "*", [("A1", "A1", "A1", 3, 5)]),
    modelling.metrics_by_session_depth: (
        "true",
        "*",
        [
            ("validation", "1", 1, 1, 0, 0.25, -math.log(4 / 5)),
            ("validation", "2", 1, 0, 1, 0.0, -math.log(1 / 5)),
        ],
    ),
    quality.artifact_inventory: (
        "file_path IN ('same', 'blank', 'extra')",
        "*",
        [
            ("same", 3, ABC_SHA256, START_TIME),
            ("blank", 0, None, None),
            ("extra", 0, None, None),
        ],
    ),
    quality.artifact_tree_hashes: (
        "file_path IN ('same', 'extra')",
        "*",
        [("same", 3, 1, ABC_SHA256), ("extra", 0, 1, None)],
    ),
    quality.artifact_integrity_check: (
        "true",
        "file_path status",
        [
            ("same", "ok"),
            ("other", "hash_mismatch"),
            ("cut", "size_mismatch"),
            ("blank", "artifact_empty"),
            ("lost", "artifact_missing"),
            ("extra", "unlisted"),
        ],
    ),
    streams.stream_request_scoring: (
        "true",
        "*",
        [(date(2008, 4, 1), 0, 1), (date(2008, 4, 1), 1, 1), (date(2008, 4, 2), 1, 1)],
    ),
}


@pytest.fixture(scope="module")
def tiny_tables(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("reports"), **TABLES)


@pytest.mark.parametrize("query", EXPECTED)
def test_report_matches_hand_computed_result(spark, tiny_tables, query):
    row_filter, columns, expected = EXPECTED[query]
    assert_same_rows(
        rows_of(query(spark, tiny_tables).where(row_filter), *columns.split()), expected
    )
