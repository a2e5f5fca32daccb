"""Check queries against hand-computed results on a small dataset, independently of the reference SQL.

month  session  categories    products              prices
4      1        1  1  2       A1  A2  A2            10  30  30
5      2        1  1  1       A1  A3  A1            10  30  30
7      3        1  2  2       A1  A3  B1            50  20  30      (country 9, the others 1)
8      4        3             C1                    30
"""

import hashlib
import math
from datetime import datetime

import pytest

from clicktrail.contract import CATEGORY_COLUMN, PRODUCT_COLUMN
from clicktrail.queries import (
    catalogue,
    journeys,
    logged_models,
    modelling,
    predictors,
    quality,
    traffic,
)
from tests.comparison import assert_same_rows, rows_of
from tests.samples import to_log_rows, click, request, session, write_tables

APRIL = "2008-04-01-s1"
MAY = "2008-05-01-s2"
JULY = "2008-07-01-s3"


def make_session(session_id, month, categories, products, prices, **overrides):
    clicks = session(session_id, categories, month=month, **overrides)
    return [
        {**row, PRODUCT_COLUMN: product, "price": price}
        for row, product, price in zip(clicks, products.split(), prices)
    ]


def records(column_names, *rows):
    return [dict(zip(column_names.split(), row)) for row in rows]


def row_hash(row_text):
    return str(int(hashlib.sha256(row_text.encode()).hexdigest()[:15], 16))


TABLES = {
    "click_log": to_log_rows(
        [
            *make_session(1, 4, [1, 1, 2], "A1 A2 A2", [10, 30, 30]),
            *make_session(2, 5, [1, 1, 1], "A1 A3 A1", [10, 30, 30]),
            *make_session(3, 7, [1, 2, 2], "A1 A3 B1", [50, 20, 30], country=9),
            *make_session(4, 8, [3], "C1", [30]),
            click(
                session_id=5, month=None, page=None, price_2=7, **{CATEGORY_COLUMN: 9}
            ),
        ]
    ),
    "codebook": records(
        "column_name code label",
        (CATEGORY_COLUMN, 1, "coats"),
        ("price_2", 1, ""),
        ("price_2", 3, "free"),
        ("model_photography", 1, "front"),
        ("model_photography", 2, "side"),
    ),
    "scoring_requests": [
        request(1, country=9),
        request(1, country=9),
        request(2),
        request(3, colour=15, price=1001, page=None, distinct_categories_so_far=2),
        request(4, prev_main_category=2, count_current_category_so_far=2),
    ],
    "stated_figures": records(
        "claim_id metric_ref stated",
        (1, "report.json#headline.sessions", "4.0"),
        (2, "headline.clicks_per_session_mean", "2,5"),
        (3, "headline.top_category_label", "coats"),
        (4, "headline.Sessions", "4"),
        (5, "headline.next_same_category_pct", "66.67"),
    ),
    "events": records(
        "event_id ts user_id event_type",
        (2, datetime(2024, 1, 1, 9), 1, "buy"),
        (1, datetime(2024, 1, 1, 9), 1, "view"),
        (1, datetime(2024, 1, 1, 9), 1, "view"),
        (3, datetime(2024, 1, 1, 8), 1, "view"),
        (4, datetime(2024, 1, 2, 0), 1, "view"),
        (5, datetime(2024, 1, 2, 1), None, "lost"),
    ),
    "prediction_log": records(
        "example_id candidate_id trial_no split true_class predicted_class probabilities",
        (1, "m", 1, "test", 1, 1, [1.0, 0, 0, 0]),
        (1, "m", 1, "test", 1, 1, [1.0, 0, 0, 0]),
        (2, "m", 1, "test", 1, 2, [0.1, 0.9, 0, 0]),
        (3, "m", 1, "test", 3, 3, [0.7, 0, 0.3, 0]),
        (4, "m", 1, "test", 3, 3, None),
        (5, "m", 1, "test", 7, 1, [1.0, 0, 0, 0]),
    ),
}

# Query -> (filter predicate selecting the rows to check, expected rows).
EXPECTED = {
    predictors.request_issues: (
        "true",
        [
            (3, "colour", "invalid_category", 15),
            (3, "page", "missing_field", None),
            (3, "price", "out_of_range", 1001),
            (4, "prev_main_category", "history_inconsistent", 2),
            (4, "count_current_category_so_far", "history_inconsistent", 2),
        ],
    ),
    predictors.request_drift: (
        "predictor IN ('country', 'prev_main_category')",
        [
            ("country", 1, 4, 1, 1.0, 0.5, False),
            ("country", 9, 0, 1, 0.0, 0.5, True),
            ("prev_main_category", 0, 2, 2, 0.5, 1.0, False),
            ("prev_main_category", 1, 2, 0, 0.5, 0.0, False),
        ],
    ),
    traffic.reconcile_figures: (
        "true",
        [
            (1, "match", 4.0, None),
            (2, "mismatch", 2.5, None),
            (3, "match", None, "coats"),
            (4, "unknown_metric", None, None),
            (5, "mismatch", 66.6667, None),
        ],
    ),
    traffic.decode_labels: (
        "line_id IN (1, 11)",
        [
            (1, "coats", "1", "1", "1", "front", "", "1", "1 (coats)", "1"),
            (11, "9", "1", "1", "1", "front", "7", None, "9 (9)", None),
        ],
    ),
    predictors.one_hot_encode: (
        f"session_key != '{MAY}'",
        [
            (APRIL, 1, "train", 9, [0, 1, 3, 4, 5, 6, 7, 8], 0),
            (APRIL, 2, "train", 9, [0, 2, 3, 4, 5, 6, 7, 8], 0),
            (JULY, 1, "validation", 9, [0, 1, 3, 4, 5, 6, 7], 1),
            (JULY, 2, "validation", 9, [2, 3, 4, 5, 6, 7], 2),
        ],
    ),
    predictors.standardize_numeric: (
        f"session_key != '{MAY}'",
        [
            (APRIL, 1, "train", -1.0, -1.0, 0.0, -1.0),
            (APRIL, 2, "train", 1.0, 1.0, 0.0, 1.0),
            (JULY, 1, "validation", 3.0, -1.0, 0.0, -1.0),
            (JULY, 2, "validation", 0.0, 1.0, 1.0, -1.0),
        ],
    ),
    quality.table_fingerprint: (
        "row_count = 1",
        [
            ("test", 1, row_hash('2008;8;1;1;1;4;3;"C1";1;1;1;30;1;1')),
            ("unknown", 1, row_hash('2008;;1;1;1;5;9;"A1";1;1;1;30;7;')),
        ],
    ),
    quality.codebook_coverage: (
        "column_name IN ('price_2', 'model_photography')",
        [
            ("model_photography", 1, "front", 11, "ok", True),
            ("model_photography", 2, "side", 0, "ok", True),
            ("price_2", 1, "", 10, "ok", False),
            ("price_2", 2, None, 0, "missing_label", False),
            ("price_2", 3, "free", 0, "surplus_label", False),
            ("price_2", 7, None, 1, "unknown_code", False),
        ],
    ),
    journeys.transition_pivot: (
        "moves > 0 OR (scope = 'test' AND from_code = 3)",
        [
            ("all", 1, "coats", 5, 60.0, 40.0, 0.0, 0.0),
            ("all", 2, "2", 1, 0.0, 100.0, 0.0, 0.0),
            ("train", 1, "coats", 4, 75.0, 25.0, 0.0, 0.0),
            ("validation", 1, "coats", 1, 0.0, 100.0, 0.0, 0.0),
            ("validation", 2, "2", 1, 0.0, 100.0, 0.0, 0.0),
            ("test", 3, "3", 0, 0.0, 0.0, 0.0, 0.0),
        ],
    ),
    journeys.segment_stickiness: (
        "column_name IN ('country', 'page')",
        [
            ("country", 1, 4, 2, 3, 75.0, "strongly"),
            ("country", 9, 2, 1, 1, 50.0, "moderately"),
            ("page", 1, 6, 3, 4, 66.6667, "moderately"),
        ],
    ),
    journeys.monthly_transition_drift: (
        "true",
        [
            (4, 1, 2, 0.5, 0.75, 0.25),
            (5, 1, 2, 1.0, 0.75, 0.25),
            (7, 1, 1, 0.0, 0.75, 0.75),
            (7, 2, 1, 1.0, None, None),
        ],
    ),
    journeys.category_runs: (
        "true",
        [
            (1, 1, 1, 1, 0),
            (1, 2, 1, 1, 0),
            (1, 3, 1, 0, 1),
            (2, 1, 1, 0, 1),
            (2, 2, 1, 0, 1),
            (3, 1, 1, 0, 1),
        ],
    ),
    catalogue.product_next_views: (
        "true",
        [
            ("A1", 1, "A3", 2, 2 / 3),
            ("A1", 2, "A2", 1, 1 / 3),
            ("A3", 1, "A1", 1, 0.5),
            ("A3", 2, "B1", 1, 0.5),
        ],
    ),
    journeys.event_transition_matrix: (
        "true",
        [
            ("view", "view", 1, 50.0),
            ("view", "buy", 1, 50.0),
            ("buy", "view", 0, 0.0),
            ("buy", "buy", 0, 0.0),
        ],
    ),
    logged_models.calibration_table: (
        "true",
        [("m", 1, "test", 9, 2, 0.95, 0.5), ("m", 1, "test", 3, 1, 0.3, 1.0)],
    ),
    modelling.rolling_month_backtest: (
        "true",
        [(5, 2, 2, 1.0, 0.25, math.log(2)), (7, 4, 2, 0.0, 0.0, math.log(4))],
    ),
    modelling.history_transition_model: (
        "true",
        [(0, 0, 1, 2, 1, 1, 0, 0), (0, 1, 1, 2, 1, 0, 0, 0), (0, 1, 2, 0, 1, 1, 0, 1)],
    ),
}
QUERIES = {query.__name__: query for query in EXPECTED}


@pytest.fixture(scope="module")
def results(spark, run_ahead, tmp_path_factory):
    data_dir = write_tables(tmp_path_factory.mktemp("tiny"), **TABLES)

    def collect_filtered_rows(name):
        return rows_of(QUERIES[name](spark, data_dir).where(EXPECTED[QUERIES[name]][0]))

    return run_ahead(test_query_gives_the_worked_result, collect_filtered_rows)


@pytest.mark.parametrize("name", QUERIES)
def test_query_gives_the_worked_result(results, name):
    assert_same_rows(results[name].result(), EXPECTED[QUERIES[name]][1])
