"""Tests that each data quality violation triggers only the expected validation rules."""

import random
from collections import Counter, defaultdict

import pytest

from clicktrail.contract import (
    CATEGORY_COLUMN,
    CLICK_COLUMNS,
    ORDER,
    PRODUCT_COLUMN,
    SESSION_COLUMNS,
)
from clicktrail.operators.counting import create_literal_df
from clicktrail.operators.duplicates import repeated_rows, filter_duplicate_candidates
from clicktrail.operators.validation import (
    evaluate_draft_contracts,
    build_validation_report,
)
from clicktrail.severities import LENIENT
from tests.comparison import rows_of
from tests.samples import (
    MAX_BIGINT,
    session_with_orders,
    click,
    make_click_log_df,
    session,
    table,
)

VALID_CLICKS = [
    row for month in range(4, 9) for row in session(1, [1, 2, 3], month=month)
]


def issues(clicks, **options):
    return rows_of(
        build_validation_report(clicks, **options),
        "rule",
        "column_name",
        "offenders",
        "observed",
    )


def test_valid_rows_pass_in_any_order_and_with_reused_session_id(spark):
    assert issues(make_click_log_df(spark, VALID_CLICKS[::-1])) == []


@pytest.mark.parametrize(
    ("faulty", "expected"),
    [
        (
            session_with_orders(2, [1], **{CATEGORY_COLUMN: 9}),
            [("allowed_values", CATEGORY_COLUMN, 1, "{9}")],
        ),
        (session_with_orders(2, [1, 2], country=99), [("range", "country", 1, "{99}")]),
        (
            session_with_orders(2, [1], **{PRODUCT_COLUMN: "13A"}),
            [("pattern", PRODUCT_COLUMN, 1, "{13A}")],
        ),
        (
            session_with_orders(2, [1], **{PRODUCT_COLUMN: "A13\n"}),
            [("pattern", PRODUCT_COLUMN, 1, "{A13\n}")],
        ),
        (
            session_with_orders(2, [1, 2], price=None),
            [("null_values", "price", 2, None)],
        ),
        (
            session_with_orders(2, [1, 3]),
            [("click_order_sequence", ORDER, 1, "{2008-04-01-s2}")],
        ),
        (
            session_with_orders(2, [1, 1, 1]),
            [
                ("click_order_sequence", ORDER, 1, "{2008-04-01-s2}"),
                ("duplicate_click_order", ORDER, 1, "{2008-04-01-s2}"),
                ("duplicate_rows", "", 2, None),
            ],
        ),
    ],
)
def test_each_violation_triggers_expected_rules(spark, faulty, expected):
    assert issues(make_click_log_df(spark, VALID_CLICKS + faulty)) == expected


def test_invalid_values_are_sorted_as_strings_and_truncated_to_eight(spark):
    invalid_clicks = [click(session_id=code, location=code) for code in range(7, 17)]
    assert issues(make_click_log_df(spark, VALID_CLICKS + invalid_clicks)) == [
        ("allowed_values", "location", 10, "{10, 11, 12, 13, 14, 15, 16, 7} (+2 more)")
    ]


def test_month_coverage_is_optional(spark):
    april_to_june_df = make_click_log_df(spark, VALID_CLICKS).where("month < 7")
    assert issues(april_to_june_df) == [("month_coverage", "month", 2, "{7, 8}")]
    assert issues(april_to_june_df, require_all_months=False) == []


def test_missing_column_skips_only_its_own_checks(spark):
    clicks = make_click_log_df(
        spark, VALID_CLICKS + session_with_orders(2, [1], colour=0)
    ).drop("page")
    assert issues(clicks) == [
        ("allowed_values", "colour", 1, "{0}"),
        ("missing_column", "page", 1, None),
    ]


def test_type_mismatch_runs_null_check_but_skips_session_checks(spark):
    clicks = make_click_log_df(spark, VALID_CLICKS + session_with_orders(2, [-5, None]))
    clicks = clicks.withColumn(ORDER, clicks[ORDER].cast("string"))
    assert issues(clicks) == [
        ("dtype", ORDER, 1, "{string}"),
        ("null_values", ORDER, 1, None),
    ]


def test_severities_are_assigned_without_changing_issues(spark):
    clicks = make_click_log_df(
        spark, VALID_CLICKS + session_with_orders(2, [1], price=0, country=99, day=40)
    )
    report_df = build_validation_report(clicks, severities=LENIENT)
    assert rows_of(report_df, "column_name", "severity") == [
        ("country", "info"),
        ("day", "fatal"),
        ("price", "warning"),
    ]
    assert rows_of(report_df.drop("severity")) == issues(clicks)


@pytest.mark.parametrize("order_type", ["bigint", "int", "string"])
def test_duplicate_and_sequence_counts_match_reference_on_corrupt_sessions(
    spark, order_type
):
    rng, rows = random.Random(8), []
    edge_case_orders = [
        None,
        None,
        -33,
        -1,
        0,
        1,
        31,
        32,
        64,
        *([MAX_BIGINT, -MAX_BIGINT - 1] * (order_type != "int")),
    ]
    for session_id in range(1, 400):
        orders = [
            *range(1, rng.choice([2, 3, 6, 30, 31, 32, 33, 70])),
            *rng.choices(edge_case_orders, k=session_id % 3),
        ]
        session_rows = session_with_orders(
            session_id if session_id % 20 else None, orders
        )
        duplicates = rng.choices(session_rows, k=rng.choice([0, 0, 0, 1, 2, 5, 80]))
        rows += [
            *session_rows,
            *(
                {**row, "price": rng.choice([row["price"], 77, None])}
                for row in duplicates
            ),
        ]

    orders_by_session = defaultdict(list)
    for row in rows:
        if row["session_id"] and row[ORDER] is not None:
            orders_by_session[tuple(map(row.get, SESSION_COLUMNS))].append(row[ORDER])
    expected = Counter(
        duplicate_rows=len(rows)
        - len({tuple(map(row.get, CLICK_COLUMNS)) for row in rows})
    )
    for orders in orders_by_session.values() if order_type != "string" else ():
        expected["duplicate_click_order"] += len(set(orders)) < len(orders)
        expected["click_order_sequence"] += sorted(orders) != list(
            range(1, len(orders) + 1)
        )

    clicks = make_click_log_df(spark, rows)
    actual = issues(clicks.withColumn(ORDER, clicks[ORDER].cast(order_type)))
    assert {
        rule: count
        for rule, _, count, _ in actual
        if rule.startswith(("duplicate", "click_order"))
    } == expected


def test_table_without_click_columns_reports_only_missing_columns(spark):
    assert issues(spark.range(3)) == [
        ("missing_column", name, 1, None) for name in sorted(CLICK_COLUMNS)
    ]


def test_duplicate_prefilter_prunes_rows_and_has_no_false_negatives_when_saturated(
    spark,
):
    df = spark.range(100_500).selectExpr(
        "id % 100000 AS number", "string(id % 100000) AS text"
    )
    assert 1_000 <= filter_duplicate_candidates(df).count() < 1_010
    assert 1_000 < filter_duplicate_candidates(df, filter_words=64).count() < 10_000
    assert rows_of(repeated_rows(df, filter_words=1)) == [
        (number, str(number), 2) for number in range(500)
    ]


def test_hash_collisions_are_not_reported_as_duplicates(spark):
    """The row hash ignores nulls, so the first two rows collide."""
    df = create_literal_df(
        spark,
        [(1, None), (None, 1), (None, None), (None, None), (2, 2)],
        "a bigint, b bigint",
    )
    assert filter_duplicate_candidates(df).count() == 4 and rows_of(
        repeated_rows(df)
    ) == [(None, None, 2)]


@pytest.mark.parametrize("pattern", ["[A-", "a)(b", "*"])
def test_malformed_draft_pattern_raises_even_on_empty_input(spark, pattern):
    draft_rules_df = table(
        spark,
        "contract_rules",
        [
            {
                "contract_version": "x",
                "column_name": "page",
                "nulls_allowed": True,
                "match_pattern": pattern,
            }
        ],
    )
    with pytest.raises(ValueError, match="malformed pattern"):
        evaluate_draft_contracts(make_click_log_df(spark, []), draft_rules_df)
