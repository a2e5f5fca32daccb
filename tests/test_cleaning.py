from unittest import mock

import pytest

from clicktrail.contract import (
    ATTRIBUTE_COLUMNS,
    CATEGORY_COLUMN,
    ORDER,
    PRODUCT_COLUMN,
)
from clicktrail.operators.cleaning import (
    to_clean_table_schema,
    clean_clicks,
    quarantine,
    get_valid_sessions,
)
from clicktrail.operators.lookup import join_lookup
from tests.comparison import rows_of
from tests.samples import session_with_orders, click, make_click_log_df, season, session


def test_removes_duplicates_and_keys_sessions_by_date_and_id(spark):
    log_df = make_click_log_df(
        spark, [*session(7, [1, 2]) * 3, *session(7, [3], day=31)]
    )
    assert rows_of(
        to_clean_table_schema(clean_clicks(log_df)),
        "session_key",
        ORDER,
        CATEGORY_COLUMN,
    ) == [
        ("2008-04-01-s7", 1, 1),
        ("2008-04-01-s7", 2, 2),
        ("2008-04-31-s7", 1, 3),
    ]


def test_conflict_in_any_column_drops_session_even_if_column_is_not_selected(spark):
    conflicting_clicks = [
        click(session_id=session_id, **{name: "A2" if name == PRODUCT_COLUMN else 2})
        for session_id, name in enumerate(ATTRIBUTE_COLUMNS, 2)
    ]
    log_df = make_click_log_df(
        spark,
        [
            *conflicting_clicks,
            *(
                click(session_id=session_id)
                for session_id in range(1, len(ATTRIBUTE_COLUMNS) + 2)
            ),
        ],
    )
    assert rows_of(clean_clicks(log_df, ["page"]), "session_id") == [(1,)]


@pytest.mark.parametrize("orders", [[2], [1, 3], [0, 1], [1, None], [1, 2, 5_000]])
def test_drops_entire_session_with_invalid_click_sequence(spark, orders):
    log_df = make_click_log_df(
        spark, [*session_with_orders(1, orders), *session(2, [1, 1])]
    )
    assert rows_of(clean_clicks(log_df, [CATEGORY_COLUMN]), "session_id") == [
        (2,),
        (2,),
    ]
    assert rows_of(get_valid_sessions(log_df), "session_id", "depth") == [(2, 2)]


def test_cleaning_keeps_all_valid_clicks_and_is_idempotent(spark):
    log_df = make_click_log_df(spark, season(5))
    cleaned_df = to_clean_table_schema(clean_clicks(log_df.repartition(5)))
    assert (
        rows_of(cleaned_df)
        == rows_of(to_clean_table_schema(log_df))
        == rows_of(to_clean_table_schema(clean_clicks(cleaned_df)))
    )


def test_quarantine_reports_first_matching_reason(spark):
    invalid_click = click(session_id=2, click_order=2, colour=None, page=9)
    result = quarantine(
        make_click_log_df(
            spark,
            [
                click(),
                click(),
                click(session_id=2),
                invalid_click,
                invalid_click,
                *session_with_orders(3, [2]),
                click(day=None),
            ],
        )
    )
    assert rows_of(result.clean, "session_key") == [("2008-04-01-s1",)]
    assert rows_of(
        result.quarantined, "line_id", "session_key", "reason", "bad_columns", "page"
    ) == [
        (2, "2008-04-01-s1", "duplicate_row", "", 1),
        (3, "2008-04-01-s2", "invalid_session", "", 1),
        (4, "2008-04-01-s2", "invalid_row", "colour,page", 9),
        (5, "2008-04-01-s2", "duplicate_row", "colour,page", 9),
        (6, "2008-04-01-s3", "click_order_sequence", "", 1),
        (7, None, "invalid_row", "day", 1),
    ]


def test_quarantine_joins_only_suspect_sessions_and_tolerates_saturated_bloom_filter(
    spark, monkeypatch
):
    valid_clicks = [
        row for session_id in range(1, 201) for row in session(session_id, [1, 2])
    ]
    log_df = make_click_log_df(
        spark, [*valid_clicks, *valid_clicks[:80:2], *session_with_orders(300, [2])]
    )
    with mock.patch(
        "clicktrail.operators.cleaning.join_lookup", wraps=join_lookup
    ) as join_spy:
        result = quarantine(log_df)
    assert join_spy.call_args.args[0].count() == 81
    assert rows_of(result.clean) == rows_of(
        to_clean_table_schema(make_click_log_df(spark, valid_clicks))
    )
    assert rows_of(result.quarantined, "reason") == [
        ("click_order_sequence",),
        *[("duplicate_row",)] * 40,
    ]

    monkeypatch.setattr("clicktrail.operators.bloom.FILTER_WORDS", 1)
    assert list(map(rows_of, quarantine(log_df))) == list(map(rows_of, result))
