import itertools
import random

from clicktrail.operators.sequences import (
    DUPLICATE_CHECK_TOTALS,
    merge_words,
    build_order_bitmaps,
    repeated_orders,
    summarize_sequences,
    find_session_order_errors,
    summarize_order_bitmaps,
)
from tests.comparison import rows_of
from tests.samples import MAX_BIGINT, session_with_orders, make_click_log_df

COLUMNS = (
    "session_id",
    "click_count",
    "distinct_orders",
    "positive_orders",
    "first_order",
    "last_order",
    "verified_order",
)


def test_sequence_summaries_match_brute_force_regardless_of_batching(spark):
    rng = random.Random(5)
    sessions = [
        list(range(1, length + 1)) for length in (1, 30, 31, 32, 33, 63, 64, 65)
    ]
    sessions += [
        [order for order in range(1, 100) if order != gap]
        for gap in (1, 31, 32, 33, 64)
    ]
    sessions += [
        [*range(1, 32), 64],
        [0],
        [-1, 1],
        [MAX_BIGINT],
        [-MAX_BIGINT - 1, 1, 1],
    ]
    sessions += [rng.choices(range(-2, 40), k=rng.randint(1, 200)) for _ in range(60)]
    expected = [
        (
            session_id,
            len(orders),
            len(set(orders)),
            len({order for order in orders if order > 0}),
            min(orders),
            max(orders),
            next(order for order in itertools.count(1) if order not in orders) - 1,
        )
        for session_id, orders in enumerate(sessions)
    ]

    log_df = make_click_log_df(
        spark,
        [
            row
            for session_id, orders in enumerate(sessions)
            for row in session_with_orders(session_id, orders)
        ],
    )
    assert rows_of(summarize_sequences(log_df), *COLUMNS) == expected
    partial_bitmaps_df = build_order_bitmaps(log_df.where("line_id % 2 = 0")).union(
        build_order_bitmaps(log_df.where("line_id % 2 = 1"))
    )
    assert (
        rows_of(summarize_order_bitmaps(merge_words(partial_bitmaps_df)), *COLUMNS)
        == expected
    )


def test_duplicate_order_detection_is_exact_unless_an_order_occurs_three_times(spark):
    sessions = [
        [1, 2, None],
        [1, 2, 2, 31, 31, 32, 40, 40],
        [None, None, 1],
        [-1, -1],
        [5, 6, 6, 6, 33],
        [MAX_BIGINT] * 2,
    ]
    log_df = make_click_log_df(
        spark,
        [
            row
            for session_id, orders in enumerate(sessions)
            for row in session_with_orders(session_id, orders)
        ],
    )
    actual = rows_of(
        repeated_orders(build_order_bitmaps(log_df, totals=DUPLICATE_CHECK_TOTALS)),
        "session_id",
        "click_order",
    )
    assert actual == [
        (1, 2),
        (1, 31),
        (1, 40),
        (2, None),
        (3, -1),
        (4, 5),
        (4, 6),
        (5, MAX_BIGINT),
    ]


def test_session_order_errors_report_duplicates_and_gaps(spark):
    log_df = make_click_log_df(
        spark,
        [
            *session_with_orders(1, [3, 1, 3]),
            *session_with_orders(2, [2, None, 1]),
            *session_with_orders(3, [None]),
            *session_with_orders(4, [0, -1]),
        ],
    )
    assert rows_of(find_session_order_errors(log_df)) == [
        ("2008-04-01-s1", 3, 1, 3, 1, 1, 2),
        ("2008-04-01-s4", 2, -1, 0, 0, 0, None),
    ]
