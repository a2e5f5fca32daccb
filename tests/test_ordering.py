import random

from clicktrail.operators.ordering import (
    canonical_sort,
    with_row_numbers,
    with_running_total,
    with_next_value,
)
from tests.comparison import rows_of
from tests.samples import make_click_log_df, session


def test_canonical_sort_orders_numerically(spark):
    log_df = make_click_log_df(
        spark, [*session(10, [1]), *session(1, [1], day=2), *session(2, [1, 1])[::-1]]
    )
    assert [
        (row.day, row.session_id, row.click_order)
        for row in canonical_sort(log_df).collect()
    ] == [
        (1, 2, 1),
        (1, 2, 2),
        (1, 10, 1),
        (2, 1, 1),
    ]


def test_row_numbers_are_consecutive_across_range_partitions(spark, as_if_large):
    values = random.Random(1).sample(range(-(10**6), 10**6), 5_000)
    numbered_df = with_row_numbers(
        spark.createDataFrame([(value,) for value in values], "value bigint"),
        ["value"],
        "place",
    )
    assert rows_of(numbered_df) == list(enumerate(sorted(values), 1))


def test_running_total_accumulates_across_range_partitions(spark, as_if_large):
    df = spark.range(3_000).selectExpr("id * 7 % 3001 AS place", "id % 5 AS weight")
    expected_df = df.selectExpr("*", "sum(weight) OVER (ORDER BY place)")
    assert rows_of(with_running_total(df, ["place"], "weight", "total")) == rows_of(
        expected_df
    )


def test_next_value_matches_lead_window_function(spark, as_if_large):
    df = spark.range(10_000).selectExpr(
        "CASE WHEN id % 10 < 6 THEN 0 WHEN id % 10 < 9 THEN id % 97 END AS visitor",
        "hash(id) AS moment",
        "id",
    )
    expected_df = df.selectExpr(
        "*", "lead(id) OVER (PARTITION BY visitor ORDER BY moment, id) AS next_id"
    )
    assert rows_of(
        with_next_value(df, ["visitor"], ["moment", "id"], "id", "next_id")
    ) == rows_of(expected_df)
