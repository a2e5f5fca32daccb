"""Tests for descriptive statistics and tie-breaking rules against hand-computed values."""

import pytest

from clicktrail.contract import CATEGORY_COLUMN, PRODUCT_COLUMN
from clicktrail.functions.numeric import percent
from clicktrail.operators import describe, transitions
from clicktrail.operators.cleaning import build_clean_blocks
from clicktrail.operators.counting import create_literal_df
from clicktrail.operators.headline import DescriptiveStats
from tests.comparison import rows_of
from tests.samples import click, make_click_log_df, session

MOVES_SCHEMA = "current_main_category bigint, next_main_category bigint, moves bigint"


def make_depths_df(spark, *depths):
    return create_literal_df(spark, [(depth,) for depth in depths], "depth bigint")


def test_depth_percentiles_are_interpolated(spark):
    assert rows_of(
        describe.compute_depth_statistics(make_depths_df(spark, 1, 2, 2, 11))
    ) == [(4, 1, 11, 4.0, 2.0, 4.062, 8.3, 10.73)]


def test_bucket_bounds_are_inclusive_and_empty_buckets_are_kept(spark):
    buckets_df = describe.depth_buckets(make_depths_df(spark, 5, 6, 10, 11, 20, 21))
    assert [
        session_count
        for _, session_count in rows_of(buckets_df, "bucket_no", "sessions")
    ] == [0, 0, 0, 0, 1, 2, 2, 1]


@pytest.mark.parametrize(
    ("part", "whole", "expected"),
    [
        (1, 128, 0.7812),
        (3, 128, 2.3438),
        (1, 16_000, 0.0062),
        (3, 16_000, 0.0188),
        (1, 0, 0.0),
    ],
)
def test_percentages_round_half_to_even(spark, part, whole, expected):
    assert (
        spark.range(1).selectExpr(percent(str(part), str(whole))).collect()[0][0]
        == expected
    )


def test_top_category_switch_ranks_by_percentage_then_code_ignoring_counts(
    spark, codebook
):
    transitions_df = create_literal_df(
        spark, [(1, 1, 14), (3, 4, 1), (4, 1, 5)], MOVES_SCHEMA
    )
    stickiness_df = transitions.compute_category_stickiness(transitions_df, codebook)
    assert rows_of(
        stickiness_df, "same_pct", "grade", "from_label", "to_code", "switch_moves"
    ) == [(70.0, "strongly", "3", 4, 1)]


def test_codes_default_to_zero_without_category_switch(spark, codebook):
    transitions_df = create_literal_df(spark, [(2, 2, 3)], MOVES_SCHEMA)
    assert rows_of(
        transitions.compute_category_stickiness(transitions_df, codebook)
    ) == [(3, 3, 100.0, "strongly", 0, "0", 0, "0", 0, 0.0)]


@pytest.mark.parametrize(
    ("prices", "expected"),
    [
        ([7, 7], [(11, 2)]),
        ([10, 12, 13, 70], [(1, 2), (2, 1), (20, 1)]),
        ([1, 2**61, 2**61 + 1, 2**62 + 1], [(1, 1), (10, 1), (11, 1), (20, 1)]),
    ],
)
def test_price_bins_are_exact_at_boundaries(spark, prices, expected):
    bins = rows_of(
        describe.price_histogram(
            make_click_log_df(spark, [click(price=price) for price in prices])
        ),
        "bin_no",
        "click_count",
    )
    assert len(bins) == 20 and [row for row in bins if row[1]] == expected


def test_headline_breaks_ties_by_lowest_code_and_alphabetical_order(spark, codebook):
    clicks = [
        *session(1, [3, 2], month=6, country=9, **{PRODUCT_COLUMN: "B1"}),
        *session(1, [2, 3], month=5, country=12),
    ]
    stats = DescriptiveStats.of(
        build_clean_blocks(make_click_log_df(spark, clicks)), codebook
    )
    headline = stats.headline().collect()[0]
    assert (
        headline.top_category_code,
        headline.top_country_code,
        headline.busiest_month,
    ) == (2, 9, 5)
    assert (
        headline.months_list,
        headline.days_count,
        headline.first_letter_mismatch_count,
    ) == ("[5, 6]", 1, 2)
    assert rows_of(stats.tables()["letter_anomalies"], "modal_letter") == [
        ("A",),
        ("A",),
    ]


def test_forecast_follows_markov_chain_to_absorbing_state(spark):
    forecast_df = transitions.forecast_categories(
        build_clean_blocks(
            make_click_log_df(spark, session(1, [1, 1, 2])), [CATEGORY_COLUMN]
        ),
        steps=2,
    )
    assert rows_of(
        forecast_df.where("start_category = 1 AND probability > 0"),
        "steps_ahead",
        "state",
        "probability",
    ) == [
        (1, 1, 0.5),
        (1, 2, 0.5),
        (2, 0, 0.5),
        (2, 1, 0.25),
        (2, 2, 0.25),
    ]
