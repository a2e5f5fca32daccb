"""Test that approximate aggregations stay within their stated error bounds of the exact results."""

import pytest

from clicktrail.queries import catalogue, quality, traffic
from clicktrail.queries.inputs_sql import (
    CLEAN_CTE,
    SESSION_KEY_SQL,
    SPLIT_SQL,
    IS_VALID_ROW,
)
from tests.comparison import rows_of, run_sql


@pytest.fixture(params=["shop_tables", "awkward_tables"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_close_counts(approx_rows, exact_rows):
    assert [row[:-1] for row in approx_rows] == [row[:-1] for row in sorted(exact_rows)]
    for (*_, approx_count), (*_, exact_count) in zip(approx_rows, sorted(exact_rows)):
        assert abs(approx_count - exact_count) <= max(0.05 * exact_count, 2)


def test_approx_distinct_counts_are_within_tolerance(spark, data_dir):
    _, exact_rows = run_sql(
        f"""WITH scoped AS (SELECT *, {SESSION_KEY_SQL} AS visit, unnest(['all', {SPLIT_SQL}]) AS scope FROM click_log)
            SELECT scope, unnest(['sessions', 'session_orders', 'session_products', 'products']), count(*),
                   unnest([count(DISTINCT visit), count(DISTINCT visit || '/' || click_order),
                           count(DISTINCT visit || '/' || page_2_clothing_model),
                           count(DISTINCT page_2_clothing_model)])
            FROM scoped GROUP BY scope""",
        data_dir,
    )
    assert_close_counts(
        rows_of(quality.approx_distinct_profile(spark, data_dir)), exact_rows
    )


def test_approx_distinct_counts_are_zero_for_empty_input(spark, empty_tables):
    estimates_df = quality.approx_distinct_profile(spark, empty_tables)
    assert (
        rows_of(estimates_df, "scope", "row_count", "estimate") == [("all", 0, 0)] * 4
    )


def test_approx_product_reach_is_within_tolerance(spark, data_dir):
    _, exact_rows = run_sql(
        f"""SELECT page_2_clothing_model, count(*), count(DISTINCT date_trunc('month', received_at)),
                   count(DISTINCT {SESSION_KEY_SQL})
            FROM click_log WHERE {IS_VALID_ROW} GROUP BY ALL""",
        data_dir,
    )
    assert_close_counts(
        rows_of(catalogue.approx_product_reach(spark, data_dir)), exact_rows
    )


def test_approx_quantiles_are_within_rank_error(spark, data_dir):
    _, monthly_values = run_sql(
        f"""WITH {CLEAN_CTE}
            SELECT month, 'depth', list(depth) FROM sessions GROUP BY month
            UNION ALL SELECT month, 'price', list(price) FROM clean GROUP BY month""",
        data_dir,
    )
    expected = [
        (month, measure, percentile, values)
        for month, measure, values in sorted(monthly_values)
        for percentile in (50, 90, 99)
    ]
    approx_rows = rows_of(traffic.approx_depth_price_quantiles(spark, data_dir))
    assert [row[:4] for row in approx_rows] == [
        (*key, len(values)) for *key, values in expected
    ]
    for (*_, estimate), (*_, percentile, values) in zip(approx_rows, expected):
        assert estimate in values
        assert (
            sum(value < estimate for value in values)
            <= (percentile + 0.5) / 100 * len(values) + 1
        )
        assert (
            sum(value <= estimate for value in values)
            >= (percentile - 0.5) / 100 * len(values) - 1
        )
