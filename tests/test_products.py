import itertools
import random
from collections import Counter

import numpy as np
import pytest

from clicktrail.contract import PRODUCT_COLUMN
from clicktrail.errors import ConvergenceError
from clicktrail.operators.absorption import compute_expected_remaining_clicks
from clicktrail.operators.counting import create_literal_df
from clicktrail.operators.products import find_top_co_views
from clicktrail.queries.catalogue import product_remaining_clicks
from clicktrail.queries.catalogue_sql import PRODUCT_PATHS_CTE
from clicktrail.session import using_defaults
from tests.comparison import assert_same_rows, rows_of, run_sql
from tests.samples import click, make_click_log_df

STEPS_SCHEMA = "from_product string, to_product string, moves bigint"


def test_tiled_co_views_match_brute_force_pair_counts(spark):
    rng = random.Random(2)
    products = [f"A{i}" for i in range(23)]
    baskets = [
        products,
        ["B1"],
        *(rng.choices(products, k=rng.randint(1, 9)) for _ in range(80)),
    ]
    clicks = [
        click(session_id=session_id, **{PRODUCT_COLUMN: product})
        for session_id, basket in enumerate(baskets)
        for product in basket
    ]
    pair_counts = Counter(
        pair for basket in baskets for pair in itertools.product(set(basket), repeat=2)
    )
    expected = [
        (
            product,
            rank,
            other,
            pair_counts[product, other],
            pair_counts[product, product],
        )
        for product in products
        for rank, other in enumerate(
            sorted(
                set(products) - {product},
                key=lambda other: (-pair_counts[product, other], other),
            )[:3],
            1,
        )
    ]
    with using_defaults(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "17"}):
        assert_same_rows(
            rows_of(
                find_top_co_views(
                    make_click_log_df(spark, clicks), limit=3, tile_size=5
                )
            ),
            expected,
        )


def expected_clicks_by_power_series(transitions):
    """Compute expected remaining clicks as the series Q1 + QQ1 + ..., doubling the number of terms per iteration."""
    products = sorted({src for src, _, _ in transitions})
    counts = np.zeros((len(products), len(products) + 1))
    for src, dst, count in transitions:
        counts[products.index(src), -1 if dst is None else products.index(dst)] += count
    q_power = counts[:, :-1] / counts.sum(axis=1, keepdims=True)
    total = q_power.sum(axis=1)
    while q_power.sum() > 1e-15:
        total, q_power = total + q_power @ total, q_power @ q_power
    return [
        (product, int(row.sum()), int(row[-1]), float(value))
        for product, row, value in zip(products, counts, total)
    ]


@pytest.mark.parametrize(
    "tables", ["small_shop_tables", "awkward_tables", "empty_tables"]
)
def test_remaining_clicks_match_power_series(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    _, transitions = run_sql(
        f"WITH {PRODUCT_PATHS_CTE} SELECT first_product, second_product, count(*) FROM paths GROUP BY ALL",
        data_dir,
    )
    assert_same_rows(
        rows_of(product_remaining_clicks(spark, data_dir)),
        expected_clicks_by_power_series(transitions),
    )


def test_distributed_solver_converges_on_cycle_with_low_exit_probability(spark):
    cycle_edges = [
        ("A1", "A2", 100_000),
        ("A2", "A3", 100_000),
        ("A3", "A1", 99_999),
        ("A3", None, 2),
    ]
    other_edges = [
        ("B1", "B1", 3),
        ("B1", "B2", 2),
        ("B1", None, 1),
        ("B2", "A3", 1),
        ("B2", "B3", 1),
        ("B3", None, 4),
    ]
    result_df = compute_expected_remaining_clicks(
        create_literal_df(spark, cycle_edges + other_edges, STEPS_SCHEMA)
    )
    assert_same_rows(
        rows_of(result_df), expected_clicks_by_power_series(cycle_edges + other_edges)
    )


def test_non_absorbing_chain_raises_convergence_error(spark):
    with pytest.raises(ConvergenceError):
        compute_expected_remaining_clicks(
            create_literal_df(
                spark, [("A1", "A2", 1), ("A2", "A1", 1), ("B1", None, 1)], STEPS_SCHEMA
            )
        )
