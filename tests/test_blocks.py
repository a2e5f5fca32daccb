"""Tests that block-partitioned windows match a single window over the whole session."""

import itertools
import random

import pytest

from clicktrail.contract import CATEGORY_COLUMN, ORDER, SESSION_COLUMNS
from clicktrail.operators.blocks import SessionBlocks, block_index_sql
from tests.comparison import rows_of
from tests.samples import MAX_BIGINT, make_click_log_df, session

BOUNDARY_LENGTHS = (1, 2, 1_021, 1_024, 1_025, 1_026, 1_029, 2_052, 2_053, 4_200)


@pytest.fixture(scope="module")
def visits():
    rng = random.Random(3)
    return {length: rng.choices([1, 2, 3, 4], k=length) for length in BOUNDARY_LENGTHS}


@pytest.fixture(scope="module")
def blocks(spark, visits):
    clicks = [
        row
        for session_id, categories in visits.items()
        for row in session(session_id, categories)
    ]
    return SessionBlocks.of(
        make_click_log_df(spark, clicks[::-1]).select(
            *SESSION_COLUMNS, ORDER, CATEGORY_COLUMN
        )
    )


def test_lag_and_lead_cross_block_boundaries(blocks, visits):
    shifted_df = blocks.shifted(
        before=(CATEGORY_COLUMN, -4), after=(CATEGORY_COLUMN, 3)
    ).clicks()
    assert rows_of(shifted_df, "session_id", ORDER, "before", "after") == [
        (
            session_id,
            i + 1,
            codes[i - 4] if i >= 4 else None,
            codes[i + 3] if i + 3 < len(codes) else None,
        )
        for session_id, codes in visits.items()
        for i in range(len(codes))
    ]


def test_running_sums_cross_block_boundaries(blocks, visits):
    assert rows_of(
        blocks.running_sums({"total": CATEGORY_COLUMN}).clicks(),
        "session_id",
        ORDER,
        "total",
    ) == [
        (session_id, order, total)
        for session_id, codes in visits.items()
        for order, total in enumerate(itertools.accumulate(codes), 1)
    ]


def test_running_max_propagates_through_all_null_blocks(blocks, visits):
    running_max_df = blocks.running_maxima(
        {"peak": f"if({ORDER} IN (2, 1027), {ORDER}, NULL)"}
    ).clicks()
    assert rows_of(running_max_df, "session_id", ORDER, "peak") == [
        (length, order, None if order < 2 else 2 if order < 1027 else 1027)
        for length in visits
        for order in range(1, length + 1)
    ]


def test_shift_beyond_max_offset_raises(blocks):
    with pytest.raises(ValueError):
        blocks.shifted(far=(CATEGORY_COLUMN, blocks.reach + 1))


@pytest.mark.parametrize("length", [10**6, 10**9, 10**12, MAX_BIGINT])
def test_block_size_and_count_scale_with_sqrt_of_session_length(spark, length):
    sqrt_length = int(length**0.5)
    last_block, earlier_block = (
        spark.range(1)
        .selectExpr(
            block_index_sql(f"{length}L"),
            block_index_sql(f"{length - 3 * sqrt_length}L"),
        )
        .collect()[0]
    )
    assert earlier_block < last_block <= sqrt_length
