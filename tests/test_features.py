import random

import pytest
from pyspark.sql.functions import expr, lit

from clicktrail.contract import CATEGORY_COLUMN, ORDER, SESSION_COLUMNS
from clicktrail.functions.sessions import HAS_SESSION_SQL
from clicktrail.operators.audit import (
    AUDIT_SPARK_CONF,
    find_forbidden_columns,
    find_label_errors,
    leakage_audit,
)
from clicktrail.operators.cleaning import build_clean_blocks
from clicktrail.operators.features import (
    FEATURE_COLUMNS,
    HISTORY_PREDICTORS,
    LABEL,
    PREDICTORS,
    build_features,
    build_features_from_log,
    build_recent_transition_features,
)
from clicktrail.session import using_defaults
from clicktrail.sources.storage import materialize
from tests.comparison import rows_of
from tests.samples import make_click_log_df, session, random_session
from tests.test_buckets import count_shuffled_rows


def test_history_features_are_cumulative_through_current_click(spark):
    log_df = make_click_log_df(spark, [*session(1, [2, 2, 4, 2, 1]), *session(2, [3])])
    assert rows_of(build_features(log_df), ORDER, *HISTORY_PREDICTORS, LABEL) == [
        (1, 2, 0, 1, 1, 1, 2),
        (2, 2, 2, 2, 1, 2, 4),
        (3, 4, 2, 3, 2, 1, 2),
        (4, 2, 4, 4, 2, 3, 1),
    ]
    assert rows_of(build_features(log_df)) == rows_of(build_features_from_log(log_df))


def test_recent_features_use_four_click_lookback(spark):
    recent_df = build_recent_transition_features(
        build_clean_blocks(
            make_click_log_df(spark, session(1, [3, 1, 2, 2, 2, 2, 2, 4])),
            [CATEGORY_COLUMN],
        )
    )
    assert [row[1:-1] for row in rows_of(recent_df)] == [
        (1, 0, 1, 0, 1, 0),
        (2, 0, 1, 3, 2, 1),
        (3, 3, 1, 1, 3, 2),
        (4, 1, 2, 1, 3, 2),
        (5, 2, 3, 1, 3, 2),
        (6, 2, 4, 1, 2, 1),
        (7, 2, 5, 1, 1, 0),
    ]


@pytest.fixture(scope="module")
def clicks(spark):
    return make_click_log_df(
        spark,
        [
            row
            for month in range(4, 9)
            for row in session(1, [1, 2, 3, 4, 1, 2], month=month)
        ]
        + session(2, [1]),
    )


@pytest.fixture(scope="module")
def features(clicks):
    return materialize(build_features(clicks))


def violations(audit_df):
    return {
        name: count
        for name, count in rows_of(audit_df, "check_name", "violations")
        if count
    }


def test_audit_passes_for_valid_features(clicks, features):
    assert violations(leakage_audit(features, clicks)) == {}


@pytest.mark.parametrize(
    ("damage", "expected"),
    [
        (
            lambda df: df.withColumn(
                LABEL, expr(f"if(month = 4 AND {ORDER} = 1, 3, {LABEL})")
            ),
            {"target_shift_within_session": 1},
        ),
        (
            lambda df: df.where(f"month != 5 OR {ORDER} != 1"),
            {"final_clicks_removed": 1},
        ),
        (
            lambda df: df.withColumn(
                ORDER, expr(f"if(month = 6 AND {ORDER} = 5, 6, {ORDER})")
            ),
            {"final_clicks_removed": 1, "target_shift_within_session": 1},
        ),
        (
            lambda df: df.withColumn("session_length", lit(6)),
            {"no_forbidden_future_columns": 1},
        ),
        (
            lambda df: df.withColumn("split", expr("if(month = 6, 'test', split)")),
            {"month_split_boundaries_exact": 1},
        ),
        (
            lambda df: df.where(f"month != 8 OR {LABEL} != 3"),
            {"final_clicks_removed": 1, "splits_have_all_classes_and_rows": 1},
        ),
    ],
    ids=[
        "wrong label",
        "lost row",
        "last click kept",
        "undeclared column",
        "month in the wrong split",
        "split lacks a label",
    ],
)
def test_audit_detects_each_corruption_type(clicks, features, damage, expected):
    assert violations(leakage_audit(damage(features), clicks)) == expected


def test_audit_detects_predictor_leaking_last_click(clicks):
    def build_leaky_features(df):
        exit_category_sql = f"max_by({CATEGORY_COLUMN}, {ORDER}) OVER (PARTITION BY {', '.join(SESSION_COLUMNS)})"
        return build_features(
            df.withColumn("price", expr(f"price + {exit_category_sql}"))
        )

    assert violations(
        leakage_audit(
            materialize(build_leaky_features(clicks)),
            clicks,
            build=build_leaky_features,
        )
    ) == {"past_aggregates_no_future_leak": 5}


def test_label_is_forbidden_as_predictor():
    assert find_forbidden_columns(FEATURE_COLUMNS) == []
    assert find_forbidden_columns(FEATURE_COLUMNS, (*PREDICTORS, LABEL)) == [LABEL]


def test_find_label_errors_classifies_each_mismatch(spark):
    corrupted_df = (
        make_click_log_df(spark, session(1, [2, 9, 9, 1, 1]))
        .where(f"{ORDER} != 3")
        .withColumnRenamed(CATEGORY_COLUMN, LABEL)
    )
    errors_df = find_label_errors(
        corrupted_df, make_click_log_df(spark, session(1, [1, 2, 3, 4]))
    )
    assert [row[1:] for row in rows_of(errors_df)] == [
        (2, "wrong_label", 9, 3),
        (3, "row_missing", None, 4),
        (4, "final_click_kept", 1, None),
        (5, "unknown_click", 1, None),
    ]


def test_audit_shuffles_each_table_once_and_detects_errors_at_block_boundaries(
    spark, clicks
):
    long_session_df = materialize(
        clicks.union(
            make_click_log_df(spark, random_session(random.Random(1), 900, 3_200))
        )
    ).where(HAS_SESSION_SQL)
    wrong_boundary_label = expr(f"if({ORDER} = 1025, {LABEL} % 4 + 1, {LABEL})")
    corrupted_df = materialize(
        build_features(long_session_df).withColumn(LABEL, wrong_boundary_label)
    )
    with using_defaults(spark, AUDIT_SPARK_CONF):
        assert (
            count_shuffled_rows(leakage_audit(corrupted_df, long_session_df))
            < 2.1 * long_session_df.count()
        )
        assert violations(leakage_audit(corrupted_df, long_session_df)) == {
            "target_shift_within_session": 1
        }
