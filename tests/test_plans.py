"""Test physical plans for scans, shuffles and skew handling."""

import json
import re
from unittest import mock

import pytest
from pyspark.sql.functions import spark_partition_id

from clicktrail.contract import CATEGORY_COLUMN, CLICK_COLUMNS, ORDER
from clicktrail.operators.cleaning import build_clean_blocks, clean_clicks
from clicktrail.operators.features import build_features, select_model_input
from clicktrail.operators.profiling import profile
from clicktrail.operators.validation import words_and_failures
from clicktrail.plans.training import write_features
from clicktrail.queries import (
    catalogue,
    exports,
    journeys,
    modelling,
    predictors,
    quality,
    traffic,
)
from clicktrail.queries.inputs import click_log
from clicktrail.sources.storage import Location, materialize
from tests.samples import click, make_click_log_df, season


def executed_plan(df) -> str:
    df.toArrow()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def stored_by_price_summary(spark, data_dir):
    """Return the ranked price counts that price_summary materializes, since that is the step that scans the log."""
    with mock.patch(
        "clicktrail.operators.ordering.materialize", wraps=materialize
    ) as materialize_spy:
        traffic.price_summary(spark, data_dir)
    return materialize_spy.call_args.args[0]


@pytest.mark.parametrize(
    "query",
    [
        journeys.transition_matrix,
        journeys.segment_stickiness,
        journeys.category_runs,
        traffic.category_frequency,
        traffic.top_countries,
        stored_by_price_summary,
        traffic.session_summary,
        catalogue.product_next_views,
        quality.clean_click_table,
        predictors.model_input,
        predictors.recent_move_features,
        predictors.split_manifest,
        modelling.history_transition_model,
    ],
)
def test_cleaning_and_analysis_share_one_scan_and_one_shuffle_by_block(
    spark, shop_tables, query
):
    plan = executed_plan(query(spark, shop_tables))
    assert len(re.findall(r"FileScan parquet \[year", plan)) == 1
    assert len(re.findall(r"[+:]- Exchange .*REPARTITION_BY_COL", plan)) == 1
    assert not re.search("Python|CartesianProduct|NestedLoop", plan)


@pytest.mark.parametrize("operator", [words_and_failures, profile])
def test_validation_and_profiling_each_use_one_scan(spark, small_shop_tables, operator):
    assert (
        executed_plan(operator(click_log(spark, small_shop_tables))).count("FileScan")
        == 1
    )


def test_validation_report_rescans_log_once_and_filters_before_shuffle(
    spark, small_shop_tables
):
    plan = executed_plan(quality.validation_report(spark, small_shop_tables))
    plan_above_scan, _ = re.split(r"FileScan parquet \[[^]]*colour", plan)
    assert "BroadcastHashJoin [filter_word" in plan_above_scan.rpartition("Exchange")[2]


def test_export_validation_does_not_materialize_typed_rows(spark, small_shop_tables):
    with mock.patch.object(
        Location, "write_table", autospec=True, side_effect=Location.write_table
    ) as write_spy:
        exports.validate_raw_job(spark, small_shop_tables)
    assert write_spy.called and not any(
        "line_no" in call.args[1].columns for call in write_spy.call_args_list
    )


@pytest.mark.parametrize(
    ("query", "most"),
    [
        (exports.validate_raw_job, 20),
        (traffic.headline_metrics, 20),
        (exports.describe_job, 60),
    ],
)
def test_spark_job_count_is_bounded(spark, small_shop_tables, query, most):
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", query.__name__)
    query(spark, small_shop_tables).collect()
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert (
        0
        < len(spark.sparkContext.statusTracker().getJobIdsForGroup(query.__name__))
        <= most
    )


def test_session_order_check_prunes_unused_columns(spark, shop_tables):
    (columns,) = re.findall(
        r"FileScan parquet \[(.*?)\]",
        executed_plan(quality.session_order_faults(spark, shop_tables)),
    )
    assert re.sub(r"#\w+", "", columns) == "year,month,day,click_order,session_id"


def test_reading_one_feature_split_uses_partition_pruning(spark, output):
    features_df = write_features(
        build_features(make_click_log_df(spark, season(5))), output
    )
    assert re.search(
        r"PartitionFilters: \[.*split#\d+ = validation",
        executed_plan(select_model_input(features_df, "validation")),
    )


def make_skewed_log(spark, order_expr: str, price_expr: str = "30"):
    """Build 90,000 clicks priced by `price_expr`, a third of them in one hot session ordered by `order_expr`."""
    overrides = {
        "session_id": "if(id % 3 = 0, 1, id + 1)",
        ORDER: f"if(id % 3 = 0, {order_expr}, 1)",
        "price": price_expr,
    }
    return materialize(
        spark.range(90_000).selectExpr(
            *(
                f"{overrides.get(name, json.dumps(click()[name]))} AS {name}"
                for name in CLICK_COLUMNS
            )
        )
    )


@pytest.mark.parametrize(
    ("order", "price", "clean_rows"),
    [("id DIV 3 + 1", "30", 90_000), ("1", "30", 60_001), ("1", "id + 1", 60_000)],
    ids=["one long session", "copies of one click", "rivals at one order"],
)
def test_hot_session_does_not_skew_partitions(
    spark, as_if_large, order, price, clean_rows
):
    log_df = make_skewed_log(spark, order, price)
    partition_sizes = [
        size
        for _, size in build_clean_blocks(log_df, [CATEGORY_COLUMN])
        .rows.groupBy(spark_partition_id())
        .count()
        .collect()
    ]
    assert max(partition_sizes) < 0.2 * sum(partition_sizes)
    assert clean_clicks(log_df).count() == clean_rows
