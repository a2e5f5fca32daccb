"""Tests that the clean table is bucketed so that session windows avoid shuffling the clicks."""

import random
import shutil
from collections.abc import Iterator

import pyarrow.parquet as pq
import pytest

from clicktrail.contract import CLEAN_COLUMNS, ORDER
from clicktrail.operators.blocks import BLOCK_KEY
from clicktrail.operators.cleaning import to_clean_table_schema
from clicktrail.operators.features import (
    FEATURE_INPUTS,
    build_features,
    with_click_predictors,
    build_features_from_blocks,
)
from clicktrail.operators.integrity import TableFingerprint
from clicktrail.plans.clean_table import CleanTable
from clicktrail.sources.storage import Location
from tests.comparison import rows_of
from tests.samples import make_click_log_df, season, random_session


@pytest.fixture(scope="module")
def clicks(spark):
    """Return a click log of short sessions plus one long session that fills five blocks."""
    return make_click_log_df(
        spark, [*season(20), *random_session(random.Random(1), 900, 5_200)]
    )


@pytest.fixture(scope="module")
def clean(spark, clicks, tmp_path_factory):
    return CleanTable.write(
        clicks,
        Location(spark, str(tmp_path_factory.mktemp("tables") / "odd [name] 100% é")),
    )


def operators(plan) -> Iterator:
    """Yield every node of an executed plan, including those inside adaptive query stages."""
    yield plan
    node_name = plan.nodeName()
    children = plan.children()
    subplans = (
        [plan.executedPlan()]
        if node_name == "AdaptiveSparkPlan"
        else [plan.plan()] if "QueryStage" in node_name else []
    )
    for child in [*subplans, *(children.apply(i) for i in range(children.size()))]:
        yield from operators(child)


def count_shuffled_rows(df) -> int:
    df.collect()
    plan = df._jdf.queryExecution().executedPlan()
    exchanges = (node for node in operators(plan) if node.nodeName() == "Exchange")
    return sum(
        node.metrics().apply("shuffleRecordsWritten").value() for node in exchanges
    )


def test_features_from_bucketed_table_shuffle_only_block_boundaries(clicks, clean):
    bucketed_df = build_features_from_blocks(clean.blocks(FEATURE_INPUTS))
    unbucketed_df = build_features(clicks)
    assert rows_of(bucketed_df) == rows_of(unbucketed_df)
    # Four clicks cross each of the five block boundaries in each direction, and each full block emits a totals row.
    boundary_rows, totals_rows = 5 * 2 * 4, 5
    assert (
        count_shuffled_rows(bucketed_df) <= 2 * (boundary_rows + totals_rows)
        and count_shuffled_rows(unbucketed_df) > clicks.count()
    )


def test_each_bucket_is_one_sorted_file_and_long_session_spans_buckets(
    spark, clicks, clean
):
    folder = clean.folder / "clean"
    buckets = [
        pq.ParquetFile(f"{folder.path}/{name}").read()
        for name in folder.matches("*.parquet")
    ]
    assert len(buckets) == int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert all(
        bucket == bucket.sort_by([(name, "ascending") for name in (*BLOCK_KEY, ORDER)])
        for bucket in buckets
    )
    assert sum(900 in bucket["session_id"].to_pylist() for bucket in buckets) > 2
    assert tuple(
        clean.read().columns
    ) == CLEAN_COLUMNS and clean.pins() == TableFingerprint.of(
        to_clean_table_schema(clicks)
    )


def test_relocated_table_keeps_buckets_and_leaves_no_catalog_entry(
    spark, clicks, clean, output
):
    shutil.copytree(clean.folder.path, output.path)
    assert CleanTable(output).blocks().clicks().count() == clicks.count()
    assert spark.sql("SHOW TABLES LIKE 'clicktrail*'").isEmpty()
    with pytest.raises(FileExistsError):
        CleanTable.write(clicks, output)


def test_reads_unbucketed_table(clicks, output):
    (output / "clean").write_table(to_clean_table_schema(clicks))
    assert rows_of(
        build_features_from_blocks(CleanTable(output).blocks(FEATURE_INPUTS))
    ) == rows_of(build_features(clicks))


def test_write_fingerprint_hashes_rows_once_before_collect_metrics(clicks, output):
    plans = []

    def capture_plan_and_write(df):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        output.write_table(df)

    assert (
        TableFingerprint.of_written(clicks, capture_plan_and_write)
        == TableFingerprint.of(clicks)
        == TableFingerprint.of(output.read_table())
    )
    (metrics_node,) = (
        line for line in plans[0].splitlines() if "CollectMetrics" in line
    )
    assert "sha2" not in metrics_node


def test_pipeline_predictors_shuffle_stored_clicks_once(clicks, clean):
    assert (
        count_shuffled_rows(with_click_predictors(clean.clicks()))
        < 1.1 * clicks.count()
    )
    assert rows_of(with_click_predictors(clean.clicks())) == rows_of(
        with_click_predictors(clean.read())
    )
