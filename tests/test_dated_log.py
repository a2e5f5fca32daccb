"""Tests that a batch reads, lists and compacts only the session date partitions it affects."""

import re
from pathlib import Path

import pytest

from clicktrail.contract import CATEGORY_COLUMN, ORDER
from clicktrail.operators.counting import create_literal_df
from clicktrail.plans.updates import CorrectedClicks, IncrementalFeatureTable
from clicktrail.sources.dated_log import DatePartitionedLog, collect_session_dates
from clicktrail.sources.storage import VersionStore
from clicktrail.streaming.base import latest_by
from clicktrail.streaming.sessions import (
    SessionFeatures,
    SessionProgress,
    TransitionCounts,
)
from tests.comparison import rows_of
from tests.samples import click, make_click_log_df, session

SCHEMA = "year bigint, month bigint, day bigint, note string"


def append(log, note, *days):
    df = create_literal_df(
        log.root.spark, [(2008, 4, day, note) for day in days], SCHEMA
    )
    with log.versions.publishing() as version:
        log.append(df, version, collect_session_dates(df))


def test_scan_is_pruned_to_requested_date_partitions(output):
    log = DatePartitionedLog(VersionStore(output), "notes", SCHEMA)
    append(log, "first", 1, 2, 3, 10)
    pruned_df = log.changes(["2008-4-1", "2008-4-3", "2008-4-9"])
    assert (
        rows_of(pruned_df, "day") == [(1,), (3,)] and len(pruned_df.inputFiles()) == 2
    )
    plan = pruned_df._jdf.queryExecution().executedPlan().toString()
    assert re.search(
        r"PartitionFilters: \[session_date#\d+ IN \(2008-4-1,2008-4-3\)", plan
    )


def test_compacts_only_partitions_at_threshold_and_only_on_publish(spark, output):
    log = DatePartitionedLog(
        VersionStore(output),
        "notes",
        SCHEMA,
        latest_by(["year", "month", "day"]),
        compact_at=3,
    )
    append(log, "first", 1, 2)
    append(log, "second", 1)
    with pytest.raises(ConnectionError), log.versions.publishing() as version:
        log.append(
            create_literal_df(spark, [(2008, 4, 1, "lost")], SCHEMA),
            version,
            ["2008-4-1"],
        )
        raise ConnectionError("stopped")
    append(log, "third", 1, 3)
    assert rows_of(log.changes(), "day", "note", "version") == [
        (1, "third", 3),
        (2, "first", 1),
        (3, "third", 3),
    ]


def refresh(output):
    return lambda batch_df, batch_id: IncrementalFeatureTable(output).apply(
        f"batch {batch_id}", batch_df
    )


def resend(output):
    return lambda batch_df, batch_id: CorrectedClicks(output).apply(
        batch_df.selectExpr("*", f"{batch_id}L AS resend_id")
    )


def make_batch_handler(job):
    return lambda batch_df, batch_id: job._publish(job.transform(batch_df), batch_id)


@pytest.mark.parametrize(
    "job", [refresh, resend, SessionProgress, TransitionCounts, SessionFeatures]
)
def test_single_day_batch_with_invalid_rows_reads_no_other_partitions(
    spark, output, job
):
    process_batch = (
        make_batch_handler(job(output)) if isinstance(job, type) else job(output)
    )
    process_batch(
        make_click_log_df(
            spark, [row for day in (1, 2, 3) for row in session(1, [1, 2], day=day)]
        ),
        0,
    )
    other_partition_files = list(
        Path(output.path).rglob("session_date=2008-4-[13]/*/*.parquet")
    )
    for path in other_partition_files:
        path.write_bytes(b"deliberately unreadable")

    invalid_clicks = [
        click(year=8, month=0, day=0),
        click(year=2009, month=13, day=99),
        click(day=None),
    ]
    process_batch(
        make_click_log_df(spark, [*session(1, [1, 2, 3], day=2), *invalid_clicks]), 1
    )
    assert other_partition_files and {
        path.name for path in Path(output.path).rglob("session_date=*")
    } == {f"session_date=2008-4-{day}" for day in (1, 2, 3)}


def test_streaming_features_resume_from_last_unchanged_click(spark, output):
    clicks = [
        {**row, "line_id": 100 + row[ORDER]} for row in session(1, [1, 2, 1, 1, 3, 1])
    ]
    late_duplicate = {**clicks[0], "line_id": 900}
    superseding_click = {**clicks[3], "line_id": 1, CATEGORY_COLUMN: 4}
    job = SessionFeatures(output)
    for batch_id, batch in enumerate(
        [[*clicks[:4], clicks[5]], [clicks[4], late_duplicate], [superseding_click]]
    ):
        job._publish(make_click_log_df(spark, batch), batch_id)

    written_rows = rows_of(job.rows.changes(), "version", ORDER)
    assert written_rows == [
        (0, 1),
        (0, 2),
        (0, 3),
        (0, 4),
        (1, 5),
        (1, 6),
        (2, 4),
        (2, 5),
        (2, 6),
    ]
    final_rows = rows_of(job.features().drop("session_key"))
    assert final_rows[3:] == [
        (4, 4, 1, 4, 3, 1),
        (5, 3, 4, 5, 4, 1),
        (6, 1, 3, 6, 4, 3),
    ]
