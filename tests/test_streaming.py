"""Streaming jobs produce the same output regardless of micro-batch boundaries and restarts."""

import os
import shutil
from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from clicktrail.queries import streams_sql
from clicktrail.queries.inputs_sql import REQUESTS_CTE, IS_VALID_ROW
from clicktrail.queries.modelling import save_transition_model
from clicktrail.sources.storage import Location
from clicktrail.sources.tables import SCHEMAS, table_path
from clicktrail.streaming.arrivals import (
    read_path_stream,
    read_parquet_stream,
    replay_as_stream,
)
from clicktrail.streaming.base import StreamJob
from clicktrail.streaming.intake import ClickIngest, ExportIngest, QualityMonitor
from clicktrail.streaming.scoring import RequestScoring
from clicktrail.streaming.sessions import (
    SessionFeatures,
    SessionProgress,
    TransitionCounts,
)
from tests.comparison import assert_matches_sql, rows_of
from tests.samples import HEADER, as_line, click, make_click_log_df, session


def rejects_with_a_reason(job):
    return job.rejects().where("size(failed_rules) > 0").drop("failed_rules")


def request_outcomes(job):
    scored_df = job.predictions().selectExpr("request_id", "true AS is_valid")
    return scored_df.union(job.rejects().selectExpr("request_id", "false"))


# Job name -> (job class, {output table reader: reference SQL}).
JOBS = {
    "ingest": (
        ClickIngest,
        {
            ClickIngest.clicks: streams_sql.STREAM_CLICK_INGEST,
            rejects_with_a_reason: f"SELECT * FROM click_log WHERE NOT {IS_VALID_ROW}",
        },
    ),
    "features": (
        SessionFeatures,
        {SessionFeatures.features: streams_sql.STREAM_SESSION_FEATURES},
    ),
    "progress": (
        SessionProgress,
        {SessionProgress.sessions: streams_sql.STREAM_SESSION_PROGRESS},
    ),
    "scoring": (
        RequestScoring,
        {
            RequestScoring.daily_counts: streams_sql.STREAM_REQUEST_SCORING,
            request_outcomes: f"WITH {REQUESTS_CTE} SELECT request_id, is_valid FROM requests",
        },
    ),
    "transitions": (
        TransitionCounts,
        {TransitionCounts.matrix: streams_sql.STREAM_TRANSITION_COUNTS},
    ),
    "quality": (
        QualityMonitor,
        {QualityMonitor.daily_counts: streams_sql.STREAM_QUALITY_MONITOR},
    ),
}


@pytest.fixture(scope="module", autouse=True)
def frequent_snapshots():
    with mock.patch.object(StreamJob, "snapshot_every", 2):
        yield


def arrivals(output, data_dir, table_name):
    """Stream a table split round-robin over three files, so duplicates and adjacent clicks span micro-batches."""
    table = pq.read_table(table_path(data_dir, table_name))
    source_dir = output / "arrivals"
    Path(source_dir.path).mkdir(parents=True)
    for file_index in range(3):
        pq.write_table(table[file_index::3], f"{source_dir.path}/{file_index}.parquet")
    return read_parquet_stream(source_dir, SCHEMAS[table_name], files_per_batch=1)


def run_with_two_failures(job, stream):
    """Fail the second batch before it is published, then between publish and Spark's commit, then run to completion."""
    for method_name in ("write_batch", "_publish"):
        original = getattr(job, method_name)

        def fail_after_call(*args, original=original):
            original(*args)
            if args[-1] == 1:
                raise ConnectionError("stopped")

        with mock.patch.object(job, method_name, fail_after_call), pytest.raises(
            StreamingQueryException, match="stopped"
        ):
            job.catch_up(stream)
    job.catch_up(stream)
    assert list(job.batches.published()) == [0, 1, 2]


@pytest.fixture(scope="module")
def resumed_jobs(spark, run_ahead, awkward_tables, tmp_path_factory):
    root = Location(spark, str(tmp_path_factory.mktemp("streams")))

    def run_with_restarts(name):
        job_cls, output = JOBS[name][0], root / name
        if job_cls is RequestScoring:
            job = job_cls(output, save_transition_model(spark, awkward_tables)[1])
            table_name = "scoring_requests"
        else:
            job, table_name = job_cls(output), "click_log"
        run_with_two_failures(job, arrivals(output, awkward_tables, table_name))
        return job

    return run_ahead(test_stops_neither_lose_nor_double_anything, run_with_restarts)


@pytest.mark.parametrize("name", JOBS)
def test_stops_neither_lose_nor_double_anything(resumed_jobs, awkward_tables, name):
    job = resumed_jobs[name].result()
    for read_output, sql in JOBS[name][1].items():
        assert_matches_sql(read_output(job), sql, awkward_tables)


def test_export_ingest_skips_duplicate_files_and_ignores_file_age(output):
    inbox = Path((output / "inbox").path)
    (inbox / "first").mkdir(parents=True)
    for file_name, row in {
        "good [1].csv": click(),
        "good 2.csv": click(day=2),
        "bad.csv": click(day=32),
    }.items():
        (inbox / "first" / file_name).write_text(f"{HEADER}\n{as_line(row)}\n")
    job = ExportIngest(output / "job")
    run_with_two_failures(
        job, read_path_stream(output / "inbox" / "*", files_per_batch=1)
    )
    assert rows_of(job.register().where("status = 'loaded'"), "file_name") == [
        ("good 2.csv",),
        ("good [1].csv",),
    ]

    shutil.copytree(inbox / "first", inbox / "again")
    (inbox / "again" / "bad.csv").write_text(f"{HEADER}\n{as_line(click(day=3))}\n")
    os.utime(inbox / "again" / "bad.csv", (1e9, 1e9))
    job.catch_up(read_path_stream(output / "inbox" / "*"))
    assert rows_of(job.clicks(), "day", "file_name") == [
        (1, "good [1].csv"),
        (2, "good 2.csv"),
        (3, "bad.csv"),
    ]
    assert rows_of(job.register(), "status", "loaded_rows") == [("loaded", 1)] * 3


def test_export_ingest_rejects_hidden_file_skipped_by_stream(output):
    for file_name in ("a.csv", "_b.csv"):
        (output / "inbox" / file_name).write_bytes(f"{HEADER}\n".encode())
    job = ExportIngest(output / "job", inbox=output / "inbox")
    job.catch_up(read_path_stream(output / "inbox"))
    assert rows_of(job.register(), "file_name", "status") == [
        ("_b.csv", "refused"),
        ("a.csv", "loaded"),
    ]


def test_multi_file_table_is_replayed_in_multiple_batches(awkward_tables, output):
    arrivals(output, awkward_tables, "click_log")
    job = QualityMonitor(output / "job")
    job.catch_up(replay_as_stream(output / "arrivals", SCHEMAS["click_log"]))
    assert len(job.batches.published()) == 3


@pytest.mark.parametrize("overfull", [False, True])
def test_resumes_only_known_sessions_and_tolerates_saturated_bloom_filter(
    spark, output, monkeypatch, overfull
):
    if overfull:
        monkeypatch.setattr("clicktrail.operators.bloom.FILTER_WORDS", 1)
    job, resumed_ids = SessionFeatures(output), []

    def spy_continue(affected, clicks_df):
        resumed_ids.extend(rows_of(affected.sessions, "session_id"))
        return SessionFeatures._continue(job, affected, clicks_df)

    monkeypatch.setattr(job, "_continue", spy_continue)
    split_session = session(1, [2, 3, 2])
    single_clicks = [
        row for session_id in range(2, 80) for row in session(session_id, [4])
    ]
    for batch_id, batch in enumerate(
        [
            [split_session[0], split_session[2], *single_clicks[:39]],
            [split_session[1], *single_clicks[39:]],
        ]
    ):
        job._publish(make_click_log_df(spark, batch), batch_id)
    assert len(resumed_ids) > 1 if overfull else resumed_ids == [(1,)]
    expected_split = [
        ("2008-04-01-s1", *row)
        for row in [(1, 2, 0, 1, 1, 1), (2, 3, 2, 2, 2, 1), (3, 2, 3, 3, 2, 2)]
    ]
    expected_single = [
        (f"2008-04-01-s{session_id}", 1, 4, 0, 1, 1, 1) for session_id in range(2, 80)
    ]
    assert rows_of(job.features()) == sorted([*expected_split, *expected_single])
