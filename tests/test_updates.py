from datetime import datetime
from unittest import mock

import pytest

from clicktrail.contract import CATEGORY_COLUMN, ORDER
from clicktrail.operators.counting import create_literal_df
from clicktrail.operators.features import build_features_from_log
from clicktrail.operators.lookup import join_lookup
from clicktrail.plans.updates import CorrectedClicks, IncrementalFeatureTable
from clicktrail.sources.session_table import SESSION_SCHEMA, SessionSet, SessionTable
from clicktrail.sources.storage import VersionStore
from tests.comparison import rows_of
from tests.samples import session_with_orders, make_click_log_df, session, table


def make_resend_df(spark, resend_id, clicks):
    return table(
        spark,
        "resent_clicks",
        [
            {**row, "resend_id": resend_id, "resent_at": datetime(2008, 9, 1)}
            for row in clicks
        ],
    )


def crash_before_publish(monkeypatch, action):
    """Run `action` with a failure injected after its rows are written but before they are published."""
    original_write = SessionTable.write

    def write_then_fail(*args):
        original_write(*args)
        raise ConnectionError("stopped")

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(SessionTable, "write", write_then_fail)
        action()


def test_upsert_keeps_latest_valid_resend_regardless_of_order_or_retries(
    spark, output, monkeypatch
):
    corrected = CorrectedClicks(output)
    corrected.initialize(
        make_click_log_df(spark, [*session(1, [1, 1, 1]), *session(2, [2])])
    )

    def read_stored_rows():
        return rows_of(
            corrected.table.read(), "session_id", ORDER, CATEGORY_COLUMN, "resend_id"
        )

    initial_rows = read_stored_rows()
    newer_df = make_resend_df(spark, 5, session(1, [4]))
    crash_before_publish(monkeypatch, lambda: corrected.apply(newer_df))
    assert read_stored_rows() == initial_rows

    corrected.apply(newer_df)
    older_df = make_resend_df(spark, 3, [*session(1, [3, 3]), *session(3, [3])])
    invalid_df = make_resend_df(spark, 9, session_with_orders(2, [2]))
    version = corrected.apply(older_df.union(invalid_df).union(newer_df))
    assert read_stored_rows() == [(1, 1, 4, 5), (2, 1, 2, None), (3, 1, 3, 3)]
    assert rows_of((version / "unusable").read_table(), "resend_id", "reason") == [
        (9, "click_order_sequence")
    ]


def test_incremental_update_with_late_clicks_matches_full_rebuild(
    spark, output, monkeypatch
):
    extended, gapped, conflicting, duplicated = (
        session(session_id, [1, 2, 3]) for session_id in (1, 2, 3, 4)
    )
    april_df = make_click_log_df(
        spark, [*extended[:2], gapped[0], gapped[2], *conflicting, *duplicated]
    )
    may_df = make_click_log_df(
        spark, [extended[2], gapped[1], {**conflicting[1], "price": 99}, duplicated[0]]
    )
    features = IncrementalFeatureTable(output)

    features.apply("april", april_df)
    crash_before_publish(monkeypatch, lambda: features.apply("may", may_df))
    assert rows_of(features.table.read()) == rows_of(build_features_from_log(april_df))

    features.apply("may", may_df)
    features.apply("may", may_df)
    assert features.applied() == {"april": 1, "may": 2}
    assert rows_of(features.table.read()) == rows_of(
        build_features_from_log(april_df.union(may_df))
    )
    assert rows_of(features.growth().where("split = 'train'")) == [
        ("april", "train", 5, 3, 0),
        ("may", "train", 6, 3, 0),
    ]


def test_partial_month_is_reprocessed_when_new_clicks_arrive(spark, output):
    clicks = session(1, [1, 2, 3])
    features = IncrementalFeatureTable(output)
    for available_clicks in (clicks[:2], clicks, clicks):
        features.apply_by_month(make_click_log_df(spark, available_clicks))
    assert features.applied() == {"2008-04": 2}
    assert rows_of(features.table.read()) == rows_of(
        build_features_from_log(make_click_log_df(spark, clicks))
    )


def test_different_batch_with_same_name_and_size_is_not_skipped(spark, output):
    features = IncrementalFeatureTable(output)
    for session_id in (1, 2):
        features.apply(
            "daily", make_click_log_df(spark, session(session_id, [1, 2, 3]))
        )
    assert rows_of(features.table.read(), "session_id") == [(1,), (1,), (2,), (2,)]


def test_compaction_bounds_files_read_after_many_batches_on_one_date(spark, output):
    schema = f"{SESSION_SCHEMA}, {ORDER} bigint, batch bigint"
    expected = {}
    max_file_count = 0
    session_table = SessionTable(VersionStore(output), schema, compact_at=8)
    for batch_id in range(100):
        key = (batch_id * batch_id % 11, 1, 4, 2008)
        expected[key] = [
            (*key, order, batch_id) for order in range(1, batch_id % 4 + 1)
        ]
        replaced_sessions = SessionSet(
            create_literal_df(spark, [key], SESSION_SCHEMA),
            small=True,
            dates=["2008-4-1"],
        )
        with session_table.versions.publishing() as version:
            session_table.write(
                version,
                create_literal_df(spark, expected[key], schema),
                replaced_sessions,
            )
        if batch_id >= 92:
            max_file_count = max(max_file_count, len(session_table.read().inputFiles()))
            assert rows_of(session_table.read()) == sorted(
                row for rows in expected.values() for row in rows
            )
    assert max_file_count < 2 * 8


def test_compaction_preserves_features_and_growth_stats_after_failure(
    spark, output, monkeypatch
):
    clicks = session(1, [1, 1, 2, 3])
    features = IncrementalFeatureTable(output, compact_at=2)
    features.apply(
        "first", make_click_log_df(spark, [*clicks[:2], *session(1, [4, 4], day=2)])
    )
    late_df = make_click_log_df(spark, clicks[1:])
    crash_before_publish(monkeypatch, lambda: features.apply("second", late_df))
    features.apply("second", late_df)
    assert rows_of(features.table.read(["2008-4-1"])) == rows_of(
        build_features_from_log(make_click_log_df(spark, clicks))
    )
    assert len(features.table.read().inputFiles()) == 2

    features.apply("third", make_click_log_df(spark, [{**clicks[0], "price": 99}]))
    assert features.table.read(["2008-4-1"]).isEmpty() and rows_of(
        features.table.read(), "day"
    ) == [(2,)]
    assert rows_of(features.growth().where("split = 'train'").drop("split")) == [
        ("first", 2, 2, 2),
        ("second", 4, 2, 2),
        ("third", 1, 1, 1),
    ]


def test_batch_too_large_to_broadcast_joins_only_history_of_affected_sessions(
    spark, output, as_if_large
):
    history_df = make_click_log_df(
        spark,
        [row for session_id in range(1, 101) for row in session(session_id, [1, 2])],
    )
    batch_df = make_click_log_df(
        spark, [session(7, [1, 2, 2])[2], *session(500, [3, 4])]
    )
    features = IncrementalFeatureTable(output)
    features.apply("first", history_df)
    with mock.patch("clicktrail.sources.session_table.join_lookup") as mock_join:
        join_input_counts = []
        mock_join.side_effect = lambda df, *args, **kwargs: join_input_counts.append(
            df.count()
        ) or join_lookup(df, *args, **kwargs)
        features.apply("second", batch_df)
    assert join_input_counts == [2, 1]
    assert rows_of(features.table.read()) == rows_of(
        build_features_from_log(history_df.union(batch_df))
    )
    assert rows_of(features.growth().where("split = 'train'"))[-1] == (
        "second",
        "train",
        102,
        101,
        1,
    )
