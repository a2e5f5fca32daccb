"""Tests that incremental descriptive statistics match a full recompute and that summaries can be read by name."""

from pathlib import Path

import pytest

from clicktrail.contract import SHOP_CONTRACT, ColumnRule
from clicktrail.errors import GateFailure, MissingSummaryError, UnknownSummary
from clicktrail.operators.cleaning import build_clean_blocks
from clicktrail.operators.headline import DescriptiveStats
from clicktrail.plans import growing_description
from clicktrail.plans.growing_description import (
    LOAD_RECORD,
    IncrementalDescriptiveStats,
)
from clicktrail.plans.summaries import (
    SUMMARIZED_TABLES,
    SUMMARY_NAMES,
    read_summary,
    summary_path,
    write_summaries,
)
from tests.comparison import rows_of
from tests.samples import (
    click,
    make_export_lines,
    make_click_log_df,
    season,
    session,
    table,
)


def files(spark, **rows_by_file):
    return table(
        spark,
        "export_lines",
        [
            line
            for name, rows in rows_by_file.items()
            for line in make_export_lines(name, rows)
        ],
    )


def read_summary_amounts(version, name) -> dict[str, int]:
    return {
        item: amount
        for item, amount in rows_of(read_summary(version, name), "item", "amount")
        if amount
    }


def test_incremental_load_recomputes_only_affected_dates_and_matches_full_run(
    spark, codebook, output
):
    history = [row for row in season(3) if row["month"] > 4]
    stats = IncrementalDescriptiveStats(output)
    stats.load(
        files(spark, b=[*history, *session(1, [1, 2, 3]), *session(2, [4, 4])]),
        codebook,
    )
    for path in Path(output.path).glob("clicks/session_date=2008-[5-8]-*/*/*.parquet"):
        path.write_bytes(b"deliberately unreadable")

    shortened_session = session(1, [2], country=40)
    new_session = session(3, [3, 1])
    version = stats.load(
        files(spark, c=shortened_session, a=[*session(2, [1, 1, 1]), *new_session]),
        codebook,
    )
    assert (version / LOAD_RECORD).read_json()["recounted_dates"] == ["2008-4-1"]
    expected_df = make_click_log_df(
        spark, [*history, *shortened_session, *session(2, [4, 4]), *new_session]
    )
    assert (
        stats.description(codebook).records()
        == DescriptiveStats.of(build_clean_blocks(expected_df), codebook).records()
    )

    assert rows_of(
        stats.clicks(["2008-4-1"]).select("session_id", "file_name").distinct()
    ) == [
        (1, "c"),
        (2, "b"),
        (3, "a"),
    ]
    assert rows_of(
        stats.description(codebook, ["2008-4-1"]).headline(), "clicks", "sessions"
    ) == [(5, 3)]


def test_files_load_exactly_once_across_failures_reruns_corrections_and_changes(
    spark, codebook, output, monkeypatch
):
    stats = IncrementalDescriptiveStats(output)
    first_batch = files(spark, a=session(1, [1, 2]), b=[click(page=9)])
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(growing_description, "write_summaries", lambda *_: 1 / 0)
        stats.load(first_batch, codebook)
    assert stats.files().isEmpty()

    version = stats.load(first_batch, codebook)
    assert stats.load(first_batch, codebook) == version and read_summary_amounts(
        version, "transition_matrix_pct"
    ) == {"1->2": 1}
    assert rows_of(spark.read.json((version / "refused_files").path), "file_name") == [
        ("b",)
    ]

    version = stats.load(
        files(spark, a=session(1, [4, 4]), b=session(2, [3])), codebook
    )
    assert read_summary_amounts(version, "main_category_frequency") == {
        "1": 1,
        "2": 1,
        "3": 1,
    }
    rejected_df = spark.read.json((version / "refused_files").path)
    assert rows_of(rejected_df, "file_name", "validation_rules") == [
        ("a", ["file_changed"])
    ]
    assert rows_of(stats.files(), "file_name", "loaded") == [
        ("a", False),
        ("a", True),
        ("b", False),
        ("b", True),
    ]

    with pytest.raises(GateFailure, match="another contract"):
        IncrementalDescriptiveStats(
            output, SHOP_CONTRACT.with_rule(ColumnRule("page"))
        ).load(first_batch, codebook)


def test_reads_summary_by_exact_name_even_if_others_are_missing_or_empty(output):
    labels = [' hats, "wide" ', "soldes d'été\\\r\nfin", "", '"', "007", None]
    rows = [
        {"code": code, "label": label, "click_count": 7, "share_pct": 1e-4}
        for code, label in enumerate(labels)
    ]
    write_summaries(dict.fromkeys(SUMMARIZED_TABLES, []) | {"categories": rows}, output)
    Path(output.path, summary_path("top_countries")).unlink()
    Path(output.path, summary_path("month_coverage")).write_bytes(b"")

    assert rows_of(read_summary(output, "main_category_frequency")) == [
        (code + 1, str(code), label, 7, 1e-4) for code, label in enumerate(labels)
    ]
    assert read_summary(output, "transition_matrix_pct").isEmpty()
    for name in ("top_countries", "month_coverage"):
        with pytest.raises(
            MissingSummaryError, match=f"job output/summaries/{name}.csv"
        ):
            read_summary(output, name)
    for name in ("Top_Countries", "../metrics"):
        with pytest.raises(UnknownSummary, match=", ".join(SUMMARY_NAMES)):
            read_summary(output, name)
