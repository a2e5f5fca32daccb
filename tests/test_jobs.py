"""Jobs fail closed: a failed quality gate writes a report, blocks downstream stages and leaves existing output intact."""

from pathlib import Path

import pytest

from clicktrail.contract import CATEGORY_COLUMN
from clicktrail.errors import GateFailure
from clicktrail.models.forest import ForestSettings
from clicktrail.models.sweep import Experiment
from clicktrail.operators.cleaning import to_clean_table_schema
from clicktrail.operators.features import build_features
from clicktrail.plans import full_run
from clicktrail.plans.clean_table import CleanTable, check_clean_table
from clicktrail.plans.intake import ingest_log_strict, clean_exports
from clicktrail.plans.runs import (
    MANIFEST_FILE,
    Run,
    RunAlreadyCompletedError,
    get_latest_output,
)
from clicktrail.plans.training import TRAINING_OUTPUTS, train_models, write_sweep
from clicktrail.plans.verification import verify_run
from clicktrail.sources.storage import Location, VersionStore
from tests.comparison import rows_of
from tests.samples import click, make_export_lines, make_click_log_df, season, table

FAST_EXPERIMENT = Experiment(
    c_values=(0.5,), forest_depths=(3,), forest=ForestSettings(trees=10)
)


def failure_reports(folder: Location) -> list[dict]:
    return [
        Location(folder.spark, str(path)).read_json()
        for path in sorted(Path(folder.path).glob("failures/*.json"))
    ]


def read_folder_contents(folder: Location) -> dict[Path, bytes]:
    return {
        path: path.read_bytes()
        for path in Path(folder.path).rglob("*")
        if path.is_file()
    }


@pytest.fixture(scope="module")
def lines(spark):
    return table(
        spark,
        "export_lines",
        [
            *make_export_lines("good.csv", season(15)),
            *make_export_lines("bad.csv", [click(page=9)]),
        ],
    )


def test_cleaning_rerun_replaces_output_and_reports_rejected_files(
    spark, lines, output
):
    first = clean_exports(lines, output)
    second = clean_exports(lines, output)
    assert get_latest_output(output) == second.folder != first.folder
    assert second.pins() == first.pins() and second.read().count() == len(season(15))
    rejected_df = spark.read.json((second.folder / "refused_files").path)
    assert rows_of(rejected_df, "file_name", "validation_rules", "issues.expected") == [
        ("bad.csv", ["allowed_values"], ["one of [1, 2, 3, 4, 5]"])
    ]


def test_rejected_batch_reports_all_issues_and_preserves_previous_output(spark, output):
    accepted = ingest_log_strict(make_click_log_df(spark, season(3)), output)
    contents_before = read_folder_contents(accepted.folder)
    with pytest.raises(GateFailure):
        ingest_log_strict(make_click_log_df(spark, [click(price=0, page=None)]), output)

    (report,) = failure_reports(output)
    assert (report["failed_step"], report["validation_rules"]) == (
        "prepare",
        ["month_coverage", "null_values", "range"],
    )
    assert [issue["expected"] for issue in report["issues"]][1:] == [
        "a value in every row",
        "at least 1",
    ]
    assert (
        report["remedy"] and report["observed_problem"] and report["downstream_blocked"]
    )
    assert (
        get_latest_output(output) == accepted.folder
        and read_folder_contents(accepted.folder) == contents_before
    )


def test_quality_gate_reports_every_failed_check_for_modified_table(spark, output):
    clean_table = CleanTable.write(make_click_log_df(spark, season(5)), output)
    stored_df = clean_table.read()

    def get_failed_checks(df):
        return {
            name
            for name, passed in check_clean_table(df, clean_table.pins()).checks.items()
            if not passed
        }

    assert get_failed_checks(stored_df.repartition(3)) == set()
    assert get_failed_checks(stored_df.withColumn("price", stored_df.price + 1)) == {
        "content"
    }
    assert get_failed_checks(stored_df.where("click_order != 2 AND month != 8")) == {
        "contract",
        "month_coverage",
        "row_count",
        "content",
    }
    assert get_failed_checks(stored_df.drop("session_key")) == {
        "output_columns",
        "session_key",
        "column_count",
        "content",
    }
    assert get_failed_checks(stored_df.drop("month")) == {
        "contract",
        "month_coverage",
        "output_columns",
        "column_count",
        "content",
    }


def test_training_rejects_clean_table_with_appended_rows_without_modifying_it(
    spark, output
):
    clean_table = CleanTable.write(
        make_click_log_df(spark, season(5)), output / "clean"
    )
    to_clean_table_schema(make_click_log_df(spark, [click(session_id=999)])).write.mode(
        "append"
    ).parquet((clean_table.folder / "clean").path)
    contents_before = read_folder_contents(clean_table.folder)
    with pytest.raises(GateFailure):
        train_models(clean_table, output / "trained", FAST_EXPERIMENT)
    assert failure_reports(output / "trained")[0]["validation_rules"] == [
        "content",
        "row_count",
    ]
    assert (
        read_folder_contents(clean_table.folder) == contents_before
        and VersionStore(output / "trained").latest() is None
    )


def test_training_fails_before_fitting_if_split_is_missing_a_class(spark, output):
    clicks = [
        {**row, CATEGORY_COLUMN: 1} if row["month"] == 8 else row for row in season(8)
    ]
    with pytest.raises(GateFailure) as exc_info:
        train_models(
            CleanTable.write(make_click_log_df(spark, clicks), output / "clean"),
            output / "trained",
            FAST_EXPERIMENT,
        )
    assert exc_info.value.rules == ["splits_have_all_classes_and_rows"]
    written_files = {path.name for path in read_folder_contents(output / "trained")}
    assert (
        "leakage_audit.json" in written_files and "experiment.json" not in written_files
    )


def test_ranking_is_independent_of_test_split(spark, output):
    clicks = season(15)
    modified_clicks = [row for row in clicks if row["month"] != 8] + [
        row for row in season(15, seed=2) if row["month"] == 8
    ]
    first, second = (
        train_models(
            CleanTable.write(make_click_log_df(spark, rows), output / f"clean {index}"),
            output / "trained",
            FAST_EXPERIMENT,
        )
        for index, rows in enumerate((clicks, modified_clicks))
    )
    assert all((first / name).size_bytes() for name in TRAINING_OUTPUTS)
    assert rows_of((first / "ranking").read_table()) == rows_of(
        (second / "ranking").read_table()
    )
    assert (first / "metrics.json").read_json()["test"] != (
        second / "metrics.json"
    ).read_json()["test"]


def test_sweep_requires_all_three_model_families(spark, output):
    with pytest.raises(GateFailure, match="random_forest"):
        write_sweep(
            build_features(make_click_log_df(spark, season(3))),
            output,
            Experiment(forest_depths=()),
        )


def test_run_resumes_after_failure_and_is_immutable_once_manifest_is_written(
    lines, codebook, output, monkeypatch
):
    def simulate_cluster_failure(clean_table, folder, *args):
        (folder / "features").write_table(clean_table.read())
        raise ConnectionError("stopped halfway through training")

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(full_run, "write_training", simulate_cluster_failure)
        full_run.run_full_pipeline(
            Run(output, "spring"), lines, codebook, experiment=FAST_EXPERIMENT
        )
    assert not (output / "spring" / MANIFEST_FILE).exists()
    assert [report["failed_step"] for report in failure_reports(output / "spring")] == [
        "train"
    ]

    manifest = full_run.run_full_pipeline(
        Run(output, "spring"), lines, codebook, experiment=FAST_EXPERIMENT
    )
    assert list(manifest["stages"]) == list(full_run.STAGES[:-1])
    assert all(
        len(VersionStore(output / "spring" / stage).published()) == 1
        for stage in ("prepare", "describe", "train")
    )
    assert all(
        len(entry["sha256"]) == 64 and entry["size_bytes"] > 0
        for entry in manifest["outputs"].values()
    )
    assert verify_run(output / "spring", output / "reports").passed

    contents_before = read_folder_contents(output / "spring")
    with pytest.raises(RunAlreadyCompletedError):
        Run(output, "spring")
    assert read_folder_contents(
        output / "spring"
    ) == contents_before and read_folder_contents(output / "_refused")


def test_tampered_model_and_metrics_fail_quality_gate_and_block_manifest(
    lines, codebook, output, monkeypatch
):
    write_training = full_run.write_training

    def train_and_tamper(clean_table, folder, *args):
        record = write_training(clean_table, folder, *args)
        (folder / "model" / "parameters" / "extra.json").write_json({})
        Path(folder.path, "metrics.json").write_text('{"test": {"macro_f1": 0.999}}')
        return record

    monkeypatch.setattr(full_run, "write_training", train_and_tamper)
    with pytest.raises(GateFailure):
        full_run.run_full_pipeline(
            Run(output, "spring"), lines, codebook, experiment=FAST_EXPERIMENT
        )
    (report,) = failure_reports(output / "spring")
    assert report["validation_rules"] == [
        "metrics_hash_mismatch",
        "model_artifact_untrusted",
    ]
    assert not (output / "spring" / MANIFEST_FILE).exists()


def test_input_hash_mismatch_fails_before_any_stage_runs(lines, codebook, output):
    run = Run(output, "spring")
    with pytest.raises(GateFailure) as exc_info:
        full_run.run_full_pipeline(run, lines, codebook, pinned_input_sha256="0" * 64)
    assert exc_info.value.rules == ["input_hash"] and run.stages == {}


def test_resumed_run_recomputes_stage_if_input_changed(spark, lines, output):
    full_run.run_feature_pipeline(Run(output, "spring"), lines, clean_only=True)
    resumed_run = Run(output, "spring")
    full_run.run_feature_pipeline(
        resumed_run,
        table(spark, "export_lines", make_export_lines("new.csv", [click()])),
        clean_only=True,
    )
    assert resumed_run.stages["clean"]["row_count"] == 1


@pytest.mark.parametrize("run_id", ["", "..", "a/b", "_refused"])
def test_rejects_run_id_that_resolves_to_another_folder(output, run_id):
    with pytest.raises(ValueError):
        Run(output, run_id)
