"""Tests for verifying completed runs and trained models against their manifests and metadata. All corruption is simulated."""

import json
import shutil
from pathlib import Path
from unittest import mock

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from clicktrail.errors import GateFailure
from clicktrail.models.forest import ForestSettings
from clicktrail.models.sweep import Experiment
from clicktrail.operators.features import PREDICTORS
from clicktrail.operators.integrity import TableFingerprint
from clicktrail.plans.clean_table import CleanTable
from clicktrail.plans.full_run import run_full_pipeline
from clicktrail.plans.provenance import publish_model, find_metadata_issues
from clicktrail.plans.runs import MANIFEST_FILE, Run, get_latest_output
from clicktrail.plans.verification import RunVerificationResult, inspect_run, verify_run
from clicktrail.sources.files import folder_inventory
from clicktrail.sources.storage import Location
from tests.comparison import rows_of
from tests.samples import make_export_lines, season, table

CLICKS = season(15)


@pytest.fixture(scope="module")
def completed(spark, codebook, tmp_path_factory) -> str:
    run = Run(Location(spark, str(tmp_path_factory.mktemp("runs"))), "spring")
    small_experiment = Experiment(
        c_values=(0.5,), forest_depths=(3,), forest=ForestSettings(trees=10)
    )
    run_full_pipeline(
        run,
        table(spark, "export_lines", make_export_lines("a.csv", CLICKS)),
        codebook,
        experiment=small_experiment,
    )
    return run.folder.path


@pytest.fixture
def copy(spark, completed, tmp_path) -> Location:
    return Location(spark, str(shutil.copytree(completed, tmp_path / "moved run")))


def find_first_file(folder: Location, pattern: str) -> Path:
    return min(Path(folder.path).glob(pattern))


def tamper_with_file(path: Path, old: str, new: str) -> None:
    """Edit a file and delete its `.crc` sidecar so that Hadoop's checksum verification does not detect the change."""
    path.write_text(path.read_text().replace(old, new, 1))
    path.with_name(f".{path.name}.crc").unlink()


def test_relocated_run_passes_verification_with_all_files_listed(copy, output):
    markers = ("_SUCCESS", "_PUBLISHED")
    files = [
        path
        for path in Path(copy.path).glob("[pdt]*/**/[!.]*")
        if path.is_file() and path.name not in markers
    ]
    transition_count = sum(click["click_order"] > 1 for click in CLICKS)
    assert verify_run(copy, output) == RunVerificationResult(
        True, (), len(files), len(files), 0, 0, 0, 0, len(CLICKS), transition_count
    )


def test_distinguishes_missing_empty_altered_and_unlisted_files(spark, copy, output):
    missing_file = find_first_file(copy, "describe/*/clean/part-*")
    empty_file = find_first_file(copy, "train/*/features/*/part-*")
    corrupt_file = find_first_file(copy, "train/*/metrics.json")
    schema_file = find_first_file(copy, "train/*/features/_schema.json")
    unlisted_file = corrupt_file.with_name("_extra")
    missing_file.unlink()
    empty_file.write_bytes(b"")
    corrupt_file.write_bytes(corrupt_file.read_bytes()[:-1] + b" ")
    tamper_with_file(schema_file, '"price"', '"prize"')
    unlisted_file.write_text("more")

    with pytest.raises(GateFailure):
        verify_run(copy, output)
    report_dir = get_latest_output(output)
    issues_by_path = {
        Path(copy.path, row.file_path): row
        for row in spark.read.json((report_dir / "faults").path).collect()
    }
    assert {path: issue.rule for path, issue in issues_by_path.items()} == {
        missing_file: "artifact_missing",
        empty_file: "artifact_empty",
        corrupt_file: "artifact_altered",
        schema_file: "artifact_altered",
        unlisted_file: "unlisted",
    }
    assert "unreadable" in issues_by_path[corrupt_file].observed and all(
        row.observed != row.expected for row in issues_by_path.values()
    )
    assert (report_dir / "verdict.json").read_json()[
        "clean_rows"
    ] is None and not missing_file.exists()


@pytest.mark.parametrize(
    ("pattern", "rule"),
    [(MANIFEST_FILE, "manifest_missing"), ("files/*/table/part-*", "manifest_altered")],
)
def test_missing_or_altered_manifest_fails_without_counts(copy, output, pattern, rule):
    find_first_file(copy, pattern).unlink()
    assert inspect_run(copy, output) == RunVerificationResult(False, (rule,))


def test_rejects_report_location_inside_run_dir(copy):
    with pytest.raises(ValueError):
        inspect_run(copy, copy / "reports")


def test_unreadable_file_fails_inventory_unless_tolerant(output):
    for name in ("sound", "corrupt", "_folder/.hidden"):
        (output / name).write_bytes(b"12345")
    (output / "empty").write_bytes(b"")
    Path(output.path, "corrupt").write_bytes(b"54321")
    with pytest.raises((Py4JJavaError, PySparkException)):
        folder_inventory(output).collect()
    assert rows_of(
        folder_inventory(output, tolerant=True).selectExpr(
            "file_path", "size_bytes", "sha256 IS NULL"
        )
    ) == [
        ("_folder/.hidden", 5, False),
        ("corrupt", 5, True),
        ("empty", 0, True),
        ("sound", 5, False),
    ]


def test_model_matching_its_metadata_is_published(copy):
    train_dir = get_latest_output(copy / "train")
    assert (
        publish_model(train_dir, CleanTable(get_latest_output(copy / "describe")))[
            "status"
        ]
        == "success"
    )
    metadata = (train_dir / "model/metadata.json").read_json()
    assert metadata["seed"] == 42 and metadata["input_types"] == dict.fromkeys(
        PREDICTORS, "bigint"
    )
    assert (
        metadata["class_labels"]["1"] == "coats"
        and metadata["class_labels"]["3"] == "3"
    )


def test_all_metadata_mismatches_are_reported_and_block_publishing(copy):
    train_dir = get_latest_output(copy / "train")
    tamper_with_file(
        find_first_file(train_dir, "metrics.json"),
        '"macro_f1": 0.',
        '"macro_f1": 0.999',
    )
    tamper_with_file(
        find_first_file(train_dir, "model/metadata.json"),
        '"round_trip_validated": true',
        '"round_trip_validated": false',
    )
    find_first_file(train_dir, "features/split=train/part-*").unlink()
    find_first_file(copy, "describe/*/clean/part-*").write_bytes(b"no longer Parquet")
    with pytest.raises(GateFailure):
        publish_model(train_dir, CleanTable(get_latest_output(copy / "describe")))

    issues = json.loads(find_first_file(train_dir, "failures/*.json").read_text())[
        "issues"
    ]
    assert [issue["rule"] for issue in issues] == [
        "metrics_hash_mismatch",
        "features_hash_mismatch",
        "training_data_hash_mismatch",
        "round_trip_not_validated",
    ]
    assert (
        all(issue["observed"] != issue["expected"] for issue in issues)
        and not (train_dir / MANIFEST_FILE).exists()
    )


def test_unchanged_tables_are_verified_by_file_hashes_instead_of_row_hashes(copy):
    with mock.patch.object(
        TableFingerprint, "of", wraps=TableFingerprint.of
    ) as fingerprint_spy:
        assert (
            find_metadata_issues(
                get_latest_output(copy / "train"),
                CleanTable(get_latest_output(copy / "describe")),
            )
            == []
        )
    assert [call.args[0].columns for call in fingerprint_spy.call_args_list] == [
        ["file_path", "size_bytes", "sha256"]
    ] * 2


@pytest.mark.parametrize(
    ("surcharge", "rules"), [(0, []), (1, ["training_data_hash_mismatch"])]
)
def test_rewritten_clean_table_is_verified_by_row_hashes(
    copy, output, surcharge, rules
):
    clean_table = CleanTable(get_latest_output(copy / "describe"))
    clicks = clean_table.read()
    (output / "clean").write_table(
        clicks.withColumn("price", clicks.price + surcharge).coalesce(1)
    )
    (output / "pins.json").write_bytes((clean_table.folder / "pins.json").read_bytes())
    assert [
        issue["rule"]
        for issue in find_metadata_issues(
            get_latest_output(copy / "train"), CleanTable(output)
        )
    ] == rules


def test_metadata_with_only_row_hashes_passes_verification(copy):
    train_dir = get_latest_output(copy / "train")
    metadata_path = find_first_file(train_dir, "model/metadata.json")
    metadata = {
        **json.loads(metadata_path.read_text()),
        "features_sha256": TableFingerprint.of(
            (train_dir / "features").read_table()
        ).sha256,
    }
    del metadata["data_files_sha256"]
    tamper_with_file(metadata_path, metadata_path.read_text(), json.dumps(metadata))
    assert (
        find_metadata_issues(
            train_dir, CleanTable(get_latest_output(copy / "describe"))
        )
        == []
    )
