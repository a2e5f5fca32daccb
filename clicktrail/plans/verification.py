"""File integrity checks: verify a run against its manifest, or any folder against its previous inventory."""

from __future__ import annotations

from dataclasses import asdict, dataclass

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame

from clicktrail.errors import GateFailure
from clicktrail.operators.counting import create_literal_df
from clicktrail.operators.integrity import TableFingerprint
from clicktrail.operators.tree_hashes import find_changed_ranges, compute_tree_hashes
from clicktrail.plans.runs import MANIFEST_FILE, job_output, build_output_inventory
from clicktrail.sources.byte_ranges import RANGE_BYTES
from clicktrail.sources.files import range_inventory
from clicktrail.sources.storage import Location, VersionStore, materialize

_FAULT_SCHEMA = "file_path string, rule string, observed string, expected string"

# Maps each file status to its counter in `RunVerificationResult`.
_COUNTER_BY_STATUS = {
    "ok": "ok_files",
    "artifact_missing": "missing_files",
    "artifact_empty": "empty_files",
    "artifact_altered": "altered_files",
    "unlisted": "unlisted_files",
}


@dataclass(frozen=True)
class RunVerificationResult:
    """The result of verifying a run. File counts require a valid manifest; row counts are set only if the run passes."""

    passed: bool
    rules: tuple[str, ...]
    listed_files: int | None = None
    ok_files: int | None = None
    missing_files: int | None = None
    empty_files: int | None = None
    altered_files: int | None = None
    unlisted_files: int | None = None
    clean_rows: int | None = None
    feature_rows: int | None = None


def compare_inventories(expected_df: DataFrame, actual_df: DataFrame) -> DataFrame:
    """Return the first matching `rule` for each file in either inventory, with its observed and expected state."""

    def describe_file_sql(alias: str) -> str:
        digest_sql = f"coalesce(', SHA-256 ' || {alias}.sha256, if({alias}.size_bytes > 0, ', unreadable', ''))"
        return f"coalesce({alias}.size_bytes || ' bytes' || {digest_sql}, 'no file')"

    rule_sql = """
        CASE WHEN was.size_bytes IS NULL THEN 'unlisted'
             WHEN now.size_bytes IS NULL THEN 'artifact_missing'
             WHEN now.size_bytes = 0 AND was.size_bytes > 0 THEN 'artifact_empty'
             WHEN now.size_bytes = was.size_bytes AND now.sha256 <=> was.sha256 THEN 'ok'
             ELSE 'artifact_altered'
        END"""
    joined_df = expected_df.alias("was").join(
        actual_df.alias("now"), "file_path", "full"
    )
    return joined_df.selectExpr(
        "file_path",
        f"{rule_sql} AS rule",
        f"{describe_file_sql('now')} AS observed",
        f"{describe_file_sql('was')} AS expected",
    )


def inspect_run(run: Location, output: Location) -> RunVerificationResult:
    """Hash every file of a run, and write all `faults` and `verdict.json` to a new version in `output`.

    The run is only read, and may have been copied or moved since it was made.
    """
    _require_output_outside_folder(output, run)
    with job_output(output, "verify") as report_dir:
        try:
            manifest, expected_df = _read_manifest(run)
        except GateFailure as exc:
            violation = (
                MANIFEST_FILE,
                exc.rules[0],
                exc.problem,
                "the manifest and file list of a completed run",
            )
            violations_df, result = create_literal_df(
                run.spark, [violation], _FAULT_SCHEMA
            ), RunVerificationResult(False, tuple(exc.rules))
        else:
            comparison_df = materialize(
                compare_inventories(
                    expected_df, build_output_inventory(run, tolerant=True)
                )
            )
            rule_counts = dict(comparison_df.groupBy("rule").count().collect())
            counts = {
                name: rule_counts.get(rule, 0)
                for rule, name in _COUNTER_BY_STATUS.items()
            }
            failed_rules = tuple(sorted(rule_counts.keys() - {"ok"}))
            if not failed_rules:
                counts["clean_rows"] = _rows(run, manifest, "clean")
                counts["feature_rows"] = _rows(run, manifest, "features")
            violations_df = comparison_df.where("rule != 'ok'")
            result = RunVerificationResult(
                not failed_rules,
                failed_rules,
                sum(rule_counts.values()) - counts["unlisted_files"],
                **counts,
            )
        violations_df.write.json((report_dir / "faults").path)
        (report_dir / "verdict.json").write_json({"run": run.path, **asdict(result)})
    return result


def verify_run(run: Location, output: Location) -> RunVerificationResult:
    """Call `inspect_run` and raise `GateFailure` if the run fails verification."""
    result = inspect_run(run, output)
    if not result.passed:
        remedy = f"Restore the files that the latest report in {output.path} names, or make a new run."
        raise GateFailure(
            "verify",
            result.rules,
            f"{run.path} is not as its manifest recorded it",
            remedy,
        )
    return result


def write_inventory(
    folder: Location, output: Location, range_bytes: int = RANGE_BYTES
) -> Location:
    """Hash a folder of arbitrarily large files, write the results to a new version in `output`, and return it.

    The version contains `ranges` (byte range hashes), `files` (tree hashes) and `changes` (ranges that differ from the
    previous inventory in `output`). Later inventories reuse the first one's range size so that they stay comparable.
    """
    _require_output_outside_folder(output, folder)
    previous_version = VersionStore(output).latest()
    range_bytes = (
        (previous_version / "inventory.json").read_json()["range_bytes"]
        if previous_version
        else range_bytes
    )
    with job_output(output, "inventory") as report_dir:
        ranges_df = (report_dir / "ranges").write_table(
            range_inventory(folder, tolerant=True, range_bytes=range_bytes)
        )
        (report_dir / "files").write_table(compute_tree_hashes(ranges_df))
        previous_df = (
            (previous_version / "ranges").read_as(ranges_df.schema)
            if previous_version
            else ranges_df.limit(0)
        )
        (report_dir / "changes").write_table(
            find_changed_ranges(previous_df, ranges_df)
        )
        (report_dir / "inventory.json").write_json(
            {"folder": folder.path, "range_bytes": range_bytes}
        )
        return report_dir


def _require_output_outside_folder(output: Location, folder: Location) -> None:
    if f"{output.qualified()}/".startswith(f"{folder.qualified()}/"):
        raise ValueError(f"the report on {folder.path} must lie outside that folder")


def _read_manifest(run: Location) -> tuple[dict, DataFrame]:
    if not (run / MANIFEST_FILE).exists():
        raise GateFailure("verify", ["manifest_missing"], "no file", "Finish the run.")
    try:
        manifest = (run / MANIFEST_FILE).read_json()
        file_list_df = (run / manifest["file_list"]["path"]).read_table()
        is_valid = (
            TableFingerprint.of(file_list_df).sha256 == manifest["file_list"]["sha256"]
        )
    except (Py4JJavaError, PySparkException, ValueError, LookupError, TypeError):
        is_valid = False
    if not is_valid:
        raise GateFailure(
            "verify",
            ["manifest_altered"],
            "unreadable, or with another file list",
            "Restore it.",
        )
    return manifest, file_list_df


def _rows(run: Location, manifest: dict, table_name: str) -> int | None:
    path = next(
        (path for path in manifest["outputs"] if path.endswith(f"/{table_name}")), None
    )
    return path and (run / path).read_table().count()
