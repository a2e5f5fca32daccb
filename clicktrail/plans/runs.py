"""Job and run lifecycle: publish outputs and a manifest on success, or write a failure report on error."""

from __future__ import annotations

import hashlib
import json
import re
import time
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from clicktrail.errors import GateFailure
from clicktrail.functions.literals import sql_literal_list
from clicktrail.operators.integrity import TableFingerprint, portable_digest_sql
from clicktrail.sources.files import folder_inventory
from clicktrail.sources.storage import Location, VersionStore, short_lived_scratch

MANIFEST_FILE = "manifest.json"

_STAGE_METADATA_FILE = "stage.json"
_FILE_LISTS_DIR = "files"
_FAILURES_DIR = "failures"


class RunAlreadyCompletedError(GateFailure):
    """Raised when the run id belongs to a completed run."""


def _utc_now() -> datetime:
    return datetime.now(UTC)


def _write_report(folder: Location, report: dict[str, Any]) -> None:
    (folder / f"{_utc_now():%Y%m%dT%H%M%SZ}-{uuid.uuid4().hex[:8]}.json").write_json(
        report
    )


@contextmanager
def reporting_failures(folder: Location, step: str) -> Iterator[None]:
    """Write a report to `folder/failures` if the block raises, then re-raise the error."""
    try:
        yield
    except GateFailure as failure:
        _write_report(folder / _FAILURES_DIR, failure.report())
        raise
    except Exception as error:
        failure = GateFailure(
            step,
            ["unexpected_error"],
            f"{type(error).__name__}: {error}",
            "Fix the cause and start again.",
        )
        _write_report(folder / _FAILURES_DIR, failure.report())
        raise


@contextmanager
def job_output(output: Location, step: str) -> Iterator[Location]:
    """Yield the output folder for one job execution. It is published as the latest version only if the job succeeds."""
    with reporting_failures(output, step), short_lived_scratch(), VersionStore(
        output
    ).publishing() as folder:
        yield folder


def get_latest_output(output: Location) -> Location:
    """Return the latest published version under a job's output folder, or the folder itself if there is none."""
    return VersionStore(output).latest() or output


def require_outputs(step: str, folder: Location, names: Iterable[str]) -> None:
    """Raise if any of the named files or folders is missing or empty."""
    missing_or_empty = {
        name: "artifact_empty" if (folder / name).exists() else "artifact_missing"
        for name in names
        if not (folder / name).size_bytes()
    }
    if missing_or_empty:
        raise GateFailure(
            step,
            missing_or_empty.values(),
            f"{sorted(missing_or_empty)} missing or empty in {folder.path}",
            "Run the step that writes them again.",
        )


class Run:
    """A pipeline run that groups stage outputs under one id. It can be resumed only until its manifest is written."""

    def __init__(self, output: Location, run_id: str):
        if not re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9._-]*", run_id):
            raise ValueError(
                f"a run id is made of letters, digits, '.', '_' and '-', not {run_id!r}"
            )
        self.run_id = run_id
        self.folder = output / run_id
        self.started_at = _utc_now()
        self.stages: dict[str, dict[str, Any]] = {}
        if (self.folder / MANIFEST_FILE).exists():
            error = RunAlreadyCompletedError(
                "prepare",
                ["run_id_reuse"],
                f"run {run_id} is already complete",
                "Use a new run id.",
            )
            _write_report(output / "_refused" / run_id, error.report())
            raise error

    def stage(
        self, name: str, stage_fn: Callable[[Location], dict[str, Any]], made_from: Any
    ) -> Location:
        """Run `stage_fn`, record its result and return its output folder. Reuse the latest output if inputs match."""
        inputs_hash = hashlib.sha256(
            json.dumps(made_from, sort_keys=True).encode()
        ).hexdigest()
        versions = VersionStore(self.folder / name)
        folder = versions.latest()
        if (
            folder is None
            or (folder / _STAGE_METADATA_FILE).read_json()["made_from"] != inputs_hash
        ):
            with versions.publishing() as folder:
                metadata = self._timed(name, lambda: stage_fn(folder))
                (folder / _STAGE_METADATA_FILE).write_json(
                    {
                        **metadata,
                        "made_from": inputs_hash,
                        "folder": f"{name}/{folder.name}",
                    }
                )
        self.stages[name] = (folder / _STAGE_METADATA_FILE).read_json()
        return folder

    def gate(self, name: str, check_fn: Callable[[], dict[str, Any]]) -> None:
        """Run a quality check on stored outputs. Unlike a stage, a gate is rerun on every attempt."""
        self.stages[name] = self._timed(name, check_fn)

    def _timed(self, name: str, action: Callable[[], dict[str, Any]]) -> dict[str, Any]:
        started_at = _utc_now()
        timer_start = time.perf_counter()
        with reporting_failures(self.folder, name), short_lived_scratch():
            return {
                **action(),
                "started_at": started_at.isoformat(),
                "seconds": round(time.perf_counter() - timer_start, 3),
            }

    def finish(self, **summary: Any) -> dict[str, Any]:
        """Write the file inventory to the `files` table, then the manifest with a hash and size for each output."""
        with reporting_failures(self.folder, "manifest"):
            with VersionStore(
                self.folder / _FILE_LISTS_DIR
            ).publishing() as inventory_folder:
                inventory = build_output_inventory(self.folder)
                fingerprint = TableFingerprint.of_written(
                    inventory, (inventory_folder / "table").write_table
                )
            files = (inventory_folder / "table").read_as(inventory.schema)
            hash_columns = ("file_path", "sha256")
            stage_folders_sql = sql_literal_list(
                stage["folder"] for stage in self.stages.values() if "folder" in stage
            )
            stage_files = files.where(
                f"substring_index(file_path, '/', 2) IN ({stage_folders_sql})"
            )
            output_stats = stage_files.groupBy(
                expr("substring_index(file_path, '/', 3)")
            ).agg(
                expr("count(*)"),
                expr(f"sum({portable_digest_sql(files, hash_columns)})"),
                expr("sum(size_bytes)"),
            )
            manifest = {
                "run_id": self.run_id,
                "status": "success",
                "started_at": self.started_at.isoformat(),
                **summary,
                "stages": self.stages,
                "file_list": {
                    "path": f"{_FILE_LISTS_DIR}/{inventory_folder.name}/table",
                    "sha256": fingerprint.sha256,
                },
                "outputs": {
                    path: {
                        "sha256": TableFingerprint(
                            hash_columns, count, str(digest)
                        ).sha256,
                        "size_bytes": size,
                        "files": count,
                    }
                    for path, count, digest, size in sorted(output_stats.collect())
                },
                "ended_at": _utc_now().isoformat(),
            }
            (self.folder / MANIFEST_FILE).write_json(manifest)
        return manifest


def build_output_inventory(run_folder: Location, tolerant: bool = False) -> DataFrame:
    """List a run's files, including those from interrupted attempts, except its manifest, file lists and reports."""
    excluded_paths_sql = sql_literal_list(
        [MANIFEST_FILE, _FILE_LISTS_DIR, _FAILURES_DIR]
    )
    return folder_inventory(run_folder, tolerant).where(
        f"substring_index(file_path, '/', 1) NOT IN ({excluded_paths_sql})"
    )
