"""Resumable corpus pipelines. Each stage is checkpointed, so an interruption loses one stage, not days of work."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from clicktrail.operators.integrity import TableFingerprint
from clicktrail.plans.runs import Run
from clicktrail.sources.storage import Location

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

_TABLE = "documents"


def run_pipeline(
    run: Run,
    stages: Sequence[tuple[str, Stage]],
    docs: DataFrame,
    data_dir: str,
    inputs: Mapping[str, TableFingerprint],
) -> DataFrame:
    """Publish each stage's output as `<stage>/<version>/documents`, write a manifest, and return the final table.

    `inputs` holds the fingerprint of every table the stages read. On restart, a published stage is reused only if
    those fingerprints are unchanged and it was built from the current version of its upstream stage. A stage's
    intermediate tables are deleted when it finishes.
    """
    input_hashes = {name: fingerprint.sha256 for name, fingerprint in inputs.items()}
    upstream_version = None
    for name, stage in stages:
        folder = run.stage(
            name,
            partial(_write_stage, stage, docs, data_dir),
            made_from=[input_hashes, upstream_version],
        )
        docs = (folder / _TABLE).read_table()
        upstream_version = folder.name
    run.finish(
        input_sha256=input_hashes,
        input_rows={
            name: fingerprint.row_count for name, fingerprint in inputs.items()
        },
    )
    return docs


def _write_stage(
    stage: Stage, docs: DataFrame, data_dir: str, folder: Location
) -> dict[str, int]:
    return {
        "row_count": (folder / _TABLE)
        .write_table(stage(folder.spark, docs, data_dir))
        .count()
    }
