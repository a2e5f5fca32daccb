"""Run a clicktrail job. Exit status: 0 on success, 1 if a check fails, 2 if an input is missing or unknown."""

from __future__ import annotations

import argparse
import csv
import json
import sys
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from clicktrail.contract import CANONICAL_SORT_COLUMNS, SHOP_CONTRACT, Contract
from clicktrail.errors import GateFailure, UnknownSummary
from clicktrail.operators.counting import create_literal_df
from clicktrail.plans import (
    chains,
    description,
    full_run,
    intake,
    provenance,
    scoring,
    training,
    updates,
    verification,
)
from clicktrail.plans.clean_table import CleanTable
from clicktrail.plans.graded_intake import grade_exports
from clicktrail.plans.growing_description import IncrementalDescriptiveStats
from clicktrail.plans.runs import Run, job_output, get_latest_output
from clicktrail.plans.summaries import SUMMARY_NAMES, read_summary
from clicktrail.session import build_session
from clicktrail.severities import ALL_FATAL, Severities
from clicktrail.sources.csv_tables import export_sorted_csv
from clicktrail.sources.exports import read_export_files
from clicktrail.sources.storage import Location
from clicktrail.sources.tables import SCHEMAS
from clicktrail.streaming.arrivals import read_path_stream, read_parquet_stream
from clicktrail.streaming.intake import ClickIngest, ExportIngest, QualityMonitor
from clicktrail.streaming.scoring import RequestScoring
from clicktrail.streaming.sessions import (
    SessionFeatures,
    SessionProgress,
    TransitionCounts,
)

SUCCESS, CHECK_FAILED, INPUT_MISSING = 0, 1, 2

_STREAMING_JOBS = {
    "ingest": ClickIngest,
    "quality": QualityMonitor,
    "progress": SessionProgress,
    "transitions": TransitionCounts,
    "features": SessionFeatures,
}

_ARGUMENTS = {
    "exports": {"help": "folder of semicolon-separated export files"},
    "log": {"help": "Parquet table of received clicks"},
    "clean": {"help": "output folder of a job that wrote a clean table"},
    "resent": {"help": "Parquet table of resent sessions"},
    "model": {
        "help": "folder of a saved model, or output folder of the job that trained it"
    },
    "requests": {"help": "Parquet table of scoring requests"},
    "run": {"help": "folder of a completed run"},
    "trained": {"help": "output folder of the job that trained a model"},
    "chain": {
        "help": "folder of a saved chain, such as chains/random_forest in the output of fit-chains"
    },
    "described": {
        "help": "folder of a run, or output folder of a job, that stored a description"
    },
    "name": {"help": f"one of {', '.join(SUMMARY_NAMES)}"},
    "folder": {"help": "folder of any files"},
    "job": {"choices": _STREAMING_JOBS},
    "output": {"help": "folder for the outputs; nothing in it is overwritten"},
    "--run-id": {"required": True},
    "--codebook": {"help": "Parquet table of display labels"},
    "--severities": {
        "help": 'JSON file such as {"pattern": {"*": "info"}, "range": {"price": "warning"}}'
    },
    "--pin-input": {
        "metavar": "SHA256",
        "help": "refuse any input but that with this hash from a manifest",
    },
    "--clean-only": {
        "action": "store_true",
        "help": "stop after the clean table; start again to finish",
    },
    "--interval": {"help": "keep running, with a batch this often, such as '1 minute'"},
}


@dataclass(frozen=True)
class Invocation:
    """Parsed command arguments, with helpers to resolve the inputs and outputs they refer to."""

    spark: SparkSession
    args: argparse.Namespace

    def existing(self, path: str) -> Location:
        location = Location(self.spark, path)
        if not location.exists():
            raise FileNotFoundError(path)
        return location

    def table(self, path: str, schema_name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[schema_name]).parquet(
            self.existing(path).path
        )

    def lines(self) -> DataFrame:
        lines_df = read_export_files(
            self.spark, [self.existing(self.args.exports).path]
        )
        if lines_df.isEmpty():
            raise FileNotFoundError(f"any file in {self.args.exports}")
        return lines_df

    def codebook(self) -> DataFrame:
        if self.args.codebook:
            return self.table(self.args.codebook, "codebook")
        return create_literal_df(self.spark, [], SCHEMAS["codebook"])

    def clean_table(self) -> CleanTable:
        return CleanTable(get_latest_output(self.existing(self.args.clean)))

    def checked_clicks(self, step: str) -> DataFrame:
        clean_table = self.clean_table()
        clean_table.require(step, self.contract, all_months=False)
        return clean_table.read()

    def model_folder(self) -> Location:
        folder = get_latest_output(self.existing(self.args.model))
        return folder / "model" if (folder / "model").exists() else folder

    @property
    def output(self) -> Location:
        return Location(self.spark, self.args.output)

    @property
    def contract(self) -> Contract:
        path = self.args.contract
        return (
            Contract.from_dict(self.existing(path).read_json())
            if path
            else SHOP_CONTRACT
        )


def validate(call: Invocation) -> None:
    """Validate each export file against the contract and report every issue."""
    issues_df = intake.validate_exports(call.lines(), call.output, call.contract).where(
        "rule != 'pass'"
    )
    rejected_count, failed_rules = issues_df.selectExpr(
        "count(DISTINCT file_name)", "collect_set(rule)"
    ).collect()[0]
    if rejected_count:
        raise GateFailure(
            "validate",
            failed_rules,
            f"{rejected_count} files have issues",
            f"See {get_latest_output(call.output).path}.",
        )


def grade(call: Invocation) -> None:
    """Classify each export file's issues as fatal, warning or info, and load the files with no fatal issues."""
    path = call.args.severities
    severities = Severities(call.existing(path).read_json()) if path else ALL_FATAL
    if (
        rejected_count := grade_exports(
            call.lines(), call.output, severities, call.contract
        )
        .where("fatal_count > 0")
        .count()
    ):
        folder = get_latest_output(call.output)
        (failed_rules,) = (
            (folder / "issues")
            .read_table()
            .where("severity = 'fatal'")
            .selectExpr("collect_set(rule)")
            .first()
        )
        raise GateFailure(
            "validate",
            failed_rules,
            f"{rejected_count} files have fatal issues",
            f"See {folder.path}.",
        )


def clean(call: Invocation) -> None:
    """Build a clean table from export files, rejecting any file that violates the contract."""
    intake.clean_exports(call.lines(), call.output, call.contract)


def quarantine(call: Invocation) -> None:
    """Build a clean table from a click log, quarantining invalid sessions."""
    intake.clean_log_with_quarantine(
        call.table(call.args.log, "click_log"), call.output, call.contract
    )


def accept(call: Invocation) -> None:
    """Build a clean table from a click log, rejecting the entire log on any issue."""
    intake.ingest_log_strict(
        call.table(call.args.log, "click_log"), call.output, call.contract
    )


def describe(call: Invocation) -> None:
    """Clean export files and write their profile, metrics and summaries."""
    description.describe_exports(
        call.lines(), call.codebook(), call.output, call.args.run_id, call.contract
    )


def describe_more(call: Invocation) -> None:
    """Incrementally update stored descriptive statistics and summaries with new export files."""
    IncrementalDescriptiveStats(call.output, call.contract).load(
        call.lines(), call.codebook()
    )


def summary(call: Invocation) -> None:
    """Print one stored summary as CSV."""
    folder = call.existing(call.args.described)
    stage_folder = folder / "describe"
    summary_df = read_summary(
        get_latest_output(stage_folder if stage_folder.exists() else folder),
        call.args.name,
    )
    csv.writer(sys.stdout, lineterminator="\n").writerows(
        [summary_df.columns, *sorted(summary_df.collect())]
    )


def features(call: Invocation) -> None:
    """Clean export files and build their feature table in a resumable run."""
    full_run.run_feature_pipeline(
        Run(call.output, call.args.run_id),
        call.lines(),
        call.contract,
        call.args.clean_only,
    )


def train(call: Invocation) -> None:
    """Build and audit features, compare three model families, and test and save the best model."""
    training.train_models(
        call.clean_table(),
        call.output,
        contract=call.contract,
        codebook=call.codebook(),
    )


def fit_chains(call: Invocation) -> None:
    """Fit and save one ML pipeline per model family, from clean clicks to predictions."""
    chains.fit_pipelines(call.clean_table(), call.output, contract=call.contract)


def score_clicks(call: Invocation) -> None:
    """Predict the next category for every click in a clean table, using a verified ML pipeline."""
    chains.score_clicks(call.existing(call.args.chain), call.clean_table(), call.output)


def run(call: Invocation) -> None:
    """Validate, describe and train in a single run with quality gates, then write a manifest."""
    pipeline_run = Run(call.output, call.args.run_id)
    full_run.run_full_pipeline(
        pipeline_run,
        call.lines(),
        call.codebook(),
        call.args.pin_input,
        contract=call.contract,
    )


def verify(call: Invocation) -> None:
    """Verify the files of a completed run against its manifest and report every mismatch."""
    verification.verify_run(call.existing(call.args.run), call.output)


def inventory(call: Invocation) -> None:
    """Hash a folder's files by byte range and list the ranges that have changed since its last inventory."""
    verification.write_inventory(call.existing(call.args.folder), call.output)


def publish(call: Invocation) -> None:
    """Publish a trained model if its metrics, feature table and clean table still match its provenance record."""
    provenance.publish_model(
        get_latest_output(call.existing(call.args.trained)), call.clean_table()
    )


def score(call: Invocation) -> None:
    """Score requests with a verified model. With a codebook, rank and label all categories."""
    requests_df = call.table(call.args.requests, "scoring_requests")
    codebook_df = call.codebook() if call.args.codebook else None
    scoring.score_requests(
        call.model_folder(), requests_df, call.output, codebook_df, call.contract
    )


def export(call: Invocation) -> None:
    """Write a clean table as reproducible CSV in canonical order."""
    clicks_df = call.checked_clicks("export")
    with job_output(call.output, "export") as folder:
        export_sorted_csv(clicks_df, folder, CANONICAL_SORT_COLUMNS)


def resend(call: Invocation) -> None:
    """Merge resent sessions into a table initialized from the clean table."""
    corrected_table = updates.CorrectedClicks(call.output, call.contract)
    if not corrected_table.is_started():
        corrected_table.initialize(call.checked_clicks("resend"))
    corrected_table.apply(call.table(call.args.resent, "resent_clicks"))


def refresh(call: Invocation) -> None:
    """Incrementally update a stored feature table with the new or changed months of a click log."""
    updates.IncrementalFeatureTable(call.output, call.contract).apply_by_month(
        call.table(call.args.log, "click_log")
    )


def stream_clicks(call: Invocation) -> None:
    """Run a streaming job over the Parquet files that arrive in a click log folder."""
    stream_df = read_parquet_stream(call.existing(call.args.log), SCHEMAS["click_log"])
    _STREAMING_JOBS[call.args.job](call.output, call.contract).start(
        stream_df, call.args.interval
    ).awaitTermination()


def stream_exports(call: Invocation) -> None:
    """Validate and load export files as they arrive."""
    inbox = call.existing(call.args.exports)
    job = ExportIngest(call.output, call.contract, inbox=inbox)
    job.start(read_path_stream(inbox), call.args.interval).awaitTermination()


def stream_requests(call: Invocation) -> None:
    """Score requests as they arrive."""
    stream_df = read_parquet_stream(
        call.existing(call.args.requests), SCHEMAS["scoring_requests"]
    )
    job = RequestScoring(call.output, call.model_folder(), call.contract)
    job.start(stream_df, call.args.interval).awaitTermination()


_COMMANDS: dict[Callable[[Invocation], None], Sequence[str]] = {
    validate: ("exports", "output"),
    grade: ("exports", "output", "--severities"),
    clean: ("exports", "output"),
    quarantine: ("log", "output"),
    accept: ("log", "output"),
    describe: ("exports", "output", "--run-id", "--codebook"),
    describe_more: ("exports", "output", "--codebook"),
    summary: ("described", "name"),
    features: ("exports", "output", "--run-id", "--clean-only"),
    train: ("clean", "output", "--codebook"),
    fit_chains: ("clean", "output"),
    score_clicks: ("chain", "clean", "output"),
    run: ("exports", "output", "--run-id", "--codebook", "--pin-input"),
    verify: ("run", "output"),
    inventory: ("folder", "output"),
    publish: ("trained", "clean"),
    score: ("model", "requests", "output", "--codebook"),
    export: ("clean", "output"),
    resend: ("clean", "resent", "output"),
    refresh: ("log", "output"),
    stream_clicks: ("job", "log", "output", "--interval"),
    stream_exports: ("exports", "output", "--interval"),
    stream_requests: ("model", "requests", "output", "--interval"),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="clicktrail", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command, arg_names in _COMMANDS.items():
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"),
            help=command.__doc__,
            description=command.__doc__,
        )
        subparser.set_defaults(command=command)
        subparser.add_argument(
            "--contract", help="JSON file with the rules to use instead of the shop's"
        )
        for name in arg_names:
            subparser.add_argument(name, **_ARGUMENTS[name])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    try:
        args.command(
            Invocation(SparkSession.getActiveSession() or build_session(), args)
        )
    except FileNotFoundError as exc:
        print(f"input not found: {exc}", file=sys.stderr)
        return INPUT_MISSING
    except UnknownSummary as exc:
        print(exc, file=sys.stderr)
        return INPUT_MISSING
    except GateFailure as exc:
        print(json.dumps(exc.report(), indent=2), file=sys.stderr)
        return CHECK_FAILED
    return SUCCESS
