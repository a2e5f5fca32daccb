"""Hyperparameter sweep over three model families, with each trial fitted on train and scored on validation.

Each trial is cached as soon as it finishes, keyed by everything its result depends on. Rerunning a sweep, or
extending its grid, fits only the trials that are not in the cache.
"""

from __future__ import annotations

import hashlib
import json
import time
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

import clicktrail
from clicktrail.contract import SHOP_CONTRACT, Contract
from clicktrail.errors import GateFailure
from clicktrail.models.base import Classifier
from clicktrail.models.forest import BootstrapSample, ForestModel, ForestSettings
from clicktrail.models.logistic import LogisticModel, LogisticProblem
from clicktrail.models.store import (
    load_verified_model,
    save_model,
    read_verified_metadata,
)
from clicktrail.models.transition import TransitionModel
from clicktrail.operators.counting import create_literal_df
from clicktrail.operators.evaluation import METRIC_COLUMNS, compute_scorecards
from clicktrail.operators.integrity import TableFingerprint
from clicktrail.session import run_concurrently, scheduler_pool
from clicktrail.sources.storage import Location, VersionStore, short_lived_scratch

REQUIRED_FAMILIES = (TransitionModel.family, LogisticModel.family, ForestModel.family)


@dataclass(frozen=True)
class Experiment:
    """The hyperparameter grid: one transition model trial, plus one per entry of `c_values` and `forest_depths`."""

    c_values: Sequence[float] = (0.5, 1.0)
    forest_depths: Sequence[int | None] = (None, 20)
    forest: ForestSettings = field(default_factory=ForestSettings)

    def settings(self) -> dict[str, list[dict[str, Any]]]:
        """Return the hyperparameters of each family's trials, in grid order."""
        return {
            TransitionModel.family: [{}],
            LogisticModel.family: [{"c": c} for c in self.c_values],
            ForestModel.family: [
                asdict(replace(self.forest, max_depth=depth))
                for depth in self.forest_depths
            ],
        }


@dataclass(frozen=True)
class Trial:
    """A saved model with its validation scorecard, and whether it was reused from an earlier sweep.

    `seconds` holds the trial's fit_seconds and predict_seconds, and the prepare_seconds shared across its family.
    """

    family: str
    trial_no: int
    scorecard: Mapping[str, Any]
    seconds: Mapping[str, float]
    folder: Location
    reused: bool

    def load_model(self) -> Classifier:
        return load_verified_model(self.folder)

    def record(self) -> dict[str, Any]:
        identifiers = {"candidate_id": self.family, "trial_no": self.trial_no}
        return {**identifiers, **self.scorecard, **self.seconds, "reused": self.reused}


def scorecard_of(
    model: Classifier, labelled: DataFrame, contract: Contract = SHOP_CONTRACT
) -> dict[str, Any]:
    """Compute a model's overall metrics, per-class metrics and confusion matrix on labelled rows."""
    return (
        compute_scorecards(model.predict_labelled(labelled), [], contract)
        .collect()[0]
        .asDict(recursive=True)
    )


def run_trials(
    train: DataFrame,
    validation: DataFrame,
    experiment: Experiment,
    cache_dir: Location,
    contract: Contract = SHOP_CONTRACT,
) -> list[Trial]:
    """Return all trials in grid order, running those not in `cache_dir`. A failed trial does not stop other families.

    The test split is not an argument, so it cannot leak into the trials.
    """
    if missing_families := [
        family for family in REQUIRED_FAMILIES if not experiment.settings()[family]
    ]:
        raise GateFailure(
            "train",
            ["missing_model_family"],
            f"the experiment has no trial of {missing_families}",
            "Declare one for each family.",
        )
    fingerprints = run_concurrently(
        cache_dir.spark,
        partial(TableFingerprint.of, train),
        partial(TableFingerprint.of, validation),
    )
    runner = _TrialRunner(
        train,
        validation,
        *(fingerprint.sha256 for fingerprint in fingerprints),
        experiment,
        cache_dir,
        contract,
    )
    with short_lived_scratch():
        trials_by_family = run_concurrently(
            cache_dir.spark,
            runner.transition_trials,
            runner.logistic_trials,
            runner.forest_trials,
        )
    return [trial for trials in trials_by_family for trial in trials]


def _timed[T](action: Callable[[], T]) -> tuple[T, float]:
    start_time = time.perf_counter()
    return action(), time.perf_counter() - start_time


@dataclass(frozen=True)
class _TrialRunner:
    train: DataFrame
    validation: DataFrame
    train_sha256: str
    validation_sha256: str
    experiment: Experiment
    store: Location
    contract: Contract

    def transition_trials(self) -> list[Trial]:
        (trial,) = self._finished(TransitionModel.family)
        return [
            trial
            or self._run(
                TransitionModel.family,
                1,
                partial(TransitionModel.fit, self.train, self.contract),
            )
        ]

    def logistic_trials(self) -> list[Trial]:
        """Fit the regularization path, warm-starting each fit from the previous solution."""
        trials = self._finished(LogisticModel.family)
        if all(trials):
            return trials
        problem, prepare_seconds = _timed(
            partial(LogisticProblem.of, self.train, contract=self.contract)
        )
        for index, c in enumerate(self.experiment.c_values):
            if not trials[index]:
                fit_fn = partial(
                    problem.solve, c, trials[index - 1].load_model() if index else None
                )
                trials[index] = self._run(
                    LogisticModel.family, index + 1, fit_fn, prepare_seconds
                )
        return trials

    def forest_trials(self) -> list[Trial]:
        """Fit one forest per depth concurrently, sharing a single bootstrap sample."""
        trials = self._finished(ForestModel.family)
        if all(trials):
            return trials
        bootstrap, prepare_seconds = _timed(
            partial(
                BootstrapSample.of, self.train, self.experiment.forest, self.contract
            )
        )

        def get_or_run_trial(index: int, depth: int | None) -> Trial:
            fit_fn = partial(bootstrap.grow, depth)
            return trials[index] or self._run(
                ForestModel.family, index + 1, fit_fn, prepare_seconds
            )

        indexed_depths = enumerate(self.experiment.forest_depths)
        return run_concurrently(
            self.store.spark,
            *(partial(get_or_run_trial, *args) for args in indexed_depths),
        )

    def _attempts(self, family: str, trial_no: int) -> VersionStore:
        settings = self.experiment.settings()[family][trial_no - 1]
        key_parts = [
            settings,
            self.train_sha256,
            self.validation_sha256,
            self.contract.classes,
            clicktrail.__version__,
        ]
        cache_key = hashlib.sha256(
            json.dumps(key_parts, sort_keys=True).encode()
        ).hexdigest()
        return VersionStore(self.store / f"{family}-{cache_key[:32]}")

    def _finished(self, family: str) -> list[Trial | None]:
        """Return the family's cached trials, with None for any that is missing or fails checksum verification."""

        def load_cached_trial(trial_no: int) -> Trial | None:
            model_dir = self._attempts(family, trial_no).latest()
            try:
                metadata = model_dir and read_verified_metadata(model_dir)
            except GateFailure:
                return None
            return metadata and Trial(
                family,
                trial_no,
                metadata["scorecard"],
                metadata["seconds"],
                model_dir,
                reused=True,
            )

        return [
            load_cached_trial(trial_no)
            for trial_no, _ in enumerate(self.experiment.settings()[family], 1)
        ]

    def _run(
        self,
        family: str,
        trial_no: int,
        fit_fn: Callable[[], Classifier],
        prepare_seconds: float = 0.0,
    ) -> Trial:
        """Run and save a trial, using its own scheduler pool so short passes do not queue behind others' long tasks."""
        with scheduler_pool(self.store.spark, f"{family}-{trial_no}"):
            model, fit_seconds = _timed(fit_fn)
            scorecard, predict_seconds = _timed(
                partial(scorecard_of, model, self.validation, self.contract)
            )
        timings = {
            "prepare_seconds": prepare_seconds,
            "fit_seconds": fit_seconds,
            "predict_seconds": predict_seconds,
        }
        with self._attempts(family, trial_no).publishing() as model_dir:
            save_model(
                model,
                model_dir,
                self.train_sha256,
                {"scorecard": scorecard, "seconds": timings},
            )
        return Trial(family, trial_no, scorecard, timings, model_dir, reused=False)


def trials_to_df(spark: SparkSession, trials: Sequence[Trial]) -> DataFrame:
    """Return the trials' validation metrics in the schema that the ranking operators expect."""
    rows = [
        (
            trial.family,
            trial.trial_no,
            *(trial.scorecard[name] for name in METRIC_COLUMNS),
        )
        for trial in trials
    ]
    return create_literal_df(
        spark,
        rows,
        f"candidate_id string, trial_no bigint, {', '.join(f'{name} double' for name in METRIC_COLUMNS)}",
    )
