"""Multinomial logistic regression, fitted by Newton's method and applied as a plain column expression.

With under a hundred features the Hessian is small, so tasks aggregate it along with the gradient. This converges in
about five passes over the data, compared with about a hundred for Spark ML's L-BFGS, and in two or three when
warm-started from the solution for a similar regularization strength.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from clicktrail.contract import SHOP_CONTRACT, Contract
from clicktrail.errors import ConvergenceError
from clicktrail.functions.literals import sql_literal_list, sql_literal
from clicktrail.functions.numeric import class_index
from clicktrail.models.base import Classifier, require_classes
from clicktrail.models.encoding import FeatureEncoding
from clicktrail.models.passes import TrainingRows
from clicktrail.operators.counting import count_by
from clicktrail.operators.features import CURRENT, LABEL, PREDICTORS
from clicktrail.session import run_concurrently
from clicktrail.sources.storage import Location, short_lived_scratch

DEFAULT_C = 0.5
MAX_ITERATIONS = 2_000

# The fit converges once a step's predicted improvement is below this fraction of the objective.
_TOLERANCE = 1e-8


@dataclass(frozen=True)
class LogisticModel(Classifier):
    """A fitted model with one intercept and one weight vector per class, over the features defined by `encoding`."""

    family = "logistic_regression"

    classes: Sequence[int]
    encoding: FeatureEncoding
    intercepts: Sequence[float]
    weights: Sequence[Sequence[float]]
    c: float
    balanced: bool

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        c: float = DEFAULT_C,
        balanced: bool = False,
        contract: Contract = SHOP_CONTRACT,
    ) -> LogisticModel:
        """Minimize `c` times the summed log loss plus half the squared weights; intercepts are not penalized.

        With `balanced`, rows are weighted so that every class has the same total weight.
        """
        with short_lived_scratch():
            return LogisticProblem.of(train_df, balanced, contract).solve(c)

    @property
    def hyperparameters(self) -> dict[str, Any]:
        return {
            "c": self.c,
            "balanced": self.balanced,
            "max_iterations": MAX_ITERATIONS,
        }

    def _margin(self, intercept: float, weights: Sequence[float]) -> str:
        """Return SQL for one class's margin. Standardization is folded into the weights to keep generated code small."""
        terms = []
        for name, levels in self.encoding.levels.items():
            offset = self.encoding.first_slot(name)
            terms.append(
                f"get(array(0D, {sql_literal_list(weights[offset : offset + len(levels)])}), level_{name})"
            )
        for (name, (mean, scale)), weight in zip(
            self.encoding.moments.items(), weights[self.encoding.width :]
        ):
            terms.append(f"{name} * {sql_literal(weight / scale)}")
            intercept -= mean * weight / scale
        return " + ".join([sql_literal(intercept), *terms])

    def with_probabilities(self, df: DataFrame) -> DataFrame:
        level_exprs = [
            f"int({self.encoding.level_number(name)}) AS level_{name}"
            for name in self.encoding.levels
        ]
        margins = {
            f"margin_{code}": self._margin(*coefs)
            for code, *coefs in zip(self.classes, self.intercepts, self.weights)
        }
        odds = {
            f"odds_{name}": f"exp({name} - greatest({', '.join(margins)}))"
            for name in margins
        }
        probs_sql = ", ".join(f"{name} / ({' + '.join(odds)})" for name in odds)
        return (
            df.selectExpr("*", *level_exprs)
            .selectExpr("*", *(f"{expr} AS {name}" for name, expr in margins.items()))
            .selectExpr("*", *(f"{expr} AS {name}" for name, expr in odds.items()))
            .selectExpr(*df.columns, f"array({probs_sql}) AS probabilities")
        )

    def save(self, model_dir: Location) -> None:
        (model_dir / "logistic.json").write_json(asdict(self))

    @classmethod
    def load(cls, model_dir: Location) -> LogisticModel:
        payload = (model_dir / "logistic.json").read_json()
        return cls(**{**payload, "encoding": FeatureEncoding(**payload["encoding"])})


@dataclass(frozen=True)
class LogisticProblem:
    """Encoded training data, deduplicated into weighted rows and materialized for reuse across values of `c`."""

    classes: Sequence[int]
    encoding: FeatureEncoding
    balanced: bool
    rows: TrainingRows
    first_guess: np.ndarray

    @classmethod
    def of(
        cls,
        train_df: DataFrame,
        balanced: bool = False,
        contract: Contract = SHOP_CONTRACT,
    ) -> LogisticProblem:
        classes = list(contract.classes)
        encoding, count_rows = run_concurrently(
            train_df.sparkSession,
            lambda: FeatureEncoding.fit(train_df),
            count_by(train_df, [LABEL, CURRENT], "copies").collect,
        )
        require_classes([row[LABEL] for row in count_rows], classes)
        counts = np.zeros((len(classes), len(encoding.levels[CURRENT])))
        for label, current, count in count_rows:
            counts[classes.index(label), encoding.levels[CURRENT].index(current)] = (
                count
            )
        class_weights = (
            counts.sum() / len(classes) / counts.sum(axis=1)
            if balanced
            else np.ones(len(classes))
        )
        training_rows = TrainingRows.of(
            count_by(train_df, [*PREDICTORS, LABEL], "copies").selectExpr(
                f"{encoding.hot_slots()} AS slots",
                f"array({', '.join(map(encoding.standard_score, encoding.moments))}) AS scores",
                f"{class_index(LABEL, classes)} AS class_no",
                f"copies * get(array({sql_literal_list(class_weights.tolist())}), {class_index(LABEL, classes)}) AS weight",
            )
        )

        # Initialize with the weights that reproduce the transition matrix, which are already close to the optimum.
        log_counts = np.log1p(counts * class_weights[:, None])
        offset = encoding.first_slot(CURRENT)
        initial_params = np.zeros(
            (len(classes), encoding.width + len(encoding.moments) + 1)
        )
        initial_params[:, offset : offset + counts.shape[1]] = (
            log_counts - log_counts.mean(axis=0)
        )
        return cls(classes, encoding, balanced, training_rows, initial_params)

    def solve(self, c: float, warm_start: LogisticModel | None = None) -> LogisticModel:
        """Fit the model for one value of `c`. A `warm_start` model, fitted on the same rows, only speeds up convergence."""
        initial_params = (
            np.column_stack([warm_start.weights, warm_start.intercepts])
            if warm_start
            else self.first_guess
        )
        params = _minimize(self.rows, initial_params, c)
        intercepts = params[:, -1].tolist()
        weights = params[:, :-1].tolist()
        return LogisticModel(
            self.classes, self.encoding, intercepts, weights, c, self.balanced
        )


def _loss_terms(params: np.ndarray) -> Callable[[pa.RecordBatch], np.ndarray]:
    """Return a function that computes an encoded batch's summed log loss, gradient and Hessian as one flat array.

    `params` has one row per class: its weights, then its intercept. The highest-cardinality predictor is left out of
    the design matrix. Each row has exactly one of its levels, so its terms reduce to sums grouped by level.
    """
    num_classes, dim = params.shape

    def compute_terms(batch: pa.RecordBatch) -> np.ndarray:
        slots, scores = (
            batch[name].flatten().to_numpy().reshape(len(batch), -1)
            for name in ("slots", "scores")
        )
        group_col = np.ptp(slots, axis=0).argmax()
        order = np.argsort(slots[:, group_col], kind="stable")
        row_levels = slots[order, group_col]
        slots = np.delete(slots, group_col, axis=1)[order]
        levels, level_starts = np.unique(row_levels, return_index=True)
        is_active = np.bincount(slots.ravel(), minlength=dim) > 0
        is_active[-1 - scores.shape[1] :] = True
        active_cols = np.flatnonzero(is_active)
        features = np.zeros((len(batch), len(active_cols)))
        np.put_along_axis(features, (np.cumsum(is_active) - 1).take(slots), 1, axis=1)
        features[:, -1 - scores.shape[1] : -1], features[:, -1] = scores[order], 1
        sample_weight = batch["weight"].to_numpy()[order]
        targets = np.eye(num_classes)[batch["class_no"].to_numpy()[order]]

        margins = features @ params[:, active_cols].T + params.T[row_levels]
        log_probs = margins - np.logaddexp.reduce(margins, axis=1, keepdims=True)
        probs = np.exp(log_probs)
        hessian = np.zeros((num_classes, dim, num_classes, dim))
        block = np.zeros((dim, dim))
        level_slices = [
            slice(*bounds) for bounds in itertools.pairwise([*level_starts, len(batch)])
        ]
        for i, j in itertools.combinations(range(num_classes), 2):
            curvature = sample_weight * probs[:, i] * probs[:, j]
            scaled = features * np.sqrt(curvature)[:, None]
            level_sums = np.array(
                [curvature[rows] @ features[rows] for rows in level_slices]
            )
            block[np.ix_(active_cols, active_cols)], block[levels, levels] = (
                scaled.T @ scaled,
                level_sums[:, -1],
            )
            block[np.ix_(levels, active_cols)], block[np.ix_(active_cols, levels)] = (
                level_sums,
                level_sums.T,
            )
            hessian[[i, j], :, [i, j]] += block
            hessian[[i, j], :, [j, i]] -= block
        residuals = (probs - targets).T * sample_weight
        gradient = np.zeros((num_classes, dim))
        gradient[:, active_cols], gradient[:, levels] = (
            residuals @ features,
            np.add.reduceat(residuals, level_starts, axis=1),
        )
        loss = -sample_weight @ (log_probs * targets).sum(axis=1)
        return np.concatenate([[loss], gradient.ravel(), hessian.ravel()])

    return compute_terms


def _minimize(
    training_rows: TrainingRows, initial_params: np.ndarray, c: float
) -> np.ndarray:
    """Run Newton's method with one pass per step, halving and retrying any step that increases the objective."""
    is_intercept = (
        np.indices(initial_params.shape)[1] == initial_params.shape[1] - 1
    ).ravel()
    penalty = ~is_intercept / c
    # The loss is invariant to shifting all intercepts equally, so their sum is held fixed.
    penalty_hessian = np.diag(penalty) + np.outer(is_intercept, is_intercept)
    params = initial_params.ravel()
    step = 0.0
    prev_objective = np.inf
    for _ in range(MAX_ITERATIONS):
        candidate = params + step
        (loss,), gradient, hessian = np.split(
            training_rows.add_up(_loss_terms(candidate.reshape(initial_params.shape))),
            [1, 1 + initial_params.size],
        )
        objective = loss + penalty @ candidate**2 / 2
        gradient = gradient + penalty * candidate
        if objective > prev_objective * (1 + _TOLERANCE):
            step /= 2
            continue
        params, prev_objective = candidate, objective
        step = -np.linalg.solve(
            hessian.reshape(penalty_hessian.shape) + penalty_hessian, gradient
        )
        if -gradient @ step <= _TOLERANCE * objective:
            return (params + step).reshape(initial_params.shape)
    raise ConvergenceError(
        f"the logistic fit has not reached its minimum after {MAX_ITERATIONS} passes"
    )
