"""Base class and shared helpers for next-category models."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from typing import Any, ClassVar

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from clicktrail.functions.numeric import score_for_class, argmax_class
from clicktrail.operators.features import LABEL, PREDICTORS
from clicktrail.sources.storage import Location

# Random seed shared by all stochastic training.
SEED = 42


class MissingClassError(ValueError):
    """Raised when a category in the contract never appears as a label in the training data."""


class Classifier(ABC):
    """A fitted model whose size is bounded regardless of the amount of training data."""

    family: ClassVar[str]
    inputs: ClassVar[tuple[str, ...]] = PREDICTORS
    classes: Sequence[int]

    @property
    def hyperparameters(self) -> dict[str, Any]:
        """The hyperparameters used to fit the model."""
        return {}

    @abstractmethod
    def with_probabilities(self, df: DataFrame) -> DataFrame:
        """Add a `probabilities` array column, in the order of `classes`."""

    @abstractmethod
    def save(self, folder: Location) -> None:
        """Save the model parameters as plain data, so loading never executes stored code."""

    @classmethod
    @abstractmethod
    def load(cls, folder: Location) -> Classifier:
        """Load the output of `save` without verifying it. Use `store.load_verified_model` for persisted models."""

    def predict(self, df: DataFrame) -> DataFrame:
        """Add `probabilities` and the most probable class as `predicted_class`. Ties go to the lowest class."""
        return self.with_probabilities(df).withColumn(
            "predicted_class", expr(argmax_class("probabilities", self.classes))
        )

    def predict_labelled(self, df: DataFrame) -> DataFrame:
        """Run `predict` and add the `true_class` and `p_true` columns required by the metrics."""
        p_true = score_for_class("probabilities", LABEL, self.classes)
        return self.predict(df).selectExpr(
            "*", f"{LABEL} AS true_class", f"{p_true} AS p_true"
        )


def probability_columns(classes: Sequence[int]) -> list[str]:
    """Return SQL expressions that expand `probabilities` into one `p_<class>` column per class."""
    return [
        f"probabilities[{index}] AS p_{label}" for index, label in enumerate(classes)
    ]


def require_classes(observed: Sequence[int], classes: Sequence[int]) -> None:
    if missing := sorted(set(classes) - set(observed)):
        raise MissingClassError(f"no training row is labelled {missing}")
