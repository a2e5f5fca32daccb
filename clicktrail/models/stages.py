"""Feature engineering and the model families as `pyspark.ml` stages.

They can be combined with any other stage in a `Pipeline`, are saved and loaded with it, and can be tuned with Spark
ML's parameter grids and evaluators. Their parameters follow Spark ML's naming conventions.
"""

from __future__ import annotations

import json
from abc import abstractmethod
from typing import Any

from pyspark.ml import Estimator, Model, Transformer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasPredictionCol, HasProbabilityCol, HasSeed
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
)
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from clicktrail.contract import SHOP_CONTRACT, TRAIN, Contract
from clicktrail.models.base import SEED, Classifier
from clicktrail.models.forest import ForestModel, ForestSettings
from clicktrail.models.logistic import DEFAULT_C, LogisticModel
from clicktrail.models.store import MODEL_FAMILIES
from clicktrail.models.transition import TransitionModel
from clicktrail.operators.features import LABEL, PREDICTORS, with_click_predictors
from clicktrail.sources.storage import Location, materialize, short_lived_scratch


class _Stage(Params, DefaultParamsReadable, DefaultParamsWritable):
    """Base stage that takes its params as keyword arguments and stores the dataset contract as a JSON param."""

    contractJson = Param(
        Params._dummy(), "contractJson", "the dataset contract", TypeConverters.toString
    )

    def __init__(self, *, contract: Contract = SHOP_CONTRACT, **kwargs: Any):
        super().__init__()
        self._set(contractJson=json.dumps(contract.to_dict()), **kwargs)

    def getContract(self) -> Contract:
        return Contract.from_dict(json.loads(self.getOrDefault(self.contractJson)))


class ClickPredictors(_Stage, Transformer):
    """Adds the predictors, session_key, split, is_latest and label to cleaned clicks, preserving other columns."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return with_click_predictors(dataset, self.getContract())


class NextCategoryModel(_Stage, Model, HasPredictionCol, HasProbabilityCol):
    """Wraps a fitted `classifier` of any family, including its feature encoding.

    Adds `probabilities` and `predicted_class`, plus the equivalent vector and double columns that Spark ML expects.
    """

    family = Param(
        Params._dummy(),
        "family",
        "the family of the classifier",
        TypeConverters.toString,
    )

    def __init__(self, classifier: Classifier | None = None):
        super().__init__(**({"family": classifier.family} if classifier else {}))
        self.classifier = classifier

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.classifier.predict(dataset).withColumns(
            {
                self.getProbabilityCol(): array_to_vector(col("probabilities")),
                self.getPredictionCol(): col("predicted_class").cast("double"),
            }
        )

    def write(self) -> DefaultParamsWriter:
        return _ModelWriter(self)

    @classmethod
    def read(cls) -> DefaultParamsReader:
        return _ModelReader(cls)


class _ModelWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        self.instance.classifier.save(Location(self.sparkSession, path) / "parameters")


class _ModelReader(DefaultParamsReader):
    def load(self, path: str) -> NextCategoryModel:
        model = super().load(path)
        model.classifier = MODEL_FAMILIES[model.getOrDefault("family")].load(
            Location(self.sparkSession, path) / "parameters"
        )
        return model


class _BaseEstimator(_Stage, Estimator, HasPredictionCol, HasProbabilityCol):
    """Base estimator that fits on labelled rows. If there is a `split` column, only the train split is used."""

    def _fit(self, dataset: DataFrame) -> NextCategoryModel:
        if "split" in dataset.columns:
            dataset = dataset.where(f"split = '{TRAIN}'")
        with short_lived_scratch():
            classifier = self._learn(dataset.where(f"{LABEL} IS NOT NULL"))
        return self._copyValues(NextCategoryModel(classifier))

    @abstractmethod
    def _learn(self, labelled_df: DataFrame) -> Classifier:
        """Fit the family's model with this stage's parameters."""


class TransitionLearner(_BaseEstimator):
    """Estimates the probability of the next category given the current one."""

    def _learn(self, labelled_df: DataFrame) -> Classifier:
        return TransitionModel.fit(
            labelled_df.select(*TransitionModel.inputs, LABEL), self.getContract()
        )


class LogisticLearner(_BaseEstimator):
    """Fits a multinomial logistic regression on one-hot encoded categorical and standardized numeric features."""

    c = Param(
        Params._dummy(),
        "c",
        "the weight of the log loss against the L2 penalty",
        TypeConverters.toFloat,
    )
    balanced = Param(
        Params._dummy(),
        "balanced",
        "whether all classes weigh the same",
        TypeConverters.toBoolean,
    )

    def __init__(self, **kwargs: Any):
        super().__init__(**kwargs)
        self._setDefault(c=DEFAULT_C, balanced=False)

    def _learn(self, labelled_df: DataFrame) -> Classifier:
        train_df = materialize(labelled_df.select(*PREDICTORS, LABEL))
        return LogisticModel.fit(
            train_df,
            *map(self.getOrDefault, (self.c, self.balanced)),
            self.getContract(),
        )


class ForestLearner(_BaseEstimator, HasSeed):
    """Fits a random forest on one-hot encoded categorical and unscaled numeric features."""

    numTrees = Param(
        Params._dummy(), "numTrees", "the number of trees", TypeConverters.toInt
    )
    maxDepth = Param(
        Params._dummy(),
        "maxDepth",
        "the most splits above a leaf, or None for no limit",
    )
    maxRows = Param(
        Params._dummy(),
        "maxRows",
        "the most rows in a tree's bag, on average",
        TypeConverters.toInt,
    )

    def __init__(self, **kwargs: Any):
        super().__init__(**kwargs)
        defaults = ForestSettings()
        self._setDefault(
            numTrees=defaults.trees,
            maxDepth=defaults.max_depth,
            seed=SEED,
            maxRows=defaults.max_rows,
        )

    def _learn(self, labelled_df: DataFrame) -> Classifier:
        settings = ForestSettings(
            *map(
                self.getOrDefault,
                (self.numTrees, self.maxDepth, self.seed, self.maxRows),
            )
        )
        return ForestModel.fit(
            materialize(labelled_df.select(*PREDICTORS, LABEL)),
            settings,
            self.getContract(),
        )
