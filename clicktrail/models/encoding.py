"""Feature encoding: one-hot encoding and standardisation, both fitted on training data only."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from clicktrail.functions.literals import sql_literal_list, sql_literal
from clicktrail.operators.features import CATEGORICAL_PREDICTORS, NUMERIC_PREDICTORS


@dataclass(frozen=True)
class FeatureEncoding:
    """The sorted `levels` of each categorical predictor, and the mean and scale of each numeric predictor."""

    levels: Mapping[str, Sequence[int]]
    moments: Mapping[str, Sequence[float | None]]

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        categorical: Sequence[str] = CATEGORICAL_PREDICTORS,
        numeric: Sequence[str] = NUMERIC_PREDICTORS,
    ) -> FeatureEncoding:
        """Fit the encoding in a single aggregation.

        The contract bounds the cardinality of the categorical predictors. The scale is the population standard
        deviation, or 1 for a constant column.
        """
        stats = train_df.selectExpr(
            *(f"sort_array(collect_set({name})) AS {name}" for name in categorical),
            *(
                f"array(avg({name}), if(min({name}) = max({name}), 1D, stddev_pop({name}))) AS {name}"
                for name in numeric
            ),
        ).collect()[0]
        return cls(
            {name: stats[name] for name in categorical},
            {name: stats[name] for name in numeric},
        )

    @property
    def width(self) -> int:
        """The length of the one-hot vector."""
        return sum(map(len, self.levels.values()))

    def first_slot(self, name: str) -> int:
        """Return the predictor's zero-based offset in the one-hot vector, which is ordered by predictor, then level."""
        names = list(self.levels)
        return sum(
            len(self.levels[preceding]) for preceding in names[: names.index(name)]
        )

    def level_number(self, name: str) -> str:
        """Return SQL for the one-based index of a row's value in the predictor's levels, or 0 if unseen in training."""
        return (
            f"array_position(array({sql_literal_list(self.levels[name])}), {name})"
            if self.levels[name]
            else "0L"
        )

    def hot_slots(self) -> str:
        """Return SQL for the sorted array of a row's active one-hot indices. Unseen values are omitted."""
        index_exprs = (
            f"nullif({self.level_number(name)}, 0) + {self.first_slot(name) - 1}"
            for name in self.levels
        )
        return f"array_compact(array({', '.join(index_exprs)}))"

    def standard_score(self, name: str) -> str:
        """Return SQL for a numeric predictor's z-score, which is null if the training data was empty."""
        mean, scale = self.moments[name]
        return (
            "double(NULL)"
            if mean is None
            else f"(({name} - ({sql_literal(mean)})) / {sql_literal(scale)})"
        )
