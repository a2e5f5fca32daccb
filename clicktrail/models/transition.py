"""The baseline transition model: the probability of the next category given the current one.

Fitting and scoring both need only transition counts, so the evaluations in this module scan the clicks once.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import expr

from clicktrail.contract import (
    CATEGORY_COLUMN,
    NO_CATEGORY,
    SHOP_CONTRACT,
    TEST,
    TRAIN,
    VALIDATION,
    Contract,
)
from clicktrail.functions.literals import sql_literal_list
from clicktrail.functions.numeric import score_for_class, argmax_class
from clicktrail.models.base import Classifier
from clicktrail.operators.blocks import SessionBlocks
from clicktrail.operators.counting import count_by, create_literal_df
from clicktrail.operators.evaluation import compute_scorecards
from clicktrail.operators.features import CURRENT, LABEL
from clicktrail.operators.transitions import build_category_transitions
from clicktrail.sources.storage import Location, materialize


def _normalize_counts(counts: Sequence[int]) -> list[float]:
    return [count / (sum(counts) or 1) for count in counts]


@dataclass(frozen=True)
class TransitionModel(Classifier):
    """`moves[i][j]` counts transitions from `classes[i]` to `classes[j]`. Probabilities are not smoothed; a category
    with no transitions falls back to the marginal distribution, which is all zeros if there are none at all.
    """

    family = "baseline_transition"
    inputs = (CURRENT,)

    classes: Sequence[int]
    moves: Sequence[Sequence[int]]

    @classmethod
    def fit(
        cls, transitions_df: DataFrame, contract: Contract = SHOP_CONTRACT
    ) -> TransitionModel:
        """Fit on transitions, feature rows, or pre-aggregated rows with counts in a `moves` column."""
        return cls.from_counts(
            count_by(transitions_df, [CURRENT, LABEL], "moves").collect(), contract
        )

    @classmethod
    def from_counts(
        cls, count_rows: Sequence[Row], contract: Contract = SHOP_CONTRACT
    ) -> TransitionModel:
        def count_transitions(source: int, target: int) -> int:
            return sum(
                row["moves"]
                for row in count_rows
                if (row[CURRENT], row[LABEL]) == (source, target)
            )

        classes = list(contract.classes)
        return cls(
            classes,
            [
                [count_transitions(source, target) for target in classes]
                for source in classes
            ],
        )

    @property
    def marginal(self) -> list[int]:
        return [sum(column) for column in zip(*self.moves)]

    def with_probabilities(self, df: DataFrame) -> DataFrame:
        when_clauses = " ".join(
            f"WHEN {code} THEN array({sql_literal_list(_normalize_counts(counts if any(counts) else self.marginal))})"
            for code, counts in zip(self.classes, self.moves)
        )
        return df.withColumn(
            "probabilities",
            expr(
                f"CASE {CURRENT} {when_clauses} ELSE array({sql_literal_list(_normalize_counts(self.marginal))}) END"
            ),
        )

    def as_table(self, spark: SparkSession) -> DataFrame:
        """Return the count and probability per (current, next) category pair; current category 0 is the marginal."""
        rows = [
            (current, code, count, prob, current != NO_CATEGORY and not any(counts))
            for current, counts in [
                (NO_CATEGORY, self.marginal),
                *zip(self.classes, self.moves),
            ]
            for code, count, prob in zip(
                self.classes,
                counts,
                _normalize_counts(counts if any(counts) else self.marginal),
            )
        ]
        return create_literal_df(
            spark,
            rows,
            "current_category bigint, next_category bigint, moves bigint, probability double, fallback boolean",
        )

    def save(self, model_dir: Location) -> None:
        (model_dir / "transitions.json").write_json(asdict(self))

    @classmethod
    def load(cls, model_dir: Location) -> TransitionModel:
        return cls(**(model_dir / "transitions.json").read_json())


def _predict_transition_counts(
    model: TransitionModel, counts_df: DataFrame
) -> DataFrame:
    return model.predict_labelled(counts_df.withColumnRenamed("moves", "examples"))


def predict_holdout(
    transitions_df: DataFrame,
    group_cols: Sequence[str] = (),
    contract: Contract = SHOP_CONTRACT,
) -> DataFrame:
    """Fit on train and predict the validation and test transitions, counted in `examples` by split and `group_cols`."""
    counts_df = materialize(
        count_by(transitions_df, ["split", *group_cols, CURRENT, LABEL], "moves")
    )
    model = TransitionModel.fit(counts_df.where(f"split = '{TRAIN}'"), contract)
    return _predict_transition_counts(
        model, counts_df.where(f"split IN ({sql_literal_list([VALIDATION, TEST])})")
    )


def run_rolling_backtest(
    transitions_df: DataFrame, contract: Contract = SHOP_CONTRACT
) -> DataFrame:
    """Score each month with a model fitted on all earlier months. Months with no earlier transitions are omitted."""
    counts_df = materialize(
        count_by(transitions_df, ["month", CURRENT, LABEL], "moves")
    )
    count_rows = counts_df.collect()
    prediction_dfs = []
    for month in contract.months:
        model = TransitionModel.from_counts(
            [row for row in count_rows if row["month"] < month], contract
        )
        prediction_dfs.append(
            _predict_transition_counts(
                model, counts_df.where(f"month = {month}")
            ).selectExpr("*", f"{sum(model.marginal)}L AS train_rows")
        )
    return compute_scorecards(
        reduce(DataFrame.union, prediction_dfs).where("train_rows > 0"),
        ["month", "train_rows"],
        contract,
    )


def evaluate_history_contexts(
    blocks: SessionBlocks, contract: Contract = SHOP_CONTRACT
) -> DataFrame:
    """Predict from the last three categories and count the validation outcomes for each such context.

    A context predicts its most frequent train label, backing off to its current category and then to all transitions.
    """
    lagged = blocks.shifted(
        prev2_category=(CATEGORY_COLUMN, -2), prev_category=(CATEGORY_COLUMN, -1)
    )
    transitions_df = build_category_transitions(lagged, contract).where(
        f"split IN ({sql_literal_list([TRAIN, VALIDATION])})"
    )
    context_cols = ["prev2_category", "prev_category", "current_category"]
    by_context = (
        transitions_df.fillna(NO_CATEGORY, context_cols[:2])
        .withColumnRenamed(CURRENT, "current_category")
        .groupBy(*context_cols)
    )
    counts_df = by_context.agg(
        *(
            expr(f"count_if(split = '{split}' AND {LABEL} = {code}) AS {split}_{code}")
            for split in (TRAIN, VALIDATION)
            for code in contract.classes
        )
    )

    train_cols = [f"{TRAIN}_{code}" for code in contract.classes]
    category_totals = [
        f"sum({column}) OVER (PARTITION BY current_category)" for column in train_cols
    ]
    global_totals = [f"sum({column}) OVER ()" for column in train_cols]
    backoff_clauses = " ".join(
        f"WHEN {' + '.join(counts)} > 0 THEN array({', '.join(counts)})"
        for counts in (train_cols, category_totals)
    )
    validation_cols = [f"{VALIDATION}_{code}" for code in contract.classes]
    backoff_df = counts_df.selectExpr(
        "*",
        f"CASE {backoff_clauses} ELSE array({', '.join(global_totals)}) END AS evidence",
        f"array({', '.join(validation_cols)}) AS held_out",
    )
    prediction_expr = argmax_class("evidence", contract.classes)
    return backoff_df.selectExpr(
        *context_cols,
        f"{' + '.join(train_cols)} AS train_moves",
        f"{prediction_expr} AS predicted_class",
        f"{' + '.join(validation_cols)} AS validation_moves",
        f"{score_for_class('held_out', prediction_expr, contract.classes)} AS validation_correct",
        f"{score_for_class('held_out', 'current_category', contract.classes)} AS validation_stays",
    )
