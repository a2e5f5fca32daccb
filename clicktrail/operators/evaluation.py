"""Classification metrics over all classes in the contract, computed for any number of models in one aggregation.

Predictions have `true_class`, `predicted_class` and `p_true`, the predicted probability of the true class. An
optional `examples` column is used as the row weight.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from clicktrail.contract import SHOP_CONTRACT, Contract
from clicktrail.functions.literals import sql_literal_list, sql_literal
from clicktrail.functions.numeric import (
    METRIC_DECIMALS,
    score_for_class,
    safe_divide,
    round_half_even,
)

MODEL_KEY = ("candidate_id", "trial_no")
MODEL_SPLIT_KEY = (*MODEL_KEY, "split")
METRIC_COLUMNS = ("accuracy", "macro_f1", "weighted_f1", "log_loss")

# Clip probabilities this far from 0 and 1 so that one confident misclassification cannot make the log loss infinite.
PROBABILITY_CLIP = 2.0**-52

_RANKING_ORDER = "macro_f1 DESC, weighted_f1 DESC, accuracy DESC"


def clean_prediction_log(
    log_df: DataFrame, contract: Contract = SHOP_CONTRACT
) -> DataFrame:
    """Keep rows with valid true and predicted classes, deduplicate retries, and add `p_true` and `confidence`."""
    classes = contract.classes
    valid_df = log_df.where(
        f"true_class IN ({sql_literal_list(classes)}) AND predicted_class IN ({sql_literal_list(classes)})"
    )
    return valid_df.selectExpr(
        "example_id",
        *MODEL_SPLIT_KEY,
        "true_class",
        "predicted_class",
        f"nanvl({score_for_class('probabilities', 'true_class', classes)}, NULL) AS p_true",
        f"nanvl({score_for_class('probabilities', 'predicted_class', classes)}, NULL) AS confidence",
    ).dropDuplicates(["example_id", *MODEL_SPLIT_KEY])


def compute_scorecards(
    predictions_df: DataFrame,
    keys: Sequence[str],
    contract: Contract = SHOP_CONTRACT,
    also_count: Mapping[str, str] | None = None,
) -> DataFrame:
    """Return the example count, four unrounded metrics, `per_class` metrics and `confusion` matrix for each key.

    Macro-F1 includes classes absent from the data. The log loss is null if any row has a null `p_true`.
    `also_count` maps output column names to SQL conditions whose matching examples are counted in the same pass.
    """
    also_count = also_count or {}
    weight = "examples" if "examples" in predictions_df.columns else "1L"
    clipped_prob_sql = f"least(greatest(p_true, {sql_literal(PROBABILITY_CLIP)}), {sql_literal(1 - PROBABILITY_CLIP)})"

    def confusion_row_sql(true_class: int) -> str:
        cells = (
            f"sum(if(true_class = {true_class} AND predicted_class = {predicted_class}, {weight}, 0))"
            for predicted_class in contract.classes
        )
        return f"array({', '.join(cells)})"

    aggregated_df = predictions_df.groupBy(*keys).agg(
        expr(f"sum({weight}) AS examples"),
        expr(
            f"array({', '.join(map(confusion_row_sql, contract.classes))}) AS confusion"
        ),
        expr(
            f"if(count(p_true) = count(*), -sum({weight} * ln({clipped_prob_sql})) / sum({weight}), NULL) AS log_loss"
        ),
        *(
            expr(f"sum(if({condition}, {weight}, 0)) AS {name}")
            for name, condition in also_count.items()
        ),
    )
    class_indices = range(len(contract.classes))
    per_class_sql = ", ".join(
        _class_metrics_sql(i, contract.classes) for i in class_indices
    )
    return aggregated_df.selectExpr(
        "*", f"array({per_class_sql}) AS per_class"
    ).selectExpr(
        *keys,
        "examples",
        *also_count,
        f"({' + '.join(f'confusion[{i}][{i}]' for i in class_indices)}) / examples AS accuracy",
        "aggregate(per_class, 0D, (total, c) -> total + c.f1) / size(per_class) AS macro_f1",
        "aggregate(per_class, 0D, (total, c) -> total + c.f1 * c.support) / examples AS weighted_f1",
        "log_loss",
        "per_class",
        "confusion",
    )


def _class_metrics_sql(class_index: int, classes: Sequence[int]) -> str:
    """Return SQL that computes one class's support, precision, recall and F1 from the `confusion` matrix."""
    true_positives = f"confusion[{class_index}][{class_index}]"
    support = " + ".join(f"confusion[{class_index}][{i}]" for i in range(len(classes)))
    predicted_positives = " + ".join(
        f"confusion[{i}][{class_index}]" for i in range(len(classes))
    )
    metrics = {
        "class_code": sql_literal(classes[class_index]),
        "support": support,
        "precision_score": safe_divide(true_positives, predicted_positives),
        "recall_score": safe_divide(true_positives, support),
        "f1": safe_divide(
            f"2 * {true_positives}", f"{support} + {predicted_positives}"
        ),
    }
    return f"struct({', '.join(f'{sql} AS {name}' for name, sql in metrics.items())})"


def with_rounded_scores(scorecards_df: DataFrame) -> DataFrame:
    """Round metrics for reporting and comparison. Apply this last so no metric is derived from rounded values."""
    return scorecards_df.withColumns(
        {name: expr(round_half_even(name, METRIC_DECIMALS)) for name in METRIC_COLUMNS}
    )


def with_weakest_class(scorecards_df: DataFrame) -> DataFrame:
    """Add the class with the lowest rounded F1 and its score, breaking ties by lowest class code."""
    f1_sql = round_half_even("c.f1", METRIC_DECIMALS)
    weakest_sql = f"array_min(transform(per_class, c -> struct({f1_sql} AS f1, c.class_code AS code)))"
    return scorecards_df.selectExpr(
        "*", f"{weakest_sql}.code AS weakest_class", f"{weakest_sql}.f1 AS weakest_f1"
    )


def explode_per_class_metrics(
    scorecards_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return one row per scorecard and class, with rounded precision, recall and F1."""
    per_class_df = with_weakest_class(scorecards_df).selectExpr(
        *keys, "weakest_class", "inline(per_class)"
    )
    metric_exprs = (
        f"{round_half_even(name, METRIC_DECIMALS)} AS {name}"
        for name in ("precision_score", "recall_score", "f1")
    )
    return per_class_df.selectExpr(
        *keys,
        "class_code",
        "support",
        *metric_exprs,
        "class_code = weakest_class AS is_weakest",
    )


def explode_confusion_matrix(
    scorecards_df: DataFrame, keys: Sequence[str], contract: Contract = SHOP_CONTRACT
) -> DataFrame:
    """Return one row per scorecard, true class and predicted class, including zero counts."""
    class_codes_sql = f"array({sql_literal_list(contract.classes)})"
    matrix_rows_df = scorecards_df.selectExpr(
        *keys, "posexplode(confusion) AS (true_slot, cells)"
    )
    return matrix_rows_df.selectExpr(
        "*", "posexplode(cells) AS (predicted_slot, examples)"
    ).selectExpr(
        *keys,
        f"{class_codes_sql}[true_slot] AS true_class",
        f"{class_codes_sql}[predicted_slot] AS predicted_class",
        "examples",
        "aggregate(cells, 0L, (total, cell) -> total + cell) AS true_total",
    )


def mark_best_trials(scorecards_df: DataFrame) -> DataFrame:
    """Round validation scorecards and flag each candidate's best trial in `is_best`. Ties go to the earliest trial."""
    is_best_sql = f"row_number() OVER (PARTITION BY candidate_id ORDER BY {_RANKING_ORDER}, trial_no) = 1"
    return with_rounded_scores(scorecards_df).withColumn("is_best", expr(is_best_sql))


def rank_candidates(scorecards_df: DataFrame) -> DataFrame:
    """Rank each candidate's best trial in `place` by macro-F1, weighted F1, accuracy, log loss, then candidate ID."""
    rank_sql = f"row_number() OVER (ORDER BY {_RANKING_ORDER}, log_loss ASC NULLS LAST, candidate_id)"
    return (
        mark_best_trials(scorecards_df)
        .where("is_best")
        .selectExpr(
            *MODEL_KEY,
            f"bigint({rank_sql}) AS place",
            "macro_f1",
            "weighted_f1",
            "accuracy",
            "log_loss",
        )
    )
