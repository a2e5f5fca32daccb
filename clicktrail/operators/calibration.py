"""Probability calibration: reliability tables and temperature scaling."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from clicktrail.contract import SHOP_CONTRACT, TEST, VALIDATION, Contract
from clicktrail.functions.literals import sql_literal_list, sql_literal
from clicktrail.functions.numeric import score_for_class
from clicktrail.operators.evaluation import MODEL_KEY, MODEL_SPLIT_KEY
from clicktrail.operators.lookup import join_lookup
from clicktrail.sources.storage import materialize

PROBABILITY_FLOOR = 1e-6

# Log-spaced search grid from 0.1 to 10. The loss is convex in the inverse temperature and flat enough near its
# minimum that, with four classes, the best grid point is within 0.003 of it.
INVERSE_TEMPERATURES = tuple(10 ** (step / 16) for step in range(-16, 17))


def build_calibration_table(predictions: DataFrame, bins: int = 10) -> DataFrame:
    """Return the example count, mean confidence and accuracy per model, split and equal-width `confidence` bin."""
    bin_index_sql = " + ".join(
        f"bigint(confidence >= {sql_literal(edge / bins)})" for edge in range(1, bins)
    )
    return (
        predictions.where("confidence BETWEEN 0 AND 1")
        .groupBy(*MODEL_SPLIT_KEY, expr(f"{bin_index_sql} AS bin_no"))
        .agg(
            expr("count(*) AS examples"),
            expr("avg(confidence) AS mean_confidence"),
            expr("count_if(true_class = predicted_class) / count(*) AS accuracy"),
        )
    )


def calibrate(
    prediction_log: DataFrame, contract: Contract = SHOP_CONTRACT
) -> DataFrame:
    """Apply temperature scaling (Guo et al., 2017) to the validation and test rows, returning `p_<class>` columns.

    Each model's floored probabilities are raised to the inverse temperature that minimizes its validation log loss,
    then renormalized. The grid search covers all models in one pass. Models without validation rows are dropped,
    as are rows that lack a known class or a valid probability for every class.
    """
    classes = contract.classes
    logit_columns = [f"logit_{code}" for code in classes]
    in_range = " AND ".join(
        f"get(probabilities, {index}) BETWEEN 0 AND 1" for index in range(len(classes))
    )
    valid_predictions = prediction_log.where(
        f"split IN ({sql_literal_list([VALIDATION, TEST])}) AND true_class IN ({sql_literal_list(classes)}) "
        f"AND size(probabilities) = {len(classes)} AND {in_range}"
    )
    logits = valid_predictions.selectExpr(
        "example_id",
        *MODEL_SPLIT_KEY,
        "true_class",
        *(
            f"ln(greatest(probabilities[{index}], {sql_literal(PROBABILITY_FLOOR)})) AS {name}"
            for index, name in enumerate(logit_columns)
        ),
    ).distinct()

    normalizer = " + ".join(f"exp(power * {name})" for name in logit_columns)
    true_logit = score_for_class(
        f"array({', '.join(logit_columns)})", "true_class", classes
    )
    validation = logits.where(f"split = '{VALIDATION}'").selectExpr(
        "*", f"{true_logit} AS true_logit"
    )
    candidates = validation.selectExpr(
        "*", f"explode(array({sql_literal_list(INVERSE_TEMPERATURES)})) AS power"
    )
    losses = candidates.groupBy(*MODEL_KEY, "power").agg(
        expr(f"bround(avg(ln({normalizer}) - power * true_logit), 9) AS loss")
    )
    best_inverse_temperatures = materialize(
        losses.groupBy(*MODEL_KEY).agg(
            expr("min_by(power, struct(loss, abs(ln(power)), power)) AS power")
        )
    )
    return join_lookup(
        logits, best_inverse_temperatures, MODEL_KEY, spread_by=["example_id"]
    ).selectExpr(
        "example_id",
        *MODEL_SPLIT_KEY,
        "true_class",
        *(
            f"exp(power * logit_{code}) / ({normalizer}) AS p_{code}"
            for code in classes
        ),
    )
