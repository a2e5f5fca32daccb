"""Bootstrap test of whether the best model's macro-F1 margin over the other models exceeds sampling noise."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from clicktrail.contract import SHOP_CONTRACT, Contract
from clicktrail.functions.numeric import METRIC_DECIMALS, round_half_even, class_index
from clicktrail.operators.evaluation import (
    MODEL_KEY,
    rank_candidates,
    compute_scorecards,
)
from clicktrail.sources.storage import materialize

_WINNER_KEY = ("winner_id", "winner_trial_no")
_MARGIN_COLUMNS = ("margin", "margin_low", "margin_high")


def bootstrap_winner_margins(
    validation_predictions: DataFrame,
    confidence_level: float = 0.95,
    num_resamples: int = 10_000,
    seed: int = 42,
    contract: Contract = SHOP_CONTRACT,
) -> DataFrame:
    """Compute the winner's margin over each other model on shared examples, with a paired bootstrap interval.

    Both scores depend only on the joint counts of the two models' confusion matrix cells. Resampling examples with
    replacement is therefore equivalent to one multinomial draw over those few counts, so its cost is independent
    of the number of examples.
    """
    num_classes = len(contract.classes)
    predictions = materialize(validation_predictions)
    winner = (
        rank_candidates(compute_scorecards(predictions, MODEL_KEY, contract))
        .where("place = 1")
        .select(*MODEL_KEY)
    )
    cell_sql = f"{class_index('true_class', contract.classes)} * {num_classes} + {class_index('predicted_class', contract.classes)}"
    cells = predictions.selectExpr(*MODEL_KEY, "example_id", f"{cell_sql} AS cell")
    winner_cells = cells.join(broadcast(winner), list(MODEL_KEY), "left_semi").toDF(
        *_WINNER_KEY, "example_id", "winner_cell"
    )
    paired_df = cells.join(winner_cells, "example_id").where(
        "candidate_id != winner_id OR trial_no != winner_trial_no"
    )
    joint_counts = paired_df.groupBy(
        *MODEL_KEY, *_WINNER_KEY, "winner_cell", "cell"
    ).count()

    def compute_macro_f1(
        samples: np.ndarray, cell_indices: pa.ChunkedArray
    ) -> np.ndarray:
        confusion = (
            samples @ np.eye(num_classes * num_classes)[cell_indices.to_numpy()]
        ).reshape(-1, num_classes, num_classes)
        denominator = confusion.sum(axis=1) + confusion.sum(axis=2)
        return (2 * confusion.diagonal(axis1=1, axis2=2) / denominator.clip(1)).mean(
            axis=1
        )

    def compute_interval(group: pa.Table) -> pa.Table:
        group = group.sort_by([("winner_cell", "ascending"), ("cell", "ascending")])
        counts = group["count"].to_numpy()
        resampled_counts = np.random.default_rng(seed).multinomial(
            counts.sum(), counts / counts.sum(), num_resamples
        )
        samples = np.vstack([counts, resampled_counts])
        margin, *resampled_margins = compute_macro_f1(
            samples, group["winner_cell"]
        ) - compute_macro_f1(samples, group["cell"])
        bounds = np.quantile(
            resampled_margins,
            [(1 - confidence_level) / 2, (1 + confidence_level) / 2],
            method="inverted_cdf",
        )
        metrics = {
            "shared_examples": counts.sum(),
            **dict(zip(_MARGIN_COLUMNS, (margin, *bounds))),
        }
        return pa.Table.from_pylist(
            [group.select([*MODEL_KEY, *_WINNER_KEY]).to_pylist()[0] | metrics]
        )

    schema = (
        "candidate_id string, trial_no bigint, winner_id string, winner_trial_no bigint, shared_examples bigint, "
        + ", ".join(f"{name} double" for name in _MARGIN_COLUMNS)
    )
    margins = joint_counts.groupBy(*MODEL_KEY).applyInArrow(compute_interval, schema)
    return margins.withColumns(
        {name: expr(round_half_even(name, METRIC_DECIMALS)) for name in _MARGIN_COLUMNS}
    )
