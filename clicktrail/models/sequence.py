"""A sequence model of whole sessions: a mixture of Markov chains (Cadez et al., 2003).

Each session belongs to one of a few latent components, or browsing styles. A component gives the probability of the
next category conditional on the current category, the category the session came from, and whether it has just
switched. Each observed transition updates the posterior over components, so predictions improve as a session goes on.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktrail.contract import (
    CATEGORY_COLUMN,
    NO_CATEGORY,
    ORDER,
    SESSION_COLUMNS,
    SHOP_CONTRACT,
    Contract,
)
from clicktrail.errors import ConvergenceError
from clicktrail.functions.literals import sql_literal_list, sql_literal
from clicktrail.functions.numeric import score_for_class, argmax_class, class_index
from clicktrail.functions.sessions import depth_bucket, split_for_month
from clicktrail.models.base import Classifier
from clicktrail.models.passes import TrainingRows
from clicktrail.operators.blocks import SessionBlocks
from clicktrail.operators.counting import count_by
from clicktrail.operators.evaluation import PROBABILITY_CLIP
from clicktrail.operators.features import CURRENT, LABEL, with_category_runs
from clicktrail.sources.storage import Location

# Each context is smoothed with this many pseudocounts, distributed according to the next coarser model.
PRIOR_PSEUDOCOUNT = 20


def build_session_transitions(
    blocks: SessionBlocks, contract: Contract = SHOP_CONTRACT
) -> DataFrame:
    """Return one row per transition, with the sequence model's input columns."""
    transitions_df = with_category_runs(
        blocks.shifted(**{LABEL: (CATEGORY_COLUMN, 1)}), contract
    ).where(f"{LABEL} IS NOT NULL")
    return transitions_df.selectExpr(
        *SESSION_COLUMNS,
        ORDER,
        f"{split_for_month(contract=contract)} AS split",
        "int(run_length = 1) AS just_arrived",
        "came_from_category",
        f"{CATEGORY_COLUMN} AS {CURRENT}",
        LABEL,
    )


def _context_offset(classes: Sequence[int]) -> str:
    """Return SQL for a context's offset in the flattened (just arrived, origin, current, next) transition table."""
    origin_index = f"just_arrived * {len(classes) + 1} + {class_index('came_from_category', [NO_CATEGORY, *classes])}"
    return f"(({origin_index}) * {len(classes)} + {class_index(CURRENT, classes)}) * {len(classes)}"


def _transition_index(classes: Sequence[int]) -> str:
    return f"{_context_offset(classes)} + {class_index(LABEL, classes)}"


def _smooth_counts(counts: np.ndarray, prior: np.ndarray | float) -> np.ndarray:
    return (counts + PRIOR_PSEUDOCOUNT * prior) / (
        counts.sum(axis=-1, keepdims=True) + PRIOR_PSEUDOCOUNT
    )


def _scale_stay_odds(probs: np.ndarray, odds_ratio: float) -> np.ndarray:
    """Multiply the odds of staying in the same category by `odds_ratio` and renormalize."""
    scaled = probs * odds_ratio ** np.eye(probs.shape[-1])
    return scaled / scaled.sum(axis=-1, keepdims=True)


def _estimate_component_probs(
    counts: np.ndarray, pooled_probs: np.ndarray
) -> np.ndarray:
    """Estimate a component's probabilities. Sparse contexts shrink to `pooled_probs`, adjusted for its stay odds."""
    stay_mask = np.eye(pooled_probs.shape[-1], dtype=bool)
    expected_counts = counts.sum(axis=-1, keepdims=True) * pooled_probs
    observed_odds, expected_odds = (
        (table[..., stay_mask].sum() + 1) / (table[..., ~stay_mask].sum() + 1)
        for table in (counts, expected_counts)
    )
    return _smooth_counts(
        counts, _scale_stay_odds(pooled_probs, observed_odds / expected_odds)
    )


def _make_e_step(
    weights: np.ndarray, probs: np.ndarray
) -> Callable[[pa.RecordBatch], np.ndarray]:
    """Return a function computing a batch's log-likelihood and expected session and transition counts per component."""
    log_weights = np.log(weights)
    log_probs = np.log(probs.reshape(len(weights), -1))

    def e_step(batch: pa.RecordBatch) -> np.ndarray:
        cells = batch["cells"].flatten()
        session_counts = batch["sessions"].to_numpy()
        transition_counts = np.zeros((len(batch), log_probs.shape[1]))
        row_indices = np.repeat(
            np.arange(len(batch)), batch["cells"].value_lengths().to_numpy()
        )
        transition_counts[row_indices, cells.field("cell").to_numpy()] = cells.field(
            "moves"
        ).to_numpy()
        log_joint = log_weights + transition_counts @ log_probs.T
        log_likelihood = np.logaddexp.reduce(log_joint, axis=1)
        responsibilities = (
            np.exp(log_joint - log_likelihood[:, None]) * session_counts[:, None]
        )
        return np.concatenate(
            [
                [log_likelihood @ session_counts],
                responsibilities.sum(axis=0),
                (responsibilities.T @ transition_counts).ravel(),
            ]
        )

    return e_step


@dataclass(frozen=True)
class MarkovMixtureModel(Classifier):
    """A Markov chain mixture. Component k has mixing weight `weights[k]` and flattened transition table `chances[k]`."""

    family = "browsing_styles"
    inputs = ("just_arrived", "came_from_category", CURRENT)

    classes: Sequence[int]
    weights: Sequence[float]
    chances: Sequence[Sequence[float]]

    @classmethod
    def fit(
        cls,
        transitions_df: DataFrame,
        styles: int = 4,
        tolerance: float = 1e-4,
        contract: Contract = SHOP_CONTRACT,
    ) -> MarkovMixtureModel:
        """Run expectation-maximization until the log-likelihood per transition improves by at most `tolerance`.

        Each session is reduced to its transition counts, and sessions with identical counts become one weighted row.
        """
        classes = list(contract.classes)
        num_classes = len(contract.classes)
        cells_df = transitions_df.selectExpr(
            *SESSION_COLUMNS, f"{_transition_index(classes)} AS cell"
        )
        pooled_counts = np.zeros((2, num_classes + 1, num_classes, num_classes))
        for cell, counts in count_by(cells_df, ["cell"], "moves").collect():
            pooled_counts.flat[cell] = counts
        pooled_probs = _smooth_counts(
            pooled_counts,
            _smooth_counts(pooled_counts.sum(axis=(0, 1)), 1 / num_classes),
        )

        by_session = count_by(cells_df, [*SESSION_COLUMNS, "cell"], "moves").groupBy(
            *SESSION_COLUMNS
        )
        sessions_df = by_session.agg(
            F.expr("sort_array(collect_list(struct(cell, moves))) AS cells")
        )
        training_rows = TrainingRows.of(count_by(sessions_df, ["cells"], "sessions"))

        # Initialize the components so that they differ only in their odds of staying in a category.
        weights = np.full(styles, 1 / styles)
        prev_log_likelihood = -np.inf
        probs = np.stack(
            [
                _scale_stay_odds(pooled_probs, odds_ratio)
                for odds_ratio in np.geomspace(1 / 4, 4, styles)
            ]
        )
        while pooled_counts.any():
            (log_likelihood,), session_counts, counts = np.split(
                training_rows.add_up(_make_e_step(weights, probs)), [1, 1 + styles]
            )
            weights = (session_counts + 1) / (session_counts + 1).sum()
            probs = np.stack(
                [
                    _estimate_component_probs(component_counts, pooled_probs)
                    for component_counts in counts.reshape(probs.shape)
                ]
            )
            if not np.isfinite(log_likelihood):
                raise ConvergenceError(
                    f"the log-likelihood of the sessions is {log_likelihood}"
                )
            if log_likelihood - prev_log_likelihood <= tolerance * pooled_counts.sum():
                break
            prev_log_likelihood = log_likelihood
        return cls(classes, weights.tolist(), probs.reshape(styles, -1).tolist())

    def with_probabilities(self, df: DataFrame) -> DataFrame:
        """Score complete sessions from `build_session_transitions`. A row's own label and later rows never affect it."""
        components = range(len(self.weights))
        prob_tables = [f"array({sql_literal_list(probs)})" for probs in self.chances]
        log_prob_exprs = {
            f"evidence_{k}": f"ln(get({prob_tables[k]}, cell))" for k in components
        }
        blocks = SessionBlocks.of(
            df.selectExpr("*", f"{_transition_index(self.classes)} AS cell"), reach=0
        )
        cumulative_df = blocks.running_sums(log_prob_exprs, earlier_only=True).clicks()

        max_log_likelihood = f"array_max(array({', '.join(log_prob_exprs)}))"
        posterior_exprs = {
            f"belief_{k}": f"{sql_literal(self.weights[k])} * exp(evidence_{k} - {max_log_likelihood})"
            for k in components
        }
        posterior_df = cumulative_df.selectExpr(
            "*",
            f"{_context_offset(self.classes)} AS first_cell",
            *(f"{expr} AS {name}" for name, expr in posterior_exprs.items()),
            *(f"{prob_tables[k]} AS table_{k}" for k in components),
        )
        mixture_exprs = (
            " + ".join(
                f"belief_{k} * get(table_{k}, first_cell + {class_idx})"
                for k in components
            )
            for class_idx in range(len(self.classes))
        )
        probs_sql = ", ".join(
            f"({expr}) / ({' + '.join(posterior_exprs)})" for expr in mixture_exprs
        )
        return posterior_df.selectExpr(
            *df.columns, f"array({probs_sql}) AS probabilities"
        )

    def save(self, model_dir: Location) -> None:
        (model_dir / "styles.json").write_json(asdict(self))

    @classmethod
    def load(cls, model_dir: Location) -> MarkovMixtureModel:
        return cls(**(model_dir / "styles.json").read_json())


def predict_switches(model: Classifier, transitions_df: DataFrame) -> DataFrame:
    """Add `switched` (the category changed), its predicted probability `p_switch`, and the likeliest `switch_target`."""
    masked_probs = (
        f"if({CURRENT} = {code}, -1D, probabilities[{class_idx}])"
        for class_idx, code in enumerate(model.classes)
    )
    target_scores = f"array({', '.join(masked_probs)})"
    return model.predict_labelled(transitions_df).selectExpr(
        "*",
        f"{LABEL} != {CURRENT} AS switched",
        f"1 - {score_for_class('probabilities', CURRENT, model.classes)} AS p_switch",
        f"{argmax_class(target_scores, model.classes)} AS switch_target",
    )


def evaluate_switch_predictions(predictions_df: DataFrame) -> DataFrame:
    """Compute log loss, Brier score and target accuracy of `predict_switches` output per split and depth bucket."""
    p_outcome = f"greatest(if(switched, p_switch, 1 - p_switch), {sql_literal(PROBABILITY_CLIP)})"
    return predictions_df.groupBy(
        "split", F.expr(f"{depth_bucket(ORDER)} AS bucket")
    ).agg(
        F.expr("count(*) AS moves"),
        F.expr("count_if(switched) AS switches"),
        F.expr(f"avg(-ln({p_outcome})) AS switch_log_loss"),
        F.expr("avg(pow(p_switch - int(switched), 2)) AS switch_brier_score"),
        F.expr(
            "avg(if(switched, int(switch_target = true_class), NULL)) AS target_accuracy"
        ),
    )
