"""How many more clicks follow a view of each product, if sessions went on as that product's clicks did.

With Q the chances of going from product to product, the expected clicks T from a view onwards, itself included,
solve (I - Q) T = 1. Every walk ends, because every session does, so there is exactly one solution.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Mapping

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import expr

from clicktrail.errors import ConvergenceError
from clicktrail.functions.literals import sql_literal
from clicktrail.sources.storage import IterationCheckpointer, materialize

_MAX_SEARCH_DIRECTIONS = 24

# The solver gives up if this many passes in a row fail to shorten the residual at all.
_MAX_STALLED_ITERATIONS = 8


def compute_expected_remaining_clicks(
    steps: DataFrame, tolerance: float = 1e-10
) -> DataFrame:
    """Per product of `product_steps`: its clicks, its exits and the expected number of further clicks.

    It takes as many passes over the steps as it needs to bring the relative error of every T within `tolerance`, and
    raises `NotConverged` if it cannot.
    """
    steps = materialize(steps)
    products = steps.groupBy(expr("from_product AS product")).agg(
        expr("sum(moves) AS click_count"),
        expr("sum(if(to_product IS NULL, moves, 0)) AS exits"),
    )
    solved = _solve_gcr(
        steps.where("to_product IS NOT NULL"), materialize(products), tolerance
    )
    return solved.selectExpr(
        *products.columns,
        "if(exits = click_count, 0D, total - 1) AS expected_remaining",
    )


def _solve_gcr(onward: DataFrame, products: DataFrame, tolerance: float) -> DataFrame:
    """The truncated generalized conjugate residual method (Eisenstat, Elman and Schultz, 1983).

    Repeating T <- 1 + QT would take as many passes as the longest walk has clicks, which a crawler makes
    billions; this method removes such slow modes in a pass or two each. It converges because, weighted by clicks,
    I - Q is positive definite. The largest residual bounds the relative error, as (I - Q)^-1 has no negative entry.

    A pass is one action: it stores the residual's `image` under I - Q, and measures all inner products on the way.
    """
    state = products.selectExpr("*", "0D AS total", "1D AS residual")
    relay = IterationCheckpointer()
    kept: list[int] = []
    shortest, idle = math.inf, 0
    for number in itertools.count():
        flows = onward.join(
            state.selectExpr("product AS to_product", "residual"), "to_product"
        )
        ahead = flows.groupBy(expr("from_product AS product")).agg(
            expr("sum(moves * residual) AS ahead")
        )
        imaged = state.join(ahead, "product", "left").selectExpr(
            *state.columns, "residual - coalesce(ahead, 0) / click_count AS image"
        )
        state, inner, error = _store(imaged, kept, relay)
        if error <= tolerance:
            return state

        length = inner["residual", "residual"]
        shortest, idle = (length, 0) if length < shortest else (shortest, idle + 1)
        if (
            idle == _MAX_STALLED_ITERATIONS
            or not 0 < inner["image", "image"] < math.inf
        ):
            raise ConvergenceError(
                f"the residual is still {error:.3g} after {number + 1} passes; does every walk end?"
            )
        state = _run_gcr_step(state, inner, kept, number)
        kept = [*kept, number][-_MAX_SEARCH_DIRECTIONS:]
        remembered = (
            f"{part}_{old}" for old in kept for part in ("direction", "image")
        )
        state = state.selectExpr(*products.columns, "total", "residual", *remembered)


def _store(
    state: DataFrame, kept: list[int], relay: IterationCheckpointer
) -> tuple[DataFrame, dict[tuple[str, str], float], float]:
    """The stored state, the inner products of its vectors, weighted by clicks, and the largest residual."""
    pairs = [("residual", "residual"), ("residual", "image"), ("image", "image")]
    pairs += [
        (left, f"image_{old}")
        for old in kept
        for left in ("residual", "image", f"image_{old}")
    ]
    sums = ", ".join(f"sum(click_count * {left} * {right})" for left, right in pairs)
    seen = Observation()
    measures = expr(f"concat_ws(' ', {sums}) AS inner"), expr(
        "coalesce(max(abs(residual)), 0D) AS error"
    )
    stored = relay.store(state.observe(seen, *measures))
    return (
        stored,
        dict(zip(pairs, map(float, seen.get["inner"].split()))),
        seen.get["error"],
    )


def _run_gcr_step(
    state: DataFrame,
    inner: Mapping[tuple[str, str], float],
    kept: list[int],
    number: int,
) -> DataFrame:
    """Add the direction whose image is orthogonal to the kept ones, and take the best step along each of them."""

    def along_kept(vector: str) -> dict[int, float]:
        return {
            old: inner[vector, f"image_{old}"]
            / (inner[f"image_{old}", f"image_{old}"] or 1)
            for old in kept
        }

    def combined(part: str, weights: Mapping[int, float]) -> str:
        return " + ".join(
            [
                "0D",
                *(
                    f"({sql_literal(weight)}) * {part}_{old}"
                    for old, weight in weights.items()
                ),
            ]
        )

    overlaps = along_kept("image")
    reach, length = (
        inner[vector, "image"]
        - sum(
            overlap * inner[vector, f"image_{old}"] for old, overlap in overlaps.items()
        )
        for vector in ("residual", "image")
    )
    # Where the difference has lost its digits, the step waits for the next pass, which measures the length itself.
    steps = {
        **along_kept("residual"),
        number: reach / length if length > 1e-9 * inner["image", "image"] else 0.0,
    }
    widened = state.selectExpr(
        "*",
        f"residual - ({combined('direction', overlaps)}) AS direction_{number}",
        f"image - ({combined('image', overlaps)}) AS image_{number}",
    )
    total = f"total + ({combined('direction', steps)})"
    residual = f"residual - ({combined('image', steps)})"
    return widened.withColumns({"total": expr(total), "residual": expr(residual)})
