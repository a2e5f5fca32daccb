"""Analyze category transitions within sessions.

A transition pairs a clean click with the next click in its session. Functions that take transitions also accept
pre-aggregated rows with the count in a `moves` column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from clicktrail.contract import (
    CATEGORY_COLUMN,
    NO_CATEGORY,
    SESSION_COLUMNS,
    SHOP_CONTRACT,
    SPLITS,
    TRAIN,
    Contract,
)
from clicktrail.functions.literals import sql_literal_list
from clicktrail.functions.numeric import (
    score_for_class,
    percent,
    safe_divide,
    stickiness_grade,
)
from clicktrail.functions.sessions import split_filter, split_for_month
from clicktrail.operators.blocks import SessionBlocks
from clicktrail.operators.counting import count_by, fill_missing_counts
from clicktrail.operators.features import CURRENT, LABEL, with_category_runs
from clicktrail.operators.labels import with_label
from clicktrail.operators.ordering import with_next_value
from clicktrail.sources.storage import materialize

SEGMENT_COLUMNS = (
    "country",
    "page",
    "colour",
    "location",
    "model_photography",
    "price_2",
)

_CLASSES_PER_TILE = 1_000


def with_next_category(
    blocks: SessionBlocks, contract: Contract = SHOP_CONTRACT
) -> DataFrame:
    """Return each click with its split, current category and next category (null for a session's last click)."""
    clicks = blocks.shifted(**{LABEL: (CATEGORY_COLUMN, 1)}).clicks()
    return clicks.selectExpr(
        "*",
        f"{CATEGORY_COLUMN} AS {CURRENT}",
        f"{split_for_month(contract=contract)} AS split",
    )


def build_category_transitions(
    blocks: SessionBlocks, contract: Contract = SHOP_CONTRACT
) -> DataFrame:
    """Return one row per transition, with the columns of its first click."""
    return with_next_category(blocks, contract).where(f"{LABEL} IS NOT NULL")


def compute_transition_shares(
    transitions: DataFrame, contract: Contract = SHOP_CONTRACT
) -> DataFrame:
    """Compute the transition count and row percentage for every (from_code, to_code) pair, including zero counts."""
    counts = count_by(transitions, [CURRENT, LABEL], "moves").toDF(
        "from_code", "to_code", "moves"
    )
    filled_df = fill_missing_counts(
        counts, from_code=contract.classes, to_code=contract.classes
    )
    return filled_df.selectExpr(
        "*",
        f"{percent('moves', 'sum(moves) OVER (PARTITION BY from_code)')} AS probability_pct",
    )


def _with_pair_labels(pairs: DataFrame, codebook: DataFrame) -> DataFrame:
    for prefix in ("from", "to"):
        pairs = with_label(
            pairs, codebook, CATEGORY_COLUMN, f"{prefix}_code", f"{prefix}_label"
        )
    return pairs


def build_transition_matrix(
    transitions: DataFrame, codebook: DataFrame, contract: Contract = SHOP_CONTRACT
) -> DataFrame:
    """Return the result of `compute_transition_shares` with display labels."""
    labelled_df = _with_pair_labels(
        compute_transition_shares(transitions, contract), codebook
    )
    return labelled_df.select(
        "from_code", "from_label", "to_code", "to_label", "moves", "probability_pct"
    )


def pivot_transition_matrix(
    transitions: DataFrame, codebook: DataFrame, contract: Contract = SHOP_CONTRACT
) -> DataFrame:
    """Pivot the row percentages into one column per next category, for each split and for 'all'."""
    scoped_counts = count_by(
        transitions, ["split", CURRENT, LABEL], "moves"
    ).selectExpr(
        "explode(array('all', split)) AS scope",
        f"{CURRENT} AS from_code",
        LABEL,
        "moves",
    )
    count_exprs = {
        code: f"sum(moves) FILTER (WHERE {LABEL} = {code})" for code in contract.classes
    }
    matrix = scoped_counts.groupBy("scope", "from_code").agg(
        expr("sum(moves) AS moves"),
        *(
            expr(f"{percent(count, 'sum(moves)')} AS to_{code}_pct")
            for code, count in count_exprs.items()
        ),
    )
    filled_df = fill_missing_counts(
        matrix, scope=("all", *SPLITS), from_code=contract.classes
    )
    labelled_df = with_label(
        filled_df, codebook, CATEGORY_COLUMN, "from_code", "from_label"
    )
    return labelled_df.select("scope", "from_code", "from_label", *matrix.columns[2:])


def compute_category_stickiness(
    transitions: DataFrame, codebook: DataFrame, contract: Contract = SHOP_CONTRACT
) -> DataFrame:
    """Return one row with the self-transition rate and the category switch with the highest rounded percentage.

    Ties are broken by the lowest pair of codes. If there are no switches, both codes are 0.
    """
    top_switch_sql = (
        "min_by(struct(from_code, to_code, moves, probability_pct), struct(-probability_pct, from_code, to_code)) "
        "FILTER (WHERE from_code != to_code AND probability_pct > 0)"
    )
    totals = compute_transition_shares(transitions, contract).selectExpr(
        "sum(moves) AS moves",
        "sum(if(from_code = to_code, moves, 0)) AS same_moves",
        f"{top_switch_sql} AS switch",
    )
    same_pct = percent("same_moves", "moves")
    summary_df = totals.selectExpr(
        "*",
        f"coalesce(switch.from_code, {NO_CATEGORY}) AS from_code",
        f"coalesce(switch.to_code, {NO_CATEGORY}) AS to_code",
    )
    return _with_pair_labels(summary_df, codebook).selectExpr(
        "moves",
        "same_moves",
        f"{same_pct} AS same_pct",
        f"{stickiness_grade(same_pct)} AS grade",
        "from_code",
        "from_label",
        "to_code",
        "to_label",
        "coalesce(switch.moves, 0) AS switch_moves",
        "coalesce(switch.probability_pct, 0D) AS switch_pct",
    )


def compute_segment_stickiness(
    transitions: DataFrame, columns: Sequence[str] = SEGMENT_COLUMNS
) -> DataFrame:
    """Compute the transition count, distinct sessions and self-transition rate per first-click code of each column."""
    flagged_df = transitions.selectExpr(
        *SESSION_COLUMNS, *columns, f"{CURRENT} = {LABEL} AS stayed"
    )
    segments = flagged_df.unpivot(
        [*SESSION_COLUMNS, "stayed"], list(columns), "column_name", "code"
    )
    counts = segments.groupBy("column_name", "code").agg(
        expr("count(*) AS moves"),
        expr(f"count(DISTINCT {', '.join(SESSION_COLUMNS)}) AS sessions"),
        expr("count_if(stayed) AS same_moves"),
    )
    same_pct = percent("same_moves", "moves")
    return counts.selectExpr(
        "*", f"{same_pct} AS same_pct", f"{stickiness_grade(same_pct)} AS grade"
    )


def compute_monthly_drift(
    transitions: DataFrame, contract: Contract = SHOP_CONTRACT
) -> DataFrame:
    """Compute the total variation distance from the training next-category distribution, per month and category."""
    classes = contract.classes
    counts = count_by(transitions, ["month", CURRENT, LABEL], "moves")
    pivoted_df = counts.groupBy("month", expr(f"{CURRENT} AS from_code")).agg(
        expr("sum(moves) AS moves"),
        *(
            expr(f"sum(if({LABEL} = {code}, moves, 0)) AS to_{code}")
            for code in classes
        ),
    )

    def build_train_total_sql(count_col: str) -> str:
        return f"sum(if({split_filter(TRAIN, contract=contract)}, {count_col}, 0)) OVER (PARTITION BY from_code)"

    monthly_shares = ", ".join(f"to_{code} / moves" for code in classes)
    train_shares = ", ".join(
        f"try_divide({build_train_total_sql(f'to_{code}')}, {build_train_total_sql('moves')})"
        for code in classes
    )
    return pivoted_df.selectExpr(
        "*", f"array({monthly_shares}) AS own", f"array({train_shares}) AS trained"
    ).selectExpr(
        "month",
        "from_code",
        "moves",
        f"{score_for_class('own', 'from_code', classes)} AS stay_share",
        f"{score_for_class('trained', 'from_code', classes)} AS train_stay_share",
        "aggregate(zip_with(own, trained, (a, b) -> abs(a - b)), 0D, (total, gap) -> total + gap) / 2 AS drift",
    )


def count_category_runs(
    blocks: SessionBlocks, contract: Contract = SHOP_CONTRACT
) -> DataFrame:
    """Count runs of consecutive clicks in a category, by length and by whether they ended in a switch or an exit."""
    clicks = with_category_runs(
        blocks.shifted(**{LABEL: (CATEGORY_COLUMN, 1)}), contract
    )
    run_ends = clicks.where(f"{LABEL} IS DISTINCT FROM {CATEGORY_COLUMN}")
    return run_ends.groupBy(expr(f"{CATEGORY_COLUMN} AS category"), "run_length").agg(
        expr("count(*) AS runs"),
        expr(f"count({LABEL}) AS ended_by_switch"),
        expr(f"count_if({LABEL} IS NULL) AS ended_by_exit"),
    )


def forecast_categories(
    blocks: SessionBlocks, steps: int = 20, contract: Contract = SHOP_CONTRACT
) -> DataFrame:
    """Forecast state probabilities 1..`steps` clicks ahead of each category with a first-order Markov chain.

    State 0 is the absorbing state and means that the session has ended.
    """
    states = (NO_CATEGORY, *contract.classes)
    counts = count_by(
        with_next_category(blocks, contract).fillna(NO_CATEGORY, [LABEL]),
        [CURRENT, LABEL],
        "clicks",
    )

    def build_probability_sql(from_state: int, to_state: int) -> str:
        if from_state == NO_CATEGORY:
            return "1D" if to_state == NO_CATEGORY else "0D"
        sum_prefix = f"sum(clicks) FILTER (WHERE {CURRENT} = {from_state}"
        return safe_divide(f"{sum_prefix} AND {LABEL} = {to_state})", f"{sum_prefix})")

    matrix_columns = ", ".join(
        f"array({', '.join(build_probability_sql(from_state, to_state) for from_state in states)})"
        for to_state in states
    )
    horizons = (
        counts.selectExpr(
            f"array({matrix_columns}) AS ways_in", f"collect_set({CURRENT}) AS starts"
        )
        .selectExpr(
            "ways_in",
            f"array({sql_literal_list(states)}) AS states",
            "explode(starts) AS start_category",
        )
        .selectExpr("*", f"explode(sequence(1L, {int(steps)}L)) AS steps_ahead")
    )
    next_distribution = "transform(ways_in, way -> aggregate(zip_with(now, way, (a, b) -> a * b), 0D, (total, p) -> total + p))"
    initial_distribution = "transform(states, state -> double(state = start_category))"
    forecast_sql = f"aggregate(sequence(1L, steps_ahead), {initial_distribution}, (now, step) -> {next_distribution})"
    return horizons.selectExpr(
        "*", f"posexplode({forecast_sql}) AS (slot, probability)"
    ).selectExpr(
        "start_category", "steps_ahead", "states[slot] AS state", "probability"
    )


def compute_event_transitions(
    events: DataFrame, session_by: Sequence[str], order_by: Sequence[str], type_col: str
) -> DataFrame:
    """Compute the transition matrix for any table of ordered events, over the distinct values of `type_col`.

    `order_by` must be unique within a session. The result has a row for every pair of classes, so `type_col` should
    be a categorical column and not an identifier.
    """
    transitions = with_next_value(
        events, session_by, order_by, type_col, "to_type"
    ).withColumnRenamed(type_col, "from_type")
    counts = materialize(
        transitions.groupBy("from_type", "to_type").agg(expr("count(*) AS moves"))
    )
    classes = counts.select("from_type").distinct()
    # Cross join the classes in hash-bucketed tiles so that no single row, value or task has to hold them all.
    num_tiles = classes.count() // _CLASSES_PER_TILE + 1
    tiled_df = classes.selectExpr(
        "*",
        f"pmod(hash(from_type), {num_tiles})",
        f"explode(sequence(0, {num_tiles - 1}))",
    )
    from_df = tiled_df.toDF("from_type", "from_tile", "to_tile")
    to_df = tiled_df.toDF("to_type", "to_tile", "from_tile")
    class_pairs = from_df.join(to_df, ["from_tile", "to_tile"]).select(
        "from_type", "to_type"
    )
    filled_df = class_pairs.join(counts, ["from_type", "to_type"], "left").fillna(
        0, ["moves"]
    )
    return filled_df.selectExpr(
        "*",
        f"{percent('moves', 'sum(moves) OVER (PARTITION BY from_type)')} AS probability_pct",
    )
