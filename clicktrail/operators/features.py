"""Point-in-time features and the next-category label."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from clicktrail.contract import (
    CATEGORY_COLUMN,
    NO_CATEGORY,
    ORDER,
    SESSION_COLUMNS,
    SHOP_CONTRACT,
    SPLITS,
    Contract,
)
from clicktrail.functions.numeric import score_for_class, argmax_class
from clicktrail.functions.sessions import SESSION_KEY_SQL, split_for_month
from clicktrail.operators.blocks import SessionBlocks
from clicktrail.operators.cleaning import build_clean_blocks
from clicktrail.operators.counting import fill_missing_counts

CURRENT = "current_main_category"
PREVIOUS_CATEGORY = "prev_main_category"
LABEL = "next_main_category"

# Feature table columns grouped by role, in schema order.
ID_COLUMNS = ("session_key", "session_id", "year", "month", "day", ORDER)
CATEGORICAL_PREDICTORS = (
    CURRENT,
    PREVIOUS_CATEGORY,
    "colour",
    "location",
    "model_photography",
    "price_2",
    "page",
    "country",
)
NUMERIC_PREDICTORS = (
    "price",
    "clicks_so_far",
    "distinct_categories_so_far",
    "count_current_category_so_far",
)
PREDICTORS = (*CATEGORICAL_PREDICTORS, *NUMERIC_PREDICTORS)
FEATURE_COLUMNS = (*ID_COLUMNS, *PREDICTORS, "split", LABEL)
COLUMN_ROLES = {
    "identifiers": ID_COLUMNS,
    "categorical": CATEGORICAL_PREDICTORS,
    "numeric": NUMERIC_PREDICTORS,
    "split": "split",
    "label": LABEL,
}
FEATURE_SCHEMA = ", ".join(
    f"{name} {'string' if name in ('session_key', 'split') else 'bigint'}"
    for name in FEATURE_COLUMNS
)

HISTORY_PREDICTORS = (
    CURRENT,
    PREVIOUS_CATEGORY,
    "clicks_so_far",
    "distinct_categories_so_far",
    "count_current_category_so_far",
)

# Click columns that the features are derived from.
FEATURE_INPUTS = (
    CATEGORY_COLUMN,
    "colour",
    "location",
    "model_photography",
    "price_2",
    "page",
    "country",
    "price",
)

RECENT_CLICKS = 5


def with_history_features(
    blocks: SessionBlocks, contract: Contract = SHOP_CONTRACT
) -> DataFrame:
    """Return every click with its session history features and `seen`, the running click count per class.

    An existing `seen` value on the first click seeds the running counts. After a gap in click_order, clicks_so_far
    is less than click_order and the other history features are invalid.
    """
    initial_counts_sql = "seen" if "seen" in blocks.rows.columns else "array()"
    count_exprs = {
        f"seen_{code}": f"coalesce(get({initial_counts_sql}, {class_index}), int({CATEGORY_COLUMN} = {code}))"
        for class_index, code in enumerate(contract.classes)
    }
    clicks_df = (
        blocks.shifted(category_before=(CATEGORY_COLUMN, -1))
        .running_sums(count_exprs)
        .clicks()
        .drop("seen")
    )
    class_counts_sql = f"array({', '.join(count_exprs)})"
    return clicks_df.selectExpr(
        "*",
        f"{class_counts_sql} AS seen",
        f"{CATEGORY_COLUMN} AS {CURRENT}",
        f"coalesce(category_before, {NO_CATEGORY}) AS {PREVIOUS_CATEGORY}",
        f"{' + '.join(count_exprs)} AS clicks_so_far",
        f"{' + '.join(f'bigint({name} > 0)' for name in count_exprs)} AS distinct_categories_so_far",
        f"{score_for_class(class_counts_sql, CATEGORY_COLUMN, contract.classes)} AS count_current_category_so_far",
    ).drop("category_before", *count_exprs)


def with_click_predictors(
    clicks_df: DataFrame, contract: Contract = SHOP_CONTRACT
) -> DataFrame:
    """Add predictors, session_key, split and the label to clean clicks. The label is null where `is_latest` is true.

    Existing columns with these names are overwritten, and all other columns are preserved.
    """
    derived_exprs = {
        "session_key": SESSION_KEY_SQL,
        "split": split_for_month(contract=contract),
        "is_latest": f"{LABEL} IS NULL",
    }
    blocks = SessionBlocks.of(
        clicks_df.drop(*derived_exprs, *HISTORY_PREDICTORS, LABEL), reach=1
    )
    features_df = with_history_features(
        blocks.shifted(**{LABEL: (CATEGORY_COLUMN, 1)}), contract
    ).drop("seen")
    return features_df.selectExpr(
        "*", *(f"{sql} AS {name}" for name, sql in derived_exprs.items())
    )


def build_features_from_blocks(
    blocks: SessionBlocks,
    contract: Contract = SHOP_CONTRACT,
    columns: Sequence[str] = FEATURE_COLUMNS,
    keep_last: bool = False,
) -> DataFrame:
    """Build the requested feature table columns from blocks of clean clicks that contain `FEATURE_INPUTS`.

    If `keep_last` is true, also include each session's last click, with a null label.
    """
    clicks_df = with_history_features(
        blocks.shifted(**{LABEL: (CATEGORY_COLUMN, 1)}), contract
    )
    examples_df = clicks_df if keep_last else clicks_df.where(f"{LABEL} IS NOT NULL")
    derived_exprs = {
        "session_key": SESSION_KEY_SQL,
        "split": split_for_month(contract=contract),
    }
    return examples_df.selectExpr(
        *(f"{derived_exprs.get(name, name)} AS {name}" for name in columns)
    )


def build_features(
    clicks_df: DataFrame, contract: Contract = SHOP_CONTRACT
) -> DataFrame:
    """Build the feature table from clean clicks: one row per non-final click, labelled with the next click's category."""
    return build_features_from_blocks(
        SessionBlocks.of(
            clicks_df.selectExpr(*SESSION_COLUMNS, ORDER, *FEATURE_INPUTS)
        ),
        contract,
    )


def build_features_from_log(
    log_df: DataFrame,
    contract: Contract = SHOP_CONTRACT,
    columns: Sequence[str] = FEATURE_COLUMNS,
) -> DataFrame:
    """Clean a click log and build the requested feature columns, using one less shuffle than cleaning separately."""
    input_cols = [
        name for name in FEATURE_INPUTS if name == CATEGORY_COLUMN or name in columns
    ]
    return build_features_from_blocks(
        build_clean_blocks(log_df, input_cols, contract), contract, columns
    )


def select_model_input(features_df: DataFrame, split: str) -> DataFrame:
    """Select the predictors and label for one split. Identifier columns are excluded from model input."""
    return features_df.where(f"split = '{split}'").select(*PREDICTORS, LABEL)


def with_category_runs(
    blocks: SessionBlocks, contract: Contract = SHOP_CONTRACT
) -> DataFrame:
    """Return every click with `run_length` (consecutive clicks in its category so far) and `came_from_category`.

    A run starts right after the latest click in any other category, which is tracked across blocks with running maxima.
    """
    latest_order_exprs = {
        f"latest_{code}": f"if({CATEGORY_COLUMN} = {code}, {ORDER}, 0)"
        for code in contract.classes
    }
    other_category_orders_sql = ", ".join(
        f"if({CATEGORY_COLUMN} = {code}, 0, latest_{code})" for code in contract.classes
    )
    clicks_df = (
        blocks.running_maxima(latest_order_exprs)
        .clicks()
        .selectExpr("*", f"array({other_category_orders_sql}) AS elsewhere")
    )
    prev_run_category_sql = f"if(array_max(elsewhere) = 0, {NO_CATEGORY}, {argmax_class('elsewhere', contract.classes)})"
    return clicks_df.selectExpr(
        "*",
        f"{ORDER} - array_max(elsewhere) AS run_length",
        f"{prev_run_category_sql} AS came_from_category",
    ).drop("elsewhere", *latest_order_exprs)


def build_recent_transition_features(
    blocks: SessionBlocks, contract: Contract = SHOP_CONTRACT
) -> DataFrame:
    """Build run features for each labelled click, plus distinct categories and switches over the last five clicks."""
    lag_specs = {
        f"back_{offset}": (CATEGORY_COLUMN, -offset)
        for offset in range(1, RECENT_CLICKS)
    }
    recent_cols = [CATEGORY_COLUMN, *lag_specs]
    presence_flags = (
        f"bigint(coalesce({code} IN ({', '.join(recent_cols)}), false))"
        for code in contract.classes
    )
    switch_flags = (
        f"bigint(coalesce({current_col} != {prev_col}, false))"
        for current_col, prev_col in zip(recent_cols, recent_cols[1:])
    )
    clicks_df = with_category_runs(
        blocks.shifted(**lag_specs, **{LABEL: (CATEGORY_COLUMN, 1)}), contract
    )
    return clicks_df.where(f"{LABEL} IS NOT NULL").selectExpr(
        f"{SESSION_KEY_SQL} AS session_key",
        ORDER,
        f"coalesce(back_2, {NO_CATEGORY}) AS prev2_main_category",
        "run_length",
        "came_from_category",
        f"{' + '.join(presence_flags)} AS recent_categories",
        f"{' + '.join(switch_flags)} AS recent_switches",
        LABEL,
    )


def split_manifest(
    transitions_df: DataFrame, contract: Contract = SHOP_CONTRACT
) -> DataFrame:
    """Count labelled rows, sessions and rows per class for each split, from transitions or a feature table.

    Sessions are counted by their first transition, which avoids a distinct count.
    """
    class_cols = [f"class_{code}" for code in contract.classes]
    counts_df = transitions_df.groupBy("split").agg(
        expr("count(*) AS labelled_rows"),
        expr(f"count_if({ORDER} = 1) AS sessions"),
        *(
            expr(f"count_if({LABEL} = {code}) AS class_{code}")
            for code in contract.classes
        ),
    )
    all_present_sql = " AND ".join(f"{name} > 0" for name in class_cols)
    return fill_missing_counts(counts_df, split=SPLITS).selectExpr(
        "*", f"{all_present_sql} AS all_classes_present"
    )
