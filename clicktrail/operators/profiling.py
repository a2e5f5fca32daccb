"""Profiling of unvalidated click data: exact statistics, or fast estimates from bounded-size sketches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from clicktrail.contract import (
    CLICK_COLUMNS,
    ORDER,
    PRODUCT_COLUMN,
    SESSION_COLUMNS,
    SHOP_CONTRACT,
    Contract,
)
from clicktrail.functions.literals import sql_literal_list
from clicktrail.functions.sessions import SESSION_KEY_SQL, split_for_month
from clicktrail.operators.blocks import SessionBlocks
from clicktrail.operators.counting import group_by_scope, build_value_grid

# HyperLogLog with 2^14 registers: standard error under 1%, using at most 8 kB.
SKETCH_PRECISION = 14
# The relative rank error of the quantile sketches is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000

_DISTINCT_MEASURES = {
    "sessions": SESSION_COLUMNS,
    "session_orders": (*SESSION_COLUMNS, ORDER),
    "session_products": (*SESSION_COLUMNS, PRODUCT_COLUMN),
    "products": (PRODUCT_COLUMN,),
}


def profile(clicks: DataFrame, contract: Contract = SHOP_CONTRACT) -> DataFrame:
    """Return exact shape, null, cardinality, range, duplicate, session and month stats as `(measure, item, amount)`.

    The table is scanned once. Each distinct row is unpivoted into one value per subject: each column, the session
    key, and the row's null count. All measures are derived from the counts of those values.
    """
    integer_cols = [rule.name for rule in contract.rules if rule.dtype == "bigint"]
    subject_exprs = {name: name for name in CLICK_COLUMNS}
    subject_exprs["session"] = SESSION_KEY_SQL
    subject_exprs["row"] = " + ".join(
        f"bigint({name} IS NULL)" for name in CLICK_COLUMNS
    )
    when_clauses = {
        name: f"WHEN {slot} THEN {value_sql}"
        for slot, (name, value_sql) in enumerate(subject_exprs.items())
    }
    numeric_clauses = [when_clauses.pop(name) for name in (*integer_cols, "row")]
    slot_sql = f"explode(sequence(0, {len(subject_exprs) - 1})) AS slot"
    unpivoted_df = (
        clicks.groupBy(*CLICK_COLUMNS)
        .count()
        .selectExpr("*", slot_sql)
        .selectExpr(
            "slot",
            f"CASE slot {' '.join(numeric_clauses)} END AS number",
            f"CASE slot {' '.join(when_clauses.values())} END AS text",
            "count",
        )
    )
    # Spark groups much faster on non-null keys, so encode each null as a placeholder value plus a flag.
    encoded_df = unpivoted_df.selectExpr(
        "slot",
        "number IS NOT NULL AS is_number",
        "text IS NOT NULL AS is_text",
        "coalesce(number, 0) AS number",
        "coalesce(string(text), '') AS text",
        "count",
    )
    encoded_counts = encoded_df.groupBy(
        "slot", "is_number", "is_text", "number", "text"
    ).agg(expr("sum(count) AS rows"), expr("count(*) AS distinct_rows"))
    zero_counts = build_value_grid(
        clicks.sparkSession, slot=range(len(subject_exprs))
    ).selectExpr("int(slot)", "NULL", "NULL", "0L", "0L")
    value_counts = encoded_counts.selectExpr(
        "slot",
        "if(is_number, number, NULL) AS number",
        "if(is_text, text, NULL) AS text",
        "rows",
        "distinct_rows",
    ).union(zero_counts)
    months_sql = f"if(slot = {CLICK_COLUMNS.index('month')} AND number IS NOT NULL, array(NULL, number), array(NULL))"
    totals = (
        value_counts.selectExpr("*", f"explode({months_sql}) AS month")
        .groupBy("slot", "month")
        .agg(
            expr("sum(rows) AS rows"),
            expr("sum(rows - distinct_rows) AS copies"),
            expr("sum(if(number IS NULL AND text IS NULL, rows, 0)) AS nulls"),
            expr("count(number) + count(text) AS cardinality"),
            expr("min(number) AS min"),
            expr("max(number) AS max"),
            expr(
                f"sum(if(slot = {len(subject_exprs) - 1}, rows * coalesce(number, 0), 0)) AS null_total"
            ),
        )
    )

    def build_measure_array(item_sql: str, **amount_exprs: str) -> str:
        structs = (
            f"struct('{name}' AS measure, {item_sql} AS item, {sql} AS amount)"
            for name, sql in amount_exprs.items()
        )
        return f"array({', '.join(structs)})"

    column_measures = {"nulls": "nulls", "cardinality": "cardinality"}
    table_measures = {
        "rows": "rows",
        "columns": f"{len(CLICK_COLUMNS)}L",
        "null_total": "null_total",
    }
    measures_sql = f"""
        CASE WHEN month IS NOT NULL THEN {build_measure_array("string(month)", month_distribution="rows")}
             WHEN subject = 'row' THEN {build_measure_array("''", **table_measures, full_row_duplicates="copies")}
             WHEN subject = 'session' THEN {build_measure_array("''", session_count="cardinality")}
             WHEN subject IN ({sql_literal_list(integer_cols)}) THEN {build_measure_array("subject", **column_measures, min="min", max="max")}
             ELSE {build_measure_array("subject", **column_measures)}
        END"""
    return totals.selectExpr(
        "*", f"array({sql_literal_list(subject_exprs)})[slot] AS subject"
    ).selectExpr(f"inline({measures_sql})")


def _hll_sketch_sql(columns: Sequence[str]) -> str:
    not_null_sql = " AND ".join(f"{name} IS NOT NULL" for name in columns)
    return f"hll_sketch_agg(if({not_null_sql}, xxhash64({', '.join(columns)}), NULL), {SKETCH_PRECISION})"


def estimate_cardinalities(
    clicks: DataFrame, contract: Contract = SHOP_CONTRACT
) -> DataFrame:
    """Estimate distinct sessions, click orders, views and products per split, and for 'all' by merging sketches."""
    split_sketches = clicks.groupBy(
        expr(f"{split_for_month(contract=contract)} AS split")
    ).agg(
        expr("count(*) AS row_count"),
        *(
            expr(f"{_hll_sketch_sql(key_cols)} AS {name}")
            for name, key_cols in _DISTINCT_MEASURES.items()
        ),
    )
    scope_estimates = group_by_scope(split_sketches).agg(
        expr("coalesce(sum(row_count), 0) AS row_count"),
        *(
            expr(f"hll_sketch_estimate(hll_union_agg({name})) AS {name}")
            for name in _DISTINCT_MEASURES
        ),
    )
    estimates = scope_estimates.unpivot(
        ["scope", "row_count"], list(_DISTINCT_MEASURES), "measure", "estimate"
    )
    return estimates.select("scope", "measure", "row_count", "estimate")


def estimate_quantiles(
    blocks: SessionBlocks, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate monthly quantiles of session depth and viewed price. Each estimate is a value present in the data."""
    clicks = blocks.shifted(next_order=(ORDER, 1)).clicks()
    measures_df = clicks.selectExpr(
        "month", "price", f"if(next_order IS NULL, {ORDER}, NULL) AS depth"
    )
    unpivoted_df = measures_df.unpivot(
        "month", ["depth", "price"], "measure", "value"
    ).where("value IS NOT NULL")
    fractions_sql = sql_literal_list(percentile / 100 for percentile in percentiles)
    quantiles = unpivoted_df.groupBy("month", "measure").agg(
        expr("count(*) AS value_count"),
        expr(
            f"percentile_approx(value, array({fractions_sql}), {QUANTILE_ACCURACY}) AS estimates"
        ),
    )
    return quantiles.selectExpr(
        "*", "posexplode(estimates) AS (slot, estimate)"
    ).selectExpr(
        "month",
        "measure",
        f"array({sql_literal_list(percentiles)})[slot] AS percent_point",
        "value_count",
        "estimate",
    )


def build_reach_sketches(
    click_log: DataFrame, contract: Contract = SHOP_CONTRACT
) -> DataFrame:
    """Count valid rows and build a mergeable HLL sketch of their sessions, per product and ingestion month."""
    grouped = click_log.where(contract.is_valid()).groupBy(
        expr(f"{PRODUCT_COLUMN} AS product"),
        expr("trunc(received_at, 'month') AS load"),
    )
    return grouped.agg(
        expr("count(*) AS row_count"),
        expr(f"{_hll_sketch_sql(SESSION_COLUMNS)} AS sessions"),
    )


def estimate_product_reach(sketches: DataFrame) -> DataFrame:
    """Estimate sessions per product by merging `build_reach_sketches` output. A session in several loads counts once."""
    return sketches.groupBy("product").agg(
        expr("sum(row_count) AS row_count"),
        expr("count(*) AS loads"),
        expr("hll_sketch_estimate(hll_union_agg(sessions)) AS sessions_estimate"),
    )
