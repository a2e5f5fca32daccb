"""Validate and deduplicate a raw click log.

A session is valid if all its rows are valid and, after removing exact duplicates, its click_order is exactly 1..n.
Clean clicks are the distinct rows of the valid sessions. Nothing is imputed, clipped or repaired.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from clicktrail.contract import (
    ATTRIBUTE_COLUMNS,
    CATEGORY_COLUMN,
    CLICK_COLUMNS,
    ORDER,
    SESSION_COLUMNS,
    SHOP_CONTRACT,
    Contract,
)
from clicktrail.functions.sessions import HAS_SESSION_SQL, SESSION_KEY_SQL
from clicktrail.operators.blocks import BLOCK, DEFAULT_OVERLAP, SessionBlocks
from clicktrail.operators.bloom import BloomFilter
from clicktrail.operators.lookup import join_lookup
from clicktrail.operators.sequences import IS_OUT_OF_SEQUENCE, summarize_sequences
from clicktrail.sources.storage import materialize


def _deduplicate_by_click_order(
    click_log: DataFrame, columns: Sequence[str], contract: Contract
) -> DataFrame:
    """Return one row per session and click_order, with `columns` null unless all its rows are the same valid click.

    Map-side aggregation keeps large numbers of duplicate or conflicting clicks from creating a hot key.
    A 64-bit hash distinguishes conflicts from duplicates, so unrequested columns are not shuffled;
    hashes are only compared within the same session and click_order.
    """
    hashed = click_log.where(HAS_SESSION_SQL).selectExpr(
        *SESSION_COLUMNS,
        f"coalesce({ORDER}, 0) AS {ORDER}",
        f"if({contract.is_valid()}, xxhash64({', '.join(ATTRIBUTE_COLUMNS)}), NULL) AS digest",
        *columns,
    )
    all_valid_and_equal = "count(digest) = count(*) AND min(digest) = max(digest)"
    return hashed.groupBy(*SESSION_COLUMNS, ORDER).agg(
        *(
            expr(f"if({all_valid_and_equal}, min({name}), NULL) AS {name}")
            for name in columns
        )
    )


def _build_packed_blocks(
    click_log: DataFrame, columns: Sequence[str], contract: Contract, reach: int
) -> tuple[SessionBlocks, list[str]]:
    """Return the clean clicks with small integer codes bit-packed into one column, and the SQL to restore all columns.

    Every column costs eight bytes per shuffled row. The contract bounds the bit width of a valid code, and values
    from invalid rows are always discarded.
    """
    pack_exprs, unpack_exprs, bit_offset = [], {}, 0
    for rule in contract.rules:
        bounds = rule.allowed_values or (rule.min_value, rule.max_value)
        if (
            rule.name in columns
            and (rule.name, "bigint") in click_log.dtypes
            and None not in bounds
            and min(bounds) >= 0
        ):
            bit_width = int(max(bounds)).bit_length()
            if bit_offset + bit_width < 64:
                pack_exprs.append(f"shiftleft({rule.name}, {bit_offset})")
                unpack_exprs[rule.name] = (
                    f"shiftright(packed_codes, {bit_offset}) & {(1 << bit_width) - 1}L AS {rule.name}"
                )
                bit_offset += bit_width
    shuffle_columns = [name for name in columns if name not in unpack_exprs]
    if pack_exprs:
        click_log = click_log.selectExpr(
            "*", f"{' | '.join(pack_exprs)} AS packed_codes"
        )
        shuffle_columns = [*shuffle_columns, "packed_codes"]
    blocks = SessionBlocks.of(
        _deduplicate_by_click_order(click_log, shuffle_columns, contract), reach
    ).unbroken()
    return blocks, [
        *SESSION_COLUMNS,
        ORDER,
        *(unpack_exprs.get(name, name) for name in columns),
    ]


def build_clean_blocks(
    click_log: DataFrame,
    columns: Sequence[str] = ATTRIBUTE_COLUMNS,
    contract: Contract = SHOP_CONTRACT,
    reach: int = DEFAULT_OVERLAP,
) -> SessionBlocks:
    """Return the clean clicks as blocks, so that session windows can reuse the shuffle from cleaning.

    The rows contain the session columns, click_order and `columns`. Where duplicates differ in a column, such as
    arrival time, the minimum is kept. Requesting only the columns in use lets Spark scan the log once.
    """
    blocks, select_exprs = _build_packed_blocks(click_log, columns, contract, reach)
    return replace(blocks, rows=blocks.rows.selectExpr(*select_exprs, BLOCK))


def clean_clicks(
    click_log: DataFrame,
    columns: Sequence[str] = ATTRIBUTE_COLUMNS,
    contract: Contract = SHOP_CONTRACT,
) -> DataFrame:
    """Return the clean clicks with the session columns, click_order and `columns`."""
    blocks, select_exprs = _build_packed_blocks(click_log, columns, contract, reach=0)
    return blocks.clicks().selectExpr(*select_exprs)


def get_valid_sessions(
    click_log: DataFrame, contract: Contract = SHOP_CONTRACT
) -> DataFrame:
    """Return one row per valid session, with its click count as `depth`."""
    sessions = _deduplicate_by_click_order(
        click_log, [CATEGORY_COLUMN], contract
    ).groupBy(*SESSION_COLUMNS)
    validated = sessions.agg(
        expr("count(*) AS depth"),
        expr(f"min({ORDER}) = 1 AND count({CATEGORY_COLUMN}) = max({ORDER}) AS sound"),
    )
    return validated.where("sound").drop("sound")


def to_clean_table_schema(clicks: DataFrame, *extra_columns: str) -> DataFrame:
    """Project to the clean table schema: the click columns in order, then session_key, then `extra_columns`."""
    return clicks.selectExpr(
        *CLICK_COLUMNS, f"{SESSION_KEY_SQL} AS session_key", *extra_columns
    )


def validate_sessions(
    distinct_rows: DataFrame,
    keys: Sequence[str] = SESSION_COLUMNS,
    contract: Contract = SHOP_CONTRACT,
) -> DataFrame:
    """Return `session_fault` for each key, or null if the session is valid. The input must be deduplicated."""
    summary = summarize_sequences(
        distinct_rows, keys, {"invalid_rows": f"int(NOT {contract.is_valid()})"}
    )
    fault_sql = f"CASE WHEN invalid_rows > 0 THEN 'invalid_session' WHEN {IS_OUT_OF_SEQUENCE} THEN 'click_order_sequence' END"
    return summary.selectExpr(*keys, f"{fault_sql} AS session_fault")


class QuarantineSplit(NamedTuple):
    """The clean and quarantined rows of a log. Every input row appears in exactly one of the two."""

    clean: DataFrame
    quarantined: DataFrame


def quarantine(
    click_log: DataFrame, contract: Contract = SHOP_CONTRACT
) -> QuarantineSplit:
    """Split a log with a unique `line_id` into the clean table and quarantined rows, which keep their values.

    Each quarantined row gains session_key, its bad_columns and the first reason that applies: duplicate_row,
    invalid_row, invalid_session or click_order_sequence.

    A session of valid rows in which each click_order 1..n occurs exactly once is already clean. Only rows from the
    remaining sessions are shuffled for comparison.
    """
    suspect_filter = BloomFilter.of_sessions(
        validate_sessions(click_log, contract=contract).where(
            "session_fault IS NOT NULL"
        )
    )
    clean, quarantined = _split_valid_and_quarantined(
        materialize(suspect_filter.passing(click_log)), contract
    )
    return QuarantineSplit(
        to_clean_table_schema(suspect_filter.failing(click_log)).union(clean),
        quarantined,
    )


def _split_valid_and_quarantined(
    click_log: DataFrame, contract: Contract
) -> QuarantineSplit:
    """Classify each row as clean or quarantined. The input must contain all rows of each of its sessions."""
    deduplicated = materialize(
        click_log.groupBy(*CLICK_COLUMNS).agg(expr("min(line_id) AS line_id"))
    )
    invalid_sessions = validate_sessions(
        deduplicated.where(HAS_SESSION_SQL), contract=contract
    ).where("session_fault IS NOT NULL")
    classified = join_lookup(
        deduplicated,
        materialize(invalid_sessions),
        SESSION_COLUMNS,
        "left",
        spread_by=["line_id"],
    ).withColumn(
        "verdict",
        expr(
            f"if({contract.is_valid()}, coalesce(session_fault, 'clean'), 'invalid_row')"
        ),
    )
    bad_columns_sql = ", ".join(
        f"if({rule.is_broken()}, '{rule.name}', NULL)" for rule in contract.rules
    )
    quarantined = (
        click_log.join(
            classified.select("line_id", "verdict").hint("merge"), "line_id", "left"
        )
        .where("verdict IS DISTINCT FROM 'clean'")
        .selectExpr(
            *click_log.columns,
            f"{SESSION_KEY_SQL} AS session_key",
            "coalesce(verdict, 'duplicate_row') AS reason",
            f"concat_ws(',', {bad_columns_sql}) AS bad_columns",
        )
    )
    return QuarantineSplit(
        to_clean_table_schema(classified.where("verdict = 'clean'")), quarantined
    )
