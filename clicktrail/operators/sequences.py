"""Track each session's click_order values with bitmaps, using only aggregations.

Orders are packed into 32-bit bitmap words. Words merge with bitwise OR, which allows partial aggregation before the
shuffle, deduplicates repeated orders, and spreads a long session over one shuffle key per word.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktrail.contract import ORDER, SESSION_COLUMNS
from clicktrail.functions.sessions import HAS_SESSION_SQL, SESSION_KEY_SQL

BITMAP_WORD_SCHEMA = "word bigint, bits bigint, click_count bigint, first_order bigint, last_order bigint"

# Predicates over the result of `summarize_sequences`.
HAS_DUPLICATE_ORDER = "(click_count > distinct_orders)"
IS_OUT_OF_SEQUENCE = "(click_count > verified_order)"

# True if a word holds orders 1..n exactly once each and does not reach the next word. Any other word in that session
# is already an error, so excluding this word from a summary changes neither of the predicates above.
IS_SHORT_SEQUENCE = "(word = 0 AND click_count < 31 AND bit_count(bits) = click_count AND bit_count(bits + 2) = 1)"

# The `totals` that `repeated_orders` requires in its input bitmaps.
DUPLICATE_CHECK_TOTALS = {
    "lines": "1L",
    "bit_sum": f"double(shiftleft(1L, int({ORDER} & 31)))",
}

_WORD_MERGE_FUNCTIONS = {
    "bits": "bit_or",
    "click_count": "sum",
    "first_order": "min",
    "last_order": "max",
}


def build_order_bitmaps(
    clicks: DataFrame,
    keys: Sequence[str] = SESSION_COLUMNS,
    totals: Mapping[str, str] | None = None,
) -> DataFrame:
    """Return one row per key and bitmap word. `totals` maps column names to SQL expressions summed in the same pass.

    An order in a word's highest bit also emits an empty next word, so a gap always appears as an unset bit in some word.
    """
    totals = totals or {}
    exploded_df = clicks.selectExpr(
        *keys, ORDER, *(f"{expr} AS {name}" for name, expr in totals.items())
    ).selectExpr("*", f"explode(if({ORDER} & 31 = 31, array(0, 1), array(0))) AS ahead")
    return exploded_df.groupBy(
        *keys, F.expr(f"shiftright({ORDER}, 5) + ahead AS word")
    ).agg(
        F.expr(f"bit_or(if(ahead = 0, shiftleft(1L, int({ORDER} & 31)), 0L)) AS bits"),
        F.expr(f"count_if(ahead = 0 AND {ORDER} IS NOT NULL) AS click_count"),
        F.expr(f"min({ORDER}) AS first_order"),
        F.expr(f"max({ORDER}) AS last_order"),
        *(F.expr(f"sum({name}) FILTER (WHERE ahead = 0) AS {name}") for name in totals),
    )


def merge_words(words: DataFrame, keys: Sequence[str] = SESSION_COLUMNS) -> DataFrame:
    """Merge the bitmap words from multiple batches of clicks."""
    return words.groupBy(*keys, "word").agg(
        *(
            F.expr(f"{agg_func}({name}) AS {name}")
            for name, agg_func in _WORD_MERGE_FUNCTIONS.items()
        )
    )


def repeated_orders(
    words: DataFrame, keys: Sequence[str] = SESSION_COLUMNS
) -> DataFrame:
    """Return each duplicated key and click_order, including null orders. The result may contain false positives.

    A word's `bit_sum` equals its bitmap plus one bit value per duplicate, so the difference identifies the duplicates
    unless the addition carries. If an order occurs three or more times, every order in its word is returned.
    """
    duplicate_bits = "try_cast(bit_sum - bits AS bigint)"
    is_exact = f"lines <= 64 AND bit_count({duplicate_bits}) = lines - bit_count(bits)"
    candidates_df = words.where("lines > coalesce(bit_count(bits), 1)").selectExpr(
        *keys,
        "word",
        f"if({is_exact}, {duplicate_bits}, coalesce(bits, 1)) AS repeats",
        "explode(sequence(0, 31)) AS place",
    )
    order_sql = f"shiftleft(bigint(word), 5) + place AS {ORDER}"
    return candidates_df.where("bit_get(repeats, place) = 1").selectExpr(
        *keys, order_sql
    )


def summarize_order_bitmaps(
    words: DataFrame, keys: Sequence[str] = SESSION_COLUMNS, totals: Sequence[str] = ()
) -> DataFrame:
    """Aggregate bitmap words into one row per key. See `summarize_sequences` for the output columns."""
    # Orders start at 1, so treat bit 0 as set. For any x, x & ~(x + 1) keeps the bits below its lowest unset bit.
    padded_bits = "(bits | if(word = 0, 1, 0))"
    first_unset_bit = f"try_add(try_multiply(word, 32), bit_count({padded_bits} & ~({padded_bits} + 1)))"
    first_gap = f"min({first_unset_bit}) FILTER (WHERE word >= 0 AND bit_count({padded_bits}) < 32)"
    return words.groupBy(*keys).agg(
        F.expr("sum(click_count) AS click_count"),
        F.expr("coalesce(sum(bit_count(bits)), 0) AS distinct_orders"),
        F.expr(
            "sum(if(word >= 0, bit_count(if(word = 0, bits & ~1, bits)), 0)) AS positive_orders"
        ),
        F.expr("min(first_order) AS first_order"),
        F.expr("max(last_order) AS last_order"),
        F.expr(
            f"if(bool_or(word = 0 AND bits & 2 = 2), {first_gap} - 1, 0) AS verified_order"
        ),
        *(F.expr(f"sum({name}) AS {name}") for name in totals),
    )


def summarize_sequences(
    clicks: DataFrame,
    keys: Sequence[str] = SESSION_COLUMNS,
    totals: Mapping[str, str] | None = None,
) -> DataFrame:
    """Summarize the non-null click orders of each key in one row.

    The columns are click_count, distinct_orders, positive_orders (the number of distinct orders >= 1), first_order,
    last_order and verified_order, which is the largest k for which all of 1..k are present.
    """
    return summarize_order_bitmaps(
        build_order_bitmaps(clicks, keys, totals), keys, list(totals or ())
    )


def find_session_order_errors(clicks: DataFrame) -> DataFrame:
    """Return sessions whose orders are not exactly 1..n, with duplicate and gap counts, so the source can resend them."""
    invalid_sessions = summarize_sequences(
        clicks.where(f"{HAS_SESSION_SQL} AND {ORDER} IS NOT NULL")
    ).where(IS_OUT_OF_SEQUENCE)
    return invalid_sessions.selectExpr(
        f"{SESSION_KEY_SQL} AS session_key",
        "click_count",
        "first_order",
        "last_order",
        "click_count - distinct_orders AS repeated_orders",
        "greatest(last_order, 0) - positive_orders AS missing_orders",
        "if(verified_order < last_order, verified_order + 1, NULL) AS first_missing",
    )
