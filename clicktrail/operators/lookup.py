"""Skew-tolerant joins between a large table and a lookup table with one row per join key."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import broadcast, desc, expr

from clicktrail.session import observed
from clicktrail.sources.storage import materialize

BROADCAST_LIMIT_CONF_KEY = "spark.clicktrail.broadcastLimitBytes"
ROWS_PER_SALT_CONF_KEY = "spark.clicktrail.rowsPerSalt"

DEFAULT_BROADCAST_LIMIT_BYTES = 32 * 1024 * 1024
DEFAULT_ROWS_PER_SALT = 20_000

# Any key outside the top 10,000 holds less than 0.01% of the rows, as does each of 10,000 salt buckets.
_MAX_SALTED_KEYS = 10_000
_MAX_SALTS = 10_000


def _get_broadcast_limit(df: DataFrame) -> int:
    return int(
        df.sparkSession.conf.get(
            BROADCAST_LIMIT_CONF_KEY, str(DEFAULT_BROADCAST_LIMIT_BYTES)
        )
    )


def _estimated_size_expr(df: DataFrame) -> Column:
    struct_sql = f"struct({', '.join(f'`{name}`' for name in df.columns)})"
    return expr(f"coalesce(sum(octet_length(to_json({struct_sql}))), 0) AS size")


def fits_broadcast(df: DataFrame) -> bool:
    """Check whether `df` is small enough to broadcast. This scans `df`, so it should be cheap to read."""
    return df.select(_estimated_size_expr(df)).collect()[0][0] <= _get_broadcast_limit(
        df
    )


def materialize_lookup(
    df: DataFrame, materialize_fn: Callable[[DataFrame], DataFrame] = materialize
) -> tuple[DataFrame, bool]:
    """Return `df` materialized, and whether it fits the broadcast limit. The size is measured during the write."""
    observation = Observation()
    materialized_df = materialize_fn(df.observe(observation, _estimated_size_expr(df)))
    return materialized_df, observed(observation).get(
        "size", 0
    ) <= _get_broadcast_limit(df)


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    spread_by: Sequence[str],
    small: bool | None = None,
) -> DataFrame:
    """Run an inner, left, semi or anti join, broadcasting `lookup` if it is small and salting hot keys otherwise.

    `spread_by` names the columns of `rows` hashed into the salt, which should vary within a key. Pass `small` to
    reuse an earlier `fits_broadcast` result.
    """
    if fits_broadcast(lookup) if small is None else small:
        return rows.join(broadcast(lookup), list(keys), how)
    hot_keys = broadcast(_find_hot_keys(rows, keys))
    salted_rows = rows.join(hot_keys, list(keys), "left").selectExpr(
        *rows.columns,
        f"pmod(xxhash64({', '.join(spread_by)}), coalesce(salts, 1)) AS salt",
    )
    salted_lookup = lookup.join(hot_keys, list(keys), "left").selectExpr(
        *lookup.columns, "explode(sequence(0L, coalesce(salts, 1) - 1)) AS salt"
    )
    return salted_rows.join(salted_lookup.hint("merge"), [*keys, "salt"], how).drop(
        "salt"
    )


def _find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Find skewed keys and assign each a salt count proportional to its row count.

    The result is materialized so that both sides of the join use the same salt counts.
    """
    rows_per_salt = int(
        rows.sparkSession.conf.get(ROWS_PER_SALT_CONF_KEY, str(DEFAULT_ROWS_PER_SALT))
    )
    hot_key_counts = (
        rows.groupBy(*keys)
        .count()
        .where(f"count > {rows_per_salt}")
        .orderBy(desc("count"))
    )
    salt_count_sql = f"least(ceil(count / {rows_per_salt}), {_MAX_SALTS}) AS salts"
    return materialize(
        hot_key_counts.limit(_MAX_SALTED_KEYS).selectExpr(*keys, salt_count_sql)
    )
