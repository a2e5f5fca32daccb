"""Spark SQL expressions for session keys, splits and depth buckets."""

from __future__ import annotations

from clicktrail.contract import (
    SESSION_COLUMNS,
    SHOP_CONTRACT,
    SPLITS,
    UNKNOWN_SPLIT,
    Contract,
)
from clicktrail.functions.literals import sql_literal_list

# Depth bucket labels used in reports, mapped to their inclusive lower bounds.
DEPTH_BUCKETS = {
    "1": 1,
    "2": 2,
    "3": 3,
    "4": 4,
    "5": 5,
    "6-10": 6,
    "11-20": 11,
    "21+": 21,
}


def _zero_pad_args(column: str) -> str:
    return f"if({column} BETWEEN 0 AND 9, '0', ''), {column}"


HAS_SESSION_SQL = " AND ".join(f"{name} IS NOT NULL" for name in SESSION_COLUMNS)

# E.g. 2008-04-01-s7. Includes the date so an id reused on another day is a separate session. Null if any part is null.
SESSION_KEY_SQL = f"concat(year, '-', {_zero_pad_args('month')}, '-', {_zero_pad_args('day')}, '-s', session_id)"


def split_for_month(month: str = "month", contract: Contract = SHOP_CONTRACT) -> str:
    """Map a month to its chronological split, or to 'unknown' if it is null or not in the contract."""
    cases = " ".join(
        f"WHEN {month} IN ({sql_literal_list(contract.split_months[split])}) THEN '{split}'"
        for split in SPLITS
    )
    return f"CASE {cases} ELSE '{UNKNOWN_SPLIT}' END"


def split_filter(*splits: str, contract: Contract = SHOP_CONTRACT) -> str:
    """Return a predicate on `month` that selects the given splits and can be pushed down to the scan."""
    return f"month IN ({sql_literal_list(month for split in splits for month in contract.split_months[split])})"


def depth_bucket(depth: str) -> str:
    """Map a click count to its depth bucket label."""
    cases = " ".join(
        f"WHEN {depth} >= {min_depth} THEN '{label}'"
        for label, min_depth in reversed(DEPTH_BUCKETS.items())
    )
    return f"CASE {cases} END"
