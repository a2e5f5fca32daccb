"""Skew-resistant window functions over sessions of any length.

A window partitioned by session sorts a crawler's entire session in one task. This module splits each session into
blocks by click_order and runs windows per block. The first block holds 1,025 clicks and each later one two more
than the previous, so a session of n clicks has at most about sqrt(n) blocks of about 2 * sqrt(n) clicks. Both a
single block and a session's list of blocks therefore fit in one task, with no tuning required.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktrail.contract import ORDER, SESSION_COLUMNS

BLOCK = "block"
BLOCK_KEY = (*SESSION_COLUMNS, BLOCK)

# The largest lag or lead offset used by any operator, in clicks.
DEFAULT_OVERLAP = 4

_HALF_FIRST_BLOCK = 512
_WITHIN_BLOCK_WINDOW = f"PARTITION BY {', '.join(BLOCK_KEY)} ORDER BY {ORDER}"
_CROSS_BLOCK_WINDOW = f"PARTITION BY {', '.join(SESSION_COLUMNS)} ORDER BY {BLOCK} ROWS UNBOUNDED PRECEDING"

# SQL templates that merge a block's running aggregate with that of the preceding blocks; either may be null.
_MERGE_TEMPLATES = {
    "sum": "coalesce({0}, 0) + coalesce({1}, 0)",
    "max": "greatest({0}, {1})",
}


def block_index_sql(order_sql: str = ORDER) -> str:
    """Return SQL for a click_order's 0-based block index. It is non-nullable, so joining on it adds no scan filter."""
    sqrt_sql = f"sqrt(greatest({order_sql}, 1) + {_HALF_FIRST_BLOCK**2 - 1}D)"
    return f"coalesce(floor({sqrt_sql}) - {_HALF_FIRST_BLOCK}, 0)"


_IS_HOME_BLOCK = f"({BLOCK} = {block_index_sql()})"


def _replicate_to_nearby_blocks(clicks: DataFrame, reach: int) -> DataFrame:
    """Replicate each click to every block that covers a click_order within `reach` of it."""
    nearby_blocks_sql = f"explode(sequence({block_index_sql(f'{ORDER} - {reach}D')}, {block_index_sql(f'{ORDER} + {reach}D')}))"
    return clicks.selectExpr(
        "*", f"{nearby_blocks_sql if reach else block_index_sql()} AS {BLOCK}"
    )


class _RunningAggregate(NamedTuple):
    name: str
    function: str
    term: str
    up_to: str = "CURRENT ROW"

    @property
    def aggregate(self) -> str:
        return f"{self.function}(if({_IS_HOME_BLOCK}, {self.term}, NULL))"


@dataclass(frozen=True)
class SessionBlocks:
    """Clicks shuffled once by session and block. Declare columns, then call `clicks` to compute them in one window.

    Clicks within `reach` of a block boundary are replicated to the adjacent block so that `shifted` can read them.
    """

    rows: DataFrame
    reach: int
    shifts: tuple[str, ...] = ()
    running: tuple[_RunningAggregate, ...] = ()
    only_unbroken: bool = False

    @classmethod
    def of(cls, clicks: DataFrame, reach: int = DEFAULT_OVERLAP) -> SessionBlocks:
        """Partition clicks into blocks. The input must have at most one row per session and click_order.

        Pass only the columns needed: Spark reuses the shuffle when all branches of a plan read the same ones.
        """
        return cls(
            _replicate_to_nearby_blocks(clicks, reach).repartition(*BLOCK_KEY), reach
        )

    @classmethod
    def in_place(
        cls, clicks: DataFrame, num_partitions: int, reach: int = DEFAULT_OVERLAP
    ) -> SessionBlocks:
        """Wrap clicks that have a `BLOCK` column and are already hash-partitioned by `BLOCK_KEY` into `num_partitions`.

        The input is not reshuffled. Only replicas of the few clicks at block boundaries in long sessions are shuffled.
        """
        overlap_candidates = clicks.where(
            f"{ORDER} > {2 * _HALF_FIRST_BLOCK - reach}"
        ).drop(BLOCK)
        replicas = _replicate_to_nearby_blocks(overlap_candidates, reach).where(
            f"NOT {_IS_HOME_BLOCK}"
        )
        return cls(
            clicks.union(
                replicas.select(*clicks.columns).repartition(num_partitions, *BLOCK_KEY)
            ),
            reach,
        )

    def unbroken(self) -> SessionBlocks:
        """Keep only complete sessions, whose click_order is exactly 1..n and whose other columns are never null."""
        return replace(self, only_unbroken=True)

    def shifted(self, **columns: tuple[str, int]) -> SessionBlocks:
        """Add `name=(column, offset)` as a lead (positive offset) or lag (negative), null outside the session."""
        if any(abs(offset) > self.reach for _, offset in columns.values()):
            raise ValueError(
                f"these blocks only see {self.reach} clicks back and ahead"
            )
        shift_exprs = (
            f"{'lead' if offset > 0 else 'lag'}({column}, {abs(offset)}) OVER ({_WITHIN_BLOCK_WINDOW}) AS {name}"
            for name, (column, offset) in columns.items()
        )
        return replace(self, shifts=(*self.shifts, *shift_exprs))

    def running_sums(
        self, exprs: Mapping[str, str], earlier_only: bool = False
    ) -> SessionBlocks:
        """Add a per-session running sum of each named SQL expression. `earlier_only` excludes the current click."""
        frame_end = "1 PRECEDING" if earlier_only else "CURRENT ROW"
        aggregates = (
            _RunningAggregate(name, "sum", expr, frame_end)
            for name, expr in exprs.items()
        )
        return replace(self, running=(*self.running, *aggregates))

    def running_maxima(self, exprs: Mapping[str, str]) -> SessionBlocks:
        """Add a per-session running maximum of each named SQL expression, including the current click."""
        return replace(
            self,
            running=(
                *self.running,
                *(_RunningAggregate(name, "max", expr) for name, expr in exprs.items()),
            ),
        )

    def clicks(self) -> DataFrame:
        """Return one row per click with the declared columns. The window and the joins reuse the same shuffle."""
        window_exprs = (
            f"{agg.aggregate} OVER ({_WITHIN_BLOCK_WINDOW} ROWS BETWEEN UNBOUNDED PRECEDING AND {agg.up_to}) AS {agg.name}"
            for agg in self.running
        )
        rows = self.rows.selectExpr("*", *self.shifts, *window_exprs)
        output_exprs = {name: name for name in rows.columns if name != BLOCK}
        for name, function, *_ in self.running:
            output_exprs[name] = (
                f"{_MERGE_TEMPLATES[function].format(name, f'carried_{name}')} AS {name}"
            )

        if self.reach:
            rows = rows.where(_IS_HOME_BLOCK)
        if self.only_unbroken:
            # Filtering on click_order also stops it being pruned from either plan branch, so they share one shuffle.
            rows = rows.join(
                self._unbroken_blocks().hint("merge"), list(BLOCK_KEY)
            ).where(f"{ORDER} <= last_order")
        elif self.running:
            rows = rows.join(self._carried().hint("merge"), list(BLOCK_KEY), "left")
        return rows.selectExpr(*output_exprs.values())

    @property
    def _filled_rows(self) -> str:
        value_columns = (name for name in self.rows.columns if name not in BLOCK_KEY)
        return f"count(nullif({_IS_HOME_BLOCK}, false), {', '.join(value_columns)})"

    def _unbroken_blocks(self) -> DataFrame:
        """Return each block's carry-over aggregates and, only if its session is complete, the session's last_order."""
        sessions = self.rows.groupBy(*SESSION_COLUMNS).agg(
            F.expr(f"max({ORDER}) AS last_order"),
            F.expr(
                f"min({ORDER}) = 1 AND {self._filled_rows} = max({ORDER}) AS unbroken"
            ),
        )
        blocks = sessions.where("unbroken").selectExpr(
            *SESSION_COLUMNS,
            f"explode(sequence(0L, {block_index_sql('last_order')})) AS {BLOCK}",
            "last_order",
        )
        if not self.running:
            return blocks
        # Use a union instead of a join so that a later session filter is pushed down to every branch.
        combined = blocks.unionByName(self._carried(), allowMissingColumns=True)
        merge_exprs = (
            F.expr(f"max({name}) AS {name}")
            for name in combined.columns
            if name not in BLOCK_KEY
        )
        return combined.groupBy(*BLOCK_KEY).agg(*merge_exprs)

    def _carried(self) -> DataFrame:
        """Return the running aggregates over all preceding blocks, for each block except a session's first."""
        block_totals = self.rows.groupBy(*BLOCK_KEY).agg(
            F.expr(f"{self._filled_rows} AS size"),
            *(F.expr(agg.aggregate).alias(agg.name) for agg in self.running),
        )
        # Only a full block has a successor, so typical sessions have no carry-over and are dropped before the shuffle.
        return block_totals.where(f"size > {2 * _HALF_FIRST_BLOCK}").selectExpr(
            *SESSION_COLUMNS,
            f"{BLOCK} + 1 AS {BLOCK}",
            *(
                f"{function}({name}) OVER ({_CROSS_BLOCK_WINDOW}) AS carried_{name}"
                for name, function, *_ in self.running
            ),
        )
