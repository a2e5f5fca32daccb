"""Row numbers, running totals and lead values for any sort order, without moving a table or group into one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from clicktrail.contract import CANONICAL_SORT_COLUMNS
from clicktrail.operators.blocks import block_index_sql
from clicktrail.sources.storage import materialize

_ROWS_PER_CHUNK = 1024


def canonical_sort(clicks: DataFrame) -> DataFrame:
    """Sort clicks by date, session and click_order. The sort is numeric: session 2 precedes session 10."""
    return clicks.orderBy(*CANONICAL_SORT_COLUMNS)


def _range_partition_and_sort(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Range-partition and sort `df`, adding the partition ID `range_no` and a `serial` that is consecutive within it.

    The result is materialized so that partition totals and row numbering use the same partition boundaries.
    """
    sorted_df = df.orderBy(*order_by)
    return materialize(
        sorted_df.selectExpr(
            "*",
            "spark_partition_id() AS range_no",
            "monotonically_increasing_id() AS serial",
        )
    )


def with_row_numbers(
    df: DataFrame, order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add a 1-based row number ordered by `order_by`, which must uniquely identify each row.

    Only one summary row per partition goes through the global window.
    """
    partitioned_df = _range_partition_and_sort(df, order_by)
    partition_stats = partitioned_df.groupBy("range_no").agg(
        expr("count(*) AS size"), expr("max(serial) AS last_serial")
    )
    offsets = partition_stats.selectExpr(
        "range_no", "sum(size) OVER (ORDER BY range_no) - last_serial AS shift"
    )
    return partitioned_df.join(broadcast(offsets), "range_no").selectExpr(
        f"serial + shift AS {output_col}", *df.columns
    )


def with_running_total(
    df: DataFrame, order_by: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Add the inclusive running total of `value_col` ordered by `order_by`, which must uniquely identify each row."""
    partitioned_df = _range_partition_and_sort(df, order_by)
    partition_totals = partitioned_df.groupBy("range_no").agg(
        expr(f"sum({value_col}) AS size")
    )
    offsets = partition_totals.selectExpr(
        "range_no", "sum(size) OVER (ORDER BY range_no) - size AS shift"
    )
    total_sql = f"shift + sum({value_col}) OVER (PARTITION BY range_no ORDER BY serial) AS {output_col}"
    return partitioned_df.join(broadcast(offsets), "range_no").selectExpr(
        *df.columns, total_sql
    )


def with_exclusive_running_total(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    value_sql: str,
    output_col: str,
) -> DataFrame:
    """Add the sum of `value_sql` over the group's preceding rows, without materializing or range-sorting.

    `order_by` must be unique within a group and end in a counter such as a line number; its other columns should
    have low cardinality. The counter is split into blocks in the same way as sessions, which bounds each window
    partition by the square root of the counter.
    """
    block_order = [*order_by[:-1], "stretch"]
    block_keys = [*group_by, *block_order]
    blocked_df = df.selectExpr("*", f"{block_index_sql(order_by[-1])} AS stretch")
    offset_sql = f"sum(size) OVER (PARTITION BY {', '.join(group_by)} ORDER BY {', '.join(block_order)}) - size AS shift"
    offsets = (
        blocked_df.groupBy(*block_keys)
        .agg(expr(f"sum({value_sql}) AS size"))
        .selectExpr(*block_keys, offset_sql)
    )
    block_cumsum_sql = f"sum({value_sql}) OVER (PARTITION BY {', '.join(block_keys)} ORDER BY {order_by[-1]} ROWS UNBOUNDED PRECEDING)"
    return blocked_df.join(offsets.hint("merge"), block_keys).selectExpr(
        *df.columns, f"shift + {block_cumsum_sql} - {value_sql} AS {output_col}"
    )


def with_next_value(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add `value_col` from the group's next row ordered by `order_by`, or null on the group's last row.

    Equivalent to `lead` over the group, but the window is partitioned by fixed-size chunks of the sorted table,
    regardless of group size.
    """
    numbered_df = with_row_numbers(df, [*group_by, *order_by], "position")
    chunk_sql = f"position DIV {_ROWS_PER_CHUNK}"
    chunked_df = numbered_df.selectExpr(
        "*",
        f"explode(sequence((position - 1) DIV {_ROWS_PER_CHUNK}, {chunk_sql})) AS stretch",
    )
    window = "OVER (PARTITION BY stretch ORDER BY position)"
    same_group_sql = " AND ".join(f"lead({key}) {window} <=> {key}" for key in group_by)
    lead_df = chunked_df.selectExpr(
        "*", f"if({same_group_sql}, lead({value_col}) {window}, NULL) AS {output_col}"
    )
    return lead_df.where(f"stretch = {chunk_sql}").drop("position", "stretch")
