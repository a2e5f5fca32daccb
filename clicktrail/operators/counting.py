"""Aggregation helpers for the frequency reports."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from clicktrail.functions.literals import sql_literal_list


def count_by(rows: DataFrame, columns: Sequence[str], measure: str) -> DataFrame:
    """Count rows grouped by `columns` as `measure`. If a `measure` column already exists, sum it instead."""
    count_expr = F.sum(measure) if measure in rows.columns else expr("count(*)")
    return rows.groupBy(*columns).agg(count_expr.alias(measure))


def build_value_grid(spark: SparkSession, **domains: Sequence[str | int]) -> DataFrame:
    """Return the Cartesian product of small value domains, or one row with no columns if none are given."""
    grid_df = spark.range(1, numPartitions=1).drop("id")
    for name, values in domains.items():
        grid_df = grid_df.selectExpr(
            "*", f"explode(array({sql_literal_list(values)})) AS {name}"
        )
    return grid_df


def create_literal_df(
    spark: SparkSession, rows: Sequence[Sequence[Any]], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame as a local relation, which is embedded in the plan and needs no Python worker."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def fill_missing_counts(
    counts_df: DataFrame, **domains: Sequence[str | int]
) -> DataFrame:
    """Return one row per combination of the domain values, zero-filling those missing from `counts_df`."""
    grid_df = build_value_grid(counts_df.sparkSession, **domains).selectExpr(
        "*", "true AS declared"
    )
    combined_df = counts_df.unionByName(grid_df, allowMissingColumns=True).coalesce(1)
    agg_exprs = (
        expr(f"max({name}) AS {name}")
        for name in combined_df.columns
        if name not in domains
    )
    return (
        combined_df.groupBy(*domains)
        .agg(*agg_exprs)
        .where("declared")
        .drop("declared")
        .fillna(0)
    )


def group_by_scope(per_split_df: DataFrame) -> GroupedData:
    """Group per-split aggregates by `scope`: one group per split, plus 'all', which exists even for empty input."""
    scoped_df = per_split_df.selectExpr("*", "explode(array('all', split)) AS scope")
    return scoped_df.unionByName(
        build_value_grid(per_split_df.sparkSession, scope=["all"]),
        allowMissingColumns=True,
    ).groupBy("scope")


def top_n_per_group(
    rows: DataFrame, group_by: Sequence[str], order_by: str, limit: int
) -> DataFrame:
    """Return the top `limit` rows per group, ranked in `place`. Each task applies the limit before the shuffle."""
    rank_sql = f"row_number() OVER (PARTITION BY {', '.join(group_by)} ORDER BY {order_by}) AS place"
    return (
        rows.selectExpr("*", rank_sql)
        .where(f"place <= {int(limit)}")
        .withColumn("place", expr("bigint(place)"))
    )
