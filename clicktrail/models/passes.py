"""Distributed training passes: each task computes an array of statistics, and a tree aggregation sums the arrays."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from clicktrail.sources.storage import materialize

# Approximate upper bound on the number of partial sums that any task or the driver receives.
FAN_IN = 32

_PARTIAL_SUM_SCHEMA = "total binary"


@dataclass(frozen=True)
class TrainingRows:
    """Training data materialized for repeated passes, and the number of tasks that read it."""

    table: DataFrame
    tasks: int

    @classmethod
    def of(cls, df: DataFrame) -> TrainingRows:
        materialized_df = materialize(df)
        max_partition_id = (
            materialized_df.selectExpr("spark_partition_id() AS task")
            .selectExpr("max(task)")
            .collect()[0][0]
        )
        return cls(materialized_df, (max_partition_id or 0) + 1)

    def add_up(
        self, stats_fn: Callable[[pa.RecordBatch], np.ndarray], fan_in: int = FAN_IN
    ) -> np.ndarray:
        """Sum `stats_fn` over all record batches using tree aggregation and return a flat array."""

        def make_partition_aggregator(batch_fn: Callable[[pa.RecordBatch], np.ndarray]):
            def aggregate_partition(
                batches: Iterator[pa.RecordBatch],
            ) -> Iterator[pa.RecordBatch]:
                total = sum(map(batch_fn, batches))
                if isinstance(total, np.ndarray):
                    yield pa.record_batch(
                        {"total": [total.astype(np.float64).tobytes()]}
                    )

            return aggregate_partition

        def merge_partial_sums(batch: pa.RecordBatch | pa.Table) -> np.ndarray:
            return sum(
                np.frombuffer(partial_sum.as_buffer()) for partial_sum in batch["total"]
            )

        sums_df = self.table.mapInArrow(
            make_partition_aggregator(stats_fn), _PARTIAL_SUM_SCHEMA
        )
        num_partitions = self.tasks
        while num_partitions > fan_in:
            num_partitions = math.ceil(num_partitions / fan_in)
            sums_df = sums_df.repartition(num_partitions).mapInArrow(
                make_partition_aggregator(merge_partial_sums), _PARTIAL_SUM_SCHEMA
            )
        return merge_partial_sums(sums_df.toArrow())
