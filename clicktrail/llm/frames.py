"""DataFrame utilities shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    inline,
    lit,
    make_valid_utf8,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from clicktrail.llm.arrays import to_binary_array, slice_by_size, unpacked
from clicktrail.session import using_defaults
from clicktrail.sources.shipping import ship_package
from clicktrail.sources.storage import materialize

ROWS_PER_SALT = 256

# Fewer than 10,000 keys can each exceed 0.01% of the rows, and 10,000 salts bring each salted key below that share.
_MAX_SALTED_KEYS = 10_000
_MAX_SALTS = 10_000

# Fixed per-row kernel overhead, in equivalent content bytes, so that slices of empty rows are also bounded.
_ROW_OVERHEAD = 64

# Batch output (e.g. token ids) can be several times the input size, and is held in both the JVM and Python at once.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 12_000_000

_STRIPE_SIZE = 8192
_FAN_IN = 512


def quoted_col(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots."""
    return col("`" + name.replace("`", "``") + "`")


def text_or_empty(name: str) -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return coalesce(quoted_col(name).cast("string"), lit(""))


def valid_utf8_text(name: str) -> Column:
    """Like `text_or_empty`, but replace invalid UTF-8 with U+FFFD so the text is safe to decode."""
    return make_valid_utf8(text_or_empty(name))


def with_struct_fields(
    df: DataFrame, struct_col: Column, field_names: Iterable[str]
) -> DataFrame:
    """Expand a struct into columns, evaluating it once per row. Existing columns in `field_names` are replaced."""
    replaced_names = {name.lower() for name in field_names}
    passthrough_cols = [
        quoted_col(name) for name in df.columns if name.lower() not in replaced_names
    ]
    return df.select(*passthrough_cols, inline(array(struct_col)))


def iter_bounded_slices(values: pa.Array, limit: int) -> Iterator[slice]:
    """Split an array of non-null strings or lists into slices of about `limit` bytes or elements."""
    sizes = (
        pc.list_value_length(values)
        if pa.types.is_nested(values.type)
        else pc.binary_length(values)
    )
    return slice_by_size(sizes.to_numpy().astype(np.int64) + _ROW_OVERHEAD, limit)


def configure_arrow_kernels(spark: SparkSession) -> None:
    """Ship the package to executors and set an Arrow batch size suitable for text, unless one is already set."""
    ship_package(spark)
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)


def release_buffers() -> None:
    """Release unused Arrow memory. Reused workers would otherwise keep their peak footprint in all later stages."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def with_kernel_columns(
    df: DataFrame,
    input_col: Column,
    kernel: Callable[..., Sequence[Any]],
    schema: str,
    slice_size: int,
    further: Sequence[Column] = (),
) -> DataFrame:
    """Add the columns in `schema` by applying `kernel` to bounded slices of `input_col`. Does not shuffle.

    The kernel also receives the matching slice of each column in `further`.
    """
    configure_arrow_kernels(df.sparkSession)
    output_schema = StructType.fromDDL(schema)
    arrow_fields = list(to_arrow_type(output_schema))

    def compute_slice(inputs: Sequence[pa.Array], chunk: slice) -> pa.Array:
        results = kernel(*(values[chunk] for values in inputs))
        columns = [
            pa.array(result, field.type)
            for result, field in zip(results, arrow_fields, strict=True)
        ]
        return pa.StructArray.from_arrays(columns, fields=arrow_fields)

    def compute(*inputs: pa.Array) -> pa.Array:
        output = pa.concat_arrays(
            [
                compute_slice(inputs, chunk)
                for chunk in iter_bounded_slices(inputs[0], slice_size)
            ]
        )
        release_buffers()
        return output

    return with_struct_fields(
        df, arrow_udf(compute, output_schema)(input_col, *further), output_schema.names
    )


def checkpoint_table(df: DataFrame) -> DataFrame:
    """Materialize `df` in the shared checkpoint directory to truncate lineage, and clean up upstream shuffle files."""
    with using_defaults(
        df.sparkSession,
        {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"},
    ):
        return materialize(df)


def join_salted(
    df: DataFrame,
    lookup_df: DataFrame,
    join_key: str,
    spread_by: str,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Inner join that mitigates skew by salting hot keys in proportion to their row counts.

    `counts` (default: `lookup_df`) must have one row per potentially hot key, with its row count in `n_rows`. It is
    read multiple times, so it should be materialized. `spread_by` is a column of `df` that varies within a key.
    """
    counts = lookup_df if counts is None else counts
    skew_threshold = counts.selectExpr(f"sum(n_rows) / {_MAX_SALTED_KEYS}").scalar()
    hot_keys_df = counts.where(
        (col("n_rows") > ROWS_PER_SALT) & (col("n_rows") > skew_threshold)
    )
    salts_df = broadcast(
        hot_keys_df.selectExpr(
            join_key, f"least(ceil(n_rows / {ROWS_PER_SALT}), {_MAX_SALTS}) AS salts"
        )
    )
    salted_df = df.join(salts_df, join_key, "left").selectExpr(
        *df.columns, f"pmod(xxhash64({spread_by}), coalesce(salts, 1)) AS salt"
    )
    salted_lookup_df = lookup_df.join(salts_df, join_key, "left").selectExpr(
        *lookup_df.drop("n_rows").columns,
        "explode(sequence(0L, coalesce(salts, 1) - 1)) AS salt",
    )
    return salted_df.join(salted_lookup_df.hint("merge"), [join_key, "salt"]).drop(
        "salt"
    )


def anti_join_ids(docs: DataFrame, ids_df: DataFrame, id_column: str) -> DataFrame:
    """Return the rows of `docs` whose id is not in the single-column `ids_df`, using null-safe equality."""
    excluded_df = ids_df.toDF("id").hint("merge").alias("gone")
    return docs.alias("docs").join(
        excluded_df, col(f"docs.`{id_column}`").eqNullSafe(col("gone.id")), "left_anti"
    )


def sum_over_texts(
    texts_df: DataFrame,
    accumulate: Callable[[np.ndarray, pa.Array], None],
    shape: tuple[int, ...],
    slice_size: int,
) -> np.ndarray:
    """Aggregate a text column into a fixed-shape array. `accumulate(total, texts)` adds one slice in place.

    Per-partition totals are split into stripes and merged in a two-level tree, so the driver receives only one array.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in batches:
            for chunk in iter_bounded_slices(batch[0], slice_size):
                accumulate(total, batch[0][chunk])
        if total.any():
            offsets = np.append(np.arange(0, total.size, _STRIPE_SIZE), total.size)
            branch = np.full(
                len(offsets) - 1, TaskContext.get().partitionId() // _FAN_IN
            )
            cells = to_binary_array(total.ravel(), offsets)
            yield pa.record_batch(
                {"stripe": offsets[:-1], "branch": branch, "cells": cells}
            )

    def merge(partial_sums: pa.Table) -> pa.Table:
        cells = (
            unpacked(partial_sums["cells"], np.float64)[0]
            .reshape(len(partial_sums), -1)
            .sum(axis=0)
        )
        return partial_sums.select(["stripe", "branch"])[:1].append_column(
            "cells", [[cells.tobytes()]]
        )

    ship_package(texts_df.sparkSession)
    schema = "stripe bigint, branch bigint, cells binary"
    branch_sums_df = (
        texts_df.mapInArrow(sum_partition, schema)
        .groupBy("stripe", "branch")
        .applyInArrow(merge, schema)
    )
    stripes = (
        branch_sums_df.groupBy("stripe")
        .applyInArrow(merge, schema)
        .toArrow()
        .sort_by("stripe")
    )
    return (
        unpacked(stripes["cells"], np.float64)[0].reshape(shape)
        if len(stripes)
        else np.zeros(shape)
    )
