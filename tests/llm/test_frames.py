import numpy as np
import pyarrow.compute as pc
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id

from clicktrail.llm.frames import (
    join_salted,
    ship_package,
    checkpoint_table,
    sum_over_texts,
    valid_utf8_text,
    with_kernel_columns,
)
from clicktrail.sources.storage import (
    CHECKPOINT_SETTING,
    Location,
    create_shared_folder,
    short_lived_scratch,
)
from tests.comparison import rows_of


def test_salted_join_spreads_skewed_key_across_partitions(spark, as_if_large):
    skewed_df = spark.range(60_000).selectExpr("if(id % 3 = 0, 0, id) AS key", "id")
    lookup_df = checkpoint_table(
        skewed_df.groupBy("key").agg(
            count("*").alias("n_rows"), F.max("id").alias("last")
        )
    )
    joined_df = join_salted(skewed_df, lookup_df, "key", spread_by="id")
    partition_sizes = [
        size for _, size in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 60_000 and max(partition_sizes) < 0.2 * sum(
        partition_sizes
    )


def test_checkpoint_table_writes_to_shared_folder(spark):
    shared_root = (
        create_shared_folder(spark, "any")
        .qualified()
        .removeprefix("file:")
        .rpartition("/")[0]
    )
    assert all(
        shared_root in path for path in checkpoint_table(spark.range(3)).inputFiles()
    )


def test_shipped_package_stays_in_shared_folder_after_scratch_cleanup(spark):
    with short_lived_scratch():
        ship_package(spark)
    assert Location(spark, spark.conf.get(CHECKPOINT_SETTING)).has_match(
        "*/clicktrail-kernels.zip"
    )


def test_sums_multi_stripe_arrays_across_all_tasks(spark):
    def accumulate(acc, texts):
        np.add.at(acc.ravel(), texts.cast("int64").to_numpy(), 1)

    texts = spark.range(60_000, numPartitions=5).selectExpr("string(id % 20000)")
    assert (sum_over_texts(texts, accumulate, (100, 200), slice_size=50_000) == 3).all()


def test_kernel_runs_once_per_row_and_receives_valid_utf8(spark):
    def kernel(texts):
        return [texts.to_pylist(), pc.binary_length(texts).to_numpy()]

    # The first text is deliberately invalid UTF-8.
    df = spark.sql("SELECT explode(array(string(X'61FF'), NULL, 'b')) AS text")
    result = with_kernel_columns(
        df, valid_utf8_text("text"), kernel, "text string, size int", 10
    ).where("size != 1")
    assert (
        result._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython")
        == 1
    )
    assert rows_of(result) == [("", 0), ("a\ufffd", 4)]
