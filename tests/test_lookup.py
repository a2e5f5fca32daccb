import pytest
from pyspark.sql.functions import spark_partition_id

from clicktrail.operators.lookup import fits_broadcast, join_lookup
from tests.comparison import rows_of


@pytest.fixture
def rows(spark):
    return spark.range(3_000).selectExpr(
        "CASE WHEN id % 3 = 0 THEN 7 WHEN id % 50 != 1 THEN id % 500 END AS key", "id"
    )


@pytest.fixture
def lookup(spark):
    return spark.range(1, 600, 2).selectExpr(
        "id AS key", "concat('value ', id) AS value"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(as_if_large, rows, lookup, how):
    assert not fits_broadcast(lookup)
    assert rows_of(
        join_lookup(rows, lookup, ["key"], how, spread_by=["id"])
    ) == rows_of(rows.join(lookup, "key", how))


def test_salting_spreads_hot_key_across_all_partitions(as_if_large, rows, lookup):
    joined_df = join_lookup(rows, lookup, ["key"], spread_by=["id"]).select(
        "key", spark_partition_id()
    )
    assert len({partition for key, partition in joined_df.collect() if key == 7}) == 8


def test_broadcast_threshold_uses_bytes_not_row_count(spark, lookup):
    assert fits_broadcast(lookup)
    assert not fits_broadcast(
        spark.range(40).selectExpr("repeat('x', 1000000 + int(id)) AS value")
    )
