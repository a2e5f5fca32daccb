import hashlib
import random
import re
from collections import defaultdict

import duckdb
import pytest
from pyspark.sql.functions import length, spark_partition_id

from clicktrail.llm.exact_copies import (
    drop_exact_duplicates,
    find_exact_duplicates,
    sha256,
)
from clicktrail.llm.queries import exact_dedup
from clicktrail.llm.queries_sql import EXACT_DEDUP_SQL
from clicktrail.sources.tables import table_path
from tests.comparison import rows_of
from tests.llm.texts import (
    documents,
    make_prose,
    plan_uses_python,
    with_conflicting_columns,
)

GROUP = ("doc_id", "keep_id", "group_size", "kept")


def test_query_matches_reference_sql(spark, corpus_tables):
    expected = duckdb.read_parquet(table_path(corpus_tables, "documents")).query(
        "documents", EXACT_DEDUP_SQL
    )
    result = exact_dedup(spark, corpus_tables)
    assert (result.columns, rows_of(result)) == (
        expected.columns,
        sorted(expected.fetchall()),
    )
    assert not plan_uses_python(result)


@pytest.mark.parametrize(
    "digest", [sha256, lambda content: length(content) % 2], ids=["strong", "colliding"]
)
def test_groups_by_full_text_regardless_of_hash_collisions(spark, digest):
    long_text = make_prose(1, 200_000)
    texts = [
        "a b",
        "a \t\r\n\x0b\x0c b",
        "a\nb",
        " a b",
        "a\xa0b",
        "A b",
        None,
        "",
        " ",
        long_text + "x",
        long_text + "y",
    ]
    keep_ids = [0, 0, 0, 3, 4, 5, 6, 6, 8, 9, 10]
    assert rows_of(
        find_exact_duplicates(documents(spark, enumerate(texts)), digest=digest), *GROUP
    ) == [
        (doc_id, keep_id, keep_ids.count(keep_id), doc_id == keep_id)
        for doc_id, keep_id in enumerate(keep_ids)
    ]


def test_groups_and_digests_match_brute_force(spark):
    rng, groups = random.Random(0), defaultdict(list)
    texts = [
        None,
        *(
            "".join(rng.choices("aé \t\n\r\xa0", k=rng.randint(0, 5)))
            for _ in range(2_000)
        ),
    ]
    for doc_id, text in enumerate(texts):
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    assert rows_of(
        find_exact_duplicates(documents(spark, enumerate(texts)).repartition(5)),
        *GROUP,
        "digest",
    ) == sorted(
        (
            doc_id,
            ids[0],
            len(ids),
            doc_id == ids[0],
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for text, ids in groups.items()
        for doc_id in ids
    )


def test_salting_spreads_skewed_text_across_partitions(spark, as_if_large):
    docs = spark.range(1, 60_001, numPartitions=8).selectExpr(
        "id AS doc_id", "string(if(id % 3 = 0, 0, id)) AS text"
    )
    groups = find_exact_duplicates(docs, salts=4)
    partition_sizes = [
        size for _, size in groups.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 60_000 and max(partition_sizes) < 0.2 * sum(
        partition_sizes
    )
    assert rows_of(
        groups.where("group_size > 1").groupBy("keep_id", "group_size").count()
    ) == [(3, 20_000, 20_000)]


def test_handles_null_and_duplicate_ids_and_conflicting_columns(spark):
    rows = [(None, "a"), (None, "b"), (1, "a"), (1, "a"), (2, "a"), (2, "c")]
    docs = with_conflicting_columns(
        documents(spark, rows), "digest", "content", "salt", "kept"
    )
    assert rows_of(find_exact_duplicates(docs), *GROUP) == [
        (None, None, 1, True),
        (None, 1, 4, False),
        (1, 1, 4, True),
        (1, 1, 4, True),
        (2, 1, 4, False),
        (2, 2, 1, True),
    ]
    deduped_df = drop_exact_duplicates(docs)
    assert deduped_df.columns == docs.columns and rows_of(
        deduped_df, "doc_id", "text"
    ) == [(None, "b"), (1, "a"), (2, "c")]


def test_empty_input_returns_empty_result(spark):
    assert find_exact_duplicates(documents(spark, {})).isEmpty()
