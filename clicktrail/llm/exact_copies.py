"""Exact deduplication using only DataFrame functions, robust to skew such as one text in a third of all rows."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    regexp_replace,
    sha2,
    spark_partition_id,
    struct,
)

from clicktrail.llm.frames import (
    quoted_col,
    join_salted,
    checkpoint_table,
    text_or_empty,
)

# Matches any run of ASCII whitespace except a single space, which needs no replacement.
_IRREGULAR_WHITESPACE_PATTERN = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"


def sha256(content: Column) -> Column:
    return sha2(content, 256)


def _normalize_whitespace(text_column: str) -> Column:
    return regexp_replace(
        text_or_empty(text_column), _IRREGULAR_WHITESPACE_PATTERN, " "
    )


def find_exact_duplicates(
    docs: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    salts: int = 256,
    digest: Callable[[Column], Column] = sha256,
) -> DataFrame:
    """Group texts that are identical after collapsing each run of ASCII whitespace to a single space.

    Returns one row per input row: `doc_id`, `keep_id` (the group's smallest id), `group_size`, `kept` and the `digest`
    of the normalised text. The digest only groups candidates; texts are compared in full, so hash collisions affect
    performance but not the result.

    Null texts are treated as empty, and long texts are not truncated. Repeated rows count as ordinary duplicates, and
    every row with the smallest id is `kept`. A null id is kept only if its group has no non-null id. Other columns are
    ignored, and empty input produces empty output.
    """
    texts = docs.select(
        quoted_col(id_column).alias("doc_id"),
        _normalize_whitespace(text_column).alias("content"),
    )
    texts = texts.withColumn("digest", digest(col("content")))

    canonical_docs = _select_canonical_docs(texts, salts)
    # Checkpoint before aggregating by digest so that the aggregation does not shuffle any text.
    groups = checkpoint_table(canonical_docs.drop("content"))
    digest_stats = checkpoint_table(
        groups.groupBy("digest").agg(
            F.min("keep_id").alias("keep_id"),
            F.sum("group_size").alias("n_rows"),
            count("*").alias("texts"),
        )
    )
    # For digests verified to be collision-free, join rows to their group on the digest alone, without the text.
    unique_digests = digest_stats.where("texts = 1").selectExpr(
        "digest", "keep_id", "n_rows", "n_rows AS group_size"
    )
    labelled = join_salted(
        checkpoint_table(texts.drop("content")),
        unique_digests,
        "digest",
        spread_by="doc_id",
    )
    if not (
        colliding_digests := digest_stats.where("texts > 1").select("digest", "n_rows")
    ).isEmpty():
        colliding_docs = join_salted(
            texts, colliding_digests, "digest", spread_by="doc_id"
        )
        resolved_docs = colliding_docs.join(
            checkpoint_table(_select_canonical_docs(colliding_docs, salts)),
            ["digest", "content"],
        )
        labelled = labelled.unionByName(resolved_docs.drop("content"))
    return labelled.selectExpr(
        "doc_id", "keep_id", "group_size", "doc_id <=> keep_id AS kept", "digest"
    )


def _select_canonical_docs(texts: DataFrame, salts: int) -> DataFrame:
    """Return one row per distinct content, using a three-step salted aggregation keyed on content at every step.

    The salt is constant within a task, so its partial aggregate emits one row per content. The first shuffle merges
    those by digest and salt, and the second receives at most `salts` rows per content.
    """
    salted = texts.withColumn("salt", spark_partition_id() % salts)
    per_salt = salted.groupBy("digest", "salt", "content").agg(
        F.min("doc_id").alias("keep_id"), count("*").alias("n")
    )
    return per_salt.groupBy("digest", "content").agg(
        F.min("keep_id").alias("keep_id"), F.sum("n").alias("group_size")
    )


def drop_exact_duplicates(
    docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Return exactly one `kept` row per `find_exact_duplicates` group, with all its columns. Ties are arbitrary."""
    groups = find_exact_duplicates(docs, id_column=id_column, text_column=text_column)
    # Wrap the id in an array to make the join null-safe.
    canonical_keys = groups.where("kept").select(array("doc_id").alias("id"), "digest")
    digest = sha256(_normalize_whitespace(text_column)).alias("digest")
    keyed_docs = docs.select(
        array(quoted_col(id_column)).alias("id"), digest, struct("*").alias("row")
    )
    return (
        keyed_docs.dropDuplicates(["id", "digest"])
        .join(canonical_keys, ["id", "digest"], "left_semi")
        .select("row.*")
    )
