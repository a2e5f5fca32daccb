"""Near-duplicate detection: similarity sketches, LSH banding, exact verification and connected components.

Documents whose sketches match in a band form a bucket, and the bucket's smallest id is its *pivot*. All buckets with
the same pivot form a *candidate group*, so every candidate pair falls within a group. Pairs are never materialized as
rows:

1. Each group is partitioned into *tiles* of bounded size, each including the pivot. A task compares the full shingle
   sets within a tile and returns a spanning forest of the matches. This takes linear time and fully resolves small
   groups and groups of duplicates.
2. In a large group, some members may remain outside the main component; the `stray` column flags these outliers. Most
   are pruned by counting the shingles exclusive to their component. The rest are compared with all members, one pair
   of tiles at a time.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, xxhash64

from clicktrail.llm import arrays, shingles
from clicktrail.llm.components import connected_components
from clicktrail.llm.frames import (
    quoted_col,
    join_salted,
    checkpoint_table,
    text_or_empty,
    with_kernel_columns,
    anti_join_ids,
)

_SLICE_BYTES = 1 << 20

# A member's weight is its shingle count, floored at this value. This bounds both the members and the shingles per tile.
_MIN_WEIGHT = 4096

_EDGE_SCHEMA = "a bigint, b bigint"


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for the similarity threshold and candidate generation.

    Two texts match if the Jaccard similarity of their shingle sets is at least `percent` percent. A pair with
    similarity s is missed with probability about (1 - s ** band_size) ** bands: 5e-9 at 80%, and far lower above that.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 48
    band_size: int = 5
    tile_members: int = 256


def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Cluster documents into connected components of near-duplicates.

    Text is split into words on ASCII whitespace, with A-Z lowercased. Returns one row per input row: `doc_id`,
    `n_shingles`, `component_id` (the component's smallest id) and `kept` (whether `doc_id` equals `component_id`).
    Ids are integers.

    A text shorter than one shingle counts as a single shingle, and long texts are not truncated. Null or blank texts
    have no shingles and never match; rows with a null id never match either. Rows that share an id, including duplicate
    rows, are treated as one document. Other columns are ignored, and empty input produces empty output.
    """
    texts = docs.select(
        quoted_col(id_column).cast("bigint").alias("doc_id"),
        text_or_empty(text_column).alias("text"),
    )
    sketches = checkpoint_table(_compute_sketches(texts, similarity))
    members = checkpoint_table(_build_candidate_groups(sketches))
    candidate_texts = checkpoint_table(
        texts.join(members.select("doc_id").hint("merge"), "doc_id", "left_semi")
    )

    group_sizes = checkpoint_table(
        members.groupBy("pivot").agg(
            count("*").alias("n_rows"), _tile_count_agg(similarity).alias("tiles")
        )
    )
    components = connected_components(
        _link_within_tiles(members, group_sizes, candidate_texts, similarity)
    )
    if not (large_groups := group_sizes.where("tiles > 1").drop("tiles")).isEmpty():
        large_group_members = join_salted(
            members, large_groups, "pivot", spread_by="doc_id"
        )
        components = _merge_cross_tile_components(
            large_group_members, components, candidate_texts, similarity
        )
    labelled = _with_component(sketches.drop("bands"), components)
    return labelled.selectExpr(
        "doc_id",
        "n_shingles",
        "component AS component_id",
        "doc_id <=> component AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the rows that `find_near_duplicates` marks as `kept`, with all their original columns."""
    clusters = find_near_duplicates(
        docs, similarity, id_column=id_column, text_column=text_column
    )
    return anti_join_ids(docs, clusters.where("NOT kept").select("doc_id"), id_column)


def _compute_sketches(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def kernel(batch: pa.Array) -> tuple[np.ndarray, pa.Array]:
        hashes, offsets = shingles.hashed_sets(batch, similarity.shingle_words)
        sketches = shingles.similarity_sketches(
            hashes, offsets, similarity.bands * similarity.band_size
        )
        keys = shingles.band_keys(sketches, similarity.bands)
        return np.diff(offsets), arrays.to_list_array(
            keys.ravel(), similarity.bands * np.arange(len(offsets))
        )

    schema = "n_shingles bigint, bands array<bigint>"
    return with_kernel_columns(texts, col("text"), kernel, schema, _SLICE_BYTES).drop(
        "text"
    )


def _build_candidate_groups(sketches: DataFrame) -> DataFrame:
    """Return a row for each `pivot` and each document in any of its buckets, including the pivot itself."""
    banded = sketches.where("n_shingles > 0 AND doc_id IS NOT NULL").selectExpr(
        "explode(bands) AS bucket",
        "doc_id",
        f"greatest(n_shingles, {_MIN_WEIGHT}) AS weight",
    )
    buckets = banded.groupBy("bucket").agg(
        F.min("doc_id").alias("pivot"), count("*").alias("n_rows")
    )
    shared_buckets = checkpoint_table(buckets.where("n_rows > 1"))
    return (
        join_salted(banded, shared_buckets, "bucket", spread_by="doc_id")
        .drop("bucket")
        .distinct()
    )


def _tile_count_agg(similarity: SimilarityConfig, condition: str = "true") -> Column:
    """Build an aggregate expression for the number of tiles needed by the group members matching `condition`."""
    tiles_by_weight = f"ceil(sum(if({condition}, weight, 0)) / {_MIN_WEIGHT * similarity.tile_members})"
    return expr(f"least({tiles_by_weight}, count_if({condition}))")


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    labelled = df.join(components, col("doc_id") == col("node"), "left")
    return labelled.selectExpr(*df.columns, "coalesce(component, doc_id) AS component")


def join_tile_texts(
    members: DataFrame, group_sizes: DataFrame, texts: DataFrame
) -> DataFrame:
    """Add each member's `tile` and `text`. Pivots are replicated to all their tiles, so the join salts skewed pivots."""
    tile_expr = "explode(if(doc_id = pivot, sequence(0L, tiles - 1), array(pmod(xxhash64(doc_id, pivot), tiles)))) AS tile"
    tiled = join_salted(members, group_sizes, "pivot", spread_by="doc_id").selectExpr(
        "pivot", "doc_id", tile_expr
    )
    pivot_counts = group_sizes.selectExpr("pivot AS doc_id", "tiles AS n_rows")
    return join_salted(tiled, texts, "doc_id", spread_by="tile", counts=pivot_counts)


def _link_within_tiles(
    members: DataFrame,
    group_sizes: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    def find_edges(table: pa.Table) -> pa.Table:
        return _find_spanning_edges(
            table["doc_id"].to_numpy(),
            table["text"].combine_chunks(),
            len(table),
            similarity,
        )

    return (
        join_tile_texts(members, group_sizes, texts)
        .groupBy("pivot", "tile")
        .applyInArrow(find_edges, _EDGE_SCHEMA)
    )


def _merge_cross_tile_components(
    members: DataFrame,
    components: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Recompute the components after adding edges between different tiles of large candidate groups."""
    labelled = checkpoint_table(_with_component(members, components))
    component_stats = labelled.groupBy("pivot", "component").agg(
        F.sum("weight").alias("weight"), count("*").alias("n")
    )
    main_component = expr("max_by(component, struct(weight, component)) AS main")
    group_stats = component_stats.groupBy("pivot").agg(
        main_component, F.sum("n").alias("n_rows"), count("*").alias("parts")
    )
    if (
        split_groups := checkpoint_table(group_stats.where("parts > 1").drop("parts"))
    ).isEmpty():
        return components

    split_members = checkpoint_table(
        join_salted(labelled, split_groups, "pivot", spread_by="doc_id")
    )
    candidates = checkpoint_table(
        _prune_by_similarity_bound(
            split_members.selectExpr("*", "component != main AS stray"),
            texts,
            similarity,
        )
    )
    tile_aggs = _tile_count_agg(similarity, "stray").alias(
        "stray_tiles"
    ), _tile_count_agg(similarity, "NOT stray").alias("main_tiles")
    group_sizes = checkpoint_table(
        candidates.groupBy("pivot")
        .agg(count("*").alias("n_rows"), *tile_aggs)
        .where("stray_tiles > 0")
    )
    if group_sizes.isEmpty():
        return components
    return connected_components(
        _link_across_tiles(candidates, group_sizes, texts, similarity).union(components)
    )


def _count_exclusive_shingles(
    members: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Count each text's shingles (`n`) and those known to be exclusive to its component (`private`).

    For main components, only shingles unique to a single text are counted, which avoids joining back their many rows.
    """

    def hash_shingles(batch: pa.Array) -> tuple[np.ndarray, pa.Array]:
        hashes, offsets = shingles.hashed_sets(batch, similarity.shingle_words)
        return np.diff(offsets), arrays.to_list_array(hashes.view(np.int64), offsets)

    def explode_shingles(docs: DataFrame) -> DataFrame:
        """Emit one row per shingle, plus a sentinel row for the text's `key` so every text has an exclusive shingle."""
        hashed = with_kernel_columns(
            docs,
            col("text"),
            hash_shingles,
            "n bigint, shingles array<bigint>",
            _SLICE_BYTES,
        )
        return hashed.selectExpr(
            *doc_cols,
            "component",
            "stray",
            "explode(array_append(shingles, key)) AS shingle",
        )

    doc_cols = ("doc_id", "key", "n")
    labels = members.groupBy("doc_id", "component").agg(expr("any(stray) AS stray"))
    docs = (
        texts.join(labels.hint("merge"), "doc_id")
        .distinct()
        .withColumn("key", xxhash64("doc_id", "text"))
    )
    shingle_stats = (
        explode_shingles(docs)
        .groupBy("shingle")
        .agg(
            count("*").alias("n_rows"),
            expr("min(component) = max(component) AND any(stray) AS of_strays"),
            *(F.min(name).alias(name) for name in doc_cols),
        )
    )
    exclusive = checkpoint_table(shingle_stats.where("n_rows = 1 OR of_strays"))
    multi_doc_shingles = exclusive.where("n_rows > 1").select("shingle", "n_rows")
    multi_doc_rows = join_salted(
        explode_shingles(docs.where("stray")),
        multi_doc_shingles,
        "shingle",
        spread_by="doc_id",
    )
    counts = (
        exclusive.where("n_rows = 1")
        .select(*doc_cols)
        .union(multi_doc_rows.select(*doc_cols))
        .groupBy(*doc_cols)
        .count()
    )
    return counts.selectExpr("doc_id", "n", "count - 1 AS private")


def _prune_by_similarity_bound(
    members: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Keep the members whose similarity upper bound still allows a match involving an outlier.

    Take a text with n shingles, p of them exclusive, and a text in another component with q exclusive shingles. Their
    intersection has at most n - p shingles, and their union has at least n + q.
    """

    def build_bound_filter(other_exclusive: str) -> str:
        return f"100 * (n - private) >= {similarity.percent} * (n + {other_exclusive})"

    prefiltered = checkpoint_table(
        members.join(
            _count_exclusive_shingles(members, texts, similarity).where(
                build_bound_filter("0")
            ),
            "doc_id",
        )
    )
    min_aggs = expr("min(private) AS of_any"), expr(
        "min(if(stray, private, NULL)) AS of_stray"
    )
    group_minima = checkpoint_table(
        prefiltered.groupBy("pivot").agg(count("*").alias("n_rows"), *min_aggs)
    )
    candidates = join_salted(prefiltered, group_minima, "pivot", "doc_id").where(
        build_bound_filter("if(stray, of_any, of_stray)")
    )
    return candidates.select("pivot", "doc_id", "weight", "stray")


def _link_across_tiles(
    members: DataFrame,
    group_sizes: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Compare each outlier tile with itself and with every later tile. Main-component tiles are numbered last."""
    tile_expr = "if(stray, pmod(hash(doc_id), stray_tiles), stray_tiles + pmod(hash(doc_id), main_tiles)) AS tile"
    partner_expr = (
        "explode(sequence(0L, stray_tiles + if(stray, main_tiles, 0) - 1)) AS partner"
    )
    tile_pairs = join_salted(
        members, group_sizes, "pivot", spread_by="doc_id"
    ).selectExpr("pivot", "doc_id", tile_expr, partner_expr)
    keyed_pairs = tile_pairs.selectExpr(
        "pivot",
        "doc_id",
        "tile",
        "least(tile, partner) AS first",
        "tile + partner AS both",
    )

    def find_edges(table: pa.Table) -> pa.Table:
        table = table.sort_by("tile")
        n_left = np.count_nonzero(table["tile"].to_numpy() == table["first"].to_numpy())
        return _find_spanning_edges(
            table["doc_id"].to_numpy(),
            table["text"].combine_chunks(),
            n_left,
            similarity,
        )

    return (
        keyed_pairs.join(texts.hint("merge"), "doc_id")
        .groupBy("pivot", "first", "both")
        .applyInArrow(find_edges, _EDGE_SCHEMA)
    )


def _find_spanning_edges(
    ids: np.ndarray, texts: pa.Array, n_left: int, similarity: SimilarityConfig
) -> pa.Table:
    """Compare the first `n_left` texts with all texts, and return an edge from each text to its component's root."""
    shingle_ids, offsets = shingles.numbered_sets(texts, similarity.shingle_words)
    intersections = shingles.intersection_sizes(shingle_ids, offsets, n_left)
    sizes = np.diff(offsets)
    adjacency = (100 + similarity.percent) * intersections.astype(
        np.int64
    ) >= similarity.percent * (sizes[:n_left, None] + sizes)
    np.fill_diagonal(adjacency, False)

    roots = np.arange(len(ids))
    for start in np.flatnonzero(adjacency.any(axis=1)):
        frontier = np.array([start] if roots[start] == start else [], np.int64)
        while len(frontier):
            is_neighbour = adjacency[frontier[frontier < n_left]].any(axis=0)
            is_neighbour[:n_left] |= adjacency[:, frontier[frontier >= n_left]].any(
                axis=1
            )
            frontier = np.flatnonzero(is_neighbour & (roots != start))
            roots[frontier] = start
    is_non_root = ids[roots] != ids
    return pa.table({"a": ids[is_non_root], "b": ids[roots][is_non_root]})
