"""Product transitions, frequent paths and co-views."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from clicktrail.contract import PRODUCT_COLUMN, SESSION_COLUMNS
from clicktrail.operators.blocks import SessionBlocks
from clicktrail.operators.counting import count_by, top_n_per_group
from clicktrail.operators.lookup import join_lookup
from clicktrail.operators.ordering import with_row_numbers
from clicktrail.sources.storage import materialize

TILE_SIZE = 1024


def count_product_transitions(blocks: SessionBlocks) -> DataFrame:
    """Count transitions between consecutively viewed products. `to_product` is null for a session's last click."""
    clicks = (
        blocks.shifted(to_product=(PRODUCT_COLUMN, 1))
        .clicks()
        .withColumnRenamed(PRODUCT_COLUMN, "from_product")
    )
    return count_by(clicks, ["from_product", "to_product"], "moves")


def find_top_next_views(transition_counts: DataFrame, limit: int = 5) -> DataFrame:
    """Return each product's most frequent next products and their transition shares, excluding self-transitions."""
    transition_shares = transition_counts.where(
        "to_product != from_product"
    ).selectExpr(
        "*", "moves / sum(moves) OVER (PARTITION BY from_product) AS move_share"
    )
    ranked_df = top_n_per_group(
        transition_shares, ["from_product"], "moves DESC, to_product", limit
    )
    return ranked_df.select(
        "from_product", "place", "to_product", "moves", "move_share"
    )


def find_frequent_paths(
    blocks: SessionBlocks, inverse_min_support: int = 20_000, min_count: int = 3
) -> DataFrame:
    """Find three-click product paths with at least `min_count` occurrences and 1 / `inverse_min_support` support.

    Map-side aggregation combines identical paths before the shuffle, which makes the exact count as cheap as a sketch.
    """
    clicks = blocks.shifted(
        second_product=(PRODUCT_COLUMN, 1), third_product=(PRODUCT_COLUMN, 2)
    ).clicks()
    paths = clicks.where("third_product IS NOT NULL").withColumnRenamed(
        PRODUCT_COLUMN, "first_product"
    )
    counts = materialize(
        count_by(
            paths, ["first_product", "second_product", "third_product"], "estimate"
        )
    )
    counts_with_total = counts.withColumn(
        "total_paths", counts.selectExpr("sum(estimate)").scalar()
    )
    return counts_with_total.where(
        f"estimate >= {int(min_count)} AND estimate * {int(inverse_min_support)} >= total_paths"
    )


def find_top_co_views(
    clicks: DataFrame, limit: int = 10, tile_size: int = TILE_SIZE
) -> DataFrame:
    """For each product, return the other products sharing the most sessions with it. Ties break lexicographically.

    Co-view counts are the entries of A'A, where A is the binary session-by-product matrix. Products are indexed
    and split into tiles, and each task multiplies one pair of tiles at a time over all its sessions. The rows of
    the resulting blocks are summed as vectors and reduced to their top entries, so product pairs are never exploded
    into DataFrame rows, and task memory is bounded by the tile size.
    """
    views = materialize(
        clicks.selectExpr(*SESSION_COLUMNS, f"{PRODUCT_COLUMN} AS product").distinct()
    )
    catalogue = materialize(
        with_row_numbers(
            count_by(views, ["product"], "product_sessions"), ["product"], "product_no"
        )
    )
    indexed_views = join_lookup(
        views,
        catalogue.select("product", "product_no"),
        ["product"],
        spread_by=SESSION_COLUMNS,
    )
    baskets = indexed_views.groupBy(
        *SESSION_COLUMNS, expr(f"product_no DIV {tile_size} AS tile")
    ).agg(expr(f"collect_list(int(product_no % {tile_size})) AS slots"))
    other_baskets = baskets.selectExpr(
        *SESSION_COLUMNS, "tile AS other_tile", "slots AS other_slots"
    )
    tile_pairs = (
        baskets.join(other_baskets.hint("merge"), list(SESSION_COLUMNS))
        .drop(*SESSION_COLUMNS)
        .sortWithinPartitions("tile", "other_tile")
    )
    partial_counts = tile_pairs.mapInArrow(
        _make_tile_multiplier(tile_size),
        "product_no bigint, other_tile bigint, slots array<int>, sessions array<bigint>",
    )
    co_view_counts = partial_counts.groupBy("product_no", "other_tile").applyInArrow(
        _make_top_k_reducer(tile_size, limit),
        "product_no bigint, other_no bigint, shared_sessions bigint",
    )

    ranked_df = top_n_per_group(
        co_view_counts, ["product_no"], "shared_sessions DESC, other_no", limit
    )
    other_products = catalogue.selectExpr(
        "product_no AS other_no", "product AS other_product"
    )
    return (
        ranked_df.join(catalogue, "product_no")
        .join(other_products, "other_no")
        .select(
            "product", "place", "other_product", "shared_sessions", "product_sessions"
        )
    )


def _make_tile_multiplier(tile_size: int) -> Callable:
    """Build a `mapInArrow` function that computes one partition's contribution to A'A.

    It is a closure so that executors need only NumPy and Arrow, not this package.
    """

    def to_coo_indices(baskets: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
        return (
            np.repeat(np.arange(len(baskets)), baskets.value_lengths().to_numpy()),
            baskets.flatten().to_numpy(),
        )

    def accumulate_co_views(
        counts: np.ndarray, left: pa.ListArray, right: pa.ListArray
    ) -> None:
        right_matrix = np.zeros((len(right), tile_size), np.uint8)
        right_matrix[to_coo_indices(right)] = 1
        sessions, slots = to_coo_indices(left)
        sort_order = np.argsort(slots)
        unique_slots, starts = np.unique(slots[sort_order], return_index=True)
        for slot, slot_sessions in zip(
            unique_slots, np.split(sessions[sort_order], starts[1:])
        ):
            counts[slot] += right_matrix[slot_sessions].sum(axis=0, dtype=np.int32)

    def to_sparse_rows(
        tile_pair: tuple[int, int], counts: np.ndarray
    ) -> pa.RecordBatch:
        slots, other_slots = np.nonzero(counts)
        unique_slots, starts = np.unique(slots, return_index=True)
        offsets = np.append(starts, len(slots)).astype(np.int32)
        return pa.record_batch(
            {
                "product_no": tile_pair[0] * tile_size + unique_slots,
                "other_tile": np.full(len(unique_slots), tile_pair[1]),
                "slots": pa.ListArray.from_arrays(
                    offsets, other_slots.astype(np.int32)
                ),
                "sessions": pa.ListArray.from_arrays(
                    offsets, counts[slots, other_slots]
                ),
            }
        )

    def multiply_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_pair, counts = None, None
        for batch in batches:
            keys = np.column_stack(
                [batch["tile"].to_numpy(), batch["other_tile"].to_numpy()]
            )
            for tile_pair, start, length in zip(
                *np.unique(keys, axis=0, return_index=True, return_counts=True)
            ):
                if tuple(tile_pair) != current_pair:
                    if current_pair:
                        yield to_sparse_rows(current_pair, counts)
                    current_pair = tuple(tile_pair)
                    counts = np.zeros((tile_size, tile_size), np.int64)
                accumulate_co_views(
                    counts,
                    batch["slots"].slice(start, length),
                    batch["other_slots"].slice(start, length),
                )
        if current_pair:
            yield to_sparse_rows(current_pair, counts)

    return multiply_tiles


def _make_top_k_reducer(tile_size: int, limit: int) -> Callable:
    """Build a function that sums the partial counts of one block row and keeps its top off-diagonal entries."""

    def reduce_top_k(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        product_no, other_tile = (part.as_py() for part in key)
        other_nos = other_tile * tile_size + np.arange(tile_size)
        counts = np.zeros(tile_size, np.int64)
        for batch in batches:
            np.add.at(
                counts,
                batch["slots"].flatten().to_numpy(),
                batch["sessions"].flatten().to_numpy(),
            )
        counts[other_nos == product_no] = 0
        top_slots = np.argsort(-counts, kind="stable")[
            : min(limit, np.count_nonzero(counts))
        ]
        yield pa.record_batch(
            {
                "product_no": np.full(len(top_slots), product_no),
                "other_no": other_nos[top_slots],
                "shared_sessions": counts[top_slots],
            }
        )

    return reduce_top_k
