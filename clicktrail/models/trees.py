"""Task-level random forest routines: fit a classification tree on a sample of rows, or score rows with one.

The `values` matrix has shape (n_features, n_rows). The first `n_categorical` features hold 1-based category codes, with
0 for an unseen category, and the rest are numeric. A one-vs-rest category split equals a split on its one-hot input.
"""

from __future__ import annotations

import itertools
import math
import zlib
from collections.abc import Iterable, Sequence
from typing import NamedTuple

import numpy as np

LEAF = -1

_STEPS_PER_LEAF_CHECK = 6

# Number of rows per traversal batch, chosen so that a batch stays in the CPU cache.
_WALKERS = 16_384


class Tree(NamedTuple):
    """A decision tree in breadth-first order: the children of the k-th internal node are nodes 2k + 1 and 2k + 2.

    `predictors` has an entry per node, `cuts` per internal node, and `shares` holds the class probabilities per leaf.
    A row goes to the right child if its category equals the cut, or its numeric value exceeds it.
    """

    predictors: np.ndarray
    cuts: np.ndarray
    shares: np.ndarray

    def packed(self) -> list[bytes]:
        """Return the compressed arrays. Only tasks decompress them, so a forest stays small everywhere else."""
        return [zlib.compress(array, 1) for array in self]

    @classmethod
    def unpacked(cls, buffers: Sequence[bytes]) -> Tree:
        return cls(
            *map(
                np.frombuffer,
                map(zlib.decompress, buffers),
                (np.int8, np.float32, np.float32),
            )
        )

    def votes(self, values: np.ndarray, n_categorical: int) -> np.ndarray:
        """Return the class probabilities of the leaf that each row reaches."""
        is_internal = self.predictors != LEAF
        n_rows = values.shape[1]
        internal_counts = np.cumsum(is_internal)
        # A leaf is its own left child and no value sends a row right, so rows stay at a leaf once they reach it.
        left_child = np.where(
            is_internal, 2 * internal_counts - 1, np.arange(len(is_internal))
        )
        low, high = np.full((2, len(is_internal)), np.inf, np.float32)
        is_categorical = self.predictors[is_internal] < n_categorical
        low[is_internal], high[is_internal] = self.cuts - is_categorical, np.where(
            is_categorical, self.cuts, np.inf
        )
        node_features = self.predictors.clip(0).astype(np.intp)
        n_features = len(values)

        leaves = np.empty(n_rows, np.intp)
        for start in range(0, n_rows, _WALKERS):
            batch = values[:, start : start + _WALKERS].ravel("F")
            row_offsets = np.arange(0, len(batch), n_features)
            last_nodes = np.empty(len(batch), np.intp)
            nodes = np.zeros_like(row_offsets)
            while len(row_offsets):
                for _ in range(_STEPS_PER_LEAF_CHECK):
                    value = _take_fast(
                        batch, _take_fast(node_features, nodes) + row_offsets
                    )
                    nodes = _take_fast(left_child, nodes) + (
                        (value > _take_fast(low, nodes))
                        & (value <= _take_fast(high, nodes))
                    )
                last_nodes[row_offsets] = nodes
                active = np.flatnonzero(_take_fast(is_internal, nodes))
                row_offsets = _take_fast(row_offsets, active)
                nodes = _take_fast(nodes, active)
            leaves[start : start + _WALKERS] = last_nodes[::n_features]
        return self.shares.reshape(len(self.cuts) + 1, -1).take(
            leaves - internal_counts.take(leaves), axis=0
        )


def _take_fast(array: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Index `array` using the `take` mode with the cheapest bounds check. The indices must be in bounds."""
    return array.take(indices, mode="wrap")


def average_tree_probabilities(
    trees: Iterable[Tree], values: np.ndarray, n_categorical: int
) -> np.ndarray:
    """Average each row's class probabilities over all trees. Rows are deduplicated, and sorted for locality."""
    order = np.lexsort(values[::-1])
    sorted_values = values.take(order, axis=1)
    is_first = np.ones(len(order), bool)
    is_first[1:] = (sorted_values[:, 1:] != sorted_values[:, :-1]).any(axis=0)
    unique_values = np.asfortranarray(sorted_values[:, is_first])

    votes = (tree.votes(unique_values, n_categorical) for tree in trees)
    total = next(votes).astype(np.float64)
    for probabilities in votes:
        total += probabilities
    total /= total.sum(axis=1, keepdims=True)

    inverse_indices = np.empty_like(order)
    inverse_indices[order] = np.cumsum(is_first) - 1
    return total.take(inverse_indices, axis=0)


def fit_tree(
    values: np.ndarray,
    labels: np.ndarray,
    n_levels: Sequence[int],
    n_classes: int,
    max_depth: int | None,
    rng: np.random.Generator,
) -> Tree:
    """Fit a tree level by level, splitting on Gini impurity until every node is pure, constant or at `max_depth`.

    Each node samples sqrt(n) of the n one-hot and numeric inputs. If all of those are constant in the node, sampling
    continues up to the first non-constant input. Numeric thresholds are midpoints between adjacent values.
    """
    n_categorical = len(n_levels)
    one_hot_offsets = np.cumsum([0, *n_levels])
    n_rows = len(labels)
    uniques, ranks = zip(
        *(np.unique(feature, return_inverse=True) for feature in values[n_categorical:])
    )
    rank_offsets = np.cumsum([0, *map(len, uniques)])
    uniques = np.concatenate(uniques)
    # Encode categories as their one-hot index and numeric values as their index in `uniques`.
    codes = np.vstack([values[:n_categorical] - 1, ranks]).astype(np.int32)
    codes += np.concatenate([one_hot_offsets[:-1], rank_offsets[:-1]]).astype(np.int32)[
        :, None
    ]
    one_hot = np.zeros((n_rows, one_hot_offsets[-1]), bool)
    one_hot[np.arange(n_rows), codes[:n_categorical]] = True
    words = _pack_bits(one_hot)
    input_to_feature = np.repeat(np.arange(len(values)), [*n_levels, *[1] * len(ranks)])

    rows, nodes, labels, n_nodes, tree_levels = (
        np.arange(n_rows),
        np.zeros(n_rows, np.intp),
        labels.astype(np.intp),
        1,
        [],
    )
    for depth in itertools.count():
        totals = np.bincount(
            labels.take(rows) * n_nodes + nodes, minlength=n_classes * n_nodes
        ).reshape(n_classes, -1)
        is_active = (np.count_nonzero(totals, axis=0) > 1) & (depth != max_depth)
        rows = _group_rows_by_node(rows, nodes, is_active)
        numeric_codes = [feature.take(rows) for feature in codes[n_categorical:]]
        level = _TreeLevel(
            [word.take(rows) for word in words],
            numeric_codes,
            labels.take(rows),
            totals[:, is_active],
        )
        is_split, inputs, lower_codes, upper_codes = level.best_splits(
            one_hot_offsets[-1], rng
        )

        predictors = np.full(n_nodes, LEAF, np.int8)
        features = input_to_feature[inputs]
        predictors[np.flatnonzero(is_active)[is_split]] = features
        is_categorical, (lower, upper) = features < n_categorical, uniques.take(
            [lower_codes, upper_codes], mode="clip"
        )
        midpoints = np.where(
            lower / 2 + upper / 2 < upper, lower / 2 + upper / 2, lower
        )
        cuts = np.where(
            is_categorical,
            inputs + 1 - one_hot_offsets.take(features, mode="clip"),
            midpoints,
        ).astype(np.float32)
        leaf_counts = totals[:, predictors == LEAF]
        tree_levels.append(
            (
                predictors,
                cuts,
                (leaf_counts / leaf_counts.sum(axis=0)).T.astype(np.float32).ravel(),
            )
        )
        if not len(inputs):
            return Tree(*map(np.concatenate, zip(*tree_levels)))

        rows, sizes, n_nodes = (
            rows[is_split.repeat(level.sizes)],
            level.sizes[is_split],
            2 * len(inputs),
        )
        row_codes = codes.take((features * n_rows).repeat(sizes) + rows)
        max_codes = np.where(is_categorical, upper_codes, len(uniques))
        goes_right = (row_codes >= upper_codes.repeat(sizes)) & (
            row_codes <= max_codes.repeat(sizes)
        )
        nodes = np.arange(0, n_nodes, 2).repeat(sizes) + goes_right


def _pack_bits(flags: np.ndarray) -> np.ndarray:
    """Pack each row of boolean flags into a column of 64-bit words."""
    padded = np.zeros((len(flags), flags.shape[1] + -flags.shape[1] % 64), bool)
    padded[:, : flags.shape[1]] = flags
    return np.packbits(padded, axis=1, bitorder="little").view("<u8").T.copy()


def _group_rows_by_node(
    rows: np.ndarray, nodes: np.ndarray, node_mask: np.ndarray
) -> np.ndarray:
    """Return the rows of the nodes selected by `node_mask`, sorted by node."""
    keys = (
        np.where(node_mask, np.arange(len(node_mask)), len(node_mask))
        .astype(np.min_scalar_type(len(node_mask)))
        .take(nodes)
    )
    return rows.take(
        np.argsort(keys, kind="stable")[: np.count_nonzero(keys < len(node_mask))]
    )


class _TreeLevel:
    """The packed one-hot inputs, numeric codes and labels of the rows in one level's active nodes, grouped by node.

    A candidate split consists of a node, an input, the codes on either side of the threshold, and the class counts of
    one child.
    """

    def __init__(
        self,
        words: list[np.ndarray],
        numeric_codes: list[np.ndarray],
        labels: np.ndarray,
        totals: np.ndarray,
    ):
        self.words = words
        self.numbers = numeric_codes
        self.labels = labels
        self.totals = totals
        self.sizes = totals.sum(axis=0)
        self.nodes = np.arange(len(self.sizes)).repeat(self.sizes)

    def best_splits(
        self, n_one_hot: int, rng: np.random.Generator
    ) -> tuple[np.ndarray, ...]:
        """Return a mask of the nodes that split, and each best split's input and codes. Sampling order breaks ties."""
        is_varying = self._varying(n_one_hot)
        sort_keys = rng.random(is_varying.shape, np.float32)
        max_features = math.isqrt(is_varying.shape[1])
        cutoff = np.maximum(
            np.partition(sort_keys, max_features - 1)[:, max_features - 1],
            (sort_keys + ~is_varying).min(axis=1),
        )
        is_sampled = is_varying & (sort_keys <= cutoff[:, None])

        numeric_splits = (
            self._cuts(codes, index, is_sampled[:, index])
            for index, codes in enumerate(self.numbers, n_one_hot)
        )
        candidates = zip(
            self._levels_split_off(is_sampled[:, :n_one_hot]), *numeric_splits
        )
        node, inputs, lower_codes, upper_codes, child_counts = (
            np.concatenate(arrays, axis=-1) for arrays in candidates
        )
        children = child_counts, self.totals.take(node, axis=1) - child_counts
        purity = sum(
            (counts * counts).sum(axis=0) / counts.sum(axis=0) for counts in children
        )

        best_purity = np.zeros(len(self.sizes))
        np.maximum.at(best_purity, node, purity)
        tied = np.flatnonzero(purity == best_purity.take(node))
        tied = tied[np.lexsort((sort_keys[node[tied], inputs[tied]], node[tied]))]
        selected = tied[np.diff(node[tied], prepend=-1) > 0]
        return (
            best_purity > 0,
            inputs[selected],
            lower_codes[selected],
            upper_codes[selected],
        )

    def _varying(self, n_one_hot: int) -> np.ndarray:
        """Return a mask, per node and input, of the inputs that are not constant within the node."""
        starts = np.cumsum(self.sizes) - self.sizes
        varying_bits = [
            np.bitwise_or.reduceat(word, starts) ^ np.bitwise_and.reduceat(word, starts)
            for word in self.words
        ]
        one_hot_mask = np.unpackbits(
            np.column_stack(varying_bits).view(np.uint8),
            axis=1,
            count=n_one_hot,
            bitorder="little",
        )
        numeric_masks = (
            np.minimum.reduceat(codes, starts) < np.maximum.reduceat(codes, starts)
            for codes in self.numbers
        )
        return np.column_stack([one_hot_mask.view(bool), *numeric_masks])

    def _levels_split_off(self, is_sampled: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the candidate splits for the sampled one-hot inputs. Rows are sparse, so only set bits are visited."""
        sampled_indices = np.flatnonzero(is_sampled)
        bin_indices = [np.zeros(0, np.intp)]
        candidate_ids = np.empty(is_sampled.size, np.intp)
        candidate_ids[sampled_indices] = np.arange(len(sampled_indices))
        for bit_offset, word, sampled_bits in zip(
            itertools.count(0, 64), self.words, _pack_bits(is_sampled)
        ):
            rows = np.arange(len(word))
            bits = word & sampled_bits.repeat(self.sizes)
            while len(remaining := np.flatnonzero(bits != 0)):
                rows = rows.take(remaining)
                bits = bits.take(remaining)
                lowest_bit_index = (
                    self.nodes.take(rows) * is_sampled.shape[1]
                    + bit_offset
                    + np.bitwise_count(~bits & bits - 1)
                )
                bin_indices.append(
                    self.labels.take(rows) * len(sampled_indices)
                    + candidate_ids.take(lowest_bit_index)
                )
                bits &= bits - 1
        counts = np.bincount(
            np.concatenate(bin_indices),
            minlength=len(self.totals) * len(sampled_indices),
        )
        node, input_index = np.divmod(sampled_indices, is_sampled.shape[1])
        return (
            node,
            input_index,
            input_index,
            input_index,
            counts.reshape(len(self.totals), -1),
        )

    def _cuts(
        self, codes: np.ndarray, input_index: int, is_sampled: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return a candidate split between each pair of adjacent values of a numeric input, in nodes that sampled it."""
        rows = np.flatnonzero(is_sampled.repeat(self.sizes))
        classes = np.arange(len(self.totals))
        label_bits = len(classes).bit_length()
        code_bits = 31
        keys = self.nodes.take(rows) << code_bits | codes.take(rows)
        sorted_keys = np.sort(keys << label_bits | self.labels.take(rows))
        node = sorted_keys >> label_bits + code_bits
        code = sorted_keys >> label_bits & (1 << code_bits) - 1
        ends = np.flatnonzero((node[1:] == node[:-1]) & (code[1:] != code[:-1]))
        cumulative_counts = np.cumsum(
            sorted_keys & (1 << label_bits) - 1 == classes[:, None], axis=1
        ).take(ends, axis=1)
        preceding_counts = (
            np.cumsum(self.totals * is_sampled, axis=1) - self.totals
        ).take(node[ends], axis=1)
        return (
            node[ends],
            np.full(len(ends), input_index),
            code[ends],
            code[ends + 1],
            cumulative_counts - preceding_counts,
        )
