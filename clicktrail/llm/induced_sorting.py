"""Build the suffix array and longest common prefix (LCP) array of one shard by external-memory induced sorting.

This follows SA-IS (Nong, Zhang and Chan) in the priority-queue form of Bingmann, Fischer and Osipov. A suffix is
*S-type* (`rising`) if it is smaller than the next one and *L-type* otherwise; an *LMS* suffix (`valleys`) is an S-type
suffix preceded by an L-type one. Given the sorted LMS suffixes, an ascending pass induces the order of the L-type
suffixes and a descending pass that of the S-type ones: each popped suffix pushes its predecessor, which starts one
symbol earlier. Running the same two passes on unsorted LMS suffixes names the LMS substrings, and the reduced string
of those names is sorted recursively.

Queue entries are (symbol, position, value) tuples. During naming, the value is the rank of the suffix that pushed the
entry. During sorting, it is the LCP with the previous entry. Entries are processed in batches to keep the work
vectorized in NumPy, and queues and arrays spill to disk when they exceed the workspace's memory budget.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from clicktrail.llm.arrays import changes, sizes_to_offsets, ranges
from clicktrail.llm.spill import SpillingQueue, Workspace, dense_ranks, stable_order

_UNKNOWN = -1

# More buckets mean fewer suffixes are induced within their own batch; larger buckets mean fewer iterations.
_BUCKETS = 32
_MIN_BUCKET = 4096

# Most prefixes that must be compared directly differ within this many symbols.
_INITIAL_COMPARE_LENGTH = 3


class Suffixes(NamedTuple):
    """Suffix start positions, each with an associated value."""

    positions: np.ndarray
    values: np.ndarray


class _PoppedBatch(NamedTuple):
    """Entries popped from the queue, with each predecessor's key and whether it still needs to be pushed."""

    keys: np.ndarray
    positions: np.ndarray
    values: np.ndarray
    earlier_keys: np.ndarray
    pushes: np.ndarray

    def turns(self, rising: bool) -> np.ndarray:
        """Return a mask of leftmost S-type suffixes if `rising`, else leftmost L-type. A key's low bit is its type."""
        s_keys, l_keys = (
            (self.keys, self.earlier_keys) if rising else (self.earlier_keys, self.keys)
        )
        return (s_keys & ~l_keys & 1).astype(bool) & (self.positions > 0)


def build_suffix_array(data: np.ndarray, depth: int, workspace: Workspace) -> Suffixes:
    """Return the sorted suffixes of a byte array, each with its LCP with the previous one, capped at `depth`."""
    text = workspace.zeros(len(data) + 1, np.int16)
    for chunk in workspace.steps(len(data)):
        text[chunk] = data[chunk].astype(np.int16) + 1
    positions, lcp = _sort_suffixes(text, 257, depth, workspace)
    return Suffixes(positions[1:], lcp[1:])


def _sort_suffixes(
    text: np.ndarray, alphabet_size: int, depth: int, workspace: Workspace
) -> Suffixes:
    """Sort the suffixes of a text terminated by a unique 0 sentinel."""
    level = _RecursionLevel(text, alphabet_size, depth, workspace)
    names, n_distinct = level.name_valleys()
    if n_distinct < len(names):
        # Each name covers at least two symbols, so half the depth in names reaches the full depth in symbols.
        reduced_suffixes = _sort_suffixes(
            names, n_distinct, (depth + 1) // 2, workspace
        )
    else:
        reduced_suffixes = Suffixes(
            workspace.zeros(len(names), level.index),
            workspace.zeros(len(names), np.uint8),
        )
        for chunk in workspace.steps(len(names)):
            reduced_suffixes.positions[names[chunk]] = np.arange(
                chunk.start, chunk.stop
            )
    return level.induce_from(reduced_suffixes)


class _RecursionLevel:
    """One level of the SA-IS recursion. Symbols are stored as `2 * symbol`, plus 1 for S-type suffixes."""

    def __init__(
        self, text: np.ndarray, alphabet_size: int, depth: int, workspace: Workspace
    ):
        self.size = len(text)
        self.depth = depth
        self.workspace = workspace
        self.index = np.int32 if self.size < 1 << 30 else np.int64
        self.symbols = workspace.zeros(
            self.size + max(depth, _INITIAL_COMPARE_LENGTH), text.dtype
        )
        self.windows = sliding_window_view(self.symbols, depth)
        self._classify(text)
        self.valleys = self._find_valleys()
        self.bucket_size = min(max(self.size // _BUCKETS, _MIN_BUCKET), workspace.step)
        self.bounds = self._bucket_bounds(2 * alphabet_size)

    def _classify(self, text: np.ndarray) -> None:
        self.symbols[self.size - 1] = 1
        for chunk in reversed(self.workspace.steps(self.size - 1)):
            current = text[chunk]
            following = text[chunk.start + 1 : chunk.stop + 1]
            next_change = np.where(
                current != following, np.arange(len(current)), len(current)
            )
            is_s_type = np.append(
                current < following, self.symbols[chunk.stop] % 2 == 1
            )
            self.symbols[chunk] = (
                2 * current + is_s_type[np.minimum.accumulate(next_change[::-1])[::-1]]
            )

    def _find_valleys(self) -> np.ndarray:
        lms_positions = self.workspace.zeros(self.size // 2 + 1, self.index)
        count = 0
        for chunk in self.workspace.steps(self.size - 2):
            is_s_type = self.symbols[chunk.start : chunk.stop + 1] & 1
            chunk_lms = chunk.start + 1 + np.flatnonzero(is_s_type[1:] > is_s_type[:-1])
            lms_positions[count : count + len(chunk_lms)] = chunk_lms
            count += len(chunk_lms)
        lms_positions[count] = self.size - 1
        return lms_positions[: count + 1]

    def _bucket_bounds(self, n_keys: int) -> np.ndarray:
        """Partition the symbols into buckets with either one symbol or fewer than `2 * bucket_size` suffixes."""
        counts = self.workspace.zeros(n_keys, np.int64)
        for chunk in self.workspace.steps(self.size):
            np.add.at(counts, self.symbols[chunk], 1)
        bounds, running_total = [[0, n_keys]], 0
        for chunk in self.workspace.steps(n_keys):
            cumulative = running_total + np.cumsum(counts[chunk])
            fills_bucket = (
                cumulative // self.bucket_size
                > (cumulative - counts[chunk]) // self.bucket_size
            )
            needs_own_bucket = counts[chunk] >= self.bucket_size
            bounds += [
                chunk.start + np.flatnonzero(fills_bucket) + 1,
                chunk.start + np.flatnonzero(needs_own_bucket),
            ]
            running_total = cumulative[-1]
        return np.unique(np.concatenate(bounds)).astype(self.index)

    def name_valleys(self) -> tuple[np.ndarray, int]:
        """Return the name (dense rank) of each LMS substring and the number of distinct names."""
        chunks = self.workspace.steps(len(self.valleys))
        seeds = (
            self.valleys[chunk][stable_order(self.symbols[self.valleys[chunk]])]
            for chunk in chunks
        )
        # LMS positions are never adjacent, so position // 2 is a unique index.
        descending_ranks = self.workspace.zeros(self.size // 2 + 1, self.index)
        n_distinct, last_rank = 0, _UNKNOWN
        for batch in self._induce(
            (Suffixes(seed, np.zeros_like(seed)) for seed in seeds), naming=True
        ):
            if len(lms_indices := np.flatnonzero(batch.turns(rising=True))):
                is_new_group = changes(ranks := batch.values.take(lms_indices))
                is_new_group[0] = ranks[0] != last_rank
                group_ids = n_distinct + _cumulative_count(is_new_group, self.index)
                descending_ranks.put(batch.positions.take(lms_indices) >> 1, group_ids)
                n_distinct = int(group_ids[-1])
                last_rank = ranks[-1]
        names = self.workspace.zeros(len(self.valleys), self.index)
        for chunk in chunks:
            names[chunk] = (
                n_distinct + 1 - descending_ranks.take(self.valleys[chunk] >> 1)
            )
        names[-1] = 0
        return names, n_distinct + 1

    def induce_from(self, reduced_suffixes: Suffixes) -> Suffixes:
        """Induce the full suffix and LCP arrays from the sorted suffixes of the reduced string."""

        def iter_seeds() -> Iterator[Suffixes]:
            last_position = self.size - 1
            for chunk in self.workspace.steps(len(self.valleys)):
                positions = self.valleys.take(reduced_suffixes.positions[chunk])
                seed_lcp = (
                    self.valleys.take(
                        reduced_suffixes.positions[chunk]
                        + reduced_suffixes.values[chunk]
                    )
                    - positions
                )
                prev_positions = np.append(last_position, positions[:-1])
                uncapped = np.flatnonzero(seed_lcp < self.depth)
                seed_lcp[uncapped] += self._compare(
                    (positions + seed_lcp)[uncapped],
                    (prev_positions + seed_lcp)[uncapped],
                )
                yield Suffixes(positions, np.minimum(seed_lcp, self.depth))
                last_position = positions[-1]

        suffix_array = self.workspace.zeros(self.size, self.index)
        lcp = self.workspace.zeros(self.size + 1, np.min_scalar_type(self.depth))
        suffix_array[0], stop = self.size - 1, self.size
        for _, positions, values, *_ in self._induce(iter_seeds(), naming=False):
            start = stop - len(positions)
            suffix_array[start:stop], lcp[start + 1 : stop + 1] = (
                positions[::-1],
                values[::-1],
            )
            stop = start
        return Suffixes(suffix_array, lcp[:-1])

    def _induce(
        self, lms_seeds: Iterable[Suffixes], naming: bool
    ) -> Iterator[_PoppedBatch]:
        """Run the ascending pass from the LMS suffixes, then return the descending pass from the L-type suffixes."""
        l_suffixes = Suffixes(
            self.workspace.zeros(self.size, self.index),
            self.workspace.zeros(self.size, self.index),
        )
        count = 0
        for batch in self._sweep(lms_seeds, 1, naming):
            l_indices = np.flatnonzero(
                batch.turns(rising=False) if naming else batch.keys & 1 == 0
            )
            l_suffixes.positions[count : count + len(l_indices)] = batch.positions.take(
                l_indices
            )
            l_suffixes.values[count : count + len(l_indices)] = batch.values.take(
                l_indices
            )
            count += len(l_indices)
        # Shift the LCPs by one: the previous entry in the descending pass was the next entry in the ascending pass.
        seed_values = l_suffixes.values if naming else l_suffixes.values[1:]
        chunks = reversed(self.workspace.steps(count))
        return self._sweep(
            (
                Suffixes(l_suffixes.positions[chunk][::-1], seed_values[chunk][::-1])
                for chunk in chunks
            ),
            -1,
            naming,
        )

    def _sweep(
        self, seeds: Iterable[Suffixes], direction: int, naming: bool
    ) -> Iterator[_PoppedBatch]:
        """Yield the seeds and all suffixes they induce in order, with ranks if `naming` and LCPs otherwise."""
        bounds = self.bounds if direction > 0 else 1 - self.bounds[::-1]
        queue = SpillingQueue(
            bounds, 2 * self.bucket_size, 3, self.index, self.workspace
        )
        for positions, values in seeds:
            queue.push(direction * self.symbols.take(positions), positions, values)

        last_key = 0
        last_position = self.size - 1
        last_value = 0
        rank = 0
        for fields, key_limit in queue.drain():
            batch = self._batch(*fields, direction)
            if key_limit is not None:
                batch = self._with_chains(batch, key_limit, direction, naming)
            is_new_group = (
                changes(batch.keys, batch.values) if naming else changes(batch.keys)
            )
            is_new_group[0] = batch.keys[0] != last_key or (
                naming and batch.values[0] != last_value
            )
            push_indices = np.flatnonzero(batch.pushes)
            order = stable_order(keys := batch.earlier_keys.take(push_indices))
            push_indices = push_indices.take(order)
            keys = keys.take(order)
            if naming:
                values = rank + _cumulative_count(is_new_group, self.index)
                push_values = values.take(push_indices)
                rank = values[-1]
            else:
                values = batch.values
                unknown = np.flatnonzero(is_new_group | (batch.values == _UNKNOWN))
                prev_positions = np.where(
                    unknown > 0, batch.positions[unknown - 1], last_position
                )
                values[unknown] = self._compare(
                    batch.positions[unknown], prev_positions
                )
                push_values = self._induced_prefixes(values, push_indices, keys)
            queue.push(keys, batch.positions.take(push_indices) - 1, push_values)
            last_key = batch.keys[-1]
            last_position = batch.positions[-1]
            last_value = batch.values[-1]
            yield batch._replace(values=values)

    def _batch(
        self,
        keys: np.ndarray,
        positions: np.ndarray,
        values: np.ndarray,
        direction: int,
    ) -> _PoppedBatch:
        prev_symbols = self.symbols.take(positions - 1)
        return _PoppedBatch(
            keys,
            positions,
            values,
            direction * prev_symbols,
            (prev_symbols & 1 == (direction < 0)) & (positions > 0),
        )

    def _with_chains(
        self, popped: _PoppedBatch, key_limit: int, direction: int, naming: bool
    ) -> _PoppedBatch:
        """Merge into a batch the suffixes it induces, directly or transitively, within its own bucket."""
        if not len(
            roots := np.flatnonzero(popped.pushes & (popped.earlier_keys < key_limit))
        ):
            return popped
        lengths = self._chain_lengths(popped.positions[roots], key_limit, direction)
        positions = -ranges(1 - popped.positions[roots], lengths).astype(self.index)
        unknown = np.full(len(positions), _UNKNOWN, self.index)
        chained = self._batch(
            direction * self.symbols.take(positions), positions, unknown, direction
        )
        popped.pushes[roots] = False
        chained.pushes[ranges(sizes_to_offsets(lengths)[:-1], lengths - 1)] = False

        root_ranks = (
            _cumulative_count(changes(popped.keys, popped.values), self.index)[roots]
            if naming
            else roots
        )
        ranks = _rank_chains(popped.keys[roots], root_ranks, chained.keys, lengths)
        if naming:
            chained.values[:] = _UNKNOWN - ranks
        n_popped = len(popped.keys)
        rank_order = stable_order(ranks)
        insert_indices = np.searchsorted(popped.keys, chained.keys[rank_order], "right")
        order = np.insert(np.arange(n_popped), insert_indices, n_popped + rank_order)
        return _PoppedBatch(
            *(np.concatenate(fields).take(order) for fields in zip(popped, chained))
        )

    def _chain_lengths(
        self, roots: np.ndarray, key_limit: int, direction: int
    ) -> np.ndarray:
        """Count the consecutive suffixes each root induces in its bucket. Every root is known to induce at least one.

        Only runs of a single symbol can exceed the batch size. These are all truncated to the same length and
        continue through the queue.
        """
        lengths = np.ones(len(roots), np.int64)
        active = np.arange(len(roots))
        window_size = 1
        while len(active) and lengths.sum() <= 2 * self.bucket_size:
            positions = (
                roots[active] - np.arange(window_size + 1, 2 * window_size + 1)[:, None]
            )
            symbols = self.symbols.take(positions, mode="clip")
            is_induced = (
                (symbols & 1 == (direction < 0))
                & (direction * symbols < key_limit)
                & (positions >= 0)
            )
            all_induced = is_induced.all(axis=0)
            lengths[active] += np.where(
                all_induced, window_size, is_induced.argmin(axis=0)
            )
            active = active[all_induced]
            window_size = 2 * window_size
        return lengths

    def _induced_prefixes(
        self, lcp: np.ndarray, push_indices: np.ndarray, keys: np.ndarray
    ) -> np.ndarray:
        """Compute the LCP of consecutively pushed suffixes with equal keys: 1 + the LCP of their inducing suffixes."""
        induced_lcp = np.full(len(push_indices), _UNKNOWN, self.index)
        if len(pairs := np.flatnonzero(keys[1:] == keys[:-1])):
            extended_lcp = np.minimum(lcp + 1, self.depth).astype(
                np.min_scalar_type(self.depth)
            )
            induced_lcp[pairs + 1] = _range_minima(
                extended_lcp,
                push_indices.take(pairs) + 1,
                push_indices[1:].take(pairs) + 1,
            )
        return induced_lcp

    def _compare(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compute the LCP of each pair of suffixes by comparing the text directly."""
        lcp = np.zeros(len(left), self.index)
        active = np.arange(len(left))
        for offset in range(_INITIAL_COMPARE_LENGTH):
            matches = np.flatnonzero(
                self.symbols[offset:].take(left) ^ self.symbols[offset:].take(right) < 2
            )
            active = active.take(matches)
            left = left.take(matches)
            right = right.take(matches)
            lcp[active] = min(offset + 1, self.depth)
        is_mismatch = self.windows[left] ^ self.windows[right] > 1
        first_mismatch = is_mismatch.argmax(axis=1)
        lcp[active] = np.where(first_mismatch > 0, first_mismatch, self.depth)
        return lcp


def _cumulative_count(mask: np.ndarray, dtype: type) -> np.ndarray:
    """Return the running count of true values. Casting first is much faster than letting `cumsum` convert them."""
    counts = mask.astype(dtype)
    return np.cumsum(counts, dtype=dtype, out=counts)


def _rank_chains(
    root_keys: np.ndarray, root_ranks: np.ndarray, keys: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Rank the suffixes induced within a batch, by prefix doubling along their chains back to a popped suffix.

    `keys` holds the concatenated chains. `root_ranks` holds the rank of each chain's root within the batch.
    """
    n_roots = len(root_keys)
    parents = np.append(np.arange(n_roots), np.arange(len(keys)) + n_roots - 1)
    parents[n_roots + sizes_to_offsets(lengths)[:-1]] = np.arange(n_roots)
    # For equal keys, popped suffixes sort before newly induced ones.
    induced_rank = int(root_ranks[-1]) + 1
    tiebreakers = np.append(root_ranks, np.full(len(keys), induced_rank))
    ranks = dense_ranks(
        np.append(root_keys, keys).astype(np.int64) * (induced_rank + 1) + tiebreakers
    )
    for _ in range(int(lengths.max()).bit_length()):
        if ranks.max() + 1 == len(ranks):
            break
        ranks = dense_ranks(ranks * len(ranks) + ranks.take(parents))
        parents = parents.take(parents)
    return ranks[n_roots:]


def _range_minima(
    values: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """Return the minimum of `values[start:stop]` for each range, using a sparse table."""
    levels = np.frexp((stops - starts).astype(np.float64))[1].astype(np.int64) - 1
    table = np.tile(values, (levels.max() + 1, 1))
    for level in range(1, len(table)):
        half = 1 << (level - 1)
        np.minimum(
            table[level - 1, :-half], table[level - 1, half:], out=table[level, :-half]
        )
    row_offsets = levels * len(values)
    return np.minimum(
        table.take(row_offsets + starts),
        table.take(row_offsets + stops - (1 << levels)),
    )
