"""N-gram overlap and longest common subsequence (LCS) for sequences of hashed words."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

from clicktrail.llm import arrays

_HIT_BATCH_SIZE = 1 << 18


def common_subsequence(left: Sequence[int], right: Sequence[int]) -> int:
    """Return the LCS length using a bit-parallel algorithm that stores a DP table row in a single integer."""
    position_masks: dict[int, int] = {}
    for position, word in enumerate(left):
        position_masks[word] = position_masks.get(word, 0) | 1 << position
    row = full_mask = (1 << len(left)) - 1
    for match_mask in filter(None, map(position_masks.get, right)):
        matched_bits = row & match_mask
        row = (row + matched_bits | row - matched_bits) & full_mask
    return len(left) - row.bit_count()


def weighted_lcs(left: np.ndarray, weights: np.ndarray, right: np.ndarray) -> float:
    """Return the maximum total weight of any common subsequence, given one weight per word of `left`."""
    matches = left[:, None] == right
    matches = matches[:, matches.any(axis=0)]
    dp_row = np.zeros(matches.shape[1] + 1)
    for match_weights in matches * weights[:, None]:
        dp_row[1:] = np.maximum.accumulate(
            np.maximum(dp_row[1:], dp_row[:-1] + match_weights)
        )
    return float(dp_row[-1])


def has_common_ngram(left: np.ndarray, right: np.ndarray, length: int) -> bool:
    """Return whether `left` and `right` share an n-gram of `length` words."""
    right_bytes = right.tobytes()
    return any(
        left[start : start + length].tobytes() in right_bytes
        for start in range(len(left) - length + 1)
    )


class PositionalIndex:
    """An index of term positions in a sequence, for vectorised checks of whether terms occur in given ranges."""

    def __init__(self, terms: np.ndarray):
        self._length = len(terms)
        self._keys = np.append(
            np.sort(self._key(terms, np.arange(len(terms)))), np.iinfo(np.int64).max
        )

    def _key(self, terms: np.ndarray, positions: np.ndarray) -> np.ndarray:
        return terms.astype(np.int64) * self._length + positions

    def within(
        self, terms: np.ndarray, starts: np.ndarray, stops: np.ndarray
    ) -> np.ndarray:
        """Return whether each term occurs in its corresponding position range `[start, stop)`."""
        return self._keys.take(
            np.searchsorted(self._keys, self._key(terms, starts))
        ) < self._key(terms, stops)


class NGramIndex:
    """Maps word n-grams to owner IDs. Lookup cost is independent of index size, and there are no false negatives."""

    def __init__(
        self,
        words: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        owner_ids: np.ndarray,
    ):
        prefix_sums = _prefix_sums(words)
        hashes = prefix_sums[starts + lengths] - prefix_sums[starts]
        order = np.lexsort((owner_ids, hashes))
        order = order[arrays.changes(hashes[order], owner_ids[order])]
        self._hashes = hashes[order]
        self._owners = owner_ids[order]
        self._lengths = np.unique(lengths).tolist()
        self._occupied = np.zeros(1 << max(18, (16 * len(order)).bit_length()), bool)
        self._occupied[self._slots(hashes)] = True

    def _slots(self, hashes: np.ndarray) -> np.ndarray:
        return hashes.view(np.int64) & (len(self._occupied) - 1)

    def find(
        self, words: np.ndarray, start: int, stop: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield bounded batches of (owner IDs, positions) for candidate matches that begin in `[start, stop)`."""
        prefix_sums = _prefix_sums(words[start : stop + self._lengths[-1]])
        for length in self._lengths:
            hashes = (prefix_sums[length:] - prefix_sums[:-length])[: stop - start]
            positions = np.flatnonzero(self._occupied.take(self._slots(hashes)))
            low, high = (
                np.searchsorted(self._hashes, hashes[positions], side)
                for side in ("left", "right")
            )
            for batch in arrays.slice_by_size(counts := high - low, _HIT_BATCH_SIZE):
                owner_ids = self._owners[arrays.ranges(low[batch], counts[batch])]
                yield owner_ids, start + np.repeat(positions[batch], counts[batch])


def _prefix_sums(words: np.ndarray) -> np.ndarray:
    """Return prefix sums of word hashes. An n-gram's hash is the sum of its word hashes: a difference of two entries."""
    return np.append(np.uint64(0), np.cumsum(words))
