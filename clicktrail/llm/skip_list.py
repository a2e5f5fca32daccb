"""An array-backed indexable skip list over the units of a text, with vectorised lookup by rank."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

# Each node is promoted to the next level with probability 1 / FAN_OUT.
FAN_OUT = 16

UNITS, CODE_POINTS, BYTES = range(3)


class SkipListLevel(NamedTuple):
    """One level of linked nodes. `widths[measure, node]` is the distance to the next node in that measure.

    `down` holds each node's index in the level below, or is None for the bottom level.
    """

    widths: np.ndarray
    down: np.ndarray | None


class SkipList:
    """A skip list with one node per unit plus an end sentinel at the bottom level, and sparser levels above it."""

    def __init__(
        self,
        n_code_points: np.ndarray,
        n_bytes: np.ndarray,
        fan_out: int = FAN_OUT,
        seed: int = 0,
    ):
        """Build the levels from each unit's code point and byte counts. `seed` affects the structure, not results."""
        widths = np.ones((3, len(n_code_points) + 1), np.int32)
        widths[CODE_POINTS, :-1], widths[BYTES, :-1] = n_code_points, n_bytes
        self.lanes = [SkipListLevel(widths, None)]
        rng = np.random.default_rng(seed)
        while (n_nodes := widths.shape[1]) > fan_out:
            # Gaps between promoted nodes are geometrically distributed, so sample the gaps instead of every node.
            promoted = np.append(
                0, np.cumsum(rng.geometric(1 / fan_out, 2 * n_nodes // fan_out))
            )
            promoted = promoted[promoted < n_nodes]
            widths = np.add.reduceat(widths, promoted, axis=1, dtype=np.int32)
            self.lanes.append(SkipListLevel(widths, promoted))

    def before(self, ranks: np.ndarray) -> np.ndarray:
        """Return the unit, code point and byte offsets of each rank. Ranks range from 0 to the number of units.

        Each search advances along a level as far as it can without passing its rank, then descends to the next level.
        """
        offsets = np.zeros((3, len(ranks)), np.int64)
        nodes = np.zeros(len(ranks), np.int64)
        for widths, down in reversed(self.lanes):
            active = np.arange(len(ranks))
            while len(
                active := active[
                    offsets[UNITS, active] + widths[UNITS, nodes[active]]
                    <= ranks[active]
                ]
            ):
                offsets[:, active] += widths[:, nodes[active]]
                nodes[active] += 1
            if down is not None:
                nodes = down[nodes]
        return offsets
