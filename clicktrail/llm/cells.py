"""Inverted file (IVF) index for cosine search: vectors are clustered into cells, and a query probes the nearest ones.

The number of cells containing a query's matches depends on the data, so the probe count is calibrated, not fixed.
Well-clustered vectors need few probes regardless of the cell count; unstructured ones get as many as recall requires.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np

from clicktrail.llm import arrays

TARGET_CELL_SIZE = 256
MIN_PROBED_CELLS = 4

# Centroids are trained on at most this many vectors. Every vector is then assigned to a cell.
MAX_TRAINING_VECTORS = 1 << 15

_KMEANS_ITERATIONS = 12
_BATCH_ROWS = 4096


@dataclass(frozen=True)
class IvfIndex:
    """Unit-length centroids (`centres`), each vector's cell (`home`), and the cells probed per query (`visits`)."""

    centres: np.ndarray
    home: np.ndarray
    visits: int

    @classmethod
    def of(cls, vectors: np.ndarray, size: int = TARGET_CELL_SIZE) -> IvfIndex:
        """Build cells of `size` vectors on average with spherical k-means. All are probed until `calibrated`."""
        sample = _l2_normalize(
            vectors[
                np.random.default_rng(0).permutation(len(vectors))[
                    :MAX_TRAINING_VECTORS
                ]
            ]
        )
        centroids = sample[: math.ceil(len(vectors) / size)]
        for _ in range(_KMEANS_ITERATIONS):
            labels = _nearest_centroids(sample, centroids)
            order = np.argsort(labels, kind="stable")
            centroids = _l2_normalize(
                np.add.reduceat(
                    sample[order], arrays.find_group_offsets(labels[order])[:-1]
                )
            )
        return cls(centroids, _nearest_centroids(vectors, centroids), len(centroids))

    def calibrated(
        self, queries: np.ndarray, target_ids: np.ndarray, recall: float
    ) -> IvfIndex:
        """Return an index with the fewest probes for which a `recall` fraction of `queries` find their `target_ids`.

        A recall of 1 keeps the search exhaustive.
        """
        if recall >= 1:
            return self
        scores = queries @ self.centres.T
        probes_needed = (
            scores >= np.take_along_axis(scores, self.home[target_ids, None], axis=1)
        ).sum(axis=1)
        n_probes = max(
            int(np.quantile(probes_needed, recall, method="higher")), MIN_PROBED_CELLS
        )
        return replace(self, visits=min(n_probes, len(self.centres)))

    def meetings(self, queries: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the indices of each cell's vectors and of the queries probing it. Large cells are split in batches."""
        scores = queries @ self.centres.T
        kth = len(self.centres) - self.visits
        probe_mask = np.ascontiguousarray(
            (scores >= np.partition(scores, kth, axis=1)[:, kth, None]).T
        )
        members = np.argsort(self.home, kind="stable")
        for start, stop in pairwise(
            arrays.find_group_offsets(self.home[members]).tolist()
        ):
            if len(query_ids := np.flatnonzero(probe_mask[self.home[members[start]]])):
                for batch in np.array_split(
                    members[start:stop],
                    math.ceil((stop - start) / (2 * TARGET_CELL_SIZE)),
                ):
                    yield batch, query_ids


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True).clip(1e-12)


def _nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    batches = np.array_split(vectors, math.ceil(len(vectors) / _BATCH_ROWS))
    nearest = np.concatenate(
        [(batch @ centroids.T).argmax(axis=1) for batch in batches]
    )
    return nearest.astype(np.min_scalar_type(len(centroids)))
