"""Centroids and their neighbour graph: the part of a vector index each task holds in memory."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_GRAPH_NEIGHBOURS = 16
_SPLIT_ROUNDS = 8
_ROWS_PER_BATCH = 256


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return pairwise squared Euclidean distances between rows, subject to rounding error."""
    return (left**2).sum(axis=1)[:, None] - 2 * left @ right.T + (right**2).sum(axis=1)


def balanced_centroids(points: np.ndarray, count: int) -> np.ndarray:
    """Compute the centroids of ``count`` equal-sized clusters with bisecting k-means."""
    if count == 1:
        return points.mean(axis=0, keepdims=True)
    left_count = count // 2
    left_size = len(points) * left_count // count
    left, right = points[:1], points[-1:]
    for _ in range(_SPLIT_ROUNDS):
        order = np.argsort(
            points @ (right.mean(axis=0) - left.mean(axis=0)), kind="stable"
        )
        left, right = np.split(points[order], [left_size])
    return np.vstack(
        [
            balanced_centroids(left, left_count),
            balanced_centroids(right, count - left_count),
        ]
    )


@dataclass(frozen=True)
class CentroidGraph:
    centroids: np.ndarray
    links: np.ndarray

    @classmethod
    def over(cls, centroids: np.ndarray) -> CentroidGraph:
        """Link each centroid to its nearest neighbours and to those at index offsets 1, 2, 4, ...

        The long-range links keep the graph connected and let a search leave any cluster in a few
        hops.
        """
        count = len(centroids)
        offsets = 2 ** np.arange((count - 1).bit_length())
        links = []
        for indices in np.array_split(np.arange(count), count // _ROWS_PER_BATCH + 1):
            distances = squared_distances(centroids[indices], centroids)
            np.put_along_axis(
                distances, (indices[:, None] + offsets) % count, -np.inf, axis=1
            )
            links.append(
                distances.argsort(axis=1)[
                    :, : len(offsets) + _GRAPH_NEIGHBOURS + 1
                ].copy()
            )
        return cls(centroids, np.vstack(links))

    def nearest(
        self, vectors: np.ndarray, beam_width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Find the ``beam_width`` approximate nearest centroids for each vector.

        Returns their indices and distances, sorted by ascending distance.
        """
        batches = np.array_split(vectors, len(vectors) // _ROWS_PER_BATCH + 1)
        results = [
            self._walk(batch, min(beam_width, len(self.centroids))) for batch in batches
        ]
        return np.vstack([beam for beam, _ in results]), np.vstack(
            [dists for _, dists in results]
        )

    def _walk(
        self, vectors: np.ndarray, beam_width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run a vectorized best-first search until every node in every beam has been expanded."""
        rows = np.arange(len(vectors))[:, None]
        visited = np.zeros((len(vectors), len(self.centroids)), bool)
        beam, distances, expanded = (
            np.empty((len(rows), 0), dtype) for dtype in (int, float, bool)
        )
        candidates = np.tile(
            np.arange(beam_width) * len(self.centroids) // beam_width, (len(vectors), 1)
        )
        while True:
            deltas = self.centroids[candidates] - vectors[:, None]
            candidate_distances = np.nan_to_num(
                np.einsum("vcd,vcd->vc", deltas, deltas)
            )
            candidate_distances[visited[rows, candidates]] = np.inf
            visited[rows, candidates] = True
            distances = np.hstack([distances, candidate_distances])
            top_k = distances.argsort(axis=1, kind="stable")[:, :beam_width]
            distances = distances[rows, top_k]
            beam = np.hstack([beam, candidates])[rows, top_k]
            expanded = np.hstack([expanded, np.zeros(candidates.shape, bool)])[
                rows, top_k
            ]
            if expanded.all():
                return beam, np.sqrt(distances)
            next_index = expanded.argmin(axis=1, keepdims=True)
            expanded[rows, next_index] = True
            candidates = self.links[beam[rows, next_index][:, 0]]
