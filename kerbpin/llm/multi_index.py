"""An inverted multi-index: a codebook for each half of a vector, and a cell for each pair of codes."""

from dataclasses import dataclass

import numpy as np

from kerbpin.llm.batches import slice_by_size

_KMEANS_ITERATIONS = 12
_CALIBRATION_PAIRS = 4096
_DISTANCE_BATCH_SIZE = 1 << 21


@dataclass(frozen=True)
class MultiIndex:
    """Codebooks for the first and second halves of a vector, each with the same number of centroids."""

    first: np.ndarray
    second: np.ndarray

    @classmethod
    def fit(
        cls, sample: np.ndarray, num_centroids: int, rng: np.random.Generator
    ) -> "MultiIndex":
        """Run k-means separately on each half of the unit vectors in ``sample``."""
        return cls(
            *(
                _fit_kmeans(half, num_centroids, rng)
                for half in np.array_split(sample, 2, axis=1)
            )
        )

    @property
    def dimensions(self) -> int:
        """The dimensionality of the input vectors."""
        return self.first.shape[1] + self.second.shape[1]

    def nearest_cells(self, vectors: np.ndarray, num_probes: int) -> np.ndarray:
        """Return the ``num_probes`` nearest cells for each vector, nearest first."""
        batches = _split_into_batches(vectors, len(self.first))
        return np.concatenate([self._traverse(batch, num_probes) for batch in batches])

    def probes_for(
        self, sample: np.ndarray, cosine: float, recall: float, rng: np.random.Generator
    ) -> int:
        """Estimate how many cells each vector must probe to reach ``recall`` on worst-case pairs.

        These pairs have a similarity of exactly ``cosine`` and are generated by rotating sampled vectors
        in random directions. A pair is found if either vector probes the other's nearest cell.
        """
        vectors = sample[rng.integers(len(sample), size=_CALIBRATION_PAIRS)]
        noise = rng.standard_normal(vectors.shape)
        orthogonal = normalise_rows(
            noise - vectors * np.sum(noise * vectors, axis=1, keepdims=True)
        )
        rotated = cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal

        num_cells, num_probes = len(self.first) ** 2, 8
        while True:
            num_probes = min(2 * num_probes, num_cells)
            cells = self.nearest_cells(vectors, num_probes)
            rotated_cells = self.nearest_cells(rotated, num_probes)
            hits = np.logical_or.accumulate(
                (cells == rotated_cells[:, :1]) | (rotated_cells == cells[:, :1]),
                axis=1,
            )
            ranks_meeting_recall = np.flatnonzero(hits.mean(axis=0) >= recall)
            if len(ranks_meeting_recall):
                return int(ranks_meeting_recall[0]) + 1

    def _traverse(self, vectors: np.ndarray, num_probes: int) -> np.ndarray:
        """Run the multi-sequence algorithm, vectorising each step across the batch.

        With both codebooks sorted by distance, each grid row is visited from left to right,
        so the next cell is the nearest among the first unvisited cells of all rows.
        """
        num_centroids = len(self.first)
        vector_indices = np.arange(len(vectors))
        halves = np.array_split(vectors, 2, axis=1)
        rows, row_distances = _nearest_centroids(halves[0], self.first, num_probes)
        columns, column_distances = _nearest_centroids(
            halves[1], self.second, num_probes
        )
        column_distances = np.pad(
            column_distances, ((0, 0), (0, 1)), constant_values=np.inf
        )

        visited = np.zeros_like(rows)
        frontier = row_distances + column_distances[:, :1]
        cells = np.empty((len(vectors), num_probes), dtype=np.int32)
        for step in range(num_probes):
            row = frontier.argmin(axis=1)
            column = visited[vector_indices, row]
            cells[:, step] = (
                rows[vector_indices, row] * num_centroids
                + columns[vector_indices, column]
            )
            visited[vector_indices, row] += 1
            frontier[vector_indices, row] = (
                row_distances[vector_indices, row]
                + column_distances[vector_indices, column + 1]
            )
        return cells


def normalise_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalise each row without overflow or underflow. Zero rows stay zero."""
    max_abs = np.abs(vectors).max(axis=1, keepdims=True)
    scaled = vectors / np.where(max_abs > 0, max_abs, 1.0)
    return scaled / np.maximum(np.linalg.norm(scaled, axis=1, keepdims=True), 1.0)


def _split_into_batches(points: np.ndarray, num_centroids: int) -> list[np.ndarray]:
    return [
        points[rows]
        for rows in slice_by_size(
            np.full(len(points), num_centroids), _DISTANCE_BATCH_SIZE
        )
    ]


def _distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return squared distances minus each point's squared norm, which does not affect the ranking."""
    return np.sum(centroids**2, axis=1) - 2 * points @ centroids.T


def _nearest_centroids(
    points: np.ndarray, centroids: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    distances = _distances(points, centroids)
    nearest = np.argsort(distances, axis=1)[:, :k]
    return nearest, np.take_along_axis(distances, nearest, axis=1)


def _fit_kmeans(
    points: np.ndarray, num_centroids: int, rng: np.random.Generator
) -> np.ndarray:
    centroids = points[rng.choice(len(points), num_centroids, replace=False)]
    for _ in range(_KMEANS_ITERATIONS):
        labels = np.concatenate(
            [
                _distances(batch, centroids).argmin(axis=1)
                for batch in _split_into_batches(points, num_centroids)
            ]
        )
        sums = np.zeros_like(centroids)
        sizes = np.bincount(labels, minlength=num_centroids)[:, None]
        np.add.at(sums, labels, points)
        centroids = np.where(sizes > 0, sums / np.maximum(sizes, 1), centroids)
    return centroids
