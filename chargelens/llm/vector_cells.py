"""Overlapping vector clusters of configurable size, built with a small residual quantiser.

Each level's centroids are fitted to the residuals of the previous levels. A vector's cell at
depth ``d`` is defined by one centroid per level, so there are ``BRANCHING_FACTOR ** d`` cells
although only ``BRANCHING_FACTOR * d`` centroids are stored.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from chargelens.llm.batches import concat_ranges

BRANCHING_FACTOR = 16
KMEANS_ITERATIONS = 10

# Cell ids must fit in 63 bits.
MAX_DEPTH = 15


def normalize_vectors(vectors: pa.Array, width: int) -> np.ndarray:
    """Truncate or zero-pad vectors to ``width`` and return them as L2-normalised float64 rows."""
    lengths = pc.list_value_length(vectors).to_numpy()
    rows = np.repeat(np.arange(len(lengths)), lengths)
    columns = concat_ranges(np.zeros_like(lengths), lengths)
    matrix = np.zeros((len(vectors), width))
    in_bounds = columns < width
    matrix[rows[in_bounds], columns[in_bounds]] = vectors.flatten().to_numpy()[
        in_bounds
    ]
    norms = np.hypot.reduce(matrix, axis=1, keepdims=True)
    return np.divide(matrix, norms, out=matrix, where=norms != 0)


def fit_codebooks(sample: np.ndarray, depth: int) -> np.ndarray:
    """Fit ``depth`` levels of centroids, running k-means on the sample's residuals at each level."""
    rng = np.random.default_rng(0)
    codebooks = np.zeros((depth, BRANCHING_FACTOR, sample.shape[1]))
    for centroids in codebooks:
        centroids[:] = sample[rng.integers(len(sample), size=BRANCHING_FACTOR)]
        for _ in range(KMEANS_ITERATIONS):
            assignments = _squared_distances(sample, centroids).argmin(axis=1)
            for cluster in np.unique(assignments):
                centroids[cluster] = sample[assignments == cluster].mean(axis=0)
        sample = sample - centroids[assignments]
    return codebooks


def nearest_cells(
    vectors: np.ndarray, codebooks: np.ndarray, n_cells: int
) -> np.ndarray:
    """Return up to ``n_cells`` nearby cells per vector, using beam search over the levels."""
    rows = np.arange(len(vectors))[:, None]
    cells = np.zeros((len(vectors), 1), np.int64)
    residuals = vectors[:, None, :]
    for centroids in codebooks:
        distances = _squared_distances(residuals, centroids).reshape(len(vectors), -1)
        parent_idx, centroid_idx = np.divmod(
            np.argsort(distances, kind="stable")[:, :n_cells], BRANCHING_FACTOR
        )
        cells = cells[rows, parent_idx] * BRANCHING_FACTOR + centroid_idx
        residuals = residuals[rows, parent_idx] - centroids[centroid_idx]
    return cells


def _squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    squared_norms = (points**2).sum(axis=-1, keepdims=True)
    return squared_norms - 2 * points @ centroids.T + (centroids**2).sum(axis=1)
