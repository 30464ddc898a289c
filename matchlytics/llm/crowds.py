"""Find the cores of dense near-duplicate clusters, whose members need no pairwise comparison.

Two vectors within half the threshold angle of a centroid are within the full angle of each other.
This holds for any centroid, so poor centroids increase runtime but never cause false matches.
"""

import numpy as np

from matchlytics.llm.pivot_permutations import l2_normalize

NO_CORE = -1

_SAMPLES_PER_CLUSTER = 4
# Prevents floating-point rounding from including a vector on the boundary of a core.
_EPSILON = 1e-9


def find_dense_centroids(sample: np.ndarray, threshold: float) -> np.ndarray:
    """Return the normalized centroids of the sample's dense clusters, largest cluster first."""
    unit_vectors = l2_normalize(sample)
    adjacency = unit_vectors @ unit_vectors.T >= threshold
    neighbour_counts = adjacency.sum(axis=1)
    centroids = []
    while neighbour_counts.max(initial=0) >= _SAMPLES_PER_CLUSTER:
        members = np.flatnonzero(adjacency[neighbour_counts.argmax()])
        centroids.append(unit_vectors[members].sum(axis=0))
        neighbour_counts -= adjacency[:, members].sum(axis=1)
        adjacency[:, members] = False
    return l2_normalize(np.reshape(centroids, (-1, sample.shape[1])))


def assign_core_ids(
    vectors: np.ndarray, centroids: np.ndarray, threshold: float
) -> np.ndarray:
    """Return the index of the centroid whose core contains each vector, or ``NO_CORE``."""
    if not len(centroids):
        return np.full(len(vectors), NO_CORE, np.int32)
    similarities = l2_normalize(vectors) @ centroids.T
    in_core = similarities.max(axis=1) >= ((1 + threshold) / 2) ** 0.5 + _EPSILON
    return np.where(in_core, similarities.argmax(axis=1), NO_CORE).astype(np.int32)
