"""Permutation index that represents a vector by its ranked nearest pivots (Amato and Savino, 2008).

The pivots (reference points) are random directions. The probability that two vectors become a
candidate pair therefore depends only on their angle, regardless of the data distribution, and can
be estimated in advance.
"""

from dataclasses import dataclass
from functools import lru_cache

import numpy as np

# Per-task limits on the number of elements in the pivot matrix and the score matrix.
_PIVOT_CELLS = 2**24
_SCORE_CELLS = 2**21
_TRIAL_PAIRS = 1000


@dataclass(frozen=True)
class PivotIndex:
    """Index vectors by signature: their ``depth`` nearest of ``pivot_factor`` * sqrt(n) pivots.

    A vector is added to one posting list per combination of ``key_pivots`` of its top ``leading``
    pivots. Two vectors are candidates if they share a list and at least ``min_shared`` pivots.
    Recall is roughly ``recall`` or better at the similarity threshold, and higher for closer pairs.
    Lists with more than ``tile_rows`` entries are split into tiles and searched by multiple tasks.
    Centres of dense near-duplicate clusters are found in a sample of at most ``sample_rows`` rows.
    """

    depth: int = 16
    leading: int = 5
    key_pivots: int = 1
    min_shared: int = 4
    pivot_factor: float = 8.0
    recall: float = 0.97
    tile_rows: int = 1024
    sample_rows: int = 2048

    @classmethod
    def by_pairs(cls) -> "PivotIndex":
        """Key posting lists by pivot pairs, keeping them short up to tens of billions of vectors.

        Each vector is added to 28 lists instead of 5, which pays off from about 50 million vectors.
        """
        return cls(leading=8, key_pivots=2, pivot_factor=0.5)

    def pivot_count(self, num_vectors: int, dimensions: int, threshold: float) -> int:
        """Choose the pivot count for ``num_vectors``, reducing it if needed to meet ``recall``."""
        count = min(
            int(self.pivot_factor * num_vectors**0.5), _PIVOT_CELLS // dimensions
        )
        while (
            count > self.depth
            and self.trial_recall(count, dimensions, threshold) < self.recall
        ):
            count = count * 2 // 3
        return count if count > self.depth else self.leading

    def trial_recall(self, num_pivots: int, dimensions: int, threshold: float) -> float:
        """Estimate recall on random vector pairs with cosine similarity ``threshold``."""
        if dimensions == 1:
            return 1.0
        left, orthogonal = np.random.default_rng(1).standard_normal(
            (2, _TRIAL_PAIRS, dimensions)
        )
        left = l2_normalize(left)
        orthogonal = l2_normalize(
            orthogonal - left * (orthogonal * left).sum(axis=1, keepdims=True)
        )
        right = threshold * left + (1 - threshold**2) ** 0.5 * orthogonal
        matches = (
            self.describe(left, num_pivots)[:, :, None]
            == self.describe(right, num_pivots)[:, None]
        )
        shares_list = (
            matches[:, : self.leading, : self.leading].sum(axis=(1, 2))
            >= self.key_pivots
        )
        return float(
            np.mean(shares_list & (matches.sum(axis=(1, 2)) >= self.min_shared))
        )

    def describe(self, vectors: np.ndarray, num_pivots: int) -> np.ndarray:
        """Return each vector's signature: the indices of its nearest pivots, nearest first."""
        pivots = _generate_pivots(num_pivots, vectors.shape[1])
        depth = min(self.depth, num_pivots)
        signatures = []
        for block in np.array_split(
            vectors, 1 + len(vectors) * num_pivots // _SCORE_CELLS
        ):
            distances = -l2_normalize(block).astype(np.float32) @ pivots.T
            nearest = np.argpartition(distances, depth - 1, axis=1)[:, :depth]
            order = np.argsort(np.take_along_axis(distances, nearest, axis=1), axis=1)
            signatures.append(np.take_along_axis(nearest, order, axis=1))
        return np.concatenate(signatures).astype(np.int32)

    def candidates(self, left: np.ndarray, right: np.ndarray, pivot: int) -> np.ndarray:
        """Return a mask of the pairs to verify between two sets of signatures in a posting list.

        ``pivot`` is the highest pivot index in the list's key. A pair that occurs in several lists
        is assigned only to the list keyed by its lowest shared pivots.
        """
        has_min_overlap = _count_shared_pivots(left, right) >= min(
            self.min_shared, left.shape[1]
        )
        left = left[:, : self.leading]
        right = right[:, : self.leading]
        return has_min_overlap & (
            _count_shared_pivots(np.where(left < pivot, left, -1), right)
            < self.key_pivots
        )


def _count_shared_pivots(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Count shared pivots per pair by summing the posting lists of the left signature's pivots."""
    pivots, pivot_indices = np.unique(right, return_inverse=True)
    postings = np.zeros((len(pivots) + 1, len(right)), np.uint8)
    postings[pivot_indices.reshape(right.shape), np.arange(len(right))[:, None]] = 1
    positions = np.searchsorted(pivots, left)
    positions[pivots.take(positions, mode="clip") != left] = len(pivots)
    return sum(postings[column] for column in positions.T)


@lru_cache(maxsize=1)
def _generate_pivots(count: int, dimensions: int) -> np.ndarray:
    return l2_normalize(
        np.random.default_rng(0).standard_normal((count, dimensions), np.float32)
    )


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm."""
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
