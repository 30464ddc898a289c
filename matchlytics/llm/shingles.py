"""Weighted word shingles, with SimHash fingerprints and similarity over shingle windows."""

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from matchlytics.llm.arrays import sizes_to_offsets, hash_ranges, concat_ranges
from matchlytics.llm.words import LETTERS_AND_DIGITS, Words

# Longer words are more informative, but the cap stops one long token from outweighing a sentence.
_MAX_WORD_WEIGHT = 12


@dataclass(frozen=True)
class Shingles:
    """Ordered shingles for a batch of texts; those of text ``i`` start at ``offsets[i]``.

    Words are case-insensitive runs of letters and digits. A shingle's weight is the sum of its
    capped word lengths. ``weight_before`` holds the prefix sums of the weights, starting at 0.
    """

    hashes: np.ndarray
    weight_before: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> "Shingles":
        """Build all ``width``-word shingles. A shorter text yields one, unless it has no words."""
        words = Words.of(texts, LETTERS_AND_DIGITS)
        word_counts = np.diff(words.offsets)
        shingle_counts = np.maximum(word_counts - width + 1, word_counts > 0)
        starts = concat_ranges(words.offsets[:-1], shingle_counts)
        ends = starts + np.repeat(np.minimum(word_counts, width), shingle_counts)
        prefix_sums = sizes_to_offsets(
            np.minimum(words.ends - words.starts, _MAX_WORD_WEIGHT)
        )
        hashes = hash_ranges(
            hash_ranges(words.codes, words.starts, words.ends), starts, ends
        )
        return cls(
            hashes,
            sizes_to_offsets(prefix_sums[ends] - prefix_sums[starts]),
            sizes_to_offsets(shingle_counts),
        )

    def weights(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return the total weight of each window."""
        return self.weight_before[ends] - self.weight_before[starts]

    def texts_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing the shingle at each position."""
        return np.searchsorted(self.offsets, positions, "right") - 1

    def fingerprints(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Compute each window's weighted SimHash; ``starts`` and ``ends`` must both be ascending.

        Prefix sums over the covered shingles avoid recomputation for overlapping windows.
        """
        segment_sizes = np.minimum(ends, np.append(starts[1:], ends[-1])) - starts
        covered = concat_ranges(starts, segment_sizes)
        offsets = sizes_to_offsets(segment_sizes)[:-1]
        weights = self.weights(covered, covered + 1)[:, None]
        thresholds = self.weights(starts, ends)[:, None] / 2

        result = np.empty((len(starts), 8), np.uint8)
        bit_sums = np.zeros((len(covered) + 1, 8), np.int64)
        for byte, values in enumerate(
            self.hashes[covered].view(np.uint8).reshape(-1, 8).T
        ):
            np.cumsum(
                np.unpackbits(values).reshape(-1, 8) * weights, axis=0, out=bit_sums[1:]
            )
            result[:, byte] = np.packbits(
                bit_sums[offsets + ends - starts] - bit_sums[offsets] > thresholds
            )
        return result.view(np.uint64).ravel()

    def bag(self, start: int, end: int) -> Counter:
        """Return the total weight of each distinct shingle in a window."""
        bag: Counter = Counter()
        weights = np.diff(self.weight_before[start : end + 1])
        for shingle, weight in zip(self.hashes[start:end].tolist(), weights.tolist()):
            bag[shingle] += weight
        return bag


def weighted_jaccard(left: Counter, right: Counter) -> float:
    """Return the weighted Jaccard similarity: intersection weight divided by union weight."""
    intersection = (left & right).total()
    return intersection / (left.total() + right.total() - intersection)
