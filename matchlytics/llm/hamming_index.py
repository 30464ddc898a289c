"""Exact search by Hamming distance with multi-index hashing (Norouzi, Punjani and Fleet, 2012)."""

from functools import cache

import numpy as np

from matchlytics.llm.arrays import concat_ranges

_NUM_BLOCKS = 4
_QUERY_BATCH_SIZE = 128


class HammingIndex:
    """Index of 64-bit fingerprints, keyed by each of their four 16-bit blocks.

    Fingerprints within a given radius differ by at most ``radius // 4`` bits in at least one block,
    so probing all values within that distance of each query block finds every match.
    """

    def __init__(self, fingerprints: np.ndarray) -> None:
        self._fingerprints = fingerprints
        self._orders = np.argsort(_split_into_blocks(fingerprints), axis=1)
        self._values = np.sort(_split_into_blocks(fingerprints), axis=1)

    def within(self, queries: np.ndarray, radius: int) -> np.ndarray:
        """Return query ids, entry ids and distances of pairs within ``radius``, sorted by query."""
        matches = [np.empty((3, 0), np.int64)]
        for start in range(0, len(queries), _QUERY_BATCH_SIZE):
            query_ids, entries = self._candidates(
                queries[start : start + _QUERY_BATCH_SIZE], radius
            )
            distances = np.bitwise_count(
                queries[start + query_ids] ^ self._fingerprints[entries]
            )
            matches.append(
                np.stack([start + query_ids, entries, distances])[
                    :, distances <= radius
                ]
            )
        return np.hstack(matches)

    def _candidates(
        self, queries: np.ndarray, radius: int
    ) -> tuple[np.ndarray, np.ndarray]:
        pairs = []
        for block, values, order in zip(
            _split_into_blocks(queries), self._values, self._orders
        ):
            probes = block[:, None] ^ _bit_flip_masks(radius // _NUM_BLOCKS)
            occupied = np.zeros(2**16, bool)
            occupied[values] = True
            query_ids, mask_ids = np.nonzero(occupied[probes])
            starts = np.searchsorted(values, probes[query_ids, mask_ids], "left")
            sizes = (
                np.searchsorted(values, probes[query_ids, mask_ids], "right") - starts
            )
            pairs.append(
                np.repeat(query_ids, sizes) * len(order)
                + order[concat_ranges(starts, sizes)]
            )
        return np.divmod(np.unique(np.concatenate(pairs)), len(self._fingerprints))


def _split_into_blocks(fingerprints: np.ndarray) -> np.ndarray:
    return fingerprints.view(np.uint16).reshape(-1, _NUM_BLOCKS).T


@cache
def _bit_flip_masks(bits: int) -> np.ndarray:
    masks = np.arange(2**16, dtype=np.uint16)
    return masks[np.bitwise_count(masks) <= bits]
