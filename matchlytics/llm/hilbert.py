"""Compute Hilbert curve indices using Skilling's algorithm (2004)."""

import numpy as np


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each row of coordinates, which must be below ``2 ** bits``.

    The index must fit in 63 bits. Cells with consecutive indices are adjacent in the grid.
    """
    axes = cells.T.astype(np.int64)
    for level in range(bits - 1, 0, -1):
        low_bits_mask = (1 << level) - 1
        for axis in axes:
            is_bit_set = (axis >> level) & 1 == 1
            swap_mask = np.where(is_bit_set, 0, (axes[0] ^ axis) & low_bits_mask)
            axes[0] ^= np.where(is_bit_set, low_bits_mask, swap_mask)
            axis ^= swap_mask

    keys = np.zeros(len(cells), np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            # The interleaved bits form a Gray code; decode it as each bit is appended.
            keys = keys << 1 | (keys ^ axis >> level) & 1
    return keys
