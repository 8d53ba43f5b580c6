"""Hilbert curve indexing, using the method of Skilling (2004)."""

import numpy as np


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each row of ``cells``, whose coordinates have ``bits`` bits each.

    Cells with consecutive keys are neighbours in space.
    """
    if cells.shape[1] * bits > 63:
        raise ValueError("a key has room for 63 bits")
    axes = cells.T.astype(np.int64)
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            # The sub-curve is reflected in the upper half of an axis and transposed in the lower.
            is_upper = (axis >> level & 1).astype(bool)
            swap_bits = np.where(is_upper, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(is_upper, low_mask, swap_bits)
            axis ^= swap_bits

    gray = np.zeros(len(cells), np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            gray = gray << 1 | axis >> level & 1
    for shift in (1, 2, 4, 8, 16, 32):
        gray ^= gray >> shift
    return gray
