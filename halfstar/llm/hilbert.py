"""Hilbert curve indexing, based on Skilling, "Programming the Hilbert curve" (2004)."""

import numpy as np


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each row of ``cells``, in a grid with ``2 ** bits`` cells per dimension.

    Consecutive keys map to adjacent cells. The number of dimensions times ``bits`` must not exceed 63.
    """
    axes = cells.T.astype(np.int64, order="C")
    bit_masks = [1 << bit for bit in range(bits - 1, 0, -1)]
    for bit_mask in bit_masks:
        for axis in axes:
            is_reflected = (axis & bit_mask) != 0
            swap_mask = np.where(is_reflected, 0, (axes[0] ^ axis) & (bit_mask - 1))
            axes[0] ^= np.where(is_reflected, bit_mask - 1, swap_mask)
            axis ^= swap_mask
    axes = np.bitwise_xor.accumulate(axes, axis=0)
    flip_mask = np.zeros(len(cells), np.int64)
    for bit_mask in bit_masks:
        flip_mask ^= np.where(axes[-1] & bit_mask, bit_mask - 1, 0)
    axes ^= flip_mask

    keys = np.zeros(len(cells), np.int64)
    for shift in range(bits - 1, -1, -1):
        for axis in axes:
            keys = (keys << 1) | ((axis >> shift) & 1)
    return keys
