"""Hilbert curve indexing, in which consecutive indices map to adjacent grid cells."""

from __future__ import annotations

import numpy as np


def hilbert_keys(coords: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each row of `bits`-bit coordinates (Skilling, 2004)."""
    axes = coords.T.astype(np.int64)
    bit_masks = [1 << bit for bit in range(bits - 1, 0, -1)]
    for bit_mask in bit_masks:
        for axis in axes:
            is_set = (axis & bit_mask) != 0
            swap_mask = np.where(is_set, 0, (axes[0] ^ axis) & (bit_mask - 1))
            axes[0] ^= np.where(is_set, bit_mask - 1, swap_mask)
            axis ^= swap_mask

    axes = np.bitwise_xor.accumulate(axes, axis=0)
    flip_mask = np.zeros(len(coords), np.int64)
    for bit_mask in bit_masks:
        flip_mask ^= np.where(axes[-1] & bit_mask, bit_mask - 1, 0)
    axes ^= flip_mask

    keys = np.zeros(len(coords), np.int64)
    for bit in reversed(range(bits)):
        for axis in axes:
            keys = keys << 1 | (axis >> bit & 1)
    return keys
