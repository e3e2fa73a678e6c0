"""Positions on a Hilbert curve, which keep near points near each other in one order."""

from __future__ import annotations

import numpy as np


def hilbert_keys(points: np.ndarray, bits: int) -> np.ndarray:
    """Place on the curve of every row of ``points``: whole numbers of ``bits`` bits, with bits * columns < 64.

    Skilling's method: undo the rotations of all levels, then read the Gray code off.
    """
    axes = [points[:, i].astype(np.int64) for i in range(points.shape[1])]
    for level in range(bits - 1, 0, -1):
        bit, below = 1 << level, (1 << level) - 1
        for axis in axes:
            on = (axis & bit) > 0
            swap = np.where(on, 0, (axes[0] ^ axis) & below)
            axes[0] ^= np.where(on, below, swap)
            axis ^= swap
    for before, axis in zip(axes, axes[1:]):
        axis ^= before
    turn = np.zeros(len(points), np.int64)
    for level in range(bits - 1, 0, -1):
        turn ^= np.where((axes[-1] >> level) & 1, (1 << level) - 1, 0)
    key = np.zeros(len(points), np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            key = (key << 1) | (((axis ^ turn) >> level) & 1)
    return key
