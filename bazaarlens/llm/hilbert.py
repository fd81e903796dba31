"""Position of points along a Hilbert curve."""

from __future__ import annotations

import numpy as np


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Curve position of each row of ``cells`` (non-negative integers below ``2**bits``).

    Rows that are near on the curve are near in space. ``bits`` times the number
    of columns must be at most 63. The cells are first turned into the curve's
    own orientation, bit by bit from the top (each set bit reflects the lower
    bits of the first axis, each clear one exchanges them with that axis), then
    Gray-decoded, and the bits of all axes are interleaved.
    """
    axes = cells.astype(np.uint64).T.copy()
    n = len(axes)
    one = np.uint64(1)
    for bit in range(bits - 1, 0, -1):
        below = (one << np.uint64(bit)) - one
        for i in range(n):
            up = (axes[i] >> np.uint64(bit)) & one == one
            swap = np.where(up, np.uint64(0), (axes[0] ^ axes[i]) & below)
            axes[0] ^= np.where(up, below, swap)
            axes[i] ^= swap
    for i in range(1, n):
        axes[i] ^= axes[i - 1]
    flip = np.zeros_like(axes[0])
    for bit in range(bits - 1, 0, -1):
        flip ^= np.where((axes[-1] >> np.uint64(bit)) & one == one, (one << np.uint64(bit)) - one, np.uint64(0))
    axes ^= flip
    keys = np.zeros(cells.shape[0], np.uint64)
    for bit in range(bits - 1, -1, -1):
        for i in range(n):
            keys = (keys << one) | ((axes[i] >> np.uint64(bit)) & one)
    return keys.astype(np.int64)
