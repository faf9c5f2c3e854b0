"""Sort keys from randomly rotated and shifted Hilbert curves."""

from dataclasses import dataclass

import numpy as np

NUM_AXES = 16
BITS_PER_AXIS = 8
# Grid extent on each side of the mean, in standard deviations.
GRID_HALF_WIDTH = 4.0


def hilbert_keys(coords: np.ndarray, bits: int = BITS_PER_AXIS) -> np.ndarray:
    """Return the Hilbert index, as big-endian bytes, of each row of grid coordinates below ``2 ** bits``.

    Vectorized implementation of J. Skilling, "Programming the Hilbert curve" (2004). ``bits`` must be at most 8.
    """
    axes = np.array(coords.T, dtype=np.uint8, order="C")
    bit_masks = [np.uint8(1 << bit) for bit in range(bits - 1, 0, -1)]
    for bit_mask in bit_masks:
        lower_mask = bit_mask - 1
        for axis in axes:
            is_bit_set = (axis & bit_mask) != 0
            swap_mask = np.where(is_bit_set, 0, (axes[0] ^ axis) & lower_mask)
            axes[0] ^= np.where(is_bit_set, lower_mask, swap_mask)
            axis ^= swap_mask
    axes = np.bitwise_xor.accumulate(axes)
    flip_mask = np.zeros_like(axes[0])
    for bit_mask in bit_masks:
        flip_mask ^= np.where(axes[-1] & bit_mask, bit_mask - 1, 0)
    axes ^= flip_mask
    interleaved = np.concatenate([(axes >> bit) & 1 for bit in range(bits - 1, -1, -1)])
    return np.packbits(interleaved.T, axis=1)


@dataclass(frozen=True)
class Curve:
    """An ordering of unit vectors. Neighbours split by a cell boundary on one curve are likely close on another."""

    projection: np.ndarray
    shift: np.ndarray

    @classmethod
    def through(cls, sample: np.ndarray, rng: np.random.Generator) -> "Curve":
        """Fit a curve on random orthogonal axes, scaled to ``sample`` and randomly offset from its mean."""
        axes, _ = np.linalg.qr(rng.standard_normal((sample.shape[1], NUM_AXES)))
        projected = sample @ axes
        std = max(float(np.sqrt(projected.var(axis=0).mean())), 1e-3)
        return cls(
            axes / std,
            rng.uniform(-0.5, 0.5, axes.shape[1]) - projected.mean(axis=0) / std,
        )

    def keys(self, unit_vectors: np.ndarray) -> list[bytes]:
        normalized = (
            (unit_vectors @ self.projection + self.shift) / GRID_HALF_WIDTH + 1
        ) / 2
        return [
            key.tobytes()
            for key in hilbert_keys(
                np.clip(normalized * 2**BITS_PER_AXIS, 0, 2**BITS_PER_AXIS - 1)
            )
        ]
