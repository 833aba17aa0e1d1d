"""Shifted Hilbert curves over random projections of vectors."""

from dataclasses import dataclass

import numpy as np


def hilbert_keys(coords: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each row of grid coordinates below `2**bits`, as a row of big-endian bytes.

    This is a vectorized implementation of Skilling, "Programming the Hilbert curve" (2004).
    """
    axes = np.array(coords.T, np.uint16, order="C")
    bit_masks = [np.uint16(1 << level) for level in reversed(range(bits))]
    for bit in bit_masks[:-1]:
        for axis in axes:
            is_set = (axis & bit) > 0
            swap_mask = np.where(is_set, 0, (axes[0] ^ axis) & (bit - 1))
            axes[0] ^= np.where(is_set, bit - 1, swap_mask)
            axis ^= swap_mask
    axes = np.bitwise_xor.accumulate(axes, axis=0)
    last_axis = axes[-1].copy()
    for bit in bit_masks[:-1]:
        axes ^= np.where(last_axis & bit, bit - 1, 0)
    return np.packbits(
        np.concatenate([(axes & bit) > 0 for bit in bit_masks]).T, axis=1
    )


@dataclass(frozen=True)
class Curves:
    """A set of Hilbert curves, each giving an approximately locality-preserving ordering of unit vectors.

    Each curve has its own projection and grid shift, so neighbours separated by a cell boundary
    on one curve tend to be close on another (Liao, Lopez and Leutenegger, 2001).
    """

    centre: np.ndarray
    projections: np.ndarray
    shifts: np.ndarray
    bits: int

    @classmethod
    def fit(
        cls, sample: np.ndarray, num_curves: int, num_axes: int, bits: int, seed: int
    ) -> "Curves":
        """Generate random curves, centred on a sample of unit vectors and scaled by its standard deviation.

        Projection axes are orthogonal as far as the dimensionality allows, so each curve misses different neighbours.
        """
        rng = np.random.default_rng(seed)
        centre, dim = sample.mean(axis=0), sample.shape[1]
        gaussian = rng.normal(size=(dim, num_axes * num_curves))
        orthonormal_bases = [
            np.linalg.qr(gaussian[:, start : start + dim]).Q
            for start in range(0, num_axes * num_curves, dim)
        ]
        projections = (
            np.hstack(orthonormal_bases)
            .reshape(dim, num_axes, num_curves)
            .transpose(2, 0, 1)
        )
        std = ((sample - centre) @ projections).std(axis=1, keepdims=True)
        return cls(
            centre,
            projections / np.maximum(std, 1e-6),
            rng.uniform(0, 0.25, (num_curves, num_axes)),
            bits,
        )

    def keys(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return each vector's binary sort key on each curve, indexed as `keys[row, curve]`."""
        keys_per_curve = []
        for projection, shift in zip(self.projections, self.shifts):
            unit_cube_coords = shift + 0.375 * (
                1 + np.tanh((unit_vectors - self.centre) @ projection)
            )
            keys_per_curve.append(
                hilbert_keys(unit_cube_coords * (2**self.bits - 1), self.bits)
            )
        return np.stack(keys_per_curve, axis=1)
