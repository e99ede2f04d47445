"""Shifted Hilbert curves over random projections (Liao, Lopez and Leutenegger, 2001)."""

from typing import NamedTuple

import numpy as np

AXES = 15
BITS = 4

_MAX_SHIFT = 0.25


class Curves(NamedTuple):
    """Fitted curves, each with a projection onto ``AXES`` directions and a grid shift per axis."""

    longest: float
    centre: np.ndarray
    projections: np.ndarray
    shifts: np.ndarray


def project_to_sphere(
    vectors: np.ndarray, is_query: np.ndarray, max_norm: float
) -> np.ndarray:
    """Map vectors to the unit sphere, reducing inner product search to nearest neighbour search.

    Corpus vectors are divided by ``max_norm`` and padded to unit norm with one extra component.
    Queries are normalised, so their extra component is zero (Neyshabur and Srebro, 2015).
    """
    norms = np.where(is_query, np.linalg.norm(vectors, axis=1), max_norm)
    scaled = vectors / norms.clip(np.finfo(float).tiny)[:, None]
    return np.column_stack([scaled, np.sqrt((1 - (scaled**2).sum(axis=1)).clip(0))])


def fit_curves(sample: np.ndarray, max_norm: float, n_curves: int, seed: int) -> Curves:
    """Fit curves along random orthogonal directions, each centred and scaled to the sample."""
    points = project_to_sphere(sample, np.zeros(len(sample), bool), max_norm)
    rng = np.random.default_rng(seed)
    n_dims = points.shape[1]
    bases = np.linalg.qr(rng.normal(size=(n_curves, max(n_dims, AXES), AXES))).Q[
        :, :n_dims
    ]
    stds = (points @ bases).std(axis=1, keepdims=True).clip(1e-6)
    shifts = rng.uniform(0, _MAX_SHIFT, (n_curves, AXES))
    return Curves(max_norm, points.mean(axis=0), bases / stds, shifts)


def curve_keys(curves: Curves, vectors: np.ndarray, is_query: np.ndarray) -> np.ndarray:
    """Return Hilbert keys with one row per vector and one column per curve."""
    points = project_to_sphere(vectors, is_query, curves.longest) - curves.centre
    keys = []
    for projection, shift in zip(curves.projections, curves.shifts):
        # Approximate the normal CDF to make the projections roughly uniform.
        quantiles = (1 + np.tanh(0.85 * points @ projection)) / 2
        cells = (quantiles + shift) / (1 + _MAX_SHIFT) * 2**BITS
        keys.append(hilbert_keys(cells.astype(np.uint8), BITS))
    return np.column_stack(keys)


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each grid cell, given one cell per row (Skilling, 2004)."""
    axes = cells.T.copy()
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            is_set = axis >> level & 1
            swap_mask = (axes[0] ^ axis) & low_mask * (1 - is_set)
            axes[0] ^= swap_mask | low_mask * is_set
            axis ^= swap_mask
    axes = np.bitwise_xor.accumulate(axes)
    flip_mask = np.zeros_like(axes[0])
    for level in range(1, bits):
        flip_mask ^= (axes[-1] >> level & 1) * ((1 << level) - 1)
    keys = np.zeros(len(cells), np.int64)
    for level in reversed(range(bits)):
        for axis in axes ^ flip_mask:
            keys = keys << 1 | axis >> level & 1
    return keys
