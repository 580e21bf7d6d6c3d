"""Block-sparse storage and Cholesky factorisation for the activation Gram matrix of a large network.

Only blocks where units overlap are stored. Each unit's support is an interval along the axis where the centres
have the widest spread, and units are sorted and grouped by its upper bound. This ordering causes no block fill-in,
so the factor fits in the Gram matrix's storage, whose size is known before any row is read.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np

GROUP_SIZE = 128
MAX_BYTES = 256 << 20
# Two units' products fall below rounding error once their centre distance exceeds this multiple of their summed sigmas.
CUTOFF_SIGMAS = 6.0
# Fraction of the Gram matrix norm added to the diagonal, so that rounding cannot make the matrix indefinite.
RIDGE = 1e-13


@dataclass(eq=False)
class BlockLayout:
    """Block skyline layout: group ``g`` is stored as one block row (strip) spanning groups ``firsts[g]`` to ``g``.

    If storing all overlaps would exceed ``MAX_BYTES``, a block-diagonal approximation is used. The factor is
    then a weaker preconditioner, so the solver needs more iterations to reach the same solution.
    """

    places: np.ndarray
    firsts: np.ndarray
    size: int

    @classmethod
    def of(cls, centers: np.ndarray, sigma: np.ndarray) -> Self:
        coords = centers[
            :, np.ptp(np.quantile(centers, [0.1, 0.9], axis=0), axis=0).argmax()
        ]
        lower = coords - CUTOFF_SIGMAS * sigma
        upper = coords + CUTOFF_SIGMAS * sigma
        order = np.argsort(upper)
        size = int(np.clip(MAX_BYTES // (16 * len(sigma)), 1, GROUP_SIZE))
        starts = np.arange(0, len(sigma), size)
        firsts = np.searchsorted(
            np.maximum.reduceat(upper[order], starts),
            np.minimum.reduceat(lower[order], starts),
        )
        layout = cls(np.argsort(order), firsts, size)
        max_groups = len(starts)
        while 8 * layout.ends[-1] > MAX_BYTES and max_groups > 1:
            max_groups = -(-max_groups // 2)
            layout.firsts = np.maximum(
                firsts, np.arange(len(starts)) // max_groups * max_groups
            )
        return layout

    @property
    def ends(self) -> np.ndarray:
        """End offset of each strip in the flat backing array."""
        return np.cumsum(np.arange(len(self.firsts)) - self.firsts + 1) * self.size**2

    def strips(self, flat_gram: np.ndarray) -> list[np.ndarray]:
        return [
            strip.reshape(self.size, -1)
            for strip in np.split(flat_gram, self.ends[:-1])
        ]

    def add_products(
        self, strips: list[np.ndarray], activations: np.ndarray, units: np.ndarray
    ) -> None:
        """Accumulate the Gram matrix of a batch of activations for ``units`` into ``strips``."""
        order = np.argsort(self.places[units])
        positions = self.places[units][order]
        activations = activations[:, order]
        for group in np.unique(positions // self.size):
            col_offset = self.firsts[group] * self.size
            start, group_start, end = np.searchsorted(
                positions, [col_offset, group * self.size, (group + 1) * self.size]
            )
            indices = np.ix_(
                positions[group_start:end] % self.size,
                positions[start:end] - col_offset,
            )
            strips[group][indices] += (
                activations[:, group_start:end].T @ activations[:, start:end]
            )


class BlockCholeskySolver:
    """Solves linear systems with the matrix ``Gram + diagonal * I``. The Cholesky factor overwrites ``flat_gram``."""

    def __init__(
        self, layout: BlockLayout, flat_gram: np.ndarray, diagonal: float = 0.0
    ) -> None:
        self._layout = layout
        self._strips = layout.strips(flat_gram)
        size, firsts = layout.size, layout.firsts
        ridge = (
            diagonal
            + RIDGE * (max(strip.sum(axis=1).max() for strip in self._strips) or 1.0)
        ) * np.eye(size)
        for group, strip in enumerate(self._strips):
            for pivot in range(firsts[group], group + 1):
                pivot_strip = self._strips[pivot]
                overlap = (pivot - max(firsts[group], firsts[pivot])) * size
                col = (pivot - firsts[group]) * size
                schur = (
                    strip[:, col : col + size]
                    - strip[:, col - overlap : col]
                    @ pivot_strip[:, -size - overlap : -size].T
                )
                if pivot == group:
                    strip[:, col:] = np.linalg.cholesky(schur + ridge)
                else:
                    strip[:, col : col + size] = np.linalg.solve(
                        pivot_strip[:, -size:], schur.T
                    ).T

    def solve(self, rhs: np.ndarray) -> np.ndarray:
        """Solve for the weights by forward and back substitution. ``rhs`` has one entry per unit."""
        size = self._layout.size
        values = np.zeros(len(self._strips) * size)
        values[self._layout.places] = rhs
        steps = [
            (
                strip[:, :-size],
                strip[:, -size:],
                values[first * size : group * size],
                values[group * size :][:size],
            )
            for group, (strip, first) in enumerate(
                zip(self._strips, self._layout.firsts)
            )
        ]
        for off_diag, diag_block, preceding, current in steps:
            current[:] = np.linalg.solve(diag_block, current - off_diag @ preceding)
        for off_diag, diag_block, preceding, current in reversed(steps):
            current[:] = np.linalg.solve(diag_block.T, current)
            preceding -= current @ off_diag
        return values[self._layout.places]
