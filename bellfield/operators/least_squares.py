"""Distributed least squares without materialising or shuffling the design matrix.

Tasks build the matrix in chunks and aggregate it into a square summary. Gram matrices (the normal
equations) are cheapest and are used where they are accurate. Ill-conditioned problems fall back to a tall-skinny QR
factorisation (Demmel et al., 2012), which does not square the condition number.
"""

import math
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import compress
from typing import Any, Self

import numpy as np

from bellfield.errors import InvalidSettingsError
from bellfield.functions.blocks import Block
from bellfield.functions.kernels import (
    gaussian,
    squared_distances,
    iter_tiles_within_radius,
)
from bellfield.network import Network
from bellfield.operators.samples import Samples, add, each
from bellfield.operators.units import Units

# A summary matrix for this many units takes 134 MB per task; larger networks are solved iteratively.
MAX_DIRECT_UNITS = 4096
# Use the Gram matrix only if its condition number leaves about eight significant digits in the weights.
MAX_PRODUCT_CONDITION = 1e8
# Singular values below this fraction of the largest are treated as zero.
RANK_TOLERANCE = 1e-12
# With at least this many units, it is faster to skip activations too small to affect a well-conditioned solution.
MANY_UNITS = 400
NEGLIGIBLE_ACTIVATION = 1e-20
PRODUCT_TILE_ROWS = 1024

# Maps a batch's activations, labels and unit IDs to a weight for each row.
RowWeightFn = Callable[[np.ndarray, np.ndarray, np.ndarray | slice], np.ndarray]
# A problem's row count and square summary matrix (Gram matrix or R factor).
MatrixSummary = tuple[int, np.ndarray]


@dataclass
class Designs:
    """Design matrix builders for several least squares problems over the same rows.

    For a block, ``matrices`` returns one augmented matrix per problem: a column per unknown, then the target.
    ``products`` is an optional fast path for computing the corresponding Gram matrices.
    """

    n_unknowns: Sequence[int]
    matrices: Callable[[Block], Iterable[np.ndarray]]
    products: Callable[[Block], Iterable[np.ndarray]] | None = None

    def __post_init__(self) -> None:
        if max(self.n_unknowns) > MAX_DIRECT_UNITS:
            raise InvalidSettingsError(
                f"a direct solution takes at most {MAX_DIRECT_UNITS} unknowns"
            )

    @property
    def summary_bytes(self) -> int:
        return sum(4 * (n + 1) * (n + 2) for n in self.n_unknowns)

    def only(self, mask: Sequence[bool]) -> Self:
        matrices = self.matrices
        return type(self)(
            list(compress(self.n_unknowns, mask)),
            lambda block: compress(matrices(block), mask),
        )


def activation_designs(
    unit_sets: Sequence[Units | Network], trust: RowWeightFn | None = None
) -> Designs:
    """Build one least squares problem per unit set, regressing the label on the activations.

    For large networks, each row updates the Gram matrix only for nearby units, so its cost does not grow with size.
    """

    def build_matrix(
        rows: Block, sq_dist: np.ndarray, sigma: np.ndarray, ids: np.ndarray | slice
    ) -> np.ndarray:
        activations = gaussian(sq_dist, sigma[ids])
        matrix = np.column_stack(
            [
                activations,
                np.zeros(len(sq_dist)) if rows.labels is None else rows.labels,
            ]
        )
        if rows.copies is not None:
            matrix *= np.sqrt(rows.copies)[:, None]
        if trust is not None:
            matrix *= np.sqrt(trust(activations, rows.labels, ids))[:, None]
        return matrix

    def build_dense_matrix(block: Block, units: Units | Network) -> np.ndarray:
        return build_matrix(
            block,
            squared_distances(block.points, units.centers),
            units.sigma,
            slice(None),
        )

    def compute_truncated_gram(block: Block, units: Units | Network) -> np.ndarray:
        gram = np.zeros((units.n_units + 1, units.n_units + 1))
        sq_radius = units.sigma**2 * -np.log(NEGLIGIBLE_ACTIVATION)
        for row_idx, ids, sq_dist in iter_tiles_within_radius(
            block.points, units.centers, sq_radius, PRODUCT_TILE_ROWS
        ):
            matrix = build_matrix(block.take(row_idx), sq_dist, units.sigma, ids)
            col_idx = np.append(ids, units.n_units)
            gram[np.ix_(col_idx, col_idx)] += matrix.T @ matrix
        return gram

    designs = Designs(
        [units.n_units for units in unit_sets],
        lambda block: map(partial(build_dense_matrix, block), unit_sets),
    )
    if max(designs.n_unknowns) >= MANY_UNITS:
        designs.products = lambda block: map(
            partial(compute_truncated_gram, block), unit_sets
        )
    return designs


def _pack_upper(matrix: np.ndarray) -> np.ndarray:
    """Pack the upper triangle of a symmetric or triangular matrix into a flat array to reduce task result size."""
    return matrix[np.tri(len(matrix), dtype=bool).T]


def _unpack_triangular(upper: np.ndarray) -> np.ndarray:
    matrix = np.zeros((math.isqrt(2 * len(upper)),) * 2)
    matrix[np.tri(len(matrix), dtype=bool).T] = upper
    return matrix


def _unpack_symmetric(upper: np.ndarray) -> np.ndarray:
    matrix = _unpack_triangular(upper)
    return matrix + np.triu(matrix, 1).T


def _add_products(total: np.ndarray, rows: np.ndarray) -> np.ndarray:
    return np.add(total, rows.T @ rows, out=total)


def _update_qr(triangle: np.ndarray, rows: np.ndarray) -> np.ndarray:
    return np.linalg.qr(np.vstack([triangle, rows]), mode="r")


@dataclass(eq=False)
class ReducedProblem:
    """A least squares problem reduced to a square triangular factor with the same solutions and residual norms.

    The last column of ``triangle`` corresponds to the target, the others to the unknowns.
    """

    n_rows: int
    triangle: np.ndarray

    @classmethod
    def from_products(cls, n_rows: int, gram: np.ndarray) -> Self | None:
        """Factorise a Gram matrix, or return None if near-zero or collinear columns would make it inaccurate."""
        norms = np.sqrt(np.maximum(np.diag(gram), 0.0))
        if norms.min() < MAX_PRODUCT_CONDITION**-0.5:
            return None
        scaled_gram = gram / np.outer(norms, norms)
        eigenvalues = np.linalg.eigvalsh(scaled_gram)
        if eigenvalues[0] * MAX_PRODUCT_CONDITION < eigenvalues[-1]:
            return None
        return cls(n_rows, np.linalg.cholesky(scaled_gram, upper=True) * norms)

    @property
    def design(self) -> np.ndarray:
        return self.triangle[:, :-1]

    @property
    def target(self) -> np.ndarray:
        return self.triangle[:, -1]

    def weights(self, penalty: float = 0.0) -> np.ndarray:
        """Return the minimum-norm weights that minimise the MSE plus ``penalty`` times their squared L2 norm."""
        design, target = self.design, self.target
        if penalty:
            n_unknowns = design.shape[1]
            design = np.vstack(
                [design, np.sqrt(penalty * self.n_rows) * np.eye(n_unknowns)]
            )
            target = np.concatenate([target, np.zeros(n_unknowns)])
        return np.linalg.lstsq(design, target, rcond=RANK_TOLERANCE)[0]

    def residual(self, weights: np.ndarray) -> np.ndarray:
        return self.target - self.design @ weights

    def rmse(self, weights: np.ndarray) -> float:
        return float(np.linalg.norm(self.residual(weights)) / np.sqrt(self.n_rows))

    def merged(self, other: Self) -> Self:
        """Return the reduced problem for the combined rows of ``self`` and ``other``."""
        return type(self)(
            self.n_rows + other.n_rows, _update_qr(self.triangle, other.triangle)
        )

    def to_json(self) -> dict[str, Any]:
        return {"n_rows": self.n_rows, "triangle": self.triangle.tolist()}

    @classmethod
    def from_json(cls, entry: dict[str, Any]) -> Self:
        return cls(entry["n_rows"], np.array(entry["triangle"]))


def _aggregate_designs(
    samples: Samples,
    designs: Designs,
    update_fn: Callable[[np.ndarray, np.ndarray], np.ndarray],
    merge_fn: Callable[[np.ndarray, np.ndarray], np.ndarray],
    min_rows: int,
    allow_empty: bool,
) -> list[MatrixSummary]:
    """Aggregate each problem in chunks of at least ``min_rows`` rows, merging summaries packed by ``_pack_upper``."""

    def init_summaries() -> list[MatrixSummary]:
        return [(0, np.zeros((n + 1, n + 1))) for n in designs.n_unknowns]

    def summarize(block: Block) -> list[MatrixSummary]:
        summaries = init_summaries()
        for chunk in block.slices(max(designs.n_unknowns), min_rows):
            n_duplicates = chunk.n_rows - len(chunk.points)
            pairs = zip(summaries, designs.matrices(chunk), strict=True)
            summaries = [
                (n + len(matrix) + n_duplicates, update_fn(acc, matrix))
                for (n, acc), matrix in pairs
            ]
        return [(n, _pack_upper(acc)) for n, acc in summaries]

    return samples.reduce(
        summarize,
        each(lambda a, b: (a[0] + b[0], merge_fn(a[1], b[1]))),
        if_empty=(
            [(n, _pack_upper(acc)) for n, acc in init_summaries()]
            if allow_empty
            else None
        ),
        summary_bytes=designs.summary_bytes,
    )


def compute_gram_matrices(
    samples: Samples, designs: Designs, allow_empty: bool = False
) -> list[MatrixSummary]:
    """Compute each problem's row count and full Gram matrix in one pass."""
    summaries = _aggregate_designs(
        samples, designs, _add_products, np.add, max(designs.n_unknowns), allow_empty
    )
    return [(n, _unpack_symmetric(upper)) for n, upper in summaries]


def factorize(
    samples: Samples, designs: Designs, allow_empty: bool = False
) -> list[ReducedProblem]:
    """Reduce each problem by QR factorisation in one pass, regardless of its conditioning."""

    def merge(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return _pack_upper(
            _update_qr(_unpack_triangular(left), _unpack_triangular(right))
        )

    # Each update also refactorises the R factor, so amortise that cost over several times as many new rows.
    min_rows = min(4 * max(designs.n_unknowns), MAX_DIRECT_UNITS)
    summaries = _aggregate_designs(
        samples, designs, _update_qr, merge, min_rows, allow_empty
    )
    return [ReducedProblem(n, _unpack_triangular(upper)) for n, upper in summaries]


def _compute_gram_matrices_fast(
    samples: Samples, designs: Designs
) -> list[MatrixSummary]:
    if designs.products is None:
        return compute_gram_matrices(samples, designs)
    summaries = samples.reduce(
        lambda block: [
            (block.n_rows, _pack_upper(gram)) for gram in designs.products(block)
        ],
        summary_bytes=designs.summary_bytes,
    )
    return [(n, _unpack_symmetric(upper)) for n, upper in summaries]


def reduce_problems(samples: Samples, designs: Designs) -> list[ReducedProblem]:
    """Reduce problems via their Gram matrices in one pass, falling back to a QR pass for ill-conditioned ones."""
    problems = [
        ReducedProblem.from_products(*summary)
        for summary in _compute_gram_matrices_fast(samples, designs)
    ]
    if all(problems):
        return problems
    qr_problems = iter(
        factorize(samples, designs.only([problem is None for problem in problems]))
    )
    return [problem or next(qr_problems) for problem in problems]


def evaluate_weights(
    samples: Samples, designs: Designs, weights: Sequence[np.ndarray]
) -> list[tuple[int, float | None]]:
    """Return each problem's row count and RMSE (None if empty) in one pass. Expects non-deduplicated samples."""

    def compute_sse(chunk: Block) -> list[tuple[int, float]]:
        return [
            (len(matrix), np.square(matrix @ np.append(solution, -1.0)).sum())
            for matrix, solution in zip(designs.matrices(chunk), weights, strict=True)
        ]

    totals = samples.reduce(
        lambda block: reduce(
            add, map(compute_sse, block.slices(max(designs.n_unknowns)))
        ),
        if_empty=[(0, 0.0)] * len(weights),
    )
    return [(n, float(np.sqrt(sse / n)) if n else None) for n, sse in totals]
