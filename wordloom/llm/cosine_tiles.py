"""Find all pairs above a cosine similarity threshold between two tiles of unit vectors, with early pruning.

Vectors are rotated onto their principal axes, so the leading dimensions contribute the most. The remainder
of a dot product is bounded by the product of the residual norms (Cauchy-Schwarz). A pair is pruned once its
partial sum plus that bound falls below the threshold, so most dot products are never fully computed.
"""

from collections.abc import Iterator

import numpy as np

BLOCK_SIZE = 512
STAGE_FRACTIONS = (3 / 8, 5 / 8, 1)
# Cost of computing a pair individually, relative to computing it within a matrix multiplication.
PAIR_COST = 64
TOLERANCE = 1e-9


class Tile:
    """Unit vectors with their dimensions split into stages, and the residual norm after each stage."""

    def __init__(self, vectors: np.ndarray):
        ends = sorted(
            {max(round(vectors.shape[1] * fraction), 1) for fraction in STAGE_FRACTIONS}
        )
        self.stages = [
            np.ascontiguousarray(vectors[:, start:end])
            for start, end in zip([0, *ends], ends)
        ]
        self.rests = [np.linalg.norm(vectors[:, end:], axis=1) for end in ends]
        # Append the residual norm as an extra dimension so one matrix multiplication gives the first upper bound.
        self.bounded = np.column_stack([self.stages[0], self.rests[0]])

    def __len__(self) -> int:
        return len(self.bounded)


def find_similar_pairs(
    left: Tile, right: Tile, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield left indices, right indices and cosine similarities for pairs at or above ``threshold - TOLERANCE``.

    Results are yielded block by block. If both tiles are the same object, each pair of distinct rows appears once.
    """
    for row_start in range(0, len(left), BLOCK_SIZE):
        for col_start in range(
            row_start if left is right else 0, len(right), BLOCK_SIZE
        ):
            rows, columns, similarities = _search_block(
                left, right, row_start, col_start, threshold - TOLERANCE
            )
            mask = rows < columns if left is right else slice(None)
            if len(rows):
                yield rows[mask], columns[mask], similarities[mask]


def _search_block(
    left: Tile, right: Tile, row_start: int, col_start: int, threshold: float
) -> tuple[np.ndarray, ...]:
    row_slice = slice(row_start, row_start + BLOCK_SIZE)
    col_slice = slice(col_start, col_start + BLOCK_SIZE)
    bounds = left.bounded[row_slice] @ right.bounded[col_slice].T
    candidates = np.flatnonzero(bounds >= threshold)
    rows, columns = (
        row_start + candidates // bounds.shape[1],
        col_start + candidates % bounds.shape[1],
    )
    sums = bounds.take(candidates) - left.rests[0][rows] * right.rests[0][columns]
    for stage in range(1, len(left.stages)):
        if len(candidates) * PAIR_COST > bounds.size:
            sums += (
                left.stages[stage][row_slice] @ right.stages[stage][col_slice].T
            ).take(candidates)
        else:
            sums += np.einsum(
                "ij,ij->i", left.stages[stage][rows], right.stages[stage][columns]
            )
        is_candidate = (
            sums + left.rests[stage][rows] * right.rests[stage][columns] >= threshold
        )
        candidates, rows, columns, sums = (
            values[is_candidate] for values in (candidates, rows, columns, sums)
        )
    return rows, columns, sums
