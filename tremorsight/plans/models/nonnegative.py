"""Exact non-negative least squares (NNLS) for banded systems.

The problem is given by its normal equations: ``band[i, d]`` is the dot product of columns i and i + d, and
``rhs[i]`` is the dot product of column i with the target. Time and memory per step are linear in the unknowns.
"""

import numpy as np

_TOLERANCE = 1e-10
# Columns observed only during their shared decay are collinear. A small ridge term makes the solution unique.
_RIDGE = 1e-11


def solve_nonnegative(band: np.ndarray, rhs: np.ndarray) -> np.ndarray:
    """Return the optimal non-negative weights, using the active-set method of Lawson and Hanson (1974).

    Stops at the optimum, where increasing any zero weight would no longer reduce the error.
    """
    band = np.column_stack(
        [band[:, 0] * (1 + _RIDGE), band[:, 1:], np.zeros(len(band))]
    )
    indices = np.arange(len(rhs))
    bandwidth = band.shape[1] - 2
    neighbours = indices[:, None] + np.arange(-bandwidth, bandwidth + 1)
    in_bounds = (neighbours >= 0) & (neighbours < len(rhs))
    neighbours = neighbours.clip(0, len(rhs) - 1)
    gram_entries = _get_matrix_entries(band, indices[:, None], neighbours) * in_bounds

    weights = np.zeros(len(rhs))
    is_stalled = np.zeros(len(rhs), bool)
    while True:
        fitted = (gram_entries * weights[neighbours]).sum(axis=1)
        is_candidate = (
            (weights == 0)
            & ~is_stalled
            & (rhs - fitted > _TOLERANCE * (np.abs(rhs) + fitted))
        )
        if not is_candidate.any():
            return weights
        candidates = np.flatnonzero(is_candidate)
        entering = candidates[
            ((rhs - fitted)[candidates] / np.sqrt(band[candidates, 0])).argmax()
        ]
        new_weights = _solve_feasible_subproblem(
            np.union1d(np.flatnonzero(weights), entering), weights, band, rhs
        )
        # Only rounding error can leave the entering weight at 0. Retry it once another weight has entered.
        is_stalled = (is_stalled | (indices == entering)) & (new_weights[entering] == 0)
        weights = new_weights


def _solve_feasible_subproblem(
    free: np.ndarray, weights: np.ndarray, band: np.ndarray, rhs: np.ndarray
) -> np.ndarray:
    """Step toward the least-squares solution for the free weights, fixing at 0 any weight that hits the bound."""
    current = weights[free]
    while not ((solution := _solve_block_tridiagonal(band, rhs, free)) > 0).all():
        step_sizes = np.divide(
            current,
            current - solution,
            out=np.zeros(len(free)),
            where=current > solution,
        )
        blocking = np.where(solution > 0, np.inf, step_sizes).argmin()
        current = (current + step_sizes[blocking] * (solution - current)).clip(min=0)
        free = np.delete(free, blocking)
        current = np.delete(current, blocking)
    return np.bincount(free, solution, len(weights)).astype(float)


def _solve_block_tridiagonal(
    band: np.ndarray, rhs: np.ndarray, free: np.ndarray
) -> np.ndarray:
    """Solve for the free variables. Split into blocks as wide as the band, the system is block tridiagonal."""
    blocks = [
        free[start : start + band.shape[1]]
        for start in range(0, len(free), band.shape[1])
    ]
    eliminated, schur_update = [], 0.0
    for block, next_block in zip(blocks, [*blocks[1:], free[:0]], strict=False):
        coupling = _get_matrix_entries(band, block[:, None], next_block)
        system = (
            np.column_stack(
                [_get_matrix_entries(band, block[:, None], block), rhs[block]]
            )
            - schur_update
        )
        eliminated.append(
            np.linalg.solve(system[:, :-1], np.column_stack([coupling, system[:, -1]]))
        )
        schur_update = coupling.T @ eliminated[-1]
    solutions = [np.zeros(0)]
    for rows in reversed(eliminated):
        solutions.append(rows[:, -1] - rows[:, :-1] @ solutions[-1])
    return np.concatenate(solutions[::-1])


def _get_matrix_entries(
    band: np.ndarray, rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """Look up entries of the full matrix. Out-of-band entries map to the last column of ``band``, which is 0."""
    return band[
        np.minimum(rows, columns), np.abs(rows - columns).clip(max=band.shape[1] - 1)
    ]
