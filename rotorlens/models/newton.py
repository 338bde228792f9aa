"""Newton's method solver for small linear models, with one Spark pass per iteration.

Several features are exactly collinear, so gradient methods such as MLlib's need about 200
passes over the data. With at most a few hundred weights, the Hessian costs little more
than the gradient, and the solver converges in about ten passes.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from rotorlens.models.training_set import unpack_blocks
from rotorlens.operators.reduction import tree_reduce

# Maps weights, features and class indices to the summed loss, gradient and Hessian. The weights and all three
# results have one row per independent problem, so one-vs-rest models can share each pass over the data.
Loss = Callable[
    [np.ndarray, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]
]

_SUFFICIENT_DECREASE = 1e-4
_MIN_STEP_SIZE = 1e-12


class Solution(NamedTuple):
    """Solver result: the best weights, their regularised loss, the iteration count and the convergence status."""

    weights: np.ndarray
    loss: float
    iterations: int
    converged: bool


def _evaluate_objective(
    blocks: DataFrame,
    loss_fn: Loss,
    weights: np.ndarray,
    l2_penalty: np.ndarray,
    basis: np.ndarray,
) -> tuple[np.ndarray, ...]:
    coefficients = weights @ basis.T
    n_problems, n_coefficients = coefficients.shape

    def aggregate_batch(batch: pa.RecordBatch) -> np.ndarray:
        results = (
            loss_fn(coefficients, x, target) for x, target in unpack_blocks(batch)
        )
        return sum(
            np.hstack([part.reshape(n_problems, -1) for part in result])
            for result in results
        )

    sums = tree_reduce(
        blocks,
        aggregate_batch,
        (n_problems, 1 + n_coefficients + n_coefficients * n_coefficients),
    )
    return (
        sums[:, 0] + np.square(weights) @ l2_penalty / 2,
        sums[:, 1 : 1 + n_coefficients] @ basis + l2_penalty * weights,
        basis.T
        @ sums[:, 1 + n_coefficients :].reshape(
            n_problems, n_coefficients, n_coefficients
        )
        @ basis
        + np.diag(l2_penalty),
    )


def _newton_directions(gradients: np.ndarray, hessians: np.ndarray) -> np.ndarray:
    """Solve for the Newton directions, lightly damped because unregularised intercepts can make a Hessian singular."""
    damping = (
        1e-12
        * np.trace(hessians, axis1=1, axis2=2)[:, None, None]
        * np.eye(hessians.shape[1])
    )
    return -np.linalg.solve(hessians + damping, gradients[:, :, None])[:, :, 0]


def minimize(
    blocks: DataFrame,
    loss_fn: Loss,
    initial_weights: np.ndarray,
    l2_penalty: np.ndarray,
    max_iterations: int,
    tolerance: float,
    basis: np.ndarray | None = None,
) -> Solution:
    """Minimise the summed loss plus half the squared weights times `l2_penalty`.

    A problem converges when a full step's predicted relative loss decrease is within `tolerance`.
    A step without sufficient decrease is shortened in the next pass (backtracking line search). Given a
    `basis`, the loss is evaluated at `weights @ basis.T` and its derivatives are transformed after aggregation.
    """
    weights = initial_weights.copy()
    basis = np.eye(initial_weights.shape[1]) if basis is None else basis
    losses, gradients, hessians = _evaluate_objective(
        blocks, loss_fn, weights, l2_penalty, basis
    )
    step_sizes = np.ones(len(weights))
    for iteration in range(max_iterations + 1):
        directions = _newton_directions(gradients, hessians)
        slopes = (gradients * directions).sum(axis=1)
        unconverged = -slopes / 2 > tolerance * losses
        if (
            not (unconverged & (step_sizes > _MIN_STEP_SIZE)).any()
            or iteration == max_iterations
        ):
            break
        trial_weights = weights + (step_sizes * unconverged)[:, None] * directions
        trial_results = _evaluate_objective(
            blocks, loss_fn, trial_weights, l2_penalty, basis
        )
        accepted = unconverged & (
            trial_results[0] <= losses + _SUFFICIENT_DECREASE * step_sizes * slopes
        )
        for current, updated in zip(
            (weights, losses, gradients, hessians),
            (trial_weights, *trial_results),
            strict=True,
        ):
            current[accepted] = updated[accepted]
        step_sizes = np.where(accepted, np.minimum(4 * step_sizes, 1), step_sizes / 4)
    return Solution(weights, float(losses.sum()), iteration, not unconverged.any())
