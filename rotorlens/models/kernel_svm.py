"""Support vector classifier with a Gaussian (RBF) kernel that scales linearly with the row count.

An exact solver compares every pair of rows. Here the kernel is approximated with a fixed
number of landmark rows (Nystroem method; Williams and Seeger, 2001). One linear SVM per class
is trained on all rows' similarities to the landmarks, in the primal with a smoothed hinge loss
(Chapelle, 2007). A softmax over the decision values gives probabilities, as in Platt
scaling. Similarities are recomputed in each pass because they are much larger than the input;
the decision values are small, so they are cached for all passes of the softmax fit.
"""

from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from rotorlens.functions.arrays import map_to_array, iter_chunk_slices
from rotorlens.models.logistic import (
    fit_softmax,
    softmax_probabilities,
    add_intercept_column,
)
from rotorlens.models.newton import minimize
from rotorlens.models.training_set import TrainingSet, derived_blocks
from rotorlens.sources.storage import read_document, require_path, write_document

# Penalty for margin violations.
C = 10.0
N_LANDMARKS = 256

_MAX_ITERATIONS = 200
_TOLERANCE = 1e-3
# Similarities below exp(_MIN_EXPONENT) are negligible, but their products would underflow, which is very slow.
_MIN_EXPONENT = -200
_SUBSET_BATCH_SIZE = 4
_WEIGHTS_FILE = "svm_weights.json"


def _iter_similarity_chunks(
    x: np.ndarray, landmarks: np.ndarray, gamma: float
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield cache-sized row slices, each with its similarities to all landmarks plus an intercept column."""
    # A single product of these two matrices gives all squared distances, scaled by -gamma.
    augmented_x = add_intercept_column(np.column_stack([x, np.square(x).sum(axis=1)]))
    factors = -gamma * np.vstack(
        [-2 * landmarks.T, np.ones(len(landmarks)), np.square(landmarks).sum(axis=1)]
    )
    factors = np.pad(factors, ((0, 0), (0, 1)))
    for chunk in iter_chunk_slices(len(x), len(landmarks)):
        similarities = augmented_x[chunk] @ factors
        np.exp(similarities.clip(_MIN_EXPONENT, 0, out=similarities), out=similarities)
        similarities[:, -1] = 1
        yield chunk, similarities


def _whitening_matrix(landmarks: np.ndarray, gamma: float) -> np.ndarray:
    """Return the matrix mapping similarities and intercept to features whose dot product approximates the kernel."""
    gram_matrix = np.vstack(
        [
            similarities[:, :-1]
            for _, similarities in _iter_similarity_chunks(landmarks, landmarks, gamma)
        ]
    )
    eigenvalues, eigenvectors = np.linalg.eigh(gram_matrix)
    is_significant = eigenvalues > 1e-8 * eigenvalues[-1]
    whitening = np.pad(
        eigenvectors[:, is_significant] / np.sqrt(eigenvalues[is_significant]), (0, 1)
    )
    whitening[-1, -1] = 1
    return whitening


def _outer_product_sums(rows: np.ndarray, subset_masks: np.ndarray) -> np.ndarray:
    """Compute `rows[mask].T @ rows[mask]` for each mask, reusing the products of rows that subsets share."""
    sums = np.zeros((len(subset_masks), rows.shape[1], rows.shape[1]))
    for start in range(0, len(subset_masks), _SUBSET_BATCH_SIZE):
        masks = subset_masks[start : start + _SUBSET_BATCH_SIZE]
        patterns = np.packbits(masks, axis=0)[0]
        for pattern in np.unique(patterns[patterns > 0]):
            row_indices = np.flatnonzero(patterns == pattern)
            selected_rows = rows[row_indices]
            sums[start + np.flatnonzero(masks[:, row_indices[0]])] += (
                selected_rows.T @ selected_rows
            )
    return sums


def _fit_one_vs_rest(
    blocks: DataFrame, present: Sequence[int], landmarks: np.ndarray, gamma: float
) -> np.ndarray:
    """Fit a one-vs-rest SVM per present class. Each result row holds the landmark coefficients, then the intercept."""

    def smooth_hinge(
        machines: np.ndarray, x: np.ndarray, target: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        signs = np.where(target == np.array(present)[:, None], 1.0, -1.0)
        losses = np.zeros(len(present))
        gradients = np.zeros_like(machines)
        quadratic_masks = []
        quadratic_rows = []
        for chunk, inputs in _iter_similarity_chunks(x, landmarks, gamma):
            margin_violations = 1 - signs[:, chunk] * (machines @ inputs.T)
            slopes = np.clip(margin_violations, 0, 1)
            losses += (slopes * (margin_violations - slopes / 2)).sum(axis=1)
            gradients -= (signs[:, chunk] * slopes) @ inputs
            is_quadratic = (margin_violations > 0) & (margin_violations <= 1)
            affects_hessian = is_quadratic.any(axis=0)
            quadratic_masks.append(is_quadratic[:, affects_hessian])
            quadratic_rows.append(inputs[affects_hessian])
        return (
            losses,
            gradients,
            _outer_product_sums(np.vstack(quadratic_rows), np.hstack(quadratic_masks)),
        )

    whitening = _whitening_matrix(landmarks, gamma)
    l2_penalty = np.append(np.full(whitening.shape[1] - 1, 1 / C), 0)
    initial_weights = np.zeros((len(present), len(l2_penalty)))
    return (
        minimize(
            blocks,
            smooth_hinge,
            initial_weights,
            l2_penalty,
            _MAX_ITERATIONS,
            _TOLERANCE,
            whitening,
        ).weights
        @ whitening.T
    )


def _decisions(
    x: np.ndarray, landmarks: np.ndarray, gamma: float, machines: np.ndarray
) -> np.ndarray:
    return np.vstack(
        [
            inputs @ machines.T
            for _, inputs in _iter_similarity_chunks(x, landmarks, gamma)
        ]
    )


@dataclass(frozen=True)
class KernelSvm:
    """A fitted kernel SVM. The SVM weights (`machines`) and `calibration` weights have one row per `present` class."""

    present: np.ndarray
    gamma: float
    landmarks: np.ndarray
    machines: np.ndarray
    calibration: np.ndarray

    @classmethod
    def fit(
        cls, training_set: TrainingSet, n_landmarks: int = N_LANDMARKS
    ) -> "KernelSvm":
        """Fit on all rows. The landmarks are the rows with the smallest `draw` values, a seeded random sample."""
        variance = (
            training_set.table.selectExpr("explode(x) AS value")
            .selectExpr("var_pop(value)")
            .first()[0]
        )
        gamma = 1 / (training_set.n_features * variance) if variance else 1.0
        landmarks = np.array(
            [row.x for row in training_set.table.orderBy("draw").take(n_landmarks)]
        )
        present = training_set.present
        with training_set.blocks() as blocks:
            machines = _fit_one_vs_rest(blocks, present, landmarks, gamma)
            with derived_blocks(
                blocks, lambda x: _decisions(x, landmarks, gamma, machines)
            ) as decision_blocks:
                calibration = fit_softmax(decision_blocks, present, len(present))
        return cls(np.array(present), gamma, landmarks, machines, calibration.weights)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "KernelSvm":
        params = read_document(
            spark,
            require_path(
                spark, f"{folder}/{_WEIGHTS_FILE}", "the support vector weights"
            ),
        )
        return cls(**{name: np.array(value) for name, value in params.items()})

    def save(self, spark: SparkSession, folder: str) -> None:
        params = {
            name: np.asarray(value).tolist() for name, value in asdict(self).items()
        }
        write_document(spark, f"{folder}/{_WEIGHTS_FILE}", params)

    def with_shares(self, rows: DataFrame, n_classes: int) -> DataFrame:
        present, gamma, landmarks, machines, calibration = asdict(self).values()

        def svm_probabilities(x: np.ndarray) -> np.ndarray:
            return softmax_probabilities(
                _decisions(x, landmarks, gamma, machines),
                calibration,
                present,
                n_classes,
            )

        return rows.withColumn("_shares", map_to_array(svm_probabilities, "_scaled"))
