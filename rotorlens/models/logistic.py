"""Multinomial logistic regression, the baseline for the other classifiers."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from rotorlens.functions.arrays import map_to_array
from rotorlens.models.newton import Solution, minimize
from rotorlens.models.training_set import TrainingSet
from rotorlens.sources.storage import read_document, require_path, write_document

# Inverse L2 regularisation strength and the solver's iteration limit.
C = 1.0
MAX_ITERATIONS = 1000

_TOLERANCE = 1e-8
_WEIGHTS_FILE = "logistic_weights.json"


def add_intercept_column(matrix: np.ndarray) -> np.ndarray:
    """Append a column of ones for the intercept."""
    return np.column_stack([matrix, np.ones(len(matrix))])


def _log_softmax(logits: np.ndarray) -> np.ndarray:
    shifted = logits - logits.max(axis=1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=1, keepdims=True))


def softmax_probabilities(
    inputs: np.ndarray,
    weights: np.ndarray,
    present_classes: Sequence[int],
    n_classes: int,
) -> np.ndarray:
    """Return the probabilities of all classes, with zero for classes absent from the training data."""
    probabilities = np.zeros((len(inputs), n_classes))
    probabilities[:, present_classes] = np.exp(
        _log_softmax(add_intercept_column(inputs) @ weights.T)
    )
    return probabilities


def fit_softmax(
    blocks: DataFrame, present_classes: Sequence[int], n_inputs: int
) -> Solution:
    """Fit a softmax regression with one row of weights per present class, intercept last."""
    n_classes = len(present_classes)
    n_coefficients = n_inputs + 1

    def cross_entropy(
        weights: np.ndarray, x: np.ndarray, target: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        inputs = add_intercept_column(x)
        one_hot = target[:, None] == np.array(present_classes)
        log_probabilities = _log_softmax(
            inputs @ weights.reshape(n_classes, n_coefficients).T
        )
        probabilities = np.exp(log_probabilities)
        weighted = (probabilities[:, :, None] * inputs[:, None, :]).reshape(len(x), -1)
        block_diagonal = np.tile(weighted.T @ inputs, n_classes) * np.kron(
            np.eye(n_classes), np.ones((n_coefficients, n_coefficients))
        )
        return (
            -log_probabilities[one_hot].sum(),
            (probabilities - one_hot).T @ inputs,
            block_diagonal - weighted.T @ weighted,
        )

    l2_penalty = np.tile(np.append(np.full(n_inputs, 1 / C), 0), n_classes)
    solution = minimize(
        blocks,
        cross_entropy,
        np.zeros((1, len(l2_penalty))),
        l2_penalty,
        MAX_ITERATIONS,
        _TOLERANCE,
    )
    weights = solution.weights.reshape(n_classes, n_coefficients)
    weights[:, -1] -= weights[:, -1].mean()
    return solution._replace(weights=weights)


@dataclass(frozen=True)
class Logistic:
    """A fitted logistic regression: one row of weights per class seen in training, plus solver diagnostics."""

    present: Sequence[int]
    solution: Solution

    @classmethod
    def fit(cls, training_set: TrainingSet) -> "Logistic":
        """Minimise the summed cross-entropy plus an L2 penalty on the weights. Intercepts are not regularised."""
        with training_set.blocks() as blocks:
            return cls(
                training_set.present,
                fit_softmax(blocks, training_set.present, training_set.n_features),
            )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Logistic":
        params = read_document(
            spark,
            require_path(spark, f"{folder}/{_WEIGHTS_FILE}", "the logistic weights"),
        )
        return cls(
            params.pop("present"), Solution(np.array(params.pop("weights")), **params)
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        solution = self.solution._replace(weights=self.solution.weights.tolist())
        write_document(
            spark,
            f"{folder}/{_WEIGHTS_FILE}",
            {"present": list(self.present), **solution._asdict()},
        )

    def with_shares(self, rows: DataFrame, n_classes: int) -> DataFrame:
        weights = self.solution.weights
        present_classes = self.present

        def logistic_probabilities(x: np.ndarray) -> np.ndarray:
            return softmax_probabilities(x, weights, present_classes, n_classes)

        return rows.withColumn(
            "_shares", map_to_array(logistic_probabilities, "_scaled")
        )
