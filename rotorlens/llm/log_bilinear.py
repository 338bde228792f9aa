"""A log-bilinear language model, trained by noise-contrastive estimation (Mnih and Teh 2012).

Context embeddings are multiplied by position-specific matrices and summed into a predicted embedding.
A token's score is its log prior plus the dot product of its embedding with that prediction.
Training only discriminates observed tokens from noise sampled from the prior. Scoring normalizes exactly
with a class-factored softmax: first over token classes, then within the class (Baltescu and Blunsom 2015).
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import count

import numpy as np

from rotorlens.llm.ragged import concat_ranges

CLASS_SIZE = 64
_CONTEXT_SIZE = 3
# The last component of a prediction is always 1, so the last component of a target embedding acts as its bias.
_EMBEDDING_DIM = 16
_NOISE_SAMPLES = 16
_LEARNING_RATE = 0.2
_SCORING_BATCH_SIZE = 2048


def iter_batch_sizes() -> Iterator[int]:
    """Yield increasing batch sizes: small batches are more sample-efficient, while large ones cost less per token."""
    return (min(size, 8192) for size in count(256, _NOISE_SAMPLES))


def _log_softmax_at(
    embeddings: np.ndarray,
    priors: np.ndarray,
    predicted: np.ndarray,
    targets: np.ndarray,
) -> np.ndarray:
    """Return the log-softmax over the candidate embeddings at each prediction's target index."""
    embeddings = embeddings.copy()
    log_probs = np.empty(len(targets))
    embeddings[:, -1] += np.log(priors)
    for start in range(0, len(targets), _SCORING_BATCH_SIZE):
        batch_slice = slice(start, start + _SCORING_BATCH_SIZE)
        logits = embeddings @ predicted[batch_slice].T
        logits -= logits.max(axis=0)
        log_probs[batch_slice] = logits[
            targets[batch_slice], np.arange(logits.shape[1])
        ]
        log_probs[batch_slice] -= np.log(np.exp(logits, out=logits).sum(axis=0))
    return log_probs


@dataclass(frozen=True)
class LogBilinear:
    """Log-bilinear model over token IDs 0 to `len(priors) - 1`, grouped into classes of `CLASS_SIZE` consecutive IDs.

    `weights` stacks the position matrices, followed by the class, target, context and start-of-text
    embeddings. `energy` is the AdaGrad accumulator: each row's sum of squared gradients.
    """

    priors: np.ndarray
    weights: np.ndarray
    energy: np.ndarray

    @classmethod
    def untrained(cls, priors: np.ndarray, seed: int) -> "LogBilinear":
        """Initialize a model that predicts the priors regardless of context."""
        rng = np.random.default_rng(seed)
        n_targets = -(-len(priors) // CLASS_SIZE) + len(priors)
        position_matrices = (
            np.tile(np.eye(_EMBEDDING_DIM), (_CONTEXT_SIZE, 1)) / _CONTEXT_SIZE
        )
        weights = np.vstack(
            [
                position_matrices,
                np.zeros((n_targets, _EMBEDDING_DIM)),
                rng.normal(0, 0.1, (len(priors) + 1, _EMBEDDING_DIM)),
            ]
        )
        return cls(
            priors, weights.astype(np.float32), np.ones(len(weights), np.float32)
        )

    @property
    def state(self) -> np.ndarray:
        """The weights and optimizer state as a single matrix, suitable for model averaging."""
        return np.column_stack([self.weights, self.energy])

    def with_state(self, state: np.ndarray) -> "LogBilinear":
        """Return a copy of the model with the given `state`."""
        return replace(
            self,
            weights=state[:, :-1].astype(np.float32),
            energy=state[:, -1].astype(np.float32),
        )

    @property
    def _first_rows(self) -> tuple[int, int, int]:
        context_offset = len(self.weights) - len(self.priors) - 1
        return (
            _CONTEXT_SIZE * _EMBEDDING_DIM,
            context_offset - len(self.priors),
            context_offset,
        )

    def contexts(self, token_ids: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the preceding context window for each token in concatenated texts of the given lengths."""
        positions = concat_ranges(0, lengths)
        start_token_id = len(self.priors)
        return np.column_stack(
            [
                np.where(positions > lag, np.roll(token_ids, lag + 1), start_token_id)
                for lag in range(_CONTEXT_SIZE)
            ]
        )

    def _predict(self, contexts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        class_offset, _, context_offset = self._first_rows
        inputs = self.weights.take(context_offset + contexts, axis=0).reshape(
            len(contexts), -1
        )
        predicted = inputs @ self.weights[:class_offset]
        predicted[:, -1] = 1
        return inputs, predicted

    def log_probabilities(
        self, contexts: np.ndarray, token_ids: np.ndarray
    ) -> np.ndarray:
        """Return the natural log of each token's normalized probability given its context."""
        class_offset, token_offset, context_offset = self._first_rows
        class_embeddings = self.weights[class_offset:token_offset]
        token_embeddings = self.weights[token_offset:context_offset]
        predicted, (class_ids, member_indices) = self._predict(contexts)[1], np.divmod(
            token_ids, CLASS_SIZE
        )
        class_starts = np.arange(0, len(self.priors), CLASS_SIZE)
        log_probs = _log_softmax_at(
            class_embeddings,
            np.add.reduceat(self.priors, class_starts),
            predicted,
            class_ids,
        )
        order = np.argsort(class_ids.astype(np.uint16), kind="stable")
        for start, rows in zip(
            class_starts,
            np.split(order, np.cumsum(np.bincount(class_ids))),
            strict=False,
        ):
            class_slice = slice(start, start + CLASS_SIZE)
            log_probs[rows] += _log_softmax_at(
                token_embeddings[class_slice],
                self.priors[class_slice],
                predicted.take(rows, axis=0),
                member_indices[rows],
            )
        return log_probs

    def gradient(
        self, contexts: np.ndarray, token_ids: np.ndarray, noise_ids: np.ndarray
    ) -> np.ndarray:
        """Compute the log-likelihood gradient for discriminating `token_ids` and their classes from `noise_ids`.

        There is one noise sample per example, and each block of 16 examples shares its 16 samples.
        """
        class_offset, token_offset, context_offset = self._first_rows
        inputs, predicted = self._predict(contexts)
        blocks = predicted.reshape(-1, _NOISE_SAMPLES, _EMBEDDING_DIM)
        grad_weights = np.zeros_like(self.weights)
        grad_predicted = np.zeros_like(predicted)

        def scatter_add(rows: np.ndarray, values: np.ndarray) -> None:
            np.add.at(
                grad_weights.ravel(),
                (
                    rows.reshape(-1, 1) * _EMBEDDING_DIM + np.arange(_EMBEDDING_DIM)
                ).ravel(),
                values.ravel(),
            )

        def compute_nce_posterior(scores: np.ndarray) -> np.ndarray:
            return 0.5 + 0.5 * np.tanh(0.5 * (scores - float(np.log(_NOISE_SAMPLES))))

        for offset, group_size in ((class_offset, CLASS_SIZE), (token_offset, 1)):
            target_rows = offset + token_ids // group_size
            noise_rows = offset + noise_ids // group_size
            target_embeddings = self.weights.take(target_rows, axis=0)
            noise_embeddings = self.weights.take(noise_rows, axis=0).reshape(
                blocks.shape
            )
            grad_target_scores = (
                1
                - compute_nce_posterior(
                    np.einsum("ij,ij->i", predicted, target_embeddings)
                )[:, None]
            )
            grad_noise_scores = -compute_nce_posterior(blocks @ noise_embeddings.mT)
            grad_predicted += grad_target_scores * target_embeddings + (
                grad_noise_scores @ noise_embeddings
            ).reshape(predicted.shape)
            scatter_add(target_rows, grad_target_scores * predicted)
            scatter_add(noise_rows, grad_noise_scores.mT @ blocks)
        grad_predicted[:, -1] = 0
        scatter_add(
            context_offset + contexts, grad_predicted @ self.weights[:class_offset].T
        )
        grad_weights[:class_offset] = inputs.T @ grad_predicted
        return grad_weights

    def train(
        self,
        contexts: np.ndarray,
        token_ids: np.ndarray,
        batch_sizes: Iterator[int],
        rng: np.random.Generator,
    ) -> None:
        """Update the model in place with one AdaGrad epoch over the shuffled examples."""
        order = np.resize(
            rng.permutation(len(token_ids)),
            -(-len(token_ids) // _NOISE_SAMPLES) * _NOISE_SAMPLES,
        )
        noise_ids = rng.permutation(
            np.repeat(
                np.arange(len(self.priors)), rng.multinomial(len(order), self.priors)
            )
        )
        while len(order):
            batch_size = next(batch_sizes)
            gradient = self.gradient(
                contexts.take(order[:batch_size], axis=0),
                token_ids[order[:batch_size]],
                noise_ids[:batch_size],
            )
            self.energy[:] += np.einsum("ij,ij->i", gradient, gradient) / _EMBEDDING_DIM
            self.weights[:] += (
                gradient * (_LEARNING_RATE / np.sqrt(self.energy))[:, None]
            )
            order = order[batch_size:]
            noise_ids = noise_ids[batch_size:]
