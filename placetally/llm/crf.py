"""A linear-chain conditional random field (Lafferty, McCallum and Pereira, 2001), vectorised across sequences."""

from typing import NamedTuple

import numpy as np

from placetally.llm.arrays import lengths_to_offsets, enumerate_elements

_LEARNING_RATE = 0.1
_L2_PENALTY = 1.0


class Features(NamedTuple):
    """Sparse features of ``size`` observations: ``observation[i]`` has the feature ``feature[i]``."""

    observation: np.ndarray
    feature: np.ndarray
    size: int


class Weights(NamedTuple):
    """Model weights, indexed as ``features[label, feature]`` and ``transitions[label, next label]``."""

    features: np.ndarray
    transitions: np.ndarray

    def scores(self, features: Features) -> np.ndarray:
        """Compute the emission score for each observation (row) and label (column)."""
        label_scores = [
            np.bincount(features.observation, row[features.feature], features.size)
            for row in self.features
        ]
        return np.column_stack(label_scores)


def forward_backward(
    scores: np.ndarray,
    observation_idx: np.ndarray,
    lengths: np.ndarray,
    transitions: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the marginal label probabilities at each position and the expected transition counts.

    ``observation_idx`` holds concatenated sequences of the given ``lengths``, as row indices into ``scores``.
    Sequences are packed in time-major order, longest first, so each time step is a single matrix product.
    """
    longest_first = np.argsort(-lengths, kind="stable")
    batch_sizes = len(lengths) - np.cumsum(np.bincount(lengths, minlength=1))[:-1]
    step_idx, sequence_idx = enumerate_elements(batch_sizes)
    positions = lengths_to_offsets(lengths)[longest_first][sequence_idx] + step_idx
    step_offsets = lengths_to_offsets(batch_sizes).tolist()
    step_slices = [
        (slice(prev_start, prev_start + end - start), slice(start, end))
        for prev_start, start, end in zip(
            step_offsets, step_offsets[1:], step_offsets[2:]
        )
    ]
    emission_potentials = np.exp(scores - scores.max(axis=1, keepdims=True)).take(
        observation_idx[positions], axis=0
    )
    transition_potentials = np.exp(transitions - transitions.max())

    forward = _normalise_rows(emission_potentials)
    for prev, curr in step_slices:
        forward[curr] = _normalise_rows(
            (forward[prev] @ transition_potentials) * emission_potentials[curr]
        )

    backward = np.ones_like(forward)
    expected_transitions = np.zeros_like(transition_potentials)
    for prev, curr in reversed(step_slices):
        weighted_backward = emission_potentials[curr] * backward[curr]
        unscaled_backward = weighted_backward @ transition_potentials.T
        normaliser = _row_sums(forward[prev] * unscaled_backward)
        backward[prev] = unscaled_backward / normaliser
        expected_transitions += (forward[prev] / normaliser).T @ weighted_backward

    marginals = np.empty_like(forward)
    marginals[positions] = forward * backward
    return marginals, expected_transitions * transition_potentials


def fit(
    features: Features,
    observation_idx: np.ndarray,
    labels: np.ndarray,
    lengths: np.ndarray,
    shape: tuple[int, int],
    iterations: int,
) -> Weights:
    """Maximise the L2-regularised log-likelihood of ``labels`` with AdaGrad. ``shape`` is (labels, features)."""
    label_count, feature_count = shape
    active_features, feature_idx = np.unique(features.feature, return_inverse=True)
    features = features._replace(feature=feature_idx)
    non_initial_idx = np.flatnonzero(enumerate_elements(lengths)[1])
    observed_transitions = np.zeros((label_count, label_count))
    np.add.at(
        observed_transitions, (labels[non_initial_idx - 1], labels[non_initial_idx]), 1
    )

    weights = Weights(
        np.zeros((label_count, len(active_features))),
        np.zeros_like(observed_transitions),
    )
    squared_grad_sums = [np.ones_like(param) for param in weights]
    for _ in range(iterations):
        residuals, expected_transitions = forward_backward(
            weights.scores(features), observation_idx, lengths, weights.transitions
        )
        residuals[np.arange(len(labels)), labels] -= 1
        observation_grads = [
            np.bincount(observation_idx, residual, features.size)
            for residual in residuals.T
        ]
        feature_grads = [
            np.bincount(
                feature_idx, label_grad[features.observation], len(active_features)
            )
            for label_grad in observation_grads
        ]
        for param, squared_grad_sum, loss_grad in zip(
            weights,
            squared_grad_sums,
            (np.stack(feature_grads), expected_transitions - observed_transitions),
        ):
            gradient = loss_grad + _L2_PENALTY * param
            squared_grad_sum += gradient**2
            param -= _LEARNING_RATE * gradient / np.sqrt(squared_grad_sum)

    feature_weights = np.zeros((label_count, feature_count), np.float32)
    feature_weights[:, active_features] = weights.features
    return weights._replace(features=feature_weights)


def _row_sums(matrix: np.ndarray) -> np.ndarray:
    """Sum each row. Multiplying by a vector of ones is several times faster than ``sum`` with so few columns."""
    return matrix @ np.ones((matrix.shape[1], 1))


def _normalise_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / _row_sums(matrix)
