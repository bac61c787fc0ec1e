"""A linear-chain conditional random field with two labels (Lafferty, McCallum and Pereira, 2001)."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from ballpark.llm.arrays import lengths_to_offsets, offsets_to_row_indices

Features = Sequence[str]


@dataclass(frozen=True)
class LinearChainCRF:
    """A binary sequence labelling model.

    The score of a label sequence is the sum of the feature ``weights`` of all items labelled true, plus
    ``transitions[label][next label]`` for each adjacent pair. Chains are implicitly padded with a false item at
    both ends.
    """

    weights: dict[str, float]
    transitions: list[list[float]]

    def decode(self, chain: Sequence[Features]) -> list[bool]:
        """Return the highest-scoring label sequence using the Viterbi algorithm. Ties resolve to false."""
        (false_to_false, false_to_true), (true_to_false, true_to_true) = (
            self.transitions
        )
        best_false = 0.0
        best_true = -np.inf
        backpointers = []
        for features in chain:
            emission_score = sum(self.weights.get(feature, 0.0) for feature in features)
            path_scores = (best_false + false_to_false, best_true + true_to_false), (
                best_false + false_to_true,
                best_true + true_to_true,
            )
            backpointers.append(
                [from_true > from_false for from_false, from_true in path_scores]
            )
            best_false = max(path_scores[0])
            best_true = max(path_scores[1]) + emission_score
        labels = [best_true + true_to_false > best_false + false_to_false]
        for backpointer in reversed(backpointers):
            labels.append(backpointer[labels[-1]])
        return labels[-2::-1] if backpointers else []

    @classmethod
    def fit(
        cls,
        chains: Sequence[Sequence[tuple[Features, bool]]],
        l2_penalty: float = 0.02,
        num_steps: int = 200,
    ) -> LinearChainCRF:
        """Fit a model with Adam, maximizing the log-likelihood minus ``l2_penalty`` times half the squared weights.

        Features that occur in only one chain are dropped because they cannot generalize.
        """
        chain_counts = Counter(
            name
            for chain in chains
            for name in {name for features, _ in chain for name in features}
        )
        vocabulary = {
            name: index
            for index, name in enumerate(
                sorted(name for name in chain_counts if chain_counts[name] > 1)
            )
        }
        items = [
            [vocabulary[name] for name in features if name in vocabulary]
            for chain in chains
            for features, _ in chain
        ]
        feature_indices = np.array([index for item in items for index in item], np.intp)
        item_indices = offsets_to_row_indices(
            lengths_to_offsets([len(item) for item in items])
        )
        labels = np.array([label for chain in chains for _, label in chain], np.intp)
        offsets = lengths_to_offsets([len(chain) for chain in chains if chain])
        padded_labels = np.insert(labels, offsets, 0)
        observed_transitions = np.bincount(
            2 * padded_labels[:-1] + padded_labels[1:], minlength=4
        )

        weights, first_moment, second_moment = np.zeros((3, len(vocabulary) + 4))
        for step in range(1, num_steps + 1):
            scores = np.bincount(item_indices, weights[feature_indices], len(items))
            marginals, expected_transitions = compute_marginals(
                scores, weights[-4:].reshape(2, 2), offsets
            )
            feature_gradient = np.bincount(
                feature_indices, (marginals - labels)[item_indices], len(vocabulary)
            )
            gradient = (
                np.concatenate(
                    [
                        feature_gradient,
                        expected_transitions.reshape(-1) - observed_transitions,
                    ]
                )
                + l2_penalty * weights
            )
            first_moment = 0.9 * first_moment + 0.1 * gradient
            second_moment = 0.9 * second_moment + 0.1 * gradient**2
            weights = weights - 0.4 * (1 - step / num_steps) * first_moment / (
                np.sqrt(second_moment) + 1e-9
            )
        return cls(
            dict(zip(vocabulary, weights.tolist())), weights[-4:].reshape(2, 2).tolist()
        )


def compute_marginals(
    scores: np.ndarray, transitions: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's marginal probability of being true, and the expected count of each transition.

    Uses the forward-backward algorithm, vectorized across chains. All chains must be non-empty.
    """
    potentials = np.exp(transitions)
    lengths = np.diff(offsets)
    emissions = np.exp(
        np.column_stack([np.zeros_like(scores), scores])
        - np.maximum(scores, 0)[:, None]
    )
    forward = np.tile(potentials[0], (len(scores), 1)) * emissions
    backward = np.tile(potentials[:, 0], (len(scores), 1))
    for position in range(1, lengths.max(initial=0)):
        forward_idx = offsets[:-1][lengths > position] + position
        backward_idx = offsets[1:][lengths > position] - 1 - position
        forward[forward_idx] = (
            _normalize_rows(forward[forward_idx - 1])
            @ potentials
            * emissions[forward_idx]
        )
        backward[backward_idx] = (
            _normalize_rows(backward[backward_idx + 1] * emissions[backward_idx + 1])
            @ potentials.T
        )

    marginals = _normalize_rows(forward * backward)
    non_initial_idx = np.delete(np.arange(len(scores)), offsets[:-1])
    pair_scores = (
        forward[non_initial_idx - 1, :, None]
        * potentials
        * (emissions * backward)[non_initial_idx, None, :]
    )
    expected_transitions = (
        _normalize_rows(pair_scores.reshape(-1, 4)).sum(axis=0).reshape(2, 2)
    )
    expected_transitions[0] += marginals[offsets[:-1]].sum(axis=0)
    expected_transitions[:, 0] += marginals[offsets[1:] - 1].sum(axis=0)
    return marginals[:, 1], expected_transitions


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / matrix.sum(axis=1, keepdims=True)
