"""Training and Viterbi decoding for a binary linear-chain conditional random field (CRF)."""

from dataclasses import dataclass

import numpy as np


def _compute_marginals(
    scores: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run forward-backward on equal-length sequences, returning label 1 marginals and expected transition counts."""
    emissions = np.stack([np.zeros_like(scores), scores], axis=-1)
    forward = emissions.copy()
    backward = np.zeros_like(emissions)
    for step in range(1, scores.shape[1]):
        forward[:, step] += np.logaddexp.reduce(
            forward[:, step - 1, :, None] + transitions, axis=1
        )
        next_scores = emissions[:, -step] + backward[:, -step]
        backward[:, -step - 1] = np.logaddexp.reduce(
            transitions + next_scores[:, None, :], axis=2
        )
    forward -= np.logaddexp.reduce(forward[:, -1], axis=1)[:, None, None]
    pair_log_probs = (
        forward[:, :-1, :, None] + transitions + (emissions + backward)[:, 1:, None, :]
    )
    return np.exp(forward + backward)[..., 1], np.exp(pair_log_probs).sum(axis=(0, 1))


@dataclass(frozen=True)
class Crf:
    """A CRF with emission score ``features @ weights`` for label 1, and ``transitions[a, b]`` from label a to b."""

    weights: np.ndarray
    transitions: np.ndarray

    def decode(self, features: np.ndarray) -> np.ndarray:
        """Return the highest-scoring label sequence using the Viterbi algorithm. Ties resolve to label 1."""
        (trans_00, trans_01), (trans_10, trans_11) = self.transitions.tolist()
        scores = (features @ self.weights).tolist()
        if not scores:
            return np.zeros(0, bool)
        best_0, best_1, backpointers = 0.0, scores[0], []
        for score in scores[1:]:
            to_0 = (best_0 + trans_00, best_1 + trans_10)
            to_1 = (best_0 + trans_01, best_1 + trans_11)
            backpointers.append((to_0[1] >= to_0[0], to_1[1] >= to_1[0]))
            best_0, best_1 = max(to_0), max(to_1) + score
        labels = [best_1 >= best_0]
        for prev_labels in reversed(backpointers):
            labels.append(prev_labels[labels[-1]])
        return np.array(labels[::-1])

    def refit(
        self,
        features: np.ndarray,
        labels: np.ndarray,
        l2_penalty: float = 2.0,
        iterations: int = 200,
    ) -> "Crf":
        """Fit a new model to equal-length labelled sequences by MAP estimation, with a Gaussian prior around this one.

        Uses resilient backpropagation (Rprop), which needs no learning rate. Parameters for which the training data
        provides no evidence keep their current values.
        """
        prior = np.concatenate([self.weights, self.transitions.ravel()])
        observed_transitions = np.bincount(
            (2 * labels[:, :-1] + labels[:, 1:]).ravel(), minlength=4
        )
        params = prior.copy()
        step_sizes = np.full(len(prior), 0.1)
        prev_direction = np.zeros(len(prior))
        for _ in range(iterations):
            marginals, expected_transitions = _compute_marginals(
                features @ params[:-4], params[-4:].reshape(2, 2)
            )
            gradients = (
                np.tensordot(labels - marginals, features),
                observed_transitions - expected_transitions.ravel(),
            )
            direction = np.sign(
                np.concatenate(gradients) - l2_penalty * (params - prior)
            )
            sign_product = direction * prev_direction
            step_sizes = np.minimum(
                step_sizes
                * np.select([sign_product > 0, sign_product < 0], [1.2, 0.5], 1),
                1,
            )
            prev_direction = np.where(sign_product < 0, 0, direction)
            params += step_sizes * prev_direction
        return Crf(params[:-4], params[-4:].reshape(2, 2))
