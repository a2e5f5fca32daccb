"""A linear-chain conditional random field (CRF) with batched training and decoding.

Tokens from all sequences are concatenated. Each has a few attributes, encoded as row indices into the weights, with 0
for an unknown value. A label's score depends on the attributes of its token and neighbours, and on the previous label.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from clicktrail.errors import ConvergenceError
from clicktrail.llm import arrays

UNKNOWN, OUTSIDE_SEQUENCE = 0, 1

_CHECKPOINT_INTERVAL = 8
_LBFGS_HISTORY_SIZE = 10


class _PackedSequences:
    """Tokens in time-major order, with sequences sorted by descending length.

    The sequences active at each time step are a prefix of those at the previous step, so no padding is needed.
    """

    def __init__(self, offsets: np.ndarray):
        lengths = np.diff(offsets)
        longest_first = np.argsort(-lengths, kind="stable")
        batch_sizes = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
        step_offsets = arrays.sizes_to_offsets(batch_sizes)
        self.tokens = offsets[longest_first][
            arrays.ranges(0, batch_sizes)
        ] + arrays.rows_of(step_offsets)
        starts = step_offsets.tolist()
        sizes = batch_sizes.tolist()
        self.first = slice(0, sizes[0] if sizes else 0)
        self.moves = [
            (slice(prev_start, prev_start + size), slice(start, start + size))
            for prev_start, start, size in zip(starts, starts[1:], sizes[1:])
        ]


@dataclass(frozen=True)
class LinearChainCrf:
    """CRF parameters. `weights[t, value, label]` belongs to `templates[t]`, an (attribute, relative position) pair."""

    templates: tuple[tuple[int, int], ...]
    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        attributes: np.ndarray,
        offsets: np.ndarray,
        labels: np.ndarray,
        templates: tuple[tuple[int, int], ...],
        l2_penalty: float = 0.1,
        tolerance: float = 1e-4,
    ) -> LinearChainCrf:
        """Maximise the L2-regularised conditional likelihood until the relative gradient norm reaches `tolerance`."""
        n_values = attributes.max(initial=OUTSIDE_SEQUENCE) + 1
        n_labels = labels.max(initial=0) + 1
        n_weights = len(templates) * n_values * n_labels

        def build_model(params: np.ndarray) -> LinearChainCrf:
            weights, transitions = np.split(params, [n_weights])
            return cls(
                templates,
                weights.reshape(-1, n_values, n_labels),
                transitions.reshape(n_labels, n_labels),
            )

        initial_params = np.zeros(n_weights + n_labels**2)
        packed = _PackedSequences(offsets)
        features = build_model(initial_params)._features(
            attributes, offsets, packed.tokens
        )
        weight_ids = [
            (values[:, None] * np.intp(n_labels) + np.arange(n_labels)).ravel()
            for values in features
        ]

        def count_features(
            marginals: np.ndarray, transition_counts: np.ndarray
        ) -> np.ndarray:
            """Return the count for each weight and transition. Unknown values have no weight, so they count as 0."""
            counts = np.array(
                [
                    np.bincount(ids, marginals.ravel(), n_values * n_labels)
                    for ids in weight_ids
                ],
                float,
            )
            counts[:, :n_labels] = 0
            return np.append(counts, transition_counts)

        one_hot = np.eye(n_labels)[labels[packed.tokens]]
        zero_counts = np.zeros((n_labels, n_labels))
        observed = count_features(
            one_hot,
            sum(
                (one_hot[prev].T @ one_hot[curr] for prev, curr in packed.moves),
                zero_counts,
            ),
        )

        def loss_and_grad(params: np.ndarray) -> tuple[float, np.ndarray]:
            log_partition, *expected = build_model(params)._expectations(
                features, packed
            )
            return (
                log_partition + (l2_penalty * params / 2 - observed) @ params,
                count_features(*expected) - observed + l2_penalty * params,
            )

        return build_model(
            _minimize_lbfgs(
                loss_and_grad, initial_params, 1 / (1 + np.sqrt(observed)), tolerance
            ).astype(np.float32)
        )

    def decode(
        self, attributes: np.ndarray, offsets: np.ndarray, label_zero_bias: float = 0.0
    ) -> np.ndarray:
        """Return each token's label on the Viterbi path of its sequence. Ties resolve to the lower label.

        `label_zero_bias` is added to the score of label 0 at every token.
        """
        scores = np.ascontiguousarray(
            self._scores(self._features(attributes, offsets, slice(None))).T
        )
        scores[0] += label_zero_bias
        split_points = self._certain_cuts(scores, offsets)
        scores[:, split_points] += self.transitions[0][:, None]
        packed = _PackedSequences(np.union1d(offsets, split_points))
        trellis = scores.take(packed.tokens, axis=1)
        for step, (prev, curr) in enumerate(packed.moves):
            if step % 64 == 63:
                # Renormalise: only score differences matter, and very long sequences would lose them to rounding.
                trellis[:, prev] -= trellis[:, prev].max(axis=0)
            trellis[:, curr] += (
                trellis[:, None, prev] + self.transitions[:, :, None]
            ).max(axis=0)
        path = trellis.argmax(axis=0)
        for prev, curr in reversed(packed.moves):
            path[prev] = (
                trellis[:, prev] + self.transitions.take(path[curr], axis=1)
            ).argmax(axis=0)
        labels = np.empty_like(path)
        labels[packed.tokens] = path
        return labels

    def _certain_cuts(self, scores: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return split points that follow a token where label 0 leads by more than any transitions could offset.

        The best path must take label 0 there, so a long sequence can be decoded as a batch of short segments.
        """
        gain_in = (self.transitions - self.transitions[:, :1]).max(axis=0).clip(0)
        gain_out = (self.transitions - self.transitions[:1]).max(axis=1).clip(0)
        candidates = np.setdiff1d(
            np.arange(_CHECKPOINT_INTERVAL, offsets[-1], _CHECKPOINT_INTERVAL), offsets
        )
        return candidates[
            (scores[:, candidates - 1] + (gain_in + gain_out)[:, None]).argmax(axis=0)
            == 0
        ]

    def _features(
        self, attributes: np.ndarray, offsets: np.ndarray, tokens: np.ndarray | slice
    ) -> list[np.ndarray]:
        """Return each template's feature values at `tokens`."""
        padding = max(abs(distance) for _, distance in self.templates)
        positions = np.arange(offsets[-1]) + padding * (arrays.rows_of(offsets) + 1)
        padded = np.full(
            (len(attributes), offsets[-1] + padding * len(offsets)),
            OUTSIDE_SEQUENCE,
            np.int32,
        )
        padded[:, positions] = attributes
        positions = positions[tokens] - padding
        return [
            padded[attribute, padding + distance :].take(positions)
            for attribute, distance in self.templates
        ]

    def _scores(self, features: list[np.ndarray]) -> np.ndarray:
        scores = self.weights[0].take(features[0], axis=0)
        for weights, values in zip(self.weights[1:], features[1:]):
            scores += weights.take(values, axis=0)
        return scores

    def _expectations(
        self, features: list[np.ndarray], packed: _PackedSequences
    ) -> tuple[float, np.ndarray, np.ndarray]:
        """Run forward-backward and return the log partition, label marginals and expected transition counts."""
        scores = self._scores(features)
        exp_transitions = np.exp(self.transitions)
        max_scores = scores.max(axis=1, keepdims=True)
        emissions = np.exp(scores - max_scores)
        norms = np.ones_like(max_scores)
        forward = emissions.copy()
        backward = np.ones_like(emissions)
        transition_counts = np.zeros_like(exp_transitions)
        norms[packed.first] = forward[packed.first].sum(axis=1, keepdims=True)
        forward[packed.first] /= norms[packed.first]
        for prev, curr in packed.moves:
            forward_message = forward[prev] @ exp_transitions
            norms[curr] = (forward_message * emissions[curr]).sum(axis=1, keepdims=True)
            emissions[curr] /= norms[curr]
            forward[curr] = forward_message * emissions[curr]
        for prev, curr in reversed(packed.moves):
            backward_message = emissions[curr] * backward[curr]
            backward[prev] = backward_message @ exp_transitions.T
            transition_counts += forward[prev].T @ backward_message * exp_transitions
        return (max_scores + np.log(norms)).sum(), forward * backward, transition_counts


def _minimize_lbfgs(
    loss_and_grad: Callable[[np.ndarray], tuple[float, np.ndarray]],
    params: np.ndarray,
    preconditioner: np.ndarray,
    tolerance: float,
) -> np.ndarray:
    """Minimise a strictly convex loss with L-BFGS. `preconditioner` roughly estimates the inverse Hessian diagonal."""
    (loss, grad), history = loss_and_grad(params), deque(maxlen=_LBFGS_HISTORY_SIZE)
    target_norm = tolerance * np.linalg.norm(grad)
    while np.linalg.norm(grad) > target_norm:
        step, alphas = -grad, []
        for param_diff, grad_diff in reversed(history):
            alphas.append(param_diff @ step / (param_diff @ grad_diff))
            step -= alphas[-1] * grad_diff
        param_diff, grad_diff = (
            history[-1] if history else (grad / np.linalg.norm(grad), grad)
        )
        step *= (
            preconditioner
            * (param_diff @ grad_diff)
            / (grad_diff @ (preconditioner * grad_diff))
        )
        for (param_diff, grad_diff), alpha in zip(history, reversed(alphas)):
            step += (alpha - grad_diff @ step / (param_diff @ grad_diff)) * param_diff
        while not (trial := loss_and_grad(params + step))[0] <= loss + 1e-4 * (
            grad @ step
        ):
            step /= 2
        if not step @ (trial[1] - grad) > 0:
            raise ConvergenceError(
                "rounding keeps the tagger's fit from reaching its tolerance"
            )
        history.append((step, trial[1] - grad))
        params, (loss, grad) = params + step, trial
    return params
