"""A binary linear-chain conditional random field (CRF), vectorized over a batch of chains.

With two labels, each message is a scalar (the log-odds of label 1), and the forward, backward and
Viterbi passes share one recurrence. Each time step is vectorized across chains until only the
longest few remain, which are finished sequentially.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import cached_property
from math import exp, log1p

import numpy as np

from footfall.llm.batches import lengths_to_offsets

# For this many chains or fewer, a scalar loop is faster than vectorized steps.
LOCKSTEP_CHAINS = 8

FeatureChunks = Callable[[], Iterable[np.ndarray]]


class Chains:
    """A batch of concatenated chains with the given ``lengths`` and one ``features`` row per item.

    ``features`` is a matrix or a callable that yields chunks of rows. Inference loads one chunk at
    a time, so a chain's full matrix need not fit in memory. Only training needs all rows at once.
    """

    def __init__(
        self, features: np.ndarray | FeatureChunks, lengths: np.ndarray | list[int]
    ):
        self.runs: FeatureChunks = (
            features if callable(features) else lambda: [features]
        )
        self.offsets = lengths_to_offsets(lengths)
        lengths = np.diff(self.offsets)
        longest_first = np.argsort(-lengths)[: np.count_nonzero(lengths)]
        self.firsts = self.offsets[longest_first]
        self.lasts = self.offsets[longest_first + 1] - 1
        # Indices of items that have a predecessor in their chain.
        self.followers = np.delete(np.arange(self.offsets[-1]), self.firsts)
        steps = np.arange(1, lengths[longest_first[LOCKSTEP_CHAINS:]].max(initial=0))
        self._unfinished = np.searchsorted(-lengths[longest_first], -steps).tolist()

    @cached_property
    def features(self) -> np.ndarray:
        """The full feature matrix. Once materialized, it is reused as the only chunk."""
        matrix = np.vstack(list(self.runs()))
        self.runs = lambda: [matrix]
        return matrix

    def messages(
        self,
        log_odds: np.ndarray,
        transitions: np.ndarray,
        combine: np.ufunc,
        backward: bool = False,
    ) -> np.ndarray:
        """Compute the incoming forward (or backward) message for each item, as log-odds.

        ``combine`` is ``logaddexp`` for sum-product or ``maximum`` for max-product.
        """
        (t00, t01), (t10, t11) = (transitions.T if backward else transitions).tolist()
        positions, ends, step = (
            (self.lasts, self.firsts, -1) if backward else (self.firsts, self.lasts, 1)
        )
        incoming = np.zeros(len(log_odds))
        for n_active in self._unfinished:
            positions = positions[:n_active]
            belief = incoming[positions] + log_odds[positions]
            positions = positions + step
            incoming[positions] = combine(t01, t11 + belief) - combine(
                t00, t10 + belief
            )

        combine_pair = _log_add if combine is np.logaddexp else max
        odds_view = log_odds.data
        incoming_view = incoming.data
        for start, end in zip(
            positions[:LOCKSTEP_CHAINS].tolist(), ends[:LOCKSTEP_CHAINS].tolist()
        ):
            for pos in range(start, end, step):
                belief = incoming_view[pos] + odds_view[pos]
                incoming_view[pos + step] = combine_pair(
                    t01, t11 + belief
                ) - combine_pair(t00, t10 + belief)
        return incoming


@dataclass(frozen=True)
class ChainModel:
    """CRF weights for current, previous and next item features (3 rows) and transitions (2 x 2)."""

    weights: np.ndarray
    transitions: np.ndarray

    def odds(self, chains: Chains) -> np.ndarray:
        """Return each item's emission score: the log-odds of label 1 from the features alone."""
        # Unlike matmul, einsum rounds each item's sum the same way regardless of batching.
        chunk_scores = [
            np.einsum("wf,if->wi", self.weights, chunk) for chunk in chains.runs()
        ]
        scores, prev_scores, next_scores = np.hstack(chunk_scores)
        scores[chains.followers] += prev_scores[chains.followers - 1]
        scores[chains.followers - 1] += next_scores[chains.followers]
        return scores

    def marginals(self, chains: Chains) -> np.ndarray:
        """Compute each item's probability of label 1 using the forward-backward algorithm."""
        log_odds = self.odds(chains)
        forward_messages = chains.messages(log_odds, self.transitions, np.logaddexp)
        backward_messages = chains.messages(
            log_odds, self.transitions, np.logaddexp, backward=True
        )
        return _sigmoid(forward_messages + log_odds + backward_messages)

    def viterbi(self, chains: Chains) -> np.ndarray:
        """Decode the most likely label sequence for each chain. Ties resolve to label 0."""
        log_odds = self.odds(chains)
        best_scores = (
            chains.messages(log_odds, self.transitions, np.maximum) + log_odds
        ).tolist()
        thresholds = (self.transitions[0] - self.transitions[1]).tolist()
        labels = [score > 0 for score in best_scores]
        for pos in chains.followers[::-1].tolist():
            labels[pos - 1] = best_scores[pos - 1] > thresholds[labels[pos]]
        return np.array(labels, bool)


def fit(
    chains: Chains, labels: np.ndarray, penalty: float = 1.0, steps: int = 100
) -> ChainModel:
    """Fit a CRF to ``labels`` by maximum likelihood, with the L2 term ``penalty * ||w||^2 / 2``.

    With empty input, all weights are 0 and every marginal is 0.5.
    """
    labels = labels.astype(np.int64)
    transition_counts = np.zeros((2, 2))
    np.add.at(
        transition_counts, (labels[chains.followers - 1], labels[chains.followers]), 1
    )

    def build_model(params: np.ndarray) -> ChainModel:
        return ChainModel(params[4:].reshape(3, -1), params[:4].reshape(2, 2))

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        loss, gradient = _log_loss(
            build_model(params), chains, labels, transition_counts
        )
        return loss + penalty * params @ params / 2, gradient + penalty * params

    return build_model(
        _minimize(objective, np.zeros(4 + 3 * chains.features.shape[1]), steps)
    )


def _log_loss(
    model: ChainModel, chains: Chains, labels: np.ndarray, transition_counts: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return the negative log-likelihood and its gradient (expected minus observed feature counts)."""
    log_odds = model.odds(chains)
    transitions = model.transitions
    successors = chains.followers
    forward = log_odds + chains.messages(log_odds, transitions, np.logaddexp)
    marginals = _sigmoid(
        forward + chains.messages(log_odds, transitions, np.logaddexp, backward=True)
    )
    log_partition = np.logaddexp(
        transitions[0, 0], transitions[1, 0] + forward[successors - 1]
    ).sum()
    log_partition += np.logaddexp(0, forward[chains.lasts]).sum()

    label_probs = np.stack([1 - marginals[successors], marginals[successors]])
    from_one_probs = label_probs * _sigmoid(
        forward[successors - 1] + (transitions[1] - transitions[0])[:, None]
    )
    expected_counts = np.stack([label_probs - from_one_probs, from_one_probs]).sum(
        axis=2
    )
    errors = np.zeros((3, len(labels)))
    errors[0] = marginals - labels
    errors[1, successors - 1], errors[2, successors] = (
        errors[0, successors],
        errors[0, successors - 1],
    )
    gradient = np.append(expected_counts - transition_counts, errors @ chains.features)
    return (
        log_partition - log_odds @ labels - (transitions * transition_counts).sum(),
        gradient,
    )


def _minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    params: np.ndarray,
    steps: int,
) -> np.ndarray:
    """Minimize a strictly convex objective using L-BFGS with backtracking line search."""
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=20)
    loss, gradient = objective(params)
    for _ in range(steps):
        direction = _descent_direction(gradient, history)
        if -gradient @ direction <= 1e-7 * (1 + loss):
            break
        while (trial := objective(params + direction))[
            0
        ] > loss + 1e-4 * gradient @ direction:
            direction = direction / 2
        if direction @ (trial[1] - gradient) <= 0:
            break
        history.append((direction, trial[1] - gradient))
        params, (loss, gradient) = params + direction, trial
    return params


def _descent_direction(
    gradient: np.ndarray, history: deque[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    if not history:
        return -gradient / max(np.linalg.norm(gradient), 1)
    direction, alphas = -gradient, []
    for step, grad_delta in reversed(history):
        alphas.append(step @ direction / (step @ grad_delta))
        direction = direction - alphas[-1] * grad_delta
    step, grad_delta = history[-1]
    direction = direction * (step @ grad_delta) / (grad_delta @ grad_delta)
    for (step, grad_delta), alpha in zip(history, reversed(alphas)):
        direction = (
            direction + (alpha - grad_delta @ direction / (step @ grad_delta)) * step
        )
    return direction


def _log_add(first: float, second: float) -> float:
    """Compute ``np.logaddexp`` for two scalars without NumPy's per-call overhead."""
    if first > second:
        return first + log1p(exp(second - first))
    return second + log1p(exp(first - second))


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2
