"""Tests for the conditional random field against brute-force enumeration of all labellings."""

from __future__ import annotations

from itertools import pairwise, product

import numpy as np
import pytest

from footfall.llm import crf

LENGTHS = [3, 0, 1, 7, 2, 0]


def make_random_case(seed: int) -> tuple[crf.ChainModel, crf.Chains]:
    rng = np.random.default_rng(seed)
    model = crf.ChainModel(rng.normal(size=(3, 4)) / 2, rng.normal(size=(2, 2)) * 2)
    return model, crf.Chains(rng.normal(size=(sum(LENGTHS), 4)), LENGTHS)


def enumerate_labellings(
    model: crf.ChainModel, features: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return all possible labellings of one chain and their probabilities."""
    padded = np.pad(features, ((1, 1), (0, 0)))
    current_weights, prev_weights, next_weights = model.weights
    emissions = (
        features @ current_weights
        + padded[:-2] @ prev_weights
        + padded[2:] @ next_weights
    )
    labellings = np.array(list(product((0, 1), repeat=len(features))), int)
    scores = np.exp(
        [
            emissions @ y + sum(model.transitions[pair] for pair in pairwise(y))
            for y in labellings
        ]
    )
    return labellings, scores / scores.sum()


@pytest.mark.parametrize("seed", range(10))
@pytest.mark.parametrize("one_by_one", [0, 2, len(LENGTHS)])
def test_marginals_and_viterbi_match_brute_force(monkeypatch, seed, one_by_one):
    monkeypatch.setattr(crf, "LOCKSTEP_CHAINS", one_by_one)
    model, chains = make_random_case(seed)
    for start, end in pairwise(chains.offsets):
        labellings, probs = enumerate_labellings(model, chains.features[start:end])
        assert model.marginals(chains)[start:end] == pytest.approx(probs @ labellings)
        assert (model.viterbi(chains)[start:end] == labellings[probs.argmax()]).all()


def test_marginals_are_independent_of_batching_and_chunking():
    model, _ = make_random_case(0)
    features = np.random.default_rng(2).normal(size=(500, 4))
    chunked_chain = crf.Chains(lambda: np.array_split(features, 7), [500])
    batched_chains = crf.Chains(np.tile(features, (20, 1)), [500] * 20)
    assert (
        model.marginals(batched_chains).reshape(20, -1)
        == model.marginals(chunked_chain)
    ).all()


def test_fit_reaches_local_minimum_of_loss():
    _, chains = make_random_case(0)
    rng = np.random.default_rng(1)
    labels = rng.integers(2, size=sum(LENGTHS))

    def compute_loss(model):
        loss = (np.square(model.weights).sum() + np.square(model.transitions).sum()) / 2
        for start, end in pairwise(chains.offsets):
            labellings, probs = enumerate_labellings(model, chains.features[start:end])
            loss -= np.log(probs[(labellings == labels[start:end]).all(axis=1)].sum())
        return loss

    fitted = crf.fit(chains, labels)
    for _ in range(30):
        weights = rng.normal(fitted.weights, 0.01)
        transitions = rng.normal(fitted.transitions, 0.01)
        assert compute_loss(crf.ChainModel(weights, transitions)) > compute_loss(fitted)


def test_empty_training_set_gives_uniform_marginals():
    model = crf.fit(crf.Chains(np.empty((0, 4)), []), np.empty(0))
    assert (model.marginals(make_random_case(0)[1]) == 0.5).all()
