"""Labels from several fallible labellers, weighed by how reliable they turn out to be."""

from __future__ import annotations

import numpy as np

ABSTAIN = -1


def estimate(votes: np.ndarray, counts: np.ndarray, hits: np.ndarray | float = 0.5,
             false_alarms: np.ndarray | float = 0.02, positives: float = 0.2,
             trust: float = 10, rounds: int = 200) -> np.ndarray:
    """Probability that each vote pattern stands for a positive.

    ``votes`` has a row per distinct pattern and a column per labeller: 1, 0 or ABSTAIN;
    ``counts`` says how often each pattern was seen.  Expectation-maximization alternates
    between these probabilities and each labeller's rates of hits and false alarms.  The
    given first guesses of the rates weigh as much as ``trust`` seen cases.
    """
    guess = np.stack([np.broadcast_to(r, votes.shape[1]) for r in (false_alarms, hits)])
    guess = guess.clip(1e-4, 1 - 1e-4)
    given, prior = guess, positives
    said, spoke = votes == 1, votes != ABSTAIN
    share = np.zeros(len(votes))
    for _ in range(rounds):
        likely = [np.where(spoke, np.where(said, rate, 1 - rate), 1.0).prod(1) for rate in guess]
        last, share = share, prior * likely[1] / (prior * likely[1] + (1 - prior) * likely[0])
        if np.abs(share - last).max(initial=0) < 1e-9:
            break
        guess = np.stack([(weight @ said + trust * rate) / (weight @ spoke + trust)
                          for weight, rate in zip((counts * (1 - share), counts * share), given)])
        prior = (counts @ share + trust * positives) / (counts.sum() + trust)
    return share


def fit_linear(features: np.ndarray, bounds: np.ndarray, labels: np.ndarray, size: int,
               weights: np.ndarray | None = None, rounds: int = 80, step: float = 0.5,
               decay: float = 1e-6) -> np.ndarray:
    """Weights of a logistic scorer over hashed features below ``size``; the last is the bias.

    Row i has features[bounds[i]:bounds[i + 1]].  ``labels`` may be probabilities.
    """
    w, seen = np.zeros(size + 1), np.full(size + 1, 1e-8)
    owner = np.repeat(np.arange(len(labels)), np.diff(bounds))
    weights = np.ones(len(labels)) if weights is None else weights
    weights = weights / max(weights.sum(), 1e-12)
    for _ in range(rounds):
        error = weights * (1 / (1 + np.exp(-scores(w, features, bounds))) - labels)
        gradient = np.append(np.bincount(features, error[owner], size), error.sum()) + decay * w
        seen += gradient ** 2
        w -= step * gradient / np.sqrt(seen)
    return w


def scores(weights: np.ndarray, features: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of the weights of each row's features, and the bias."""
    sums = np.concatenate(([0.0], np.cumsum(weights[features])))
    return (sums[bounds[1:]] - sums[bounds[:-1]] + weights[-1]).clip(-500, 500)
