"""Linear-chain conditional random fields with two labels, over many sequences at once.

An item has a few features, given as numbers into one table of weights (0 stands
for none). Label 1 scores the sum of its features' weights and label 0 scores 0;
each pair of neighbouring labels has a score too. Sequences are padded to one
length, so forward-backward and Viterbi step over positions and treat all
sequences of a batch in each step.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Chain:
    """weights: by feature; pairs: score of label b after label a; first: of the first label."""

    weights: np.ndarray
    pairs: np.ndarray
    first: np.ndarray

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Of label 1, for items with their feature numbers in the last axis."""
        return self.weights[features].sum(-1)


def forward_backward(
    scores: np.ndarray, sizes: np.ndarray, first: np.ndarray, steps: np.ndarray, step: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Probability of label 1 at each item, and expected counts of label pairs.

    scores: (sequences, items); sizes: items of each sequence; steps: matrices
    of factors from label to label, of which ``step`` chooses one for each item.
    """
    n, longest = scores.shape
    step = np.zeros(scores.shape, np.int64) if step is None else step
    emit = np.stack([1 / (1 + np.exp(np.clip(scores, -500, 500))), 1 / (1 + np.exp(-np.clip(scores, -500, 500)))], -1)
    ahead = np.empty((n, longest, 2))
    ahead[:, 0] = np.exp(first - first.max()) * emit[:, 0]
    ahead[:, 0] /= ahead[:, 0].sum(-1, keepdims=True)
    for t in range(1, longest):
        now = np.einsum("na,nab->nb", ahead[:, t - 1], steps[step[:, t]]) * emit[:, t]
        ahead[:, t] = now / now.sum(-1, keepdims=True)
    behind = np.ones((n, 2))
    ones = np.zeros((n, longest))
    pairs = np.zeros((2, 2))
    for t in range(longest - 1, -1, -1):
        both = ahead[:, t] * behind
        ones[:, t] = both[:, 1] / both.sum(-1)
        if t:
            after = steps[step[:, t]] * (emit[:, t] * behind)[:, None, :]
            joint = ahead[:, t - 1][:, :, None] * after
            live = t < sizes
            pairs += (joint / joint.sum((1, 2), keepdims=True))[live].sum(0)
            now = after.sum(-1)
            behind = np.where(live[:, None], now / now.sum(-1, keepdims=True), 1.0)
    return ones, pairs


def viterbi(chain: Chain, scores: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The most probable labels of each sequence, false beyond its end."""
    n, longest = scores.shape
    best = chain.first + np.stack([np.zeros(n), scores[:, 0]], -1)
    back = np.zeros((n, longest, 2), np.int64)
    for t in range(1, longest):
        ways = best[:, :, None] + chain.pairs
        back[:, t] = ways.argmax(1)
        now = ways.max(1) + np.stack([np.zeros(n), scores[:, t]], -1)
        live = (t < sizes)[:, None]
        back[:, t] = np.where(live, back[:, t], [0, 1])
        best = np.where(live, now, best)
    labels = np.zeros((n, longest), np.int64)
    labels[:, -1] = best.argmax(-1)
    for t in range(longest - 1, 0, -1):
        labels[:, t - 1] = back[np.arange(n), t, labels[:, t]]
    return (labels == 1) & (np.arange(longest) < sizes[:, None])


def fit(
    features: np.ndarray, labels: np.ndarray, sizes: np.ndarray, n_features: int, penalty: float = 1e-4, rounds: int = 150,
    items: np.ndarray | None = None,
) -> Chain:
    """Most likely weights for labelled sequences, with a penalty on their squares.

    features: (sequences, items, features of an item); labels: (sequences, items).
    Where items differ much in how many features they have, ``features`` is one
    list and ``items`` has for each the place in ``labels`` of the item it is of.
    """
    weights, pairs, first = np.zeros(n_features), np.zeros((2, 2)), np.zeros(2)
    live = np.arange(labels.shape[1]) < sizes[:, None]
    truth = labels * live
    seen_pairs = np.zeros((2, 2))
    both = live[:, 1:]
    np.add.at(seen_pairs, (labels[:, :-1][both], labels[:, 1:][both]), 1)
    seen_first = np.bincount(labels[:, 0], minlength=2)
    total = live.sum()
    moving = [[np.zeros_like(x), np.zeros_like(x)] for x in (weights, pairs, first)]
    for k in range(1, rounds + 1):
        scores = weights[features].sum(-1) if items is None else np.bincount(items, weights[features], labels.size).reshape(labels.shape)
        ones, expected = forward_backward(scores, sizes, first, np.exp(pairs)[None])
        gap = (truth - ones * live).ravel()
        gap = np.repeat(gap, features.shape[2]) if items is None else gap[items]
        slopes = [
            np.bincount(features.ravel(), gap, n_features) / total - penalty * weights,
            (seen_pairs - expected) / total - penalty * pairs,
            (seen_first - np.array([(1 - ones[:, 0]).sum(), ones[:, 0].sum()])) / total - penalty * first,
        ]
        for x, slope, (mean, square) in zip((weights, pairs, first), slopes, moving, strict=True):
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope**2 - square)
            x += 0.1 * (mean / (1 - 0.9**k)) / (np.sqrt(square / (1 - 0.99**k)) + 1e-8)
        weights[0] = 0
    return Chain(weights, pairs, first)
