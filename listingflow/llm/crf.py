"""A linear-chain conditional random field in numpy, for many sequences at once.

Sequences stand one after the other in flat arrays; ``lengths`` says where they
end.  A recursion step handles the same position of all sequences that are long
enough, so a batch costs as many steps as its longest sequence has items.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np


class Chain(NamedTuple):
    """Weights: features x labels, label x next label, and first label."""

    weights: np.ndarray
    moves: np.ndarray
    first: np.ndarray


def _steps(lengths: np.ndarray) -> Iterator[np.ndarray]:
    """Flat indexes of the first items of all sequences, of the second items, and so on."""
    start = np.cumsum(lengths) - lengths
    order = np.argsort(-lengths, kind="stable")
    falling = -lengths[order]
    start = start[order]
    for t in range(int(lengths.max(initial=0))):
        yield start[: np.searchsorted(falling, -t, "left")] + t


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + np.squeeze(top, axis)


def marginals(chain: Chain, features: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward: label probabilities of every item, and expected moves between labels."""
    emit = features @ chain.weights
    steps = list(_steps(lengths))
    alpha, beta = emit.astype(np.float64), np.zeros(emit.shape)
    for t, at in enumerate(steps):
        alpha[at] += chain.first if t == 0 else _log_sum(alpha[at - 1][:, :, None] + chain.moves, 1)
    moves = np.zeros_like(chain.moves)
    for at in reversed(steps[1:]):
        onward = chain.moves + (emit[at] + beta[at])[:, None, :]
        beta[at - 1] = _log_sum(onward, 2)
        pair = alpha[at - 1][:, :, None] + onward
        moves += np.exp(pair - _log_sum(pair.reshape(len(at), -1), 1)[:, None, None]).sum(axis=0)
    both = alpha + beta
    return np.exp(both - _log_sum(both, 1)[:, None]), moves


def viterbi(chain: Chain, features: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The likeliest labels of every sequence."""
    score = (features @ chain.weights).astype(np.float64)
    steps = list(_steps(lengths))
    back = np.zeros(score.shape, np.int64)
    for t, at in enumerate(steps):
        if t == 0:
            score[at] += chain.first
        else:
            ways = score[at - 1][:, :, None] + chain.moves
            back[at] = ways.argmax(axis=1)
            score[at] += ways.max(axis=1)
    label = score.argmax(axis=1)
    for at in reversed(steps[1:]):
        label[at - 1] = back[at, label[at]]
    return label


def train(features: np.ndarray, labels: np.ndarray, lengths: np.ndarray, n_labels: int, steps: int = 150, rate: float = 0.1, penalty: float = 1e-3) -> Chain:
    """Fit a chain by gradient ascent (Adam) on the mean log-likelihood of the items."""
    n = max(1, len(labels))
    at_first = np.cumsum(lengths)[lengths > 0] - lengths[lengths > 0]
    inner = np.ones(len(labels), bool)
    inner[at_first] = False
    follows = np.flatnonzero(inner)
    truth = np.eye(n_labels)[labels]
    seen_moves = np.zeros((n_labels, n_labels))
    np.add.at(seen_moves, (labels[follows - 1], labels[follows]), 1)
    parts = [np.zeros((features.shape[1], n_labels)), np.zeros((n_labels, n_labels)), np.zeros(n_labels)]
    mean, square = [np.zeros_like(p) for p in parts], [np.zeros_like(p) for p in parts]
    for t in range(1, steps + 1):
        p, moves = marginals(Chain(*parts), features, lengths)
        off = truth - p
        slopes = [features.T @ off / n, (seen_moves - moves) / n, off[at_first].sum(axis=0) / n]
        for k, slope in enumerate(slopes):
            slope = slope - penalty * parts[k]
            mean[k] = 0.9 * mean[k] + 0.1 * slope
            square[k] = 0.99 * square[k] + 0.01 * slope**2
            parts[k] = parts[k] + rate * (mean[k] / (1 - 0.9**t)) / (np.sqrt(square[k] / (1 - 0.99**t)) + 1e-8)
    return Chain(*parts)
