"""A linear-chain conditional random field over arrays, for many sequences at once."""

from __future__ import annotations

import numpy as np


class Sequences:
    """Token features of several sequences: ``features[token, slot]``, -1 where none."""

    def __init__(self, features: np.ndarray, lengths: np.ndarray):
        order = np.argsort(-lengths, kind="stable")
        starts = np.concatenate([[0], np.cumsum(lengths)[:-1]])
        self.features, self.lengths, self.starts = features, lengths[order], starts[order]
        #: How many sequences still run at each step; the longest come first.
        self.live = np.searchsorted(-self.lengths, -np.arange(1, int(lengths.max(initial=0)) + 1), side="right")

    def tokens(self, step: int) -> np.ndarray:
        return self.starts[:self.live[step]] + step


class ConditionalRandomField:
    """Label weights of features and of label pairs."""

    def __init__(self, n_features: int, n_labels: int):
        self.emit = np.zeros((n_features + 1, n_labels))  # the last row, index -1, stays zero
        self.move = np.zeros((n_labels, n_labels))
        self.start = np.zeros(n_labels)

    def scores(self, features: np.ndarray) -> np.ndarray:
        return self.emit[features].sum(axis=1)

    def viterbi(self, data: Sequences) -> np.ndarray:
        """The best label of every token."""
        labels = np.zeros(len(data.features), np.int64)
        if not len(labels):
            return labels
        emit = self.scores(data.features)
        back = np.zeros(emit.shape, np.int64)
        best = self.start + emit[data.tokens(0)]
        last = best.copy()
        for step in range(1, len(data.live)):
            at = data.tokens(step)
            paths = best[:len(at), :, None] + self.move
            back[at] = paths.argmax(axis=1)
            best = paths.max(axis=1) + emit[at]
            last[:len(at)] = best
        state = last.argmax(axis=1)
        for step in range(len(data.live) - 1, -1, -1):
            at = data.tokens(step)
            labels[at] = state[:len(at)]
            state[:len(at)] = back[at, state[:len(at)]]
        return labels

    def fit(self, data: Sequences, labels: np.ndarray, steps: int = 150, rate: float = 0.1,
            penalty: float = 0.02) -> None:
        """Raise the penalised likelihood of ``labels`` by gradient steps (Adam)."""
        parts = [self.emit, self.move, self.start]
        first, second = [np.zeros_like(p) for p in parts], [np.zeros_like(p) for p in parts]
        for step in range(1, steps + 1):
            slopes = self.gradient(data, labels)
            for p, g, m, v in zip(parts, slopes, first, second, strict=True):
                g -= penalty * p
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                p += rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
            self.emit[-1] = 0

    def gradient(self, data: Sequences, labels: np.ndarray) -> list[np.ndarray]:
        """Observed less expected counts of features, label pairs and first labels."""
        emit, n = self.scores(data.features), self.emit.shape[1]
        one, steps = np.eye(n), len(data.live)
        ahead, behind = np.zeros_like(emit), np.zeros_like(emit)
        ahead[data.tokens(0)] = self.start + emit[data.tokens(0)]
        for step in range(1, steps):
            at = data.tokens(step)
            ahead[at] = log_sum(ahead[at - 1][:, :, None] + self.move, 1) + emit[at]
        move = np.zeros_like(self.move)
        for step in range(steps - 1, 0, -1):
            at = data.tokens(step)
            behind[at - 1] = log_sum(self.move + (emit[at] + behind[at])[:, None, :], 2)
            pair = ahead[at - 1][:, :, None] + self.move + (emit[at] + behind[at])[:, None, :]
            pair = np.exp(pair - log_sum(log_sum(pair, 2), 1)[:, None, None])
            move += np.einsum("ti,tj->ij", one[labels[at - 1]], one[labels[at]]) - pair.sum(axis=0)
        share = ahead + behind
        gap = one[labels] - np.exp(share - log_sum(share, 1)[:, None])
        slope = np.zeros_like(self.emit)
        for slot in range(data.features.shape[1]):
            np.add.at(slope, data.features[:, slot], gap)
        return [slope, move, gap[data.tokens(0)].sum(axis=0)]


def log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)
