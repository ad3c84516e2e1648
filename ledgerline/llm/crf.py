"""A linear-chain conditional random field in numpy, for chains given as small integer features.

Every token has a fixed number of feature ids; a label's score is the sum of its weights for them plus the
weight of the step from the previous label.  Chains are handled in padded batches of similar length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

#: Tokens in one padded batch.
BATCH_TOKENS = 200_000


def batches(lengths: np.ndarray) -> Iterator[np.ndarray]:
    """Chain numbers in groups of similar length, each of about BATCH_TOKENS padded tokens."""
    order = np.argsort(lengths, kind="stable")
    order = order[lengths[order] > 0]
    first = 0
    while first < len(order):
        last = first + 1
        while last < len(order) and (last + 1 - first) * lengths[order[last]] <= BATCH_TOKENS:
            last += 1
        yield order[first:last]
        first = last


def padded(chains: list[np.ndarray], fill: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """The chains as one array, padded at their ends, and a mask of real tokens."""
    length = max(map(len, chains))
    out = np.full((len(chains), length, *chains[0].shape[1:]), fill, chains[0].dtype)
    mask = np.zeros((len(chains), length), bool)
    for i, chain in enumerate(chains):
        out[i, :len(chain)] = chain
        mask[i, :len(chain)] = True
    return out, mask


@dataclass
class ChainModel:
    emission: np.ndarray  # feature, label
    step: np.ndarray  # previous label, label

    def scores(self, features: np.ndarray) -> np.ndarray:
        return self.emission[features].sum(axis=-2)

    def marginals(self, features: np.ndarray, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(label probabilities of every token, expected steps between labels) by forward-backward."""
        scores = self.scores(features)
        weight = np.exp(scores - scores.max(axis=-1, keepdims=True))
        step = np.exp(self.step)
        n, length, labels = weight.shape
        forward, backward = np.zeros_like(weight), np.ones_like(weight)
        forward[:, 0] = weight[:, 0] / weight[:, 0].sum(axis=1, keepdims=True)
        for t in range(1, length):
            now = (forward[:, t - 1] @ step) * weight[:, t]
            forward[:, t] = np.where(mask[:, t, None], now / now.sum(axis=1, keepdims=True), forward[:, t - 1])
        expected = np.zeros((labels, labels))
        for t in range(length - 2, -1, -1):
            ahead = weight[:, t + 1] * backward[:, t + 1]
            before = ahead @ step.T
            real = mask[:, t + 1, None]
            backward[:, t] = np.where(real, before / before.sum(axis=1, keepdims=True), 1)
            joint = forward[:, t, :, None] * step * ahead[:, None, :]
            expected += (joint / joint.sum(axis=(1, 2), keepdims=True) * real[..., None]).sum(axis=0)
        found = forward * backward
        return found / found.sum(axis=-1, keepdims=True), expected

    def best(self, features: np.ndarray, mask: np.ndarray) -> np.ndarray:
        """The most likely labels of every chain (Viterbi)."""
        scores = self.scores(features)
        n, length, labels = scores.shape
        total, back = scores[:, 0], np.zeros((n, length, labels), np.int8)
        for t in range(1, length):
            ways = total[:, :, None] + self.step
            back[:, t] = ways.argmax(axis=1)
            total = np.where(mask[:, t, None], ways.max(axis=1) + scores[:, t], total)
            back[:, t] = np.where(mask[:, t, None], back[:, t], np.arange(labels))
        path = np.zeros((n, length), np.int8)
        path[:, -1] = total.argmax(axis=1)
        for t in range(length - 1, 0, -1):
            path[:, t - 1] = back[np.arange(n), t, path[:, t]]
        return path


def fit(chains: list[np.ndarray], labels: list[np.ndarray], features: int, kinds: int,
        rounds: int = 120, rate: float = 0.2, penalty: float = 1e-3) -> ChainModel:
    """Maximum-likelihood weights by full-batch Adam steps with a small L2 penalty."""
    model = ChainModel(np.zeros((features, kinds)), np.zeros((kinds, kinds)))
    groups = []
    for chosen in batches(np.array([len(c) for c in chains])):
        x, mask = padded([chains[i] for i in chosen])
        groups.append((x, mask, padded([labels[i] for i in chosen])[0]))
    tokens = sum(int(mask.sum()) for _, mask, _ in groups)
    moments = [[np.zeros_like(w), np.zeros_like(w)] for w in (model.emission, model.step)]
    for k in range(1, rounds + 1):
        slopes = [-penalty * model.emission, -penalty * model.step]
        for x, mask, y in groups:
            found, expected = model.marginals(x, mask)
            miss = (np.eye(kinds)[y] - found)[mask] / tokens
            for column in range(x.shape[-1]):
                np.add.at(slopes[0], x[..., column][mask], miss)
            pairs = mask[:, 1:]
            seen = np.zeros_like(expected)
            np.add.at(seen, (y[:, :-1][pairs], y[:, 1:][pairs]), 1)
            slopes[1] += (seen - expected) / tokens
        for weights, slope, moment in zip((model.emission, model.step), slopes, moments):
            moment[0] = 0.9 * moment[0] + 0.1 * slope
            moment[1] = 0.99 * moment[1] + 0.01 * slope ** 2
            weights += rate * moment[0] / (1 - 0.9 ** k) / (np.sqrt(moment[1] / (1 - 0.99 ** k)) + 1e-9)
    return model
