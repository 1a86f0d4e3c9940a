"""Learned partitions of a vector space: a balanced split of a neighbour graph, and a classifier that predicts it."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class PartitionModel:
    """A small network from vectors to the probability of each partition."""

    mean: np.ndarray
    scale: float
    hidden: np.ndarray
    output: np.ndarray

    @property
    def partitions(self) -> int:
        return self.output.shape[1]

    def probabilities(self, vectors: np.ndarray) -> np.ndarray:
        return _softmax(_with_one(np.maximum(_with_one((vectors - self.mean) / self.scale) @ self.hidden, 0)) @ self.output)


def _with_one(x: np.ndarray) -> np.ndarray:
    return np.hstack([x, np.ones((len(x), 1), x.dtype)])


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def neighbour_graph(vectors: np.ndarray, neighbours: int) -> np.ndarray:
    """The indexes of the nearest other rows of each row."""
    squares, found = (vectors * vectors).sum(axis=1), []
    for start in range(0, len(vectors), 200):
        block = vectors[start:start + 200]
        distance = squares - 2 * block @ vectors.T
        distance[np.arange(len(block)), np.arange(start, start + len(block))] = np.inf
        found.append(np.argpartition(distance, neighbours - 1, axis=1)[:, :neighbours])
    return np.concatenate(found)


def balanced_parts(graph: np.ndarray, vectors: np.ndarray, parts: int, slack: float = 1.2, rounds: int = 30) -> np.ndarray:
    """Split the nodes into ``parts`` of about equal size that cut few edges.

    The start is balanced: halves along random differences of two vectors. Then each node moves to the part
    that holds most of its neighbours, those with most to gain first, while no part grows beyond
    ``slack`` times its share.
    """
    n, draw = len(graph), np.random.RandomState(3)
    part = np.zeros(n, np.int64)
    groups = [(np.arange(n), 0, parts)]
    while groups:
        rows, first, count = groups.pop()
        if count == 1 or len(rows) < 2:
            part[rows] = first
            continue
        a, b = vectors[draw.choice(rows, 2, replace=False)]
        rows = rows[np.argsort(vectors[rows] @ (a - b), kind="stable")]
        left = count // 2
        cut = len(rows) * left // count
        groups += [(rows[:cut], first, left), (rows[cut:], first + left, count - left)]
    both = np.concatenate([np.stack([np.repeat(np.arange(n), graph.shape[1]), graph.ravel()]),
                           np.stack([graph.ravel(), np.repeat(np.arange(n), graph.shape[1])])], axis=1)
    capacity = int(np.ceil(slack * n / parts))
    for _ in range(rounds):
        votes = np.bincount(both[0] * parts + part[both[1]], minlength=n * parts).reshape(n, parts)
        wanted = votes.argmax(axis=1)
        gain = votes[np.arange(n), wanted] - votes[np.arange(n), part]
        sizes, moved = np.bincount(part, minlength=parts), 0
        for i in np.argsort(-gain, kind="stable")[:np.count_nonzero(gain > 0)].tolist():
            if sizes[wanted[i]] < capacity and draw.random_sample() < 0.7:
                sizes[part[i]] -= 1
                sizes[wanted[i]] += 1
                part[i] = wanted[i]
                moved += 1
        if not moved:
            break
    return part


def fit_partitions(vectors: np.ndarray, parts: int, neighbours: int = 10, hidden: int = 128, epochs: int = 30) -> PartitionModel:
    """Split ``vectors`` by their neighbour graph and train a network to predict each row's part."""
    vectors = vectors.astype(np.float64)
    mean = vectors.mean(axis=0)
    scale = float(np.sqrt(((vectors - mean) ** 2).mean())) or 1.0
    inputs = _with_one((vectors - mean) / scale)
    part = balanced_parts(neighbour_graph(vectors - mean, min(neighbours, len(vectors) - 1)), vectors, parts)
    draw = np.random.RandomState(7)
    weights = [draw.standard_normal((inputs.shape[1], hidden)) * np.sqrt(2 / inputs.shape[1]), np.zeros((hidden + 1, parts))]
    moments, squares, step = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0
    for epoch in range(epochs):
        order = draw.permutation(len(inputs))
        for start in range(0, len(order), 256):
            rows = order[start:start + 256]
            inner = inputs[rows] @ weights[0]
            active = _with_one(np.maximum(inner, 0))
            error = _softmax(active @ weights[1])
            error[np.arange(len(rows)), part[rows]] -= 1
            error /= len(rows)
            slopes = [inputs[rows].T @ ((error @ weights[1][:-1].T) * (inner > 0)), active.T @ error]
            step += 1
            for w, m, v, g in zip(weights, moments, squares, slopes):
                g = g + 1e-4 * w
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                w -= 0.003 * (1 - epoch / epochs) * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return PartitionModel(mean, scale, weights[0], weights[1])
