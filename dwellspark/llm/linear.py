"""Sparse multinomial logistic regression for bounded training samples."""

from __future__ import annotations

import numpy as np

Example = tuple[np.ndarray, np.ndarray, int]     # feature numbers, their values, class


def softmax(scores: np.ndarray) -> np.ndarray:
    out = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return out / out.sum(axis=-1, keepdims=True)


def fit_ftrl(examples: list[Example], size: int, classes: int, epochs: int = 4, rate: float = 1.0,
             l1: float = 2e-3, l2: float = 1e-3) -> np.ndarray:
    """Weights (size x classes) by the follow-the-regularised-leader rule with an elastic-net penalty."""
    lead, squares = np.zeros((size, classes)), np.zeros((size, classes))

    def weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return -np.sign(z) * np.maximum(np.abs(z) - l1, 0) / ((1 + np.sqrt(n)) / rate + l2)

    order = np.random.default_rng(0)
    for _ in range(epochs):
        for i in order.permutation(len(examples)):
            used, values, label = examples[i]
            z, n = lead[used], squares[used]
            w = weights(z, n)
            error = softmax(values @ w)
            error[label] -= 1
            gradient = values[:, None] * error
            grown = n + gradient ** 2
            lead[used] = z + gradient - (np.sqrt(grown) - np.sqrt(n)) / rate * w
            squares[used] = grown
    return weights(lead, squares).astype(np.float32)
