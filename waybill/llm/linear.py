"""Linear classifiers over hashed features, trained on a bounded sample held by one process.

A row is an array of distinct feature buckets. Training is FTRL-Proximal: one
pass over the rows per epoch, a step size per feature, and an L1 penalty that
leaves features without evidence at exactly zero.
"""

from __future__ import annotations

import numpy as np


def fit(rows: list[np.ndarray], positive: np.ndarray, size: int, loss: str = "logistic", epochs: int = 4,
        alpha: float = 0.1, l1: float = 0.5, l2: float = 1.0, scale: bool = False) -> tuple[np.ndarray, float]:
    """Weights and bias that separate positive rows from the others.

    ``loss`` is "logistic", or "hinge" for a support vector machine. With
    ``scale`` each row has length one, so long and short texts weigh the same.
    """
    z, n, w = (np.zeros(size, np.float64) for _ in range(3))
    bias = 0.0
    target = np.where(positive, 1.0, -1.0)
    order = np.random.default_rng(7)
    for _ in range(epochs):
        for i in order.permutation(len(rows)):
            at = rows[i]
            x = 1 / np.sqrt(max(len(at), 1)) if scale else 1.0
            margin = target[i] * (w[at].sum() * x + bias)
            if loss == "hinge":
                slope = -target[i] if margin < 1 else 0.0
            else:
                slope = -target[i] / (1 + np.exp(np.clip(margin, -30, 30)))
            if abs(slope) < 1e-4:
                continue
            g = slope * x
            squares = n[at]
            grown = squares + g * g
            held = z[at] + g - (np.sqrt(grown) - np.sqrt(squares)) / alpha * w[at]
            n[at], z[at] = grown, held
            w[at] = np.where(np.abs(held) <= l1, 0.0,
                             -(held - np.sign(held) * l1) / ((1 + np.sqrt(grown)) / alpha + l2))
            bias -= 0.02 * slope
    return w.astype(np.float32), bias


def calibrate(scores: np.ndarray, positive: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Slope and offset that turn scores into probabilities (Platt scaling, by Newton steps).

    Smoothed targets keep the slope finite when the scores separate the classes.
    """
    n1, n0 = positive.sum(), (~positive).sum()
    target = np.where(positive, (n1 + 1) / (n1 + 2), 1 / (n0 + 2))
    unit = scores.std() or 1.0
    x = np.stack([scores / unit, np.ones(len(scores))], axis=1)
    w = np.zeros(2)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (p - target) + 1e-3 * w
        curve = (x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2)
        w -= np.clip(np.linalg.solve(curve, slope), -2, 2)
    return float(w[0] / unit), float(w[1])


def probability(scores: np.ndarray, slope: float, offset: float) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(scores * slope + offset, -500, 500)))
