"""Gradient-boosted trees on small numeric tables, written out as SQL for scoring."""

from __future__ import annotations

import numpy as np


def _tree(x: np.ndarray, slope: np.ndarray, curve: np.ndarray, other: np.ndarray, names: list[str], depth: int,
          rate: float, least: float) -> tuple[str, np.ndarray, np.ndarray]:
    """A regression tree as SQL, and its value for each row it is fitted on and each other row."""
    total, weight = slope.sum(), curve.sum()
    best = (1e-9, None, None)
    for j in range(x.shape[1]) if depth else ():
        order = np.argsort(x[:, j], kind="stable")
        value, g, h = x[order, j], np.cumsum(slope[order]), np.cumsum(curve[order])
        can = (value[1:] > value[:-1]) & (h[:-1] >= least) & (weight - h[:-1] >= least)
        gain = g[:-1] ** 2 / (h[:-1] + 1) + (total - g[:-1]) ** 2 / (weight - h[:-1] + 1) - total ** 2 / (weight + 1)
        gain = np.where(can, gain, -1)
        if len(gain) and gain.max() > best[0]:
            i = int(gain.argmax())
            best = (gain[i], j, float((value[i] + value[i + 1]) / 2))
    if best[1] is None:
        value = float(-rate * total / (weight + 1))
        return f"{value:.6f}D", np.full(len(x), value), np.full(len(other), value)
    _, j, cut = best
    left, left_other = x[:, j] < cut, other[:, j] < cut
    out, out_other = np.empty(len(x)), np.empty(len(other))
    low, out[left], out_other[left_other] = _tree(
        x[left], slope[left], curve[left], other[left_other], names, depth - 1, rate, least)
    high, out[~left], out_other[~left_other] = _tree(
        x[~left], slope[~left], curve[~left], other[~left_other], names, depth - 1, rate, least)
    return f"if({names[j]} < {cut:g}, {low}, {high})", out, out_other


def fit_trees(x: np.ndarray, label: np.ndarray, names: list[str], other: np.ndarray, trees: int = 20, depth: int = 3,
              rate: float = 0.3, least: float = 1.0) -> tuple[str, np.ndarray, np.ndarray]:
    """SQL for the logit of a boosted ensemble over the columns ``names``, and the logits of the rows ``x`` and ``other``."""
    logit, logit_other, parts = np.zeros(len(x)), np.zeros(len(other)), []
    for _ in range(trees):
        chance = 1 / (1 + np.exp(-logit))
        sql, step, step_other = _tree(x, chance - label, chance * (1 - chance), other, names, depth, rate, least)
        logit += step
        logit_other += step_other
        parts.append(sql)
    return "(" + " + ".join(parts) + ")", logit, logit_other
