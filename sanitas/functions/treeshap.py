"""Exact path-dependent Shapley values of tree ensembles (Lundberg, Erion and Lee, 2018), for many rows at once.

A tree is given as parallel arrays indexed by node: left and right child
(-1 for a leaf), split feature, threshold or left categories, leaf value and
cover (training weight reaching the node).

A leaf is reached by the rows that pass the tests on its path.  What it adds to each feature's
share depends only on which of the path's few features pass, so it is worked out once for
all combinations; a batch of rows then looks its own up.
"""

from __future__ import annotations

from math import factorial
from typing import NamedTuple

import numpy as np


class Leaf(NamedTuple):
    """A leaf's value, the features on its path with their tests, and their shares for every combination of passed tests."""

    value: float
    features: list[int]
    tests: list[list[tuple]]
    shares: np.ndarray


def passes(column: np.ndarray, test: tuple) -> np.ndarray:
    """Which values go the way of the path at a split: its threshold or left categories, and whether the path turns left."""
    threshold, categories, left = test
    return (column <= threshold if categories is None else np.isin(column, list(categories))) == left


def leaf_shares(value: float, fractions: np.ndarray) -> np.ndarray:
    """Each feature's share of a leaf's value (columns), for each combination of passed features (rows, as bits).

    ``fractions`` has the part of the training rows that each feature's tests let through."""
    m = len(fractions)
    passed = (np.arange(1 << m)[:, None] >> np.arange(m)) & 1
    shares = np.zeros((1 << m, m))
    for i in range(m):
        known = np.zeros((1 << m, m))  # by how many of the other features are known
        known[:, 0] = 1
        for j in (j for j in range(m) if j != i):
            known[:, 1:] = known[:, 1:] * fractions[j] + known[:, :-1] * passed[:, j, None]
            known[:, 0] *= fractions[j]
        weights = [factorial(s) * factorial(m - 1 - s) / factorial(m) for s in range(m)]
        shares[:, i] = value * (passed[:, i] - fractions[i]) * (known @ weights)
    return shares


def leaves(tree: dict) -> list[Leaf]:
    found, stack = [], [(0, {})]
    while stack:
        node, path = stack.pop()
        if tree["left"][node] < 0:
            fractions = np.array([f for f, _ in path.values()])
            found.append(Leaf(tree["value"][node], list(path), [t for _, t in path.values()], leaf_shares(tree["value"][node], fractions)))
            continue
        feature = tree["feature"][node]
        fraction, tests = path.get(feature, (1.0, []))
        for left, child in ((True, tree["left"][node]), (False, tree["right"][node])):
            part = tree["cover"][child] / tree["cover"][node]
            stack.append((child, path | {feature: (fraction * part, [*tests, (tree["threshold"][node], tree["categories"][node], left)])}))
    return found


def explained(ensemble: list[tuple[float, list[Leaf]]], rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each row's contributions by feature, and its margin; ``ensemble`` has the weight and leaves of each tree."""
    contributions, margins = np.zeros(rows.shape), np.zeros(len(rows))
    for weight, tree in ensemble:
        for leaf in tree:
            code = np.zeros(len(rows), np.int64)
            for j, (feature, tests) in enumerate(zip(leaf.features, leaf.tests, strict=True)):
                code |= np.logical_and.reduce([passes(rows[:, feature], t) for t in tests]).astype(np.int64) << j
            contributions[:, leaf.features] += weight * leaf.shares[code]
            margins += weight * leaf.value * (code == (1 << len(leaf.features)) - 1)
    return contributions, margins


def expected_value(tree: dict) -> float:
    """The mean of the leaves, weighed by their training rows."""
    return sum(tree["value"][n] * tree["cover"][n] for n, left in enumerate(tree["left"]) if left < 0) / tree["cover"][0]
