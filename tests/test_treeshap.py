"""TreeSHAP equals brute-force Shapley values; contributions add up to the model output."""

from __future__ import annotations

import itertools
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from churnforge.operators.boosting import go_left
from churnforge.operators.treeshap import expected_value, tree_shap


def _random_tree(rng, depth, n_features):
    nodes = []

    def build(d):
        j = len(nodes)
        nodes.append(None)
        if d == depth or rng.random() < 0.15:
            nodes[j] = dict(left=-1, right=-1, feature=-1, threshold=np.nan, value=rng.uniform(-1, 1),
                            cover=0.0)
            return j
        f = rng.randrange(n_features)
        a = build(d + 1)
        b = build(d + 1)
        nodes[j] = dict(left=a, right=b, feature=f, threshold=rng.choice([0.25, 0.5, 0.75]), value=0.0, cover=0.0)
        return j

    build(0)
    for node in reversed(nodes):
        if node["left"] < 0:
            node["cover"] = float(rng.randint(1, 20))
        else:
            node["cover"] = nodes[node["left"]]["cover"] + nodes[node["right"]]["cover"]
    tree = dict(left=np.array([n["left"] for n in nodes]), right=np.array([n["right"] for n in nodes]),
                feature=np.array([n["feature"] for n in nodes]),
                threshold=np.array([n["threshold"] for n in nodes]),
                categories=[None] * len(nodes), is_cat=np.zeros(len(nodes), dtype=bool),
                prediction=np.array([n["value"] for n in nodes]))
    return tree, np.array([n["value"] for n in nodes]), np.array([n["cover"] for n in nodes])


def _conditional(tree, values, cover, x, subset):
    def walk(j):
        if tree["left"][j] < 0:
            return values[j]
        d = tree["feature"][j]
        a, b = tree["left"][j], tree["right"][j]
        if d in subset:
            return walk(a) if go_left(tree, j, np.array([x[d]]))[0] else walk(b)
        return (cover[a] * walk(a) + cover[b] * walk(b)) / cover[j]
    return walk(0)


def _brute_force(tree, values, cover, x, m):
    phi = np.zeros(m)
    for i in range(m):
        others = [f for f in range(m) if f != i]
        for size in range(m):
            for s in itertools.combinations(others, size):
                weight = math.factorial(size) * math.factorial(m - size - 1) / math.factorial(m)
                phi[i] += weight * (_conditional(tree, values, cover, x, set(s) | {i})
                                    - _conditional(tree, values, cover, x, set(s)))
    return phi


def test_tree_shap_matches_brute_force():
    rng = random.Random(11)
    m = 4
    for _ in range(6):
        tree, values, cover = _random_tree(rng, 4, m)
        x = np.array([[rng.random() for _ in range(m)] for _ in range(7)])
        got = tree_shap(tree, values, cover, x, m)
        for r in range(len(x)):
            want = _brute_force(tree, values, cover, x[r], m)
            assert np.allclose(got[r], want, atol=1e-10)
            base = expected_value(values, cover, tree)
            leafy = _conditional(tree, values, cover, x[r], set(range(m)))
            assert abs(base + got[r].sum() - leafy) < 1e-10
