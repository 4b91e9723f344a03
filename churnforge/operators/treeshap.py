"""Path-dependent TreeSHAP for MLlib tree ensembles (Lundberg et al., 2018).

The algorithm walks every root-to-leaf path of a tree, tracking for each
feature on the path the share of training rows ("zero fraction", from node
covers) and whether the explained row follows it ("one fraction"). Every row
visits both children of every split; only which child is "hot" differs. So the
walk is done once per tree with numpy arrays over a batch of rows, inside
``mapInPandas``: the tree arrays travel with the task and rows stay where they
are.

Contributions are in the model's margin units: log-odds for boosted trees
(twice MLlib's margin), class-1 probability for forests. The base value plus a
row's contributions equals the model output for that row.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnforge.operators.boosting import go_left


def _extend(ds, zs, os, ws, pz, po, pi, n):
    l = len(ds)
    ds, zs, os, ws = ds + [pi], zs + [pz], os + [po], ws + [np.ones(n) if l == 0 else np.zeros(n)]
    for i in range(l - 1, -1, -1):
        ws[i + 1] = ws[i + 1] + po * ws[i] * (i + 1) / (l + 1)
        ws[i] = pz * ws[i] * (l - i) / (l + 1)
    return ds, zs, os, ws


def _unwind(ds, zs, os, ws, i):
    l = len(ds) - 1
    o, z = os[i], zs[i]
    hot = o != 0
    o_safe = np.where(hot, o, 1.0)
    n_ = ws[l]
    new_w = list(ws)
    for j in range(l - 1, -1, -1):
        a = n_ * (l + 1) / ((j + 1) * o_safe)
        b = ws[j] * (l + 1) / (z * (l - j))
        new_w[j] = np.where(hot, a, b)
        n_ = ws[j] - new_w[j] * z * (l - j) / (l + 1)
    ds = ds[:i] + ds[i + 1:]
    zs = zs[:i] + zs[i + 1:]
    os = os[:i] + os[i + 1:]
    return ds, zs, os, new_w[:l]


def _unwound_sum(ds, zs, os, ws, i):
    l = len(ds) - 1
    o, z = os[i], zs[i]
    hot = o != 0
    o_safe = np.where(hot, o, 1.0)
    n_ = ws[l]
    total_hot = np.zeros_like(n_)
    total_cold = np.zeros_like(n_)
    for j in range(l - 1, -1, -1):
        tmp = n_ * (l + 1) / ((j + 1) * o_safe)
        total_hot = total_hot + tmp
        n_ = ws[j] - tmp * z * (l - j) / (l + 1)
        total_cold = total_cold + ws[j] * (l + 1) / (z * (l - j))
    return np.where(hot, total_hot, total_cold)


def tree_shap(tree: dict, values: np.ndarray, cover: np.ndarray, x: np.ndarray,
              n_features: int) -> np.ndarray:
    """SHAP values (rows x features) of one tree whose node outputs are ``values``."""
    n = x.shape[0]
    phi = np.zeros((n, n_features))
    left, right, feature = tree["left"], tree["right"], tree["feature"]

    def recurse(j, m, pz, po, pi):
        ds, zs, os, ws = _extend(*m, pz, po, pi, n)
        if left[j] < 0:
            for i in range(1, len(ds)):
                w = _unwound_sum(ds, zs, os, ws, i)
                phi[:, ds[i]] += w * (os[i] - zs[i]) * values[j]
            return
        d = feature[j]
        lefty = go_left(tree, j, x[:, d])
        iz, io = 1.0, np.ones(n)
        m2 = (ds, zs, os, ws)
        if d in ds[1:]:
            k = ds.index(d, 1)
            iz, io = zs[k], os[k]
            m2 = _unwind(ds, zs, os, ws, k)
        a, b = left[j], right[j]
        recurse(a, m2, iz * cover[a] / cover[j], np.where(lefty, io, 0.0), d)
        recurse(b, m2, iz * cover[b] / cover[j], np.where(lefty, 0.0, io), d)

    recurse(0, ([], [], [], []), 1.0, np.ones(n), -1)
    return phi


def tree_outputs(tree: dict, kind: str) -> tuple[np.ndarray, np.ndarray]:
    """Node outputs and covers: regression trees (boosting) or class-1 share (forests)."""
    if kind == "boosted":
        cover = np.array([s[0] for s in tree["stats"]])
        return tree["prediction"], cover
    cover = np.array([s.sum() for s in tree["stats"]])
    share = np.array([s[1] / s.sum() if len(s) > 1 and s.sum() > 0 else 0.0 for s in tree["stats"]])
    return share, cover


def expected_value(values: np.ndarray, cover: np.ndarray, tree: dict) -> float:
    leaves = tree["left"] < 0
    return float((values[leaves] * cover[leaves]).sum() / cover[0])


def ensemble_shap(trees: list[dict], weights: np.ndarray, x: np.ndarray, kind: str) -> tuple[float, np.ndarray]:
    """(base value, SHAP matrix) of a weighted tree ensemble, in output units."""
    n_features = x.shape[1]
    phi = np.zeros((x.shape[0], n_features))
    base = 0.0
    scale = 2.0 if kind == "boosted" else 1.0 / len(trees)
    for tree, w in zip(trees, weights if kind == "boosted" else np.ones(len(trees))):
        values, cover = tree_outputs(tree, kind)
        phi += w * tree_shap(tree, values, cover, x, n_features)
        base += w * expected_value(values, cover, tree)
    return base * scale, phi * scale


def explain_trees(rows: DataFrame, trees: list[dict], weights: np.ndarray, kind: str,
                  feature_names: Sequence[str], key: str, features: str = "features") -> DataFrame:
    """Per row: base value and one contribution per source feature (vector slots summed by source)."""
    sources = [name[3:] if name.startswith("n__") else name.split("__")[0] for name in feature_names]
    names = list(dict.fromkeys(sources))
    slot_to_source = np.array([names.index(s) for s in sources])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if batch.empty:
                continue
            x = np.vstack(batch["_x"].to_numpy())
            base, phi = ensemble_shap(trees, weights, x, kind)
            grouped = np.zeros((len(x), len(names)))
            np.add.at(grouped.T, slot_to_source, phi.T)
            yield pd.DataFrame({key: batch[key].to_numpy(), "base_value": base,
                                "contributions": [list(map(float, r)) for r in grouped]})

    staged = rows.select(key, vector_to_array(features).alias("_x")).mapInPandas(
        run, f"{key} string, base_value double, contributions array<double>")
    return staged.select(key, "base_value", F.arrays_zip(
        F.array(*[F.lit(n) for n in names]).alias("feature"),
        F.col("contributions").alias("contribution")).alias("contributions"))
