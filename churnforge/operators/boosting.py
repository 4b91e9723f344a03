"""Round-by-round evaluation of MLlib boosted trees, for early stopping.

MLlib reports no per-round predictions, so the fitted trees are read from the
saved model (a table of a few thousand nodes), broadcast to the tasks, and
evaluated vectorised with numpy inside ``mapInPandas``: each row gets its margin
after every round. AUC per round is then one grouped evaluation.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnforge.functions.ranking import score_bucket
from churnforge.operators.evaluate import auc


def read_trees(spark: SparkSession, model_path: str) -> tuple[list[dict], np.ndarray]:
    """Node arrays per tree and the tree weights of a saved tree-ensemble model."""
    data = spark.read.parquet(f"{model_path}/data")
    # Tree metadata is stored as (treeID, metadata JSON, weight) tuples.
    meta = spark.read.parquet(f"{model_path}/treesMetadata")
    tid, weight = meta.columns[0], meta.columns[-1]
    weights = meta.orderBy(tid).select(F.col(weight).alias("weights")).collect()
    rows = data.select("treeID", "nodeData.id", "nodeData.prediction", "nodeData.leftChild",
                       "nodeData.rightChild", "nodeData.split.featureIndex",
                       "nodeData.split.leftCategoriesOrThreshold",
                       "nodeData.split.numCategories", "nodeData.impurityStats").collect()
    trees: dict = {}
    for r in rows:
        trees.setdefault(r["treeID"], []).append(r)
    out = []
    for tid in sorted(trees):
        nodes = sorted(trees[tid], key=lambda r: r["id"])
        n = len(nodes)
        left = np.array([r["leftChild"] for r in nodes])
        right = np.array([r["rightChild"] for r in nodes])
        feature = np.array([r["featureIndex"] for r in nodes])
        threshold = np.array([r["leftCategoriesOrThreshold"][0] if r["numCategories"] == -1
                              and r["leftCategoriesOrThreshold"] else np.nan for r in nodes])
        categories = [_categorical_rule(r["leftCategoriesOrThreshold"] or [], r["numCategories"])
                      if r["numCategories"] != -1 else None for r in nodes]
        is_cat = np.array([c is not None for c in categories])
        out.append(dict(n=n, left=left, right=right, feature=feature, threshold=threshold,
                        categories=categories, is_cat=is_cat,
                        prediction=np.array([r["prediction"] for r in nodes]),
                        stats=[np.array(r["impurityStats"], dtype=float) for r in nodes]))
    return out, np.array([w["weights"] for w in weights], dtype=float)


def _categorical_rule(left: list, num_categories: int) -> tuple[np.ndarray, bool]:
    """(categories, go_left_when_member) as MLlib applies a categorical split.

    MLlib keeps the smaller side of the split: the left categories when they are
    at most half, else the right ones; a value on neither side (an index unseen
    in training) then goes left exactly when the kept side is the right one.
    """
    left_set = set(left)
    if len(left_set) <= num_categories / 2:
        return np.array(sorted(left_set), dtype=float), True
    right = [c for c in range(num_categories) if float(c) not in left_set]
    return np.array(right, dtype=float), False


def go_left(tree: dict, node: int, vals: np.ndarray) -> np.ndarray:
    """Whether rows with these feature values take the left branch at a split node."""
    cat = tree["categories"][node]
    if cat is None:
        return vals <= tree["threshold"][node]
    members, left_side = cat
    inside = np.isin(vals, members)
    return inside if left_side else ~inside


def _tree_predict(tree: dict, x: np.ndarray) -> np.ndarray:
    node = np.zeros(len(x), dtype=int)
    active = tree["left"][node] >= 0
    while active.any():
        idx = np.nonzero(active)[0]
        cur = node[idx]
        feat = tree["feature"][cur]
        vals = x[idx, feat]
        with np.errstate(invalid="ignore"):
            go_left = vals <= tree["threshold"][cur]
        cat_nodes = tree["is_cat"][cur]
        for c in np.unique(cur[cat_nodes]):
            here = cur == c
            members, left_side = tree["categories"][c]
            inside = np.isin(vals[here], members)
            go_left[here] = inside if left_side else ~inside
        node[idx] = np.where(go_left, tree["left"][cur], tree["right"][cur])
        active = tree["left"][node] >= 0
    return tree["prediction"][node]


def _staged(trees: list[dict], weights: np.ndarray, key: str):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if batch.empty:
                continue
            x = np.vstack(batch["_x"].to_numpy())
            parts = np.column_stack([w * _tree_predict(t, x) for t, w in zip(trees, weights)])
            margins = np.cumsum(parts, axis=1)
            yield pd.DataFrame({key: batch[key].to_numpy(), "label": batch["label"].to_numpy(),
                                "margins": list(margins)})
    return run


def staged_auc(spark: SparkSession, model_path: str, rows: DataFrame, key: str = "customerID",
               features: str = "features", label: str = "label") -> DataFrame:
    """Validation AUC of the ensemble truncated after each round: round, validation_auc."""
    trees, weights = read_trees(spark, model_path)
    staged = (rows.select(key, F.col(label).cast("int").alias("label"),
                          vector_to_array(features).alias("_x"))
              .mapInPandas(_staged(trees, weights, key), f"{key} string, label int, margins array<double>"))
    long = staged.select("label", F.posexplode("margins").alias("_i", "margin")).select(
        (F.col("_i") + 1).cast("int").alias("round"), "label", "margin")
    # Rank on the margin itself: it orders rows exactly as the model does, while
    # the probability can merge margins that differ only in their last bits.
    bucket = lambda m: score_bucket(F.lit(1.0) / (F.lit(1.0) + F.exp(-2 * m)))
    return auc(long, ["round"], prob="margin", bucket=bucket).select(
        "round", F.col("auc").alias("validation_auc"))


def stopping_round(aucs: list[float], patience: int = 50, min_delta: float = 0.001) -> tuple[int, bool]:
    """(last improving round b, decided) for AUCs of rounds 1..n.

    A round improves when its AUC exceeds the best earlier AUC by more than
    ``min_delta``; training stops at b + patience. ``decided`` is false while
    fewer than b + patience rounds are known.
    """
    best_earlier = None
    last = 1
    for r, a in enumerate(aucs, start=1):
        if r > last + patience:
            break
        if a is None:
            continue
        if best_earlier is None or a > best_earlier + min_delta:
            last = r
        best_earlier = a if best_earlier is None else max(best_earlier, a)
    return last, last + patience <= len(aucs)
