"""Grid nearest neighbours equal brute force; oversampling balances the classes."""

from __future__ import annotations

import itertools
import math
import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from churnforge.operators import oversample
from churnforge.operators.oversample import adasyn, cell_width, nearest, smote


def test_grid_neighbours_equal_brute_force(spark):
    rng = random.Random(5)
    pts = [(round(rng.gauss(0, 1), 2), round(rng.gauss(0, 1), 2)) for _ in range(150)]
    pts += [(0.5, 0.5)] * 12 + [(25.0, -30.0)]          # a repeated point and an isolated outlier
    k = 5
    df = spark.createDataFrame(pts, "a double, b double")
    queries = spark.createDataFrame([(f"q{i}", x, y) for i, (x, y) in enumerate(pts)], "qkey string, a double, b double")
    got = nearest(queries, df, ["a", "b"], k)
    dists = {}
    for r in got.collect():
        dists.setdefault(r["qkey"], []).extend([r["distance"]] * r["take"])
    for i, (x, y) in enumerate(pts):
        others = sorted(math.dist((x, y), p) for j, p in enumerate(pts) if j != i)[:k]
        mine = sorted(dists[f"q{i}"])
        assert len(mine) == k and all(abs(m - o) < 1e-12 for m, o in zip(mine, others))


def test_smote_balances_and_copies_categories(spark):
    rows = [(f"C{i:03d}", 1 if i % 4 == 0 else 0, float(i % 37), float(20 + i % 50), float(i * 3),
             "Two year" if i % 3 else "One year") for i in range(200)]
    df = spark.createDataFrame(rows, "customerID string, label int, tenure double, MonthlyCharges double, "
                                     "TotalCharges double, Contract string")
    out = smote(df, k=5).cache()
    counts = {(r["label"]): r["n"] for r in out.groupBy("label").agg(F.count("*").alias("n")).collect()}
    assert counts[0] == counts[1] == 150
    seeds = {r["customerID"]: r["Contract"] for r in df.collect()}
    synth = out.where("synthetic").collect()
    assert all(r["Contract"] == seeds[r["source_customer"]] for r in synth)
    assert all(0.0 <= r["tenure"] <= 36.0 for r in synth)


def test_candidates_per_point_do_not_grow_with_the_points():
    def mean_candidates(n: int) -> float:
        rng = np.random.default_rng(3)
        cells = np.floor(rng.normal(size=(n, 3)) / cell_width(n, 5, 3)).astype(int)
        held = Counter(map(tuple, cells))
        near = list(itertools.product((-1, 0, 1), repeat=3))
        return sum(held[tuple(c + o)] for c in cells[:300] for o in near) / 300

    assert mean_candidates(40_000) < 1.5 * mean_candidates(4_000)


def test_adasyn_seeds_only_rows_with_majority_neighbours(spark):
    # Minority rows 0-9 stand apart from the majority, rows 10-19 among it.
    rows = [(f"M{i:02d}", 1, 500.0 + i if i < 10 else float(i), 50.0, 10.0) for i in range(20)]
    rows += [(f"N{i:02d}", 0, i / 3, 50.0, 10.0) for i in range(90)]
    df = spark.createDataFrame(rows, "customerID string, label int, tenure double, MonthlyCharges double, TotalCharges double")
    made = adasyn(df, k=5).where("synthetic").collect()
    assert {int(r["source_customer"][1:]) // 10 for r in made} == {1}
    assert all(r["label"] == 1 and r["MonthlyCharges"] == 50.0 for r in made)
    assert abs(len(made) - 70) <= 10                     # each row's share is rounded


def test_neighbours_in_other_boxes_are_found(spark, monkeypatch):
    monkeypatch.setattr(oversample, "ENTRIES_PER_BOX", 20)
    rng = np.random.default_rng(8)
    pts = np.concatenate([rng.normal(size=(300, 2)).round(1), rng.integers(0, 6, (200, 2)) * 0.5, [[40.0, -9.0]]])
    df = spark.createDataFrame([(f"q{i}", float(a), float(b)) for i, (a, b) in enumerate(pts)], "qkey string, a double, b double")
    far = np.sqrt(((pts[:, None] - pts) ** 2).sum(axis=2))
    np.fill_diagonal(far, np.inf)
    found = {}
    for r in nearest(df, df.select("a", "b"), ["a", "b"], 5).collect():
        found.setdefault(r["qkey"], []).extend([r["distance"]] * r["take"])
    for i, want in enumerate(np.sort(far, axis=1)[:, :5]):
        assert np.allclose(sorted(found[f"q{i}"]), want, atol=1e-12)


def test_boxes_hold_equal_shares_and_reach_all_near_points():
    points = np.random.default_rng(4).normal(size=(4000, 3)) ** 3
    boxes = oversample.Boxes(points, 5)
    own = np.concatenate(boxes.within(points, np.zeros(4000)))
    assert np.bincount(own)[-32:].min() >= 120 and np.bincount(own)[-32:].max() <= 130
    reached = boxes.within(points[:50], np.full(50, 0.7))
    near = np.sqrt(((points[:50, None] - points) ** 2).sum(axis=2)) <= 0.7
    assert all(set(own[near[i]]) <= set(reached[i]) for i in range(50))
