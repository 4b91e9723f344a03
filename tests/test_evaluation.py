"""Evaluation operators against brute force on small built rows."""

from __future__ import annotations

import random

from churnforge.operators import evaluate as ev


def _pairwise_auc(rows):
    pos = [p for y, p in rows if y == 1]
    neg = [p for y, p in rows if y == 0]
    if not pos or not neg:
        return None
    wins = sum(1.0 if a > b else 0.5 if a == b else 0.0 for a in pos for b in neg)
    return wins / (len(pos) * len(neg))


def test_auc_with_ties_matches_pairwise_count(spark):
    rng = random.Random(7)
    data = {m: [(rng.randint(0, 1), round(rng.random(), 1)) for _ in range(300)] for m in ("a", "b")}
    data["one_class"] = [(1, 0.3), (1, 0.7)]
    data["all_tied"] = [(1, 0.5), (0, 0.5), (0, 0.5)]
    rows = [(m, y, p) for m, rs in data.items() for y, p in rs]
    df = spark.createDataFrame(rows, "model_name string, label int, probability double")
    got = {r["model_name"]: r["auc"] for r in ev.auc(df, ["model_name"]).collect()}
    for m, rs in data.items():
        want = _pairwise_auc(rs)
        assert (got[m] is None and want is None) or abs(got[m] - want) < 1e-12


def test_tune_threshold_matches_sweep(spark):
    rng = random.Random(3)
    rows = [(rng.randint(0, 1), round(rng.random(), 2)) for _ in range(400)]
    df = spark.createDataFrame([("m",) + r for r in rows], "model_name string, label int, probability double")
    got = ev.tune_threshold(df, ["model_name"]).first()
    best = None
    for t in sorted({p for _, p in rows}):
        tp = sum(1 for y, p in rows if p >= t and y == 1)
        fp = sum(1 for y, p in rows if p >= t and y == 0)
        fn = sum(1 for y, p in rows if p < t and y == 1)
        prec = tp / (tp + fp) if tp + fp else 0.0
        rec = tp / (tp + fn) if tp + fn else 0.0
        f1 = 2 * prec * rec / (prec + rec) if prec + rec else 0.0
        key = (rec >= 0.6 and prec >= 0.65, f1, t)
        best = key if best is None or key > best else best
    assert (got["feasible"], got["threshold"]) == (best[0], best[2])
    assert abs(got["f1"] - best[1]) < 1e-12


def test_scores_of_zero_half_and_one(spark):
    rows = [("m", 1, 1.0), ("m", 0, 0.0), ("m", 1, 0.5), ("m", 0, 0.5)]
    df = spark.createDataFrame(rows, "model_name string, label int, probability double")
    m = ev.classification_metrics(df, ["model_name"], 0.5).first()
    assert (m["tp"], m["fp"], m["fn"], m["tn"]) == (2, 1, 0, 1)
    cal = {r["bin"]: r["rows"] for r in ev.calibration_curve(df, ["model_name"]).collect()}
    assert cal == {0: 1, 5: 2, 9: 1}


def test_equal_f1_goes_to_the_higher_threshold(spark):
    # At 0.8: 6 of 8 positives and 1 negatives; at 0.5: 8 and 4. Both F1 values are 12/15.
    counts = [(0.8, 1, 6), (0.8, 0, 1), (0.5, 1, 2), (0.5, 0, 3), (0.1, 1, 0), (0.1, 0, 40)]
    rows = [("m", y, p) for p, y, n in counts for _ in range(n)]
    df = spark.createDataFrame(rows, "model_name string, label int, probability double")
    assert ev.tune_threshold(df, ["model_name"]).first()["threshold"] == 0.8
