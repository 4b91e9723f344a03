"""Isotonic calibration against a plain version, with few and many ranges of scores."""

from __future__ import annotations

import numpy as np
import pytest

from churnforge.operators.calibration import calibrate, merge_blocks

draw = np.random.default_rng(4)


def plain_value(rows, fold, p):
    """The curve by its definition: the least, over ends above p, of the greatest mean up to there."""
    known = [(r[4], r[3]) for r in rows if r[2] != fold and r[3] in (0, 1)]
    if not known:
        return None
    scores = sorted({x for x, _ in known})

    def fitted(i):
        mean = lambda a, b: np.mean([y for x, y in known if scores[a] <= x <= scores[b]])
        return max(min(mean(a, b) for b in range(i, len(scores))) for a in range(i + 1))

    right = int(np.searchsorted(scores, p))
    if right < len(scores) and scores[right] == p or right == 0:
        return fitted(right)
    if right == len(scores):
        return fitted(right - 1)
    share = (p - scores[right - 1]) / (scores[right] - scores[right - 1])
    return fitted(right - 1) + share * (fitted(right) - fitted(right - 1))


def invented_scores():
    """Made-up scores with ties, missing labels, both ends, and a model that has one fold only."""
    rows = []
    for model in ("a", "b"):
        for i, p in enumerate(np.round(draw.random(90), 2 if model == "a" else 6)):
            rows.append((model, f"C{i}", i % 3, int(draw.random() < p ** 2) if i % 11 else None, float(p)))
    rows += [("a", "low", 0, 1, 0.0), ("a", "high", 1, 0, 1.0), ("one fold", "x", 0, 1, 0.5), ("a", "none", 1, 1, None), ("a", "over", 1, 1, 1.5)]
    return rows


@pytest.mark.parametrize("partitions", [1, 7])
def test_calibrated_scores_equal_the_definition(spark, partitions, monkeypatch):
    rows = invented_scores()
    before = spark.conf.get("spark.sql.shuffle.partitions"), spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    try:
        out = calibrate(spark.createDataFrame(rows, "model_name string, customerID string, fold int, label int, probability double")).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before[0])
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before[1])
    assert len(out) == len(rows) - 2
    for r in out:
        want = plain_value([x for x in rows if x[0] == r.model_name and x[4] is not None and x[4] <= 1], r.fold, r.probability)
        assert r.calibrated == (None if want is None else pytest.approx(want, abs=1e-12))


def test_values_never_fall_with_the_score(spark):
    out = calibrate(spark.createDataFrame(invented_scores(), "model_name string, customerID string, fold int, label int, probability double")).collect()
    for key in {(r.model_name, r.fold) for r in out if r.calibrated is not None}:
        values = [r.calibrated for r in sorted((r for r in out if (r.model_name, r.fold) == key), key=lambda r: r.probability)]
        assert values == sorted(values) and 0 <= values[0] <= values[-1] <= 1


def test_merging_by_ranges_gives_the_same_blocks():
    points = [(i, i, int(draw.integers(0, 4)), 4) for i in range(60)]
    parts = [b for i in range(0, 60, 7) for b in merge_blocks(points[i:i + 7])]
    assert merge_blocks(parts) == merge_blocks(points)
