"""Nearest vectors, against a comparison of all pairs."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from churnforge.llm.hamming import SegmentIndex, nearest_neighbours
from churnforge.session import read_table

SCHEMA = "vec_id bigint, embedding array<float>, rank string, code int"


def _brute(rows, k):
    items = sorted({(i, tuple(np.trim_zeros(np.nan_to_num(np.array(v, np.float32)), "b").tolist()))
                    for i, v, *_ in rows if i is not None and v is not None})
    wide = max(len(v) for _, v in items)
    units = np.array([[*v, *[0.0] * (wide - len(v)), float(not v)] for _, v in items])
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    far = np.round(1 - units @ units.T, 5) + 0.0
    result = set()
    for a, (query, _) in enumerate(items):
        if query % 20 == 0:
            near = sorted((far[a, b], i) for b, (i, _) in enumerate(items) if a != b)
            result |= {(query, r + 1, i, d) for r, (d, i) in enumerate(near[:k])}
    return result


def _found(table, k, missed=0):
    found = nearest_neighbours(table, F.col("vec_id") % 20 == 0, k, missed=missed)
    assert found.columns == ["query_id", "rank", "neighbour_id", "distance"]
    return [(r.query_id, r.rank, r.neighbour_id, round(r.distance, 5)) for r in found.collect()]


def test_equals_comparison_of_all_pairs(spark):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(6, 24))
    rows = [(i, (centres[i % 6] + rng.normal(0, 0.4, 24)).tolist(), "x", 1) for i in range(400)]
    same = rng.normal(size=24).tolist()
    rows += [(i, same, None, None) for i in range(400, 560)]  # ties among equal vectors
    rows += rows[:30]  # repeated rows
    rows += [(None, same, "x", 1), (580, None, "x", 1), (600, [], "x", 1), (620, [None] * 24, "x", 1), (640, [float("nan"), 1.0], "x", 1)]
    got = _found(spark.createDataFrame(rows, SCHEMA), 7)
    clean = [(i, None if v is None else [0.0 if x is None or x != x else x for x in v]) for i, v, *_ in rows]
    assert len(got) == len(set(got))
    assert set(got) == _brute(clean, 7)


def test_few_and_no_rows(spark):
    assert _found(spark.createDataFrame([], SCHEMA), 3) == []
    assert _found(spark.createDataFrame([(0, [1.0], "x", 1)], SCHEMA), 3) == []
    assert _found(spark.createDataFrame([(0, [1.0], "x", 1), (3, [1.0], "x", 1)], SCHEMA), 3) == [(0, 1, 3, 0)]


def test_finds_the_true_neighbours_of_embeddings(spark, data_dir):
    table = read_table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    want = {(q, i) for q, _, i, _ in _brute([tuple(r) for r in table.collect()], 10)}
    got = {(q, i) for q, _, i, _ in _found(table, 10, missed=0.03)}
    assert len(got) == len(want) and len(got & want) >= 0.95 * len(want)


@pytest.mark.parametrize("noise", [0.1, 3.0])
def test_search_widens_until_neighbours_are_unlikely_to_be_missed(noise):
    rng = np.random.default_rng(2)
    rows = (rng.normal(size=(300, 1, 48)) + noise * rng.normal(size=(300, 10, 48))).reshape(-1, 48).astype(np.float32)
    rows /= np.linalg.norm(rows, axis=1, keepdims=True)
    which, cosine = SegmentIndex(rows).nearest(rows[:200], 9)
    best = np.argsort(-(rows[:200] @ rows.T), axis=1)[:, :9]
    assert np.mean([len(set(a) & set(b)) / 9 for a, b in zip(which.tolist(), best.tolist())]) >= 0.95
    assert np.allclose(cosine, np.einsum("ij,ikj->ik", rows[:200], rows[which]), atol=1e-5)


@pytest.mark.parametrize("missed", [0.03, 0.99])
def test_no_neighbour_is_left_out(spark, missed):
    rows = [(i, v.tolist(), "x", 1) for i, v in enumerate(np.random.default_rng(9).normal(size=(1500, 32)))]
    assert set(_found(spark.createDataFrame(rows, SCHEMA), 10, missed)) == _brute(rows, 10)
