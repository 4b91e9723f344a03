"""Bucketed ranks equal plain row numbers; splits are reproducible and complete."""

from __future__ import annotations

import hashlib

from pyspark.sql import Window
from pyspark.sql import functions as F

from churnforge.functions.ranking import (bucketed_prefix_sums, bucketed_rank, hash_bucket,
                                          md5_order_key, range_rank, score_bucket)
from churnforge.operators.split import shuffle_splits, stratified_split, time_splits
from churnforge.plans import datasets


def _skewed(spark, n=3000):
    # one label holds nine rows in ten, and many ids share a prefix
    rows = [(f"C{i:07d}", 1 if i % 10 == 0 else 0) for i in range(n)]
    return spark.createDataFrame(rows, "customerID string, label int")


def test_bucketed_rank_equals_row_number(spark):
    df = _skewed(spark).withColumn("_o", md5_order_key(42, "customerID"))
    ranked = bucketed_rank(df, ["label"], hash_bucket(F.col("_o")), [F.col("_o"), F.col("customerID")],
                           total_col="n")
    w = Window.partitionBy("label").orderBy("_o", "customerID")
    plain = df.withColumn("expected", F.row_number().over(w))
    joined = ranked.join(plain, ["customerID", "label"])
    assert joined.where(F.col("rank") != F.col("expected")).count() == 0
    assert joined.where(F.col("label") == 0).select(F.max("n")).first()[0] == 2700


def test_range_rank_equals_global_row_number(spark):
    df = _skewed(spark, 1000).repartition(7)
    ranked = range_rank(df.select("customerID"), [F.col("customerID")], partitions=5)
    got = sorted((r["customerID"], r["rank"]) for r in ranked.collect())
    assert [r for _, r in got] == list(range(1, 1001))


def test_prefix_sums_count_rows_strictly_below(spark):
    rows = [(m, p / 20.0, (i % 3)) for m in ("a", "b") for i, p in enumerate(range(0, 21))]
    df = spark.createDataFrame(rows, "m string, p double, v long")
    out = bucketed_prefix_sums(df, ["m"], score_bucket(F.col("p"), 4), [F.col("p")], ["v"]).collect()
    for r in out:
        want = sum(v for m, p, v in rows if m == r["m"] and p < r["p"])
        assert r["v_below"] == want


def test_stratified_split_matches_definition_and_partitioning(spark):
    df = _skewed(spark)
    a = {r["customerID"]: r["split"] for r in stratified_split(df).collect()}
    b = {r["customerID"]: r["split"] for r in stratified_split(df.repartition(13)).collect()}
    assert a == b
    for label in (0, 1):
        ids = sorted((hashlib.md5(f"42:{c}".encode()).hexdigest(), c)
                     for c, lab in [(r[0], r[1]) for r in df.collect()] if lab == label)
        n = len(ids)
        for r, (_, c) in enumerate(ids, start=1):
            want = "train" if r <= 70 * n // 100 else ("validation" if r <= 85 * n // 100 else "test")
            assert a[c] == want


def test_shuffle_splits_hold_out_fifteen_percent_per_class(spark):
    out = shuffle_splits(_skewed(spark, 1000))
    counts = {(r["repeat"], r["label"]): r["c"] for r in
              out.where(F.col("split") == "test").groupBy("repeat", "label").agg(F.count("*").alias("c")).collect()}
    assert all(counts[(j, 0)] == 135 and counts[(j, 1)] == 15 for j in range(5))


def test_time_splits_expand(spark):
    rows = [(f"C{i:03d}", i // 10) for i in range(60)]
    df = spark.createDataFrame(rows, "customerID string, d int")
    out = time_splits(df, "d")
    for k in range(1, 6):
        fold = out.where(F.col("fold") == k)
        assert fold.where(F.col("role") == "test").count() == 10
        assert fold.where(F.col("role") == "train").count() == 10 * k


def test_train_rows_never_see_other_splits(spark, data_dir):
    sp = datasets.stratified_split(spark, data_dir)
    assert sp.count() == sp.select("customerID").distinct().count()
    assert set(r[0] for r in sp.select("split").distinct().collect()) == {"train", "validation", "test"}
