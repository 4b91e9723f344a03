"""Smaller operators: generic binning, text options, shape checks, fences, digests."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from churnforge.functions.text import clean_text
from churnforge.operators.clean import select_features
from churnforge.operators.encode import apply_fences, fit_fences
from churnforge.operators.quality import check_shape
from churnforge.sources.landing import digest

TENURE_EDGES = [0, 12, 24, 48, 60]
TENURE_LABELS = ["0-12", "13-24", "25-48", "49-60", "61+"]


def test_clean_text_options(spark):
    df = spark.createDataFrame([("  Fiber optic\t",), ("Credit card (automatic)",)], "v string")
    got = [r[0] for r in df.select(clean_text("v", lower=True, special=True)).collect()]
    assert got == ["fiber_optic", "credit_card_automatic_"]


def test_check_shape(spark):
    df = spark.createDataFrame([("a", 1, "x")], "customerID string, tenure int, surprise string")
    rows = {r["check"]: r for r in check_shape(df, ["customerID", "tenure", "Churn"], expected_rows=1).collect()}
    assert rows["missing_columns"]["detail"] == "Churn" and not rows["missing_columns"]["passed"]
    assert rows["extra_columns"]["detail"] == "surprise" and rows["row_count"]["passed"]


def test_fences_clip_and_remove(spark):
    df = spark.createDataFrame([(float(v),) for v in list(range(1, 21)) + [1000]], "x double")
    iqr = fit_fences(df, ["x"])
    z = fit_fences(df, ["x"], method="zscore")
    assert iqr["x"][1] < 1000 and z["x"][1] < 1000
    assert apply_fences(df, iqr, "remove").count() == 20
    assert apply_fences(df, iqr, "clip").agg(F.max("x")).first()[0] == iqr["x"][1]


def test_digests_match_hashlib(spark):
    blobs = [b"", b"abc", bytes(range(256))]
    df = spark.createDataFrame([(bytearray(b),) for b in blobs], "c binary")
    for algo in ("sha256", "sha1", "md5", "sha512", "blake2b"):
        got = [r[0] for r in df.select(digest(F.col("c"), algo)).collect()]
        assert got == [hashlib.new(algo, b).hexdigest() for b in blobs]


def test_select_features_keeps_id_out_of_features(spark):
    from churnforge import spec
    df = spark.createDataFrame([tuple("x" for _ in spec.CUSTOMER_COLUMNS)],
                               ", ".join(f"{c} string" for c in spec.CUSTOMER_COLUMNS))
    assert select_features(df, ["demographic"]).columns == ["customerID", "gender", "SeniorCitizen",
                                                            "Partner", "Dependents", "Churn"]
