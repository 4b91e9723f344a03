"""Releases switch readers from one complete version to the next, for tables and for models."""

from __future__ import annotations

import json

import pytest

from churnforge import spec
from churnforge.operators import releases
from churnforge.plans import datasets


def test_tables_of_one_release_belong_together(spark, tmp_path):
    folder = str(tmp_path)
    with pytest.raises(ValueError):
        releases.read_published(spark, folder, "a")
    first = releases.publish_tables(spark, {"a": spark.range(3), "b": spark.range(3)}, folder)
    spark.range(9).write.parquet(f"{folder}/unfinished/a")  # a version that was never released
    assert releases.read_published(spark, folder, "a").count() == 3
    second = releases.publish_tables(spark, {"a": spark.range(5), "b": spark.range(5)}, folder)
    assert releases.current_version(spark, folder) == second
    assert [releases.read_published(spark, folder, t).count() for t in "ab"] == [5, 5]
    assert releases.read_published(spark, folder, "b", first).count() == 3


def test_published_sets_hold_the_same_customers(spark, small_dir, tmp_path):
    out = datasets.features_and_target_sets(spark, small_dir, str(tmp_path))
    features, target = (releases.read_published(spark, str(tmp_path), t) for t in ("features", "target"))
    assert len(features.columns) == 27 and target.columns == ["customerID", "Churn"]
    ids = sorted(r.customerID for r in features.select("customerID").collect())
    assert ids == sorted(r.customerID for r in target.collect()) == sorted(r.customerID for r in out.collect()) and len(set(ids)) == len(ids)


def test_fills_and_fences_come_from_train_customers(spark):
    """Invented customers: an extreme test customer changes nothing, and is clipped itself."""
    def rows(extreme):
        base = {c: "Yes" for c in spec.SCORING_FIELDS} | {"SeniorCitizen": 0, "MonthlyCharges": 20.0, "TotalCharges": 100.0}
        people = [base | {"customerID": f"C{i}", "tenure": i, "split": "train", "label": i % 2} for i in range(1, 10)]
        people.append(base | {"customerID": "gap", "tenure": None, "gender": None, "split": "test", "label": 0})
        people.append(base | {"customerID": "extreme", "tenure": extreme, "split": "test", "label": 1})
        types = {"tenure": "int", "SeniorCitizen": "int", "MonthlyCharges": "double", "TotalCharges": "double", "label": "int"}
        names = ["customerID", *spec.SCORING_FIELDS, "split", "label"]
        frame = spark.createDataFrame([tuple(p[n] for n in names) for p in people], ", ".join(f"{n} {types.get(n, 'string')}" for n in names))
        return {r.customerID: r for r in datasets.model_ready(frame).collect()}

    small, large = rows(5), rows(900)
    assert {k: v for k, v in small.items() if k != "extreme"} == {k: v for k, v in large.items() if k != "extreme"}
    assert (small["gap"].tenure, small["gap"].gender, small["gap"].avg_monthly_charge) == (5.0, "Yes", 20.0)
    assert large["extreme"].tenure == 13.0 and large["extreme"].tenure_group == "13-24"
