"""Keyed merges: the prediction log loads each prediction once; outcomes upsert by recency."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F

from churnforge.operators.logs import current_outcomes, latest_version, merge_outcomes, merge_predictions


def test_prediction_merge_is_idempotent(spark, data_dir, tmp_path):
    log = spark.read.parquet(f"{data_dir}/prediction_log.parquet")
    table = str(tmp_path / "predictions")
    first = merge_predictions(spark, log, table).count()
    again = merge_predictions(spark, log, table).count()
    assert first == again == log.select("prediction_id").distinct().count()
    extra = log.limit(5).withColumn("prediction_id", F.col("prediction_id") + 10 ** 12)
    assert merge_predictions(spark, extra, table).count() == first + 5


def test_outcome_upsert_keeps_the_latest_record(spark, tmp_path):
    t = datetime.datetime
    d = datetime.date(2026, 1, 1)
    schema = "customerID string, churned string, effective_date date, recorded_at timestamp, source string"
    first = spark.createDataFrame([("A", "No", d, t(2026, 1, 1), "crm"), ("B", " Yes ", d, t(2026, 1, 2), "billing"),
                                   ("C", "maybe", d, t(2026, 1, 3), "crm")], schema)
    table = str(tmp_path / "labels")
    merge_outcomes(spark, first, table)
    later = spark.createDataFrame([("A", "Yes", d, t(2026, 2, 1), "billing"), ("B", "No", d, t(2026, 1, 1), "crm"),
                                   ("A", "No", d, t(2026, 2, 1), "crm")], schema)
    merge_outcomes(spark, later, table)
    merge_outcomes(spark, later, table)
    got = {r["customerID"]: (r["churned"], r["source"]) for r in spark.read.parquet(latest_version(spark, table)).collect()}
    # A: two records at the same latest time, crm wins; B: the earlier-recorded correction loses
    assert got == {"A": (0, "crm"), "B": (1, "billing")}
    assert current_outcomes(first.unionByName(later)).count() == 2
