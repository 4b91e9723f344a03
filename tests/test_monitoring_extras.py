"""Added monitoring jobs: change from the first month, and score-shift warnings."""

from __future__ import annotations

from pyspark.sql import functions as F

from churnforge.plans import monitoring


def test_change_is_zero_in_each_versions_first_month(spark, data_dir):
    df = monitoring.model_performance_change(spark, data_dir).cache()
    firsts = df.groupBy("model_version").agg(F.min("month").alias("month"))
    first_rows = df.join(firsts, ["model_version", "month"]).collect()
    assert first_rows and all(abs(r["precision_change"]) < 1e-12 and abs(r["recall_change"]) < 1e-12
                              for r in first_rows)
    assert df.count() == monitoring.monitor_model_performance(spark, data_dir).count()


def test_shift_alerts_are_the_drifted_months(spark, data_dir):
    alerts = {r["month"] for r in monitoring.prediction_shift_alerts(spark, data_dir).collect()}
    drifted = {r["month"] for r in monitoring.prediction_drift(spark, data_dir).where("drifted").collect()}
    assert alerts == drifted
