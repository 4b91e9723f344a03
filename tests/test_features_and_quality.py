"""Engineered features on hand-checkable records, and the quality gate."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from churnforge.operators.quality import QualityGateError, enforce, quality_report
from churnforge.plans import quality


def test_gate_names_failed_error_checks(spark, data_dir):
    report = quality.quality_report(spark, data_dir)
    with pytest.raises(QualityGateError) as err:
        enforce(report)
    assert "range:tenure" in str(err.value) and "consistency" not in str(err.value)


def test_report_passes_on_clean_rows(spark):
    from test_text_and_clean import SCHEMA, SCHEMA_COLS, _row
    import datetime
    rows = [_row(f"C{i}", datetime.datetime(2026, 1, 1), "a", Churn="Yes" if i % 4 == 0 else "No") for i in range(40)]
    df = spark.createDataFrame([tuple(r[c] for c in SCHEMA_COLS) for r in rows], SCHEMA)
    report = quality_report(df)
    assert report.where(~F.col("passed")).count() == 0
    enforce(report)
