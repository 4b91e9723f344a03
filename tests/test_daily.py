"""The daily run writes its tables once; repeating it adds no rows."""

from __future__ import annotations

import pytest

from churnforge.plans import daily
from churnforge.plans.customers import clean_subscribers
from churnforge.session import read_existing


def test_repeating_a_run_adds_no_rows(spark, small_dir, tmp_path):
    first = {n: t.count() for n, t in daily.refresh(spark, small_dir, str(tmp_path), "monday", halt=False).items()}
    files = {p for p in tmp_path.rglob("*.parquet") if "churn_labels" not in p.parts}
    again = {n: t.count() for n, t in daily.refresh(spark, small_dir, str(tmp_path), "monday", halt=False).items()}
    assert first == again
    assert first["customers"] == clean_subscribers(spark, small_dir).count()
    assert first["customer_scores"] > 0 and first["splits"] > 0 and first["quality_report"] > 0
    # Only the merge of predictions may leave new files, all of them without rows.
    new = {p for p in tmp_path.rglob("*.parquet") if "churn_labels" not in p.parts} - files
    assert all("predictions" in p.parts for p in new)


def test_damaged_tables_are_not_taken_for_absent_ones(spark, tmp_path):
    assert read_existing(spark, str(tmp_path / "none")) is None
    (tmp_path / "table").mkdir()
    assert read_existing(spark, str(tmp_path / "table")) is None
    (tmp_path / "table" / "part.parquet").write_bytes(b"not a table")
    with pytest.raises(Exception):
        read_existing(spark, str(tmp_path / "table"))
