"""Inputs at the edges: constant columns, empty and unlabelled extracts, huge fields, early stops."""

from churnforge import spec
from churnforge.operators.boosting import stopping_round
from churnforge.operators.profile import numeric_correlations
from churnforge.operators.quality import missing_value_rates, quality_report
from churnforge.sources.csvfiles import read_records


def test_a_constant_column_has_no_correlation(spark):
    df = spark.createDataFrame([(1.0, 5.0, 2.0), (2.0, 5.0, 4.0), (3.0, 5.0, 6.0)], "a double, b double, c double")
    got = {(r.column_a, r.column_b): r.correlation for r in numeric_correlations(df, ["a", "b", "c"]).collect()}
    assert got["a", "b"] is None and got["b", "c"] is None and abs(got["a", "c"] - 1) < 1e-12


def test_an_empty_extract_has_no_missing_share(spark):
    empty = spark.createDataFrame([], ", ".join(f"{c} string" for c in spec.CUSTOMER_COLUMNS))
    assert all(r.missing_fraction is None for r in missing_value_rates(empty).collect())
    assert quality_report(empty).count() > 0


def test_a_field_longer_than_the_default_limit_is_read():
    field = "x" * 200_000
    assert read_records(f"a,b\n{field},1\n".encode()) == [["a", "b"], [field, "1"]]


def test_training_stops_at_the_first_gap_of_patience():
    aucs = [0.7] * 70 + [0.9]
    assert stopping_round(aucs, patience=50) == (1, True)
