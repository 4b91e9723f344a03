"""Cleaning rules on hand-built rows, including the defects the extracts carry."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F

from churnforge import spec
from churnforge.functions.text import normalize, parse_double, parse_int
from churnforge.operators.clean import clean_subscribers


def test_trim_and_null_tokens(spark):
    raw = ["  Yes ", "\tNo ", "NA", "N/A", "null", "NULL", "", " ", None, "yes", "n/a"]
    df = spark.createDataFrame([(v,) for v in raw], "v string")
    got = [r[0] for r in df.select(normalize("v")).collect()]
    assert got == ["Yes", "No", None, None, None, None, None, None, None, "yes", "n/a"]


def test_strict_number_parsing(spark):
    vals = ["12", "+3", "-4", "12.0", "1d", "abc", "NaN", "inf", "1,234.50", "1e3", ".5", "5.", None]
    df = spark.createDataFrame([(v,) for v in vals], "v string")
    rows = df.select(parse_int("v").alias("i"), parse_double("v").alias("d")).collect()
    assert [r["i"] for r in rows] == [12, 3, -4, None, None, None, None, None, None, None, None, None, None]
    assert [r["d"] for r in rows] == [12.0, 3.0, -4.0, 12.0, None, None, None, None, None, None, 0.5, 5.0, None]


def _row(cid, loaded, source, **over):
    base = dict(customerID=cid, gender="Female", SeniorCitizen="1", Partner="No", Dependents="Yes",
                tenure="31", PhoneService="Yes", MultipleLines="Yes", InternetService="Fiber optic",
                OnlineSecurity="Yes", OnlineBackup="No", DeviceProtection="Yes", TechSupport="No",
                StreamingTV="Yes", StreamingMovies="No", Contract="Two year",
                PaperlessBilling="No", PaymentMethod="Mailed check", MonthlyCharges="71.4",
                TotalCharges="2213.4", Churn="Yes", source_file=source, loaded_at=loaded)
    base.update(over)
    return base


SCHEMA = ", ".join(f"{c} string" for c in spec.CUSTOMER_COLUMNS) + ", source_file string, loaded_at timestamp"


def test_latest_row_wins_with_deterministic_ties(spark):
    t1 = datetime.datetime(2026, 1, 2)
    t2 = datetime.datetime(2026, 3, 2)
    rows = [
        _row("C1", t1, "a.csv", tenure="5"),
        _row("C1", t2, "a.csv", tenure="7"),
        _row("C1", t2, "b.csv", tenure="9"),          # greater source file wins the tie
        _row("C2", t1, "a.csv", gender="Female"),
        _row("C2", t1, "a.csv", gender="Male"),       # greatest raw cell wins
        _row("C3", t1, "a.csv", gender=None),
        _row("C3", t1, "a.csv", gender="Female"),     # nulls are lowest
    ]
    df = spark.createDataFrame([tuple(r[c] for c in SCHEMA_COLS) for r in rows], SCHEMA)
    got = {r["customerID"]: r for r in clean_subscribers(df).collect()}
    assert got["C1"]["tenure"] == 9
    assert got["C2"]["gender"] == "Male"
    assert got["C3"]["gender"] == "Female"


SCHEMA_COLS = list(spec.CUSTOMER_COLUMNS) + ["source_file", "loaded_at"]


def test_total_charges_fill_and_label(spark):
    t = datetime.datetime(2026, 1, 2)
    rows = [
        _row("C1", t, "a", tenure="0", TotalCharges=" "),
        _row("C2", t, "a", tenure="10", MonthlyCharges="20.5", TotalCharges="N/A"),
        _row("C3", t, "a", tenure="abc", TotalCharges=None),
        _row("C4", t, "a", Churn="No"),
        _row("C5", t, "a", Churn="Y"),
    ]
    df = spark.createDataFrame([tuple(r[c] for c in SCHEMA_COLS) for r in rows], SCHEMA)
    got = {r["customerID"]: r for r in clean_subscribers(df).collect()}
    assert got["C1"]["TotalCharges"] == 0.0
    assert got["C2"]["TotalCharges"] == 205.0
    assert got["C3"]["TotalCharges"] == 0.0 and got["C3"]["tenure"] is None
    assert got["C1"]["Churn"] == 1 and got["C4"]["Churn"] == 0 and got["C5"]["Churn"] is None


def test_odd_tables_clean_to_one_row_per_customer(spark, odd_dir):
    raw = spark.read.parquet(f"{odd_dir}/subscriber_extract.parquet")
    clean = clean_subscribers(raw)
    assert clean.count() == raw.select("customerID").distinct().count()
    assert clean.where(F.col("customerID").isNull()).count() == 0
