"""Columns with many levels: encodings stay whole, and boosted trees keep them categorical."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from churnforge.operators import encode


def test_one_hot_rows_of_a_column_with_many_levels(spark):
    df = spark.range(300).select(F.concat(F.lit("c"), "id").alias("customerID"),
                                 F.format_string("v%03d", F.col("id") % 150).alias("plan"))
    seen = df.where("id < 120")
    vocab = encode.fit_vocabulary(seen, ["plan"])
    assert vocab.levels["plan"] == [f"v{i:03d}" for i in range(120)]
    cells = vocab.one_hot(df, "customerID").groupBy("customerID").agg(
        F.count("*").alias("n"), F.sum("value").alias("ones"), F.max_by("level", "value").alias("level"))
    got = {r["customerID"]: r for r in cells.collect()}
    assert len(got) == 300 and {r["n"] for r in got.values()} == {119}
    assert got["c7"]["level"] == "v007" and got["c7"]["ones"] == 1
    assert got["c0"]["ones"] == 0 and got["c130"]["ones"] == 0      # the first level; one never seen
