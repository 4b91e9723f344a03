"""Profiling: segment churn rates, column profiles and correlations.

Each report is one aggregation pass, so Catalyst computes partial aggregates on
every partition and shuffles only small buffers.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnforge import spec
from churnforge.operators.features import bin_tenure

SEGMENT_DIMENSIONS = ("Contract", "tenure_group", "InternetService", "PaymentMethod",
                      "SeniorCitizen")
CORRELATION_COLUMNS = ("tenure", "MonthlyCharges", "TotalCharges", "avg_monthly_charge",
                       "num_addons", "SeniorCitizen", "Churn")
PROFILE_NUMERIC = ("SeniorCitizen", "tenure", "MonthlyCharges", "TotalCharges", "Churn")


def _churn_aggs(label: str = "Churn") -> list[Column]:
    return [
        F.count(F.lit(1)).alias("customers"),
        F.count_if(F.col(label) == 1).alias("churners"),
    ]


def churn_revenue_by_segment(labelled: DataFrame) -> DataFrame:
    """Churn and lost monthly revenue per (Contract, tenure_group) segment.

    ``labelled`` holds cleaned customers with a non-null label and tenure_group.
    """
    return (labelled.groupBy("Contract", "tenure_group")
            .agg(*_churn_aggs(),
                 F.coalesce(F.sum(F.when(F.col("Churn") == 1, F.col("MonthlyCharges"))),
                            F.lit(0.0)).alias("lost_monthly_revenue"))
            .select("Contract", "tenure_group", "customers", "churners",
                    (F.col("churners") / F.col("customers")).alias("churn_rate"),
                    "lost_monthly_revenue"))


def churn_by_segment(labelled: DataFrame,
                     dims: Sequence[str] = SEGMENT_DIMENSIONS) -> DataFrame:
    """Churn counts and rate per value of each dimension, plus an overall row.

    Every row is expanded once per dimension and aggregated in one shuffle (the
    same plan as GROUPING SETS); a null value is a group of its own.
    """
    pairs = [F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("value"))
             for d in dims]
    pairs.append(F.struct(F.lit("all").alias("dimension"),
                          F.lit(None).cast("string").alias("value")))
    long = labelled.select(F.inline(F.array(*pairs)), "Churn")
    return (long.groupBy("dimension", "value").agg(*_churn_aggs())
            .select("dimension", "value", "customers", "churners",
                    (F.col("churners") / F.col("customers")).alias("churn_rate")))


def _nan_to_null(c: Column) -> Column:
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def numeric_correlations(df: DataFrame, cols: Sequence[str] = CORRELATION_COLUMNS) -> DataFrame:
    """Pearson correlation of every ordered pair, in long form, from one aggregation."""
    pairs = list(combinations(cols, 2))
    aggs = []
    for i, (a, b) in enumerate(pairs):
        both = F.col(a).isNotNull() & F.col(b).isNotNull()
        aggs.append(F.count_if(both).alias(f"n{i}"))
        x, y = (F.when(both, F.col(c).cast("double")) for c in (a, b))
        # Null, not an error, when a column is constant.
        aggs.append(F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y)).alias(f"r{i}"))
    wide = df.agg(*aggs)
    rows = [F.struct(F.lit(a).alias("column_a"), F.lit(b).alias("column_b"),
                     F.col(f"n{i}").alias("n"), F.col(f"r{i}").alias("correlation"))
            for i, (a, b) in enumerate(pairs)]
    return (wide.select(F.inline(F.array(*rows)))
            .select("column_a", "column_b", "n",
                    F.when(F.col("n") >= 2, _nan_to_null(F.col("correlation")))
                    .alias("correlation")))


def _value_frequencies(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    pairs = [F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
             for c in cols]
    return (df.select(F.inline(F.array(*pairs)))
            .where(F.col("value").isNotNull())
            .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n")))


def _moment_rows(df: DataFrame, cols: Sequence[str], numeric: Sequence[str],
                 approx: bool) -> DataFrame:
    aggs = [F.count(F.lit(1)).alias("rows")]
    for i, c in enumerate(cols):
        aggs.append(F.count(F.col(c)).alias(f"nn{i}"))
        if c in numeric:
            x = F.col(c).cast("double")
            q = (F.percentile_approx(x, [0.25, 0.5, 0.75], 10000) if approx
                 else F.percentile(x, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))))
            aggs += [F.avg(x).alias(f"mean{i}"), F.stddev_samp(x).alias(f"sd{i}"),
                     F.min(x).alias(f"min{i}"), F.max(x).alias(f"max{i}"),
                     q.alias(f"q{i}")]
    wide = df.agg(*aggs)
    null_d = F.lit(None).cast("double")
    rows = []
    for i, c in enumerate(cols):
        num = c in numeric
        q = F.col(f"q{i}").cast("array<double>") if num else None
        rows.append(F.struct(
            F.lit(c).alias("column_name"),
            F.col("rows").alias("rows"),
            (F.col("rows") - F.col(f"nn{i}")).alias("nulls"),
            (F.col(f"mean{i}") if num else null_d).alias("mean"),
            (F.col(f"sd{i}") if num else null_d).alias("stddev"),
            (F.col(f"min{i}") if num else null_d).alias("min"),
            (q[0] if num else null_d).alias("p25"),
            (q[1] if num else null_d).alias("median"),
            (q[2] if num else null_d).alias("p75"),
            (F.col(f"max{i}") if num else null_d).alias("max"),
        ))
    return wide.select(F.inline(F.array(*rows)))


def column_profile(df: DataFrame, cols: Sequence[str] = spec.CUSTOMER_COLUMNS,
                   numeric: Sequence[str] = PROFILE_NUMERIC) -> DataFrame:
    """Exact per-column profile: counts, distinct values, top value, moments, quartiles.

    Quartiles are exact continuous percentiles, which hold a column's values in
    memory; ``approx_column_profile`` is the variant for very large tables.
    """
    moments = _moment_rows(df, cols, numeric, approx=False)
    freq = _value_frequencies(df, cols)
    top = (freq.groupBy("column_name")
           .agg(F.count(F.lit(1)).alias("distinct"),
                F.min(F.struct((-F.col("n")).alias("neg"), F.col("value"))).alias("t"))
           .select("column_name", "distinct", F.col("t.value").alias("top_value"),
                   (-F.col("t.neg")).alias("top_count")))
    return (moments.join(F.broadcast(top), "column_name", "left")
            .select("column_name", "rows", "nulls",
                    F.coalesce(F.col("distinct"), F.lit(0)).cast("long").alias("distinct"),
                    "top_value", F.col("top_count").cast("long").alias("top_count"),
                    "mean", "stddev", "min", "p25", "median", "p75", "max"))


def approx_column_profile(df: DataFrame, cols: Sequence[str] = spec.CUSTOMER_COLUMNS,
                          numeric: Sequence[str] = PROFILE_NUMERIC) -> DataFrame:
    """Profile with HyperLogLog distinct counts and sketch quartiles.

    Moments and quartile sketches come from one aggregation; distinct counts
    from one HyperLogLog per column over the long (column, value) form, so each
    aggregation buffer stays small. Every buffer is bounded in size: no column
    is ever held in memory, whatever the table size.
    """
    moments = _moment_rows(df, cols, numeric, approx=True)
    pairs = [F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in cols]
    distinct = (df.select(F.inline(F.array(*pairs))).groupBy("column_name")
                .agg(F.approx_count_distinct("value", 0.01).alias("distinct")))
    return (moments.join(F.broadcast(distinct), "column_name", "left")
            .select("column_name", "rows", "nulls",
                    F.coalesce(F.col("distinct"), F.lit(0)).cast("long").alias("distinct"),
                    "mean", "stddev", "min", "p25", "median", "p75", "max"))


def labelled_segments(clean: DataFrame) -> DataFrame:
    """Cleaned customers with a known label, plus tenure_group and text SeniorCitizen."""
    return (clean.where(F.col("Churn").isNotNull())
            .withColumn("tenure_group", bin_tenure(F.col("tenure"))))
