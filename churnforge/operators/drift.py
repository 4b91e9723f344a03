"""Population stability index (PSI) of feature and score distributions.

PSI = sum over bins of (c - b) * ln(c / b), with b and c the baseline and
current shares of a bin, each floored at 1e-6. Shares are counted in grouped
aggregations; the sum over the union of bins is taken without pairing every
group with every baseline bin: the bins a group lacks add a per-feature
constant (computed once from the baseline) minus what the present bins already
account for.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnforge import spec
from churnforge.functions.ranking import bucketed_prefix_sums
from churnforge.functions.timeparts import utc_month

FLOOR = 1e-6
DRIFT_THRESHOLD = 0.2
# Bin label of missing values, kept non-null so bins join on plain equality.
NULL_BIN = "<null>"


def _term(b: Column, c: Column) -> Column:
    bf = F.greatest(F.coalesce(b, F.lit(0.0)), F.lit(FLOOR))
    cf = F.greatest(F.coalesce(c, F.lit(0.0)), F.lit(FLOOR))
    return (cf - bf) * F.log(cf / bf)


def psi(current: DataFrame, baseline: DataFrame, groups: Sequence[str]) -> DataFrame:
    """PSI per (groups, feature) from bin shares.

    ``current``: groups..., feature, bin, share. ``baseline``: feature, bin, share.
    Bins are non-null strings.
    """
    groups = list(groups)
    base = baseline.select("feature", "bin", F.col("share").alias("_b"))
    missing_all = base.groupBy("feature").agg(F.sum(_term(F.col("_b"), F.lit(0.0))).alias("_absent"))
    joined = current.join(base, ["feature", "bin"], "left")
    per = joined.groupBy(*groups, "feature").agg(
        F.sum(_term(F.col("_b"), F.col("share"))
              - F.when(F.col("_b").isNotNull(), _term(F.col("_b"), F.lit(0.0))).otherwise(0.0))
        .alias("_present"))
    return (per.join(F.broadcast(missing_all), "feature", "left")
            .select(*groups, "feature",
                    (F.col("_present") + F.coalesce(F.col("_absent"), F.lit(0.0))).alias("psi")))


def shares(long: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Share of rows per (groups, feature, bin) among the rows of (groups, feature)."""
    counts = long.groupBy(*groups, "feature", "bin").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(*groups, "feature")
    return counts.select(*groups, "feature", "bin", (F.col("_n") / F.sum("_n").over(w)).alias("share"))


def decile_edges(baseline: DataFrame, cols: Sequence[str]) -> dict:
    """Nine edges per numeric column: the values at positions ceil(k * n / 10), k = 1..9.

    Computed from the column's value frequencies with exact integer positions.
    Running sums are taken in buckets of like magnitude, so no task holds all
    values of a column.
    """
    long = baseline.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("v")) for c in cols])))
    freq = long.where(F.col("v").isNotNull()).groupBy("feature", "v").agg(F.count(F.lit(1)).alias("n"))
    v = F.nanvl("v", F.lit(float("inf")))
    magnitude = F.floor(64 * F.signum(v) * F.log1p(F.abs(v)))
    totals = freq.groupBy("feature").agg(F.sum("n").alias("total"))
    cum = (bucketed_prefix_sums(freq, ["feature"], magnitude, [F.col("v")], ["n"])
           .join(F.broadcast(totals), "feature").withColumn("cum", F.col("n_below") + F.col("n")))
    pos = lambda k: F.floor((F.col("total") * k + 9) / 10)
    edges = cum.groupBy("feature").agg(*[F.min(F.when(F.col("cum") >= pos(k), F.col("v"))).alias(f"e{k}")
                                         for k in range(1, 10)])
    return {r["feature"]: [r[f"e{k}"] for k in range(1, 10)] for r in edges.collect()}


def numeric_bin(c: Column, edges: Sequence[float]) -> Column:
    """Index of the (e_k, e_k+1] interval holding the value, as text; null is its own bin."""
    idx = sum((F.when(c > e, 1).otherwise(0) for e in edges), F.lit(0))
    return F.when(c.isNull(), F.lit(NULL_BIN)).otherwise(idx.cast("string"))


def feature_bins(df: DataFrame, edges: dict, fields: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """Long form (keep..., feature, bin): decile bins for numbers, text values otherwise."""
    cells = []
    for f in fields:
        if f in edges:
            b = numeric_bin(F.col(f).cast("double"), edges[f])
        else:
            b = F.coalesce(F.col(f).cast("string"), F.lit(NULL_BIN))
        cells.append(F.struct(F.lit(f).alias("feature"), b.alias("bin")))
    return df.select(*keep, F.inline(F.array(*cells)))


def feature_drift(baseline: DataFrame, current: DataFrame, time_col: str,
                  fields: Sequence[str] = spec.SCORING_FIELDS,
                  numeric: Sequence[str] = spec.NUMERIC_FEATURES) -> DataFrame:
    """Monthly PSI per field of ``current`` rows against the ``baseline`` population."""
    edges = decile_edges(baseline, [c for c in numeric if c in fields])
    base_shares = shares(feature_bins(baseline, edges, fields), [])
    cur = feature_bins(current.withColumn("month", utc_month(F.col(time_col))), edges, fields, ["month"])
    out = psi(shares(cur, ["month"]), base_shares, ["month"])
    return out.select("month", "feature", "psi", (F.col("psi") > DRIFT_THRESHOLD).alias("drifted"))


def score_bin(p: Column, bins: int = 10) -> Column:
    """Equal-width bin of a probability in [0, 1]; null or out of range is its own bin."""
    inside = p.isNotNull() & (p >= 0) & (p <= 1)
    return F.when(inside, F.least(F.floor(p * bins), F.lit(bins - 1)).cast("string")) \
        .otherwise(F.lit("out"))


def prediction_drift(predictions: DataFrame, baseline_month: str, prob: str = "churn_probability",
                     time_col: str = "scored_at") -> DataFrame:
    """Monthly PSI of the score distribution against the baseline month.

    The predictions are reduced once to counts per (month, bin); shares, the
    baseline and the row counts all derive from that small table, so the log is
    scanned and shuffled once.
    """
    counts = (predictions.select(utc_month(F.col(time_col)).alias("month"), score_bin(F.col(prob)).alias("bin"))
              .groupBy("month", "bin").agg(F.count(F.lit(1)).alias("_n"))
              .withColumn("feature", F.lit("score")))
    per_month = Window.partitionBy("month")
    monthly = counts.select("month", "feature", "bin", (F.col("_n") / F.sum("_n").over(per_month)).alias("share"),
                            F.sum("_n").over(per_month).alias("rows"))
    base = monthly.where(F.col("month") == F.lit(baseline_month).cast("date")).select("feature", "bin", "share")
    rows = monthly.select("month", "rows").distinct()
    out = psi(monthly.select("month", "feature", "bin", "share"), base, ["month"]).join(rows, "month")
    return out.select("month", F.col("rows").cast("long"), "psi",
                      (F.col("psi") > DRIFT_THRESHOLD).alias("drifted"))
