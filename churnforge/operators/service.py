"""Service-log analytics: hourly request metrics, latency percentiles and alerts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnforge.functions.timeparts import utc_day, utc_hour_start

# Alert rules: metric -> (warning threshold, critical threshold or None).
ALERT_RULES = {
    "p95_ms": (150.0, 300.0),
    "error_5xx_rate": (0.001, 0.01),
    "validation_failure_rate": (0.005, None),
}


def endpoint(path: Column) -> Column:
    """Path up to any '?', with one trailing '/' removed unless the path is '/'."""
    base = F.split(path, r"\?", 2).getItem(0)
    return (F.when((base != "/") & base.endswith("/"), base.substr(F.lit(1), F.length(base) - 1))
            .otherwise(base))


def distinct_lines(log: DataFrame, text_col: str = "message") -> DataFrame:
    """Exact repeated lines count once.

    Lines are compared on every column, the free-text message by its SHA-256,
    so the shuffle carries a 64-character digest instead of long tracebacks.
    The message itself is not kept.
    """
    if text_col not in log.columns:
        return log.dropDuplicates()
    others = [c for c in log.columns if c != text_col]
    return log.select(*others, F.sha2(F.col(text_col), 256).alias("_text_digest")).dropDuplicates()


def _latency() -> Column:
    return F.when(F.col("latency_ms") >= 0, F.col("latency_ms"))


def hourly_metrics(log: DataFrame) -> DataFrame:
    """Per UTC hour, environment and endpoint: volume, error rates, exact latency percentiles."""
    lines = distinct_lines(log).select(
        utc_hour_start(F.col("timestamp")).alias("window_start"), "environment",
        endpoint(F.col("path")).alias("endpoint"), "status_code", _latency().alias("lat"))
    pct = F.percentile(F.col("lat"), F.array(F.lit(0.5), F.lit(0.95), F.lit(0.99)))
    g = lines.groupBy("window_start", "environment", "endpoint").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("status_code").between(500, 599)).alias("_5xx"),
        F.count_if(F.col("status_code").isin(400, 422)).alias("_val"),
        pct.alias("_p"))
    return g.select("window_start", "environment", "endpoint", F.col("requests").cast("long"),
                    (F.col("_5xx") / F.col("requests")).alias("error_5xx_rate"),
                    (F.col("_val") / F.col("requests")).alias("validation_failure_rate"),
                    F.col("_p")[0].alias("p50_ms"), F.col("_p")[1].alias("p95_ms"),
                    F.col("_p")[2].alias("p99_ms"))


def daily_latency(log: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per UTC day and endpoint: exact line count and sketch-based latency percentiles.

    ``percentile_approx`` keeps a bounded summary per group, so the job never
    holds a group's latencies in memory; its rank error is at most 1 / accuracy.
    """
    lines = distinct_lines(log).select(utc_day(F.col("timestamp")).alias("day"),
                                       endpoint(F.col("path")).alias("endpoint"),
                                       _latency().alias("lat"))
    q = F.percentile_approx(F.col("lat"), [0.5, 0.95, 0.99], accuracy)
    return (lines.groupBy("day", "endpoint")
            .agg(F.count(F.lit(1)).alias("requests"), q.alias("_p"))
            .select("day", "endpoint", F.col("requests").cast("long"),
                    F.col("_p")[0].cast("double").alias("p50_ms"),
                    F.col("_p")[1].cast("double").alias("p95_ms"),
                    F.col("_p")[2].cast("double").alias("p99_ms")))


def alerts(metrics: DataFrame, rules: dict = ALERT_RULES,
           keys: tuple = ("window_start", "environment", "endpoint")) -> DataFrame:
    """One row per group and metric whose rule fires, at the highest level reached."""
    cells = []
    for metric, (warn, crit) in rules.items():
        v = F.col(metric).cast("double")
        level = F.when(v > warn, F.lit("warning"))
        threshold = F.when(v > warn, F.lit(warn))
        if crit is not None:
            level = F.when(v > crit, F.lit("critical")).otherwise(level)
            threshold = F.when(v > crit, F.lit(crit)).otherwise(threshold)
        cells.append(F.struct(F.lit(metric).alias("metric"), v.alias("observed"),
                              threshold.alias("threshold"), level.alias("severity")))
    return (metrics.select(*keys, F.inline(F.array(*cells)))
            .where(F.col("severity").isNotNull()))


def drift_alerts(drift: DataFrame, keys: tuple = ("month",), threshold: float = 0.2) -> DataFrame:
    """Prediction-shift warnings: one warning row per period whose PSI exceeds the threshold."""
    return (drift.where(F.col("psi") > threshold)
            .select(*keys, F.lit("prediction_psi").alias("metric"), F.col("psi").alias("observed"),
                    F.lit(threshold).alias("threshold"), F.lit("warning").alias("severity")))
