"""Keyed merges for at-least-once feeds: churn outcomes and the prediction log.

Both feeds repeat rows and deliver late. The selection of one row per key is a
max over a struct, which Spark combines map-side, so a key holding a large
share of the feed (a monitoring customer scored constantly) never collects in
one task. Merging into a stored table is insert-if-absent for the prediction
log and latest-wins for outcomes; re-running either on the same input changes
nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnforge.functions.text import trim_all
from churnforge.session import read_existing

OUTCOME_COLUMNS = ("customerID", "churned", "effective_date", "recorded_at", "source")


def current_outcomes(outcomes: DataFrame) -> DataFrame:
    """One current label per customer: the latest valid record wins.

    A record is valid when churned, trimmed, is exactly Yes or No. Ties on
    recorded_at prefer source 'crm', then Yes.
    """
    churned = trim_all("churned")
    valid = outcomes.where(churned.isin("Yes", "No")).select(
        "customerID", "recorded_at", "effective_date", "source",
        F.when(churned == "Yes", 1).otherwise(0).alias("churned"))
    return _latest_outcome(valid)


def _latest_outcome(valid: DataFrame) -> DataFrame:
    best = F.max(F.struct(F.col("recorded_at"), (F.col("source") == "crm").alias("_crm"),
                          F.col("churned"), F.col("effective_date"), F.col("source")))
    return (valid.groupBy("customerID").agg(best.alias("b"))
            .select("customerID", F.col("b.churned").cast("int").alias("churned"),
                    F.col("b.effective_date").alias("effective_date"),
                    F.col("b.recorded_at").alias("recorded_at"), F.col("b.source").alias("source")))


def latest_version(spark: SparkSession, table: str) -> str | None:
    """Path of the newest committed version folder of a versioned table."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(table)
    fs = jvm_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(jvm_path):
        return None
    names = sorted(s.getPath().getName() for s in fs.listStatus(jvm_path)
                   if s.isDirectory() and s.getPath().getName().startswith("v")
                   and fs.exists(spark._jvm.org.apache.hadoop.fs.Path(s.getPath(), "_SUCCESS")))
    return f"{table.rstrip('/')}/{names[-1]}" if names else None


def _next_version(current: str | None, table: str) -> str:
    n = int(current.rsplit("/v", 1)[1]) + 1 if current else 1
    return f"{table.rstrip('/')}/v{n:09d}"


def merge_outcomes(spark: SparkSession, updates: DataFrame, table: str) -> str:
    """Upsert outcome records into the label table; returns the new version path.

    The table is a folder of immutable versions. A merge reads the current
    version, combines it with the valid updates, keeps the latest record per
    customer and commits a new version, so readers never see a half-written
    table and a failed run leaves the previous version in place.
    """
    current = latest_version(spark, table)
    churned = trim_all("churned")
    incoming = updates.where(churned.isin("Yes", "No")).select(
        "customerID", "recorded_at", "effective_date", "source",
        F.when(churned == "Yes", 1).otherwise(0).alias("churned"))
    if current:
        incoming = incoming.unionByName(spark.read.parquet(current).select(
            "customerID", "recorded_at", "effective_date", "source", "churned"))
    target = _next_version(current, table)
    _latest_outcome(incoming).write.mode("error").parquet(target)
    return target


def dedupe_predictions(log: DataFrame, key: str = "prediction_id") -> DataFrame:
    """One row per prediction id; copies are identical, the max row is kept whole."""
    others = [c for c in log.columns if c != key]
    return (log.groupBy(key).agg(F.max(F.struct(*[F.col(c) for c in others])).alias("r"))
            .select(key, *[F.col(f"r.{c}").alias(c) for c in others]))


def merge_predictions(spark: SparkSession, batch: DataFrame, table: str,
                      key: str = "prediction_id") -> DataFrame:
    """Insert the batch's predictions whose id the table lacks; returns the table.

    New rows are appended to the table, so the stored table grows by exactly the
    unseen predictions and loading the same batch again adds nothing.
    """
    fresh = dedupe_predictions(batch, key)
    existing = read_existing(spark, table)
    if existing is not None:
        fresh = fresh.join(existing.select(key), key, "left_anti")
    fresh.write.mode("append").parquet(table)
    return spark.read.parquet(table)
