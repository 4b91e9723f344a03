"""Hourly service metrics over the request-log stream, tolerating late lines.

Lines carry their event time in ``timestamp``; a 10-minute watermark bounds the
state. Exact repeated lines are dropped with the timestamp in the key, so their
state expires with the watermark too. Windows are tumbling UTC hours grouped by
environment and endpoint; p95 latency is a bounded-size sketch.

Output modes: 'append' emits each window once, after the watermark passes its
end; 'update' emits a window's running values every batch, so the table also
holds windows still open when the input ends. Each micro-batch lands in its own
``batch_id`` partition and the latest row per window is the current value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from churnforge.operators.service import endpoint
from churnforge.streaming.requests import write_once

# Every micro-batch reads and writes all of the stream's state, so small log files share one.
BYTES_PER_BATCH = 32 << 20
KEYS = ("window_start", "environment", "endpoint")


def hourly_stream_metrics(lines: DataFrame, watermark: str = "10 minutes",
                          accuracy: int = 10_000) -> DataFrame:
    """Streaming aggregation: requests, 5xx errors and approximate p95 per hour and endpoint."""
    deduped = lines.withWatermark("timestamp", watermark).dropDuplicates()
    lat = F.when(F.col("latency_ms") >= 0, F.col("latency_ms"))
    return (deduped.groupBy(F.window("timestamp", "1 hour").alias("w"), "environment",
                            endpoint(F.col("path")).alias("endpoint"))
            .agg(F.count(F.lit(1)).alias("requests"),
                 F.count_if(F.col("status_code").between(500, 599)).alias("errors_5xx"),
                 F.percentile_approx(lat, 0.95, accuracy).alias("p95_ms"))
            .select(F.col("w.start").alias("window_start"), "environment", "endpoint",
                    F.col("requests").cast("long"), F.col("errors_5xx").cast("long"),
                    F.col("p95_ms").cast("double")))


def start_metrics(lines: DataFrame, table: str, checkpoint: str, output_mode: str = "update",
                  available_now: bool = True) -> StreamingQuery:
    """Start the metrics stream writing batch partitions under ``table`` (a folder it owns)."""
    def write(batch: DataFrame, batch_id: int) -> None:
        write_once(batch.withColumn("batch", F.lit(batch_id)), f"{table}/batch_id={batch_id}")

    writer = (hourly_stream_metrics(lines).writeStream.outputMode(output_mode)
              .foreachBatch(write).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_metrics(spark: SparkSession, table: str) -> DataFrame:
    """The latest emitted row of every window."""
    rows = spark.read.parquet(table)
    w = Window.partitionBy(*KEYS).orderBy(F.col("batch").desc())
    return (rows.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1)
            .select(*KEYS, "requests", "errors_5xx", "p95_ms"))
