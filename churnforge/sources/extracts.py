"""Landed extracts taken in once: a ledger of finished files, and the records they held.

A file is known by its manifest entry and by its path, size and time of change. Files in the
ledger are not opened again, whether they were accepted or blocked; a changed file or manifest
entry counts as new. Records are written first and the ledger last, so a run that breaks off
leaves records that nothing refers to, and the next run takes the same files in again.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnforge import spec
from churnforge.session import read_existing
from churnforge.sources import ingest

log = logging.getLogger(__name__)

_CELLS = ", ".join(f"{c} string" for c in spec.CUSTOMER_COLUMNS)
RECORDS = f"dataset string, member string, record long, fields int, {_CELLS}, batch string, ragged boolean"


def landed_datasets(manifest: DataFrame, landing: DataFrame) -> DataFrame:
    """Enabled datasets that have landed: their manifest entry, file and ``version``, a digest of both."""
    expected = ["dataset", "dest", "expected_sha256", "required_files", "min_bytes"]
    files = landing.select(F.col("path").alias("dest"), "length", "modificationTime")
    version = F.sha2(F.to_json(F.struct(*expected, "length", F.unix_micros("modificationTime").alias("changed"))), 256)
    return manifest.where("enabled").select(*expected).join(files, "dest").withColumn("version", version)


def _ledger(spark: SparkSession, state: str) -> DataFrame:
    """The first finished batch of each dataset version and whether it was accepted."""
    entries = read_existing(spark, f"{state}/ledger")
    if entries is None:
        return spark.createDataFrame([], "version string, batch string, accepted boolean")
    first = entries.groupBy("version").agg(F.min(F.struct("batch", "accepted")).alias("entry"))
    return first.select("version", "entry.batch", "entry.accepted")


def take_in(spark: SparkSession, manifest: DataFrame, landing: DataFrame, state: str) -> DataFrame:
    """Check, unpack and parse the datasets that are new since the last run; return the records of
    all datasets that stand accepted now.

    Under ``state``: ``records``, by batch, with those of the wrong field count set apart as
    ragged (see quarantined), and ``ledger``, with every check of every finished dataset. Blocked
    datasets are logged as warnings. Returned columns: dataset, source_file, loaded_at, member, record, and
    the customer columns as text.
    """
    current = landed_datasets(manifest, landing)
    fresh = current.join(_ledger(spark, state), "version", "left_anti").select("dataset", "dest", "version", "modificationTime")
    oldest = fresh.agg(F.min("modificationTime")).first()[0]
    if oldest is not None:
        batch = uuid.uuid4().hex

        def stored(frame: DataFrame, name: str) -> DataFrame:
            frame.write.parquet(f"{state}/{name}/{batch}")
            return spark.read.parquet(f"{state}/{name}/{batch}")

        fresh = stored(fresh, "new")
        # The plain bound on the time of change reaches the scan, so older files are not read.
        files = landing.where(F.col("modificationTime") >= F.lit(oldest)).join(fresh.select(F.col("dest").alias("path")).distinct(), "path", "left_semi")
        wanted = manifest.join(fresh.select("dataset"), "dataset", "left_semi")
        # Each step reads what the one before has written, so that plans stay small.
        checks = stored(ingest.dataset_checks(wanted, files), "checks")
        report = stored(ingest.ingest_report(wanted, files, checks), "reports")
        ingest.ingest_records(manifest, files, report).write.partitionBy("ragged").parquet(f"{state}/records/batch={batch}")
        for r in report.where("not accepted").select("dataset", "dest").collect():
            log.warning("dataset %s is blocked by a failed check of %s", r["dataset"], r["dest"])
        report.join(fresh.select("dataset", "version"), "dataset").withColumn("batch", F.lit(batch)) \
            .withColumn("finished_at", F.current_timestamp()).write.mode("append").parquet(f"{state}/ledger")
    accepted = current.join(_ledger(spark, state).where("accepted"), "version").select(
        "dataset", "batch", F.col("dest").alias("source_file"), F.col("modificationTime").alias("loaded_at"))
    return _records(spark, state).where("not ragged").join(accepted, ["dataset", "batch"]).select(
        "dataset", "source_file", "loaded_at", "member", "record", *spec.CUSTOMER_COLUMNS)


def _records(spark: SparkSession, state: str) -> DataFrame:
    records = read_existing(spark, f"{state}/records", RECORDS)
    return spark.createDataFrame([], RECORDS) if records is None else records


def quarantined(spark: SparkSession, state: str) -> DataFrame:
    """Records of finished batches whose field count differs from their header's."""
    finished = _ledger(spark, state).select("batch").distinct()
    return _records(spark, state).where("ragged").join(finished, "batch").select("dataset", "member", "record", "fields")
