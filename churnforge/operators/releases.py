"""Releases: new versions stand beside old ones until one entry makes them current.

A version is written completely before it is released, and a release is a single small file, so
readers see either the old version or the new one, and all of its tables together.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnforge.operators import train
from churnforge.session import read_existing


def release(spark: SparkSession, folder: str, version: str, notes: Mapping | None = None) -> None:
    """Make a finished version the current one."""
    entry = spark.createDataFrame([(version, json.dumps(notes or {}))], "version string, notes string")
    entry.coalesce(1).withColumn("released_at", F.current_timestamp()).write.mode("append").parquet(f"{folder}/releases")


def current_version(spark: SparkSession, folder: str) -> str | None:
    """The version released last, or None before the first release."""
    entries = read_existing(spark, f"{folder}/releases")
    return None if entries is None else entries.agg(F.max_by("version", F.struct("released_at", "version"))).first()[0]


def publish_tables(spark: SparkSession, tables: Mapping[str, DataFrame], folder: str) -> str:
    """Write all tables as one new version and release them together; returns the version."""
    version = uuid.uuid4().hex
    for name, table in tables.items():
        table.write.parquet(f"{folder}/{version}/{name}")
    release(spark, folder, version, {"tables": list(tables)})
    return version


def read_published(spark: SparkSession, folder: str, name: str, version: str | None = None) -> DataFrame:
    """A table of the current version. To read several that belong together, name the version."""
    version = version or current_version(spark, folder)
    if version is None:
        raise ValueError(f"nothing has been released in {folder}")
    return spark.read.parquet(f"{folder}/{version}/{name}")


def register_model(spark: SparkSession, registry: str, bundle: train.Bundle, metrics: Mapping) -> str:
    """Save a candidate with its transforms and metrics; it serves nobody until it is released."""
    version = uuid.uuid4().hex
    train.save_bundle(spark, bundle, f"{registry}/{version}", dict(metrics))
    return version


def registered_model(spark: SparkSession, registry: str, version: str | None = None) -> train.Bundle | None:
    """A registered model, by default the released one; None before the first release."""
    version = version or current_version(spark, registry)
    return None if version is None else train.load_bundle(spark, f"{registry}/{version}")
