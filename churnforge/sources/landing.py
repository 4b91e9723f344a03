"""The landing folder and the fetch manifest as tables.

The landing folder is read with Spark's ``binaryFile`` source (or any table of
the same shape: path, modificationTime, length, content). Metadata checks
select only path and length, so Parquet or the file source never read content
for them.
"""

from __future__ import annotations

import hashlib

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

DEFAULT_LANDING_ROOT = "/data/landing/"


def read_landing_folder(spark: SparkSession, folder: str, glob: str | None = None) -> DataFrame:
    """A landing folder as (path, modificationTime, length, content), recursively."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.load(folder)


def url_basename(url: Column) -> Column:
    """Last '/'-separated segment of the URL path, query and fragment removed."""
    bare = F.regexp_replace(url, r"[?#].*$", "")
    path = F.when(bare.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*://"),
                  F.regexp_extract(bare, r"^[A-Za-z][A-Za-z0-9+.-]*://[^/]*(.*)$", 1)).otherwise(bare)
    return F.substring_index(path, "/", -1)


def resolved_dest(landing_root: str = DEFAULT_LANDING_ROOT) -> Column:
    """dest when given, else landing_root + dataset + '/' + URL base name (or dataset.zip)."""
    base = url_basename(F.col("url"))
    name = F.when(base == "", F.concat(F.col("dataset"), F.lit(".zip"))).otherwise(base)
    derived = F.concat(F.lit(landing_root), F.col("dataset"), F.lit("/"), name)
    return F.coalesce(F.col("dest"), derived)


def fetch_plan(manifest: DataFrame, landing: DataFrame, landing_root: str = DEFAULT_LANDING_ROOT,
               overwrite: bool = False) -> DataFrame:
    """Enabled datasets with their resolved destination that still need fetching."""
    planned = manifest.where(F.col("enabled")).select(
        "dataset", "url", resolved_dest(landing_root).alias("dest"))
    if overwrite:
        return planned
    landed = landing.select(F.col("path").alias("dest"))
    return planned.join(landed, "dest", "left_anti").select("dataset", "url", "dest")


def digest(content: Column, algorithm: str = "sha256") -> Column:
    """Lower-case hex digest of binary content.

    SHA-2 variants, SHA-1 and MD5 are built-in expressions; any other
    ``hashlib`` algorithm runs in an Arrow-batched pandas UDF.
    """
    algorithm = algorithm.lower()
    sha2_bits = {"sha224": 224, "sha256": 256, "sha384": 384, "sha512": 512}
    if algorithm in sha2_bits:
        return F.sha2(content, sha2_bits[algorithm])
    if algorithm == "sha1":
        return F.sha1(content)
    if algorithm == "md5":
        return F.md5(content)
    hashlib.new(algorithm)

    @F.pandas_udf("string")
    def _hash(blobs: pd.Series) -> pd.Series:
        return blobs.map(lambda b: None if b is None else hashlib.new(algorithm, bytes(b)).hexdigest())

    return _hash(content)


def file_checksums(landing: DataFrame, algorithm: str = "sha256") -> DataFrame:
    """Lower-case hex digest of every landed file (column named after the algorithm)."""
    return landing.select("path", digest(F.col("content"), algorithm).alias(algorithm.lower()))


def list_csv_files(landing: DataFrame, suffix: str = ".csv") -> DataFrame:
    """CSV files (case-sensitive suffix) in path order; raises when there are none."""
    found = landing.where(F.col("path").endswith(suffix)).select("path", "length")
    if found.isEmpty():
        raise FileNotFoundError(f"no file ending in {suffix!r} in the landing folder")
    return found.orderBy("path")


def _min_bytes() -> Column:
    return F.coalesce(F.col("min_bytes"), F.lit(1)).cast("long")


def file_size_check(manifest: DataFrame, landing: DataFrame) -> DataFrame:
    """Enabled datasets: landed length against the minimum size (null minimum means 1)."""
    sizes = landing.select(F.col("path").alias("dest"), "length")
    return (manifest.where(F.col("enabled")).join(sizes, "dest", "left")
            .select("dataset", "dest", "length", _min_bytes().alias("min_bytes"),
                    F.coalesce(F.col("length") >= _min_bytes(), F.lit(False)).alias("passed")))


def checksum_verification(manifest: DataFrame, landing: DataFrame) -> DataFrame:
    """Expected against actual SHA-256 for landed datasets with an expected digest.

    The comparison is exact, so an upper-case expected digest does not match.
    """
    digests = file_checksums(landing).select(F.col("path").alias("dest"), F.col("sha256").alias("actual"))
    return (manifest.where(F.col("expected_sha256").isNotNull()).join(digests, "dest")
            .select("dataset", F.col("expected_sha256").alias("expected"), "actual",
                    (F.col("expected_sha256") == F.col("actual")).alias("matches")))
