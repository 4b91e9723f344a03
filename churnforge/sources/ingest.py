"""Dataset verification and landing: from manifest and landing folder to raw customer records.

Checks run cheapest first. Presence and size need only path and length; the
content of a file is read (for its digest, archive listing and CSV header) only
when its size check passed. A failed check blocks its dataset. Writes go to
append-only tables keyed by name, so a re-run adds nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnforge import spec
from churnforge.session import read_existing, run_folder
from churnforge.sources import archives, csvfiles


def _min_bytes() -> Column:
    return F.coalesce(F.col("min_bytes"), F.lit(1)).cast("long")


def _kind(path: Column) -> Column:
    return (F.when(archives.is_zip_path(path), F.lit("zip"))
            .when(path.endswith(".csv"), F.lit("csv")).otherwise(F.lit("other")))


def dataset_checks(manifest: DataFrame, landing: DataFrame) -> DataFrame:
    """Every check per enabled dataset, content read only for size-passing files.

    Columns: dataset, dest, required_files, kind, landed, size_ok, checksum_ok,
    archive_ok, required_ok, primary_member, primary_size.
    """
    enabled = manifest.where(F.col("enabled")).select(
        "dataset", "dest", "expected_sha256", "required_files", "min_bytes")
    sizes = landing.select(F.col("path").alias("dest"), "length")
    staged = enabled.join(sizes, "dest", "left").select(
        "*", F.col("length").isNotNull().alias("landed"),
        F.when(F.col("length").isNotNull(), F.col("length") >= _min_bytes()).alias("size_ok"),
        _kind(F.col("dest")).alias("kind"))
    sized = staged.where(F.col("size_ok")).select(F.col("dest").alias("path")).distinct()
    content = landing.join(sized, "path", "left_semi").select("path", "content")

    digests = content.select(F.col("path").alias("dest"), F.sha2("content", 256).alias("actual"))
    # Written once: each of the checks below reads the listing, and archives are opened a single time.
    listing = run_folder(landing.sparkSession, "archive_members")
    archives.archive_members(content, check_crc=True, keep_empty=True).write.parquet(listing)
    members = landing.sparkSession.read.parquet(listing)
    integrity = archives.archive_integrity(members)
    unsafe = archives.unsafe_members(members).select("path").distinct().withColumn("_unsafe", F.lit(True))
    verdict = (integrity.join(unsafe, "path", "left")
               .select(F.col("path").alias("dest"),
                       (F.col("passed") & F.col("_unsafe").isNull()).alias("_archive_ok")))
    primary = archives.primary_csv(members).select(
        F.col("path").alias("dest"), F.col("member").alias("primary_member"),
        F.col("size").alias("primary_size"))

    wanted = staged.where(F.col("size_ok") & (F.size("required_files") > 0)).select(
        "dataset", "dest", F.explode(F.array_distinct("required_files")).alias("required_file"))
    names = members.where(F.col("member").isNotNull()).select(
        F.col("path").alias("dest"), F.col("member").alias("required_file"))
    absent = (wanted.join(names, ["dest", "required_file"], "left_anti")
              .groupBy("dataset").agg(F.count(F.lit(1)).alias("_absent")))

    checked = (staged.join(digests, "dest", "left").join(verdict, "dest", "left")
               .join(primary, "dest", "left").join(absent, "dataset", "left"))
    size_ok = F.col("size_ok")
    return checked.select(
        "dataset", "dest", "required_files", "kind", "landed", "size_ok",
        F.when(size_ok & F.col("expected_sha256").isNotNull(),
               F.col("expected_sha256") == F.col("actual")).alias("checksum_ok"),
        F.when(size_ok & (F.col("kind") == "zip"), F.coalesce(F.col("_archive_ok"), F.lit(False)))
        .alias("archive_ok"),
        F.when(size_ok & (F.size("required_files") > 0), F.col("_absent").isNull()).alias("required_ok"),
        F.when(F.col("kind") == "zip", F.col("primary_member")).alias("primary_member"),
        F.when(F.col("kind") == "zip", F.col("primary_size")).alias("primary_size"))


def _passed(checks: DataFrame) -> Column:
    ok = F.col("landed")
    for c in ("size_ok", "checksum_ok", "archive_ok", "required_ok"):
        ok = ok & F.coalesce(F.col(c), F.lit(True))
    return ok


def validate_datasets(manifest: DataFrame, landing: DataFrame) -> DataFrame:
    """One verdict per enabled dataset: landed, size, checksum, archive, required members."""
    checks = dataset_checks(manifest, landing)
    return checks.select("dataset", "landed", "size_ok", "checksum_ok", "archive_ok", "required_ok",
                         F.coalesce(_passed(checks), F.lit(False)).alias("passed"))


def missing_required_files(manifest: DataFrame, landing: DataFrame) -> DataFrame:
    """Required member names absent from each landed dataset's archive."""
    landed = landing.select(F.col("path").alias("dest"))
    wanted = (manifest.where(F.col("enabled") & (F.size("required_files") > 0))
              .join(landed, "dest", "left_semi")
              .select("dataset", "dest", F.explode(F.array_distinct("required_files"))
                      .alias("required_file")))
    content = landing.join(wanted.select(F.col("dest").alias("path")).distinct(), "path", "left_semi")
    names = (archives.archive_members(content).where(F.col("member").isNotNull())
             .select(F.col("path").alias("dest"), F.col("member").alias("required_file")))
    return wanted.join(names, ["dest", "required_file"], "left_anti").select("dataset", "required_file")


def raw_member_candidates(manifest: DataFrame, landing: DataFrame) -> DataFrame:
    """Primary CSV members of validated archives, named dataset/<file name>, with bytes."""
    checks = dataset_checks(manifest, landing)
    chosen = checks.where(_passed(checks) & (F.col("kind") == "zip") & F.col("primary_member").isNotNull())
    wanted = chosen.select("dataset", F.col("dest").alias("path"), F.col("primary_member").alias("member"))
    data = archives.member_bytes(landing, wanted.select("path", "member"))
    return (wanted.join(data, ["path", "member"])
            .select(F.concat("dataset", F.lit("/"), F.substring_index("member", "/", -1)).alias("raw_name"),
                    F.col("path").alias("source_path"), "member",
                    F.length("data").cast("long").alias("length"),
                    F.sha2("data", 256).alias("sha256"), F.col("data").alias("content")))


def land_raw_members(spark: SparkSession, manifest: DataFrame, landing: DataFrame, raw_zone: str,
                     overwrite: bool = False) -> DataFrame:
    """Copy validated primary CSV members into the raw zone table; return the zone's index.

    The raw zone is an append-only Parquet table keyed by raw_name. An existing
    name is kept unless ``overwrite``; with it, a newer copy is appended and the
    index shows the latest copy of each name. Nothing is ever deleted.
    """
    fresh = raw_member_candidates(manifest, landing).withColumn("landed_at", F.current_timestamp())
    existing = read_existing(spark, raw_zone)
    if existing is not None and not overwrite:
        fresh = fresh.join(existing.select("raw_name"), "raw_name", "left_anti")
    fresh.write.mode("append").parquet(raw_zone)
    return raw_zone_index(spark, raw_zone)


def raw_zone_index(spark: SparkSession, raw_zone: str) -> DataFrame:
    """The latest copy of each raw name: raw_name, source_path, member, length, sha256."""
    zone = spark.read.parquet(raw_zone)
    latest = F.max(F.struct("landed_at", "source_path", "member", "length", "sha256")).alias("r")
    return zone.groupBy("raw_name").agg(latest).select(
        "raw_name", "r.source_path", "r.member", "r.length", "r.sha256")


def _csv_sources(checks: DataFrame, landing: DataFrame) -> DataFrame:
    """(dataset, member, content) of each dataset's CSV: the file itself or its primary member."""
    plain = (checks.where(F.col("kind") == "csv")
             .join(landing.select(F.col("path").alias("dest"), "content"), "dest")
             .select("dataset", F.lit(None).cast("string").alias("member"), "content"))
    zipped = checks.where((F.col("kind") == "zip") & F.col("primary_member").isNotNull())
    data = archives.member_bytes(landing, zipped.select(F.col("dest").alias("path"),
                                                        F.col("primary_member").alias("member")))
    packed = (zipped.select("dataset", F.col("dest").alias("path"), F.col("primary_member").alias("member"))
              .join(data, ["path", "member"]).select("dataset", "member", F.col("data").alias("content")))
    return plain.unionByName(packed)


def ingest_report(manifest: DataFrame, landing: DataFrame, checks: DataFrame | None = None) -> DataFrame:
    """Per enabled dataset: every check, the CSV verdict and whether it is accepted.

    ``checks`` are those of dataset_checks, if they have been written already.
    """
    checks = dataset_checks(manifest, landing) if checks is None else checks
    format_ok = (F.when(F.col("kind") == "csv", F.lit(True))
                 .when(F.col("kind") == "zip", F.coalesce(F.col("archive_ok"), F.lit(False))
                       & F.coalesce(F.col("required_ok"), F.lit(True))
                       & F.col("primary_member").isNotNull())
                 .otherwise(F.lit(False)))
    pre = checks.select("*", format_ok.alias("format_ok"))
    gate = (F.col("landed") & F.coalesce(F.col("size_ok"), F.lit(False))
            & F.coalesce(F.col("checksum_ok"), F.lit(True)) & F.col("format_ok"))
    eligible = pre.where(gate)
    sources = _csv_sources(eligible, landing).withColumnRenamed("dataset", "path")
    headers = csvfiles.header_check(sources).select(F.col("path").alias("dataset"),
                                                    F.col("passed").alias("csv_ok"))
    return (pre.join(headers, "dataset", "left")
            .select("dataset", "dest", "kind", "landed", "size_ok", "checksum_ok", "archive_ok",
                    "required_ok", "format_ok", F.coalesce("csv_ok", F.lit(False)).alias("csv_ok"),
                    F.coalesce(gate & F.col("csv_ok"), F.lit(False)).alias("accepted"),
                    "primary_member"))


def ingest_records(manifest: DataFrame, landing: DataFrame, report: DataFrame | None = None) -> DataFrame:
    """Parsed records of every accepted dataset, ragged records flagged."""
    report = report if report is not None else ingest_report(manifest, landing)
    accepted = report.where("accepted").select("dataset", "kind", "dest", "primary_member")
    sources = _csv_sources(accepted, landing)
    members = sources.select("dataset", "member")
    parsed = csvfiles.parse_records(sources.select(F.col("dataset").alias("path"), "content"))
    return (parsed.withColumnRenamed("path", "dataset").join(members, "dataset")
            .select("dataset", "member", "record", "fields", "ragged", *spec.CUSTOMER_COLUMNS))


def ingest(spark: SparkSession, manifest: DataFrame, landing: DataFrame, raw_root: str) -> DataFrame:
    """Land accepted records in the raw zone, quarantine ragged ones, write the report.

    Writes ``records``, ``quarantine`` and ``report`` under ``raw_root``; records
    already present (same dataset, member and record) are not added again.
    Returns the landed records.
    """
    report = ingest_report(manifest, landing).cache()
    parsed = ingest_records(manifest, landing, report)
    keys = ["dataset", "member", "record"]
    good = parsed.where(~F.col("ragged")).drop("fields", "ragged")
    bad = parsed.where(F.col("ragged")).select(*keys, "fields")
    for name, rows in (("records", good), ("quarantine", bad)):
        target = f"{raw_root.rstrip('/')}/{name}"
        existing = read_existing(spark, target)
        if existing is not None:
            rows = rows.join(existing.select(*keys), [rows[k].eqNullSafe(existing[k]) for k in keys],
                             "left_anti")
        rows.write.mode("append").parquet(target)
    report.withColumn("run_at", F.current_timestamp()).write.mode("append") \
        .parquet(f"{raw_root.rstrip('/')}/report")
    return spark.read.parquet(f"{raw_root.rstrip('/')}/records")
