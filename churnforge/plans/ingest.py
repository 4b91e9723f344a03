"""Ingestion jobs over the fetch manifest and the landing folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnforge import spec
from churnforge.session import read_table, standing_folder
from churnforge.sources import archives, csvfiles, fetch, ingest, landing
from churnforge.sources.extracts import take_in

LANDING_ROOT = landing.DEFAULT_LANDING_ROOT


def _landing(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "landing_files")


def _manifest(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "fetch_manifest")


def fetch_plan(spark: SparkSession, root: str) -> DataFrame:
    """Enabled datasets with their resolved destination that are not landed yet."""
    return landing.fetch_plan(_manifest(spark, root), _landing(spark, root), LANDING_ROOT)


def fetch_with_retry(spark: SparkSession, root: str) -> DataFrame:
    """Fetch every planned dataset with three attempts and back-off; attempts and errors per row."""
    fetched = fetch.fetch(fetch_plan(spark, root), timeout=10.0)
    return fetched.drop("content")


def list_csv_files(spark: SparkSession, root: str) -> DataFrame:
    """CSV files in the landing folder in path order; fails when there are none."""
    return landing.list_csv_files(_landing(spark, root))


def file_checksums(spark: SparkSession, root: str) -> DataFrame:
    """SHA-256 of every landed file."""
    return landing.file_checksums(_landing(spark, root))


def file_size_check(spark: SparkSession, root: str) -> DataFrame:
    """Whether every enabled dataset's landed file exists and reaches its minimum size."""
    return landing.file_size_check(_manifest(spark, root), _landing(spark, root))


def checksum_verification(spark: SparkSession, root: str) -> DataFrame:
    """Expected against actual digest for every landed dataset with an expected one."""
    return landing.checksum_verification(_manifest(spark, root), _landing(spark, root))


def archive_members(spark: SparkSession, root: str) -> DataFrame:
    """One row per member of every landed ZIP archive, or an error row for unreadable ones."""
    return archives.archive_members(_landing(spark, root)).drop("bad")


def archive_integrity(spark: SparkSession, root: str) -> DataFrame:
    """Whether each landed ZIP opens and every member passes its CRC; the first bad member."""
    return archives.archive_integrity(
        archives.archive_members(_landing(spark, root), check_crc=True, keep_empty=True))


def unsafe_archives(spark: SparkSession, root: str) -> DataFrame:
    """Archive members whose paths would escape the extraction folder."""
    return archives.unsafe_members(archives.archive_members(_landing(spark, root)))


def primary_csv_per_archive(spark: SparkSession, root: str) -> DataFrame:
    """The first CSV member, by path components, of each safe readable archive."""
    return archives.primary_csv(archives.archive_members(_landing(spark, root)))


def missing_required_files(spark: SparkSession, root: str) -> DataFrame:
    """Required member files absent from each landed dataset's archive."""
    return ingest.missing_required_files(_manifest(spark, root), _landing(spark, root))


def validate_datasets(spark: SparkSession, root: str) -> DataFrame:
    """One verdict per enabled dataset from its landed file."""
    return ingest.validate_datasets(_manifest(spark, root), _landing(spark, root))


def csv_header_check(spark: SparkSession, root: str) -> DataFrame:
    """Whether each landed CSV parses, has a data row and names every customer column."""
    files = _landing(spark, root).where(F.col("path").endswith(".csv"))
    return csvfiles.header_check(files)


def parse_csv_files(spark: SparkSession, root: str) -> DataFrame:
    """Customer records of the landed CSV files, bound by header name; ragged ones left out."""
    files = _landing(spark, root).where(F.col("path").endswith(".csv"))
    return csvfiles.accepted_records(csvfiles.parse_records(files))


def quarantined_csv_records(spark: SparkSession, root: str) -> DataFrame:
    """Records of the landed CSV files whose field count differs from the header's."""
    files = _landing(spark, root).where(F.col("path").endswith(".csv"))
    return csvfiles.quarantined_records(csvfiles.parse_records(files))


def land_raw_members(spark: SparkSession, root: str) -> DataFrame:
    """Copy each validated archive's primary CSV into the raw zone of this data root; the zone
    afterwards. Names that are already there stay as they are."""
    zone = standing_folder(spark, "raw_members", root)
    return ingest.land_raw_members(spark, _manifest(spark, root), _landing(spark, root), zone)


def ingest_landed_archives(spark: SparkSession, root: str) -> DataFrame:
    """Verify, unpack and parse the enabled datasets that are new in the landing folder; the
    records of all accepted ones."""
    records = take_in(spark, _manifest(spark, root), _landing(spark, root), standing_folder(spark, "extracts", root))
    return records.select("dataset", "member", "record", *spec.CUSTOMER_COLUMNS)


FILE_CHECKSUMS_SQL = "SELECT path, lower(sha256(content)) AS sha256 FROM landing_files"

LIST_CSV_FILES_SQL = "SELECT path, length FROM landing_files WHERE ends_with(path, '.csv')"

FETCH_PLAN_SQL = f"""WITH m AS (
  SELECT dataset, url, dest, regexp_replace(url, '[?#].*$', '') AS bare FROM fetch_manifest WHERE enabled),
p AS (SELECT *, CASE WHEN regexp_matches(bare, '^[A-Za-z][A-Za-z0-9+.-]*://')
  THEN regexp_extract(bare, '^[A-Za-z][A-Za-z0-9+.-]*://[^/]*(.*)$', 1) ELSE bare END AS upath FROM m),
b AS (SELECT *, string_split(upath, '/')[-1] AS base FROM p),
r AS (SELECT dataset, url, COALESCE(dest, '{LANDING_ROOT}' || dataset || '/' ||
  CASE WHEN base = '' OR base IS NULL THEN dataset || '.zip' ELSE base END) AS dest FROM b)
SELECT * FROM r WHERE dest NOT IN (SELECT path FROM landing_files)"""

FILE_SIZE_CHECK_SQL = """
SELECT m.dataset, m.dest, l.length, COALESCE(m.min_bytes, 1) AS min_bytes,
  COALESCE(l.length >= COALESCE(m.min_bytes, 1), false) AS passed
FROM fetch_manifest m LEFT JOIN landing_files l ON l.path = m.dest WHERE m.enabled"""

CHECKSUM_VERIFICATION_SQL = """
SELECT m.dataset, m.expected_sha256 AS expected, lower(sha256(l.content)) AS actual,
  m.expected_sha256 = lower(sha256(l.content)) AS matches
FROM fetch_manifest m JOIN landing_files l ON l.path = m.dest WHERE m.expected_sha256 IS NOT NULL"""
