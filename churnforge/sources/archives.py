"""ZIP archives in the landing folder: members, integrity, unsafe paths, primary CSV.

A ZIP file cannot be split, so each archive is read whole inside one task by a
``mapInPandas`` function using Python's ``zipfile``; archives are spread over
tasks by path. Everything after the member listing (path safety, choice of the
primary CSV, required members) is plain DataFrame work.
"""

from __future__ import annotations

import io
import zipfile
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MEMBER_SCHEMA = ("path string, position int, member string, size long, bad boolean, "
                 "error string")
MEMBER_BYTES_SCHEMA = "path string, member string, data binary"


def is_zip_path(path: Column) -> Column:
    """True for paths ending in '.zip' in any case."""
    return F.lower(path).endswith(".zip")


def _member_rows(path: str, content: bytes, check_crc: bool) -> list[dict]:
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
    except Exception:
        return [dict(path=path, position=None, member=None, size=None, bad=None, error="not_a_zip")]
    rows = []
    with archive:
        for i, info in enumerate(archive.infolist()):
            bad = None
            if check_crc:
                bad = False
                try:
                    with archive.open(info) as fh:
                        while fh.read(1 << 20):
                            pass
                except Exception:
                    bad = True
            rows.append(dict(path=path, position=i, member=info.filename, size=info.file_size,
                             bad=bad, error=None))
    return rows or [dict(path=path, position=None, member=None, size=None, bad=None, error=None)]


def _list_members(batches: Iterator[pd.DataFrame], check_crc: bool) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for path, content in zip(batch["path"], batch["content"]):
            rows.extend(_member_rows(path, bytes(content), check_crc))
        yield pd.DataFrame(rows, columns=["path", "position", "member", "size", "bad", "error"])


def _list_members_fast(batches):
    return _list_members(batches, False)


def _list_members_checked(batches):
    return _list_members(batches, True)


def _archives(landing: DataFrame) -> DataFrame:
    return landing.where(is_zip_path(F.col("path"))).select("path", "content")


def archive_members(landing: DataFrame, check_crc: bool = False, keep_empty: bool = False) -> DataFrame:
    """One row per stored member of every '.zip' file, or one 'not_a_zip' error row.

    An archive without members has no row, or with ``keep_empty`` one with a null member.

    With ``check_crc`` every member is decompressed and ``bad`` marks those whose
    data fails to decompress or whose CRC-32 differs from the stored one.
    """
    fn = _list_members_checked if check_crc else _list_members_fast
    members = _archives(landing).mapInPandas(fn, MEMBER_SCHEMA)
    return members if keep_empty else members.where("member is not null or error is not null")


def archive_integrity(members_checked: DataFrame) -> DataFrame:
    """Per archive: opens as ZIP, the first bad member in stored order, and a verdict.

    ``members_checked`` comes from ``archive_members`` with ``check_crc`` and ``keep_empty``."""
    first_bad = F.min(F.when(F.col("bad"), F.struct("position", "member")))
    return (members_checked.groupBy("path")
            .agg(F.max(F.col("error").isNull()).alias("is_zip"), first_bad.alias("_fb"))
            .select("path", "is_zip", F.col("_fb.member").alias("first_bad_member"),
                    (F.col("is_zip") & F.col("_fb").isNull()).alias("passed")))


def unsafe_member(member: Column) -> Column:
    """True when extracting the member could escape the target folder.

    Absolute paths ('/', '\\' or a drive letter) are unsafe, and so is any path
    whose walk over '/'-separated components ('.' and empty ignored, '..' up one
    level) ever climbs above the start. Components are compared, never string
    prefixes, so '../out2/x' is unsafe and 'a/../x' is safe.
    """
    parts = F.filter(F.split(member, "/"), lambda p: (p != "") & (p != "."))
    lowest = F.aggregate(
        parts, F.struct(F.lit(0).alias("d"), F.lit(0).alias("m")),
        lambda acc, p: F.struct(
            (acc["d"] + F.when(p == "..", -1).otherwise(1)).alias("d"),
            F.least(acc["m"], acc["d"] + F.when(p == "..", -1).otherwise(1)).alias("m")),
        lambda acc: acc["m"])
    absolute = member.startswith("/") | member.startswith("\\") | member.rlike(r"^[A-Za-z]:")
    return absolute | (lowest < 0)


def unsafe_members(members: DataFrame) -> DataFrame:
    """Members of readable archives whose paths are unsafe."""
    return (members.where(F.col("error").isNull() & unsafe_member(F.col("member")))
            .select("path", "member"))


def primary_csv(members: DataFrame, suffix: str = ".csv") -> DataFrame:
    """The first CSV member of each safe, readable archive, by path components."""
    readable = members.where(F.col("error").isNull())
    unsafe = unsafe_members(members).select("path").distinct()
    safe = readable.join(unsafe, "path", "left_anti")
    first = F.min(F.struct(F.split(F.col("member"), "/").alias("parts"), F.col("member"), F.col("size")))
    return (safe.where(F.col("member").endswith(suffix)).groupBy("path").agg(first.alias("f"))
            .select("path", F.col("f.member").alias("member"), F.col("f.size").alias("size")))


def _extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        out = []
        for path, content, member in zip(batch["path"], batch["content"], batch["member"]):
            try:
                with zipfile.ZipFile(io.BytesIO(bytes(content))) as archive:
                    data = archive.read(member)
            except Exception:
                data = None
            out.append(dict(path=path, member=member, data=data))
        yield pd.DataFrame(out, columns=["path", "member", "data"])


def member_bytes(landing: DataFrame, wanted: DataFrame) -> DataFrame:
    """Bytes of chosen members, each once: ``wanted`` holds (path, member)."""
    return (landing.select("path", "content").join(wanted.select("path", "member").distinct(), "path")
            .mapInPandas(_extract, MEMBER_BYTES_SCHEMA))
