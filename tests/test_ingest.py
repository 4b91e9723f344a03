"""Landing-folder operators on archives and CSV files built inside the test."""

from __future__ import annotations

import datetime
import hashlib
import io
import zipfile

from pyspark.sql import functions as F

from churnforge import spec
from churnforge.sources import archives, csvfiles, fetch, ingest, landing

HEADER = ",".join(spec.CUSTOMER_COLUMNS)


def _csv(rows, header=HEADER):
    return (header + "\n" + "\n".join(rows) + "\n").encode()


def _record(cid, note="No"):
    vals = [cid, "Female", "1", "No", "Yes", "31", "Yes", "Yes", "Fiber optic", "Yes", "No", "Yes", "No", "Yes", "No",
            "Two year", "No", note, "71.4", "2213.4", "Yes"]
    return ",".join(vals)


def _zip(members: dict, corrupt: str | None = None) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as z:
        for name, data in members.items():
            z.writestr(name, data)
    raw = bytearray(buf.getvalue())
    if corrupt:
        data = members[corrupt]
        at = bytes(raw).find(zipfile.ZipFile(io.BytesIO(bytes(raw))).getinfo(corrupt).filename.encode())
        info = zipfile.ZipFile(io.BytesIO(bytes(raw))).getinfo(corrupt)
        start = info.header_offset + 30 + len(info.filename.encode()) + len(info.extra)
        raw[start + 2] ^= 0xFF
        assert at >= 0 and data
    return bytes(raw)


def _landing(spark, files: dict):
    t = datetime.datetime(2026, 1, 1)
    rows = [(p, t, len(c), bytearray(c)) for p, c in files.items()]
    return spark.createDataFrame(rows, "path string, modificationTime timestamp, length long, content binary")


def _files():
    good = _csv([_record("C1"), _record("C2")])
    # a quoted comma and a quoted line break inside PaymentMethod, plus a ragged row
    tricky = _csv([_record("C3", '"Bank, transfer"'), _record("C4", '"two\nlines"'), "C5,Male"])
    return {
        "/l/one.zip": _zip({"subscribers.csv": good}),
        "/l/nested.ZIP": _zip({"export/readme.txt": b"hi", "export/b/x.csv": good, "export/a/y.csv": good,
                               "export/a.csv": good}),
        "/l/evil.zip": _zip({"ok.csv": good, "../out2/evil.csv": b"x"}),
        "/l/bad_crc.zip": _zip({"a.csv": good, "b.csv": good * 3}, corrupt="b.csv"),
        "/l/random.zip": b"not a zip at all",
        "/l/tricky.csv": tricky,
        "/l/bom.csv": b"\xef\xbb\xbf" + _csv([_record("C6")]),
        "/l/header_only.csv": (HEADER + "\n").encode(),
        "/l/empty.csv": b"",
        "/l/upper.CSV": good,
        "/l/archive.tar": b"tar bytes",
    }


def test_members_and_integrity(spark):
    land = _landing(spark, _files())
    members = archives.archive_members(land, check_crc=True).cache()
    nested = [r["member"] for r in members.where(F.col("path") == "/l/nested.ZIP").orderBy("position").collect()]
    assert nested == ["export/readme.txt", "export/b/x.csv", "export/a/y.csv", "export/a.csv"]
    assert members.where(F.col("path") == "/l/random.zip").first()["error"] == "not_a_zip"
    integrity = {r["path"]: r for r in archives.archive_integrity(members).collect()}
    assert integrity["/l/bad_crc.zip"]["first_bad_member"] == "b.csv"
    assert not integrity["/l/bad_crc.zip"]["passed"] and integrity["/l/one.zip"]["passed"]
    assert integrity["/l/random.zip"]["is_zip"] is False
    unsafe = [(r["path"], r["member"]) for r in archives.unsafe_members(members).collect()]
    assert unsafe == [("/l/evil.zip", "../out2/evil.csv")]
    primary = {r["path"]: r["member"] for r in archives.primary_csv(members).collect()}
    # components compare one by one: "a" sorts before "a.csv", so export/a/y.csv is first
    assert primary == {"/l/one.zip": "subscribers.csv", "/l/nested.ZIP": "export/a/y.csv",
                       "/l/bad_crc.zip": "a.csv"}


def test_empty_archive_is_valid(spark):
    land = _landing(spark, {"/l/none.zip": _zip({})})
    assert archives.archive_members(land).count() == 0
    members = archives.archive_members(land, check_crc=True, keep_empty=True)
    assert [tuple(r) for r in archives.archive_integrity(members).collect()] == [("/l/none.zip", True, None, True)]
    man = _manifest(spark, [("none", "https://h/none.zip", "/l/none.zip", None, None, None, True)])
    assert ingest.validate_datasets(man, land).first()["archive_ok"] is True


def test_datasets_sharing_an_archive_get_each_record_once(spark, tmp_path):
    land = _landing(spark, {"/l/one.zip": _files()["/l/one.zip"]})
    man = _manifest(spark, [(d, "https://h/one.zip", "/l/one.zip", None, None, None, True) for d in ("a", "b")])
    records = ingest.ingest(spark, man, land, str(tmp_path / "shared"))
    assert sorted((r["dataset"], r["record"]) for r in records.collect()) == [("a", 1), ("a", 2), ("b", 1), ("b", 2)]


def test_unsafe_member_rules(spark):
    cases = {"../x": True, "/x": True, "\\x": True, "C:x": True, "../out2/x": True, "a/../x": False,
             "a/./b": False, "a/../../x": True, "./a//b": False, "a/b/../../c": False}
    df = spark.createDataFrame([(k,) for k in cases], "member string")
    got = {r["member"]: r["u"] for r in df.select("member", archives.unsafe_member(F.col("member")).alias("u")).collect()}
    assert got == cases


def test_csv_parsing_and_header_checks(spark):
    land = _landing(spark, _files())
    files = land.where(F.col("path").endswith(".csv"))
    parsed = csvfiles.parse_records(files).cache()
    ok = {(r["path"], r["record"]): r for r in csvfiles.accepted_records(parsed).collect()}
    assert ok[("/l/tricky.csv", 1)]["PaymentMethod"] == "Bank, transfer"
    assert ok[("/l/tricky.csv", 2)]["PaymentMethod"] == "two\nlines"
    assert ok[("/l/bom.csv", 1)]["customerID"] == "C6"
    bad = [(r["path"], r["record"]) for r in csvfiles.quarantined_records(parsed).collect()]
    assert bad == [("/l/tricky.csv", 3)]
    checks = {r["path"]: r for r in csvfiles.header_check(files).collect()}
    assert checks["/l/header_only.csv"]["has_data_row"] is False
    assert checks["/l/empty.csv"]["missing_columns"] == sorted(spec.CUSTOMER_COLUMNS)
    assert checks["/l/tricky.csv"]["passed"]
    assert "/l/upper.CSV" not in checks


def test_list_csv_files_fails_without_csv(spark):
    land = _landing(spark, {"/l/a.zip": b"x"})
    try:
        landing.list_csv_files(land)
    except FileNotFoundError:
        return
    raise AssertionError("expected a failure when no CSV is present")


def _manifest(spark, rows):
    return spark.createDataFrame(rows, "dataset string, url string, dest string, expected_sha256 string, "
                                       "required_files array<string>, min_bytes long, enabled boolean")


def test_validate_and_land(spark, tmp_path):
    files = _files()
    land = _landing(spark, files)
    sha = hashlib.sha256(files["/l/one.zip"]).hexdigest()
    man = _manifest(spark, [
        ("one", "https://h/one.zip", "/l/one.zip", sha, ["subscribers.csv"], 10, True),
        ("upper", "https://h/one.zip", "/l/one.zip", sha.upper(), None, None, True),
        ("small", "https://h/one.zip", "/l/one.zip", None, None, 10 ** 9, True),
        ("evil", "https://h/evil.zip", "/l/evil.zip", None, None, None, True),
        ("missing", "https://h/x.zip", "/l/x.zip", None, None, None, True),
        ("need", "https://h/one.zip", "/l/one.zip", None, ["nope.csv"], None, True),
        ("off", "https://h/one.zip", "/l/one.zip", None, None, None, False),
        ("plain", "https://h/t.csv", "/l/tricky.csv", None, None, None, True),
    ])
    v = {r["dataset"]: r for r in ingest.validate_datasets(man, land).collect()}
    assert v["one"]["passed"] and not v["upper"]["passed"] and v["upper"]["checksum_ok"] is False
    assert v["small"]["size_ok"] is False and v["small"]["checksum_ok"] is None
    assert v["evil"]["archive_ok"] is False and v["missing"]["landed"] is False
    assert v["need"]["required_ok"] is False and "off" not in v
    zone = str(tmp_path / "raw")
    first = {r["raw_name"]: r for r in ingest.land_raw_members(spark, man, land, zone).collect()}
    again = {r["raw_name"]: r for r in ingest.land_raw_members(spark, man, land, zone).collect()}
    assert first == again and list(first) == ["one/subscribers.csv"]
    assert spark.read.parquet(zone).count() == 1
    records = ingest.ingest(spark, man, land, str(tmp_path / "ingest"))
    assert sorted(r["dataset"] for r in records.select("dataset").distinct().collect()) == ["one", "plain"]
    assert ingest.ingest(spark, man, land, str(tmp_path / "ingest")).count() == records.count()
    assert spark.read.parquet(str(tmp_path / "ingest" / "quarantine")).count() == 1


def test_fetch_retries_and_lands_only_complete(spark, tmp_path):
    calls = {}

    def flaky(url, timeout):
        calls[url] = calls.get(url, 0) + 1
        if "always" in url:
            raise IOError("unreachable")
        if "twice" in url and calls[url] < 3:
            raise fetch.IncompleteDownload("cut off")
        return b"payload"

    plan = spark.createDataFrame([("a", "https://h/twice.zip", "/l/twice.zip"),
                                  ("b", "https://h/always.zip", "/l/always.zip")],
                                 "dataset string, url string, dest string")
    waits = []
    got = {r["dataset"]: r for r in fetch.fetch(plan, transport=flaky, sleep=waits.append,
                                                 partitions=1).collect()}
    assert got["a"]["attempts"] == 3 and got["a"]["complete"] and got["a"]["length"] == 7
    assert got["b"]["attempts"] == 3 and not got["b"]["complete"] and "unreachable" in got["b"]["error"]
    table = str(tmp_path / "landing")
    fetched = fetch.fetch(plan, transport=lambda u, t: b"payload" if "twice" in u else (_ for _ in ()).throw(IOError()),
                          sleep=lambda s: None, partitions=1)
    landed = fetch.land_fetched(spark, fetched, table)
    assert [r["path"] for r in landed.collect()] == ["/l/twice.zip"]
    assert fetch.land_fetched(spark, fetched, table).count() == 1


def test_fetch_plan_resolves_destinations(spark):
    man = _manifest(spark, [
        ("q", "https://m/get?file=q", None, None, None, None, True),
        ("e", "https://m/dir/", None, None, None, None, True),
        ("d", "https://m/a/export.zip#frag", None, None, None, None, True),
        ("landed", "https://m/x.zip", "/l/one.zip", None, None, None, True),
    ])
    land = _landing(spark, {"/l/one.zip": b"z"})
    plan = {r["dataset"]: r["dest"] for r in landing.fetch_plan(man, land, "/data/landing/").collect()}
    assert plan == {"q": "/data/landing/q/get", "e": "/data/landing/e/e.zip",
                    "d": "/data/landing/d/export.zip"}
