"""Landed extracts are taken in once, and their customers scored, whatever lands between runs."""

from __future__ import annotations

import datetime
import io
import zipfile

import pytest

from churnforge import spec
from churnforge.sources import csvfiles, ingest
from churnforge.sources.extracts import quarantined, take_in


def customer(cid, tenure="20", contract="Two year"):
    """An invented record."""
    return ",".join([cid, "Female", "0", "Yes", "No", tenure, "Yes", "No", "DSL", "No", "No", "No", "No", "No", "No",
                     contract, "No", "Mailed check", "50.5", "", "No"])


def extract(*records):
    return "\n".join([",".join(spec.CUSTOMER_COLUMNS), *records]).encode()


def zipped(content):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as z:
        z.writestr("in/customers.csv", content)
    return buffer.getvalue()


@pytest.fixture
def landed(spark):
    def build(files, least=1):
        landing = spark.createDataFrame(
            [(path, datetime.datetime(2026, 1, day), len(c), bytearray(c)) for path, (day, c) in files.items()],
            "path string, modificationTime timestamp, length long, content binary")
        manifest = spark.createDataFrame(
            [(path.split("/")[-1], "u", path, None, None, least, not path.startswith("/off")) for path in dict.fromkeys([*files, "/in/later.csv"])],
            "dataset string, url string, dest string, expected_sha256 string, required_files array<string>, min_bytes long, enabled boolean")
        return manifest, landing
    return build


def test_only_new_files_are_opened(spark, landed, tmp_path, monkeypatch):
    opened = []
    checks = ingest.dataset_checks
    monkeypatch.setattr(ingest, "dataset_checks", lambda m, f: opened.append(sorted(r.path for r in f.select("path").collect())) or checks(m, f))
    files = {"/in/a.csv": (1, extract(customer("C1"), "", " \t", customer("C2"), "too,short")), "/in/b.zip": (2, zipped(extract(customer("C3")))),
             "/in/broken.zip": (2, b"no archive"), "/off/c.csv": (3, extract(customer("C9")))}
    state = str(tmp_path)

    def run():
        return sorted((r.dataset, r.record, r.customerID) for r in take_in(spark, *landed(files), state).collect())

    first = run()
    assert first == [("a.csv", 1, "C1"), ("a.csv", 2, "C2"), ("b.zip", 1, "C3")]
    assert run() == first and len(opened) == 1
    files["/in/later.csv"] = (4, extract(customer("C4")))  # one more, one changed and one gone
    files["/in/a.csv"] = (5, extract(customer("C1", tenure="30")))
    del files["/in/b.zip"]
    assert run() == [("a.csv", 1, "C1"), ("later.csv", 1, "C4")]
    assert opened[1:] == [["/in/a.csv", "/in/later.csv"]]
    ledger = spark.read.parquet(f"{state}/ledger")
    assert {r.dataset for r in ledger.where("not accepted").collect()} == {"broken.zip"}
    assert [(r.record, r.fields) for r in quarantined(spark, state).collect()] == [(3, 2)]


def test_a_run_that_broke_off_is_repeated_without_doubles(spark, landed, tmp_path, monkeypatch):
    files = landed({"/in/a.csv": (1, extract(customer("C1")))})
    with monkeypatch.context() as m:
        m.setattr("churnforge.sources.extracts.log.warning", None)
        m.setattr("churnforge.sources.extracts.F.current_timestamp", None)  # fails after the records, before the ledger
        with pytest.raises(TypeError):
            take_in(spark, *files, str(tmp_path))
    assert take_in(spark, *files, str(tmp_path)).count() == 1


def test_blank_lines_are_no_records():
    content = b'a,b\r\n\r\n \t\r\n1,2\r\n" ",\r\n"x\r\n\r\n y",3\r\n\r\n'
    assert csvfiles.read_records(content) == [["a", "b"], ["1", "2"], [" ", ""], ["x\r\n\r\n y", "3"]]
    assert csvfiles.read_records(b" \n\n") == []
