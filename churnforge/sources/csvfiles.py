"""RFC 4180 CSV files held as bytes: header checks and parsing by header name.

Quoted fields may hold commas and line breaks, so a CSV file is parsed whole
inside one task (``mapInPandas`` with Python's ``csv`` module); files are spread
over tasks. Records are bound to the customer columns by header name, in any
column order; a record whose field count differs from the header's is
quarantined rather than guessed at.
"""

from __future__ import annotations

import csv
import io
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnforge import spec

HEADER_SCHEMA = "path string, header array<string>, records long"


def decode(content: bytes) -> str:
    """UTF-8 text with a leading byte-order mark dropped."""
    return bytes(content).decode("utf-8-sig", errors="replace")


def read_records(content: bytes) -> list[list[str]]:
    """All records of a CSV text. A line outside quotes that is empty or holds only spaces and
    tabs is no record; a quoted blank field is one."""
    text = decode(content)
    csv.field_size_limit(max(csv.field_size_limit(), len(text)))
    records: list[list[str]] = []

    def lines() -> Iterator[str]:
        finished = 0  # records that were complete when the last line was handed on
        begins = True
        for line in io.StringIO(text, newline=""):
            if begins or len(records) > finished:
                begins = not line.strip(" \t\r\n")
                if begins:
                    continue
                finished = len(records)
            yield line

    for record in csv.reader(lines(), strict=False):
        records.append(record)
    return records


def _headers(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        out = []
        for path, content in zip(batch["path"], batch["content"]):
            recs = read_records(content) if content is not None else []
            out.append(dict(path=path, header=recs[0] if recs else [],
                            records=max(len(recs) - 1, 0)))
        yield pd.DataFrame(out, columns=["path", "header", "records"])


def csv_headers(files: DataFrame) -> DataFrame:
    """Per file (path, content): its header names and the number of records after it."""
    return files.select("path", "content").mapInPandas(_headers, HEADER_SCHEMA)


def header_check(files: DataFrame, required: Sequence[str] = spec.CUSTOMER_COLUMNS) -> DataFrame:
    """Per file: has a data row, the required columns missing from the header, a verdict."""
    need = F.array(*[F.lit(c) for c in required])
    h = csv_headers(files)
    missing = F.array_sort(F.array_except(need, F.col("header")))
    return h.select("path", (F.col("records") > 0).alias("has_data_row"),
                    missing.alias("missing_columns")).select(
        "*", (F.col("has_data_row") & (F.size("missing_columns") == 0)).alias("passed"))


def _record_schema(columns: Sequence[str], key: str) -> str:
    cols = ", ".join(f"`{c}` string" for c in columns)
    return f"{key} string, record long, fields int, ragged boolean, {cols}"


def _parser(columns: Sequence[str], key: str):
    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [key, "record", "fields", "ragged", *columns]
        for batch in batches:
            out = []
            for k, content in zip(batch[key], batch["content"]):
                if content is None:
                    continue
                recs = read_records(content)
                if not recs:
                    continue
                header = recs[0]
                where = {}
                for i, h in enumerate(header):
                    where.setdefault(h, i)
                for n, rec in enumerate(recs[1:], start=1):
                    row = {key: k, "record": n, "fields": len(rec), "ragged": len(rec) != len(header)}
                    for c in columns:
                        i = where.get(c)
                        v = rec[i] if (i is not None and not row["ragged"]) else None
                        row[c] = v if v != "" else None
                    out.append(row)
            yield pd.DataFrame(out, columns=names)
    return parse


def parse_records(files: DataFrame, key: str = "path",
                  columns: Sequence[str] = spec.CUSTOMER_COLUMNS) -> DataFrame:
    """Every record of every file (key, content) bound by header name, ragged ones flagged.

    Columns absent from the header are null, extra columns are ignored, empty
    fields are null and other text is kept exactly.
    """
    return files.select(key, "content").mapInPandas(_parser(columns, key), _record_schema(columns, key))


def accepted_records(parsed: DataFrame, key: str = "path",
                     columns: Sequence[str] = spec.CUSTOMER_COLUMNS) -> DataFrame:
    return parsed.where(~F.col("ragged")).select(key, "record", *columns)


def quarantined_records(parsed: DataFrame, key: str = "path") -> DataFrame:
    return parsed.where(F.col("ragged")).select(key, "record", "fields")
