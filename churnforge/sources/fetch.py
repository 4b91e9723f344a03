"""Fetching planned datasets with retries, landing only complete downloads.

Each planned row is fetched inside a task (``mapInPandas``), so many datasets
download in parallel across executors. A fetch makes up to ``attempts``
tries, waiting ``backoff ** attempt`` seconds between them. A download is
complete when its byte count matches the length the server announced (when it
announced one); only complete downloads are landed.
"""

from __future__ import annotations

import hashlib
import time
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnforge.session import read_existing

FETCH_SCHEMA = ("dataset string, url string, dest string, attempts int, complete boolean, "
                "error string, length long, sha256 string, content binary")


class IncompleteDownload(IOError):
    """The connection ended before the announced number of bytes arrived."""


def urllib_transport(url: str, timeout: float) -> bytes:
    """Fetch a URL (http, https, file) and check it against its announced length."""
    with urllib.request.urlopen(url, timeout=timeout) as response:
        data = response.read()
        announced = response.headers.get("Content-Length")
    if announced is not None and int(announced) != len(data):
        raise IncompleteDownload(f"received {len(data)} of {announced} bytes")
    return data


def _fetcher(transport: Callable[[str, float], bytes], attempts: int, backoff: float,
             timeout: float, sleep: Callable[[float], None]):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for dataset, url, dest in zip(batch["dataset"], batch["url"], batch["dest"]):
                data, error, tries = None, None, 0
                for attempt in range(attempts):
                    tries = attempt + 1
                    try:
                        data = transport(url, timeout)
                        error = None
                        break
                    except Exception as exc:
                        error = f"{type(exc).__name__}: {exc}"
                        if attempt + 1 < attempts:
                            sleep(backoff ** (attempt + 1))
                out.append(dict(dataset=dataset, url=url, dest=dest, attempts=tries,
                                complete=data is not None, error=error,
                                length=len(data) if data is not None else None,
                                sha256=hashlib.sha256(data).hexdigest() if data is not None else None,
                                content=data))
            yield pd.DataFrame(out, columns=["dataset", "url", "dest", "attempts", "complete",
                                             "error", "length", "sha256", "content"])
    return run


def fetch(plan: DataFrame, transport: Callable[[str, float], bytes] = urllib_transport,
          attempts: int = 3, backoff: float = 2.0, timeout: float = 30.0,
          sleep: Callable[[float], None] = time.sleep, partitions: int | None = None) -> DataFrame:
    """Fetch every planned row (dataset, url, dest): attempts, error and content per row.

    Rows are spread over ``partitions`` tasks (default: one per row up to the
    shuffle partition count) so slow servers do not serialise the downloads.
    """
    spark = plan.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    spread = plan.select("dataset", "url", "dest").repartition(n, "dataset")
    return spread.mapInPandas(_fetcher(transport, attempts, backoff, timeout, sleep), FETCH_SCHEMA)


def land_fetched(spark: SparkSession, fetched: DataFrame, landing_table: str) -> DataFrame:
    """Append complete downloads to a landing table (binary-file shape), skipping landed paths."""
    rows = fetched.where(F.col("complete")).select(
        F.col("dest").alias("path"), F.current_timestamp().alias("modificationTime"),
        "length", "content")
    existing = read_existing(spark, landing_table)
    if existing is not None:
        rows = rows.join(existing.select("path"), "path", "left_anti")
    rows.write.mode("append").parquet(landing_table)
    return spark.read.parquet(landing_table)
