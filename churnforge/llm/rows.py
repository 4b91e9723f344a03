"""Adding columns to a table with array code, whatever other columns it has."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnforge.llm.textbuffers import slices
from churnforge.session import run_folder


BROADCAST_ROWS = 1_000_000
BYTES_AT_ONCE = 1 << 19  # of text; array code takes about ninety times as much memory


def broadcast_if_small(keys: DataFrame) -> DataFrame:
    """A table of a few numbers a row, written to the work folder, and marked for broadcast if
    it has BROADCAST_ROWS rows at most; otherwise Spark joins it by shuffling."""
    folder = run_folder(keys.sparkSession, "keys")
    keys.write.parquet(folder)
    keys = keys.sparkSession.read.parquet(folder)
    return F.broadcast(keys) if keys.count() <= BROADCAST_ROWS else keys


def add_columns(docs: DataFrame, schema: str, compute: Callable, inputs: tuple[str, ...] = ()) -> DataFrame:
    """``docs`` with the columns of ``schema``, which replace columns of the same name.

    ``compute(rows, data, offsets)`` gets a batch with ``text`` and the ``inputs``, the UTF-8
    bytes of its texts and the rows' offsets in them, and returns an Arrow array per column.
    """
    fields = [f.strip().split(" ")[0] for f in schema.split(", ")]
    if not all(c.isidentifier() for c in docs.columns):
        raise ValueError("column names must be identifiers")
    kept = [c for c in docs.columns if c.lower() not in {f.lower() for f in fields}]
    # A string column of texts travels once, as the text and as itself.
    place = {c: "text" if c.lower() == "text" and kind == "string" else f"kept_{i}"
             for i, (c, kind) in enumerate(docs.dtypes) if c in kept}
    given = docs.select(*[F.col(c).alias(p) for c, p in place.items() if p != "text"], F.col("text").cast("string").alias("text"), *inputs)
    kinds = dict(docs.dtypes)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in slices(batch, limit=BYTES_AT_ONCE):
                yield pa.RecordBatch.from_arrays([*[rows.column(p) for p in place.values()], *compute(rows, data, offsets)],
                                                 [*place.values(), *fields])

    out = given.mapInArrow(run, ", ".join([*[f"{p} {kinds[c]}" for c, p in place.items()], schema]))
    return out.select(*[F.col(p).alias(c) for c, p in place.items()], *fields)
