"""Removal of passages that occur more than once, in one text or in several.

A passage is a window of 35 words. Searching starts with short windows; only where those are
repeated are windows of twice the length looked at, up to the full length. Below it, one
window stands for each passage: the one with the least hash in it, which is the same wherever
the passage occurs. So few windows are exchanged, and no repeated passage is missed.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnforge.llm.bpe import ragged
from churnforge.llm.rows import add_columns
from churnforge.llm.textbuffers import Words, slices
from churnforge.session import run_folder

PASSAGE_WORDS = 35
LEVELS = 3
BROADCAST_BYTES = 48 << 20


def level_sizes(words: int = PASSAGE_WORDS, levels: int = LEVELS) -> list[int]:
    """Window lengths, each about twice the one before, ending with ``words``."""
    sizes = [words]
    while len(sizes) < levels and sizes[0] > 1:
        sizes.insert(0, -(-sizes[0] // 2))
    return sizes


def spread(ranges: pa.Array, base: np.ndarray, size: int, extra: int) -> np.ndarray:
    """Marks on ``size`` words: for each text, its list of (first, last) word numbers, with
    ``extra`` words more after each; ``base`` is where the texts' words begin."""
    counts = np.diff(ranges.offsets.to_numpy())
    pairs = ranges.flatten()
    first, last = (np.asarray(pairs.field(k)) for k in (0, 1))
    shift = np.repeat(base, counts)
    steps = np.zeros(size + 1, np.int64)
    np.add.at(steps, first + shift, 1)
    np.add.at(steps, last + shift + extra + 1, -1)
    return np.cumsum(steps[:-1]) > 0


def _windows(texts: DataFrame, size: int, passage: int) -> DataFrame:
    """The windows of ``size`` words that stand for the passages starting in each text's
    ``ranges`` (everywhere without that column): their hash, the text's key and the word they
    start at. Of equal texts in a partition, two are enough to show that they repeat."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        met: Counter[int] = Counter()
        for batch in batches:
            for rows, data, offsets in slices(batch):
                words = Words(data, offsets)
                keys = rows.column("key").to_numpy()
                use = np.zeros(len(keys), bool)
                for row, key in enumerate(keys.tolist()):
                    met[key] += 1
                    use[row] = met[key] <= 2
                passages = words.window_fits(passage) & np.repeat(use, words.counts)
                if "ranges" in rows.schema.names:
                    passages &= spread(rows.column("ranges"), words.bounds[:-1], len(passages), 0)
                hashes = words.window_hashes(words.hashes(), size)
                at = np.flatnonzero(passages)
                if size < passage and len(at):
                    choice = np.lib.stride_tricks.sliding_window_view(hashes, passage - size + 1)
                    at = np.unique(at + choice[at].argmin(axis=1))
                owner = np.searchsorted(words.bounds, at, "right") - 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array(hashes[at].view(np.int64)), pa.array(keys[owner]), pa.array((at - words.bounds[owner]).astype(np.int32))],
                    ["window", "key", "place"])

    return texts.mapInArrow(run, "window bigint, key bigint, place int")


def _small(ranges: DataFrame) -> DataFrame:
    """Marked for broadcast if it takes less than BROADCAST_BYTES."""
    size = ranges.agg(F.sum(F.size("ranges") * 16 + 64)).first()[0] or 0
    return F.broadcast(ranges) if size <= BROADCAST_BYTES else ranges


def repeated_ranges(texts: DataFrame, passage: int = PASSAGE_WORDS) -> DataFrame:
    """For each text (columns key, text) with repeated passages, the ranges of word numbers
    that such passages start at: key and ranges, an array of (first, last)."""
    spark = texts.sparkSession
    found = None
    for size in level_sizes(passage):
        chosen = texts if found is None else texts.join(_small(found), "key")
        windows = _windows(chosen, size, passage)
        repeated = windows.groupBy("window").count().where("count > 1").select("window")
        places = windows.join(repeated, "window").groupBy("key").agg(F.sort_array(F.collect_set("place")).alias("at"))
        # A window found at p stands for passages that start up to `back` words before it.
        back = passage - size
        first = F.expr(f"filter(at, (p, i) -> i = 0 or p - at[i - 1] > {back + 1})")
        last = F.expr(f"filter(at, (p, i) -> i = size(at) - 1 or at[i + 1] - p > {back + 1})")
        ranges = F.transform(F.arrays_zip(first.alias("first"), last.alias("last")), lambda r: F.struct(
            F.greatest(r["first"] - back, F.lit(0)).alias("first"), r["last"].alias("last")))
        folder = run_folder(spark, "repeats")
        places.select("key", ranges.alias("ranges")).write.parquet(folder)
        found = spark.read.parquet(folder)
    return found


def remove_repeats(docs: DataFrame, passage: int = PASSAGE_WORDS) -> DataFrame:
    """``docs`` with three more columns: n_words, n_removed and kept_text.

    A word goes if a window of ``passage`` words around it also starts anywhere else, in the
    same text or another; all windows are judged on the input. Words are runs of characters
    other than space and 0x09-0x0D. kept_text is the other words, joined by one space. Of
    equal texts of that many words or more, all lose all words; shorter texts keep theirs.
    Null and empty texts have no words. ``docs`` needs a text column; columns of the new
    names are replaced. An empty table gives no rows.
    """
    keyed = docs.withColumn("text_key", F.xxhash64(F.coalesce(F.col("text").cast("string"), F.lit(""))))
    found = repeated_ranges(keyed.select(F.col("text_key").alias("key"), F.col("text").cast("string")), passage)
    marked = keyed.join(_small(found).withColumnsRenamed({"key": "text_key", "ranges": "repeated_ranges"}),
                        "text_key", "left")

    def compute(rows: pa.RecordBatch, data: np.ndarray, offsets: np.ndarray) -> list[pa.Array]:
        words = Words(data, offsets)
        gone = spread(rows.column("repeated_ranges"), words.bounds[:-1], len(words.start) + passage, passage - 1)[: len(words.start)]
        removed = np.diff(np.concatenate(([0], np.cumsum(gone)))[words.bounds])
        start, end = words.start[~gone], words.end[~gone]
        kept = words.counts - removed
        size = end - start + 1
        text = np.append(data, np.uint8(0x20))[ragged(start, size)]
        text[np.cumsum(size) - 1] = 0x20
        cuts = np.concatenate(([0], np.cumsum(size)))[np.concatenate(([0], np.cumsum(kept)))].tolist()
        text = text.tobytes()
        texts = [text[a: max(a, b - 1)].decode() for a, b in zip(cuts, cuts[1:])]
        return [pa.array(words.counts), pa.array(removed), pa.array(texts, pa.string())]

    out = add_columns(marked, "n_words bigint, n_removed bigint, kept_text string", compute, ("repeated_ranges",))
    return out.drop("text_key", "repeated_ranges")
