"""Packing of tokenized documents into sequences of a fixed length, by pattern fitting.

The plan is made on the histogram of piece lengths, which has at most ``capacity``
entries however many documents there are. Patterns of up to four length classes that
fill a sequence are enumerated, and non-negative least squares fits how often to repeat
each so that together they use up the histogram. The repeats are rounded, the patterns
are filled with exact lengths (the last place takes the longest piece that fits), and
what is left is packed best fit first. Spark then deals the planned places out to the
pieces by their rank among pieces of equal length.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnforge.llm.bpe import load_encoder
from churnforge.llm.textbuffers import slices
from churnforge.session import run_folder

CLASSES = 64
MOST_IN_PATTERN = 4
END_ID = 1


def nonnegative_least_squares(a: np.ndarray, b: np.ndarray, rounds: int = 500) -> np.ndarray:
    """x >= 0 that minimises |a x - b|, by the active-set method of Lawson and Hanson."""
    x, active = np.zeros(a.shape[1]), np.zeros(a.shape[1], bool)
    floor = 1e-9 * max(1.0, float(np.abs(a.T @ b).max(initial=0)))
    for _ in range(rounds):
        gain = np.where(active, -np.inf, a.T @ (b - a @ x))
        if gain.max(initial=-np.inf) <= floor:
            break
        active[gain.argmax()] = True
        while True:
            trial = np.zeros_like(x)
            trial[active] = np.linalg.lstsq(a[:, active], b, rcond=None)[0]
            low = active & (trial <= 0)
            if not low.any():
                break
            step = np.min(x[low] / np.maximum(x[low] - trial[low], 1e-300))
            x += step * (trial - x)
            active &= x > 1e-12
            x[~active] = 0
        x = trial
    return x


def length_patterns(classes: int = CLASSES, most: int = MOST_IN_PATTERN) -> list[tuple[int, ...]]:
    """All falling tuples of up to ``most`` class numbers that add up to ``classes``."""
    def grow(left: int, top: int, places: int) -> Iterator[tuple[int, ...]]:
        if left == 0:
            yield ()
        elif places:
            for c in range(min(left, top), 0, -1):
                for rest in grow(left - c, c, places - 1):
                    yield (c, *rest)
    return list(grow(classes, classes, most))


class SequencePlan:
    """Places for a histogram of lengths: runs of pieces of one length, by rank, that go to
    consecutive sequences at one offset. ``runs`` rows: length, first rank, count, first
    sequence, offset."""

    def __init__(self, histogram: dict[int, int], capacity: int):
        self.capacity = capacity
        self.left = np.zeros(capacity + 1, np.int64)
        for length, n in histogram.items():
            self.left[length] = n
        self.rank = np.zeros(capacity + 1, np.int64)
        self.runs: list[tuple[int, int, int, int, int]] = []
        self.sequences = 0
        self.open: dict[int, list[tuple[int, int]]] = defaultdict(list)  # room left: (first sequence, count)
        self._fit_patterns()
        self._pack_rest()

    def _place(self, length: int, count: int, sequence: int, offset: int) -> None:
        self.runs.append((length, int(self.rank[length]), count, sequence, offset))
        self.rank[length] += count
        self.left[length] -= count

    def _fit_patterns(self) -> None:
        width = -(-self.capacity // CLASSES)
        lengths = np.arange(self.capacity + 1)
        counts = np.bincount(-(-lengths // width), self.left, CLASSES + 1)[1:]
        if not counts.any():
            return
        patterns = length_patterns()
        uses = np.array([np.bincount(p, minlength=CLASSES + 1)[1:] for p in patterns], float).T
        weight = np.arange(1, CLASSES + 1) / CLASSES  # a long piece left over costs more
        repeats = np.rint(nonnegative_least_squares(uses * weight[:, None], counts * weight)).astype(int)
        for k in np.argsort([-p[0] for p in patterns], kind="stable"):
            self._fill(patterns[k], int(repeats[k]), width)

    def _fill(self, pattern: tuple[int, ...], repeats: int, width: int) -> None:
        while repeats > 0:
            room, members = self.capacity, []
            for place, c in enumerate(pattern):
                top = room if place == len(pattern) - 1 else min(room, c * width)
                free = self.left[: top + 1].copy()
                for m in members:
                    if m <= top:
                        free[m] -= 1
                fits = np.flatnonzero(free > 0)
                if not len(fits) or place == 0 and fits[-1] <= (c - 1) * width:
                    break
                members.append(int(fits[-1]))
                room -= members[-1]
            if len(members) < len(pattern):
                return
            count = min(repeats, *(int(self.left[m]) // members.count(m) for m in members))
            offset = 0
            for m in members:
                self._place(m, count, self.sequences, offset)
                offset += m
            self.open[room].append((self.sequences, count))
            self.sequences += count
            repeats -= count

    def _pack_rest(self) -> None:
        rooms = np.zeros(self.capacity + 1, bool)
        rooms[[r for r, groups in self.open.items() if groups]] = True
        for length in range(self.capacity, 0, -1):
            while n := int(self.left[length]):
                fits = np.flatnonzero(rooms[length:])
                if len(fits):
                    room = length + int(fits[0])
                    sequence, count = self.open[room].pop()
                    used = min(n, count)
                    if used < count:
                        self.open[room].append((sequence + used, count - used))
                    rooms[room] = bool(self.open[room])
                    self._place(length, used, sequence, self.capacity - room)
                    rest = room - length
                else:
                    each = min(n, self.capacity // length)
                    sequence, used = self.sequences, n // each
                    self.sequences += used
                    for k in range(each):
                        self._place(length, used, sequence, k * length)
                    rest = self.capacity - each * length
                self.open[rest].append((sequence, used))
                rooms[rest] = True


def cut_pieces(docs: DataFrame, tokenizer: str, capacity: int) -> DataFrame:
    """Every document's ids and the closing id, cut into pieces of ``capacity`` tokens where
    it is longer: doc_id, piece, start, length, ids_crc32 (little-endian unsigned 32-bit ids),
    and the piece's partition and rank among its pieces of that length."""
    schema = ("doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, "
              "part int, part_rank bigint")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = load_encoder(tokenizer), TaskContext.get().partitionId()
        met = np.zeros(capacity + 1, np.int64)
        for batch in batches:
            for rows, _, _ in slices(batch):
                ids, counts = encoder.encode([t or "" for t in rows.column("text").to_pylist()])
                ids = np.insert(ids, np.cumsum(counts), END_ID).astype("<u4")
                sizes = counts + 1
                pieces = -(-sizes // capacity)
                owner = np.repeat(np.arange(len(sizes)), pieces)
                piece = np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                start = piece * capacity
                length = np.minimum(sizes[owner] - start, capacity)
                at = (np.cumsum(sizes) - sizes)[owner] + start
                crc = [zlib.crc32(ids[a: a + n]) for a, n in zip(at.tolist(), length.tolist())]
                order = np.argsort(length, kind="stable")
                heads = np.searchsorted(length[order], length[order])
                rank = np.empty_like(length)
                rank[order] = np.arange(len(order)) - heads + met[length[order]]
                met += np.bincount(length, minlength=capacity + 1)
                doc = rows.column("doc_id").take(pa.array(owner))
                yield pa.RecordBatch.from_arrays(
                    [doc, pa.array(piece, pa.int32()), pa.array(start), pa.array(length), pa.array(crc, pa.int64()),
                     pa.array(np.full(len(owner), part, np.int32)), pa.array(rank)],
                    ["doc_id", "piece", "start", "length", "ids_crc32", "part", "part_rank"])

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(run, schema)


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 4096) -> DataFrame:
    """Pack all documents into as few sequences of at most ``capacity`` tokens as the plan finds.

    ``docs`` needs doc_id and text; other columns are ignored. A null or empty text is the
    closing id alone, repeated rows are packed each, and an empty table gives no rows.
    Only documents longer than a sequence are cut. Returns a row per piece: doc_id, piece,
    start, length, ids_crc32, sequence_id and offset.

    Pieces are written once to the work folder, so that ranks stay the same if an executor
    is lost. The driver holds the length histogram and the plan, whose sizes depend on
    ``capacity`` alone.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "packing")
    cut_pieces(docs, tokenizer, capacity).write.parquet(folder)
    pieces = spark.read.parquet(folder)
    by_part = pieces.groupBy("length", "part").agg(F.count("*").alias("n"))
    histogram = {r.length: r.n for r in by_part.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    runs = np.array(sorted(SequencePlan(histogram, capacity).runs), np.int64).reshape(-1, 5)
    places = spark.sparkContext.broadcast((runs[:, 0] << 44 | runs[:, 1], runs[:, 1], runs[:, 3], runs[:, 4]))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    shift = by_part.select("length", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))
    ranked = pieces.join(shift, ["length", "part"]).select(
        "doc_id", "piece", "start", "length", "ids_crc32", (F.col("earlier") + F.col("part_rank")).alias("rank"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, first, sequence, offset = places.value
        for batch in batches:
            length, rank = batch.column("length").to_numpy(), batch.column("rank").to_numpy()
            at = np.searchsorted(keys, length << 44 | rank, "right") - 1
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:5], pa.array(sequence[at] + rank - first[at]), pa.array(offset[at])],
                ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"])

    return ranked.mapInArrow(run, "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, "
                                  "sequence_id bigint, offset bigint")
