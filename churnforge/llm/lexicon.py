"""BPE encoding and decoding through a lexicon of frequent words.

The pieces that make up most of a corpus are compiled, with their ids, into a minimal
acyclic transducer: an automaton that shares prefixes and suffixes and whose outputs
along a path add up to the word's number. It is written to the shared work folder, sent
to the executors as a file and mapped into memory there. All pieces of a batch walk it
together, one byte a step; pieces that it doesn't hold are merged exactly. The lexicon
therefore decides how fast texts are encoded, never which ids they get.
"""

from __future__ import annotations

import io
import os
import uuid
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnforge.llm.bpe import BytePairEncoder, load_encoder, ragged
from churnforge.llm.textbuffers import _BASE, _BYTE_CODE, _span_hashes, slices
from churnforge.session import work_root

SHARE = 1e-6
PIECES_PER_PARTITION = 50_000


def frequent_pieces(docs: DataFrame, tokenizer: str, share: float = SHARE) -> list[bytes]:
    """The pieces that are at least ``share`` of all pieces in all texts, so at most 1 / share.

    Each partition counts all its pieces and reports its most frequent ones."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, counts, total = load_encoder(tokenizer), Counter(), 0
        for batch in batches:
            for rows, _, _ in slices(batch):
                data, start, end, _ = encoder.pieces([t or "" for t in rows.column(0).to_pylist()])
                if not len(start):
                    continue
                _, one, n = np.unique(_span_hashes(_BYTE_CODE[data], start, end, _BASE), return_index=True, return_counts=True)
                total += len(start)
                raw, often = data.tobytes(), n > 1
                for a, b, k in zip(start[one[often]].tolist(), end[one[often]].tolist(), n[often].tolist()):
                    counts[raw[a:b]] += k
                if len(counts) > 8 * PIECES_PER_PARTITION:
                    counts = Counter(dict(counts.most_common(4 * PIECES_PER_PARTITION)))
        top = counts.most_common(PIECES_PER_PARTITION)
        yield pa.RecordBatch.from_arrays([pa.array([None, *(p for p, _ in top)], pa.binary()),
                                          pa.array([total, *(n for _, n in top)], pa.int64())], ["piece", "n"])

    counted = docs.select(F.col("text").cast("string")).mapInArrow(run, "piece binary, n bigint")
    counted = counted.groupBy("piece").agg(F.sum("n").alias("n")).persist()
    total = counted.where("piece is null").agg(F.sum("n")).first()[0] or 0
    rows = counted.where(F.col("piece").isNotNull() & (F.col("n") >= share * total)).select("piece").collect()
    counted.unpersist()
    return sorted(bytes(r.piece) for r in rows)


def _minimal_states(words: list[bytes]) -> tuple[list[tuple[bool, tuple]], list[int]]:
    """States of the smallest automaton for sorted words, children first (the start is the
    last), and how many words can be completed from each."""
    numbers: dict[tuple, int] = {}
    reach: list[int] = []
    path: list[list] = [[False, []]]
    before = b""

    def close(depth: int) -> None:
        while len(path) > depth:
            final, edges = path.pop()
            key = (final, tuple(edges))
            if key not in numbers:
                numbers[key] = len(reach)
                reach.append(final + sum(reach[t] for _, t in edges))
            if path:
                path[-1][1].append((before[len(path) - 1], numbers[key]))

    for word in words:
        common = len(os.path.commonprefix([before, word]))
        close(common + 1)
        path.extend([False, []] for _ in range(len(word) - common))
        path[-1][0] = True
        before = word
    close(0)
    return list(numbers), reach


def compile_transducer(words: list[bytes], ids: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """One array of 32-bit numbers holding the transducer for sorted, distinct words: its
    cells (a state's edge for byte b lies in cell base[state] + b) and each word's ids."""
    states, reach = _minimal_states(words)
    base = np.zeros(len(states), np.int64)
    free = np.ones(1 << 12, bool)
    cells: list[tuple[int, int, int, int]] = []
    low = 0
    for s in sorted(range(len(states)), key=lambda s: -len(states[s][1])):
        final, edges = states[s]
        if not edges:
            continue
        keys = np.array([b for b, _ in edges])
        while True:
            if len(free) < low + 1024:
                free = np.concatenate((free, np.ones(len(free), bool)))
            spots = low + np.flatnonzero(free[low: len(free) - 512])
            spots = spots[spots >= keys[0]] - keys[0]
            fits = np.flatnonzero(free[spots[:64, None] + keys].all(axis=1)) if len(spots) else spots
            if not len(fits) and len(spots):
                fits = np.flatnonzero(free[spots[:, None] + keys].all(axis=1))
            if len(fits):
                base[s] = spots[fits[0]]
                break
            free = np.concatenate((free, np.ones(len(free), bool)))
        free[base[s] + keys] = False
        if len(edges) == 1:  # the rest have one edge each and fill the gaps in order
            low = max(low, int(base[s]))
        number = int(final)
        for b, t in edges:
            cells.append((int(base[s]) + b, s, t, number))
            number += reach[t]
    size = len(free) + 256
    owner, target, output = np.full(size, -1, np.int32), np.zeros(size, np.int32), np.zeros(size, np.int32)
    if cells:
        at, owners, targets, outputs = np.array(cells).T
        owner[at], target[at], output[at] = owners, targets, outputs
    parts = [base, [f for f, _ in states], owner, target, output, np.cumsum(sizes) - sizes, sizes, ids,
             [max(map(len, words), default=0)]]
    return np.concatenate([[len(parts)], [len(p) for p in parts], *parts]).astype(np.int32)


class Transducer:
    """A compiled lexicon: finds the numbers, and so the ids, of many words at once."""

    def __init__(self, stored: np.ndarray):
        ends = 1 + stored[0] + np.cumsum(stored[1: 1 + stored[0]])
        (self.base, self.final, self.owner, self.target, self.output, self.first, self.size, self.ids,
         longest) = (stored[a:b] for a, b in zip([1 + stored[0], *ends], ends))
        self.longest = int(longest[0])

    def numbers(self, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Each byte span's number among the words, or -1."""
        found = np.full(len(start), -1, np.int32)
        left = end - start
        going = np.flatnonzero((left <= self.longest) & (left > 0))
        at, left = start[going], left[going]
        state, number = np.full(len(going), len(self.base) - 1, np.int32), np.zeros(len(going), np.int32)
        while len(going):
            cell = self.base[state] + data[at]
            on = self.owner[cell] == state
            going, at, left, cell = going[on], at[on] + 1, left[on] - 1, cell[on]
            number, state = number[on] + self.output[cell], self.target[cell]
            over = left == 0
            ended = over & (self.final[state] > 0)
            found[going[ended]] = number[ended]
            rest = ~over
            going, at, left, state, number = going[rest], at[rest], left[rest], state[rest], number[rest]
        return found

    def encode_pieces(self, encoder: BytePairEncoder, data: np.ndarray, start: np.ndarray,
                      end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the pieces end to end and the number of ids of each; other words are merged."""
        number = self.numbers(data, start, end)
        other = np.flatnonzero(number < 0)
        first, sizes = self.first[number].astype(np.int64), self.size[number].astype(np.int64)
        ids, size = encoder.encode_pieces(data, start[other], end[other])
        first[other], sizes[other] = len(self.ids) + np.cumsum(size) - size, size
        return np.concatenate((self.ids, ids))[ragged(first, sizes)], sizes


def publish(spark: SparkSession, array: np.ndarray) -> str:
    """Write an array to the shared work folder and send it to every executor; returns the
    name under which SparkFiles has it."""
    held = io.BytesIO()
    np.save(held, array)
    name = f"lexicon-{uuid.uuid4().hex}.npy"
    target = spark._jvm.org.apache.hadoop.fs.Path(f"{work_root(spark)}/{name}")
    files = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    out = files.create(target)
    out.write(bytearray(held.getvalue()))
    out.close()
    spark.sparkContext.addFile(files.makeQualified(target).toString())
    return name


@lru_cache(maxsize=1)
def _mapped(name: str) -> Transducer:
    return Transducer(np.load(SparkFiles.get(name), mmap_mode="r"))


def build_lexicon(docs: DataFrame, tokenizer: str, share: float = SHARE) -> str:
    """Compile the frequent pieces of ``docs`` and publish them; returns the file's name."""
    words = frequent_pieces(docs, tokenizer, share)
    ends = np.cumsum([len(w) for w in words], dtype=np.int64)
    data = np.frombuffer(b"".join(words), np.uint8)
    ids, sizes = load_encoder(tokenizer).merge(data, np.concatenate(([0], ends))[:-1] if words else ends, ends)
    return publish(docs.sparkSession, compile_transducer(words, ids, sizes))


def encode_documents(docs: DataFrame, tokenizer: str, share: float = SHARE) -> DataFrame:
    """Encode every whole text with a byte-level tokenizer file and decode it again.

    ``docs`` needs doc_id and text; other columns are ignored. Returns doc_id, token_ids
    (as the tokenizers library gives them, without added special tokens) and decoded_text.
    A null or empty text has no ids and decodes to the empty text; repeated rows are
    encoded each; an empty table gives no rows. ``tokenizer`` must be readable by executors.
    """
    lexicon = build_lexicon(docs, tokenizer, share)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, transducer = load_encoder(tokenizer), _mapped(lexicon)
        spelled, sizes = encoder.spelling()
        first = np.cumsum(sizes) - sizes
        for batch in batches:
            for rows, _, _ in slices(batch):
                ids, counts = encoder.encode([t or "" for t in rows.column("text").to_pylist()],
                                             lambda *a: transducer.encode_pieces(encoder, *a))
                ends = np.concatenate(([0], np.cumsum(counts)))
                data = spelled[ragged(first[ids], sizes[ids])].tobytes()
                cuts = np.concatenate(([0], np.cumsum(sizes[ids])))[ends].tolist()
                texts = [data[a:b].decode("utf-8", "replace") for a, b in zip(cuts, cuts[1:])]
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), pa.ListArray.from_arrays(ends.astype(np.int32), ids), pa.array(texts, pa.string())],
                    ["doc_id", "token_ids", "decoded_text"])

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id bigint, token_ids array<int>, decoded_text string")
