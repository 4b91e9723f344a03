"""The tree of shared conversation starts, found in sorted order without building a tree.

Conversations are sorted by their turns, so those that begin alike stand together. Each block of
the sorted order keeps the lengths of its neighbours' common starts (LCPs), and a sparse table of
their range minima. Every distinct start then looks up, by binary search and independently of all
others, how far to the left and right conversations share it. Sums over a start's members and
over the starts below it are differences of running totals.

Blocks hold a bounded number of turns. Only starts at the edge of a block may go on in the next
one; their parts are added up afterwards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnforge.llm.rows import broadcast_if_small
from churnforge.llm.textbuffers import _WORD_BASE, _span_hashes
from churnforge.session import run_folder

BLOCK_TURNS = 1 << 18
PIECE = 1024

_PARTS = ("conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, n_children bigint, n_leaves bigint, "
          "saved_tokens bigint, ends array<bigint>, key bigint, parent_key bigint, block bigint, tokens_above bigint, "
          "tokens_here bigint, at_end boolean, is_last boolean")


def turn_sequences(conversations: DataFrame) -> DataFrame:
    """One row per conv_id with its turns in order: a hash of role and text, and the text's words.

    Turns are ordered by number, null first; turns of one number by role, then by hash. A null
    role or text counts as empty. Rows without a conv_id belong to no conversation and are left
    out. A conversation's turns, 16 bytes each, must fit in a task.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    turns = conversations.where("conv_id is not null").select(
        F.col("conv_id").cast("bigint"), F.struct(
            F.col("turn").cast("bigint").alias("turn"), role.alias("role"), F.xxhash64(role, text).alias("code"),
            F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("bigint").alias("words")).alias("turn"))
    ordered = F.array_sort(F.collect_list("turn"), lambda a, b: F.when(a["turn"].isNull() & b["turn"].isNotNull(), -1).when(
        a["turn"].isNotNull() & b["turn"].isNull(), 1).when(a["turn"] < b["turn"], -1).when(a["turn"] > b["turn"], 1).when(
        a["role"] < b["role"], -1).when(a["role"] > b["role"], 1).when(a["code"] < b["code"], -1).when(a["code"] > b["code"], 1).otherwise(0))
    return turns.groupBy("conv_id").agg(ordered.alias("turns")).select(
        "conv_id", F.expr("transform(turns, t -> struct(t.code as code, t.words as words))").alias("turns"))


def range_minima(values: np.ndarray) -> np.ndarray:
    """Row k holds, at i, the least of the 2**k values from i on."""
    table = [values]
    while 2 ** len(table) <= len(values):
        half = 2 ** (len(table) - 1)
        table.append(np.minimum(table[-1], np.append(table[-1][half:], np.full(half, table[-1][-1]))))
    return np.stack(table)


def extents(minima: np.ndarray, at: np.ndarray, depth: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first and last sequence that share the first ``depth`` turns with the one ``at``.
    ``minima`` has the range minima of the neighbours' common lengths, each beside the later one."""
    first, last, n = at.copy(), at.copy(), minima.shape[1]
    for k in range(len(minima) - 1, -1, -1):
        step = 1 << k
        fits = last + step < n
        fits &= minima[k, np.where(fits, last + 1, 0)] >= depth
        last[fits] += step
        fits = first - step >= 0
        fits &= minima[k, np.where(fits, first - step + 1, 0)] >= depth
        first[fits] -= step
    return first, last


def _common(codes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many turns each sequence shares with the one before it; none for the first."""
    length = np.diff(offsets)
    common = np.zeros(len(length), np.int64)
    pair = np.arange(1, len(length))
    while len(pair):
        depth = common[pair[0]]
        pair = pair[np.minimum(length[pair], length[pair - 1]) > depth]
        pair = pair[codes[offsets[pair] + depth] == codes[offsets[pair - 1] + depth]]
        common[pair] += 1
    return common


def block_starts(conv: np.ndarray, codes: np.ndarray, words: np.ndarray, offsets: np.ndarray, block: int) -> pa.RecordBatch:
    """All distinct starts of a block of sorted sequences; see _PARTS. Those that reach the first
    or last sequence have a key, and their sums still lack what follows from other blocks."""
    n, length, common = len(conv), np.diff(offsets), _common(codes, offsets)
    # A start is described at the first sequence that has it.
    least = common + 1
    least[0] = 0
    count = length - least + 1
    begin = np.cumsum(count) - count
    at = np.repeat(np.arange(n), count)
    depth = np.arange(len(at)) - np.repeat(begin - least, count)

    minima = range_minima(common)
    _, last = extents(minima, at, depth)
    members = last - at + 1
    ids, level = range_minima(conv), np.frexp(members)[1] - 1
    smallest = np.minimum(ids[level, at], ids[level, last + 1 - (1 << level)])

    total = np.concatenate(([0], np.cumsum(words)))
    tokens = lambda i, d: total[offsets[i] + d] - total[offsets[i]]
    shared = np.cumsum(tokens(np.arange(n), common))
    above = tokens(at, np.maximum(depth - 1, 0))
    leaf = np.append(common[1:] < length[:-1], True)
    leaves = np.concatenate(([0], np.cumsum(leaf)))
    branch = np.flatnonzero(length > common)
    branch = np.sort(common[branch[branch > 0]] * n + branch[branch > 0])
    children = (length[at] > depth) + np.searchsorted(branch, depth * n + last, "right") - np.searchsorted(branch, depth * n + at, "right")
    copies = np.diff(np.append(np.flatnonzero(np.append(True, (common[1:] < length[1:]) | (length[1:] != length[:-1]))), n))
    ended = np.zeros(len(at) + 1, np.int32)
    ended[1:][depth == length[at]] = copies

    edge = (at == 0) | (last == n - 1)
    parent = np.maximum(depth - 1, 0)
    up = extents(minima, at, parent)[0]
    up = begin[up] + parent - least[up]
    keys = np.zeros(len(at), np.int64)
    keys[edge] = _span_hashes(codes.view(np.uint64), offsets[at[edge]], offsets[at[edge]] + depth[edge], _WORD_BASE).view(np.int64)
    whole = ~edge
    return pa.RecordBatch.from_arrays([
        pa.array(smallest), pa.array(depth), pa.array(smallest[up], mask=edge[up] | (depth == 0)), pa.array(members),
        pa.array(children), pa.array(leaves[last + 1] - leaves[at]),
        pa.array(shared[last] - shared[at] - np.where(whole, (members - 1) * above, 0)),
        pa.ListArray.from_arrays(pa.array(np.cumsum(ended), pa.int32()), pa.array(conv)),
        pa.array(keys, mask=whole), pa.array(keys[up], mask=~edge[up] | (depth == 0)), pa.array(np.full(len(at), block), mask=whole),
        pa.array(above), pa.array(tokens(at, depth)), pa.array(last == n - 1), pa.array((last == n - 1) & (depth == length[-1]))],
        [f.split(" ")[0] for f in _PARTS.split(", ")])


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut a sorted partition into blocks, numbered in the order of the whole table."""
    block, held, size = TaskContext.get().partitionId() << 32, [], 0

    def starts() -> pa.RecordBatch:
        table = pa.Table.from_batches(held).combine_chunks()
        lists = [table.column(c).combine_chunks() for c in ("codes", "words")]
        offsets = np.concatenate(([0], np.cumsum(lists[0].value_lengths().to_numpy()))).astype(np.int64)
        return block_starts(table.column("conv_id").to_numpy(), *(x.flatten().to_numpy() for x in lists), offsets, block)

    for batch in batches:
        turns = np.cumsum(batch.column("codes").value_lengths().to_numpy() + 1)
        while len(batch):
            fits = max(int(np.searchsorted(turns, BLOCK_TURNS - size, "right")), 0 if held else 1)
            if fits:
                held.append(batch.slice(0, fits))
                size += int(turns[fits - 1])
            batch, turns = batch.slice(fits), turns[fits:] - (turns[fits - 1] if fits else 0)
            if len(batch):
                yield starts()
                block, held, size = block + 1, [], 0
    if held:
        yield starts()


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each key's pieces, joined by commas, of rows sorted by key and place."""
    key, digest = None, None
    for batch in batches:
        done = []
        for k, piece in zip(batch.column("key").to_pylist(), batch.column("piece").to_pylist()):
            if k == key:
                digest.update(b"," + piece.encode())
            else:
                if key is not None:
                    done.append((key, digest.hexdigest()))
                key, digest = k, hashlib.sha256(piece.encode())
        yield pa.RecordBatch.from_arrays([pa.array([k for k, _ in done], pa.int64()), pa.array([d for _, d in done], pa.string())], ["key", "digest"])
    if key is not None:
        yield pa.RecordBatch.from_arrays([pa.array([key], pa.int64()), pa.array([digest.hexdigest()])], ["key", "digest"])


def prefix_tree(sequences: DataFrame) -> DataFrame:
    """Every distinct start of the sequences, the empty one included, as a node of their tree.

    ``sequences`` has conv_id, without repeats, and turns as turn_sequences gives them; a null or
    empty list of turns is a conversation without turns. Returns for each node: conv_id, the
    smallest of its members (the conversations that begin with it); depth, its number of turns;
    parent_conv_id, its parent's conv_id, null for the root; n_convs, its members; n_children;
    n_leaves, the childless nodes among it and those below; saved_tokens, the words that a model
    need not read again if it keeps the state of every node among these; ends_sha256, a digest of
    the members that end here: their ids in rising order, joined by commas. An empty table has no
    nodes.
    """
    spark = sequences.sparkSession

    def stored(frame: DataFrame, name: str) -> DataFrame:
        folder = run_folder(spark, f"prefixes-{name}")
        frame.write.parquet(folder)
        return spark.read.parquet(folder)

    turns = F.expr("coalesce(turns, array())")
    rows = stored(sequences.select("conv_id", turns["code"].alias("codes"), turns["words"].alias("words")), "sequences")
    ordered = rows.repartitionByRange("codes", "conv_id").sortWithinPartitions("codes", "conv_id")
    parts = stored(ordered.mapInArrow(_blocks, _PARTS), "parts")

    edges = parts.where("key is not null")
    span = edges.groupBy("key").agg(F.min("block").alias("from_block"), F.max("block").alias("to_block"))
    edges = edges.join(span, "key").withColumn("goes_on", F.expr("from_block < block"))
    # What a block's first sequence shares with the one before it, and whether the last is repeated or continued.
    borders = edges.groupBy("block").agg(
        F.max(F.expr("if(goes_on, depth, null)")).alias("common"), F.max(F.expr("if(goes_on, tokens_here, null)")).alias("common_tokens"),
        F.max(F.expr("is_last and to_block > block")).alias("followed"))
    merged = edges.join(borders, "block").groupBy("key").agg(
        F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"), F.first("parent_key").alias("parent_key"), F.sum("n_convs").alias("n_convs"),
        F.sum(F.expr("n_children - int(goes_on and depth < common)")).alias("n_children"),
        F.sum(F.expr("n_leaves - int(at_end and followed)")).alias("n_leaves"),
        (F.sum(F.expr("saved_tokens + if(goes_on, common_tokens, 0)")) - (F.sum("n_convs") - 1) * F.first("tokens_above")).alias("saved_tokens"))
    pieces = edges.select("key", "block", F.posexplode(F.expr(
        f"if(size(ends) = 0, array(), transform(sequence(0, (size(ends) - 1) div {PIECE}), i -> array_join(slice(ends, int(i * {PIECE} + 1), {PIECE}), ',')))")).alias("place", "piece"))
    digests = pieces.repartition("key").sortWithinPartitions("key", "block", "place").select("key", "piece").mapInArrow(_digests, "key bigint, digest string")
    merged = stored(merged.join(digests, "key", "left"), "edges")

    parents = broadcast_if_small(merged.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("edge_conv_id")))
    numbers = ["depth", "n_convs", "n_children", "n_leaves", "saved_tokens"]
    inner = parts.where("key is null").select("conv_id", *numbers, "parent_conv_id", "parent_key", F.sha2(F.array_join("ends", ","), 256).alias("ends_sha256"))
    outer = merged.select("conv_id", *numbers, F.lit(None).cast("bigint").alias("parent_conv_id"), "parent_key",
                          F.coalesce("digest", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
    return inner.unionByName(outer).join(parents, "parent_key", "left").select(
        "conv_id", "depth", F.coalesce("parent_conv_id", "edge_conv_id").alias("parent_conv_id"),
        "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")
