"""Near copies by an LSH forest over MinHash signatures, confirmed on full shingle sets.

Two documents link when their sets of two-word shingles overlap in at least 80 % of their union.

1. Documents of equal sets are one node. A node's signature holds SIGNATURE minimum hashes.
2. The forest sorts all signatures in several orders, each beginning at another hash. Nodes that
   share the first DEPTH hashes of an order form a region. In a region of up to BLOCK nodes all
   signatures are compared; in a larger one each block of neighbours, which share the longest
   prefixes, so that the depth follows the crowding.
3. Nodes whose signatures agree in half of the hashes belong to one family. Families are
   small next to the corpus, and only their sets are exchanged.
4. Within a family the links are found exactly. A family too large for a task is cut into
   blocks; afterwards, nodes outside its largest group are held against all of its blocks.

A link at exactly 80 % is missed if no order finds it, with a chance of (1 - 0.8**3)**20, below
one in a million, and less if other documents connect the two.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnforge.llm.components import connected_components
from churnforge.llm.jaccard import set_hashes, shingle_sets
from churnforge.llm.rows import broadcast_if_small
from churnforge.llm.textbuffers import mix, slices
from churnforge.session import run_folder

SHINGLE_WORDS = 2
PERCENT = 80
SIGNATURE = 60
DEPTH = 3
ORDERS = SIGNATURE // DEPTH
AGREEING = SIGNATURE // 2
BLOCK = 2048
FAMILY_SHINGLES = 4_000_000
PIVOTS = 32

_FACTORS = mix(np.arange(1, SIGNATURE + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)


def signatures(shingles: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each set (none empty): a byte of each minimum hash, and for each order a number that
    stands for its first DEPTH minimum hashes."""
    starts = np.cumsum(sizes) - sizes
    least = np.empty((SIGNATURE, len(sizes)), np.uint64)
    hashed = np.empty_like(shingles)
    for k in range(SIGNATURE):
        np.multiply(shingles, _FACTORS[k], out=hashed)
        least[k] = np.minimum.reduceat(hashed, starts) if len(sizes) else 0
    least = mix(least)
    region = np.broadcast_to(np.arange(ORDERS, dtype=np.uint64)[:, None], (ORDERS, len(sizes)))
    for k in range(DEPTH):
        region = mix(region * np.uint64(3) + least[k::DEPTH])
    return (least & np.uint64(255)).astype(np.uint8).T, region.T.view(np.int64)


def _signed(docs: DataFrame) -> DataFrame:
    """Each row's doc_id, text_key, set size and node, and the signature of its set."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in slices(batch):
                shingles, sizes = shingle_sets(data, offsets, SHINGLE_WORDS)
                full = sizes > 0
                sketch, regions = signatures(shingles, sizes[full])
                ends = np.concatenate(([0], np.cumsum(full))).astype(np.int32)
                yield pa.RecordBatch.from_arrays([
                    rows.column("doc_id"), rows.column("text_key"), pa.array(sizes), pa.array(set_hashes(shingles, sizes)),
                    pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(ends * SIGNATURE), pa.py_buffer(sketch.tobytes())]),
                    pa.ListArray.from_arrays(pa.array(ends * ORDERS), pa.array(regions.ravel()))],
                    ["doc_id", "text_key", "n_shingles", "node", "sketch", "regions"])

    return docs.mapInArrow(run, "doc_id bigint, text_key bigint, n_shingles bigint, node bigint, sketch binary, regions array<bigint>")


def relatives(sketch: np.ndarray) -> np.ndarray:
    """For each signature of a block the first one that it is related to, directly or through others."""
    first, left = np.arange(len(sketch)), np.arange(len(sketch))
    while len(left):
        root, left, waiting = left[0], left[1:], [left[0]]
        while waiting and len(left):
            near = (sketch[left] == sketch[waiting.pop()]).sum(axis=1) >= AGREEING
            first[left[near]] = root
            waiting.extend(left[near])
            left = left[~near]
    return first


def _related(entries: DataFrame) -> DataFrame:
    """Pairs (a, b) that connect the related nodes of each region of the sorted ``entries``."""
    def pairs(region: np.ndarray, sketch: np.ndarray, node: np.ndarray) -> pa.RecordBatch:
        start = np.flatnonzero(np.concatenate(([True], region[1:] != region[:-1])))
        size = np.diff(np.append(start, len(region)))
        first = np.arange(len(region))
        two = start[size == 2]
        first[two + 1] -= (sketch[two] == sketch[two + 1]).sum(axis=1) >= AGREEING
        for s, n in zip(start[size > 2], size[size > 2]):
            first[s: s + n] = s + relatives(sketch[s: s + n])
        found = np.flatnonzero(first != np.arange(len(region)))
        return pa.RecordBatch.from_arrays([pa.array(node[first[found]]), pa.array(node[found])], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = (np.zeros(0, np.int64), np.zeros((0, SIGNATURE), np.uint8), np.zeros(0, np.int64))
        for batch in batches:
            if not len(batch):
                continue
            _, ends, data = batch.column("sketch").buffers()
            begin = np.frombuffer(ends, np.int32)[batch.column("sketch").offset]
            sketch = np.frombuffer(data, np.uint8)[begin: begin + len(batch) * SIGNATURE].reshape(-1, SIGNATURE)
            new = (batch.column("region").to_numpy(), sketch, batch.column("node").to_numpy())
            held = tuple(np.concatenate(x) for x in zip(held, new))
            last = int(np.searchsorted(held[0], held[0][-1]))  # the last region may go on in the next batch
            if last:
                yield pairs(*(x[:last] for x in held))
                held = tuple(x[last:] for x in held)
            while len(held[0]) > BLOCK:
                yield pairs(*(x[:BLOCK] for x in held))
                held = tuple(x[BLOCK // 2:] for x in held)
        if len(held[0]):
            yield pairs(*held)

    return entries.mapInArrow(run, "a bigint, b bigint")


def link_sets(nodes: np.ndarray, values: np.ndarray, sizes: np.ndarray, asked: np.ndarray) -> list[tuple[int, int]]:
    """Links that connect all sets that overlap in PERCENT of their union, if one of the two is
    ``asked``. ``values`` has the sets end to end. A set is compared with all others at once. If
    all are asked, those in the largest group need no turn once all sets outside it had theirs."""
    every = asked.all()
    order = np.argsort(sizes, kind="stable")
    start = (np.cumsum(sizes) - sizes)[order]
    nodes, size, asked = nodes[order], sizes[order], asked[order].copy()
    ends = np.cumsum(size)
    at = np.repeat(start - (ends - size), size) + np.arange(len(values))
    _, values = np.unique(values[at], return_inverse=True)
    marked = np.zeros(len(values) + 1, np.int32)
    group, links = np.arange(len(nodes)), []

    def compare(x: int) -> None:
        asked[x] = False
        low = int(np.searchsorted(size, -(-PERCENT * size[x] // 100)))
        high = int(np.searchsorted(size, 100 * size[x] // PERCENT, "right"))
        own = values[ends[x] - size[x]: ends[x]]
        marked[own] = 1
        begin = ends[low] - size[low]
        overlap = np.add.reduceat(marked[values[begin: ends[high - 1]]], ends[low:high] - size[low:high] - begin)
        marked[own] = 0
        for y in low + np.flatnonzero(100 * overlap >= PERCENT * (size[x] + size[low:high] - overlap)):
            if group[y] != group[x]:
                links.append((int(nodes[x]), int(nodes[y])))
                group[group == group[y]] = group[x]

    for x in np.flatnonzero(asked)[:: max(1, int(asked.sum()) // PIVOTS)]:
        compare(x)
    while True:
        outside = np.flatnonzero(asked & (group != np.bincount(group).argmax()) if every else asked)
        if not len(outside):
            return links
        for x in outside[:PIVOTS]:
            compare(x)


def _links(sets: DataFrame, keys: list[str]) -> DataFrame:
    """Links within each group of ``sets`` (node, shingles, asked) that has the same ``keys``."""
    def run(table: pa.Table) -> pa.Table:
        _, one = np.unique(table.column("node").to_numpy(), return_index=True)  # repeated rows
        table = table.take(pa.array(one))
        lists = table.column("shingles").combine_chunks()
        links = link_sets(table.column("node").to_numpy(), lists.flatten().to_numpy(), np.diff(lists.offsets.to_numpy()),
                          table.column("asked").to_numpy().astype(bool))
        a, b = zip(*links) if links else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return sets.select("node", "shingles", "asked", *keys).groupBy(*keys).applyInArrow(run, "a bigint, b bigint")


def _sets(docs: DataFrame) -> DataFrame:
    """The shingle set, as node and shingles, of each row whose set has the number in ``chosen``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in slices(batch):
                shingles, sizes = shingle_sets(data, offsets, SHINGLE_WORDS)
                node = pa.array(set_hashes(shingles, sizes))
                lists = pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(sizes))), pa.int32()), shingles.view(np.int64))
                table = pa.RecordBatch.from_arrays([node, rows.column("family"), lists], ["node", "family", "shingles"])
                yield table.filter(pa.array(node.to_numpy() == rows.column("chosen").to_numpy()))

    return docs.mapInArrow(run, "node bigint, family bigint, shingles array<bigint>")


def near_copy_groups(docs: DataFrame) -> DataFrame:
    """Every row's doc_id, its number of distinct shingles, the smallest doc_id of its group, and
    whether the row has that id.

    ``docs`` needs doc_id and text; other columns are ignored. Words are lower-cased (A-Z) runs
    of characters other than space and 0x09-0x0D. A text of one word has one shingle, the word;
    a null, empty or blank text has none and is alone. Repeated rows and equal texts share a
    group. Rows with a null doc_id get their group's smallest doc_id, if it has one, and are
    kept only if it has none. An empty table gives no rows.
    """
    spark = docs.sparkSession

    def stored(frame: DataFrame, name: str) -> DataFrame:
        folder = run_folder(spark, f"forest-{name}")
        frame.write.parquet(folder)
        return spark.read.parquet(folder)

    docs = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).withColumn("text_key", F.xxhash64("text"))
    rows = stored(_signed(docs), "rows")
    nodes = stored(rows.where("n_shingles > 0").groupBy("node").agg(
        F.min("doc_id").alias("least_id"), F.min(F.struct("text_key", "doc_id")).alias("row"), F.first("n_shingles").alias("n_shingles"),
        F.first("sketch").alias("sketch"), F.first("regions").alias("regions")), "nodes")

    turned = F.expr(f"concat(substring(sketch, {DEPTH} * place + 1), substring(sketch, 1, {DEPTH} * place))")
    entries = nodes.select("node", "sketch", F.posexplode("regions").alias("place", "region")).select("region", turned.alias("sketch"), "node")
    related = _related(entries.repartitionByRange("region", "sketch").sortWithinPartitions("region", "sketch"))
    families = stored(connected_components(related).withColumnRenamed("component", "family"), "families")

    chosen = families.join(nodes, "node").select("family", F.col("node").alias("chosen"), F.col("row.text_key").alias("key"), F.col("row.doc_id").alias("id"))
    sets = stored(_sets(docs.join(broadcast_if_small(chosen), F.expr("text_key = key and doc_id <=> id")).select("text", "family", "chosen")), "sets")
    sets = sets.withColumn("asked", F.lit(True))

    total = families.join(nodes.select("node", "n_shingles"), "node").groupBy("family").agg(F.sum("n_shingles").alias("total"))
    large = broadcast_if_small(total.where(F.col("total") > FAMILY_SHINGLES).select("family", F.ceil(2 * F.col("total") / FAMILY_SHINGLES).alias("blocks")))
    dealt = sets.join(large, "family", "left").withColumn("block", F.expr("if(blocks is null, 0, pmod(xxhash64(node), blocks))"))
    links = stored(_links(dealt, ["family", "block"]), "links")
    if large.count():
        links = links.union(_links_across_blocks(dealt.where("blocks is not null"), links))
    groups = connected_components(links)

    member = nodes.join(groups, "node", "left").select("node", F.coalesce("component", "node").alias("component"), "least_id")
    smallest = member.groupBy("component").agg(F.min("least_id").alias("component_id"))
    ids = member.join(smallest, "component").select("node", "component_id")
    out = rows.select("doc_id", "n_shingles", "node").join(ids, "node", "left").select(
        "doc_id", "n_shingles", F.expr("if(n_shingles = 0, doc_id, component_id)").alias("component_id"))
    return out.withColumn("kept", F.expr("doc_id <=> component_id"))


def _links_across_blocks(sets: DataFrame, links: DataFrame) -> DataFrame:
    """Links between blocks of large families: nodes outside each family's largest group so far,
    in blocks of their own, are held against every block of the family."""
    groups = connected_components(links)
    places = sets.select("node", "family", F.size("shingles").alias("n")).distinct().join(groups, "node", "left")
    places = places.withColumn("component", F.coalesce("component", "node"))
    sizes = places.groupBy("family", "component").agg(F.count("*").alias("members"))
    largest = sizes.groupBy("family").agg(F.max(F.struct("members", "component"))["component"].alias("largest"))
    outside = places.join(largest, "family").where("component <> largest")
    parts = outside.groupBy("family").agg(F.ceil(2 * F.sum("n") / FAMILY_SHINGLES).alias("parts"))
    asked = sets.join(outside.select("node"), "node").join(parts, "family").select(
        "node", "shingles", "family", F.explode(F.expr("sequence(0, blocks - 1)")).alias("block"),
        F.expr("pmod(xxhash64(node), parts)").alias("part"), F.lit(True).alias("asked"))
    held = sets.join(outside.select("node"), "node", "left_anti").join(parts, "family").select(
        "node", "shingles", "family", "block", F.explode(F.expr("sequence(0, parts - 1)")).alias("part"), F.lit(False).alias("asked"))
    # Asked nodes also meet each other: each part is held against every part.
    among = sets.join(outside.select("node"), "node").join(parts, "family").withColumn("own", F.expr("pmod(xxhash64(node), parts)")).select(
        "node", "shingles", "family", F.explode(F.expr("transform(sequence(0, parts - 1), p -> struct(least(p, own) as low, greatest(p, own) as high))")).alias("pair"),
        F.lit(True).alias("asked")).select("node", "shingles", "asked", "family", F.expr("-1 - pair.low").alias("block"), F.col("pair.high").alias("part"))
    return _links(asked.unionByName(held).unionByName(among), ["family", "block", "part"])
