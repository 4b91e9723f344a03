"""Groups of documents whose sets of word n-grams are alike, without losing a link.

Two documents link when their shingle sets overlap in at least 80 % of their union.

1. Documents of equal sets are one node, so exact copies cost nothing further.
2. A node can only have a partner if enough of the first fifth of its shingles, in hash
   order, also occur elsewhere. Most documents end here.
3. The remaining nodes are grouped by the rare shingles that they share: of two linked
   nodes' shingles, rarest first, the first fifths have one in common.
4. Inside a group an inverted index answers the T-occurrence problem by DivideSkip: short
   lists are merged and counted, and only nodes that can still reach the required overlap
   are looked up in the long lists, by binary search.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnforge.llm.components import connected_components
from churnforge.llm.rows import broadcast_if_small
from churnforge.llm.textbuffers import _WORD_BASE, LOWER, Words, _span_hashes, mix, slices
from churnforge.session import run_folder

SHINGLE_WORDS = 5
PERCENT = 80
MARGIN = 20  # one in so many shingles is added to the shortest prefix that suffices
FREQUENT_SHINGLES = 500_000
GROUP_SHINGLES = 8_000_000
SIZE_BAND = 1.26
SKIP_WEIGHT = 0.1


def shingle_sets(data: np.ndarray, offsets: np.ndarray, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingle hashes of each text in rising order, end to end, and their number."""
    words = Words(LOWER[data], offsets)
    hashes, counts = words.hashes(), words.counts
    fits = words.window_fits(size)
    owner, shingle = words.owners()[fits], words.window_hashes(hashes, size)[fits]
    short = np.flatnonzero((counts > 0) & (counts < size))
    whole = _span_hashes(hashes, words.bounds[short], words.bounds[short + 1], _WORD_BASE)
    owner, shingle = np.concatenate((owner, short)), np.concatenate((shingle, whole))
    order = np.lexsort((shingle, owner))
    owner, shingle = owner[order], shingle[order]
    new = np.ones(len(owner), bool)
    new[1:] = (owner[1:] != owner[:-1]) | (shingle[1:] != shingle[:-1])
    return shingle[new], np.bincount(owner[new], minlength=len(counts))


def set_hashes(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """One number for each set, equal for equal sets; 0 for empty sets."""
    total = np.concatenate(([np.uint64(0)], np.cumsum(mix(shingles ^ np.uint64(_WORD_BASE)), dtype=np.uint64)))
    ends = np.cumsum(sizes)
    node = mix((total[ends] - total[ends - sizes]) * np.uint64(2) + sizes.astype(np.uint64))
    return np.where(sizes > 0, node, np.uint64(0)).view(np.int64)


def _prefix(sizes: np.ndarray) -> np.ndarray:
    """How many shingles suffice to meet every partner in 1 + size // MARGIN of them."""
    needed = -(-PERCENT * sizes // 100)
    return np.minimum(sizes, sizes - needed + 1 + sizes // MARGIN)


def _sets(docs: DataFrame, kind: str) -> DataFrame:
    """kind "size": doc_id, n_shingles and node of each row. "first": node, n_shingles and
    shingle for the first shingles in hash order. "all": node and its whole set, once in each
    partition, for rows whose text has the node that the column ``node`` names."""
    schema = {"size": "doc_id bigint, n_shingles bigint, node bigint",
              "first": "node bigint, n_shingles bigint, shingle bigint",
              "all": "node bigint, shingles array<bigint>"}[kind]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        given: set[int] = set()
        for batch in batches:
            for rows, data, offsets in slices(batch):
                shingles, sizes = shingle_sets(data, offsets)
                node = set_hashes(shingles, sizes)
                ends = np.cumsum(sizes)
                if kind == "size":
                    columns = [rows.column("doc_id"), pa.array(sizes), pa.array(node)]
                elif kind == "first":
                    _, one = np.unique(node, return_index=True)
                    count = _prefix(sizes[one])
                    owner = np.repeat(one, count)
                    at = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count) + (ends - sizes)[owner]
                    columns = [pa.array(node[owner]), pa.array(sizes[owner]), pa.array(shingles[at].view(np.int64))]
                else:
                    sets = pa.ListArray.from_arrays(pa.array(np.concatenate(([0], ends)), pa.int32()), shingles.view(np.int64))
                    table = pa.RecordBatch.from_arrays([pa.array(node), sets], ["node", "shingles"])
                    wanted = [n == w and not (n in given or given.add(n))
                              for n, w in zip(node.tolist(), rows.column("node").to_pylist())]
                    yield table.filter(pa.array(wanted, pa.bool_()))
                    continue
                yield pa.RecordBatch.from_arrays(columns, schema.replace(" bigint", "").split(", "))

    return docs.mapInArrow(run, schema)


def search_links(nodes: np.ndarray, values: np.ndarray, sizes: np.ndarray) -> list[tuple[int, int]]:
    """Links that connect all sets whose overlap is at least PERCENT of their union: a
    spanning forest of them. ``values`` has the sets end to end, each without repeats."""
    order = np.argsort(sizes, kind="stable")
    place = np.empty(len(sizes), np.int32)
    place[order] = np.arange(len(sizes))
    owner = np.repeat(place, sizes)
    by_value = np.lexsort((owner, values))
    lists, values = owner[by_value], values[by_value]
    start = np.flatnonzero(np.concatenate((np.ones(min(1, len(values)), bool), values[1:] != values[:-1])))
    stop = np.append(start[1:], len(values))
    inside = owner  # from here on, the number of each shingle's list
    inside[by_value] = np.repeat(np.arange(len(start), dtype=np.int32), stop - start)
    del by_value, values
    first = np.cumsum(sizes) - sizes
    size = sizes[order]
    parent = np.arange(len(size))
    links = []
    for x in range(len(size)):
        terms = inside[first[order[x]]: first[order[x]] + size[x]]
        # Partners come before x in order of size and have at least PERCENT of its size.
        low = int(np.searchsorted(size[:x], -(-PERCENT * size[x] // 100)))
        needed = -(-PERCENT * int(size[x]) // 100)
        if low == x:
            continue
        terms = terms[np.argsort(stop[terms] - start[terms], kind="stable")]
        longest = int(stop[terms[-1]] - start[terms[-1]])
        skipped = min(needed - 1, int(needed / (SKIP_WEIGHT * np.log2(longest + 1) + 1)))
        short, long = terms[: len(terms) - skipped], terms[len(terms) - skipped:]
        count = stop[short] - start[short]
        at = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + np.repeat(start[short], count)
        met = lists[at]
        met = np.bincount(met[(met >= low) & (met < x)] - low, minlength=x - low)
        found = low + np.flatnonzero(met >= needed - skipped)
        found = found[np.argsort(-met[found - low], kind="stable")]
        step = 1  # nodes that an earlier link has connected to x need no further look
        while len(found):
            group, found = found[:step], found[step:]
            overlap = met[group - low]
            for t in long:
                there = lists[start[t]: stop[t]]
                overlap = overlap + (there[np.minimum(np.searchsorted(there, group), len(there) - 1)] == group)
            linked = group[100 * overlap >= PERCENT * (size[x] + size[group] - overlap)]
            for y in linked:
                if parent[y] != parent[x]:
                    links.append((int(nodes[order[x]]), int(nodes[order[y]])))
                    parent[parent == parent[y]] = parent[x]
            found = found[parent[found] != parent[x]]
            step *= 8
    return links


def _links_in_groups(sets: DataFrame, groups: DataFrame) -> DataFrame:
    """Search each group's sets. A group of over GROUP_SHINGLES shingles is cut into blocks and
    every two of its blocks are searched together, so no task needs more memory than others."""
    groups = groups.join(sets.select("node", F.size("shingles").alias("n")), "node")
    blocks = F.when(F.sum("n") > GROUP_SHINGLES, F.ceil(2 * F.sum("n") / GROUP_SHINGLES)).otherwise(1)
    sizes = groups.groupBy("component").agg(blocks.cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    dealt = groups.join(sizes, "component").withColumn("own", block).withColumn(
        "other", F.explode(F.expr("if(blocks = 1, array(0), filter(sequence(0, blocks - 1), b -> b <> own))")))
    keyed = dealt.select("node", "component", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))

    def run(table: pa.Table) -> pa.Table:
        sets = table.column("shingles").combine_chunks()
        links = search_links(table.column("node").to_numpy(), sets.flatten().to_numpy(), np.diff(sets.offsets.to_numpy()))
        a, b = zip(*links) if links else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return sets.join(broadcast_if_small(keyed), "node").groupBy("component", "low", "high").applyInArrow(run, "a bigint, b bigint")


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """Every row's doc_id, its number of distinct shingles, and the smallest doc_id of its group.

    ``docs`` needs doc_id and text; other columns are ignored. Words are lower-cased (A-Z)
    runs of characters other than space and 0x09-0x0D. A text of one to four words has one
    shingle, the whole sequence; a null, empty or blank text has none and is alone. Repeated
    rows and equal texts share a group. Rows with a null doc_id get their group's smallest
    doc_id, if it has one. An empty table gives no rows.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))

    def stored(frame: DataFrame, name: str) -> DataFrame:
        folder = run_folder(spark, f"jaccard-{name}")
        frame.write.parquet(folder)
        return spark.read.parquet(folder)

    rows = stored(_sets(docs, "size"), "rows")
    entries = _sets(docs.select("text"), "first")
    # A shingle is shared if it occurs in different sets. Copies of one text share nothing new.
    everywhere = Window.partitionBy("shingle")
    shared = entries.select("*", F.min("node").over(everywhere).alias("low"), F.max("node").over(everywhere).alias("high")).where("low < high")
    # A partner has at least PERCENT of the size, and the smaller margin of the two counts.
    enough = F.expr(f"1 + (n_shingles * {PERCENT} div 100) div {MARGIN}")
    hopeful = shared.groupBy("node", "n_shingles").count().where(F.col("count") >= enough)
    nodes = rows.where("n_shingles > 0").groupBy("node").agg(F.min("doc_id").alias("doc_id"))
    chosen = broadcast_if_small(nodes.join(hopeful, "node").select("node", F.col("doc_id").alias("chosen_id")))
    sets = stored(_sets(docs.join(chosen, F.expr("doc_id <=> chosen_id")), "all"), "sets")

    counts = sets.select(F.explode("shingles").alias("shingle")).groupBy("shingle").count()
    total = sets.agg(F.sum(F.size("shingles"))).first()[0] or 0
    frequent = counts.where(F.col("count") >= max(8, -(-total // FREQUENT_SHINGLES))).toArrow().sort_by("shingle")
    order = spark.sparkContext.broadcast((frequent["shingle"].to_numpy(), frequent["count"].to_numpy()))

    def rarest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, count = order.value
        for batch in batches:
            lists = batch.column("shingles")
            value, sizes = lists.flatten().to_numpy(), np.diff(lists.offsets.to_numpy())
            owner = np.repeat(np.arange(len(sizes)), sizes)
            often = np.zeros(len(value), np.int64)
            if len(known):
                at = np.minimum(np.searchsorted(known, value), len(known) - 1)
                often = np.where(known[at] == value, count[at], 0)
            by = np.lexsort((value, often, owner))
            rank = np.arange(len(value)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            kept = by[rank < (sizes - -(-PERCENT * sizes // 100) + 1)[owner]]
            yield pa.RecordBatch.from_arrays([batch.column("node").take(pa.array(owner[kept])), pa.array(value[kept])],
                                             ["node", "shingle"])

    rare = sets.select("node", "shingles").mapInArrow(rarest, "node bigint, shingle bigint")
    # Linked nodes differ in size by a quarter at most, so two neighbouring size bands hold both.
    # A node stands in two such pairs of bands, under a name of its own in each.
    band = F.floor(F.log(F.size("shingles")) / math.log(SIZE_BAND)).cast("int")
    names = sets.select("node", F.explode(F.array(band, band + 1)).alias("band")).withColumn("name", F.xxhash64("node", "band"))
    names = stored(names.distinct(), "names")
    rare = rare.join(names, "node").select("name", "band", "shingle")
    alike = Window.partitionBy("shingle", "band")
    together = rare.select(F.col("name").alias("a"), F.min("name").over(alike).alias("b"),
                           F.max("name").over(alike).alias("top")).where("b < top").select("a", "b")
    groups = connected_components(together).withColumnRenamed("node", "name").join(names, "name").select("node", "component")
    links = _links_in_groups(sets, groups)
    groups = connected_components(links)

    member = nodes.join(groups, "node", "left").select("node", F.coalesce("component", "node").alias("component"), "doc_id")
    smallest = member.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    ids = member.join(smallest, "component").select("node", "component_id")
    return rows.join(ids, "node", "left").select(
        "doc_id", "n_shingles", F.expr("if(n_shingles = 0, doc_id, component_id)").alias("component_id"))
