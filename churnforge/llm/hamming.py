"""Nearest vectors by cosine, found by multi-index hashing and ranked by their exact distance.

Vectors become long binary codes, one bit for each random plane they lie above. Codes are indexed
by the values of their segments. A search looks up a query's segments, then all values at one bit
from them, at two, and so on, and compares every vector it meets with the query itself. Two
vectors at an angle a differ in each bit with probability a / pi. So the distance of the k-th best
vector so far tells how likely a nearer one has been missed, and a query ends once that is small.
An exact check follows: with the distance found as a bound, it adds the few nearer vectors missed.
"""

from __future__ import annotations

import math
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnforge.session import run_folder

SEGMENTS = 64
MISSED = 0.03  # the likelihood at which a search ends
LEAST_BLOCKS = 12
NUMBERS_PER_BLOCK = 1 << 24
NUMBERS_AT_ONCE = 1 << 24
SEEN_AT_ONCE = 1 << 25
SPREAD = 64
ROUNDING = 1e-6  # the most by which two ways to add up a cosine differ


def directions(vectors: pa.ListArray, wide: int) -> np.ndarray:
    """The vectors at length 1, with zeros up to a common width. Empty ones have a last place of
    their own, at right angles to all others."""
    offsets = vectors.offsets.to_numpy()
    sizes = np.diff(offsets)
    rows = np.zeros((len(sizes), wide + 1), np.float32)
    rows[np.arange(wide + 1) < sizes[:, None]] = vectors.values.to_numpy()[offsets[0]: offsets[-1]]
    rows[sizes == 0, wide] = 1
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


class SegmentIndex:
    """Vectors sorted by the value of each segment of their codes."""

    def __init__(self, rows: np.ndarray, seed: int = 42):
        self.rows = rows
        self.width = min(max(round(math.log2(max(len(rows), 1))), 4), 16)
        self.planes = np.random.default_rng(seed).normal(size=(SEGMENTS, rows.shape[1], self.width)).astype(np.float32)
        self.segments = []
        for planes in self.planes:
            values = self.values(rows, planes)
            ends = np.cumsum(np.bincount(values, minlength=1 << self.width))
            self.segments.append((np.argsort(values, kind="stable").astype(np.int32), np.concatenate(([0], ends))))

    def values(self, rows: np.ndarray, planes: np.ndarray) -> np.ndarray:
        return (rows @ planes >= 0) @ (1 << np.arange(self.width))

    def missed(self, cosine: np.ndarray, radius: int, done: int) -> np.ndarray:
        """How likely a vector at this cosine has not been met, when ``done`` segments have been
        searched to ``radius`` and the others to one bit less."""
        p = np.arccos(np.clip(cosine, -1, 1)) / np.pi
        each = [math.comb(self.width, r) * p**r * (1 - p) ** (self.width - r) for r in range(radius + 1)]
        near = sum(each[:-1], np.zeros_like(p))
        return np.clip(1 - near - each[-1], 0, 1) ** done * np.clip(1 - near, 0, 1) ** (SEGMENTS - done)

    def nearest(self, queries: np.ndarray, k: int, missed: float = MISSED) -> tuple[np.ndarray, np.ndarray]:
        """For each query the numbers of its k nearest vectors, in no order, and their cosines."""
        n, k = len(self.rows), min(k, len(self.rows))
        seen = np.zeros((len(queries), n), bool)
        best = np.full((len(queries), k), -2, np.float32)
        which = np.zeros((len(queries), k), np.int64)
        pending = np.arange(len(queries))
        pairs = NUMBERS_AT_ONCE // queries.shape[1]
        for radius in range(self.width + 1):
            flips = np.array([sum(1 << b for b in bits) for bits in combinations(range(self.width), radius)], np.int64)
            for done, (planes, (order, bounds)) in enumerate(zip(self.planes, self.segments), 1):
                at = self.values(queries[pending], planes)[:, None] ^ flips
                count = bounds[at + 1] - bounds[at]
                parts = np.flatnonzero(np.diff(np.cumsum(count.sum(axis=1)) // pairs)) + 1
                for some in np.split(np.arange(len(pending)), parts):
                    size, first = count[some].ravel(), bounds[at[some]].ravel()
                    place = np.arange(size.sum()) + np.repeat(first - np.cumsum(size) + size, size)
                    query, row = np.repeat(pending[some], count[some].sum(axis=1)), order[place]
                    new = ~seen[query, row]
                    query, row = query[new], row[new]
                    seen[query, row] = True
                    cosine = np.einsum("ij,ij->i", queries[query], self.rows[row])
                    good = cosine >= best.min(axis=1)[query]
                    self.keep(best, which, query[good], row[good], cosine[good])
                worst = best[pending].min(axis=1)  # at 0 many may be equally far, so all are met
                pending = pending[(self.missed(worst, radius, done) > missed) | (worst == 0)]
                if not len(pending):
                    return which, best
        return which, best

    def check(self, queries: np.ndarray, which: np.ndarray, best: np.ndarray) -> None:
        """Adds to what ``nearest`` found every vector that is nearer and was missed."""
        step = max(1, NUMBERS_AT_ONCE // len(self.rows))
        for start in range(0, len(queries), step):
            near, found = which[start: start + step], best[start: start + step]
            cosine = queries[start: start + step] @ self.rows.T
            np.put_along_axis(cosine, near, -2, axis=1)
            worst = found.min(axis=1)
            query, row = np.nonzero(cosine >= np.where(worst == 0, 2, worst - ROUNDING)[:, None])  # at 0 all have been met
            self.keep(found, near, query, row, cosine[query, row])

    @staticmethod
    def keep(best: np.ndarray, which: np.ndarray, query: np.ndarray, row: np.ndarray, cosine: np.ndarray) -> None:
        """Puts better vectors in the place of the worst so far."""
        k = best.shape[1]
        asked = np.unique(query)
        query = np.concatenate((np.repeat(asked, k), query))
        row, cosine = np.concatenate((which[asked].ravel(), row)), np.concatenate((best[asked].ravel(), cosine))
        order = np.lexsort((row, -cosine, query))
        kept = order[np.arange(len(query)) - np.searchsorted(query[order], query[order]) < k]
        which[asked], best[asked] = row[kept].reshape(-1, k), cosine[kept].reshape(-1, k)


def _search(k: int, missed: float):
    """Joins a block of vectors with a block of queries: each query's k nearest ids there."""
    def search(codes: pa.Table, queries: pa.Table) -> pa.Table:
        found = []
        if len(codes) and len(queries):
            ids = codes["ids"].combine_chunks()
            lowest = ids.values.to_numpy()[ids.offsets.to_numpy()[:-1]]
            codes = codes.take(pa.array(np.argsort(lowest, kind="stable")))
            ids, vectors, asked = (t.combine_chunks() for t in (codes["ids"], codes["vector"], queries["vector"]))
            starts, values = ids.offsets.to_numpy(), ids.values.to_numpy()
            wide = int(max(np.diff(v.offsets.to_numpy()).max() for v in (vectors, asked)))
            index, asked = SegmentIndex(directions(vectors, wide)), directions(asked, wide)
            own, name = codes["code"].to_numpy(), queries["code"].to_numpy()
            step = max(1, SEEN_AT_ONCE // len(own))
            for start in range(0, len(asked), step):
                some = asked[start: start + step]
                code, cosine = index.nearest(some, k, missed)
                index.check(some, code, cosine)
                query, code = np.repeat(np.arange(len(some)), code.shape[1]), code.ravel()
                same = name[start + query] == own[code]
                cosine = np.einsum("ij,ij->i", some[query].astype(float), index.rows[code].astype(float))
                distance = np.where(same, 0, np.maximum(1 - cosine, 0))
                size = starts[code + 1] - starts[code]
                place = np.arange(size.sum()) + np.repeat(starts[code] - np.cumsum(size) + size, size)
                query, distance, same, near = np.repeat(query, size), np.repeat(distance, size), np.repeat(same, size), values[place]
                order = np.lexsort((near, distance, query))
                order = order[np.arange(len(query)) - np.searchsorted(query, query) < k]
                found.append(pa.table([name[start + query[order]], distance[order], near[order], same[order]], schema=FOUND))
        return pa.concat_tables(found) if found else FOUND.empty_table()
    return search


FOUND = pa.schema([("code", pa.int64()), ("distance", pa.float64()), ("near", pa.int64()), ("same", pa.bool_())])


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 10, id_column: str = "vec_id",
                       vector_column: str = "embedding", missed: float = MISSED) -> DataFrame:
    """The k rows nearest to each query row, by the cosine distance of their vectors.

    Returns query_id, rank (from 1), neighbour_id and distance (1 minus the cosine). No neighbour
    is left out: ``missed`` only says how likely one may be at the end of the search by codes,
    before the exact check. Rows equally far are ranked by id. A query isn't its own neighbour; equal vectors under other ids
    are. Repeated rows count once; an id with several vectors is searched, and found, by each of
    them. Rows without an id or a vector take no part. Missing, infinite and undefined parts count
    as 0, and missing places too; vectors of zeros are equal, and at distance 1 from all others.
    With k other rows or fewer a query gets them all; an empty table gives no rows. Other columns
    are not read.

    Equal vectors are searched once, under a hash of 64 bits. Blocks of queries meet blocks of
    vectors, both of bounded size, and each vector carries its k + 1 lowest ids, which are all
    that a result can need.
    """
    spark = vectors.sparkSession

    def stored(frame: DataFrame, name: str) -> DataFrame:
        folder = run_folder(spark, f"nearest-{name}")
        frame.write.parquet(folder)
        return spark.read.parquet(folder)

    given = vectors.select(F.col(id_column).cast("bigint").alias("id"), F.col(vector_column).cast("array<double>").alias("vector"),
                           F.coalesce(is_query, F.lit(False)).alias("is_query")).where("id is not null and vector is not null")
    given = given.withColumn("vector", F.expr("transform(vector, x -> if(abs(x) < double('infinity'), x, 0D))"))
    given = given.withColumn("top", F.expr("coalesce(array_max(transform(vector, x -> abs(x))), 0D)"))
    given = given.withColumn("vector", F.expr("if(top > 0, transform(vector, x -> float(x / top + 0D)), array())"))
    given = stored(given.select("id", "is_query", "vector", F.xxhash64("vector").alias("code")), "vectors")
    rows = given.select("id", "is_query", "code").distinct()

    lowest = Window.partitionBy("code").orderBy("id")
    codes = (rows.select("id", "code").distinct().withColumn("place", F.row_number().over(lowest)).where(F.col("place") <= k + 1)
             .groupBy("code").agg(F.collect_list("id").alias("ids")))
    codes = stored(codes.join(given.groupBy("code").agg(F.first("vector").alias("vector")), "code"), "ids")
    asked = rows.where("is_query").select("id", "code", F.pmod(F.xxhash64("id"), F.lit(SPREAD)).alias("part")).distinct()
    queries = stored(codes.join(asked.select("code").distinct(), "code", "left_semi").select("code", "vector"), "queries")
    size = NUMBERS_PER_BLOCK // max(1, codes.agg(F.max(F.size("vector"))).first()[0] or 1) + 1
    blocks = max(LEAST_BLOCKS, -(-codes.count() // size))
    query_blocks = max(1, -(-queries.count() // size))

    def dealt(size: int) -> Column:
        return F.pmod(F.xxhash64("code", F.lit(1)), F.lit(size))

    def every(size: int) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(size - 1).cast("bigint")))

    left = codes.select("code", "ids", "vector", dealt(blocks).alias("block"), every(query_blocks).alias("query_block"))
    right = queries.select("code", "vector", every(blocks).alias("block"), dealt(query_blocks).alias("query_block"))
    found = left.groupBy("block", "query_block").cogroup(right.groupBy("block", "query_block")).applyInArrow(
        _search(k + 1, missed), "code bigint, distance double, near bigint, same boolean")

    nearest = Window.partitionBy("code").orderBy("distance", "near")
    hits = (found.withColumn("place", F.row_number().over(nearest)).where(F.col("place") <= k + 1)
            .groupBy("code").agg(F.sort_array(F.collect_list(F.struct("distance", "near", "same"))).alias("hits")))
    spread = asked.select("code", "part").distinct().join(hits, "code")  # a frequent vector's queries in many tasks
    others = F.filter("hits", lambda hit: (hit["near"] != F.col("id")) | ~hit["same"])
    return asked.join(spread, ["code", "part"]).select(
        F.col("id").alias("query_id"), F.posexplode(F.slice(others, 1, k)).alias("place", "hit")).select(
        "query_id", (F.col("place") + 1).alias("rank"), F.col("hit.near").alias("neighbour_id"), F.col("hit.distance").alias("distance"))
