"""A uniform shuffle of a table into shards whose sizes differ by one row at most.

Every input partition puts its rows in random order. How many of them go to each shard is
drawn from the multivariate hypergeometric distribution, which is how the counts fall in a
uniform shuffle, so shard sizes come out exact and all orders stay equally likely. Rows are
then exchanged and put in random order again inside each shard, in blocks of bounded size.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnforge.session import run_folder

ROWS_PER_BLOCK = 50_000
LEAST_BLOCKS = 8
MATRIX_BROADCAST_BYTES = 64 << 20


def hypergeometric(rng: np.random.Generator, good: int, bad: int, drawn: int) -> int:
    """How many of ``drawn`` balls are good, out of ``good`` and ``bad``; for any sizes.

    Inverts the distribution function over 40 standard deviations around the mode."""
    low, high = max(0, drawn - bad), min(good, drawn)
    if low == high:
        return low
    total = good + bad
    mode = min(max((drawn + 1) * (good + 1) // (total + 2), low), high)
    spread = math.sqrt(drawn * (good / total) * (bad / total) * (total - drawn) / max(total - 1, 1))
    low, high = max(low, mode - int(20 * spread) - 20), min(high, mode + int(20 * spread) + 20)
    k = np.arange(low, high, dtype=float)
    steps = np.log((good - k) * (drawn - k)) - np.log((k + 1) * (bad - drawn + k + 1))
    weight = np.concatenate(([0.0], np.cumsum(steps)))
    weight = np.cumsum(np.exp(weight - weight.max()))
    return low + int(np.searchsorted(weight, rng.random() * weight[-1], "right"))


def communication_matrix(rows: list[int], shards: int, seed: int) -> list[list[int]]:
    """For each partition, how many of its rows go to each shard: rows add up to the
    partitions' sizes, columns to shard sizes that differ by one at most."""
    rng = np.random.default_rng(seed)
    total = sum(rows)
    room = [total // shards + (s < total % shards) for s in range(shards)]
    matrix = []
    for n in rows:
        counts, rest = [], sum(room)
        for s in range(shards):
            rest -= room[s]
            counts.append(hypergeometric(rng, room[s], rest, n))
            n -= counts[-1]
        room = [r - c for r, c in zip(room, counts)]
        matrix.append(counts)
    return matrix


def shuffle_into_shards(docs: DataFrame, shards: int = 40, seed: int = 42) -> DataFrame:
    """``docs`` with two more columns: ``shard`` (0 to shards - 1) and ``slot``, the row's place
    in its shard, gapless from 0. Existing columns of these names are replaced.

    Every row counts, whatever its values: nulls, empty texts and repeated rows are dealt like
    others, and an empty table gives no rows. With fewer rows than shards some shards are empty.
    Rows are written once, in their random order, to the work folder, so that lost executors
    don't change the deal. The driver holds partitions x shards counts.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "sharding")
    names = [c for c in docs.columns if c.lower() not in ("shard", "slot")]
    row = F.struct(*[F.col(f"`{c}`") for c in names]).alias("row")
    shuffled = docs.select(row, F.monotonically_increasing_id().alias("id"))
    shuffled = shuffled.select("row", F.xxhash64("id", F.lit(seed)).alias("key")).sortWithinPartitions("key")
    position = F.monotonically_increasing_id()
    shuffled.select("row", F.shiftright(position, 33).cast("int").alias("part"),
                    position.bitwiseAND((1 << 33) - 1).alias("place")).write.parquet(folder)
    stored = spark.read.parquet(folder)

    sizes = {r.part: r.n for r in stored.groupBy("part").agg(F.count("*").alias("n")).collect()}
    total = sum(sizes.values())
    matrix = communication_matrix(list(sizes.values()), shards, seed)
    ends = [(p, np.cumsum(counts).tolist()) for p, counts in zip(sizes, matrix)]
    deal = spark.createDataFrame(ends, "part int, ends array<bigint>")
    if len(ends) * shards * 8 <= MATRIX_BROADCAST_BYTES:
        deal = F.broadcast(deal)

    blocks = max(LEAST_BLOCKS, -(-total // (shards * ROWS_PER_BLOCK)))
    second = F.xxhash64("part", "place", F.lit(seed + 1))

    def dealt(rows: DataFrame) -> DataFrame:
        shard = F.size(F.filter("ends", lambda end: end <= F.col("place")))
        return rows.join(deal, "part").withColumns(
            {"shard": shard, "block": F.pmod(second, F.lit(blocks)), "key": F.xxhash64(second)})

    block_sizes = dealt(stored.select("part", "place")).groupBy("shard", "block").agg(F.count("*").alias("n"))
    before = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = block_sizes.select("shard", "block", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    inside = Window.partitionBy("shard", "block").orderBy("key", "part", "place")
    placed = dealt(stored).select("row", "shard", "block", (F.row_number().over(inside) - 1).alias("within"))
    return placed.join(starts, ["shard", "block"]).select(
        *[F.col("row").getField(c).alias(c) for c in names], "shard", (F.col("first") + F.col("within")).alias("slot"))
