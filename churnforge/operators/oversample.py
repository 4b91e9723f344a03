"""Synthetic minority oversampling (SMOTE and ADASYN) with exact nearest neighbours.

Nearest neighbours are searched in boxes, not among all pairs. Identical points are first
collapsed into one weighted entry, so a heavily repeated value costs one row. Space is cut into
boxes of about equally many entries. A query's own box tells how far its k nearest can be at most,
and only boxes within that reach are searched then. The result is exact, each task compares the
points of a few boxes, and only the neighbours found leave it.

Synthetic rows are placed between a minority row and one of its neighbours at a
hash-derived gap; categorical fields are copied from the seed row. Everything
is seeded by ids, so a run is reproducible and independent of partitioning.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnforge import spec
from churnforge.functions.ranking import bucketed_rank, hash_bucket, md5_order_key
from churnforge.session import work_root


def _unit(seed: str, *parts: Column) -> Column:
    """A uniform number in [0, 1) derived from the seed and the given values."""
    h = F.xxhash64(F.lit(seed), *parts)
    return F.pmod(h, F.lit(1 << 30)).cast("double") / float(1 << 30)


def _entries(points: DataFrame, coords: Sequence[str], extra: Sequence[str] = ()) -> DataFrame:
    """Distinct coordinate vectors (plus ``extra`` columns) with their multiplicity."""
    return points.groupBy(*coords, *extra).agg(F.count(F.lit(1)).alias("w"))


def cell_width(points: int, k: int, dims: int) -> float:
    """First cell width for standardised points: the cells shrink as points grow in number,
    so that those of the dense middle hold about k points at any size."""
    return 2.0 * min(1.0, k / max(points, 1)) ** (1.0 / dims)


ENTRIES_PER_BOX = 1000
SAMPLED_PER_BOX = 16
DISTANCES_AT_ONCE = 1 << 20


class Boxes:
    """Space cut in halves again and again, so that each box holds about equally many points."""

    def __init__(self, sample: np.ndarray, depth: int):
        self.depth = depth
        self.axis = np.zeros((1 << depth) - 1, np.int64)
        self.cut = np.zeros((1 << depth) - 1)
        parts = {0: sample}
        for node in range(len(self.axis)):
            part = parts.pop(node)
            if len(part):
                self.axis[node] = np.argmax(np.ptp(part, axis=0))
                values = np.sort(part[:, self.axis[node]])
                middle = values[(len(values) - 1) // 2]
                lower = values[values < values[-1]]  # a cut at the highest value would divide nothing
                self.cut[node] = middle if middle < values[-1] or not len(lower) else lower[-1]
            low = part[:, self.axis[node]] <= self.cut[node]
            parts[2 * node + 1], parts[2 * node + 2] = part[low], part[~low]

    def within(self, at: np.ndarray, reach: np.ndarray) -> list[np.ndarray]:
        """The boxes within reach of each point; its own box alone at reach 0."""
        point, node = np.arange(len(at)), np.zeros(len(at), np.int64)
        for _ in range(self.depth):
            x, cut = at[point, self.axis[node]], self.cut[node]
            low, high = x - reach[point] <= cut, x + reach[point] > cut
            point, node = (np.concatenate((point[low], point[high])),
                           np.concatenate((2 * node[low] + 1, 2 * node[high] + 2)))
        order = np.argsort(point, kind="stable")
        return np.split(node[order], np.cumsum(np.bincount(point, minlength=len(at)))[:-1])


def _distances(queries: pa.Table, entries: pa.Table, coords: Sequence[str]) -> Iterator[tuple[int, np.ndarray]]:
    """Distances of some queries at a time to all entries, with the first query's number."""
    step = max(1, DISTANCES_AT_ONCE // max(1, entries.num_rows))
    pairs = [(queries[c].to_numpy(), entries[f"n_{c}"].to_numpy()) for c in coords]
    for start in range(0, queries.num_rows, step):
        yield start, np.sqrt(sum((at[start:start + step, None] - to) ** 2 for at, to in pairs))


def nearest(queries: DataFrame, points: DataFrame, coords: Sequence[str], k: int,
            extra: Sequence[str] = ()) -> DataFrame:
    """The k nearest point units of each query, exactly (Euclidean).

    ``queries`` holds qkey, coords and ``self_extra`` values used to exclude the
    query's own unit; ``points`` holds coords and ``extra`` columns. Output: qkey,
    the neighbour's coords (prefixed ``n_``) and extra columns, its distance and
    how many of its identical units count (``take``), summing to k per query.
    """
    work_root(points.sparkSession)
    near = [*[f"n_{c}" for c in coords], *[f"n_{e}" for e in extra]]
    entries = _entries(points.dropna(subset=list(coords)), coords, extra).toDF(*near, "w").checkpoint()
    count, units = entries.agg(F.count(F.lit(1)), F.sum("w")).first()
    if (units or 0) < k:
        raise ValueError(f"some rows have fewer than {k} neighbours")
    depth = max(0, math.ceil(math.log2(count / ENTRIES_PER_BOX)))
    share = min(1.0, SAMPLED_PER_BOX * 2 ** depth / count)
    sample = entries.select(*near[:len(coords)]).sample(share, seed=42).toPandas() if depth else pd.DataFrame(columns=near[:len(coords)])
    boxes = Boxes(sample.to_numpy(float), depth)

    @F.pandas_udf("array<bigint>")
    def within(reach: pd.Series, *at: pd.Series) -> pd.Series:
        return pd.Series(boxes.within(np.column_stack(at).astype(float), reach.to_numpy(float)))

    def with_reach(entries: pa.Table, queries: pa.Table) -> pa.Table:
        reach = np.full(queries.num_rows, np.inf)
        if entries.num_rows > k:  # one more than k, as the query's own entry may be among them
            for start, far in _distances(queries, entries, coords):
                reach[start:start + len(far)] = np.partition(far, k, axis=1)[:, k]
        return queries.append_column("reach", pa.array(reach * (1 + 1e-9) + 1e-12))

    def in_reach(entries: pa.Table, queries: pa.Table) -> pa.Table:
        query, entry = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for start, far in _distances(queries, entries, coords):
            i, j = np.nonzero(far <= queries["reach"].to_numpy()[start:start + len(far), None])
            query.append(i + start)
            entry.append(j)
        found, others = queries.take(pa.array(np.concatenate(query))), entries.take(pa.array(np.concatenate(entry)))
        for name in (*near, "w"):
            found = found.append_column(name, others[name])
        return found

    def fields(frame: DataFrame) -> str:
        return ", ".join(f"`{name}` {kind}" for name, kind in frame.dtypes)

    boxed = entries.withColumn("box", F.explode(within(F.lit(0.0), *near[:len(coords)]))).groupBy("box")
    asked = queries.withColumn("box", F.explode(within(F.lit(0.0), *coords)))
    asked = boxed.cogroup(asked.groupBy("box")).applyInArrow(with_reach, f"{fields(asked)}, reach double")
    asked = asked.withColumn("box", F.explode(within("reach", *coords)))
    cand = boxed.cogroup(asked.groupBy("box")).applyInArrow(in_reach, f"{fields(asked)}, {fields(entries)}")

    own = F.lit(True)
    for c in coords:
        own = own & (F.col(c) == F.col(f"n_{c}"))
    for e in extra:
        own = own & F.col(f"self_{e}").eqNullSafe(F.col(f"n_{e}"))
    cand = cand.select("qkey", *near, F.sqrt(sum((F.col(c) - F.col(f"n_{c}")) ** 2 for c in coords)).alias("distance"),
                       (F.col("w") - F.when(own, 1).otherwise(0)).alias("units")).where("units > 0")
    order = Window.partitionBy("qkey").orderBy("distance", *near)
    before = F.coalesce(F.sum("units").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ranked = cand.select("*", before.alias("_before")).where(F.col("_before") < k)
    return ranked.select("qkey", *near, "distance", F.least(F.col("units"), F.lit(k) - F.col("_before")).alias("take")).checkpoint()


def _standardised(train: DataFrame, numeric: Sequence[str]) -> tuple[DataFrame, dict, dict]:
    stats = train.agg(*[F.avg(c).alias(f"m_{c}") for c in numeric],
                      *[F.stddev_pop(c).alias(f"s_{c}") for c in numeric]).first()
    mean = {c: stats[f"m_{c}"] or 0.0 for c in numeric}
    sd = {c: (stats[f"s_{c}"] or 1.0) or 1.0 for c in numeric}
    z = train.select("*", *[((F.col(c) - mean[c]) / sd[c]).alias(f"z_{c}") for c in numeric])
    work_root(train.sparkSession)
    return z.checkpoint(), mean, sd


def _synthesise(seeds: DataFrame, neighbours: DataFrame, numeric: Sequence[str], mean: dict, sd: dict,
                key: str, label: str, seed: str, k: int) -> DataFrame:
    """Rows ``count`` per seed row, each between the seed and one of its k neighbours."""
    zc = [f"z_{c}" for c in numeric]
    units = neighbours.select("qkey", F.explode(F.array_repeat(F.struct(*[F.col(f"n_{c}").alias(c) for c in zc]),
                                                               F.col("take").cast("int"))).alias("nb"),
                              "distance", *[F.col(f"n_{c}") for c in zc])
    w = Window.partitionBy("qkey").orderBy("distance", *[F.col(f"n_{c}") for c in zc])
    units = units.select("qkey", "nb", (F.row_number().over(w) - 1).alias("slot"))
    draws = seeds.where(F.col("count") > 0).select(
        "*", F.explode(F.sequence(F.lit(1), F.col("count"))).alias("draw"))
    draws = draws.select("*", F.floor(_unit(seed + ":pick", F.col(key), F.col("draw")) * k).cast("long").alias("slot"),
                         _unit(seed + ":gap", F.col(key), F.col("draw")).alias("gap"))
    joined = draws.join(units, (draws[key] == units["qkey"]) & (draws["slot"] == units["slot"])) \
        .drop(units["slot"]).drop("qkey")
    numeric_cols = [((F.col(f"z_{c}") + F.col("gap") * (F.col(f"nb.z_{c}") - F.col(f"z_{c}"))) * sd[c] + mean[c])
                    .alias(c) for c in numeric]
    others = [c for c in seeds.columns if c not in set(numeric) | {key, label, "count"} and not c.startswith("z_")]
    return joined.select(F.concat(F.col(key), F.lit("#syn"), F.col("draw").cast("string")).alias(key),
                         F.col(key).alias("source_customer"), F.lit(True).alias("synthetic"),
                         F.col(label), *numeric_cols, *[F.col(c) for c in others])


def smote(train: DataFrame, k: int = 5, numeric: Sequence[str] = spec.NUMERIC_FEATURES,
          key: str = spec.ID_COLUMN, label: str = "label", minority: int = 1, seed: str = "42") -> DataFrame:
    """Training rows plus synthetic minority rows until both classes have equal counts.

    Numeric inputs must be filled. Each minority row seeds floor(G / n) or
    ceil(G / n) synthetic rows (the extra ones go to the rows first in hash
    order), G being the class gap.
    """
    z, mean, sd = _standardised(train, numeric)
    zc = [f"z_{c}" for c in numeric]
    counts = {r[label]: r["n"] for r in train.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}
    n_min = counts.get(minority, 0)
    gap = sum(v for c, v in counts.items() if c != minority) - n_min
    base = train.select(*train.columns, F.lit(None).cast("string").alias("source_customer"),
                        F.lit(False).alias("synthetic"))
    k = min(k, n_min - 1)
    if gap <= 0 or k < 1:
        return base
    mins = z.where(F.col(label) == minority)
    queries = mins.select(F.col(key).alias("qkey"), *zc)
    nbrs = nearest(queries, mins.select(*zc), zc, k)
    per, extra = divmod(gap, n_min)
    ordered = bucketed_rank(mins.withColumn("_o", md5_order_key(seed, key)), [], hash_bucket(F.col("_o")),
                            [F.col("_o"), F.col(key)], rank_col="_rank").drop("_o")
    seeds = ordered.select("*", (F.lit(per) + F.when(F.col("_rank") <= extra, 1).otherwise(0))
                           .cast("int").alias("count")).drop("_rank")
    synth = _synthesise(seeds, nbrs, numeric, mean, sd, key, label, seed, k)
    return base.unionByName(synth.select(*base.columns))


def adasyn(train: DataFrame, k: int = 5, numeric: Sequence[str] = spec.NUMERIC_FEATURES,
           key: str = spec.ID_COLUMN, label: str = "label", minority: int = 1, seed: str = "42") -> DataFrame:
    """As ``smote``, with each minority row's share proportional to the majority
    share among its k nearest neighbours of either class."""
    z, mean, sd = _standardised(train, numeric)
    zc = [f"z_{c}" for c in numeric]
    counts = {r[label]: r["n"] for r in train.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}
    n_min = counts.get(minority, 0)
    gap = sum(v for c, v in counts.items() if c != minority) - n_min
    base = train.select(*train.columns, F.lit(None).cast("string").alias("source_customer"),
                        F.lit(False).alias("synthetic"))
    k = min(k, n_min - 1)
    if gap <= 0 or k < 1:
        return base
    mins = z.where(F.col(label) == minority)
    everyone = nearest(mins.select(F.col(key).alias("qkey"), *zc, F.col(label).alias(f"self_{label}")),
                       z.select(*zc, label), zc, k, extra=[label])
    hardness = everyone.groupBy("qkey").agg(
        (F.sum(F.when(F.col(f"n_{label}") != minority, F.col("take")).otherwise(0)) / k).alias("r"))
    total = hardness.agg(F.sum("r")).first()[0] or 0.0
    if total == 0:
        return smote(train, k, numeric, key, label, minority, seed)
    share = hardness.select(F.col("qkey").alias(key), F.round(F.col("r") / total * gap).cast("int").alias("count"))
    seeds = mins.join(share, key, "left").fillna({"count": 0})
    nbrs = nearest(mins.select(F.col(key).alias("qkey"), *zc), mins.select(*zc), zc, k)
    synth = _synthesise(seeds, nbrs, numeric, mean, sd, key, label, seed, k)
    return base.unionByName(synth.select(*base.columns))
