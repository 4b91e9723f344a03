"""Permutation importance of a linear model's fields.

For each repeat j, the rows in customer-id order receive a field's values from
the rows in a seeded hash order (MD5 of 'j:customerID'). Both orders are exact
global ranks computed in parallel: the id order through range partitioning, the
hash order through hash-prefix buckets. Rows meet their donors in blocks of
positions, where a permuted score adds up the fields' parts anew, in scoring
order, so customers tie exactly where full rescoring lets them tie.

A field of few levels gives a customer few different scores, however many repeats
there are. So each different score is exchanged once, with the repeats it occurs in.
Scores are sorted within ranges, and the ranges' counts make up the exact AUC of every
field and repeat.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnforge import spec
from churnforge.functions.ranking import SCORE_BUCKETS, bucketed_rank, hash_bucket, md5_order_key, range_rank
from churnforge.operators.evaluate import auc
from churnforge.operators.linear import LinearModel

# Customers whose permuted scores are computed together.
BLOCK = 4096
# Repeats that share one number, a bit for each; the next bit tells the label.
SHARED_REPEATS = 32
# Customers whose scores one task sorts.
CUSTOMERS_PER_TASK = 70_000
FIRST_LEVEL = ord("0")


def _levels(model: LinearModel, fields: list[str]) -> Column:
    """One character for each categorical field: which of its terms applies, or none."""
    marks = []
    for f in fields:
        mark = F.lit(chr(FIRST_LEVEL))
        for i, (level, _, _) in reversed(list(enumerate(model.categorical[f], 1))):
            mark = F.when(F.col(f).cast("string") == level, F.lit(chr(FIRST_LEVEL + i))).otherwise(mark)
        marks.append(mark)
    return F.concat(F.lit(""), *marks)


def _permuted_scores(model: LinearModel, repeats: int):
    """For a block of positions: the different scores of each customer, by field, with their repeats.

    Rows of repeat -1 are the customers that receive values, the others their donors."""
    fields = model.scored_fields()
    texts = [f for f in fields if f not in model.numeric]
    numbers = [f for f in fields if f in model.numeric]
    turns = -(-repeats // SHARED_REPEATS)

    def run(block: pa.Table) -> pa.Table:
        place = block.column("pos").to_numpy() % BLOCK
        turn = block.column("repeat").to_numpy() + 1
        levels = np.array(block.column("levels").to_pylist(), f"U{max(1, len(texts))}")
        levels = levels.view(np.uint32).reshape(len(place), -1).astype(np.int64) - FIRST_LEVEL
        label = np.full(BLOCK, -1)
        own = turn == 0
        label[place[own]] = block.column("label").to_numpy()[own]
        there = np.zeros((repeats + 1, BLOCK), bool)
        there[turn, place] = True
        there = (there[1:] & there[0] & (label >= 0)).T
        parts = {}
        for f in fields:
            if f in model.numeric:
                value = block.column(f"n{numbers.index(f)}").to_numpy()
            else:
                value = np.array([0.0, *(coef for _, coef, _ in model.categorical[f])])[levels[:, texts.index(f)]]
            parts[f] = np.zeros((repeats + 1, BLOCK))
            parts[f][turn, place] = value
        cells, scores, marks = [], [], []
        before = np.full(BLOCK, model.intercept)
        for i, f in enumerate(fields):
            total = before + parts[f][1:]
            for later in fields[i + 1:]:
                total = total + parts[later][0]
            before = before + parts[f][0]
            with np.errstate(over="ignore"):
                score = np.ascontiguousarray((1.0 / (1.0 + np.exp(-total))).T)
            for t in range(turns):
                some = slice(t * SHARED_REPEATS, (t + 1) * SHARED_REPEATS)
                s, known = score[:, some], there[:, some]
                bit = np.int64(1) << np.arange(s.shape[1])
                equal = np.zeros(s.shape, np.int64)
                for j in range(s.shape[1]):
                    equal |= np.where((s == s[:, j: j + 1]) & known[:, j: j + 1], bit[j], 0)
                row, col = np.nonzero(known & ((equal & -equal) == bit))
                found = s[row, col]
                bucket = np.minimum(found * SCORE_BUCKETS, SCORE_BUCKETS - 1).astype(np.int64)
                cells.append((i * turns + t) * SCORE_BUCKETS + bucket)
                scores.append(found)
                marks.append(equal[row, col] | (label[row].astype(np.int64) << SHARED_REPEATS))
        return pa.table({"cell": np.concatenate(cells).astype(np.int32), "score": np.concatenate(scores),
                         "marks": np.concatenate(marks)})

    return run


def _ordered_pairs(width: int):
    """Over rows sorted by cell and score: for each cell and repeat, the positives, the negatives
    and twice the number of pairs in the right order (a tie is half a pair). A cell may come in
    several rows, which add up."""
    bits = np.arange(width)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The last score may go on in the next batch, so it is held back.
        cell, score = np.zeros(0, np.int32), np.zeros(0)
        pos = neg = np.zeros((0, width), np.int64)
        seen_cell, seen = -1, np.zeros(width, np.int64)

        def count(cell, pos, neg):
            nonlocal seen_cell, seen
            heads = np.flatnonzero(np.diff(cell, prepend=-1))
            below = np.cumsum(neg, axis=0) - neg
            below -= np.repeat(below[heads], np.diff(heads, append=len(cell)), axis=0)
            if cell[0] == seen_cell:
                below[: heads[1] if len(heads) > 1 else None] += seen
            seen_cell, seen = cell[-1], below[-1] + neg[-1]
            sums = [np.add.reduceat(x, heads, axis=0).ravel() for x in (pos, neg, pos * (2 * below + neg))]
            return pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(cell[heads], width)), pa.array(np.tile(bits, len(heads)).astype(np.int32)), *map(pa.array, sums)],
                ["cell", "bit", "pos", "neg", "pairs"])

        for batch in batches:
            if not batch.num_rows:
                continue
            marks = batch.column("marks").to_numpy()
            hits, positive = (marks[:, None] >> bits) & 1, (marks >> SHARED_REPEATS)[:, None]
            cell = np.concatenate((cell, batch.column("cell").to_numpy()))
            score = np.concatenate((score, batch.column("score").to_numpy()))
            pos, neg = np.concatenate((pos, hits * positive)), np.concatenate((neg, hits * (1 - positive)))
            heads = np.flatnonzero(np.concatenate(([True], (cell[1:] != cell[:-1]) | (score[1:] != score[:-1]))))
            cell, score = cell[heads], score[heads]
            pos, neg = np.add.reduceat(pos, heads, axis=0), np.add.reduceat(neg, heads, axis=0)
            if len(cell) > 1:
                yield count(cell[:-1], pos[:-1], neg[:-1])
            cell, score, pos, neg = cell[-1:], score[-1:], pos[-1:], neg[-1:]
        if len(cell):
            yield count(cell, pos, neg)

    return run


def permuted_aucs(model: LinearModel, base: DataFrame, key: str, repeats: int,
                  partitions: int | None = None) -> DataFrame:
    """The AUC for every field and repeat: feature, repeat, auc. ``base`` has the key, the label,
    the levels of categorical fields and the parts n0, n1... of numeric ones."""
    fields = model.scored_fields()
    values = [c for c in base.columns if c not in (key, "label", "probability")]
    known = base.where(F.col(key).isNotNull())
    by_id = range_rank(base.select(key, "label", *values), [F.col(key)], rank_col="pos", partitions=partitions)
    own = by_id.where(F.col(key).isNotNull()).select("pos", F.lit(-1).alias("repeat"), "label", *values)
    draws = known.select(key, *values, F.explode(F.sequence(F.lit(0), F.lit(repeats - 1))).alias("repeat"))
    order = md5_order_key(F.col("repeat").cast("string"), key)
    # Equal digests mean equal ids, so the digest alone gives the order.
    draws = draws.select("repeat", *values, F.unhex(order).alias("_order"),
                         F.conv(hash_bucket(order), 16, 10).cast("int").alias("_prefix"))
    donors = bucketed_rank(draws, ["repeat"], F.col("_prefix"), [F.col("_order")], rank_col="pos").select(
        "pos", "repeat", F.lit(None).cast("int").alias("label"), *values)
    scores = own.unionByName(donors).groupBy(F.floor(F.col("pos") / BLOCK).alias("block")).applyInArrow(
        _permuted_scores(model, repeats), "cell int, score double, marks bigint")
    tasks = max(int(base.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-base.count() // CUSTOMERS_PER_TASK))
    pairs = scores.repartition(tasks, "cell").sortWithinPartitions("cell", "score").mapInArrow(
        _ordered_pairs(min(repeats, SHARED_REPEATS)), "cell int, bit int, pos bigint, neg bigint, pairs bigint")

    turns = -(-repeats // SHARED_REPEATS)
    line = F.floor(F.col("cell") / SCORE_BUCKETS)
    cells = pairs.groupBy("cell", "bit").agg(*[F.sum(c).alias(c) for c in ("pos", "neg", "pairs")]).select(
        "*", F.floor(line / turns).cast("int").alias("field"), ((line % turns) * SHARED_REPEATS + F.col("bit")).alias("repeat"))
    lower = Window.partitionBy("field", "repeat").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    whole = cells.withColumn("below", F.coalesce(F.sum("neg").over(lower), F.lit(0))).groupBy("field", "repeat").agg(
        F.sum("pos").alias("P"), F.sum("neg").alias("N"), F.sum(F.col("pairs") + 2 * F.col("pos") * F.col("below")).alias("U"))
    return whole.where("P + N > 0").select(
        F.array(*[F.lit(f) for f in fields])[F.col("field")].alias("feature"), "repeat",
        F.when((F.col("P") > 0) & (F.col("N") > 0), F.col("U") / 2 / (F.col("P") * F.col("N"))).alias("auc"))


def permutation_importance(model: LinearModel, scored: DataFrame, label: str = "label",
                           repeats: int = 10, key: str = spec.ID_COLUMN,
                           partitions: int | None = None) -> DataFrame:
    """Mean and population spread of the AUC drop per field over the repeats."""
    fields = model.scored_fields()
    numbers = [model.part(f).alias(f"n{i}") for i, f in enumerate(f for f in fields if f in model.numeric)]
    levels = _levels(model, [f for f in fields if f not in model.numeric]).alias("levels")
    base = scored.select(key, F.col(label).cast("int").alias("label"), model.probability().alias("probability"),
                         levels, *numbers).where("label in (0, 1)").cache()
    base_auc = auc(base, []).first()["auc"]
    found = scored.sparkSession.createDataFrame([], "feature string, mean_drop double, std_drop double")
    if fields:
        drop = F.lit(base_auc) - F.col("auc")
        found = permuted_aucs(model, base, key, repeats, partitions).groupBy("feature").agg(
            F.avg(drop).alias("mean_drop"), F.stddev_pop(drop).alias("std_drop"))
    # A field without terms cannot change a score.
    without = [f for f in model.fields if f not in fields]
    unchanged = F.lit(0.0) if base_auc is not None else F.lit(None).cast("double")
    rest = scored.sparkSession.createDataFrame([(f,) for f in without], "feature string").select(
        "feature", unchanged.alias("mean_drop"), unchanged.alias("std_drop"))
    return found.unionByName(rest).select("feature", F.lit(base_auc).cast("double").alias("base_auc"),
                                          "mean_drop", "std_drop")
