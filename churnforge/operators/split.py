"""Reproducible splits, folds and class weights.

The shuffled order of a customer is the MD5 of '<seed>:<customerID>', so a split
depends only on the ids and the seed: never on partitioning, and the same in
any engine. Ranks inside a label class come from ``bucketed_rank``, which spreads
each class over 4,096 hash buckets instead of one task per class.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnforge import spec
from churnforge.functions.ranking import bucketed_rank, hash_bucket, md5_order_key, range_rank


def _class_ranks(df: DataFrame, seed, label: str, key: str, groups: Sequence[str] = ()) -> DataFrame:
    order_key = md5_order_key(seed, key)
    staged = df.withColumn("_order", order_key)
    return bucketed_rank(staged, [*groups, label], hash_bucket(F.col("_order")),
                         [F.col("_order"), F.col(key)], rank_col="_r", total_col="_n")


def stratified_split(labelled: DataFrame, ratios: Sequence[int] = (70, 15, 15),
                     seed: int = spec.SPLIT_SEED, label: str = "label",
                     key: str = spec.ID_COLUMN) -> DataFrame:
    """Train, validation and test per customer, preserving each class's share.

    Within a class of n rows ranked r in shuffled order: train when
    r <= floor(ratio_train * n / 100), validation up to the cumulative second
    ratio, test after. Ratios are whole percentages summing to 100.
    """
    if len(ratios) != 3 or sum(ratios) != 100 or min(ratios) < 0:
        raise ValueError(f"split ratios must be three percentages summing to 100, got {ratios}")
    first, second = ratios[0], ratios[0] + ratios[1]
    ranked = _class_ranks(labelled, seed, label, key)
    cut1 = F.floor(F.col("_n") * first / 100)
    cut2 = F.floor(F.col("_n") * second / 100)
    split = (F.when(F.col("_r") <= cut1, F.lit("train"))
             .when(F.col("_r") <= cut2, F.lit("validation")).otherwise(F.lit("test")))
    return ranked.withColumn("split", split).drop("_order", "_r", "_n")


def labelled_customers(clean: DataFrame, target: str = spec.TARGET_COLUMN) -> DataFrame:
    """Cleaned customers with a known label, the label copied to ``label``."""
    return clean.where(F.col(target).isNotNull()).withColumn("label", F.col(target))


def assign_folds(labelled: DataFrame, k: int = 5, seed: int = spec.SPLIT_SEED,
                 label: str = "label", key: str = spec.ID_COLUMN) -> DataFrame:
    """Stratified k folds: fold = (rank in shuffled class order - 1) mod k."""
    ranked = _class_ranks(labelled, seed, label, key)
    return ranked.withColumn("fold", ((F.col("_r") - 1) % k).cast("int")).drop("_order", "_r", "_n")


def shuffle_splits(labelled: DataFrame, repeats: int = 5, test_percent: int = 15,
                   seed: int = spec.SPLIT_SEED, label: str = "label",
                   key: str = spec.ID_COLUMN) -> DataFrame:
    """``repeats`` independent stratified hold-outs; repeat j shuffles with seed + j."""
    expanded = labelled.select(key, label, F.explode(F.sequence(F.lit(0), F.lit(repeats - 1)))
                               .alias("repeat"))
    ranked = _class_ranks(expanded, (F.col("repeat") + seed).cast("string"), label, key,
                          groups=["repeat"])
    split = F.when(F.col("_r") <= F.floor(F.col("_n") * test_percent / 100), F.lit("test")) \
        .otherwise(F.lit("train"))
    return ranked.select(key, F.col("repeat").cast("int"), F.col(label).cast("int").alias("label"),
                         split.alias("split"))


def time_splits(df: DataFrame, order_col: str, blocks: int = 6, key: str = spec.ID_COLUMN) -> DataFrame:
    """Expanding-window folds: fold k trains on blocks before k and tests on block k.

    Rows are ranked globally by (order_col, key) in ranges of both, so a busy day
    is spread over several tasks. Rows without a date are left out.
    """
    dated = df.select(key, order_col).where(F.col(order_col).isNotNull())
    ranked = range_rank(dated, [F.col(order_col), F.col(key)], rank_col="_r", total_col="_n")
    block = F.floor((F.col("_r") - 1) * blocks / F.col("_n")).cast("int")
    staged = ranked.withColumn("_block", block)
    folds = F.sequence(F.greatest(F.col("_block"), F.lit(1)), F.lit(blocks - 1))
    out = staged.select(key, "_block", F.explode(folds).alias("fold"))
    role = F.when(F.col("fold") == F.col("_block"), F.lit("test")).otherwise(F.lit("train"))
    return out.select(key, F.col("fold").cast("int"), role.alias("role"))


def class_weights(train: DataFrame, label: str = "label") -> DataFrame:
    """Balanced weight n / (2 * class rows) and the negatives / positives ratio.

    The class-count table has one row per label, so its totals are taken with
    an unpartitioned window over those few rows.
    """
    counts = train.groupBy(label).agg(F.count(F.lit(1)).alias("rows"))
    every = Window.partitionBy()
    total = F.sum("rows").over(every)
    neg = F.sum(F.when(F.col(label) == 0, F.col("rows"))).over(every)
    pos = F.sum(F.when(F.col(label) == 1, F.col("rows"))).over(every)
    return counts.select(F.col(label).cast("int").alias("label"), F.col("rows").cast("long"),
                         (total / (2 * F.col("rows"))).alias("balanced_weight"),
                         F.when(F.col(label) == 1, neg / pos).otherwise(F.lit(1.0))
                         .alias("ratio_weight"))


def balanced_weight_column(train: DataFrame, label: str = "label") -> DataFrame:
    """Training rows with a ``weight`` column holding the balanced class weight."""
    w = class_weights(train, label).select(F.col("label").alias("_l"), "balanced_weight")
    return (train.join(F.broadcast(w), train[label] == F.col("_l"))
            .withColumnRenamed("balanced_weight", "weight").drop("_l"))
