"""Exact ranks and running sums that do not funnel a group into one task.

A window partitioned only by a label or a model name sends every row of that
group to a single task. These helpers split each group into buckets that are
monotone in the sort order, rank or sum inside each bucket in parallel, and add
per-bucket offsets computed from a small bucket-count table. The bucket table
has at most (groups x buckets) rows, a bound fixed by the caller, so it is
broadcast safely.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Number of hex characters of an MD5 digest used as a rank bucket (16**3 buckets).
HASH_BUCKET_CHARS = 3
# Equal-width buckets for scores in [0, 1].
SCORE_BUCKETS = 1024


def md5_order_key(seed: str | Column, key: str | Column) -> Column:
    """Lower-case hex MD5 of '<seed>:<key>', the reproducible shuffle order."""
    seed_col = F.lit(str(seed)) if isinstance(seed, (str, int)) else seed
    key_col = F.col(key) if isinstance(key, str) else key
    return F.md5(F.concat(seed_col.cast("string"), F.lit(":"), key_col))


def hash_bucket(order_key: Column) -> Column:
    """Bucket of an MD5 hex order key: its leading characters, monotone in the key."""
    return F.substring(order_key, 1, HASH_BUCKET_CHARS)


def score_bucket(score: Column, buckets: int = SCORE_BUCKETS) -> Column:
    """Monotone bucket of a score, equal width on [0, 1], clamped outside it."""
    b = F.floor(score * buckets)
    return F.least(F.greatest(b, F.lit(-1)), F.lit(buckets)).cast("int")


def _offsets(counts: DataFrame, groups: Sequence[str], bucket: str,
             value_cols: Sequence[str]) -> DataFrame:
    w = (Window.partitionBy(*groups).orderBy(bucket)
         .rowsBetween(Window.unboundedPreceding, -1))
    return counts.select(
        *groups, bucket,
        *[F.coalesce(F.sum(v).over(w), F.lit(0)).alias(f"_off_{v}") for v in value_cols],
    )


def bucketed_rank(df: DataFrame, groups: Sequence[str], bucket: Column,
                  order: Sequence[Column], rank_col: str = "rank",
                  total_col: str | None = None) -> DataFrame:
    """Add the exact 1-based row number of each row within ``groups`` by ``order``.

    ``bucket`` must never decrease along ``order`` inside a group; group columns
    must be non-null. The result equals row_number() over the whole group.
    With ``total_col`` the group's row count is added too, at no extra pass.
    """
    groups = list(groups)
    staged = df.withColumn("_bucket", bucket)
    counts = staged.groupBy(*groups, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    offsets = _offsets(counts, groups, "_bucket", ["_n"])
    if total_col:
        whole = Window.partitionBy(*groups)
        offsets = offsets.join(counts.select(*groups, "_bucket", F.sum("_n").over(whole)
                                             .alias(total_col)), groups + ["_bucket"])
    inner = Window.partitionBy(*groups, "_bucket").orderBy(*order)
    ranked = staged.withColumn("_row_in_bucket", F.row_number().over(inner))
    return (ranked.join(F.broadcast(offsets), groups + ["_bucket"])
            .withColumn(rank_col, (F.col("_row_in_bucket") + F.col("_off__n")).cast("long"))
            .drop("_row_in_bucket", "_off__n", "_bucket"))


def bucketed_prefix_sums(df: DataFrame, groups: Sequence[str], bucket: Column,
                         order: Sequence[Column], value_cols: Sequence[str],
                         suffix: str = "_below") -> DataFrame:
    """Add, per row, the sum of each value column over rows strictly before it.

    Rows must be unique per (groups, order), e.g. one row per distinct score.
    ``bucket`` must be monotone in ``order``.
    """
    groups = list(groups)
    staged = df.withColumn("_bucket", bucket)
    totals = staged.groupBy(*groups, "_bucket").agg(
        *[F.sum(v).alias(v) for v in value_cols])
    offsets = _offsets(totals, groups, "_bucket", value_cols)
    inner = (Window.partitionBy(*groups, "_bucket").orderBy(*order)
             .rowsBetween(Window.unboundedPreceding, -1))
    out = staged
    for v in value_cols:
        out = out.withColumn(f"_in_{v}", F.coalesce(F.sum(v).over(inner), F.lit(0)))
    out = out.join(F.broadcast(offsets), groups + ["_bucket"])
    for v in value_cols:
        out = out.withColumn(f"{v}{suffix}", F.col(f"_in_{v}") + F.col(f"_off_{v}"))
    return out.drop("_bucket", *[f"_in_{v}" for v in value_cols],
                    *[f"_off_{v}" for v in value_cols])


def range_rank(df: DataFrame, order: Sequence[Column], rank_col: str = "rank",
               partitions: int | None = None, total_col: str | None = None) -> DataFrame:
    """Exact global 1-based rank by ``order`` for keys with no usable prefix.

    Range partitioning samples the keys and gives each partition one contiguous
    key range, so the partition id is a monotone bucket. The partitioned rows are
    checkpointed to the shared checkpoint folder to pin those ids before ranking.
    """
    from churnforge.session import work_root
    spark = df.sparkSession
    work_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order).withColumn("_range", F.spark_partition_id())
    pinned = ranged.checkpoint(eager=True)
    return bucketed_rank(pinned, [], F.col("_range"), order, rank_col, total_col).drop("_range")
