"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnforge.session import run_folder


def connected_components(edges: DataFrame) -> DataFrame:
    """Every node of ``edges`` (columns a, b: bigint) with the smallest node it is connected to.

    Alternates large-star and small-star steps: each node hands its neighbours to the smallest
    of them, which ends after about log^2 of the component size. Each step is written to the
    work folder. Returns node and component; loops give a component of one node.
    """
    spark = edges.sparkSession

    def stored(frame: DataFrame) -> DataFrame:
        folder = run_folder(spark, "components")
        frame.write.parquet(folder)
        return spark.read.parquet(folder)

    def star(pairs: DataFrame) -> DataFrame:
        """Links each node's partners, and the node, to the least of them all."""
        least = pairs.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        return pairs.join(least, "a")

    edges = stored(edges.select("a", "b").distinct())
    nodes = edges.select(F.col("a").alias("node")).union(edges.select("b")).distinct()
    links, before = edges.where("a <> b"), None
    while True:
        both = links.union(links.select("b", "a"))
        large = star(both).where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b").distinct()
        down = large.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        small = star(down)
        small = small.select(F.col("b").alias("a"), F.col("m").alias("b")).union(small.select("a", "m"))
        links = stored(small.where("a <> b").distinct())
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return nodes.join(links.select(F.col("a").alias("node"), F.col("b").alias("m")), "node", "left").select(
        "node", F.coalesce("m", "node").alias("component"))
