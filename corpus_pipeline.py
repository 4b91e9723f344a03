"""A corpus pipeline: from raw documents to packed training sequences.

Poor documents go, one document of each group of near copies stays, passages that occur
elsewhere are cut, and what is left is packed into sequences of 4096 tokens.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnforge.llm import jaccard, linequality, packing, repeats, rules
from churnforge.llm.rows import broadcast_if_small
from churnforge.session import read_table, run_folder


def keep_good_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents whose lines the quality classifier finds good."""
    scored = linequality.score_quality(docs, read_table(spark, root, "labels"))
    return scored.where("score >= 0.5").select(*docs.columns)


def keep_prose(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return rules.apply_rules(docs).where("kept").select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One row of each group of near copies: the one with the smallest id, or any if none has an
    id. A row is known by a hash of its id and text, as ids may be missing or stand on several
    texts. Only lists of such keys are exchanged; texts are where a row is repeated."""
    keyed = docs.withColumn("row_key", F.xxhash64("doc_id", "text"))
    groups = jaccard.near_duplicate_groups(keyed.select(F.col("row_key").alias("doc_id"), "text")).withColumnRenamed("doc_id", "row_key")
    rows = groups.groupBy("row_key").agg(F.first("component_id").alias("component_id"), F.count("*").alias("n"))
    ids = keyed.select("row_key", "doc_id").distinct()
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_key"))["row_key"]
    firsts = rows.join(ids, "row_key").groupBy("component_id").agg(first.alias("row_key"))
    copies = broadcast_if_small(rows.join(firsts, "row_key", "left_anti").select("row_key"))
    repeated = broadcast_if_small(rows.where("n > 1").select("row_key"))
    kept = keyed.join(copies, "row_key", "left_anti")
    once = kept.join(repeated, "row_key", "left_anti")
    several = kept.join(repeated, "row_key", "left_semi").dropDuplicates(["row_key"])
    return once.unionByName(several).select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without passages that occur elsewhere; those that lose all words go."""
    cut = repeats.remove_repeats(docs)
    text = F.when(F.col("n_removed") > 0, F.col("kept_text")).otherwise(F.col("text"))
    cut = cut.where("n_removed < n_words or n_words = 0").withColumn("text", text)
    return cut.withColumn("n_chars", F.length("text").cast("bigint")).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents' pieces with their places in sequences of 4096 tokens."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), 4096)


STAGES = [
    ("quality classifier", keep_good_lines),
    ("quality rules", keep_prose),
    ("near duplicates", keep_one_of_each_group),
    ("repeated passages", cut_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents table; each stage's result is written and read again."""
    docs = read_table(spark, root, "documents")
    for _, stage in STAGES:
        folder = run_folder(spark, "corpus")
        stage(spark, docs, root).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
