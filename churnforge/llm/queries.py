"""The corpus jobs: each applies one operation to a whole table of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnforge.llm import (extraction, forest, hamming, jaccard, language_model, lexicon, linequality, packing,
                            repeats, rules, sharding)
from churnforge.session import read_table


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def shard_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents in 40 shards of equal row counts, in uniform random order."""
    shards = sharding.shuffle_into_shards(read_table(spark, root, "documents"), 40)
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return shards.select(
        "doc_id", (F.octet_length(text) + 16).cast("bigint").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def pack_sequences(spark: SparkSession, root: str) -> DataFrame:
    """All documents, tokenized, in sequences of at most 4096 tokens."""
    return packing.pack_documents(read_table(spark, root, "documents"), _tokenizer("word_bpe_49k.json"), 4096)


def encode_corpus(spark: SparkSession, root: str) -> DataFrame:
    """Digests of all documents' byte-level BPE ids and of the texts they decode to."""
    encoded = lexicon.encode_documents(read_table(spark, root, "documents"), _tokenizer("byte_bpe_50k.json"))
    return encoded.select(
        "doc_id", F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join("token_ids", ","), 256).alias("ids_sha256"),
        F.sha2("decoded_text", 256).alias("decoded_sha256"))


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """All documents with the group of near copies that each belongs to."""
    return jaccard.near_duplicate_groups(read_table(spark, root, "documents"))


def near_copies_by_word_pairs(spark: SparkSession, root: str) -> DataFrame:
    """All documents with the group of near copies, by shared word pairs, that each belongs to."""
    return forest.near_copy_groups(read_table(spark, root, "documents"))


def remove_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of all documents without passages of 35 words that occur elsewhere."""
    kept = repeats.remove_repeats(read_table(spark, root, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def judge_by_rules(spark: SparkSession, root: str) -> DataFrame:
    """Counts and verdicts of the quality rules for all documents."""
    return rules.apply_rules(read_table(spark, root, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "class_distance", "word_distance")


def _fold(folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % folds


def score_line_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality scores of all documents, learned from two thirds of the labels."""
    labels = read_table(spark, root, "labels").where(_fold(3) != 1)
    scored = linequality.score_quality(read_table(spark, root, "documents"), labels)
    return scored.select("doc_id", F.coalesce(_fold(3) == 1, F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def score_language(spark: SparkSession, root: str) -> DataFrame:
    """Log-probabilities of all documents, learned from six sevenths of them."""
    return language_model.score_texts(read_table(spark, root, "documents"), _fold(7) == 2)


def extract_main_text(spark: SparkSession, root: str) -> DataFrame:
    """The main text of all web pages."""
    return extraction.extract_pages(read_table(spark, root, "pages"))


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The ten embeddings nearest to every twentieth one, by cosine distance."""
    return hamming.nearest_neighbours(read_table(spark, root, "embeddings"), F.col("vec_id") % 20 == 0, 10)
