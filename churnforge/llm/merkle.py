"""A Merkle manifest of a documents table, and proofs that its rows arrived unchanged.

Each document is a leaf. Per source, leaves stand in order of doc_id, and every RUN neighbours are
hashed together, level by level, until one hash is left. The sources' hashes give the root of the
table in the same way.

Built levels are stored as linked rows: a row holds the nodes of up to LEVELS levels above one
another and names the place of their top in the row above. A recursive query then climbs from
every leaf to the root, appends the siblings that it passes and folds them into the hash of the
received document, which ends in the root only if the document is the one in the manifest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnforge.llm.rows import broadcast_if_small
from churnforge.session import run_folder

RUN = 3
LEVELS = 5
SPAN = RUN ** LEVELS
_ALL_SOURCES = -1

_PARENTS = f"transform(sequence(0, (size(nodes) - 1) div {RUN}), i -> sha2(array_join(slice(nodes, int(i * {RUN} + 1), {RUN}), ''), 256))"
_BEFORE = f"array_join(slice(level, int(s.at - s.at % {RUN} + 1), int(s.at % {RUN})), '')"
_AFTER = f"array_join(slice(level, int(s.at + 2), int({RUN} - 1 - s.at % {RUN})), '')"
#: One step of the climb: fold a leaf's hash through all levels of the stored row it stands in.
_CLIMB = f"""
WITH RECURSIVE climb(leaf_no, step, tree, band, place, folded, siblings) AS (
  SELECT leaf_no, 0, tree, 0, place, received, CAST('' AS BINARY) FROM {{leaves}}
  UNION ALL
  SELECT leaf_no, step + 1, next_tree, next_band, next_place, f.hash, unhex(f.siblings) FROM (
    SELECT c.leaf_no, c.step, b.next_tree, b.next_band, b.next_place, aggregate(b.levels,
      named_struct('at', c.place % {SPAN}, 'hash', c.folded, 'siblings', ''),
      (s, level) -> named_struct('at', s.at div {RUN}, 'hash', sha2(concat({_BEFORE}, s.hash, {_AFTER}), 256),
                                 'siblings', concat(s.siblings, {_BEFORE}, {_AFTER}))) AS f
    FROM climb c JOIN {{blocks}} b ON c.tree = b.tree AND c.band = b.band AND c.place div {SPAN} = b.block))
SELECT leaf_no, step, tree, folded, siblings FROM climb WHERE step > 0"""


def document_hash(text: Column) -> Column:
    """SHA-256 of a document's fields, each with its length in bytes so that no two rows look alike."""
    def field(value: Column) -> Column:
        value = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    return F.sha2(F.concat(*[field(F.col(c)) for c in ("doc_id", "source", "lang", "n_chars")], field(text)), 256)


def _stored(frame: DataFrame, name: str) -> DataFrame:
    folder = run_folder(frame.sparkSession, f"merkle-{name}")
    frame.write.parquet(folder)
    return frame.sparkSession.read.parquet(folder)


def _placed(rows: DataFrame, groups: list[str], order: list[str]) -> DataFrame:
    """``rows`` with seq, rising in their order, their place in their group, from 0, and the group's
    total. Rows are sorted in ranges, and only the ranges' sizes are added up."""
    part = F.expr("shiftright(seq, 33)")
    rows = _stored(rows.repartitionByRange(*groups, *order).sortWithinPartitions(*groups, *order)
                   .withColumn("seq", F.monotonically_increasing_id()), "placed").withColumn("part", part)
    sizes = rows.groupBy(*groups, "part").agg(F.min("seq").alias("first"), F.count("*").alias("n"))
    group = Window.partitionBy(*groups)
    sizes = sizes.select(F.col("part").alias("p"), *[F.col(g).alias(f"of_{g}") for g in groups], "first",
                         (F.sum("n").over(group.orderBy("part")) - F.col("n")).alias("before"), F.sum("n").over(group).alias("total"))
    same = F.expr(" and ".join(["part = p", *[f"{g} <=> of_{g}" for g in groups]]))
    return rows.join(broadcast_if_small(sizes), same).select(
        *[c for c in rows.columns if c != "part"], F.expr("seq - first + before").alias("place"), "total")


def _blocks(nodes: DataFrame, band: int) -> DataFrame:
    """Rows of up to SPAN neighbouring nodes (tree, place, hash, total) with the levels above them."""
    block = F.expr(f"place div {SPAN}").alias("block")
    rows = nodes.groupBy("tree", block, "total").agg(F.sort_array(F.collect_list(F.struct("place", "hash")))["hash"].alias("nodes"))
    height = F.expr(f"int(ceil(round(log({RUN}, least(total, {SPAN})), 9)))")
    rows = rows.withColumn("height", height).withColumn("levels", F.expr("cast(array() as array<array<string>>)"))
    for level in range(LEVELS):
        rows = rows.withColumn("levels", F.expr(f"if(height > {level}, array_append(levels, nodes), levels)")).withColumn(
            "nodes", F.expr(f"if(height > {level}, {_PARENTS}, nodes)"))
    more = F.col("total") > SPAN
    return rows.select(
        "tree", F.lit(band).alias("band"), "block", "levels", F.col("nodes")[0].alias("top"), F.expr(f"(total - 1) div {SPAN} + 1").alias("tops"),
        F.when(more, F.col("tree")).when(F.col("tree") != _ALL_SOURCES, _ALL_SOURCES).cast("bigint").alias("next_tree"),
        F.when(more, band + 1).otherwise(0).alias("next_band"), F.when(more, F.col("block")).otherwise(F.col("tree")).alias("next_place"))


def _levels(nodes: DataFrame) -> DataFrame:
    """All stored rows above ``nodes``, up to one top for each tree."""
    band, found = 0, None
    while True:
        rows = _stored(_blocks(nodes, band), "levels")
        found = rows if found is None else found.unionByName(rows)
        nodes = rows.where("tops > 1").select("tree", F.col("block").alias("place"), F.col("top").alias("hash"), F.col("tops").alias("total"))
        if nodes.isEmpty():
            return found
        band += 1


def verify_documents(docs: DataFrame) -> DataFrame:
    """Hashes and proofs of all documents, and whether each arrived as the manifest has it.

    ``docs`` needs doc_id, source, lang, n_chars, text, and received_text, the text as it arrived;
    other columns are ignored. Nulls are hashed as such, so a null and an empty text differ. A
    null source is a source of its own and comes first, as does a null doc_id; rows of one doc_id
    are ordered by their hash. Returns doc_id, source, leaf, subroot (of the source), root,
    siblings (binary, 32 bytes each, from the leaf up), folded_root (from received_text), and
    verified. An empty table gives no rows.
    """
    spark = docs.sparkSession
    leaves = _stored(docs.select("doc_id", "source", document_hash(F.col("text")).alias("leaf"), document_hash(F.col("received_text")).alias("received")), "leaves")
    leaves = _placed(leaves, ["source"], ["doc_id", "leaf"])
    # Sources are numbered in their own order, which is that of their first leaves.
    sources = _placed(leaves.where("place = 0").select("source", F.col("seq").alias("first_leaf")), [], ["first_leaf"])
    sources = broadcast_if_small(sources.select(F.col("source").alias("name"), F.col("place").alias("tree"), F.col("total").alias("sources")))
    leaves = _stored(leaves.withColumnRenamed("seq", "leaf_no").join(sources, F.expr("source <=> name")).drop("name"), "leaves")

    blocks = _levels(leaves.select("tree", "place", F.col("leaf").alias("hash"), "total"))
    subroots = blocks.where(f"next_tree = {_ALL_SOURCES}").select(F.col("tree").alias("place"), F.col("top").alias("hash"))
    total = sources.select("sources").limit(1)
    above = _levels(subroots.crossJoin(F.broadcast(total)).select(F.lit(_ALL_SOURCES).cast("bigint").alias("tree"), "place", "hash", F.col("sources").alias("total")))
    root = above.where("next_tree is null").select(F.col("top").alias("root"))

    limit = "spark.sql.cteRecursionRowLimit"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "-1")
    try:
        steps = _stored(spark.sql(_CLIMB, leaves=leaves, blocks=blocks.unionByName(above)), "climb")
    finally:
        spark.conf.set(limit, before)
    proofs = steps.groupBy("leaf_no").agg(
        F.max(F.when(F.col("tree").isNull(), F.col("folded"))).alias("folded_root"),
        F.sort_array(F.collect_list(F.struct("step", "siblings")))["siblings"].alias("parts"))
    siblings = F.expr("aggregate(parts, cast('' as binary), (all, part) -> concat(all, part))")
    tops = broadcast_if_small(subroots.select(F.col("place").alias("tree"), F.col("hash").alias("subroot")))
    return leaves.join(tops, "tree").join(proofs, "leaf_no").crossJoin(F.broadcast(root)).select(
        "doc_id", "source", "leaf", "subroot", "root", siblings.alias("siblings"), "folded_root", F.expr("folded_root = root").alias("verified"))
