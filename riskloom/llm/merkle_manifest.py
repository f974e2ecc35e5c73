"""A Merkle tree over a table of documents: one root digest for all, a proof for each row.

Every document is a leaf.  The leaves of a language, by doc_id, form a binary tree; the
subroots of the languages, in byte order with null first, form another one on top.  H is
the lower-case hex SHA-256 of its inputs joined, digests as hex text.  A node without a
sibling is hashed alone.

Each level is one equi-join of its nodes with themselves, shifted to the sibling's index
(`slot XOR 1`); the nodes in slot zero then emit the parents.  Levels are written tables, so a
lost executor costs one level at most.  Positions come from a range-partitioned sort and
the row counts of its partitions, so no task holds a whole language.

A null field counts as `-`, an empty one as `0:`.  Rows with the same doc_id are leaves
of their own, in the order of their digests.  An empty table gives no rows.  Columns beyond
those in FIELDS are not part of a leaf.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.plans.storage import RunTables

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
STEPS = "array<struct<before:string,after:string>>"


def digest(*parts: Column) -> Column:
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def leaf(changed: dict[str, Column] | None = None) -> Column:
    """The digest of a document; `changed` puts other values in place of some fields."""

    def written(name: str) -> Column:
        value = (changed or {}).get(name, F.col(name)).cast("string")
        return F.when(value.isNull(), F.lit("-")).otherwise(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value))

    return digest(*[written(f) for f in FIELDS])


def _numbered(rows: DataFrame, order: list[str], tables: RunTables) -> DataFrame:
    """Adds `slot`, the place of a row in its `tree` from 0, and `size`, the number of rows there."""
    placed = rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    placed = tables.keep(placed.withColumns({"part": F.spark_partition_id(), "row": F.monotonically_increasing_id()}))
    # A tree's rows are neighbours in each partition, so their row ids are consecutive there.
    runs = placed.groupBy("tree", "part").agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("n"))
    own = F.struct("part", "first", "n")
    trees = runs.groupBy("tree").agg(F.sort_array(F.collect_list(own)).alias("runs"), F.sum("n").alias("size"))
    before = F.aggregate(F.filter("runs", lambda r: r.part < F.col("run.part")), F.lit(0).cast("long"), lambda n, r: n + r.n)
    starts = trees.select("tree", "size", "runs", F.explode("runs").alias("run"))
    starts = tables.keep(starts.select("tree", "size", F.col("run.part").alias("part"), (before - F.col("run.first")).alias("shift")))
    return placed.join(starts, ["tree", "part"]).withColumn("slot", F.col("row") + F.col("shift")).drop("part", "row", "shift")


def _levels(nodes: DataFrame, tables: RunTables) -> tuple[list[DataFrame], DataFrame]:
    """All levels of the trees in `nodes` (tree, slot, size, node), each with siblings, and the roots.

    A root's `height` is the number of levels below it.
    """
    levels, roots = [], nodes.where("size = 1").select("tree", "node", F.lit(0).alias("height"))
    widest = nodes.agg(F.max("size")).first()[0] or 0
    while widest > 1:
        siblings = nodes.select("tree", F.col("slot").bitwiseXOR(F.lit(1)).alias("slot"), F.col("node").alias("sibling"))
        level = tables.keep(nodes.where("size > 1").join(siblings, ["tree", "slot"], "left"))
        levels.append(level)
        nodes = level.where("slot % 2 = 0").select(
            "tree", F.shiftright("slot", 1).alias("slot"), F.shiftright(F.col("size") + 1, 1).alias("size"),
            digest(F.col("node"), F.coalesce("sibling", F.lit(""))).alias("node"),
        )
        roots = roots.unionByName(nodes.where("size = 1").select("tree", "node", F.lit(len(levels)).alias("height")))
        widest = (widest + 1) // 2
    return levels, roots


def _below(level: DataFrame, parents: DataFrame) -> DataFrame:
    """The nodes of a level with `steps`, the siblings met from there up, given those of their parents."""
    right, sibling = F.col("slot") % 2 == 1, F.coalesce("sibling", F.lit(""))
    step = F.struct(F.when(right, sibling).otherwise("").alias("before"), F.when(right, "").otherwise(sibling).alias("after"))
    parents = parents.select("tree", F.col("slot").alias("parent"), F.col("steps").alias("rest"))
    joined = level.withColumn("parent", F.shiftright("slot", 1)).join(parents, ["tree", "parent"])
    return joined.withColumn("steps", F.concat(F.array(step), "rest")).drop("parent", "rest")


def _with_steps(leaves: DataFrame, levels: list[DataFrame], above: DataFrame, tables: RunTables) -> DataFrame:
    """All leaves with the siblings met up to the top; `above` has (tree, height, steps) from each tree's root on."""

    def ends(height: int) -> DataFrame:
        return above.where(F.col("height") == height).select("tree", F.lit(0).cast("long").alias("slot"), "steps")

    known = ends(len(levels))
    for height in range(len(levels) - 1, 0, -1):
        known = _below(levels[height], known).select("tree", "slot", "steps").unionByName(ends(height))
        if height % 6 == 0:
            known = tables.keep(known)
    lone = leaves.where("size = 1").join(above.select("tree", "steps"), "tree")
    if not levels:
        return lone
    return _below(levels[0], known).drop("sibling").unionByName(lone)


def manifest(docs: DataFrame, tampered: Column | None = None) -> DataFrame:
    """leaf, subroot, root and proof of every document, and the root folded from its current leaf.

    `tampered` is the leaf as it is found now, by default unchanged; `verified` tells whether it
    still leads to the root.
    """
    tables = RunTables(docs.sparkSession, "merkle_manifest")
    # A null language is the empty tree name, which sorts before every other.
    tree = F.when(F.col("lang").isNull(), F.lit("")).otherwise(F.concat(F.lit("="), F.col("lang").cast("string")))
    leaves = docs.select("doc_id", tree.alias("tree"), leaf().alias("node"), (leaf() if tampered is None else tampered).alias("found"))
    leaves = tables.keep(_numbered(leaves, ["doc_id", "node", "found"], tables))
    levels, subroots = _levels(leaves, tables)
    top = tables.keep(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("name"), "node", F.col("height").alias("below")))
    top = tables.keep(_numbered(top, ["name"], tables))  # one row per language
    top_levels, roots = _levels(top, tables)
    root = roots.first()
    ends = roots.select("tree", "height", F.array().cast(STEPS).alias("steps"))
    above = tables.keep(_with_steps(top, top_levels, ends, tables).select(
        F.col("name").alias("tree"), F.col("node").alias("subroot"), F.col("below").alias("height"), "steps"
    ))

    proof = F.aggregate("steps", F.lit(""), lambda text, s: F.concat(text, s.before, s.after))
    folded = F.aggregate("steps", F.col("found"), lambda node, s: digest(s.before, node, s.after))
    rows = _with_steps(leaves, levels, above, tables).join(above.select("tree", "subroot"), "tree")
    return rows.select(
        "doc_id", F.col("node").alias("leaf"), "subroot", F.lit(root["node"] if root else None).cast("string").alias("root"),
        digest(proof).alias("proof_sha256"), folded.alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))
