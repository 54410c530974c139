"""Merkle manifest of a dataset: one root digest for all rows, and for each row the proof that it belongs.

Rows are the leaves of one binary tree per group, and the groups' roots the leaves of
the tree above them. All digests are SHA-256 as lower-case hex text, and a parent is the
digest of its children's texts one after the other; the last node of a level may be an
only child. The tree is built in aligned blocks: a block keeps each of its levels as one
string of digests, so parents and siblings are substrings at fixed places. The roots of
the blocks are the leaves of the next, smaller table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from loanlens.session import new_work_dir

#: Hex digits of a digest.
DIGITS = 64
#: A block covers so many levels, and so 1,024 nodes of the lowest of them.
LEVELS = 10
BLOCK = 1 << LEVELS


def row_digest(values: list[Column]) -> Column:
    """Digest of a row: each value as its length in bytes, a colon and its text, or ``-`` if null."""
    def encoded(value):
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*[encoded(value) for value in values]), 256)


def fold_proof(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf and the siblings on its way up."""
    return F.aggregate(path, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def path_text(path: Column) -> Column:
    """All siblings of a proof in one text, from the leaf upwards."""
    return F.array_join(F.transform(path, lambda step: F.concat(step["before"], step["after"])), "")


def _stored(df: DataFrame) -> DataFrame:
    path = new_work_dir(df.sparkSession, "manifest")
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _placed(nodes: DataFrame, order: list[str]) -> DataFrame:
    """Add ``position``, gapless from 0 in each ``group``, and ``size``, the nodes of the group.

    Tasks sort ranges of all rows. Only the number of rows of each group in each range
    is summed up, so no task sees a whole group.
    """
    ranged = _stored(nodes.repartitionByRange("group", *order).sortWithinPartitions("group", *order).select(
        "group", "digest", "load", F.spark_partition_id().alias("range"),
        F.monotonically_increasing_id().alias("at")))
    runs = ranged.groupBy("group", "range").agg(F.min("at").alias("first"), F.count("at").alias("count"))
    group = Window.partitionBy("group")
    before = F.sum("count").over(group.orderBy("range")) - F.col("count")
    runs = runs.select("group", "range", (before - F.col("first")).alias("shift"),
                       F.sum("count").over(group).alias("size"))
    return ranged.join(runs, ["group", "range"]).select(
        "group", (F.col("at") + F.col("shift")).alias("position"), "size", "digest", "load")


def _digests(level: Column, at: Column, count: Column) -> Column:
    """``count`` digests of a level from the one at ``at``; those beyond its end are left out."""
    return F.substring(level, (at * DIGITS + 1).cast("int"), (count * DIGITS).cast("int"))


def _levels(lowest: Column, height: Column) -> Column:
    """The strings of all levels of a block, from its lowest one up."""
    def above(levels, _):
        level = F.element_at(levels, -1)
        pairs = F.sequence(F.lit(0), F.floor((F.octet_length(level) - 1) / (2 * DIGITS)).cast("int"))
        parents = F.transform(pairs, lambda i: F.sha2(_digests(level, i * 2, F.lit(2)), 256))
        return F.array_append(levels, F.array_join(parents, "").cast("binary"))

    steps = F.slice(F.array(*[F.lit(i) for i in range(LEVELS)]), F.lit(1), height)
    return F.aggregate(steps, F.array(lowest), above)


def _blocks(nodes: DataFrame) -> DataFrame:
    """One row per aligned run of nodes: the levels of the tree over it, and what the nodes carry."""
    lowest = F.transform(F.sort_array(F.collect_list(F.struct("position", "digest"))), lambda n: n["digest"])
    gathered = nodes.groupBy("group", "size", F.expr(f"position div {BLOCK}").alias("block")).agg(
        F.array_join(lowest, "").cast("binary").alias("lowest"),
        F.collect_list(F.struct("position", "load")).alias("nodes"))
    size = F.col("size")
    height = F.when(size > BLOCK, LEVELS).when(size > 1, F.length(F.bin(size - 1))).otherwise(0)
    return gathered.select("group", "size", "block", "nodes", _levels(F.col("lowest"), height).alias("levels"))


def _siblings(levels: Column, position: Column) -> Column:
    """Per level of a block below its root, what flanks the node above ``position`` in its pair."""
    def flanks(level, height):
        node = F.call_function("shiftright", (position % BLOCK).cast("int"), height)
        odd = node % 2
        return F.struct(_digests(level, node - odd, odd).cast("string").alias("before"),
                        _digests(level, node + 1, 1 - odd).cast("string").alias("after"))

    return F.transform(F.slice(levels, F.lit(1), F.size(levels) - 1), flanks)


def _prove(nodes: DataFrame, grouped: bool) -> DataFrame:
    """For each node: group, position, load, the root of its group, the root of all, and its path there."""
    blocks = _stored(_blocks(nodes))
    roots = blocks.select("group", F.col("block").alias("position"), F.expr(f"(size - 1) div {BLOCK} + 1").alias("size"),
                          F.element_at("levels", -1).cast("string").alias("digest"), F.lit(None).alias("load"))
    if not blocks.where(F.col("size") > BLOCK).isEmpty():
        above = _prove(roots, grouped)
    elif grouped:  # all groups are down to their roots, which are the leaves of one more tree
        tops = roots.select(F.struct(F.lit(0)).alias("group"), "digest",
                            F.struct("group", "digest").alias("load"), F.col("group").alias("of"))
        above = _prove(_placed(tops, ["of"]), grouped=False).select(
            "load.group", F.lit(0).cast("long").alias("position"), F.col("load.digest").alias("subroot"), "root", "path")
    else:
        above = roots.select("group", "position", F.col("digest").alias("subroot"), F.col("digest").alias("root"),
                             F.array().cast("array<struct<before:string,after:string>>").alias("path"))
    above = above.select("group", F.col("position").alias("block"), "subroot", "root", F.col("path").alias("rest"))
    return blocks.join(above, ["group", "block"]).select(
        "group", "levels", "subroot", "root", "rest", F.explode("nodes").alias("node")).select(
        "group", "node.position", "node.load", "subroot", "root",
        F.concat(_siblings(F.col("levels"), F.col("node.position")), "rest").alias("path"))


def add_proofs(rows: DataFrame, leaf: str, group: str, order: str, into: str = "proof") -> DataFrame:
    """Add to each row a struct of ``subroot`` (of its group), ``root`` (of all rows) and ``path``.

    ``leaf`` names the column with the row's digest. Leaves stand by ``order``, groups by
    ``group``; nulls come first and form a group of their own. Rows alike in both are
    ordered by their digests, so equal rows may stand in any order and change no root.
    ``path`` lists the siblings on the way to the root as structs of ``before`` and
    ``after``, empty where there is none. A column called like ``into`` is replaced; an
    empty table stays empty. Rows are stored and shuffled with all their columns: leave
    long texts out and join them by key afterwards.
    """
    kept = [F.col(f"`{c}`") for c in rows.columns if c != into]
    nodes = _stored(rows.select(
        F.struct(F.col(f"`{group}`")).alias("group"), F.col(f"`{order}`").alias("order"),
        F.col(f"`{leaf}`").alias("digest"), F.struct(*kept).alias("load"), F.monotonically_increasing_id().alias("tie")))
    proved = _prove(_placed(nodes, ["order", "digest", "tie"]), grouped=True)
    return proved.select("load.*", F.struct("subroot", "root", "path").alias(into))


def checked_rows(rows: DataFrame, key: str, group: str) -> DataFrame:
    """Prove rows by their ``leaf`` digest and check the digest ``found`` later against the root.

    One row each: key, leaf, subroot, root, digest of the proof's siblings, the root that
    follows from what was found, and whether it is the manifest's.
    """
    proof = add_proofs(rows.select(key, group, "leaf", "found"), "leaf", group, key)
    checked = proof.select(key, "leaf", "proof.subroot", "proof.root", F.sha2(path_text(F.col("proof.path")), 256).alias(
        "proof_sha256"), fold_proof(F.col("found"), F.col("proof.path")).alias("folded_root"))
    return checked.withColumn("verified", F.col("folded_root") == F.col("root"))
