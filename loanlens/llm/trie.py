"""Prefix trie of conversations: which openings they share, and what sharing them saves.

A node is a distinct sequence of first turns. Conversations are cut into blocks of a
fixed number of turns, and a block is known by the digest of everything up to its end.
Conversations are first grouped by these digests. Single turns are looked at only once
per distinct block, and compared only where several blocks follow the same opening.

Sums over a node's subtree need no walk along the tree: every node counts for the
smallest conversation in it, so a subtree's sum is a sum over the conversations that
start with its opening.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import pandas as pd
from pyspark.sql import Column, DataFrame, Window, functions as F

from loanlens.operators.joins import skew_safe_join
from loanlens.session import new_work_dir

#: Turns of one block.
BLOCK = 8
#: Digest of the opening without any turn.
ROOT = hashlib.sha256(b"").digest()
#: Bytes of a digest.
_BYTES = 32
_PATHS = ("conv_id long, block long, before binary, after binary, turns binary, sizes array<long>, last boolean")
#: Ids that are put into one text at a time come from so wide a range.
ID_RANGE = 1 << 14


def _stored(df: DataFrame) -> DataFrame:
    path = new_work_dir(df.sparkSession, "trie")
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _chain_blocks(batches: Iterator[pd.DataFrame], length: int) -> Iterator[pd.DataFrame]:
    """Blocks of turns that arrive sorted by conversation and turn; only one block is held at a time."""
    columns = ["conv_id", "block", "before", "after", "turns", "sizes", "last"]
    current, block, before, turns, sizes = None, 0, ROOT, [], []

    def ended(last):
        joined = b"".join(turns)
        after = hashlib.sha256(before + joined).digest() if turns else before
        return current, block, before, after, joined, sizes, last

    for batch in batches:
        done = []
        for conv_id, turn, size in zip(batch["conv_id"], batch["turn"], batch["size"]):
            if conv_id != current:
                if current is not None:
                    done.append(ended(True))
                current, block, before, turns, sizes = conv_id, 0, ROOT, [], []
            elif len(turns) == length:
                done.append(ended(False))
                block, before, turns, sizes = block + 1, done[-1][3], [], []
            if turn is not None:
                turns.append(turn)
                sizes.append(size)
        yield pd.DataFrame(done, columns=columns)
    if current is not None:
        yield pd.DataFrame([ended(True)], columns=columns)


def _hash_ids(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Digest of each node's ids, joined by commas; they arrive in order, as texts of several ids."""
    current, digest = None, None
    for batch in batches:
        done = []
        for node, ids in zip(batch["node"], batch["ids"]):
            if node != current:
                if current is not None:
                    done.append((current, digest.hexdigest()))
                current, digest = node, hashlib.sha256(ids.encode())
            else:
                digest.update(b"," + ids.encode())
        yield pd.DataFrame(done, columns=["node", "ends_sha256"])
    if current is not None:
        yield pd.DataFrame([(current, digest.hexdigest())], columns=["node", "ends_sha256"])


def _ends(paths: DataFrame) -> DataFrame:
    """Per node at which conversations end, the digest of their ids in ascending order."""
    ids = (paths.where("last").groupBy(F.col("after").alias("node"), F.floor(F.col("conv_id") / ID_RANGE).alias("range"))
           .agg(F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids")))
    return (ids.repartition("node").sortWithinPartitions("node", "range")
            .select("node", "ids").mapInPandas(_hash_ids, "node binary, ends_sha256 string"))


def _paths(turns: DataFrame, conversations: DataFrame, block: int) -> DataFrame:
    """The blocks of every conversation; one without turns has a single, empty block."""
    empty = conversations.select("conv_id", *[F.lit(None).cast(kind).alias(name) for name, kind in [
        ("order", turns.schema["order"].dataType), ("turn", "binary"), ("size", "long")]])
    return (turns.unionByName(empty).repartition("conv_id").sortWithinPartitions("conv_id", "order", "turn")
            .select("conv_id", "turn", "size").mapInPandas(partial(_chain_blocks, length=block), _PATHS))


def _openings(paths: DataFrame, block: int) -> DataFrame:
    """Per distinct block and each of its turns: the node of the opening that ends there.

    ``alone`` marks blocks without siblings: all that goes on behind ``before`` goes the same way.
    """
    blocks = _stored(paths.where(F.octet_length("turns") > 0).groupBy("after").agg(
        F.count(F.lit(1)).alias("n_convs"), F.min("conv_id").alias("conv_id"), F.count_if("last").alias("n_ends"),
        *[F.any_value(name).alias(name) for name in ("block", "before", "turns", "sizes")]))
    alone = (blocks.groupBy("before").agg(F.count(F.lit(1)).alias("n"), F.any_value("after").alias("after"))
             .where("n = 1").select("after", F.lit(True).alias("alone")))

    def node(turn):
        return F.unhex(F.sha2(F.concat("before", F.substring(F.col("turns"), F.lit(1), turn * _BYTES)), 256))

    turn = F.col("at") + 1
    return blocks.join(alone, "after", "left").select("*", F.posexplode("sizes").alias("at", "size")).select(
        "after", "conv_id", "n_convs", "size", F.coalesce("alone", F.lit(False)).alias("alone"), "block",
        (F.col("block") * block + turn).alias("depth"), node(turn).alias("node"),
        F.when(F.col("at") > 0, node(F.col("at"))).otherwise(F.col("before")).alias("parent"),
        F.when(turn == F.size("sizes"), F.col("n_ends")).otherwise(0).alias("n_ends"))


def _nodes(openings: DataFrame) -> DataFrame:
    """All nodes but the root. Openings are compared turn by turn only where blocks have siblings."""
    same = ["depth", "block", "parent", "size"]
    compared = openings.where(~F.col("alone")).groupBy("node").agg(
        F.sum("n_convs").alias("n_convs"), F.min("conv_id").alias("conv_id"), F.sum("n_ends").alias("n_ends"),
        *[F.any_value(name).alias(name) for name in same])
    nodes = compared.unionByName(openings.where("alone").select(*compared.columns))
    return nodes.withColumn("saved", (F.col("n_convs") - 1) * F.col("size")).withColumn(
        "leaf", (F.col("n_ends") == F.col("n_convs")).cast("long")).drop("n_ends", "size")


def _subtrees(paths: DataFrame, openings: DataFrame, nodes: DataFrame) -> DataFrame:
    """Per node: the childless nodes and the savings of its subtree.

    Nodes count for the smallest conversation in them. First come the sums over all later
    blocks of each conversation, added up per distinct block, then those inside a block.
    """
    values = ["saved", "leaf"]
    owned = nodes.groupBy("conv_id", "block").agg(*[F.sum(v).alias(v) for v in values])
    later = Window.partitionBy("conv_id").orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    below = (paths.select("conv_id", "block", "after").join(owned, ["conv_id", "block"], "left")
             .select("after", *[F.sum(v).over(later).alias(v) for v in values])
             .groupBy("after").agg(*[F.coalesce(F.sum(v), F.lit(0)).alias(f"{v}_below") for v in values]))
    rest = Window.partitionBy("after").orderBy(F.desc("depth"))
    inside = openings.select("after", "node", "conv_id", "depth").join(
        nodes.select("conv_id", "depth", *values), ["conv_id", "depth"], "left").select(
        "after", "node", *[F.coalesce(F.sum(v).over(rest), F.lit(0)).alias(v) for v in values])
    return inside.join(below, "after").groupBy("node").agg(
        F.sum(F.col("leaf") + F.col("leaf_below")).alias("n_leaves"),
        F.sum(F.col("saved") + F.col("saved_below")).alias("saved_tokens"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, size: Column | None = None,
                block: int = BLOCK) -> DataFrame:
    """One row per distinct opening of the conversations, the empty one included.

    ``turns`` holds conv_id (a whole number), turn, role and text. Turns are ordered by
    ``turn``, nulls first, and by a digest of role and text where that is equal; repeated
    rows are repeated turns. Null roles and texts are empty ones; rows without a conv_id
    are left out. ``conversations`` may name more ids, also of conversations without
    turns. ``size`` is what a turn costs, by default the characters of its text;
    ``block`` turns are compared at a time, which changes no result.

    A node is named by the smallest conversation in it and its depth. Returned are
    conv_id, depth, parent_conv_id, n_convs (conversations that start this way),
    n_children, n_leaves (childless nodes of its subtree), saved_tokens (what storing the
    subtree's turns once instead of per conversation saves) and ends_sha256 (digest of
    the ascending ids, joined by commas, of the conversations that end here). Without
    conversations there are no rows.
    """
    role, text = (F.coalesce(F.col(name).cast("string"), F.lit("")) for name in ("role", "text"))
    said = F.unhex(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256))
    known = turns.where(F.col("conv_id").isNotNull()).select(
        F.col("conv_id").cast("long"), F.col("turn").alias("order"), said.alias("turn"),
        (F.length(text) if size is None else size).cast("long").alias("size"))
    ids = known.select("conv_id") if conversations is None else conversations.select(F.col("conv_id").cast("long"))
    ids = ids.where(F.col("conv_id").isNotNull()).distinct()
    paths = _stored(_paths(known, ids, block))
    openings = _stored(_openings(paths, block))
    nodes = _stored(_nodes(openings))

    root = paths.where("block = 0").agg(F.count(F.lit(1)).alias("n_convs"), F.min("conv_id").alias("conv_id")).where(
        "n_convs > 0").select(F.lit(ROOT).alias("node"), F.lit(None).cast("binary").alias("parent"), "conv_id",
                              F.lit(0).cast("long").alias("depth"), "n_convs")
    whole = nodes.agg(F.greatest(F.coalesce(F.sum("leaf"), F.lit(0)), F.lit(1)).alias("n_leaves"),
                      F.coalesce(F.sum("saved"), F.lit(0)).alias("saved_tokens")).select(F.lit(ROOT).alias("node"), "*")
    every = nodes.select(*root.columns).unionByName(root)
    parents = every.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    children = nodes.groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("n_children"))
    return (skew_safe_join(every, parents, "parent", "left")
            .join(_subtrees(paths, openings, nodes).unionByName(whole), "node")
            .join(children, "node", "left").join(_ends(paths), "node", "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"),
                    "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.sha2(F.lit(b""), 256)).alias("ends_sha256")))
