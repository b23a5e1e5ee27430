"""Trie of conversations: every shared beginning of two conversations is stored once.

Conversations are cut into blocks of four turns.  A block's digest covers all turns up
to its end, so conversations that share a digest share everything before it.  Grouping
by block comes first; only where a group's members go on in different ways are the
turns inside the next blocks compared to find where the ways part.

A node of the trie is a sequence of first turns, named by its smallest member and its
depth.  Each node belongs to its smallest member, whose own nodes form the rest of its
path; sums over a subtree are sums over its members of what each of them owns.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripkit.llm.common import batch, saved

TURNS_PER_BLOCK = 4
CONVERSATIONS_PER_PIECE = 4_096
BUSY_SHARE = 1_000

ROOT = "named_struct('a', 0L, 'b', 0L, 'inner', 0)"


def conversation_blocks(turns: DataFrame) -> DataFrame:
    """(conv_id, block, before, after, turns, is_last): the blocks of each conversation.

    `before` and `after` stand for all turns up to the block's start and end; `turns`
    holds for each turn the digest of the block up to it and the length of its text.
    Turns are ordered by `turn`, null first, then by their digests; a null role or text
    counts as empty.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digests = turns.select("conv_id", "turn", F.xxhash64(F.lit(1), role, text).alias("a"),
                           F.xxhash64(F.lit(2), role, text).alias("b"), F.length(text).alias("chars"))
    order = Window.partitionBy("conv_id").orderBy("turn", "a", "b")
    placed = digests.withColumn("place", F.row_number().over(order) - 1)
    blocks = (placed.groupBy("conv_id", F.floor(F.col("place") / TURNS_PER_BLOCK).alias("block"))
              .agg(F.sort_array(F.collect_list(F.struct("place", "a", "b", "chars"))).alias("turns")))

    def upto(field: str, last: Column) -> Column:
        return F.xxhash64(F.lit(field), "block", F.slice(F.col(f"turns.{field}"), F.lit(1), last))

    path = Window.partitionBy("conv_id").orderBy("block")
    earlier = path.rowsBetween(Window.unboundedPreceding, -1)
    ended = blocks.withColumns({f"end_{f}": upto(f, F.size("turns")) for f in "ab"})
    chained = ended.withColumns({f"start_{f}": F.coalesce(F.bit_xor(f"end_{f}").over(earlier), F.lit(0)) for f in "ab"})
    return chained.select(
        "conv_id", "block", F.lead("block").over(path).isNull().alias("is_last"), "turns",
        F.struct(F.col("start_a").alias("a"), F.col("start_b").alias("b"), F.lit(0).alias("inner")).alias("before"),
        F.struct(F.expr("start_a ^ end_a").alias("a"), F.expr("start_b ^ end_b").alias("b"), F.lit(0).alias("inner")).alias("after"))


def _turns_inside(blocks: DataFrame, ids: Column) -> DataFrame:
    """One row per turn of each block; `ids` names the nodes on the way through the block."""
    return (blocks.withColumn("ids", ids).select("*", F.posexplode("ids").alias("i", "id")).select(
        "id", F.when(F.col("i") == 0, F.col("before")).otherwise(F.get("ids", F.col("i") - 1)).alias("parent"),
        F.slice("ids", F.lit(1), F.col("i") + 1).alias("way"), "block", (F.col("block") * TURNS_PER_BLOCK + F.col("i") + 1).alias("depth"),
        "conv_id", "n_convs", F.get("turns.chars", F.col("i")).alias("chars")))


def trie_nodes(blocks: DataFrame) -> DataFrame:
    """(id, parent, way, block, depth, conv_id, n_convs, chars) of every node below the root."""
    groups = saved(blocks.groupBy("block", "before", "after").agg(
        F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id"), F.first("turns").alias("turns")), "block-groups")
    alone = groups.groupBy("before").agg(F.count("*").alias("ways"), F.first("after").alias("after")).where("ways = 1").select("after")
    # Nobody leaves the way inside a block without siblings: its inner nodes need no digest.
    inner = F.transform(F.sequence(F.lit(1), F.size("turns")), lambda i: F.struct(
        F.col("after.a").alias("a"), F.col("after.b").alias("b"), F.when(i == F.size("turns"), 0).otherwise(i).alias("inner")))
    # The digest of the first turns of a block, joined to what stands before the block.
    digests = F.transform(F.sequence(F.lit(1), F.size("turns")), lambda i: F.struct(*[
        F.col(f"before.{f}").bitwiseXOR(F.xxhash64(F.lit(f), "block", F.slice(F.col(f"turns.{f}"), F.lit(1), i))).alias(f)
        for f in "ab"], F.lit(0).alias("inner")))
    parted = (_turns_inside(groups.join(alone, "after", "left_anti"), digests).groupBy("id")
              .agg(*[F.first(c).alias(c) for c in ("parent", "way", "block", "depth")], F.min("conv_id").alias("conv_id"),
                   F.sum("n_convs").alias("n_convs"), F.first("chars").alias("chars")))
    return parted.unionByName(_turns_inside(groups.join(alone, "after", "left_semi"), inner))


def ends_digests(ends: DataFrame) -> DataFrame:
    """(id, ends_sha256): digest of the ascending conv_ids that end at each node.

    Ids are joined in pieces first, so a node where very many conversations end is
    digested from few rows, which stream through the task.
    """
    pieces = (ends.groupBy("id", F.expr(f"conv_id div {CONVERSATIONS_PER_PIECE}").alias("piece"))
              .agg(F.concat_ws(",", F.sort_array(F.collect_list("conv_id")).cast("array<string>")).alias("conv_ids"))
              .select(F.struct("id.a", "id.b", "id.inner").alias("id"), F.col("id.a").alias("a"), F.col("id.b").alias("b"),
                      F.col("id.inner").alias("inner"), "piece", "conv_ids"))

    def digest(parts: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None
        for part in parts:
            done = []
            for *key, conv_ids in zip(*[part[c].to_pylist() for c in ("a", "b", "inner", "conv_ids")]):
                if key != node:
                    if node:
                        done.append((*node, state.hexdigest()))
                    node, state = key, hashlib.sha256(conv_ids.encode())
                else:
                    state.update(b"," + conv_ids.encode())
            yield rows_of(done)
        yield rows_of([(*node, state.hexdigest())] if node else [])

    def rows_of(done: list[tuple]) -> pa.RecordBatch:
        a, b, inner, sha = zip(*done) if done else ((), (), (), ())
        return batch(a=pa.array(a, pa.int64()), b=pa.array(b, pa.int64()), inner=pa.array(inner, pa.int32()),
                     ends_sha256=pa.array(sha, pa.string()))

    return (pieces.repartition("a", "b", "inner").sortWithinPartitions("a", "b", "inner", "piece")
            .select("a", "b", "inner", "conv_ids").mapInArrow(digest, "a long, b long, inner int, ends_sha256 string")
            .select(F.struct("a", "b", "inner").alias("id"), "ends_sha256"))


def _with_parents(nodes: DataFrame) -> DataFrame:
    """Add `parent_conv_id`.

    Parents with more than a thousandth of all nodes as children are fewer than a
    thousand and are broadcast; all others are joined.
    """
    parents = nodes.where("n_children > 0").select(F.col("id").alias("parent"), F.col("conv_id").alias("parent_conv_id"), "n_children")
    is_busy = F.col("n_children") * BUSY_SHARE > nodes.count()
    busy = F.broadcast(parents.where(is_busy).drop("n_children"))
    return (nodes.join(busy, "parent").unionByName(
        nodes.join(busy, "parent", "left_anti").join(parents.where(~is_busy).drop("n_children"), "parent", "left")))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every node of the trie over `turns` (conv_id, turn, role, text), the root included.

    conv_id        smallest member, which with `depth` names the node
    parent_conv_id the parent's conv_id, null for the root
    n_convs        conversations that start with the node's turns
    n_children     nodes one turn deeper
    n_leaves       nodes without children in the subtree, the node itself included
    saved_tokens   characters that the subtree need not store again
    ends_sha256    digest of the conversations that end here

    `conversations` (conv_id) may name conversations without turns, which are members of
    the root alone.  Without any conversation there is no node.
    """
    blocks = saved(conversation_blocks(turns), "conversation-blocks")
    everyone = blocks.select("conv_id").distinct()
    if conversations is not None:
        everyone = everyone.unionByName(conversations.select("conv_id")).distinct()
    root, n_turns = F.expr(ROOT), F.lit(0).cast("long")
    top = everyone.agg(F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id")).where("n_convs > 0").select(
        root.alias("id"), F.lit(None).cast("struct<a:long,b:long,inner:int>").alias("parent"), F.array(root).alias("way"),
        F.lit(-1).cast("long").alias("block"), n_turns.alias("depth"), "conv_id", "n_convs", F.lit(0).alias("chars"))
    nodes = trie_nodes(blocks).unionByName(top)
    nodes = saved(nodes, "trie-nodes")
    children = nodes.where("depth > 0").groupBy(F.col("parent").alias("id")).agg(F.count("*").alias("n_children"))
    nodes = saved(nodes.join(children, "id", "left").fillna(0, "n_children").withColumns({
        "leaf": (F.col("n_children") == 0).cast("long"), "saved": (F.col("n_convs") - 1) * F.col("chars")}), "trie-nodes")

    # What each conversation owns below the end of each of its blocks, summed over the members of that end.
    owned = nodes.where("depth > 0").groupBy("conv_id", "block").agg(F.sum("leaf").alias("leaf"), F.sum("saved").alias("saved"))
    deeper = Window.partitionBy("conv_id").orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    steps = blocks.select("conv_id", "block", F.col("after").alias("id"))
    below = (steps.join(owned, ["conv_id", "block"], "left")
             .select("conv_id", "id", *[F.sum(c).over(deeper).alias(c) for c in ("leaf", "saved")])
             .groupBy("id").agg(F.sum("leaf").alias("leaf"), F.sum("saved").alias("saved")).where("leaf > 0"))
    all_owned = owned.agg(F.sum("leaf").alias("leaf"), F.sum("saved").alias("saved")).select(root.alias("id"), "leaf", "saved")
    ways = nodes.select("id", "way")
    parts = nodes.select("way", "leaf", "saved").unionByName(
        below.unionByName(all_owned).where("leaf > 0").join(ways, "id").select("way", "leaf", "saved"))
    sums = (parts.select(F.explode("way").alias("id"), "leaf", "saved").groupBy("id")
            .agg(F.sum("leaf").alias("n_leaves"), F.sum("saved").alias("saved_tokens")))

    ends = blocks.where("is_last").select("conv_id", F.col("after").alias("id")).unionByName(
        everyone.join(blocks.select("conv_id"), "conv_id", "left_anti").select("conv_id", root.alias("id")))
    nobody = hashlib.sha256(b"").hexdigest()
    return (_with_parents(nodes).join(sums, "id").join(ends_digests(ends), "id", "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                    F.coalesce("ends_sha256", F.lit(nobody)).alias("ends_sha256")))
