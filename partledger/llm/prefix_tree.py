"""The prefix tree of conversations: which of them begin alike, how far, and what sharing that saves.

A conversation is first read in blocks of a few turns. The digest of a block covers all turns up
to its end, so conversations with one digest agree up to there and count as one from then on.
Turn boundaries are refined only inside blocks where conversations that agreed before go apart;
where all of them go on alike, the block's turns follow from its one digest.

Digests combine the hashes of single turns and their places by exclusive or, so that a running
window gives those of all prefixes. No step holds the turns or members of a conversation or a
node at once: nodes are counted by partial aggregation, and the checksum of a node's members
streams over sorted rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from partledger.sources.staging import materialize

BLOCK_TURNS = 4
_EMPTY_SHA256 = hashlib.sha256().hexdigest()


def _node(depth: Column, a: Column, b: Column) -> Column:
    """A node's name: its depth and the 128-bit digest of the turns that lead to it."""
    return F.struct(depth.cast("long").alias("depth"), a.alias("a"), b.alias("b"))


def _prefixes(turns: DataFrame) -> DataFrame:
    """One row per turn: the nodes before and after it, and where its block begins.

    Columns: conv_id, depth, node, parent, block_start, n_bytes (of the text), before (bytes of
    the texts before it), last (no turn follows).
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    read = turns.where(F.col("conv_id").isNotNull()).select(
        "conv_id", "turn", F.xxhash64(role, text).alias("x"), F.xxhash64(text, role).alias("y"),
        F.octet_length(text).cast("long").alias("n_bytes"))
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "x", "y")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    hashed = (read.withColumn("depth", F.row_number().over(order).cast("long"))
              .withColumns({"p": F.xxhash64("depth", "x"), "q": F.xxhash64("y", "depth")}))
    run = hashed.withColumns({
        "a": F.bit_xor("p").over(so_far), "b": F.bit_xor("q").over(so_far),
        "before": F.sum("n_bytes").over(so_far) - F.col("n_bytes"), "last": F.lead("x").over(order).isNull()})
    parent = _node(F.col("depth") - 1, F.col("a").bitwiseXOR(F.col("p")), F.col("b").bitwiseXOR(F.col("q")))
    opens = (F.col("depth") - 1) % BLOCK_TURNS == 0
    return (run.select("conv_id", "depth", _node(F.col("depth"), F.col("a"), F.col("b")).alias("node"),
                       parent.alias("parent"), "n_bytes", "before", "last")
            .withColumn("block_start", F.last(F.when(opens, F.col("parent")), ignorenulls=True).over(
                Window.partitionBy("conv_id").orderBy("depth").rowsBetween(Window.unboundedPreceding, Window.currentRow))))


def _members_digest(ends: DataFrame) -> DataFrame:
    """``node`` and ``ends_sha256``: checksum of the ids in ``ends`` (node, conv_id), ascending, comma-joined.

    Sorted ids stream through one hash state after the other, so a node with very many of them
    takes no more memory than any other.
    """
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = None, hashlib.sha256()
        for batch in batches:
            names = np.column_stack([batch.column(c).to_numpy(zero_copy_only=False) for c in ("depth", "a", "b")])
            ids = batch.column("conv_id").to_pylist()
            cuts = np.r_[0, np.flatnonzero((names[1:] != names[:-1]).any(axis=1)) + 1, len(ids)]
            done = []
            for begin, end in zip(cuts[:-1], cuts[1:], strict=True):
                if end == begin:
                    continue
                name = tuple(names[begin].tolist())
                if name != current:
                    if current is not None:
                        done.append((*current, state.hexdigest()))
                    current, state = name, hashlib.sha256()
                else:
                    state.update(b",")
                state.update(",".join(map(str, ids[begin:end])).encode())
            yield _digest_rows(done)
        yield _digest_rows([] if current is None else [(*current, state.hexdigest())])

    ordered = (ends.select("node.depth", "node.a", "node.b", "conv_id").repartition("depth", "a", "b")
               .sortWithinPartitions("depth", "a", "b", "conv_id"))
    found = ordered.mapInArrow(digest, "depth long, a long, b long, ends_sha256 string")
    return found.select(_node(F.col("depth"), F.col("a"), F.col("b")).alias("node"), "ends_sha256")


def _digest_rows(done: list[tuple]) -> pa.RecordBatch:
    kinds = (("depth", pa.int64()), ("a", pa.int64()), ("b", pa.int64()), ("ends_sha256", pa.string()))
    return pa.RecordBatch.from_arrays([pa.array([d[i] for d in done], kind) for i, (_, kind) in enumerate(kinds)],
                                      [name for name, _ in kinds])


def _root() -> Column:
    """The node that no turn leads to."""
    return _node(F.lit(0), F.lit(0).cast("long"), F.lit(0).cast("long"))


def _refined(inside: DataFrame, keys: list[str], measures: dict[str, Callable[[str], Column]]) -> DataFrame:
    """Sum up block turns (``inside``) per node; a block without siblings tells its nodes' measures as they are."""
    parted = inside.where(~F.col("alone")).groupBy(*keys).agg(*[total(name).alias(name) for name, total in measures.items()])
    return parted.unionByName(inside.where("alone").select(*keys, *measures))


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct sequence of first turns in ``turns`` (conv_id, turn, role, text).

    Turns are in the order of ``turn``, a null first, then by a hash of role and text; repeated rows
    stay repeated; a null role or text is empty. ``conversations`` (conv_id) may name further
    conversations, which have no turns. Rows with a null conv_id belong to no conversation and are
    left out. Without conversations the result is empty. Texts may be of any length; other columns
    are ignored.

    A node is named by the smallest conversation through it and its depth. Columns: conv_id, depth,
    parent_conv_id (null for the root), n_convs, n_children, n_leaves (childless nodes below, or
    the node itself), saved_tokens (bytes of text that sharing spares in the node and below),
    ends_sha256 (checksum of the conversations that end at the node).
    """
    steps = materialize(_prefixes(turns), "conversation-prefixes").withColumn("block", F.floor((F.col("depth") - 1) / BLOCK_TURNS))
    whole = steps.where("last").select("conv_id", "node", (F.col("before") + F.col("n_bytes")).alias("all_bytes"))
    if conversations is not None:
        silent = conversations.select("conv_id").where("conv_id is not null").distinct().join(whole, "conv_id", "left_anti")
        whole = whole.unionByName(silent.select("conv_id", _root().alias("node"), F.lit(0).cast("long").alias("all_bytes")))
    whole = materialize(whole, "conversation-ends")

    # Conversations that agree up to the end of a block are one from here on.
    ends = steps.where((F.col("depth") % BLOCK_TURNS == 0) | F.col("last"))
    blocks = materialize(
        ends.groupBy(F.col("node").alias("end"), "block_start", "block").agg(
            F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs")), "conversation-blocks")
    alone = (blocks.groupBy("block_start").agg(F.count(F.lit(1)).alias("n"), F.min("end").alias("end"))
             .where("n = 1").select("end", F.lit(True).alias("alone")))
    inside = materialize(
        blocks.drop("block_start").join(steps.drop("last", "block_start"), ["conv_id", "block"])
        .join(alone, "end", "left").withColumn("alone", F.coalesce("alone", F.lit(False))), "conversation-block-turns")

    top = (whole.agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs")).where("n_convs > 0")
           .select(_root().alias("node"), F.lit(None).cast(steps.schema["parent"].dataType).alias("parent"),
                   F.lit(0).cast("long").alias("before"), "conv_id", "n_convs"))
    nodes = _refined(inside, ["node", "parent", "before"], {"conv_id": F.min, "n_convs": F.sum}).unionByName(top)
    children = nodes.groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("n_children"))
    nodes = materialize(nodes.join(children, "node", "left").fillna(0, ["n_children"]), "conversation-nodes")

    # A conversation shares its turns with smaller ones up to the first node that is named after it.
    named = nodes.groupBy("conv_id").agg(F.min_by("before", "node.depth").alias("shared"),
                                         F.count_if(F.col("n_children") == 0).alias("n_leaves"))
    worth = materialize(
        whole.join(named, "conv_id", "left").select("conv_id", F.coalesce("shared", "all_bytes").alias("shared"),
                                                    F.coalesce("n_leaves", F.lit(0)).alias("n_leaves"))
        .withColumn("first", F.struct("conv_id", "shared")), "conversation-shares")
    measures = {"shared": F.sum, "n_leaves": F.sum, "first": F.min}
    totals = [total(name).alias(name) for name, total in measures.items()]
    by_block = ends.select("conv_id", F.col("node").alias("end")).join(worth, "conv_id").groupBy("end").agg(*totals)
    below = _refined(inside.select("end", "node", "alone").join(by_block, "end"), ["node"], measures).unionByName(
        worth.agg(*totals).select(_root().alias("node"), *measures))

    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    saved = F.col("shared") - F.col("first.shared") - (F.col("n_convs") - 1) * F.col("before")
    return (nodes.join(below, "node").join(_members_digest(whole), "node", "left").join(parents, "parent", "left")
            .select("conv_id", F.col("node.depth").alias("depth"), "parent_conv_id", "n_convs", "n_children", "n_leaves",
                    saved.alias("saved_tokens"), F.coalesce("ends_sha256", F.lit(_EMPTY_SHA256)).alias("ends_sha256")))
