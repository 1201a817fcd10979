"""A trie of the turns that conversations start with, and what sharing them saves.

A node stands for one sequence of first turns and is found by its digest.  Its
subtree is summed up by an Euler tour: every node has an arc into it and one
out of it, and each arc names the arc before it.  The tour is ranked as a linked
list.  In every round a random quarter of the arcs hand what they carry to the
arc after them and leave the list; once few are left, these are added up, and
the others get their totals back in reverse order.  A subtree's sum is the total
at its way out less that at its way in, however deep or wide the subtree is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import scratch_path
from .ordered_rows import in_order

#: Arcs that one task adds up when the list has been cut down to them.
LAST_ARCS = 20_000
#: Ids that are joined to one piece of text on the way to their digest.
LISTED = 10_000

_ARC = "arc long, before long, leaves long, saved decimal(38,0)"
_NODE_KEY = ["depth", "a", "b"]


class PrefixTrie(NamedTuple):
    """``nodes``, and ``ends`` with the ``node`` where each ``conv_id`` ends."""

    nodes: DataFrame
    ends: DataFrame


def _last_totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Totals from the start of a list to each of its arcs, by pointer doubling."""
    batches = list(batches)
    if not batches:
        return
    table = pa.Table.from_batches(batches).sort_by("arc")
    arc = table["arc"].to_numpy()
    # Entry n stands before the first arc.
    n = len(arc)
    before = table["before"].fill_null(-1).to_numpy()
    at = np.append(np.where(before < 0, n, np.searchsorted(arc, before)), n)
    leaves = np.append(table["leaves"].to_numpy(), 0)
    saved = np.array([*(int(v) for v in table["saved"].to_pylist()), 0], object)
    while (at < n).any():
        leaves, saved, at = leaves + leaves[at], saved + saved[at], at[at]
    yield pa.RecordBatch.from_pydict(
        {"arc": arc, "leaves": leaves[:n], "saved": pa.array(saved[:n].tolist(), pa.decimal128(38, 0))}
    )


def list_totals(arcs: DataFrame) -> DataFrame:
    """``arc`` with the sums of ``leaves`` and ``saved`` from the start of its list.

    ``before`` is the arc before it, null for the first.
    """
    spark, path = arcs.sparkSession, scratch_path(arcs.sparkSession, "tour")
    arcs.write.parquet(f"{path}/round=0")
    arcs, left = spark.read.schema(_ARC).parquet(f"{path}/round=0"), []
    while arcs.count() > LAST_ARCS:
        stays = F.pmod(F.xxhash64("arc", F.lit(len(left))), F.lit(2)) == 0
        after = arcs.where(stays).select(F.struct("*").alias("after"))
        first = arcs.where(~stays).select(F.struct("*").alias("first"))
        joined = after.join(first, F.col("after.before") == F.col("first.arc"), "full")
        met = F.col("after").isNotNull() & F.col("first").isNotNull()

        def row(arc, before, leaves, saved, gone) -> F.Column:
            saved = F.expr(saved).cast("decimal(38,0)")
            return F.struct(
                F.col(arc).alias("arc"), F.col(before).alias("before"), F.expr(leaves).alias("leaves"),
                saved.alias("saved"), F.lit(gone).alias("gone"),
            )

        both = F.array(
            row("after.arc", "first.before", "after.leaves + first.leaves", "after.saved + first.saved", False),
            row("first.arc", "first.before", "first.leaves", "first.saved", True),
        )
        after_only = F.array(row("after.arc", "after.before", "after.leaves", "after.saved", False))
        first_only = F.array(row("first.arc", "first.before", "first.leaves", "first.saved", False))
        rows = F.when(met, both).when(F.col("first").isNull(), after_only).otherwise(first_only)
        to = f"{path}/round={len(left) + 1}"
        joined.select(F.explode(rows).alias("row")).select("row.*").write.parquet(to)
        written = spark.read.schema(f"{_ARC}, gone boolean").parquet(to)
        arcs = written.where("not gone").drop("gone")
        left.append(written.where("gone").drop("gone"))

    schema = "arc long, leaves long, saved decimal(38,0)"
    folders = [f"{path}/totals={len(left)}"]
    arcs.coalesce(1).mapInArrow(_last_totals, schema).write.parquet(folders[0])
    for number in reversed(range(len(left))):
        known = spark.read.schema(schema).parquet(*folders).toDF("before", "leaves_before", "saved_before")
        totals = left[number].join(known, "before", "left").select(
            "arc",
            (F.col("leaves") + F.coalesce("leaves_before", F.lit(0))).alias("leaves"),
            (F.col("saved") + F.coalesce("saved_before", F.lit(0))).cast("decimal(38,0)").alias("saved"),
        )
        folders.append(f"{path}/totals={number}")
        totals.write.parquet(folders[-1])
    return spark.read.schema(schema).parquet(*folders)


def build_trie(turns: DataFrame, conversations: DataFrame | None = None) -> PrefixTrie:
    """The trie over ``turns`` of ``conv_id``, ``turn``, ``role`` and ``text``.

    Turns follow their number, null first, and equal numbers a digest of their
    text.  A null role or text is empty; turns without a conversation are left
    out.  ``conversations`` may list further ids, whose conversations have no
    turns and end at the root.  Other columns are ignored.  Without any
    conversation there is no node.

    Nodes have ``node``, ``conv_id`` (their smallest conversation), ``depth``,
    ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves`` and
    ``saved_tokens``: for all nodes of the subtree, the bytes of their last turn
    times the conversations beyond the first that share it.
    """
    spark = turns.sparkSession
    content = [F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))]
    hashed = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"),
        "turn",
        F.xxhash64(F.lit(1), *content).alias("a"),
        F.xxhash64(F.lit(2), *content).alias("b"),
        F.octet_length(content[1]).cast("long").alias("size"),
    )
    steps = in_order(hashed, ["conv_id"], ["turn", "a", "b"], ("a", "b")).withColumnRenamed("place", "depth")
    last = steps.groupBy("conv_id").agg(F.max(F.struct(*_NODE_KEY)).alias("last")).select("conv_id", "last.*")
    if conversations is not None:
        zero = F.lit(0).cast("long")
        listed = conversations.where("conv_id is not null").select(
            F.col("conv_id").cast("long").alias("conv_id"), *(zero.alias(c) for c in _NODE_KEY)
        )
        last = last.union(listed).groupBy("conv_id").agg(F.max(F.struct(*_NODE_KEY)).alias("last"))
        last = last.select("conv_id", "last.*")
    path = scratch_path(spark, "trie")
    last.write.parquet(f"{path}/ends")
    last = spark.read.schema(last.schema).parquet(f"{path}/ends")

    root = last.agg(F.count(F.lit(1)).alias("n_convs"), F.min("conv_id").alias("conv_id")).where("n_convs > 0")
    nodes = (
        steps.groupBy(*_NODE_KEY)
        .agg(
            F.max("a_before").alias("parent_a"),
            F.max("b_before").alias("parent_b"),
            F.count(F.lit(1)).alias("n_convs"),
            F.min("conv_id").alias("conv_id"),
            F.max("size").alias("size"),
        )
        .unionByName(
            root.select(
                "n_convs", "conv_id", *(F.lit(0).cast("long").alias(c) for c in (*_NODE_KEY, "parent_a", "parent_b", "size"))
            )
        )
    )
    # Siblings get successive numbers, and the root is node 0.
    numbered = in_order(nodes, ["depth", "parent_a", "parent_b"], ["conv_id"]).withColumnRenamed("row", "node")
    children = numbered.where("depth > 0").groupBy(
        (F.col("depth") - 1).alias("depth"), F.col("parent_a").alias("a"), F.col("parent_b").alias("b")
    ).agg(F.count(F.lit(1)).alias("n_children"), F.min("node").alias("first_child"), F.max("node").alias("last_child"))
    numbered.join(children, _NODE_KEY, "left").fillna(0, ["n_children"]).write.parquet(f"{path}/nodes")
    nodes = spark.read.parquet(f"{path}/nodes")

    def arc(number: str, before: str, leaves: str = "0L", saved: str = "0") -> str:
        return (
            f"struct({number} as arc, {before} as before, {leaves} as leaves,"
            f" cast({saved} as decimal(38, 0)) as saved)"
        )

    way_out = arc(
        "2 * node + 1", "if(n_children = 0, 2 * node, 2 * last_child + 1)",
        "if(n_children = 0, 1L, 0L)", "cast(n_convs - 1 as decimal(19, 0)) * size",
    )
    # The way into a first child follows that into its parent, into others that out of their sibling.
    ways_in = [
        f"if(n_children > 0, {arc('2 * first_child', '2 * node')}, null)",
        f"if(place > 1, {arc('2 * node', '2 * node - 1')}, null)",
        f"if(depth = 0, {arc('2 * node', 'cast(null as long)')}, null)",
    ]
    arcs = nodes.select(F.explode(F.expr(f"array({way_out}, {', '.join(ways_in)})")).alias("arc")).where("arc is not null")
    totals = list_totals(arcs.select("arc.*"))
    sign = "if(arc % 2 = 1, 1, -1)"
    subtrees = totals.groupBy(F.expr("arc div 2").alias("node")).agg(
        F.sum(F.expr(f"leaves * {sign}")).alias("n_leaves"),
        F.sum(F.expr(f"cast(saved * {sign} as decimal(38, 0))")).cast("long").alias("saved_tokens"),
    )
    parents = nodes.select(
        (F.col("depth") + 1).alias("depth"),
        F.col("a").alias("parent_a"),
        F.col("b").alias("parent_b"),
        F.col("conv_id").alias("parent_conv_id"),
    )
    summed = (
        nodes.join(parents, ["depth", "parent_a", "parent_b"], "left")
        .join(subtrees, "node")
        .select(
            "node", "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"
        )
    )
    return PrefixTrie(summed, last.join(nodes.select("node", *_NODE_KEY), _NODE_KEY).select("conv_id", "node"))


def end_digests(ends: DataFrame) -> DataFrame:
    """``node`` with ``ends_sha256``, of the ids that end there, in order, joined by commas.

    Ids are listed in pieces by many tasks; one task then reads a node's pieces
    in order, one at a time, as the digest cannot be taken in parts.
    """

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, ids = (column.to_numpy() for column in batch.columns)
            cuts = np.flatnonzero(np.diff(nodes)) + 1
            cuts = np.union1d(np.append(cuts, len(nodes)), np.arange(0, len(nodes), LISTED))
            pieces = [(int(nodes[s]), int(ids[s]), ",".join(map(str, ids[s:e].tolist()))) for s, e in zip(cuts, cuts[1:])]
            if pieces:
                yield pa.RecordBatch.from_pydict(dict(zip(("node", "first", "ids"), zip(*pieces))))

    def digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, digest = None, None
        for batch in batches:
            done = []
            for node, ids in zip(batch["node"].to_pylist(), batch["ids"].to_pylist()):
                if node != at:
                    if digest:
                        done.append((at, digest.hexdigest()))
                    at, digest = node, hashlib.sha256()
                else:
                    digest.update(b",")
                digest.update(ids.encode())
            if done:
                yield pa.RecordBatch.from_pydict(dict(zip(("node", "ends_sha256"), zip(*done))))
        if digest:
            yield pa.RecordBatch.from_pydict({"node": [at], "ends_sha256": [digest.hexdigest()]})

    return (
        ends.select("node", "conv_id")
        .repartitionByRange("node", "conv_id")
        .sortWithinPartitions("node", "conv_id")
        .mapInArrow(listed, "node long, first long, ids string")
        .repartition("node")
        .sortWithinPartitions("node", "first")
        .mapInArrow(digested, "node long, ends_sha256 string")
    )
