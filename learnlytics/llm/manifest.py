"""Merkle manifest of a dataset: a digest of each row, one root over all, and a proof for each row.

The rows of each tree (say, of each language) are leaves in key order. While more
than one node is left, every ``FANOUT`` consecutive ones become the digest of
their joined digests; the last run may be shorter. What remains is the root of
the tree, and the roots of all trees give the root of the dataset in the same way.

The work is dealt into aligned blocks of leaves:

1. Each block is reduced to its own root.
2. Blocks then exchange roots like a butterfly network. In each round a block
   meets those that differ from it in one digit of their number in base
   ``FANOUT``. Each member of such a group brings the root of its own subtree, so
   each can work out the parent, and the round leaves every block with one more
   level of its proof. Nothing has to be sent down the tree afterwards.
3. Each block adds what it gathered to the proofs of its own leaves.

Only digests are moved, never the texts; and after the first step one row a block.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from learnlytics.llm.frames import positioned, stored, whole_groups

FANOUT = 8
#: Levels of the tree inside a block of leaves.
LEVELS = 4
DIGEST = 64
PROOF = "array<struct<run: string, place: int>>"


def field_text(column: Column) -> Column:
    """A value as its length in UTF-8 bytes, a colon and itself; ``-`` if null. So no two rows read alike."""
    text = column.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def leaf_digest(columns: Sequence[Column]) -> Column:
    """The SHA-256 of a row, in lower-case hex."""
    return F.sha2(F.concat(*map(field_text, columns)), 256)


def _around(step: Column) -> tuple[Column, Column]:
    own = step["place"] * DIGEST
    return F.substr(step["run"], F.lit(1), own), F.substr(step["run"], own + DIGEST + 1)


def siblings(proof: Column) -> Column:
    """The digests that a proof holds beside those of its own path, joined from the leaf up."""
    return F.array_join(F.transform(proof, lambda step: F.concat(*_around(step))), "")


def folded_root(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf and the siblings of its proof."""

    def parent(node: Column, step: Column) -> Column:
        left, right = _around(step)
        return F.sha2(F.concat(left, node, right), 256)

    return F.aggregate(proof, leaf, parent)


def runs_by_level(leaves: list[str], in_tree: int, depth: int) -> tuple[list[list[str]], str]:
    """The joined runs of each level of a block, and the root of the block.

    ``in_tree`` is the number of leaves in the whole tree: up to ``depth`` levels
    are added while the tree has more than one node.
    """
    levels, nodes = [], leaves
    while in_tree > 1 and len(levels) < depth:
        runs = ["".join(nodes[k : k + FANOUT]) for k in range(0, len(nodes), FANOUT)]
        nodes = [hashlib.sha256(run.encode()).hexdigest() for run in runs]
        levels.append(runs)
        in_tree = -(-in_tree // FANOUT)
    return levels, nodes[0]


def block_roots(batches: Iterator[pa.RecordBatch], depth: int) -> Iterator[pa.RecordBatch]:
    for table, bounds in whole_groups(batches, ["tree", "block"]):
        first = bounds[:-1]
        roots = [
            runs_by_level(table["leaf"].slice(a, b - a).to_pylist(), table["leaves"][a].as_py(), depth)[1]
            for a, b in zip(first.tolist(), bounds[1:].tolist())
        ]
        head = table.select(["tree", "block", "leaves"]).take(pa.array(first)).combine_chunks()
        yield from head.append_column("node", pa.array(roots)).to_batches()


def exchange(nodes: DataFrame, purpose: str) -> DataFrame:
    """``nodes`` (``tree``, ``place``, ``places``, ``node``) with the ``root`` of each tree and the ``proof`` of each node.

    ``place`` counts from 0 to ``places`` - 1 in each tree. The last subtree of a
    level may be short of members; those it has stand in for the missing ones.
    """
    nodes = nodes.withColumn("proof", F.expr(f"CAST(array() AS {PROOF})"))
    most = nodes.agg(F.max("places")).first()[0] or 0
    width = 1
    while width < most:
        place, low = F.col("place"), F.col("place") % width
        members = F.least(F.lit(width), F.col("places") - (place - low))
        group = (place / (width * FANOUT)).cast("long")
        digit = ((place - low) / width % FANOUT).cast("int")
        nodes = nodes.withColumn("group", group).withColumn("digit", digit).withColumn("low", low)
        sent = nodes.where(F.col("places") > width).select(
            "tree", "group", F.explode(F.sequence("low", F.lit(width - 1).cast("long"), members)).alias("low"), F.struct("digit", "node").alias("n")
        )
        met = sent.groupBy("tree", "group", "low").agg(F.array_sort(F.collect_list("n")).alias("met"))
        run = F.array_join("met.node", "")
        met = met.select("tree", "group", "low", run.alias("run"))
        step = F.array(F.struct("run", F.col("digit").alias("place")))
        nodes = nodes.join(met, ["tree", "group", "low"], "left").select(
            "tree",
            "place",
            "places",
            F.coalesce(F.sha2("run", 256), "node").alias("node"),
            F.when(F.col("run").isNull(), F.col("proof")).otherwise(F.concat("proof", step)).alias("proof"),
        )
        nodes = stored(nodes, purpose)
        width *= FANOUT
    return nodes.withColumnRenamed("node", "root")


def proven_leaves(batches: Iterator[pa.RecordBatch], depth: int) -> Iterator[pa.RecordBatch]:
    """Leaves with their proofs. The first row of each block is not a leaf but brings what the block gathered."""
    for table, bounds in whole_groups(batches, ["tree", "block"]):
        for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            head = table.slice(a, 1).to_pylist()[0]
            rows = table.slice(a + 1, b - a - 1).combine_chunks()
            levels, _ = runs_by_level(rows["leaf"].to_pylist(), head["leaves"], depth)
            upper = head["proof"]
            runs = [run for level in levels for run in level] + [step["run"] for step in upper]
            leaf = np.arange(rows.num_rows)
            index, place, before = [], [], 0
            for k, level in enumerate(levels):
                index.append(before + leaf // FANOUT ** (k + 1))
                place.append(leaf // FANOUT**k % FANOUT)
                before += len(level)
            for k, step in enumerate(upper):
                index.append(np.full(len(leaf), before + k))
                place.append(np.full(len(leaf), step["place"]))
            steps = len(index)
            flat = lambda parts: np.stack(parts, axis=1).ravel() if parts else np.zeros(0, np.int64)
            proof = pa.StructArray.from_arrays(
                [pa.array(runs, pa.string()).take(pa.array(flat(index))), pa.array(flat(place), pa.int32())], ["run", "place"]
            )
            same = lambda name: pa.array([head[name]], pa.string()).take(pa.array(np.zeros(len(leaf), np.int64)))
            proof = pa.ListArray.from_arrays(pa.array(np.arange(len(leaf) + 1) * steps, pa.int32()), proof)
            out = rows.select(["row", "leaf"])
            for name, column in (("subroot", same("subroot")), ("root", same("root")), ("proof", proof)):
                out = out.append_column(name, column)
            yield from out.to_batches()


def merkle_manifest(docs: DataFrame, fields: Sequence[str], tree: str, key: str, keep: Sequence[str] = (), levels: int = LEVELS) -> DataFrame:
    """``keep``, ``leaf``, ``subroot``, ``root`` and ``proof`` for each row of ``docs``.

    ``fields`` are the columns that a leaf covers. There is one tree for each
    value of ``tree``, in UTF-8 byte order with null first; its leaves ascend by
    ``key``, null first, and rows with the same key by their digests. ``proof``
    has one entry a level: the run of digests and the place of the row's own in
    it (see ``siblings`` and ``folded_root``). Nulls count as values of their own.
    Columns of ``docs`` that are not named are ignored. An empty table gives no rows.
    A block of leaves spans ``levels`` levels of its tree.
    """
    block = FANOUT**levels
    leaf = leaf_digest([F.col(c) for c in fields])
    rows = docs.select(F.col(tree).cast("string").alias("name"), F.col(key).alias("key"), leaf.alias("leaf"), F.struct(F.lit(0), *keep).alias("row"))
    leaves = positioned(rows, [F.col("name").asc_nulls_first(), F.col("key").asc_nulls_first(), F.col("leaf")], "leaves")
    trees = leaves.groupBy("name").agg(F.min("position").alias("start"), F.count(F.lit(1)).alias("leaves"))
    trees = positioned(trees, [F.col("start")], "trees").select(F.col("name").alias("tree_name"), "start", "leaves", F.col("position").alias("tree"))
    at = F.col("position") - F.col("start")
    leaves = leaves.join(trees, F.col("name").eqNullSafe(F.col("tree_name"))).select(
        "tree", (at / block).cast("long").alias("block"), at.alias("at"), "leaves", "leaf", "row"
    )

    def by_block(df: DataFrame) -> DataFrame:
        return df.repartition("tree", "block").sortWithinPartitions("tree", "block", "at")

    roots = by_block(leaves.drop("row")).mapInArrow(partial(block_roots, depth=levels), "tree long, block long, leaves long, node string")
    roots = stored(roots, "block-roots")
    places = F.ceil(F.col("leaves") / block).cast("long")
    blocks = exchange(roots.select("tree", F.col("block").alias("place"), places.alias("places"), "node"), "block-exchange")
    tops = blocks.where("place = 0").select(
        F.lit(0).alias("tree"), F.col("tree").alias("place"), F.lit(trees.count()).cast("long").alias("places"), F.col("root").alias("node")
    )
    tops = exchange(tops, "tree-exchange").select(F.col("place").alias("tree"), F.col("root").alias("top"), F.col("proof").alias("above"))
    gathered = (
        blocks.join(tops, "tree")
        .join(trees.select("tree", "leaves"), "tree")
        .select(
            "tree",
            F.col("place").alias("block"),
            F.lit(-1).cast("long").alias("at"),
            "leaves",
            F.col("root").alias("subroot"),
            F.col("top").alias("root"),
            F.concat("proof", "above").alias("proof"),
        )
    )
    both = by_block(leaves.unionByName(gathered, allowMissingColumns=True))
    added = T.StructType.fromDDL(f"leaf string, subroot string, root string, proof {PROOF}")
    out = both.mapInArrow(partial(proven_leaves, depth=levels), T.StructType([T.StructField("row", leaves.schema["row"].dataType), *added.fields]))
    return out.select(*[F.col("row")[c].alias(c) for c in keep], *added.names)
