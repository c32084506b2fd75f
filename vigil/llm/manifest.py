"""A tamper-evident manifest of a table: one hash tree per partition, one root over all.

Rows are hashed to leaves. In each tree two neighbouring nodes become one,
level by level; a node left alone at the end of a level is hashed by itself.
The roots of the trees are the leaves of one last tree. With its witness, the
siblings on the way up, a row can be checked against the published root
without reading any other row.

Witnesses grow while leaves are appended from left to right. Complete subtrees
stay open until their right sibling is complete; then both sides' witnesses get
the other root as their next step. No task appends a whole tree: leaves are
dealt into aligned blocks of a fixed size, and the blocks' roots are appended
the same way, so each pass leaves a few thousandth of the nodes. The steps
above a block are handed down to its leaves at the end.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from vigil.llm.storage import stored

#: Levels of the tree that one task works out at a time.
HEIGHT = 12
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def record_hash(*columns: str | Column) -> Column:
    """Hash of a row: of each value its UTF-8 length, a colon and itself, or a dash for null."""
    parts = []
    for column in columns:
        text = (F.col(column) if isinstance(column, str) else column).cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")))
    return F.sha2(F.concat(*parts), 256)


def _hash(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def append_leaves(leaves: list[str], height: int) -> tuple[str, list[list[str]]]:
    """Root of a tree of ``height`` levels above ``leaves``, and the witness of each leaf.

    A step is a sibling's hash, marked ``<`` if it stands on the left and ``>``
    if on the right, or an empty string where a node has no sibling.
    """
    witnesses: list[list[str]] = [[] for _ in leaves]
    open_trees: list[tuple[int, str, int]] = []  # height, root and first leaf, from left to right

    def close_pairs(level: int, root: str, first: int, end: int) -> None:
        while open_trees and open_trees[-1][0] == level:
            _, left, begin = open_trees.pop()
            for witness in witnesses[begin:first]:
                witness.append(">" + root)
            for witness in witnesses[first:end]:
                witness.append("<" + left)
            level, root, first = level + 1, _hash(left + root), begin
        open_trees.append((level, root, first))

    for i, leaf in enumerate(leaves):
        close_pairs(0, leaf, i, i + 1)
    # The last subtree is raised alone until it meets the one before it, or the top.
    while len(open_trees) > 1 or open_trees[0][0] < height:
        level, root, first = open_trees.pop()
        for witness in witnesses[first:]:
            witness.append("")
        close_pairs(level + 1, _hash(root), first, len(leaves))
    return open_trees[0][1], witnesses


def _numbered(leaves: DataFrame, *order: str) -> DataFrame:
    """Add each leaf's ``place`` in its tree and the tree's ``size``.

    Leaves are sorted over all tasks at once; a leaf's place is the number of
    its tree's leaves in earlier tasks and those before it in its own.
    """
    ordered = stored(leaves.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
                     .withColumn("task", F.spark_partition_id()).withColumn("row", F.monotonically_increasing_id()), "manifest-order")
    tree = Window.partitionBy("tree")
    shares = ordered.groupBy("tree", "task").agg(F.count("*").alias("share"), F.min("row").alias("first"))
    before = F.sum("share").over(tree.orderBy("task")) - F.col("share")
    shares = shares.select("tree", "task", (before - F.col("first")).alias("shift"), F.sum("share").over(tree).alias("size"))
    return (ordered.join(shares, ["tree", "task"]).withColumn("place", F.col("row") + F.col("shift"))
            .drop("task", "row", "shift"))


def _levels(leaves: DataFrame, height: int) -> list[DataFrame]:
    """Witnesses inside blocks of the leaves, of the blocks' roots, and so on up to one block per tree."""
    block = 1 << height

    def append(nodes: pa.Table) -> pa.Table:
        nodes = nodes.sort_by("place")
        levels = height if nodes["size"][0].as_py() > block else (len(nodes) - 1).bit_length()
        top, steps = append_leaves(nodes["hash"].to_pylist(), levels)
        return nodes.append_column("steps", pa.array(steps, pa.list_(pa.string()))).append_column(
            "top", pa.array([top] * len(nodes), pa.string()))

    levels, nodes = [], leaves
    left = leaves.agg(F.max("size")).first()[0] or 0
    while True:
        nodes = nodes.withColumn("block", F.floor(F.col("place") / block))
        schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in nodes.schema) + ", steps array<string>, top string"
        levels.append(stored(nodes.groupBy("tree", "block").applyInArrow(append, schema), "manifest-level"))
        if left <= block:
            return levels
        left = -(-left // block)
        nodes = levels[-1].where(F.col("place") % block == 0).select(
            "tree", F.col("block").alias("place"), F.ceil(F.col("size") / block).alias("size"), F.col("top").alias("hash"))


def _handed_down(levels: list[DataFrame], above: DataFrame) -> DataFrame:
    """The leaves with their whole ``proof``; ``above`` holds the steps over each tree (tree, steps above it, root, subroot)."""
    nodes = levels[-1].join(above, "tree").withColumn("proof", F.concat("steps", "above"))
    for level in reversed(levels[:-1]):
        parents = nodes.select("tree", F.col("place").alias("block"), F.col("proof").alias("above"), "root", "subroot")
        nodes = level.join(parents, ["tree", "block"]).withColumn("proof", F.concat("steps", "above"))
    return nodes


def build_manifest(docs: DataFrame, keep: tuple[str, ...] = (), height: int = HEIGHT) -> DataFrame:
    """Leaf, witness and roots of every document, in one tree per language.

    Returns ``doc_id``, the columns named in ``keep``, ``leaf``, ``subroot`` of
    the language, ``root`` of the table and ``proof``, the steps from the leaf
    to the root (see ``append_leaves``). Leaves ascend by id, nulls first;
    rows with one id by their hash, so repeated rows are leaves of their own.
    Documents without a language form the first tree. Nulls in any column are
    hashed as such; columns other than the hashed ones play no part. An empty
    table has no rows and no root.
    """
    # The mark before the name sets a missing language apart and keeps the order by bytes.
    tree = F.coalesce(F.concat(F.lit("="), F.col("lang")), F.lit(""))
    leaves = docs.select(tree.alias("tree"), F.col("doc_id").alias("id"), record_hash(*FIELDS).alias("hash"),
                         F.struct(*[F.col(c) for c in keep] or [F.lit(0).alias("none")]).alias("kept"))
    levels = _levels(_numbered(leaves, "id", "hash"), height)
    subroots = levels[-1].where("place = 0").select(F.lit("").alias("tree"), F.col("tree").alias("name"), F.col("top").alias("hash"))
    top = _levels(_numbered(subroots, "name"), height)
    above = _handed_down(top, top[-1].where("place = 0").select(
        "tree", F.array().cast("array<string>").alias("above"), F.col("top").alias("root"), F.lit("").alias("subroot")))
    above = above.select(F.col("name").alias("tree"), F.col("proof").alias("above"), "root", F.col("hash").alias("subroot"))
    return _handed_down(levels, above).select(
        F.col("id").alias("doc_id"), *[F.col("kept")[c].alias(c) for c in keep], F.col("hash").alias("leaf"), "subroot", "root", "proof")


def sibling_hashes(proof: str) -> Column:
    """The siblings of a proof, from the leaf up, one after the other."""
    return F.array_join(F.transform(proof, lambda step: F.substring(step, 2, 64)), "")


def folded_root(leaf: str | Column, proof: str) -> Column:
    """The root that follows from a leaf and its proof; it equals the published one if the row is untouched."""
    def parent(node: Column, step: Column) -> Column:
        sibling = F.substring(step, 2, 64)
        return F.sha2(F.when(step.startswith("<"), F.concat(sibling, node)).otherwise(F.concat(node, sibling)), 256)

    return F.aggregate(proof, F.col(leaf) if isinstance(leaf, str) else leaf, parent)
