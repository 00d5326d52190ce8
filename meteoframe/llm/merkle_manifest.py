"""A Merkle tree over a dataset: one root hash for all rows, and for each row a short proof that it belongs to it.

Neighbouring leaves are gathered in blocks of bounded size.  A block's levels are arrays of hashes, from which each leaf takes its siblings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meteoframe.session import written_table

# Leaves under one node that a task builds at a time, at most.
LEAVES_PER_BLOCK = 1024
_SIDES = "array<struct<before: string, after: string>>"


def field_hash(*fields: Column) -> Column:
    """Hash values with their lengths, so that no two rows of values read the same: ``-`` for null, else bytes, colon, value."""
    text = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in text]), 256)


def folded(leaf: Column, path: Column) -> Column:
    """The root that a leaf hash leads to with the siblings of ``path``."""
    return F.aggregate(path, leaf, lambda node, side: F.sha2(F.concat(side["before"], node, side["after"]), 256))


def proof(path: Column) -> Column:
    """All siblings of ``path`` as one text, from the leaf up and each level from left to right."""
    return F.array_join(F.transform(path, lambda side: F.concat(side["before"], side["after"])), "")


def _numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """Add each row's ``position`` among those of its ``tree``, from 0, and their number ``nodes``.

    Rows are sorted in ranges, so that a tree with most of the rows is numbered in many tasks.
    """
    rows = written_table(rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
                         .withColumn("place", F.monotonically_increasing_id()), "manifest-leaves")
    part = F.shiftright("place", 33)
    tree = Window.partitionBy("tree")
    ranges = (rows.groupBy("tree", part.alias("part")).agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n"))
              .select("tree", "part", F.sum("n").over(tree).alias("nodes"),
                      (F.sum("n").over(tree.orderBy("part")) - F.col("n") - F.col("first")).alias("shift")))
    return (rows.withColumn("part", part).join(ranges, ["tree", "part"])
            .withColumn("position", F.col("place") + F.col("shift")).drop("place", "part", "shift"))


def _blocks(nodes: DataFrame, fanout: int) -> DataFrame:
    """Build a block of levels over ``nodes`` (tree, position, nodes, hash, row).

    Returns the rows with their siblings as ``path``, and their block with its top ``hash`` and
    the number of ``nodes`` of the tree on that level; one row of each block is its ``first``.
    """
    levels = 1
    while fanout ** (levels + 1) <= LEAVES_PER_BLOCK:
        levels += 1
    size = fanout ** levels
    by_position = "(x, y) -> int(sign(x.position - y.position))"
    level = (nodes.groupBy("tree", F.expr(f"position div {size}").alias("block"), "nodes")
             .agg(F.collect_list(F.struct("position", "hash", "row")).alias("members"))
             .withColumn("members", F.expr(f"array_sort(members, {by_position})")).withColumn("level0", F.col("members.hash")))
    sides = []
    for n in range(levels):
        below, under = f"level{n}", fanout ** n
        # A tree that has come down to one node is complete.
        level = level.withColumn(f"level{n + 1}", F.expr(
            f"if(nodes <= {under}, {below}, transform(sequence(0, int((size({below}) - 1) div {fanout})), "
            f"i -> sha2(array_join(slice({below}, i * {fanout} + 1, {fanout}), ''), 256)))"))
        node = f"int(i div {under})"
        sides.append(f"struct(array_join(slice({below}, {node} - {node} % {fanout} + 1, {node} % {fanout}), '') AS before, "
                     f"array_join(slice({below}, {node} + 2, {fanout - 1} - {node} % {fanout}), '') AS after)")
    depth = " + ".join(f"int(nodes > {fanout ** n})" for n in range(levels))
    # Each row stands alone, as readers hold thousands of rows at a time.
    return (level.select("tree", "block", F.expr(f"(nodes + {size - 1}) div {size}").alias("nodes"), F.col(f"level{levels}")[0].alias("hash"),
                         F.expr(f"transform(members, (m, i) -> struct(i = 0 AS first, m.row AS row, slice(array({', '.join(sides)}), 1, {depth}) AS path))")
                         .alias("members"))
            .select("tree", "block", "nodes", "hash", F.explode_outer("members").alias("member")).select("tree", "block", "nodes", "hash", "member.*"))


def merkle_trees(leaves: DataFrame, order: list[str], fanout: int = 2) -> DataFrame:
    """Build the tree of each value of ``tree`` over its leaves, in the given order, and add ``root`` and ``path``.

    ``leaves`` has the columns tree (a text, not null), ``hash`` and any others.  While a tree has several nodes, every ``fanout``
    neighbours become the hash of their joined hashes; the last ones may be fewer.  The root of a single leaf is its own hash.
    """
    kept = [c for c in leaves.columns if c != "tree"]
    nodes = _numbered(leaves, order).select("tree", "position", "nodes", "hash", F.struct(*kept).alias("row"))
    built = [written_table(_blocks(nodes, fanout), "manifest-blocks")]
    while (built[-1].agg(F.max("nodes")).first()[0] or 1) > 1:
        tops = built[-1].where("first").select("tree", F.col("block").alias("position"), "nodes", "hash", F.struct("block").alias("row"))
        built.append(written_table(_blocks(tops, fanout), "manifest-blocks"))
    above = built.pop().select("tree", F.col("hash").alias("root"), "row", "path")
    while built:
        above = above.select("tree", "root", F.col("row.block").alias("block"), F.col("path").alias("rest"))
        above = (built.pop().select("tree", "block", "row", "path").join(above, ["tree", "block"])
                 .select("tree", "root", "row", F.concat("path", "rest").alias("path")))
    return above.select("tree", "row.*", "root", "path")


def manifest(rows: DataFrame, fields: list[str], group: str, order: str, keep: list[str], fanout: int = 2) -> DataFrame:
    """One root for a dataset, over one tree for each value of ``group``, with every row's way to it.

    A row's ``leaf`` is the hash of its ``fields``.  The leaves of a group lie in the order of ``order``, equal ones in that of their hashes.
    Groups lie in the order of their values as text, null first, and their subroots are the leaves of the last tree.

    Returns the columns ``keep`` of every row with leaf, subroot, root and path; see ``proof`` and ``folded``.  Nulls are
    values of their own, repeated rows are leaves each, and an empty table has no rows and no root.
    """
    inner = {f"keep{i}": c for i, c in enumerate(keep)}
    leaves = written_table(rows.select(
        F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("")).alias("tree"), F.col(order).alias("place_by"),
        field_hash(*[F.col(f) for f in fields]).alias("hash"), *[F.col(c).alias(k) for k, c in inner.items()]), "manifest-rows")
    groups = written_table(merkle_trees(leaves, ["place_by", "hash"], fanout), "manifest-groups")
    subroots = groups.select(F.lit("").alias("tree"), F.col("tree").alias("of"), F.col("root").alias("hash")).distinct()
    top = merkle_trees(subroots, ["of"], fanout).select(
        F.col("of").alias("tree"), F.col("root").alias("top"), F.col("path").alias("rest"))
    return groups.join(top, "tree").select(
        *[F.col(k).alias(c) for k, c in inner.items()], F.col("hash").alias("leaf"), F.col("root").alias("subroot"),
        F.col("top").alias("root"), F.concat("path", "rest").alias("path"))
