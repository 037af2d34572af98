"""A hash tree over the rows of a dataset: one root vouches for all of them.

Each row is a leaf.  Leaves are ordered within their part of the dataset (such
as a language) and hashed in pairs, level by level, to the part's own root; the
roots of the parts are hashed in the same way to the root of the dataset.  A row
can then be checked against the published root with the few hashes beside its
path, without reading any other row.

A level of the tree is kept as one string of hashes of fixed width for each
aligned block of ``BLOCK`` nodes: two neighbours are one substring, and their
hash stands at half the place in the next level's string.  The tops of the
blocks are the nodes of the next round, so no task holds more than a block and
the number of rounds grows with the logarithm of the rows.

Nulls have a mark of their own, so a null and an empty text differ.  Rows equal
in their order column are ordered by leaf, and identical rows are leaves of
their own with equal hashes.  Other columns of the input are passed on,
whatever their names.  An empty table has no rows and no root.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerflow.sources.shared import write_through

_LEVELS = 10
BLOCK = 1 << _LEVELS

# The block's levels from its own nodes up to its top, each as the bytes of its hashes in hexadecimal.
_GROWN = """aggregate(slice(sequence(1, {levels}), 1, steps), array(level), (levels, k) -> concat(levels, array(
    cast(array_join(transform(sequence(0, (octet_length(levels[k - 1]) - 1) div 128),
                              i -> sha2(substring(levels[k - 1], 128 * i + 1, 128), 256)), '') AS binary))))"""
# What stands left and right of each node's path in its block, followed by what stands beside the block's own path.
_BESIDE = """inline(transform(members, (m, j) -> named_struct('place', m.place, 'item', m.item, 'path', concat(
    transform(slice(levels, 1, steps), (level, k) -> named_struct(
        'left', if(shiftright(j, k) % 2 = 1, string(substring(level, 64 * shiftright(j, k) - 63, 64)), ''),
        'right', if(shiftright(j, k) % 2 = 0, string(substring(level, 64 * shiftright(j, k) + 65, 64)), ''))),
    above), 'roots', roots)))"""
_NO_PATH = "cast(array() AS array<struct<left: string, right: string>>)"


def leaf_hash(*values: Column) -> Column:
    """Hash of a row: each value as text with its length in bytes before it, a null as ``-``."""
    def marked(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(marked, values)).cast("binary"), 256)


def folded_root(leaf: Column, path: Column) -> Column:
    """The root that a leaf and the hashes beside its path lead to."""
    return F.aggregate(path, leaf, lambda node, beside: F.sha2(F.concat(beside["left"], node, beside["right"]).cast("binary"), 256))


def path_hash(path: Column) -> Column:
    """One hash for all hashes beside a path, from the leaf up."""
    return F.sha2(F.array_join(F.transform(path, lambda beside: F.concat(beside["left"], beside["right"])), "").cast("binary"), 256)


def _in_order(nodes: DataFrame) -> DataFrame:
    """Give each node its ``place`` (from 0) within its tree, and the tree's ``size``.

    Nodes are dealt to tasks by ranges of the order, so a large tree is spread
    over many.  Counts per task then tell how many nodes lie before it.
    """
    key = ("tree", "rank", "node")
    dealt = write_through(nodes.repartitionByRange(*key).sortWithinPartitions(*key)
                          .withColumn("at", F.monotonically_increasing_id()), "manifest-nodes")
    dealt = dealt.withColumn("task", F.shiftright("at", 33))
    tree = Window.partitionBy("tree")
    before = tree.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    counts = (dealt.groupBy("tree", "task").agg(F.min("at").alias("first"), F.count("*").alias("n"))
              .select(F.col("tree").alias("_tree"), F.col("task").alias("_task"), F.sum("n").over(tree).alias("size"),
                      (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")).alias("shift")))
    return (dealt.join(counts, (F.col("tree") == F.col("_tree")) & (F.col("task") == F.col("_task")))
            .select("tree", (F.col("at") + F.col("shift")).alias("place"), "size", "node", "item"))


def _rise(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """The blocks of each round, and one root per tree."""
    rounds = []
    while True:
        blocks = nodes.groupBy("tree", "size", F.floor(F.col("place") / BLOCK).alias("block")).agg(
            F.sort_array(F.collect_list(F.struct("place", "node", "item"))).alias("members"))
        blocks = blocks.select(
            "tree", "size", "block", F.transform("members", lambda m: F.struct(m["place"], m["item"])).alias("members"),
            F.array_join("members.node", "").cast("binary").alias("level"),
            F.expr(f"IF(size > {BLOCK}, {_LEVELS}, IF(size = 1, 0, length(bin(size - 1))))").alias("steps"))
        blocks = write_through(blocks.withColumn("levels", F.expr(_GROWN.format(levels=_LEVELS))).drop("level"), "manifest-blocks")
        rounds.append(blocks)
        nodes = blocks.select("tree", F.col("block").alias("place"), F.ceil(F.col("size") / BLOCK).alias("size"),
                              F.element_at("levels", -1).cast("string").alias("node"), F.lit(None).cast("string").alias("item"))
        if (blocks.agg(F.max("size")).first()[0] or 1) <= BLOCK:
            return rounds, nodes.select("tree", "node")


def _descend(rounds: list[DataFrame], tops: DataFrame) -> DataFrame:
    """Hand the hashes beside each path down from the roots to the first round's nodes.

    ``tops`` has ``tree``, and the ``path`` and ``roots`` to pass on to all nodes of the tree.
    """
    reached = tops.withColumn("place", F.lit(0).cast("long"))
    for blocks in reversed(rounds):
        above = reached.select(F.col("tree").alias("_tree"), F.col("place").alias("_block"), F.col("path").alias("above"), "roots")
        reached = (blocks.join(above, (F.col("tree") == F.col("_tree")) & (F.col("block") == F.col("_block")))
                   .select("tree", F.expr(_BESIDE)))
    return reached


def with_proofs(rows: DataFrame, leaf: str, order: str, part: str) -> DataFrame:
    """Add to each row the roots over it and what is needed to reach them from its leaf.

    ``leaf``, ``order`` and ``part`` name columns: the row's hash, the order of
    leaves, and the part of the dataset.  Parts follow each other bytewise, null
    first.  Returns ``row`` (all columns given), ``subroot``, ``root`` and
    ``path``: for each level from the leaf up, the hashes ``left`` and
    ``right`` of the row's path, empty where there is none.
    """
    given = F.struct(*[F.col(f"`{c}`") for c in rows.columns])
    # The mark before a name keeps a null part apart from an empty one, and first.
    nodes = rows.select(F.coalesce(F.concat(F.lit("="), F.col(part)), F.lit("")).alias("tree"),
                        F.col(order).alias("rank"), F.col(leaf).alias("node"), given.alias("item"))
    rounds, subroots = _rise(_in_order(nodes))
    parts = subroots.select(F.lit("").alias("tree"), F.col("tree").alias("rank"), "node",
                            F.struct("tree", F.col("node").alias("subroot")).alias("item"))
    part_rounds, root = _rise(_in_order(parts))
    over_parts = _descend(part_rounds, root.select("tree", F.expr(_NO_PATH).alias("path"), F.col("node").alias("roots")))
    tops = over_parts.select("item.tree", "path", F.struct("item.subroot", F.col("roots").alias("root")).alias("roots"))
    return _descend(rounds, tops).select(F.col("item").alias("row"), "roots.subroot", "roots.root", "path")
