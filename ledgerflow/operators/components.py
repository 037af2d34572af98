"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.sources.shared import write_through

# Links that one task joins up by itself.
LINKS_PER_TASK = 500_000


def _joined_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Redraw a task's links as stars around the smallest node of each component among them."""
    batches = list(batches)
    if not batches:
        return
    table = pa.Table.from_batches(batches)
    nodes = pa.chunked_array([*table.column("a").chunks, *table.column("b").chunks])
    names, codes = np.unique(nodes.to_numpy(), return_inverse=True)
    codes = codes.ravel().tolist()
    top = list(range(len(names)))

    def find(i: int) -> int:
        while top[i] != i:
            top[i] = top[top[i]]
            i = top[i]
        return i

    for a, b in zip(codes[:len(table)], codes[len(table):]):
        a, b = find(a), find(b)
        if a != b:
            top[max(a, b)] = min(a, b)
    roots = np.array([find(i) for i in range(len(names))])
    hung = np.flatnonzero(roots != np.arange(len(names)))
    kind = table.schema.field("a").type
    yield pa.RecordBatch.from_arrays([pa.array(names[hung], kind), pa.array(names[roots[hung]], kind)], ["a", "b"])


def _smallest_neighbour(links: DataFrame) -> DataFrame:
    return links.groupBy("a").agg(F.min("b").alias("low"))


def _large_star(links: DataFrame) -> DataFrame:
    """Hang each node's larger neighbours on the smallest node near it."""
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    low = _smallest_neighbour(both).select(F.col("a").alias("node"), F.least("a", "low").alias("low"))
    return (both.where("b > a").join(low, F.col("a") == F.col("node"))
            .select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())


def _small_star(links: DataFrame) -> DataFrame:
    """Hang each node and its smaller neighbours on the smallest of them.

    Every link given here leads from a node to a smaller one.
    """
    low = _smallest_neighbour(links)
    moved = (links.join(low.withColumnRenamed("a", "node"), F.col("a") == F.col("node"))
             .where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b")))
    return moved.union(low.select("a", F.col("low").alias("b"))).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Label every linked node with the smallest node it can reach.

    ``links`` has two columns of one orderable type; direction, order and
    repeats do not matter, links to null or to the node itself count for
    nothing.  Returns ``node`` and ``component`` for the nodes that have a
    link to another one.

    Each pass first joins up the links within tasks of bounded size.  If there
    is more than one such task, links are then redrawn around larger and
    around smaller neighbours (Kiveris et al., "Connected Components in
    MapReduce and Beyond"), until each component is a star around its smallest
    node.  The number of passes grows with the logarithm of the longest chain,
    and no pass gathers the neighbours of a node.  Each pass is written to the
    shared checkpoint folder, so lost executors cost one pass at most.
    """
    first, second = links.columns
    a, b = F.col(f"`{first}`"), F.col(f"`{second}`")
    current = write_through(links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
                            .where(a.isNotNull() & b.isNotNull() & (a != b)).distinct(), "links")
    state = None
    while True:
        count, total = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        tasks = -(-count // LINKS_PER_TASK)
        if tasks == 0 or (count, total) == state:
            break
        state = (count, total)
        current = current.coalesce(tasks).mapInArrow(_joined_up, current.schema)
        if tasks > 1:
            current = _small_star(_large_star(write_through(current, "links")))
        current = write_through(current, "links")
        if tasks == 1:
            break
    return current.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        current.select("b", "b").distinct())
