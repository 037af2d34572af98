"""Deal documents into shards on a consistent-hash ring with bounded loads.

Each shard owns many points (virtual nodes) on a ring; a key belongs to the
next point clockwise.  A shard takes at most its share of the rows.  Keys that
find it full continue clockwise to the next shard with room.  The shares add up
to the number of rows, so shard sizes differ by at most one.  Only the
overflowing rows leave their place on the plain ring, so a change in the number
of shards moves little more than it has to.

The ring is cut into a fixed number of cells.  Rows are counted per cell; from
these counts alone it is decided which ranks of each cell go where; the rows
are then ranked within their cell.  So the driver sees as many numbers as there
are cells, whatever the size of the table, and no task needs more than a cell.

Rows with equal or null keys share a cell but are placed each on its own, so
repeated keys do not unbalance the shards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

CELL_BITS = 16


@dataclass(frozen=True)
class Ring:
    """The points in clockwise order: the cell each lies in and the shard it belongs to."""

    cells: tuple[int, ...]
    owners: tuple[int, ...]

    @classmethod
    def of(cls, shards: int, points_per_shard: int = 128) -> Ring:
        placed = sorted(
            (int.from_bytes(hashlib.sha256(f"{shard}/{i}".encode()).digest()[:4], "big") >> (32 - CELL_BITS), shard)
            for shard in range(shards) for i in range(points_per_shard))
        return cls(tuple(cell for cell, _ in placed), tuple(shard for _, shard in placed))


@dataclass(frozen=True)
class Piece:
    """Rows of a cell, ranks ``first`` to ``last``, that take a shard's slots from ``slot``."""

    cell: int
    first: int
    last: int
    shard: int
    slot: int


def plan_pieces(ring: Ring, counts: Sequence[int]) -> list[Piece]:
    """Decide where the rows of each cell go, given how many each cell holds."""
    shards, total = max(ring.owners) + 1, sum(counts)
    room = [total // shards + (shard < total % shards) for shard in range(shards)]
    used = [0] * shards
    pieces = []

    def place(cell: int, first: int, point: int) -> int:
        """Put rows of a cell from rank ``first`` on into a point's shard; return the next rank."""
        shard = ring.owners[point]
        taken = min(counts[cell] - first, room[shard] - used[shard])
        if taken:
            pieces.append(Piece(cell, first, first + taken - 1, shard, used[shard]))
            used[shard] += taken
        return first + taken

    overflow = []
    point = 0
    for cell, rows in enumerate(counts):
        while point < len(ring.cells) and ring.cells[point] < cell:
            point += 1
        home = point % len(ring.cells)
        done = place(cell, 0, home)
        if done < rows:
            overflow.append((cell, done, home))
    for cell, done, point in overflow:
        while done < counts[cell]:
            point = (point + 1) % len(ring.cells)
            done = place(cell, done, point)
    return pieces


def assign_shards(rows: DataFrame, key: Column, shards: int, points_per_shard: int = 128) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot``, the row's place in its shard (from 0, without gaps).

    Columns of these names that the rows already have are replaced.
    """
    columns = [c for c in rows.columns if c not in ("shard", "slot")]
    placed = rows.select(F.struct(*[F.col(f"`{c}`") for c in columns]).alias("_row"), F.xxhash64(key).alias("_at"))
    placed = placed.withColumn("_cell", F.shiftrightunsigned("_at", 64 - CELL_BITS).cast("int"))
    counts = [0] * (1 << CELL_BITS)
    for row in placed.groupBy("_cell").count().collect():
        counts[row["_cell"]] = row["count"]
    pieces = rows.sparkSession.createDataFrame(
        [(p.cell, p.first, p.last, p.shard, p.slot) for p in plan_pieces(Ring.of(shards, points_per_shard), counts)],
        "_of int, _first long, _last long, _shard int, _slot long")
    rank = F.row_number().over(Window.partitionBy("_cell").orderBy("_at", F.hash("_row"))) - 1
    # At most a few pieces for each cell of the ring.
    return (placed.withColumn("_rank", rank)
            .join(F.broadcast(pieces), (F.col("_cell") == F.col("_of")) & F.col("_rank").between(F.col("_first"), F.col("_last")))
            .select(*[F.col("_row")[c].alias(c) for c in columns], F.col("_shard").alias("shard"),
                    (F.col("_slot") + F.col("_rank") - F.col("_first")).alias("slot")))
