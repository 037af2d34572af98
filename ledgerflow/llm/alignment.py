"""Align the tokens that two tokenizers make of the same texts, and find which tokens correspond.

Both tokenizers cut the same bytes.  Places where both end a token cut a text
into groups; within a group, every token of one side is linked with every token
of the other.  How many documents hold a pair of ids linked tells how well the
two correspond.

1. Batches of documents are encoded and aligned in Arrow: flattened token lists,
   running sums of token lengths, and a hash join on the byte at which a token
   ends.  A document's distinct links are stored with how often it has each.
2. Pairs are counted per task with ``Table.group_by`` and merged by Spark.
3. Documents are scored with the counts of their links.  The most frequent
   pairs, a table of bounded size, are sent to all tasks; as they make up nearly
   all links, only a small rest is joined with the table of all pairs.

A null or empty text has no tokens, and neither has one that the tokens of
either side do not spell byte by byte.  Repeated rows count each.  Other columns
of the input are not returned.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.arrow import in_slices
from ledgerflow.llm.lengths import BytePairEncoder
from ledgerflow.llm.pieces import codec
from ledgerflow.sources.shared import write_through

# Pairs of ids sent to every task, and pairs that a task counts before it hands them on.
FREQUENT = 1_000_000
_HELD = 1_000_000
_SLICE = 500_000

_LINKS = "left_ids array<int>, right_ids array<int>, times array<long>"


class BytePairs:
    """A byte-level byte-pair vocabulary, read from the JSON file of the tokenizers library.

    The strings of special tokens count as plain text.
    """

    def __init__(self, data: bytes):
        content = json.loads(data)
        special = {token["content"] for token in content["added_tokens"]}
        # In such a file printable bytes stand for themselves, and all others for characters from 256 on.
        plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        other = [b for b in range(256) if b not in plain]
        byte_of = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}
        ids = {bytes(map(byte_of.__getitem__, token)): i for token, i in content["model"]["vocab"].items() if token not in special}
        self._encoder = BytePairEncoder(ids)
        self.spelled = [b""] * (max(ids.values()) + 1)
        for token, i in ids.items():
            self.spelled[i] = token

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        return [self._encoder.encode(t).astype(np.int32) for t in texts]


class _Aligner:
    """Both tokenizers, and the texts that stand for their ids in the written form of groups."""

    def __init__(self, left: bytes, right: bytes):
        self.left, self.right = BytePairs(left), codec(right)
        self.sizes = [np.array([len(s) for s in side.spelled]) for side in (self.left, self.right)]
        names = [f"{i}{mark}" for i in range(len(self.left.spelled)) for mark in (",", "|")]
        names += [f"{i}{mark}" for i in range(len(self.right.spelled)) for mark in (",", ";", "")]
        self.names = pa.array(names)

    def encode(self, texts: list[str | None]) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Ids of each text with a space before it; none where they do not spell it."""
        left, right = self.left.encode([f" {t}" if t else "" for t in texts]), self.right.encode(texts)
        none = np.empty(0, np.int32)
        for i, text in enumerate(texts):
            whole = f" {text}".encode() if text else b""
            # A vocabulary with all 256 bytes spells any text, so the left side's length tells enough.
            if self.sizes[0][left[i]].sum() != len(whole) or b"".join(map(self.right.spelled.__getitem__, right[i].tolist())) != whole:
                left[i] = right[i] = none
        return left, right


@lru_cache(maxsize=1)
def _aligner(left: bytes, right: bytes) -> _Aligner:
    return _Aligner(left, right)


def _offsets(sizes: np.ndarray) -> np.ndarray:
    return np.append(0, np.cumsum(sizes)).astype(np.int32)


def _counted(key: np.ndarray, times: np.ndarray | None = None) -> pa.Table:
    """How often each ``key`` occurs (``n``), or the sum of its ``times``."""
    rows = pa.table({"key": key, "times": np.ones(len(key), np.int64) if times is None else times})
    return rows.group_by("key", use_threads=False).aggregate([("times", "sum")]).rename_columns(["key", "n"])


def _align(batch: pa.RecordBatch, aligner: _Aligner) -> pa.RecordBatch:
    encoded = aligner.encode(batch.column("text").to_pylist())
    n = batch.num_rows
    lists = [pa.array(ids, pa.list_(pa.int32())) for ids in encoded]
    ids = [side.flatten() for side in lists]
    documents = pc.list_parent_indices(lists[0]).to_numpy()
    # Both sides spell the same bytes, so sums that run on over the documents meet at each document's end.
    ends = [pa.table({"end": pc.cumulative_sum(pa.array(size[own.to_numpy()], pa.int64())), side: np.arange(len(own))})
            for size, own, side in zip(aligner.sizes, ids, ("left", "right"))]
    meet = ends[0].join(ends[1], "end", join_type="inner", use_threads=False).sort_by("end")
    last = [meet[side].to_numpy() for side in ("left", "right")]  # of each group
    counts = [np.diff(side, prepend=-1) for side in last]
    group = [np.repeat(np.arange(len(meet)), count) for count in counts]
    document = documents[last[0]]

    # Written form: each group's left ids, then its right ones.
    left, right = (own.to_numpy() for own in ids)
    ending = [np.zeros(len(own), dtype=np.int64) for own in ids]
    ending[0][last[0]] = ending[1][last[1]] = 1
    ending[1][last[1][np.flatnonzero(np.append(document[1:] != document[:-1], True)[:len(document)])]] = 2
    codes = np.empty(len(left) + len(right), dtype=np.int64)
    codes[np.arange(len(left)) + (last[1] + 1 - counts[1])[group[0]]] = left * 2 + ending[0]
    codes[np.arange(len(right)) + (last[0] + 1)[group[1]]] = 2 * len(aligner.left.spelled) + right * 3 + ending[1]
    sizes = [side.value_lengths().to_numpy() for side in lists]
    written = pc.binary_join(pa.ListArray.from_arrays(_offsets(sizes[0] + sizes[1]), aligner.names.take(pa.array(codes))), "")
    digests = [sha256(w.encode()).hexdigest() if w else "" for w in written.to_pylist()]

    # One key for a document (or group) and its ids: numbers of this size group fastest.
    kinds_left, kinds_right = len(aligner.left.spelled), len(aligner.right.spelled)
    alone = counts[0] * counts[1] == 1  # most groups: one link each
    single = (document[alone] * kinds_left + left[last[0][alone]]) * kinds_right + right[last[1][alone]]
    # Ids that a group holds more than once are counted first, so a long group gives no more links than it has kinds.
    held = []
    for of, own, kinds, name in ((group[0], left, kinds_left, "left"), (group[1], right, kinds_right, "right")):
        rest = np.flatnonzero(~alone[of])
        counted = _counted(of[rest] * kinds + own[rest])
        key = counted["key"].to_numpy()
        held.append(pa.table({"group": key // kinds, name: key % kinds, f"n_{name}": counted["n"]}))
    crossed = held[0].join(held[1], "group", join_type="inner", use_threads=False)
    several = (document[crossed["group"].to_numpy()] * kinds_left + crossed["left"].to_numpy()) * kinds_right + crossed["right"].to_numpy()
    links = _counted(np.append(single, several), np.append(np.ones(len(single), np.int64), pc.multiply(crossed["n_left"], crossed["n_right"]).to_numpy()))
    key = np.sort(links["key"].to_numpy())
    order = pa.array(np.argsort(links["key"].to_numpy()))
    bounds = _offsets(np.bincount(key // (kinds_left * kinds_right), minlength=n))
    lists = (key // kinds_right % kinds_left).astype(np.int32), (key % kinds_right).astype(np.int32), links["n"].combine_chunks().take(order)
    columns = [pa.ListArray.from_arrays(bounds, pa.array(c)) for c in lists]
    return pa.RecordBatch.from_arrays(
        [batch.column("doc_id"), *(pa.array(s, pa.int64()) for s in sizes), pa.array(np.bincount(document, minlength=n), pa.int64()),
         pa.array(np.bincount(document, counts[0] * counts[1], n).astype(np.int64)), pa.array(digests, pa.string()), *columns],
        ["doc_id", "n_left", "n_right", "n_groups", "n_links", "groups_sha256", "left_ids", "right_ids", "times"])


def align(docs: DataFrame, left: bytes, right: bytes) -> DataFrame:
    """Tokens, groups and links of every document under a byte-level JSON vocabulary and a SentencePiece model.

    ``groups_sha256`` is the hash of the groups written as ``1,2|3;4|5,6``, and
    empty for a document without tokens.  ``left_ids``, ``right_ids`` and
    ``times`` list the distinct links.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches, "text", _SLICE):
            yield _align(batch, _aligner(left, right))

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, f"doc_id long, n_left long, n_right long, n_groups long, n_links long, groups_sha256 string, {_LINKS}")


def pair_counts(aligned: DataFrame) -> DataFrame:
    """In how many documents each ``left_id`` is linked with each ``right_id`` (``n_docs``), and whether
    that is the most that the left id has (``best``)."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def merged(tables: list[pa.Table]) -> pa.Table:
            return (pa.concat_tables(tables).group_by(["left_id", "right_id"], use_threads=False)
                    .aggregate([("n_docs", "sum")]).rename_columns(["left_id", "right_id", "n_docs"]))

        held, rows = [], 0
        for batch in batches:
            pairs = [batch.column(c).flatten() for c in ("left_ids", "right_ids")]
            held.append(pa.table([*pairs, np.ones(len(pairs[0]), np.int64)], ["left_id", "right_id", "n_docs"]))
            rows += len(pairs[0])
            if rows > 4 * _HELD:
                held = [merged(held)]
                rows = len(held[0])
                if rows > _HELD:
                    yield from held[0].to_batches()
                    held, rows = [], 0
        if held:
            yield from merged(held).to_batches()

    counts = write_through(aligned.select("left_ids", "right_ids").mapInArrow(count, "left_id int, right_id int, n_docs long")
                           .groupBy("left_id", "right_id").agg(F.sum("n_docs").alias("n_docs")), "token-pairs")
    most = counts.groupBy(F.col("left_id").alias("_of")).agg(F.max("n_docs").alias("_most"))
    return counts.join(most, F.col("left_id") == F.col("_of")).select("left_id", "right_id", "n_docs", (F.col("n_docs") == F.col("_most")).alias("best"))


def _most_frequent(pairs: DataFrame, limit: int) -> pa.Table:
    """The pairs from the lowest power of two on that leaves at most ``limit`` of them."""
    power = F.floor(F.log2("n_docs")).cast("int")
    sizes = dict(pairs.groupBy(power.alias("power")).count().toArrow().to_pandas().itertuples(index=False))  # at most 63 rows
    least, room = 63, limit
    while least > 0 and sizes.get(least - 1, 0) <= room:
        least -= 1
        room -= sizes.get(least, 0)
    return pairs.where(power >= least).toArrow()


def score_links(aligned: DataFrame, pairs: DataFrame, frequent: int = FREQUENT) -> DataFrame:
    """Add ``n_best``, the links to a best partner of their left id, and ``count_sum``, the sum of ``n_docs`` over all links.

    ``aligned`` and ``pairs`` must be stored tables, as both are read more than
    once.  ``frequent`` bounds what is sent to all tasks and does not change the
    result.
    """
    table = _most_frequent(pairs, frequent)
    key = (table["left_id"].to_numpy().astype(np.int64) << 32) | table["right_id"].to_numpy()
    order = np.argsort(key)
    known = aligned.sparkSession.sparkContext.broadcast(
        (key[order], table["n_docs"].to_numpy()[order], table["best"].to_numpy(zero_copy_only=False)[order]))
    plain = [c for c in aligned.columns if c not in ("left_ids", "right_ids", "times")]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, n_docs, best = known.value
        for batch in batches:
            left, right, times = (batch.column(c).flatten().to_numpy() for c in ("left_ids", "right_ids", "times"))
            row = pc.list_parent_indices(batch.column("left_ids")).to_numpy()
            wanted = (left.astype(np.int64) << 32) | right
            at = np.minimum(np.searchsorted(keys, wanted), max(len(keys) - 1, 0))
            hit = keys[at] == wanted if len(keys) else np.zeros(len(wanted), dtype=bool)
            at, rest = at[hit], np.flatnonzero(~hit)
            sums = np.zeros((2, batch.num_rows), dtype=np.int64)
            np.add.at(sums[0], row[hit], times[hit] * best[at])
            np.add.at(sums[1], row[hit], times[hit] * n_docs[at])
            bounds = _offsets(np.bincount(row[rest], minlength=batch.num_rows))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in plain), *map(pa.array, sums),
                 *(pa.ListArray.from_arrays(bounds, pa.array(c[rest])) for c in (left, right, times))],
                [*plain, "n_best", "count_sum", "left_ids", "right_ids", "times"])

    types = {f.name: f.dataType.simpleString() for f in aligned.schema}
    scored = write_through(aligned.mapInArrow(score, ", ".join(
        [*(f"{c} {types[c]}" for c in plain), "n_best long", "count_sum long", _LINKS])).withColumn("_row", F.monotonically_increasing_id()), "scored-links")
    links = (scored.where(F.size("times") > 0).select("_row", F.inline(F.arrays_zip("left_ids", "right_ids", "times")))
             .withColumnsRenamed({"left_ids": "_left", "right_ids": "_right"}))
    rest = (links.join(pairs, (F.col("_left") == F.col("left_id")) & (F.col("_right") == F.col("right_id")))
            .groupBy(F.col("_row").alias("_of")).agg(F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("_best"),
                                                     F.sum(F.col("times") * F.col("n_docs")).alias("_sum")))
    return scored.join(rest, F.col("_row") == F.col("_of"), "left").select(
        *plain, *((F.col(c) + F.coalesce(more, F.lit(0))).alias(c) for c, more in (("n_best", "_best"), ("count_sum", "_sum"))))
