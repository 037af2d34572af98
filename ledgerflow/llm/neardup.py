"""Near-duplicate documents: MinHash with tensored banding, confirmed on full sets.

Texts are compared as sets of word shingles.  Plain banding needs new minhashes
for each table of keys.  Here two small collections of hashes are made, and
every pair of one hash from each is the key of a table: ``HASHES`` ** 2 tables from
2 * ``HASHES`` hashes (each itself made of ``ROWS`` minhashes).

1. Documents with equal sets are replaced by the smallest ``doc_id`` of each.
2. Documents that share a key are chained; the chains' connected components
   are the families in which links may exist.
3. Each family's texts meet in one task (large families in one task for each
   pair of blocks), where links are confirmed on the full shingle sets.  Only
   the links that join a document to its component leave the task, so a group
   of copies never turns into all its pairs.
4. The components of the confirmed links are the result.

Two documents at the threshold of 0.85 share no key with probability 3e-4, and
ones at 0.9 with 6e-6; a link is lost only if no other document chains them.

A text with fewer words than a shingle is one shingle; a null text or one
without words has an empty set and is linked with nothing.  ``doc_id`` must be
unique; a row without one takes the component of its equals and is never kept.
Repeated rows are labelled each.  Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerflow.llm.arrow import hash_words, in_slices, mixed, runs
from ledgerflow.llm.groups import in_block_pairs
from ledgerflow.operators.components import connected_components
from ledgerflow.sources.shared import write_through

HASHES = 12
ROWS = 4

# Shingles that one task compares with each other; larger families are split.
_BLOCK_SHINGLES = 1_000_000


@dataclass(frozen=True)
class Likeness:
    """When two documents are near duplicates: shared shingles in percent of all of theirs."""

    shingle_words: int = 5
    percent: int = 80
    lower: bool = True


def shingle_sets(texts: pa.Array, like: Likeness) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    size = like.shingle_words
    words = hash_words(texts, lower=like.lower)
    shingles = runs(words.hashes, size)
    sets = []
    for first, last in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
        if last - first >= size:
            sets.append(np.unique(shingles[first:last - size + 1]))
        else:
            sets.append(runs(words.hashes[first:last], last - first) if last > first else np.empty(0, np.uint64))
    return sets


def _minhashes(sets: list[np.ndarray]) -> np.ndarray:
    """2 * HASHES numbers for each non-empty set, each made of ROWS minhashes."""
    factors = np.random.default_rng(2029).integers(0, 1 << 31, (2 * HASHES, ROWS), dtype=np.uint32) * np.uint32(2) + np.uint32(1)
    starts = np.cumsum([0, *map(len, sets[:-1])])
    values = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    out = np.zeros((len(sets), 2 * HASHES), dtype=np.uint64)
    for i, row in enumerate(factors):
        for factor in row:
            out[:, i] = mixed((out[:, i] << np.uint64(1)) + np.minimum.reduceat(values * factor, starts))
    return out


def signatures(docs: DataFrame, like: Likeness) -> DataFrame:
    """Per document: set size, a 128-bit digest of the set, and its two collections of hashes."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches, "text", 500_000):
            sets = shingle_sets(batch.column("text"), like)
            full = [i for i, s in enumerate(sets) if len(s)]
            hashes = np.zeros((len(sets), 2 * HASHES), dtype=np.uint64)
            if full:
                hashes[full] = _minhashes([sets[i] for i in full])
            digests = np.array([[s.sum(), mixed(s).sum()] for s in sets], dtype=np.uint64).view(np.int64)
            lists = pa.FixedSizeListArray.from_arrays(pa.array(hashes.view(np.int64).ravel()), 2 * HASHES)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()), pa.array(digests[:, 0]),
                 pa.array(digests[:, 1]), lists.cast(pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "digest_a", "digest_b", "hashes"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        sign, "doc_id long, n_shingles long, digest_a long, digest_b long, hashes array<long>")


def _families(distinct: DataFrame) -> DataFrame:
    """Documents that may be linked, labelled by family."""
    keys = distinct.select("doc_id", "hashes", F.explode(F.sequence(F.lit(0), F.lit(HASHES ** 2 - 1))).alias("table"))
    keys = keys.select("doc_id", F.expr(
        f"xxhash64(get(hashes, table div {HASHES}), get(hashes, {HASHES} + table % {HASHES}), table)").alias("key"))
    before = F.lag("doc_id").over(Window.partitionBy("key").orderBy("doc_id"))
    return connected_components(keys.select("doc_id", before.alias("before")).where("before IS NOT NULL"))


def _confirmed(ids: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links from each document to the smallest one it reaches within the group.

    The group is searched from document to document.  One document is
    compared at once with all that have not been reached yet.
    """
    _, places = np.unique(np.concatenate(sets), return_inverse=True)
    places, sizes = places.ravel(), np.array([len(s) for s in sets])
    ends = np.cumsum(sizes)
    marked = np.zeros(places.max() + 1, dtype=bool)
    open_ = np.arange(len(ids))
    held, starts = places, ends - sizes
    links = []

    for root in np.argsort(ids):
        queue = [root] if root in open_ else []
        open_ = open_[open_ != root] if queue else open_
        while queue and len(open_):
            node = queue.pop()
            own = places[ends[node] - sizes[node]:ends[node]]
            if len(held) > 2 * sizes[open_].sum():  # leave out what has been reached
                held = np.concatenate([places[ends[i] - sizes[i]:ends[i]] for i in open_])
                starts = np.full(len(ids), -1)
                starts[open_] = np.cumsum(sizes[open_]) - sizes[open_]
            marked[own] = True
            total = np.concatenate([[0], np.cumsum(marked[held])])
            shared = total[starts[open_] + sizes[open_]] - total[starts[open_]]
            marked[own] = False
            near = 100 * shared >= percent * (sizes[node] + sizes[open_] - shared)
            links += [(int(ids[i]), int(ids[root])) for i in open_[near]]
            queue += open_[near].tolist()
            open_ = open_[~near]
    return links


def _links(docs: DataFrame, families: DataFrame, sizes: DataFrame, like: Likeness) -> DataFrame:
    """Confirm links within each family on the full shingle sets."""
    members = families.join(sizes, F.col("node") == F.col("doc_id")).select(
        F.col("component").alias("family"), "node", F.col("n_shingles").alias("size"))
    dealt = in_block_pairs(members, _BLOCK_SHINGLES)
    texts = docs.select(F.col("doc_id").cast("long"), "text").join(dealt, F.col("doc_id") == F.col("node"))

    def confirm(group: pa.Table) -> pa.Table:
        ids = group.column("doc_id").to_numpy()
        texts_ = group.column("text").combine_chunks()
        sets = shingle_sets(texts_, like)
        links = _confirmed(ids, sets, like.percent)
        return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})

    return (texts.select("family", "low", "high", "doc_id", "text").groupBy("family", "low", "high")
            .applyInArrow(confirm, "a long, b long"))


def near_duplicates(docs: DataFrame, like: Likeness = Likeness()) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    ``component_id`` is the smallest ``doc_id`` reachable over links; the document
    that bears it is kept.
    """
    signed = write_through(signatures(docs, like), "signatures")
    equal = ["n_shingles", "digest_a", "digest_b"]
    distinct = signed.where("n_shingles > 0").groupBy(*equal).agg(F.min("doc_id").alias("doc_id"), F.first("hashes").alias("hashes"))
    families = write_through(_families(distinct), "families")
    links = _links(docs, families, signed.select("doc_id", "n_shingles"), like)
    components = connected_components(links)
    labels = (distinct.drop("hashes").join(components, F.col("doc_id") == F.col("node"), "left")
              .select(*[F.col(c).alias(f"_{c}") for c in equal], F.coalesce("component", "doc_id").alias("component_id")))
    same = (F.col("n_shingles") == F.col("_n_shingles")) & (F.col("digest_a") == F.col("_digest_a")) & (F.col("digest_b") == F.col("_digest_b"))
    return (signed.join(labels, same, "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False))))
