"""Find and remove passages that an earlier document already holds.

A passage repeats if some window of ``WINDOW`` consecutive words also starts in
a document with a smaller ``doc_id``.

1. Each window is represented by its anchor, the five-word phrase in it with the
   smallest hash; equal windows have equal anchors, and neighbouring windows
   mostly share one.  Only anchors found in two or more documents can lie in
   repeated passages.
2. The passages around those anchors are dealt into shards by anchor, so all
   occurrences of a window meet in one shard.  Windows found in two documents
   are confirmed and compiled into the shard's Aho-Corasick automaton.
3. The shard's passages, from all documents, are streamed through it.  Each
   hit names the first document with that window.

A shard's automaton is small whatever the corpus, as their number grows with
the repeated passages.  Copies of a passage are looked up once.

A null or blank text has no words.  ``doc_id`` must be unique for a document; repeated rows
are treated alike.  Words are compared unchanged.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerflow.llm.arrow import Words, hash_words, in_slices, runs
from ledgerflow.sources.shared import write_through

WINDOW = 13
ANCHOR = 5

_SHARD_PASSAGES = 30_000
_SLICE = 1_000_000
# Distinct words up to which one character stands for each.
_CHARACTERS = 1_100_000


def _anchored(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows that share an anchor: row, first window (word in the row), windows, anchor hash."""
    n = len(words.hashes) - WINDOW + 1
    if n <= 0:
        return (np.empty(0, np.int64),) * 3 + (np.empty(0, np.uint64),)
    phrases = runs(words.hashes, ANCHOR)
    best, at = phrases[:n].copy(), np.arange(n)
    for i in range(1, WINDOW - ANCHOR + 1):
        lower = phrases[i:i + n] < best
        np.copyto(best, phrases[i:i + n], where=lower)
        np.copyto(at, np.arange(i, i + n), where=lower)
    row = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
    inside = np.flatnonzero(row[:n] == row[WINDOW - 1:])
    if not len(inside):
        return (np.empty(0, np.int64),) * 3 + (np.empty(0, np.uint64),)
    new = np.ones(len(inside), dtype=bool)
    new[1:] = (at[inside[1:]] != at[inside[:-1]]) | (row[inside[1:]] != row[inside[:-1]])
    starts = np.flatnonzero(new)
    first = inside[starts]
    return row[first], first - words.first[row[first]], np.diff([*starts, len(inside)]), best[first]


def _repeated_anchors(docs: DataFrame) -> DataFrame:
    """Where anchors lie that two or more documents hold."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches, "text", _SLICE):
            row, first, windows, anchor = _anchored(hash_words(batch.column("text")))
            yield pa.RecordBatch.from_arrays(
                [pa.array(anchor.view(np.int64)), batch.column("doc_id").take(pa.array(row)),
                 pa.array(first.astype(np.int32)), pa.array(windows.astype(np.int8))],
                ["anchor", "doc_id", "first", "windows"])

    found = docs.mapInArrow(find, "anchor long, doc_id long, first int, windows byte")
    same = Window.partitionBy("anchor")
    return (found.withColumns({"low": F.min("doc_id").over(same), "high": F.max("doc_id").over(same)})
            .where("low < high").select("anchor", "doc_id", "first", "windows"))


def _passages(docs: DataFrame, anchors: DataFrame, shards: int) -> DataFrame:
    """The words around repeated anchors, as 32-bit codes, each passage in its anchor's shard."""
    places = anchors.groupBy(F.col("doc_id").alias("_of")).agg(F.collect_list(F.struct(
        F.expr(f"pmod(xxhash64(anchor), {shards})").cast("int").alias("shard"), "first", "windows")).alias("places"))
    held = docs.join(places, F.col("doc_id") == F.col("_of")).select("doc_id", "text", "places")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches, "text", _SLICE):
            words = hash_words(batch.column("text"))
            codes = (words.hashes >> np.uint64(32)).astype("<u4")
            lists = batch.column("places")
            row = np.repeat(np.arange(batch.num_rows), lists.value_lengths().to_numpy())
            shard, first, windows = lists.flatten().flatten()
            start = words.first[row] + first.to_numpy()
            stop = start + windows.to_numpy() + WINDOW - 1
            cuts = [codes[a:b].tobytes() for a, b in zip(start.tolist(), stop.tolist())]
            yield pa.RecordBatch.from_arrays(
                [shard, batch.column("doc_id").take(pa.array(row)), first, pa.array(cuts, pa.binary())],
                ["shard", "doc_id", "first", "codes"])

    return held.mapInArrow(cut, "shard int, doc_id long, first int, codes binary")


def _as_text(codes: np.ndarray) -> tuple[str, int]:
    """The words as characters, numbered within the shard, and how many characters stand for each word.

    There are about 1.1 million characters.  A shard with more distinct words
    takes two for each, from ranges of their own, so that no match can begin in
    the middle of a word.
    """
    numbers = np.unique(codes, return_inverse=True)[1].ravel().astype("<u4")
    width = 1 if numbers.max(initial=0) < _CHARACTERS else 2
    if width == 2:
        numbers = np.column_stack([numbers >> 16, (numbers & 0xFFFF) + 0x20000]).ravel()
    numbers = numbers + np.uint32(1)
    numbers[numbers >= 0xD800] += 0x800  # surrogates are no characters
    return numbers.astype("<u4").tobytes().decode("utf-32-le"), width


def _locate(shard: pa.Table) -> pa.Table:
    """Compile the shard's repeated windows and stream its passages through them."""
    import ahocorasick

    docs, firsts, parts = (shard.column(name).to_pylist() for name in ("doc_id", "first", "codes"))
    holders: dict[bytes, tuple[int, int]] = {}
    for doc, part in zip(docs, parts):
        low, high = holders.get(part, (doc, doc))
        holders[part] = min(low, doc), max(high, doc)
    text, width = _as_text(np.frombuffer(b"".join(holders), dtype="<u4"))
    stops = np.cumsum([len(part) // 4 * width for part in holders]).tolist()
    passages = dict(zip(holders, [text[a:b] for a, b in zip([0, *stops], stops)]))

    windows: dict[str, tuple[int, int]] = {}
    for part, (low, high) in holders.items():
        passage = passages[part]
        for i in range(0, len(passage) - WINDOW * width + 1, width):
            window = passage[i:i + WINDOW * width]
            known = windows.get(window)
            windows[window] = (min(low, known[0]), max(high, known[1])) if known else (low, high)
    automaton = ahocorasick.Automaton()
    for window, (low, high) in windows.items():
        if low < high:
            automaton.add_word(window, low)
    automaton.make_automaton()
    hits = {part: [(last // width, earliest) for last, earliest in automaton.iter(passage)]
            for part, passage in passages.items()} if len(automaton) else {}

    spans = []
    for doc, first, part in zip(docs, firsts, parts):
        begin = end = None
        for last, earliest in hits.get(part, ()):
            if earliest < doc:
                if begin is not None and last - WINDOW + 1 > end:
                    spans.append((doc, first + begin, first + end))
                    begin = None
                begin = last - WINDOW + 1 if begin is None else begin
                end = last + 1
        if begin is not None:
            spans.append((doc, first + begin, first + end))
    columns = list(zip(*spans)) or [(), (), ()]
    return pa.table([pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int32()), pa.array(columns[2], pa.int32())],
                    ["doc_id", "start", "stop"])


def repeated_spans(docs: DataFrame) -> DataFrame:
    """Words of each document that lie in passages of earlier ones: ``doc_id``, ``start``, ``stop`` (exclusive).

    Spans of a document may overlap.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    anchors = write_through(_repeated_anchors(docs), "anchors")
    shards = max(1, -(-anchors.count() // _SHARD_PASSAGES))
    return (_passages(docs, anchors, shards).groupBy("shard")
            .applyInArrow(_locate, "doc_id long, start int, stop int"))


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed`` and ``text``, the remaining words joined by spaces."""
    spans = repeated_spans(docs).groupBy(F.col("doc_id").alias("_of")).agg(
        F.collect_list(F.struct("start", "stop")).alias("spans"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches, "text"):
            rows = []
            for text, spans in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist()):
                # On bytes, split() parts at exactly the six separators.
                words = (text or "").encode().split()
                keep = np.ones(len(words), dtype=bool)
                for span in spans or ():
                    keep[span["start"]:span["stop"]] = False
                kept = words if keep.all() else list(compress(words, keep.tolist()))
                rows.append((len(words), len(words) - len(kept), b" ".join(kept).decode()))
            n_words, n_removed, texts = zip(*rows)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(texts, pa.string())],
                ["doc_id", "n_words", "n_removed", "text"])

    held = docs.select(F.col("doc_id").cast("long"), "text").join(spans, F.col("doc_id") == F.col("_of"), "left")
    return held.select("doc_id", "text", "spans").mapInArrow(cut, "doc_id long, n_words long, n_removed long, text string")
