"""Remove strings of bytes that an earlier document already holds, found by sorting suffixes.

A byte goes if it lies in a string of ``WINDOW`` bytes that also starts in a
document with a smaller ``doc_id``.

1. Sorting every suffix of a corpus would move each byte many times over.  So
   each window is represented by its anchor, the 16 bytes in it with the
   smallest hash.  Equal windows have equal anchors, and neighbouring windows
   mostly share one: such a run of windows is a passage.
2. Passages meet by anchor, as hashes only.  Of equal ones, all but those of the
   first document are repeated from end to end.  What is left to compare are
   different passages around one anchor.
3. These are dealt to tasks by ranges of the suffix that starts at their anchor;
   Spark samples where to split.  A task sorts all suffixes of its passages by
   multikey quicksort, eight bytes at a time, in chunks of bounded size, and
   equal windows end up side by side.
4. An anchor at the edge of a chunk may go on in the next one.  Of its windows,
   each chunk names one holder, and these are compared across chunks.

An anchor that very many documents hold is spread over several tasks in step 2
and cut by range in step 3.  Matches never cross documents.  A null text is an
empty one.  Rows repeated under one ``doc_id`` are treated alike, and rows
without a ``doc_id`` count as one last document.  Other columns of the input
are not returned.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.arrow import in_slices, mixed, packed, text_bytes, unpacked
from ledgerflow.sources.shared import write_through

WINDOW = 50
GRAM = 16

_SLICE = 1_000_000
# Passages compared by hash in one task, bytes of text beside which one task lays its spans, bytes sorted at once.
_GROUP = 1_000_000
_PART_BYTES = 16_000_000
_CHUNK_BYTES = 8_000_000
# Documents read to find anchors that would overfill a task, and how many of them must hold one.
_SAMPLE, _HELD = 20_000, 10

_NO_ID = (1 << 63) - 1
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_PASSAGE = (np.uint32, np.uint64, np.int64, np.int32, np.int32)  # anchor, whole passage, doc_id, first byte, windows
_SPAN = (np.int64, np.int32, np.int32)  # doc_id, first byte, byte after the last
_EDGE = (f"V{WINDOW}", np.int64, np.int32)  # window, doc_id, first byte


def _eights(data: np.ndarray, kind: str = "<u8") -> np.ndarray:
    """The eight bytes from each place on, as one number."""
    padded = np.concatenate([data, np.zeros(GRAM + 8, dtype=np.uint8)])
    return np.ndarray(len(data) + GRAM, dtype=kind, buffer=padded, strides=(1,))


def _gram_hashes(data: np.ndarray) -> np.ndarray:
    eights = _eights(data)
    return mixed(mixed(eights[:len(data)]) * _FACTOR + eights[8:8 + len(data)])


def _passages(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows that share an anchor: row, first byte in it, windows, hashes of anchor and passage."""
    data, offsets = text_bytes(column)
    n = len(data) - WINDOW + 1
    if n <= 0:
        return (np.empty(0, np.int64),) * 3 + (np.empty(0, np.uint64),) * 2
    grams = _gram_hashes(data)
    best, span, wanted = grams, 1, WINDOW - GRAM + 1
    while span < wanted:
        step = min(span, wanted - span)
        best = np.minimum(best[:-step], best[step:])
        span += step
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    inside = np.flatnonzero(row[:n] == row[WINDOW - 1:])
    best, of = best[inside], row[inside]
    new = np.ones(len(inside), dtype=bool)
    new[1:] = (best[1:] != best[:-1]) | (of[1:] != of[:-1])
    starts = np.flatnonzero(new)
    first, windows = inside[starts], np.diff(np.append(starts, len(inside)))
    # Hash of a range of grams: a polynomial over them, from sums up to both ends.
    sums = np.zeros(len(grams) + 1, dtype=np.uint64)
    np.cumsum(grams * np.cumprod(np.full(len(grams), _FACTOR)), out=sums[1:])
    back = np.cumprod(np.full(len(grams), _INVERSE))
    passage = mixed((sums[first + windows + WINDOW - GRAM] - sums[first]) * back[first])
    return of[starts], first - offsets[of[starts]], windows, best[starts], passage


def _crowded(docs: DataFrame, n_docs: int, group: int) -> tuple[np.ndarray, np.ndarray]:
    """Anchors that would overfill a task, in order, and over how many tasks to spread each.

    Without more documents than a task takes there are none.  Above that, they
    show in a sample, whose size bounds the list.
    """
    if n_docs <= group:
        return np.empty(0, np.uint64), np.empty(0, np.uint64)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches, "text", _SLICE):
            row, _, _, anchor, _ = _passages(batch.column("text"))
            held = np.unique(np.column_stack([row.astype(np.uint64), anchor]), axis=0)[:, 1]
            yield pa.RecordBatch.from_arrays([pa.array(held.view(np.int64))], ["anchor"])

    share = min(1.0, _SAMPLE / n_docs)
    counts = docs.select("text").sample(share, seed=1).mapInArrow(find, "anchor long").groupBy("anchor").count()
    table = counts.where(F.col("count") >= _HELD).toArrow()
    anchor = table["anchor"].to_numpy().view(np.uint64)
    tasks = np.ceil(table["count"].to_numpy() / share / group).astype(np.uint64)
    order = np.argsort(anchor)[tasks[np.argsort(anchor)] > 1]
    return anchor[order], tasks[order]


def _met_by_anchor(docs: DataFrame, buckets: int, parts: int, crowded: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """Per part of the documents (``bucket``): spans known to be ``repeated``, and passages still ``open``."""
    known, tasks = crowded

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches, "text", _SLICE):
            row, first, windows, anchor, passage = _passages(batch.column("text"))
            doc = batch.column("doc_id").to_numpy()[row]
            key = anchor & np.uint64(0xFFFFFFFF)
            if len(known):
                at = np.minimum(np.searchsorted(known, anchor), len(known) - 1)
                spread = np.flatnonzero(known[at] == anchor)
                key[spread] += mixed(doc[spread].view(np.uint64)) % tasks[at[spread]]
            yield packed((mixed(key) % np.uint64(buckets)).astype(np.int32), [
                (anchor >> np.uint64(32)).astype(np.uint32), passage, doc, first.astype(np.int32), windows.astype(np.int32)], "passages")

    crowded_tops = np.unique((known >> np.uint64(32)).astype(np.uint32))

    def meet(group: pa.Table) -> pa.Table:
        anchor, passage, doc, first, windows = unpacked(group["passages"], _PASSAGE)
        order = np.lexsort((doc, passage, anchor))
        anchor, passage, doc, first, windows = (c[order] for c in (anchor, passage, doc, first, windows))
        new_anchor = np.append(True, anchor[1:] != anchor[:-1])
        new_passage = new_anchor | np.append(True, passage[1:] != passage[:-1])
        starts, which = np.flatnonzero(new_passage), np.cumsum(new_passage) - 1
        low = doc[starts]  # the first document with each passage
        repeated = doc > low[which]
        anchor_starts = np.flatnonzero(new_anchor[starts])
        several = np.minimum.reduceat(low, anchor_starts) < np.maximum.reduceat(low, anchor_starts)
        several |= np.isin(anchor[starts[anchor_starts]], crowded_tops)
        still_open = ~repeated & several[np.cumsum(new_anchor) - 1]
        out = []
        for chosen, name in ((repeated, "repeated"), (still_open, "open")):
            span = doc[chosen], first[chosen], first[chosen] + windows[chosen] + np.int32(WINDOW - 1)
            out.append(pa.Table.from_batches([packed((span[0] % parts).astype(np.int32), span, name)]))
        return pa.concat_tables(out, promote_options="default")

    return (docs.mapInArrow(deal, "bucket int, passages binary").groupBy("bucket")
            .applyInArrow(meet, "bucket int, repeated binary, open binary"))


def _cut(texts: pa.Table, group: pa.Table) -> pa.Table:
    """The bytes of the open passages, from their anchor on (``suffix``) and before it (``before``)."""
    doc, first, stop = unpacked(group["open"], _SPAN)
    ids = texts["doc_id"].to_numpy()
    by_id = np.argsort(ids, kind="stable")
    data, offsets = text_bytes(texts["text"].combine_chunks())
    out = []
    size = (stop - first).astype(np.int64)
    start = offsets[by_id[np.searchsorted(ids, doc, sorter=by_id)]] + first if len(doc) else np.empty(0, np.int64)
    cuts = np.searchsorted(np.cumsum(size), np.arange(0, size.sum(), _SLICE))
    for a, b in zip(cuts.tolist(), [*cuts[1:].tolist(), len(doc)]):
        if a == b:
            continue
        n, ends = size[a:b], np.cumsum(size[a:b])
        begins = ends - n
        own = data[np.repeat(start[a:b] - begins, n) + np.arange(ends[-1])]
        grams = _gram_hashes(own)
        grams[(ends - np.arange(1, GRAM)[:, None]).ravel()] = np.iinfo(np.uint64).max  # these reach into the next passage
        lowest = np.flatnonzero(grams == np.repeat(np.minimum.reduceat(grams, begins), n))
        anchor = lowest[np.searchsorted(lowest, begins)]
        bounds = np.append(np.column_stack([begins, anchor]).ravel(), ends[-1]).astype(np.int32)
        pieces = pa.Array.from_buffers(pa.binary(), 2 * (b - a), [None, pa.py_buffer(bounds), pa.py_buffer(own)])
        places = np.arange(0, 2 * (b - a), 2)
        out.append(pa.table({"suffix": pieces.take(pa.array(places + 1)), "before": pieces.take(pa.array(places)),
                             "doc_id": doc[a:b], "first": first[a:b]}))
    empty = pa.table({"suffix": pa.array([], pa.binary()), "before": pa.array([], pa.binary()),
                      "doc_id": pa.array([], pa.int64()), "first": pa.array([], pa.int32())})
    return pa.concat_tables(out) if out else empty


def _equal_windows(data: np.ndarray, starts: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Windows that others of their group equal, and the class of each: multikey quicksort with characters of eight bytes.

    Each step sorts by the next character within groups that agree so far, and
    leaves out what has become a group by itself.
    """
    characters = _eights(data, ">u8")
    alive = np.arange(len(starts))
    for at in range(0, WINDOW, 8):
        character = characters[starts[alive] + at].astype(np.uint64)
        if WINDOW - at < 8:
            character >>= np.uint64(8 * (8 - WINDOW + at))
        order = np.lexsort((character, group))
        alive, character, group = alive[order], character[order], group[order]
        new = np.ones(len(alive), dtype=bool)
        new[1:] = (group[1:] != group[:-1]) | (character[1:] != character[:-1])
        group = np.cumsum(new) - 1
        shared = np.bincount(group)[group] > 1 if len(group) else new
        alive, group = alive[shared], group[shared]
    return alive, group


def _sorted_chunk(rows: pa.Table, parts: int) -> Iterator[pa.RecordBatch]:
    """Repeated spans of a chunk, and one holder of each window whose anchor may go on in another chunk."""
    suffixes = rows["suffix"].combine_chunks()
    joined = pc.binary_join_element_wise(rows["before"].combine_chunks(), suffixes, b"")
    offsets = np.frombuffer(joined.buffers()[1], np.int32)[joined.offset:joined.offset + len(joined) + 1].astype(np.int64)
    data = np.frombuffer(joined.buffers()[2], np.uint8)
    lead = pc.binary_slice(suffixes, 0, GRAM).dictionary_encode().indices.to_numpy()
    doc, first = rows["doc_id"].to_numpy(), rows["first"].to_numpy()

    windows = np.diff(offsets) - WINDOW + 1
    row = np.repeat(np.arange(len(doc)), windows)
    within = np.arange(len(row)) - np.repeat(np.cumsum(windows) - windows, windows)
    alive, group = _equal_windows(data, offsets[row] + within, lead[row])
    low = np.full(group.max(initial=-1) + 1, _NO_ID)
    np.minimum.at(low, group, doc[row[alive]])
    gone = np.zeros(len(row) + 1, dtype=bool)
    gone[alive] = doc[row[alive]] > low[group]

    # Neighbouring windows that go make up one span.
    follows = np.append(False, row[1:] == row[:-1])
    begins = np.flatnonzero(gone[:-1] & ~(np.append(False, gone[:-2]) & follows))
    ends = np.flatnonzero(gone[:-1] & ~(gone[1:] & np.append(follows[1:], False)))
    of = row[begins]
    span = doc[of], (first[of] + within[begins]).astype(np.int32), (first[of] + within[ends] + WINDOW).astype(np.int32)
    yield packed((span[0] % parts).astype(np.int32), span, "repeated")

    edge = np.flatnonzero(np.isin(lead[row], lead[[0, -1]]) & ~gone[:-1])
    eights = _eights(data)
    for i in range(0, len(edge), 100_000):
        at = edge[i:i + 100_000]
        starts = offsets[row[at]] + within[at]
        strings = data[starts[:, None] + np.arange(WINDOW)].view(f"V{WINDOW}").ravel()
        key = np.zeros(len(at), dtype=np.uint64)
        for step in (*range(0, WINDOW - 8, 8), WINDOW - 8):
            key = mixed(key * _FACTOR + eights[starts + step])
        yield packed((key % np.uint64(parts)).astype(np.int32), (strings, doc[row[at]], (first[row[at]] + within[at]).astype(np.int32)), "edge")


def _across(group: pa.Table, parts: int) -> pa.Table:
    """Repeated spans among the windows that several chunks may hold."""
    strings, doc, start = unpacked(group["edge"], _EDGE)
    alive, same = _equal_windows(strings.view(np.uint8), np.arange(len(doc)) * WINDOW, np.zeros(len(doc), np.int64))
    low = np.full(same.max(initial=-1) + 1, _NO_ID)
    np.minimum.at(low, same, doc[alive])
    gone = alive[doc[alive] > low[same]]
    return pa.Table.from_batches([packed((doc[gone] % parts).astype(np.int32), (doc[gone], start[gone], start[gone] + np.int32(WINDOW)), "repeated")])


def _chunks(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.Table]:
    """Batches put together until they hold about ``size`` bytes."""
    held, total = [], 0
    for batch in batches:
        held.append(batch)
        total += batch.nbytes
        if total >= size:
            yield pa.Table.from_batches(held)
            held, total = [], 0
    if total:
        yield pa.Table.from_batches(held)


def _sorted_suffixes(passages: DataFrame, parts: int, chunk_bytes: int) -> DataFrame:
    """Repeated spans among passages, per part of the documents."""
    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _chunks(batches, chunk_bytes):
            for found in _sorted_chunk(chunk, parts):
                columns = [found["bucket"], *(found[c] if c in found.schema.names else pa.nulls(len(found), pa.binary()) for c in ("repeated", "edge"))]
                yield pa.RecordBatch.from_arrays(columns, ["bucket", "repeated", "edge"])

    key = ("suffix", "before")
    found = write_through(passages.repartitionByRange(*key).sortWithinPartitions(*key).mapInArrow(
        sort, "bucket int, repeated binary, edge binary"), "suffix-spans")
    across = found.where("edge IS NOT NULL").groupBy("bucket").applyInArrow(
        lambda group: _across(group, parts), "bucket int, repeated binary")
    return found.where("repeated IS NOT NULL").select("bucket", "repeated").union(across)


def _without_spans(texts: pa.Table, group: pa.Table) -> pa.Table:
    """The texts less all their repeated spans."""
    doc, start, stop = unpacked(group["repeated"], _SPAN)
    order = np.argsort(doc, kind="stable")
    doc, start, stop = doc[order], start[order], stop[order]
    out = []
    for batch in in_slices(iter(texts.to_batches()), "text", _SLICE):
        data, offsets = text_bytes(batch.column("text"))
        ids = batch.column("doc_id").to_numpy()
        low, high = np.searchsorted(doc, ids), np.searchsorted(doc, ids, side="right")
        n = high - low
        of = np.repeat(low - np.cumsum(n) + n, n) + np.arange(n.sum())
        base = np.repeat(offsets[:-1], n)
        depth = np.bincount(base + start[of], minlength=len(data) + 1) - np.bincount(base + stop[of], minlength=len(data) + 1)
        gone = np.cumsum(depth)[:-1] > 0
        before = np.append(0, np.cumsum(gone))
        new = gone.copy()
        new[1:] &= ~gone[:-1]
        heads = offsets[:-1][np.diff(offsets) > 0]
        new[heads] = gone[heads]
        spans = np.append(0, np.cumsum(new))
        kept = (offsets - before[offsets]).astype(np.int32)
        out.append(pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(np.diff(offsets)), pa.array(np.diff(before[offsets])), pa.array(np.diff(spans[offsets])),
             pa.Array.from_buffers(pa.binary(), len(ids), [None, pa.py_buffer(kept), pa.py_buffer(data[~gone])])],
            ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"]))
    empty = pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept", pa.binary())])
    return pa.Table.from_batches(out, None if out else empty)


def remove_repeats(docs: DataFrame, group: int = _GROUP, part_bytes: int = _PART_BYTES,
                   chunk_bytes: int = _CHUNK_BYTES) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (runs of removed bytes) and ``kept``, the other bytes.

    ``kept`` is binary, as a cut may fall within a character.  ``group``,
    ``part_bytes`` and ``chunk_bytes`` bound what one task holds; they do not
    change the result.
    """
    docs = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(_NO_ID)).alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    n_docs, size = docs.agg(F.count("*"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    # Odd numbers, so that ids in steps of two or ten spread over all parts.
    parts = size // part_bytes // 2 * 2 + 1
    buckets = size * 2 // (WINDOW - GRAM + 2) // group + 1
    met = write_through(_met_by_anchor(docs, buckets, parts, _crowded(docs, n_docs, group)), "passages")
    texts = docs.withColumn("bucket", F.pmod("doc_id", F.lit(parts)).cast("int")).groupBy("bucket")
    passages = texts.cogroup(met.where("open IS NOT NULL").select("bucket", "open").groupBy("bucket")).applyInArrow(
        lambda left, right: _cut(left, right), "suffix binary, before binary, doc_id long, first int")
    spans = met.where("repeated IS NOT NULL").select("bucket", "repeated").union(_sorted_suffixes(passages, parts, chunk_bytes))
    cleaned = texts.cogroup(spans.groupBy("bucket")).applyInArrow(
        lambda left, right: _without_spans(left, right), "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
    return cleaned.withColumn("doc_id", F.nullif("doc_id", F.lit(_NO_ID)))
