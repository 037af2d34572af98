"""Keep one occurrence of each line across the corpus, near copies included.

1. Each line with a word in it is reduced to a hash of its words (case and
   spacing ignored).  Equal lines are counted as one from here on, whatever
   their length.
2. Lines of ``MIN_CHARACTERS`` or more also get min-hashes of their runs of
   ``RUN`` characters.  Lines that agree in one of ``BANDS`` groups of them meet
   in a bucket, and a sketch tells there which are worth comparing.  A pair
   whose min-hashes hardly agree elsewhere met by chance and is dropped.  Lines
   joined by chains of the other pairs form a family.
3. Within a family, lines with near sketches are confirmed by edit distance.
   Neither step gives all pairs of a group of near copies, only as many as
   hold it together.
4. In each group of lines connected by confirmed pairs, the occurrence that
   comes first (by ``doc_id``, then by line) stays and all others are removed.

Near copies are found with high probability, not with certainty: the more
places an edit is scattered over, the fewer runs survive it.  In lines below
``MIN_CHARACTERS``, such as headings, a few edits make another word, so only
their exact copies go.  Blank lines stay.  A null text has no lines and stays
null.  Repeated rows count as one document.
"""

from __future__ import annotations

from collections.abc import Iterator
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.arrow import Words, hash_words, in_slices, mixed, packed, runs, unpacked
from ledgerflow.llm.groups import in_block_pairs, spanning_links_together
from ledgerflow.operators.components import connected_components
from ledgerflow.sources.shared import write_through

MIN_CHARACTERS = 20
MAX_BITS = 15  # of the 56 in which near sketches may differ
RUN = 5  # characters
BANDS, BAND = 20, 3
MINIMA = BANDS * BAND
MIN_SHARED = 10  # min-hashes in which the lines of a pair must agree
_KEY_BITS = (11, 11, 10)  # of each min-hash in the key of its bucket
_FUNCTIONS = np.random.default_rng(5).integers(0, 1 << 32, (MINIMA, 2), dtype=np.uint32) | np.array([0, 1], dtype=np.uint32)
# Steps of the length per power of e; lengths 80% alike are at most 5 steps apart.
_LENGTH_STEPS, _MAX_STEPS = 20, 5
_FIRST_BYTES = np.array([(1 << (8 * n)) - 1 for n in range(5)], dtype=np.uint64)

# Lines of a bucket, and bytes of a family's lines, that one task compares with each other.
_BUCKET_LINES = 500_000
_FAMILY_BYTES = 4_000_000
# Bytes of lines of small families that one task takes.
_TASK_BYTES = 1_000_000
# Entries of buckets that one task looks through for shared ones.
_BUCKET_ROWS = 1_000_000
# Lines of a bucket of which all pairs are compared by sketch.
_FEW = 16
# Pairs of lines, for each 64 characters of their length, from which on it pays to compare them all at once;
# the longest such lines in blocks of 64; and how many kinds of characters are told apart there.
_TOGETHER, _MOST_BLOCKS, _KINDS = 50, 16, 64
# Characters from which on it pays to look for pieces of a line first.
_LONG = 256

# Lengths of the pieces in which equal parts of two lines are passed over, and characters that must agree after a difference.
_COMMON_STEPS, _MEETING = tuple(1 << n for n in range(9, -1, -1)), 12

# Words of 64 bits in the filter that keeps unlisted documents out of a shuffle: 2 MB, however many documents there are.
_FILTER_WORDS = 1 << 18


def _characters(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of each UTF-8 character as one number, and the place of its first byte."""
    places = np.flatnonzero((data & np.uint8(0xC0)) != 0x80)
    if len(places) == len(data):
        return data.astype(np.uint64), places
    four = np.ndarray(len(data), dtype="<u4", buffer=np.concatenate([data, np.zeros(4, dtype=np.uint8)]), strides=(1,))
    length = np.minimum(np.diff(np.append(places, len(data))), 4)
    return four[places].astype(np.uint64) & _FIRST_BYTES[length], places


def _sketches(words: Words, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each line, a 64-bit sketch, the keys of its ``BANDS`` buckets, and its length in characters.

    The first two come from the smallest values that hash functions take on the line's
    runs of ``RUN`` characters, spaces left out.  Two lines agree in one of
    them as often as they share runs.  The sketch has one bit of each of 56
    such values and, in its last byte, the logarithm of the length.  A key holds
    some bits of each of its ``BAND`` values side by side, so that keys also tell
    in how many values two lines agree.
    """
    sizes = words.stop - words.start
    inside = np.zeros(len(words.data) + 1, dtype=np.int8)
    inside[words.start] = 1
    inside[words.stop] -= 1
    values, places = _characters(words.data[np.cumsum(inside[:-1], dtype=np.int8).view(bool)])
    first = np.searchsorted(places, (np.cumsum(sizes) - sizes)[starts])
    ends = np.append(first[1:], len(values))
    length = ends - first + np.diff(np.append(starts, len(sizes))) - 1
    hashes = np.zeros(len(values), dtype=np.uint32)
    found = runs(mixed(values + np.uint64(1)), RUN)
    hashes[:len(found)] = found >> np.uint64(32)
    # Runs must not reach into the next line; shorter lines count as one run.
    crossing = ends - np.arange(1, RUN)[:, None]
    whole = crossing > first
    crossing = crossing[whole]
    hashes[crossing] = hashes[np.broadcast_to(first, whole.shape)[whole]]
    minima = np.empty((MINIMA, len(starts)), dtype=np.uint32)
    taken = np.empty_like(hashes)
    for i, (flip, factor) in enumerate(_FUNCTIONS):
        np.bitwise_xor(hashes, flip, out=taken)
        np.multiply(taken, factor, out=taken)
        np.minimum.reduceat(taken, first, out=minima[i])
    bits = (mixed(minima[:56].astype(np.uint64)) & np.uint64(1)).astype(np.uint8)
    scale = np.minimum(np.log(length) * _LENGTH_STEPS, 255).astype(np.uint8)
    sketch = np.ascontiguousarray(np.vstack([np.packbits(bits, axis=0), scale]).T).view(np.int64).ravel()
    keys = np.zeros((BANDS, len(starts)), dtype=np.uint64)
    for i, width in enumerate(_KEY_BITS):
        keys = keys << np.uint64(width) | mixed(minima[i::BAND] + np.uint64(1)) >> np.uint64(64 - width)
    return sketch, np.ascontiguousarray(keys.astype(np.uint32).view(np.int32).T), length


def line_signatures(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``line`` (from 0), ``hash``, ``sketch``, ``size`` in bytes and ``bands`` of every line with a word.

    ``bands`` is empty for lines too short to have near copies.
    """
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches, "text", 300_000):
            words = hash_words(batch.column("text"), lower=True)
            n = len(words.hashes)
            row = np.repeat(np.arange(batch.num_rows), np.diff(words.first))
            breaks = np.searchsorted(np.flatnonzero(words.data == 0x0A), words.start)
            new = np.ones(n, dtype=bool)
            new[1:] = (row[1:] != row[:-1]) | (breaks[1:] != breaks[:-1])
            starts = np.flatnonzero(new)
            sizes = np.diff([*starts, n])
            if not n:
                continue
            place = np.arange(n) - np.repeat(starts, sizes)
            ordered = np.add.reduceat(mixed(words.hashes + place.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), starts)
            text_start = np.searchsorted(np.flatnonzero(words.data == 0x0A), words.offsets[:-1])
            line_row = row[starts]
            sketches, bands, length = _sketches(words, starts)
            short = length < MIN_CHARACTERS
            ends = np.append(0, np.cumsum(np.where(short, 0, BANDS))).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(line_row)),
                 pa.array((breaks[starts] - text_start[line_row]).astype(np.int32)),
                 pa.array(ordered.view(np.int64)), pa.array(sketches),
                 pa.array((words.stop[starts + sizes - 1] - words.start[starts]).astype(np.int64)),
                 pa.ListArray.from_arrays(pa.array(ends), pa.array(bands[~short].ravel()))],
                ["doc_id", "line", "hash", "sketch", "size", "bands"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        sign, "doc_id long, line int, hash long, sketch long, size long, bands array<int>")


def _near(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Whether sketches differ in few bits and belong to lines of like length.

    One changed word takes a larger share of a short line's runs, so below 100
    characters more bits may differ.
    """
    one, other = one.view(np.uint64), other.view(np.uint64)
    steps, others = (one >> np.uint64(56)).astype(np.int64), (other >> np.uint64(56)).astype(np.int64)
    allowed = MAX_BITS + np.clip((92 - np.maximum(steps, others)) // 4, 0, 6)
    return (np.bitwise_count((one ^ other) << np.uint64(8)) <= allowed) & (np.abs(steps - others) <= _MAX_STEPS)


def _links_by_sketch(keys: np.ndarray, hashes: np.ndarray, sketches: np.ndarray) -> pa.Table:
    """Links (``a``, ``b``) that connect all lines of a bucket that chains of near sketches connect; keys are in order."""
    starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[:len(keys)])
    sizes = np.diff(np.append(starts, len(keys)))
    few = np.repeat(sizes <= _FEW, sizes)
    a, b = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    small = np.flatnonzero(few)
    for step in range(1, _FEW):  # all pairs of the many small buckets, by their distance in the rows
        one, other = small[:-step], small[step:]
        same = keys[one] == keys[other]
        if not same.any():
            break
        one, other = one[same], other[same]
        near = _near(sketches[one], sketches[other])
        a.append(one[near])
        b.append(other[near])
    large = np.flatnonzero(~few)
    if len(large):
        bounds = np.flatnonzero(np.append(True, keys[large][1:] != keys[large][:-1]))
        links = large[spanning_links_together(bounds, len(large), lambda one, other: _near(sketches[large[one]], sketches[large[other]]))]
        a.append(links[:, 0])
        b.append(links[:, 1])
    ends = np.sort(np.column_stack([hashes[np.concatenate(a)], hashes[np.concatenate(b)]]), axis=1)
    ends = ends[np.lexsort(ends.T)]
    ends = ends[np.append(True, (ends[1:] != ends[:-1]).any(axis=1))[:len(ends)]]
    return pa.table({"a": ends[:, 0], "b": ends[:, 1]})


def _large_buckets(keyed: DataFrame, limit: int) -> DataFrame:
    """Buckets of about ``limit`` lines or more, told from a sample that holds thousands of the lines of each."""
    share = min(1.0, 2000 / limit)
    return (keyed.sample(share, seed=1).groupBy(F.col("band").alias("_band"), F.col("value").alias("_value")).count()
            .where(F.col("count") >= share * limit).select("_band", "_value"))


def _families(distinct: DataFrame, bucket_lines: int = _BUCKET_LINES) -> DataFrame:
    """Links that connect all lines that chains of near sketches connect within the buckets.

    Buckets are looked through many at a time.  One that holds too many lines
    for a task is dealt out in blocks.
    """
    tasks = distinct.count() * BANDS // _BUCKET_ROWS + 1
    keyed = distinct.select(F.posexplode("bands").alias("band", "value"), "hash", "sketch")
    large = write_through(_large_buckets(keyed, bucket_lines), "large-buckets")
    # At most as many as there are tasks' shares of lines.
    apart = np.array([(r["_band"] << 32) | (r["_value"] & 0xFFFFFFFF) for r in large.collect()], dtype=np.uint64)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bands = batch.column("bands")
            sizes = bands.value_lengths().to_numpy()
            row = np.repeat(np.arange(batch.num_rows), sizes)
            band = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            key = bands.flatten().to_numpy().view(np.uint32) | band.astype(np.uint64) << np.uint64(32)
            if len(apart):
                usual = ~np.isin(key, apart)
                key, row = key[usual], row[usual]
            key = mixed(key)
            hashes, sketches = (batch.column(name).to_numpy()[row] for name in ("hash", "sketch"))
            yield packed((key % np.uint64(tasks)).astype(np.int32), ((key >> np.uint64(32)).astype(np.uint32), hashes, sketches), "lines")

    def meet(group: pa.Table) -> pa.Table:
        columns = unpacked(group["lines"], (np.uint32, np.int64, np.int64))
        order = np.argsort(columns[0], kind="stable")
        key, hashes, sketches = (c[order] for c in columns)
        same = key[1:] == key[:-1]
        shared = np.append(same, False) | np.append(False, same)
        return _links_by_sketch(key[shared], hashes[shared], sketches[shared])

    links = (distinct.where(F.size("bands") > 0).select("hash", "sketch", "bands").mapInArrow(deal, "bucket int, lines binary")
             .groupBy("bucket").applyInArrow(meet, "a long, b long"))
    if not len(apart):
        return links
    members = keyed.join(large, (F.col("band") == F.col("_band")) & (F.col("value") == F.col("_value"))).select(
        F.xxhash64("band", "value").alias("family"), F.struct("hash", "sketch").alias("node"), F.lit(1).alias("size"))

    def link(group: pa.Table) -> pa.Table:
        return _links_by_sketch(*(group.column(name).to_numpy() for name in ("family", "hash", "sketch")))

    return links.union(in_block_pairs(members, bucket_lines // 2).select("family", "low", "high", "node.*")
                       .groupBy("family", "low", "high").applyInArrow(link, "a long, b long"))


def surely_within_edits(a: str, b: str, allowed: int) -> bool:
    """A quick test for most near copies: when true, at most ``allowed`` edits turn a into b; when false, more may or may not be needed.

    Passes over what both have in common.  Where they part, it goes on at the
    next characters of a that b holds nearby, and counts all in between as replaced.
    """
    i = j = 0
    while True:
        for step in _COMMON_STEPS:
            part = a[i:i + step]
            while part and part == b[j:j + step]:
                i, j = i + len(part), j + len(part)
                part = a[i:i + step] if step == _COMMON_STEPS[0] else ""
        if max(len(a) - i, len(b) - j) <= allowed:
            return True
        for start in range(i, min(i + allowed + 1, len(a)), 3):
            found = b.find(a[start:start + _MEETING], j, j + allowed + _MEETING)
            if found >= 0:
                break
        else:
            return False
        allowed -= max(start - i, found - j)
        i, j = start, found


def within_edits(a: str, b: str, allowed: int) -> bool:
    """Whether at most ``allowed`` characters must be inserted, deleted or replaced to turn a into b.

    Common ends are left out; the rest is compared a column of the distance
    table at a time, held in the bits of two numbers (Myers, "A fast
    bit-vector algorithm for approximate string matching").
    """
    start = len(commonprefix([a, b]))
    a, b = a[start:][::-1], b[start:][::-1]
    end = len(commonprefix([a, b]))
    a, b = sorted((a[end:], b[end:]), key=len)
    if len(b) - len(a) > allowed or not a:
        return len(b) <= allowed
    places: dict[str, int] = {}
    for i, character in enumerate(a):
        places[character] = places.get(character, 0) | 1 << i
    every, last = (1 << len(a)) - 1, 1 << (len(a) - 1)
    up, down, distance = every, 0, len(a)
    for left, character in zip(range(len(b) - 1, -1, -1), b):
        same = places.get(character, 0)
        flat = (((same & up) + up) ^ up) | same | down
        more, fewer = down | (every & ~(flat | up)), up & flat
        distance += bool(more & last) - bool(fewer & last)
        if distance - left > allowed:
            return False
        more, fewer = (more << 1 | 1) & every, (fewer << 1) & every
        up, down = fewer | (every & ~(same | down | more)), more & (same | down)
    return distance <= allowed


class EditSearch:
    """Compares many pairs of lines at once, as ``within_edits`` does with one.

    All pairs advance by one character at a time.  A column of the distance
    table is held in numbers of 64 bits, each passing on its last difference to
    the next (Hyyrö, "A bit-vector algorithm for computing Levenshtein and
    Damerau edit distances").  Pairs that can no longer come near drop out.
    """

    def __init__(self, lines: list[str]):
        self._lines = lines
        self._length = np.array([len(line) for line in lines], dtype=np.int64)
        self._start = np.cumsum(self._length) - self._length
        text = np.frombuffer("".join(lines).encode("utf-32-le"), dtype=np.uint32)
        characters, numbers, counts = np.unique(text, return_inverse=True, return_counts=True)
        # The rarest characters share a number, so pairs that both hold some are looked at again.
        rank = np.minimum(np.argsort(np.argsort(-counts)), _KINDS - 1).astype(np.uint8)
        self._text = rank[numbers.ravel()]
        row = np.repeat(np.arange(len(lines)), self._length)
        self._rare = np.bincount(row[self._text == _KINDS - 1], minlength=len(lines)) > 0 if len(characters) > _KINDS else np.zeros(len(lines), dtype=bool)
        self._blocks = -(-self._length // 64)
        self._first = np.cumsum(self._blocks) - self._blocks
        at = np.arange(len(text)) - self._start[row]
        self._places = np.zeros((int(self._blocks.sum()), _KINDS), dtype=np.uint64)
        self._counts = np.bincount(row * _KINDS + self._text, minlength=len(lines) * _KINDS).reshape(-1, _KINDS).astype(np.int32)
        np.add.at(self._places, (self._first[row] + at // 64, self._text), np.uint64(1) << (at % 64).astype(np.uint64))

    def near(self, one: np.ndarray, other: np.ndarray, percent: int) -> np.ndarray:
        """Which lines of ``one`` are at least ``percent`` alike to those of ``other``."""
        allowed = np.maximum(self._length[one], self._length[other]) * (100 - percent) // 100
        result = np.array([surely_within_edits(self._lines[a], self._lines[b], n)
                           for a, b, n in zip(one.tolist(), other.tolist(), allowed.tolist())], dtype=bool)
        unsure = np.flatnonzero(~result)
        unsure = unsure[~self._surely_apart(one[unsure], other[unsure], allowed[unsure])]
        result[unsure] = self._compared(one[unsure], other[unsure], allowed[unsure])
        return result

    def _surely_apart(self, one: np.ndarray, other: np.ndarray, allowed: np.ndarray) -> np.ndarray:
        """A quick test for most long lines that are not alike: when true, more than ``allowed`` edits are needed.

        Every second piece of 64 characters is looked for in the other line, no
        further away than ``allowed`` edits can move it and the rest back to where
        the other line ends.  The edits that the
        best places need add up to no more than those between the lines.  Nor do
        the characters that one line has more of than the other.
        """
        more = self._counts[one] - self._counts[other]
        apart = np.maximum(np.maximum(more, 0).sum(axis=1), np.maximum(-more, 0).sum(axis=1)) > allowed
        pieces = np.where(~apart & (self._length[one] >= _LONG), (self._length[one] // 64 + 1) // 2, 0)
        if pieces.sum() < _TOGETHER:
            return apart
        pair = np.repeat(np.arange(len(one)), pieces)
        piece = 2 * (np.arange(len(pair)) - np.repeat(np.cumsum(pieces) - pieces, pieces))
        longer = self._length[other] - self._length[one]
        start = np.maximum(64 * piece - ((allowed - longer) // 2)[pair], 0)
        width = np.minimum(64 * (piece + 1) + ((allowed + longer) // 2)[pair], self._length[other[pair]]) - start
        order = np.argsort(-width, kind="stable")  # so that those still running come first
        pair, width = pair[order], width[order]
        place, start = self._first[one[pair]] + piece[order], self._start[other[pair]] + start[order]
        up, down = np.full(len(pair), ~np.uint64(0)), np.zeros(len(pair), dtype=np.uint64)
        edits = np.full(len(pair), 64, dtype=np.int64)
        fewest, bit, last = edits.copy(), np.uint64(1), np.uint64(63)
        places, place = self._places.ravel(), place * _KINDS
        running = np.searchsorted(-width, -np.arange(max(int(width[0]), 0)), side="left")
        for column, n in enumerate(running.tolist()):
            same, rising, falling = places[place[:n] + self._text[start[:n] + column]], up[:n], down[:n]
            vertical = same | falling
            flat = (((same & rising) + rising) ^ rising) | same
            grows, shrinks = falling | ~(flat | rising), rising & flat
            edits[:n] += (grows >> last).view(np.int64) - (shrinks >> last).view(np.int64)
            np.minimum(fewest[:n], edits[:n], out=fewest[:n])
            grows, shrinks = grows << bit, shrinks << bit
            up[:n], down[:n] = shrinks | ~(vertical | grows), grows & vertical
        return apart | (np.bincount(pair, weights=fewest, minlength=len(one)) > allowed)

    def _compared(self, one: np.ndarray, other: np.ndarray, allowed: np.ndarray) -> np.ndarray:
        result = np.ones(len(one), dtype=bool)
        again = self._rare[one] & self._rare[other]
        for blocks in np.unique(self._blocks[one]).tolist():
            pairs = np.flatnonzero(self._blocks[one] == blocks)
            if len(pairs) < _TOGETHER * blocks or not 0 < blocks <= _MOST_BLOCKS:
                again[pairs] = True
            else:
                result[pairs] = self._within(one[pairs], other[pairs], allowed[pairs], blocks)
        for i in np.flatnonzero(result & again).tolist():
            result[i] = within_edits(self._lines[one[i]], self._lines[other[i]], int(allowed[i]))
        return result

    def _within(self, one: np.ndarray, other: np.ndarray, allowed: np.ndarray, blocks: int) -> np.ndarray:
        result = np.zeros(len(one), dtype=bool)
        rows = np.argsort(-self._length[other], kind="stable")  # so that those still running come first
        one, other, allowed = one[rows], other[rows], allowed[rows]
        length, start, first, distance = self._length[other], self._start[other], self._first[one], self._length[one]
        top = ((distance - 1) % 64).astype(np.uint64)
        up, down = np.full((blocks, len(rows)), ~np.uint64(0)), np.zeros((blocks, len(rows)), dtype=np.uint64)
        bit, column = np.uint64(1), 0
        while True:
            running = int(np.searchsorted(-length, -column, side="left"))
            if running < len(rows) or column % 8 == 0:
                result[rows[running:][distance[running:] <= allowed[running:]]] = True
                open_ = np.flatnonzero(distance[:running] - (length[:running] - column) <= allowed[:running])
                if not len(open_):
                    return result
                rows, length, start, first, top, allowed, distance = (c[open_] for c in (rows, length, start, first, top, allowed, distance))
                up, down = up[:, open_], down[:, open_]
            character = self._text[start + column]
            more, fewer = np.ones(len(rows), dtype=np.uint64), np.zeros(len(rows), dtype=np.uint64)
            for block in range(blocks):
                same, rising, falling = self._places[first + block, character], up[block], down[block]
                vertical = same | falling
                same |= fewer
                flat = (((same & rising) + rising) ^ rising) | same
                grows, shrinks = falling | ~(flat | rising), rising & flat
                last = top if block == blocks - 1 else np.uint64(63)
                next_more, next_fewer = (grows >> last) & bit, (shrinks >> last) & bit
                grows, shrinks = grows << bit | more, shrinks << bit | fewer
                up[block], down[block] = shrinks | ~(vertical | grows), grows & vertical
                more, fewer = next_more, next_fewer
            distance = distance + more.astype(np.int64) - fewer.astype(np.int64)
            column += 1


def _maybe_listed(docs: DataFrame, doc_id: Column, listed: DataFrame, listed_id: str) -> tuple[DataFrame, DataFrame]:
    """Split ``docs`` into those that may be listed and those that certainly are not.

    Texts are by far the widest rows here, so only the first part should go
    through a join on the document.  One bit per hashed id tells them apart.
    The bits have a fixed size and are broadcast; with more ids than bits, more
    unlisted documents end up in the first part, which the join sorts out.
    """
    def place(of: Column) -> Column:
        return F.pmod(F.xxhash64(of.cast("long")), F.lit(64 * _FILTER_WORDS))

    bits = (listed.select(place(F.col(listed_id)).alias("_place"))
            .groupBy(F.shiftright("_place", 6).alias("_word")).agg(F.expr("bit_or(shiftleft(1L, int(_place & 63)))").alias("_bits")))
    placed = (docs.withColumn("_place", place(doc_id))
              .join(F.broadcast(bits.withColumnRenamed("_word", "_of_word")), F.shiftright("_place", 6) == F.col("_of_word"), "left"))
    hit = F.expr("coalesce(shiftrightunsigned(_bits, int(_place & 63)) & 1L, 0L) = 1L")
    return placed.where(hit).select(docs.columns), placed.where(~hit).select(docs.columns)


def _not_by_chance(links: DataFrame, distinct: DataFrame) -> DataFrame:
    """The links between lines that agree in at least ``MIN_SHARED`` min-hashes.

    Among millions of lines, many pairs share one bucket and a near sketch by
    chance.  Left in, they would chain most lines of a language into one family.
    """
    ends = links.select(F.explode(F.array("a", "b")).alias("node"))
    held, _ = _maybe_listed(distinct.select("hash", "bands"), F.col("hash"), ends, "node")
    one, other = (held.select(F.col("hash").alias(f"_{end}"), F.col("bands").alias(f"{end}_bands")) for end in "ab")
    masks = np.array([0xFFE00000, 0x001FFC00, 0x000003FF], dtype=np.uint32).view(np.int32).tolist()
    equal = " + ".join(f"int(((p ^ q) & {mask}) = 0)" for mask in masks)
    shared = F.expr(f"aggregate(zip_with(a_bands, b_bands, (p, q) -> {equal}), 0, (n, m) -> n + m)")
    return (links.join(one, F.col("a") == F.col("_a")).join(other, F.col("b") == F.col("_b"))
            .where(shared >= MIN_SHARED).select("a", "b"))


def _wanted_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The lines that each text is wanted for, in lower case and with single spaces; each text is split once."""
    for batch in in_slices(batches, "text"):
        found = []
        for text, wanted in zip(batch.column("text").to_pylist(), batch.column("wanted").to_pylist()):
            lines = (text or "").lower().split("\n")
            found += [(at["node"], at["sketch"], " ".join(lines[at["line"]].split())) for at in wanted if at["line"] < len(lines)]
        hashes, sketches, texts = zip(*found) if found else ((), (), ())
        yield pa.RecordBatch.from_arrays([pa.array(hashes, pa.int64()), pa.array(sketches, pa.int64()), pa.array(texts, pa.string())],
                                         ["hash", "sketch", "line"])


def _confirmed(docs: DataFrame, families: DataFrame, distinct: DataFrame, percent: int) -> DataFrame:
    """Links between lines of a family that are alike by sketch and by edit distance."""
    members = write_through(families.join(distinct, F.col("node") == F.col("hash"))
                            .select(F.col("component").alias("family"), "node", "size", "sketch", "first"), "line-families")
    places = members.groupBy(F.col("first.doc_id").alias("_of")).agg(
        F.collect_list(F.struct("node", "sketch", "first.line")).alias("wanted"))
    texts, _ = _maybe_listed(docs.select(F.col("doc_id").cast("long"), "text"), F.col("doc_id"), members, "first.doc_id")
    held = texts.join(places, F.col("doc_id") == F.col("_of"))
    lines = held.select("text", "wanted").mapInArrow(_wanted_lines, "hash long, sketch long, line string")
    dealt = in_block_pairs(members.select("family", "node", "size"), _FAMILY_BYTES)

    def confirm(group: pa.Table) -> pa.Table:
        group = group.sort_by("family")
        family, hashes, sketches = (group.column(name).to_numpy() for name in ("family", "hash", "sketch"))
        search = EditSearch(group.column("line").to_pylist())

        def near(one: np.ndarray, other: np.ndarray) -> np.ndarray:
            found = _near(sketches[one], sketches[other])
            found[found] = search.near(one[found], other[found], percent)
            return found

        links = spanning_links_together(np.flatnonzero(np.append(True, family[1:] != family[:-1])), len(family), near)
        return pa.table({"a": hashes[links[:, 0]], "b": hashes[links[:, 1]]})

    # Most families are small, so many share a task.
    tasks = (members.agg(F.sum("size")).first()[0] or 0) // _TASK_BYTES + 1
    return (lines.join(dealt, F.col("hash") == F.col("node"))
            .select(F.pmod(F.xxhash64("family"), F.lit(tasks)).alias("task"), "low", "high", "family", "hash", "sketch", "line")
            .groupBy("task", "low", "high").applyInArrow(confirm, "a long, b long"))


def repeated_lines(docs: DataFrame, percent: int = 80) -> DataFrame:
    """Lines to remove: ``doc_id`` and ``line``.  ``percent`` is the least edit similarity of near copies."""
    signed = write_through(line_signatures(docs), "lines")
    distinct = write_through(signed.groupBy("hash").agg(
        F.min(F.struct("doc_id", "line")).alias("first"), F.first("sketch").alias("sketch"), F.first("bands").alias("bands"),
        F.max("size").alias("size"), F.count("*").alias("n")), "distinct-lines")
    links = write_through(_families(distinct).distinct(), "line-links")
    families = connected_components(_not_by_chance(links, distinct))
    groups = connected_components(_confirmed(docs, families, distinct, percent))
    grouped = distinct.join(groups, F.col("hash") == F.col("node"), "left").withColumn("group", F.coalesce("component", "hash"))
    kept = grouped.where("node IS NOT NULL").groupBy(F.col("group").alias("_group")).agg(F.min("first").alias("stays"))
    repeated = (grouped.where("n > 1 OR node IS NOT NULL").join(kept, F.col("group") == F.col("_group"), "left")
                .select(F.col("hash").alias("_hash"), F.coalesce("stays", "first").alias("stays")))
    return (signed.join(repeated, F.col("hash") == F.col("_hash"))
            .where(F.struct("doc_id", "line") != F.col("stays")).select("doc_id", "line"))


def drop_repeated_lines(docs: DataFrame, percent: int = 80) -> DataFrame:
    """The documents without their repeated lines, and ``n_lines_removed``; all other columns stay."""
    columns = [c for c in docs.columns if c != "n_lines_removed"]
    gone = write_through(repeated_lines(docs, percent).groupBy(F.col("doc_id").alias("_of"))
                         .agg(F.collect_set("line").alias("_lines")), "repeated-lines")
    packed = docs.select(F.struct(*[F.col(f"`{c}`") for c in columns]).alias("_doc"))
    changed, whole = _maybe_listed(packed, F.col("_doc.doc_id"), gone, "_of")
    held = changed.join(gone, F.col("_doc.doc_id") == F.col("_of"), "left")
    text = F.when(F.col("_lines").isNull(), F.col("_doc.text")).otherwise(F.expr(
        "array_join(filter(split(_doc.text, '\\n'), (l, i) -> NOT array_contains(_lines, i)), '\\n')"))
    cleaned = held.select(*[(text if c == "text" else F.col(f"_doc.`{c}`")).alias(c) for c in columns],
                          F.coalesce(F.size("_lines"), F.lit(0)).alias("n_lines_removed"))
    return cleaned.union(whole.select(*[F.col(f"_doc.`{c}`").alias(c) for c in columns], F.lit(0).alias("n_lines_removed")))
