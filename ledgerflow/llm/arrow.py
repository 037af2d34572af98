"""Arrow batches of texts in pieces of bounded size, and fast word hashes."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2_000_000

_FACTOR = np.uint64(0x9E3779B97F4A7C15)
# Masks that keep the first 0 to 8 bytes of a little-endian number.
_FIRST_BYTES = np.array([(1 << (8 * n)) - 1 for n in range(9)], dtype=np.uint64)


def in_slices(batches: Iterator[pa.RecordBatch], text: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that a piece holds about ``size`` bytes of text, or one longer row."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(lengths, dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            base = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, base + size, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def mixed(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that all bits depend on all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass(frozen=True)
class Words:
    """All words of a batch of texts: a hash of each and its place in the bytes of all texts.

    Row *i* has the words from ``first[i]`` up to ``first[i + 1]``, and the
    bytes from ``offsets[i]`` up to ``offsets[i + 1]``.
    """

    hashes: np.ndarray
    start: np.ndarray
    stop: np.ndarray
    first: np.ndarray
    data: np.ndarray
    offsets: np.ndarray


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column, nulls empty, and the offsets of its rows."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    raw = column.buffers()[2]
    data = np.frombuffer(raw, dtype=np.uint8)[offsets[0]:offsets[-1]] if raw else np.empty(0, np.uint8)
    return data, offsets - offsets[0]


def hash_words(column: pa.Array, lower: bool = False) -> Words:
    """Hash every word; with ``lower``, A-Z count as a-z.

    Equal words have equal hashes.  Words are read eight bytes at a time, all
    words of the batch at once, so that no Python code runs per word.
    """
    data, offsets = text_bytes(column)
    if lower:
        data = data + ((data - np.uint8(ord("A"))) < 26).view(np.uint8) * np.uint8(32)
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = (data != 0x20) & ((data - np.uint8(0x09)) >= 5)
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    # A text's end also ends its last word, and the next text's first word begins there.
    inner = np.unique(offsets[1:-1])
    joined = inner[inside[inner] & inside[inner + 1]]
    if len(joined):
        edges = np.sort(np.concatenate([edges, joined, joined]))
    start, stop = edges[::2], edges[1::2]

    padded = np.concatenate([data, np.zeros(8, dtype=np.uint8)])
    eight = np.ndarray(len(data) + 1, dtype="<u8", buffer=padded, strides=(1,))
    left = stop - start
    hashes = left.astype(np.uint64)
    at, which = start, slice(None)
    while len(at):
        piece = eight[at] & _FIRST_BYTES[np.minimum(left, 8)]
        hashes[which] = mixed((hashes[which] ^ piece) * _FACTOR + piece)
        more = np.flatnonzero(left > 8)
        which = more if isinstance(which, slice) else which[more]
        at, left = at[more] + 8, left[more] - 8
    return Words(hashes, start, stop, np.searchsorted(start, offsets), data, offsets)


def runs(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of each run of ``length`` consecutive words, by the place of its first word.

    Runs are taken over the whole batch; callers leave out those that leave a text.
    """
    n = len(hashes) - length + 1
    if n <= 0:
        return np.empty(0, dtype=np.uint64)
    out = hashes[:n].copy()
    for i in range(1, length):
        out *= _FACTOR
        out += hashes[i:i + n]
    return mixed(out)


def packed(bucket: np.ndarray, columns: Sequence[np.ndarray], name: str) -> pa.RecordBatch:
    """One row per bucket with all its values, byte by byte in planes, which compress far better than rows."""
    order = np.argsort(bucket, kind="stable")
    buckets, starts = np.unique(bucket[order], return_index=True)
    columns = [np.ascontiguousarray(c[order]).view(np.uint8).reshape(len(order), c.itemsize) for c in columns]
    ends = np.append(starts[1:], len(order)).tolist()
    cells = [b"".join(c[a:b].T.tobytes() for c in columns) for a, b in zip(starts.tolist(), ends)]
    return pa.RecordBatch.from_arrays([pa.array(buckets, pa.int32()), pa.array(cells, pa.binary())], ["bucket", name])


def unpacked(cells: pa.ChunkedArray, kinds: Sequence[type]) -> list[np.ndarray]:
    """The values that ``packed`` put into some cells, as one array for each kind."""
    sizes = [np.dtype(kind).itemsize for kind in kinds]
    parts: list[list[np.ndarray]] = [[np.empty((0, size), np.uint8)] for size in sizes]
    for cell in cells.to_pylist():
        if cell:
            n, at = len(cell) // sum(sizes), 0
            for part, size in zip(parts, sizes):
                part.append(np.frombuffer(cell, np.uint8, n * size, at).reshape(size, n).T)
                at += n * size
    return [np.ascontiguousarray(np.concatenate(part)).view(kind).ravel() for part, kind in zip(parts, kinds)]
