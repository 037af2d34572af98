"""Encode and decode texts with a SentencePiece model on the tokenizers library.

The model file is parsed here (it is a protocol buffer) and rebuilt from its
parts: the normaliser, the marker that stands for a space, the scores of the
pieces (as unigram scores, or as the order of merges in a byte-pair model),
and the byte pieces that spell out unknown characters.  The library then encodes whole batches on several
threads.  ``differences`` compares the result with the sentencepiece library.

A null text counts as an empty one and has no pieces.
"""

from __future__ import annotations

import re
import struct
from array import array
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from hashlib import sha256
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.arrow import in_slices

MARKER = "▁"
UNIGRAM, BYTE_PAIRS = 1, 2
# A word with the spaces before it, once spaces are markers.
_WORD = re.compile(f"{MARKER}+[^{MARKER}]*|[^{MARKER}]+")
_NORMAL, _UNKNOWN, _CONTROL, _USER, _UNUSED, _BYTE = range(1, 7)


@dataclass
class PieceModel:
    """What a SentencePiece model file says; defaults are those of the file format."""

    pieces: list[tuple[str, float, int]] = field(default_factory=list)
    kind: int = UNIGRAM
    byte_fallback: bool = False
    charsmap: bytes = b""
    add_prefix: bool = True
    trim_spaces: bool = True
    escape_spaces: bool = True


def _fields(data: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Number and value of each field of a protocol buffer message."""
    at = 0

    def number() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = data[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(data):
        tag = number()
        kind = tag & 7
        if kind == 0:
            yield tag >> 3, number()
        else:
            size = {1: 8, 5: 4}.get(kind) or number()
            yield tag >> 3, data[at:at + size]
            at += size


def parse_model(data: bytes) -> PieceModel:
    model = PieceModel()
    for part, value in _fields(data):
        if part == 1:
            piece = dict(_fields(value))
            score = struct.unpack("<f", piece[2])[0] if 2 in piece else 0.0
            model.pieces.append((piece.get(1, b"").decode(), score, piece.get(3, _NORMAL)))
        elif part == 2:
            trainer = dict(_fields(value))
            model.kind, model.byte_fallback = trainer.get(3, UNIGRAM), bool(trainer.get(35, 0))
        elif part == 3:
            rules = dict(_fields(value))
            model.charsmap = rules.get(2, b"")
            model.add_prefix, model.trim_spaces, model.escape_spaces = (bool(rules.get(i, 1)) for i in (3, 4, 5))
    return model


def _merges(model: PieceModel) -> list[tuple[str, str]]:
    """Pairs of pieces that make up a piece; pieces of higher score are merged first."""
    rank = {piece: i for i, (piece, _, _) in enumerate(model.pieces)}
    found = []
    for piece, score, kind in model.pieces:
        if kind == _NORMAL:
            found += [(-score, rank[piece], rank[piece[:i]], piece[:i], piece[i:])
                      for i in range(1, len(piece)) if piece[:i] in rank and piece[i:] in rank]
    return [(left, right) for *_, left, right in sorted(found)]


def build_tokenizer(data: bytes):
    """A ``tokenizers.Tokenizer`` that encodes and decodes as the model file asks."""
    from tokenizers import Regex, Tokenizer, decoders, models, normalizers

    model = parse_model(data)
    unknown = next(i for i, (_, _, kind) in enumerate(model.pieces) if kind == _UNKNOWN)
    if model.kind == UNIGRAM:
        core = models.Unigram([(piece, score) for piece, score, _ in model.pieces], unknown, model.byte_fallback)
    elif model.kind == BYTE_PAIRS:
        core = models.BPE({piece: i for i, (piece, _, _) in enumerate(model.pieces)}, _merges(model),
                          unk_token=model.pieces[unknown][0], fuse_unk=True, byte_fallback=model.byte_fallback)
    else:
        raise ValueError(f"neither a unigram nor a byte-pair model: kind {model.kind}")
    tokenizer = Tokenizer(core)
    steps = [normalizers.Precompiled(model.charsmap)] if model.charsmap else []
    if model.trim_spaces:
        steps += [normalizers.Strip(), normalizers.Replace(Regex(" {2,}"), " ")]
    if model.add_prefix:
        steps.append(normalizers.Prepend(MARKER))
    steps.append(normalizers.Replace(" ", MARKER))
    tokenizer.normalizer = normalizers.Sequence(steps)
    tokenizer.decoder = decoders.Sequence([
        decoders.Replace(MARKER, " "), decoders.ByteFallback(), decoders.Fuse(),
        *([decoders.Strip(" ", 1, 0)] if model.add_prefix else [])])
    return tokenizer


class Codec:
    """Encodes and decodes batches with the rebuilt tokenizer.

    If no piece reaches over the start of a word, the words of a batch can be
    encoded one by one: each distinct word goes to the library once and is
    remembered, up to ``REMEMBERED`` words.
    """

    REMEMBERED = 400_000

    def __init__(self, data: bytes):
        model = parse_model(data)
        self._whole = build_tokenizer(data)
        self._by_word = not any(MARKER in piece.lstrip(MARKER) for piece, _, _ in model.pieces)
        self._simple = not (model.charsmap or model.trim_spaces)
        self._prefix = MARKER if model.add_prefix else ""
        self._words = build_tokenizer(data)
        self._words.normalizer = None
        self._known: dict[str, bytes] = {}  # ids as 32-bit numbers
        self.spelled = [bytes([int(piece[3:5], 16)]) if kind == _BYTE else piece.replace(MARKER, " ").encode()
                         for piece, _, kind in model.pieces]

    def _normalised(self, text: str) -> str:
        if self._simple:
            return (self._prefix + text).replace(" ", MARKER) if text else ""
        return self._whole.normalizer.normalize_str(text)

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        if not self._by_word:
            encoded = self._whole.encode_batch_fast([t or "" for t in texts], add_special_tokens=False)
            return [np.array(e.ids, dtype=np.int32) for e in encoded]
        split = [_WORD.findall(self._normalised(t or "")) for t in texts]
        if len(self._known) > self.REMEMBERED:
            self._known.clear()
        new = list(set(chain.from_iterable(split)).difference(self._known))
        encoded = self._words.encode_batch_fast(new, add_special_tokens=False)
        self._known.update(zip(new, [array("i", e.ids).tobytes() for e in encoded]))
        return [np.frombuffer(b"".join(map(self._known.__getitem__, words)), dtype=np.int32) for words in split]

    def decode(self, ids: list[np.ndarray]) -> list[str]:
        spelled = [b"".join(map(self.spelled.__getitem__, i.tolist())) for i in ids]
        out = []
        for i, data in zip(ids, spelled):
            try:
                text = data.decode()
                out.append(text[1:] if self._prefix and text.startswith(" ") else text)
            except UnicodeDecodeError:  # a character cut short; the library says how to show it
                out.append(self._whole.decode(i.tolist(), skip_special_tokens=False))
        return out


@lru_cache(maxsize=1)
def codec(data: bytes) -> Codec:
    return Codec(data)


def encode(docs: DataFrame, model: bytes) -> DataFrame:
    """``doc_id``, ``token_ids`` and ``n_tokens`` of every document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches, "text", 1_000_000):
            ids = codec(model).encode(batch.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(ids, pa.list_(pa.int32())), pa.array(map(len, ids), pa.int32())],
                ["doc_id", "token_ids", "n_tokens"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, token_ids array<int>, n_tokens int")


def decode(encoded: DataFrame, model: bytes) -> DataFrame:
    """``doc_id`` and the ``text`` that the pieces spell."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, 256):
                batch = whole.slice(start, 256)
                ids = [np.array(i or [], dtype=np.int32) for i in batch.column("token_ids").to_pylist()]
                texts = codec(model).decode(ids)
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.string())], ["doc_id", "text"])

    return encoded.select("doc_id", "token_ids").mapInArrow(run, "doc_id long, text string")


def round_trip(docs: DataFrame, model: bytes) -> DataFrame:
    """Encode and decode every document: ``doc_id``, ``n_tokens``, ``ids_sha256`` (ids as
    little-endian 32-bit numbers) and ``unchanged``, whether decoding gives the text back."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches, "text", 1_000_000):
            texts = batch.column("text").to_pylist()
            ids = codec(model).encode(texts)
            digests = [sha256(i).hexdigest() for i in ids]
            same = [a == (b or "") for a, b in zip(codec(model).decode(ids), texts)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(map(len, ids), pa.int32()), pa.array(digests), pa.array(same)],
                ["doc_id", "n_tokens", "ids_sha256", "unchanged"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, n_tokens int, ids_sha256 string, unchanged boolean")


def differences(texts: list[str], model: bytes) -> list[str]:
    """The texts that this tokenizer and the sentencepiece library encode or decode differently."""
    import sentencepiece

    own = sentencepiece.SentencePieceProcessor(model_proto=model)
    ids = codec(model).encode(texts)
    decoded = codec(model).decode(ids)
    return [t for t, a, back, b in zip(texts, ids, decoded, own.encode(texts)) if a.tolist() != b or back != own.decode(b)]
