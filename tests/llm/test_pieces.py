"""Parity with the sentencepiece library and exact round trips."""

from __future__ import annotations

import struct

from ledgerflow.llm import jobs, pieces

TEXTS = ["", " ", "  a  b   ", "\n\n x\t", "é𝄞ß漢字 日本", "▁a ▁▁b", "<s> </s> <unk>", "a" * 3000, "ﬁ Ⅷ ①", " lead", "trail  ", "<0x0A>"]


def test_parity_and_round_trip(spark, odd_docs, no_docs, small_dir):
    model = jobs.tokenizer_file("piece_bpe_32k.model")
    texts = [r.text for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()]
    assert pieces.differences([*TEXTS, *texts], model) == []
    encoded = pieces.encode(odd_docs, model)
    decoded = {r.doc_id: r.text for r in pieces.decode(encoded, model).collect()}
    assert decoded == {r.doc_id: r.text or "" for r in odd_docs.collect()}
    assert all(r.unchanged for r in pieces.round_trip(odd_docs, model).collect())
    assert pieces.encode(no_docs, model).count() == 0


def field(number: int, value: bytes | int | float) -> bytes:
    """A protocol buffer field with a short value."""
    if isinstance(value, bytes):
        return bytes([number << 3 | 2, len(value)]) + value
    if isinstance(value, float):
        return bytes([number << 3 | 5]) + struct.pack("<f", value)
    return (bytes([number << 3]) if number < 16 else bytes([number << 3 & 127 | 128, number >> 4])) + bytes([value])


def test_unigram_models_are_rebuilt_too():
    kinds = {"<unk>": 2, "<s>": 3, "</s>": 3}
    vocabulary = [("<unk>", 0.0), ("<s>", 0.0), ("</s>", 0.0), ("▁", -3.0), ("a", -4.0), ("b", -4.5), ("ab", -5.0), ("▁ab", -5.5), ("ba", -6.0)]
    model = b"".join(field(1, field(1, p.encode()) + field(2, score) + field(3, kinds.get(p, 1))) for p, score in vocabulary)
    model += field(2, field(3, 1)) + field(3, field(1, b"identity") + field(3, 1) + field(4, 0) + field(5, 1))
    assert pieces.differences(["ab", "abab ba", "b  a", "aabba", ""], model) == []
