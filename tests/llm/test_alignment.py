"""Token alignment against a plain walk with the tokenizers' own libraries."""

from __future__ import annotations

from collections import Counter
from hashlib import sha256

import pytest

from ledgerflow.llm import alignment, jobs
from tests.llm.conftest import SCHEMA

# Made-up texts: special tokens as plain text, characters without a piece, the marker that stands for a space.
TEXTS = ["The same words, cut differently: unbelievable tokenisation!", "the same words again", "  \t\n x", "<|endoftext|> <s></s><unk> <0x41>",
         "▁a ▁▁", "漢字kana ½ 𝄞 ก็ नमस्ते", "don't DON'T 'S", " " * 300 + "x", "the same words, cut"]


def _groups(text: str | None, left, right) -> list[tuple[list[int], list[int]]]:
    """Groups of a text, token by token."""
    if not text:
        return []
    a, b = left.encode(f" {text}", add_special_tokens=False).ids, right.encode(text)
    from tokenizers import decoders
    pieces = [right.id_to_piece(i) for i in b]
    b_bytes = [bytes([int(p[3:5], 16)]) if right.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(b, pieces)]
    table = {c: i for i, c in enumerate(_alphabet())}
    a_bytes = [bytes(table[c] for c in left.id_to_token(i)) for i in a]
    if not b"".join(a_bytes) == b"".join(b_bytes) == f" {text}".encode():
        return []
    groups, at_a, at_b, own_a, own_b = [], 0, 0, [], []
    b_left = list(zip(b, b_bytes))
    for i, token in zip(a, a_bytes):
        own_a.append(i)
        at_a += len(token)
        while b_left and at_b < at_a:
            j, piece = b_left.pop(0)
            own_b.append(j)
            at_b += len(piece)
        if at_a == at_b:
            groups.append((own_a, own_b))
            own_a, own_b = [], []
    return groups


def _alphabet() -> list[str]:
    """The character that stands for each byte, found by encoding each byte's place in Latin-1."""
    shown, extra = [], 256
    for byte in range(256):
        if chr(byte).isprintable() and byte not in (0x20, 0xA0, 0xAD):
            shown.append(chr(byte))
        else:
            shown.append(chr(extra))
            extra += 1
    return shown


def _expected(rows: list[tuple]) -> list[tuple]:
    import sentencepiece
    from tokenizers import Tokenizer

    left = Tokenizer.from_str(jobs.tokenizer_file("byte_bpe_50k.json").decode())
    left.encode_special_tokens = True
    right = sentencepiece.SentencePieceProcessor(model_proto=jobs.tokenizer_file("piece_bpe_32k.model"))
    groups = [_groups(r[1], left, right) for r in rows]
    links = [Counter((a, b) for own, other in g for a in own for b in other) for g in groups]
    held = Counter(pair for found in links for pair in found)
    best = {}
    for (a, _), n in held.items():
        best[a] = max(best.get(a, 0), n)
    out = []
    for row, g, found in zip(rows, groups, links):
        text = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in g)
        out.append((row[0], sum(len(a) for a, _ in g), sum(len(b) for _, b in g), len(g), sum(found.values()),
                    sum(n for p, n in found.items() if held[p] == best[p[0]]), sum(n * held[p] for p, n in found.items()),
                    sha256(text.encode()).hexdigest() if g else ""))
    return sorted(out)


def test_the_job_agrees_with_a_plain_walk(spark, tmp_path, odd_rows):
    rows = [r for r in odd_rows if len(r[1] or "") < 2000] + [(100 + i, t, "en", "src", None) for i, t in enumerate(TEXTS)]
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    assert sorted(map(tuple, jobs.aligned_tokens(spark, str(tmp_path)).collect())) == _expected(rows)


@pytest.mark.parametrize("frequent", [0, 12])
def test_rare_pairs_are_looked_up_by_a_join(spark, tmp_path, frequent):
    rows = [(i, t, "en", "src", None) for i, t in enumerate(TEXTS * 2)]
    vocabularies = jobs.tokenizer_file("byte_bpe_50k.json"), jobs.tokenizer_file("piece_bpe_32k.model")
    aligned = alignment.align(spark.createDataFrame(rows, SCHEMA), *vocabularies).persist()
    found = alignment.score_links(aligned, alignment.pair_counts(aligned).persist(), frequent)
    columns = ("doc_id", "n_left", "n_right", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
    assert sorted(tuple(r[c] for c in columns) for r in found.collect()) == _expected(rows)


def test_odd_rows_and_empty_tables(spark, odd_docs, no_docs):
    vocabularies = jobs.tokenizer_file("byte_bpe_50k.json"), jobs.tokenizer_file("piece_bpe_32k.model")
    for docs in (odd_docs, no_docs):
        aligned = alignment.align(docs, *vocabularies).persist()
        result = alignment.score_links(aligned, alignment.pair_counts(aligned).persist()).collect()
        assert len(result) == docs.count()
        assert all((r["n_left"] == 0) == (r["groups_sha256"] == "") for r in result)
