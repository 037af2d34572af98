"""Byte-wise removal of repeated strings against a plain search."""

from __future__ import annotations

import random
from hashlib import sha256

import pytest

from ledgerflow.llm import jobs, suffixes
from tests.llm.conftest import SCHEMA, words


def _expected(rows: list[tuple]) -> dict[int, tuple]:
    """Every window of every document looked up in the earlier ones."""
    first: dict[bytes, int] = {}
    texts = {r[0]: (r[1] or "").encode() for r in rows}
    for doc in sorted(texts):
        for i in range(len(texts[doc]) - suffixes.WINDOW + 1):
            first.setdefault(texts[doc][i:i + suffixes.WINDOW], doc)
    out = {}
    for doc, text in texts.items():
        gone = bytearray(len(text))
        for i in range(len(text) - suffixes.WINDOW + 1):
            if first[text[i:i + suffixes.WINDOW]] < doc:
                gone[i:i + suffixes.WINDOW] = b"\1" * suffixes.WINDOW
        kept = bytes(b for b, g in zip(text, gone) if not g)
        out[doc] = (len(text), sum(gone), len([s for s in bytes(gone).split(b"\0") if s]), sha256(kept).hexdigest())
    return out


def _mixture(n: int) -> list[tuple]:
    """Made-up documents that share a passage, whole copies, and strings one byte below and at the limit."""
    dice = random.Random(4)
    shared, limit = words(50, 40), words(51, 30)[:50]
    rows = []
    for i in range(n):
        text = words(100 + i, dice.randrange(5, 60))
        if i % 3 == 0:
            text += "\n" + shared + words(300 + i, 3)
        if i % 5 == 0:
            text = text[:30] + limit[:49 + i % 2] + text[30:]
        if i % 7 == 0 and rows:
            text = dice.choice(rows)[1]
        rows.append((i * 10, text, "en", "src", None))
    return rows


def _found(df) -> dict[int, tuple]:
    return {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], sha256(r["kept"]).hexdigest()) for r in df.collect()}


# The small limits spread each anchor over several tasks and cut chunks in the middle of it.
@pytest.mark.parametrize("limits", [{}, {"group": 20, "part_bytes": 3000, "chunk_bytes": 2000}])
def test_repeated_strings_go_byte_by_byte(spark, odd_rows, limits):
    rows = _mixture(150) + [(10_000 + r[0], *r[1:]) for r in odd_rows]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(6)
    assert _found(suffixes.remove_repeats(docs, **limits)) == _expected(rows)


def test_repeated_rows_rows_without_id_and_empty_tables(spark, odd_docs, odd_rows, no_docs):
    result = suffixes.remove_repeats(odd_docs)
    assert result.count() == odd_docs.count() and _found(result) == _expected(odd_rows)
    assert suffixes.remove_repeats(no_docs).collect() == []
    text = words(9, 30)
    nameless = spark.createDataFrame([(None, text, "", "", None), (3, text, "", "", None)], SCHEMA)
    assert {r["doc_id"]: r["n_removed"] for r in suffixes.remove_repeats(nameless).collect()} == {3: 0, None: len(text)}


def test_the_job_returns_the_hash_of_the_remaining_bytes(spark, tmp_path):
    rows = _mixture(40)
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    result = jobs.documents_without_repeated_strings(spark, str(tmp_path)).collect()
    assert {r["doc_id"]: tuple(r)[1:] for r in result} == _expected(rows)
