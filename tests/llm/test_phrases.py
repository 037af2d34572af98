"""Removed passages against a search through all windows."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa

from ledgerflow.llm import phrases
from tests.llm.conftest import words


def searched(rows: list[tuple]) -> dict:
    split = {i: re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, t in rows}
    first: dict = {}
    for i in sorted(split):
        w = split[i]
        for j in range(len(w) - 12):
            first.setdefault(tuple(w[j:j + 13]), i)
    out = {}
    for i, w in split.items():
        gone = {k for j in range(len(w) - 12) if first[tuple(w[j:j + 13])] < i for k in range(j, j + 13)}
        out[i] = (len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone))
    return out


def removed(df) -> dict:
    return {r.doc_id: (r.n_words, r.n_removed, r.text) for r in phrases.remove_repeats(df).collect()}


def test_removed_words_match_a_full_search(spark, small_dir, odd_docs, odd_rows, no_docs, monkeypatch):
    monkeypatch.setattr(phrases, "_SHARD_PASSAGES", 200)
    dice = random.Random(8)
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()]
    passages = [words(50 + i, dice.randrange(10, 40)) for i in range(30)]  # made-up passages, shared at random
    rows += [(1000 + i, "  \n".join(dice.choice(passages) if dice.random() < 0.4 else words(900 + 9 * i + k, 8)
                                    for k in range(8))) for i in range(150)]
    dice.shuffle(rows)
    assert removed(spark.createDataFrame(rows, "doc_id long, text string")) == searched(rows)
    assert removed(odd_docs) == searched([(r[0], r[1]) for r in odd_rows])
    assert removed(no_docs) == {}


def test_shards_take_more_distinct_words_than_there_are_characters():
    """A made-up shard in which 26 of 1.3 million words repeat."""
    codes = np.arange(1_300_000, dtype="<u4")
    parts = [codes[i:i + 26].tobytes() for i in range(0, len(codes), 26)]
    docs = [*range(len(parts)), len(parts)]
    shard = pa.table({"doc_id": pa.array(docs, pa.int64()), "first": pa.array([0] * len(docs), pa.int32()),
                      "codes": pa.array([*parts, codes[5:18].tobytes() + codes[:13].tobytes()], pa.binary())})
    assert phrases._locate(shard).to_pylist() == [{"doc_id": len(parts), "start": 0, "stop": 26}]
