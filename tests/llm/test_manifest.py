"""The hash tree against a plain walk over all rows."""

from __future__ import annotations

from hashlib import sha256
from itertools import groupby

import pytest

from ledgerflow.llm import jobs, manifest
from tests.llm.conftest import SCHEMA


def _hash(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def _leaf(*values) -> str:
    return _hash("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def _climb(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """Root of some nodes, and for each of them the siblings on its way up."""
    beside = [[] for _ in nodes]
    at = list(range(len(nodes)))
    while len(nodes) > 1:
        for i, place in enumerate(at):
            other = place ^ 1
            if other < len(nodes):
                beside[i].append(nodes[other])
            at[i] = place // 2
        nodes = [_hash("".join(nodes[i:i + 2])) for i in range(0, len(nodes), 2)]
    return nodes[0], beside


def _expected(rows: list[tuple]) -> dict[int, tuple]:
    rows = sorted(rows, key=lambda r: (r[2] is not None, (r[2] or "").encode(), r[0]))
    parts = []
    for _, part in groupby(rows, key=lambda r: r[2]):
        part = list(part)
        leaves = [_leaf(r[0], r[3], r[2], r[4], r[1]) for r in part]
        parts.append((part, leaves, *_climb(leaves)))
    root, over = _climb([p[2] for p in parts])
    return {r[0]: (leaf, subroot, root, _hash("".join(own + above)))
            for (part, leaves, subroot, beside), above in zip(parts, over)
            for r, leaf, own in zip(part, leaves, beside)}


# Sizes below, at and above one block, and a part with a single row.
@pytest.mark.parametrize("sizes", [{"de": 1}, {"en": 1024, None: 3, "": 2, "é": 1}, {"en": 1025, "fr": 2051, "de": 7}])
def test_documents_lead_to_the_same_root_as_a_plain_walk(spark, tmp_path, sizes):
    rows, doc_id = [], 0
    for lang, size in sizes.items():
        for _ in range(size):
            doc_id += 3
            rows.append((doc_id * 7919 % 1_000_003, None if doc_id % 5 == 0 else f"text é {doc_id}", lang,
                         None if doc_id % 4 == 0 else "web", None if doc_id % 11 == 0 else doc_id))
    spark.createDataFrame(rows, SCHEMA).repartition(5).write.parquet(f"{tmp_path}/documents.parquet")
    found = {r["doc_id"]: r for r in jobs.document_manifest(spark, str(tmp_path)).collect()}
    expected = _expected(rows)
    assert {i: (r["leaf"], r["subroot"], r["root"], r["proof_sha256"]) for i, r in found.items()} == expected

    import zlib
    altered = {r[0] for r in rows if zlib.crc32(str(r[0]).encode()) % 7 == 0 and r[4] is not None}
    assert {i for i, r in found.items() if not r["verified"]} == altered
    assert all((r["folded_root"] == r["root"]) == r["verified"] for r in found.values())


def test_odd_rows_keep_their_columns_and_repeated_rows_are_leaves(spark, odd_docs, no_docs):
    def proofs(docs):
        hashed = docs.withColumn("leaf", manifest.leaf_hash(*map(docs.__getitem__, ("doc_id", "text"))))
        return manifest.with_proofs(hashed, "leaf", "doc_id", "lang")

    result = proofs(odd_docs.withColumn("tree", odd_docs["text"]).withColumn("place", odd_docs["shard"]))
    rows = result.withColumn("folded", manifest.folded_root(result["row.leaf"], result["path"])).collect()
    assert len(rows) == odd_docs.count()
    assert len({r["root"] for r in rows}) == 1 and all(r["folded"] == r["root"] for r in rows)
    assert all(r["row"]["tree"] == r["row"]["text"] and r["row"]["place"] == "mine" for r in rows)
    assert proofs(no_docs).collect() == []
