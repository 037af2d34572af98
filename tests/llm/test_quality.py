"""The ledger's measurements against plain Python, and policies and ablations over its bits."""

from __future__ import annotations

import re
from collections import Counter

from ledgerflow.llm import jobs, quality


def measured(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = list(zip(words, words[1:], words[2:]))
    often = Counter(windows)
    repeated = {j for i, w in enumerate(windows) if often[w] > 1 for j in (i, i + 1, i + 2)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(repeated))


MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def test_measurements_match_plain_python(spark, odd_docs, small_dir):
    docs = odd_docs.select("doc_id", "text").union(spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text"))
    for row in quality.evaluate(docs).collect():
        assert tuple(row[m] for m in MEASURES) == measured(row.text), row.doc_id


def test_job_reports_base_failures_and_never_keeps_them(spark, odd_dir):
    for row in jobs.quality_ledger(spark, odd_dir).collect():
        assert row.base_failed == (row.n_words < 50 or 100 * row.n_repeat_words > 50 * row.n_words)
        assert not (row.base_failed and row.kept)


def test_ablation_counts_what_each_rule_alone_rejects(odd_docs):
    ledger = quality.evaluate(odd_docs).cache()
    found = {r.rule: (r.n_failed, r.n_only_this) for r in quality.ablation(ledger, quality.STANDARD).collect()}
    bits = [r.failed for r in ledger.collect()]
    for i, rule in enumerate(quality.RULES):
        assert found[rule.name] == (sum(b >> i & 1 for b in bits), sum(b == 1 << i for b in bits))


def test_passing_documents_keep_all_their_columns(odd_docs, no_docs):
    kept = quality.keep_passing(odd_docs)
    assert kept.columns == odd_docs.columns
    assert {r.doc_id for r in kept.collect()} >= {5, 6, 7, 8, 14}
    assert {r.n_words for r in kept.collect()} == {"mine"}
    assert quality.keep_passing(no_docs).count() == 0
