"""Answers read off the histogram against sums over all lengths."""

from __future__ import annotations

from ledgerflow.llm import jobs, lengths


def test_histogram_answers_every_limit(odd_docs, no_docs):
    ranks = jobs.tokenizer_file("byte_bpe_50k.tiktoken")
    encoded = lengths.with_lengths(odd_docs, ranks)
    n = [r.n_tokens for r in encoded.collect()]
    answers = lengths.by_limit(lengths.histogram(encoded)).cache()
    rows = answers.collect()
    assert {r.n_tokens for r in rows} == set(n) and 0 in n and max(n) > 10_000
    for r in rows:
        assert r.n_docs == n.count(r.n_tokens)
        assert r.n_longer == sum(x > r.n_tokens for x in n)
        assert r.total_tokens == sum(n)
        assert r.tokens_cut == sum(min(x, r.n_tokens) for x in n)
        assert abs(r.quantile - sum(x <= r.n_tokens for x in n) / len(n)) < 1e-12
    for limit in (0, 1, 7, 100, 5000, 10 ** 6):
        row = lengths.at_limit(answers, limit).first()
        assert tuple(row) == (sum(n), sum(min(x, limit) for x in n), sum(x > limit for x in n))
    empty = lengths.by_limit(lengths.histogram(lengths.with_lengths(no_docs, ranks)))
    assert empty.count() == 0


def test_long_runs_of_white_space_are_encoded_as_the_tokenizers_library_does():
    from tokenizers import Tokenizer

    library = Tokenizer.from_str(jobs.tokenizer_file("byte_bpe_50k.json").decode())
    encoder = lengths._encoder(jobs.tokenizer_file("byte_bpe_50k.tiktoken"))
    for text in ("a" + " " * 12_000 + "b c", "\n" * 15_000, "x \n" + "\t" * 11_000 + "\n\u3000y", " " * 10_000 + "é" + " " * 20_001):
        assert encoder.encode(text).tolist() == library.encode(text, add_special_tokens=False).ids
    assert len(encoder.encode(" " * 2_000_000 + "x")) > 1000
