"""Each operator applied to the tables of a folder, with production parameters."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm import alignment, lengths, lines, manifest, mixing, neardup, phrases, pieces, quality, sharding, suffixes, toxicity
from ledgerflow.sources.shared import write_through

SHARDS = 24


def _read(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{table}.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """Content of a vocabulary file; the folder defaults to the one TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def quality_ledger(spark: SparkSession, source_dir: str) -> DataFrame:
    """Measure every document, store the rules it fails, and apply the standard policy."""
    ledger = quality.evaluate(_read(spark, source_dir, "documents"))
    return ledger.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~quality.passes(quality.BASE)).alias("base_failed"), quality.passes(quality.STANDARD).alias("kept"),
        "failed", "n_lines")


def token_length_answers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token totals, cut totals and quantiles of the documents for every context limit."""
    encoded = lengths.with_lengths(_read(spark, source_dir, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"))
    return lengths.by_limit(write_through(lengths.histogram(encoded), "token-lengths"))


def document_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Place every document in one of 24 shards with equal numbers of rows."""
    body = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    rows = _read(spark, source_dir, "documents").select(
        "doc_id", (F.octet_length(body) + 8).cast("long").alias("size"), F.crc32(body).alias("text_crc32"),
        F.lit("rows").alias("law"))
    placed = sharding.assign_shards(rows, F.col("doc_id"), SHARDS)
    return placed.select("doc_id", "size", "text_crc32", "law", "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Link documents that share 85% of their three-word shingles and keep one of each group."""
    return neardup.near_duplicates(_read(spark, source_dir, "documents"), neardup.Likeness(shingle_words=3, percent=85))


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Schedule the documents so that sources are as even as two readings of each allow."""
    return (mixing.mix(_read(spark, source_dir, "documents"))
            .select("doc.doc_id", "doc.source", "tokens", "weight", "epoch", "block", "position", "turn"))


def documents_without_repeated_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Remove lines that another document, or an earlier line, already holds in the same or nearly the same words."""
    cleaned = lines.drop_repeated_lines(_read(spark, source_dir, "documents").select("doc_id", "text"))
    return cleaned.select("doc_id", "n_lines_removed", F.length("text").alias("n_chars_kept"), "text")


def documents_without_repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Remove passages of 13 words or more that a document with a smaller id already holds."""
    cleaned = phrases.remove_repeats(_read(spark, source_dir, "documents"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def toxic_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score every document with a chain of classifiers trained on the labelled ones."""
    docs = _read(spark, source_dir, "documents")
    labels = _read(spark, source_dir, "labels").select("doc_id", (1 - F.col("quality")).alias("low_quality"), "toxic")
    return toxicity.classify(docs, toxicity.train(docs, labels, ("low_quality", "toxic")))


def encoded_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Encode every document, decode the result, and report whether the text came back unchanged."""
    docs = _read(spark, source_dir, "documents")
    return pieces.round_trip(docs, tokenizer_file("piece_bpe_32k.model"))


def document_manifest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish a root over all documents, and show that a changed length is noticed.

    Every seventh document or so, by a checksum of its id, is presented with a
    length one too high.  Its leaf then no longer leads to the published root.
    """
    docs = _read(spark, source_dir, "documents")

    def leaf(n_chars: Column) -> Column:
        return manifest.leaf_hash(F.col("doc_id"), F.col("source"), F.col("lang"), n_chars, F.col("text"))

    altered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0
    leaves = docs.select("doc_id", "lang", leaf(F.col("n_chars")).alias("leaf"),
                         F.when(altered & F.col("n_chars").isNotNull(), leaf(F.col("n_chars") + 1)).alias("altered_leaf"))
    proofs = manifest.with_proofs(write_through(leaves, "leaves"), "leaf", "doc_id", "lang")
    shown = F.coalesce("row.altered_leaf", "row.leaf")
    return (proofs.withColumn("folded_root", manifest.folded_root(shown, F.col("path")))
            .select("row.doc_id", "row.leaf", "subroot", "root", manifest.path_hash(F.col("path")).alias("proof_sha256"),
                    "folded_root", (F.col("folded_root") == F.col("root")).alias("verified")))


def documents_without_repeated_strings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Remove strings of 50 bytes or more that a document with a smaller id already holds."""
    cleaned = suffixes.remove_repeats(_read(spark, source_dir, "documents"))
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def aligned_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Align two tokenizers on every document and count how well their tokens correspond."""
    docs = _read(spark, source_dir, "documents")
    aligned = write_through(alignment.align(docs, tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")), "aligned")
    scored = alignment.score_links(aligned, write_through(alignment.pair_counts(aligned), "ranked-pairs"))
    return scored.select("doc_id", F.col("n_left").alias("n_a"), F.col("n_right").alias("n_b"), "n_groups", "n_links", "n_best",
                         "count_sum", "groups_sha256")
