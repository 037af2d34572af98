"""Toxicity by a chain of linear classifiers.

Categories are predicted one after another.  Each model sees which words a text holds and
the probabilities of the categories before it.  For training, those
probabilities come from models that had not seen the document (out-of-fold),
so that later models learn how far earlier ones can be trusted.

The chain is fitted on at most ``Training.max_rows`` labelled documents, chosen by hash.  It is then
applied to every document, in one pass without a shuffle.  The
decision threshold of a category is the one that separates the out-of-fold
probabilities best.

A null or empty text has no words and gets the base rate.  Labelled rows with
a null label, or without a document, are left out of training.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.arrow import hash_words, in_slices

_BITS = 20


@dataclass(frozen=True)
class Training:
    """Bounds and settings of the fit.

    A model reads at most ``max_words`` words: those found in ``min_documents``
    or more whose presence sets positive documents apart by ``min_errors``
    standard errors.
    """

    max_rows: int = 6000
    folds: int = 4
    min_documents: int = 4
    min_errors: float = 4.0
    max_words: int = 200
    penalty: float = 0.5


@dataclass(frozen=True)
class Model:
    """One category: a weight for each word bucket and each earlier category, and a threshold."""

    category: str
    words: np.ndarray
    earlier: np.ndarray
    bias: float
    threshold: float


def word_buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Row and bucket of each distinct word; case and punctuation are ignored."""
    plain = pc.replace_substring_regex(pc.utf8_lower(pc.fill_null(texts, "")), r"[^\pL\pN\s]+", " ")
    words = hash_words(plain)
    rows = np.repeat(np.arange(len(texts)), np.diff(words.first))
    both = np.unique((rows.astype(np.uint64) << np.uint64(_BITS)) | (words.hashes >> np.uint64(64 - _BITS)))
    return (both >> np.uint64(_BITS)).astype(np.int64), (both & np.uint64((1 << _BITS) - 1)).astype(np.int64)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _telling_words(rows: np.ndarray, columns: np.ndarray, n_columns: int, y: np.ndarray, training: Training) -> np.ndarray:
    """The words whose presence differs most between positive and other documents, in standard errors."""
    positive, total = np.bincount(columns, y[rows], n_columns), np.bincount(columns, minlength=n_columns)
    n, n_positive = len(y), y.sum()
    if not 0 < n_positive < n:
        return np.empty(0, np.int64)
    share = total / n
    error = np.sqrt(share * (1 - share) * (1 / n_positive + 1 / (n - n_positive))) + 1e-9
    z = np.abs(positive / n_positive - (total - positive) / (n - n_positive)) / error
    z[total < training.min_documents] = 0
    best = np.argsort(-z, kind="stable")[:training.max_words]
    return best[z[best] > training.min_errors]


def _fit(x: np.ndarray, y: np.ndarray, penalty: float) -> np.ndarray:
    """Logistic regression with an L2 penalty, by Newton steps; the last coefficient is the bias."""
    x = np.column_stack([x, np.ones(len(x))])
    ridge = np.diag([*[penalty] * (x.shape[1] - 1), 1e-3])
    w = np.zeros(x.shape[1])
    for _ in range(12):
        p = _sigmoid(x @ w)
        w -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, x.T @ (p - y) + ridge @ w)
    return w


def _present(rows: np.ndarray, buckets: np.ndarray, n: int, chosen: np.ndarray) -> np.ndarray:
    """Whether each of ``n`` texts holds each chosen word."""
    place = np.full(1 << _BITS, -1)
    place[chosen] = np.arange(len(chosen))
    held = place[buckets] >= 0
    out = np.zeros((n, len(chosen)))
    out[rows[held], place[buckets[held]]] = 1
    return out


def _best_threshold(p: np.ndarray, y: np.ndarray) -> float:
    """The cut with the highest F1, half-way between the two probabilities it parts."""
    order = np.argsort(-p)
    hits = np.cumsum(y[order])
    f1 = 2 * hits / (np.arange(1, len(y) + 1) + max(y.sum(), 1))
    best = int(np.argmax(f1))
    if not hits[-1]:
        return 1.0
    after = p[order[best + 1]] if best + 1 < len(y) else 0.0
    return float((p[order[best]] + after) / 2)


def fit_chain(texts: pa.Array, labels: np.ndarray, categories: tuple[str, ...], training: Training = Training()) -> list[Model]:
    """Fit one model after another; ``labels`` has a column for each category."""
    rows, buckets = word_buckets(texts)
    n = len(texts)
    fold = np.arange(n) % training.folds
    chained, models = np.empty((n, 0)), []

    def fit(inside: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        own = inside[rows]
        chosen = _telling_words((np.cumsum(inside) - 1)[rows[own]], buckets[own], 1 << _BITS, y[inside], training)
        x = np.column_stack([_present(rows, buckets, n, chosen), chained])
        return chosen, _fit(x[inside], y[inside], training.penalty)

    for category, y in zip(categories, labels.T.astype(float)):
        held_out = np.zeros(n)
        for k in range(min(training.folds, n)):
            chosen, w = fit(fold != k, y)
            x = np.column_stack([_present(rows, buckets, n, chosen), chained])
            held_out[fold == k] = _sigmoid(x @ w[:-1] + w[-1])[fold == k]
        chosen, w = fit(np.ones(n, bool), y)
        words = np.zeros(1 << _BITS, dtype=np.float32)
        words[chosen] = w[:len(chosen)]
        models.append(Model(category, words, w[len(chosen):-1], float(w[-1]), _best_threshold(held_out, y)))
        chained = np.column_stack([chained, held_out])
    return models


def predict(models: list[Model], texts: pa.Array) -> np.ndarray:
    """Probability of each category, by text."""
    rows, buckets = word_buckets(texts)
    found = np.empty((len(texts), 0))
    for model in models:
        scores = np.bincount(rows, model.words[buckets], len(texts)) + found @ model.earlier + model.bias
        found = np.column_stack([found, _sigmoid(scores)])
    return found


def train(docs: DataFrame, labels: DataFrame, categories: tuple[str, ...], training: Training = Training()) -> list[Model]:
    """Fit a chain on a bounded sample of the labelled documents."""
    given = labels.select(F.col("doc_id").alias("_of"), *[F.col(c).cast("int").alias(f"_y{i}") for i, c in enumerate(categories)])
    sample = given.dropna().orderBy(F.xxhash64("_of"), "_of").limit(training.max_rows)
    # The sample's size is bounded, so it can be sent to all tasks and its texts to the driver.
    known = docs.select("doc_id", "text").join(F.broadcast(sample), F.col("doc_id") == F.col("_of"))
    table = known.drop("_of").toArrow().sort_by("doc_id")
    if not len(table):
        return [Model(c, np.zeros(1 << _BITS, np.float32), np.zeros(i), -30.0, 1.0) for i, c in enumerate(categories)]
    y = np.column_stack([table.column(f"_y{i}").to_numpy() for i in range(len(categories))])
    return fit_chain(table.column("text").combine_chunks(), y, categories, training)


def classify(docs: DataFrame, models: list[Model]) -> DataFrame:
    """``doc_id``, the probability ``p_<category>`` of each category, and ``is_<category>`` for the last one."""
    shipped = docs.sparkSession.sparkContext.broadcast(models)
    last = models[-1]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches, "text"):
            p = predict(shipped.value, batch.column("text"))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *[pa.array(column) for column in p.T], pa.array(p[:, -1] >= last.threshold)],
                ["doc_id", *[f"p_{m.category}" for m in models], f"is_{last.category}"])

    columns = ", ".join(f"p_{m.category} double" for m in models)
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, f"doc_id long, {columns}, is_{last.category} boolean")
