"""Held-out accuracy of the classifier chain."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa

from ledgerflow.llm import toxicity


def test_held_out_accuracy(spark):
    folder = f"{os.environ['TEST_DATA_DIR']}/sf0.1"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet").selectExpr("doc_id", "1 - quality AS low_quality", "toxic")
    models = toxicity.train(docs, labels.where("doc_id % 2 = 0"), ("low_quality", "toxic"))
    rows = toxicity.classify(docs, models).join(labels.where("doc_id % 2 = 1"), "doc_id").collect()
    caught = np.array([r.is_toxic for r in rows])
    truth = np.array([r.toxic == 1 for r in rows])
    assert (caught & truth).sum() / caught.sum() > 0.9
    assert (caught & truth).sum() / truth.sum() > 0.75


def test_odd_rows_and_missing_labels(spark, odd_docs, no_docs):
    labels = spark.createDataFrame([(5, 1), (6, 0), (7, None), (99, 1), (0, 0)], "doc_id long, toxic int")
    for docs in (odd_docs, no_docs):
        scored = toxicity.classify(docs, toxicity.train(docs, labels, ("toxic",))).collect()
        assert len(scored) == docs.count() and all(0 <= r.p_toxic <= 1 for r in scored)


def test_later_models_see_earlier_categories():
    texts = pa.array([f"w{i % 7} {'bad' if i % 2 else 'fine'} w{i % 5}" for i in range(200)])
    y = np.array([[i % 2, i % 2] for i in range(200)])
    first, second = toxicity.fit_chain(texts, y, ("a", "b"))
    assert len(first.earlier) == 0 and second.earlier[0] > 0
