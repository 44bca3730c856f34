"""The co-trained classifier's held-out accuracy on made-up good and bad documents."""

from __future__ import annotations

import random

import numpy as np

from blotter.llm.cotraining import co_train, score_documents, train_classifier
from tests.llm.conftest import SCHEMA, prose


def test_held_out_accuracy(spark, odd_docs, no_docs):
    rng, rows, truth = random.Random(8), [], {}
    for i in range(900):
        good = rng.random() < 0.7
        text = prose(rng, 60)
        truth[i] = good
        rows.append((i, text if good else text.upper().replace(" ", "!! "), "en", "clean" if good == (rng.random() < 0.9) else "spam", 300))
    docs = spark.createDataFrame(rows, SCHEMA)
    labels = spark.createDataFrame([(i, int(truth[i])) for i in range(300)] + [(0, None), (None, 1), (1, int(truth[1]))], "doc_id long, quality int")
    classifier = train_classifier(docs, labels)
    scored = score_documents(docs, classifier).collect()
    right = [r.kept == truth[r.doc_id] for r in scored if r.doc_id >= 300]
    assert len(right) == 600 and np.mean(right) > 0.97
    by_page = [(r.page_score > 0.5) == truth[r.doc_id] for r in scored if r.doc_id >= 300]
    assert np.mean(by_page) > 0.8
    odd = score_documents(odd_docs, classifier).collect()
    assert len(odd) == odd_docs.count() and {r.score for r in odd if r.doc_id in (100, 102)} == {0.0}
    assert score_documents(no_docs, train_classifier(no_docs, labels)).count() == 0


def test_views_teach_each_other():
    """A view with few labels of its own gains from the documents the other one is sure of."""
    rng = np.random.default_rng(1)
    truth = rng.random(4000) < 0.5
    text = rng.normal(size=(4000, 40)) * 0.6 + np.where(truth, 1, -1)[:, None] * rng.normal(size=40) * 0.5
    page = rng.normal(size=(4000, 40)) + np.where(truth, 1, -1)[:, None] * rng.normal(size=40) * 0.2
    labels = np.full(4000, np.nan)
    labels[:100] = truth[:100]
    accuracy = lambda model: np.mean((model.score(text[100:], page[100:])[1] > 0.5) == truth[100:])
    assert accuracy(co_train(text, page, labels, rounds=3)) > accuracy(co_train(text, page, labels, rounds=1)) + 0.02
