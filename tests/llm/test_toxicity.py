"""Held-out accuracy on made-up texts, where marked words stand in for insults."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from tallybayes.llm import toxicity


def test_held_out_accuracy(spark, make_docs):
    rng = random.Random(6)
    texts, labels = {}, []
    for i in range(3000):
        words = [f"w{rng.randrange(800)}" for _ in range(rng.choice([10, 60, 300]))]
        toxic = rng.random() < 0.15
        if toxic:
            for _ in range(3):
                words.insert(rng.randrange(len(words)), rng.choice(["zork", "blarg", "fnord"]) + rng.choice(["", "s", "ing"]))
        texts[i] = " ".join(words)
        if i < 2000 and rng.random() < 0.6:
            labels.append((i, int(toxic)))
        texts[i + 10_000] = "zork" if toxic else ""
    docs = make_docs(texts)
    table = spark.createDataFrame(labels, "doc_id long, toxic int")
    model = toxicity.fit(docs.where("doc_id < 2000"), table)
    scores = {r.doc_id: r.score for r in toxicity.score(docs, model).collect()}
    hits = [(scores[i] >= 0.7, texts[i + 10_000] != "") for i in range(2000, 3000)]
    assert sum(a == b for a, b in hits) >= 980 and all(0 <= s <= 1 for s in scores.values())


def test_odd_rows(spark, make_docs):
    docs = make_docs([(1, "a"), (1, "a"), (None, None), (2, "")]).withColumn("toxic", F.lit("x"))
    labels = spark.createDataFrame([(1, None), (None, 1), (1, 1), (1, 1)], "doc_id long, toxic int")
    for known in (labels, labels.limit(0)):
        assert toxicity.score(docs, toxicity.fit(docs, known)).count() == 4
    assert toxicity.score(docs.limit(0), toxicity.fit(docs.limit(0), labels)).count() == 0


def test_training_with_positives_without_features():
    first, toxic = np.array([0, 0, 1, 2]), np.array([True, False, False])
    model = toxicity.train(first, np.array([3, 4]), np.array([1.0, 1.0]), toxic, 0.1)
    assert np.isfinite(model.weights).all() and np.isfinite(model.bias)
