"""Held-out accuracy on made-up texts, gradients, and odd rows."""

from __future__ import annotations

import os
import random
import tracemalloc

import numpy as np

from tidewater.llm import toxicity
from tidewater.sources.tables import load


def test_gradients_match_differences():
    random_ = np.random.default_rng(0)
    network = toxicity.Network(3)
    network.p = {k: v.astype(np.float64) for k, v in network.p.items()}
    x, here, y = random_.normal(size=(6, 4, toxicity._INPUTS)), np.arange(6)[:, None] < np.array([6, 3, 6, 1]), np.array([0, 1, 1, 0.0])

    def loss():
        logits = network.logits(x, here)
        return np.mean(np.logaddexp(0, logits) - y * logits)

    for name, gradient in network.gradients(x, here, y, np.ones(4)).items():
        value = network.p[name]
        first = (0,) * value.ndim
        value[first] += 1e-3
        up = loss()
        value[first] -= 2e-3
        assert abs((up - loss()) / 2e-3 - gradient[first]) < 1e-4, name
        value[first] += 1e-3


def test_held_out_documents_are_told_apart(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    labels = load(spark, folder, "labels")
    scored = toxicity.toxic_documents(spark, folder).where("held_out").join(labels, "doc_id").collect()
    right = sum(r.predicted == r.toxic for r in scored)
    assert right >= 0.9 * len(scored)


def test_odd_rows_and_missing_labels(spark):
    rnd = random.Random(1)
    docs = [(i, " ".join(rnd.choices(["one", "two", "six"], k=200)) + (" blorp" * 3 if i % 3 == 0 else "")) for i in range(90)]
    docs += [(None, "one"), (100, None), (101, ""), (102, "blorp " * 3000), (102, "one two")]
    table = spark.createDataFrame(docs, "doc_id bigint, text string").selectExpr("*", "'z' as score")
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(90)] + [(None, None)], "doc_id bigint, toxic int")
    scored = toxicity.score_toxicity(table, labels).collect()
    assert len(scored) == len(docs) and all(0 <= r.score <= 1 for r in scored)
    assert {r.score for r in scored if r.doc_id in (100, 101)} == {0.0}
    assert {r.predicted for r in toxicity.score_toxicity(table, labels.limit(0)).collect()} == {0}
    assert toxicity.score_toxicity(table.limit(0), labels).collect() == []


def test_scoring_many_windows_takes_little_memory():
    rnd = random.Random(2)
    texts = [" ".join(rnd.choices(["one", "two", "six"], k=1_000)) for _ in range(200)]
    model = toxicity.ToxicityModel(toxicity.WordInputs({"one": 1.0}, {}), toxicity.Network())
    tracemalloc.start()
    try:
        model.scores(texts)
        assert tracemalloc.get_traced_memory()[1] < 50_000_000
    finally:
        tracemalloc.stop()
