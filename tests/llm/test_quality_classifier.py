import random

import numpy as np

from tripvault.llm.quality_classifier import FEATURES, descend, fit, held_out_quality, scored


def test_held_out_documents(spark, data_root, documents):
    labels = spark.read.parquet(f"{data_root}/sf0.01/labels.parquet")
    tested = held_out_quality(documents, labels).join(labels, "doc_id").where("held_out and quality is not null").toPandas()
    assert len(tested) > 100
    for quality in (0, 1):
        rows = tested[tested.quality == quality]
        assert (rows.predicted == quality).mean() > 0.9


def test_descent_reaches_the_least_loss():
    """Against a plain subgradient descent of the same objective."""
    r = np.random.default_rng(3)
    ratios = np.append(r.normal(size=12), np.zeros(FEATURES - 12))
    places = [np.sort(r.choice(12, 5, replace=False)).astype(np.int32) for _ in range(60)]
    good = np.array([ratios[p].sum() + r.normal() > 0 for p in places])
    values = np.array([np.append(np.isin(range(12), p) * ratios[:12] / np.linalg.norm(ratios[p]), 1) for p in places])
    signs = np.where(good, 1, -1)
    loss = lambda w: w @ w / 2 + np.maximum(0, 1 - signs * (values @ w)).sum()
    plain, least = np.zeros(13), np.inf
    for step in range(1, 20_000):
        wrong = signs * (values @ plain) < 1
        plain = plain - (plain - (signs[wrong, None] * values[wrong]).sum(axis=0)) / (step + 10)
        least = min(least, loss(plain))
    weights, constant = descend(places, good, ratios)
    assert loss(np.append(weights[:12], constant)) < least * 1.01


def test_odd_rows(spark, prose):
    """Empty, null and very long texts, repeated ids, no labels and one class only."""
    r = random.Random(1)
    docs = [(i, prose(i, 60) if i % 2 else " ".join(r.choice(["##", "!!", "buy"]) for _ in range(60)), "x") for i in range(80)]
    docs += [(100, None, "x"), (101, "", None), (102, prose(1, 50_000), "x"), (102, prose(1, 50_000), "x"), (None, "words", "x")]
    docs = spark.createDataFrame(docs, "doc_id long, text string, score string").select("doc_id", "text")
    labels = [(i, i % 2) for i in range(80)] + [(3, 0), (5, None), (None, 1), (102, None)]
    out = held_out_quality(docs, spark.createDataFrame(labels, "doc_id long, quality int")).collect()
    assert len(out) == 85 and all(0 <= x.score <= 1 and x.predicted == (x.score >= 0.5) for x in out)
    assert all(x.predicted == x.doc_id % 2 for x in out if x.doc_id is not None and x.doc_id < 80)
    none = fit(docs.selectExpr("text", "cast(null as int) quality"))
    assert {x.score for x in scored(docs, none).collect()} == {0.5}
    assert min(x.score for x in scored(docs, fit(docs.selectExpr("text", "1 quality"))).collect()) > 0.5
    assert held_out_quality(docs.limit(0), spark.createDataFrame(labels, "doc_id long, quality int")).collect() == []
