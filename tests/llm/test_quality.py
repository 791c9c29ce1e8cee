from __future__ import annotations

import random

import numpy as np

from tessera.llm import quality
from tessera.llm.quality import class_prior, features, fit, good_texts, held_out, score_texts, train

rng = random.Random(1)
WORDS = ["".join(rng.choice("abcdefghijklmnop") for _ in range(rng.randint(2, 9))) for _ in range(500)]


def prose():
    return "\n".join(" ".join(rng.choices(WORDS, k=12)).capitalize() + "." for _ in range(6))


def junk():
    words = rng.choices(WORDS, k=60)
    return rng.choice([" | ".join(words), " ".join(w.upper() + "!!" for w in words), " ".join([words[0]] * 60)])


def rows(n):
    return [(i, *((prose(), 1) if rng.random() < 0.8 else (junk(), 0))) for i in range(n)]


def test_learns_without_bad_labels(spark):
    data = rows(900)
    docs = spark.createDataFrame([(i, t, "x") for i, t, _ in data], "doc_id bigint, text string, score string")
    labels = spark.createDataFrame([(i, q) for i, _, q in data if i % 3 == 0], "doc_id bigint, quality int")
    model = train(docs, labels)
    scored = {r.doc_id: r for r in score_texts(docs, model).withColumn("held_out", held_out()).collect()}
    unseen = [(scored[i].predicted, q) for i, _, q in data if scored[i].held_out]
    assert 200 < len(unseen) < 400
    assert sum(p == q for p, q in unseen) / len(unseen) > 0.97


def test_prior_is_estimated():
    good, mixed = np.array([features(prose()) for _ in range(300)]), np.array([features(t) for _, t, _ in rows(600)])
    assert abs(class_prior(good, mixed, np.full(good.shape[1], 0.2)) - 0.8) < 0.08


def test_all_unlabelled_texts_take_part(spark, monkeypatch):
    """And all of those labelled good, however many there are."""
    data = rows(900)
    docs = spark.createDataFrame([(i, t) for i, t, _ in data], "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, q) for i, _, q in data if i % 3 == 0], "doc_id bigint, quality int")
    used = []
    monkeypatch.setattr(quality, "fit_mixture", lambda positive, mixture: used.append((positive, mixture)))
    train(docs, labels)
    kept = {r.doc_id for r in docs.filter(~held_out()).collect()}
    free = np.array([features(t) for i, t, _ in data if i % 3 and i in kept])
    good = np.array([features(t) for i, t, q in data if i % 3 == 0 and q and i in kept])
    (positive, mixture), = used
    assert positive.n.sum() == len(good) > 60 and mixture.n.sum() == len(free)
    np.testing.assert_allclose(positive.cap, quality.cap_of(np.quantile(good, 0.98, axis=0, method="inverted_cdf")), rtol=2e-3)
    assert abs(mixture.prior - class_prior(good, free, positive.cap)) < 0.01
    for cells, x in ((positive, good), (mixture, free)):
        design = quality.Model(positive.cap, np.zeros(0)).design(x)
        np.testing.assert_allclose(cells.n @ cells.design, design.sum(axis=0), atol=1e-3)


def test_quantiles_of_all_rows(spark):
    x = np.random.default_rng(4).exponential(size=(5000, 3)) * [0.01, 1, 5000]
    got = quality.quantiles(spark.createDataFrame([(row.tolist(),) for row in x], "x array<double>"), [0.5, 0.98])
    np.testing.assert_allclose(got, np.quantile(x, [0.5, 0.98], axis=0, method="inverted_cdf"), rtol=2e-3, atol=2e-6)


def test_odd_rows(spark):
    model = fit(np.array([features(prose()) for _ in range(50)]), np.array([features(t) for _, t, _ in rows(100)]))
    df = spark.createDataFrame([(1, None), (2, ""), (None, "a"), (3, "word " * 200_000), (3, "word " * 200_000)],
                               "doc_id bigint, text string")
    got = score_texts(df, model).collect()
    assert len(got) == 5 and all(0 <= r.score <= 1 for r in got)
    assert [r.predicted for r in got if r.doc_id == 3] == [0, 0]
    assert score_texts(df.limit(0), model).count() == 0
    assert good_texts(df, model).columns == df.columns and good_texts(df, model).count() == 3
    untrained = train(df, spark.createDataFrame([], "doc_id bigint, quality int"))
    assert {r.score for r in score_texts(df, untrained).collect()} == {0.5}
