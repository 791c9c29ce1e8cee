from __future__ import annotations

import random
from functools import cache

import numpy as np

from tessera.llm.decontaminate import (
    MARGIN, _statistics, common_length, find_leaks, leaks, prepare, singular_vectors, without_leaks,
)

rng = random.Random(6)
WORDS = ["".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 7))) for _ in range(900)]


def text(n):
    return " ".join(rng.choice(WORDS[:40] if rng.random() < 0.5 else WORDS) for _ in range(n))


def test_common_length_equals_its_definition():
    for _ in range(200):
        a, b = rng.choices("abcd", k=rng.randint(0, 9)), rng.choices("abcd", k=rng.randint(0, 9))

        @cache
        def longest(i, j):
            if i == len(a) or j == len(b):
                return 0
            return 1 + longest(i + 1, j + 1) if a[i] == b[j] else max(longest(i + 1, j), longest(i, j + 1))

        assert common_length(a, b) == longest(0, 0)


def test_finds_copies_and_paraphrases_only(spark):
    items = [text(rng.randint(15, 60)) for _ in range(60)]
    docs, want = [], set()
    for i in range(300):
        body = text(rng.randint(1, 400))
        if i % 10 == 0:
            item = i // 10
            words = items[item].split()
            if i % 20 == 0:  # a tenth of the words is replaced, but for the answer
                for at in rng.sample(range(len(words) - 5), len(words) // 10):
                    words[at] = "other"
            body = f"{body} {' '.join(words).upper()}, {text(50)}"
            want.add((i, item))
        docs.append((i, body, "x"))
    df = spark.createDataFrame(docs, "doc_id bigint, text string, item_id string")
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id bigint, text string")
    assert {(r.doc_id, r.item_id) for r in find_leaks(df, benchmark, block_items=40).collect()} == want
    kept = without_leaks(df, benchmark)
    assert kept.columns == df.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, *_ in docs} - {i for i, _ in want}


def test_odd_rows(spark):
    item = text(20)
    df = spark.createDataFrame([(1, None), (2, ""), (None, item), (3, item), (3, item), (4, text(30_000) + " " + item)],
                               "doc_id bigint, text string")
    benchmark = spark.createDataFrame([(7, item), (7, item), (8, None), (9, "a b"), (None, item)], "item_id bigint, text string")
    assert sorted(r.doc_id or 0 for r in find_leaks(df, benchmark).collect()) == [0, 3, 3, 4]
    assert sorted(r.doc_id for r in without_leaks(df, benchmark).collect()) == [1, 2]
    assert find_leaks(df, benchmark.limit(0)).count() == 0 and without_leaks(df, benchmark.limit(0)).count() == 6
    assert find_leaks(df.limit(0), benchmark).count() == 0


def test_finds_short_copies_wherever_they_start(spark):
    items = [text(8 + i % 5) for i in range(40)]
    known = " ".join(items).split()  # around the copies too, as other words count for nothing
    docs = [(8 * i + at, " ".join([*rng.choices(known, k=40 + at), item, *rng.choices(known, k=30)]))
            for i, item in enumerate(items) for at in range(8)]
    df = spark.createDataFrame(docs, "doc_id bigint, text string")
    found = find_leaks(df, spark.createDataFrame(list(enumerate(items)), "item_id bigint, text string")).collect()
    assert {r.doc_id for r in found if r.item_id == r.doc_id // 8 and r.shared == 1} == {i for i, _ in docs}


def test_very_short_items_are_found_as_phrases(spark):
    items = [(1, "Zebra crossing"), (2, "zebra"), (3, "x y z u v w q"), (4, ". ,"), (5, text(20))]
    df = spark.createDataFrame([(1, "a zebra  CROSSING, here"), (2, "zebra then crossing"), (3, "x y z u v q w"), (4, "x y z u v w q")],
                               "doc_id bigint, text string")
    for some in (items, items[:4]):
        benchmark = spark.createDataFrame(some, "item_id bigint, text string")
        assert {(r.doc_id, r.item_id) for r in find_leaks(df, benchmark).collect()} == {(1, 1), (1, 2), (2, 2), (4, 3)}
        assert [r.doc_id for r in without_leaks(df, benchmark).collect()] == [3]


def test_rare_words_leave_out_no_leak(spark):
    items = [text(rng.randint(8, 20)).split() for _ in range(30)]
    docs = []
    for i in range(150):
        words = list(items[i % 30])
        for at in rng.sample(range(len(words)), int(len(words) * rng.random() / 2)):
            words[at] = rng.choice(WORDS)
        docs.append(text(rng.randint(1, 30)).split() + words + text(rng.randint(1, 30)).split())
    block = prepare(spark.createDataFrame([(" ".join(d),) for d in docs], "text string"), list(enumerate(items)), 16, 1000)
    want = {(n, i) for n, d in enumerate(docs) for i, item in enumerate(items) for at in range(max(1, len(d) - len(item) + 1))
            if common_length(item, d[max(0, at - MARGIN):at + len(item) + MARGIN]) >= 0.8 * len(item)}
    assert len(want) > 50 and leaks(docs, block, cosine=-2, answer=99).keys() == want


def test_latent_space_comes_from_all_texts(spark):
    docs = [text(rng.randint(0, 300)).split() for _ in range(60)]
    items = [(i, text(30).split()) for i in range(12)]
    df = spark.createDataFrame([(" ".join(d),) for d in docs], "text string")
    term = {w: i + 1 for i, w in enumerate(sorted({w for _, ws in items for w in ws}))}
    weights = np.r_[0, np.linspace(0.5, 2, len(term))].astype(np.float32)
    start = np.random.default_rng(1).standard_normal((len(weights), 5)).astype(np.float32)
    idf, product = _statistics(df.repartition(3), term, weights, start, 64)
    rows = np.zeros((0, len(weights)))
    for d in docs:
        for at in range(0, len(d), 64):
            terms = [term.get(w, 0) for w in d[at:at + 64]]
            rows = np.vstack([rows, np.bincount(terms, minlength=len(weights)) * weights / max(np.linalg.norm(weights[terms]), 1e-9)])
    assert np.allclose(product, rows.T @ (rows @ start), atol=1e-3)
    assert np.allclose(idf[1:], [np.log(61 / (sum(w in d for d in docs) + 1)) + 0.1 for w in term])


def test_singular_vectors_of_a_low_rank_matrix():
    numbers = np.random.default_rng(3)
    a = numbers.standard_normal((50, 4)) @ numbers.standard_normal((4, 20))
    start = numbers.standard_normal((20, 6))
    vectors, values = singular_vectors(a.T @ (a @ start), start)
    _, want, right = np.linalg.svd(a)
    assert np.allclose(values[:4], want[:4]) and np.allclose(np.abs((vectors[:, :4] * right[:4].T).sum(axis=0)), 1)
