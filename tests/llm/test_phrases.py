from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from tessera.llm import phrases

WORDS = "the of and a United States Kingdom of_the new york über cafe x y".split()


def plain_phrases(rows, least, top):
    """All phrases of all pieces, counted one by one."""
    count, total = {}, Counter()
    for lang, text in rows:
        lang = lang or "und"
        own = count.setdefault(lang, Counter())
        small = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", small):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            own.update(tuple(words[i:i + m]) for m in range(1, 5) for i in range(len(words) - m + 1))
    out = []
    for lang, own in count.items():
        found = {p: a for p, a in own.items() if len(p) > 1 and a >= least}
        inside = {}
        for longer, n in found.items():
            for m in range(2, len(longer)):
                for i in range(len(longer) - m + 1):
                    part = longer[i:i + m]
                    inside[part] = max(inside.get(part, 0), n)
        rows = []
        for p, a in found.items():
            if 100 * inside.get(p, 0) >= 80 * a:
                continue
            score, _, left, right = min((2_000_000 * a // (own[p[:k]] + own[p[k:]]), k, own[p[:k]], own[p[k:]]) for k in range(1, len(p)))
            rows.append((-score, -a, " ".join(p).encode(), left, right))
        out += [(lang, i, p.decode(), -a, left, right, total[lang], -score)
                for i, (score, a, p, left, right) in enumerate(sorted(rows)[:top], 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(11)
    def text():
        return "".join(rng.choices(WORDS, weights=range(len(WORDS), 0, -1))[0] + rng.choice([" ", " ", " ", " \t", ". ", ",", "\n", "-"])
                       for _ in range(rng.choice([1, 3, 30, 200])))
    rows = [(rng.choice(["en", "de", None]), text()) for _ in range(150)]
    return [*rows, ("en", None), ("en", ""), ("fr", " ., "), ("und", "New York new york"), *[("en", "the same phrase again and again")] * 60]


@pytest.mark.parametrize("group_rows", [phrases.GROUP_ROWS, 40])
def test_phrases_equal_counting_all(spark, texts, group_rows):
    docs = spark.createDataFrame([(i, lang, text, 0) for i, (lang, text) in enumerate(texts)], "doc_id long, lang string, text string, n int")
    got = phrases.mine_phrases(docs.repartition(4), least=8, top=25, group_rows=group_rows).collect()
    assert sorted(map(tuple, got)) == plain_phrases(texts, 8, 25)


def test_words_of_one_hash_lead_to_another_hash(spark, texts, monkeypatch):
    good = phrases.hash_words
    monkeypatch.setattr(phrases, "hash_words", lambda words, seed: good(words, seed) % 7 if seed == 0 else good(words, seed))
    docs = spark.createDataFrame(texts, "lang string, text string")
    clashes = phrases.count_words(docs.fillna("und", ["lang"]), 0, 8).filter("hash is not null and word != last_word")
    assert clashes.count() > 0
    assert sorted(map(tuple, phrases.mine_phrases(docs, least=8, top=25).collect())) == plain_phrases(texts, 8, 25)


def test_texts_without_words(spark):
    docs = spark.createDataFrame([("en", None), (None, " .")], "lang string, text string")
    assert phrases.mine_phrases(docs).collect() == []
    assert phrases.mine_phrases(docs.limit(0)).collect() == []
