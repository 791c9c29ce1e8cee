from __future__ import annotations

import hashlib
import random
import re
import time

from tessera.llm.pii import candidates, find_spans, fit_spans, luhn, redact, strict_spans, train

# All personal data and keys here are made up for the test.
CARD = "4111 1111-1111 1111"
TEXT = f"é a.b%c@mail.example.com, {CARD} or 4111111111111112; 10.0.0.255 10.0.0.256 +1 (555) 010-9999. +12"
KEY = "AKIA" + "Q7" * 8


def test_strict_spans():
    assert luhn("79927398713") and not luhn("79927398710")
    assert [(k, TEXT[a:b]) for k, a, b in strict_spans(TEXT)] == [
        ("email", "a.b%c@mail.example.com"), ("ip", "10.0.0.255"), ("card", CARD), ("phone", "+1 (555) 010-9999")]


def plain_spans(text):
    """The strict patterns as they are stated, with their checks."""
    def digits(span):
        return re.sub("[^0-9]", "", span)
    checks = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda x: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda x: all(int(p) < 256 for p in x.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda x: 12 <= len(digits(x)) <= 19 and luhn(digits(x))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda x: 9 <= len(digits(x)) <= 15)}
    return [(kind, *m.span()) for kind, (pattern, good) in checks.items() for m in re.finditer(pattern, text) if good(m[0])]


def test_strict_spans_equal_their_patterns():
    rng = random.Random(8)
    for alphabet in ("a@.-", "0123.", "01 -", "+(1) .", "a1@._%+- é"):
        for _ in range(3000):
            text = "".join(rng.choices(alphabet, k=rng.randint(0, 40)))
            assert strict_spans(text) == plain_spans(text), text
    assert plain_spans(TEXT) == strict_spans(TEXT)


def test_long_runs_take_no_longer_than_their_length():
    assert [k for k, *_ in strict_spans("0" * 5000 + ".1.1.1")] == ["ip"]
    start = time.perf_counter()
    for text in ("1" * 1_000_000 + ".", "a" * 1_000_000 + " @", "a" * 1_000_000 + "@b", "a@" * 500_000, "1." * 500_000,
                 "+1" + "(" * 1_000_000, "a-" * 500_000, "0-" * 500_000):
        candidates(text)
    assert time.perf_counter() - start < 30


def test_labelers_decide_on_loose_candidates(spark):
    rng = random.Random(2)
    hexes = ["".join(rng.choice("abcdef") + rng.choice("0123456789") for _ in range(16)) for _ in range(60)]
    texts = [f"the password={h} is old" for h in hexes[:20]] + [f"see commit {h[:9]}-Version-{h[9:20]} of it" for h in hexes[20:40]]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate([*texts, f"take {KEY} now", TEXT])], "doc_id bigint, text string")
    got = {r.doc_id: r for r in find_spans(docs, train(docs)).collect()}
    assert all(got[i].spans == "secret:13:45" for i in range(20))
    assert all(got[i].spans == "" for i in range(20, 40))
    assert got[40].spans == "secret:5:25"
    base = ",".join(f"{k}:{a}:{b}" for k, a, b in sorted(strict_spans(TEXT), key=lambda s: s[1]))
    assert got[41].base_sha256 == hashlib.sha256(base.encode()).hexdigest() and got[41].spans == base
    assert (got[41].n_email, got[41].n_ip, got[41].n_card, got[41].n_phone) == (1, 1, 1, 1)


def test_long_keys_are_secrets(spark):
    long = "".join(hashlib.sha512(str(i).encode()).hexdigest() for i in range(3))
    texts = [f"the password={hashlib.md5(str(i).encode()).hexdigest()} is old" for i in range(40)] + [f"the password={long} is old"]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id bigint, text string")
    clean = {r.doc_id: r.text for r in redact(docs, train(docs)).collect()}
    assert clean[40] == clean[0] == "the password=<SECRET> is old"


def test_unreliable_labelers_lose_weight():
    # The third labeler says yes to everything.
    model = fit_spans([("secret", (1, 1, 1), 500), ("secret", (-1, -1, 1), 500), ("secret", (1, 0, 1), 50), ("secret", (-1, 0, 1), 50)])
    assert model.reliability[0, 0, 0] > 0.9 and model.reliability[2, 0, 0] < 0.1
    assert model.accepts("secret", (1, 1, 1)) and not model.accepts("secret", (-1, -1, 1))


def test_odd_rows(spark):
    rows = [(1, None, "x"), (2, "", "x"), (None, TEXT, "x"), (3, "12 " * 100_000, "x"), (3, TEXT, "x"), (3, TEXT, "x")]
    df = spark.createDataFrame(rows, "doc_id bigint, text string, spans string")
    model = train(df)
    got = find_spans(df, model).collect()
    assert len(got) == 6 and sorted(r.n_email for r in got) == [0, 0, 0, 1, 1, 1]
    clean = [r.text for r in redact(df, model).collect()]
    assert clean[:2] == [None, ""] and clean[3] == rows[3][1]
    assert clean[2] == "é <EMAIL>, <CARD> or 4111111111111112; <IP> 10.0.0.256 <PHONE>. +12"
    assert find_spans(df.limit(0), train(df.limit(0))).count() == 0
    assert candidates("plain text") == []
