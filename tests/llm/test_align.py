from __future__ import annotations

import hashlib
import os
import random
from collections import Counter, defaultdict

import pytest

from tessera.llm import align

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
TEXTS = [None, "", " ", "a", "Hello, world!", "  two  spaces\n\ttab ", "<|endoftext|> and <s> </s> <unk>", "naïve 中文 🙂 é",
         "a sign ▁ that pieces use", "\x00\x01", "antidisestablishmentarianism " * 30, "Hello, world!", "x" * 5000]


def plain_links(texts: list[str | None]) -> list[tuple]:
    """Every pair of tokens compared by their byte ranges."""
    import sentencepiece
    import tokenizers

    first = tokenizers.Tokenizer.from_file(FILES[0])
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=FILES[1])
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    byte_of = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}

    def ranges(pieces):
        at, out = 0, []
        for i, data in pieces:
            out.append((i, at, at + len(data)))
            at += len(data)
        return out

    docs = []
    for text in texts:
        a = [(i, bytes(byte_of[c] for c in first.id_to_token(i)))
             for i in first.encode(" " + (text or ""), add_special_tokens=False).ids]
        b = [(i, bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode())
             for i in second.encode(text or "") for p in [second.id_to_piece(i)]]
        whole = b" " + (text or "").encode()
        fits = text and b"".join(x[1] for x in a) == whole == b"".join(x[1] for x in b)
        docs.append((ranges(a), ranges(b)) if fits else ([], []))
    links = [[(i, j) for i, s, e in a for j, t, f in b if s < f and t < e] for a, b in docs]
    count = Counter(x for some in links for x in some)
    best = defaultdict(int)
    for (_, j), n in count.items():
        best[j] = max(best[j], n)
    out = []
    for (a, b), own in zip(docs, links):
        common = sorted({e for _, _, e in a} & {f for _, _, f in b})
        groups = [",".join(str(i) for i, _, e in a if lo < e <= hi) + "|" + ",".join(str(j) for j, _, f in b if lo < f <= hi)
                  for lo, hi in zip([0, *common], common)]
        digest = hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""
        out.append((len(a), len(b), len(groups), len(own), sum(count[x] == best[x[1]] for x in own),
                    sum(count[x] for x in own), digest))
    return out


@pytest.mark.parametrize("links_per_run", [align.RUN_LINKS, 50])
def test_links_equal_comparing_all_tokens(spark, monkeypatch, links_per_run):
    monkeypatch.setattr(align, "RUN_LINKS", links_per_run)
    rng = random.Random(3)
    words = "the of tokens tokenizer différent über 123 3.14 http://x.y (and) …".split()
    texts = [*TEXTS, *(" ".join(rng.choices(words, k=rng.randint(1, 60))) for _ in range(40))]
    docs = spark.createDataFrame([(f"d{i}", t, i) for i, t in enumerate(texts)], "doc_id string, text string, run int")
    rows = {r[0]: tuple(r[1:]) for r in align.align_tokenizers(docs.repartition(3), *FILES, parts=5).collect()}
    for i, (text, expected) in enumerate(zip(texts, plain_links(texts))):
        assert rows[f"d{i}"] == expected, text


def test_empty_table_and_texts_without_tokens(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert align.align_tokenizers(docs, *FILES).collect() == []
    docs = spark.createDataFrame([(1, None), (1, None)], "doc_id long, text string")
    assert [tuple(r) for r in align.align_tokenizers(docs, *FILES).collect()] == [(1, 0, 0, 0, 0, 0, 0, "")] * 2
