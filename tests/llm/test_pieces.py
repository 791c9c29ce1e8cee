from __future__ import annotations

import os
import random

import pytest

from tessera.llm.pieces import Pieces, decode_ids, encode_and_check, encode_texts

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
ODD = ["", " ", "a", "  two  spaces\n\n\tx ", "über größe 中文字 🎉🎉 é é", "<s> </s> <0x0A> <unk>", "no" * 700, " " * 900,
       "1234567890" * 60, "\x00\x1f"]


@pytest.fixture(scope="module")
def pieces():
    with open(FILE, "rb") as f:
        return Pieces(f.read())


def test_ids_equal_the_library(pieces):
    rng = random.Random(4)
    parts = ["the", "ing", "tion", " ", "  ", "\n", "é", "中", "🎉", "a", "b", "S", "12", "."]
    mixed = ["".join(rng.choice(parts) for _ in range(rng.randint(1, 200))) for _ in range(200)]
    unbroken = ["".join(rng.choice("etaoinshrdlu") for _ in range(n)) for n in (60, 65, 150, 1000, 5000)]
    for text in [*ODD, *mixed, *unbroken]:
        ids = pieces.encode(text)
        assert ids.tolist() == pieces.processor.encode(text)
        assert pieces.decode(ids) == text


def test_pieces_of_long_words_come_in_runs(pieces):
    rng = random.Random(4)
    text = "".join(rng.choice("etaoinshrdlu") for _ in range(5000))
    runs = list(pieces.segments(text))
    assert len(runs) > 20 and max(sum(map(len, run)) for run in runs) < 400
    assert "".join(p for run in runs for p in run) == text


def test_odd_rows(spark):
    rows = [(i, t, 1) for i, t in enumerate([*ODD, None, "word " * 50_000, ODD[3]])] + [(None, "a", 1)]
    df = spark.createDataFrame(rows, "doc_id bigint, text string, ids int")
    assert all(r.restored and r.n_ids == len(r.ids) for r in encode_and_check(df, FILE).collect())
    back = {r.doc_id: r.text for r in decode_ids(encode_texts(df, FILE), FILE).collect()}
    assert back == {i: t or "" for i, t, _ in rows}
    assert encode_texts(df.limit(0), FILE).count() == 0
