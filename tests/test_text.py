"""Word counts against a plain Python tokenizer; matrix products
against NumPy and the published examples."""

from __future__ import annotations

import re
import string

import numpy as np
import pytest

from tessera.operators import matrix as mx
from tessera.operators import text as tx
from tessera.plans import text as plans
from tests.conftest import assert_matches_sql, duck_rows

# Python's own notion of the separators the tokenizer splits on.
_SPACES = "".join(chr(c) for c in range(0x110000) if chr(c).isspace() or
                  (0x1C <= c <= 0x1F) or c == 0x85)


def python_words(texts):
    counts = {}
    for t in texts:
        if t is None:
            continue
        for tok in re.split(f"[{re.escape(_SPACES)}]+", t):
            if tok == "":
                continue
            w = tok.strip(string.punctuation).lower()
            counts[w] = counts.get(w, 0) + 1
    return counts


def test_word_count_edges(spark):
    texts = ["-- (it's) «Été» a b", "", None, "Hello, hello!! HELLO end.", "x\ty\n\"quoted\""]
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    got = {r.word: r.n for r in tx.word_count(df).collect()}
    assert got == python_words(texts)
    assert got[""] == 1 and got["it's"] == 1 and got["«été»"] == 1 and got["hello"] == 3


def test_word_count_matches_python_on_documents(spark, small, tmp_path):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    expected = python_words([r.text for r in docs.select("text").collect()])
    got = {r.word: r.n for r in plans.word_count(spark, small, str(tmp_path / "wc")).collect()}
    assert got == expected


def test_movies_per_genre(spark, odd):
    assert_matches_sql(plans.movies_per_genre(spark, odd), odd, plans.MOVIES_PER_GENRE_SQL)


def _cells(spark, triples):
    return spark.createDataFrame(triples, "i long, j long, v double")


def test_dense_product_golden(spark):
    a = _cells(spark, [(i, j, float(5 * i + j)) for i in range(2) for j in range(5)])
    b = _cells(spark, [(i, j, float(3 * i + j)) for i in range(5) for j in range(3)])
    got = {(r.i, r.j): r.v for r in mx.matmul(a, b).collect()}
    assert got == {(0, 0): 90, (0, 1): 100, (0, 2): 110, (1, 0): 240, (1, 1): 275, (1, 2): 310}


def test_sparse_product_golden_and_cancellation(spark):
    a = _cells(spark, [(0, 0, 1.0), (0, 1, 2.0), (1, 0, 3.0)])
    b = _cells(spark, [(0, 1, 2.0), (1, 0, 3.0)])
    assert {(r.i, r.j): r.v for r in mx.matmul(a, b).collect()} == {(0, 0): 6, (0, 1): 2, (1, 1): 6}
    # Repeated coordinates add; (0,0) cancels to zero and is omitted.
    a = _cells(spark, [(0, 0, 1.0), (0, 0, 1.0), (0, 1, 2.0)])
    b = _cells(spark, [(0, 0, 1.0), (1, 0, -1.0)])
    assert mx.matmul(a, b).count() == 0
    assert mx.matmul(a, _cells(spark, [])).count() == 0


def test_full_columns_are_multiplied_in_tiles(spark):
    rng = np.random.default_rng(5)
    left, right = (rng.integers(-3, 4, (150, 90)) * (rng.random((150, 90)) < 0.05) for _ in range(2))
    right = right.T
    left[:, 40], right[40] = 2, 3  # a full column meets a full row
    a, b = (_cells(spark, [(int(i), int(j), float(m[i, j])) for i, j in zip(*np.nonzero(m))]) for m in (left, right))
    expected = {(i, j): v for (i, j), v in np.ndenumerate(left @ right) if v}
    for heavy in (1, 5000, 1 << 40):
        assert {(r.i, r.j): r.v for r in mx.matmul(a, b, heavy, size=32).collect()} == expected


def test_random_sparse_product_against_numpy(spark):
    rng = np.random.default_rng(7)
    A = np.where(rng.random((6, 5)) < 0.4, rng.integers(-3, 4, (6, 5)), 0).astype(float)
    B = np.where(rng.random((5, 4)) < 0.4, rng.integers(-3, 4, (5, 4)), 0).astype(float)
    a = _cells(spark, [(int(i), int(j), float(A[i, j])) for i, j in zip(*np.nonzero(A))])
    b = _cells(spark, [(int(i), int(j), float(B[i, j])) for i, j in zip(*np.nonzero(B))])
    C = A @ B
    got = {(r.i, r.j): r.v for r in mx.matmul(a, b).collect()}
    assert got == {(int(i), int(j)): C[i, j] for i, j in zip(*np.nonzero(C))}


def test_matrix_files_match_sql_and_product(spark, odd):
    assert_matches_sql(plans.read_matrix_files(spark, odd), odd, plans.READ_MATRIX_FILES_SQL)
    got = {(r.i, r.j): r.v for r in plans.matmul(spark, odd).collect()}
    _, rows = duck_rows(odd, plans.MATMUL_SQL)
    expected = {(i, j): v for i, j, v in rows}
    scale = max(abs(v) for v in expected.values())
    assert set(got) ^ set(expected) <= {k for k, v in {**got, **expected}.items() if abs(v) < 1e-9 * scale}
    assert all(abs(got[k] - expected[k]) <= 1e-9 * scale for k in set(got) & set(expected))


def test_unknown_file_and_bad_line_stop_the_job(spark):
    lines = spark.createDataFrame([("matrices/C/x.txt", "0,0,1")], "file_name string, line string")
    with pytest.raises(Exception, match="no known input"):
        mx.label_matrix_lines(lines).collect()
    lines = spark.createDataFrame([("matrices/A/x.txt", "0,zero,1")], "file_name string, line string")
    with pytest.raises(Exception, match="malformed matrix line"):
        mx.label_matrix_lines(lines).collect()
    ok = spark.createDataFrame([("m/A/x", "1,2,-1.5e3"), ("m/B/y", " 3 , 4 , 7 ")], "file_name string, line string")
    assert [tuple(r) for r in mx.label_matrix_lines(ok).orderBy("matrix").collect()] == \
        [("A", 1, 2, -1500.0), ("B", 3, 4, 7.0)]
