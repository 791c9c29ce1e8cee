"""Property tests: word counts and sparse products against plain Python and
NumPy on generated inputs."""

from __future__ import annotations

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tessera.operators import matrix as mx
from tessera.operators import text as tx
from tests.test_text import python_words

# Text drawn from letters, ASCII punctuation, non-ASCII punctuation and the
# separators the tokenizer must split on (tab, no-break space, line separator).
ALPHABET = st.sampled_from(list("abcXYZéß") + list("!\"#'(),-.:?@[]_{}~") + list("«»¿") +
                           [" ", "\t", "\n", " ", " ", "　", "\x1c", "\x85"])
TEXTS = st.lists(st.one_of(st.none(), st.text(alphabet=ALPHABET, max_size=40)), min_size=1, max_size=6)
SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(texts=TEXTS)
def test_word_count_matches_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    assert {r.word: r.n for r in tx.word_count(df).collect()} == python_words(texts)


CELLS = st.lists(st.tuples(st.integers(0, 4), st.integers(0, 4), st.integers(-3, 3)), max_size=12)


@SETTINGS
@given(a_cells=CELLS, b_cells=CELLS)
def test_sparse_product_matches_numpy(spark, a_cells, b_cells):
    A, B = np.zeros((5, 5)), np.zeros((5, 5))
    for i, j, v in a_cells:
        A[i, j] += v
    for i, j, v in b_cells:
        B[i, j] += v
    schema = "i long, j long, v double"
    a = spark.createDataFrame([(i, j, float(v)) for i, j, v in a_cells], schema)
    b = spark.createDataFrame([(i, j, float(v)) for i, j, v in b_cells], schema)
    C = A @ B
    got = {(r.i, r.j): r.v for r in mx.matmul(a, b).collect()}
    assert got == {(int(i), int(j)): C[i, j] for i, j in zip(*np.nonzero(C))}
