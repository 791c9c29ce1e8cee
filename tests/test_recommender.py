"""Id dictionaries, top-k retrieval, ranking metrics, ALS and the index."""

from __future__ import annotations

import numpy as np
import pytest

from tessera.operators import ids


def test_dense_index_matches_sorting(spark):
    rng = np.random.default_rng(3)
    # Frequency ties broken in binary string order: '10' sorts before '9'.
    values = [str(v) for v in rng.integers(0, 60, 500)] + ["10", "9"]
    df = spark.createDataFrame([(v,) for v in values], "id string").repartition(7)
    got = {r.id: r.idx for r in ids.frequency_dictionary(df, "id").collect()}
    counts = {v: values.count(v) for v in set(values)}
    expected = {v: i for i, v in enumerate(sorted(counts, key=lambda v: (-counts[v], v.encode())))}
    assert got == expected


def _vectors(spark, prefix, mat):
    return spark.createDataFrame([(f"{prefix}{i:03d}", [float(x) for x in row]) for i, row in enumerate(mat)],
                                 "id string, features array<float>")
