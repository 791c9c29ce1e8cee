"""Taste vectors for users who came after the model was trained.

With the item factors fixed, a user's vector is the solution of a small least
squares problem with non-negative unknowns.  It needs only the items the user
played, as the part of all other items is one matrix for everybody.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.vectors import stack

USER_BLOCK = 2048  # users whose systems are solved together
SOLVED = 1e-9  # how far a solution may miss the conditions of a minimum, relative to the right side


def gram_matrix(items: DataFrame) -> np.ndarray:
    """The sum of outer products of ``items.features``, summed in the tasks; the driver gets one number per cell."""
    def outer(batches):
        for batch in batches:
            y = stack(batch["features"])
            i, j = np.indices((y.shape[1], y.shape[1]))
            yield pd.DataFrame({"i": i.ravel(), "j": j.ravel(), "v": (y.T @ y).ravel()})

    cells = items.select("features").mapInPandas(outer, "i int, j int, v double").groupBy("i", "j").agg(F.sum("v").alias("v")).toPandas()
    size = math.isqrt(len(cells))
    return cells.sort_values(["i", "j"])["v"].to_numpy().reshape(size, size)


def solve_non_negative(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each system the ``x >= 0`` that minimises ``x.a.x - 2 b.x``; ``a (n, d, d)`` positive definite, ``b (n, d)``.

    A few sweeps over the coordinates tell which are zero; the others are then
    solved for exactly.  Systems whose solution breaks a condition go on.
    """
    x = np.zeros_like(b)
    waiting = np.arange(len(b))
    diagonal = np.einsum("nii->ni", a)
    eye = np.eye(b.shape[1])
    for _ in range(200):
        aw, bw, xw = a[waiting], b[waiting], x[waiting]
        for _ in range(10):
            for j in range(b.shape[1]):
                step = (bw[:, j] - np.einsum("nd,nd->n", aw[:, j], xw)) / diagonal[waiting, j]
                xw[:, j] = np.maximum(0, xw[:, j] + step)
        free = xw > 0
        both = free[:, :, None] & free[:, None, :]
        exact = np.linalg.solve(np.where(both, aw, eye), np.where(free, bw, 0)[:, :, None])[:, :, 0]
        slope = np.einsum("nij,nj->ni", aw, exact) - bw
        near = SOLVED * np.abs(bw).max(axis=1, keepdims=True, initial=1)
        done = ((exact >= 0) & (free | (slope >= -near))).all(axis=1)
        x[waiting] = np.where(done[:, None], exact, xw)
        waiting = waiting[~done]
        if not len(waiting):
            break
    return x


def fit_users(plays: DataFrame, items: DataFrame, reg: float, alpha: float) -> DataFrame:
    """``id, features`` of every user of ``plays (user_id, track_id, count)`` with a known item.

    ``items (id, features)`` stay as they are.  Repeated rows add up, and items
    with no plays left count as not played.  A user minimises ``reg * n * |x|^2``
    plus the weighted squared error over all items: a played one should score 1
    with weight ``1 + alpha * count``, any other 0 with weight 1; ``n`` items were
    played.  A task holds a block of users with one row per played item.
    """
    gram = gram_matrix(items)
    totals = plays.groupBy("user_id", "track_id").agg(F.sum("count").alias("count")).filter(F.col("count") > 0)
    rows = totals.join(items.select(F.col("id").alias("track_id"), "features"), "track_id")
    n_blocks = max(1, math.ceil(plays.select(F.approx_count_distinct("user_id")).first()[0] / USER_BLOCK))

    def solve(block: pd.DataFrame) -> pd.DataFrame:
        codes, users = pd.factorize(block["user_id"])
        order = np.argsort(codes, kind="stable")
        heads = np.flatnonzero(np.diff(codes[order], prepend=-1))
        y, extra = stack(block["features"])[order], alpha * block["count"].to_numpy(dtype=np.float64)[order]
        b = np.add.reduceat(y * (1 + extra)[:, None], heads)
        n = np.diff(heads, append=len(y))
        a = np.stack([gram + reg * m * np.eye(len(gram)) + (own.T * w) @ own
                      for m, own, w in zip(n, np.split(y, heads[1:]), np.split(extra, heads[1:]))])
        return pd.DataFrame({"id": users, "features": list(solve_non_negative(a, b))})

    kind = plays.schema["user_id"].dataType.simpleString()
    return (rows.groupBy(F.pmod(F.xxhash64("user_id"), F.lit(n_blocks)).alias("block"))
            .applyInPandas(lambda block: solve(block), f"id {kind}, features array<double>"))
