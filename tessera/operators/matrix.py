"""Sparse matrices as coordinate triples ``(i, j, v)``."""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.sources.files import parse_coo, tag_by_path

# Which matrix a file belongs to, by a substring of its path.
MATRIX_ROLES = {"/A/": "A", "/B/": "B"}


def label_matrix_lines(lines: DataFrame, roles: Mapping[str, str] = MATRIX_ROLES,
                       path_col: str = "file_name", line_col: str = "line") -> DataFrame:
    """``matrix, i, j, v`` from text lines; an unknown file or a malformed
    line stops the job.  Explicit zeros and repeated cells are kept."""
    return lines.select(tag_by_path(F.col(path_col), roles).alias("matrix"),
                        *parse_coo(F.col(line_col)))


def combine_duplicates(cells: DataFrame) -> DataFrame:
    """Add up repeated coordinates."""
    return cells.groupBy("i", "j").agg(F.sum("v").alias("v"))


def _tiles(cells: DataFrame, row: str, col: str, size: int) -> DataFrame:
    """One row per tile of ``size`` by ``size`` that has cells: its place and its cells as three arrays."""
    packed = cells.groupBy(F.floor(F.col("i") / size).alias(row), F.floor(F.col("j") / size).alias(col)) \
        .agg(F.collect_list(F.struct("i", "j", "v")).alias("c"))
    return packed.select(row, col, *[F.col(f"c.{x}").alias(f"{x}_{row}") for x in "ijv"])


def _multiply_tiles(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pairs in batches:
        for ai, ak, av, bk, bj, bv in pairs.itertuples(index=False):
            rows, r = np.unique(ai, return_inverse=True)
            cols, c = np.unique(bj, return_inverse=True)
            inner, at = np.unique(np.concatenate([ak, bk]), return_inverse=True)
            left, right = np.zeros((len(rows), len(inner))), np.zeros((len(inner), len(cols)))
            left[r, at[:len(ak)]] = av
            right[at[len(ak):], c] = bv
            product = left @ right
            i, j = np.nonzero(product)
            yield pd.DataFrame({"i": rows[i], "j": cols[j], "v": product[i, j]})


def matmul(a: DataFrame, b: DataFrame, heavy: int = 1 << 22, size: int = 128) -> DataFrame:
    """``A @ B`` for sparse matrices; absent cells are zero and zero results
    are omitted, so no shapes are needed.

    Both operands are first reduced to one row per cell.  The join on the
    shared index emits one partial product per contributing pair and feeds a
    partial aggregation on the output cell, so only partial sums cross the
    final shuffle.

    Where a nearly full column of ``a`` meets a nearly full row of ``b``, that would be
    a row for every pair of their cells.  Shared indexes with ``heavy`` pairs or more are packed
    into tiles of ``size`` by ``size`` instead, and each pair of tiles is one
    product in NumPy.  Their values must be finite.
    """
    left, right = combine_duplicates(a), combine_duplicates(b)
    pairs = (left.groupBy(F.col("j").alias("k")).agg(F.count(F.lit(1)).alias("n"))
             .join(right.groupBy(F.col("i").alias("k")).agg(F.count(F.lit(1)).alias("m")), "k"))
    full = pairs.filter(F.col("n").cast("double") * F.col("m") >= heavy).select("k")
    cells = (left.select("i", F.col("j").alias("k"), F.col("v").alias("av")).join(full, "k", "left_anti")
             .join(right.select(F.col("i").alias("k"), "j", F.col("v").alias("bv")), "k")
             .select("i", "j", (F.col("av") * F.col("bv")).alias("v")))
    tiles = (_tiles(left.join(full.withColumnRenamed("k", "j"), "j", "left_semi"), "ti", "tk", size)
             .join(_tiles(right.join(full.withColumnRenamed("k", "i"), "i", "left_semi"), "tk", "tj", size), "tk")
             .select("i_ti", "j_ti", "v_ti", "i_tk", "j_tk", "v_tk").mapInPandas(_multiply_tiles, "i bigint, j bigint, v double"))
    return cells.unionByName(tiles).groupBy("i", "j").agg(F.sum("v").alias("v")).filter(F.col("v") != 0)
