"""Approximate inner-product search over items grouped around centres.

Items are placed at the nearest of many k-means centres.  A user's best items
are sought only in the groups whose centres score highest for it, as many as
hold ``reach * k`` items.  Users that point the same way are scored together
against all groups that any of them needs, in one matrix product, so no lists
have to be merged afterwards.  Long vectors have centres of their own, as
vectors aren't scaled, so popular items are found without a special rule.

The index is two Parquet folders: ``items (cell, id, f)`` and
``centres (cell, centre, n)``.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.vectors import stack
from tessera.operators.vectors import SCORE_CHUNK, deal_groups, group_heads, listed, score_groups
from tessera.session import scratch_path


def build_clusters(items: DataFrame, path: str, cell_items: int = 128, most_centres: int = 16384,
                   centre_sample: int = 64, most_items: int = 16384, seed: int = 42) -> str:
    """Group ``items (id, features)`` and save them under ``path``.

    There is a centre per ``cell_items`` items, up to ``most_centres``.  Centres
    are fitted on about ``centre_sample`` items each; every item is placed.  A group of
    more than ``most_items``, such as many equal vectors, is dealt by hash to
    several cells with the same centre.
    """
    spark = items.sparkSession
    vec = items.select("id", F.col("features").alias("f"))
    n = vec.count()
    centres = np.zeros((1, 1))
    if n:
        k = min(most_centres, max(2, math.ceil(n / cell_items)))  # k-means takes two at least
        share = 1.0 if n < 10_000 else min(1.0, k * centre_sample / n)
        sample = (vec.filter(F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(1 << 40)) < int(share * (1 << 40)))
                  .repartition(spark.sparkContext.defaultParallelism, "id"))
        fitted = KMeans(k=k, seed=seed, maxIter=10, initMode="random").fit(sample.select(array_to_vector("f").alias("features")))
        centres = np.array(fitted.clusterCenters())
    shared = spark.sparkContext.broadcast(centres)  # most_centres vectors at most

    def place(batches):
        centres = shared.value
        half = (centres**2).sum(axis=1) / 2
        for rows in batches:
            f = stack(rows["f"])
            nearest = [np.argmax(f[at:at + SCORE_CHUNK] @ centres.T - half, axis=1) for at in range(0, len(f), SCORE_CHUNK)]
            yield rows.assign(cell=np.concatenate(nearest) if nearest else [])

    vec.mapInPandas(place, f"id {vec.schema['id'].dataType.simpleString()}, f array<double>, cell bigint").write.parquet(f"{path}/placed")
    placed = spark.read.parquet(f"{path}/placed")
    parts = placed.groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / most_items).alias("parts"))
    part = F.pmod(F.xxhash64("id"), F.col("parts"))
    (placed.join(F.broadcast(parts), "cell")  # a row per centre
     .select((F.col("cell") + part * len(centres)).alias("cell"), "id", "f").write.parquet(f"{path}/items"))
    known = spark.createDataFrame([(i, c) for i, c in enumerate(centres.tolist())], "centre_id bigint, centre array<double>")
    sizes = spark.read.parquet(f"{path}/items").groupBy("cell").agg(F.count(F.lit(1)).alias("n"))
    (sizes.join(known, F.pmod("cell", F.lit(len(centres))) == F.col("centre_id"))
     .select("cell", "centre", "n").write.parquet(f"{path}/centres"))
    return path


def clustered_top_k(spark: SparkSession, path: str, users: DataFrame, k: int, reach: float = 8.0,
                    group_users: int = 128) -> DataFrame:
    """The best ``k`` items that the index at ``path`` finds for ``users (id, features)``.

    Returns ``user_id, rank, track_id, score`` with exact scores, ties by id.
    More ``reach`` finds more of the true best items and takes longer.
    """
    u = users.select(F.col("id").alias("u"), F.col("features").alias("f"))
    u_type = u.schema["u"].dataType.simpleString()
    items = spark.read.parquet(f"{path}/items").withColumnRenamed("id", "idx")
    cells = spark.read.parquet(f"{path}/centres").collect()  # a row per cell
    heads = group_heads(u, group_users)
    shared = spark.sparkContext.broadcast((heads, np.array([c.cell for c in cells], dtype=np.int64),
                                           np.array([c.centre for c in cells]), np.array([c.n for c in cells])))

    def choose(batches):
        heads, ids, centres, sizes = shared.value
        for rows in batches:
            groups, needed = [], []
            for at in range(0, len(rows), SCORE_CHUNK):
                f = stack(rows["f"].iloc[at:at + SCORE_CHUNK])
                groups.extend(np.argmax(f @ heads.T, axis=1).tolist())
                if len(ids) == 0:
                    needed.extend([ids] * len(f))
                    continue
                order = np.argsort(-(f @ centres.T), axis=1, kind="stable")
                before = np.cumsum(sizes[order], axis=1) - sizes[order]
                needed.extend(ids[o[b < reach * k]] for o, b in zip(order, before))
            yield rows.assign(grp=groups, cells=needed)

    work = scratch_path(spark, "clustered-top-k")
    u.mapInPandas(choose, f"u {u_type}, f array<double>, grp int, cells array<bigint>").write.parquet(f"{work}/users")
    needed = deal_groups(spark.read.parquet(f"{work}/users")).select("grp", "part", F.explode("cells").alias("cell")).distinct()
    found = score_groups(deal_groups(spark.read.parquet(f"{work}/users")).select("grp", "part", "u", "f", F.lit(float("-inf")).alias("floor")),
                         items.join(needed, "cell").select("grp", "part", "idx", "f"), ["grp", "part"], k)
    return listed(found).toDF("user_id", "rank", "track_id", "score")
