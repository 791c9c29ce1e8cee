"""Jobs that keep the catalogue and the plays fit for training."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import upkeep as up
from tessera.session import scratch_path
from tessera.sources.tables import load_table

# Each table with the column that must lead to a kept row, and the table of that row.
LINKS = (("artists", None, None), ("tracks", "artist_id", "artists"), ("artist_term", "artist_id", "artists"),
         ("plays", "track_id", "tracks"))


def validate_catalogue(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Save the rows of four tables whose links all hold, once each, under ``kept`` and the
    others with their reason under ``aside``; returns the counts per table."""
    out = out or scratch_path(spark, "catalogue")
    reports = []
    for name, key, parent in LINKS:
        known = spark.read.parquet(f"{out}/kept/{parent}.parquet") if parent else None
        up.check_rows(load_table(spark, root, name), key, known).write.parquet(f"{out}/checked/{name}")
        checked = spark.read.parquet(f"{out}/checked/{name}")
        up.kept_rows(checked).write.parquet(f"{out}/kept/{name}.parquet")
        up.rows_set_aside(checked).write.parquet(f"{out}/aside/{name}.parquet")
        reports.append(up.count_checked(checked).select(F.lit(name).alias("table_name"), "*"))
    return reduce(DataFrame.unionByName, reports)


def merge_duplicate_tracks(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Bring together the plays of songs that the catalogue lists under several ids; saves them and the songs' ids."""
    out = out or scratch_path(spark, "songs")
    up.songs(load_table(spark, root, "tracks")).write.parquet(f"{out}/songs")
    up.merge_plays(load_table(spark, root, "plays"), spark.read.parquet(f"{out}/songs")).write.parquet(f"{out}/plays")
    return spark.read.parquet(f"{out}/plays")


def split_interactions(spark: SparkSession, root: str, out: str | None = None, seed: int = 42) -> DataFrame:
    """Divide all plays anew into training, validation and test rows, saved in a folder each."""
    out = out or scratch_path(spark, "splits")
    plays = load_table(spark, root, "plays").select("user_id", "track_id", "count")
    up.split_plays(plays, seed=seed).write.partitionBy("split").parquet(out)
    return spark.read.schema("user_id string, track_id string, count bigint, split string").parquet(out)


VALIDATE_CATALOGUE_SQL = """
WITH a AS (SELECT DISTINCT * FROM artists),
t AS (SELECT * FROM tracks WHERE artist_id IN (SELECT artist_id FROM a)),
m AS (SELECT * FROM artist_term WHERE artist_id IN (SELECT artist_id FROM a)),
p AS (SELECT * FROM plays WHERE track_id IN (SELECT track_id FROM t)),
n AS (SELECT 'artists' AS table_name, (SELECT count(*) FROM artists) AS n_rows, (SELECT count(*) FROM artists) AS linked,
             (SELECT count(*) FROM a) AS n_kept
      UNION ALL SELECT 'tracks', (SELECT count(*) FROM tracks), (SELECT count(*) FROM t), (SELECT count(*) FROM (SELECT DISTINCT * FROM t))
      UNION ALL SELECT 'artist_term', (SELECT count(*) FROM artist_term), (SELECT count(*) FROM m),
                       (SELECT count(*) FROM (SELECT DISTINCT * FROM m))
      UNION ALL SELECT 'plays', (SELECT count(*) FROM plays), (SELECT count(*) FROM p), (SELECT count(*) FROM (SELECT DISTINCT * FROM p)))
SELECT table_name, n_rows, n_rows - linked AS n_unlinked, linked - n_kept AS n_repeated, n_kept FROM n
"""

MERGE_DUPLICATE_TRACKS_SQL = r"""
WITH t AS (SELECT DISTINCT track_id, artist_id,
                  lower(regexp_replace(title, '^[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\p{Z}]+|[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\p{Z}]+$', '', 'g')) AS name
           FROM tracks),
s AS (SELECT track_id, min(track_id) OVER (PARTITION BY artist_id, name) AS song_id
      FROM t WHERE artist_id IS NOT NULL AND name <> '')
SELECT user_id, coalesce(song_id, p.track_id) AS song_id, split, sum(count)::BIGINT AS count
FROM plays p LEFT JOIN s ON p.track_id = s.track_id GROUP BY ALL
"""
