"""Music catalogue jobs: term statistics, rankings, lookups and deletes."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import catalogue as cat
from tessera.sources.tables import load_table
from tessera.sources.writers import write_bucketed, write_parquet
from tessera.session import scratch_path

# Parameters of the catalogue questions.
TITLE = "Quiet Harbor (Album)"
DELETE_TERM = "europop"
YEAR = "1998"


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return load_table(spark, root, name)


def well_tagged_artists(spark: SparkSession, root: str) -> DataFrame:
    return cat.well_tagged_artists(_t(spark, root, "artist_term"))


def track_term_pairs(spark: SparkSession, root: str) -> DataFrame:
    return cat.track_term_pairs(_t(spark, root, "tracks"), _t(spark, root, "artist_term"))


def term_stats_inner(spark: SparkSession, root: str) -> DataFrame:
    return cat.term_stats(_t(spark, root, "tracks"), _t(spark, root, "artist_term"), how="inner")


def term_stats_left(spark: SparkSession, root: str) -> DataFrame:
    return cat.term_stats(_t(spark, root, "tracks"), _t(spark, root, "artist_term"), how="left")


def term_stats_matched_count(spark: SparkSession, root: str) -> DataFrame:
    return cat.term_stats(_t(spark, root, "tracks"), _t(spark, root, "artist_term"), how="left",
                          count="tagged_rows")


def tracks_per_term(spark: SparkSession, root: str) -> DataFrame:
    return cat.tracks_per_term(_t(spark, root, "artist_term"), _t(spark, root, "tracks"))


def approx_tracks_per_term(spark: SparkSession, root: str) -> DataFrame:
    return cat.approx_tracks_per_term(_t(spark, root, "artist_term"), _t(spark, root, "tracks"))


def longest_terms(spark: SparkSession, root: str) -> DataFrame:
    return cat.longest_terms(_t(spark, root, "tracks"), _t(spark, root, "artist_term"))


def most_popular_terms(spark: SparkSession, root: str) -> DataFrame:
    return cat.popular_terms(_t(spark, root, "artist_term"), _t(spark, root, "tracks"))


def least_popular_terms(spark: SparkSession, root: str) -> DataFrame:
    return cat.popular_terms(_t(spark, root, "artist_term"), _t(spark, root, "tracks"), ascending=True)


def count_tracks_in_year(spark: SparkSession, root: str) -> DataFrame:
    return cat.count_tracks_in_year(spark, _t(spark, root, "tracks"), YEAR)


def artist_terms_for_title(spark: SparkSession, root: str) -> DataFrame:
    return cat.artist_terms_for_title(_t(spark, root, "artists"), _t(spark, root, "artist_term"),
                                      _t(spark, root, "tracks"), TITLE)


def distinct_short_titles(spark: SparkSession, root: str) -> DataFrame:
    return cat.distinct_short_titles(_t(spark, root, "tracks"))


def longest_tracks(spark: SparkSession, root: str) -> DataFrame:
    return cat.longest_tracks(_t(spark, root, "tracks"))


def rarest_terms(spark: SparkSession, root: str) -> DataFrame:
    return cat.rarest_terms(_t(spark, root, "artist_term"))


def shortest_track_artist_outer(spark: SparkSession, root: str) -> DataFrame:
    return cat.shortest_track_artist_outer(_t(spark, root, "artists"), _t(spark, root, "tracks"))


def shortest_track_artist(spark: SparkSession, root: str) -> DataFrame:
    return cat.shortest_track_artist(_t(spark, root, "artists"), _t(spark, root, "tracks"))


def mean_duration(spark: SparkSession, root: str) -> DataFrame:
    return cat.mean_duration(_t(spark, root, "tracks"))


def tracks_left_join_having(spark: SparkSession, root: str) -> DataFrame:
    return cat.tracks_left_join_having(_t(spark, root, "tracks"), _t(spark, root, "artist_term"))


def tracks_of_well_tagged_artists(spark: SparkSession, root: str) -> DataFrame:
    return cat.tracks_of_well_tagged_artists(_t(spark, root, "tracks"), _t(spark, root, "artist_term"))


def delete_by_term(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Commit the delete: survivors go to a new path (never the source's), and
    the saved table is returned.  Not calling this job is the rollback."""
    survivors = cat.delete_by_term(_t(spark, root, "tracks"), _t(spark, root, "artist_term"),
                                   DELETE_TERM)
    out = out or scratch_path(spark, "tracks-after-delete")
    write_parquet(survivors, out, mode="error")
    return spark.read.parquet(out)


def delete_dry_run(spark: SparkSession, root: str) -> DataFrame:
    return cat.delete_dry_run(_t(spark, root, "tracks"), _t(spark, root, "artist_term"), DELETE_TERM)


CATALOGUE_TABLES = ("tracks", "artists", "artist_term")


def bucket_catalogue(spark: SparkSession, root: str, out: str, n_buckets: int,
                     prefix: str) -> dict[str, str]:
    """Save the three catalogue tables bucketed and sorted on artist_id with
    the same bucket count; returns the saved table names."""
    names = {}
    for name in CATALOGUE_TABLES:
        names[name] = write_bucketed(_t(spark, root, name), f"{prefix}_{name}", "artist_id",
                                     n_buckets, f"{out}/{name}")
    return names


def bucket_catalogue_for_joins(spark: SparkSession, root: str, out: str | None = None,
                               n_buckets: int = 16) -> DataFrame:
    """Bucket the catalogue for shuffle-free joins on artist_id; returns each
    saved table's row count as read back."""
    out = out or scratch_path(spark, "bucketed-catalogue")
    names = bucket_catalogue(spark, root, out, n_buckets, f"catalogue_{uuid.uuid4().hex[:12]}")
    counts = [spark.table(t).agg(F.count(F.lit(1)).alias("n_rows"))
              .select(F.lit(name).alias("table_name"), "n_rows") for name, t in names.items()]
    return reduce(DataFrame.unionByName, counts)


# The same results stated in SQL over views named after the tables.
WELL_TAGGED_ARTISTS_SQL = """
SELECT artist_id, count(term) AS n_terms FROM artist_term GROUP BY artist_id HAVING count(term) > 8
"""

TRACK_TERM_PAIRS_SQL = """
WITH t AS (SELECT DISTINCT track_id, artist_id FROM tracks WHERE year > 1990)
SELECT t.artist_id, t.track_id, a.term FROM t JOIN artist_term a ON t.artist_id = a.artist_id
"""

_UNIQUE_TRACKS = "u AS (SELECT DISTINCT track_id, artist_id, year, duration FROM tracks)"

TERM_STATS_INNER_SQL = f"""
WITH {_UNIQUE_TRACKS}
SELECT a.term, min(u.year) AS min_year, avg(u.duration::DOUBLE) AS avg_duration, count(*) AS n
FROM u JOIN artist_term a ON u.artist_id = a.artist_id GROUP BY a.term
"""

TERM_STATS_LEFT_SQL = f"""
WITH {_UNIQUE_TRACKS}
SELECT a.term, min(u.year) AS min_year, avg(u.duration::DOUBLE) AS avg_duration, count(u.artist_id) AS n
FROM u LEFT JOIN artist_term a ON u.artist_id = a.artist_id GROUP BY a.term
"""

TERM_STATS_MATCHED_COUNT_SQL = f"""
WITH {_UNIQUE_TRACKS}
SELECT a.term, min(u.year) AS min_year, avg(u.duration::DOUBLE) AS avg_duration, count(a.artist_id) AS n
FROM u LEFT JOIN artist_term a ON u.artist_id = a.artist_id GROUP BY a.term
"""

TRACKS_PER_TERM_SQL = """
WITH terms AS (SELECT DISTINCT term FROM artist_term),
pairs AS (SELECT a.term, count(DISTINCT t.track_id) AS n FROM artist_term a
          JOIN tracks t ON a.artist_id = t.artist_id GROUP BY a.term)
SELECT terms.term, coalesce(pairs.n, 0) AS n_tracks FROM terms LEFT JOIN pairs ON terms.term = pairs.term
"""

LONGEST_TERMS_SQL = f"""
WITH s AS ({TERM_STATS_LEFT_SQL}),
r AS (SELECT row_number() OVER (ORDER BY avg_duration DESC NULLS LAST, term ASC NULLS FIRST) AS rank, * FROM s)
SELECT rank::INT AS rank, term, min_year, avg_duration, n FROM r WHERE rank <= 10
"""

MOST_POPULAR_TERMS_SQL = f"""
WITH s AS ({TRACKS_PER_TERM_SQL}),
r AS (SELECT row_number() OVER (ORDER BY n_tracks DESC, term) AS rank, * FROM s)
SELECT rank::INT AS rank, term, n_tracks FROM r WHERE rank <= 10
"""

LEAST_POPULAR_TERMS_SQL = f"""
WITH s AS ({TRACKS_PER_TERM_SQL}),
r AS (SELECT row_number() OVER (ORDER BY n_tracks ASC, term) AS rank, * FROM s)
SELECT rank::INT AS rank, term, n_tracks FROM r WHERE rank <= 10
"""

COUNT_TRACKS_IN_YEAR_SQL = "SELECT count(DISTINCT track_id) AS n FROM tracks WHERE year = 1998"

ARTIST_TERMS_FOR_TITLE_SQL = """
WITH t AS (SELECT DISTINCT track_id, artist_id FROM tracks WHERE title = 'Quiet Harbor (Album)')
SELECT ar.artist_id, ar.artist_name, a.term
FROM t JOIN artists ar ON t.artist_id = ar.artist_id
LEFT JOIN artist_term a ON ar.artist_id = a.artist_id
"""

DISTINCT_SHORT_TITLES_SQL = "SELECT DISTINCT title FROM tracks WHERE duration < 3"

LONGEST_TRACKS_SQL = """
WITH t AS (SELECT DISTINCT track_id, duration FROM tracks WHERE year > 2008 AND year < 2012),
r AS (SELECT row_number() OVER (ORDER BY duration DESC NULLS LAST, track_id) AS rank, * FROM t)
SELECT rank::INT AS rank, track_id, duration FROM r WHERE rank <= 10
"""

RAREST_TERMS_SQL = """
WITH c AS (SELECT term, count(*) AS n FROM artist_term GROUP BY term),
r AS (SELECT row_number() OVER (ORDER BY n, term) AS rank, * FROM c)
SELECT rank::INT AS rank, term, n FROM r WHERE rank <= 15
"""

SHORTEST_TRACK_ARTIST_OUTER_SQL = """
WITH t AS (SELECT DISTINCT track_id, artist_id, duration FROM tracks)
SELECT ar.artist_id, ar.artist_name FROM artists ar LEFT JOIN t ON ar.artist_id = t.artist_id
ORDER BY t.duration ASC NULLS FIRST, ar.artist_id LIMIT 1
"""

SHORTEST_TRACK_ARTIST_SQL = """
WITH t AS (SELECT DISTINCT track_id, artist_id, duration FROM tracks WHERE duration IS NOT NULL)
SELECT ar.artist_id, ar.artist_name, t.track_id, t.duration FROM t JOIN artists ar ON ar.artist_id = t.artist_id
ORDER BY t.duration, ar.artist_id, t.track_id LIMIT 1
"""

MEAN_DURATION_SQL = """
SELECT avg(duration::DOUBLE) AS avg_duration
FROM (SELECT DISTINCT track_id, duration FROM tracks WHERE duration IS NOT NULL)
"""

TRACKS_LEFT_JOIN_HAVING_SQL = """
WITH ids AS (SELECT DISTINCT track_id FROM tracks),
r AS (SELECT row_number() OVER (ORDER BY track_id) AS rank, track_id FROM ids)
SELECT rank::INT AS rank, track_id FROM r WHERE rank <= 10
"""

TRACKS_OF_WELL_TAGGED_ARTISTS_SQL = f"""
WITH w AS ({WELL_TAGGED_ARTISTS_SQL}),
ids AS (SELECT DISTINCT track_id FROM tracks WHERE artist_id IN (SELECT artist_id FROM w)),
r AS (SELECT row_number() OVER (ORDER BY track_id) AS rank, track_id FROM ids)
SELECT rank::INT AS rank, track_id FROM r WHERE rank <= 10
"""

DELETE_BY_TERM_SQL = """
SELECT * FROM tracks WHERE track_id NOT IN (
  SELECT t.track_id FROM tracks t JOIN artist_term a ON t.artist_id = a.artist_id WHERE a.term = 'europop')
"""

DELETE_DRY_RUN_SQL = f"""
SELECT (SELECT count(*) FROM ({DELETE_BY_TERM_SQL})) AS rows_after_delete,
       (SELECT count(*) FROM tracks) AS rows_after_rollback
"""

BUCKET_CATALOGUE_FOR_JOINS_SQL = """
SELECT 'tracks' AS table_name, count(*) AS n_rows FROM tracks
UNION ALL SELECT 'artists', count(*) FROM artists
UNION ALL SELECT 'artist_term', count(*) FROM artist_term
"""
