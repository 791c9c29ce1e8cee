"""Music catalogue operators over ``tracks``, ``artists`` and ``artist_term``.

Tracks may be stored more than once (equal ``track_id`` means an identical
row), so every operator that counts tracks first reduces them to one row per
``track_id``.  Terms compare exactly as stored: case and blanks matter.

Joins between tracks and terms fan out per artist.  Where only aggregates of
the tracks are needed, tracks are first reduced to one summary row per artist
and only then joined to the term rows, so the join output is one row per term
row instead of one row per (track, term) pair.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.relational import top_k


def unique_tracks(tracks: DataFrame, *cols: str) -> DataFrame:
    """One row per ``track_id`` with the requested columns.

    Rows that share a ``track_id`` are copies, so the distinct rows of the kept
    columns are one per track.  A keyed distinct is a hash aggregation with
    no buffer; keeping the first row per id would need a sort-based one.
    """
    keep = ["track_id", *[c for c in cols if c != "track_id"]]
    return tracks.select(*keep).distinct()


def artist_track_summary(tracks: DataFrame) -> DataFrame:
    """Per artist (null artist included): earliest year, duration sum and count
    of non-null durations, and number of distinct tracks."""
    t = unique_tracks(tracks, "artist_id", "year", "duration")
    return t.groupBy("artist_id").agg(
        F.min("year").alias("min_year"),
        F.sum(F.col("duration").cast("double")).alias("dur_sum"),
        F.count("duration").alias("dur_n"),
        F.count(F.lit(1)).alias("n_tracks"))


def well_tagged_artists(terms: DataFrame, more_than: int = 8) -> DataFrame:
    """Artists with more than ``more_than`` non-null term rows (repeats count)."""
    return (terms.groupBy("artist_id").agg(F.count("term").alias("n_terms"))
            .filter(F.col("n_terms") > more_than))


def term_stats(tracks: DataFrame, terms: DataFrame, how: str = "inner",
               count: str = "rows") -> DataFrame:
    """Per term: earliest year, mean duration and a pair count over tracks
    joined to the term rows of their artist.

    ``how='inner'`` leaves untagged tracks out; ``how='left'`` keeps them in a
    null-term group.  ``count`` chooses ``n``: ``'rows'`` counts pairs whose
    track has an artist id, ``'tagged_rows'`` counts only pairs with a matched
    term row (so the null-term group has 0), ``'distinct_artists'`` counts
    artists.
    """
    summary = artist_track_summary(tracks)
    if how == "inner":
        summary = summary.filter(F.col("artist_id").isNotNull())
    tagged = terms.select("artist_id", "term", F.lit(1).alias("_matched"))
    pairs = summary.join(tagged, "artist_id", how)
    if count == "rows":
        n = F.sum(F.when(F.col("artist_id").isNotNull(), F.col("n_tracks")).otherwise(0))
    elif count == "tagged_rows":
        n = F.sum(F.when(F.col("_matched").isNotNull(), F.col("n_tracks")).otherwise(0))
    elif count == "distinct_artists":
        n = F.count_distinct("artist_id")
    else:
        raise ValueError(f"unknown count {count!r}")
    return pairs.groupBy("term").agg(
        F.min("min_year").alias("min_year"),
        F.try_divide(F.sum("dur_sum"), F.sum("dur_n")).alias("avg_duration"),
        n.cast("bigint").alias("n"))


def longest_terms(tracks: DataFrame, terms: DataFrame, k: int = 10) -> DataFrame:
    """Left-join term statistics ranked by mean duration (nulls last), then
    term (null term first)."""
    stats = term_stats(tracks, terms, how="left")
    return top_k(stats, [F.desc_nulls_last("avg_duration"), F.asc_nulls_first("term")], k)


def tracks_per_term(terms: DataFrame, tracks: DataFrame) -> DataFrame:
    """Distinct tracks of the artists carrying each term, 0 for terms whose
    artists own no track.

    A track has one artist, so the distinct tracks of a term are the disjoint
    union of its artists' tracks: count tracks per artist, then add those
    counts over the distinct (artist, term) pairs.
    """
    per_artist = (unique_tracks(tracks, "artist_id")
                  .filter(F.col("artist_id").isNotNull())
                  .groupBy("artist_id").agg(F.count(F.lit(1)).alias("n")))
    pairs = terms.select("artist_id", "term").distinct()
    return (pairs.join(per_artist, "artist_id", "left").groupBy("term")
            .agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n_tracks")))


def approx_tracks_per_term(terms: DataFrame, tracks: DataFrame, lg_k: int = 12) -> DataFrame:
    """Estimated distinct tracks per term from mergeable HyperLogLog sketches.

    One sketch of track ids per artist (built with partial aggregation, so a
    hot artist costs one sketch per task), unioned over the artists of each
    term.  Memory per group is a few KB whatever the data size.
    """
    sketches = (tracks.filter(F.col("artist_id").isNotNull())
                .groupBy("artist_id").agg(F.hll_sketch_agg("track_id", lg_k).alias("sketch")))
    pairs = terms.select("artist_id", "term").distinct()
    merged = pairs.join(sketches, "artist_id", "left").groupBy("term").agg(
        F.hll_union_agg("sketch").alias("sketch"))
    return merged.select("term", F.coalesce(F.hll_sketch_estimate("sketch"), F.lit(0))
                         .cast("bigint").alias("approx_tracks"))


def popular_terms(terms: DataFrame, tracks: DataFrame, k: int = 10,
                  ascending: bool = False) -> DataFrame:
    counts = tracks_per_term(terms, tracks)
    first = F.asc("n_tracks") if ascending else F.desc("n_tracks")
    return top_k(counts, [first, F.asc("term")], k)


def track_term_pairs(tracks: DataFrame, terms: DataFrame, after: int = 1990) -> DataFrame:
    """Tracks released after ``after`` joined to every term row of their artist."""
    t = unique_tracks(tracks.filter(F.col("year") > after), "artist_id")
    return t.join(terms.select("artist_id", "term"), "artist_id").select("artist_id", "track_id", "term")


def artist_terms_for_title(artists: DataFrame, terms: DataFrame, tracks: DataFrame,
                           title: str) -> DataFrame:
    """Id, name and every term (null when untagged) of the artists of the
    tracks with exactly this title; one row per matching track and term row."""
    t = unique_tracks(tracks.filter(F.col("title") == title), "artist_id")
    a = t.join(artists.select("artist_id", "artist_name"), "artist_id")
    return a.join(terms.select("artist_id", "term"), "artist_id", "left") \
        .select("artist_id", "artist_name", "term")


def distinct_short_titles(tracks: DataFrame, below: float = 3.0) -> DataFrame:
    return tracks.filter(F.col("duration") < below).select("title").distinct()


def longest_tracks(tracks: DataFrame, after: int = 2008, before: int = 2012, k: int = 10) -> DataFrame:
    t = unique_tracks(tracks.filter((F.col("year") > after) & (F.col("year") < before)), "duration")
    return top_k(t, [F.desc_nulls_last("duration"), F.asc("track_id")], k)


def rarest_terms(terms: DataFrame, k: int = 15) -> DataFrame:
    counts = terms.groupBy("term").agg(F.count(F.lit(1)).alias("n"))
    return top_k(counts, [F.asc("n"), F.asc("term")], k)


def shortest_track_artist_outer(artists: DataFrame, tracks: DataFrame) -> DataFrame:
    """Arg-min of duration over artists left-joined to their tracks, nulls
    first: an artist without a timed track wins (the outer-join reading)."""
    t = unique_tracks(tracks, "artist_id", "duration")
    pairs = artists.select("artist_id", "artist_name").join(
        t.select("artist_id", "duration"), "artist_id", "left")
    best = pairs.orderBy(F.asc_nulls_first("duration"), F.asc("artist_id")).limit(1)
    return best.select("artist_id", "artist_name")


def shortest_track_artist(artists: DataFrame, tracks: DataFrame) -> DataFrame:
    """The artist of the shortest timed track whose artist is catalogued."""
    t = unique_tracks(tracks.filter(F.col("duration").isNotNull()), "artist_id", "duration")
    pairs = t.join(artists.select("artist_id", "artist_name"), "artist_id")
    best = pairs.orderBy("duration", "artist_id", "track_id").limit(1)
    return best.select("artist_id", "artist_name", "track_id", "duration")


def mean_duration(tracks: DataFrame) -> DataFrame:
    t = unique_tracks(tracks.filter(F.col("duration").isNotNull()), "duration")
    return t.agg(F.avg(F.col("duration").cast("double")).alias("avg_duration"))


def tracks_left_join_having(tracks: DataFrame, terms: DataFrame, more_than: int = 8,
                            k: int = 10) -> DataFrame:
    """First ``k`` track ids after a left join to well-tagged artists whose
    match is never tested, so every track survives.  Catalyst removes the
    join: its right side is unique on the key and contributes no column."""
    joined = tracks.select("track_id", "artist_id").join(
        well_tagged_artists(terms, more_than).select("artist_id"), "artist_id", "left")
    ids = joined.select("track_id").distinct()
    return top_k(ids, [F.asc("track_id")], k)


def tracks_of_well_tagged_artists(tracks: DataFrame, terms: DataFrame, more_than: int = 8,
                                  k: int = 10) -> DataFrame:
    """First ``k`` track ids whose artist carries more than ``more_than`` terms."""
    ids = tracks.select("track_id", "artist_id").join(
        well_tagged_artists(terms, more_than).select("artist_id"), "artist_id", "left_semi")
    return top_k(ids.select("track_id").distinct(), [F.asc("track_id")], k)


def doomed_artists(terms: DataFrame, term: str) -> DataFrame:
    return terms.filter(F.col("term") == term).select("artist_id").distinct()


def delete_by_term(tracks: DataFrame, terms: DataFrame, term: str = "europop") -> DataFrame:
    """Tracks that survive deleting every track whose artist carries ``term``.

    A track id always has the same artist, so an anti-join on the artist id
    removes exactly the doomed track ids; tracks without an artist survive.
    """
    return tracks.join(doomed_artists(terms, term), "artist_id", "left_anti").select(*tracks.columns)


def delete_dry_run(tracks: DataFrame, terms: DataFrame, term: str = "europop") -> DataFrame:
    """Rows a delete would keep and rows left after rolling it back, in one pass."""
    doomed = doomed_artists(terms, term).withColumn("_doomed", F.lit(True))
    flagged = tracks.select("artist_id").join(doomed, "artist_id", "left")
    return flagged.agg(
        F.count_if(F.col("_doomed").isNull()).alias("rows_after_delete"),
        F.count(F.lit(1)).alias("rows_after_rollback"))


def count_tracks_in_year(spark, tracks: DataFrame, year: str = "1998") -> DataFrame:
    """Distinct tracks of one year, the year bound as a text SQL parameter."""
    return spark.sql("SELECT count(DISTINCT track_id) AS n FROM {tracks} WHERE year = :year",
                     args={"year": year}, tracks=tracks)
