"""Catalogue jobs against their SQL statements, plus hand-made edge cases."""

from __future__ import annotations

import pytest
from tessera.operators import catalogue as cat
from tessera.plans import catalogue as plans
from tests.conftest import assert_matches_sql

JOBS = [
    ("well_tagged_artists", plans.WELL_TAGGED_ARTISTS_SQL),
    ("track_term_pairs", plans.TRACK_TERM_PAIRS_SQL),
    ("term_stats_inner", plans.TERM_STATS_INNER_SQL),
    ("term_stats_left", plans.TERM_STATS_LEFT_SQL),
    ("term_stats_matched_count", plans.TERM_STATS_MATCHED_COUNT_SQL),
    ("tracks_per_term", plans.TRACKS_PER_TERM_SQL),
    ("longest_terms", plans.LONGEST_TERMS_SQL),
    ("most_popular_terms", plans.MOST_POPULAR_TERMS_SQL),
    ("least_popular_terms", plans.LEAST_POPULAR_TERMS_SQL),
    ("count_tracks_in_year", plans.COUNT_TRACKS_IN_YEAR_SQL),
    ("artist_terms_for_title", plans.ARTIST_TERMS_FOR_TITLE_SQL),
    ("distinct_short_titles", plans.DISTINCT_SHORT_TITLES_SQL),
    ("longest_tracks", plans.LONGEST_TRACKS_SQL),
    ("rarest_terms", plans.RAREST_TERMS_SQL),
    ("shortest_track_artist_outer", plans.SHORTEST_TRACK_ARTIST_OUTER_SQL),
    ("shortest_track_artist", plans.SHORTEST_TRACK_ARTIST_SQL),
    ("mean_duration", plans.MEAN_DURATION_SQL),
    ("tracks_left_join_having", plans.TRACKS_LEFT_JOIN_HAVING_SQL),
    ("tracks_of_well_tagged_artists", plans.TRACKS_OF_WELL_TAGGED_ARTISTS_SQL),
    ("delete_dry_run", plans.DELETE_DRY_RUN_SQL),
    ("delete_by_term", plans.DELETE_BY_TERM_SQL),
]


@pytest.mark.parametrize("name,sql", JOBS, ids=[j[0] for j in JOBS])
def test_job_matches_sql(spark, odd, name, sql):
    assert_matches_sql(getattr(plans, name)(spark, odd), odd, sql)


TRACKS = "track_id string, title string, release string, year int, duration float, artist_id string"


@pytest.fixture()
def catalogue(spark):
    # A made-up catalogue: A9 carries 9 terms, A8 eight, A0 none; A0 owns the
    # smallest track id; TR5 is stored twice; TR7 has no artist.
    tracks = spark.createDataFrame([
        ("TR0", "Intro", "r", 0, 3.0, "A0"),
        ("TR1", "Intro", "r", 1990, 2.5, "A9"),
        ("TR2", "Song", "r", 2009, 100.0, "A9"),
        ("TR3", "", "r", 2011, None, "A8"),
        ("TR4", None, "r", 2010, 1.0, "A8"),
        ("TR5", "x", "r", 2012, 50.0, "A9"),
        ("TR5", "x", "r", 2012, 50.0, "A9"),
        ("TR7", "y", "r", 2008, 7.0, None),
    ], TRACKS)
    terms = spark.createDataFrame(
        [("A9", f"t{i}") for i in range(8)] + [("A9", "t0")] + [("A8", f"t{i}") for i in range(8)]
        + [("AX", "lonely")], "artist_id string, term string")
    artists = spark.createDataFrame([("A0", "Zero"), ("A8", "Eight"), ("A9", None), ("AN", "No tracks")],
                                    "artist_id string, artist_name string")
    return tracks, terms, artists


def test_having_counts_repeats_and_is_strict(catalogue):
    _, terms, _ = catalogue
    got = {r.artist_id: r.n_terms for r in cat.well_tagged_artists(terms).collect()}
    assert got == {"A9": 9}


def test_left_join_having_keeps_every_track_but_semi_join_filters(catalogue):
    tracks, terms, _ = catalogue
    left = [r.track_id for r in cat.tracks_left_join_having(tracks, terms).orderBy("rank").collect()]
    semi = [r.track_id for r in cat.tracks_of_well_tagged_artists(tracks, terms).orderBy("rank").collect()]
    assert left == ["TR0", "TR1", "TR2", "TR3", "TR4", "TR5", "TR7"]
    assert semi == ["TR1", "TR2", "TR5"]


def test_outer_arg_min_lets_trackless_artist_win(catalogue):
    tracks, _, artists = catalogue
    outer = cat.shortest_track_artist_outer(artists, tracks).collect()
    inner = cat.shortest_track_artist(artists, tracks).collect()
    # A8 owns a track without duration and AN owns none: both pair with a
    # null duration, which sorts first; the smaller id wins.
    assert [tuple(r) for r in outer] == [("A8", "Eight")]
    assert [tuple(r) for r in inner] == [("A8", "Eight", "TR4", 1.0)]


def test_term_stats_variants_count_the_untagged_group(catalogue):
    tracks, terms, _ = catalogue
    left = {r.term: r for r in cat.term_stats(tracks, terms, "left").collect()}
    matched = {r.term: r for r in cat.term_stats(tracks, terms, "left", "tagged_rows").collect()}
    inner = {r.term: r for r in cat.term_stats(tracks, terms, "inner").collect()}
    # Untagged: TR0 (artist A0) counts, TR7 (no artist) does not.
    assert left[None].n == 1 and left[None].min_year == 0
    assert left[None].avg_duration == pytest.approx(5.0)
    assert matched[None].n == 0
    assert None not in inner
    # t0 is carried twice by A9 (3 distinct tracks) and once by A8 (2 tracks).
    assert inner["t0"].n == 8 and left["t0"].n == 8
    assert inner["t0"].min_year == 1990


def test_tracks_per_term_includes_terms_without_tracks(catalogue):
    tracks, terms, _ = catalogue
    got = {r.term: r.n_tracks for r in cat.tracks_per_term(terms, tracks).collect()}
    assert got["lonely"] == 0 and got["t0"] == 5 and got["t7"] == 5


def test_year_and_duration_bounds_are_strict(spark, catalogue):
    tracks, _, _ = catalogue
    assert [r.title for r in cat.distinct_short_titles(tracks).collect()] in ([None, "Intro"], ["Intro", None])
    longest = cat.longest_tracks(tracks).orderBy("rank").collect()
    assert [(r.rank, r.track_id) for r in longest] == [(1, "TR2"), (2, "TR4"), (3, "TR3")]
    n = cat.count_tracks_in_year(spark, tracks, "2012").first().n
    assert n == 1


def test_delete_keeps_source_and_unowned_tracks(catalogue):
    tracks, terms, _ = catalogue
    survivors = cat.delete_by_term(tracks, terms, "t7")
    assert sorted(r.track_id for r in survivors.collect()) == ["TR0", "TR7"]
    dry = cat.delete_dry_run(tracks, terms, "t7").first()
    assert (dry.rows_after_delete, dry.rows_after_rollback) == (2, 8)
    assert tracks.count() == 8


def test_approx_tracks_per_term_is_close(spark, odd):
    exact = {r.term: r.n_tracks for r in plans.tracks_per_term(spark, odd).collect()}
    approx = {r.term: r.approx_tracks for r in plans.approx_tracks_per_term(spark, odd).collect()}
    assert exact.keys() == approx.keys()
    close = sum(1 for t, n in exact.items() if abs(approx[t] - n) <= 0.1 * n + 0.5)
    assert close >= 0.95 * len(exact)
    assert all((n == 0) == (approx[t] == 0) for t, n in exact.items())


def test_left_join_to_unique_side_is_removed_from_plan(spark, small):
    df = plans.tracks_left_join_having(spark, small)
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    assert "LeftOuter" not in plan


def test_bucketed_tables_join_without_shuffle(spark, small, tmp_path):
    names = plans.bucket_catalogue(spark, small, str(tmp_path), 4, "t_bucketed")
    tracks, terms, artists = (spark.table(names[n]) for n in ("tracks", "artist_term", "artists"))
    joined = tracks.join(artists, "artist_id").join(terms, "artist_id")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = joined._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "SortMergeJoin" in plan and "Exchange" not in plan
    got = cat.artist_terms_for_title(artists, terms, tracks, plans.TITLE)
    expected = plans.artist_terms_for_title(spark, small)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, expected.collect()), key=str)
    counts = {r.table_name: r.n_rows for r in plans.bucket_catalogue_for_joins(spark, small, str(tmp_path / "b")).collect()}
    assert counts["tracks"] == spark.read.parquet(f"{small}/tracks.parquet").count()
