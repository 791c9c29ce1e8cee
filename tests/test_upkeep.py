"""Validated catalogue, merged songs and new splits."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tessera.operators import upkeep as up
from tessera.plans import upkeep as plans
from tests.conftest import assert_matches_sql


@pytest.mark.parametrize("root", ["small", "odd"])
def test_validated_tables_hold_and_stay(spark, root, request, tmp_path):
    path = request.getfixturevalue(root)
    assert_matches_sql(plans.validate_catalogue(spark, path, str(tmp_path / "a")), path, plans.VALIDATE_CATALOGUE_SQL)
    again = plans.validate_catalogue(spark, str(tmp_path / "a/kept"), str(tmp_path / "b")).collect()
    assert all(r.n_kept == r.n_rows for r in again)


def test_rows_set_aside_name_their_reason(spark):
    rows = spark.createDataFrame([("a", 1), ("a", 1), ("a", 1), (None, 2), ("b", 3), ("b", 3)], "id string, n int")
    checked = up.check_rows(rows, "id", spark.createDataFrame([("a",)], "id string"))
    assert [tuple(r) for r in up.kept_rows(checked).collect()] == [("a", 1)]
    assert {tuple(r) for r in up.rows_set_aside(checked).collect()} == {
        ("a", 1, "repeated", 2), (None, 2, "unlinked", 1), ("b", 3, "unlinked", 2)}


@pytest.mark.parametrize("root", ["small", "odd"])
def test_merged_plays_match_sql(spark, root, request):
    path = request.getfixturevalue(root)
    assert_matches_sql(plans.merge_duplicate_tracks(spark, path), path, plans.MERGE_DUPLICATE_TRACKS_SQL)


def test_plays_are_summed_once(spark):
    plays = spark.createDataFrame([("u", "b", "train", 2), ("u", "a", "train", 3), ("u", "c", "train", 1), ("u", "c", "train", 1)],
                                  "user_id string, track_id string, split string, count bigint")
    songs = spark.createDataFrame([("a", "a"), ("b", "a")], "track_id string, song_id string")
    merged = up.merge_plays(plays, songs)
    assert sorted(map(tuple, merged.collect())) == [("u", "a", "train", 5), ("u", "c", "train", 2)]
    assert merged._jdf.queryExecution().optimizedPlan().toString().count("Aggregate") == 1


def test_songs_ignore_case_and_outer_space(spark):
    tracks = spark.createDataFrame([("t3", "a", " Intro"), ("t2", "a", "INTRO　"), ("t1", "b", "Intro"), ("t4", "a", " "),
                                    ("t5", "a", ""), ("t6", None, "Intro"), ("t7", "a", None)], "track_id string, artist_id string, title string")
    assert {r.track_id: r.song_id for r in up.songs(tracks).collect()} == {
        "t3": "t2", "t2": "t2", "t1": "t1", "t4": "t4", "t5": "t5", "t6": "t6", "t7": "t7"}


def test_new_splits_hold_out_half_the_tracks_of_some_users(spark):
    plays = spark.range(60_000).select(F.concat(F.lit("u"), F.col("id") % 12_000).alias("user_id"),
                                       (F.col("id") % 7919).cast("string").alias("track_id"), F.lit(2).cast("bigint").alias("count"))
    split = up.split_plays(plays.union(plays)).collect()
    assert len({(r.user_id, r.track_id) for r in split}) == len(split) == 60_000 and {r["count"] for r in split} == {4}
    held = Counter((r.user_id, r.split) for r in split if r.split != "train")
    assert set(held.values()) == {2}  # of five
    assert len({u for u, _ in held}) == len(held)
    shares = Counter(s for _, s in held)
    assert all(0.085 < shares[s] / 12_000 < 0.115 for s in ("validation", "test"))
    assert {tuple(r) for r in up.split_plays(plays.union(plays).orderBy("track_id")).collect()} == {tuple(r) for r in split}
    assert {tuple(r) for r in up.split_plays(plays.union(plays), seed=1).collect()} != {tuple(r) for r in split}
