"""Sailing club queries: the published small-club answers and SQL checks."""

from __future__ import annotations

import pytest

from tessera.operators import sailing as sl
from tessera.plans import sailing as plans
from tests.conftest import assert_matches_sql

JOBS = [
    ("filter_sailors", plans.FILTER_SAILORS_SQL),
    ("reservations_per_sailor", plans.RESERVATIONS_PER_SAILOR_SQL),
    ("distinct_boats_per_sailor", plans.DISTINCT_BOATS_PER_SAILOR_SQL),
    ("reservations_per_color", plans.RESERVATIONS_PER_COLOR_SQL),
]


@pytest.mark.parametrize("name,sql", JOBS, ids=[j[0] for j in JOBS])
def test_job_matches_sql(spark, odd, name, sql):
    assert_matches_sql(getattr(plans, name)(spark, odd), odd, sql)


@pytest.fixture()
def club(spark):
    ratings = {22: 7, 29: 1, 31: 8, 32: 8, 58: 10, 64: 7, 71: 10, 74: 9, 85: 3, 95: 3}
    names = {64: "horatio", 74: "horatio"}
    sailors = spark.createDataFrame([(sid, names.get(sid, f"s{sid}"), r, 30.0) for sid, r in ratings.items()],
                                    "sid long, sname string, rating long, age double")
    boats = {22: [101, 102, 103, 104], 31: [102, 103, 104], 64: [101, 102], 74: [103]}
    reserves = spark.createDataFrame([(sid, bid, "2018-9-5") for sid, bids in boats.items() for bid in bids],
                                     "sid long, bid long, date string")
    return sailors, reserves


def test_published_answers(club):
    sailors, reserves = club
    assert sorted(r.sid for r in sl.filter_sailors(sailors).collect()) == [22, 31, 32, 58, 64, 71, 74]
    assert {r.sid: r.n for r in sl.reservations_per_sailor(reserves).collect()} == {22: 3, 31: 3, 64: 1, 74: 1}
    assert {r.sid: r.n for r in sl.distinct_boats_per_sailor(sailors, reserves).collect()} == \
        {22: 4, 31: 3, 64: 2, 74: 1}


def test_null_boats_count_zero_and_unknown_sailors_drop(spark, club):
    sailors, _ = club
    reserves = spark.createDataFrame([(22, None, None), (999, 101, "2019-1-1")], "sid long, bid long, date string")
    got = [tuple(r) for r in sl.distinct_boats_per_sailor(sailors, reserves).collect()]
    assert got == [(22, "s22", 0)]
