"""Sailing club jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.operators import sailing as sl
from tessera.sources.tables import load_table

EXCLUDED_BOAT = 101


def filter_sailors(spark: SparkSession, root: str) -> DataFrame:
    return sl.filter_sailors(load_table(spark, root, "sailors"))


def reservations_per_sailor(spark: SparkSession, root: str) -> DataFrame:
    return sl.reservations_per_sailor(load_table(spark, root, "reserves"), EXCLUDED_BOAT)


def distinct_boats_per_sailor(spark: SparkSession, root: str) -> DataFrame:
    return sl.distinct_boats_per_sailor(load_table(spark, root, "sailors"),
                                        load_table(spark, root, "reserves"))


def reservations_per_color(spark: SparkSession, root: str) -> DataFrame:
    return sl.reservations_per_color(load_table(spark, root, "reserves"), load_table(spark, root, "boats"))


FILTER_SAILORS_SQL = "SELECT sid, sname, age FROM sailors WHERE rating > 6"

RESERVATIONS_PER_SAILOR_SQL = """
SELECT sid, count(*) AS n FROM reserves WHERE bid IS NOT NULL AND bid <> 101 GROUP BY sid
"""

DISTINCT_BOATS_PER_SAILOR_SQL = """
SELECT s.sid, s.sname, count(DISTINCT r.bid) AS n FROM sailors s JOIN reserves r ON s.sid = r.sid
GROUP BY s.sid, s.sname
"""

BOATS_ROWS_SQL = "SELECT bid::INT AS bid, bname, color FROM boats"

RESERVES_ROWS_SQL = "SELECT bid, date, sid FROM reserves"

RESERVATIONS_PER_COLOR_SQL = """
SELECT b.color, count(r.sid) AS n_reservations, count(DISTINCT r.sid) AS n_sailors
FROM boats b LEFT JOIN reserves r ON r.bid = b.bid GROUP BY b.color
"""
