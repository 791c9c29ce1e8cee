"""Sailing club queries over ``sailors``, ``reserves`` and ``boats``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BOATS_SCHEMA = "bid int, bname string, color string"


def filter_sailors(sailors: DataFrame, above: int = 6) -> DataFrame:
    return sailors.filter(F.col("rating") > above).select("sid", "sname", "age")


def reservations_per_sailor(reserves: DataFrame, exclude: int = 101) -> DataFrame:
    """Reservations of boats other than ``exclude`` per sailor id (unknown
    sailors included, null boats ignored)."""
    return (reserves.filter(F.col("bid").isNotNull() & (F.col("bid") != exclude))
            .groupBy("sid").agg(F.count(F.lit(1)).alias("n")))


def distinct_boats_per_sailor(sailors: DataFrame, reserves: DataFrame) -> DataFrame:
    """Distinct boats each known sailor reserved, with the sailor's name.

    Reservations are reduced to one row per sailor before the join, so the
    join never sees more rows than there are sailors with reservations.
    """
    per_sid = reserves.groupBy("sid").agg(F.count_distinct("bid").alias("n"))
    return sailors.select("sid", "sname").join(per_sid, "sid").select("sid", "sname", "n")


def reservations_per_color(reserves: DataFrame, boats: DataFrame) -> DataFrame:
    """Reservations and distinct sailors per boat colour (colours as stored), 0 for colours without any.

    Reservations are first counted per boat, so the join to the boat list
    sees one row per boat, and distinct sailors are counted from distinct
    (colour, sailor) pairs rather than gathered per colour.
    """
    known = reserves.filter(F.col("bid").isNotNull())
    per_boat = known.groupBy("bid").agg(F.count(F.lit(1)).alias("n"))
    colors = boats.select("bid", "color")
    totals = (colors.join(per_boat, "bid", "left").groupBy("color")
              .agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n_reservations")))
    sailors = (known.select("bid", "sid").distinct().join(colors, "bid")
               .select("color", "sid").distinct().groupBy("color").agg(F.count(F.lit(1)).alias("n_sailors")))
    return (totals.join(sailors, "color", "left")
            .select("color", "n_reservations", F.coalesce("n_sailors", F.lit(0)).alias("n_sailors")))
