"""Keeping the catalogue and the plays fit for training: broken links, songs
listed twice, and held-out plays."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.text import WHITESPACE_CLASS


def check_rows(df: DataFrame, key: str | None = None, known: DataFrame | None = None) -> DataFrame:
    """The different rows of ``df``, how often each occurs (``_n``) and whether
    its ``key`` is in the same column of ``known`` (``_linked``).

    Copies are counted before the join, so a row that repeats often is joined once.
    """
    rows = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    if known is None:
        return rows.withColumn("_linked", F.lit(True))
    found = known.select(key).distinct().withColumn("_found", F.lit(True))
    return rows.join(found, key, "left").select(*df.columns, "_n", F.col("_found").isNotNull().alias("_linked"))


def kept_rows(checked: DataFrame) -> DataFrame:
    return checked.filter("_linked").drop("_n", "_linked")


def rows_set_aside(checked: DataFrame) -> DataFrame:
    """Rows that aren't kept, with the ``reason`` and the number of ``copies`` set aside."""
    copies = F.col("_n") - F.col("_linked").cast("int")
    reason = F.when(F.col("_linked"), "repeated").otherwise("unlinked")
    return checked.withColumn("reason", reason).withColumn("copies", copies).filter("copies > 0").drop("_n", "_linked")


def count_checked(checked: DataFrame) -> DataFrame:
    def total(n: Column, linked: bool) -> Column:
        return F.coalesce(F.sum(F.when(F.col("_linked") == linked, n)), F.lit(0))

    return checked.agg(F.coalesce(F.sum("_n"), F.lit(0)).alias("n_rows"), total(F.col("_n"), False).alias("n_unlinked"),
                       total(F.col("_n") - 1, True).alias("n_repeated"), total(F.lit(1), True).cast("bigint").alias("n_kept"))


def songs(tracks: DataFrame) -> DataFrame:
    """``track_id, song_id``: tracks of one artist with the same title, but for case and outer
    white space, are one song, named by its smallest track id.  Tracks without an artist or title stand alone."""
    title = F.lower(F.regexp_replace("title", f"^[{WHITESPACE_CLASS}]+|[{WHITESPACE_CLASS}]+$", ""))
    listed = tracks.select("track_id", "artist_id", title.alias("name")).distinct()
    named = listed.filter((F.col("name") != "") & F.col("artist_id").isNotNull())
    first = named.groupBy("artist_id", "name").agg(F.min("track_id").alias("song_id"))
    return listed.join(first, ["artist_id", "name"], "left").select("track_id", F.coalesce("song_id", "track_id").alias("song_id"))


def merge_plays(plays: DataFrame, songs: DataFrame) -> DataFrame:
    """Plays per user, song and split; tracks that ``songs`` lacks stay as they are.

    Only tracks that get another id are joined, which are few, and plays are summed once, after that.
    """
    renamed = songs.filter(F.col("song_id") != F.col("track_id"))
    song = F.coalesce("song_id", "track_id").alias("song_id")
    return plays.join(renamed, "track_id", "left").groupBy("user_id", song, "split").agg(F.sum("count").alias("count"))


def split_plays(plays: DataFrame, validation: float = 0.1, test: float = 0.1, held_out: float = 0.5, seed: int = 42) -> DataFrame:
    """Plays per user and track with a ``split``.

    ``validation`` and ``test`` are the shares of users that have ``held_out`` of
    their tracks held out.  Users and tracks are drawn by hashes of their ids and
    ``seed``, so the order and storage of rows don't matter.
    """
    pairs = plays.groupBy("user_id", "track_id").agg(F.sum("count").alias("count"))
    draw = F.pmod(F.xxhash64("user_id", F.lit(seed)), F.lit(1_000_000)) / 1_000_000
    own = F.when(draw < validation, "validation").when(draw < validation + test, "test")
    user = Window.partitionBy("user_id")
    place = F.row_number().over(user.orderBy(F.xxhash64("track_id", "user_id", F.lit(seed)), "track_id"))
    drawn = pairs.withColumn("own", own)
    held = (drawn.filter(F.col("own").isNotNull()).withColumn("place", place).withColumn("m", F.count(F.lit(1)).over(user))
            .select("user_id", "track_id", "count",
                    F.when(F.col("place") <= F.floor(F.col("m") * held_out), F.col("own")).otherwise("train").alias("split")))
    return held.unionByName(drawn.filter(F.col("own").isNull()).select("user_id", "track_id", "count", F.lit("train").alias("split")))
