"""Word counts over a text column and distinct counts over movie genres."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.text import normalize_word, tokens

NO_GENRE = "(no genres listed)"


def words(lines: DataFrame, text_col: str = "text") -> DataFrame:
    """One row per token occurrence, normalised; null texts give nothing."""
    return lines.select(F.explode(tokens(F.col(text_col))).alias("token")) \
        .select(normalize_word(F.col("token")).alias("word"))


def word_count(lines: DataFrame, text_col: str = "text") -> DataFrame:
    """Occurrences per word.  Counting combines map-side, so a frequent word
    costs one partial row per task before the shuffle."""
    return words(lines, text_col).groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def movies_per_genre(movies: DataFrame, sentinel: str = NO_GENRE) -> DataFrame:
    """Distinct movie names per genre, ignoring the no-genre sentinel."""
    return (movies.filter(F.col("genre") != sentinel)
            .groupBy("genre").agg(F.count_distinct("name").alias("n")))
