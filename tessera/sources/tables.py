"""Named tables stored as one Parquet folder or file each under a root path."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


# Declared schemas of the tables the jobs read, in stored column order.
TABLE_SCHEMAS = {
    "artists": "artist_id string, artist_name string",
    "tracks": "track_id string, title string, release string, year int, duration float, artist_id string",
    "artist_term": "artist_id string, term string",
    "plays": "user_id string, track_id string, count bigint, split string, __index_level_0__ bigint",
    "factors": "side string, id string, features array<float>",
    "daily_lines": "file_name string, line string",
    "people": "first_name string, last_name string, income float, zipcode int",
    "sailors": "sid bigint, sname string, rating bigint, age double",
    "reserves": "sid bigint, bid bigint, date string",
    "boats": "bid bigint, bname string, color string",
    "movies": "name string, genre string",
    "matrix_lines": "file_name string, line string",
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, root: str, name: str, schema: str | None = None) -> DataFrame:
    """Scan ``<root>/<name>.parquet``; Catalyst prunes columns and pushes filters.

    Known tables are read with their declared schema (or ``schema``), so no
    file footer is read to infer one, which matters for short queries over
    many files.
    """
    schema = schema or TABLE_SCHEMAS.get(name)
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(table_path(root, name))


def load_tables(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    return [load_table(spark, root, n) for n in names]
