"""People-table jobs: grouped aggregates, filters, top rows and layout
rewrites whose effect on later scans can be measured."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import storage as st
from tessera.session import scratch_path
from tessera.sources import writers
from tessera.sources.files import read_csv_typed
from tessera.sources.tables import load_table

ANNA = "Anna"
INCOME_FLOOR = 70000
SORT_COLUMNS = ("last_name", "income")
CLUSTER_COLUMNS = ("last_name", "zipcode")
PARTITION_COLUMN = "first_name"
LOOKUP_COLUMNS = ("last_name", "zipcode")
N_FILES = 10


def people(spark: SparkSession, root: str, csv: str | None = None) -> DataFrame:
    """The people table with its declared schema, from Parquet or from a CSV file with a header."""
    if csv:
        return read_csv_typed(spark, csv, st.PEOPLE_SCHEMA, header=True)
    return load_table(spark, root, "people", st.PEOPLE_SCHEMA)


def avg_income_by_zip(spark: SparkSession, root: str, csv: str | None = None) -> DataFrame:
    return st.avg_income_by_zip(people(spark, root, csv))


def max_income_by_name(spark: SparkSession, root: str, csv: str | None = None) -> DataFrame:
    return st.max_income_by_name(people(spark, root, csv))


def filter_name_income(spark: SparkSession, root: str, csv: str | None = None) -> DataFrame:
    return st.filter_name_income(people(spark, root, csv), ANNA, INCOME_FLOOR)


def first_people(spark: SparkSession, root: str) -> DataFrame:
    return st.first_people(people(spark, root))


def csv_to_parquet(spark: SparkSession, csv_path: str, out: str, schema: str = st.PEOPLE_SCHEMA,
                   header: bool = True, mode: str = "error") -> DataFrame:
    """Convert a CSV file read with a header and a declared schema to Parquet
    (failing if ``out`` exists unless ``mode='overwrite'``); returns the
    Parquet table read back."""
    writers.write_parquet(read_csv_typed(spark, csv_path, schema, header=header), out, mode=mode)
    return spark.read.parquet(out)


def write_people_sorted(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    out = out or scratch_path(spark, "people-sorted")
    writers.write_sorted(people(spark, root), out, list(SORT_COLUMNS))
    return spark.read.parquet(out)


def write_people_hash_clustered(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    out = out or scratch_path(spark, "people-clustered")
    writers.write_hash_clustered(people(spark, root), out, list(CLUSTER_COLUMNS))
    return spark.read.parquet(out)


def write_people_n_files(spark: SparkSession, root: str, out: str | None = None,
                         n: int = N_FILES) -> DataFrame:
    out = out or scratch_path(spark, f"people-{n}-files")
    writers.write_n_files(people(spark, root), out, n)
    return spark.read.parquet(out)


def write_people_partitioned(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    src = people(spark, root)
    out = out or scratch_path(spark, "people-partitioned")
    writers.write_partitioned(src, out, [PARTITION_COLUMN])
    back = writers.read_partitioned(spark, out, st.PEOPLE_SCHEMA).select(*src.columns)
    # First names are never null, but the directory of an empty one reads as null.
    return back.withColumn(PARTITION_COLUMN, F.coalesce(PARTITION_COLUMN, F.lit("")))


def write_people_for_lookups(spark: SparkSession, root: str, out: str | None = None,
                             cols: tuple[str, str] = LOOKUP_COLUMNS) -> DataFrame:
    """Store people once for lookups by last name and by zip code, each of which reads few files."""
    out = out or scratch_path(spark, "people-lookups")
    writers.write_for_lookups(people(spark, root), out, cols)
    return spark.read.parquet(out)


AVG_INCOME_BY_ZIP_SQL = "SELECT zipcode, avg(income::DOUBLE) AS avg_income FROM people GROUP BY zipcode"

MAX_INCOME_BY_NAME_SQL = "SELECT last_name, max(income) AS max_income FROM people GROUP BY last_name"

FILTER_NAME_INCOME_SQL = "SELECT * FROM people WHERE first_name = 'Anna' AND income >= 70000"

FIRST_PEOPLE_SQL = """
SELECT row_number() OVER (ORDER BY last_name, first_name, income NULLS FIRST, zipcode NULLS FIRST)::INT AS rank,
       first_name, last_name, income, zipcode
FROM people ORDER BY last_name, first_name, income NULLS FIRST, zipcode NULLS FIRST LIMIT 5
"""

PEOPLE_ROWS_SQL = "SELECT first_name, last_name, income, zipcode FROM people"
