"""Queries over the ``people`` table (first_name, last_name, income, zipcode),
the same on a CSV or a Parquet source."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.relational import top_k

PEOPLE_SCHEMA = "first_name string, last_name string, income float, zipcode int"


def avg_income_by_zip(people: DataFrame) -> DataFrame:
    """Mean income per zip code (null zip codes form one group)."""
    return people.groupBy("zipcode").agg(F.avg(F.col("income").cast("double")).alias("avg_income"))


def max_income_by_name(people: DataFrame) -> DataFrame:
    """Largest income per last name, names compared exactly as stored."""
    return people.groupBy("last_name").agg(F.max("income").alias("max_income"))


def filter_name_income(people: DataFrame, name: str = "Anna", at_least: float = 70000) -> DataFrame:
    """People with exactly this first name and at least this income.  Both
    predicates reach the Parquet scan as pushed filters."""
    return people.filter((F.col("first_name") == name) & (F.col("income") >= at_least))


def first_people(people: DataFrame, k: int = 5) -> DataFrame:
    """The first ``k`` people by last name, then first name (ties broken by
    income and zip code, nulls first)."""
    order = [F.asc("last_name"), F.asc("first_name"), F.asc_nulls_first("income"),
             F.asc_nulls_first("zipcode")]
    return top_k(people, order, k)
