"""Annual mean temperatures kept current while station files arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tessera.operators import climate as cl
from tessera.streaming.totals import compact_totals, read_totals, start_running_totals

KEYS = ["year", "element"]
VALUES = ["total", "n_obs"]


def _temperatures(lines: DataFrame) -> DataFrame:
    valid = cl.valid_observations(cl.parse_daily_lines(lines))
    return valid.filter(F.col("element").isin(list(cl.TEMPERATURE_ELEMENTS)))


def start_annual_means(spark: SparkSession, source: str, schema: StructType, table: str,
                       checkpoint: str, **options) -> StreamingQuery:
    """Keep per (year, element) sums and counts of valid temperatures; the
    mean is taken when the table is read, so partial sums merge exactly."""
    return start_running_totals(
        spark, source, schema, _temperatures, KEYS,
        [F.sum(F.col("value").cast("bigint")).alias("total"), F.count(F.lit(1)).alias("n_obs")],
        table, checkpoint, **options)


def read_annual_means(spark: SparkSession, table: str) -> DataFrame:
    t = read_totals(spark, table, KEYS, VALUES)
    return t.select("year", "element", (F.col("total") / F.col("n_obs")).alias("mean_tenths"), "n_obs")


def compact_annual_means(spark: SparkSession, table: str) -> None:
    compact_totals(spark, table, KEYS, VALUES)
