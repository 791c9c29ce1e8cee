"""Running per-track play totals over arriving play files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tessera.streaming.totals import compact_totals, read_totals, start_running_totals

KEYS = ["track_id"]
VALUES = ["total_count", "n_rows"]


def start_play_totals(spark: SparkSession, source: str, schema: StructType, table: str,
                      checkpoint: str, **options) -> StreamingQuery:
    """Keep ``track_id, total_count, n_rows`` current in ``table``."""
    return start_running_totals(
        spark, source, schema, lambda df: df.filter(F.col("track_id").isNotNull()), KEYS,
        [F.sum("count").cast("bigint").alias("total_count"), F.count(F.lit(1)).alias("n_rows")],
        table, checkpoint, **options)


def read_play_totals(spark: SparkSession, table: str) -> DataFrame:
    return read_totals(spark, table, KEYS, VALUES)


def compact_play_totals(spark: SparkSession, table: str) -> None:
    compact_totals(spark, table, KEYS, VALUES)
