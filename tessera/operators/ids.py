"""Dense, zero-based ids assigned in a chosen order, without a single-task
window and without collecting labels on the driver.

The rows are range-partitioned and sorted by the order, each row takes
``monotonically_increasing_id`` (partition index in the high bits, position
in the low 33), and a table of per-partition row counts gives each partition
its offset.  That table has one row per partition, so broadcasting it is
bounded by the partition count, not by the data.  The sorted rows are
written once to the shared checkpoint folder and read back, so recomputation
after a lost executor cannot renumber them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import scratch_path

INT_MAX = 2**31 - 1


def dense_index(df: DataFrame, order: Sequence[Column], idx_col: str = "idx") -> DataFrame:
    """``df`` plus ``idx_col``: 0, 1, 2, ... following ``order`` (which must be
    total for the numbering to be deterministic)."""
    spark = df.sparkSession
    work = scratch_path(spark, "dense-index")
    (df.orderBy(*order)
     .withColumn("_mid", F.monotonically_increasing_id())
     .withColumn("_pid", F.spark_partition_id())
     .write.mode("error").parquet(work))
    numbered = spark.read.parquet(work)
    counts = numbered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", "_first",
                            F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    idx = F.col("_offset") + F.col("_mid") - F.col("_first")
    return (numbered.join(F.broadcast(offsets), "_pid")
            .select(*df.columns, idx.alias(idx_col)))


def frequency_dictionary(df: DataFrame, col: str, idx_col: str = "idx") -> DataFrame:
    """Ids of ``col`` numbered by descending row count, ties by id in binary
    order: ``(col, idx int)``.  Nulls are not numbered.  Counting combines
    map-side, so a hot id costs one partial row per task."""
    counts = (df.filter(F.col(col).isNotNull()).groupBy(col)
              .agg(F.count(F.lit(1)).alias("_rows")))
    numbered = dense_index(counts, [F.desc("_rows"), F.asc(col)], idx_col)
    return numbered.select(col, F.col(idx_col).cast("int").alias(idx_col))


def ordered_dictionary(df: DataFrame, col: str, idx_col: str = "idx") -> DataFrame:
    """Distinct non-null values of ``col`` numbered in ascending order."""
    values = df.select(col).filter(F.col(col).isNotNull()).distinct()
    numbered = dense_index(values, [F.asc(col)], idx_col)
    return numbered.select(col, F.col(idx_col).cast("int").alias(idx_col))
