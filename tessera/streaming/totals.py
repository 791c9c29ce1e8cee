"""Running aggregates over a folder of arriving Parquet files.

The stream reads new files only, aggregates them into Spark's checkpointed
state store and, after every micro-batch, writes the keys whose totals changed
to ``<table>/batch=<id>``.  A batch that is re-run after a failure has the
same id and input, so it overwrites its own folder with the same rows: no
input is lost or counted twice across stops and restarts.  The current table
is, per key, the row of the latest batch that touched it.  ``compact_totals``
saves it as a snapshot now and then, so that reading it scans the snapshot and
later batches only.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

SNAPSHOTS = "_snapshots"  # Spark skips folders with a leading underscore when it reads the batches


def start_running_totals(spark: SparkSession, source: str, schema: StructType,
                         transform: Callable[[DataFrame], DataFrame], keys: Sequence[str],
                         aggregates: Sequence[Column], table: str, checkpoint: str,
                         available_now: bool = True, max_files_per_trigger: int | None = None
                         ) -> StreamingQuery:
    """Start (or resume from ``checkpoint``) the stream of totals into ``table``.

    ``transform`` turns raw rows into the rows to aggregate; ``aggregates``
    must be mergeable (sums and counts), so the state holds one row per key.
    With ``available_now`` the query processes what has arrived and stops.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    rows = transform(reader.parquet(source))
    totals = rows.groupBy(*keys).agg(*aggregates)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{table}/batch={batch_id}")

    writer = (totals.writeStream.outputMode("update").foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_totals(spark: SparkSession, table: str, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """The current totals: per key, the values written by the latest batch."""
    return _latest(_written(spark, table), keys, values)


def compact_totals(spark: SparkSession, table: str, keys: Sequence[str], values: Sequence[str]) -> None:
    """Save the totals up to the last finished batch as a snapshot.

    The stream may run meanwhile.  A snapshot counts once it is complete, and
    batch folders stay as they are, so a failure here loses nothing.
    """
    last = max(_finished(spark, table), default=-1)
    if last > max(_finished(spark, f"{table}/{SNAPSHOTS}"), default=-1):
        totals = _latest(_written(spark, table).filter(F.col("batch") <= last), keys, values)
        totals.write.mode("overwrite").parquet(f"{table}/{SNAPSHOTS}/batch={last}")


def _finished(spark: SparkSession, folder: str) -> list[int]:
    """Numbers of the batches under ``folder`` that were written to the end."""
    marks = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder}/batch=*/_SUCCESS")
    found = marks.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(marks)
    return [int(f.getPath().getParent().getName().removeprefix("batch=")) for f in found or []]


def _written(spark: SparkSession, table: str) -> DataFrame:
    """Rows of the last snapshot, if any, and of all later batches."""
    batches = spark.read.parquet(table)
    last = max(_finished(spark, f"{table}/{SNAPSHOTS}"), default=None)
    if last is None:
        return batches
    snapshot = spark.read.parquet(f"{table}/{SNAPSHOTS}/batch={last}")
    return batches.filter(F.col("batch") > last).unionByName(snapshot.withColumn("batch", F.lit(last)))


def _latest(written: DataFrame, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    latest = F.max_by(F.struct(*values), F.col("batch"))
    return written.groupBy(*keys).agg(latest.alias("_v")).select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])
