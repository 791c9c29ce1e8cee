"""Parquet and text sinks, including layouts that help later scans and joins.

Each writer returns the path or table name it wrote, so callers can read the
result back.  None of them removes anything except through Spark's own
``overwrite`` mode when the caller asks for it.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections import Counter
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def write_parquet(df: DataFrame, path: str, mode: str = "error", **options: str) -> str:
    """Plain Parquet save; ``mode='error'`` refuses to replace an existing path."""
    df.write.mode(mode).options(**options).parquet(path)
    return path


def write_sorted(df: DataFrame, path: str, cols: Sequence[str | Column],
                 mode: str = "error") -> str:
    """Globally sort, then save: files in name order hold ascending,
    non-overlapping key ranges, so Parquet row-group statistics let filters
    on the leading sort column skip most of the data.

    The sort is a range-partitioned shuffle (sampled boundaries), not a
    single-task sort.
    """
    df.orderBy(*cols).write.mode(mode).parquet(path)
    return path


def write_hash_clustered(df: DataFrame, path: str, cols: Sequence[str],
                         mode: str = "error") -> str:
    """Hash-partition on ``cols`` so every key combination lands in one file
    (null is a key value like any other)."""
    df.repartition(*cols).write.mode(mode).parquet(path)
    return path


def write_n_files(df: DataFrame, path: str, n: int, mode: str = "error") -> str:
    """Spread rows over exactly ``n`` files (as many as rows, if fewer) whose row counts differ by one at most.

    Each split's rows are numbered after those of the splits before it, so one
    pass counts and one writes, without a sort.
    """
    split = F.spark_partition_id()
    counts = df.groupBy(split.alias("_split")).count().orderBy("_split").collect()  # a row per split
    starts = accumulate((r["count"] for r in counts), initial=0)
    offsets = df.sparkSession.createDataFrame([(r["_split"], start) for r, start in zip(counts, starts)], "_split int, _start bigint")
    # The lower 33 bits of the id number the rows within their split.
    at = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    numbered = df.withColumn("_split", split).withColumn("_at", at).join(F.broadcast(offsets), "_split", "left")
    file = F.pmod(F.coalesce("_start", F.lit(0)) + F.col("_at"), F.lit(n)).cast("int")
    numbered.repartitionById(n, file).select(*df.columns).write.mode(mode).parquet(path)
    return path


def _stripes(c: str, sample: list, n: int) -> tuple[Column, list]:
    """In which of ``n`` value ranges that hold about as many rows each a column's value lies,
    as an expression and for the sampled values."""
    known = sorted(v for v in sample if v is not None)
    bounds = sorted({known[len(known) * i // n] for i in range(1, n)}) if known else []
    stripe = sum((F.coalesce(F.col(c) >= F.lit(b), F.lit(False)).cast("int") for b in bounds), F.lit(0))
    return stripe, [0 if v is None else bisect_right(bounds, v) for v in sample]


def write_for_lookups(df: DataFrame, path: str, cols: tuple[str, str], stripes: int | None = None,
                      false_positives: float = 1e-4, sample_rows: int = 20_000, mode: str = "error") -> str:
    """Store rows once so that a lookup by either of two columns reads few of them.

    Both columns are cut into ``stripes`` value ranges, and each pair of ranges
    is a file.  A value of either column then lies in one file of ``stripes``,
    whose statistics show it.  Bloom filters let readers skip files that have the
    range but not the value.  By default there are 10 stripes, more if files would pass
    about 4 million rows, 64 at most.  Ranges come from ``sample_rows`` rows.  A pair that is
    common in them, such as a frequent value, is spread over several files.
    """
    stripes = stripes or min(64, max(10, math.isqrt(df.count() // 4_000_000) + 1))
    sample = df.select(*cols).orderBy(F.rand(42)).limit(sample_rows).collect()
    (first, a), (second, b) = (_stripes(c, [r[c] for r in sample], stripes) for c in cols)
    seen = Counter(x * stripes + y for x, y in zip(a, b))
    files = [max(1, round(seen[cell] * stripes**2 / (4 * max(1, len(sample))))) for cell in range(stripes**2)]
    starts = list(accumulate(files, initial=0))
    cell = first * stripes + second + 1
    known = F.array(*[F.struct(F.lit(s).alias("start"), F.lit(n).alias("n")) for s, n in zip(starts, files)])
    target = F.element_at(known, cell)
    file = (target["start"] + F.pmod(F.monotonically_increasing_id(), target["n"])).cast("int")
    writer = (df.withColumn("_file", file).repartitionById(starts[-1], F.col("_file")).drop("_file")
              .sortWithinPartitions(*cols).write.mode(mode))
    for c in cols:
        # Readers use the filter of a column only if its values aren't stored as a dictionary.
        writer = (writer.option(f"parquet.bloom.filter.enabled#{c}", "true").option(f"parquet.enable.dictionary#{c}", "false")
                  .option(f"parquet.bloom.filter.fpp#{c}", str(false_positives))
                  .option("parquet.bloom.filter.adaptive.enabled", "true")  # no larger than the values need
                  .option(f"parquet.bloom.filter.candidates.number#{c}", "11"))
    writer.parquet(path)
    return path


def write_partitioned(df: DataFrame, path: str, cols: Sequence[str],
                      mode: str = "error") -> str:
    """One directory per value of ``cols``; filters on them prune directories.

    Rows of one value are brought together first, so there are few files per
    value; Spark splits a value that is large, so that several tasks write it.
    Directory names can't tell an empty text from null, so a column that holds
    both is refused.
    """
    texts = [c for c in cols if df.schema[c].dataType.simpleString() == "string"]
    mixed = df.agg(F.lit(True).alias("any"), *[(F.bool_or(F.col(c).isNull()) & F.bool_or(F.col(c) == "")).alias(c) for c in texts]).first()
    if any(mixed[c] for c in texts):
        raise ValueError(f"a column of {texts} has both nulls and empty texts")
    df.hint("rebalance", *map(F.col, cols)).write.mode(mode).partitionBy(*cols).parquet(path)
    return path


def read_partitioned(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Read a partitioned folder back.  With a schema the partition columns keep
    their declared type (no inference that would turn ``'007'`` into 7)."""
    reader = spark.read
    if schema:
        reader = reader.schema(schema)
    return reader.parquet(path)


def write_bucketed(df: DataFrame, table: str, key: str, n_buckets: int, path: str,
                   mode: str = "error") -> str:
    """Save as a catalog table bucketed and sorted on ``key``.

    Joins and aggregations on ``key`` between tables with the same bucket
    count then plan without a shuffle.  The data lives at ``path``.  Rows of one
    bucket are brought together first, and only a large bucket has several files.
    """
    bucket = F.pmod(F.hash(key), F.lit(n_buckets))
    gathered = df.withColumn("_bucket", bucket).hint("rebalance", F.col("_bucket")).drop("_bucket")
    (gathered.write.mode(mode).bucketBy(n_buckets, key).sortBy(key)
       .option("path", path).saveAsTable(table))
    return table


def write_delimited(df: DataFrame, path: str, sep: str = "\t",
                    split_by: Sequence[str] | None = None, single_file: bool = False,
                    mode: str = "error") -> str:
    """Save rows as delimited text part files (no quoting; nulls as empty
    fields).  ``split_by`` writes one folder per value; ``single_file`` merges
    each output folder into one file and is meant for small results only.
    """
    split_by = list(split_by or [])
    value_cols = [c for c in df.columns if c not in split_by]
    line = F.concat_ws(sep, *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in value_cols])
    out = df.select(*split_by, line.alias("value"))
    if single_file:
        out = out.repartition(*split_by) if split_by else out.coalesce(1)
    writer = out.write.mode(mode)
    if split_by:
        writer = writer.partitionBy(*split_by)
    writer.text(path)
    return path
