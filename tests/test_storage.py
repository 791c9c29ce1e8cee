"""People queries and the layout writers' physical guarantees."""

from __future__ import annotations

import glob
import os

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tessera.operators import storage as st
from tessera.plans import storage as plans
from tessera.sources import writers
from tests.conftest import assert_matches_sql

JOBS = [
    ("avg_income_by_zip", plans.AVG_INCOME_BY_ZIP_SQL),
    ("max_income_by_name", plans.MAX_INCOME_BY_NAME_SQL),
    ("filter_name_income", plans.FILTER_NAME_INCOME_SQL),
    ("first_people", plans.FIRST_PEOPLE_SQL),
]


@pytest.mark.parametrize("name,sql", JOBS, ids=[j[0] for j in JOBS])
def test_job_matches_sql(spark, odd, name, sql):
    assert_matches_sql(getattr(plans, name)(spark, odd), odd, sql)


def _files(path):
    return sorted(glob.glob(os.path.join(path, "**", "*.parquet"), recursive=True))


def test_filter_reaches_the_scan(spark, small):
    plan = plans.filter_name_income(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(first_name), IsNotNull(income), EqualTo(first_name,Anna)" in plan


def test_sorted_files_hold_ordered_ranges(spark, odd, tmp_path):
    out = str(tmp_path / "sorted")
    # Keep the range partitions apart so the ordering across files is tested.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        back = plans.write_people_sorted(spark, odd, out)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert_matches_sql(back, odd, plans.PEOPLE_ROWS_SQL)
    keys = []
    for f in _files(out):
        t = pq.read_table(f, columns=["last_name", "income"]).to_pylist()
        keys.extend((r["last_name"], float("-inf") if r["income"] is None else r["income"]) for r in t)
    assert keys == sorted(keys)
    assert len(_files(out)) > 1


def test_hash_clustered_keeps_each_pair_in_one_file(spark, odd, tmp_path):
    out = str(tmp_path / "clustered")
    back = plans.write_people_hash_clustered(spark, odd, out)
    assert_matches_sql(back, odd, plans.PEOPLE_ROWS_SQL)
    seen = {}
    for f in _files(out):
        for r in pq.read_table(f, columns=["last_name", "zipcode"]).to_pylist():
            key = (r["last_name"], r["zipcode"])
            assert seen.setdefault(key, f) == f


@pytest.mark.parametrize("n", [10, 100])
def test_n_files_are_even(spark, odd, tmp_path, n):
    out = str(tmp_path / f"n{n}")
    back = plans.write_people_n_files(spark, odd, out, n)
    assert_matches_sql(back, odd, plans.PEOPLE_ROWS_SQL)
    files = _files(out)
    total = back.count()
    assert len(files) == n
    assert max(pq.read_metadata(f).num_rows for f in files) <= 2 * total / n


def test_partitioned_write_prunes_directories(spark, odd, tmp_path):
    out = str(tmp_path / "parts")
    back = plans.write_people_partitioned(spark, odd, out)
    assert_matches_sql(back, odd, plans.PEOPLE_ROWS_SQL)
    anna = writers.read_partitioned(spark, out, st.PEOPLE_SCHEMA).filter(F.col("first_name") == "Anna")
    plan = anna._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(first_name" in plan and "= Anna)]" in plan
    files = [r.path for r in anna.select(F.col("_metadata.file_path").alias("path")).distinct().collect()]
    assert files and all("first_name=Anna/" in f for f in files)


def test_csv_to_parquet_refuses_to_overwrite(spark, tmp_path):
    csv = tmp_path / "people.csv"
    # Made-up people rows: a leading blank, a quoted comma, a null income and a bad number.
    csv.write_text('first_name,last_name,income,zipcode\n Anna,"Lee, Jr",70000.5,10001\nBob,Ng,,x\n')
    out = str(tmp_path / "people.parquet")
    rows = [tuple(r) for r in plans.csv_to_parquet(spark, str(csv), out).collect()]
    assert sorted(rows, key=str) == sorted([(" Anna", "Lee, Jr", 70000.5, 10001), ("Bob", "Ng", None, None)], key=str)
    with pytest.raises(Exception):
        plans.csv_to_parquet(spark, str(csv), out)
    assert plans.csv_to_parquet(spark, str(csv), out, mode="overwrite").count() == 2


def test_files_do_not_grow_with_tasks(spark, tmp_path):
    rows = spark.range(0, 4000, 1, 16).selectExpr("id", "concat('name', id % 40) AS name")
    parts = str(tmp_path / "parts")
    writers.write_partitioned(rows, parts, ["name"])
    assert len(_files(parts)) == 40
    table = writers.write_bucketed(rows, "few_files", "id", 8, str(tmp_path / "buckets"))
    assert len(_files(str(tmp_path / "buckets"))) == 8
    assert spark.table(table).columns == rows.columns and spark.table(table).count() == 4000
    spark.sql(f"DROP TABLE {table}")


def test_lookups_by_either_column_read_few_rows(spark, tmp_path):
    # Made up: 300 names with even numbers, 400 zip codes in steps of ten, and some nulls.
    people = spark.range(40_000).select(
        F.concat(F.lit("n"), F.lpad((F.xxhash64("id") % 300 * 2 + 600).cast("string"), 4, "0")).alias("last_name"),
        F.when(F.col("id") % 50 > 0, F.xxhash64("id", F.lit(1)) % 400 * 10 + 50_000).cast("int").alias("zipcode"), "id")
    out = writers.write_for_lookups(people, str(tmp_path / "lookups"), ("last_name", "zipcode"))
    assert spark.read.parquet(out).exceptAll(people).isEmpty() and spark.read.parquet(out).count() == 40_000
    con = duckdb.connect()
    sizes = dict(con.execute(f"SELECT DISTINCT file_name, num_rows FROM parquet_file_metadata('{out}/*.parquet')").fetchall())

    def rows_read(column, value):
        probe = f"SELECT file_name, bloom_filter_excludes FROM parquet_bloom_probe('{out}/*.parquet', '{column}', ?)"
        return sum(sizes[file] for file, excluded in con.execute(probe, [value]).fetchall() if not excluded)

    for column, there, absent in (("last_name", "n0600", "n0601"), ("zipcode", 50_000, 50_005)):
        assert 0 < rows_read(column, there) <= 10_000
        assert rows_read(column, absent) == 0
