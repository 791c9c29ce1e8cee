"""Layouts, sources and totals on rows that are easy to get wrong."""

from __future__ import annotations

import glob

import pytest

from tessera.operators.climate import annual_precipitation
from tessera.operators.sailing import reservations_per_color
from tessera.plans import storage
from tessera.session import shared_dir
from tessera.sources.writers import write_n_files, write_partitioned

PEOPLE = [("Anna", "A", 80000.0, 1), ("", "B", 1.5, 1), ("Bo", "B", None, None), ("Anna", "C, \"x\"", 70000.0, 2)] * 50


@pytest.fixture(scope="module")
def people_root(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("people"))
    df = spark.createDataFrame(PEOPLE, "first_name string, last_name string, income float, zipcode int")
    df.write.parquet(f"{root}/people.parquet")
    df.coalesce(1).write.option("header", True).option("escape", '"').csv(f"{root}/csv")
    return root


def test_exactly_n_files_from_many_splits(spark, tmp_path):
    write_n_files(spark.range(400).repartition(20), str(tmp_path / "n"), 150)
    files = glob.glob(str(tmp_path / "n" / "part-*"))
    assert len(files) == 150 and {spark.read.parquet(f).count() for f in files[:9]} <= {2, 3}


def test_empty_names_survive_partitioning(spark, people_root, tmp_path):
    back = storage.write_people_partitioned(spark, people_root)
    assert sorted(map(str, back.collect())) == sorted(map(str, storage.people(spark, people_root).collect()))
    with pytest.raises(ValueError):
        write_partitioned(spark.createDataFrame([("",), (None,)], "a string").selectExpr("a", "1 as b"), str(tmp_path / "p"), ["a"])


@pytest.mark.parametrize("job", [storage.avg_income_by_zip, storage.max_income_by_name, storage.filter_name_income])
def test_csv_gives_what_parquet_gives(spark, people_root, job):
    assert sorted(map(str, job(spark, people_root, csv=f"{people_root}/csv").collect())) == \
        sorted(map(str, job(spark, people_root).collect()))


def test_csv_is_read_in_several_tasks(spark, people_root):
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        assert storage.people(spark, people_root, csv=f"{people_root}/csv").rdd.getNumPartitions() > 1
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)


def test_repeated_and_revised_days_count_once(spark):
    rows = [("s", 2000, 1, 1, "PRCP", 10), ("s", 2000, 1, 1, "PRCP", 10), ("s", 2000, 1, 1, "PRCP", 12), ("s", 2000, 1, 2, "PRCP", 5)]
    valid = spark.createDataFrame(rows, "station_id string, year int, month int, day int, element string, value int")
    assert [tuple(r) for r in annual_precipitation(valid).collect()] == [("s", 2000, 17, 2, 12)]


def test_colours_without_reservations(spark):
    boats = spark.createDataFrame([(1, " red"), (2, " blue")], "bid long, color string")
    got = reservations_per_color(spark.createDataFrame([(7, 1), (7, 1), (8, None)], "sid long, bid long"), boats)
    assert {tuple(r) for r in got.collect()} == {(" red", 2, 1), (" blue", 0, 0)}


def test_clusters_need_a_shared_folder():
    class Context:
        master = "spark://host:7077"

        def getConf(self):
            return {}

        def getCheckpointDir(self):
            return None

    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_dir(type("Session", (), {"sparkContext": Context()})())
