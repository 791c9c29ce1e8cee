"""Fixed-width climate parsing and the analyses over it."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from tessera.operators import climate as cl
from tessera.plans import climate as plans
from tests.conftest import assert_matches_sql

JOBS = [
    ("parse_daily_lines", plans.PARSE_DAILY_LINES_SQL),
    ("valid_observations", plans.VALID_OBSERVATIONS_SQL),
    ("daily_quality_report", plans.DAILY_QUALITY_REPORT_SQL),
    ("station_element_coverage", plans.STATION_ELEMENT_COVERAGE_SQL),
    ("annual_mean_by_station", plans.ANNUAL_MEAN_BY_STATION_SQL),
    ("annual_precipitation", plans.ANNUAL_PRECIPITATION_SQL),
    ("temperature_anomalies", plans.TEMPERATURE_ANOMALIES_SQL),
    ("station_element_gaps", plans.STATION_ELEMENT_GAPS_SQL),
    ("daily_weather_table", plans.DAILY_WEATHER_TABLE_SQL),
]


@pytest.mark.parametrize("name,sql", JOBS, ids=[j[0] for j in JOBS])
def test_job_matches_sql(spark, odd, name, sql):
    assert_matches_sql(getattr(plans, name)(spark, odd), odd, sql)


def slot(value: int, m=" ", q=" ", s=" ") -> str:
    return f"{value:5d}{m}{q}{s}"


def lines(spark, *texts):
    return spark.createDataFrame([(t,) for t in texts], "line string")


def test_published_sample_line(spark):
    line = "ACW00011604194901TMAX" + slot(289, s="X") + slot(289, s="X") + slot(283, s="X") \
        + "".join(slot(-9999) for _ in range(28))
    rows = cl.parse_daily_lines(lines(spark, line)).orderBy("day").collect()
    assert len(rows) == 31
    assert [(r.station_id, r.year, r.month, r.element, r.day, r.value, r.measurement, r.quality, r.source)
            for r in rows[:3]] == [("ACW00011604", 1949, 1, "TMAX", d, v, " ", " ", "X")
                                   for d, v in [(1, 289), (2, 289), (3, 283)]]


def test_short_lines_and_trailing_flags(spark):
    header = "USW00000001202302TMIN"
    trimmed = header + slot(-5) + slot(12, q="Q").rstrip()      # last slot ends at its quality flag
    cut = header + slot(7) + "  1"                               # stops inside the second slot
    rows = cl.parse_daily_lines(lines(spark, header, trimmed, trimmed + "   ", cut)).collect()
    got = sorted((r.day, r.value, r.quality, r.source) for r in rows)
    assert got == sorted([(1, -5, " ", " "), (2, 12, "Q", " "), (1, -5, " ", " "), (2, 12, "Q", " "),
                          (1, 7, " ", " "), (2, 1, " ", " ")])


def test_malformed_value_stops_the_job(spark):
    with pytest.raises(Exception, match="malformed value"):
        cl.parse_daily_lines(lines(spark, "USW00000001202302TMAX  1x3   ")).collect()


def test_validity_and_annual_means(spark):
    header = "USW00000001202302"
    data = lines(spark,
                 header + "TMAX" + slot(100) + slot(-9999) + slot(300, q="X") + slot(-20),
                 header + "TMAX" + slot(100) + slot(-9999) + slot(300, q="X") + slot(-20),
                 header + "PRCP" + slot(5) + slot(6),
                 "USW00000002202303TMIN" + slot(-40))
    daily = cl.parse_daily_lines(data)
    report = {r.element: (r.n_slots, r.n_missing, r.n_failed, r.n_valid)
              for r in cl.daily_quality_report(daily).collect()}
    assert report == {"TMAX": (8, 2, 2, 4), "PRCP": (2, 0, 0, 2), "TMIN": (1, 0, 0, 1)}
    means = {(r.year, r.element): (r.mean_tenths, r.n_obs)
             for r in cl.annual_mean_temperature(cl.valid_observations(daily)).collect()}
    assert means == {(2023, "TMAX"): (40.0, 4), (2023, "TMIN"): (-40.0, 1)}


def test_gaps_of_repeated_lines_and_silent_years(spark):
    january = "USW00000001202001TMAX" + "".join(slot(5) for _ in range(10)) + "".join(slot(-9999) for _ in range(21))
    february = "USW00000001202002TMAX" + "".join(slot(5, q="X") for _ in range(31))   # three slots are no days
    december = "USW00000001202212TMAX" + "".join(slot(5) for _ in range(31))
    daily = cl.parse_daily_lines(lines(spark, january, january, february, december))
    got = {r.year: (r.longest_gap, str(r.gap_start)) for r in cl.station_element_gaps(daily).collect()}
    assert got == {2020: (306, "2020-03-01"), 2021: (365, "2021-01-01"), 2022: (334, "2022-01-01")}


def test_weather_of_revised_days(spark):
    header = "USW00000001202302"
    data = lines(spark, header + "TMAX" + slot(10) + slot(-9999), header + "TMAX" + slot(10) + slot(7),
                 header + "TMAX" + slot(20), header + "PRCP" + "".join(slot(3) for _ in range(30)), header + "WIND" + slot(1))
    rows = {r.date.day: r for r in cl.daily_weather(cl.valid_observations(cl.parse_daily_lines(data))).collect()}
    assert len(rows) == 28
    assert (rows[1].tmax, rows[1].prcp, rows[2].tmax, rows[3].tmax) == (15.0, 3.0, 7.0, None)


def test_anomalies_ignore_a_stations_level(spark):
    def station(name, level):
        return [f"{name}{year}07TMAX" + slot(level + 10 * (year - 1970)) for year in (1970, 1971, 2000)]

    data = lines(spark, *station("USW00000001", 0), *station("USW00000002", 500), "USW00000003200007TMAX" + slot(99))
    got = {r.year: (r.mean_anomaly, r.n_obs, r.n_stations)
           for r in cl.temperature_anomalies(cl.valid_observations(cl.parse_daily_lines(data))).collect()}
    assert got == {1970: (-5.0, 2, 2), 1971: (5.0, 2, 2), 2000: (295.0, 2, 2)}


def test_annual_means_match_sql_and_write_one_csv_per_element(spark, odd, tmp_path):
    out = tmp_path / "means"
    df = plans.annual_mean_temperature(spark, odd, str(out))
    assert_matches_sql(df, odd, plans.ANNUAL_MEAN_TEMPERATURE_SQL)
    for element in {r.element for r in df.select("element").distinct().collect()}:
        files = list((out / "csv" / f"element={element}").glob("*.csv"))
        assert len(files) == 1
        assert files[0].read_text().splitlines()[0] == "year,mean_tenths"


@pytest.mark.parametrize("root", ["small", "odd"])
def test_warm_spells_match_sql(spark, root, request):
    path = request.getfixturevalue(root)
    assert_matches_sql(plans.warm_spells(spark, path), path, plans.WARM_SPELLS_SQL)


def test_a_tasks_share_of_days_does_not_grow_with_the_table(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(plans, "LINES_PER_PART", 2, raising=False)
    rows = [("f", f"USW{n:08}202301TMAX" + slot(n)) for n in range(40)]
    spark.createDataFrame(rows, "file_name string, line string").write.parquet(f"{tmp_path}/daily_lines.parquet")
    written = plans.daily_weather_table(spark, str(tmp_path), f"{tmp_path}/weather")
    assert written.count() == 40
    assert written.groupBy(F.input_file_name()).count().agg(F.max("count")).first()[0] < 10


def test_warm_spells_take_days_in_parts_by_the_number_of_lines(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(plans, "LINES_PER_PART", 2, raising=False)
    rows = [("f", f"USW{n:08}202301TMAX" + slot(n)) for n in range(40)]
    spark.createDataFrame(rows, "file_name string, line string").write.parquet(f"{tmp_path}/daily_lines.parquet")
    plan = plans.warm_spells(spark, str(tmp_path))._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"hashpartitioning\(station_id#\d+, date#\d+, 20\)", plan)
