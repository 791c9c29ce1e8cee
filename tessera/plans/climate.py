"""Climate jobs over raw fixed-width daily lines."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

from tessera.operators import climate as cl
from tessera.session import scratch_path
from tessera.sources.tables import load_table

LINES_PER_PART = 32768  # monthly lines whose days one task brings together


def daily(spark: SparkSession, root: str) -> DataFrame:
    return cl.parse_daily_lines(load_table(spark, root, "daily_lines").select("line"))


def valid(spark: SparkSession, root: str) -> DataFrame:
    return cl.valid_observations(daily(spark, root))


def parse_daily_lines(spark: SparkSession, root: str) -> DataFrame:
    return daily(spark, root)


def valid_observations(spark: SparkSession, root: str) -> DataFrame:
    return valid(spark, root)


def write_means_per_element(means: DataFrame, out: str) -> str:
    """One CSV file per element (folder ``element=<E>``) with year and mean.

    The means are one row per year and element, so gathering each element
    into one task is bounded by the number of years.
    """
    (means.select("element", "year", "mean_tenths").repartition("element")
     .sortWithinPartitions("element", "year")
     .write.mode("error").partitionBy("element").option("header", True).csv(out))
    return out


def annual_mean_temperature(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Annual means per element, saved as one CSV per element.  The small
    result is written once as Parquet beside the CSV files, so the CSV and the
    returned rows agree without parsing the lines twice."""
    out = out or scratch_path(spark, "annual-means")
    cl.annual_mean_temperature(valid(spark, root)).write.mode("error").parquet(f"{out}/table")
    means = spark.read.parquet(f"{out}/table")
    write_means_per_element(means, f"{out}/csv")
    return means


def daily_quality_report(spark: SparkSession, root: str) -> DataFrame:
    return cl.daily_quality_report(daily(spark, root))


def station_element_coverage(spark: SparkSession, root: str) -> DataFrame:
    return cl.station_element_coverage(valid(spark, root))


def annual_mean_by_station(spark: SparkSession, root: str) -> DataFrame:
    return cl.annual_mean_by_station(valid(spark, root))


def annual_precipitation(spark: SparkSession, root: str) -> DataFrame:
    return cl.annual_precipitation(valid(spark, root))


def temperature_anomalies(spark: SparkSession, root: str) -> DataFrame:
    return cl.temperature_anomalies(valid(spark, root))


def station_element_gaps(spark: SparkSession, root: str) -> DataFrame:
    return cl.station_element_gaps(daily(spark, root))


def weather_parts(spark: SparkSession, root: str) -> int:
    """Partitions for the days of all lines, so that a task's share doesn't grow with the table."""
    n_lines = load_table(spark, root, "daily_lines").count()
    return max(spark.sparkContext.defaultParallelism, math.ceil(n_lines / LINES_PER_PART))


def daily_weather_table(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write one row per station and day as Parquet, so that later jobs need not parse lines."""
    out = out or scratch_path(spark, "daily-weather")
    cl.daily_weather(valid(spark, root), n_parts=weather_parts(spark, root)).write.mode("error").parquet(out)
    return spark.read.parquet(out)


def warm_spells(spark: SparkSession, root: str) -> DataFrame:
    """Each station's runs of unusually warm days, to see whether they become longer and more frequent."""
    return cl.warm_spells(cl.daily_weather(valid(spark, root), ["TMAX"], weather_parts(spark, root)))


PARSE_DAILY_LINES_SQL = r"""
WITH b AS (SELECT regexp_replace(line, '\s+$', '') AS t FROM daily_lines),
c AS (SELECT t, length(t) AS len FROM b),
s AS (SELECT t, len, unnest(generate_series(1, (len - 22) // 8 + 1)) AS day FROM c WHERE len >= 22),
p AS (SELECT t, len, day, 22 + 8 * (day - 1) AS p FROM s)
SELECT substring(t, 1, 11) AS station_id, CAST(substring(t, 12, 4) AS INT) AS year,
       CAST(substring(t, 16, 2) AS INT) AS month, substring(t, 18, 4) AS element, CAST(day AS INT) AS day,
       CAST(trim(substring(t, p, 5)) AS INT) AS value,
       CASE WHEN p + 5 <= len THEN substring(t, p + 5, 1) ELSE ' ' END AS measurement,
       CASE WHEN p + 6 <= len THEN substring(t, p + 6, 1) ELSE ' ' END AS quality,
       CASE WHEN p + 7 <= len THEN substring(t, p + 7, 1) ELSE ' ' END AS source
FROM p
"""

VALID_OBSERVATIONS_SQL = f"SELECT * FROM ({PARSE_DAILY_LINES_SQL}) WHERE value <> -9999 AND quality = ' '"

ANNUAL_MEAN_TEMPERATURE_SQL = f"""
SELECT year, element, avg(value::DOUBLE) AS mean_tenths, count(*) AS n_obs
FROM ({VALID_OBSERVATIONS_SQL}) WHERE element IN ('TMAX', 'TMIN', 'TAVG') GROUP BY year, element
"""

ANNUAL_MEAN_BY_STATION_SQL = f"""
SELECT station_id, year, element, avg(value::DOUBLE) AS mean_tenths, count(*) AS n_obs
FROM ({VALID_OBSERVATIONS_SQL}) WHERE element IN ('TMAX', 'TMIN', 'TAVG') GROUP BY station_id, year, element
"""

DAILY_QUALITY_REPORT_SQL = f"""
SELECT element, count(*) AS n_slots, count(*) FILTER (WHERE value = -9999) AS n_missing,
       count(*) FILTER (WHERE value <> -9999 AND quality <> ' ') AS n_failed,
       count(*) FILTER (WHERE value <> -9999 AND quality = ' ') AS n_valid
FROM ({PARSE_DAILY_LINES_SQL}) GROUP BY element
"""

STATION_ELEMENT_COVERAGE_SQL = f"""
SELECT station_id, element, year, count(*) AS n_valid, min(value) AS min_value, max(value) AS max_value
FROM ({VALID_OBSERVATIONS_SQL}) GROUP BY station_id, element, year
"""

TEMPERATURE_ANOMALIES_SQL = f"""
WITH v AS (SELECT * FROM ({VALID_OBSERVATIONS_SQL}) WHERE element IN ('TMAX', 'TMIN', 'TAVG')),
n AS (SELECT station_id, element, month, avg(value::DOUBLE) AS normal FROM v WHERE year BETWEEN 1961 AND 1990 GROUP BY ALL)
SELECT v.year, v.element, avg(v.value - n.normal) AS mean_anomaly, count(*) AS n_obs,
       count(DISTINCT v.station_id) AS n_stations
FROM v JOIN n ON v.station_id = n.station_id AND v.element = n.element AND v.month = n.month GROUP BY v.year, v.element
"""

DAILY_WEATHER_TABLE_SQL = f"""
WITH v AS (SELECT DISTINCT station_id, try_cast(printf('%04d-%02d-%02d', year, month, day) AS DATE) AS date, element, value
           FROM ({VALID_OBSERVATIONS_SQL}) WHERE element IN ('TMAX', 'TMIN', 'TAVG', 'PRCP', 'SNOW', 'SNWD'))
SELECT station_id, date, avg(value) FILTER (WHERE element = 'TMAX') AS tmax,
       avg(value) FILTER (WHERE element = 'TMIN') AS tmin, avg(value) FILTER (WHERE element = 'TAVG') AS tavg,
       avg(value) FILTER (WHERE element = 'PRCP') AS prcp, avg(value) FILTER (WHERE element = 'SNOW') AS snow,
       avg(value) FILTER (WHERE element = 'SNWD') AS snwd
FROM v WHERE date IS NOT NULL GROUP BY station_id, date
"""

WARM_SPELLS_SQL = f"""
WITH d AS (SELECT station_id, date, month(date) AS month, tmax FROM ({DAILY_WEATHER_TABLE_SQL}) WHERE tmax IS NOT NULL),
base AS (SELECT station_id, month, tmax, count(*) OVER (PARTITION BY station_id, month) AS n,
                count(*) OVER (PARTITION BY station_id, month ORDER BY tmax) AS reached
         FROM d WHERE year(date) BETWEEN 1961 AND 1990),
t AS (SELECT station_id, month, min(tmax) AS threshold FROM base WHERE 10 * reached >= 9 * n GROUP BY station_id, month),
w AS (SELECT d.station_id, date, tmax, date - row_number() OVER (PARTITION BY d.station_id ORDER BY date)::INT AS run
      FROM d JOIN t ON d.station_id = t.station_id AND d.month = t.month WHERE tmax > threshold)
SELECT station_id, min(date) AS start_date, count(*)::INT AS n_days, max(tmax) AS peak
FROM w GROUP BY station_id, run HAVING count(*) >= 3
"""

STATION_ELEMENT_GAPS_SQL = f"""
WITH p AS (SELECT *, try_cast(printf('%04d-%02d-%02d', year, month, day) AS DATE) AS date FROM ({PARSE_DAILY_LINES_SQL})),
span AS (SELECT station_id, element, min(year) AS a, max(year) AS b FROM p GROUP BY station_id, element),
y AS (SELECT station_id, element, unnest(generate_series(a, b))::INT AS year FROM span),
d AS (SELECT *, unnest(generate_series(make_date(year, 1, 1), make_date(year, 12, 31), INTERVAL 1 DAY))::DATE AS date FROM y),
m AS (SELECT * FROM d WHERE (station_id, element, date) NOT IN
      (SELECT (station_id, element, date) FROM p WHERE value <> -9999 AND date IS NOT NULL)),
i AS (SELECT *, date - row_number() OVER (PARTITION BY station_id, element, year ORDER BY date)::INT AS run FROM m),
r AS (SELECT station_id, element, year, count(*)::INT AS n, min(date) AS start FROM i GROUP BY station_id, element, year, run),
best AS (SELECT *, row_number() OVER (PARTITION BY station_id, element, year ORDER BY n DESC, start) AS o FROM r)
SELECT y.station_id, y.element, y.year, coalesce(best.n, 0) AS longest_gap, best.start AS gap_start
FROM y LEFT JOIN best ON y.station_id = best.station_id AND y.element = best.element AND y.year = best.year AND best.o = 1
"""

ANNUAL_PRECIPITATION_SQL = f"""
SELECT station_id, year, sum(value)::BIGINT AS total_tenths_mm, count(*) AS n_days, max(value) AS max_day
FROM (SELECT station_id, year, month, day, max(value) AS value FROM ({VALID_OBSERVATIONS_SQL})
      WHERE element = 'PRCP' GROUP BY ALL) GROUP BY station_id, year
"""
