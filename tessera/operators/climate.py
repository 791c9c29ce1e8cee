"""Fixed-width daily climate records (one line per station, month and
element, 31 eight-character day slots) and the analyses over them.

Parsing is pure column expressions: the line is trimmed, the number of slots
follows its remaining length, ``explode(sequence(...))`` makes one row per
slot and ``substr`` cuts the fields.  No Python runs per line.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MISSING = -9999
TEMPERATURE_ELEMENTS = ("TMAX", "TMIN", "TAVG")
WEATHER_ELEMENTS = (*TEMPERATURE_ELEMENTS, "PRCP", "SNOW", "SNWD")
# Layout: station 1-11, year 12-15, month 16-17, element 18-21, then day d at
# p = 22 + 8 (d - 1): value p..p+4, measurement p+5, quality p+6, source p+7.
HEADER_WIDTH = 21
SLOT_WIDTH = 8
VALUE_WIDTH = 5


def _flag(line: Column, length: Column, pos: Column) -> Column:
    """One flag character, a blank when the trimmed line ends before it."""
    return F.when(pos <= length, line.substr(pos, F.lit(1))).otherwise(F.lit(" "))


def _integer(text: Column, what: str) -> Column:
    """The integer in ``text`` (blanks around it allowed); anything else stops
    the job with an error naming the text."""
    parsed = F.trim(text).try_cast("int")
    return F.when(parsed.isNotNull(), parsed).otherwise(
        F.raise_error(F.concat(F.lit(f"malformed {what}: '"), F.coalesce(text, F.lit("")), F.lit("'"))))


def parse_daily_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """One row per existing day slot, with the nine daily columns.

    A slot exists when it starts within the right-trimmed line; flags past the
    end read as blanks.  Missing (-9999) and flagged values are kept.  A value
    that is not an integer stops the job with an error.
    """
    trimmed = F.regexp_replace(F.col(line_col), r"\s+$", "")
    base = lines.select(trimmed.alias("t")).select("t", F.length("t").alias("len"))
    n_slots = F.when(F.col("len") > HEADER_WIDTH,
                     F.floor((F.col("len") - HEADER_WIDTH - 1) / SLOT_WIDTH).cast("int") + 1)
    slots = F.when(n_slots >= 1, F.sequence(F.lit(1), n_slots))
    exploded = base.select("t", "len", F.explode(slots).alias("day"))
    t, length = F.col("t"), F.col("len")
    p = F.lit(HEADER_WIDTH + 1) + (F.col("day") - 1) * SLOT_WIDTH
    return exploded.select(
        t.substr(1, 11).alias("station_id"),
        _integer(t.substr(12, 4), "year").alias("year"),
        _integer(t.substr(16, 2), "month").alias("month"),
        t.substr(18, 4).alias("element"),
        F.col("day").cast("int").alias("day"),
        _integer(t.substr(p, F.lit(VALUE_WIDTH)), "value").alias("value"),
        _flag(t, length, p + 5).alias("measurement"),
        _flag(t, length, p + 6).alias("quality"),
        _flag(t, length, p + 7).alias("source"))


def is_valid(value: str = "value", quality: str = "quality") -> Column:
    return (F.col(value) != MISSING) & (F.col(quality) == " ")


def valid_observations(daily: DataFrame) -> DataFrame:
    """Observations that exist and passed every quality check."""
    return daily.filter(is_valid())


def _temperatures(valid: DataFrame, elements: Sequence[str]) -> DataFrame:
    return valid.filter(F.col("element").isin(list(elements)))


def annual_mean_temperature(valid: DataFrame,
                            elements: Sequence[str] = TEMPERATURE_ELEMENTS) -> DataFrame:
    """Mean value per year and element, every valid observation weighted
    equally across stations, in tenths of a degree."""
    return (_temperatures(valid, elements).groupBy("year", "element")
            .agg(F.avg(F.col("value").cast("double")).alias("mean_tenths"),
                 F.count(F.lit(1)).alias("n_obs")))


def annual_mean_by_station(valid: DataFrame,
                           elements: Sequence[str] = TEMPERATURE_ELEMENTS) -> DataFrame:
    return (_temperatures(valid, elements).groupBy("station_id", "year", "element")
            .agg(F.avg(F.col("value").cast("double")).alias("mean_tenths"),
                 F.count(F.lit(1)).alias("n_obs")))


def daily_quality_report(daily: DataFrame) -> DataFrame:
    """Per element: slots, missing slots, slots failing quality, valid slots."""
    missing = F.col("value") == MISSING
    failed = ~missing & ~(F.col("quality") == " ")
    agg = daily.groupBy("element").agg(
        F.count(F.lit(1)).alias("n_slots"),
        F.count_if(missing).alias("n_missing"),
        F.count_if(failed).alias("n_failed"))
    return agg.withColumn("n_valid", F.col("n_slots") - F.col("n_missing") - F.col("n_failed"))


def station_element_coverage(valid: DataFrame) -> DataFrame:
    return valid.groupBy("station_id", "element", "year").agg(
        F.count(F.lit(1)).alias("n_valid"), F.min("value").alias("min_value"),
        F.max("value").alias("max_value"))


def calendar_date() -> Column:
    """The date of a slot, null if the month has no such day."""
    first = F.when(F.col("month").between(1, 12), F.make_date("year", "month", F.lit(1)))
    date = F.date_add(first, F.col("day") - 1)
    return F.when(F.month(date) == F.col("month"), date)


def temperature_anomalies(valid: DataFrame, first_year: int = 1961, last_year: int = 1990,
                          elements: Sequence[str] = TEMPERATURE_ELEMENTS) -> DataFrame:
    """Per year and element: the mean departure of all observations from the
    normal of their station and calendar month, its mean from ``first_year`` to ``last_year``.

    Values are summed per month first, so the normals come from a window over a
    station's years and the lines are read once.
    """
    months = (_temperatures(valid, elements).groupBy("station_id", "element", "month", "year")
              .agg(F.sum("value").alias("total"), F.count(F.lit(1)).alias("n")))
    over_years = Window.partitionBy("station_id", "element", "month")
    in_period = F.col("year").between(first_year, last_year)
    normal = (F.sum(F.when(in_period, F.col("total"))).over(over_years)
              / F.sum(F.when(in_period, F.col("n"))).over(over_years))
    return (months.withColumn("normal", normal).filter(F.col("normal").isNotNull()).groupBy("year", "element")
            .agg((F.sum(F.col("total") - F.col("n") * F.col("normal")) / F.sum("n")).alias("mean_anomaly"),
                 F.sum("n").alias("n_obs"), F.count_distinct("station_id").alias("n_stations")))


def daily_weather(valid: DataFrame, elements: Sequence[str] = WEATHER_ELEMENTS, n_parts: int | None = None) -> DataFrame:
    """One row per station and date with a column per element, in the source's units.

    Where revised lines give a day several values, the column holds the mean of
    the different ones.  Both steps use the same partitioning, so rows are shuffled once.
    Days compress so well that partitions planned by their stored size can hold too many
    for one task's memory; ``n_parts`` sets their number instead.
    """
    day = ["station_id", "date"]
    values = (valid.filter(F.col("element").isin(list(elements)))
              .select("station_id", calendar_date().alias("date"), "element", "value").filter(F.col("date").isNotNull())
              .repartition(*([n_parts] if n_parts else []), *day).distinct())
    return values.groupBy(*day).agg(
        *[F.avg(F.when(F.col("element") == e, F.col("value"))).alias(e.lower()) for e in elements])


def warm_spells(weather: DataFrame, first_year: int = 1961, last_year: int = 1990, percent: int = 90,
                least_days: int = 3) -> DataFrame:
    """Runs of at least ``least_days`` consecutive dates warmer than usual for their station and month.

    A day is warm above the smallest highest temperature that ``percent`` of the
    month's days from ``first_year`` to ``last_year`` don't exceed.  ``weather`` is
    read once, as thresholds come from windows over a station's months.
    """
    days = weather.filter(F.col("tmax").isNotNull()).select("station_id", "date", "tmax", F.month("date").alias("month"))
    month = Window.partitionBy("station_id", "month")
    usual = F.when(F.year("date").between(first_year, last_year), F.col("tmax"))
    ranked = (days.withColumn("usual", usual).withColumn("n", F.count("usual").over(month))
              .withColumn("reached", F.count("usual").over(month.orderBy("tmax"))))
    limit = F.min(F.when(100 * F.col("reached") >= percent * F.col("n"), F.col("usual"))).over(month)
    warm = ranked.withColumn("limit", limit).filter(F.col("tmax") > F.col("limit"))
    # Consecutive dates less their row numbers give the same date.
    run = F.date_sub("date", F.row_number().over(Window.partitionBy("station_id").orderBy("date")))
    return (warm.withColumn("run", run).groupBy("station_id", "run")
            .agg(F.min("date").alias("start_date"), F.count(F.lit(1)).cast("int").alias("n_days"), F.max("tmax").alias("peak"))
            .filter(F.col("n_days") >= least_days).drop("run"))


def station_element_gaps(daily: DataFrame) -> DataFrame:
    """Per station, element and year: the longest run of days without a value,
    and its first day, the earliest of equally long ones.

    Years between a pair's first and last that have no line at all count as one
    long gap each.  A group holds at most the days of one year.
    """
    reported = F.when(F.col("value") != MISSING, F.dayofyear(calendar_date()))
    years = daily.groupBy("station_id", "element", "year").agg(F.array_sort(F.collect_set(reported)).alias("days"))
    following = F.lead("year").over(Window.partitionBy("station_id", "element").orderBy("year"))
    every = (years.withColumn("last", F.coalesce(following - 1, "year"))
             .select("station_id", "element", F.col("year").alias("own"), "days", F.explode(F.sequence("year", "last")).alias("year")))
    days = F.when(F.col("year") == F.col("own"), F.col("days")).otherwise(F.array().cast("array<int>"))
    end = F.dayofyear(F.make_date("year", F.lit(12), F.lit(31))) + 1
    bounded = every.select("station_id", "element", "year", F.concat(F.array(F.lit(0)), days, F.array(end)).alias("days"))
    gaps = F.transform(F.slice("days", 2, F.size("days")), lambda day, i: F.struct(
        (day - F.get("days", i) - 1).alias("length"), (-F.get("days", i)).alias("earlier")))
    longest = bounded.select("station_id", "element", "year", F.array_max(gaps).alias("gap"))
    start = F.date_add(F.make_date("year", F.lit(1), F.lit(1)), -F.col("gap.earlier"))
    return longest.select("station_id", "element", "year", F.col("gap.length").alias("longest_gap"),
                          F.when(F.col("gap.length") > 0, start).alias("gap_start"))


def annual_precipitation(valid: DataFrame, element: str = "PRCP") -> DataFrame:
    """Per station and year: total valid precipitation (tenths of a mm), the
    number of days that reported it and the wettest day's value.

    Lines may repeat, and revised ones follow the first.  A day counts once,
    with the largest of its valid values, as lines have no order to go by.
    """
    days = (valid.filter(F.col("element") == element).groupBy("station_id", "year", "month", "day")
            .agg(F.max("value").alias("value")))
    return (days.groupBy("station_id", "year")
            .agg(F.sum(F.col("value").cast("bigint")).alias("total_tenths_mm"),
                 F.count(F.lit(1)).alias("n_days"), F.max("value").alias("max_day")))
