"""Daily climate of registered stations from readings that can be trusted, and what is built on it."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meteoframe.operators.dedup import tasks_for
from meteoframe.session import written_table
from meteoframe.sources.store import publish_tables, published_table

# Plausible values, both ends included.
TEMPERATURE_RANGE = (-60.0, 60.0)
PRECIPITATION_RANGE = (0.0, float("inf"))
# A precipitation reading takes the last temperature at most this long before it.
MAX_HOURS_BACK = 6


def checked_readings(t: DataFrame | None, p: DataFrame | None, stations: DataFrame) -> DataFrame:
    """Readings of both tables, or of the given one alone, as ``kind`` and ``value``, with the ``reason`` that rules one out (NULL = accepted)."""
    def of(df: DataFrame, kind: str, plausible: tuple[float, float]) -> DataFrame:
        value = F.col(kind)
        return df.select(F.lit(kind).alias("kind"), "station_id", "obs_date", "obs_time", value.alias("value"), "quality", "received_at",
                         (value.between(*plausible) & ~F.isnan(value)).alias("plausible"))
    given = (t, "temperature", TEMPERATURE_RANGE), (p, "precipitation", PRECIPITATION_RANGE)
    readings = reduce(DataFrame.unionByName, [of(*table) for table in given if table[0] is not None])
    known = stations.select("station_id").distinct().withColumn("registered", F.lit(True))
    reason = (F.when(F.col("obs_time").isNull(), "no_time").when(F.col("value").isNull(), "no_value")
              .when(F.col("registered").isNull(), "unknown_station").when(~F.col("plausible"), "implausible_value"))
    return readings.join(known, "station_id", "left").withColumn("reason", reason).drop("registered", "plausible")


def counting_readings(checked: DataFrame) -> DataFrame:
    """Of accepted readings for one moment the one that arrived last, the largest on ties.

    Rows are dealt by station and day, which also suits every step that follows on station-days.
    """
    return (checked.where(F.col("reason").isNull()).repartition(tasks_for(checked), "station_id", "obs_date")
            .groupBy("station_id", "obs_date", "kind", "obs_time").agg(F.max(F.struct("received_at", "value")).alias("last"))
            .select("station_id", "obs_date", "kind", "obs_time", "last.value"))


def daily_climate(counting: DataFrame) -> DataFrame:
    """One row per station and day with a counting reading of either kind."""
    temperature, precipitation = (F.when(F.col("kind") == kind, F.col("value")) for kind in ("temperature", "precipitation"))
    return (counting.groupBy("station_id", "obs_date")
            .agg(F.max(temperature).alias("max_temperature"), F.min(temperature).alias("min_temperature"),
                 ((F.max(temperature) + F.min(temperature)) / 2).alias("midrange"), F.count(temperature).alias("n_temperature"),
                 F.sum(precipitation).alias("total_precipitation"), F.count(precipitation).alias("n_precipitation")))


def curate_daily_climate(t: DataFrame, p: DataFrame, stations: DataFrame, path: str) -> DataFrame:
    """Replace the daily climate table and the quarantine of rejected readings under ``path``, both at once; returns the first.

    Readers see the former pair until both are complete, also when a run is stopped, and a rerun gives the same tables.
    """
    checked = checked_readings(t, p, stations)
    publish_tables({"daily_climate": daily_climate(counting_readings(checked)), "quarantine": checked.where(F.col("reason").isNotNull())}, path)
    return published_table(t.sparkSession, path, "daily_climate")


def quarantined_readings(spark: SparkSession, path: str) -> DataFrame:
    return published_table(spark, path, "quarantine")


def _seconds(time: Column) -> Column:
    hours, minutes, seconds = (F.substring(time, at, 2).try_cast("int") for at in (1, 4, 7))
    return hours * 3600 + minutes * 60 + seconds


def snow_and_rain_totals(t: DataFrame, p: DataFrame, stations: DataFrame, hours_back: int = MAX_HOURS_BACK) -> DataFrame:
    """Monthly precipitation per station, split by the temperature last measured there within ``hours_back`` hours (24 at most).

    Each day is worked out on its own, so a busy station is spread over many tasks: temperatures late enough to
    matter on the next day are copied to it, with a time before midnight.
    """
    readings = counting_readings(checked_readings(t, p, stations)).withColumn("second", _seconds(F.col("obs_time")))
    next_day = F.struct(F.date_add("obs_date", 1).alias("day"), (F.col("second") - 86400).alias("second"))
    same_day = F.struct(F.col("obs_date").alias("day"), F.col("second"))
    late = (F.col("kind") == "temperature") & (F.col("second") >= 86400 - 3600 * hours_back)
    placed = readings.select("station_id", "kind", "value", F.explode(F.when(late, F.array(same_day, next_day)).otherwise(F.array(same_day))).alias("at"))
    # At one moment the temperature comes first.
    before = Window.partitionBy("station_id", "at.day").orderBy("at.second", F.desc("kind"))
    measured = F.last(F.when(F.col("kind") == "temperature", F.struct("at.second", "value")), ignorenulls=True).over(before)
    fallen = placed.withColumn("measured", measured).where(F.col("kind") == "precipitation")
    temperature = F.when(F.col("at.second") - F.col("measured.second") <= 3600 * hours_back, F.col("measured.value"))

    def total(which: Column) -> Column:
        return F.sum(F.when(which, F.col("value")).otherwise(0.0))
    return (fallen.withColumn("temperature", temperature).groupBy("station_id", F.year("at.day").alias("year"), F.month("at.day").alias("month"))
            .agg(total(F.col("temperature") <= 0).alias("snow"), total(F.col("temperature") > 0).alias("rain"),
                 total(F.col("temperature").isNull()).alias("undecided")))


def warm_days_and_cold_nights(t: DataFrame, stations: DataFrame, base_years=(1961, 1990), reach: int = 2, least: int = 10) -> DataFrame:
    """Per station and year the days warmer or colder than nine tenths of the days around their date in ``base_years``.

    Every base day is counted for the dates at most ``reach`` days from it, so a date's base holds a few values for each
    base year and its limits are exact.  29 February has the base of the day before.  Dates with fewer than ``least`` base days aren't judged.
    """
    days = written_table(daily_climate(counting_readings(checked_readings(t, None, stations)))
                         .select("station_id", "obs_date", "max_temperature", "min_temperature"), "station-days")
    centre = F.explode(F.sequence(F.date_sub("obs_date", reach), F.date_add("obs_date", reach))).alias("centre")
    around = F.lit(dt.date(base_years[0], 1, 1) - dt.timedelta(reach)), F.lit(dt.date(base_years[1], 12, 31) + dt.timedelta(reach))

    def date_of_year(date: str) -> Column:
        return F.date_format(date, "MM-dd")
    n = F.size("maxima")
    base = (days.where(F.col("obs_date").between(*around)).select("station_id", "max_temperature", "min_temperature", centre)
            .where(F.year("centre").between(*base_years)).groupBy("station_id", date_of_year("centre").alias("date"))
            .agg(F.sort_array(F.collect_list("max_temperature")).alias("maxima"), F.sort_array(F.collect_list("min_temperature")).alias("minima"))
            .where(n >= least)
            .select("station_id", "date", F.element_at("maxima", ((n * 9 + 9) / 10).cast("int")).alias("warm"),
                    F.element_at("minima", ((n + 9) / 10).cast("int")).alias("cold")))
    date = F.when(date_of_year("obs_date") == "02-29", "02-28").otherwise(date_of_year("obs_date"))
    return (days.withColumn("date", date).join(base, ["station_id", "date"], "left").groupBy("station_id", F.year("obs_date").alias("year"))
            .agg(F.count("warm").alias("judged_days"), F.count_if(F.col("max_temperature") > F.col("warm")).alias("warm_days"),
                 F.count_if(F.col("min_temperature") < F.col("cold")).alias("cold_nights")))


# --- reference SQL (DuckDB) ---------------------------------------------------------

COUNTING_READINGS_SQL = """
WITH t AS (SELECT station_id, obs_date, obs_time, temperature, received_at FROM temperature_readings
           WHERE obs_time IS NOT NULL AND temperature BETWEEN -60 AND 60 AND NOT isnan(temperature) AND station_id IN (SELECT station_id FROM stations)
           QUALIFY row_number() OVER (PARTITION BY station_id, obs_date, obs_time ORDER BY received_at DESC, temperature DESC) = 1),
p AS (SELECT station_id, obs_date, obs_time, precipitation, received_at FROM precipitation_readings
      WHERE obs_time IS NOT NULL AND precipitation >= 0 AND NOT isnan(precipitation) AND station_id IN (SELECT station_id FROM stations)
      QUALIFY row_number() OVER (PARTITION BY station_id, obs_date, obs_time ORDER BY received_at DESC, precipitation DESC) = 1)
"""

CURATED_DAILY_CLIMATE_SQL = COUNTING_READINGS_SQL + """,
dt AS (SELECT station_id, obs_date, max(temperature) AS mx, min(temperature) AS mn, count(*) AS n FROM t GROUP BY ALL),
dp AS (SELECT station_id, obs_date, sum(precipitation) AS total, count(*) AS n FROM p GROUP BY ALL)
SELECT station_id, obs_date, mx AS max_temperature, mn AS min_temperature, (mx + mn) / 2 AS midrange, CAST(coalesce(dt.n, 0) AS BIGINT) AS n_temperature,
       total AS total_precipitation, CAST(coalesce(dp.n, 0) AS BIGINT) AS n_precipitation
FROM dt FULL JOIN dp USING (station_id, obs_date)
"""

SNOW_AND_RAIN_TOTALS_SQL = COUNTING_READINGS_SQL + """,
a AS (SELECT station_id, obs_date + CAST(obs_time AS TIME) AS at, temperature FROM t),
b AS (SELECT station_id, obs_date, obs_date + CAST(obs_time AS TIME) AS at, precipitation FROM p),
c AS (SELECT b.station_id, obs_date, precipitation, CASE WHEN b.at - a.at <= INTERVAL 6 HOURS THEN temperature END AS temperature
      FROM b ASOF LEFT JOIN a ON b.station_id = a.station_id AND b.at >= a.at)
SELECT station_id, CAST(year(obs_date) AS INTEGER) AS year, CAST(month(obs_date) AS INTEGER) AS month,
       sum(CASE WHEN temperature <= 0 THEN precipitation ELSE 0 END) AS snow, sum(CASE WHEN temperature > 0 THEN precipitation ELSE 0 END) AS rain,
       sum(CASE WHEN temperature IS NULL THEN precipitation ELSE 0 END) AS undecided
FROM c GROUP BY 1, 2, 3
"""

WARM_DAYS_AND_COLD_NIGHTS_SQL = COUNTING_READINGS_SQL + """,
d AS (SELECT station_id, obs_date, max(temperature) AS mx, min(temperature) AS mn,
             CASE WHEN strftime(obs_date, '%m-%d') = '02-29' THEN '02-28' ELSE strftime(obs_date, '%m-%d') END AS md FROM t GROUP BY ALL),
c AS (SELECT DISTINCT station_id, md, y, CAST(y || '-' || md AS DATE) AS centre FROM d, range(1961, 1991) r(y)),
b AS (SELECT c.station_id, c.md, count(*) AS n, list_sort(list(mx)) AS maxima, list_sort(list(mn)) AS minima
      FROM c JOIN d ON c.station_id = d.station_id AND d.obs_date BETWEEN c.centre - 2 AND c.centre + 2 GROUP BY ALL HAVING count(*) >= 10)
SELECT d.station_id, CAST(year(obs_date) AS INTEGER) AS year, CAST(count(b.n) AS BIGINT) AS judged_days,
       CAST(count(*) FILTER (mx > maxima[CAST((9 * n + 9) // 10 AS INTEGER)]) AS BIGINT) AS warm_days,
       CAST(count(*) FILTER (mn < minima[CAST((n + 9) // 10 AS INTEGER)]) AS BIGINT) AS cold_nights
FROM d LEFT JOIN b ON d.station_id = b.station_id AND d.md = b.md GROUP BY 1, 2
"""
