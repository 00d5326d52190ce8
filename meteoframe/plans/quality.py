"""Data-quality analyses: outliers, jumps, heat-wave runs, repeats, corrections, skew."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meteoframe.functions.calendar import seconds_between, wall_clock_moment
from meteoframe.functions.sampling import in_sample
from meteoframe.operators.dedup import distinct_rows, latest_per_key
from meteoframe.operators.runs import day_runs
from meteoframe.operators.summaries import daily_extremes


def outlier_readings(t: DataFrame, sigmas: float = 4.0, min_rows: int = 30) -> DataFrame:
    """Readings more than ``sigmas`` population standard deviations from their station-month mean.

    Statistics are a hash aggregate per (station, calendar month) - a table
    bounded by stations x 12 - joined back.  Spark broadcasts it while it is small,
    which keeps a busy station's rows spread over all tasks instead of one window task.
    """
    v = t.where(F.col("temperature").isNotNull()).withColumn("cal_month", F.month("obs_date"))
    stats = (v.groupBy("station_id", "cal_month")
             .agg(F.avg("temperature").alias("group_mean"), F.stddev_pop("temperature").alias("group_sd"),
                  F.count(F.lit(1)).alias("n"))
             .where((F.col("n") >= min_rows) & (F.col("group_sd") > 0)).drop("n"))
    j = v.join(stats, ["station_id", "cal_month"])
    z = (F.col("temperature") - F.col("group_mean")) / F.col("group_sd")
    return (j.where(F.abs(F.col("temperature") - F.col("group_mean")) > sigmas * F.col("group_sd"))
            .select("station_id", "obs_date", "obs_time", "temperature", "group_mean", "group_sd", z.alias("z")))


def temperature_jumps(t: DataFrame, max_gap_minutes: int = 60, min_jump: float = 10.0) -> DataFrame:
    """Consecutive moments of a station at most ``max_gap_minutes`` apart differing by more than ``min_jump``.

    Windows run per station-day, so no window holds more than one day of one
    station.  A day's first moment takes its predecessor from the previous
    day's last moment through an equi-join on (station, day); an earlier day
    is always more than an hour away.
    """
    moments = (t.where(F.col("temperature").isNotNull() & F.col("obs_time").isNotNull())
               .groupBy("station_id", "obs_date", "obs_time").agg(F.avg("temperature").alias("value"))
               .withColumn("ts", wall_clock_moment()))
    w = Window.partitionBy("station_id", "obs_date").orderBy("obs_time")
    day = Window.partitionBy("station_id", "obs_date")
    m = moments.withColumns({"prev_value": F.lag("value").over(w), "prev_ts": F.lag("ts").over(w),
                             "is_last": F.col("obs_time") == F.max("obs_time").over(day)})
    last_of_day = (m.where("is_last").select("station_id", F.date_add("obs_date", 1).alias("obs_date"),
                                             F.col("value").alias("p_value"), F.col("ts").alias("p_ts")))
    joined = m.join(last_of_day, ["station_id", "obs_date"], "left")
    prev_value = F.coalesce(F.col("prev_value"), F.col("p_value"))
    prev_ts = F.coalesce(F.col("prev_ts"), F.col("p_ts"))
    seconds = seconds_between(prev_ts, F.col("ts"))
    out = joined.select("station_id", "obs_date", "obs_time", prev_value.alias("prev_value"), "value",
                        (F.col("value") - prev_value).alias("jump"), (seconds / 60).cast("long").alias("gap_minutes"), seconds.alias("seconds"))
    return out.where((F.col("seconds") <= 60 * max_gap_minutes) & (F.abs(F.col("jump")) > min_jump)).drop("seconds")


def heat_wave_spells(t: DataFrame, threshold: float = 25.0, min_days: int = 5) -> DataFrame:
    """Maximal runs of at least ``min_days`` consecutive days with daily maximum above ``threshold``."""
    hot = daily_extremes(t).where(F.col("max_value") > threshold)
    runs = day_runs(hot, ["station_id"], value_col="max_value")
    return (runs.where(F.col("n_days") >= min_days)
            .select("station_id", "start_date", "end_date", "n_days", F.col("peak").alias("peak_temperature")))


def deduplicate_readings(t: DataFrame) -> DataFrame:
    return distinct_rows(t)


def latest_corrected_readings(t: DataFrame) -> DataFrame:
    return latest_per_key(t.where(F.col("obs_time").isNotNull()))


def sample_readings(t: DataFrame, seed: str = "42", threshold: str = "1999999a") -> DataFrame:
    """Repeatable ~10% sample keyed on a hash of station, date and time."""
    return t.where(in_sample(seed, threshold))


def approx_heavy_stations(t: DataFrame, min_share: float = 0.05) -> DataFrame:
    """Stations holding at least ``min_share`` of all rows.

    Counting per station is a hash aggregate with map-side combine, so each
    task ships at most one partial count per station: the shares are exact
    at the cost of an approximate method, and the result is bounded by 1 /
    ``min_share`` rows.
    """
    per = t.groupBy("station_id").agg(F.count(F.lit(1)).alias("n"))
    total = t.agg(F.count(F.lit(1)).alias("total"))
    shares = per.crossJoin(F.broadcast(total)).select(
        "station_id", (F.col("n") / F.col("total")).alias("approx_share"))
    return shares.where(F.col("approx_share") >= min_share)


OUTLIER_READINGS_SQL = """
WITH v AS (SELECT *, month(obs_date) AS cm FROM temperature_readings WHERE temperature IS NOT NULL),
s AS (SELECT station_id, cm, avg(temperature) AS group_mean, stddev_pop(temperature) AS group_sd
      FROM v GROUP BY 1, 2 HAVING count(*) >= 30 AND stddev_pop(temperature) > 0)
SELECT v.station_id, v.obs_date, v.obs_time, v.temperature, s.group_mean, s.group_sd,
       (v.temperature - s.group_mean) / s.group_sd AS z
FROM v JOIN s ON v.station_id = s.station_id AND v.cm = s.cm
WHERE abs(v.temperature - s.group_mean) > 4 * s.group_sd
"""

TEMPERATURE_JUMPS_SQL = """
WITH m AS (SELECT station_id, obs_date, obs_time, avg(temperature) AS value,
                  obs_date + CAST(obs_time AS TIME) AS ts
           FROM temperature_readings WHERE temperature IS NOT NULL AND obs_time IS NOT NULL GROUP BY 1, 2, 3),
l AS (SELECT *, lag(value) OVER w AS prev_value, lag(ts) OVER w AS prev_ts FROM m
      WINDOW w AS (PARTITION BY station_id ORDER BY obs_date, obs_time))
SELECT station_id, obs_date, obs_time, prev_value, value, value - prev_value AS jump,
       CAST(date_diff('second', prev_ts, ts) // 60 AS BIGINT) AS gap_minutes
FROM l WHERE prev_value IS NOT NULL AND date_diff('second', prev_ts, ts) // 60 <= 60 AND abs(value - prev_value) > 10
"""

HEAT_WAVE_SPELLS_SQL = """
WITH d AS (SELECT station_id, obs_date, max(temperature) AS mx FROM temperature_readings
           WHERE temperature IS NOT NULL GROUP BY 1, 2 HAVING max(temperature) > 25),
g AS (SELECT *, obs_date - CAST(row_number() OVER (PARTITION BY station_id ORDER BY obs_date) AS INTEGER) AS grp FROM d)
SELECT station_id, min(obs_date) AS start_date, max(obs_date) AS end_date, CAST(count(*) AS INTEGER) AS n_days,
       max(mx) AS peak_temperature
FROM g GROUP BY station_id, grp HAVING count(*) >= 5
"""

DEDUPLICATE_READINGS_SQL = "SELECT DISTINCT * FROM temperature_readings"

LATEST_CORRECTED_READINGS_SQL = """
SELECT station_id, obs_date, obs_time, temperature, quality, received_at FROM (
  SELECT *, row_number() OVER (PARTITION BY station_id, obs_date, obs_time
                               ORDER BY received_at DESC, temperature DESC NULLS LAST, quality ASC NULLS LAST) AS rn
  FROM temperature_readings WHERE obs_time IS NOT NULL) WHERE rn = 1
"""

APPROX_HEAVY_STATIONS_SQL = """
SELECT station_id, count(*) / (SELECT count(*) FROM temperature_readings) AS approx_share
FROM temperature_readings GROUP BY station_id
HAVING count(*) / (SELECT count(*) FROM temperature_readings) >= 0.05
"""

SAMPLE_READINGS_SQL = """
SELECT * FROM temperature_readings
WHERE obs_time IS NOT NULL
  AND substr(md5('42|' || station_id || '|' || strftime(obs_date, '%Y-%m-%d') || '|' || obs_time), 1, 8) < '1999999a'
"""
