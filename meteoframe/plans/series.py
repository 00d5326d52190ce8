"""Unbroken daily temperature series, and breaks in them against the surroundings."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meteoframe.functions.geo import haversine_km_array
from meteoframe.plans.climate import COUNTING_READINGS_SQL, checked_readings, counting_readings, daily_climate
from meteoframe.session import written_table

H_DISTANCE_KM = 100.0
# Stations whose distances to all others a task works out at a time.
STATIONS_AT_ONCE = 256
FILLED = "station_id string, obs_date date, observed double, estimated double"


def _estimates(departures: np.ndarray, latitude: np.ndarray, longitude: np.ndarray, h_km: float) -> np.ndarray:
    """For each station and day the mean departure of the other stations, weighted by their distance."""
    known = ~np.isnan(departures)
    values = np.where(known, departures, 0.0)
    parts = []
    for at in range(0, len(values), STATIONS_AT_ONCE):
        some = np.arange(at, min(at + STATIONS_AT_ONCE, len(values)))
        weights = np.exp(-(haversine_km_array(latitude[some, None], longitude[some, None], latitude, longitude) / h_km) ** 2)
        weights[np.arange(len(some)), some] = 0.0
        total = weights @ known
        parts.append(np.divide(weights @ values, total, out=np.full(total.shape, np.nan), where=total > 0))
    return np.concatenate(parts)


def filled_daily_temperature(t: DataFrame, stations: DataFrame, h_km: float = H_DISTANCE_KM) -> DataFrame:
    """Every station's temperature for each day from its first to its last, estimated where it has none.

    An estimate is the station's normal for the month plus the weighted mean of that day's departures from normal at the other
    stations.  A task works on one month of all stations as a matrix, so no row per pair of stations is made.
    """
    daily = written_table(daily_climate(counting_readings(checked_readings(t, None, stations))).select("station_id", "obs_date", "midrange"),
                          "daily-temperature")
    normals = daily.groupBy("station_id", F.month("obs_date").alias("calendar_month")).agg(F.avg("midrange").alias("normal"))
    month = F.trunc("obs_date", "MM")
    months = F.explode(F.sequence(F.trunc("first", "MM"), F.col("last"), F.expr("INTERVAL 1 MONTH"))).alias("month")
    series = (daily.groupBy("station_id").agg(F.min("obs_date").alias("first"), F.max("obs_date").alias("last"))
              .join(stations.select("station_id", "latitude", "longitude"), "station_id")
              .select("station_id", "latitude", "longitude", "first", "last", months).withColumn("calendar_month", F.month("month"))
              .join(normals, ["station_id", "calendar_month"], "left"))

    def fill(key: tuple, seen: pd.DataFrame, series: pd.DataFrame) -> pd.DataFrame:
        days = pd.date_range(key[0], periods=pd.Timestamp(key[0]).days_in_month)
        observed = np.full((len(series), len(days)), np.nan)
        observed[pd.Index(series["station_id"]).get_indexer(seen["station_id"]), pd.to_datetime(seen["obs_date"]).dt.day - 1] = seen["midrange"]
        normal = series["normal"].to_numpy(float)[:, None]
        estimated = normal + _estimates(observed - normal, series["latitude"].to_numpy(), series["longitude"].to_numpy(), h_km)
        first, last = (pd.to_datetime(series[c]).to_numpy()[:, None] for c in ("first", "last"))
        station, day = np.nonzero((days.to_numpy() >= first) & (days.to_numpy() <= last))
        return pd.DataFrame({"station_id": series["station_id"].to_numpy()[station], "obs_date": days[day].date,
                             "observed": observed[station, day], "estimated": estimated[station, day]})
    filled = (daily.withColumn("month", month).groupBy("month").cogroup(series.select(*[F.col(c).alias(c) for c in series.columns]).groupBy("month"))
              .applyInPandas(fill, FILLED))
    return filled.select("station_id", "obs_date", *[F.nanvl(c, F.lit(None).cast("double")).alias(c) for c in ("observed", "estimated")]).withColumn(
        "temperature", F.coalesce("observed", "estimated"))


def station_temperature_breaks(t: DataFrame, stations: DataFrame, least_years: int = 10) -> DataFrame:
    """The year after which each station's temperatures shifted most against its surroundings (standard normal homogeneity test).

    Yearly means of observed minus estimated temperature are split after every year; sums over the years
    before it give all test values at once.  Windows hold the years of one station.
    """
    q = (filled_daily_temperature(t, stations).groupBy("station_id", F.year("obs_date").alias("year"))
         .agg(F.avg(F.col("observed") - F.col("estimated")).alias("q")).where(F.col("q").isNotNull()))
    station = Window.partitionBy("station_id")
    n, k, before, total = F.col("n"), F.col("k"), F.col("before"), F.col("total")
    z_before = (before - k * total / n) / F.col("deviation")
    return (q.select("station_id", "year", F.row_number().over(station.orderBy("year")).alias("k"), F.sum("q").over(station.orderBy("year")).alias("before"),
                     F.sum("q").over(station).alias("total"), F.count("q").over(station).alias("n"), F.stddev_pop("q").over(station).alias("deviation"),
                     (F.min("q").over(station) < F.max("q").over(station)).alias("varies"))
            .where((n >= least_years) & F.col("varies") & (k < n))
            .withColumn("t", z_before ** 2 / k + z_before ** 2 / (n - k))
            .groupBy("station_id").agg(F.min(F.struct(-F.col("t"), "year", ((total - before) / (n - k) - before / k).alias("shift"), "n")).alias("best"))
            .select("station_id", F.col("best.year").alias("last_year_before"), "best.shift", (-F.col("best.col1")).alias("t_max"),
                    F.col("best.n").alias("n_years")))


_FILLED_SQL = COUNTING_READINGS_SQL + """,
d AS (SELECT station_id, obs_date, (max(temperature) + min(temperature)) / 2 AS v FROM t GROUP BY ALL),
m AS (SELECT station_id, month(obs_date) AS m, avg(v) AS normal FROM d GROUP BY ALL),
e AS (SELECT d.station_id, d.obs_date, v - normal AS departure FROM d JOIN m ON d.station_id = m.station_id AND month(obs_date) = m),
w AS (SELECT a.station_id AS a, b.station_id AS b, exp(-pow(2 * 6367 * asin(sqrt(least(1.0, pow(sin(radians(b.latitude - a.latitude) / 2), 2)
             + cos(radians(a.latitude)) * cos(radians(b.latitude)) * pow(sin(radians(b.longitude - a.longitude) / 2), 2)))) / 100, 2)) AS w
      FROM stations a JOIN stations b ON a.station_id <> b.station_id),
g AS (SELECT station_id, CAST(unnest(generate_series(min(obs_date), max(obs_date), INTERVAL 1 DAY)) AS DATE) AS obs_date FROM d GROUP BY station_id),
x AS (SELECT g.station_id, g.obs_date, sum(w * departure) / nullif(sum(w), 0) AS departure
      FROM g JOIN e ON g.obs_date = e.obs_date JOIN w ON a = g.station_id AND b = e.station_id GROUP BY ALL),
f AS (SELECT g.station_id, g.obs_date, d.v AS observed, m.normal + x.departure AS estimated
      FROM g LEFT JOIN d ON g.station_id = d.station_id AND g.obs_date = d.obs_date
      LEFT JOIN m ON g.station_id = m.station_id AND month(g.obs_date) = m.m LEFT JOIN x ON g.station_id = x.station_id AND g.obs_date = x.obs_date)
"""

FILLED_DAILY_TEMPERATURE_SQL = _FILLED_SQL + "SELECT *, coalesce(observed, estimated) AS temperature FROM f"

STATION_TEMPERATURE_BREAKS_SQL = _FILLED_SQL + """,
q AS (SELECT station_id, year(obs_date) AS y, avg(observed - estimated) AS q FROM f WHERE observed IS NOT NULL AND estimated IS NOT NULL GROUP BY ALL),
s AS (SELECT station_id, count(*) AS n, avg(q) AS mean, stddev_pop(q) AS sd FROM q GROUP BY ALL HAVING count(*) >= 10 AND min(q) < max(q)),
z AS (SELECT q.station_id, q.y, q.q, (q.q - mean) / sd AS z, n FROM q JOIN s ON q.station_id = s.station_id),
k AS (SELECT a.station_id, a.y, a.n, count(*) FILTER (b.y <= a.y) * pow(avg(b.z) FILTER (b.y <= a.y), 2)
             + count(*) FILTER (b.y > a.y) * pow(avg(b.z) FILTER (b.y > a.y), 2) AS t, avg(b.q) FILTER (b.y > a.y) - avg(b.q) FILTER (b.y <= a.y) AS shift
      FROM z a JOIN z b ON a.station_id = b.station_id GROUP BY ALL HAVING count(*) FILTER (b.y > a.y) > 0)
SELECT station_id, CAST(y AS INTEGER) AS last_year_before, shift, t AS t_max, CAST(n AS BIGINT) AS n_years FROM k
QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY t DESC, y) = 1
"""
