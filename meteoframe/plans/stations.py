"""Station-level analyses: bands, records, neighbours, registry checks and summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteoframe.functions.geo import haversine_km
from meteoframe.functions.kernels import gaussian
from meteoframe.functions.predicates import in_band
from meteoframe.operators.neighbours import k_nearest
from meteoframe.plans.temperature import yearly_station_temperature


def _station_max(df: DataFrame, value: str, out: str) -> DataFrame:
    return df.where(F.col(value).isNotNull()).groupBy("station_id").agg(F.max(value).alias(out))


def stations_with_readings_in_bands(t: DataFrame, p: DataFrame, temp=(25.0, 30.0),
                                    rain=(100.0, 200.0)) -> DataFrame:
    """Stations with some reading inside each band and their largest in-band values.

    Filters before aggregating, so each side shrinks to one row per station
    before the join.
    """
    tt = _station_max(t.where(in_band("temperature", *temp)), "temperature", "max_temperature")
    pp = _station_max(p.where(in_band("precipitation", *rain)), "precipitation", "max_precipitation")
    return tt.join(pp, "station_id").select("station_id", "max_temperature", "max_precipitation")


def stations_with_maxima_in_bands(t: DataFrame, p: DataFrame, temp=(25.0, 30.0),
                                  rain=(100.0, 200.0)) -> DataFrame:
    """Stations whose overall maxima lie inside both bands, station id descending."""
    tt = _station_max(t, "temperature", "max_temperature").where(in_band("max_temperature", *temp))
    pp = _station_max(p, "precipitation", "max_precipitation").where(in_band("max_precipitation", *rain))
    return (tt.join(pp, "station_id").select("station_id", "max_temperature", "max_precipitation")
            .orderBy(F.desc("station_id")))


def station_record_values(t: DataFrame, p: DataFrame) -> DataFrame:
    tt = (t.where(F.col("temperature").isNotNull()).groupBy("station_id")
          .agg(F.max("temperature").alias("max_temperature"), F.min("temperature").alias("min_temperature")))
    pp = _station_max(p, "precipitation", "max_precipitation")
    return (tt.join(pp, "station_id", "full")
            .select("station_id", "max_temperature", "min_temperature", "max_precipitation"))


def station_yearly_summary(t: DataFrame, p: DataFrame) -> DataFrame:
    """Temperature statistics and yearly precipitation per station-year."""
    temp = yearly_station_temperature(t)
    rain = (p.where(F.col("precipitation").isNotNull())
            .groupBy("station_id", F.year("obs_date").alias("year"))
            .agg(F.sum("precipitation").alias("total_precipitation")))
    j = temp.join(rain, ["station_id", "year"], "full")
    return j.select("station_id", "year", F.coalesce("n_readings", F.lit(0)).alias("n_readings"),
                    "min_temperature", "max_temperature", "mean_temperature", "mean_midrange",
                    F.coalesce("observed_days", F.lit(0)).alias("observed_days"), "total_precipitation")


def station_target_distances(stations: DataFrame, targets: DataFrame, wide_km: float = 100000.0,
                             narrow_km: float = 100.0) -> DataFrame:
    """Distance and place-kernel weights for every (station, target) pair.

    Both inputs are dimension tables; Spark broadcasts the targets when they
    are few, and the station table is then paired with them where it lies.
    """
    s = stations.select("station_id", F.col("latitude").alias("s_lat"), F.col("longitude").alias("s_lon"))
    tg = targets.select("target_id", F.col("latitude").alias("t_lat"), F.col("longitude").alias("t_lon"))
    d = haversine_km(F.col("s_lat"), F.col("s_lon"), F.col("t_lat"), F.col("t_lon"))
    return (s.crossJoin(tg).withColumn("distance_km", d)
            .select("station_id", "target_id", "distance_km",
                    gaussian(F.col("distance_km"), wide_km).alias("weight_wide"),
                    gaussian(F.col("distance_km"), narrow_km).alias("weight_narrow")))


def nearest_stations(stations: DataFrame, k: int = 3) -> DataFrame:
    return k_nearest(stations, k)


def readings_with_coordinates(t: DataFrame, stations: DataFrame) -> DataFrame:
    coords = stations.select("station_id", "latitude", "longitude")
    return (t.join(coords, "station_id")
            .select("station_id", "obs_date", "obs_time", "temperature", "latitude", "longitude"))


def orphan_readings(t: DataFrame, p: DataFrame, stations: DataFrame) -> DataFrame:
    """Reading station ids with no registry row, per source table.

    Each table is first reduced to one row per station id, then anti-joined
    with the registry ids: the join never sees raw readings.
    """
    def per_station(df: DataFrame, source: str) -> DataFrame:
        return (df.groupBy("station_id")
                .agg(F.count(F.lit(1)).alias("n_readings"), F.min("obs_date").alias("first_date"),
                     F.max("obs_date").alias("last_date"))
                .withColumn("source", F.lit(source)))
    both = per_station(t, "temperature").unionByName(per_station(p, "precipitation"))
    ids = stations.select("station_id")
    return (both.join(ids, "station_id", "left_anti")
            .select("source", "station_id", "n_readings", "first_date", "last_date"))


def station_activity_mismatch(t: DataFrame, stations: DataFrame) -> DataFrame:
    """Readings before and after each registered station's declared active period."""
    daily = t.groupBy("station_id", "obs_date").agg(F.count(F.lit(1)).alias("n"))
    period = stations.select("station_id", F.to_date("readings_from").alias("start"),
                             F.to_date("readings_to").alias("end"))
    j = daily.join(period, "station_id")
    return (j.groupBy("station_id")
            .agg(F.sum(F.when(F.col("obs_date") < F.col("start"), F.col("n")).otherwise(0)).alias("n_before"),
                 F.sum(F.when(F.col("end").isNotNull() & (F.col("obs_date") > F.col("end")), F.col("n"))
                       .otherwise(0)).alias("n_after"),
                 F.min("obs_date").alias("first_obs"), F.max("obs_date").alias("last_obs")))


STATIONS_WITH_READINGS_IN_BANDS_SQL = """
WITH t AS (SELECT station_id, max(temperature) AS max_temperature FROM temperature_readings
           WHERE temperature BETWEEN 25 AND 30 GROUP BY 1),
p AS (SELECT station_id, max(precipitation) AS max_precipitation FROM precipitation_readings
      WHERE precipitation BETWEEN 100 AND 200 GROUP BY 1)
SELECT t.station_id, max_temperature, max_precipitation FROM t JOIN p ON t.station_id = p.station_id
"""

STATIONS_WITH_MAXIMA_IN_BANDS_SQL = """
WITH t AS (SELECT station_id, max(temperature) AS max_temperature FROM temperature_readings GROUP BY 1
           HAVING max(temperature) BETWEEN 25 AND 30),
p AS (SELECT station_id, max(precipitation) AS max_precipitation FROM precipitation_readings GROUP BY 1
      HAVING max(precipitation) BETWEEN 100 AND 200)
SELECT t.station_id, max_temperature, max_precipitation FROM t JOIN p ON t.station_id = p.station_id
"""

STATION_RECORD_VALUES_SQL = """
WITH t AS (SELECT station_id, max(temperature) AS max_temperature, min(temperature) AS min_temperature
           FROM temperature_readings WHERE temperature IS NOT NULL GROUP BY 1),
p AS (SELECT station_id, max(precipitation) AS max_precipitation FROM precipitation_readings
      WHERE precipitation IS NOT NULL GROUP BY 1)
SELECT coalesce(t.station_id, p.station_id) AS station_id, max_temperature, min_temperature, max_precipitation
FROM t FULL JOIN p ON t.station_id = p.station_id
"""

STATION_YEARLY_SUMMARY_SQL = """
WITH d AS (SELECT station_id, obs_date, max(temperature) AS mx, min(temperature) AS mn, count(*) AS n
           FROM temperature_readings WHERE temperature IS NOT NULL GROUP BY 1, 2),
dy AS (SELECT station_id, CAST(year(obs_date) AS INTEGER) AS year, avg((mx + mn) / 2) AS mean_midrange,
              CAST(count(*) AS BIGINT) AS observed_days FROM d GROUP BY 1, 2),
ty AS (SELECT station_id, CAST(year(obs_date) AS INTEGER) AS year, CAST(count(*) AS BIGINT) AS n_readings,
              min(temperature) AS min_temperature, max(temperature) AS max_temperature,
              avg(temperature) AS mean_temperature
       FROM temperature_readings WHERE temperature IS NOT NULL GROUP BY 1, 2),
py AS (SELECT station_id, CAST(year(obs_date) AS INTEGER) AS year, sum(precipitation) AS total_precipitation
       FROM precipitation_readings WHERE precipitation IS NOT NULL GROUP BY 1, 2),
t AS (SELECT ty.*, dy.mean_midrange, dy.observed_days FROM ty JOIN dy USING (station_id, year))
SELECT coalesce(t.station_id, py.station_id) AS station_id, coalesce(t.year, py.year) AS year,
       coalesce(n_readings, 0) AS n_readings, min_temperature, max_temperature, mean_temperature,
       mean_midrange, coalesce(observed_days, 0) AS observed_days, total_precipitation
FROM t FULL JOIN py ON t.station_id = py.station_id AND t.year = py.year
"""

_HAVERSINE_SQL = """2 * 6367 * asin(sqrt(least(1.0,
  pow(sin(radians({lat2} - {lat1}) / 2), 2)
  + cos(radians({lat1})) * cos(radians({lat2})) * pow(sin(radians({lon2} - {lon1}) / 2), 2))))"""

STATION_TARGET_DISTANCES_SQL = f"""
WITH p AS (SELECT s.station_id, t.target_id,
                  {_HAVERSINE_SQL.format(lat1='s.latitude', lon1='s.longitude', lat2='t.latitude', lon2='t.longitude')} AS distance_km
           FROM stations s CROSS JOIN forecast_targets t)
SELECT station_id, target_id, distance_km, exp(-pow(distance_km / 100000.0, 2)) AS weight_wide,
       exp(-pow(distance_km / 100.0, 2)) AS weight_narrow FROM p
"""

NEAREST_STATIONS_SQL = f"""
WITH p AS (SELECT a.station_id, b.station_id AS neighbour_id,
                  {_HAVERSINE_SQL.format(lat1='a.latitude', lon1='a.longitude', lat2='b.latitude', lon2='b.longitude')} AS distance_km
           FROM stations a JOIN stations b ON a.station_id <> b.station_id),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY station_id ORDER BY distance_km, neighbour_id) AS INTEGER) AS rank FROM p)
SELECT station_id, rank, neighbour_id, distance_km FROM r WHERE rank <= 3
"""

READINGS_WITH_COORDINATES_SQL = """
SELECT t.station_id, t.obs_date, t.obs_time, t.temperature, s.latitude, s.longitude
FROM temperature_readings t JOIN stations s ON t.station_id = s.station_id
"""

ORPHAN_READINGS_SQL = """
SELECT 'temperature' AS source, station_id, CAST(count(*) AS BIGINT) AS n_readings, min(obs_date) AS first_date,
       max(obs_date) AS last_date
FROM temperature_readings WHERE station_id NOT IN (SELECT station_id FROM stations) GROUP BY station_id
UNION ALL
SELECT 'precipitation', station_id, CAST(count(*) AS BIGINT), min(obs_date), max(obs_date)
FROM precipitation_readings WHERE station_id NOT IN (SELECT station_id FROM stations) GROUP BY station_id
"""

STATION_ACTIVITY_MISMATCH_SQL = """
SELECT t.station_id,
       CAST(sum(CASE WHEN t.obs_date < CAST(s.readings_from AS DATE) THEN 1 ELSE 0 END) AS BIGINT) AS n_before,
       CAST(sum(CASE WHEN s.readings_to IS NOT NULL AND t.obs_date > CAST(s.readings_to AS DATE) THEN 1 ELSE 0 END) AS BIGINT) AS n_after,
       min(t.obs_date) AS first_obs, max(t.obs_date) AS last_obs
FROM temperature_readings t JOIN stations s ON t.station_id = s.station_id GROUP BY t.station_id
"""
