"""Temperature forecast by Gaussian kernel regression (Nadaraya-Watson).

For a target place, date and hour the forecast is the weighted mean of past
temperatures, each reading weighted by three Gaussian kernels - distance
between target and station, days apart on a 365-day circle, and hours apart
on a 24-hour circle - either summed or multiplied.

Every forecast reads a *history*: rows of station_id, obs_date, hour, latitude,
longitude, n_readings and mean_temperature.  ``usable_readings`` makes one of the readings,
and ``store_history`` writes one as a table for repeated forecasts.  The history is read once:

* for a few places, it is summed per station, day of the 365-day season and hour, and these
  sums, weighted by distance, again per place.  What is left doesn't grow with the number of
  stations or years, and the other two kernels need nothing more;
* for a map of many places on one date, rows are summed per station with the season and hour
  kernels applied, and one distance per place and station weights the sums of all hours.
"""

from __future__ import annotations

import datetime as dt
from bisect import bisect_right

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteoframe.functions.calendar import obs_hour
from meteoframe.functions.geo import haversine_km
from meteoframe.functions.kernels import clock_hours, gaussian, season_days_from_offset, validate_bandwidths
from meteoframe.functions.sampling import in_sample

DEFAULT_HOURS = (24, 22, 20, 18, 16, 14, 12, 10, 8, 6, 4)
H_DISTANCE_KM = 100000.0
H_DATE = 10.0
H_TIME = 4.0
DEFAULT_DATE = dt.date(2013, 2, 4)
EPOCH = dt.date(1970, 1, 1)


def season_day(date: Column) -> Column:
    """A date's place on the 365-day circle of the season kernel."""
    return F.pmod(F.datediff(date, F.lit(EPOCH)), F.lit(365))


def usable_readings(t: DataFrame, stations: DataFrame) -> DataFrame:
    """Readings as a history: those with a temperature and a time whose station is registered."""
    return (t.where(F.col("temperature").isNotNull()).select("station_id", "obs_date", obs_hour().alias("hour"), "temperature")
            .where(F.col("hour").isNotNull()).join(stations.select("station_id", "latitude", "longitude"), "station_id")
            .select("station_id", "obs_date", "hour", "latitude", "longitude", F.lit(1).cast("long").alias("n_readings"),
                    F.col("temperature").alias("mean_temperature")))


def forecast_history(t: DataFrame, stations: DataFrame) -> DataFrame:
    """The same history with one row per station, day and hour: how many readings it has and their mean."""
    return (usable_readings(t, stations).groupBy("station_id", "obs_date", "hour", "latitude", "longitude")
            .agg(F.count(F.lit(1)).alias("n_readings"), F.avg("mean_temperature").alias("mean_temperature")))


def store_history(t: DataFrame, stations: DataFrame, path: str) -> DataFrame:
    """Write the history as a table, failing if ``path`` exists, and return it.

    Rows are stored by date, so a forecast skips the files that lie after its last target.
    """
    history = forecast_history(t, stations)
    (history.repartitionByRange("obs_date", "station_id").sortWithinPartitions("obs_date", "station_id", "hour")
     .write.mode("errorifexists").parquet(path))
    return read_history(t.sparkSession, path)


def read_history(spark, path: str) -> DataFrame:
    return spark.read.schema("station_id string, obs_date date, hour int, latitude double, longitude double, n_readings long, "
                             "mean_temperature double").parquet(path)


def _passed(cutoffs: list[dt.date], date: str) -> Column:
    """How many of the ordered ``cutoffs`` lie at or before a date, looked up by day."""
    days = range((cutoffs[-1] - cutoffs[0]).days + 1)
    # One text literal, which Spark turns into an array once; a literal for each day would take seconds to build.
    counts = ",".join(str(bisect_right(cutoffs, cutoffs[0] + dt.timedelta(day))) for day in days)
    day = F.datediff(date, F.lit(cutoffs[0]))
    return F.when(day < 0, 0).otherwise(F.try_element_at(F.split(F.lit(counts), ",").cast("array<int>"), day + 1))


def kernel_forecast(history: DataFrame, targets: DataFrame, hours=DEFAULT_HOURS, h_distance_km: float = H_DISTANCE_KM,
                    h_date: float = H_DATE, h_time: float = H_TIME, key_cols=("target_id",)) -> DataFrame:
    """Both forecasts for every target and hour.

    ``targets`` holds ``key_cols``, ``latitude``, ``longitude``, ``season_date``
    (the date the season kernel is measured from) and ``cutoff_date`` (history
    is every reading strictly before it).  Returns ``key_cols``, ``hour``,
    ``prediction_sum`` and ``prediction_product``; a prediction is NULL when
    the history is empty or its weights sum to zero.
    """
    validate_bandwidths(h_distance_km, h_date, h_time)
    hours = F.explode(F.lit(sorted({int(h) for h in hours})))
    # At most one cutoff for each calendar day.
    cutoffs = sorted(r[0] for r in targets.select("cutoff_date").distinct().collect() if r[0]) or [EPOCH]
    targets = targets.select(*[F.col(c).alias(f"_key{i}") for i, c in enumerate(key_cols)], F.col("latitude").alias("lat"),
                             F.col("longitude").alias("lon"), "season_date", _passed(cutoffs, "cutoff_date").alias("cutoff"))

    # Years between the same two cutoffs fold into one season per station.
    folded = (history.where(F.col("obs_date") < F.lit(cutoffs[-1]))
              .select("latitude", "longitude", _passed(cutoffs, "obs_date").alias("period"), season_day(F.col("obs_date")).alias("r"), "hour",
                      "n_readings", "mean_temperature")
              .groupBy("latitude", "longitude", "period", "r", "hour")
              .agg(F.sum("n_readings").alias("n"), F.sum(F.col("n_readings") * F.col("mean_temperature")).alias("v")))

    # Periods before all cutoffs of a place serve all its targets alike.
    places = targets.groupBy("lat", "lon").agg(F.min("cutoff").alias("first"), F.max("cutoff").alias("last"))
    near = gaussian(haversine_km(F.col("lat"), F.col("lon"), F.col("latitude"), F.col("longitude")), h_distance_km)
    weighted = (folded.join(places, F.col("period") < F.col("last"))
                .select("lat", "lon", F.when(F.col("period") >= F.col("first"), F.col("period")).alias("period"), "r", "hour", "n", "v",
                        near.alias("kp"))
                .groupBy("lat", "lon", "period", "r", "hour")
                .agg(F.sum("n").alias("n"), F.sum("v").alias("v"), F.sum(F.col("kp") * F.col("n")).alias("pn"),
                     F.sum(F.col("kp") * F.col("v")).alias("pv")))

    kh = gaussian(clock_hours(F.col("h"), F.col("hour")).cast("double"), h_time)
    by_hour = (weighted.withColumn("h", hours).withColumn("kh", kh).groupBy("lat", "lon", "period", "r", "h")
               .agg(F.sum("n").alias("n"), F.sum("v").alias("v"),
                    F.sum(F.col("pn") + F.col("kh") * F.col("n")).alias("other_n"),
                    F.sum(F.col("pv") + F.col("kh") * F.col("v")).alias("other_v"),
                    F.sum(F.col("kh") * F.col("pn")).alias("pn"), F.sum(F.col("kh") * F.col("pv")).alias("pv")))

    ks = gaussian(season_days_from_offset(season_day(F.col("season_date")) - F.col("r")).cast("double"), h_date)
    keys = [c for c in targets.columns if c.startswith("_key")]
    sums = (targets.join(by_hour, ["lat", "lon"]).where(F.col("period").isNull() | (F.col("period") < F.col("cutoff")))
            .withColumn("ks", ks).groupBy(*keys, "h")
            .agg(F.try_divide(F.sum(F.col("other_v") + F.col("ks") * F.col("v")),
                              F.sum(F.col("other_n") + F.col("ks") * F.col("n"))).alias("prediction_sum"),
                 F.try_divide(F.sum(F.col("ks") * F.col("pv")), F.sum(F.col("ks") * F.col("pn"))).alias("prediction_product")))
    return (targets.select(*keys, hours.alias("h")).join(sums, [*keys, "h"], "left")
            .select(*[F.col(k).alias(c) for k, c in zip(keys, key_cols)], F.col("h").alias("hour"), "prediction_sum", "prediction_product"))


def forecast_map(history: DataFrame, places: DataFrame, date: dt.date, hours=DEFAULT_HOURS, h_distance_km: float = H_DISTANCE_KM,
                 h_date: float = H_DATE, h_time: float = H_TIME, key: str = "station_id") -> DataFrame:
    """Both forecasts for one date at many ``places`` (``key``, latitude, longitude), from readings before that date."""
    validate_bandwidths(h_distance_km, h_date, h_time)
    hours = sorted({int(h) for h in hours})
    n, v = F.col("n"), F.col("v")
    folded = (history.where(F.col("obs_date") < F.lit(date))
              .groupBy("station_id", "latitude", "longitude", season_day(F.col("obs_date")).alias("r"), "hour")
              .agg(F.sum("n_readings").alias("n"), F.sum(F.col("n_readings") * F.col("mean_temperature")).alias("v")))
    ks = gaussian(season_days_from_offset(season_day(F.lit(date)) - F.col("r")).cast("double"), h_date)
    sums = [F.sum(n).alias("n"), F.sum(v).alias("v")]
    for h in hours:
        kh = gaussian(clock_hours(F.lit(h), F.col("hour")).cast("double"), h_time)
        sums += [F.sum(w * x).alias(f"{name}_{h}") for w, name in ((ks * kh, "both"), (ks + kh, "either")) for x, name in ((n, name + "_n"), (v, name + "_v"))]
    stations = folded.groupBy("station_id", F.col("latitude").alias("s_lat"), F.col("longitude").alias("s_lon")).agg(*sums)

    kp = gaussian(haversine_km(F.col("latitude"), F.col("longitude"), F.col("s_lat"), F.col("s_lon")), h_distance_km)
    weighed = ["n", "v", *[f"both_{x}_{h}" for h in hours for x in "nv"]]
    placed = (places.select(F.col(key).alias("_key"), "latitude", "longitude").join(stations.drop("station_id"))
              .withColumn("kp", kp).groupBy("_key").agg(*[F.sum(F.col("kp") * F.col(c)).alias(c) for c in weighed]))
    everywhere = stations.agg(*[F.sum(f"either_{x}_{h}").alias(f"either_{x}_{h}") for h in hours for x in "nv"])
    predictions = F.explode(F.array(*[F.struct(
        F.lit(h).alias("hour"),
        F.try_divide(v + F.col(f"either_v_{h}"), n + F.col(f"either_n_{h}")).alias("prediction_sum"),
        F.try_divide(F.col(f"both_v_{h}"), F.col(f"both_n_{h}")).alias("prediction_product")) for h in hours]))
    return (places.select(F.col(key).alias("_key")).join(placed, "_key", "left").crossJoin(everywhere)
            .select(F.col("_key").alias(key), predictions.alias("p")).select(key, "p.*"))


def date_targets(targets: DataFrame, cutoff: str = "date") -> DataFrame:
    """Targets with their season date and history cutoff.

    ``cutoff="date"`` keeps readings strictly before the target date;
    ``"year"`` keeps every reading up to the end of the target's year.
    """
    d = F.col("target_date")
    if cutoff == "date":
        cut = d
    elif cutoff == "year":
        cut = F.make_date(F.year(d) + 1, F.lit(1), F.lit(1))
    else:
        raise ValueError("cutoff must be 'date' or 'year'")
    return targets.select("target_id", "latitude", "longitude", d.alias("season_date"), cut.alias("cutoff_date"))


def forecast_targets_both(history: DataFrame, targets: DataFrame, cutoff: str = "date", **kw) -> DataFrame:
    return kernel_forecast(history, date_targets(targets, cutoff), **kw)


def kernel_forecast_sum(history: DataFrame, targets: DataFrame, **kw) -> DataFrame:
    return forecast_targets_both(history, targets, **kw).select("target_id", "hour", F.col("prediction_sum").alias("prediction"))


def kernel_forecast_product(history: DataFrame, targets: DataFrame, **kw) -> DataFrame:
    return forecast_targets_both(history, targets, **kw).select("target_id", "hour", F.col("prediction_product").alias("prediction"))


def kernel_forecast_sampled(t: DataFrame, stations: DataFrame, targets: DataFrame, seed: str = "42",
                            threshold: str = "1999999a", **kw) -> DataFrame:
    """Both forecasts from a repeatable hash-keyed tenth of the readings."""
    return forecast_targets_both(usable_readings(t.where(in_sample(seed, threshold)), stations), targets, **kw)


def kernel_forecast_unseeded_sample(t: DataFrame, stations: DataFrame, targets: DataFrame,
                                    fraction: float = 0.1, **kw) -> DataFrame:
    """Both forecasts from a fresh Bernoulli sample of the readings, different each run."""
    return forecast_targets_both(usable_readings(t.sample(withReplacement=False, fraction=fraction), stations), targets, **kw)


def forecast_daily_series(history: DataFrame, targets: DataFrame, year: int = 2013, hour: int = 12, **kw) -> DataFrame:
    """Daily forecasts at ``hour`` for every target place and every date of ``year``."""
    days = F.explode(F.sequence(F.lit(dt.date(year, 1, 1)), F.lit(dt.date(year, 12, 31))))
    tg = (targets.select("target_id", "latitude", "longitude", days.alias("forecast_date"))
          .withColumns({"season_date": F.col("forecast_date"), "cutoff_date": F.col("forecast_date")}))
    return kernel_forecast(history, tg, hours=(hour,), key_cols=("target_id", "forecast_date"), **kw).drop("hour")


# --- reference SQL (DuckDB): every history reading weighted for every target --------

def _brute_force_sql(targets_sql: str, hours, h_distance: float = H_DISTANCE_KM, h_date: float = H_DATE,
                     h_time: float = H_TIME, history_filter: str = "h.obs_date < g.cutoff_date",
                     reading_filter: str = "TRUE") -> str:
    hours_values = ", ".join(f"({int(h)})" for h in hours)
    return f"""
WITH s AS (SELECT station_id, latitude AS s_lat, longitude AS s_lon FROM stations),
h AS (SELECT t.station_id, t.obs_date, CAST(substr(t.obs_time, 1, 2) AS INTEGER) AS o, t.temperature AS v,
             s.s_lat, s.s_lon
      FROM temperature_readings t JOIN s ON t.station_id = s.station_id
      WHERE t.temperature IS NOT NULL AND t.obs_time IS NOT NULL AND {reading_filter}),
g AS (SELECT tg.*, hh.hour FROM ({targets_sql}) tg CROSS JOIN (VALUES {hours_values}) hh(hour)),
k AS (SELECT g.tkey, g.hour, h.v,
             exp(-pow(2 * 6367 * asin(sqrt(least(1.0, pow(sin(radians(h.s_lat - g.latitude) / 2), 2)
                 + cos(radians(g.latitude)) * cos(radians(h.s_lat)) * pow(sin(radians(h.s_lon - g.longitude) / 2), 2))))
                 / {h_distance}, 2)) AS kp,
             exp(-pow(least(abs(g.season_date - h.obs_date) % 365, 365 - abs(g.season_date - h.obs_date) % 365)
                 / {h_date}, 2)) AS ks,
             exp(-pow(least(abs(g.hour - h.o), 24 - abs(g.hour - h.o)) / {h_time}, 2)) AS kh
      FROM g JOIN h ON {history_filter}),
a AS (SELECT tkey, hour, sum((kp + ks + kh) * v) AS sv, sum(kp + ks + kh) AS sw,
             sum(kp * ks * kh * v) AS pv, sum(kp * ks * kh) AS pw FROM k GROUP BY tkey, hour)
SELECT g.tkey, g.hour, CASE WHEN a.sw <> 0 THEN a.sv / a.sw END AS prediction_sum,
       CASE WHEN a.pw <> 0 THEN a.pv / a.pw END AS prediction_product
FROM g LEFT JOIN a ON g.tkey = a.tkey AND g.hour = a.hour
"""


_TARGETS_BY_DATE = ("SELECT target_id AS tkey, latitude, longitude, target_date AS season_date, "
                    "target_date AS cutoff_date FROM forecast_targets")
_TARGETS_BY_YEAR = ("SELECT target_id AS tkey, latitude, longitude, target_date AS season_date, "
                    "make_date(CAST(year(target_date) AS INTEGER) + 1, 1, 1) AS cutoff_date FROM forecast_targets")
_HOURS = DEFAULT_HOURS


FORECAST_HISTORY_TABLE_SQL = """
SELECT t.station_id, t.obs_date, CAST(substr(t.obs_time, 1, 2) AS INTEGER) AS hour, s.latitude, s.longitude,
       CAST(count(*) AS BIGINT) AS n_readings, avg(t.temperature) AS mean_temperature
FROM temperature_readings t JOIN stations s ON t.station_id = s.station_id
WHERE t.temperature IS NOT NULL AND t.obs_time IS NOT NULL GROUP BY ALL
"""


def _as_target_columns(sql: str) -> str:
    return (f"SELECT CAST(tkey AS BIGINT) AS target_id, CAST(hour AS INTEGER) AS hour, prediction_sum, "
            f"prediction_product FROM ({sql})")


KERNEL_FORECAST_BOTH_SQL = _as_target_columns(_brute_force_sql(_TARGETS_BY_DATE, _HOURS))

KERNEL_FORECAST_SUM_SQL = (f"SELECT target_id, hour, prediction_sum AS prediction "
                           f"FROM ({KERNEL_FORECAST_BOTH_SQL})")

KERNEL_FORECAST_PRODUCT_SQL = (f"SELECT target_id, hour, prediction_product AS prediction "
                               f"FROM ({KERNEL_FORECAST_BOTH_SQL})")

KERNEL_FORECAST_NARROW_PLACE_SQL = _as_target_columns(_brute_force_sql(_TARGETS_BY_DATE, _HOURS, h_distance=100.0))

KERNEL_FORECAST_YEAR_CUTOFF_SQL = _as_target_columns(_brute_force_sql(_TARGETS_BY_YEAR, _HOURS))

KERNEL_FORECAST_SAMPLED_SQL = _as_target_columns(_brute_force_sql(
    _TARGETS_BY_DATE, _HOURS,
    reading_filter="substr(md5('42|' || t.station_id || '|' || strftime(t.obs_date, '%Y-%m-%d') || '|' "
                   "|| t.obs_time), 1, 8) < '1999999a'"))

FORECAST_AT_STATIONS_SQL = f"""
SELECT CAST(tkey AS VARCHAR) AS station_id, CAST(hour AS INTEGER) AS hour, prediction_sum, prediction_product
FROM ({_brute_force_sql("SELECT station_id AS tkey, latitude, longitude, DATE '2013-02-04' AS season_date, "
                        "DATE '2013-02-04' AS cutoff_date FROM stations", _HOURS)})
"""

FORECAST_DAILY_SERIES_SQL = f"""
SELECT CAST(tkey.t AS BIGINT) AS target_id, CAST(tkey.d AS DATE) AS forecast_date, prediction_sum, prediction_product
FROM ({_brute_force_sql(
    "SELECT {'t': f.target_id, 'd': CAST(d.day AS DATE)} AS tkey, f.latitude, f.longitude, "
    "CAST(d.day AS DATE) AS season_date, CAST(d.day AS DATE) AS cutoff_date FROM forecast_targets f "
    "CROSS JOIN (SELECT unnest(generate_series(DATE '2013-01-01', DATE '2013-12-31', INTERVAL 1 DAY)) AS day) d",
    (12,))})
"""
