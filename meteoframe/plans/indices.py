"""Climate indices and maps for planners: droughts, design rainfall, storms, monthly departures and their revisions."""

from __future__ import annotations

import math
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meteoframe.functions.geo import cube_cells, haversine_km, haversine_km_array
from meteoframe.operators.components import connected_components
from meteoframe.plans.climate import COUNTING_READINGS_SQL, checked_readings, counting_readings, daily_climate
from meteoframe.session import written_table

NORMAL_YEARS = (1961, 1990)
EULER_GAMMA = 0.5772156649
# The country in half degrees: south, north, west, east.
GRID = (55.0, 69.0, 11.0, 25.0)
GRID_STEP = 0.5
# Stations that a task weighs at a time for all cells of the grid.
STATIONS_AT_ONCE = 4096


def daily_precipitation(p: DataFrame, stations: DataFrame) -> DataFrame:
    """Each registered station's total of every day with an accepted reading: station_id, obs_date, total."""
    daily = daily_climate(counting_readings(checked_readings(None, p, stations)))
    return daily.select("station_id", "obs_date", F.col("total_precipitation").alias("total"))


def rainfall_return_levels(p: DataFrame, stations: DataFrame, return_years=(2, 10, 50, 100), least_years: int = 10) -> DataFrame:
    """Daily rainfall that a station exceeds once in so many years on average, by a Gumbel distribution of its yearly maxima.

    The distribution is fitted by L-moments, which single extremes sway little.  Windows hold one value for each year of a station.
    """
    maxima = daily_precipitation(p, stations).groupBy("station_id", F.year("obs_date").alias("year")).agg(F.max("total").alias("x"))
    station = Window.partitionBy("station_id")
    fits = (maxima.select("station_id", "x", (F.row_number().over(station.orderBy("x")) - 1).alias("below"), F.count("x").over(station).alias("n"))
            .where(F.col("n") >= least_years).groupBy("station_id", F.col("n").alias("n_years"))
            .agg(F.avg("x").alias("b0"), F.avg(F.col("x") * F.col("below") / (F.col("n") - 1)).alias("b1"))
            .withColumn("scale", (2 * F.col("b1") - F.col("b0")) / math.log(2)))
    levels = F.array(*[F.struct(F.lit(years).alias("return_years"), F.lit(-math.log(-math.log(1 - 1 / years))).alias("factor")) for years in return_years])
    return (fits.withColumn("at", F.explode(levels))
            .select("station_id", "at.return_years", (F.col("b0") + F.col("scale") * (F.col("at.factor") - EULER_GAMMA)).alias("level"), "n_years"))


def gamma_share(shape: np.ndarray, x: np.ndarray) -> np.ndarray:
    """The share of a gamma distribution with scale 1 that lies below ``x``.

    A power series below the mean and a continued fraction above it, each where it converges fast.
    """
    shape, x = np.asarray(shape, float), np.asarray(x, float)
    share = np.zeros(len(x))
    density = np.array([math.exp(k * math.log(v) - v - math.lgamma(k)) if v > 0 else 0.0 for k, v in zip(shape, x)])
    low = (x > 0) & (x < shape + 1)
    k, v = shape[low], x[low]
    term = total = 1 / k
    while (term > total * 1e-16).any():
        k = k + 1
        term = term * v / k
        total = total + term
    share[low] = density[low] * total
    high = x >= shape + 1
    k, v = shape[high], x[high]
    b = v + 1 - k
    c, d = np.full(len(v), np.inf), 1 / b
    fraction, change, i = d, np.full(len(v), 2.0), 0
    while (np.abs(change - 1) > 1e-15).any() and i < 100_000:
        i += 1
        a, b = i * (k - i), b + 2
        d, c = 1 / (b + a * d), b + a / c
        change = c * d
        fraction = fraction * change
    share[high] = 1 - density[high] * fraction
    return share


def drought_index(p: DataFrame, stations: DataFrame, months: int = 3, least: int = 10, limit: float = 3.0) -> DataFrame:
    """Standardised precipitation index: how dry or wet the last ``months`` months were for the station and season.

    Totals are compared with a gamma distribution of the station's totals for the same calendar month in 1961 to 1990,
    of which at least ``least`` must be above zero; the index is in standard deviations of a normal distribution.
    """
    number = F.year("obs_date") * 12 + F.month("obs_date") - 1
    monthly = daily_precipitation(p, stations).groupBy("station_id", number.alias("number")).agg(F.sum("total").alias("total"))
    # Every month counts for itself and the following ones, and only full sets of months remain.
    ends = F.explode(F.sequence("number", F.col("number") + months - 1)).alias("number")
    sums = (monthly.select("station_id", "total", ends).groupBy("station_id", "number")
            .agg(F.round(F.sum("total"), 6).alias("precipitation"), F.count("total").alias("held"))
            .where(F.col("held") == months)
            .select("station_id", F.floor(F.col("number") / 12).cast("int").alias("year"), (F.col("number") % 12 + 1).cast("int").alias("month"), "precipitation"))
    sums = written_table(sums, "precipitation-sums")
    wet = F.when(F.col("precipitation") > 0, F.col("precipitation"))
    reference = (sums.where(F.col("year").between(*NORMAL_YEARS)).groupBy("station_id", "month")
                 .agg(F.count("precipitation").alias("n_reference"), F.count(wet).alias("n_wet"), F.avg(wet).alias("mean"), F.avg(F.log(wet)).alias("mean_log"),
                      F.min(wet).alias("least"), F.max(wet).alias("most"))
                 .where((F.col("n_wet") >= least) & (F.col("least") < F.col("most"))))
    a = F.log("mean") - F.col("mean_log")
    judged = sums.join(reference, ["station_id", "month"]).select(
        "station_id", "year", "month", "precipitation", "n_reference", (1 - F.col("n_wet") / F.col("n_reference")).alias("dry"),
        ((1 + F.sqrt(1 + 4 * a / 3)) / (4 * a)).alias("shape"), (F.col("precipitation") / F.col("mean")).alias("ratio"))

    @F.pandas_udf("double")
    def index(dry: pd.Series, shape: pd.Series, ratio: pd.Series) -> pd.Series:
        share = dry + (1 - dry) * gamma_share(shape.to_numpy(), (shape * ratio).to_numpy())
        normal = NormalDist()
        low, high = normal.cdf(-limit), normal.cdf(limit)
        return pd.Series([-limit if h <= low else limit if h >= high else normal.inv_cdf(h) for h in share])
    return judged.select("station_id", "year", "month", "precipitation", index("dry", "shape", "ratio").alias("index"), "n_reference")


def gridded_monthly_temperature(t: DataFrame, stations: DataFrame, h_km: float = 100.0) -> DataFrame:
    """How much warmer or colder than normal each month was, on a regular grid over the country.

    A cell's departure is the mean of all stations' departures, weighted by their distance.  A task works on one month, as a product
    of matrices, so no row per cell and station is made.
    """
    daily = daily_climate(counting_readings(checked_readings(t, None, stations)))
    means = written_table(daily.groupBy("station_id", F.year("obs_date").alias("year"), F.month("obs_date").alias("month"))
                          .agg(F.avg("midrange").alias("mean")), "monthly-means")
    normals = means.where(F.col("year").between(*NORMAL_YEARS)).groupBy("station_id", "month").agg(F.avg("mean").alias("normal"))
    departures = (means.join(normals, ["station_id", "month"]).join(stations.select("station_id", "latitude", "longitude"), "station_id")
                  .select("year", "month", "latitude", "longitude", (F.col("mean") - F.col("normal")).alias("departure")))
    south, north, west, east = GRID
    latitude, longitude = (x.ravel() for x in np.meshgrid(np.arange(south, north, GRID_STEP) + GRID_STEP / 2,
                                                          np.arange(west, east, GRID_STEP) + GRID_STEP / 2, indexing="ij"))

    def weigh(key: tuple, seen: pd.DataFrame) -> pd.DataFrame:
        total, weights, nearest = np.zeros(len(latitude)), np.zeros(len(latitude)), np.full(len(latitude), np.inf)
        for at in range(0, len(seen), STATIONS_AT_ONCE):
            some = seen.iloc[at:at + STATIONS_AT_ONCE]
            km = haversine_km_array(latitude[:, None], longitude[:, None], some["latitude"].to_numpy(), some["longitude"].to_numpy())
            weight = np.exp(-(km / h_km) ** 2)
            total, weights, nearest = total + weight @ some["departure"].to_numpy(), weights + weight.sum(axis=1), np.minimum(nearest, km.min(axis=1))
        departure = np.divide(total, weights, out=np.full(len(total), np.nan), where=weights > 0)
        return pd.DataFrame({"year": key[0], "month": key[1], "latitude": latitude, "longitude": longitude, "departure": departure, "nearest_km": nearest})
    return (departures.groupBy("year", "month")
            .applyInPandas(weigh, "year int, month int, latitude double, longitude double, departure double, nearest_km double")
            .withColumn("departure", F.nanvl("departure", F.lit(None).cast("double"))))


def rain_storms(p: DataFrame, stations: DataFrame, least_mm: float = 40.0, reach_km: float = 100.0) -> DataFrame:
    """Storms: days of heavy rain at stations, connected where they are at most a day and ``reach_km`` apart, however long the chain.

    Only stations with heavy days are compared, and only with those in touching cubes of ``reach_km``.
    """
    heavy = daily_precipitation(p, stations).where(F.round("total", 6) >= least_mm)
    # Sorts by date and then by station, so that a storm's smallest key names its first day and station.
    heavy = written_table(heavy.withColumn("key", F.concat_ws(" ", "obs_date", "station_id")), "heavy-rain")
    places = (stations.join(heavy.select("station_id").distinct(), "station_id", "left_semi")
              .select("station_id", "latitude", "longitude", cube_cells(F.col("latitude"), F.col("longitude"), reach_km).alias("cube")))
    around = places.select(F.col("station_id").alias("other"), F.col("latitude").alias("lat"), F.col("longitude").alias("lon"), "cube")
    for axis in "xyz":
        around = around.withColumn("step", F.explode(F.array(*map(F.lit, (-1, 0, 1))))).withColumn("cube", F.col("cube").withField(axis, F.col(f"cube.{axis}") + F.col("step")))
    km = haversine_km(F.col("latitude"), F.col("longitude"), F.col("lat"), F.col("lon"))
    near = (places.join(around.drop("step"), "cube").where((F.col("station_id") == F.col("other")) | (km <= reach_km)).select("station_id", "other"))
    later = F.explode(F.array("obs_date", F.date_add("obs_date", 1))).alias("obs_date")
    links = (heavy.join(near, "station_id").select(F.col("key").alias("a"), F.col("other").alias("station_id"), later)
             .join(heavy.select("station_id", "obs_date", F.col("key").alias("b")), ["station_id", "obs_date"]).select("a", "b"))
    storm = F.coalesce("component", "key")
    return (heavy.join(connected_components(links), F.col("key") == F.col("node"), "left").groupBy(storm.alias("storm"))
            .agg(F.max("obs_date").alias("last_date"), F.count_distinct("station_id").alias("n_stations"), F.count("key").alias("n_station_days"),
                 F.sum("total").alias("total_precipitation"), F.max("total").alias("peak_precipitation"))
            .select(F.to_date(F.substring("storm", 1, 10)).alias("first_date"), F.expr("substring(storm, 12)").alias("first_station"), "last_date",
                    "n_stations", "n_station_days", "total_precipitation", "peak_precipitation"))


def monthly_mean_revisions(t: DataFrame, years=(1950, 2014)) -> DataFrame:
    """Each station's monthly mean as it was known on every date since the month ended on which a reading arrived.

    A day's extremes are worked out anew only for the editions that changed the day; their differences add up over
    the editions of the month.  Windows hold the versions of one moment, the changes of one day, or the days' changes of one month.
    """
    month_end = F.last_day("obs_date")
    arrived = (t.where(F.col("obs_time").isNotNull() & F.col("temperature").isNotNull() & ~F.isnan("temperature") & F.year("obs_date").between(*years))
               .groupBy("station_id", "obs_date", "obs_time", F.greatest(F.to_date("received_at"), month_end).alias("known_on"))
               .agg(F.max(F.struct("received_at", "temperature")).alias("last")))
    moment = Window.partitionBy("station_id", "obs_date", "obs_time").orderBy("known_on")
    versions = written_table(arrived.select("station_id", "obs_date", "known_on", F.col("last.temperature").alias("temperature"),
                                            F.lead("known_on").over(moment).alias("until")), "reading-versions")
    changes = versions.select("station_id", "obs_date", F.col("known_on").alias("changed")).distinct()
    holds = (F.col("known_on") <= F.col("changed")) & (F.col("until").isNull() | (F.col("until") > F.col("changed")))
    day = Window.partitionBy("station_id", "obs_date").orderBy("changed")
    days = (changes.join(versions, ["station_id", "obs_date"]).where(holds).groupBy("station_id", "obs_date", "changed")
            .agg(((F.max("temperature") + F.min("temperature")) / 2).alias("midrange"))
            .withColumn("before", F.lag("midrange").over(day)))
    month = Window.partitionBy("station_id", "year", "month").orderBy("known_on")
    return (days.groupBy("station_id", F.year("obs_date").alias("year"), F.month("obs_date").alias("month"), F.col("changed").alias("known_on"))
            .agg(F.sum(F.col("midrange") - F.coalesce("before", F.lit(0.0))).alias("more"), F.count_if(F.col("before").isNull()).alias("new_days"))
            .select("station_id", "year", "month", F.row_number().over(month).alias("edition"), "known_on",
                    (F.sum("more").over(month) / F.sum("new_days").over(month)).alias("avg_temperature"), F.sum("new_days").over(month).alias("observed_days")))


# --- reference SQL (DuckDB) ---------------------------------------------------------

RAINFALL_RETURN_LEVELS_SQL = COUNTING_READINGS_SQL + """,
d AS (SELECT station_id, obs_date, sum(precipitation) AS total FROM p GROUP BY ALL),
m AS (SELECT station_id, year(obs_date) AS y, max(total) AS x FROM d GROUP BY ALL),
i AS (SELECT station_id, x, row_number() OVER (PARTITION BY station_id ORDER BY x) AS i, count(*) OVER (PARTITION BY station_id) AS n FROM m),
f AS (SELECT station_id, n, avg(x) AS b0, avg(x * (i - 1) / (n - 1)) AS b1 FROM i WHERE n >= 10 GROUP BY ALL),
g AS (SELECT station_id, n, (2 * b1 - b0) / ln(2) AS scale, b0 - 0.5772156649 * (2 * b1 - b0) / ln(2) AS location FROM f)
SELECT station_id, CAST(r AS INTEGER) AS return_years, location - scale * ln(-ln(1 - 1 / r)) AS level, CAST(n AS BIGINT) AS n_years
FROM g, (VALUES (2.0::DOUBLE), (10.0), (50.0), (100.0)) v(r)
"""

_KM_SQL = """2 * 6367 * asin(sqrt(least(1.0, pow(sin(radians({b}.latitude - {a}.latitude) / 2), 2)
    + cos(radians({a}.latitude)) * cos(radians({b}.latitude)) * pow(sin(radians({b}.longitude - {a}.longitude) / 2), 2))))"""

GRIDDED_MONTHLY_TEMPERATURE_SQL = COUNTING_READINGS_SQL + f""",
d AS (SELECT station_id, obs_date, (max(temperature) + min(temperature)) / 2 AS v FROM t GROUP BY ALL),
m AS (SELECT station_id, year(obs_date) AS y, month(obs_date) AS m, avg(v) AS mean FROM d GROUP BY ALL),
n AS (SELECT station_id, m, avg(mean) AS normal FROM m WHERE y BETWEEN 1961 AND 1990 GROUP BY ALL),
e AS (SELECT m.station_id, m.y, m.m, mean - normal AS departure FROM m JOIN n ON m.station_id = n.station_id AND m.m = n.m),
c AS (SELECT 55.25 + i / 2 AS latitude, 11.25 + j / 2 AS longitude FROM range(28) a(i), range(28) b(j)),
w AS (SELECT s.station_id, c.latitude, c.longitude, {_KM_SQL.format(a='c', b='s')} AS km FROM c, stations s)
SELECT CAST(y AS INTEGER) AS year, CAST(m AS INTEGER) AS month, CAST(latitude AS DOUBLE) AS latitude, CAST(longitude AS DOUBLE) AS longitude,
       sum(departure * exp(-pow(km / 100, 2))) / nullif(sum(exp(-pow(km / 100, 2))), 0) AS departure, min(km) AS nearest_km
FROM e JOIN w ON e.station_id = w.station_id GROUP BY ALL
"""

RAIN_STORMS_SQL = COUNTING_READINGS_SQL.replace("WITH", "WITH RECURSIVE", 1) + f""",
h AS (SELECT p.station_id, obs_date, latitude, longitude, sum(precipitation) AS total FROM p JOIN stations s ON p.station_id = s.station_id
      GROUP BY ALL HAVING round(sum(precipitation), 6) >= 40),
k AS (SELECT *, row_number() OVER (ORDER BY obs_date, station_id) AS i FROM h),
l AS (SELECT a.i AS a, b.i AS b FROM k a JOIN k b ON abs(a.obs_date - b.obs_date) <= 1 AND (a.station_id = b.station_id OR {_KM_SQL.format(a='a', b='b')} <= 100)),
r AS (SELECT a, b FROM l UNION SELECT r.a, l.b FROM r JOIN l ON r.b = l.a),
g AS (SELECT a AS i, min(b) AS storm FROM r GROUP BY a)
SELECT f.obs_date AS first_date, f.station_id AS first_station, max(k.obs_date) AS last_date, count(DISTINCT k.station_id) AS n_stations,
       count(*) AS n_station_days, sum(k.total) AS total_precipitation, max(k.total) AS peak_precipitation
FROM k JOIN g ON k.i = g.i JOIN k f ON f.i = storm GROUP BY 1, 2
"""

MONTHLY_MEAN_REVISIONS_SQL = """
WITH t AS (SELECT station_id, obs_date, obs_time, temperature, received_at, CAST(received_at AS DATE) AS arrived, date_trunc('month', obs_date) AS m
           FROM temperature_readings WHERE obs_time IS NOT NULL AND temperature IS NOT NULL AND NOT isnan(temperature) AND year(obs_date) BETWEEN 1950 AND 2014),
e AS (SELECT DISTINCT station_id, m, greatest(arrived, last_day(m)) AS known_on FROM t),
k AS (SELECT e.station_id, e.m, known_on, obs_date, temperature FROM e JOIN t ON e.station_id = t.station_id AND e.m = t.m AND arrived <= known_on
      QUALIFY row_number() OVER (PARTITION BY e.station_id, known_on, obs_date, obs_time ORDER BY received_at DESC, temperature DESC) = 1),
d AS (SELECT station_id, m, known_on, obs_date, (max(temperature) + min(temperature)) / 2 AS v FROM k GROUP BY ALL)
SELECT station_id, CAST(year(m) AS INTEGER) AS year, CAST(month(m) AS INTEGER) AS month,
       CAST(row_number() OVER (PARTITION BY station_id, m ORDER BY known_on) AS INTEGER) AS edition, known_on, avg(v) AS avg_temperature, count(*) AS observed_days
FROM d GROUP BY station_id, m, known_on
"""
