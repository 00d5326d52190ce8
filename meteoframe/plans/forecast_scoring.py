"""Held-out scoring of the kernel forecast and bandwidth selection.

Every validation reading (a year held out) is predicted from the history
before that year, at its own station's coordinates, date and hour.  With one
cutoff a prediction depends only on (station, day of the 365-day season, hour),
so the history is folded to that size and the kernels become matrix products:

1. per season day, the distances between all stations weight that day's sums;
   a distance bandwidth without limit gives the unweighted sums of all stations;
2. per station, the season and clock kernels turn these into the prediction for
   every day and hour that has a validation reading.

Tasks hold one season day or one station at a time, never a table of station pairs.
"""

from __future__ import annotations

import datetime as dt
import itertools
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meteoframe.functions.geo import haversine_km_array
from meteoframe.functions.kernels import validate_bandwidths
from meteoframe.plans.forecast import season_day, usable_readings

DISTANCE_GRID = (50.0, 100.0, 200.0, 400.0, 100000.0)
DATE_GRID = (5.0, 10.0, 20.0, 40.0)
TIME_GRID = (2.0, 4.0, 8.0)
# Distances that a task works out at a time.
DISTANCES_AT_ONCE = 2 ** 19


def _circle_kernel(size: int, bandwidth: float) -> np.ndarray:
    """Gaussian weights between all places on a circle."""
    apart = np.abs(np.arange(size)[:, None] - np.arange(size)[None, :])
    return np.exp(-(np.minimum(apart, size - apart) / bandwidth) ** 2)


def _weigh_by_distance(distance_grid) -> Callable:
    def weigh(day: tuple, history: pd.DataFrame, stations: pd.DataFrame) -> pd.DataFrame:
        """One season day: per station and distance bandwidth, the weighted sums and counts of 24 hours."""
        known = history[["latitude", "longitude"]].drop_duplicates()
        row = pd.MultiIndex.from_frame(known).get_indexer(pd.MultiIndex.from_frame(history[["latitude", "longitude"]]))
        sums = np.zeros((len(known), 48))
        np.add.at(sums, (row, history["hour"].to_numpy()), history["v"].to_numpy())
        np.add.at(sums, (row, history["hour"].to_numpy() + 24), history["n"].to_numpy())
        parts = []
        at_once = max(1, DISTANCES_AT_ONCE // max(1, len(known)))
        for at in range(0, len(stations), at_once):
            some = stations.iloc[at:at + at_once]
            km = haversine_km_array(some["latitude"].to_numpy()[:, None], some["longitude"].to_numpy()[:, None],
                                    known["latitude"].to_numpy(), known["longitude"].to_numpy())
            placed = np.hstack([np.exp(-(km / h) ** 2) @ sums for h in (*distance_grid, np.inf)])
            parts.append(pd.DataFrame({"station_id": some["station_id"], "r": day[0], "sums": list(placed)}))
        return pd.concat(parts) if parts else pd.DataFrame({"station_id": [], "r": [], "sums": []})
    return weigh


def _predict(distance_grid, date_grid, time_grid) -> Callable:
    seasons = [_circle_kernel(365, h) for h in date_grid]
    clocks = [_circle_kernel(24, h) for h in time_grid]

    def divide(value: np.ndarray, weight: np.ndarray) -> np.ndarray:
        return np.divide(value, weight, out=np.full(np.broadcast(value, weight).shape, np.nan), where=weight > 0)

    def predict(placed: pd.DataFrame, cells: pd.DataFrame) -> pd.DataFrame:
        """One station: a prediction for each wanted day and hour, kernel and grid point, in the order of the grid."""
        if not len(cells) or not len(placed):
            return pd.DataFrame({"station_id": [], "r": [], "hour": [], "predictions": []})
        sums = np.zeros((365, len(distance_grid) + 1, 2, 24))
        sums[placed["r"].to_numpy()] = np.stack(placed["sums"].to_numpy()).reshape(len(placed), -1, 2, 24)
        day, hour = cells["r"].to_numpy(), cells["hour"].to_numpy()
        everywhere = sums[:, -1]
        found = {"sum": [], "product": []}
        for i in range(len(distance_grid)):
            place = sums[:, i].sum(axis=(0, 2))
            for season, clock in itertools.product(seasons, clocks):
                added = [place[x] + (season @ everywhere[:, x].sum(axis=1))[day] + (clock @ everywhere[:, x].sum(axis=0))[hour] for x in (0, 1)]
                multiplied = [(season @ sums[:, i, x] @ clock)[day, hour] for x in (0, 1)]
                found["sum"].append(divide(*added))
                found["product"].append(divide(*multiplied))
        return pd.DataFrame({"station_id": cells["station_id"], "r": day, "hour": hour,
                             "predictions": list(np.stack(found["sum"] + found["product"], axis=1))})
    return predict


def holdout_errors(t: DataFrame, stations: DataFrame, distance_grid, date_grid, time_grid, validation_year: int = 2014) -> DataFrame:
    """For each kernel and grid point: n_predicted, mae, rmse and bias over the readings of the validation year.

    A reading counts where its prediction has a weight above zero; grid points without any keep null errors.
    """
    validate_bandwidths(*distance_grid, *date_grid, *time_grid)
    readings = usable_readings(t, stations).withColumn("r", season_day(F.col("obs_date")))
    first, last = dt.date(validation_year, 1, 1), dt.date(validation_year, 12, 31)
    history = (readings.where(F.col("obs_date") < F.lit(first)).groupBy("latitude", "longitude", "r", "hour")
               .agg(F.sum("mean_temperature").alias("v"), F.count(F.lit(1)).cast("double").alias("n")))
    held_out = (readings.where(F.col("obs_date").between(F.lit(first), F.lit(last)))
                .groupBy("station_id", "r", "hour", F.col("mean_temperature").alias("temperature")).agg(F.count(F.lit(1)).alias("times")))
    cells = held_out.select("station_id", "r", "hour").distinct()

    # New names, since the history above has the same columns.
    wanted = (stations.select("station_id", *[F.col(c).alias(c) for c in ("latitude", "longitude")]).join(cells.select("station_id").distinct(), "station_id", "left_semi")
              .withColumn("r", F.explode(F.sequence(F.lit(0), F.lit(364)))))
    placed = (history.groupBy("r").cogroup(wanted.groupBy("r"))
              .applyInPandas(_weigh_by_distance(distance_grid), "station_id string, r int, sums array<double>"))
    predicted = (placed.groupBy("station_id").cogroup(cells.groupBy("station_id"))
                 .applyInPandas(_predict(distance_grid, date_grid, time_grid), "station_id string, r int, hour int, predictions array<double>"))

    points = [(kernel, *map(float, point)) for kernel in ("sum", "product")
              for point in itertools.product(distance_grid, date_grid, time_grid)]
    grid = t.sparkSession.createDataFrame([(i, *p) for i, p in enumerate(points)],
                                          "point int, kernel string, h_distance_km double, h_date double, h_time double")
    error, times = F.col("prediction") - F.col("temperature"), F.col("times")
    errors = (held_out.join(predicted, ["station_id", "r", "hour"])
              .select("temperature", "times", F.posexplode("predictions").alias("point", "prediction")).where("prediction IS NOT NULL AND NOT isnan(prediction)")
              .groupBy("point").agg(F.sum(times).alias("n"), F.sum(F.abs(error) * times).alias("absolute"),
                                    F.sum(error * error * times).alias("squared"), F.sum(error * times).alias("signed")))
    return grid.join(errors, "point", "left").select(
        "kernel", "h_distance_km", "h_date", "h_time", F.coalesce("n", F.lit(0)).cast("long").alias("n_predicted"),
        (F.col("absolute") / F.col("n")).alias("mae"), F.sqrt(F.col("squared") / F.col("n")).alias("rmse"),
        (F.col("signed") / F.col("n")).alias("bias"))


def forecast_holdout_error(t: DataFrame, stations: DataFrame, h_distance_km: float = 100000.0,
                           h_date: float = 10.0, h_time: float = 4.0, validation_year: int = 2014) -> DataFrame:
    """Error of both kernel combinations predicting every reading of ``validation_year``."""
    errors = holdout_errors(t, stations, (h_distance_km,), (h_date,), (h_time,), validation_year)
    return errors.select("kernel", "n_predicted", "mae", "rmse", "bias")


def bandwidth_selection(t: DataFrame, stations: DataFrame, distance_grid=DISTANCE_GRID, date_grid=DATE_GRID,
                        time_grid=TIME_GRID, validation_year: int = 2014) -> DataFrame:
    """Held-out MAE on a bandwidth grid; ``is_best`` marks the lowest MAE per kernel combination."""
    errors = holdout_errors(t, stations, tuple(distance_grid), tuple(date_grid), tuple(time_grid), validation_year)
    w = Window.partitionBy("kernel").orderBy(F.col("mae").asc_nulls_last(), "h_distance_km", "h_date", "h_time")
    return (errors.withColumn("_rn", F.row_number().over(w))
            .select("kernel", "h_distance_km", "h_date", "h_time", "n_predicted", "mae",
                    ((F.col("_rn") == 1) & F.col("mae").isNotNull()).alias("is_best")))


def _holdout_sql(grid_values: str) -> str:
    return f"""
WITH s AS (SELECT station_id, latitude AS lat, longitude AS lon FROM stations),
r AS (SELECT t.station_id, t.obs_date, CAST(substr(t.obs_time, 1, 2) AS INTEGER) AS o, t.temperature AS v,
             s.lat, s.lon
      FROM temperature_readings t JOIN s ON t.station_id = s.station_id
      WHERE t.temperature IS NOT NULL AND t.obs_time IS NOT NULL),
hist AS (SELECT * FROM r WHERE obs_date < DATE '2014-01-01'),
val AS (SELECT row_number() OVER () AS vid, * FROM r WHERE year(obs_date) = 2014),
g AS (SELECT * FROM (VALUES {grid_values}) grid(hd, hdate, ht)),
k AS (SELECT val.vid, g.hd, g.hdate, g.ht, hist.v,
             exp(-pow(2 * 6367 * asin(sqrt(least(1.0, pow(sin(radians(hist.lat - val.lat) / 2), 2)
                 + cos(radians(val.lat)) * cos(radians(hist.lat)) * pow(sin(radians(hist.lon - val.lon) / 2), 2))))
                 / g.hd, 2)) AS kp,
             exp(-pow(least(abs(val.obs_date - hist.obs_date) % 365, 365 - abs(val.obs_date - hist.obs_date) % 365)
                 / g.hdate, 2)) AS ks,
             exp(-pow(least(abs(val.o - hist.o), 24 - abs(val.o - hist.o)) / g.ht, 2)) AS kh
      FROM val CROSS JOIN hist CROSS JOIN g),
p AS (SELECT vid, hd, hdate, ht, sum((kp + ks + kh) * v) / nullif(sum(kp + ks + kh), 0) AS ps,
             sum(kp * ks * kh * v) / nullif(sum(kp * ks * kh), 0) AS pp
      FROM k GROUP BY vid, hd, hdate, ht),
e AS (SELECT 'sum' AS kernel, hd, hdate, ht, ps - val.v AS err FROM p JOIN val USING (vid)
      UNION ALL
      SELECT 'product', hd, hdate, ht, pp - val.v FROM p JOIN val USING (vid))
SELECT kernel, CAST(hd AS DOUBLE) AS h_distance_km, CAST(hdate AS DOUBLE) AS h_date, CAST(ht AS DOUBLE) AS h_time,
       CAST(count(err) AS BIGINT) AS n_predicted, avg(abs(err)) AS mae, sqrt(avg(err * err)) AS rmse,
       avg(err) AS bias
FROM e GROUP BY 1, 2, 3, 4
"""


FORECAST_HOLDOUT_ERROR_SQL = (f"SELECT kernel, n_predicted, mae, rmse, bias "
                              f"FROM ({_holdout_sql('(100000.0, 10.0, 4.0)')})")

BANDWIDTH_GRID_ERRORS_SQL = _holdout_sql(", ".join(
    f"({hd}, {hdate}, {ht})" for hd in DISTANCE_GRID for hdate in DATE_GRID for ht in TIME_GRID))

BANDWIDTH_SELECTION_SQL = f"""
SELECT kernel, h_distance_km, h_date, h_time, n_predicted, mae,
       (row_number() OVER (PARTITION BY kernel ORDER BY mae ASC NULLS LAST, h_distance_km, h_date, h_time) = 1
        AND mae IS NOT NULL) AS is_best
FROM ({BANDWIDTH_GRID_ERRORS_SQL})
"""
