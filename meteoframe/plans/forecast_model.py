"""A temperature model that is trained once and forecasts without the history.

Temperature follows waves over the year and the day.  Every station has its own, fitted by least squares and
drawn towards those of all stations together, so that a station with few readings gets a sensible model too.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoframe.functions.calendar import obs_hour
from meteoframe.plans.climate import TEMPERATURE_RANGE
from meteoframe.plans.forecast import season_day, usable_readings
from meteoframe.plans.forecast_scoring import forecast_holdout_error

YEAR_WAVES, DAY_WAVES = 3, 2
# How many readings the model of all stations weighs against a station's own.
PRIOR_READINGS = 30.0


def _waves(day: np.ndarray, hour: np.ndarray) -> np.ndarray:
    """One column for every product of a wave of the year and a wave of the day."""
    def of(angle: np.ndarray, n: int) -> list[np.ndarray]:
        return [np.ones_like(angle), *(f(k * angle) for k in range(1, n + 1) for f in (np.cos, np.sin))]
    year, clock = of(day * (2 * np.pi / 365), YEAR_WAVES), of(hour * (2 * np.pi / 24), DAY_WAVES)
    return np.stack([a * b for a in year for b in clock], axis=1)


def _waves_column(day: Column, hour: Column) -> Column:
    """The same products in the same order, as an array column."""
    def of(angle: Column, n: int) -> list[Column]:
        return [F.lit(1.0), *(f(k * angle) for k in range(1, n + 1) for f in (F.cos, F.sin))]
    year, clock = of(day * (2 * np.pi / 365), YEAR_WAVES), of(hour * (2 * np.pi / 24), DAY_WAVES)
    return F.array(*[a * b for a in year for b in clock])


def _fit(cells: pd.DataFrame, prior: np.ndarray, weight: float) -> np.ndarray:
    """Least squares over cells of readings, with ``prior`` counted as ``weight`` readings."""
    x, n = _waves(cells["r"].to_numpy(float), cells["hour"].to_numpy(float)), cells["n"].to_numpy()[:, None]
    return prior + np.linalg.solve(x.T @ (n * x) + weight * np.eye(x.shape[1]), x.T @ (cells["v"].to_numpy() - (n * x) @ prior))


def train(t: DataFrame, stations: DataFrame, before: dt.date, path: str) -> None:
    """Fit the model on all readings dated before ``before`` and save it as a new table of coefficients, one row per station.

    Implausible values are left out.  Stations are fitted in parallel, from at most 365 x 24 sums each; the sums of all
    stations together, just as few, give the row without a station.  Without any history the table is empty.
    """
    cells = (usable_readings(t.where(F.col("temperature").between(*TEMPERATURE_RANGE)), stations).where(F.col("obs_date") < F.lit(before))
             .groupBy("station_id", season_day(F.col("obs_date")).alias("r"), "hour")
             .agg(F.sum("mean_temperature").alias("v"), F.count(F.lit(1)).cast("double").alias("n")))
    together = cells.groupBy("r", "hour").agg(F.sum("v").alias("v"), F.sum("n").alias("n")).toPandas()
    schema = "station_id string, coefficients array<double>"
    if together.empty:
        t.sparkSession.createDataFrame([], schema).write.parquet(path)
        return
    common = _fit(together, np.zeros((2 * YEAR_WAVES + 1) * (2 * DAY_WAVES + 1)), 1e-6)

    def fit(station: tuple, cells: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"station_id": [station[0]], "coefficients": [_fit(cells, common, PRIOR_READINGS)]})
    everywhere = t.sparkSession.createDataFrame([(None, common.tolist())], schema)
    cells.groupBy("station_id").applyInPandas(fit, schema).unionByName(everywhere).write.parquet(path)


def predict(spark: SparkSession, path: str, wanted: DataFrame) -> DataFrame:
    """Add ``prediction`` to rows of station_id, obs_date and obs_time from the model saved at ``path`` alone.

    Stations that the model doesn't know get the forecast for all stations; an empty model predicts NULL.
    """
    model = spark.read.schema("station_id string, coefficients array<double>").parquet(path)
    common = model.where(F.col("station_id").isNull()).agg(F.first("coefficients").alias("common"))
    terms = F.zip_with(F.coalesce("coefficients", "common"), _waves_column(season_day(F.col("obs_date")), obs_hour()), lambda a, b: a * b)
    return (wanted.join(model, "station_id", "left").crossJoin(F.broadcast(common))
            .withColumn("prediction", F.aggregate(terms, F.lit(0.0), lambda total, term: total + term)).select(*wanted.columns, "prediction"))


def trained_temperature_forecast(t: DataFrame, stations: DataFrame, path: str, year: int = 2014) -> DataFrame:
    """Train on all readings before ``year``, save the model at ``path`` and predict every reading of that year."""
    train(t, stations, dt.date(year, 1, 1), path)
    held_out = (t.where(F.col("obs_date").between(F.lit(dt.date(year, 1, 1)), F.lit(dt.date(year, 12, 31)))
                        & F.col("temperature").isNotNull() & F.col("obs_time").isNotNull())
                .join(stations.select("station_id"), "station_id", "left_semi").select("station_id", "obs_date", "obs_time", "temperature"))
    return predict(t.sparkSession, path, held_out)


def model_errors(t: DataFrame, stations: DataFrame, path: str, year: int = 2014) -> DataFrame:
    """Mean absolute error of the trained model beside those of both kernel forecasts: forecast, mae."""
    trained = trained_temperature_forecast(t, stations, path, year).agg(F.avg(F.abs(F.col("prediction") - F.col("temperature"))).alias("mae"))
    return trained.select(F.lit("trained").alias("forecast"), "mae").unionByName(
        forecast_holdout_error(t, stations, validation_year=year).select(F.concat(F.lit("kernel "), "kernel").alias("forecast"), "mae"))
