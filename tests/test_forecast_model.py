"""The trained forecast: its error, what it may learn from, and use of the saved model."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from meteoframe import jobs
from meteoframe.plans import forecast_model as M
from meteoframe.sources import tables
from tests.helpers import assert_same_rows, rows_of


@pytest.mark.parametrize("folder", ["sf0001", "sf001", "odd"])
def test_error_is_at_most_that_of_the_kernel_forecasts(spark, request, folder):
    mae = {r.forecast: r.mae for r in jobs.forecast_model_errors(spark, request.getfixturevalue(folder)).collect()}
    assert len(mae) == 3 and mae["trained"] <= min(mae.values())


def test_later_readings_never_influence_a_prediction(spark, sf001, tmp_path):
    t, s = tables.temperature_readings(spark, sf001), tables.stations(spark, sf001)
    changed = t.withColumn("temperature", F.when(F.year("obs_date") >= 2014, F.col("temperature") + 9).otherwise(F.col("temperature")))
    keys = ["station_id", "obs_date", "obs_time", "prediction"]
    first, second = (M.trained_temperature_forecast(x, s, str(tmp_path / name)).select(*keys) for name, x in (("a", t), ("b", changed)))
    assert_same_rows(rows_of(first), rows_of(second))
    held_out = t.where("year(obs_date) = 2014 AND temperature IS NOT NULL AND obs_time IS NOT NULL").join(s, "station_id", "left_semi")
    assert first.count() == held_out.count() and first.where("prediction IS NULL").count() == 0
    assert first.distinct().count() == first.select(*keys[:3]).distinct().count()


def test_unknown_stations_and_an_empty_history(spark, sf0001, tmp_path):
    t, s = tables.temperature_readings(spark, sf0001), tables.stations(spark, sf0001)
    wanted = spark.createDataFrame([("nowhere", dt.date(2014, 7, 1), "14:00:00"), ("nowhere", dt.date(2014, 1, 15), "04:00:00")],
                                   "station_id string, obs_date date, obs_time string")
    M.train(t, s, dt.date(2014, 1, 1), str(tmp_path / "model"))
    predicted = M.predict(spark, str(tmp_path / "model"), wanted)
    assert not [f for f in predicted.inputFiles() if "temperature_readings" in f]
    summer, winter = [r.prediction for r in predicted.orderBy(F.desc("obs_date")).collect()]
    assert summer > winter + 5
    M.train(t.limit(0), s, dt.date(2014, 1, 1), str(tmp_path / "empty"))
    assert [r.prediction for r in M.predict(spark, str(tmp_path / "empty"), wanted).collect()] == [None, None]
