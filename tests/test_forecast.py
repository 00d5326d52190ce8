"""Kernel forecasts against a brute-force DuckDB evaluation and their laws."""

import tracemalloc

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from meteoframe import jobs
from meteoframe.plans import forecast as K
from meteoframe.plans import forecast_scoring as KS
from meteoframe.sources import tables
from tests.helpers import assert_same_as_sql

CASES = {
    "kernel_forecast_sum": K.KERNEL_FORECAST_SUM_SQL,
    "kernel_forecast_product": K.KERNEL_FORECAST_PRODUCT_SQL,
    "kernel_forecast_narrow_place": K.KERNEL_FORECAST_NARROW_PLACE_SQL,
    "kernel_forecast_year_cutoff": K.KERNEL_FORECAST_YEAR_CUTOFF_SQL,
    "kernel_forecast_sampled": K.KERNEL_FORECAST_SAMPLED_SQL,
    "forecast_at_stations": K.FORECAST_AT_STATIONS_SQL,
    "forecast_daily_series": K.FORECAST_DAILY_SERIES_SQL,
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_forecast_matches_brute_force(spark, sf0001, name):
    assert_same_as_sql(getattr(jobs, name)(spark, sf0001), sf0001, CASES[name])


@pytest.mark.parametrize("name", ["kernel_forecast_sum", "kernel_forecast_year_cutoff"])
def test_forecast_matches_brute_force_on_odd_rows(spark, odd, name):
    assert_same_as_sql(getattr(jobs, name)(spark, odd), odd, CASES[name])


def test_unseeded_sample_has_every_target_and_hour(spark, sf0001):
    out = jobs.kernel_forecast_unseeded_sample(spark, sf0001)
    assert out.count() == 24 * 11
    assert out.select("target_id", "hour").distinct().count() == 24 * 11


def test_future_readings_never_change_a_forecast(spark, sf0001):
    t, s, g = (tables.temperature_readings(spark, sf0001), tables.stations(spark, sf0001),
               tables.forecast_targets(spark, sf0001))
    one = g.where("target_id = 1")
    base = K.forecast_targets_both(K.usable_readings(t, s), one).collect()
    future = t.where(F.col("obs_date") >= F.lit("2013-02-04").cast("date")).withColumn(
        "temperature", F.col("temperature") + 50)
    mixed = t.where(F.col("obs_date") < F.lit("2013-02-04").cast("date")).unionByName(future)
    again = K.forecast_targets_both(K.usable_readings(mixed, s), one).collect()
    assert sorted(base) == sorted(again)


def test_bandwidths_must_be_positive(spark, sf0001):
    t, s, g = (tables.temperature_readings(spark, sf0001), tables.stations(spark, sf0001),
               tables.forecast_targets(spark, sf0001))
    with pytest.raises(ValueError):
        K.forecast_targets_both(K.usable_readings(t, s), g, h_date=0)


def test_holdout_error_matches_brute_force(spark, sf0001):
    from meteoframe.plans import forecast_scoring as KS
    assert_same_as_sql(jobs.forecast_holdout_error(spark, sf0001), sf0001, KS.FORECAST_HOLDOUT_ERROR_SQL)


def test_bandwidth_selection_matches_brute_force(spark, sf0001):
    from meteoframe.plans import forecast_scoring as KS
    assert_same_as_sql(jobs.bandwidth_selection(spark, sf0001), sf0001, KS.BANDWIDTH_SELECTION_SQL)


STORED = ["kernel_forecast_sum", "kernel_forecast_product", "kernel_forecast_year_cutoff", "forecast_at_stations", "forecast_daily_series"]


@pytest.fixture(scope="module")
def history(spark, sf0001):
    return jobs.forecast_history_table(spark, sf0001).inputFiles()[0].rsplit("/", 1)[0]


@pytest.mark.parametrize("name", STORED)
def test_a_stored_history_replaces_the_readings(spark, sf0001, history, name):
    forecast = getattr(jobs, name)(spark, sf0001, history)
    assert not [f for f in forecast.inputFiles() if "temperature_readings" in f]
    assert_same_as_sql(forecast, sf0001, CASES[name])


def test_forecast_history_matches_sql(spark, odd):
    assert_same_as_sql(jobs.forecast_history_table(spark, odd), odd, K.FORECAST_HISTORY_TABLE_SQL)


@pytest.mark.parametrize("name", STORED)
def test_a_forecast_reads_the_readings_once(spark, sf0001, name):
    forecast = getattr(jobs, name)(spark, sf0001)
    forecast.collect()
    plan = forecast._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    scans = [line for line in plan.splitlines() if "FileScan" in line and "temperature" in line]
    assert len(scans) == 1


def test_without_history_every_kernel_and_grid_point_stays(spark, sf0001):
    from meteoframe.plans import forecast_scoring as KS
    t, s = tables.temperature_readings(spark, sf0001), tables.stations(spark, sf0001)
    for some in (t.where("year(obs_date) = 2014"), t.where("year(obs_date) < 2014"), t.limit(0)):
        errors = KS.forecast_holdout_error(some, s).collect()
        assert sorted((r.kernel, r.n_predicted, r.mae) for r in errors) == [("product", 0, None), ("sum", 0, None)]
        assert KS.bandwidth_selection(some, s).where("n_predicted = 0 AND NOT is_best").count() == 120


def test_distances_of_many_stations_take_little_memory():
    n = 8000
    places = pd.DataFrame({"latitude": np.linspace(55, 69, n), "longitude": np.linspace(11, 24, n)})
    stations, history = places.assign(station_id=np.arange(n).astype(str)).head(300), places.assign(hour=6, v=2.0, n=1.0)
    tracemalloc.start()
    try:
        weighed = KS._weigh_by_distance((100.0,))((0,), history, stations)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    sums = np.stack(weighed["sums"].to_numpy())
    assert len(sums) == 300 and np.allclose(sums[:, 6], 2 * sums[:, 30]) and np.allclose(sums[:, 78], n)
    assert peak < 40e6
