"""Physical plan checks: pruned scans, pushed date filters, one readings scan, no Python evaluation."""

import re

import pytest

from meteoframe import jobs
from meteoframe.operators.dedup import latest_per_key


def _plan(df) -> str:
    df.sparkSession.conf.set("spark.sql.maxMetadataStringLength", "10000")
    return df._jdf.queryExecution().executedPlan().toString()


def _scans(plan: str, table: str):
    return [line for line in plan.splitlines() if "FileScan" in line and f"/{table}.parquet" in line]


def test_year_range_reaches_the_scan(spark, sf0001):
    plan = _plan(jobs.yearly_max_temperature(spark, sf0001))
    scans = _scans(plan, "temperature_readings")
    assert len(scans) == 1
    assert "GreaterThanOrEqual(obs_date,1950-01-01)" in scans[0]
    assert "LessThanOrEqual(obs_date,2014-12-31)" in scans[0]
    schema = re.search(r"ReadSchema: struct<([^>]*)>", scans[0]).group(1)
    assert set(f.split(":")[0] for f in schema.split(",")) == {"obs_date", "temperature"}


def test_monthly_mean_reads_readings_once(spark, sf0001):
    plan = _plan(jobs.monthly_station_mean_temperature(spark, sf0001))
    assert len(_scans(plan, "temperature_readings")) == 1


@pytest.mark.parametrize("name", ["monthly_station_mean_temperature", "kernel_forecast_sum", "outlier_readings",
                                  "temperature_jumps", "heat_wave_spells", "load_temperature_lines",
                                  "nearest_stations", "regional_monthly_precipitation"])
def test_no_python_evaluation(spark, sf0001, name):
    plan = _plan(getattr(jobs, name)(spark, sf0001))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_dimension_joins_broadcast(spark, sf0001):
    plan = _plan(jobs.readings_with_coordinates(spark, sf0001))
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan


def test_warm_station_count_has_no_distinct_aggregate(spark, sf0001):
    plan = _plan(jobs.monthly_warm_station_count(spark, sf0001))
    assert "count(distinct" not in plan.lower()


def test_latest_version_is_combined_map_side(spark, sf0001):
    plan = _plan(jobs.latest_corrected_readings(spark, sf0001))
    assert "Window" not in plan
    assert "partial_min" in plan


def test_latest_version_ships_the_deciding_columns_once(spark):
    # Readings made up for the test: odd values must come back as they were.
    readings = spark.sql("""SELECT 's' AS station_id, DATE'1960-01-01' AS obs_date, t AS obs_time, v AS temperature, q AS quality, TIMESTAMP(r) AS received_at
                            FROM VALUES ('1', 2D, 'Y', '1960-01-02 03:04:05.000007'), ('1', 3D, 'G', '1960-01-02 03:04:05.000006'), ('2', NULL, NULL, NULL),
                                        ('3', DOUBLE('-0.0'), NULL, '2000-01-01'), ('4', NULL, 'G', '2000-01-01'), ('4', DOUBLE('-Infinity'), 'Y', '2000-01-01'),
                                        ('5', 1D, NULL, NULL), ('5', 1D, 'Y', NULL), ('5', 1D, 'G', NULL) AS x(t, v, q, r)""").cache()
    latest = latest_per_key(readings)
    shipped = re.search(r"functions=\[partial_min\((.*)", _plan(latest)).group(1).split("], output=")[0]
    assert [len(re.findall(rf"\b{c}#", shipped)) for c in ("temperature", "quality", "received_at")] == [2, 2, 2]  # whether it is null, and its value
    assert latest.schema == readings.schema
    got = {r.obs_time: (str(r.temperature), r.quality, str(r.received_at)) for r in latest.collect()}
    assert got == {"1": ("2.0", "Y", "1960-01-02 03:04:05.000007"), "2": ("None", None, "None"), "3": ("-0.0", None, "2000-01-01 00:00:00"),
                   "4": ("-inf", "Y", "2000-01-01 00:00:00"), "5": ("1.0", "G", "None")}
