"""The curated daily climate and what is built on it."""

import pytest
from pyspark.sql import functions as F

from meteoframe import jobs
from meteoframe.operators import dedup
from meteoframe.plans import climate as C
from meteoframe.plans import precipitation as P
from meteoframe.plans import series as SE
from meteoframe.sources import store, tables
from tests.helpers import assert_same_as_sql, assert_same_rows, rows_of

CASES = {
    "curated_daily_climate": C.CURATED_DAILY_CLIMATE_SQL,
    "snow_and_rain_totals": C.SNOW_AND_RAIN_TOTALS_SQL,
    "warm_days_and_cold_nights": C.WARM_DAYS_AND_COLD_NIGHTS_SQL,
    "filled_daily_temperature": SE.FILLED_DAILY_TEMPERATURE_SQL,
    "station_temperature_breaks": SE.STATION_TEMPERATURE_BREAKS_SQL,
    "station_monthly_precipitation_normals": P.STATION_MONTHLY_PRECIPITATION_NORMALS_SQL,
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["odd", "sf001"])
def test_matches_sql(spark, request, name, folder):
    root = request.getfixturevalue(folder)
    assert_same_as_sql(getattr(jobs, name)(spark, root), root, CASES[name])


def test_tables_are_replaced_together(spark, odd, tmp_path, monkeypatch):
    t, p, s = (f(spark, odd) for f in (tables.temperature_readings, tables.precipitation_readings, tables.stations))
    path = str(tmp_path / "climate")
    first = rows_of(C.curate_daily_climate(t, p, s, path))
    rejected = C.quarantined_readings(spark, path)
    assert {r.reason for r in rejected.select("reason").distinct().collect()} == {"no_time", "no_value", "unknown_station", "implausible_value"}
    refused = rejected.count()
    # A run that stops after its first table, over half of the readings.
    written = []

    def stop(spark, path):
        if written:
            raise KeyboardInterrupt
        written.append(path)
        return real(spark, path)
    real = store._fs
    monkeypatch.setattr(store, "_fs", stop)
    with pytest.raises(KeyboardInterrupt):
        C.curate_daily_climate(t.where("obs_date < '1990-01-01'"), p, s, path)
    monkeypatch.undo()
    assert_same_rows(rows_of(store.published_table(spark, path, "daily_climate")), first)
    assert C.quarantined_readings(spark, path).count() == refused
    # A rerun in which every reading is delivered twice.
    assert_same_rows(rows_of(C.curate_daily_climate(t.unionByName(t), p.unionByName(p), s, path)), first)


def test_parts_add_up_to_the_curated_total(spark, odd):
    curated = jobs.curated_daily_climate(spark, odd).where("n_precipitation > 0")
    totals = curated.groupBy("station_id", F.year("obs_date"), F.month("obs_date")).agg(F.sum("total_precipitation"))
    parts = jobs.snow_and_rain_totals(spark, odd).selectExpr("station_id", "year", "month", "snow + rain + undecided")
    assert_same_rows(rows_of(parts), rows_of(totals))


def test_temperatures_count_up_to_their_limit(spark):
    # Readings made up for the test: exactly six hours back, one second more, across midnight, and at the same moment.
    day = lambda rows, value: spark.createDataFrame(rows, f"station_id string, obs_date string, obs_time string, {value} double").select(
        "station_id", F.to_date("obs_date").alias("obs_date"), "obs_time", value, F.lit("G").alias("quality"), F.current_timestamp().alias("received_at"))
    t = day([("1", "2000-01-31", "23:00:00", -2.0), ("1", "2000-02-01", "12:00:00", 4.0), ("1", "2000-02-01", "20:00:00", 0.0)], "temperature")
    p = day([("1", "2000-02-01", "05:00:00", 1.0), ("1", "2000-02-01", "05:00:01", 2.0), ("1", "2000-02-01", "12:00:00", 4.0),
             ("1", "2000-02-01", "20:00:00", 8.0), ("1", "2000-02-02", "03:00:00", 16.0)], "precipitation")
    stations = spark.createDataFrame([("1",)], "station_id string")
    assert rows_of(C.snow_and_rain_totals(t, p, stations)) == [("1", 2000, 2, 9.0, 4.0, 18.0)]


def test_more_readings_are_dealt_over_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(dedup, "ROWS_PER_TASK", 200)
    # Made-up readings, two for each day.
    t = spark.range(4000).selectExpr("string(int(id / 2) % 5) AS station_id", "date_add(DATE'1990-01-01', int(id / 2)) AS obs_date", "if(id % 2 = 0, '06:00:00', '18:00:00') AS obs_time",
                                     "double(id % 20) AS temperature", "'G' AS quality", "TIMESTAMP'2000-01-01 00:00:00' AS received_at")
    counting = C.counting_readings(C.checked_readings(t, None, spark.range(5).selectExpr("string(id) AS station_id")))
    held = [r["count"] for r in counting.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(held) == 4000 and max(held) < 400
