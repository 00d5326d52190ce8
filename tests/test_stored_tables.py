"""Tables stored as folders of part files, lists that change, and limits at their exact values."""

import datetime as dt
import os

import pytest

from meteoframe import jobs, schemas
from meteoframe.operators.joins import semi_join_ids
from meteoframe.plans.precipitation import wet_day_counts
from meteoframe.plans.quality import temperature_jumps
from meteoframe.sources.lines import parse_temperature_lines
from meteoframe.sources.store import append_new_rows, write_partitioned_by_month
from meteoframe.sources.tables import register_views
from tests.helpers import assert_same_rows, rows_of


@pytest.fixture(scope="module")
def parts(spark, sf0001, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("parts"))
    for table in ("temperature_readings", "precipitation_readings", "region_stations", "stations", "reading_lines"):
        spark.read.parquet(f"{sf0001}/{table}.parquet").repartition(3).write.parquet(f"{folder}/{table}.parquet")
    return folder


@pytest.mark.parametrize("stream, batch", [
    (jobs.stream_monthly_warm_station_count, jobs.monthly_warm_station_count),
    (jobs.stream_regional_precipitation, jobs.regional_monthly_precipitation),
    (jobs.stream_deduplicate_readings, jobs.deduplicate_readings),
    (jobs.stream_latest_readings, jobs.latest_corrected_readings),
    (jobs.stream_load_temperature_lines, jobs.load_temperature_lines),
])
def test_streams_read_folders_of_part_files(spark, parts, sf0001, stream, batch):
    got = rows_of(stream(spark, parts))
    assert got
    assert_same_rows(got, rows_of(batch(spark, sf0001)))


def test_streams_of_single_files_and_folders_agree(spark, parts, sf0001):
    for job in (jobs.stream_yearly_extremes, jobs.stream_late_arrivals):
        assert_same_rows(rows_of(job(spark, parts)), rows_of(job(spark, sf0001)))


def test_missing_table_fails_the_stream(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        jobs.stream_yearly_extremes(spark, str(tmp_path))


def test_a_replaced_list_changes_the_result(spark, tmp_path):
    readings = spark.createDataFrame([("1",), ("2",), ("2",)], "station_id string")
    path = str(tmp_path / "list.parquet")
    for ids, want in ((["1"], 1), (["2", "2"], 2)):
        spark.createDataFrame([(i,) for i in ids], "station_id string").write.mode("overwrite").parquet(path)
        assert semi_join_ids(readings, spark.read.parquet(path)).count() == want
    assert not spark.sparkContext._jsc.getPersistentRDDs()


def test_a_value_followed_by_a_line_ending_is_no_number(spark):
    # Made-up lines: the second value has a stray newline after it.
    lines = spark.createDataFrame([("temperature-readings/a.csv", 1, "1;2000-01-01;06:00:00;1.5;G"),
                                   ("temperature-readings/a.csv", 2, "1;2000-01-01;07:00:00;1.5\r\r")],
                                  "file_name string, line_no long, line string")
    assert parse_temperature_lines(lines).count() == 1


def test_gap_limit_counts_seconds(spark):
    day = dt.date(2000, 1, 1)
    rows = [("1", day, "06:00:00", 0.0), ("1", day, "07:00:30", 30.0), ("1", day, "08:00:30", 0.0)]
    t = spark.createDataFrame(rows, "station_id string, obs_date date, obs_time string, temperature double")
    assert [r.obs_time for r in temperature_jumps(t).collect()] == ["08:00:30"]


def test_time_differences_do_not_depend_on_the_session_time_zone(spark, sf0001):
    # Clocks in Stockholm went from 02:00 to 03:00 that night; the readings are 90 minutes apart on the wall clock.
    day = dt.date(2024, 3, 31)
    t = spark.createDataFrame([("1", day, "01:30:00", 0.0), ("1", day, "03:00:00", 30.0)],
                              "station_id string, obs_date date, obs_time string, temperature double")
    expected = rows_of(jobs.stream_late_arrivals(spark, sf0001))
    spark.conf.set("spark.sql.session.timeZone", "Europe/Stockholm")
    try:
        assert temperature_jumps(t).count() == 0
        assert_same_rows(rows_of(jobs.stream_late_arrivals(spark, sf0001)), expected)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_totals_that_add_up_to_the_limit_are_wet(spark):
    rows = [("1", dt.date(2000, 1, 1), "06:00:00", x, "G", None) for x in [0.1] * 10]
    assert wet_day_counts(spark.createDataFrame(rows, schemas.PRECIPITATION_READINGS)).first().wet_days == 1


def test_a_large_month_is_written_by_several_tasks(spark, tmp_path):
    t = spark.range(20000).selectExpr("cast(id % 50 as string) station_id", "date_add(date'2000-01-01', int(id % 31)) obs_date")
    write_partitioned_by_month(t, str(tmp_path / "t"))
    assert len([f for f in os.listdir(tmp_path / "t/year=2000/month=1") if f.endswith(".parquet")]) > 1


def test_tables_as_views_for_sql(spark, sf0001):
    register_views(spark, sf0001)
    assert set(schemas.TABLES) <= {t.name for t in spark.catalog.listTables()}
    top = spark.sql("SELECT year(obs_date) AS year, max(temperature) AS max_temperature FROM temperature_readings "
                    "WHERE year(obs_date) BETWEEN 1950 AND 2014 GROUP BY 1 HAVING max_temperature IS NOT NULL")
    assert_same_rows(rows_of(top), rows_of(jobs.yearly_max_temperature(spark, sf0001)))
    assert spark.table("temperature_readings").schema == schemas.TABLES["temperature_readings"]


def test_rows_are_computed_once_for_storing_them_by_year(spark, tmp_path):
    computed = spark.sparkContext.accumulator(0)

    def row(i):
        computed.add(1)
        return (i, None if i % 5 == 4 else 2000 + i % 5)

    rows = spark.createDataFrame(spark.sparkContext.range(100).map(row), "id long, year int")
    append_new_rows(rows, str(tmp_path), None, rows.schema, batch_name="0", prune_col="year")
    assert computed.value == 100
    assert_same_rows(rows_of(spark.read.parquet(str(tmp_path / "batch=0"))), rows_of(rows))


def test_a_large_year_is_stored_by_several_tasks(spark, tmp_path):
    size = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "100k")
    try:
        rows = spark.range(0, 100_000, 1, 8).selectExpr("id", "IF(id % 100 = 0, 1999, 2000) AS year")
        append_new_rows(rows, str(tmp_path), None, rows.schema, batch_name="0", prune_col="year")
    finally:
        spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", size)
    assert len(list((tmp_path / "batch=0" / "year=2000").glob("*.parquet"))) > 2
    assert spark.read.parquet(str(tmp_path / "batch=0")).distinct().count() == 100_000
