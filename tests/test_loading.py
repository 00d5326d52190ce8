"""Line loaders, quarantine and file checks against DuckDB; reload and rerun safety."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from meteoframe import jobs
from meteoframe.plans import loading as LD
from meteoframe.sources import lines as L
from meteoframe.sources import tables
from tests.helpers import assert_same_as_sql, rows_of

CASES = {
    "load_temperature_lines": LD.LOAD_TEMPERATURE_LINES_SQL,
    "load_precipitation_lines": LD.LOAD_PRECIPITATION_LINES_SQL,
    "load_station_lines": LD.LOAD_STATION_LINES_SQL,
    "load_region_station_lines": LD.LOAD_REGION_STATION_LINES_SQL,
    "quarantine_bad_lines": LD.QUARANTINE_BAD_LINES_SQL,
    "validate_delivered_files": LD.VALIDATE_DELIVERED_FILES_SQL,
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_loaders_match_sql(spark, odd, name):
    assert_same_as_sql(getattr(jobs, name)(spark, odd), odd, CASES[name])


def _lines(spark, rows):
    return spark.createDataFrame(rows, "file_name string, line_no long, line string")


def test_line_rules_and_reasons(spark):
    # Lines made up for the test, one per rule.
    rows = [
        ("temperature-readings/a.csv", 1, "﻿20239;2012-07-01;12:00:00;26.0;G\r"),
        ("temperature-readings/a.csv", 2, "  20239 ; 2012-07-02 ; 13:00:00 ; -4 ; Y ; extra"),
        ("temperature-readings/a.csv", 3, "Stationsnr;Datum;Tid;Varde;Kvalitet"),
        ("temperature-readings/a.csv", 4, "   "),
        ("temperature-readings/a.csv", 5, "20239;2012-07-02"),
        ("temperature-readings/a.csv", 6, "20239;2013-02-29;12:00:00;1.0;G"),
        ("temperature-readings/a.csv", 7, "20239;2013-02-28;24:00:00;1.0;G"),
        ("temperature-readings/a.csv", 8, "20239;2013-02-28;07:00;1.0;G"),
        ("temperature-readings/a.csv", 9, "20239;2013-02-28;07:00:00;1,5;G"),
        ("temperature-readings/a.csv", 10, "20239;2012-02-29;07:00:00;1.5"),
        ("temperature-readings/a.csv", 10, "20239;2012-02-29;07:00:00;1.5"),
        ("stations/s.csv", 1, "20239;Name;2.0;57.2;13.4;1965-08-17 00:00:00;;46.8"),
        ("stations/s.csv", 2, "20239;Name;2.0;x;13.4"),
        ("region-stations/r.csv", 1, "20239;Name"),
        ("region-stations/r.csv", 2, "20239"),
        ("region-stations/r.csv", 3, ";Name"),
    ]
    df = _lines(spark, rows)
    reasons = {(r.file_name, r.line_no): r.reason for r in L.quarantine(df).collect()}
    assert reasons == {
        ("temperature-readings/a.csv", 3): "bad_id", ("temperature-readings/a.csv", 4): "empty",
        ("temperature-readings/a.csv", 5): "short", ("temperature-readings/a.csv", 6): "bad_date",
        ("temperature-readings/a.csv", 7): "bad_time", ("temperature-readings/a.csv", 8): "bad_time",
        ("temperature-readings/a.csv", 9): "bad_value", ("stations/s.csv", 2): "bad_value",
        ("region-stations/r.csv", 3): "bad_id",
    }
    loaded = sorted(rows_of(L.parse_temperature_lines(df)))
    assert [r[1] for r in loaded] == [1, 2, 10]
    assert loaded[0][2:] == ("20239", "2012-07-01", "12:00:00", 26.0, "G")
    assert loaded[1][2:] == ("20239", "2012-07-02", "13:00:00", -4.0, "Y")
    assert loaded[2][6] is None
    assert L.parse_region_station_lines(df).count() == 2
    files = {r.file_name: r for r in L.validate_files(df).collect()}
    a = files["temperature-readings/a.csv"]
    assert (a.n_lines, a.n_valid, a.n_rejected, a.n_repeated, a.first_bad_line, a.strict_ok) == (10, 3, 7, 1, 3, False)
    with pytest.raises(L.RejectedFileError, match="a.csv"):
        L.require_clean_files(df)


def test_incremental_load_is_exact_under_replays_and_partial_runs(spark, odd):
    lines = tables.reading_lines(spark, odd)
    expected = sorted(rows_of(L.parse_temperature_lines(lines)))
    work = tempfile.mkdtemp(prefix="incremental-", dir="/tmp")
    table, quarantine = os.path.join(work, "t"), os.path.join(work, "q")
    # Deliver in three overlapping batches, one replayed, as files arrive out of order.
    by_hash = F.abs(F.hash("file_name", "line_no")) % 3
    for part in (2, 0, 0, 1):
        LD.incremental_temperature_load(lines.where(by_hash == part), table, quarantine)
    # A run stopped before publishing leaves only an unpublished staging folder.
    os.makedirs(os.path.join(table, "_staging", "stopped-run"))
    LD.incremental_temperature_load(lines, table, quarantine)
    got = sorted(rows_of(LD.loaded_temperature_table(spark, table)))
    assert got == expected
    q = LD.quarantine_table(spark, quarantine)
    assert q.count() == q.select("file_name", "line_no").distinct().count()
    assert q.count() == L.quarantine(lines, kinds=("temperature-readings",)).count()


def test_store_by_month_rerun_keeps_content(spark, odd):
    t = tables.temperature_readings(spark, odd)
    path = os.path.join(tempfile.mkdtemp(prefix="by-month-", dir="/tmp"), "table")
    LD.store_readings_by_month(t, path)
    back = LD.store_readings_by_month(t, path)
    assert back.count() == t.count()
    assert_same_as_sql(back, odd, LD.STORE_READINGS_BY_MONTH_SQL)
    assert back.where("year = 1990 AND month = 7").count() == t.where(
        F.year("obs_date") == 1990).where(F.month("obs_date") == 7).count()
