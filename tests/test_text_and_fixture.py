"""Hand-made fixture with known answers, and reading semicolon text files from storage."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from meteoframe.plans import precipitation as P
from meteoframe.plans import stations as S
from meteoframe.plans import temperature as T
from meteoframe.sources import text
from meteoframe.sources.lines import RejectedFileError
from tests.helpers import rows_of

# Readings made up for the test; A is station 102170 and B is station 85250.
TEMPERATURE_LINES = """102170;1949-12-31;12:00:00;5.0
102170;1950-02-04;06:00:00;-8.0
102170;2012-07-01;06:00:00;10.0
102170;2012-07-01;12:00:00;26.0
102170;2012-07-01;18:00:00;12.0
102170;2012-07-02;12:00:00;26.0;extra
85250;2012-07-01;12:00:00;28.0
85250;2012-07-01;15:45:00;33.0
85250;2013-02-03;00:00:00;-4.0
102170;2013-02-04;12:00:00;-4.0
102170;2014-12-31;23:00:00;10.0
85250;2015-01-01;00:00:00;1.0
"""

PRECIPITATION_LINES = """102170;1992-12-31;00:00:00;9.0
102170;1993-07-01;00:00:00;100.0
102170;1993-07-01;00:00:00;20.0
85250;1993-07-02;00:00:00;200.0
85250;2016-12-31;00:00:00;0.0
85250;2017-01-01;00:00:00;3.0
99999;1993-07-01;00:00:00;50.0
"""

STATION_LINES = "102170;x;x;60.0;13.0\n85250;x;x;58.4;15.5\n"
REGION_LINES = "102170\n85250\n85250\n"
A, B = "102170", "85250"


@pytest.fixture(scope="module")
def fixture(spark):
    folder = tempfile.mkdtemp(prefix="fixture-", dir="/tmp")
    paths = {}
    for name, body in [("t", TEMPERATURE_LINES), ("p", PRECIPITATION_LINES), ("s", STATION_LINES),
                       ("r", REGION_LINES)]:
        paths[name] = os.path.join(folder, f"{name}.csv")
        with open(paths[name], "w") as fh:
            fh.write(body)
    t = text.read_temperatures(spark, paths["t"])
    p = text.read_precipitation(spark, paths["p"])
    return t, p, text.read_stations(spark, paths["s"]), text.read_region_stations(spark, paths["r"])


def _set(df):
    return sorted(rows_of(df))


def test_text_round_trip(fixture):
    t, p, s, r = fixture
    assert t.count() == 12 and p.count() == 7 and s.count() == 2 and r.count() == 3


def test_yearly_extremes_and_ties(fixture):
    t = fixture[0]
    assert _set(T.yearly_max_with_station(t)) == [(1950, A, -8.0), (2012, B, 33.0), (2013, A, -4.0), (2014, A, 10.0)]
    assert _set(T.yearly_min_with_station(t)) == [(1950, A, -8.0), (2012, A, 10.0), (2013, A, -4.0), (2014, A, 10.0)]
    assert rows_of(T.yearly_min(t))[:2] == [(2012, 10.0), (2014, 10.0)]


def test_warm_month_counts(fixture):
    t = fixture[0]
    assert _set(T.monthly_stations_above(t)) == [(1950, 2, 0), (2012, 7, 2), (2013, 2, 0), (2014, 12, 0)]
    assert _set(T.monthly_distinct_readings(t)) == [(2012, 7, 5), (2014, 12, 1)]
    assert _set(T.monthly_readings_above(t)) == [(1950, 2, 0), (2012, 7, 5), (2013, 2, 0), (2014, 12, 0)]
    assert _set(T.monthly_readings_above(t, inclusive=True, keep_zero=False)) == [(2012, 7, 6), (2014, 12, 1)]


def test_monthly_mean_of_midranges(fixture):
    got = _set(T.monthly_mean_temperature(fixture[0]))
    assert got == [(1950, 2, A, -8.0), (2012, 7, A, 22.0), (2012, 7, B, 30.5), (2013, 2, A, -4.0),
                   (2013, 2, B, -4.0), (2014, 12, A, 10.0)]


def test_bands(fixture):
    t, p = fixture[0], fixture[1]
    assert _set(S.stations_with_readings_in_bands(t, p)) == [(A, 26.0, 100.0), (B, 28.0, 200.0)]
    assert _set(S.stations_with_maxima_in_bands(t, p)) == [(A, 26.0, 100.0)]


def test_regional_precipitation(fixture):
    p, r = fixture[1], fixture[3]
    assert _set(P.regional_precipitation_ranked(p, r)) == [(1993, 7, 160.0), (2016, 12, 0.0)]
    assert _set(P.regional_precipitation_by_month(p, r)) == [(1993, 7, 260.0), (2016, 12, 0.0)]


@pytest.mark.parametrize("bad", ["Stationsnr;Datum;Tid;Varde", "", "102170;2012-07-01",
                                 "102170;2012-07-01;12:00:00;warm"])
def test_strict_read_rejects_bad_lines(spark, bad):
    path = os.path.join(tempfile.mkdtemp(prefix="bad-", dir="/tmp"), "t.csv")
    with open(path, "w") as fh:
        fh.write("102170;2012-07-01;12:00:00;26.0\n" + bad + "\n85250;2012-07-01;12:00:00;28.0\n")
    with pytest.raises(RejectedFileError):
        text.read_temperatures(spark, path)
    assert text.read_temperatures(spark, path, strict=False).count() == 2
