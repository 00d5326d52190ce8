"""Report files: one semicolon-separated file in report order, never overwriting."""

import os
import tempfile

import pytest

from meteoframe import jobs
from meteoframe.__main__ import main
from meteoframe.sources.reports import write_report


def _report_lines(path):
    parts = [f for f in os.listdir(path) if f.startswith("part-")]
    assert len(parts) == 1
    with open(os.path.join(path, parts[0])) as fh:
        return [line.rstrip("\n").split(";") for line in fh]


def test_station_extreme_report_order(spark, sf001):
    out = os.path.join(tempfile.mkdtemp(dir="/tmp"), "report")
    write_report(jobs.yearly_max_temperature_station(spark, sf001), out,
                 jobs.REPORTS["yearly_max_temperature_station"])
    rows = _report_lines(out)
    keys = [(r[1], float(r[2]), -int(r[0])) for r in rows]
    assert keys == sorted(keys, reverse=True)


@pytest.mark.parametrize("name", ["monthly_station_mean_temperature", "regional_monthly_precipitation_joined",
                                  "stations_with_maxima_in_bands", "yearly_min_temperature"])
def test_report_orders(spark, sf001, name):
    out = os.path.join(tempfile.mkdtemp(dir="/tmp"), "report")
    df = getattr(jobs, name)(spark, sf001)
    write_report(df, out, jobs.REPORTS[name])
    rows = _report_lines(out)
    assert len(rows) == df.count()
    types = [f.dataType.simpleString() for f in df.schema.fields]
    parsed = [[(float(v) if t == "double" else int(v) if t in ("int", "bigint") else v) for v, t in zip(r, types)]
              for r in rows]
    cols = df.columns
    order = jobs.REPORTS[name]
    for a, b in zip(parsed, parsed[1:]):
        for o in order:
            i = cols.index(o.lstrip("-"))
            if a[i] != b[i]:
                assert (a[i] > b[i]) if o.startswith("-") else (a[i] < b[i]), (a, b, o)
                break


def test_command_line_refuses_to_overwrite(spark, sf0001):
    out = os.path.join(tempfile.mkdtemp(dir="/tmp"), "report")
    assert main(["yearly_max_temperature", sf0001, out]) == 0
    assert _report_lines(out)
    with pytest.raises(Exception):
        main(["yearly_max_temperature", sf0001, out])
