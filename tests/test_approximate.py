"""Approximate queries checked against exact brute-force answers and their stated bounds."""

import math
from collections import defaultdict

import pytest

from meteoframe import jobs
from tests.helpers import duck


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_quantiles_within_rank_error(spark, request, folder):
    root = request.getfixturevalue(folder)
    got = {(r.year, r.month): r for r in jobs.approx_monthly_temperature_quantiles(spark, root).collect()}
    _, rows = duck(root, "SELECT CAST(year(obs_date) AS INTEGER), CAST(month(obs_date) AS INTEGER), temperature "
                         "FROM temperature_readings WHERE temperature IS NOT NULL")
    values = defaultdict(list)
    for y, m, v in rows:
        values[(y, m)].append(v)
    assert set(got) == set(values)
    for key, vs in values.items():
        vs.sort()
        n = len(vs)
        row = got[key]
        assert row.n_readings == n
        assert row.p10 <= row.p50 <= row.p90
        for p, q in ((0.1, row.p10), (0.5, row.p50), (0.9, row.p90)):
            target = math.ceil(round(p * n, 9))
            positions = [i + 1 for i, v in enumerate(vs) if v == q]
            assert positions, (key, p, q)
            tolerance = max(1, 0.01 * n)
            assert min(abs(pos - target) for pos in positions) <= tolerance, (key, p)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_distinct_stations_within_five_percent(spark, request, folder):
    root = request.getfixturevalue(folder)
    got = {(r.year, r.month): r.approx_n_stations for r in jobs.approx_monthly_distinct_stations(spark, root).collect()}
    _, rows = duck(root, "SELECT CAST(year(obs_date) AS INTEGER), CAST(month(obs_date) AS INTEGER), "
                         "count(DISTINCT station_id) FROM temperature_readings WHERE temperature IS NOT NULL "
                         "GROUP BY 1, 2")
    assert set(got) == {(y, m) for y, m, _ in rows}
    for y, m, exact in rows:
        low, high = max(1, math.floor(exact * 0.95)), math.ceil(exact * 1.05)
        assert low <= got[(y, m)] <= high


def test_heavy_stations_bounds(spark, odd):
    got = {r.station_id: r.approx_share for r in jobs.approx_heavy_stations(spark, odd).collect()}
    _, rows = duck(odd, "SELECT station_id, count(*) / (SELECT count(*) FROM temperature_readings) "
                        "FROM temperature_readings GROUP BY 1")
    for sid, share in rows:
        if share >= 0.05:
            assert sid in got
        if share < 0.04:
            assert sid not in got
        if sid in got:
            assert abs(got[sid] - share) <= 0.005
    assert "73410" in got
