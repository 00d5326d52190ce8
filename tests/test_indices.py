"""Climate indices against plain SQL and plain formulas."""

import math
from statistics import NormalDist, fmean

import numpy as np
import pytest
from pyspark.sql import functions as F

from meteoframe import jobs
from meteoframe.plans import indices as IX
from tests.helpers import assert_same_as_sql

CASES = {
    "rainfall_return_levels": IX.RAINFALL_RETURN_LEVELS_SQL,
    "rain_storms": IX.RAIN_STORMS_SQL,
    "gridded_monthly_temperature": IX.GRIDDED_MONTHLY_TEMPERATURE_SQL,
    "monthly_mean_revisions": IX.MONTHLY_MEAN_REVISIONS_SQL,
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["odd", "sf0001"])
def test_matches_sql(spark, request, name, folder):
    root = request.getfixturevalue(folder)
    assert_same_as_sql(getattr(jobs, name)(spark, root), root, CASES[name])


def _share_below(shape: float, x: float) -> float:
    """The gamma distribution summed up in small steps of the logarithm."""
    u = np.linspace(math.log(x) - 60 / shape - 5, math.log(x), 400_001)
    density = np.exp(shape * u - np.exp(u) - math.lgamma(shape))
    return float(np.sum(density[1:] + density[:-1]) * (u[1] - u[0]) / 2)


@pytest.mark.parametrize("shape", [0.3, 1.0, 7.5, 400.0])
def test_gamma_shares(shape):
    x = shape * np.array([0.5, 0.9, 1.0, 1.1, 2.0]) + np.array([0, 0, 0, 0, 1.5])
    assert IX.gamma_share(np.full(5, shape), x) == pytest.approx([_share_below(shape, v) for v in x], abs=1e-8)
    assert IX.gamma_share(np.array([shape]), np.array([0.0]))[0] == 0


def test_drought_index_follows_its_formula(spark, sf001):
    got = {(r.station_id, r.year, r.month): r for r in jobs.drought_index(spark, sf001).collect()}
    daily = jobs.curated_daily_climate(spark, sf001).where("total_precipitation IS NOT NULL")
    totals = {(r.station_id, r.n): r.p for r in daily.groupBy("station_id", (F.year("obs_date") * 12 + F.month("obs_date") - 1).alias("n"))
              .agg(F.sum("total_precipitation").alias("p")).collect()}
    sums = {(s, n): round(sum(totals[s, n - i] for i in range(3)), 6) for s, n in totals if (s, n - 1) in totals and (s, n - 2) in totals}
    want = {}
    for (s, n), p in sums.items():
        reference = [sums[s, y * 12 + n % 12] for y in range(1961, 1991) if (s, y * 12 + n % 12) in sums]
        wet = [x for x in reference if x > 0]
        if len(wet) >= 10 and min(wet) < max(wet):
            a = math.log(fmean(wet)) - fmean(map(math.log, wet))
            want[s, n // 12, n % 12 + 1] = p, len(reference), 1 - len(wet) / len(reference), (1 + math.sqrt(1 + 4 * a / 3)) / (4 * a), fmean(wet)
    assert got.keys() == want.keys() and want
    for key in sorted(want)[::max(1, len(want) // 50)]:
        p, n, dry, shape, mean = want[key]
        share = dry + (1 - dry) * (_share_below(shape, shape * p / mean) if p else 0)
        index = max(-3.0, min(3.0, NormalDist().inv_cdf(min(max(share, 1e-9), 1 - 1e-9))))
        assert (got[key].precipitation, got[key].n_reference) == (pytest.approx(p), n) and got[key]["index"] == pytest.approx(index, abs=1e-5)
