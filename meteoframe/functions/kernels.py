"""Gaussian kernels and the circular distances the forecast uses."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DAYS_PER_SEASON_CYCLE = 365
HOURS_PER_DAY = 24


def gaussian(distance: Column, bandwidth) -> Column:
    """``exp(-(distance / h)^2)``: no 1/2 factor and no normalisation."""
    return F.exp(-F.pow(distance / bandwidth, 2))


def season_days_from_offset(offset_days: Column) -> Column:
    """Days apart on a 365-day circle (0..182), from a signed day difference.

    Leap days are ignored: the difference is simply taken modulo 365.
    """
    d = F.pmod(F.abs(offset_days), F.lit(DAYS_PER_SEASON_CYCLE))
    return F.least(d, F.lit(DAYS_PER_SEASON_CYCLE) - d)


def season_days(target_date: Column, obs_date: Column) -> Column:
    return season_days_from_offset(F.datediff(target_date, obs_date))


def clock_hours(target_hour: Column, obs_hour: Column) -> Column:
    """Hours apart on a 24-hour circle (0..12); hour 24 equals hour 0."""
    e = F.abs(target_hour - obs_hour)
    return F.least(e, F.lit(HOURS_PER_DAY) - e)


def validate_bandwidths(*bandwidths: float) -> None:
    for h in bandwidths:
        if h is None or not h > 0:
            raise ValueError(f"bandwidths must be positive, got {h!r}")
