"""Repeatable, engine-independent sampling by hashing a row's identity."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A row is sampled when the first 8 hex digits of MD5(seed|station|date|time)
# sort below this threshold: 0x1999999a / 2^32 is about one tenth.
DEFAULT_SEED = "42"
DEFAULT_THRESHOLD = "1999999a"


def sample_key(seed: str = DEFAULT_SEED) -> Column:
    text = F.concat_ws("|", F.lit(seed), F.col("station_id"),
                       F.date_format(F.col("obs_date"), "yyyy-MM-dd"), F.col("obs_time"))
    return F.substring(F.md5(text), 1, 8)


def in_sample(seed: str = DEFAULT_SEED, threshold: str = DEFAULT_THRESHOLD) -> Column:
    """True for rows in the sample; rows without an observation time are never sampled."""
    return F.col("obs_time").isNotNull() & (sample_key(seed) < F.lit(threshold))


def threshold_for_fraction(fraction: float) -> str:
    """The 8-hex-digit threshold that keeps about ``fraction`` of rows."""
    if not 0 < fraction <= 1:
        raise ValueError("fraction must be in (0, 1]")
    return format(min(int(round(fraction * 2 ** 32)), 2 ** 32 - 1), "08x")
