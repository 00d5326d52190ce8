"""Streaming jobs: final results equal the batch definitions, across restarts and replays."""

import os
import re
import tempfile

import pytest
from pyspark.sql import functions as F

from meteoframe import jobs
from meteoframe.plans import loading as LD
from meteoframe.plans import precipitation as P
from meteoframe.plans import quality as Q
from meteoframe.plans import temperature as T
from meteoframe.sources import tables
from meteoframe.streaming import replay as RP
from tests.helpers import assert_same_as_sql

CASES = {
    "stream_yearly_extremes": RP.YEARLY_EXTREMES_SQL,
    "stream_monthly_warm_station_count": T.MONTHLY_WARM_STATION_COUNT_SQL,
    "stream_regional_precipitation": P.REGIONAL_MONTHLY_PRECIPITATION_SQL,
    "stream_late_arrivals": RP.LATE_ARRIVALS_SQL,
    "stream_deduplicate_readings": Q.DEDUPLICATE_READINGS_SQL,
    "stream_latest_readings": Q.LATEST_CORRECTED_READINGS_SQL,
    "stream_load_temperature_lines": LD.LOAD_TEMPERATURE_LINES_SQL,
    "stream_daily_extremes_with_watermark": RP.DAILY_EXTREMES_WITH_WATERMARK_SQL,
    "stream_station_day_counts_with_watermark": RP.STATION_DAY_COUNTS_WITH_WATERMARK_SQL,
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_stream_matches_sql(spark, odd, name):
    assert_same_as_sql(getattr(jobs, name)(spark, odd), odd, CASES[name])


def _deliver(df, folder, parts, name):
    """Write ``df`` as ``parts`` files into ``folder``, split by a hash of the row."""
    for i in range(parts):
        (df.where(F.abs(F.hash(*df.columns)) % parts == i).coalesce(1)
         .write.mode("overwrite").parquet(os.path.join(folder, f"_part{i}")))
        src = os.path.join(folder, f"_part{i}")
        for f in os.listdir(src):
            if f.endswith(".parquet"):
                os.rename(os.path.join(src, f), os.path.join(folder, f"{name}-{i}.parquet"))
