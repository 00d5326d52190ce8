"""Write a result as one semicolon-separated text report in a stated order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The order of the rows of each report; a leading '-' means descending.
REPORT_ORDER = {
    "yearly_max_temperature_station": ["-station_id", "-max_temperature", "year"],
    "yearly_min_temperature_station": ["-station_id", "-min_temperature", "year"],
    "yearly_max_temperature": ["-max_temperature", "year"],
    "yearly_min_temperature": ["-min_temperature", "year"],
    "monthly_warm_station_count": ["-year", "-month"],
    "monthly_warm_distinct_readings": ["-n_distinct_readings", "year", "month"],
    "monthly_warm_reading_count": ["-year", "-month"],
    "monthly_warm_reading_count_inclusive": ["-n_readings", "year", "month"],
    "monthly_station_mean_temperature": ["-avg_temperature", "year", "month", "station_id"],
    "stations_with_readings_in_bands": ["station_id"],
    "stations_with_maxima_in_bands": ["-station_id"],
    "regional_monthly_precipitation": ["-avg_precipitation", "year", "month"],
    "regional_monthly_precipitation_joined": ["-year", "-month"],
}


def order_columns(order):
    """``order`` is a list of column names; a leading '-' means descending."""
    cols = []
    for name in order:
        cols.append(F.col(name[1:]).desc() if name.startswith("-") else F.col(name).asc())
    return cols


def write_report(df: DataFrame, path: str, order=(), single_file: bool = True) -> None:
    """Write ``df`` as semicolon-separated text, failing if ``path`` already exists.

    A single file is written by one task, which is right for the small
    reports here; pass ``single_file=False`` for large results, which then
    come out as a globally sorted set of part files.
    """
    cols = order_columns(order)
    if single_file:
        out = df.coalesce(1)
        if cols:
            out = out.sortWithinPartitions(*cols)
    else:
        out = df.orderBy(*cols) if cols else df
    (out.write.mode("errorifexists").option("sep", ";").option("header", "false")
     .option("nullValue", "").csv(path))
