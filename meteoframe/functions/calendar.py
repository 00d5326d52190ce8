"""Calendar parts, year ranges and observation moments."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def year_range_filter(first: int, last: int, col: str = "obs_date") -> Column:
    """Inclusive year range written as a date range, so it reaches the Parquet scan."""
    return F.col(col).between(F.lit(dt.date(first, 1, 1)), F.lit(dt.date(last, 12, 31)))


def in_years(df: DataFrame, first: int, last: int, col: str = "obs_date") -> DataFrame:
    return df.where(year_range_filter(first, last, col))


def obs_hour(col: str = "obs_time") -> Column:
    """Hour taken from the first two characters of a ``HH:MM:SS`` time; minutes ignored."""
    return F.substring(F.col(col), 1, 2).try_cast("int")


def with_calendar(df: DataFrame, date_col: str = "obs_date") -> DataFrame:
    """Add year, month, day, ``YYYY-MM`` and, when a time column exists, the hour."""
    d = F.col(date_col)
    out = df.withColumns({
        "year": F.year(d),
        "month": F.month(d),
        "day": F.dayofmonth(d),
        "year_month": F.date_format(d, "yyyy-MM"),
    })
    if "obs_time" in df.columns:
        out = out.withColumn("hour", obs_hour())
    return out


def _moment_text(date_col: str, time_col: str) -> Column:
    return F.concat(F.date_format(F.col(date_col), "yyyy-MM-dd"), F.lit(" "),
                    F.coalesce(F.col(time_col), F.lit("00:00:00")))


def observation_moment(date_col: str = "obs_date", time_col: str = "obs_time") -> Column:
    """Timestamp of the observation; a missing time counts as midnight."""
    return F.to_timestamp(_moment_text(date_col, time_col), "yyyy-MM-dd HH:mm:ss")


def wall_clock_moment(date_col: str = "obs_date", time_col: str = "obs_time") -> Column:
    """The observation's moment as a wall-clock value, which no session time zone shifts."""
    return F.to_timestamp_ntz(_moment_text(date_col, time_col), F.lit("yyyy-MM-dd HH:mm:ss"))


def seconds_between(start: Column, end: Column) -> Column:
    """Whole seconds from one wall-clock value to the other, also across a change to summer time."""
    return F.timestamp_diff("SECOND", start.cast("timestamp_ntz"), end.cast("timestamp_ntz"))


def days_in_year(year_col: Column) -> Column:
    return F.dayofyear(F.make_date(year_col, F.lit(12), F.lit(31)))
