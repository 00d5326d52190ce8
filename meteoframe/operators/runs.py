"""Runs of consecutive calendar days (gaps and islands).

Inputs are already reduced to one row per station-day, so a window over a
station holds at most one row per calendar day: its size is bounded by the
calendar, never by how many readings a busy station sends.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def day_runs(days: DataFrame, partition_keys, date_col: str = "obs_date",
             value_col: str | None = None) -> DataFrame:
    """Group the given days into maximal runs of consecutive dates.

    Returns one row per run: the partition keys, ``start_date``, ``end_date``,
    ``n_days`` and, when ``value_col`` is given, ``peak`` (its maximum).
    """
    keys = list(partition_keys)
    w = Window.partitionBy(*keys).orderBy(date_col)
    island = F.date_sub(F.col(date_col), F.row_number().over(w).cast("int"))
    aggs = [F.min(date_col).alias("start_date"), F.max(date_col).alias("end_date"),
            F.count(F.lit(1)).cast("int").alias("n_days")]
    if value_col:
        aggs.append(F.max(value_col).alias("peak"))
    return days.withColumn("_island", island).groupBy(*keys, "_island").agg(*aggs).drop("_island")
