"""Grouped summaries shared by the climate reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def daily_extremes(df: DataFrame, value: str = "temperature",
                   keys=("station_id", "obs_date")) -> DataFrame:
    """One scan: daily max, min, midrange, sum and count per station-day (nulls ignored)."""
    v = F.col(value)
    return (df.where(v.isNotNull())
            .groupBy(*keys)
            .agg(F.max(v).alias("max_value"), F.min(v).alias("min_value"),
                 F.sum(v).alias("sum_value"), F.count(F.lit(1)).alias("n_readings"))
            .withColumn("midrange", (F.col("max_value") + F.col("min_value")) / 2))


def daily_totals(df: DataFrame, value: str = "precipitation") -> DataFrame:
    """Per station-day sum and count of non-null values; repeated rows summed."""
    v = F.col(value)
    return (df.where(v.isNotNull())
            .groupBy("station_id", "obs_date")
            .agg(F.sum(v).alias("total"), F.count(F.lit(1)).alias("n_readings")))


def arg_extreme(df: DataFrame, keys, value: str, id_col: str, largest: bool) -> DataFrame:
    """Extreme value per group and the smallest id (as text) holding it.

    First reduces to one row per (group, id) with a hash aggregate, so the
    ordering step works on a table bounded by groups x ids, never on raw rows.
    """
    keys = list(keys)
    agg = F.max if largest else F.min
    per_id = df.groupBy(*keys, id_col).agg(agg(value).alias(value))
    order_value = -F.col(value) if largest else F.col(value)
    best = (per_id.groupBy(*keys)
            .agg(F.min(F.struct(order_value.alias("o"), F.col(id_col).alias("i"))).alias("b")))
    chosen_value = -F.col("b.o") if largest else F.col("b.o")
    return best.select(*keys, F.col("b.i").alias(id_col), chosen_value.alias(value))


def mean_of_group_means(df: DataFrame, inner_keys, outer_keys, value: str,
                        inner_agg=F.avg, out: str = "avg_value") -> DataFrame:
    """Average of per-group aggregates: every inner group weighs the same."""
    inner = df.groupBy(*inner_keys).agg(inner_agg(value).alias("_inner"))
    return inner.groupBy(*outer_keys).agg(F.avg("_inner").alias(out))
