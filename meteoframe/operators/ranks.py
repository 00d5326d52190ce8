"""Exact nearest-rank percentiles and top-k per group."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def nearest_rank_percentiles(df: DataFrame, keys, value: str, probs: dict) -> DataFrame:
    """Exact percentiles: the value at 1-based position ceil(p * n) of the sorted group.

    Rows are first counted per distinct (group, value), so the window only sees
    distinct values; a group's size in the window is bounded by its number of
    distinct values, not by its number of readings.
    """
    keys = list(keys)
    counts = df.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_c"))
    w_total = Window.partitionBy(*keys)
    w_cum = Window.partitionBy(*keys).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    ranked = counts.withColumns({"_n": F.sum("_c").over(w_total), "_cum": F.sum("_c").over(w_cum)})
    ranked = ranked.withColumn("_prev", F.col("_cum") - F.col("_c"))
    aggs = []
    for name, p in probs.items():
        # ceil(p * n) in exact integer arithmetic, so 0.1 * 30 is 3, not 4
        frac = Fraction(str(p))
        pos = F.floor((F.col("_n") * frac.numerator + (frac.denominator - 1)) / frac.denominator)
        hit = (F.col("_prev") < pos) & (F.col("_cum") >= pos)
        aggs.append(F.max(F.when(hit, F.col(value))).alias(name))
    aggs.append(F.max("_n").alias("n_readings"))
    return ranked.groupBy(*keys).agg(*aggs)


def top_k(df: DataFrame, partition_keys, order_cols, k: int, rank_col: str = "rank") -> DataFrame:
    w = Window.partitionBy(*partition_keys).orderBy(*order_cols)
    return (df.withColumn(rank_col, F.row_number().over(w).cast("int"))
            .where(F.col(rank_col) <= k))
