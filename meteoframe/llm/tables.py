"""Read the corpus tables of a folder, and the running totals several operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# A word is a run of anything but space, tab, newline, vertical tab, form feed and carriage return.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def running_totals(rows: DataFrame, keys: list[str], bucket: str, order: list[str], value: str,
                   name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` up to and including each row, per ``keys``.

    ``bucket`` must be non-decreasing in the order of the rows, so that a hot
    key is summed in many tasks: one total per bucket first, then the rows
    inside each bucket.  Rows that tie in ``order`` get the same total.
    """
    inside = Window.partitionBy(*keys, bucket).orderBy(*order)
    before = Window.partitionBy(*keys).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    totals = (rows.groupBy(*keys, bucket).agg(F.sum(value).alias("_bucket_total"))
              .select(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)], F.col(bucket).alias("_b"),
                      F.coalesce(F.sum("_bucket_total").over(before), F.lit(0)).alias("_before")))
    same: Column = F.col(bucket) == F.col("_b")
    for i, k in enumerate(keys):
        same = same & F.col(k).eqNullSafe(F.col(f"_k{i}"))
    return (rows.withColumn("_inside", F.sum(value).over(inside)).join(totals, same)
            .withColumn(name, F.col("_inside") + F.col("_before"))
            .drop("_inside", "_before", "_b", *[f"_k{i}" for i in range(len(keys))]))
