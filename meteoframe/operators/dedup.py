"""Exact de-duplication and latest-version-per-key selection."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

READING_KEY = ("station_id", "obs_date", "obs_time")
ROWS_PER_TASK = 250_000


def tasks_for(df: DataFrame) -> int:
    """Into how many tasks to deal ``df``, whose rows can be counted cheaply, so that each holds some 250,000 rows.

    Readings take little room in a shuffle but ten times as much or more in memory, so partitions that
    Spark forms by their size in the shuffle would need more memory the larger the table is.
    """
    return max(1, -(-df.count() // ROWS_PER_TASK))


def distinct_rows(df: DataFrame) -> DataFrame:
    """One row per distinct row, nulls equal to nulls (a hash aggregate with map-side combine)."""
    return df.distinct()


def latest_per_key(df: DataFrame, key=READING_KEY, value: str = "temperature") -> DataFrame:
    """One row per key: latest ``received_at``, then largest value (null lowest), then smallest quality.

    Written as a minimum over an ordering struct, so it aggregates partially
    on the map side: each task ships at most one row per key, even when one
    key was delivered a huge number of times.  The columns that decide are read
    back from their ordering values, so they aren't shipped twice.  The winner
    depends only on row contents, so the result is the same for any arrival
    order and merging the same rows again changes nothing.
    """
    key = list(key)
    received, v, quality = F.col("received_at"), F.col(value), F.col("quality")
    rest = [c for c in df.columns if c not in (*key, "received_at", value, "quality")]
    order = F.struct(
        received.isNull().alias("o0"), (-F.unix_micros(received)).alias("o1"),
        v.isNull().alias("o2"), (-v).alias("o3"),
        quality.isNull().alias("o4"), quality.alias("o5"), *rest)
    best = df.groupBy(*key).agg(F.min(order).alias("_best"))
    return best.select(*key, F.timestamp_micros(-F.col("_best.o1")).alias("received_at"), (-F.col("_best.o3")).alias(value),
                       F.col("_best.o5").alias("quality"), *[F.col(f"_best.{c}") for c in rest]).select(*df.columns)
