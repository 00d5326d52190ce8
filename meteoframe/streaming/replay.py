"""Arrival-order semantics of the watermarked daily extremes, computed as a batch job.

A reading is late when its day ended at or before the watermark, the newest
observation among readings that arrived strictly earlier, minus a delay.
That watermark is a prefix maximum over arrival time.  It is computed in
parallel: the maximum per hour of arrival, a running maximum over those
hourly values (one row per hour, bounded by the calendar), and a running
maximum within each hour.  No step holds more than one hour of arrivals.

Use it to rebuild the stream's result from stored readings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meteoframe.functions.calendar import observation_moment


def watermark_by_arrival(v: DataFrame, delay_hours: int = 48) -> DataFrame:
    """(received_at, watermark): newest event time among strictly earlier arrivals, minus the delay."""
    per_arrival = v.groupBy("received_at").agg(F.max("event_time").alias("m")).withColumn(
        "bucket", F.date_trunc("hour", "received_at"))
    buckets = per_arrival.groupBy("bucket").agg(F.max("m").alias("bm"))
    before = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    buckets = buckets.withColumn("prior", F.max("bm").over(before)).select("bucket", "prior")
    inside = Window.partitionBy("bucket").orderBy("received_at").rowsBetween(Window.unboundedPreceding, -1)
    w = (per_arrival.withColumn("run", F.max("m").over(inside)).join(buckets, "bucket")
         .select("received_at", (F.greatest("prior", "run") - F.expr(f"INTERVAL {int(delay_hours)} HOURS"))
                 .alias("watermark")))
    return w


def daily_extremes_with_watermark(t: DataFrame, delay_hours: int = 48) -> DataFrame:
    """Daily station max, min and count over readings that were not late on arrival."""
    v = t.where(F.col("temperature").isNotNull()).withColumn("event_time", observation_moment())
    w = watermark_by_arrival(v, delay_hours)
    day_end = F.to_timestamp(F.date_add("obs_date", 1))
    accepted = v.join(w, "received_at", "left").where(F.col("watermark").isNull() | (day_end > F.col("watermark")))
    return (accepted.groupBy("station_id", "obs_date")
            .agg(F.max("temperature").alias("max_temperature"), F.min("temperature").alias("min_temperature"),
                 F.count(F.lit(1)).alias("n_readings")))


def late_readings(t: DataFrame, delay_hours: int = 48) -> DataFrame:
    """The readings a watermarked stream in arrival order drops as late (the side output)."""
    v = t.where(F.col("temperature").isNotNull()).withColumn("event_time", observation_moment())
    w = watermark_by_arrival(v, delay_hours)
    day_end = F.to_timestamp(F.date_add("obs_date", 1))
    return (v.join(w, "received_at").where(day_end <= F.col("watermark"))
            .select("station_id", "obs_date", "obs_time", "temperature", "quality", "received_at"))


DAILY_EXTREMES_WITH_WATERMARK_SQL = """
WITH v AS (SELECT *, obs_date + coalesce(CAST(obs_time AS TIME), TIME '00:00:00') AS et
           FROM temperature_readings WHERE temperature IS NOT NULL),
a AS (SELECT received_at, max(et) AS m FROM v GROUP BY 1),
w AS (SELECT received_at,
             max(m) OVER (ORDER BY received_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
               - INTERVAL 48 HOURS AS wm FROM a)
SELECT station_id, obs_date, max(temperature) AS max_temperature, min(temperature) AS min_temperature,
       CAST(count(*) AS BIGINT) AS n_readings
FROM v JOIN w ON v.received_at = w.received_at
WHERE wm IS NULL OR CAST(obs_date + INTERVAL 1 DAY AS TIMESTAMP) > wm
GROUP BY 1, 2
"""

STATION_DAY_COUNTS_WITH_WATERMARK_SQL = """
WITH v AS (SELECT * FROM temperature_readings WHERE temperature IS NOT NULL),
days AS (SELECT DISTINCT obs_date FROM v),
arrivals AS (SELECT obs_date, min(received_at) AS first_arrival FROM v GROUP BY obs_date),
closing AS (SELECT d.obs_date, min(a.first_arrival) AS closed_at FROM days d JOIN arrivals a ON a.obs_date >= d.obs_date + 3 GROUP BY d.obs_date),
c AS (SELECT v.station_id, v.obs_date, count(*) AS n, count(DISTINCT substr(obs_time, 1, 2)) AS h
      FROM v JOIN closing ON v.obs_date = closing.obs_date AND v.received_at <= closing.closed_at GROUP BY ALL)
SELECT station_id, obs_date, CAST(n AS BIGINT) AS n_readings, CAST(h AS BIGINT) AS observed_hours, h / 24.0 AS completeness FROM c
"""

YEARLY_EXTREMES_SQL = """
WITH r AS (SELECT CAST(year(obs_date) AS INTEGER) AS year, station_id, temperature FROM temperature_readings
           WHERE temperature IS NOT NULL AND obs_date BETWEEN DATE '1950-01-01' AND DATE '2014-12-31'),
m AS (SELECT year, max(temperature) AS mx, min(temperature) AS mn FROM r GROUP BY year)
SELECT m.year, m.mx AS max_temperature,
       (SELECT min(station_id) FROM r WHERE r.year = m.year AND r.temperature = m.mx) AS max_station_id,
       m.mn AS min_temperature,
       (SELECT min(station_id) FROM r WHERE r.year = m.year AND r.temperature = m.mn) AS min_station_id
FROM m
"""

LATE_ARRIVALS_SQL = """
WITH v AS (SELECT *, epoch(received_at - (obs_date + coalesce(CAST(obs_time AS TIME), TIME '00:00:00'))) / 86400.0 AS delay
           FROM temperature_readings)
SELECT station_id, CAST(year(obs_date) AS INTEGER) AS year, CAST(month(obs_date) AS INTEGER) AS month,
       CAST(count_if(delay > 7) AS BIGINT) AS n_late, max(CASE WHEN delay > 7 THEN delay END) AS max_delay_days,
       CAST(count(*) AS BIGINT) AS n_rows
FROM v GROUP BY 1, 2, 3 HAVING count_if(delay > 7) > 0
"""
