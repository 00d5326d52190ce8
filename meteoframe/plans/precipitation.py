"""Precipitation reports: station totals, wet days, dry spells, regional means."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meteoframe.functions.calendar import in_years
from meteoframe.operators.joins import semi_join_ids
from meteoframe.operators.runs import day_runs
from meteoframe.operators.summaries import daily_totals, mean_of_group_means

PRECIPITATION_YEARS = (1993, 2016)


def _valid(p: DataFrame) -> DataFrame:
    return p.where(F.col("precipitation").isNotNull())


def daily_station_precipitation_totals(p: DataFrame) -> DataFrame:
    d = daily_totals(p)
    return d.select("station_id", "obs_date", F.col("total").alias("total_precipitation"), "n_readings")


def monthly_station_precipitation_totals(p: DataFrame) -> DataFrame:
    v = F.col("precipitation")
    return (_valid(p).groupBy("station_id", F.year("obs_date").alias("year"), F.month("obs_date").alias("month"))
            .agg(F.sum(v).alias("total_precipitation"), F.count(F.lit(1)).alias("n_readings")))


def regional_precipitation_ranked(p: DataFrame, region: DataFrame, years=PRECIPITATION_YEARS) -> DataFrame:
    """Mean over listed stations of their monthly totals; a repeated listing counts once.

    A short region list is broadcast by Spark, which then filters the readings
    with no shuffle before the first aggregate.
    """
    kept = in_years(_valid(semi_join_ids(p, region)), *years).select(
        F.year("obs_date").alias("year"), F.month("obs_date").alias("month"), "station_id", "precipitation")
    means = mean_of_group_means(kept, ["year", "month", "station_id"], ["year", "month"], "precipitation",
                                inner_agg=F.sum, out="avg_precipitation")
    return means.orderBy(F.desc("avg_precipitation"), "year", "month")


def regional_precipitation_by_month(p: DataFrame, region: DataFrame, years=PRECIPITATION_YEARS) -> DataFrame:
    """The same measure through an inner join: a station listed k times counts k times.

    The listing multiplicity is counted first (one row per id), so the join
    stays one-to-one and the readings are never duplicated: each reading's
    value is scaled by its station's multiplicity instead.
    """
    listed = (region.where(F.col("station_id").isNotNull())
              .groupBy("station_id").agg(F.count(F.lit(1)).alias("k")))
    joined = in_years(_valid(p), *years).join(listed, "station_id")
    totals = (joined.groupBy(F.year("obs_date").alias("year"), F.month("obs_date").alias("month"), "station_id")
              .agg(F.sum(F.col("precipitation") * F.col("k")).alias("total")))
    return (totals.groupBy("year", "month").agg(F.avg("total").alias("avg_precipitation"))
            .orderBy(F.desc("year"), F.desc("month")))


def readings_in_region(p: DataFrame, region: DataFrame) -> DataFrame:
    return semi_join_ids(p, region)


def wet_day_counts(p: DataFrame, threshold: float = 1.0) -> DataFrame:
    d = daily_totals(p)
    return (d.groupBy("station_id", F.year("obs_date").alias("year"), F.month("obs_date").alias("month"))
            .agg(F.count_if(F.round("total", 6) >= threshold).alias("wet_days"),
                 F.count(F.lit(1)).alias("observed_days")))


def yearly_precipitation_extremes(p: DataFrame) -> DataFrame:
    """Each year's largest station-day total, smallest station id then earliest date on ties."""
    d = daily_totals(p).withColumn("year", F.year("obs_date"))
    best = d.groupBy("year").agg(
        F.min(F.struct((-F.col("total")).alias("o"), F.col("station_id").alias("s"),
                       F.col("obs_date").alias("d"))).alias("b"))
    return best.select("year", F.col("b.s").alias("station_id"), F.col("b.d").alias("obs_date"),
                       (-F.col("b.o")).alias("max_daily_total"))


def longest_dry_spell(p: DataFrame) -> DataFrame:
    """Longest run of consecutive observed dry days per station within each calendar year."""
    d = daily_totals(p).withColumn("year", F.year("obs_date"))
    observed = d.select("station_id", "year").distinct()
    runs = day_runs(d.where(F.col("total") == 0.0), ["station_id", "year"])
    best = runs.groupBy("station_id", "year").agg(
        F.min(F.struct((-F.col("n_days")).alias("o"), F.col("start_date").alias("s"))).alias("b"))
    return (observed.join(best, ["station_id", "year"], "left")
            .select("station_id", "year",
                    F.coalesce(-F.col("b.o"), F.lit(0)).cast("int").alias("longest_dry_days"),
                    F.col("b.s").alias("dry_start")))


def monthly_precipitation_anomaly(p: DataFrame, normal_years=(1961, 1990)) -> DataFrame:
    """Each station's monthly total against its own normal for that calendar month.

    The normal is the mean of the station's monthly totals over ``normal_years``
    (years with a total); ``ratio`` is total / normal, NULL when the normal is
    0 or missing.  A window over (station, calendar month) sees at most one
    row per year.
    """
    m = monthly_station_precipitation_totals(p)
    w = Window.partitionBy("station_id", "month")
    normal = F.avg(F.when(F.col("year").between(*normal_years), F.col("total_precipitation"))).over(w)
    m = m.withColumn("normal", normal)
    return m.select("station_id", "year", "month", "total_precipitation", "normal",
                    (F.col("total_precipitation") - F.col("normal")).alias("anomaly"),
                    F.try_divide(F.col("total_precipitation"), F.col("normal")).alias("ratio"))


def station_monthly_precipitation_normals(p: DataFrame, normal_years=(1961, 1990)) -> DataFrame:
    """Each station's mean monthly total per calendar month, over the ``normal_years`` that have one."""
    totals = monthly_station_precipitation_totals(in_years(p, *normal_years))
    return totals.groupBy("station_id", "month").agg(F.avg("total_precipitation").alias("normal_precipitation"), F.count(F.lit(1)).alias("n_years"))


STATION_MONTHLY_PRECIPITATION_NORMALS_SQL = """
WITH m AS (SELECT station_id, year(obs_date) AS year, CAST(month(obs_date) AS INTEGER) AS month, sum(precipitation) AS total FROM precipitation_readings
           WHERE precipitation IS NOT NULL AND obs_date BETWEEN DATE '1961-01-01' AND DATE '1990-12-31' GROUP BY ALL)
SELECT station_id, month, avg(total) AS normal_precipitation, CAST(count(*) AS BIGINT) AS n_years FROM m GROUP BY station_id, month
"""

_P_YEARS = "precipitation IS NOT NULL AND obs_date BETWEEN DATE '1993-01-01' AND DATE '2016-12-31'"

REGIONAL_MONTHLY_PRECIPITATION_SQL = f"""
WITH t AS (SELECT CAST(year(obs_date) AS INTEGER) AS year, CAST(month(obs_date) AS INTEGER) AS month,
                  station_id, sum(precipitation) AS total
           FROM precipitation_readings
           WHERE {_P_YEARS} AND station_id IN (SELECT station_id FROM region_stations)
           GROUP BY 1, 2, 3)
SELECT year, month, avg(total) AS avg_precipitation FROM t GROUP BY 1, 2
"""

REGIONAL_MONTHLY_PRECIPITATION_JOINED_SQL = f"""
WITH t AS (SELECT CAST(year(p.obs_date) AS INTEGER) AS year, CAST(month(p.obs_date) AS INTEGER) AS month,
                  p.station_id, sum(p.precipitation) AS total
           FROM precipitation_readings p JOIN region_stations r ON p.station_id = r.station_id
           WHERE {_P_YEARS.replace('precipitation IS', 'p.precipitation IS').replace('obs_date', 'p.obs_date')}
           GROUP BY 1, 2, 3)
SELECT year, month, avg(total) AS avg_precipitation FROM t GROUP BY 1, 2
"""

READINGS_IN_REGION_SQL = """
SELECT * FROM precipitation_readings WHERE station_id IN (SELECT station_id FROM region_stations)
"""

_P_DAILY_SQL = """
SELECT station_id, obs_date, sum(precipitation) AS total, count(*) AS n
FROM precipitation_readings WHERE precipitation IS NOT NULL GROUP BY 1, 2
"""

DAILY_STATION_PRECIPITATION_TOTALS_SQL = f"""
SELECT station_id, obs_date, total AS total_precipitation, CAST(n AS BIGINT) AS n_readings FROM ({_P_DAILY_SQL})
"""

MONTHLY_STATION_PRECIPITATION_TOTALS_SQL = """
SELECT station_id, CAST(year(obs_date) AS INTEGER) AS year, CAST(month(obs_date) AS INTEGER) AS month,
       sum(precipitation) AS total_precipitation, CAST(count(*) AS BIGINT) AS n_readings
FROM precipitation_readings WHERE precipitation IS NOT NULL GROUP BY 1, 2, 3
"""

WET_DAY_COUNTS_SQL = f"""
SELECT station_id, CAST(year(obs_date) AS INTEGER) AS year, CAST(month(obs_date) AS INTEGER) AS month,
       CAST(count_if(round(total, 6) >= 1.0) AS BIGINT) AS wet_days, CAST(count(*) AS BIGINT) AS observed_days
FROM ({_P_DAILY_SQL}) GROUP BY 1, 2, 3
"""

YEARLY_PRECIPITATION_EXTREMES_SQL = f"""
WITH d AS ({_P_DAILY_SQL}),
r AS (SELECT *, row_number() OVER (PARTITION BY year(obs_date) ORDER BY total DESC, station_id, obs_date) AS rn
      FROM d)
SELECT CAST(year(obs_date) AS INTEGER) AS year, station_id, obs_date, total AS max_daily_total FROM r WHERE rn = 1
"""

MONTHLY_PRECIPITATION_ANOMALY_SQL = """
WITH m AS (SELECT station_id, CAST(year(obs_date) AS INTEGER) AS year, CAST(month(obs_date) AS INTEGER) AS month,
                  sum(precipitation) AS total_precipitation
           FROM precipitation_readings WHERE precipitation IS NOT NULL GROUP BY 1, 2, 3),
n AS (SELECT station_id, month, avg(total_precipitation) AS normal FROM m WHERE year BETWEEN 1961 AND 1990 GROUP BY 1, 2)
SELECT m.station_id, m.year, m.month, m.total_precipitation, n.normal, m.total_precipitation - n.normal AS anomaly,
       CASE WHEN n.normal <> 0 THEN m.total_precipitation / n.normal END AS ratio
FROM m LEFT JOIN n ON m.station_id = n.station_id AND m.month = n.month
"""

LONGEST_DRY_SPELL_SQL = f"""
WITH d AS (SELECT *, CAST(year(obs_date) AS INTEGER) AS year FROM ({_P_DAILY_SQL})),
dry AS (SELECT *, obs_date - CAST(row_number() OVER (PARTITION BY station_id, year ORDER BY obs_date) AS INTEGER) AS g
        FROM d WHERE total = 0.0),
runs AS (SELECT station_id, year, min(obs_date) AS s, CAST(count(*) AS INTEGER) AS n FROM dry GROUP BY station_id, year, g),
best AS (SELECT *, row_number() OVER (PARTITION BY station_id, year ORDER BY n DESC, s) AS rn FROM runs),
obs AS (SELECT DISTINCT station_id, year FROM d)
SELECT o.station_id, o.year, CAST(coalesce(b.n, 0) AS INTEGER) AS longest_dry_days, b.s AS dry_start
FROM obs o LEFT JOIN best b ON o.station_id = b.station_id AND o.year = b.year AND b.rn = 1
"""
