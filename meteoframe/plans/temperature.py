"""Temperature climate reports: yearly extremes, warm-month counts, monthly means."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meteoframe.functions.calendar import days_in_year, in_years, with_calendar
from meteoframe.operators.joins import semi_join_ids
from meteoframe.functions.predicates import above, at_least
from meteoframe.operators.ranks import nearest_rank_percentiles, top_k
from meteoframe.operators.runs import day_runs
from meteoframe.operators.summaries import arg_extreme, daily_extremes

TEMPERATURE_YEARS = (1950, 2014)


def _valid(t: DataFrame) -> DataFrame:
    return t.where(F.col("temperature").isNotNull())


def _yearly(t: DataFrame, years) -> DataFrame:
    return (in_years(_valid(t), *years)
            .select(F.year("obs_date").alias("year"), "station_id", "temperature"))


# --- yearly extremes -------------------------------------------------------

def yearly_max_with_station(t: DataFrame, years=TEMPERATURE_YEARS) -> DataFrame:
    """Each year's highest reading and its station (smallest id as text on ties)."""
    best = arg_extreme(_yearly(t, years), ["year"], "temperature", "station_id", largest=True)
    return best.select("year", "station_id", F.col("temperature").alias("max_temperature"))


def yearly_min_with_station(t: DataFrame, years=TEMPERATURE_YEARS) -> DataFrame:
    """Each year's lowest reading and its station (smallest id as text on ties)."""
    best = arg_extreme(_yearly(t, years), ["year"], "temperature", "station_id", largest=False)
    return best.select("year", "station_id", F.col("temperature").alias("min_temperature"))


def yearly_max(t: DataFrame, years=TEMPERATURE_YEARS) -> DataFrame:
    """Highest temperature per year, warmest year first."""
    return (_yearly(t, years).groupBy("year").agg(F.max("temperature").alias("max_temperature"))
            .orderBy(F.desc("max_temperature"), "year"))


def yearly_min(t: DataFrame, years=TEMPERATURE_YEARS) -> DataFrame:
    """Lowest temperature per year, ordered by that minimum descending."""
    return (_yearly(t, years).groupBy("year").agg(F.min("temperature").alias("min_temperature"))
            .orderBy(F.desc("min_temperature"), "year"))


def yearly_extremes_with_stations(t: DataFrame, years=TEMPERATURE_YEARS) -> DataFrame:
    """Both yearly extremes and their stations in one result, keyed by year."""
    hi = yearly_max_with_station(t, years).withColumnRenamed("station_id", "max_station_id")
    lo = yearly_min_with_station(t, years).withColumnRenamed("station_id", "min_station_id")
    return (hi.join(lo, "year")
            .select("year", "max_temperature", "max_station_id", "min_temperature", "min_station_id"))


# --- warm readings per month -------------------------------------------------

def _monthly(t: DataFrame, years) -> DataFrame:
    return (in_years(_valid(t), *years)
            .select(F.year("obs_date").alias("year"), F.month("obs_date").alias("month"),
                    "station_id", "temperature"))


def monthly_stations_above(t: DataFrame, threshold: float = 10.0, years=TEMPERATURE_YEARS) -> DataFrame:
    """Distinct stations per month with a reading strictly above ``threshold``; 0 kept.

    Reduced to one row per station-month before counting, so no distinct
    aggregate runs over raw rows.
    """
    per_station = (_monthly(t, years).groupBy("year", "month", "station_id")
                   .agg(F.max(above("temperature", threshold)).alias("warm")))
    return (per_station.groupBy("year", "month").agg(F.count_if("warm").alias("n_stations"))
            .orderBy(F.desc("year"), F.desc("month")))


def monthly_distinct_readings(t: DataFrame, threshold: float = 10.0, years=TEMPERATURE_YEARS) -> DataFrame:
    """Distinct (station, temperature) pairs per month at or above ``threshold``."""
    pairs = (_monthly(t, years).where(at_least("temperature", threshold))
             .select("year", "month", "station_id", "temperature").distinct())
    return (pairs.groupBy("year", "month").agg(F.count(F.lit(1)).alias("n_distinct_readings"))
            .orderBy(F.desc("n_distinct_readings"), "year", "month"))


def monthly_readings_above(t: DataFrame, threshold: float = 10.0, years=TEMPERATURE_YEARS,
                           inclusive: bool = False, keep_zero: bool = True) -> DataFrame:
    """Readings per month above (or, inclusive, at or above) ``threshold``, every row counted.

    With ``keep_zero`` months whose readings are all colder appear with 0 and
    the newest month comes first; without it they are absent and the largest
    count comes first.
    """
    cond = at_least("temperature", threshold) if inclusive else above("temperature", threshold)
    rows = _monthly(t, years)
    if keep_zero:
        return (rows.groupBy("year", "month").agg(F.count_if(cond).alias("n_readings"))
                .orderBy(F.desc("year"), F.desc("month")))
    return (rows.where(cond).groupBy("year", "month").agg(F.count(F.lit(1)).alias("n_readings"))
            .orderBy(F.desc("n_readings"), "year", "month"))


# --- daily and monthly means ---------------------------------------------------

def daily_temperature_extremes(t: DataFrame) -> DataFrame:
    """Per station-day: highest, lowest, midrange and number of readings."""
    d = daily_extremes(t)
    return d.select("station_id", "obs_date", F.col("max_value").alias("max_temperature"),
                    F.col("min_value").alias("min_temperature"), "midrange", "n_readings")


def daily_extremes_long(t: DataFrame) -> DataFrame:
    """Two rows per station-day, kind 'max' and 'min', from a single aggregate."""
    d = daily_extremes(t)
    return d.select("station_id", "obs_date",
                    F.explode(F.array(
                        F.struct(F.lit("max").alias("kind"), F.col("max_value").alias("temperature")),
                        F.struct(F.lit("min").alias("kind"), F.col("min_value").alias("temperature")),
                    )).alias("e")).select("station_id", "obs_date", "e.kind", "e.temperature")


def station_monthly_means(t: DataFrame) -> DataFrame:
    """Per (station, year, month): mean over observed days of the daily midrange."""
    d = daily_extremes(t)
    return (d.groupBy("station_id", F.year("obs_date").alias("year"), F.month("obs_date").alias("month"))
            .agg(F.avg("midrange").alias("avg_temperature"),
                 F.count(F.lit(1)).alias("observed_days")))


def monthly_mean_temperature(t: DataFrame, years=TEMPERATURE_YEARS) -> DataFrame:
    """Mean monthly temperature per station over observed days, largest mean first."""
    m = station_monthly_means(in_years(t, *years))
    return (m.select("year", "month", "station_id", "avg_temperature")
            .orderBy(F.desc("avg_temperature"), "year", "month", "station_id"))


def monthly_temperature_anomaly(t: DataFrame, normal_years=(1961, 1990)) -> DataFrame:
    """Monthly means against the station's own normal for that calendar month.

    The normal is a window average over the station's monthly means (at most
    one row per year), so no second scan or join of the readings is needed.
    """
    m = station_monthly_means(t)
    first, last = normal_years
    in_normal = F.col("year").between(first, last)
    w = Window.partitionBy("station_id", "month")
    normal = F.avg(F.when(in_normal, F.col("avg_temperature"))).over(w)
    return (m.withColumn("normal", normal)
            .select("station_id", "year", "month", "avg_temperature", "normal",
                    (F.col("avg_temperature") - F.col("normal")).alias("anomaly")))


def monthly_temperature_percentiles(t: DataFrame) -> DataFrame:
    """Exact nearest-rank 10th, 50th and 90th percentile of each month's readings."""
    rows = _valid(t).select(F.year("obs_date").alias("year"), F.month("obs_date").alias("month"),
                            "temperature")
    p = nearest_rank_percentiles(rows, ["year", "month"], "temperature",
                                 {"p10": 0.1, "p50": 0.5, "p90": 0.9})
    return p.select("year", "month", "p10", "p50", "p90", "n_readings")


def approx_monthly_temperature_quantiles(t: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate monthly percentiles; rank error about n / ``accuracy``."""
    rows = _valid(t)
    return (rows.groupBy(F.year("obs_date").alias("year"), F.month("obs_date").alias("month"))
            .agg(F.percentile_approx("temperature", [0.1, 0.5, 0.9], accuracy).alias("q"),
                 F.count(F.lit(1)).alias("n_readings"))
            .select("year", "month", F.col("q")[0].alias("p10"), F.col("q")[1].alias("p50"),
                    F.col("q")[2].alias("p90"), "n_readings"))


def approx_monthly_distinct_stations(t: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct reporting stations per month."""
    return (_valid(t).groupBy(F.year("obs_date").alias("year"), F.month("obs_date").alias("month"))
            .agg(F.approx_count_distinct("station_id", rsd).alias("approx_n_stations")))


# --- station-year statistics -----------------------------------------------------

def warmest_stations_per_year(t: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` stations with the highest reading per year, ranked."""
    per = (_valid(t).groupBy(F.year("obs_date").alias("year"), "station_id")
           .agg(F.max("temperature").alias("max_temperature")))
    ranked = top_k(per, ["year"], [F.desc("max_temperature"), F.asc("station_id")], k)
    return ranked.select("year", "rank", "station_id", "max_temperature")


def _station_year_days(t: DataFrame) -> DataFrame:
    d = daily_extremes(t)
    return d.withColumn("year", F.year("obs_date"))


def summer_day_counts(t: DataFrame, threshold: float = 25.0) -> DataFrame:
    """Days per station-year whose maximum reached ``threshold``."""
    return (_station_year_days(t).groupBy("station_id", "year")
            .agg(F.count_if(F.col("max_value") >= threshold).alias("summer_days"),
                 F.count(F.lit(1)).alias("observed_days")))


def frost_day_counts(t: DataFrame, threshold: float = 0.0) -> DataFrame:
    """Days per station-year whose minimum fell below ``threshold``."""
    return (_station_year_days(t).groupBy("station_id", "year")
            .agg(F.count_if(F.col("min_value") < threshold).alias("frost_days"),
                 F.count(F.lit(1)).alias("observed_days")))


def frost_free_season(t: DataFrame, threshold: float = 0.0) -> DataFrame:
    """Per station and year, the longest run of consecutive observed days with minimum at or above ``threshold``.

    Runs stay within the calendar year; an unobserved or frosty day ends
    them.  The earliest run wins ties; a year without such a day has 0 days.
    """
    days = _station_year_days(t)
    observed = days.select("station_id", "year").distinct()
    runs = day_runs(days.where(F.col("min_value") >= threshold), ["station_id", "year"])
    best = runs.groupBy("station_id", "year").agg(
        F.min(F.struct((-F.col("n_days")).alias("o"), F.col("start_date").alias("s"),
                       F.col("end_date").alias("e"))).alias("b"))
    return (observed.join(best, ["station_id", "year"], "left")
            .select("station_id", "year", F.coalesce(-F.col("b.o"), F.lit(0)).cast("int").alias("frost_free_days"),
                    F.col("b.s").alias("season_start"), F.col("b.e").alias("season_end")))


def station_data_completeness(t: DataFrame) -> DataFrame:
    """Observed days per station-year as a share of the year's days."""
    per = (_station_year_days(t).groupBy("station_id", "year")
           .agg(F.count(F.lit(1)).alias("observed_days"), F.sum("n_readings").alias("n_readings")))
    diy = days_in_year(F.col("year")).cast("int")
    return per.select("station_id", "year", "observed_days", diy.alias("days_in_year"),
                      (F.col("observed_days") / diy).alias("completeness"), "n_readings")


def station_temperature_trend(t: DataFrame, min_rows: int = 100, min_years: int = 10) -> DataFrame:
    """Least-squares trend of yearly mean temperature per station, per decade."""
    yearly = (_valid(t).groupBy("station_id", F.year("obs_date").alias("year"))
              .agg(F.avg("temperature").alias("mean"), F.count(F.lit(1)).alias("n"))
              .where(F.col("n") >= min_rows))
    per = (yearly.groupBy("station_id")
           .agg((F.regr_slope("mean", F.col("year").cast("double")) * 10).alias("slope_per_decade"),
                F.count(F.lit(1)).alias("n_years"), F.min("year").alias("first_year"),
                F.max("year").alias("last_year")))
    return per.where(F.col("n_years") >= min_years)


def yearly_station_temperature(t: DataFrame) -> DataFrame:
    """Per station-year temperature statistics from one daily aggregate."""
    days = _station_year_days(t)
    return (days.groupBy("station_id", "year")
            .agg(F.sum("n_readings").alias("n_readings"), F.min("min_value").alias("min_temperature"),
                 F.max("max_value").alias("max_temperature"),
                 (F.sum("sum_value") / F.sum("n_readings")).alias("mean_temperature"),
                 F.avg("midrange").alias("mean_midrange"),
                 F.count(F.lit(1)).alias("observed_days")))


def regional_monthly_temperature(t: DataFrame, region: DataFrame) -> DataFrame:
    """Mean over the region's listed stations of their monthly mean temperature (midrange of days)."""
    m = station_monthly_means(semi_join_ids(t, region))
    return (m.groupBy("year", "month")
            .agg(F.avg("avg_temperature").alias("avg_temperature"), F.count(F.lit(1)).alias("n_stations")))


def readings_with_calendar(t: DataFrame) -> DataFrame:
    return with_calendar(t.select("station_id", "obs_date", "obs_time", "temperature"))


# --- reference SQL (DuckDB, tables registered under their own names) -----------

_T_YEARS = ("temperature IS NOT NULL AND obs_date BETWEEN DATE '1950-01-01' AND DATE '2014-12-31'")

YEARLY_MAX_TEMPERATURE_STATION_SQL = f"""
WITH r AS (SELECT CAST(year(obs_date) AS INTEGER) AS year, station_id, temperature
           FROM temperature_readings WHERE {_T_YEARS}),
m AS (SELECT year, max(temperature) AS mx FROM r GROUP BY year)
SELECT m.year, min(r.station_id) AS station_id, m.mx AS max_temperature
FROM m JOIN r ON r.year = m.year AND r.temperature = m.mx GROUP BY m.year, m.mx
"""

YEARLY_MIN_TEMPERATURE_STATION_SQL = f"""
WITH r AS (SELECT CAST(year(obs_date) AS INTEGER) AS year, station_id, temperature
           FROM temperature_readings WHERE {_T_YEARS}),
m AS (SELECT year, min(temperature) AS mn FROM r GROUP BY year)
SELECT m.year, min(r.station_id) AS station_id, m.mn AS min_temperature
FROM m JOIN r ON r.year = m.year AND r.temperature = m.mn GROUP BY m.year, m.mn
"""

YEARLY_MAX_TEMPERATURE_SQL = f"""
SELECT CAST(year(obs_date) AS INTEGER) AS year, max(temperature) AS max_temperature
FROM temperature_readings WHERE {_T_YEARS} GROUP BY 1
"""

YEARLY_MIN_TEMPERATURE_SQL = f"""
SELECT CAST(year(obs_date) AS INTEGER) AS year, min(temperature) AS min_temperature
FROM temperature_readings WHERE {_T_YEARS} GROUP BY 1
"""

MONTHLY_WARM_STATION_COUNT_SQL = f"""
SELECT CAST(year(obs_date) AS INTEGER) AS year, CAST(month(obs_date) AS INTEGER) AS month,
       CAST(count(DISTINCT CASE WHEN temperature > 10 THEN station_id END) AS BIGINT) AS n_stations
FROM temperature_readings WHERE {_T_YEARS} GROUP BY 1, 2
"""

MONTHLY_WARM_DISTINCT_READINGS_SQL = f"""
SELECT year, month, CAST(count(*) AS BIGINT) AS n_distinct_readings FROM (
  SELECT DISTINCT CAST(year(obs_date) AS INTEGER) AS year, CAST(month(obs_date) AS INTEGER) AS month,
         station_id, temperature
  FROM temperature_readings WHERE {_T_YEARS} AND temperature >= 10) GROUP BY 1, 2
"""

MONTHLY_WARM_READING_COUNT_SQL = f"""
SELECT CAST(year(obs_date) AS INTEGER) AS year, CAST(month(obs_date) AS INTEGER) AS month,
       CAST(count_if(temperature > 10) AS BIGINT) AS n_readings
FROM temperature_readings WHERE {_T_YEARS} GROUP BY 1, 2
"""

MONTHLY_WARM_READING_COUNT_INCLUSIVE_SQL = f"""
SELECT CAST(year(obs_date) AS INTEGER) AS year, CAST(month(obs_date) AS INTEGER) AS month,
       CAST(count(*) AS BIGINT) AS n_readings
FROM temperature_readings WHERE {_T_YEARS} AND temperature >= 10 GROUP BY 1, 2
"""

_DAILY_SQL = """
SELECT station_id, obs_date, max(temperature) AS mx, min(temperature) AS mn,
       (max(temperature) + min(temperature)) / 2 AS mid, count(*) AS n, sum(temperature) AS s
FROM temperature_readings WHERE temperature IS NOT NULL GROUP BY station_id, obs_date
"""

MONTHLY_STATION_MEAN_TEMPERATURE_SQL = f"""
WITH d AS ({_DAILY_SQL})
SELECT CAST(year(obs_date) AS INTEGER) AS year, CAST(month(obs_date) AS INTEGER) AS month,
       station_id, avg(mid) AS avg_temperature
FROM d WHERE obs_date BETWEEN DATE '1950-01-01' AND DATE '2014-12-31' GROUP BY 1, 2, 3
"""

DAILY_TEMPERATURE_EXTREMES_SQL = f"""
WITH d AS ({_DAILY_SQL})
SELECT station_id, obs_date, mx AS max_temperature, mn AS min_temperature, mid AS midrange,
       CAST(n AS BIGINT) AS n_readings FROM d
"""

DAILY_EXTREMES_LONG_SQL = f"""
WITH d AS ({_DAILY_SQL})
SELECT station_id, obs_date, 'max' AS kind, mx AS temperature FROM d
UNION ALL
SELECT station_id, obs_date, 'min' AS kind, mn AS temperature FROM d
"""

MONTHLY_TEMPERATURE_ANOMALY_SQL = f"""
WITH d AS ({_DAILY_SQL}),
m AS (SELECT station_id, CAST(year(obs_date) AS INTEGER) AS year, CAST(month(obs_date) AS INTEGER) AS month,
             avg(mid) AS avg_temperature FROM d GROUP BY 1, 2, 3),
n AS (SELECT station_id, month, avg(avg_temperature) AS normal FROM m
      WHERE year BETWEEN 1961 AND 1990 GROUP BY 1, 2)
SELECT m.station_id, m.year, m.month, m.avg_temperature, n.normal,
       m.avg_temperature - n.normal AS anomaly
FROM m LEFT JOIN n ON m.station_id = n.station_id AND m.month = n.month
"""

MONTHLY_TEMPERATURE_PERCENTILES_SQL = """
WITH r AS (SELECT CAST(year(obs_date) AS INTEGER) AS year, CAST(month(obs_date) AS INTEGER) AS month,
                  temperature,
                  row_number() OVER (PARTITION BY year(obs_date), month(obs_date) ORDER BY temperature) AS pos,
                  count(*) OVER (PARTITION BY year(obs_date), month(obs_date)) AS n
           FROM temperature_readings WHERE temperature IS NOT NULL)
SELECT year, month,
       max(CASE WHEN pos = (n * 1 + 9) // 10 THEN temperature END) AS p10,
       max(CASE WHEN pos = (n * 1 + 1) // 2 THEN temperature END) AS p50,
       max(CASE WHEN pos = (n * 9 + 9) // 10 THEN temperature END) AS p90,
       CAST(max(n) AS BIGINT) AS n_readings
FROM r GROUP BY year, month
"""

WARMEST_STATIONS_PER_YEAR_SQL = """
WITH s AS (SELECT CAST(year(obs_date) AS INTEGER) AS year, station_id, max(temperature) AS max_temperature
           FROM temperature_readings WHERE temperature IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY year ORDER BY max_temperature DESC, station_id) AS INTEGER) AS rank
      FROM s)
SELECT year, rank, station_id, max_temperature FROM r WHERE rank <= 5
"""

SUMMER_DAY_COUNTS_SQL = f"""
WITH d AS ({_DAILY_SQL})
SELECT station_id, CAST(year(obs_date) AS INTEGER) AS year,
       CAST(count_if(mx >= 25) AS BIGINT) AS summer_days, CAST(count(*) AS BIGINT) AS observed_days
FROM d GROUP BY 1, 2
"""

FROST_DAY_COUNTS_SQL = f"""
WITH d AS ({_DAILY_SQL})
SELECT station_id, CAST(year(obs_date) AS INTEGER) AS year,
       CAST(count_if(mn < 0) AS BIGINT) AS frost_days, CAST(count(*) AS BIGINT) AS observed_days
FROM d GROUP BY 1, 2
"""

FROST_FREE_SEASON_SQL = f"""
WITH d AS (SELECT *, CAST(year(obs_date) AS INTEGER) AS year FROM ({_DAILY_SQL})),
ok AS (SELECT *, obs_date - CAST(row_number() OVER (PARTITION BY station_id, year ORDER BY obs_date) AS INTEGER) AS g
       FROM d WHERE mn >= 0),
runs AS (SELECT station_id, year, min(obs_date) AS s, max(obs_date) AS e, CAST(count(*) AS INTEGER) AS n
         FROM ok GROUP BY station_id, year, g),
best AS (SELECT *, row_number() OVER (PARTITION BY station_id, year ORDER BY n DESC, s) AS rn FROM runs),
obs AS (SELECT DISTINCT station_id, year FROM d)
SELECT o.station_id, o.year, CAST(coalesce(b.n, 0) AS INTEGER) AS frost_free_days, b.s AS season_start,
       b.e AS season_end
FROM obs o LEFT JOIN best b ON o.station_id = b.station_id AND o.year = b.year AND b.rn = 1
"""

STATION_DATA_COMPLETENESS_SQL = f"""
WITH d AS ({_DAILY_SQL}),
y AS (SELECT station_id, CAST(year(obs_date) AS INTEGER) AS year, CAST(count(*) AS BIGINT) AS observed_days,
             CAST(sum(n) AS BIGINT) AS n_readings FROM d GROUP BY 1, 2)
SELECT station_id, year, observed_days,
       CAST(CASE WHEN (year % 4 = 0 AND year % 100 <> 0) OR year % 400 = 0 THEN 366 ELSE 365 END AS INTEGER) AS days_in_year,
       observed_days / CASE WHEN (year % 4 = 0 AND year % 100 <> 0) OR year % 400 = 0 THEN 366.0 ELSE 365.0 END AS completeness,
       n_readings
FROM y
"""

STATION_TEMPERATURE_TREND_SQL = """
WITH y AS (SELECT station_id, CAST(year(obs_date) AS INTEGER) AS year, avg(temperature) AS mean, count(*) AS n
           FROM temperature_readings WHERE temperature IS NOT NULL GROUP BY 1, 2 HAVING count(*) >= 100)
SELECT station_id, regr_slope(mean, CAST(year AS DOUBLE)) * 10 AS slope_per_decade,
       CAST(count(*) AS BIGINT) AS n_years, min(year) AS first_year, max(year) AS last_year
FROM y GROUP BY station_id HAVING count(*) >= 10
"""

REGIONAL_MONTHLY_TEMPERATURE_SQL = f"""
WITH d AS ({_DAILY_SQL}),
m AS (SELECT station_id, CAST(year(obs_date) AS INTEGER) AS year, CAST(month(obs_date) AS INTEGER) AS month,
             avg(mid) AS a FROM d WHERE station_id IN (SELECT station_id FROM region_stations) GROUP BY 1, 2, 3)
SELECT year, month, avg(a) AS avg_temperature, CAST(count(*) AS BIGINT) AS n_stations FROM m GROUP BY 1, 2
"""

READINGS_WITH_CALENDAR_SQL = """
SELECT station_id, obs_date, obs_time, temperature, CAST(year(obs_date) AS INTEGER) AS year,
       CAST(month(obs_date) AS INTEGER) AS month, CAST(day(obs_date) AS INTEGER) AS day,
       strftime(obs_date, '%Y-%m') AS year_month, TRY_CAST(substr(obs_time, 1, 2) AS INTEGER) AS hour
FROM temperature_readings
"""
