"""Loading jobs: raw delivered lines into typed tables, quarantine and file checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, LongType, StringType, StructField, StructType

from meteoframe.sources import lines as L
from meteoframe.sources.store import append_new_rows, read_batches, write_partitioned_by_month

LOADED_TEMPERATURE = StructType([
    StructField("file_name", StringType()), StructField("line_no", LongType()),
    StructField("station_id", StringType()), StructField("obs_date", DateType()),
    StructField("obs_time", StringType()), StructField("temperature", DoubleType()),
    StructField("quality", StringType()),
])

QUARANTINE = StructType([
    StructField("file_name", StringType()), StructField("line_no", LongType()),
    StructField("line", StringType()), StructField("reason", StringType()),
])

PARSED = ("kind string, file_name string, line_no long, reason string, line string, station_id string, obs_date date, obs_time string, "
          "value double, quality string, station_name string, latitude double, longitude double, part string")


def load_lines(lines: DataFrame, path: str, strict: bool = False) -> None:
    """Parse delivered lines once and write them to ``path``: one part for each kind of file and one for rejected lines.

    A line delivered twice is stored once.  In strict mode a rejected line fails the load before anything is
    written; the error names files and lines.  An existing ``path`` fails it too.
    """
    lines = lines.where(L.kind_of().isin(*L.KINDS))
    if strict:
        L.require_clean_files(lines)
    part = F.when(F.col("reason").isNull(), F.col("kind")).otherwise(F.lit("rejected"))
    (L.parse(lines).dropDuplicates(list(L.LINE_KEY)).withColumn("part", part)
     .write.mode("errorifexists").partitionBy("part").parquet(path))


def _part(spark: SparkSession, path: str, part: str) -> DataFrame:
    return spark.read.schema(PARSED).parquet(path).where(F.col("part") == part)


def loaded_rows(spark: SparkSession, path: str, kind: str) -> DataFrame:
    """The table of one kind of file that ``load_lines`` wrote."""
    return L.rows_of_kind(_part(spark, path, kind), kind)


def quarantined_lines(spark: SparkSession, path: str) -> DataFrame:
    """The rejected lines that ``load_lines`` wrote, with their reasons."""
    return L.rejected(_part(spark, path, "rejected"))


def incremental_temperature_load(lines: DataFrame, table_path: str, quarantine_path: str) -> None:
    """Append newly delivered temperature lines; safe to rerun and to restart.

    The stored (file_name, line_no) keys are the record of what is loaded,
    so only unseen lines are appended, and a rejected line is quarantined once.
    """
    temp = lines.where(L.kind_of() == "temperature-readings")
    append_new_rows(L.parse_temperature_lines(temp), table_path, L.LINE_KEY, LOADED_TEMPERATURE)
    append_new_rows(L.quarantine(temp, kinds=("temperature-readings",)), quarantine_path, L.LINE_KEY, QUARANTINE)


def loaded_temperature_table(spark: SparkSession, table_path: str) -> DataFrame:
    return read_batches(spark, table_path, LOADED_TEMPERATURE)


def quarantine_table(spark: SparkSession, path: str) -> DataFrame:
    return read_batches(spark, path, QUARANTINE)


def store_readings_by_month(t: DataFrame, path: str) -> DataFrame:
    """Write readings partitioned by observation year and month; returns the table read back."""
    write_partitioned_by_month(t, path)
    return t.sparkSession.read.parquet(path)


_CLEAN = r"""regexp_replace(regexp_replace(line, '^' || chr(65279), ''), '\r$', '')"""

_CLASSIFY_SQL = f"""
WITH l AS (SELECT file_name, line_no, any_value(line) AS line FROM reading_lines GROUP BY 1, 2),
c AS (SELECT *, split_part(file_name, '/', 1) AS kind, {_CLEAN} AS cl FROM l),
f AS (SELECT *, list_transform(string_split(cl, ';'), lambda x: trim(x, ' ')) AS fs FROM c),
v AS (SELECT *, len(fs) AS n,
        fs[1] AS f1, fs[2] AS f2, fs[3] AS f3, fs[4] AS f4, fs[5] AS f5,
        CASE WHEN regexp_full_match(coalesce(fs[2], ''), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
             THEN try_strptime(fs[2], '%Y-%m-%d') END AS d
      FROM f),
r AS (SELECT *, CASE
        WHEN trim(cl, ' ') = '' THEN 'empty'
        WHEN kind IN ('temperature-readings', 'precipitation-readings') AND n < 4 THEN 'short'
        WHEN kind = 'stations' AND n < 5 THEN 'short'
        WHEN NOT regexp_full_match(coalesce(f1, ''), '[0-9]+') THEN 'bad_id'
        WHEN kind IN ('temperature-readings', 'precipitation-readings') AND d IS NULL THEN 'bad_date'
        WHEN kind IN ('temperature-readings', 'precipitation-readings')
             AND NOT regexp_full_match(f3, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]') THEN 'bad_time'
        WHEN kind IN ('temperature-readings', 'precipitation-readings')
             AND NOT regexp_full_match(f4, '[+-]?[0-9]+(\\.[0-9]+)?') THEN 'bad_value'
        WHEN kind = 'stations' AND NOT (regexp_full_match(f4, '[+-]?[0-9]+(\\.[0-9]+)?')
                                        AND regexp_full_match(f5, '[+-]?[0-9]+(\\.[0-9]+)?')) THEN 'bad_value'
      END AS reason FROM v)
"""


def _reading_sql(kind: str, value: str) -> str:
    return _CLASSIFY_SQL + f"""
SELECT file_name, line_no, f1 AS station_id, CAST(d AS DATE) AS obs_date, f3 AS obs_time,
       CAST(f4 AS DOUBLE) AS {value}, nullif(f5, '') AS quality
FROM r WHERE kind = '{kind}' AND reason IS NULL
"""


LOAD_TEMPERATURE_LINES_SQL = _reading_sql("temperature-readings", "temperature")
LOAD_PRECIPITATION_LINES_SQL = _reading_sql("precipitation-readings", "precipitation")

LOAD_STATION_LINES_SQL = _CLASSIFY_SQL + """
SELECT file_name, line_no, f1 AS station_id, nullif(f2, '') AS station_name, CAST(f4 AS DOUBLE) AS latitude,
       CAST(f5 AS DOUBLE) AS longitude
FROM r WHERE kind = 'stations' AND reason IS NULL
"""

LOAD_REGION_STATION_LINES_SQL = _CLASSIFY_SQL + """
SELECT file_name, line_no, f1 AS station_id FROM r WHERE kind = 'region-stations' AND reason IS NULL
"""

QUARANTINE_BAD_LINES_SQL = _CLASSIFY_SQL + """
SELECT file_name, line_no, line, reason FROM r
WHERE reason IS NOT NULL AND kind IN ('temperature-readings', 'precipitation-readings', 'stations', 'region-stations')
"""

VALIDATE_DELIVERED_FILES_SQL = _CLASSIFY_SQL + """,
copies AS (SELECT file_name, line_no, count(*) - 1 AS extra FROM reading_lines GROUP BY 1, 2)
SELECT r.file_name, CAST(count(*) AS BIGINT) AS n_lines, CAST(count_if(reason IS NULL) AS BIGINT) AS n_valid,
       CAST(count_if(reason IS NOT NULL) AS BIGINT) AS n_rejected, CAST(sum(extra) AS BIGINT) AS n_repeated,
       min(CASE WHEN reason IS NOT NULL THEN r.line_no END) AS first_bad_line,
       count_if(reason IS NOT NULL) = 0 AS strict_ok
FROM r JOIN copies ON r.file_name = copies.file_name AND r.line_no = copies.line_no GROUP BY r.file_name
"""

STORE_READINGS_BY_MONTH_SQL = """
SELECT *, CAST(year(obs_date) AS INTEGER) AS year, CAST(month(obs_date) AS INTEGER) AS month FROM temperature_readings
"""
