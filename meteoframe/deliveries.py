"""Turn delivered text files into all climate reports: ``python -m meteoframe.deliveries FILES OUTPUT [--strict]``.

FILES is a folder with the delivered files, each named after its kind or lying in a folder of that name
(temperature-readings, precipitation-readings, region-stations).  OUTPUT gets three folders:

* ``lines``: the parsed lines, with one part for each kind and one, ``part=rejected``, for rejected lines and their reasons;
* ``reports``: each report as one semicolon-separated text file in its own order;
* ``summary``: the same reports as one table.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteoframe.plans import loading, precipitation, stations, temperature
from meteoframe.session import build_session
from meteoframe.sources.reports import REPORT_ORDER, write_report
from meteoframe.sources.store import path_exists
from meteoframe.sources.text import delivered_lines

SUMMARY = "year int, month int, station_id string, value double, second_value double, report string"
KEYS = ("year", "month", "station_id")


def climate_reports(t: DataFrame, p: DataFrame, region: DataFrame) -> dict[str, DataFrame]:
    """The reports by name; after year, month and station_id come their measures."""
    return {
        "yearly_max_temperature_station": temperature.yearly_max_with_station(t),
        "yearly_min_temperature_station": temperature.yearly_min_with_station(t),
        "monthly_warm_station_count": temperature.monthly_stations_above(t),
        "monthly_station_mean_temperature": temperature.monthly_mean_temperature(t),
        "stations_with_readings_in_bands": stations.stations_with_readings_in_bands(t, p),
        "regional_monthly_precipitation": precipitation.regional_precipitation_ranked(p, region),
    }


def _summary(name: str, report: DataFrame) -> DataFrame:
    keys = [(F.col(k) if k in report.columns else F.lit(None)).cast("string" if k == "station_id" else "int").alias(k) for k in KEYS]
    measures = [F.col(c) for c in report.columns if c not in KEYS] + [F.lit(None)]
    return report.select(*keys, measures[0].cast("double").alias("value"), measures[1].cast("double").alias("second_value"),
                         F.lit(name).alias("report"))


def reports_from_lines(lines: DataFrame, output: str, strict: bool = False) -> DataFrame:
    """Write the reports of delivered ``lines`` (file_name, line_no, line) to the new folder ``output``; returns their summary.

    Lines are parsed once and every report is computed once.  With ``strict`` a rejected line fails the run before anything is written.
    """
    spark = lines.sparkSession
    if path_exists(spark, output):
        raise FileExistsError(output)
    loading.load_lines(lines, f"{output}/lines", strict)
    t, p, region = (loading.loaded_rows(spark, f"{output}/lines", kind)
                    for kind in ("temperature-readings", "precipitation-readings", "region-stations"))
    reports = climate_reports(t, p, region)
    every = None
    for name, report in reports.items():
        rows = _summary(name, report)
        every = rows if every is None else every.unionByName(rows)
    every.write.partitionBy("report").parquet(f"{output}/summary")
    summary = spark.read.schema(SUMMARY).parquet(f"{output}/summary")
    for name, report in reports.items():
        measures = iter(("value", "second_value"))
        columns = [F.col(c if c in KEYS else next(measures)).cast(dtype).alias(c) for c, dtype in report.dtypes]
        write_report(summary.where(F.col("report") == name).select(*columns), f"{output}/reports/{name}", REPORT_ORDER[name])
    return summary.select("report", *KEYS, "value", "second_value")


def _report_sql(name: str, sql: str, keys: str, measures: str) -> str:
    return f"SELECT '{name}' AS report, {keys}, {measures} FROM ({sql})"


REPORTS_FROM_DELIVERED_FILES_SQL = f"""
WITH temperature_readings AS ({loading.LOAD_TEMPERATURE_LINES_SQL}), precipitation_readings AS ({loading.LOAD_PRECIPITATION_LINES_SQL}),
region_stations AS ({loading.LOAD_REGION_STATION_LINES_SQL})
""" + " UNION ALL ".join([
    _report_sql("yearly_max_temperature_station", temperature.YEARLY_MAX_TEMPERATURE_STATION_SQL,
                "year, CAST(NULL AS INTEGER) AS month, station_id", "max_temperature AS value, CAST(NULL AS DOUBLE) AS second_value"),
    _report_sql("yearly_min_temperature_station", temperature.YEARLY_MIN_TEMPERATURE_STATION_SQL, "year, NULL, station_id", "min_temperature, NULL"),
    _report_sql("monthly_warm_station_count", temperature.MONTHLY_WARM_STATION_COUNT_SQL, "year, month, NULL", "n_stations, NULL"),
    _report_sql("monthly_station_mean_temperature", temperature.MONTHLY_STATION_MEAN_TEMPERATURE_SQL, "year, month, station_id",
                "avg_temperature, NULL"),
    _report_sql("stations_with_readings_in_bands", stations.STATIONS_WITH_READINGS_IN_BANDS_SQL, "NULL, NULL, station_id",
                "max_temperature, max_precipitation"),
    _report_sql("regional_monthly_precipitation", precipitation.REGIONAL_MONTHLY_PRECIPITATION_SQL, "year, month, NULL",
                "avg_precipitation, NULL"),
])


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="python -m meteoframe.deliveries", description=__doc__.splitlines()[0])
    parser.add_argument("files", help="folder with the delivered text files")
    parser.add_argument("output", help="new folder for the results")
    parser.add_argument("--strict", action="store_true", help="fail on a rejected line, naming its file and number")
    parser.add_argument("--master", default=None, help="Spark master; omit when submitted to a cluster")
    args = parser.parse_args(argv)
    reports_from_lines(delivered_lines(build_session(args.master), args.files), args.output, args.strict)
    return 0


if __name__ == "__main__":
    sys.exit(main())
