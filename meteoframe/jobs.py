"""Runnable jobs: each takes a session and the folder holding the tables.

Every job reads the Parquet tables it needs from ``root`` (see
``meteoframe.sources.tables``) and returns a lazy DataFrame; nothing is
collected.  ``REPORTS`` names the jobs that are also written as ordered
semicolon-separated text reports by ``python -m meteoframe``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meteoframe.deliveries import reports_from_lines
from meteoframe.plans import climate as C
from meteoframe.plans import forecast as K
from meteoframe.plans import forecast_model as M
from meteoframe.plans import forecast_scoring as KS
from meteoframe.plans import indices as IX
from meteoframe.plans import loading as LD
from meteoframe.plans import precipitation as P
from meteoframe.plans import quality as Q
from meteoframe.plans import series as SE
from meteoframe.plans import stations as S
from meteoframe.plans import temperature as T
from meteoframe.session import new_work_dir, written_table
from meteoframe.sources import lines as L
from meteoframe.sources import tables
from meteoframe.sources.reports import REPORT_ORDER as REPORTS
from meteoframe.streaming import jobs as ST
from meteoframe.streaming import replay as RP
from meteoframe.streaming.sources import stored_table_stream

# --- temperature reports -----------------------------------------------------


def yearly_max_temperature_station(spark: SparkSession, root: str) -> DataFrame:
    """Highest reading of each year 1950-2014 with the station that recorded it."""
    return T.yearly_max_with_station(tables.temperature_readings(spark, root))


def yearly_min_temperature_station(spark: SparkSession, root: str) -> DataFrame:
    """Lowest reading of each year 1950-2014 with the station that recorded it."""
    return T.yearly_min_with_station(tables.temperature_readings(spark, root))


def yearly_max_temperature(spark: SparkSession, root: str) -> DataFrame:
    """Highest reading of each year 1950-2014, warmest year first."""
    return T.yearly_max(tables.temperature_readings(spark, root))


def yearly_min_temperature(spark: SparkSession, root: str) -> DataFrame:
    """Lowest reading of each year 1950-2014, mildest minimum first."""
    return T.yearly_min(tables.temperature_readings(spark, root))


def monthly_warm_station_count(spark: SparkSession, root: str) -> DataFrame:
    """Stations per month (1950-2014) with a reading above 10 degrees; colder months give 0."""
    return T.monthly_stations_above(tables.temperature_readings(spark, root))


def monthly_warm_distinct_readings(spark: SparkSession, root: str) -> DataFrame:
    """Distinct (station, value) pairs per month at or above 10 degrees."""
    return T.monthly_distinct_readings(tables.temperature_readings(spark, root))


def monthly_warm_reading_count(spark: SparkSession, root: str) -> DataFrame:
    """Readings per month above 10 degrees, every row counted; colder months give 0."""
    return T.monthly_readings_above(tables.temperature_readings(spark, root))


def monthly_warm_reading_count_inclusive(spark: SparkSession, root: str) -> DataFrame:
    """Readings per month at or above 10 degrees; months without any are absent."""
    return T.monthly_readings_above(tables.temperature_readings(spark, root), inclusive=True, keep_zero=False)


def monthly_station_mean_temperature(spark: SparkSession, root: str) -> DataFrame:
    """Monthly mean per station of the daily midrange, 1950-2014."""
    return T.monthly_mean_temperature(tables.temperature_readings(spark, root))


def daily_temperature_extremes(spark: SparkSession, root: str) -> DataFrame:
    """Daily highest, lowest, midrange and reading count per station."""
    return T.daily_temperature_extremes(tables.temperature_readings(spark, root))


def daily_extremes_long(spark: SparkSession, root: str) -> DataFrame:
    """Daily maximum and minimum per station as two rows, from one aggregate."""
    return T.daily_extremes_long(tables.temperature_readings(spark, root))


def monthly_temperature_anomaly(spark: SparkSession, root: str) -> DataFrame:
    """Monthly station means against the station's 1961-1990 normal for the month."""
    return T.monthly_temperature_anomaly(tables.temperature_readings(spark, root))


def monthly_temperature_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Exact nearest-rank 10th, 50th and 90th percentiles of each month's readings."""
    return T.monthly_temperature_percentiles(tables.temperature_readings(spark, root))


def approx_monthly_temperature_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate monthly percentiles with a bounded rank error."""
    return T.approx_monthly_temperature_quantiles(tables.temperature_readings(spark, root))


def approx_monthly_distinct_stations(spark: SparkSession, root: str) -> DataFrame:
    """HyperLogLog estimate of reporting stations per month."""
    return T.approx_monthly_distinct_stations(tables.temperature_readings(spark, root))


def warmest_stations_per_year(spark: SparkSession, root: str) -> DataFrame:
    """Top five stations by highest reading in each year."""
    return T.warmest_stations_per_year(tables.temperature_readings(spark, root))


def summer_day_counts(spark: SparkSession, root: str) -> DataFrame:
    """Days per station-year whose maximum reached 25 degrees."""
    return T.summer_day_counts(tables.temperature_readings(spark, root))


def frost_day_counts(spark: SparkSession, root: str) -> DataFrame:
    """Days per station-year whose minimum fell below 0 degrees."""
    return T.frost_day_counts(tables.temperature_readings(spark, root))


def frost_free_season(spark: SparkSession, root: str) -> DataFrame:
    """Longest run of days per station-year whose minimum stayed at or above 0."""
    return T.frost_free_season(tables.temperature_readings(spark, root))


def station_data_completeness(spark: SparkSession, root: str) -> DataFrame:
    """Share of calendar days per station-year with any reading."""
    return T.station_data_completeness(tables.temperature_readings(spark, root))


def station_temperature_trend(spark: SparkSession, root: str) -> DataFrame:
    """Least-squares trend of yearly mean temperature per station, per decade."""
    return T.station_temperature_trend(tables.temperature_readings(spark, root))


def regional_monthly_temperature(spark: SparkSession, root: str) -> DataFrame:
    """Mean over the region's listed stations of their monthly mean temperature."""
    return T.regional_monthly_temperature(tables.temperature_readings(spark, root), tables.region_stations(spark, root))


def readings_with_calendar(spark: SparkSession, root: str) -> DataFrame:
    """Readings with year, month, day, year-month and hour columns added."""
    return T.readings_with_calendar(tables.temperature_readings(spark, root))


# --- precipitation reports -----------------------------------------------------

def regional_monthly_precipitation(spark: SparkSession, root: str) -> DataFrame:
    """Mean over listed stations of monthly totals, 1993-2016; repeated listings count once."""
    return P.regional_precipitation_ranked(tables.precipitation_readings(spark, root),
                                           tables.region_stations(spark, root))


def regional_monthly_precipitation_joined(spark: SparkSession, root: str) -> DataFrame:
    """The regional monthly mean where a station listed k times counts k times."""
    return P.regional_precipitation_by_month(tables.precipitation_readings(spark, root),
                                             tables.region_stations(spark, root))


def readings_in_region(spark: SparkSession, root: str) -> DataFrame:
    """Precipitation readings of listed stations, each reading once."""
    return P.readings_in_region(tables.precipitation_readings(spark, root), tables.region_stations(spark, root))


def daily_station_precipitation_totals(spark: SparkSession, root: str) -> DataFrame:
    """Precipitation total and reading count per station-day."""
    return P.daily_station_precipitation_totals(tables.precipitation_readings(spark, root))


def monthly_station_precipitation_totals(spark: SparkSession, root: str) -> DataFrame:
    """Precipitation total and reading count per station-month."""
    return P.monthly_station_precipitation_totals(tables.precipitation_readings(spark, root))


def station_monthly_precipitation_normals(spark: SparkSession, root: str) -> DataFrame:
    """Each station's mean precipitation per calendar month from 1961 to 1990, stored as a table."""
    return written_table(P.station_monthly_precipitation_normals(tables.precipitation_readings(spark, root)), "precipitation-normals")


def monthly_precipitation_anomaly(spark: SparkSession, root: str) -> DataFrame:
    """Monthly station totals against the station's 1961-1990 normal for the month."""
    return P.monthly_precipitation_anomaly(tables.precipitation_readings(spark, root))


def wet_day_counts(spark: SparkSession, root: str) -> DataFrame:
    """Days per station-month with at least 1 mm, out of observed days."""
    return P.wet_day_counts(tables.precipitation_readings(spark, root))


def yearly_precipitation_extremes(spark: SparkSession, root: str) -> DataFrame:
    """Each year's wettest station-day."""
    return P.yearly_precipitation_extremes(tables.precipitation_readings(spark, root))


def longest_dry_spell(spark: SparkSession, root: str) -> DataFrame:
    """Longest run of observed dry days per station within each year."""
    return P.longest_dry_spell(tables.precipitation_readings(spark, root))


# --- station analyses ----------------------------------------------------------

def stations_with_readings_in_bands(spark: SparkSession, root: str) -> DataFrame:
    """Stations with some reading in both the temperature and the rain band."""
    return S.stations_with_readings_in_bands(tables.temperature_readings(spark, root),
                                             tables.precipitation_readings(spark, root))


def stations_with_maxima_in_bands(spark: SparkSession, root: str) -> DataFrame:
    """Stations whose overall temperature and rain maxima both lie in the bands."""
    return S.stations_with_maxima_in_bands(tables.temperature_readings(spark, root),
                                           tables.precipitation_readings(spark, root))


def station_record_values(spark: SparkSession, root: str) -> DataFrame:
    """All-time highest and lowest temperature and highest rain reading per station."""
    return S.station_record_values(tables.temperature_readings(spark, root),
                                   tables.precipitation_readings(spark, root))


def station_yearly_summary(spark: SparkSession, root: str) -> DataFrame:
    """Yearly temperature statistics and precipitation total per station."""
    return S.station_yearly_summary(tables.temperature_readings(spark, root),
                                    tables.precipitation_readings(spark, root))


def station_target_distances(spark: SparkSession, root: str) -> DataFrame:
    """Distance and place-kernel weights between every station and forecast target."""
    return S.station_target_distances(tables.stations(spark, root), tables.forecast_targets(spark, root))


def nearest_stations(spark: SparkSession, root: str) -> DataFrame:
    """The three nearest other stations of each registered station."""
    return S.nearest_stations(tables.stations(spark, root))


def readings_with_coordinates(spark: SparkSession, root: str) -> DataFrame:
    """Readings of registered stations with the station's coordinates."""
    return S.readings_with_coordinates(tables.temperature_readings(spark, root), tables.stations(spark, root))


def orphan_readings(spark: SparkSession, root: str) -> DataFrame:
    """Station ids with readings but no registry row, per source table."""
    return S.orphan_readings(tables.temperature_readings(spark, root), tables.precipitation_readings(spark, root),
                             tables.stations(spark, root))


def station_activity_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Readings before and after each station's declared active period."""
    return S.station_activity_mismatch(tables.temperature_readings(spark, root), tables.stations(spark, root))


# --- data quality --------------------------------------------------------------

def outlier_readings(spark: SparkSession, root: str) -> DataFrame:
    """Readings more than four standard deviations from their station-month mean."""
    return Q.outlier_readings(tables.temperature_readings(spark, root))


def temperature_jumps(spark: SparkSession, root: str) -> DataFrame:
    """Jumps above 10 degrees between a station's moments at most an hour apart."""
    return Q.temperature_jumps(tables.temperature_readings(spark, root))


def heat_wave_spells(spark: SparkSession, root: str) -> DataFrame:
    """Runs of at least five consecutive days above 25 degrees per station."""
    return Q.heat_wave_spells(tables.temperature_readings(spark, root))


def deduplicate_readings(spark: SparkSession, root: str) -> DataFrame:
    """Temperature readings with exact repeated rows removed."""
    return Q.deduplicate_readings(tables.temperature_readings(spark, root))


def latest_corrected_readings(spark: SparkSession, root: str) -> DataFrame:
    """Readings merged into a curated table that holds the most recently received version of each."""
    table = f"{new_work_dir(spark, 'corrected-readings')}/table"
    ST.merge_readings(tables.temperature_readings(spark, root), table, "first")
    return ST.current_readings(spark, table)


def sample_readings(spark: SparkSession, root: str) -> DataFrame:
    """A repeatable tenth of the readings, chosen by a hash of their identity."""
    return Q.sample_readings(tables.temperature_readings(spark, root))


def approx_heavy_stations(spark: SparkSession, root: str) -> DataFrame:
    """Stations holding at least 5% of all readings, with their share."""
    return Q.approx_heavy_stations(tables.temperature_readings(spark, root))


# --- curated climate ---------------------------------------------------------------

def curated_daily_climate(spark: SparkSession, root: str) -> DataFrame:
    """Daily temperature and precipitation of registered stations, without repeats, superseded and implausible readings."""
    return C.curate_daily_climate(tables.temperature_readings(spark, root), tables.precipitation_readings(spark, root),
                                  tables.stations(spark, root), new_work_dir(spark, "daily-climate"))


def snow_and_rain_totals(spark: SparkSession, root: str) -> DataFrame:
    """Monthly precipitation of each station, split into snow and rain by the temperature shortly before."""
    return C.snow_and_rain_totals(tables.temperature_readings(spark, root), tables.precipitation_readings(spark, root),
                                  tables.stations(spark, root))


def warm_days_and_cold_nights(spark: SparkSession, root: str) -> DataFrame:
    """Days per station and year that are unusually warm or cold for the place and season."""
    return C.warm_days_and_cold_nights(tables.temperature_readings(spark, root), tables.stations(spark, root))


def filled_daily_temperature(spark: SparkSession, root: str) -> DataFrame:
    """An unbroken daily series for every station, with missing days estimated from the others."""
    return SE.filled_daily_temperature(tables.temperature_readings(spark, root), tables.stations(spark, root))


def station_temperature_breaks(spark: SparkSession, root: str) -> DataFrame:
    """The year in which each station's temperatures most likely shifted against its surroundings."""
    return SE.station_temperature_breaks(tables.temperature_readings(spark, root), tables.stations(spark, root))


def rainfall_return_levels(spark: SparkSession, root: str) -> DataFrame:
    """Daily rainfall that each station exceeds once in 2, 10, 50 and 100 years on average."""
    return IX.rainfall_return_levels(tables.precipitation_readings(spark, root), tables.stations(spark, root))


def drought_index(spark: SparkSession, root: str) -> DataFrame:
    """How unusually dry or wet the last three months were at each station."""
    return IX.drought_index(tables.precipitation_readings(spark, root), tables.stations(spark, root))


def rain_storms(spark: SparkSession, root: str) -> DataFrame:
    """Heavy rain at neighbouring stations and days, grouped into storms."""
    return IX.rain_storms(tables.precipitation_readings(spark, root), tables.stations(spark, root))


def gridded_monthly_temperature(spark: SparkSession, root: str) -> DataFrame:
    """Each month's departure from normal on a half-degree grid."""
    return IX.gridded_monthly_temperature(tables.temperature_readings(spark, root), tables.stations(spark, root))


def monthly_mean_revisions(spark: SparkSession, root: str) -> DataFrame:
    """Every edition of each station's monthly mean, as late and corrected readings arrived."""
    return IX.monthly_mean_revisions(tables.temperature_readings(spark, root))


# --- forecasts -------------------------------------------------------------------

# ``history`` names a table that forecast_history_table wrote; without it the forecast reads the readings and stations.

def _history(spark: SparkSession, root: str, history: str | None) -> DataFrame:
    if history:
        return K.read_history(spark, history)
    return K.usable_readings(tables.temperature_readings(spark, root), tables.stations(spark, root))


def forecast_history_table(spark: SparkSession, root: str) -> DataFrame:
    """Readings per station, day and hour with the station's place, stored for repeated forecasts."""
    return K.store_history(tables.temperature_readings(spark, root), tables.stations(spark, root), new_work_dir(spark, "forecast-history"))


def kernel_forecast_sum(spark: SparkSession, root: str, history: str | None = None) -> DataFrame:
    """Forecast for every target and hour 24, 22, ..., 4 with summed kernels."""
    return K.kernel_forecast_sum(_history(spark, root, history), tables.forecast_targets(spark, root))


def kernel_forecast_product(spark: SparkSession, root: str, history: str | None = None) -> DataFrame:
    """Forecast for every target and hour 24, 22, ..., 4 with multiplied kernels."""
    return K.kernel_forecast_product(_history(spark, root, history), tables.forecast_targets(spark, root))


def kernel_forecast_narrow_place(spark: SparkSession, root: str, history: str | None = None) -> DataFrame:
    """Both forecasts with a 100 km place bandwidth, so nearby stations dominate."""
    return K.forecast_targets_both(_history(spark, root, history), tables.forecast_targets(spark, root), h_distance_km=100.0)


def kernel_forecast_year_cutoff(spark: SparkSession, root: str, history: str | None = None) -> DataFrame:
    """Both forecasts with history kept up to the end of the target's year."""
    return K.forecast_targets_both(_history(spark, root, history), tables.forecast_targets(spark, root), cutoff="year")


def kernel_forecast_sampled(spark: SparkSession, root: str) -> DataFrame:
    """Both forecasts from a repeatable hash-keyed tenth of the readings."""
    return K.kernel_forecast_sampled(tables.temperature_readings(spark, root), tables.stations(spark, root),
                                     tables.forecast_targets(spark, root))


def kernel_forecast_unseeded_sample(spark: SparkSession, root: str) -> DataFrame:
    """Both forecasts from a fresh random tenth of the readings, different each run."""
    return K.kernel_forecast_unseeded_sample(tables.temperature_readings(spark, root), tables.stations(spark, root),
                                             tables.forecast_targets(spark, root))


def forecast_at_stations(spark: SparkSession, root: str, history: str | None = None) -> DataFrame:
    """Both forecasts at every registered station for 2013-02-04."""
    return K.forecast_map(_history(spark, root, history), tables.stations(spark, root), K.DEFAULT_DATE)


def forecast_daily_series(spark: SparkSession, root: str, history: str | None = None) -> DataFrame:
    """Noon forecasts for every target place and every day of 2013."""
    return K.forecast_daily_series(_history(spark, root, history), tables.forecast_targets(spark, root))


def forecast_holdout_error(spark: SparkSession, root: str) -> DataFrame:
    """Error of both kernels predicting every 2014 reading from earlier history."""
    return KS.forecast_holdout_error(tables.temperature_readings(spark, root), tables.stations(spark, root))


def bandwidth_selection(spark: SparkSession, root: str) -> DataFrame:
    """Held-out error on a bandwidth grid, marking the best point per kernel."""
    return KS.bandwidth_selection(tables.temperature_readings(spark, root), tables.stations(spark, root))


def trained_temperature_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Every 2014 reading with the forecast of a model trained once on earlier readings and saved."""
    return M.trained_temperature_forecast(tables.temperature_readings(spark, root), tables.stations(spark, root),
                                          new_work_dir(spark, "temperature-model"))


def forecast_model_errors(spark: SparkSession, root: str) -> DataFrame:
    """Mean absolute error of the trained model on 2014 beside those of both kernel forecasts."""
    return M.model_errors(tables.temperature_readings(spark, root), tables.stations(spark, root), new_work_dir(spark, "temperature-model"))


# --- loading raw delivered lines --------------------------------------------------

def _load(spark: SparkSession, root: str, kind: str) -> DataFrame:
    """Write one kind's rows and rejected lines to a new folder and return the rows."""
    path = new_work_dir(spark, f"loaded-{kind}")
    LD.load_lines(tables.reading_lines(spark, root).where(L.kind_of() == kind), path)
    return LD.loaded_rows(spark, path, kind)


def load_temperature_lines(spark: SparkSession, root: str) -> DataFrame:
    """Typed temperature readings from delivered raw lines that parse."""
    return _load(spark, root, "temperature-readings")


def load_precipitation_lines(spark: SparkSession, root: str) -> DataFrame:
    """Typed precipitation readings from delivered raw lines that parse."""
    return _load(spark, root, "precipitation-readings")


def load_station_lines(spark: SparkSession, root: str) -> DataFrame:
    """Station ids, names and coordinates from delivered registry lines."""
    return _load(spark, root, "stations")


def load_region_station_lines(spark: SparkSession, root: str) -> DataFrame:
    """Region station ids from delivered list lines, repeats kept."""
    return _load(spark, root, "region-stations")


def quarantine_bad_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every delivered line that fails its file's rules, with the first reason."""
    path = new_work_dir(spark, "loaded-lines")
    LD.load_lines(tables.reading_lines(spark, root), path)
    return LD.quarantined_lines(spark, path)


def validate_delivered_files(spark: SparkSession, root: str) -> DataFrame:
    """Per delivered file: valid, rejected and repeated lines and the first bad line."""
    return L.validate_files(tables.reading_lines(spark, root))


def reports_from_delivered_files(spark: SparkSession, root: str) -> DataFrame:
    """All climate reports from delivered raw lines in one run, as one table and as text files."""
    return reports_from_lines(tables.reading_lines(spark, root), new_work_dir(spark, "delivered-reports"))


def incremental_temperature_load(spark: SparkSession, root: str) -> DataFrame:
    """Load all delivered temperature lines into a fresh table, then replay them: nothing is added twice."""
    work = new_work_dir(spark, "incremental-temperature-load")
    lines = tables.reading_lines(spark, root)
    for _ in range(2):
        LD.incremental_temperature_load(lines, f"{work}/readings", f"{work}/quarantine")
    return LD.loaded_temperature_table(spark, f"{work}/readings")


def store_readings_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Write the readings partitioned by month into a fresh folder and read the table back."""
    work = new_work_dir(spark, "readings-by-month")
    return LD.store_readings_by_month(tables.temperature_readings(spark, root), f"{work}/table")


# --- streams ------------------------------------------------------------------------
# Each stream job reads the table's delivered file(s) in ``root`` as a file
# stream, keeps its checkpoint and output in a fresh folder under the shared
# checkpoint folder, processes everything available, and returns the result.

def stream_yearly_extremes(spark: SparkSession, root: str) -> DataFrame:
    """Running yearly extremes with stations, from a stream of readings."""
    w = new_work_dir(spark, "stream-yearly-extremes")
    return ST.yearly_extremes(stored_table_stream(spark, root, "temperature_readings"), f"{w}/out", f"{w}/checkpoint")


def stream_monthly_warm_station_count(spark: SparkSession, root: str) -> DataFrame:
    """Running monthly count of stations above 10 degrees, from a stream."""
    w = new_work_dir(spark, "stream-warm-stations")
    return ST.monthly_warm_station_count(stored_table_stream(spark, root, "temperature_readings"), f"{w}/out",
                                         f"{w}/checkpoint")


def stream_regional_precipitation(spark: SparkSession, root: str) -> DataFrame:
    """Running regional monthly precipitation mean, stream joined to the static region list."""
    w = new_work_dir(spark, "stream-regional-precipitation")
    return ST.regional_precipitation(stored_table_stream(spark, root, "precipitation_readings"),
                                     tables.region_stations(spark, root), f"{w}/out", f"{w}/checkpoint")


def stream_late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Readings arriving more than a week late, per station and month, from a stream."""
    w = new_work_dir(spark, "stream-late-arrivals")
    return ST.late_arrivals(stored_table_stream(spark, root, "temperature_readings"), f"{w}/out", f"{w}/checkpoint")


def stream_deduplicate_readings(spark: SparkSession, root: str) -> DataFrame:
    """Curated table fed by a stream, each distinct row stored once."""
    w = new_work_dir(spark, "stream-deduplicate")
    return ST.deduplicate(stored_table_stream(spark, root, "temperature_readings"), f"{w}/curated", f"{w}/checkpoint")


def stream_latest_readings(spark: SparkSession, root: str) -> DataFrame:
    """Curated table of the latest version of each reading, merged batch by batch."""
    w = new_work_dir(spark, "stream-latest")
    return ST.latest_readings(stored_table_stream(spark, root, "temperature_readings"), f"{w}/curated", f"{w}/checkpoint")


def stream_load_temperature_lines(spark: SparkSession, root: str) -> DataFrame:
    """Continuous loading of delivered temperature lines with quarantine."""
    w = new_work_dir(spark, "stream-load-lines")
    return ST.load_temperature_lines(stored_table_stream(spark, root, "reading_lines"), f"{w}/readings", f"{w}/quarantine",
                                     f"{w}/checkpoint")


def stream_daily_extremes_with_watermark(spark: SparkSession, root: str) -> DataFrame:
    """Daily extremes from a stream in order of arrival, without readings that come after their day has closed."""
    w = new_work_dir(spark, "stream-daily-extremes")
    return ST.daily_extremes_with_watermark(stored_table_stream(spark, root, "temperature_readings"), f"{w}/out", f"{w}/late",
                                            f"{w}/checkpoint")


def stream_station_day_counts_with_watermark(spark: SparkSession, root: str) -> DataFrame:
    """How complete each station-day is, emitted once when the day has closed."""
    w = new_work_dir(spark, "stream-station-days")
    return ST.station_day_counts_with_watermark(stored_table_stream(spark, root, "temperature_readings"), f"{w}/out", f"{w}/late",
                                                f"{w}/checkpoint")
