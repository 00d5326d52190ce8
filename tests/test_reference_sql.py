"""Each job equals its reference SQL run by DuckDB over the same tables."""

import pytest

from meteoframe import jobs
from meteoframe.plans import precipitation as P
from meteoframe.plans import quality as Q
from meteoframe.plans import stations as S
from meteoframe.plans import temperature as T
from tests.helpers import assert_same_as_sql

CASES = {
    "yearly_max_temperature_station": T.YEARLY_MAX_TEMPERATURE_STATION_SQL,
    "yearly_min_temperature_station": T.YEARLY_MIN_TEMPERATURE_STATION_SQL,
    "yearly_max_temperature": T.YEARLY_MAX_TEMPERATURE_SQL,
    "yearly_min_temperature": T.YEARLY_MIN_TEMPERATURE_SQL,
    "monthly_warm_station_count": T.MONTHLY_WARM_STATION_COUNT_SQL,
    "monthly_warm_distinct_readings": T.MONTHLY_WARM_DISTINCT_READINGS_SQL,
    "monthly_warm_reading_count": T.MONTHLY_WARM_READING_COUNT_SQL,
    "monthly_warm_reading_count_inclusive": T.MONTHLY_WARM_READING_COUNT_INCLUSIVE_SQL,
    "monthly_station_mean_temperature": T.MONTHLY_STATION_MEAN_TEMPERATURE_SQL,
    "daily_temperature_extremes": T.DAILY_TEMPERATURE_EXTREMES_SQL,
    "daily_extremes_long": T.DAILY_EXTREMES_LONG_SQL,
    "monthly_temperature_anomaly": T.MONTHLY_TEMPERATURE_ANOMALY_SQL,
    "monthly_temperature_percentiles": T.MONTHLY_TEMPERATURE_PERCENTILES_SQL,
    "warmest_stations_per_year": T.WARMEST_STATIONS_PER_YEAR_SQL,
    "summer_day_counts": T.SUMMER_DAY_COUNTS_SQL,
    "frost_day_counts": T.FROST_DAY_COUNTS_SQL,
    "frost_free_season": T.FROST_FREE_SEASON_SQL,
    "station_data_completeness": T.STATION_DATA_COMPLETENESS_SQL,
    "station_temperature_trend": T.STATION_TEMPERATURE_TREND_SQL,
    "regional_monthly_temperature": T.REGIONAL_MONTHLY_TEMPERATURE_SQL,
    "readings_with_calendar": T.READINGS_WITH_CALENDAR_SQL,
    "regional_monthly_precipitation": P.REGIONAL_MONTHLY_PRECIPITATION_SQL,
    "regional_monthly_precipitation_joined": P.REGIONAL_MONTHLY_PRECIPITATION_JOINED_SQL,
    "readings_in_region": P.READINGS_IN_REGION_SQL,
    "daily_station_precipitation_totals": P.DAILY_STATION_PRECIPITATION_TOTALS_SQL,
    "monthly_station_precipitation_totals": P.MONTHLY_STATION_PRECIPITATION_TOTALS_SQL,
    "monthly_precipitation_anomaly": P.MONTHLY_PRECIPITATION_ANOMALY_SQL,
    "wet_day_counts": P.WET_DAY_COUNTS_SQL,
    "yearly_precipitation_extremes": P.YEARLY_PRECIPITATION_EXTREMES_SQL,
    "longest_dry_spell": P.LONGEST_DRY_SPELL_SQL,
    "stations_with_readings_in_bands": S.STATIONS_WITH_READINGS_IN_BANDS_SQL,
    "stations_with_maxima_in_bands": S.STATIONS_WITH_MAXIMA_IN_BANDS_SQL,
    "station_record_values": S.STATION_RECORD_VALUES_SQL,
    "station_yearly_summary": S.STATION_YEARLY_SUMMARY_SQL,
    "station_target_distances": S.STATION_TARGET_DISTANCES_SQL,
    "nearest_stations": S.NEAREST_STATIONS_SQL,
    "readings_with_coordinates": S.READINGS_WITH_COORDINATES_SQL,
    "orphan_readings": S.ORPHAN_READINGS_SQL,
    "station_activity_mismatch": S.STATION_ACTIVITY_MISMATCH_SQL,
    "outlier_readings": Q.OUTLIER_READINGS_SQL,
    "temperature_jumps": Q.TEMPERATURE_JUMPS_SQL,
    "heat_wave_spells": Q.HEAT_WAVE_SPELLS_SQL,
    "deduplicate_readings": Q.DEDUPLICATE_READINGS_SQL,
    "latest_corrected_readings": Q.LATEST_CORRECTED_READINGS_SQL,
    "sample_readings": Q.SAMPLE_READINGS_SQL,
    "approx_heavy_stations": Q.APPROX_HEAVY_STATIONS_SQL,
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql_on_odd_rows(spark, odd, name):
    assert_same_as_sql(getattr(jobs, name)(spark, odd), odd, CASES[name])


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql_at_small_scale(spark, sf0001, name):
    assert_same_as_sql(getattr(jobs, name)(spark, sf0001), sf0001, CASES[name])
