"""Relations the analyses promise between each other and under re-arranged input."""

from pyspark.sql import functions as F

from meteoframe import jobs
from meteoframe.plans import forecast as K
from meteoframe.plans import quality as Q
from meteoframe.plans import temperature as T
from meteoframe.sources import tables
from tests.helpers import assert_same_rows, rows_of


def test_maxima_in_bands_is_a_subset_of_readings_in_bands(spark, odd):
    every = set(rows_of(jobs.stations_with_readings_in_bands(spark, odd)))
    assert set(rows_of(jobs.stations_with_maxima_in_bands(spark, odd))) <= every


def test_warm_counts_are_ordered(spark, odd):
    stations = {(r[0], r[1]): r[2] for r in rows_of(jobs.monthly_warm_station_count(spark, odd))}
    readings = {(r[0], r[1]): r[2] for r in rows_of(jobs.monthly_warm_reading_count(spark, odd))}
    inclusive = {(r[0], r[1]): r[2] for r in rows_of(jobs.monthly_warm_reading_count_inclusive(spark, odd))}
    distinct = {(r[0], r[1]): r[2] for r in rows_of(jobs.monthly_warm_distinct_readings(spark, odd))}
    assert set(stations) == set(readings)
    for k, n in stations.items():
        assert readings[k] >= n
        if readings[k]:
            assert inclusive[k] >= readings[k]
    for k, n in distinct.items():
        assert inclusive[k] >= n


def test_adding_a_warm_copy_raises_the_reading_count_by_one(spark, odd):
    t = tables.temperature_readings(spark, odd)
    warm = t.where("temperature > 10 AND obs_date BETWEEN DATE'1950-01-01' AND DATE'2014-12-31'").limit(1)
    (y, m), = [(r.obs_date.year, r.obs_date.month) for r in warm.collect()]
    before = {(r[0], r[1]): r[2] for r in rows_of(T.monthly_readings_above(t))}
    after = {(r[0], r[1]): r[2] for r in rows_of(T.monthly_readings_above(t.unionByName(warm)))}
    assert after[(y, m)] == before[(y, m)] + 1


def test_results_do_not_depend_on_partitioning(spark, odd):
    t = tables.temperature_readings(spark, odd)
    shuffled = t.repartition(7, F.rand(seed=3))
    assert_same_rows(rows_of(T.monthly_mean_temperature(t)), rows_of(T.monthly_mean_temperature(shuffled)))
    assert_same_rows(rows_of(Q.latest_corrected_readings(t)), rows_of(Q.latest_corrected_readings(shuffled)))
    assert_same_rows(rows_of(Q.heat_wave_spells(t)), rows_of(Q.heat_wave_spells(shuffled)))


def test_cleaning_twice_changes_nothing(spark, odd):
    t = tables.temperature_readings(spark, odd)
    once = Q.deduplicate_readings(t)
    assert_same_rows(rows_of(Q.deduplicate_readings(once)), rows_of(once))
    latest = Q.latest_corrected_readings(t)
    assert_same_rows(rows_of(Q.latest_corrected_readings(latest.unionByName(latest))), rows_of(latest))


def test_midrange_is_the_mean_of_the_long_form(spark, odd):
    long = jobs.daily_extremes_long(spark, odd).groupBy("station_id", "obs_date").agg(
        F.avg("temperature").alias("mid"), F.count(F.lit(1)).alias("n"))
    wide = jobs.daily_temperature_extremes(spark, odd).select("station_id", "obs_date", "midrange")
    j = long.join(wide, ["station_id", "obs_date"], "full")
    assert j.where("n <> 2 OR mid IS NULL OR midrange IS NULL OR abs(mid - midrange) > 1e-9").count() == 0


def test_forecast_lies_within_the_history(spark, sf0001):
    t, s, g = (tables.temperature_readings(spark, sf0001), tables.stations(spark, sf0001),
               tables.forecast_targets(spark, sf0001))
    out = K.forecast_targets_both(K.usable_readings(t, s), g).join(g.select("target_id", "target_date"), "target_id")
    hist = (t.where("temperature IS NOT NULL AND obs_time IS NOT NULL").join(s.select("station_id"), "station_id")
            .select("obs_date", "temperature"))
    bounds = (out.join(hist, hist.obs_date < out.target_date)
              .groupBy("target_id", "hour", "prediction_sum", "prediction_product")
              .agg(F.min("temperature").alias("lo"), F.max("temperature").alias("hi")))
    bad = bounds.where("prediction_sum < lo - 1e-9 OR prediction_sum > hi + 1e-9 "
                       "OR prediction_product < lo - 1e-9 OR prediction_product > hi + 1e-9")
    assert bad.count() == 0
    empty = out.join(bounds.select("target_id").distinct(), "target_id", "left_anti")
    assert empty.where("prediction_sum IS NOT NULL").count() == 0


def test_neighbours_exclude_self_and_are_sorted(spark, odd):
    rows = rows_of(jobs.nearest_stations(spark, odd))
    by_station = {}
    for sid, rank, nid, dist in rows:
        assert sid != nid
        by_station.setdefault(sid, []).append((rank, dist))
    for ranks in by_station.values():
        ranks.sort()
        assert [r for r, _ in ranks] == list(range(1, len(ranks) + 1))
        assert all(a[1] <= b[1] for a, b in zip(ranks, ranks[1:]))
