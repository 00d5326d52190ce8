"""One run from delivered text files to reports: results, report files, quarantine and strict mode."""

import pytest

from meteoframe import deliveries, jobs
from meteoframe.plans import loading
from meteoframe.sources.lines import RejectedFileError
from meteoframe.sources.text import delivered_lines
from tests.helpers import assert_same_as_sql, assert_same_rows, rows_of
from tests.test_text_and_fixture import PRECIPITATION_LINES, REGION_LINES, TEMPERATURE_LINES, A, B


@pytest.mark.parametrize("folder", ["odd", "sf0001"])
def test_reports_match_sql(spark, request, folder):
    root = request.getfixturevalue(folder)
    assert_same_as_sql(jobs.reports_from_delivered_files(spark, root), root, deliveries.REPORTS_FROM_DELIVERED_FILES_SQL)


@pytest.fixture
def files(tmp_path):
    folder = tmp_path / "delivered"
    (folder / "temperature-readings").mkdir(parents=True)
    half = TEMPERATURE_LINES.splitlines(keepends=True)
    (folder / "temperature-readings" / "first.csv").write_text("".join(half[:5]))
    (folder / "temperature-readings" / "second.csv").write_text("".join(half[5:]))
    (folder / "precipitation-readings.csv").write_text(PRECIPITATION_LINES)
    (folder / "region-stations.csv").write_text(REGION_LINES)
    (folder / "notes.txt").write_text("not a delivered file")
    return folder


def test_text_files_become_reports(spark, files, tmp_path):
    out = tmp_path / "out"
    with open(files / "temperature-readings" / "second.csv", "a") as f:
        f.write("no reading at all\n")
    assert deliveries.main([str(files), str(out)]) == 0
    report = {p.name: "".join(f.read_text() for f in p.glob("part-*")) for p in (out / "reports").iterdir()}
    assert report["yearly_max_temperature_station"] == f"2012;{B};33.0\n2014;{A};10.0\n2013;{A};-4.0\n1950;{A};-8.0\n"
    assert report["monthly_warm_station_count"] == "2014;12;0\n2013;2;0\n2012;7;2\n1950;2;0\n"
    assert report["stations_with_readings_in_bands"] == f"{A};26.0;100.0\n{B};28.0;200.0\n"
    assert report["regional_monthly_precipitation"] == "1993;7;160.0\n2016;12;0.0\n"
    assert len(report) == 6
    bad = loading.quarantined_lines(spark, f"{out}/lines").collect()
    assert [tuple(r) for r in bad] == [("temperature-readings/second.csv", 8, "no reading at all", "short")]
    with pytest.raises(FileExistsError):
        deliveries.main([str(files), str(out)])


def test_strict_run_names_file_and_line_and_writes_nothing(files, tmp_path):
    with open(files / "temperature-readings" / "first.csv", "a") as f:
        f.write("a;b;c;d\n")
    with pytest.raises(RejectedFileError, match="temperature-readings/first.csv .line 6, 1 rejected"):
        deliveries.main([str(files), str(tmp_path / "out"), "--strict"])
    assert not (tmp_path / "out").exists()


def test_lines_keep_their_numbers_in_split_files(spark, tmp_path):
    for name, n in (("a.csv", 5000), ("b.csv", 7), ("c.csv", 3000)):
        (tmp_path / "stations").mkdir(exist_ok=True)
        (tmp_path / "stations" / name).write_text("".join(f"{name} {i}\n" for i in range(1, n + 1)))
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "9000")
    try:
        lines = delivered_lines(spark, str(tmp_path))
        assert lines.rdd.getNumPartitions() > 3
        assert lines.where("line <> concat(substring_index(file_name, '/', -1), ' ', line_no)").count() == 0
        assert lines.count() == 8007
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)


def test_repeated_and_reordered_deliveries_change_nothing(spark, files, tmp_path):
    lines = delivered_lines(spark, str(files))
    once = deliveries.reports_from_lines(lines, str(tmp_path / "once"))
    again = deliveries.reports_from_lines(lines.unionByName(lines).orderBy("line"), str(tmp_path / "again"))
    assert_same_rows(rows_of(once), rows_of(again))
