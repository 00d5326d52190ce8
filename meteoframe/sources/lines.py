"""Parse raw delivered semicolon lines into typed rows, with a reason for every rejection.

Rules, applied per distinct (file_name, line_no) - a line delivered twice is
one line:

* drop one leading byte-order mark and one trailing carriage return, split
  on ';' and trim spaces from every field;
* reading files (temperature, precipitation) need at least 4 fields: a
  digit-only station id, a real calendar date ``YYYY-MM-DD``, a time
  ``HH:MM:SS`` (hour 00-23) and a plain decimal value; field 5 is the
  quality flag, later fields are ignored;
* station files need at least 5 fields: a digit-only id and decimal
  latitude and longitude in fields 4 and 5;
* region files need only a digit-only id in field 1.

The first failing check gives the reason: empty, short, bad_id, bad_date,
bad_time, bad_value.  Everything is a Spark expression; no Python runs per line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

READING_KINDS = ("temperature-readings", "precipitation-readings")
KINDS = READING_KINDS + ("stations", "region-stations")
ID_RE = r"^[0-9]+\z"
DATE_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
TIME_RE = r"^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"
DECIMAL_RE = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
LINE_KEY = ("file_name", "line_no")


def kind_of(file_col: str = "file_name") -> Column:
    return F.substring_index(F.col(file_col), "/", 1)


def _field(i: int) -> Column:
    return F.try_element_at(F.col("_f"), F.lit(i))


def _real_date(text: Column) -> Column:
    """The date of a ``YYYY-MM-DD`` text, or NULL when it is not a real calendar date."""
    y = F.substring(text, 1, 4).cast("int")
    m = F.substring(text, 6, 2).cast("int")
    d = F.substring(text, 9, 2).cast("int")
    ok_month = text.rlike(DATE_RE) & (y >= 1) & m.between(1, 12) & (d >= 1)
    first = F.when(ok_month, F.make_date(y, m, F.lit(1)))
    return F.when(ok_month & (d <= F.dayofmonth(F.last_day(first))), F.make_date(y, m, d))


def with_fields(lines: DataFrame) -> DataFrame:
    cleaned = F.regexp_replace(F.regexp_replace(F.col("line"), r"^\x{FEFF}", ""), r"\r\z", "")
    return (lines.withColumn("_clean", cleaned)
            .withColumn("_f", F.transform(F.split(F.col("_clean"), ";", -1), lambda x: F.trim(x))))


def rejection_reason(kind: Column) -> Column:
    """First failing check for a line of the given kind, NULL when the line is valid."""
    n = F.size(F.col("_f"))
    f1, f2, f3, f4, f5 = (_field(i) for i in range(1, 6))
    is_reading = kind.isin(*READING_KINDS)
    is_station = kind == "stations"
    empty = F.trim(F.col("_clean")) == ""
    short = (is_reading & (n < 4)) | (is_station & (n < 5))
    bad_id = ~f1.rlike(ID_RE)
    bad_date = is_reading & _real_date(f2).isNull()
    bad_time = is_reading & ~f3.rlike(TIME_RE)
    bad_value = ((is_reading & ~f4.rlike(DECIMAL_RE))
                 | (is_station & ~(f4.rlike(DECIMAL_RE) & f5.rlike(DECIMAL_RE))))
    return (F.when(empty, "empty").when(short, "short").when(bad_id, "bad_id").when(bad_date, "bad_date")
            .when(bad_time, "bad_time").when(bad_value, "bad_value"))


def _null_if_empty(c: Column) -> Column:
    return F.when(c != "", c)


def parse(lines: DataFrame) -> DataFrame:
    """Every line with its kind, typed fields and the reason for its rejection (NULL = valid).

    Repeated deliveries stay, so that whole texts needn't be shuffled to find them; only rejected lines keep their text.
    """
    kind = F.col("kind")
    reading, station = kind.isin(*READING_KINDS), kind == "stations"
    number = lambda i: _field(i).try_cast("double")
    return (with_fields(lines).withColumn("kind", kind_of()).withColumn("reason", rejection_reason(kind))
            .select("kind", *LINE_KEY, "reason", F.when(F.col("reason").isNotNull(), F.col("line")).alias("line"),
                    _field(1).alias("station_id"), F.when(reading, _real_date(_field(2))).alias("obs_date"),
                    F.when(reading, _field(3)).alias("obs_time"), F.when(reading, number(4)).alias("value"),
                    F.when(reading, _null_if_empty(_field(5))).alias("quality"),
                    F.when(station, _null_if_empty(_field(2))).alias("station_name"),
                    F.when(station, number(4)).alias("latitude"), F.when(station, number(5)).alias("longitude")))


def rows_of_kind(parsed: DataFrame, kind: str) -> DataFrame:
    """The valid lines of one kind of file with that kind's columns."""
    value = {"temperature-readings": "temperature", "precipitation-readings": "precipitation"}.get(kind)
    columns = {"stations": ["station_name", "latitude", "longitude"], "region-stations": []}.get(
        kind, ["obs_date", "obs_time", F.col("value").alias(value or "value"), "quality"])
    return parsed.where((F.col("kind") == kind) & F.col("reason").isNull()).select(*LINE_KEY, "station_id", *columns)


def rejected(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNotNull()).select(*LINE_KEY, "line", "reason")


def parse_kind(lines: DataFrame, kind: str) -> DataFrame:
    """Valid lines of one kind as typed rows, one for each (file_name, line_no)."""
    return rows_of_kind(parse(lines.where(F.col("file_name").startswith(kind + "/"))), kind).dropDuplicates(list(LINE_KEY))


def parse_temperature_lines(lines: DataFrame) -> DataFrame:
    return parse_kind(lines, "temperature-readings")


def parse_precipitation_lines(lines: DataFrame) -> DataFrame:
    return parse_kind(lines, "precipitation-readings")


def parse_station_lines(lines: DataFrame) -> DataFrame:
    return parse_kind(lines, "stations")


def parse_region_station_lines(lines: DataFrame) -> DataFrame:
    return parse_kind(lines, "region-stations")


def quarantine(lines: DataFrame, kinds=KINDS) -> DataFrame:
    """Every invalid distinct line with the raw text and its first failing check."""
    return rejected(parse(lines.where(kind_of().isin(*kinds)))).dropDuplicates(list(LINE_KEY))


def validate_files(lines: DataFrame) -> DataFrame:
    """Per file: distinct, valid, rejected and repeated lines, first bad line, strict-mode result."""
    bad = F.col("bad")
    per_line = (parse(lines).groupBy(*LINE_KEY)
                .agg(F.count(F.lit(1)).alias("copies"), F.max(F.col("reason").isNotNull()).alias("bad")))
    return (per_line.groupBy("file_name")
            .agg(F.count(F.lit(1)).alias("n_lines"), F.count_if(~bad).alias("n_valid"),
                 F.count_if(bad).alias("n_rejected"), F.sum(F.col("copies") - 1).alias("n_repeated"),
                 F.min(F.when(bad, F.col("line_no"))).alias("first_bad_line"))
            .withColumn("strict_ok", F.col("n_rejected") == 0))


class RejectedFileError(ValueError):
    """A strict load met files with rejected lines."""


def require_clean_files(lines: DataFrame, named: int = 20) -> None:
    """Strict mode: fail if any file has a rejected line, naming the first ``named`` such files with their first bad line."""
    bad = validate_files(lines).where(~F.col("strict_ok"))
    rows = bad.orderBy("file_name").limit(named + 1).collect()
    if rows:
        detail = "; ".join(f"{r.file_name} (line {r.first_bad_line}, {r.n_rejected} rejected)" for r in rows[:named])
        raise RejectedFileError(f"rejected lines: {detail}{'; and more files' if len(rows) > named else ''}")
