"""Read delivered semicolon text files straight from storage.

Lines get the file's name and their number in it, and follow the rules of
``sources.lines``.  The readers of single kinds fail by default on a rejected line,
naming file and line; with ``strict=False`` they skip such lines.
Extra trailing fields are always accepted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meteoframe.sources import lines as L


def _numbered(raw: DataFrame, name: Column) -> DataFrame:
    """Lines as (file_name, line_no, line).

    Spark reads a large file in several splits, so a line's number is its place in
    its split plus the lines of the splits before it, which are counted first.
    """
    lines = raw.select(name.alias("file_name"), F.col("_metadata.file_path").alias("path"),
                       F.col("_metadata.file_block_start").alias("split"), F.col("value").alias("line"),
                       F.monotonically_increasing_id().alias("id"))
    splits = lines.groupBy("path", "split").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n"))
    before = F.sum("n").over(Window.partitionBy("path").orderBy("split")) - F.col("n")
    splits = splits.select("path", "split", (before - F.col("first") + 1).alias("shift"))
    return lines.join(splits, ["path", "split"]).select("file_name", (F.col("id") + F.col("shift")).alias("line_no"), "line")


def delivered_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All lines of the delivered files in ``folder``, named ``<kind>.csv`` or lying in a folder ``<kind>``.

    A kind is one of temperature-readings, precipitation-readings, stations and region-stations; other files are left alone.
    """
    raw = spark.read.option("recursiveFileLookup", "true").text(f"{folder.rstrip('/')}/{{{','.join(L.KINDS)}}}*")
    inside = F.regexp_extract("_metadata.file_path", f"/((?:{'|'.join(L.KINDS)})(?:[.][^/]*)?(?:/.*)?)$", 1)
    kind = F.regexp_extract(inside, "^[a-z-]+", 0)
    return _numbered(raw, F.when(inside.contains("/"), inside).otherwise(F.concat(kind, F.lit("/"), inside)))


def _read(spark: SparkSession, path: str, kind: str, strict: bool) -> DataFrame:
    lines = _numbered(spark.read.text(path), F.concat(F.lit(kind + "/"), F.col("_metadata.file_path")))
    if strict:
        L.require_clean_files(lines)
    return L.parse_kind(lines, kind).drop(*L.LINE_KEY)


def read_temperatures(spark: SparkSession, path: str, strict: bool = True) -> DataFrame:
    """``station;YYYY-MM-DD;HH:MM:SS;value[;quality...]`` lines as typed temperature readings."""
    return _read(spark, path, "temperature-readings", strict)


def read_precipitation(spark: SparkSession, path: str, strict: bool = True) -> DataFrame:
    return _read(spark, path, "precipitation-readings", strict)


def read_stations(spark: SparkSession, path: str, strict: bool = True) -> DataFrame:
    return _read(spark, path, "stations", strict)


def read_region_stations(spark: SparkSession, path: str, strict: bool = True) -> DataFrame:
    return _read(spark, path, "region-stations", strict)
