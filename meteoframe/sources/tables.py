"""Read the station tables from a folder of Parquet files with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from meteoframe import schemas


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def conform(df: DataFrame, schema) -> DataFrame:
    """Select the declared columns in order, casting stored wall-clock timestamps."""
    cols = []
    for field in schema.fields:
        col = F.col(field.name)
        if isinstance(field.dataType, TimestampType):
            col = col.cast(TimestampType())
        cols.append(col.alias(field.name))
    return df.select(*cols)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table; the Parquet scan uses the declared schema, never inference."""
    schema = schemas.TABLES[name]
    raw = spark.read.schema(schemas.storage_schema(schema)).parquet(table_path(root, name))
    return conform(raw, schema)


def temperature_readings(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "temperature_readings")


def precipitation_readings(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "precipitation_readings")


def stations(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "stations")


def region_stations(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "region_stations")


def forecast_targets(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "forecast_targets")


def reading_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "reading_lines")


def register_views(spark: SparkSession, root: str, names=None) -> None:
    """Name the tables as temporary views for SQL use."""
    for name in names or schemas.TABLES:
        read_table(spark, root, name).createOrReplaceTempView(name)
