"""Declared schemas of the station tables.  Nothing is inferred."""

from pyspark.sql.types import (DateType, DoubleType, LongType, StringType, StructField,
                               StructType, TimestampNTZType, TimestampType)

TEMPERATURE_READINGS = StructType([
    StructField("station_id", StringType()),
    StructField("obs_date", DateType()),
    StructField("obs_time", StringType()),
    StructField("temperature", DoubleType()),
    StructField("quality", StringType()),
    StructField("received_at", TimestampType()),
])

PRECIPITATION_READINGS = StructType([
    StructField("station_id", StringType()),
    StructField("obs_date", DateType()),
    StructField("obs_time", StringType()),
    StructField("precipitation", DoubleType()),
    StructField("quality", StringType()),
    StructField("received_at", TimestampType()),
])

STATIONS = StructType([
    StructField("station_id", StringType()),
    StructField("station_name", StringType()),
    StructField("height_m", DoubleType()),
    StructField("latitude", DoubleType()),
    StructField("longitude", DoubleType()),
    StructField("readings_from", TimestampType()),
    StructField("readings_to", TimestampType()),
    StructField("elevation_m", DoubleType()),
])

REGION_STATIONS = StructType([
    StructField("station_id", StringType()),
    StructField("station_name", StringType()),
])

FORECAST_TARGETS = StructType([
    StructField("target_id", LongType()),
    StructField("latitude", DoubleType()),
    StructField("longitude", DoubleType()),
    StructField("target_date", DateType()),
])

READING_LINES = StructType([
    StructField("file_name", StringType()),
    StructField("line_no", LongType()),
    StructField("line", StringType()),
])

TABLES = {
    "temperature_readings": TEMPERATURE_READINGS,
    "precipitation_readings": PRECIPITATION_READINGS,
    "stations": STATIONS,
    "region_stations": REGION_STATIONS,
    "forecast_targets": FORECAST_TARGETS,
    "reading_lines": READING_LINES,
}


def storage_schema(schema: StructType) -> StructType:
    """The same schema with wall-clock timestamps, as Parquet files store them."""
    return StructType([
        StructField(f.name, TimestampNTZType() if isinstance(f.dataType, TimestampType) else f.dataType,
                    f.nullable)
        for f in schema.fields
    ])
