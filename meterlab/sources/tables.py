"""Declared schemas and readers for the raw tables.

The raw tables are read with declared schemas, never by inference: inference costs an extra
pass over the data, and a changed export would otherwise surface as wrong types downstream.
Parquet readers with a declared schema still get column pruning and filter pushdown.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# Half-hourly readings as delivered in the block files: all text except the arrival time.
READINGS_SCHEMA = _schema(
    ("lclid", StringType()),
    ("tstp", StringType()),
    ("energy_kwh_hh", StringType()),
    ("block", StringType()),
    ("received_at", TimestampNTZType()),
)

# The household register: tariff, segment, segment group and the block file of each meter.
HOUSEHOLDS_SCHEMA = _schema(
    ("lclid", StringType()),
    ("stdortou", StringType()),
    ("acorn", StringType()),
    ("acorn_grouped", StringType()),
    ("file", StringType()),
)

WEATHER_HOURLY_SCHEMA = _schema(
    ("time", StringType()),
    ("temperature", DoubleType()),
    ("apparent_temperature", DoubleType()),
    ("dew_point", DoubleType()),
    ("humidity", DoubleType()),
    ("pressure", DoubleType()),
    ("wind_speed", DoubleType()),
    ("wind_bearing", IntegerType()),
    ("visibility", DoubleType()),
    ("precip_type", StringType()),
    ("icon", StringType()),
    ("summary", StringType()),
)

WEATHER_DAILY_SCHEMA = _schema(
    ("time", StringType()),
    ("temperature_max", DoubleType()),
    ("temperature_max_time", TimestampNTZType()),
    ("temperature_min", DoubleType()),
    ("temperature_min_time", TimestampNTZType()),
    ("apparent_temperature_max", DoubleType()),
    ("apparent_temperature_min", DoubleType()),
    ("dew_point", DoubleType()),
    ("humidity", DoubleType()),
    ("pressure", DoubleType()),
    ("wind_speed", DoubleType()),
    ("wind_bearing", IntegerType()),
    ("cloud_cover", DoubleType()),
    ("uv_index", IntegerType()),
    ("visibility", DoubleType()),
    ("precip_type", StringType()),
    ("icon", StringType()),
    ("summary", StringType()),
    ("sunrise_time", TimestampNTZType()),
    ("sunset_time", TimestampNTZType()),
    ("moon_phase", DoubleType()),
)

# Segment letters that have an index column in the segment profile table.
PROFILE_SEGMENT_LETTERS = "abcdefghijklmnopq"

ACORN_DETAILS_SCHEMA = _schema(
    ("main_categories", StringType()),
    ("categories", StringType()),
    ("reference", StringType()),
    *[(f"acorn_{letter}", DoubleType()) for letter in PROFILE_SEGMENT_LETTERS],
)

SCHEMAS = {
    "meter_readings": READINGS_SCHEMA,
    "phase2_readings": READINGS_SCHEMA,
    "households": HOUSEHOLDS_SCHEMA,
    "weather_hourly": WEATHER_HOURLY_SCHEMA,
    "weather_daily": WEATHER_DAILY_SCHEMA,
    "acorn_details": ACORN_DETAILS_SCHEMA,
}


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root`` (one Parquet dataset per table)."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one of the raw tables with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def read_readings(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "meter_readings")


def read_phase2_readings(spark: SparkSession, root: str) -> DataFrame:
    """Readings of the second phase, whose meters have no household row."""
    return read_table(spark, root, "phase2_readings")


def read_households(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "households")


def read_weather_hourly(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "weather_hourly")


def read_weather_daily(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "weather_daily")


def read_acorn_details(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "acorn_details")


def csv_scan(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read one CSV file with a header; infer types only when no schema is given.

    Inference is kept for small, loosely specified side tables; large inputs should always
    pass a schema.
    """
    reader = spark.read.option("header", True)
    if schema is None:
        return reader.option("inferSchema", True).csv(path)
    return reader.schema(schema).option("enforceSchema", False).csv(path)


def csv_multi_scan(spark: SparkSession, paths: list[str], schema: StructType) -> DataFrame:
    """Read several same-layout CSV shards as one table, keeping repeated rows.

    ``enforceSchema=False`` checks each file's header against the schema, so a shard with
    reordered or renamed columns fails instead of being silently misread by position.
    """
    return (
        spark.read.option("header", True)
        .option("enforceSchema", False)
        .schema(schema)
        .csv(list(paths))
    )
