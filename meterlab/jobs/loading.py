"""Loading, validation and audit jobs over the raw tables.

Typed tables are written with declared schemas; bad rows go to quarantine tables with a
reason, so they can be inspected and reloaded. Writes replace their target, which makes a
rerun after a failure produce the same table with no duplicated rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlab.functions import parse_day
from meterlab.plans import audit as A
from meterlab.plans import readings as R
from meterlab.plans.profiles import DEFAULT_SEGMENTS
from meterlab.sources.storage import counted, small_tasks, store_by_meter, stored_path, write_table
from meterlab.sources.tables import (
    read_acorn_details,
    read_households,
    read_readings,
    read_weather_daily,
)

TYPED_READING_COLUMNS = ["lclid", "ts", "kwh", "block", "received_at"]


def ingest_readings(spark: SparkSession, root: str) -> DataFrame:
    """Typed readings partitioned by year and month of their time; bad times quarantined.

    The quarantine keeps the raw row and a reason. Both writes replace their targets. Each write also
    stores a report of its rows and of the nulls in every column, ``readings_report`` and
    ``readings_quarantine_report``. Files carry a filter of meter ids, for searches by meter.
    """
    raw = read_readings(spark, root)
    good, bad = A.quarantine_times(raw)
    bad, bad_report = counted(bad, "quarantined readings")
    write_table(bad, stored_path(spark, root, "readings_quarantine"))
    write_table(bad_report(), stored_path(spark, root, "readings_quarantine_report"))
    typed, report = counted(R.typed_readings(good), "loaded readings")
    typed = typed.withColumns({"year": F.year("ts"), "month": F.month("ts")}).hint("rebalance", "year", "month")
    with small_tasks(spark):
        stored = write_table(typed, stored_path(spark, root, "readings"), partition_by=["year", "month"], find_by="lclid")
    write_table(report(), stored_path(spark, root, "readings_report"))
    return stored.select(*TYPED_READING_COLUMNS)


def readings_by_meter(spark: SparkSession, root: str) -> DataFrame:
    """Deduplicated readings with tariff and segment, from tables that are both stored by meter.

    Such tables are joined, and one meter is found, without a shuffle. Later jobs can do the same with the
    tables ``readings_by_meter`` and ``households_by_meter`` of the session.
    """
    readings = store_by_meter(R.dedup_readings(read_readings(spark, root)), stored_path(spark, root, "readings_by_meter"), "readings_by_meter")
    households = store_by_meter(read_households(spark, root), stored_path(spark, root, "households_by_meter"), "households_by_meter")
    return readings.join(households, "lclid", "left").select("lclid", "ts", "kwh", "stdortou", "acorn")


def ingest_households(spark: SparkSession, root: str) -> DataFrame:
    """The household register as a dimension keyed by meter; repeated meter ids quarantined."""
    good, bad = A.split_households(read_households(spark, root))
    write_table(bad, stored_path(spark, root, "households_quarantine"))
    return write_table(good, stored_path(spark, root, "households"))


def ingest_weather_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily weather keyed by calendar date, other columns copied with their declared types."""
    raw = read_weather_daily(spark, root)
    order = [
        "temperature_max", "temperature_min", "apparent_temperature_max",
        "apparent_temperature_min", "dew_point", "humidity", "pressure", "wind_speed",
        "wind_bearing", "cloud_cover", "uv_index", "visibility", "precip_type", "icon",
        "summary", "temperature_max_time", "temperature_min_time", "sunrise_time",
        "sunset_time", "moon_phase",
    ]
    typed = raw.select(parse_day("time").alias("day"), *order)
    return write_table(typed, stored_path(spark, root, "weather_daily"))


def quarantine_readings(spark: SparkSession, root: str) -> DataFrame:
    """Every raw reading that fails validation, with the first failing rule, stored."""
    checked = R.with_validation_reason(read_readings(spark, root), read_households(spark, root))
    bad = checked.where(F.col("reason") != "ok")
    return write_table(bad, stored_path(spark, root, "quarantine_readings"))


def validation_summary(spark: SparkSession, root: str) -> DataFrame:
    """Readings per block and validation outcome (first failing rule, or ok)."""
    checked = R.with_validation_reason(read_readings(spark, root), read_households(spark, root))
    return checked.groupBy("block", "reason").agg(F.count(F.lit(1)).alias("n_rows"))


def segment_shards(spark: SparkSession, root: str) -> DataFrame:
    """Block files that hold meters of segments A to D."""
    return A.segment_shards(read_households(spark, root), DEFAULT_SEGMENTS)


def reading_null_counts(spark: SparkSession, root: str) -> DataFrame:
    """Nulls per parsed column before and after filling missing energy."""
    return A.reading_null_counts(read_readings(spark, root))


def column_profile(spark: SparkSession, root: str) -> DataFrame:
    """One-pass profile of the raw readings: position, type, rows and nulls per column."""
    return A.column_profile(read_readings(spark, root))


def imputation_mean(spark: SparkSession, root: str) -> DataFrame:
    """The table-wide mean used to fill missing energy, with the counts behind it."""
    return A.imputation_mean(read_readings(spark, root))


def reading_count(spark: SparkSession, root: str) -> DataFrame:
    """Readings in total and per block."""
    return A.reading_count(read_readings(spark, root))


def segment_meter_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per segment, households, reporting households and their readings."""
    return A.segment_meter_counts(read_readings(spark, root), read_households(spark, root))


def meters_without_household(spark: SparkSession, root: str) -> DataFrame:
    """Meters sending readings that the household register does not know."""
    return A.meters_without_household(read_readings(spark, root), read_households(spark, root))


def households_without_readings(spark: SparkSession, root: str) -> DataFrame:
    """Registered households whose meter has sent nothing."""
    return A.households_without_readings(read_readings(spark, root), read_households(spark, root))


def household_key_check(spark: SparkSession, root: str) -> DataFrame:
    """Meter ids that repeat in the household register (empty when the key is unique)."""
    return A.household_key_check(read_households(spark, root))


def acorn_details_long(spark: SparkSession, root: str) -> DataFrame:
    """The wide segment profile as one row per attribute and segment."""
    return A.acorn_details_long(read_acorn_details(spark, root))


def segment_signature(spark: SparkSession, root: str) -> DataFrame:
    """Per segment, the three attributes where it stands furthest above the national average."""
    return A.segment_signature(A.acorn_details_long(read_acorn_details(spark, root)))


def stratified_meter_sample(
    spark: SparkSession, root: str, fraction: float = 0.1, seed: int = 42
) -> DataFrame:
    """A reproducible 10% sample of households in every segment."""
    return A.hash_sample(read_households(spark, root), "lclid", fraction, seed).select("lclid", "acorn")
