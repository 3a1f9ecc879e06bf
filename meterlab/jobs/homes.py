"""Jobs that compare homes with each other and over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterlab.functions import parse_reading_time, trimmed_energy_text
from meterlab.plans import homes as H
from meterlab.plans import meters as M
from meterlab.plans import readings as R
from meterlab.sources.storage import checkpointed
from meterlab.sources.tables import read_households, read_readings


def _grid(spark: SparkSession, root: str) -> DataFrame:
    return R.grid_readings(read_readings(spark, root))


def household_peer_report(spark: SparkSession, root: str) -> DataFrame:
    """Per household and month, its daily energy next to the other homes of its segment."""
    monthly = checkpointed(M.monthly_meter_usage(_grid(spark, root)))
    return H.household_peer_report(monthly, read_households(spark, root))


def publishable_load_curves(spark: SparkSession, root: str) -> DataFrame:
    """Monthly load curves in which every figure covers at least ten homes."""
    return H.publishable_load_curves(_grid(spark, root), read_households(spark, root))


def usage_level_shifts(spark: SparkSession, root: str) -> DataFrame:
    """Per meter, the day its usage moved most clearly to a new level relative to other homes."""
    return H.usage_level_shifts(checkpointed(M.daily_usage(_grid(spark, root))))


def month_total_revisions(spark: SparkSession, root: str) -> DataFrame:
    """Each month's energy total as it stood 1, 7, 14 and 28 days after the month, next to today's."""
    raw = read_readings(spark, root)
    return H.month_total_revisions(raw.select(
        "lclid", parse_reading_time("tstp").alias("ts"), "received_at", trimmed_energy_text("energy_kwh_hh").alias("energy_text")))
