"""Weather jobs: prepared hourly weather and how usage varies with the weather."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlab.operators.enrich import asof_weather, join_weather
from meterlab.plans import readings as R
from meterlab.plans import weather as Wp
from meterlab.sources.storage import checkpointed, publish_view, stored_path
from meterlab.sources.tables import read_households, read_readings, read_weather_hourly
from meterlab.sources.versions import publish_version

USAGE_CHART_VIEW = "usage_by_weather_condition"
TEMPERATURE_CHART_VIEW = "temperature_by_weather_condition"


def _usage(spark: SparkSession, root: str, truncate: bool = True) -> DataFrame:
    return R.usage(read_readings(spark, root), read_households(spark, root), truncate)


def _weather(spark: SparkSession, root: str) -> DataFrame:
    return Wp.prepare_weather(read_weather_hourly(spark, root))


def _uw(spark: SparkSession, root: str, align: str = "exact") -> DataFrame:
    return Wp.usage_with_weather(_usage(spark, root), _weather(spark, root), align)


def _readings_weather(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned whole-kWh readings with the weather of their exact time.

    The condition analyses use no household column, and the household register holds each
    meter at most once, so attaching it would neither add nor remove readings; leaving it
    out spares a join of every reading with the register.
    """
    clean = R.clean_readings(read_readings(spark, root), truncate=True)
    return join_weather(clean, _weather(spark, root), align="exact")


def prepare_weather(spark: SparkSession, root: str) -> DataFrame:
    """Hourly weather with parsed time and calendar fields, gaps left as they are."""
    return _weather(spark, root)


def weather_dedup(spark: SparkSession, root: str) -> DataFrame:
    """One weather row per hour, exact repeats collapsed and repeated clock hours merged."""
    return Wp.weather_dedup(read_weather_hourly(spark, root))


def weather_gap_report(spark: SparkSession, root: str) -> DataFrame:
    """Hours missing from, or repeated in, the hourly weather."""
    return Wp.weather_gap_report(_weather(spark, root))


def weather_half_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Hourly temperature interpolated to every half hour."""
    return Wp.weather_half_hourly(Wp.weather_dedup(read_weather_hourly(spark, root)))


def usage_with_weather(spark: SparkSession, root: str) -> DataFrame:
    """Every enriched reading with the weather of exactly its timestamp (half hours find none)."""
    return _uw(spark, root, "exact")


def usage_with_weather_hour(spark: SparkSession, root: str) -> DataFrame:
    """Every enriched reading with the weather of the hour that contains it."""
    return _uw(spark, root, "hour")


def weather_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Rows lacking a value per column of the readings-with-weather result, and their share."""
    return Wp.weather_coverage(_uw(spark, root))


def weather_conditions(spark: SparkSession, root: str) -> DataFrame:
    """Distinct condition labels seen on the readings after the weather join."""
    return Wp.weather_conditions(_readings_weather(spark, root))


def weather_matched_readings(spark: SparkSession, root: str) -> DataFrame:
    """Readings that found a temperature in the exact-time weather join."""
    uw = _uw(spark, root)
    return uw.where(F.col("temperature").isNotNull() & ~F.isnan("temperature"))


def condition_profile(spark: SparkSession, root: str) -> DataFrame:
    """Mean usage and temperature per weather condition, incomplete groups dropped."""
    return Wp.condition_profile(_readings_weather(spark, root))


def condition_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Weather conditions ranked by mean usage, highest first."""
    return Wp.condition_ranking(_readings_weather(spark, root))


def usage_by_condition(spark: SparkSession, root: str, view_name: str = USAGE_CHART_VIEW) -> DataFrame:
    """Mean usage per condition, readings without weather kept; published as a chart view."""
    return publish_view(Wp.usage_by_condition(_readings_weather(spark, root)), view_name)


def temperature_by_condition(
    spark: SparkSession, root: str, view_name: str = TEMPERATURE_CHART_VIEW
) -> DataFrame:
    """Mean temperature per condition weighted by readings; published as a chart view."""
    return publish_view(Wp.temperature_by_condition(_readings_weather(spark, root)), view_name)


def publish_weather_charts(
    spark: SparkSession,
    root: str,
    usage: DataFrame,
    usage_view: str = USAGE_CHART_VIEW,
    temperature_view: str = TEMPERATURE_CHART_VIEW,
) -> None:
    """Store and publish the usage and the temperature of each condition for ``usage``."""
    means = checkpointed(Wp.condition_means(Wp.usage_with_weather(usage, _weather(spark, root))))
    publish_version(means.select("summary", "avg_kwh"), stored_path(spark, root, usage_view), usage_view)
    temperatures = means.select("summary", "avg_temperature").dropna()
    publish_version(temperatures, stored_path(spark, root, temperature_view), temperature_view)


def condition_profile_hour(spark: SparkSession, root: str) -> DataFrame:
    """Mean fractional usage and temperature per condition, readings matched to their hour."""
    readings = R.clean_readings(read_readings(spark, root), truncate=False)
    return Wp.condition_profile_hour(readings, _weather(spark, root))


def usage_with_weather_asof(spark: SparkSession, root: str) -> DataFrame:
    """Every reading with the latest hourly weather at or before its time, within one hour."""
    typed = R.typed_readings(read_readings(spark, root)).select("lclid", "ts", "kwh")
    # Every weather row of an hour counts towards its mean, repeated rows included.
    per_hour = Wp.weather_dedup(read_weather_hourly(spark, root), collapse_repeats=False)
    return asof_weather(typed, per_hour).select(
        "lclid", "ts", "kwh", "weather_ts", "temperature", "summary"
    )
