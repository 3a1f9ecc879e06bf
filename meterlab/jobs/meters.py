"""Meter-level jobs: deduplicated series, daily and monthly summaries, load shapes and checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlab.functions import is_half_hour_grid
from meterlab.plans import meters as M
from meterlab.plans import readings as R
from meterlab.plans import weather as Wp
from meterlab.sources.storage import stored_path, write_table
from meterlab.sources.tables import (
    read_acorn_details,
    read_households,
    read_phase2_readings,
    read_readings,
    read_weather_daily,
    read_weather_hourly,
)


def _grid(spark: SparkSession, root: str, require_kwh: bool = True) -> DataFrame:
    return R.grid_readings(read_readings(spark, root), require_kwh)


def _enriched(spark: SparkSession, root: str, cols: list[str]) -> DataFrame:
    return M.with_households(_grid(spark, root), read_households(spark, root), cols)


def dedup_readings(spark: SparkSession, root: str) -> DataFrame:
    """One row per meter and half hour, keeping the most recently received version."""
    return R.dedup_readings(read_readings(spark, root))


def daily_usage(spark: SparkSession, root: str) -> DataFrame:
    """Daily energy summary per meter from deduplicated grid readings, stored by month."""
    daily = M.daily_usage(_grid(spark, root)).withColumn("__month", F.trunc("day", "month"))
    path = stored_path(spark, root, "daily_usage")
    stored = write_table(daily, path, partition_by=["__month"])
    return stored.select("lclid", "day", "n_readings", "total_kwh", "min_kwh", "max_kwh", "mean_kwh")


def monthly_meter_usage(spark: SparkSession, root: str) -> DataFrame:
    """Monthly energy total and reading count per meter."""
    return M.monthly_meter_usage(_grid(spark, root))


def hourly_usage(spark: SparkSession, root: str) -> DataFrame:
    """Half-hourly readings rolled up to hourly energy per meter."""
    return M.hourly_usage(_grid(spark, root))


def meter_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per meter, its reporting window and the share of half hours in it with energy."""
    return M.meter_coverage(_grid(spark, root, require_kwh=False))


def meter_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Every run of missing half hours inside each meter's reporting window."""
    typed = R.typed_readings(read_readings(spark, root))
    return M.meter_gaps(typed.where(is_half_hour_grid("ts")))


def gap_fill_interpolation(spark: SparkSession, root: str) -> DataFrame:
    """A complete half-hourly series per meter with gaps filled by linear interpolation."""
    return M.gap_fill_interpolation(_grid(spark, root))


def zero_usage_runs(spark: SparkSession, root: str) -> DataFrame:
    """Stretches of two hours or more where a meter reports zero energy."""
    return M.zero_usage_runs(_grid(spark, root))


def off_grid_readings(spark: SparkSession, root: str) -> DataFrame:
    """Meters reporting at times off the half-hour grid, with their off-grid share."""
    return M.off_grid_readings(R.typed_readings(read_readings(spark, root)))


def segment_load_curve(spark: SparkSession, root: str) -> DataFrame:
    """Mean usage per segment in each of the 48 half hours of the day."""
    return M.segment_load_curve(_grid(spark, root), read_households(spark, root))


def weekday_weekend_load_curve(spark: SparkSession, root: str) -> DataFrame:
    """Daily load shape per segment group, for weekdays and weekends separately."""
    return M.weekday_weekend_load_curve(_grid(spark, root), read_households(spark, root))


def tariff_load_curve(spark: SparkSession, root: str) -> DataFrame:
    """Daily load shape of standard versus time-of-use households."""
    return M.tariff_load_curve(_grid(spark, root), read_households(spark, root))


def peak_half_hour_per_segment(spark: SparkSession, root: str) -> DataFrame:
    """Per segment, the half hour of the day with the highest mean usage."""
    return M.peak_half_hour(M.segment_load_curve(_grid(spark, root), read_households(spark, root)))


def peak_demand_per_meter(spark: SparkSession, root: str) -> DataFrame:
    """Each meter's highest half-hourly reading and when it first occurred."""
    return M.peak_demand_per_meter(_grid(spark, root))


def load_factor(spark: SparkSession, root: str) -> DataFrame:
    """Per meter, mean over peak half-hourly usage."""
    return M.load_factor(_grid(spark, root))


def top_meters_per_segment(spark: SparkSession, root: str) -> DataFrame:
    """The ten highest-consuming meters of each segment in 2013."""
    return M.top_meters_per_segment(_grid(spark, root), read_households(spark, root))


def rolling_7day_usage(spark: SparkSession, root: str) -> DataFrame:
    """Per meter and day, the daily total next to its trailing seven-day mean."""
    return M.rolling_7day_usage(M.daily_usage(_grid(spark, root)))


def evening_peak_share(spark: SparkSession, root: str) -> DataFrame:
    """Per meter and month, the share of energy used in the 16:00-20:00 evening peak."""
    return M.evening_peak_share(_grid(spark, root))


def tou_peak_share_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Monthly evening-peak share for standard versus time-of-use households."""
    return M.tou_peak_share_by_month(_grid(spark, root), read_households(spark, root))


def reading_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Distribution of half-hourly readings in 0.1 kWh bins per segment group."""
    return M.reading_histogram(_grid(spark, root), read_households(spark, root))


def anomalous_readings(spark: SparkSession, root: str) -> DataFrame:
    """Readings more than four standard deviations from their own meter's mean."""
    raw = read_readings(spark, root)
    typed = raw.select("lclid", "tstp", R.parse_energy("energy_kwh_hh").alias("kwh"))
    return M.anomalous_readings(typed)


def consumption_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of readings per segment group."""
    return M.consumption_percentiles(_enriched(spark, root, ["acorn_grouped"]))


def distinct_meters_per_day_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct meters reporting each day."""
    return M.distinct_meters_per_day_approx(R.typed_readings(read_readings(spark, root)))


def _temperature_pairs(spark: SparkSession, root: str) -> DataFrame:
    hourly = M.hourly_usage(_grid(spark, root))
    return M.matched_hours(hourly, Wp.weather_dedup(read_weather_hourly(spark, root)))


def usage_by_temperature_band(spark: SparkSession, root: str) -> DataFrame:
    """Mean hourly household energy per 2-degree outdoor temperature band."""
    return M.usage_by_temperature_band(_temperature_pairs(spark, root))


def temperature_usage_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Per segment group, the correlation of outdoor temperature and hourly energy."""
    pairs = M.with_households(_temperature_pairs(spark, root), read_households(spark, root), ["acorn_grouped"])
    return M.temperature_usage_correlation(pairs)


def heating_degree_days(spark: SparkSession, root: str) -> DataFrame:
    """Per day, heating degree days next to complete-day energy per meter."""
    daily = M.daily_usage(_grid(spark, root))
    return M.heating_degree_days(daily, M.daily_weather(read_weather_daily(spark, root)))


def usage_temperature_regression(spark: SparkSession, root: str) -> DataFrame:
    """Per segment group, a least-squares line of daily energy on mean daily temperature."""
    daily = M.daily_usage(_grid(spark, root)).where(F.col("n_readings") == M.HALF_HOURS_PER_DAY)
    weather = M.daily_weather(read_weather_daily(spark, root)).select(
        "day", ((F.col("temperature_max") + F.col("temperature_min")) / 2).alias("x")
    )
    points = M.with_households(daily, read_households(spark, root), ["acorn_grouped"]).join(
        weather, "day", "inner"
    ).withColumn("y", F.col("total_kwh"))
    return M.usage_temperature_regression(points)


def meter_vacancy_periods(spark: SparkSession, root: str) -> DataFrame:
    """Per meter of both phases, periods of a day or more without use, to flag empty homes."""
    raw = read_readings(spark, root).unionByName(read_phase2_readings(spark, root))
    return M.vacancy_periods(R.dedup_readings(raw))


def monthly_demand_peak(spark: SparkSession, root: str) -> DataFrame:
    """Per month, the half hour of greatest total load and how far the meters' own peaks coincide."""
    return M.monthly_demand_peak(_grid(spark, root))


def segment_weather_sensitivity(spark: SparkSession, root: str) -> DataFrame:
    """Per segment group, how hourly energy changes with temperature on cold and on warm hours."""
    pairs = M.with_households(_temperature_pairs(spark, root), read_households(spark, root), ["acorn_grouped"])
    return M.segment_weather_sensitivity(pairs)


def household_features(spark: SparkSession, root: str) -> DataFrame:
    """Register fields and usage measures of every household, stored as a table."""
    features = M.household_features(_grid(spark, root, require_kwh=False), read_households(spark, root))
    return write_table(features, stored_path(spark, root, "household_features"))


def attribute_usage_correlation(spark: SparkSession, root: str) -> DataFrame:
    """For each attribute of the segment profile, how closely it goes along with household usage."""
    return M.attribute_usage_correlation(_grid(spark, root), read_households(spark, root), read_acorn_details(spark, root))
