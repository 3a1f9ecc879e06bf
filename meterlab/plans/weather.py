"""Weather preparation and the usage-under-weather analyses.

Hourly weather is bounded by the time span (about 8,800 rows a year), so it is small and broadcast
to the readings by Spark, which checks its size in bytes. Condition
analyses group by the condition label, a handful of keys, with map-side partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterlab.functions import calendar_fields, epoch_micros, from_epoch_micros, parse_hour_time
from meterlab.functions.calendar import MICROS_PER_HALF_HOUR, MICROS_PER_HOUR
from meterlab.operators.enrich import join_weather
from meterlab.operators.quality import missing_report

WEATHER_VALUE_COLUMNS = [
    "temperature",
    "apparent_temperature",
    "dew_point",
    "humidity",
    "pressure",
    "wind_speed",
    "wind_bearing",
    "visibility",
    "precip_type",
    "icon",
    "summary",
]
USAGE_WEATHER_COLUMNS = [
    "lclid",
    "kwh",
    "year",
    "month_name",
    "weekday_name",
    "acorn",
    "acorn_grouped",
    "temperature",
    "summary",
]


def prepare_weather(raw: DataFrame) -> DataFrame:
    """Hourly weather with ``ts`` parsed and calendar fields added; no row is removed or filled."""
    ts = parse_hour_time("time")
    out = raw.select(ts.alias("ts"), *WEATHER_VALUE_COLUMNS)
    return out.withColumns(calendar_fields("ts", with_day_of_week=False))


def weather_dedup(raw: DataFrame, collapse_repeats: bool = True) -> DataFrame:
    """One row per hour: exact repeats collapse; versions of a repeated hour are merged.

    ``n_versions`` counts the distinct rows of the hour, ``temperature`` is the mean of their
    non-null temperatures and ``summary`` the smallest non-null label. With
    ``collapse_repeats=False`` every row counts, exact repeats included.
    """
    distinct = raw.dropDuplicates() if collapse_repeats else raw
    parsed = distinct.withColumn("ts", parse_hour_time("time")).where(F.col("ts").isNotNull())
    return parsed.groupBy("ts").agg(
        F.count(F.lit(1)).alias("n_versions"),
        F.avg("temperature").alias("temperature"),
        F.min("summary").alias("summary"),
    )


def usage_with_weather(usage: DataFrame, weather: DataFrame, align: str = "exact") -> DataFrame:
    """Every usage row with the temperature and condition of its weather hour (left join).

    ``weather`` is ``prepare_weather`` output. Repeated weather hours multiply readings.
    """
    joined = join_weather(usage, weather, align=align)
    return joined.select(*USAGE_WEATHER_COLUMNS)


def weather_coverage(uw: DataFrame) -> DataFrame:
    """Per column, rows lacking a value (null or NaN) and their share of all rows."""
    return missing_report(uw)


def weather_conditions(uw: DataFrame) -> DataFrame:
    """Distinct condition labels on the readings, the missing label included."""
    return uw.select("summary").distinct()


def condition_profile(uw: DataFrame) -> DataFrame:
    """Mean usage and temperature per condition; groups with a null label or mean are dropped.

    Rows with a null label are filtered before grouping (their group would be dropped
    anyway), which keeps them out of the shuffle.
    """
    grouped = (
        uw.where(F.col("summary").isNotNull())
        .groupBy("summary")
        .agg(F.avg("kwh").alias("avg_kwh"), F.avg("temperature").alias("avg_temperature"))
    )
    return grouped.dropna()


def condition_means(uw: DataFrame) -> DataFrame:
    """Mean usage and temperature of every condition, the missing label included."""
    return uw.groupBy("summary").agg(F.avg("kwh").alias("avg_kwh"), F.avg("temperature").alias("avg_temperature"))


def condition_ranking(uw: DataFrame) -> DataFrame:
    """``condition_profile`` ranked by mean usage, highest first, ties by label.

    The ranking window has no partition key, but it runs over the aggregated profile: one
    row per condition label.
    """
    prof = condition_profile(uw)
    w = Window.orderBy(F.desc("avg_kwh"), F.asc("summary"))
    return prof.select(
        F.row_number().over(w).alias("rank"), "summary", "avg_kwh", "avg_temperature"
    ).orderBy("rank")


def usage_by_condition(uw: DataFrame) -> DataFrame:
    """Mean usage per condition, the group without weather kept (null label)."""
    return uw.groupBy("summary").agg(F.avg("kwh").alias("avg_kwh"))


def temperature_by_condition(uw: DataFrame) -> DataFrame:
    """Mean temperature per labelled condition, weighted by readings; null means dropped."""
    grouped = (
        uw.where(F.col("summary").isNotNull())
        .groupBy("summary")
        .agg(F.avg("temperature").alias("avg_temperature"))
    )
    return grouped.dropna()


def condition_profile_hour(readings: DataFrame, weather: DataFrame) -> DataFrame:
    """Mean usage and temperature per condition with readings matched to their hour's weather.

    Unmatched readings are left out (inner join); groups with a null label or mean dropped.
    """
    joined = join_weather(readings, weather, align="hour", how="inner")
    grouped = (
        joined.where(F.col("summary").isNotNull())
        .groupBy("summary")
        .agg(
            F.count(F.lit(1)).alias("n_readings"),
            F.avg("kwh").alias("avg_kwh"),
            F.avg("temperature").alias("avg_temperature"),
        )
    )
    return grouped.dropna()


def weather_gap_report(weather: DataFrame) -> DataFrame:
    """Hours between the first and last weather hour that occur zero times or more than once.

    The hour grid is generated from the span (one row per hour of the span, bounded by time,
    not by data) and left-joined to the hour counts.
    """
    hours = weather.where(F.col("ts").isNotNull()).select(
        F.floor(epoch_micros("ts") / MICROS_PER_HOUR).alias("h")
    )
    counts = hours.groupBy("h").agg(F.count(F.lit(1)).alias("n_rows"))
    span = hours.agg(F.min("h").alias("lo"), F.max("h").alias("hi"))
    grid = span.where(F.col("lo").isNotNull()).select(F.explode(F.sequence("lo", "hi")).alias("h"))
    report = grid.join(counts, "h", "left").select(
        from_epoch_micros(F.col("h") * MICROS_PER_HOUR).alias("hour_ts"),
        F.coalesce(F.col("n_rows"), F.lit(0)).cast("long").alias("n_rows"),
    )
    return report.where(F.col("n_rows") != 1)


def weather_half_hourly(deduped: DataFrame) -> DataFrame:
    """Temperature at every half hour between the first and last observed temperature.

    Observed hours keep their value; other half hours are interpolated linearly between the
    nearest observations before and after. ``summary`` comes from the deduplicated row of the
    half hour's own hour. The series is bounded by the time span, so its windows (over all
    rows) stay small whatever the number of readings.
    """
    obs = deduped.where(F.col("temperature").isNotNull()).select(
        epoch_micros("ts").alias("us"), "temperature"
    )
    span = obs.agg(F.min("us").alias("lo"), F.max("us").alias("hi"))
    grid = span.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi", F.lit(MICROS_PER_HALF_HOUR))).alias("us")
    )
    merged = grid.join(obs, "us", "left")
    # Both lookups use growing frames (start of the ordering up to the row), which Spark
    # evaluates incrementally; the "next" value scans in descending time order.
    before = Window.orderBy(F.asc("us")).rowsBetween(Window.unboundedPreceding, 0)
    after = Window.orderBy(F.desc("us")).rowsBetween(Window.unboundedPreceding, 0)
    known = F.when(F.col("temperature").isNotNull(), F.struct(F.col("us").alias("t"), F.col("temperature").alias("v")))
    filled = merged.withColumns(
        {
            "__a": F.last(known, ignorenulls=True).over(before),
            "__b": F.last(known, ignorenulls=True).over(after),
        }
    )
    ta, a, tb, b = F.col("__a.t"), F.col("__a.v"), F.col("__b.t"), F.col("__b.v")
    interp = F.when(tb == ta, a).otherwise(a + (b - a) * (F.col("us") - ta) / (tb - ta))
    hourly = deduped.select(
        F.floor(epoch_micros("ts") / MICROS_PER_HOUR).alias("__h"), F.col("summary")
    )
    out = filled.select(
        "us",
        F.coalesce(F.col("temperature"), interp).alias("temperature"),
        F.col("temperature").isNull().alias("interpolated"),
        F.floor(F.col("us") / MICROS_PER_HOUR).alias("__h"),
    ).join(hourly, "__h", "left")
    return out.select(
        from_epoch_micros("us").alias("ts"), "temperature", "summary", "interpolated"
    ).orderBy("ts")
