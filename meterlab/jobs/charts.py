"""Chart data as lasting views.

Each chart's rows are stored on their own and published as a view of that copy, so a chart can
still be read after the tables it was computed from are built again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlab.operators.enrich import join_weather
from meterlab.plans import readings as R
from meterlab.plans import summary as S
from meterlab.plans import weather as Wp
from meterlab.sources.storage import checkpointed, query_view, stored_path
from meterlab.sources.tables import read_households, read_readings, read_weather_hourly
from meterlab.sources.versions import publish_version

CHARTS = ("monthly_usage", "usage_by_condition", "temperature_by_condition", "condition_profile")


def view_name(chart: str) -> str:
    return f"chart_{chart}"


def chart_rows(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """``series, label, avg_kwh, avg_temperature`` of every chart."""
    raw = read_readings(spark, root)
    clean = R.clean_readings(raw, truncate=True)
    months = S.monthly_profile(S.with_segments(checkpointed(S.usage_summary(raw)), read_households(spark, root), whole=True))
    weather = Wp.prepare_weather(read_weather_hourly(spark, root))
    # The three weather charts show the same means, one row per condition.
    means = checkpointed(Wp.condition_means(join_weather(clean, weather, align="exact")))
    text, number = F.lit(None).cast("string"), F.lit(None).cast("double")
    label, kwh, temperature = F.col("summary").alias("label"), F.col("avg_kwh"), F.col("avg_temperature")
    return {
        "monthly_usage": months.select(F.col("segment").alias("series"), F.col("month_name").alias("label"), kwh, number.alias("avg_temperature")),
        "usage_by_condition": means.select(text.alias("series"), label, kwh, number.alias("avg_temperature")),
        "temperature_by_condition": means.dropna(subset=["summary", "avg_temperature"]).select(text.alias("series"), label, number.alias("avg_kwh"), temperature),
        "condition_profile": means.dropna().select(text.alias("series"), label, kwh, temperature),
    }


def published_charts(spark: SparkSession, root: str) -> DataFrame:
    """Store and publish the data of all charts, and return it as read through their views."""
    for chart, rows in chart_rows(spark, root).items():
        publish_version(rows, stored_path(spark, root, view_name(chart)), view_name(chart))
    views = [query_view(spark, view_name(c)).select(F.lit(c).alias("chart"), "series", "label", "avg_kwh", "avg_temperature") for c in CHARTS]
    return reduce(DataFrame.unionByName, views)
