"""Forecasts of the average household's demand, hour by hour, for buying energy a day ahead."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Days of past usage behind the level of a day, the share of each hour in it, and the plain forecast.
LEVEL_DAYS, SHAPE_DAYS, NAIVE_DAYS = 7, 56, 28
#: How much of the usual effect of a warmer or colder day is expected of the next one.
WEATHER_WEIGHT = 0.5


def hourly_demand(hourly: DataFrame) -> DataFrame:
    """``hour_ts, kwh``: mean energy of all meters with both half hours of the hour."""
    return hourly.where("n_halves = 2").groupBy("hour_ts").agg(F.avg("total_kwh").alias("kwh"))


def hourly_demand_forecast(demand: DataFrame, weather: DataFrame, start: str = "2014-04-01", end: str = "2014-06-30") -> DataFrame:
    """Forecast and actual demand of every hour from ``start`` to ``end`` that has one and an earlier date to learn from.

    A day's level is taken from the week before, moved by the temperature (``weather``: ``ts,
    temperature``, one row per hour) as far as that went along with usage in the last eight weeks, and
    dealt out to hours as in these weeks. ``naive_kwh`` is the mean of the same hour in the last four
    weeks. ``demand`` has one row per hour, so the windows here run over a calendar, not over readings.
    """
    number = F.datediff("day", F.lit("1970-01-01").cast("date"))
    rows = demand.select("hour_ts", "kwh", F.to_date("hour_ts").alias("day"), F.hour("hour_ts").alias("hour"))
    warmth = weather.groupBy(F.to_date("ts").alias("day")).agg(F.avg("temperature").alias("warmth"))
    days = rows.groupBy("day").agg(F.avg("kwh").alias("level"), F.sum("kwh").alias("kwh"), F.count("kwh").alias("n")).join(warmth, "day", "left").withColumn("number", number)
    past = lambda n: Window.orderBy("number").rangeBetween(-n, -1)
    always = Window.orderBy("number").rangeBetween(Window.unboundedPreceding, -1)
    days = days.withColumns({"recent": F.avg("level").over(past(LEVEL_DAYS)), "warmer": F.col("warmth") - F.avg("warmth").over(past(LEVEL_DAYS))})
    # Compared with the week before, both sides are free of the season.
    slope = F.regr_slope(F.col("level") - F.col("recent"), F.col("warmer")).over(past(SHAPE_DAYS))
    days = days.select(
        "day", "number", "level", (F.sum("kwh").over(always) / F.sum("n").over(always)).alias("mean_kwh"),
        (F.col("recent") + F.coalesce(WEATHER_WEIGHT * slope * F.col("warmer"), F.lit(0.0))).alias("expected"))

    same_hour = lambda n: Window.partitionBy("hour").orderBy("number").rangeBetween(-n, -1)
    rows = rows.join(days, "day").withColumns({
        "share": F.avg(F.try_divide("kwh", "level")).over(same_hour(SHAPE_DAYS)), "usual": F.avg("kwh").over(same_hour(NAIVE_DAYS))})
    forecast = F.coalesce("share", F.lit(1.0)) * F.coalesce("expected", "mean_kwh")
    wanted = F.col("day").between(F.lit(start).cast("date"), F.lit(end).cast("date")) & F.col("mean_kwh").isNotNull()
    return rows.where(wanted).select("hour_ts", forecast.alias("forecast_kwh"), F.col("kwh").alias("actual_kwh"), F.coalesce("usual", "mean_kwh").alias("naive_kwh"))
