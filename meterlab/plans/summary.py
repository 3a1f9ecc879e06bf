"""Segment profiles and the fill mean from one compact summary of the readings.

The summary keeps how many readings each meter has per year, month and weekday, how many of them
lack energy, and the sum of the others. A missing value counts as the mean over all readings, and a
mean is a sum over a count, so every profile follows from the summary and the household register.
The readings are read once, and the summary is smaller by the number of readings that a meter sends
on the same weekdays of a month (about 200).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlab.functions import month_name, parse_energy, parse_reading_time, truncate_energy, weekday_name
from meterlab.plans.profiles import DEFAULT_SEGMENTS, DEFAULT_YEARS, PROFILE_YEAR, QUARTER_MONTHS, filter_cohort


def usage_summary(raw: DataFrame) -> DataFrame:
    """One row per meter, year, month and weekday: ``n_readings, n_missing, sum_int, sum_kwh``.

    Readings whose time does not parse are in a row of their own per meter. ``sum_int`` adds up
    energy truncated to whole kWh, ``sum_kwh`` the same readings with fractions. Repeated readings count.
    """
    ts, whole = parse_reading_time("tstp"), truncate_energy("energy_kwh_hh")
    rows = raw.select("lclid", ts.alias("ts"), whole.alias("whole"), F.when(whole.isNotNull(), parse_energy("energy_kwh_hh")).alias("kwh"))
    rows = rows.select("lclid", F.year("ts").alias("year"), F.month("ts").alias("month"), F.dayofweek("ts").alias("day_of_week"), "whole", "kwh")
    return rows.groupBy("lclid", "year", "month", "day_of_week").agg(
        F.count(F.lit(1)).alias("n_readings"),
        F.count_if(F.col("whole").isNull()).alias("n_missing"),
        F.coalesce(F.sum("whole"), F.lit(0)).cast("long").alias("sum_int"),
        F.coalesce(F.sum("kwh"), F.lit(0.0)).alias("sum_kwh"),
    )


def segment_summary(usage: DataFrame) -> DataFrame:
    """The whole-kWh part of the summary per segment (``acorn``) instead of meter, from enriched readings
    whose missing energy is null."""
    return usage.groupBy("acorn", "year", "month", "day_of_week").agg(
        F.count(F.lit(1)).alias("n_readings"), F.count_if(F.col("kwh").isNull()).alias("n_missing"),
        F.coalesce(F.sum("kwh"), F.lit(0)).cast("long").alias("sum_int"))


def fill_value(summary: DataFrame, whole: bool) -> Column:
    """The energy that a reading without any counts as: the mean of all others, as a scalar subquery.

    For whole kWh the mean is truncated. Null if no reading has energy.
    """
    total = F.sum("sum_int" if whole else "sum_kwh").cast("double")
    mean = summary.agg(F.try_divide(total, F.sum(F.col("n_readings") - F.col("n_missing"))).alias("mean")).scalar()
    return mean.try_cast("int") if whole else mean


def with_filled_energy(summary: DataFrame, whole: bool) -> DataFrame:
    """``summary`` with ``energy``: the sum over all its readings, missing ones filled."""
    total = F.col("sum_int" if whole else "sum_kwh") + F.when(F.col("n_missing") > 0, F.col("n_missing") * fill_value(summary, whole)).otherwise(0)
    return summary.withColumn("energy", total)


def _mean(where: Column | None = None) -> Column:
    pick = lambda name: F.col(name) if where is None else F.when(where, F.col(name))
    return F.try_divide(F.sum(pick("energy")).cast("double"), F.sum(pick("n_readings")))


def with_segments(summary: DataFrame, households: DataFrame, whole: bool, columns: Sequence[str] = ("acorn",)) -> DataFrame:
    """The filled ``summary`` of registered meters with ``columns`` of the register. Every profile takes this."""
    return with_filled_energy(summary, whole).join(households.select("lclid", *columns), "lclid")


def segment_means(rows: DataFrame, keys: Sequence[str], segments: Sequence[str] | None, years: Sequence[int] | None, months: Sequence[int] | None = None) -> DataFrame:
    """``segment, *keys, avg_kwh`` over the readings of ``segments`` (``None``: all)."""
    rows = filter_cohort(rows, segments, years, months)
    return rows.groupBy(F.col("acorn").alias("segment"), *keys).agg(_mean().alias("avg_kwh"))


def _month_name(month: Column) -> Column:
    return month_name(F.make_date(F.lit(2000), month, F.lit(1)))


def weekday_profile(rows: DataFrame, segments: Sequence[str] = DEFAULT_SEGMENTS, years: Sequence[int] = DEFAULT_YEARS) -> DataFrame:
    """Mean usage per segment and weekday, Sunday (1) first: ``segment, day_of_week, weekday_name, avg_kwh``."""
    means = segment_means(rows, ["day_of_week"], segments, years)
    # 2 January 2000 was a Sunday.
    name = weekday_name(F.date_add(F.make_date(F.lit(2000), F.lit(1), F.lit(1)), F.col("day_of_week")))
    return means.select("segment", "day_of_week", name.alias("weekday_name"), "avg_kwh").orderBy("segment", "day_of_week")


def monthly_profile(rows: DataFrame, segments: Sequence[str] = DEFAULT_SEGMENTS, years: Sequence[int] = (PROFILE_YEAR,)) -> DataFrame:
    """Mean usage per segment and month, January first: ``segment, month, month_name, avg_kwh``."""
    return selected_months_profile(rows, segments, years, None).orderBy("segment", "month")


def selected_months_profile(
    rows: DataFrame, segments: Sequence[str] = DEFAULT_SEGMENTS, years: Sequence[int] = DEFAULT_YEARS, months: Sequence[int] | None = QUARTER_MONTHS
) -> DataFrame:
    """Mean usage per segment and chosen month, the years pooled into one mean."""
    means = segment_means(rows, ["month"], segments, years, months)
    return means.select("segment", "month", _month_name(F.col("month")).alias("month_name"), "avg_kwh")


def monthly_profile_pivot(rows: DataFrame, year: int = PROFILE_YEAR) -> DataFrame:
    """One row per segment value, null included, with the twelve monthly means ``m01`` to ``m12``."""
    months = list(range(1, 13))
    wide = segment_means(rows, ["month"], None, (year,)).groupBy("segment").pivot("month", months).agg(F.first("avg_kwh"))
    return wide.select("segment", *[F.col(str(m)).alias(f"m{m:02d}") for m in months])


def year_over_year(
    rows: DataFrame, segments: Sequence[str] = DEFAULT_SEGMENTS, months: Sequence[int] = QUARTER_MONTHS, years: tuple[int, int] = DEFAULT_YEARS
) -> DataFrame:
    """Per segment and month, the means of two years side by side, their change and counts."""
    means = filter_cohort(rows, segments, years, months).groupBy(F.col("acorn").alias("segment"), "month").agg(
        *[_mean(F.col("year") == y).alias(f"avg_{y}") for y in years],
        *[F.coalesce(F.sum(F.when(F.col("year") == y, F.col("n_readings"))), F.lit(0)).cast("long").alias(f"n_{y}") for y in years])
    first, second = (f"avg_{y}" for y in years)
    return means.select("segment", "month", first, second, (F.col(second) - F.col(first)).alias("change"), *[f"n_{y}" for y in years])


def segment_rollup(rows: DataFrame, year: int = PROFILE_YEAR) -> DataFrame:
    """Mean per segment, per segment group (``acorn_grouped``) and overall, from one ``ROLLUP``.

    ``grouping_id`` tells a null that stands for "all" from a null segment value.
    """
    rows = filter_cohort(rows, None, (year,))
    measures = [F.coalesce(F.sum("n_readings"), F.lit(0)).cast("long").alias("n_readings"), _mean().alias("avg_kwh")]
    levels = rows.rollup("acorn_grouped", "acorn").agg(*measures, F.grouping_id().alias("level_id")).where("level_id < 3")
    level = F.when(F.col("level_id") == 0, F.lit("segment")).otherwise(F.lit("group"))
    # A rollup of no rows has no grand total; a global aggregate always has one.
    none = F.lit(None).cast("string")
    total = rows.agg(*measures).select(F.lit("all").alias("level"), none.alias("acorn_grouped"), none.alias("acorn"), "n_readings", "avg_kwh")
    return levels.select(level.alias("level"), "acorn_grouped", "acorn", "n_readings", "avg_kwh").unionByName(total)
