"""Cohorts of readings, the first rows of each group, and the peaks of a profile.

A peak is picked from the profile rows after aggregation, so ranking touches a handful of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


# The four segments the stated analyses cover.
DEFAULT_SEGMENTS = ("ACORN-A", "ACORN-B", "ACORN-C", "ACORN-D")
DEFAULT_YEARS = (2013, 2014)
PROFILE_YEAR = 2013
QUARTER_MONTHS = (1, 2, 3)


def filter_cohort(
    usage: DataFrame,
    segments: Sequence[str] | None = None,
    years: Sequence[int] | None = None,
    months: Sequence[int] | None = None,
) -> DataFrame:
    """Keep usage rows of the given segments, years and months (``None`` keeps all)."""
    cond = F.lit(True)
    if segments is not None:
        cond = cond & F.col("acorn").isin(list(segments))
    if years is not None:
        cond = cond & F.col("year").isin(list(years))
    if months is not None:
        cond = cond & F.col("month").isin(list(months))
    return usage.where(cond)


def top_per_group(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[Column],
    k: int = 1,
    rank_col: str | None = None,
) -> DataFrame:
    """The first ``k`` rows of each group under ``order`` (a total order gives a fixed answer).

    Spark plans ``row_number() <= k`` as a window group limit that also runs before the
    shuffle, so each task forwards at most ``k`` rows per group.
    """
    w = Window.partitionBy(*by).orderBy(*order)
    ranked = df.withColumn("__rank", F.row_number().over(w)).where(F.col("__rank") <= k)
    if rank_col:
        return ranked.withColumnRenamed("__rank", rank_col)
    return ranked.drop("__rank")


def peak_of_weekday_profile(profile: DataFrame) -> DataFrame:
    """Per segment, the weekday with the highest mean usage; ties go to the lowest weekday."""
    top = top_per_group(profile, ["segment"], [F.desc("avg_kwh"), F.asc("day_of_week")])
    return top.orderBy("segment")


def peak_of_monthly_profile(profile: DataFrame) -> DataFrame:
    """Per segment, the month with the highest mean usage; ties go to the lowest month."""
    top = top_per_group(profile, ["segment"], [F.desc("avg_kwh"), F.asc("month")])
    return top.orderBy("segment")
