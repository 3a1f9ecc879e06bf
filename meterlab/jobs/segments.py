"""Segment analyses: the load step, the enriched usage table and the weekday and month profiles.

Whole-kWh jobs follow the standard load step, which reads energy as an integer before any
mean; the ``*_fractional`` jobs keep fractional kWh. Both fill missing energy with the mean
over the whole readings table before any filter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlab.operators.quality import fill_nulls, impute_mean
from meterlab.plans import profiles as P
from meterlab.plans import readings as R
from meterlab.plans import summary as S
from meterlab.sources.storage import small_tasks, stored_path, write_table
from meterlab.sources.tables import read_households, read_readings
from meterlab.sources.versions import publish_version, write_version

MONTHLY_VIEW = "segment_usage_by_month"


def clean_readings(spark: SparkSession, root: str) -> DataFrame:
    """Parse raw readings, truncate energy to whole kWh, fill gaps with the mean, add calendar fields."""
    return R.clean_readings(read_readings(spark, root), truncate=True)


def store_usage(spark: SparkSession, root: str) -> DataFrame:
    """Write enriched whole-kWh readings partitioned by year and month, and return the stored table.

    Missing energy is null in it and filled as the table is read: the mean that fills it is known only
    once all readings have been read, and so they are read once. Later filters on year and month skip
    whole folders; sorting by segment inside each file lets a segment filter skip row groups too. Each
    month is written by few tasks, a large one as several files.
    """
    usage = R.usage(read_readings(spark, root), read_households(spark, root), truncate=True, fill=False)
    usage = usage.hint("rebalance", "year", "month").sortWithinPartitions("year", "month", "acorn")
    with small_tasks(spark):
        return write_table(usage, stored_path(spark, root, "usage_table"), partition_by=["year", "month"])


def usage_table(spark: SparkSession, root: str) -> DataFrame:
    """Build the cleaned readings enriched with household columns and store them (replacing)."""
    return impute_mean(store_usage(spark, root), ["kwh"]).select(*R.USAGE_COLUMNS)


def usage_summary(spark: SparkSession, root: str) -> DataFrame:
    """Store the summary of all readings per meter, year, month and weekday, from which every profile follows."""
    return write_version(S.usage_summary(read_readings(spark, root)), stored_path(spark, root, "usage_summary"))


def _profiled(spark: SparkSession, root: str, whole: bool, columns: tuple[str, ...] = ("acorn",)) -> DataFrame:
    """The stored summary with segments, which the profiles take."""
    return S.with_segments(usage_summary(spark, root), read_households(spark, root), whole, columns)


def weekday_profile(spark: SparkSession, root: str) -> DataFrame:
    """Mean whole-kWh usage per weekday for segments A to D over 2013 and 2014."""
    return S.weekday_profile(_profiled(spark, root, True))


def peak_weekday(spark: SparkSession, root: str) -> DataFrame:
    """Per segment A to D, the weekday with the highest whole-kWh mean over 2013 and 2014."""
    return P.peak_of_weekday_profile(S.weekday_profile(_profiled(spark, root, True)))


def monthly_profile(spark: SparkSession, root: str, view_name: str = MONTHLY_VIEW) -> DataFrame:
    """Mean whole-kWh usage per month of 2013 for segments A to D, stored and published as a view for charts."""
    months = S.monthly_profile(_profiled(spark, root, True))
    return publish_version(months, stored_path(spark, root, view_name), view_name).orderBy("segment", "month")


def peak_month(spark: SparkSession, root: str) -> DataFrame:
    """Per segment A to D, the 2013 month with the highest whole-kWh mean."""
    return P.peak_of_monthly_profile(S.monthly_profile(_profiled(spark, root, True)))


def selected_months_profile(spark: SparkSession, root: str) -> DataFrame:
    """Mean whole-kWh usage for January to March, 2013 and 2014 pooled, per segment A to D."""
    return S.selected_months_profile(_profiled(spark, root, True))


def weekday_profile_fractional(spark: SparkSession, root: str) -> DataFrame:
    """Weekday profile of segments A to D over 2013 and 2014 with fractional kWh."""
    return S.weekday_profile(_profiled(spark, root, False))


def monthly_profile_fractional(spark: SparkSession, root: str) -> DataFrame:
    """Monthly 2013 profile of segments A to D with fractional kWh."""
    return S.monthly_profile(_profiled(spark, root, False))


def peak_month_fractional(spark: SparkSession, root: str) -> DataFrame:
    """Per segment A to D, the 2013 month with the highest fractional mean."""
    return P.peak_of_monthly_profile(S.monthly_profile(_profiled(spark, root, False)))


def monthly_profile_pivot(spark: SparkSession, root: str) -> DataFrame:
    """Every segment as one row with its twelve fractional monthly 2013 means as columns."""
    return S.monthly_profile_pivot(_profiled(spark, root, False))


def year_over_year_q1(spark: SparkSession, root: str) -> DataFrame:
    """January to March means of 2013 and 2014 side by side per segment A to D (fractional kWh)."""
    return S.year_over_year(_profiled(spark, root, False))


def segment_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Mean 2013 fractional usage per segment, per segment group and overall."""
    return S.segment_rollup(_profiled(spark, root, False, ("acorn_grouped", "acorn")))


def reading_preview(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """The first ``n`` cleaned readings in meter, time and energy order (a fixed preview)."""
    clean = R.clean_readings(read_readings(spark, root), truncate=True)
    return clean.orderBy(
        F.asc("lclid"), F.asc_nulls_last("ts"), F.asc_nulls_last("kwh")
    ).limit(n)


REPORT_COLUMNS = [
    "segment",
    "peak_weekday",
    "peak_weekday_kwh",
    "peak_month",
    "peak_month_kwh",
    "jan_kwh",
    "feb_kwh",
    "mar_kwh",
]


def build_segment_report(rows: DataFrame, weekdays: DataFrame, months: DataFrame, quarter: DataFrame) -> DataFrame:
    """One row per segment A to D that has readings in ``rows``: its peak weekday, peak month and
    January-March means (null where the underlying profile row is absent)."""
    wk = P.peak_of_weekday_profile(weekdays).select(
        "segment",
        F.col("weekday_name").alias("peak_weekday"),
        F.col("avg_kwh").alias("peak_weekday_kwh"),
    )
    mo = P.peak_of_monthly_profile(months).select(
        "segment",
        F.col("month_name").alias("peak_month"),
        F.col("avg_kwh").alias("peak_month_kwh"),
    )
    q = quarter.groupBy("segment").agg(
        *[
            F.max(F.when(F.col("month") == m, F.col("avg_kwh"))).alias(name)
            for m, name in ((1, "jan_kwh"), (2, "feb_kwh"), (3, "mar_kwh"))
        ]
    )
    present = P.filter_cohort(rows, P.DEFAULT_SEGMENTS).select(F.col("acorn").alias("segment")).distinct()
    return (
        present.join(wk, "segment", "left")
        .join(mo, "segment", "left")
        .join(q, "segment", "left")
        .select(*REPORT_COLUMNS)
        .orderBy("segment")
    )


def segment_report(
    spark: SparkSession,
    root: str,
    monthly_view: str = MONTHLY_VIEW,
    usage_view: str = "usage_by_weather_condition",
    temperature_view: str = "temperature_by_weather_condition",
) -> DataFrame:
    """Answer the stated goals in one job for segments A to D.

    Reads the raw readings and households once, to store the usage table. One pass over that table
    sums it up per segment, year, month and weekday; the fill mean, the three profiles and the report
    follow from these few rows and are stored. The monthly profile and the two weather charts are
    published as views.
    """
    from meterlab.jobs import weather as W

    stored = store_usage(spark, root)
    summary = write_table(S.segment_summary(stored), stored_path(spark, root, "segment_summary"))
    rows = S.with_filled_energy(summary, whole=True)
    weekdays = write_table(S.weekday_profile(rows), stored_path(spark, root, "weekday_profile"))
    quarter = write_table(S.selected_months_profile(rows), stored_path(spark, root, "selected_months_profile"))
    months = publish_version(S.monthly_profile(rows), stored_path(spark, root, monthly_view), monthly_view)
    usage = fill_nulls(stored, {"kwh": S.fill_value(summary, whole=True)})
    W.publish_weather_charts(spark, root, usage, usage_view, temperature_view)
    report = build_segment_report(rows, weekdays, months, quarter)
    return write_table(report, stored_path(spark, root, "segment_report")).orderBy("segment")


def segment_report_fractional(spark: SparkSession, root: str) -> DataFrame:
    """The stated-goal report for segments A to D with fractional kWh.

    Read next to ``segment_report``, it shows where reading energy as whole kWh moves a peak
    weekday or month.
    """
    rows = _profiled(spark, root, whole=False)
    return build_segment_report(rows, S.weekday_profile(rows), S.monthly_profile(rows), S.selected_months_profile(rows))
