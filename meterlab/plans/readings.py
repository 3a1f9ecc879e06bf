"""Loading steps for the raw half-hourly readings.

``clean_readings`` is the load step every segment analysis starts from: parse the time,
read energy (truncated to whole kWh, or kept fractional), fill missing energy with the
table-wide mean and add calendar fields. ``usage`` then attaches the household register.
The other functions here are the typed, validated and deduplicated views of the same raw
table that the meter-level analyses use.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlab.functions import (
    calendar_fields,
    energy_is_number,
    parse_energy,
    parse_reading_time,
    reading_time_on_grid,
    trimmed_energy_text,
    truncate_energy,
)
from meterlab.operators.dedup import keep_latest
from meterlab.operators.enrich import join_households
from meterlab.operators.quality import impute_mean

CLEAN_COLUMNS = [
    "lclid",
    "ts",
    "kwh",
    "year",
    "month",
    "day_of_week",
    "day_of_month",
    "weekday_name",
    "month_name",
]
HOUSEHOLD_COLUMNS = ["stdortou", "acorn", "acorn_grouped", "file"]
USAGE_COLUMNS = CLEAN_COLUMNS + HOUSEHOLD_COLUMNS


def energy_value(raw_col: str = "energy_kwh_hh", truncate: bool = True) -> Column:
    """Energy as the loaders read it: whole kWh (``int``) when truncating, else ``double``."""
    return truncate_energy(raw_col) if truncate else parse_energy(raw_col)


def parse_readings(raw: DataFrame, truncate: bool = True) -> DataFrame:
    """``(lclid, ts, kwh)`` parsed from raw readings, missing energy left null."""
    return raw.select(
        "lclid",
        parse_reading_time("tstp").alias("ts"),
        energy_value("energy_kwh_hh", truncate).alias("kwh"),
    )


def add_calendar(df: DataFrame, ts: str = "ts") -> DataFrame:
    return df.withColumns(calendar_fields(ts))


def clean_readings(raw: DataFrame, truncate: bool = True, fill: bool = True) -> DataFrame:
    """Parsed readings with calendar fields and missing energy filled by the table-wide mean.

    ``truncate=True`` reads energy as whole kWh (the fill value is then the mean of the
    whole-kWh values, truncated); ``truncate=False`` keeps fractions. The mean is taken over
    every row of ``raw`` before any filter. Repeated rows stay.
    """
    parsed = parse_readings(raw, truncate)
    if fill:
        parsed = impute_mean(parsed, ["kwh"])
    return add_calendar(parsed).select(*CLEAN_COLUMNS)


def usage(raw: DataFrame, households: DataFrame, truncate: bool = True, fill: bool = True) -> DataFrame:
    """Cleaned readings with the household columns attached on exact ``lclid`` (left join)."""
    return join_households(clean_readings(raw, truncate, fill), households, HOUSEHOLD_COLUMNS).select(
        *USAGE_COLUMNS
    )


def typed_readings(raw: DataFrame) -> DataFrame:
    """``(lclid, ts, kwh, block, received_at)`` with fractional energy and null for bad times."""
    return raw.select(
        "lclid",
        parse_reading_time("tstp").alias("ts"),
        parse_energy("energy_kwh_hh").alias("kwh"),
        "block",
        "received_at",
    )


# Validation rules in the order they are checked; the first failing rule names the row.
VALIDATION_RULES = ["bad_time", "bad_energy", "negative_energy", "off_grid", "unknown_meter"]


def with_validation_reason(raw: DataFrame, households: DataFrame) -> DataFrame:
    """Raw rows with ``reason``: the first failing rule, or ``ok`` when all rules pass.

    ``unknown_meter`` is decided by a left join against the distinct register ids, so the
    raw rows are never duplicated.
    """
    known = households.select("lclid").distinct().withColumn("__known", F.lit(True))
    ts = parse_reading_time("tstp")
    value = parse_energy("energy_kwh_hh")
    reason = (
        F.when(ts.isNull(), F.lit("bad_time"))
        .when(~energy_is_number("energy_kwh_hh"), F.lit("bad_energy"))
        .when(value < 0, F.lit("negative_energy"))
        .when(~reading_time_on_grid("tstp"), F.lit("off_grid"))
        .when(F.col("__known").isNull(), F.lit("unknown_meter"))
        .otherwise(F.lit("ok"))
    )
    joined = raw.join(known, "lclid", "left")
    return joined.withColumn("reason", reason).select(*raw.columns, "reason")


def versions_by(raw: DataFrame, extra: list[str], gathered: bool = False) -> DataFrame:
    """One row per (lclid, ts) and value of the ``extra`` columns: the latest received version.

    Ties on ``received_at`` go to the energy text (white space removed) that sorts last,
    nulls first. Rows whose time does not parse are dropped. Returns
    ``(lclid, ts, kwh, received_at, energy_text, *extra)``; ``energy_text`` is the kept row's trimmed
    text, for analyses that need the value exactly as written. With ``gathered`` rows move once, to
    the task of their ``extra`` values, where the result stays.
    """
    versions = raw.select(
        "lclid",
        parse_reading_time("tstp").alias("ts"),
        "received_at",
        trimmed_energy_text("energy_kwh_hh").alias("energy_text"),
        *extra,
    ).where(F.col("ts").isNotNull())
    if gathered:
        versions = versions.repartition(*extra)
    order = ["received_at", "energy_text"]
    latest = keep_latest(versions, ["lclid", "ts", *extra], order, order)
    return latest.select("lclid", "ts", parse_energy("energy_text").alias("kwh"), *order, *extra)


def latest_versions(raw: DataFrame, grid_only: bool = False) -> DataFrame:
    """One row per (lclid, ts), as in ``versions_by``.

    With ``grid_only`` only versions on a whole half hour are kept; that test reads the raw text,
    before the deduplication shuffle.
    """
    return versions_by(raw.where(reading_time_on_grid("tstp")) if grid_only else raw, [])


def dedup_readings(raw: DataFrame) -> DataFrame:
    """One row per (lclid, ts) holding the latest received version: ``(lclid, ts, kwh, received_at)``."""
    return latest_versions(raw).drop("energy_text")


def grid_readings(raw: DataFrame, require_kwh: bool = True) -> DataFrame:
    """Deduplicated readings on a whole half hour; with ``require_kwh`` only non-null energy.

    Returns ``(lclid, ts, kwh, received_at, energy_text)``. The grid test reads the raw
    text before the deduplication shuffle.
    """
    deduped = latest_versions(raw, grid_only=True)
    if require_kwh:
        deduped = deduped.where(F.col("kwh").isNotNull())
    return deduped
