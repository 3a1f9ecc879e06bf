"""Joins that attach households and weather to readings.

Readings are the fact table and grow without bound; households grow with the number of
meters, and hourly weather is bounded by the time span (one row per hour). Whether a side is
broadcast is left to Spark, which decides by its size in bytes, again at run time; a side above
the limit is joined by a shuffle, where adaptive execution splits a skewed meter's partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlab.functions.calendar import (
    MICROS_PER_HOUR,
    epoch_micros,
    from_epoch_micros,
    hour_start,
)

def join_households(
    readings: DataFrame,
    households: DataFrame,
    cols: list[str] | None = None,
    how: str = "left",
) -> DataFrame:
    """Attach household columns to readings on exact ``lclid``.

    ``how="left"`` keeps readings of unknown meters with null household columns; ``"inner"``
    drops them. The household register must hold each meter once for the row count to be
    preserved.
    """
    cols = cols if cols is not None else ["stdortou", "acorn", "acorn_grouped", "file"]
    dim = households.select("lclid", *cols)
    return readings.join(dim, "lclid", how)


def join_weather(
    readings: DataFrame,
    weather: DataFrame,
    align: str = "exact",
    cols: list[str] | None = None,
    how: str = "left",
) -> DataFrame:
    """Attach hourly weather by time.

    ``align="exact"`` matches a reading's ``ts`` to the weather ``ts`` exactly, so readings at
    half past the hour find nothing. ``align="hour"`` matches the start of the reading's hour.
    Repeated weather hours multiply readings (plain join semantics). Weather is bounded by
    the time span.
    """
    cols = cols if cols is not None else ["temperature", "summary"]
    if align == "exact":
        key = F.col("ts")
    elif align == "hour":
        key = hour_start("ts")
    else:
        raise ValueError(f"unknown alignment {align!r}")
    right = weather.where(F.col("ts").isNotNull()).select(F.col("ts").alias("__wts"), *cols)
    joined = readings.join(right, key == F.col("__wts"), how)
    return joined.drop("__wts")


def asof_weather(
    readings: DataFrame,
    weather: DataFrame,
    tolerance_micros: int = MICROS_PER_HOUR,
) -> DataFrame:
    """Attach the latest weather observed at or before each reading, within the tolerance.

    The weather side must already hold one row per ``ts`` (``weather_dedup``); it is bounded
    by the time span. Because the tolerance is at most one hour, every candidate for a
    reading lies in the reading's own hour or the hour before. The weather side is therefore
    regrouped into one small array of candidates per hour bucket (rows of that hour and the
    previous one); each reading does one hash lookup on its hour and picks the
    latest qualifying candidate with array functions. No
    range join or Python is involved. Adds ``weather_ts``, ``temperature`` and ``summary``.
    """
    if tolerance_micros > MICROS_PER_HOUR:
        raise ValueError("tolerance above one hour needs more candidate buckets")
    w = weather.where(F.col("ts").isNotNull()).select(
        F.struct(
            epoch_micros("ts").alias("us"),
            F.col("ts").alias("weather_ts"),
            F.col("temperature"),
            F.col("summary"),
        ).alias("cand"),
        F.floor(epoch_micros("ts") / MICROS_PER_HOUR).alias("__own"),
    )
    by_bucket = (
        w.select("cand", F.explode(F.array(F.col("__own"), F.col("__own") + 1)).alias("__bucket"))
        .groupBy("__bucket")
        .agg(F.collect_list("cand").alias("__cands"))
    )
    us = epoch_micros("ts")
    keyed = readings.withColumn("__bucket", F.floor(us / MICROS_PER_HOUR))
    joined = keyed.join(by_bucket, "__bucket", "left")
    best = F.array_max(
        F.filter(
            F.col("__cands"),
            lambda c: (c["us"] <= us) & (c["us"] > us - F.lit(tolerance_micros)),
        )
    )
    return joined.withColumn("__best", best).withColumns(
        {
            "weather_ts": F.col("__best.weather_ts"),
            "temperature": F.col("__best.temperature"),
            "summary": F.col("__best.summary"),
        }
    ).drop("__bucket", "__cands", "__best")


__all__ = [
    "asof_weather",
    "from_epoch_micros",
    "join_households",
    "join_weather",
]
