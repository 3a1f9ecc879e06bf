"""Half hours of a meter's day as the bits of one number.

Questions about which half hours were reported, zero or in use need no readings in order, only one
row per meter and day with a 48-bit mask. The masks are combined before the shuffle, so a busy
meter costs no more than a quiet one, and what is left per meter is bounded by the time span.
Half hours are counted from 1970-01-01 00:00.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterlab.functions import from_epoch_micros, half_hour_of_day
from meterlab.functions.calendar import MICROS_PER_HALF_HOUR

HALF_HOURS_PER_DAY = 48


def half_hour_start(number: str | Column) -> Column:
    """The wall-clock time at which a half hour, given by its number, starts."""
    return from_epoch_micros((F.col(number) if isinstance(number, str) else number) * F.lit(MICROS_PER_HALF_HOUR))


def day_masks(readings: DataFrame, conditions: dict[str, Column]) -> DataFrame:
    """``lclid, first`` and one mask per condition, for every meter and day with readings.

    ``first`` is the number of the day's first half hour. A bit is set where any reading of the
    half hour meets the condition, so repeated readings change nothing.
    """
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), half_hour_of_day("ts"))
    first = F.datediff(F.to_date("ts"), F.lit("1970-01-01").cast("date")).cast("long") * HALF_HOURS_PER_DAY
    return readings.groupBy("lclid", first.alias("first")).agg(
        *[F.bit_or(F.when(c, bit).otherwise(F.lit(0).cast("long"))).alias(name) for name, c in conditions.items()]
    )


def runs_in_days(days: DataFrame, mask: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """``lclid, start, end`` of every run of set bits, cut at midnight, with the columns ``keep``."""
    m = F.col(mask)
    places = F.sequence(F.lit(0), F.lit(HALF_HOURS_PER_DAY - 1))
    starts = F.filter(places, lambda i: F.getbit(m.bitwiseAND(F.bitwise_not(F.shiftleft(m, 1))), i) == 1)
    ends = F.filter(places, lambda i: F.getbit(m.bitwiseAND(F.bitwise_not(F.shiftright(m, 1))), i) == 1)
    runs = days.where(m != 0).select("lclid", "first", *keep, F.explode(F.arrays_zip(starts.alias("s"), ends.alias("e"))).alias("run"))
    return runs.select("lclid", (F.col("first") + F.col("run.s")).alias("start"), (F.col("first") + F.col("run.e")).alias("end"), *keep)



def joined_runs(runs: DataFrame) -> DataFrame:
    """``runs`` with those that follow each other without a break, as at midnight, made one."""
    in_order = Window.partitionBy("lclid").orderBy("start")
    breaks = (F.col("start") - F.lag("end").over(in_order) > 1).cast("int")
    numbered = runs.withColumn("break", F.coalesce(breaks, F.lit(0))).withColumn("run", F.sum("break").over(in_order))
    return numbered.groupBy("lclid", "run").agg(F.min("start").alias("start"), F.max("end").alias("end")).drop("run")


def gaps_between(runs: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """``lclid, start, end, n`` of the half hours between one run of a meter and the next.

    For each column in ``carry`` the result has the run's value before the gap (``before_*``) and after it.
    """
    in_order = Window.partitionBy("lclid").orderBy("start")
    both = runs.withColumns({"before": F.lag("end").over(in_order)} | {f"before_{c}": F.lag(c).over(in_order) for c in carry})
    n = F.col("start") - F.col("before") - 1
    return both.where(n > 0).select(
        "lclid", (F.col("before") + 1).alias("start"), (F.col("start") - 1).alias("end"), n.alias("n"),
        *carry, *[f"before_{c}" for c in carry])
