"""How a home compares: with its peers, with its own past, and as part of figures that may be published."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterlab.functions import half_hour_of_day, is_half_hour_grid, parse_energy
from meterlab.operators.daymask import HALF_HOURS_PER_DAY
from meterlab.plans.profiles import top_per_group
from meterlab.sources.storage import checkpointed

#: Homes are ranked within bins of this many kWh a day, so that no task holds a whole segment.
BIN_KWH = 0.25
#: A difference of daily kWh up to this is no difference.
EQUAL_KWH = 0.000001
MONTH = ["acorn", "year", "month"]


def household_peer_report(monthly: DataFrame, households: DataFrame) -> DataFrame:
    """Per household and month, its daily energy next to that of all other homes of its segment.

    ``monthly`` has ``lclid, year, month, n_readings, total_kwh``. ``peer_kwh`` is the median of the
    others and ``share_lower`` the share of them that used less. The others of a home are its segment
    without itself, so their median is one of the three middle values of the segment, or a mean of two.
    """
    rows = monthly.join(households.select("lclid", "acorn"), "lclid").withColumn("daily_kwh", HALF_HOURS_PER_DAY * F.col("total_kwh") / F.col("n_readings"))
    bin_of = lambda kwh: F.floor(kwh / BIN_KWH)
    # A home just below the next bin is not lower than one just inside it, so it is shown there too.
    bins = F.array_distinct(F.array(bin_of(F.col("daily_kwh")), bin_of(F.col("daily_kwh") + EQUAL_KWH)))
    placed = rows.where(F.col("acorn").isNotNull()).withColumn("bin", F.explode(bins)).withColumn("guest", F.col("bin") != bin_of(F.col("daily_kwh")))

    before = Window.partitionBy(*MONTH).orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    sizes = placed.groupBy(*MONTH, "bin").agg(F.count_if(~F.col("guest")).alias("homes"), F.count_if("guest").alias("guests"))
    sizes = sizes.withColumns({
        "ahead": F.coalesce(F.sum("homes").over(before), F.lit(0)) - F.col("guests"),
        "n_homes": F.sum("homes").over(Window.partitionBy(*MONTH))})
    in_bin = "PARTITION BY acorn, year, month, bin ORDER BY daily_kwh"
    ranked = placed.join(sizes.select(*MONTH, "bin", "ahead", "n_homes"), [*MONTH, "bin"]).withColumns({
        "rank": F.col("ahead") + F.expr(f"row_number() OVER ({in_bin})"),
        "lower": F.col("ahead") + F.expr(f"count(*) OVER ({in_bin} RANGE BETWEEN UNBOUNDED PRECEDING AND {EQUAL_KWH}D PRECEDING)")}).where(~F.col("guest"))

    middle = F.floor(F.col("n_homes") / 2)
    at = lambda step: F.max(F.when(F.col("rank") == middle + step, F.col("daily_kwh"))).alias(f"middle_{step}")
    middles = ranked.groupBy(*MONTH).agg(at(0), at(1), at(2))
    # Without the home itself, every value from its rank on moves up by one place.
    other = lambda step: F.when(middle + step < F.col("rank"), F.col(f"middle_{step}")).otherwise(F.col(f"middle_{step + 1}"))
    peers = F.col("n_homes") - 1
    median = F.when(peers % 2 == 1, other(0)).otherwise((other(0) + other(1)) / 2)
    known = ranked.join(middles, MONTH).select(
        "lclid", "year", "month", "acorn", "n_readings", "daily_kwh", peers.alias("n_peers"),
        F.when(peers > 0, median).alias("peer_kwh"), F.try_divide(F.col("lower").cast("double"), peers).alias("share_lower"))
    alone = rows.where(F.col("acorn").isNull()).select(
        "lclid", "year", "month", "acorn", "n_readings", "daily_kwh", F.lit(0).cast("long").alias("n_peers"),
        F.lit(None).cast("double").alias("peer_kwh"), F.lit(None).cast("double").alias("share_lower"))
    return known.unionByName(alone)


def publishable_load_curves(grid: DataFrame, households: DataFrame, least_homes: int = 10) -> DataFrame:
    """Monthly load curves in which every figure covers at least ``least_homes`` homes.

    Segments with fewer are pooled by segment group, and what is then still too small in one last pool.
    Readings are first reduced to one row per meter, month and half hour; a meter is in one segment, so
    homes can be added up from there on.
    """
    slot = ["year", "month", "half_hour"]
    meters = grid.groupBy("lclid", F.year("ts").alias("year"), F.month("ts").alias("month"), half_hour_of_day("ts").alias("half_hour")).agg(
        F.sum("kwh").alias("kwh"), F.count(F.lit(1)).alias("n"))
    rows = meters.join(households.select("lclid", "acorn_grouped", "acorn"), "lclid")
    rows = checkpointed(rows.groupBy(*slot, "acorn_grouped", "acorn").agg(F.count(F.lit(1)).alias("n_meters"), F.sum("kwh").alias("kwh"), F.sum("n").alias("n")))
    published = None
    for level, keys in (("segment", ["acorn_grouped", "acorn"]), ("group", ["acorn_grouped"]), ("all", [])):
        rows = rows.groupBy(*slot, *keys).agg(*[F.sum(c).alias(c) for c in ("n_meters", "kwh", "n")])
        names = [F.col(c) if c in keys else F.lit(None).cast("string").alias(c) for c in ("acorn_grouped", "acorn")]
        large = rows.where(F.col("n_meters") >= least_homes).select(*slot, F.lit(level).alias("level"), *names, "n_meters", (F.col("kwh") / F.col("n")).alias("avg_kwh"))
        published = large if published is None else published.unionByName(large)
        rows = rows.where(F.col("n_meters") < least_homes)
    return published


def usage_level_shifts(daily: DataFrame, least_days: int = 7, least_change: float = 0.001) -> DataFrame:
    """Per meter, the day on which its usage moved most clearly to a new level.

    A day's level is the meter's mean usage over that of all meters on the day, which takes out season
    and weather. The split of its days explains most when the levels vary least within both parts.
    Windows run over one meter's days. Meters whose levels all lie within ``least_change`` have no row.
    """
    others = daily.groupBy("day").agg(F.avg("mean_kwh").alias("all_kwh")).where("all_kwh > 0")
    levels = daily.join(others, "day").select("lclid", "day", (F.col("mean_kwh") / F.col("all_kwh")).alias("level"))
    whole = Window.partitionBy("lclid")
    earlier = whole.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    levels = levels.withColumns({
        "days": F.count(F.lit(1)).over(whole), "mean": F.avg("level").over(whole), "spread": F.max("level").over(whole) - F.min("level").over(whole),
        "n_before": F.count(F.lit(1)).over(earlier), "level_before": F.avg("level").over(earlier)})
    n_after = F.col("days") - F.col("n_before")
    levels = levels.withColumns({"n_after": n_after, "level_after": (F.col("mean") * F.col("days") - F.coalesce(F.col("level_before") * F.col("n_before"), F.lit(0.0))) / n_after})
    squares = F.sum((F.col("level") - F.col("mean")) ** 2).over(whole)
    between = F.col("n_before") * F.col("n_after") / F.col("days") * (F.col("level_after") - F.col("level_before")) ** 2
    splits = levels.withColumn("explained", F.try_divide(between, squares)).where((F.col("n_before") >= least_days) & (F.col("n_after") >= least_days) & (F.col("spread") > least_change))
    best = top_per_group(splits, ["lclid"], [F.desc(F.round("explained", 9)), F.asc("day")])
    return best.select("lclid", F.col("day").alias("shift_day"), "n_before", "n_after", "level_before", "level_after", "explained")


def month_total_revisions(versions: DataFrame, days_after: tuple[int, ...] = (1, 7, 14, 28)) -> DataFrame:
    """Each month's energy total as it stood some days after the month, next to today's.

    ``versions`` has ``lclid, ts, received_at, energy_text``, one row per delivery of a reading. Of each
    half hour the latest version known at each date is picked in one aggregation.
    """
    month = F.trunc("ts", "month")
    known_at = lambda days: F.date_add(F.add_months(month, 1), days).cast("timestamp_ntz")
    version = F.struct("received_at", "energy_text")
    latest = versions.where(is_half_hour_grid("ts")).groupBy("lclid", "ts").agg(
        F.max(version).alias("final"), *[F.max(F.when(F.col("received_at") < known_at(d), version)).alias(f"after_{d}") for d in days_after])
    names = ["final", *[f"after_{d}" for d in days_after]]
    kwh = latest.select(month.alias("first"), *[parse_energy(F.col(f"{name}.energy_text")).alias(name) for name in names])
    totals = kwh.groupBy("first").agg(*[x for name in names for x in (F.count(name).alias(f"n_{name}"), F.coalesce(F.sum(name), F.lit(0.0)).alias(f"kwh_{name}"))])
    stood = F.explode(F.array(*[
        F.struct(F.lit(d).alias("days_after"), F.date_add(F.add_months("first", 1), d).cast("timestamp_ntz").alias("known_at"), F.col(f"n_after_{d}").alias("n_readings"), F.col(f"kwh_after_{d}").alias("total_kwh"))
        for d in days_after]))
    return totals.select("first", stood.alias("s"), "n_final", "kwh_final").select(
        F.year("first").alias("year"), F.month("first").alias("month"), "s.*", F.col("n_final").alias("final_n_readings"), F.col("kwh_final").alias("final_kwh"))
