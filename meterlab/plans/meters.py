"""Meter-level analyses over deduplicated half-hourly grid readings.

Most of these start from ``grid``: one row per meter and half hour (latest received
version), on a whole half hour, with non-null energy. Per-meter results are aggregations
(map-side combined, so a busy meter collapses early); ordered questions (gaps, zero runs,
interpolation) use the bucketed neighbour operators of ``meterlab.operators.series`` so no
task ever holds a whole meter's history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterlab.functions import epoch_micros, from_epoch_micros, half_hour_of_day, hour_start, parse_day
from meterlab.functions.calendar import MICROS_PER_HALF_HOUR
from meterlab.operators.daymask import HALF_HOURS_PER_DAY, day_masks, gaps_between, half_hour_start, joined_runs, runs_in_days
from meterlab.operators.series import with_neighbour
from meterlab.plans.profiles import top_per_group

# Evening peak: half hours starting 16:00 up to 19:30.
EVENING_PEAK_SLOTS = (32, 40)


def daily_usage(grid: DataFrame) -> DataFrame:
    """Per meter and calendar day: half hours counted, total, minimum, maximum and mean energy."""
    return (
        grid.groupBy("lclid", F.to_date("ts").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("n_readings"),
            F.sum("kwh").alias("total_kwh"),
            F.min("kwh").alias("min_kwh"),
            F.max("kwh").alias("max_kwh"),
        )
        .withColumn("mean_kwh", F.col("total_kwh") / F.col("n_readings"))
    )


def monthly_meter_usage(grid: DataFrame) -> DataFrame:
    """Per meter, year and month: reading count and total energy."""
    return grid.groupBy("lclid", F.year("ts").alias("year"), F.month("ts").alias("month")).agg(
        F.count(F.lit(1)).alias("n_readings"), F.sum("kwh").alias("total_kwh")
    )


def hourly_usage(grid: DataFrame) -> DataFrame:
    """Per meter and hour: how many half hours it has (1 or 2) and their total energy."""
    return grid.groupBy("lclid", hour_start("ts").alias("hour_ts")).agg(
        F.count(F.lit(1)).cast("int").alias("n_halves"), F.sum("kwh").alias("total_kwh")
    )


def meter_coverage(grid_any: DataFrame) -> DataFrame:
    """First and last half hour per meter and the share of half hours in between with energy.

    ``grid_any`` holds deduplicated grid readings with any energy (null included).
    """
    agg = grid_any.groupBy("lclid").agg(
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.count("kwh").alias("n_present"),
    )
    n_expected = (
        (epoch_micros("last_ts") - epoch_micros("first_ts")) / MICROS_PER_HALF_HOUR + 1
    ).cast("long")
    return agg.select(
        "lclid",
        "first_ts",
        "last_ts",
        n_expected.alias("n_expected"),
        "n_present",
        (F.col("n_present") / n_expected).alias("completeness"),
    )


def meter_gaps(grid_any: DataFrame) -> DataFrame:
    """Every run of missing half hours inside each meter's reporting window.

    ``grid_any`` may repeat a half hour: only which half hours occur matters, so the readings
    need no deduplication.
    """
    runs = runs_in_days(day_masks(grid_any, {"reported": F.lit(True)}), "reported")
    return gaps_between(runs).select(
        "lclid", half_hour_start("start").alias("gap_start"), half_hour_start("end").alias("gap_end"), F.col("n").alias("n_missing")
    )


def gap_fill_interpolation(grid: DataFrame) -> DataFrame:
    """A complete half-hourly series per meter, missing half hours interpolated linearly.

    Every reading is found with the one before it (``with_neighbour``) and expanded into itself and the
    missing half hours between both, so the readings are worked out once; the output grows only with
    the series it must produce.
    """
    keyed = grid.select("lclid", epoch_micros("ts").alias("us"), "kwh")
    pairs = with_neighbour(keyed, ["lclid"], "us", ["kwh"], "previous", "prev_")
    first = F.coalesce(F.col("prev_us") + MICROS_PER_HALF_HOUR, F.col("us"))
    series = pairs.withColumn("t", F.explode(F.sequence(first, F.col("us"), F.lit(MICROS_PER_HALF_HOUR))))
    filled = F.col("t") < F.col("us")
    a, ta = F.col("prev_kwh"), F.col("prev_us")
    between = a + (F.col("kwh") - a) * (F.col("t") - ta) / (F.col("us") - ta)
    return series.select("lclid", from_epoch_micros("t").alias("ts"), F.when(filled, between).otherwise(F.col("kwh")).alias("kwh"), filled.alias("filled"))


def zero_usage_runs(grid: DataFrame, min_halves: int = 4) -> DataFrame:
    """Stretches of at least ``min_halves`` consecutive half hours where a meter reports 0 kWh."""
    runs = joined_runs(runs_in_days(day_masks(grid, {"zero": F.col("kwh") == 0}), "zero"))
    n = F.col("end") - F.col("start") + 1
    return runs.where(n >= min_halves).select(
        "lclid", half_hour_start("start").alias("run_start"), half_hour_start("end").alias("run_end"), n.alias("n_halves")
    )


def vacancy_periods(readings: DataFrame, min_halves: int = HALF_HOURS_PER_DAY) -> DataFrame:
    """Periods of at least ``min_halves`` half hours in which a meter shows no use.

    A half hour is in use if any of its readings is above zero; zero, negative, null and missing
    ones are quiet, so zeros on both sides of a silence form one period. Periods stay inside the
    time from the meter's first reading to its last. ``n_reported`` counts the half hours of a
    period that have energy at all.
    """
    kwh = F.col("kwh")
    days = day_masks(readings, {"seen": F.lit(True), "reported": kwh.isNotNull(), "used": F.coalesce(kwh > 0, F.lit(False))})
    earlier = Window.partitionBy("lclid").orderBy("first").rowsBetween(Window.unboundedPreceding, -1)
    days = days.withColumn("total", F.coalesce(F.sum(F.bit_count("reported")).over(earlier), F.lit(0)).cast("long"))
    # ``upto`` and ``below``: half hours with energy up to the end of a run, and before its start.
    place = lambda c: (F.col(c) - F.floor(F.col(c) / HALF_HOURS_PER_DAY) * HALF_HOURS_PER_DAY).cast("int")
    lower = lambda bits: F.call_function("shiftleft", F.lit(1).cast("long"), bits) - 1
    count = lambda bits: F.col("total") + F.bit_count(F.col("reported").bitwiseAND(lower(bits)))
    used = runs_in_days(days, "used", ("reported", "total")).select(
        "lclid", "start", "end", count(place("start")).alias("below"), count(place("end") + 1).alias("upto"))
    # The half hours just outside a meter's readings close its first and last period.
    seen = runs_in_days(days, "seen").groupBy("lclid").agg(F.min("start").alias("a"), F.max("end").alias("b"))
    whole = days.groupBy("lclid").agg(F.sum(F.bit_count("reported")).cast("long").alias("all"))
    none = F.lit(0).cast("long")
    edge = lambda at, n: F.struct(at.alias("start"), at.alias("end"), n.alias("below"), n.alias("upto"))
    edges = seen.join(whole, "lclid").select("lclid", F.explode(F.array(edge(F.col("a") - 1, none), edge(F.col("b") + 1, F.col("all")))).alias("e"))
    periods = gaps_between(used.unionByName(edges.select("lclid", "e.*")), ("below", "upto")).where(F.col("n") >= min_halves)
    return periods.select(
        "lclid", half_hour_start("start").alias("period_start"), half_hour_start("end").alias("period_end"),
        F.col("n").alias("n_halves"), (F.col("below") - F.col("before_upto")).alias("n_reported"))


def off_grid_readings(typed: DataFrame) -> DataFrame:
    """Meters with rows off the half-hour grid: rows with a time, off-grid rows and their share."""
    rows = typed.where(F.col("ts").isNotNull())
    off = F.pmod(epoch_micros("ts"), F.lit(MICROS_PER_HALF_HOUR)) != 0
    agg = rows.groupBy("lclid").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(off).alias("n_off_grid")
    )
    return agg.where(F.col("n_off_grid") > 0).withColumn(
        "off_grid_share", F.col("n_off_grid") / F.col("n_rows")
    )


def with_households(grid: DataFrame, households: DataFrame, cols: list[str]) -> DataFrame:
    """Grid readings of known meters with the given household columns (inner join)."""
    dim = households.select("lclid", *cols)
    return grid.join(dim, "lclid", "inner")


def _per_meter_then_register(
    grid: DataFrame,
    households: DataFrame,
    keys: dict[str, Column],
    register_cols: list[str],
    register_filter: Column | None = None,
) -> DataFrame:
    """Grid readings reduced to ``(lclid, *keys, __s, __n)`` and joined to the register.

    Sums and counts are taken per meter first (combined map-side, so a busy meter collapses
    early) and only those rows meet the register; means over readings are then
    ``sum(__s) / sum(__n)``. Meters without a register row drop out, as in an inner join.
    """
    sums = grid.groupBy("lclid", *[c.alias(k) for k, c in keys.items()]).agg(
        F.sum("kwh").alias("__s"), F.count(F.lit(1)).alias("__n")
    )
    dim = households if register_filter is None else households.where(register_filter)
    return sums.join(dim.select("lclid", *register_cols), "lclid", "inner")


def _mean() -> Column:
    return F.try_divide(F.sum("__s"), F.sum("__n"))


def segment_load_curve(grid: DataFrame, households: DataFrame) -> DataFrame:
    """Mean usage per segment and half hour of the day (0 to 47)."""
    joined = _per_meter_then_register(grid, households, {"half_hour": half_hour_of_day("ts")}, ["acorn"])
    return joined.groupBy("acorn", "half_hour").agg(
        F.sum("__n").alias("n_readings"), _mean().alias("avg_kwh")
    )


def weekday_weekend_load_curve(grid: DataFrame, households: DataFrame) -> DataFrame:
    """Mean usage per segment group, weekday or weekend, and half hour of the day."""
    dow = F.dayofweek("ts")
    day_type = F.when(dow.isin(1, 7), F.lit("weekend")).otherwise(F.lit("weekday"))
    keys = {"day_type": day_type, "half_hour": half_hour_of_day("ts")}
    joined = _per_meter_then_register(grid, households, keys, ["acorn_grouped"])
    return joined.groupBy("acorn_grouped", "day_type", "half_hour").agg(
        F.sum("__n").alias("n_readings"), _mean().alias("avg_kwh")
    )


def tariff_load_curve(grid: DataFrame, households: DataFrame) -> DataFrame:
    """Load shape of standard and time-of-use households, half hour by half hour.

    After the per-meter reduction each row is one meter, so distinct meters are a count.
    """
    joined = _per_meter_then_register(
        grid, households, {"half_hour": half_hour_of_day("ts")}, ["stdortou"], F.col("stdortou").isin("Std", "ToU")
    )
    return joined.groupBy("stdortou", "half_hour").agg(
        F.sum("__n").alias("n_readings"),
        F.count(F.lit(1)).alias("n_meters"),
        _mean().alias("avg_kwh"),
    )


def peak_half_hour(curve: DataFrame) -> DataFrame:
    """Per segment, the half hour with the highest mean usage; ties go to the earliest."""
    top = top_per_group(curve, ["acorn"], [F.desc("avg_kwh"), F.asc("half_hour")])
    return top.select("acorn", "half_hour", "avg_kwh")


def peak_demand_per_meter(grid: DataFrame) -> DataFrame:
    """Each meter's highest reading and the earliest time it occurred (one aggregation)."""
    best = grid.groupBy("lclid").agg(
        F.min(F.struct((-F.col("kwh")).alias("neg"), F.col("ts").alias("ts"))).alias("__p")
    )
    return best.select("lclid", (-F.col("__p.neg")).alias("peak_kwh"), F.col("__p.ts").alias("peak_ts"))


def load_factor(grid: DataFrame) -> DataFrame:
    """Per meter, mean over peak half-hourly usage, for meters whose peak is above zero."""
    agg = grid.groupBy("lclid").agg(
        F.count(F.lit(1)).alias("n_readings"),
        F.avg("kwh").alias("mean_kwh"),
        F.max("kwh").alias("max_kwh"),
    )
    return agg.where(F.col("max_kwh") > 0).withColumn(
        "load_factor", F.col("mean_kwh") / F.col("max_kwh")
    )


def top_meters_per_segment(grid: DataFrame, households: DataFrame, year: int = 2013, k: int = 10) -> DataFrame:
    """The ``k`` highest-consuming meters of each segment in ``year``, by total energy.

    Totals are computed per meter before the register is joined; ranking keeps ``k`` rows per
    segment, limited before the shuffle.
    """
    rows = grid.where(F.year("ts") == year)
    joined = _per_meter_then_register(rows, households, {}, ["acorn"])
    per_meter = joined.select("acorn", "lclid", F.col("__s").alias("total_kwh"), F.col("__n").alias("n_readings"))
    top = top_per_group(
        per_meter, ["acorn"], [F.desc("total_kwh"), F.asc("lclid")], k, rank_col="rank"
    )
    return top.select("acorn", F.col("rank").cast("int"), "lclid", "total_kwh", "n_readings")


def rolling_7day_usage(daily: DataFrame) -> DataFrame:
    """Per meter and day, the daily total and the mean of the totals of the trailing 7 days.

    The window runs over daily rows, at most one per day of the span for any meter, so even
    the busiest meter's partition is bounded by time, not by readings.
    """
    day_no = F.datediff("day", F.lit("1970-01-01").cast("date"))
    w = Window.partitionBy("lclid").orderBy(day_no).rangeBetween(-6, 0)
    return daily.select(
        "lclid",
        "day",
        "total_kwh",
        F.count(F.lit(1)).over(w).cast("int").alias("n_days"),
        F.avg("total_kwh").over(w).alias("avg_7d"),
    )


def evening_peak_share(grid: DataFrame) -> DataFrame:
    """Per meter and month: total energy, energy in the 16:00-20:00 peak and the peak share."""
    slot = half_hour_of_day("ts")
    in_peak = (slot >= EVENING_PEAK_SLOTS[0]) & (slot < EVENING_PEAK_SLOTS[1])
    agg = grid.groupBy("lclid", F.year("ts").alias("year"), F.month("ts").alias("month")).agg(
        F.sum("kwh").alias("total_kwh"),
        F.coalesce(F.sum(F.when(in_peak, F.col("kwh"))), F.lit(0.0)).alias("peak_kwh"),
    )
    share = F.when(F.col("total_kwh") > 0, F.col("peak_kwh") / F.col("total_kwh"))
    return agg.withColumn("peak_share", share)


def tou_peak_share_by_month(grid: DataFrame, households: DataFrame) -> DataFrame:
    """Evening-peak share per tariff and month, from summed energy (never averaged shares)."""
    per_meter = evening_peak_share(grid)
    dim = households.where(F.col("stdortou").isin("Std", "ToU")).select("lclid", "stdortou")
    joined = per_meter.join(dim, "lclid", "inner")
    agg = joined.groupBy("stdortou", "year", "month").agg(
        F.count(F.lit(1)).alias("n_meters"),
        F.sum("total_kwh").alias("total_kwh"),
        F.sum("peak_kwh").alias("peak_kwh"),
    )
    share = F.when(F.col("total_kwh") > 0, F.col("peak_kwh") / F.col("total_kwh"))
    return agg.withColumn("peak_share", share)


def reading_histogram(grid: DataFrame, households: DataFrame) -> DataFrame:
    """Readings per segment group in 0.1 kWh bins, binned from the value exactly as written."""
    # The bin is read off the digits, since a number type would round long texts.
    digits = F.ltrim("energy_text", F.lit("+-"))
    whole = F.coalesce(F.substring_index(digits, ".", 1).try_cast("int"), F.lit(0))
    tenths = F.coalesce(F.regexp_extract(digits, r"\.(\d)", 1).try_cast("int"), F.lit(0))
    b = whole * 10 + tenths
    rows = grid.where(F.col("kwh") >= 0)
    joined = _per_meter_then_register(rows, households, {"bin_tenths": b}, ["acorn_grouped"])
    return joined.groupBy("acorn_grouped", "bin_tenths").agg(F.sum("__n").alias("n_readings"))


def anomalous_readings(typed_raw: DataFrame, threshold: float = 4.0) -> DataFrame:
    """Readings more than ``threshold`` population standard deviations from their meter's mean.

    Per-meter statistics are one aggregation; they are joined back on ``lclid`` (broadcast
    when small, else a shuffle join where adaptive execution splits a busy meter).
    """
    rows = typed_raw.where(F.col("kwh").isNotNull())
    stats = rows.groupBy("lclid").agg(
        F.avg("kwh").alias("meter_mean"), F.stddev_pop("kwh").alias("meter_sd")
    )
    joined = rows.join(stats, "lclid")
    flagged = joined.where(
        (F.col("meter_sd") > 0)
        & (F.abs(F.col("kwh") - F.col("meter_mean")) > F.lit(threshold) * F.col("meter_sd"))
    )
    return flagged.select(
        "lclid",
        "tstp",
        "kwh",
        "meter_mean",
        "meter_sd",
        ((F.col("kwh") - F.col("meter_mean")) / F.col("meter_sd")).alias("z"),
    )


def consumption_percentiles(enriched: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of readings per segment group.

    ``percentile_approx`` keeps a mergeable sketch per group (partial aggregation), with
    rank error about ``1 / accuracy`` of the group's size.
    """
    q = F.percentile_approx("kwh", [0.5, 0.9, 0.99], accuracy)
    agg = enriched.groupBy("acorn_grouped").agg(
        F.count(F.lit(1)).alias("n_readings"), q.alias("__q")
    )
    return agg.select(
        "acorn_grouped",
        "n_readings",
        F.col("__q")[0].alias("p50"),
        F.col("__q")[1].alias("p90"),
        F.col("__q")[2].alias("p99"),
    )


def distinct_meters_per_day_approx(typed: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact rows and approximate distinct meters per day (HyperLogLog++, mergeable per task)."""
    rows = typed.where(F.col("ts").isNotNull())
    return rows.groupBy(F.to_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.approx_count_distinct("lclid", rsd).alias("n_meters_approx"),
    )


def matched_hours(hourly: DataFrame, weather_one_per_hour: DataFrame) -> DataFrame:
    """Complete meter-hours (two half hours) with the hour's temperature (inner join)."""
    w = weather_one_per_hour.where(F.col("temperature").isNotNull()).select(
        F.col("ts").alias("hour_ts"), "temperature"
    )
    complete = hourly.where(F.col("n_halves") == 2)
    return complete.join(w, "hour_ts", "inner")


def usage_by_temperature_band(pairs: DataFrame, width: int = 2) -> DataFrame:
    """Mean hourly energy per temperature band of ``width`` degrees (lower bound, rounded down)."""
    band = (F.floor(F.col("temperature") / width) * width).cast("int")
    return pairs.groupBy(band.alias("band_low")).agg(
        F.count(F.lit(1)).alias("n_meter_hours"), F.avg("total_kwh").alias("avg_kwh")
    )


def temperature_usage_correlation(pairs_with_group: DataFrame) -> DataFrame:
    """Pearson correlation of temperature and hourly energy per segment group.

    Computed from sums in one aggregation (mergeable); null below two pairs or when either
    variance is zero.
    """
    agg = pairs_with_group.groupBy("acorn_grouped").agg(
        F.count(F.lit(1)).alias("n_pairs"),
        F.var_pop("temperature").alias("__vx"),
        F.var_pop("total_kwh").alias("__vy"),
        F.corr("temperature", "total_kwh").alias("__r"),
    )
    ok = (F.col("n_pairs") >= 2) & (F.col("__vx") > 0) & (F.col("__vy") > 0)
    return agg.select("acorn_grouped", "n_pairs", F.when(ok, F.col("__r")).alias("corr"))


def daily_weather(raw_daily: DataFrame) -> DataFrame:
    """Daily weather keyed by calendar date with the mean of its maximum and minimum."""
    return raw_daily.select(
        parse_day("time").alias("day"), "temperature_max", "temperature_min"
    ).where(F.col("day").isNotNull() & F.col("temperature_max").isNotNull() & F.col("temperature_min").isNotNull())


def heating_degree_days(daily: DataFrame, weather_days: DataFrame, base: float = 15.5) -> DataFrame:
    """Per day, heating degree days next to complete-day energy per meter."""
    hdd = F.greatest(
        F.lit(0.0), F.lit(base) - (F.col("temperature_max") + F.col("temperature_min")) / 2
    )
    w = weather_days.select("day", hdd.alias("hdd"))
    usage = (
        daily.where(F.col("n_readings") == HALF_HOURS_PER_DAY)
        .groupBy("day")
        .agg(F.count(F.lit(1)).alias("n_meters"), F.sum("total_kwh").alias("total_kwh"))
    )
    return w.join(usage, "day", "inner").select(
        "day", "hdd", "n_meters", "total_kwh", (F.col("total_kwh") / F.col("n_meters")).alias("kwh_per_meter")
    )


def usage_temperature_regression(points: DataFrame) -> DataFrame:
    """Least-squares line of daily energy (y) on mean daily temperature (x) per segment group.

    Slope, intercept and r2 come from first and second moments in one aggregation.
    """
    agg = points.groupBy("acorn_grouped").agg(
        F.count(F.lit(1)).alias("n_points"),
        F.avg("x").alias("mx"),
        F.avg("y").alias("my"),
        F.covar_pop("x", "y").alias("cxy"),
        F.var_pop("x").alias("vx"),
        F.var_pop("y").alias("vy"),
    )
    ok = (F.col("n_points") >= 2) & (F.col("vx") > 0)
    slope = F.when(ok, F.col("cxy") / F.col("vx"))
    r2 = F.when(ok, F.when(F.col("vy") > 0, F.col("cxy") * F.col("cxy") / (F.col("vx") * F.col("vy"))).otherwise(F.lit(1.0)))
    return agg.select(
        "acorn_grouped",
        "n_points",
        slope.alias("slope"),
        F.when(ok, F.col("my") - slope * F.col("mx")).alias("intercept"),
        r2.alias("r2"),
    )


def monthly_demand_peak(grid: DataFrame) -> DataFrame:
    """Per month, the half hour with the greatest load of all meters together, the sum of the
    meters' own greatest half hours, and the ratio of the two (``coincidence``).

    Loads that agree to nine decimals are equal; the earliest half hour wins.
    """
    month = [F.year("ts").alias("year"), F.month("ts").alias("month")]
    loads = grid.groupBy("ts").agg(F.sum("kwh").alias("load_kwh"), F.count(F.lit(1)).alias("n_meters"))
    first = F.struct(-F.round("load_kwh", 9), F.col("ts"), F.col("load_kwh"), F.col("n_meters"))
    peaks = loads.groupBy(*month).agg(F.min(first).alias("p"))
    own = grid.groupBy("lclid", *month).agg(F.max("kwh").alias("kwh")).groupBy("year", "month").agg(F.sum("kwh").alias("own_peaks_kwh"))
    return peaks.join(own, ["year", "month"]).select(
        "year", "month", F.col("p.ts").alias("peak_ts"), F.col("p.load_kwh").alias("load_kwh"), F.col("p.n_meters").alias("n_meters"),
        "own_peaks_kwh", F.when(F.col("own_peaks_kwh") > 0, F.col("p.load_kwh") / F.col("own_peaks_kwh")).alias("coincidence"))


def segment_weather_sensitivity(pairs_with_group: DataFrame, base: float = 15.5) -> DataFrame:
    """Per segment group, the slope of hourly energy on temperature below and from ``base`` degrees.

    Colder hours show the response of heating, warmer ones that of cooling. A slope is null where
    its side has no two different temperatures.
    """
    x, y = F.col("temperature"), F.col("total_kwh")
    columns = []
    for name, side in (("below", x < base), ("above", x >= base)):
        at = F.when(side, x)
        columns += [F.count_if(side).alias(f"n_{name}"), F.when(F.min(at) < F.max(at), F.regr_slope(F.when(side, y), at)).alias(f"slope_{name}")]
    return pairs_with_group.groupBy("acorn_grouped").agg(*columns)


def household_features(grid_any: DataFrame, households: DataFrame) -> DataFrame:
    """Register fields and usage measures of every household, with or without readings.

    All measures come from one summary per meter and day. A measure that has nothing to go by is null.
    """
    slot, kwh = half_hour_of_day("ts"), F.col("kwh")
    days = grid_any.groupBy("lclid", F.to_date("ts").alias("day")).agg(
        F.count("kwh").alias("n"), F.sum("kwh").alias("kwh"), F.max("kwh").alias("most"), F.min(slot).alias("first"), F.max(slot).alias("last"),
        F.sum(F.when((slot >= EVENING_PEAK_SLOTS[0]) & (slot < EVENING_PEAK_SLOTS[1]), kwh)).alias("peak"))
    number = F.datediff("day", F.lit("1970-01-01").cast("date")) * HALF_HOURS_PER_DAY
    full, weekend = F.col("n") == HALF_HOURS_PER_DAY, F.dayofweek("day").isin(1, 7)
    mean = lambda rows: F.try_divide(F.sum(F.when(rows, kwh)), F.sum(F.when(rows, F.col("n"))))
    above = lambda a, b: F.when(b > 0, a / b)
    measures = days.groupBy("lclid").agg(
        (F.sum("n") / (F.max(number + F.col("last")) - F.min(number + F.col("first")) + 1)).alias("completeness"),
        F.count_if(full).alias("n_days"),
        F.avg(F.when(full, kwh)).alias("daily_kwh"),
        above(F.try_divide(F.sum("kwh"), F.sum("n")), F.max("most")).alias("load_factor"),
        above(F.coalesce(F.sum("peak"), F.lit(0.0)), F.sum("kwh")).alias("peak_share"),
        above(mean(weekend), mean(~weekend)).alias("weekend_ratio"))
    joined = households.select("lclid", "stdortou", "acorn", "acorn_grouped").join(measures, "lclid", "left")
    return joined.withColumn("n_days", F.coalesce("n_days", F.lit(0).cast("long")))


def attribute_usage_correlation(grid: DataFrame, households: DataFrame, details: DataFrame) -> DataFrame:
    """For every row of the segment profile table, the correlation of its index with mean usage.

    Every segment that has both an index and readings weighs the same. Usage is at most one number
    per segment of the profile table and enters the plan as a scalar subquery.
    """
    segments = {f"ACORN-{c[-1].upper()}": c for c in details.columns if c.startswith("acorn_")}
    known = F.col("acorn").isin(list(segments))
    means = _per_meter_then_register(grid, households, {}, ["acorn"], known).groupBy("acorn").agg(_mean().alias("kwh"))
    usage = means.agg(F.map_from_entries(F.collect_list(F.struct("acorn", "kwh")))).scalar()
    pairs = F.array(*[F.struct(F.col(c).alias("x"), F.col("usage")[name].alias("y")) for name, c in segments.items()])
    rows = details.withColumn("usage", usage).withColumn("pairs", F.filter(pairs, lambda p: p["x"].isNotNull() & p["y"].isNotNull()))
    total = lambda f: F.aggregate(F.transform("pairs", f), F.lit(0.0), lambda a, v: a + v)
    rows = rows.withColumns({"n": F.size("pairs").cast("long"), "mx": F.try_divide(total(lambda p: p["x"]), F.size("pairs")), "my": F.try_divide(total(lambda p: p["y"]), F.size("pairs"))})
    dx, dy = lambda p: p["x"] - F.col("mx"), lambda p: p["y"] - F.col("my")
    spread = F.sqrt(total(lambda p: dx(p) * dx(p)) * total(lambda p: dy(p) * dy(p)))
    differ = lambda f: F.array_min(F.transform("pairs", f)) < F.array_max(F.transform("pairs", f))
    varied = differ(lambda p: p["x"]) & differ(lambda p: p["y"])
    return rows.select("main_categories", "categories", "reference", F.col("n").alias("n_segments"),
        F.when(varied, total(lambda p: dx(p) * dy(p)) / spread).alias("corr"))
