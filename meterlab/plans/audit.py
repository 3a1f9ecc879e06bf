"""Data audits and register checks: counts, null audits, key checks and validation.

Each audit is one or two aggregations over the raw tables. Checks against the household
register use joins on exact ``lclid`` after the readings are reduced to one row per meter,
so the register meets at most one row per meter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlab.functions import energy_is_number, parse_energy, parse_reading_time, truncate_energy
from meterlab.operators.quality import column_profile as _column_profile
from meterlab.plans.profiles import top_per_group
from meterlab.plans.readings import CLEAN_COLUMNS, add_calendar, parse_readings
from meterlab.sources.tables import PROFILE_SEGMENT_LETTERS


def reading_null_counts(raw: DataFrame) -> DataFrame:
    """Nulls per cleaned column before and after the mean fill, from one aggregation.

    Before: the parsed readings with missing energy left null. After: with the whole-kWh
    mean fill applied (the fill value is a scalar subquery over the same readings).
    """
    before = add_calendar(parse_readings(raw, truncate=True)).select(*CLEAN_COLUMNS)
    mean = before.agg(F.avg("kwh")).scalar().try_cast("int")
    after_kwh = F.coalesce(F.col("kwh"), mean)
    aggs = []
    for c in CLEAN_COLUMNS:
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"b_{c}"))
        after = after_kwh if c == "kwh" else F.col(c)
        aggs.append(F.count_if(after.isNull()).alias(f"a_{c}"))
    counts = before.agg(*aggs)
    rows = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(c).alias("column_name"),
                    F.col(f"b_{c}").alias("n_null_before"),
                    F.col(f"a_{c}").alias("n_null_after"),
                )
                for c in CLEAN_COLUMNS
            ]
        )
    )
    return counts.select(rows.alias("r")).select("r.*")


def column_profile(raw: DataFrame) -> DataFrame:
    """Position, type, row count and null count of every raw column, in one scan."""
    return _column_profile(raw)


def imputation_mean(raw: DataFrame) -> DataFrame:
    """The fill value and the counts behind it, whole-kWh and fractional, in one aggregation."""
    present = energy_is_number("energy_kwh_hh")
    agg = raw.agg(
        F.count_if(present).alias("n_present"),
        F.count_if(~present).alias("n_missing"),
        F.avg(truncate_energy("energy_kwh_hh")).alias("mean_int"),
        F.avg(parse_energy("energy_kwh_hh")).alias("mean_frac"),
    )
    return agg.select(
        "n_present",
        "n_missing",
        "mean_int",
        F.col("mean_int").try_cast("int").alias("fill_int"),
        "mean_frac",
    )


def reading_count(raw: DataFrame) -> DataFrame:
    """Rows per block plus a total row (block null), which is there for an empty table too."""
    blocks = raw.groupBy("block").agg(F.count(F.lit(1)).alias("n_rows"))
    total = blocks.agg(F.coalesce(F.sum("n_rows"), F.lit(0)).alias("n_rows"))
    return blocks.unionByName(total.select(F.lit(None).cast("string").alias("block"), "n_rows"))


def per_meter_counts(raw: DataFrame) -> DataFrame:
    """``(lclid, n_rows)``: readings per meter, combined map-side before the shuffle."""
    return raw.groupBy("lclid").agg(F.count(F.lit(1)).alias("n_rows"))


def segment_meter_counts(raw: DataFrame, households: DataFrame) -> DataFrame:
    """Per segment: households, households with readings, and the readings they hold."""
    per_meter = per_meter_counts(raw)
    joined = households.select("lclid", "acorn").join(per_meter, "lclid", "left")
    return joined.groupBy("acorn").agg(
        F.count(F.lit(1)).alias("n_households"),
        F.count("n_rows").alias("n_reporting"),
        F.coalesce(F.sum("n_rows"), F.lit(0)).cast("long").alias("n_readings"),
    )


def meters_without_household(raw: DataFrame, households: DataFrame) -> DataFrame:
    """Meters that send readings but are not in the register, with rows and distinct blocks."""
    known = households.select("lclid").distinct()
    per_block = raw.groupBy("lclid", "block").agg(F.count(F.lit(1)).alias("n"))
    unknown = per_block.join(known, "lclid", "left_anti")
    return unknown.groupBy("lclid").agg(
        F.sum("n").cast("long").alias("n_rows"), F.count(F.lit(1)).alias("n_blocks")
    )


def households_without_readings(raw: DataFrame, households: DataFrame) -> DataFrame:
    """Register rows whose meter has sent no reading."""
    reporting = raw.select("lclid").distinct()
    return households.join(reporting, "lclid", "left_anti")


def household_key_check(households: DataFrame) -> DataFrame:
    """Meter ids that occur more than once in the register, with their row counts."""
    counts = households.groupBy("lclid").agg(F.count(F.lit(1)).alias("n_rows"))
    return counts.where(F.col("n_rows") > 1)


def split_households(households: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The register split into meters that occur once (the dimension) and repeated ones."""
    counts = household_key_check(households).select("lclid", F.lit(True).alias("__dup"))
    marked = households.join(counts, "lclid", "left")
    good = marked.where(F.col("__dup").isNull()).select(*households.columns)
    bad = marked.where(F.col("__dup").isNotNull()).select(
        *households.columns, F.lit("repeated_lclid").alias("reason")
    )
    return good, bad


def segment_shards(households: DataFrame, segments) -> DataFrame:
    """Distinct (segment, block file) pairs of the given segments."""
    rows = households.where(F.col("acorn").isin(list(segments)))
    return rows.select(F.col("acorn").alias("segment"), "file").distinct()


def acorn_details_long(details: DataFrame) -> DataFrame:
    """One row per profile attribute and segment with a non-null index value."""
    cols = [f"acorn_{letter}" for letter in PROFILE_SEGMENT_LETTERS]
    long = details.unpivot(
        ["main_categories", "categories", "reference"], cols, "__col", "index_value"
    )
    return long.where(F.col("index_value").isNotNull()).select(
        "main_categories",
        "categories",
        "reference",
        F.upper(F.regexp_replace("__col", "_", "-")).alias("acorn"),
        "index_value",
    )


def segment_signature(long: DataFrame, k: int = 3) -> DataFrame:
    """Per segment, the ``k`` attributes with the highest index (furthest above average)."""
    order = [F.desc("index_value"), F.asc("main_categories"), F.asc("categories"), F.asc("reference")]
    top = top_per_group(long, ["acorn"], order, k, rank_col="rank")
    return top.select(
        "acorn", F.col("rank").cast("int"), "main_categories", "categories", "reference", "index_value"
    )


def hash_sample(df: DataFrame, key: str, fraction: float, seed: int) -> DataFrame:
    """Rows chosen independently with probability ``fraction``, reproducibly.

    The draw is a 64-bit hash of the key and the seed mapped to [0, 1), so it does not depend
    on partitioning or task order: the same seed gives the same sample on any cluster.
    """
    u = F.pmod(F.xxhash64(F.col(key), F.lit(seed)), F.lit(1 << 53)) / F.lit(float(1 << 53))
    return df.where(u < fraction)


def quarantine_times(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Raw rows split into those whose time parses and those that go to quarantine."""
    ts = parse_reading_time("tstp")
    good = raw.where(ts.isNotNull())
    bad = raw.where(ts.isNull()).withColumn("reason", F.lit("bad_time"))
    return good, bad
