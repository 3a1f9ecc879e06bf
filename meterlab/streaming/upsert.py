"""Incremental maintenance of the deduplicated readings and the daily usage table.

Arriving readings are applied in batches, one per calendar day of ``received_at``. Both tables are
kept as changes, partitioned by the day they arrived, and reading a table takes the latest change of
every key, starting from a snapshot (``meterlab.streaming.snapshots``). A batch only ever writes its
own partition, however old the readings in it are, many pending days are applied by one write, and the
table can be read as of any day.

Each applied day is recorded in a batch log with its number of rows and its latest arrival, so a
restart resumes after the last recorded day, and a day that has received more rows since is
applied again. Replaying a day replaces its partition by the same rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlab.functions import is_half_hour_grid
from meterlab.operators.dedup import keep_latest
from meterlab.plans.readings import latest_versions, versions_by
from meterlab.sources.storage import small_tasks
from meterlab.streaming.merge import applied_batches, read_if_exists, record_batches
from meterlab.streaming.snapshots import SNAPSHOT_DAYS, ChangeTable, rows_as_of, snapshot_if_due

#: Rows of one arrival day that a task sorts and writes, about.
TASK_ROWS = 2_000_000
DAILY_COLUMNS = ["lclid", "day", "n_readings", "total_kwh", "min_kwh", "max_kwh", "mean_kwh"]
VERSION_CHANGES = "lclid string, ts timestamp_ntz, kwh double, received_at timestamp_ntz, energy_text string"
DAILY_CHANGES = "lclid string, day date, n_readings long, total_kwh double, min_kwh double, max_kwh double, mean_kwh double"
READINGS = ChangeTable(VERSION_CHANGES, ("lclid", "ts"), ("received_at", "energy_text"), ("kwh", "received_at"))
DAILY_USAGE = ChangeTable(DAILY_CHANGES, ("lclid", "day"), ("arrived",), tuple(DAILY_COLUMNS[2:]))


def month_key(col: str) -> F.Column:
    """Partition key ``yyyymm`` of a date or time column."""
    return (F.year(col) * 100 + F.month(col)).cast("int")


def keep_latest_versions(current: DataFrame, updates: DataFrame) -> DataFrame:
    """Combine stored and arriving versions, keeping the latest per (lclid, ts).

    Each side must have one row per (lclid, ts), so a join finds the two to compare. While nothing is
    stored, Spark drops the join and no row moves.
    """
    stored, arriving = current.alias("stored"), updates.alias("arriving")
    same = F.col("stored.lclid").eqNullSafe(F.col("arriving.lclid")) & (F.col("stored.ts") == F.col("arriving.ts"))

    def version(side: str) -> F.Column:
        return F.struct(*[F.col(f"{side}.{c}") for c in ("received_at", "energy_text", "kwh")])

    # Nulls are lowest, so a version that only one side has is the greatest.
    latest = F.greatest(version("stored"), version("arriving"))
    keys = [F.coalesce(f"stored.{c}", f"arriving.{c}").alias(c) for c in ("lclid", "ts", "ym")]
    both = stored.join(arriving, same, "full_outer").select(*keys, latest.alias("latest"))
    return both.select("lclid", "ts", "latest.kwh", "latest.received_at", "latest.energy_text", "ym")


def pending_days(spark: SparkSession, raw: DataFrame, log_path: str) -> dict[dt.date, str]:
    """Arrival days not yet applied as they are now, in order, each with its entry for the log."""
    received = raw.where(F.col("received_at").isNotNull()).groupBy(F.to_date("received_at").alias("d"))
    days = received.agg(F.count(F.lit(1)).alias("n"), F.max("received_at").cast("string").alias("latest")).collect()
    done = applied_batches(spark, log_path)
    entries = {r["d"]: f"{r['d'].isoformat()} rows={r['n']} latest={r['latest']}" for r in sorted(days)}
    return {day: entry for day, entry in entries.items() if entry not in done}


def rows_received(raw: DataFrame, days: list[dt.date]) -> DataFrame:
    """Raw rows received on the given consecutive days (a range filter pushed to the scan)."""
    # Bounds are wall-clock texts cast to timestamp_ntz, which no session time zone shifts.
    start = F.lit(f"{days[0].isoformat()} 00:00:00").cast("timestamp_ntz")
    end = F.lit(f"{(days[-1] + dt.timedelta(days=1)).isoformat()} 00:00:00").cast("timestamp_ntz")
    ra = F.col("received_at")
    chosen = F.to_date(ra).isin(days)
    return raw.where((ra >= start) & (ra < end) & chosen)


def write_batches(changes: DataFrame, store: str) -> None:
    """Write changes to ``store``, replacing the partitions of the arrival days they hold.

    Rows are spread over tasks by arrival day, so a day becomes a few files of good size.
    """
    rows = changes.hint("rebalance", "arrived").write.mode("overwrite").partitionBy("arrived")
    with small_tasks(changes.sparkSession):
        rows.option("partitionOverwriteMode", "dynamic").parquet(store)


def apply_versions(raw: DataFrame, days: list[dt.date], store: str, largest: int = 0) -> None:
    """Store the latest version per meter and half hour of each of the given arrival days.

    Rows move once, to the task that writes their day. ``largest`` is the number of rows of the largest
    day; a day of more than ``TASK_ROWS`` is shared by several tasks, each with its own meters.
    """
    shares = F.lit(largest // TASK_ROWS + 1)
    rows = rows_received(raw, days).withColumns({"arrived": F.to_date("received_at"), "share": F.pmod(F.xxhash64("lclid"), shares)})
    typed = versions_by(rows, ["arrived", "share"], gathered=True).drop("share")
    typed.write.mode("overwrite").partitionBy("arrived").option("partitionOverwriteMode", "dynamic").parquet(store)


def largest_day(entries: Iterable[str]) -> int:
    """The greatest number of rows that log entries of arrival days name."""
    return max(int(entry.split("rows=")[1].split()[0]) for entry in entries)


def readings_as_of(spark: SparkSession, store: str, until: dt.date | None = None) -> DataFrame:
    """``(lclid, ts, kwh, received_at)``, one row per meter and half hour, as of an arrival day."""
    return rows_as_of(spark, store, READINGS, until)


def upsert_readings(spark: SparkSession, raw: DataFrame, store: str, snapshot_days: int = SNAPSHOT_DAYS) -> DataFrame:
    """Apply every pending arrival day to the versions at ``store``; return the current readings.

    After every ``snapshot_days`` applied days the whole table is stored as a snapshot.
    """
    log = store + "__batches"
    pending = pending_days(spark, raw, log)
    if pending:
        apply_versions(raw, list(pending), store, largest_day(pending.values()))
        record_batches(spark, log, list(pending.values()))
        snapshot_if_due(spark, store, READINGS, snapshot_days)
    return readings_as_of(spark, store)


def daily_changes(versions: DataFrame, since: dt.date) -> DataFrame:
    """Daily usage of every meter-day that a batch touched, as of that batch, for batches from ``since``.

    A meter-day that is left without a usable reading has ``n_readings`` 0.
    """
    grid = versions.where(is_half_hour_grid("ts")).withColumn("day", F.to_date("ts"))
    touched = grid.where(F.col("arrived") >= F.lit(since)).select("lclid", "day", F.col("arrived").alias("batch")).distinct()
    known = grid.join(touched, ["lclid", "day"]).where(F.col("arrived") <= F.col("batch"))
    # The join gathers the readings of a meter-day. With the day among the keys they stay where they are.
    latest = keep_latest(known, ["lclid", "day", "batch", "ts"], ["received_at", "energy_text"], ["kwh"])
    total, n = F.sum("kwh"), F.count("kwh")
    return latest.groupBy("lclid", "day", F.col("batch").alias("arrived")).agg(
        n.alias("n_readings"), total.alias("total_kwh"), F.min("kwh").alias("min_kwh"), F.max("kwh").alias("max_kwh"),
        F.try_divide(total, n).alias("mean_kwh"))


def daily_usage_as_of(spark: SparkSession, store: str, until: dt.date | None = None) -> DataFrame:
    """The daily usage table as of an arrival day."""
    return rows_as_of(spark, store, DAILY_USAGE, until).where(F.col("n_readings") > 0).select(*DAILY_COLUMNS)


def daily_usage_upsert(spark: SparkSession, raw: DataFrame, store: str, snapshot_days: int = SNAPSHOT_DAYS) -> DataFrame:
    """Apply every pending arrival day to the daily usage table at ``store``; return the table.

    Only the meter-days that a batch touches are computed again, from the versions kept at
    ``store + "__versions"``. If a day before the last applied one has changed, the batches after it
    are computed again too, since each holds its meter-days as of its own day. After every
    ``snapshot_days`` applied days the whole table is stored as a snapshot.
    """
    versions, log = store + "__versions", store + "__batches"
    pending = pending_days(spark, raw, log)
    if pending:
        apply_versions(raw, list(pending), versions, largest_day(pending.values()))
        known = read_if_exists(spark, versions, f"{VERSION_CHANGES}, arrived date")
        if known is not None:
            write_batches(daily_changes(known, min(pending)), store)
        record_batches(spark, log, list(pending.values()))
        snapshot_if_due(spark, store, DAILY_USAGE, snapshot_days)
    return daily_usage_as_of(spark, store)
