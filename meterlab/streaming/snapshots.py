"""Snapshots of tables that are kept as changes by arrival day.

Without them every read would sort out all changes ever stored. A snapshot holds the whole table as of
one arrival day; a read takes the newest one that fits and adds the changes of the days after it, so
only those are sorted out, and only they move. The changes themselves stay, so the table can still be
read as of any earlier day.

A snapshot names the batches that it was made from. When a day that it covers receives more rows, its
batches differ from the log's, and it isn't used any more.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from meterlab.operators.dedup import keep_latest
from meterlab.streaming.merge import applied_batches, read_if_exists

#: Arrival days after which a new snapshot is worth writing.
SNAPSHOT_DAYS = 30
SNAPSHOT_LOG = "day date, batches string, folder string"


@dataclass(frozen=True)
class ChangeTable:
    """How the rows of a table follow from its changes: the latest change of every key, by ``order``.

    A change that arrives on a later day must be the later one by ``order`` too.
    """

    schema: str
    keys: tuple[str, ...]
    order: tuple[str, ...]
    values: tuple[str, ...]


def batches_until(batches: set[str], day: dt.date) -> str:
    """Digest of the batches that arrived up to a day. A batch's name begins with its day."""
    return hashlib.sha1("\n".join(sorted(b for b in batches if b[:10] <= day.isoformat())).encode()).hexdigest()


def newest_snapshot(spark: SparkSession, store: str, until: dt.date | None = None) -> Row | None:
    """The newest usable snapshot of the table at ``store``, not later than ``until``."""
    log = read_if_exists(spark, f"{store}__snapshots/log", SNAPSHOT_LOG)
    if log is None:
        return None
    batches = applied_batches(spark, f"{store}__batches")
    usable = [s for s in log.collect() if (until is None or s["day"] <= until) and s["batches"] == batches_until(batches, s["day"])]
    return max(usable, key=lambda s: s["day"], default=None)


def rows_as_of(spark: SparkSession, store: str, table: ChangeTable, until: dt.date | None = None) -> DataFrame:
    """The latest change of every key up to arrival day ``until``, or of all days."""
    changes = read_if_exists(spark, store, f"{table.schema}, arrived date")
    if changes is None:
        changes = spark.createDataFrame([], f"{table.schema}, arrived date")
    if until is not None:
        changes = changes.where(F.col("arrived") <= F.lit(until))
    snapshot = newest_snapshot(spark, store, until)
    if snapshot is None:
        return keep_latest(changes, table.keys, table.order, table.values).select(*table.keys, *table.values)
    stored = spark.read.parquet(snapshot["folder"])
    later = changes.where(F.col("arrived") > F.lit(snapshot["day"]))
    if later.isEmpty():
        return stored  # no row has to move
    newer = keep_latest(later, table.keys, table.order, table.values)
    newer = newer.select(*table.keys, *table.values)
    changed = newer.select(*[F.col(k).alias(f"changed_{k}") for k in table.keys])
    same = [F.col(k).eqNullSafe(F.col(f"changed_{k}")) for k in table.keys]
    return stored.join(changed, same, "left_anti").unionByName(newer)


def snapshot_if_due(spark: SparkSession, store: str, table: ChangeTable, every: int = SNAPSHOT_DAYS) -> bool:
    """Write a snapshot as of the last applied day if ``every`` days or more were applied since the newest one."""
    batches = applied_batches(spark, f"{store}__batches")
    last = newest_snapshot(spark, store)
    days = {b[:10] for b in batches if last is None or b[:10] > last["day"].isoformat()}
    if len(days) < every:
        return False
    day, folder = dt.date.fromisoformat(max(days)), f"{store}__snapshots/{uuid.uuid4().hex}"
    rows_as_of(spark, store, table).write.parquet(folder)
    # A snapshot counts only once the log names it, so one that was cut short is never read.
    entry = spark.createDataFrame([(day, batches_until(batches, day), folder)], SNAPSHOT_LOG)
    entry.coalesce(1).write.mode("append").parquet(f"{store}__snapshots/log")
    return True
