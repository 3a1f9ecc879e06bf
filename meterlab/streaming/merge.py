"""Merging changes into stored Parquet tables, partition by partition.

Without a transactional table format, a merge rewrites only the partitions an update
touches: it saves the update to the checkpoint folder, reads those partitions of the target,
combines them with the update, saves the result too (cutting the lineage to the files about to be
replaced) and overwrites just those partitions (``partitionOverwriteMode=dynamic``). Combining functions
are idempotent (for example "keep the latest version"), so replaying a batch after a crash
leaves the table unchanged.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlab.sources.storage import checkpointed


def read_if_exists(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame | None:
    """The table at ``path``, or None. A declared ``schema`` also reads a table to which no row was ever written."""
    try:
        return (spark.read.schema(schema) if schema else spark.read).parquet(path)
    except AnalysisException:
        return None


def touched_partitions(updates: DataFrame, partition_col: str) -> list:
    """Distinct partition values in ``updates``: at most one per partition of the table."""
    return [r[0] for r in updates.select(partition_col).distinct().collect()]


def merge_partitions(
    spark: SparkSession,
    target_path: str,
    updates: DataFrame,
    partition_col: str,
    combine: Callable[[DataFrame, DataFrame], DataFrame],
) -> DataFrame:
    """Rewrite the partitions of ``target_path`` touched by ``updates`` with ``combine(current, updates)``.

    ``current`` holds the target's rows in the touched partitions (empty on the first merge);
    ``combine`` must return rows with the target's columns, ``partition_col`` included. Returns
    ``updates`` as saved, so that neither the merge nor its caller works them out again.
    """
    updates = checkpointed(updates)
    touched = touched_partitions(updates, partition_col)
    if not touched:
        return updates
    existing = read_if_exists(spark, target_path)
    if existing is None:
        merged = combine(updates.limit(0), updates)  # reads no file of the target
    else:
        current = existing.where(F.col(partition_col).isin(touched)).select(*updates.columns)
        merged = checkpointed(combine(current, updates))
    (
        merged.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_col)
        .parquet(target_path)
    )
    return updates


def applied_batches(spark: SparkSession, log_path: str) -> set[str]:
    """Batch ids recorded as applied in the log at ``log_path``."""
    log = read_if_exists(spark, log_path)
    if log is None:
        return set()
    return {r[0] for r in log.select("batch").distinct().collect()}


def record_batches(spark: SparkSession, log_path: str, batches: list[str]) -> None:
    """Append applied batch ids to the log (a replayed id is harmless: the log is a set)."""
    if batches:
        spark.createDataFrame([(b,) for b in batches], "batch string").write.mode("append").parquet(log_path)
