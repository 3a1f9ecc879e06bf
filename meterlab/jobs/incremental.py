"""Incremental and streaming jobs: merges by arrival day and Structured Streaming pipelines.

Their stores, batch logs and stream checkpoints live in the work folder for the input
(``meterlab.sources.storage.work_dir``), so rerunning a job resumes where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterlab.sources.storage import stored_path, work_dir
from meterlab.sources.tables import read_households, read_readings
from meterlab.streaming import jobs as S
from meterlab.streaming import upsert as U


def _streams(spark: SparkSession, root: str) -> str:
    return f"{work_dir(spark, root)}/streams"


def upsert_readings(spark: SparkSession, root: str) -> DataFrame:
    """Merge readings into a stored table day by day of arrival, newest version winning."""
    return U.upsert_readings(spark, read_readings(spark, root), stored_path(spark, root, "reading_versions"))


def daily_usage_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Keep the daily usage table current, recomputing only the meter-days each day touches."""
    return U.daily_usage_upsert(spark, read_readings(spark, root), stored_path(spark, root, "daily_usage_changes"))


def stream_ingest_readings(spark: SparkSession, root: str) -> DataFrame:
    """Continuously upsert arriving readings into a latest-version table; bad times quarantined."""
    return S.stream_ingest_readings(spark, root, _streams(spark, root))


def stream_dedup_readings(spark: SparkSession, root: str) -> DataFrame:
    """Drop exact repeated rows from the arriving readings."""
    return S.stream_dedup_readings(spark, root, _streams(spark, root))


def late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Per arrival day, rows received and rows more than two days late, as a stream."""
    return S.late_arrivals(spark, root, _streams(spark, root))


def stream_meter_last_seen(spark: SparkSession, root: str) -> DataFrame:
    """Per meter, when it last reported and when its data last arrived, as a stream."""
    return S.stream_meter_last_seen(spark, root, _streams(spark, root))


def stream_hourly_segment_load(spark: SparkSession, root: str) -> DataFrame:
    """Streaming hourly energy per segment group, ignoring readings over 30 days late."""
    return S.stream_hourly_segment_load(spark, root, _streams(spark, root), read_households(spark, root))
