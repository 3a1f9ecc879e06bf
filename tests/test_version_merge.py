"""Merging arriving versions into stored ones."""

import datetime as dt

from pyspark.sql import functions as F

from meterlab.operators.dedup import keep_latest
from meterlab.streaming import upsert as U

SCHEMA = f"{U.VERSION_CHANGES}, ym int"


def _versions(spark, rows):
    # Made-up versions of half hours of one morning.
    at = dt.datetime(2013, 1, 1)
    return spark.createDataFrame(
        [(meter, at + dt.timedelta(minutes=30 * slot), kwh, None if day is None else at + dt.timedelta(days=day), text, 201301)
         for meter, slot, kwh, day, text in rows], SCHEMA)


def test_the_latest_version_of_every_half_hour_stays(spark):
    stored = _versions(spark, [
        ("a", 0, 1.0, 2, "1"), ("a", 1, 1.0, 2, "1"), ("a", 2, None, 2, None), ("a", 3, 3.0, 2, "3"),
        (None, 0, 1.0, 2, "1"), (None, 1, 1.0, None, "1"), ("b", 0, 1.0, 2, "1")])
    arriving = _versions(spark, [
        ("a", 0, 2.0, 3, "2"), ("a", 1, 2.0, 1, "2"), ("a", 2, 0.0, 2, "0"), ("a", 3, None, 3, "Null"),
        (None, 0, 2.0, 3, "2"), (None, 1, None, None, None), ("c", 0, None, None, None)])
    values = ["kwh", "received_at", "energy_text", "ym"]
    wanted = keep_latest(stored.union(arriving), ["lclid", "ts"], ["received_at", "energy_text"], values)
    for rows in (U.keep_latest_versions(stored, arriving), U.keep_latest_versions(arriving, stored)):
        assert rows.schema.names == stored.schema.names
        assert sorted(map(str, rows.collect())) == sorted(map(str, wanted.select(rows.columns).collect()))
    assert wanted.where(F.col("lclid").isNull()).count() == 2


def test_no_row_moves_while_nothing_is_stored(spark):
    arriving = _versions(spark, [("a", 0, 1.0, 2, "1"), (None, 1, None, None, None)])
    merged = U.keep_latest_versions(arriving.limit(0), arriving)
    assert "Exchange" not in merged._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(str, merged.collect())) == sorted(map(str, arriving.collect()))
