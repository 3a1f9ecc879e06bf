"""Streams that merge arriving readings into stored tables."""

import datetime as dt

from counting import watched

from meterlab.plans.readings import dedup_readings
from meterlab.sources.tables import HOUSEHOLDS_SCHEMA, READINGS_SCHEMA
from meterlab.streaming import jobs as S


def _arrive(spark, root, rows):
    # Made-up readings: meter, half hour of the day, energy text and day of arrival.
    at = dt.datetime(2013, 1, 31)
    raw = [(meter, slot if slot in ("bad", None) else (at + dt.timedelta(minutes=30 * slot)).strftime("%Y-%m-%d %H:%M:%S"),
            text, "block_0", at + dt.timedelta(days=day)) for meter, slot, text, day in rows]
    spark.createDataFrame(raw, READINGS_SCHEMA).write.mode("append").parquet(f"{root}/meter_readings.parquet")


FIRST = [("a", 0, "1", 2), ("a", 0, "1", 2), ("a", 1, "2", 2), ("a", 48, "3", 3), (None, 0, "4", 2), ("b", 1, "5", 3), ("a", "bad", "1", 2)]
LATER = [("a", 0, "6", 4), ("a", 1, "7", 1), ("a", 48, "Null", 5), (None, 0, "8", 4), ("c", 2, "9", 4), ("b", None, "1", 4)]


def _rows(df):
    return sorted(map(str, df.collect()))


def test_versions_of_an_arriving_batch_are_worked_out_once(spark, tmp_path, monkeypatch):
    counts, latest = [], S.latest_versions

    def watch(batch):
        versions, seen = watched(latest(batch))
        counts.append((seen, latest(batch).count()))
        return versions

    monkeypatch.setattr(S, "latest_versions", watch)
    root, work = str(tmp_path / "in"), str(tmp_path / "work")
    for rows in (FIRST, LATER):
        _arrive(spark, root, rows)
        assert S.stream_ingest_readings(spark, root, work).count() > 0
    assert len(counts) == 2 and all(seen.value == n for seen, n in counts)


def test_later_batches_give_the_tables_of_a_single_batch(spark, tmp_path):
    root, work = str(tmp_path / "in"), str(tmp_path / "work")
    homes = spark.createDataFrame([("a", "Std", "ACORN-A", "Affluent", "block_0")], HOUSEHOLDS_SCHEMA)
    for rows in (FIRST, LATER):
        _arrive(spark, root, rows)
        stored = S.stream_ingest_readings(spark, root, work)
        hourly = S.stream_hourly_segment_load(spark, root, work, homes)
        seen = S.stream_meter_last_seen(spark, root, work)
    raw = spark.read.schema(READINGS_SCHEMA).parquet(f"{root}/meter_readings.parquet")
    assert _rows(stored) == _rows(dedup_readings(raw))
    assert _rows(hourly) == _rows(S.stream_hourly_segment_load(spark, root, f"{work}2", homes))
    known = "lclid IS NOT NULL"
    assert _rows(seen.where(known)) == _rows(S.stream_meter_last_seen(spark, root, f"{work}2").where(known))
    bad = spark.read.parquet(f"{work}/stream_readings_quarantine")
    assert sorted((r["batch_id"], r["tstp"]) for r in bad.collect()) == [(0, "bad"), (1, None)]
