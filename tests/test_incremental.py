"""Arrival-day merges and streams: batching, restarts and replays leave the same tables."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from meterlab.plans import meters as M
from meterlab.plans import readings as R
from meterlab.sources.tables import READINGS_SCHEMA
from meterlab.streaming import jobs as S
from meterlab.streaming import upsert as U
from meterlab.streaming.merge import read_if_exists
from meterlab.streaming.snapshots import newest_snapshot


def _raw(spark):
    # Made-up arrivals: re-sends with corrected values, exact repeats, a late row and bad text.
    t0 = dt.datetime(2013, 1, 1, 0, 0)
    rows = []
    for day in range(6):
        for hh in range(6):
            ts = (t0 + dt.timedelta(days=day, minutes=30 * hh)).strftime("%Y-%m-%d %H:%M:%S.0000000")
            recv = t0 + dt.timedelta(days=day + 1, hours=hh)
            rows.append(("m1", ts, f"{0.1 * hh:.3f}", "block_0", recv))
            rows.append(("m2", ts, " 0.5", "block_1", recv))
    rows.append(("m1", "2013-01-02 00:00:00.0000000", "9.000", "block_0", t0 + dt.timedelta(days=5)))
    rows.append(("m1", "2013-01-02 00:00:00.0000000", "9.000", "block_0", t0 + dt.timedelta(days=5)))
    rows.append(("m2", "2013-01-03 01:00:00", "Null", "block_1", t0 + dt.timedelta(days=6)))
    rows.append(("m2", "bad", "1.0", "block_1", t0 + dt.timedelta(days=6)))
    return spark.createDataFrame(rows, READINGS_SCHEMA)


def _rows(df, cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=lambda r: tuple((v is None, str(v)) for v in r))


READING, DAILY = ["lclid", "ts", "kwh", "received_at"], U.DAILY_COLUMNS


def test_upsert_equals_dedup_as_of_every_arrival_day(spark, tmp_path):
    raw, store = _raw(spark), str(tmp_path / "store")
    got = U.upsert_readings(spark, raw, store)
    assert _rows(got, READING) == _rows(R.dedup_readings(raw), READING)
    # A rerun finds every day in the log and changes nothing.
    assert _rows(U.upsert_readings(spark, raw, store), READING) == _rows(R.dedup_readings(raw), READING)
    for day in sorted({r[0] for r in raw.select(F.to_date("received_at")).collect()}):
        so_far = R.dedup_readings(raw.where(F.to_date("received_at") <= F.lit(day)))
        assert _rows(U.readings_as_of(spark, store, day), READING) == _rows(so_far, READING)


@pytest.mark.parametrize("job", [U.upsert_readings, U.daily_usage_upsert])
def test_rows_that_arrive_later_on_an_applied_day_are_merged(spark, tmp_path, job):
    raw = _raw(spark)
    morning = raw.where("hour(received_at) < 3")
    assert job(spark, morning, str(tmp_path / "store")).count() > 0
    cols = ["lclid", "ts", "kwh"] if job is U.upsert_readings else ["lclid", "day", "n_readings", "total_kwh"]
    assert _rows(job(spark, raw, str(tmp_path / "store")), cols) == _rows(job(spark, raw, str(tmp_path / "fresh")), cols)


@pytest.mark.parametrize("job, columns", [(U.upsert_readings, READING), (U.daily_usage_upsert, DAILY)])
def test_a_table_without_readings_or_valid_times(spark, tmp_path, job, columns):
    raw = _raw(spark)
    for name, rows in {"none": raw.limit(0), "no time": raw.where("tstp = 'bad'"), "never received": raw.withColumn("received_at", F.lit(None).cast("timestamp_ntz"))}.items():
        store = str(tmp_path / name)
        assert job(spark, rows, store).count() == 0 and job(spark, rows, store).columns == columns
        assert job(spark, raw, store).count() > 0


def test_replayed_days_change_nothing(spark, tmp_path):
    raw = _raw(spark)
    store = str(tmp_path / "store")
    before = _rows(U.upsert_readings(spark, raw, store), READING)
    days = sorted({r[0] for r in raw.select(F.to_date("received_at")).collect()})
    U.apply_versions(raw, days[:3], store)
    assert _rows(U.readings_as_of(spark, store), READING) == before


@pytest.mark.parametrize("first_until", [None, 2, 4])
def test_daily_upsert_equals_daily_usage_as_of_every_arrival_day(spark, tmp_path, first_until):
    raw, store = _raw(spark), str(tmp_path / "daily")
    days = sorted({r[0] for r in raw.select(F.to_date("received_at")).collect()})
    if first_until:  # the first run sees a few days only, and an hour less of the first
        part = raw.where((F.to_date("received_at") <= F.lit(days[first_until])) & ((F.to_date("received_at") > F.lit(days[0])) | (F.hour("received_at") > 0)))
        U.daily_usage_upsert(spark, part, store)
    assert _rows(U.daily_usage_upsert(spark, raw, store), DAILY) == _rows(M.daily_usage(R.grid_readings(raw)), DAILY)
    for day in days:
        so_far = R.grid_readings(raw.where(F.to_date("received_at") <= F.lit(day)))
        assert _rows(U.daily_usage_as_of(spark, store, day), DAILY) == _rows(M.daily_usage(so_far), DAILY)


@pytest.mark.parametrize("job, as_of, full, columns", [
    (U.upsert_readings, U.readings_as_of, R.dedup_readings, READING),
    (U.daily_usage_upsert, U.daily_usage_as_of, lambda raw: M.daily_usage(R.grid_readings(raw)), DAILY),
])
def test_snapshots_leave_the_table_right_as_of_every_arrival_day(spark, tmp_path, job, as_of, full, columns):
    raw, store = _raw(spark), str(tmp_path / "store")
    received = F.to_date("received_at")
    days = sorted({r[0] for r in raw.select(received).collect()})
    late = raw.where("lclid = 'm2' AND hour(received_at) = 1").where(received == F.lit(days[1]))
    without_late = raw.exceptAll(late)
    job(spark, without_late.where(received <= F.lit(days[2])), store, snapshot_days=2)
    assert newest_snapshot(spark, store)["day"] == days[2]
    # One more day is read on top of the snapshot.
    part = without_late.where(received <= F.lit(days[3]))
    assert _rows(job(spark, part, store, snapshot_days=2), columns) == _rows(full(part), columns)
    assert newest_snapshot(spark, store)["day"] == days[2]
    # Rows of a day that the snapshot covers arrive later: it no longer fits.
    part = raw.where(received <= F.lit(days[3]))
    assert _rows(job(spark, part, store, snapshot_days=99), columns) == _rows(full(part), columns)
    assert newest_snapshot(spark, store) is None
    job(spark, raw, store, snapshot_days=1)
    assert newest_snapshot(spark, store)["day"] == days[-1] and newest_snapshot(spark, store, days[-2]) is None
    for day in days:
        assert _rows(as_of(spark, store, day), columns) == _rows(full(raw.where(received <= F.lit(day))), columns)


def test_stream_restart_resumes_without_duplicates(spark, data_dir, tmp_path):
    root = f"{data_dir}/odd"
    work = str(tmp_path / "work")
    first = _rows(S.stream_dedup_readings(spark, root, work), ["lclid", "tstp", "energy_kwh_hh", "block", "received_at"])
    again = _rows(S.stream_dedup_readings(spark, root, work), ["lclid", "tstp", "energy_kwh_hh", "block", "received_at"])
    assert first == again
    counts = _rows(S.late_arrivals(spark, root, work), ["received_date", "n_rows"])
    assert counts == _rows(S.late_arrivals(spark, root, work), ["received_date", "n_rows"])
    assert read_if_exists(spark, work + "/stream_distinct_readings") is not None
