"""Ordered per-meter operators against brute-force versions on rows built here."""

import datetime as dt
import random

import numpy as np
import pandas as pd
import pytest
from counting import watched
from pyspark.sql import functions as F

from meterlab.functions.calendar import MICROS_PER_HALF_HOUR
from meterlab.operators.enrich import asof_weather
from meterlab.operators.series import runs_of_consecutive, with_neighbour
from meterlab.plans import meters as M
from meterlab.plans import weather as Wp

HH = MICROS_PER_HALF_HOUR


def _series(seed=3, meters=("a", "b", "hot"), n=300):
    rng = random.Random(seed)
    rows = []
    for m in meters:
        count = n * 5 if m == "hot" else n
        steps = sorted(rng.sample(range(count * 3), count))
        for s in steps:
            rows.append((m, s * HH, rng.choice([0.0, 0.0, 0.2, 1.5])))
    return rows


@pytest.mark.parametrize("direction", ["previous", "next"])
def test_with_neighbour_matches_brute_force(spark, direction):
    rows = _series()
    df = spark.createDataFrame(rows, "lclid string, us long, kwh double")
    # A bucket of a few half hours forces many bucket boundaries.
    got = with_neighbour(df, ["lclid"], "us", ["kwh"], direction, "n_", bucket_width=7 * HH).toPandas()
    pdf = pd.DataFrame(rows, columns=["lclid", "us", "kwh"]).sort_values(["lclid", "us"])
    shift = 1 if direction == "previous" else -1
    pdf["n_us"] = pdf.groupby("lclid")["us"].shift(shift)
    pdf["n_kwh"] = pdf.groupby("lclid")["kwh"].shift(shift)
    merged = got.merge(pdf, on=["lclid", "us"], suffixes=("_got", "_want"))
    assert len(merged) == len(pdf) == len(got)
    assert ((merged.n_us_got.isna() & merged.n_us_want.isna()) | (merged.n_us_got == merged.n_us_want)).all()
    assert ((merged.n_kwh_got.isna() & merged.n_kwh_want.isna()) | (merged.n_kwh_got == merged.n_kwh_want)).all()


def test_runs_match_brute_force(spark):
    rows = [r for r in _series(seed=5) if r[2] == 0.0]
    df = spark.createDataFrame(rows, "lclid string, us long, kwh double")
    got = runs_of_consecutive(df, ["lclid"], "us", HH, bucket_width=5 * HH).toPandas()
    want = []
    pdf = pd.DataFrame(rows, columns=["lclid", "us", "kwh"]).sort_values(["lclid", "us"])
    for m, g in pdf.groupby("lclid"):
        us = g.us.tolist()
        start = us[0]
        for a, b in zip(us, us[1:] + [None]):
            if b is None or b - a != HH:
                want.append((m, start, a, (a - start) // HH + 1))
                start = b
    assert sorted(map(tuple, got[["lclid", "run_start", "run_end", "n_steps"]].values.tolist())) == sorted(want)


def test_gap_fill_interpolation_matches_brute_force(spark):
    base = dt.datetime(2013, 1, 1)
    rows = [("m", base + dt.timedelta(minutes=30 * i), v) for i, v in [(0, 1.0), (1, 2.0), (4, 5.0), (9, 0.0), (10, 3.0)]]
    rows += [("n", base + dt.timedelta(minutes=30 * i), v) for i, v in [(2, 4.0), (5, 1.0)]]
    grid = spark.createDataFrame(rows, "lclid string, ts timestamp_ntz, kwh double")
    got = {(r.lclid, r.ts): (r.kwh, r.filled) for r in M.gap_fill_interpolation(grid).collect()}
    for m in ("m", "n"):
        pts = [(t, v) for (mm, t, v) in rows if mm == m]
        xs = np.array([(t - base).total_seconds() for t, _ in pts])
        ys = np.array([v for _, v in pts])
        for i in range(int(xs[0] // 1800), int(xs[-1] // 1800) + 1):
            t = base + dt.timedelta(minutes=30 * i)
            kwh, filled = got.pop((m, t))
            assert kwh == pytest.approx(np.interp(i * 1800, xs, ys))
            assert filled == (t not in [p[0] for p in pts])
    assert not got


def test_gap_fill_interpolation_works_out_the_readings_once(spark):
    rows = [("m", dt.datetime(2013, 1, 1 + i // 10, i % 10), float(i)) for i in range(50)]
    grid, seen = watched(spark.createDataFrame(rows, "lclid string, ts timestamp_ntz, kwh double"))
    assert M.gap_fill_interpolation(grid).where("NOT filled").count() == len(rows)
    assert seen.value == len(rows)


def test_weather_half_hourly_matches_brute_force(spark):
    # Made-up hourly weather with a missing hour and a repeated hour.
    raw = [
        ("2013-01-01 00:00:00", 1.0, "Clear"),
        ("2013-01-01 01:00:00", 3.0, "Foggy"),
        ("2013-01-01 01:00:00", 5.0, "Clear"),
        ("2013-01-01 03:00:00", 0.0, None),
        ("2013-01-01 04:00:00", None, "Windy"),
        ("2013-01-01 05:00:00", 2.0, "Windy"),
    ]
    df = spark.createDataFrame(raw, "time string, temperature double, summary string")
    out = Wp.weather_half_hourly(Wp.weather_dedup(df)).collect()
    xs, ys = [0, 1, 3, 5], [1.0, 4.0, 0.0, 2.0]
    assert len(out) == 11
    for i, r in enumerate(out):
        assert r.ts == dt.datetime(2013, 1, 1) + dt.timedelta(minutes=30 * i)
        assert r.temperature == pytest.approx(np.interp(i / 2, xs, ys))
        assert r.interpolated == (i / 2 not in xs)
    assert [r.summary for r in out][:4] == ["Clear", "Clear", "Clear", "Clear"]
    assert out[4].summary is None and out[8].summary == "Windy"


def test_asof_weather_matches_brute_force(spark):
    base = dt.datetime(2013, 1, 1)
    weather = [(base + dt.timedelta(minutes=m), float(m), f"s{m}") for m in (0, 60, 100, 240)]
    readings = [(base + dt.timedelta(minutes=m, seconds=s),) for m in range(0, 330, 7) for s in (0, 13)] + [(None,)]
    w = spark.createDataFrame(weather, "ts timestamp_ntz, temperature double, summary string")
    r = spark.createDataFrame(readings, "ts timestamp_ntz")
    got = {row.ts: row for row in asof_weather(r, w).collect()}
    assert len(got) == len(readings)
    for (t,) in readings:
        cands = [x for x in weather if t is not None and x[0] <= t and x[0] > t - dt.timedelta(hours=1)]
        best = max(cands) if cands else (None, None, None)
        assert (got[t].weather_ts, got[t].temperature, got[t].summary) == best


def test_hot_meter_and_hot_copies(spark):
    """One meter holds most rows and one half hour is re-sent many times; results stay exact."""
    import datetime as dt

    from meterlab.plans import readings as R
    from meterlab.sources.tables import READINGS_SCHEMA

    base = dt.datetime(2013, 1, 1)
    rows = []
    for i in range(3000):
        t = base + dt.timedelta(minutes=30 * i)
        if i % 7 != 3:
            rows.append(("hot", t.strftime("%Y-%m-%d %H:%M:%S.0000000"), "0.5", "block_0", base + dt.timedelta(days=70)))
    for i in range(0, 60, 2):
        t = base + dt.timedelta(minutes=30 * i)
        rows.append(("cold", t.strftime("%Y-%m-%d %H:%M:%S"), "1.0", "block_1", base + dt.timedelta(days=70)))
    # Made-up re-sends: the same half hour delivered 500 times with rising arrival times.
    for k in range(500):
        rows.append(("hot", "2013-01-01 00:00:00.0000000", f"{k / 100:.2f}", "block_0", base + dt.timedelta(days=80, seconds=k)))
    raw = spark.createDataFrame(rows, READINGS_SCHEMA)
    dedup = {(r.lclid, r.ts): r.kwh for r in R.dedup_readings(raw).collect()}
    assert dedup[("hot", base)] == 4.99
    gaps = M.meter_gaps(R.grid_readings(raw, require_kwh=False)).collect()
    hot_gaps = sorted((g.gap_start, g.n_missing) for g in gaps if g.lclid == "hot")
    want = [(base + dt.timedelta(minutes=30 * i), 1) for i in range(3000) if i % 7 == 3 and 0 < i < 2999]
    assert hot_gaps == want
    assert sorted(g.n_missing for g in gaps if g.lclid == "cold") == [1] * 29


def test_vacancy_joins_zeros_across_silence_and_ends_with_one_use(spark):
    # Made-up readings: use, 30 zeros, silence, a null and a negative, use again, then silence at the end.
    t0 = dt.datetime(2013, 3, 1, 12, 0)
    at = lambda i: t0 + dt.timedelta(minutes=30 * i)
    rows = [("m", at(0), 0.5), *[("m", at(i), 0.0) for i in range(1, 31)], ("m", at(90), None), ("m", at(91), -0.1), ("m", at(92), 0.3), ("m", at(200), 0.0)]
    rows += [("quiet", at(0), None), ("quiet", at(47) + dt.timedelta(minutes=7), None), ("short", at(0), 0.0), ("short", at(46), 0.0)]
    readings = spark.createDataFrame(rows, "lclid string, ts timestamp_ntz, kwh double")
    got = sorted(tuple(r) for r in M.vacancy_periods(readings).collect())
    assert got == [("m", at(1), at(91), 91, 31), ("m", at(93), at(200), 108, 1), ("quiet", at(0), at(47), 48, 0)]
