"""Comparisons between homes and the demand forecast on rows made up for the tests."""

import datetime as dt
import random
from statistics import mean, median

import pytest

from meterlab.plans import demand as D
from meterlab.plans import homes as H


def test_peers_are_all_other_homes_of_the_segment(spark):
    r = random.Random(2)
    # Many values lie on or close to the edges of the bins that split a segment.
    near = lambda: r.choice([0, 1, 2, 7]) * H.BIN_KWH + r.choice([0, 0, 4e-7, -4e-7, 3e-6, -3e-6, 0.1])
    segments = {f"M{i}": r.choice(["A", "A", "A", "B", None]) for i in range(120)} | {"M200": "C"}
    rows = [(m, 2013, month, 48, abs(near())) for m in segments for month in (1, 2)]
    got = H.household_peer_report(
        spark.createDataFrame(rows, "lclid string, year int, month int, n_readings long, total_kwh double"),
        spark.createDataFrame(list(segments.items()), "lclid string, acorn string")).collect()
    assert len(got) == len(rows)
    for x in got:
        others = [k for m, _, month, _, k in rows if month == x.month and m != x.lclid and x.acorn is not None and segments[m] == x.acorn]
        assert x.n_peers == len(others) and (x.peer_kwh is None) == (x.share_lower is None) == (not others)
        if others:
            assert x.peer_kwh == pytest.approx(median(others), abs=1e-12)
            assert x.share_lower == pytest.approx(sum(k < x.daily_kwh - 1e-6 for k in others) / len(others))


def test_small_segments_are_pooled_until_they_hide_their_homes(spark):
    sizes = {("G", "A"): 10, ("G", "B"): 9, ("G", "C"): 1, ("H", "D"): 6, (None, None): 5, ("I", "E"): 3}
    homes = [(f"{g}{a}{i}", g, a) for (g, a), n in sizes.items() for i in range(n)]
    grid = [(h[0], dt.datetime(2013, 1, day, 0, 30), float(i)) for i, h in enumerate(homes) for day in (1, 2)]
    # In another half hour only nine homes report, which is too few for any figure.
    grid += [(h[0], dt.datetime(2013, 1, 1, 5, 0), 1.0) for h in homes[:9]]
    got = H.publishable_load_curves(spark.createDataFrame(grid, "lclid string, ts timestamp_ntz, kwh double"), spark.createDataFrame(homes, "lclid string, acorn_grouped string, acorn string"))
    assert {(x.level, x.acorn_grouped, x.acorn): (x.half_hour, x.n_meters, x.avg_kwh) for x in got.collect()} == {
        ("segment", "G", "A"): (1, 10, 4.5), ("group", "G", None): (1, 10, 14.5), ("all", None, None): (1, 14, 26.5)}


def test_a_shift_is_found_where_the_level_changes(spark):
    first = dt.date(2013, 1, 1)
    day = lambda i: first + dt.timedelta(days=i)
    rows = [(m, day(i), 1.0 + 0.5 * (i % 7 == 0)) for m in "abcdefgh" for i in range(40)]  # the same weekly rhythm everywhere
    rows += [("moved", day(i), (1.0 + 0.5 * (i % 7 == 0)) * (3 if i >= 22 else 1)) for i in range(40)]
    rows += [("short", day(i), 1.0 + i) for i in range(13)]
    got = {x.lclid: x for x in H.usage_level_shifts(spark.createDataFrame(rows, "lclid string, day date, mean_kwh double")).collect()}
    assert "short" not in got
    moved = got["moved"]
    assert (moved.shift_day, moved.n_before, moved.n_after) == (day(22), 22, 18)
    assert moved.level_after > 2 * moved.level_before and moved.explained > 0.9


def test_the_forecast_beats_the_plain_one_and_uses_only_the_past(spark):
    r = random.Random(3)
    start = dt.datetime(2014, 2, 1)
    hours = [start + dt.timedelta(hours=i) for i in range(24 * 140)]
    kwh = {h: (1 + (h.hour > 16)) * (2 - (h - start).days / 100) + r.random() / 50 for h in hours}
    table = lambda values: spark.createDataFrame(list(values.items()), "hour_ts timestamp_ntz, kwh double")
    weather = spark.createDataFrame([(h, 10.0 + h.day % 5) for h in hours], "ts timestamp_ntz, temperature double")
    got = D.hourly_demand_forecast(table(kwh), weather).collect()
    assert len(got) == sum(h >= dt.datetime(2014, 4, 1) for h in hours)
    error = lambda name: mean(abs(x[name] - x.actual_kwh) for x in got)
    assert error("forecast_kwh") < 0.7 * error("naive_kwh")
    plain = [kwh[got[0].hour_ts - dt.timedelta(days=d)] for d in range(1, 29)]
    assert got[0].naive_kwh == pytest.approx(mean(plain))
    # Usage from a day on changes no forecast for that day or before.
    cut = dt.datetime(2014, 5, 10)
    changed = D.hourly_demand_forecast(table({h: k if h < cut else 9 * k for h, k in kwh.items()}), weather).collect()
    forecasts = lambda rows: {x.hour_ts: round(x.forecast_kwh, 9) for x in rows if x.hour_ts < cut + dt.timedelta(days=1)}
    assert forecasts(got) == forecasts(changed)


def test_without_an_earlier_date_there_is_nothing_to_learn_from(spark):
    rows = spark.createDataFrame([(dt.datetime(2014, 4, day, 3), 1.0 * day) for day in (2, 3)], "hour_ts timestamp_ntz, kwh double")
    got = D.hourly_demand_forecast(rows, spark.createDataFrame([], "ts timestamp_ntz, temperature double")).collect()
    assert [(x.hour_ts.day, x.forecast_kwh, x.naive_kwh) for x in got] == [(3, 2.0, 2.0)]
