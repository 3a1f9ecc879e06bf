"""Queries without an exact answer, checked against the laws they promise."""

import math

import duckdb
import pandas as pd
import pytest
from pyspark.sql import functions as F

from meterlab.jobs import loading, meters, models


def _duck(root, sql):
    con = duckdb.connect()
    for t in ["meter_readings", "households"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con.execute(sql).df()


def test_percentiles_within_rank_error(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    got = meters.consumption_percentiles(spark, root).toPandas()
    values = meters.M.with_households(
        meters._grid(spark, root), meters.read_households(spark, root), ["acorn_grouped"]
    ).select("acorn_grouped", "kwh").toPandas()
    for _, row in got.iterrows():
        grp = values[values.acorn_grouped.isna()] if row.acorn_grouped is None else values[values.acorn_grouped == row.acorn_grouped]
        v = grp.kwh.to_numpy()
        n = len(v)
        assert row.n_readings == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            below, at_or_below = (v < row[col]).sum(), (v <= row[col]).sum()
            assert below <= (q + 0.01) * n and at_or_below >= (q - 0.01) * n


def test_distinct_meters_within_five_percent(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    got = meters.distinct_meters_per_day_approx(spark, root).toPandas().set_index("day")
    typed = meters.R.typed_readings(meters.read_readings(spark, root)).where(F.col("ts").isNotNull())
    want = typed.groupBy(F.to_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("want_rows"), F.count_distinct("lclid").alias("n")
    ).toPandas().set_index("day")
    assert len(got) == len(want)
    joined = got.join(want)
    assert (joined.n_rows == joined.want_rows).all()
    assert ((joined.n_meters_approx - joined.n).abs() <= 0.05 * joined.n).all()


def test_stratified_sample_law_and_repeatability(spark, data_dir):
    root = f"{data_dir}/sf0.1"
    first = loading.stratified_meter_sample(spark, root).toPandas()
    second = loading.stratified_meter_sample(spark, root).toPandas()
    assert sorted(first.lclid) == sorted(second.lclid)
    assert first.lclid.is_unique
    households = loading.read_households(spark, root).toPandas()
    assert set(first.lclid) <= set(households.lclid)
    for acorn, grp in households.groupby(households.acorn.fillna("<null>")):
        n = len(grp)
        k = (first.acorn.fillna("<null>") == acorn).sum()
        assert abs(k - 0.1 * n) <= 3 * math.sqrt(0.09 * n) + 1


def test_column_profile_counts(spark, data_dir):
    root = f"{data_dir}/odd"
    got = loading.column_profile(spark, root).toPandas()
    raw = pd.read_parquet(f"{root}/meter_readings.parquet")
    assert got.position.tolist() == [1, 2, 3, 4, 5]
    assert got.column_name.tolist() == list(raw.columns)
    assert got.data_type.tolist() == ["string", "string", "string", "string", "timestamp_ntz"]
    assert (got.n_rows == len(raw)).all()
    assert got.n_null.tolist() == [int(raw[c].isna().sum()) for c in raw.columns]


def test_next_day_forecast_uses_only_the_past(spark):
    # Made-up daily rows: a meter with a weekly pattern and one spike, and a day left out.
    import datetime as dt
    from statistics import median

    first = dt.date(2014, 5, 1)
    energy = {first + dt.timedelta(days=i): 9.6 + (i % 7 == 5) * 4.8 + (i == 40) * 48 for i in range(60) if i != 45}
    rows = [("m", day, 24, e / 2, 0.0, e / 48, e / 48) for day, e in energy.items()]
    rows.append(("new", dt.date(2014, 6, 3), 48, 5.0, 0.0, 1.0, 5.0 / 48))
    daily = spark.createDataFrame(
        rows, "lclid string, day date, n_readings long, total_kwh double, min_kwh double, max_kwh double, mean_kwh double"
    )
    got = {r.day: r for r in models.Sh.next_day_forecast(daily).collect()}
    assert set(got) == {d for d in energy if d.month == 6}
    for day, r in got.items():
        week_ago = day - dt.timedelta(days=7)
        naive = energy.get(week_ago, energy.get(day - dt.timedelta(days=1)))
        recent = median(energy[d] for d in energy if 1 <= (day - d).days <= 28)
        assert r.lclid == "m" and r.actual_kwh == pytest.approx(energy[day])
        assert r.naive_kwh == pytest.approx(naive)
        assert r.forecast_kwh == pytest.approx(0.2 * naive + 0.8 * recent)


def test_forecast_beats_naive_where_rows_exist(spark, data_dir):
    fc = models.next_day_forecast(spark, f"{data_dir}/sf0.1").toPandas()
    assert len(fc) > 0
    assert (fc.forecast_kwh - fc.actual_kwh).abs().mean() <= (fc.naive_kwh - fc.actual_kwh).abs().mean()


@pytest.mark.parametrize("scale", ["odd", "sf0.1"])
def test_classifier_predicts_every_metered_household(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"
    pred = models.segment_group_classifier(spark, root).toPandas()
    metered = meters._grid(spark, root).select("lclid").distinct().toPandas()
    households = loading.read_households(spark, root).toPandas().merge(metered, on="lclid")
    assert pred.lclid.is_unique and set(pred.lclid) == set(households.lclid)
    assert set(pred.predicted_group) <= {"Affluent", "Comfortable", "Adversity"}
    both = pred.merge(households, on="lclid")
    labelled = both.acorn_grouped.isin(["Affluent", "Comfortable", "Adversity"])
    assert not both[~labelled].is_test.any()
    test = both[both.is_test]
    assert 0.1 < len(test) / labelled.sum() < 0.3
    # What chance allows when only a few meters are tested.
    right = (test.predicted_group == test.acorn_grouped).sum()
    assert right >= test.acorn_grouped.value_counts().max() - 1.5 * math.sqrt(len(test))


def test_clusters_cover_complete_meters(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    clusters = models.meter_load_clusters(spark, root).toPandas()
    assert clusters.lclid.is_unique and len(clusters) > 0
    assert clusters.cluster.between(0, 3).all() and (clusters.distance >= 0).all()


def test_similar_meters_equal_brute_force(spark, data_dir):
    import numpy as np

    root = f"{data_dir}/sf0.01"
    got = models.similar_meters(spark, root).toPandas()
    shapes = models.Sh.complete_shapes(models._shapes(spark, root)).toPandas()
    ids = shapes.lclid.tolist()
    p = np.array(shapes.profile.tolist())
    u = p / np.linalg.norm(p, axis=1, keepdims=True)
    sim = u @ u.T
    want = []
    for i, x in enumerate(ids):
        order = sorted((-sim[i, j], ids[j]) for j in range(len(ids)) if j != i)[:5]
        want += [(x, r + 1, nb, -s) for r, (s, nb) in enumerate(order)]
    rows = sorted(map(tuple, got[["lclid", "rank", "neighbour", "similarity"]].values.tolist()))
    assert len(rows) == len(want)
    for a, b in zip(rows, sorted(want)):
        assert a[:3] == b[:3] and a[3] == pytest.approx(b[3], abs=1e-9)
