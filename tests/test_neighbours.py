"""Similar load shapes: exact whatever the split into cells and parts, without comparing everything."""

import numpy as np
import pytest

from meterlab.plans import neighbours as N

SCHEMA = "lclid string, n_readings long, mean_kwh double, profile array<double>"


def _shapes(spark, kinds, meters, spread):
    # Made-up shapes: each kind peaks at its own half hour, and meters differ a little from their kind.
    rng = np.random.default_rng(5)
    rows = []
    for i in range(meters):
        profile = np.exp(-0.5 * ((np.arange(48) - 48 * (i % kinds) / kinds) / 2) ** 2) + spread * rng.random(48)
        rows.append((f"m{i:04d}", 1, 1.0, profile.tolist()))
    return rows


def _brute_force(rows, k=5):
    ids = [r[0] for r in rows]
    unit = np.array([r[3] for r in rows])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    best = {}
    for i, x in enumerate(ids):
        cosines = np.round((unit * unit[i]).sum(axis=1), 12)
        best[x] = [ids[j] for j in sorted((j for j in range(len(ids)) if j != i), key=lambda j: (-cosines[j], ids[j]))[:k]]
    return best


def _found(df):
    found = {}
    for r in sorted(df.collect(), key=lambda r: (r["lclid"], r["rank"])):
        found.setdefault(r["lclid"], []).append(r["neighbour"])
        assert r["rank"] == len(found[r["lclid"]])
    return found


@pytest.mark.parametrize("part_meters", [1000, 40, 7])
def test_equal_to_brute_force_with_copies_and_odd_rows(spark, part_meters):
    rows = _shapes(spark, 4, 150, 0.3)
    rows += [(f"copy{i}", 1, 1.0, rows[3][3]) for i in range(60)]  # one shape that many meters share
    odd = [("zero", 1, 0.0, [0.0] * 48), ("part", 1, 1.0, [None] + [1.0] * 47)]
    df = spark.createDataFrame(rows + odd, SCHEMA)
    assert _found(N.similar_meters(df, part_meters=part_meters)) == _brute_force(rows)


def test_few_or_no_meters(spark):
    rows = _shapes(spark, 2, 3, 0.1)
    assert _found(N.similar_meters(spark.createDataFrame(rows, SCHEMA))) == _brute_force(rows)
    for n in (0, 1):
        assert N.similar_meters(spark.createDataFrame(rows[:n], SCHEMA)).count() == 0


def test_meters_visit_only_cells_that_can_hold_a_match(spark):
    df = spark.createDataFrame(_shapes(spark, 8, 400, 0.02), SCHEMA)
    unit = df.selectExpr("lclid", "transform(profile, v -> v / sqrt(aggregate(profile, 0D, (t, x) -> t + x * x))) AS shape")
    placed, centres = N.in_cells(unit, 50)
    assert N.visits(N.with_reach(placed, 5), centres).count() < 0.5 * 400 * len(centres)


def test_a_meter_moves_at_most_once_for_every_block(spark):
    df = spark.createDataFrame(_shapes(spark, 1, 400, 5.0), SCHEMA)  # spread evenly, so few cells can be skipped
    unit = df.selectExpr("lclid", "transform(profile, v -> v / sqrt(aggregate(profile, 0D, (t, x) -> t + x * x))) AS shape")
    placed, centres = N.in_cells(unit, 7)
    assert len(centres) > 50
    assert N.visits(N.with_reach(placed, 5), centres).count() <= 16 * 400
