"""Load-shape models work out their input once."""

import datetime as dt

from counting import watched

from meterlab.plans import shapes as Sh


def test_clusters_work_out_the_readings_once(spark):
    # Made-up readings: half of the meters use most in the morning, the others in the evening.
    start = dt.datetime(2013, 1, 1)
    rows = [(f"m{m}", start + dt.timedelta(minutes=30 * i), 2.0 if (i % 48 < 24) == (m % 2 == 0) else 0.1) for m in range(8) for i in range(96)]
    grid, seen = watched(spark.createDataFrame(rows, "lclid string, ts timestamp_ntz, kwh double"))
    found = {r["lclid"]: r for r in Sh.meter_load_clusters(Sh.robust_profiles(grid), k=2).collect()}
    assert seen.value == len(rows)
    assert len({found[f"m{m}"]["cluster"] for m in (0, 2, 4, 6)}) == 1 and found["m0"]["cluster"] != found["m1"]["cluster"]
    assert {r["n_readings"] for r in found.values()} == {96}
