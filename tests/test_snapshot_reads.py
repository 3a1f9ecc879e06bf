"""Reading a table whose snapshot is current moves no rows."""

import datetime as dt

from meterlab.sources.tables import READINGS_SCHEMA
from meterlab.streaming import upsert as U


def test_a_current_snapshot_is_read_as_it_is(spark, tmp_path):
    # Made-up readings of two arrival days.
    rows = [("m", f"2013-01-0{d} 00:00:00", "1", "b", dt.datetime(2013, 1, d, 1)) for d in (1, 2)]
    got = U.upsert_readings(spark, spark.createDataFrame(rows, READINGS_SCHEMA), str(tmp_path / "store"), snapshot_days=1)
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert got.count() == 2 and "Join" not in plan and "Exchange" not in plan
