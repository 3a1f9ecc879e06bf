"""Daily changes gather the readings of a meter-day once."""

import datetime as dt
import re

from meterlab.streaming import upsert as U


def test_readings_do_not_move_again_after_the_join(spark):
    versions = spark.createDataFrame([], f"{U.VERSION_CHANGES}, arrived date")
    by_size = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(by_size)
    spark.conf.set(by_size, "-1")  # as with much data
    try:
        rows = versions.union(spark.range(10).selectExpr(
            "'m'", "timestamp_ntz'2013-01-01 00:00:00'", "1D", "timestamp_ntz'2013-01-02 00:00:00'", "'1'", "date'2013-01-02'"))
        plan = U.daily_changes(rows, dt.date(2013, 1, 1))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(by_size, before)
    moves = re.findall(r"Exchange hashpartitioning\(([^)]*)", plan)
    assert moves and not [m for m in moves if re.search(r"\bts#", m)]
