import datetime as dt

import pytest
from pyspark.sql import functions as F

from meterlab.functions import (
    calendar_fields,
    energy_is_number,
    half_hour_of_day,
    hour_start,
    is_half_hour_grid,
    parse_day,
    parse_energy,
    parse_hour_time,
    parse_reading_time,
    truncate_energy,
)

TIME_CASES = [
    ("2013-01-08 16:30:00.0000000", dt.datetime(2013, 1, 8, 16, 30)),
    ("2013-01-08 16:30:00", dt.datetime(2013, 1, 8, 16, 30)),
    ("2013-01-08 16:30:00.5", dt.datetime(2013, 1, 8, 16, 30, 0, 500000)),
    ("2013-01-08 16:30:07.1234567", dt.datetime(2013, 1, 8, 16, 30, 7, 123456)),
    ("2013-03-31 01:30:00.0000000", dt.datetime(2013, 3, 31, 1, 30)),
    ("2013-02-30 10:00:00", None),
    ("2013-01-08T16:30:00Z", None),
    ("08/01/2013 16:30", None),
    ("2013-01-08 1", None),
    ("2013-01-08 16:30:00.", None),
    ("2013-01-08 16:30:00.12345678", None),
    ("", None),
    (None, None),
]


@pytest.mark.parametrize("zone", ["UTC", "Europe/London"])
def test_reading_time_is_zone_free(spark, zone):
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame([(t,) for t, _ in TIME_CASES], "s string")
        got = [r[0] for r in df.select(parse_reading_time("s")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == [want for _, want in TIME_CASES]


def test_hour_time_and_day(spark):
    df = spark.createDataFrame(
        [("2013-01-08 16:00:00", "2013-01-08"), ("2013-01-08 16:00:00.0", "2013-02-30"), (None, "x")],
        "t string, d string",
    )
    rows = df.select(parse_hour_time("t"), parse_day("d")).collect()
    assert rows[0][0] == dt.datetime(2013, 1, 8, 16) and rows[0][1] == dt.date(2013, 1, 8)
    assert rows[1][0] is None and rows[1][1] is None
    assert rows[2][0] is None and rows[2][1] is None


ENERGY_CASES = [
    # text, is number, double, truncated int
    ("0.304", True, 0.304, 0),
    (" 0.049", True, 0.049, 0),
    ("1.5", True, 1.5, 1),
    ("-1.9", True, -1.9, -1),
    ("-0.5", True, -0.5, 0),
    ("21.7", True, 21.7, 21),
    ("0.44600000100000003", True, 0.44600000100000003, 0),
    ("0.9999999999999999999", True, 1.0, 0),
    (".5", True, 0.5, 0),
    ("3", True, 3.0, 3),
    ("Null", False, None, None),
    ("NaN", False, None, None),
    ("", False, None, None),
    ("abc", False, None, None),
    (None, False, None, None),
]


def test_energy_parsing(spark):
    df = spark.createDataFrame([(t,) for t, *_ in ENERGY_CASES], "e string")
    rows = df.select(energy_is_number("e"), parse_energy("e"), truncate_energy("e")).collect()
    for (text, num, dbl, trunc), row in zip(ENERGY_CASES, rows):
        assert (row[0], row[1], row[2]) == (num, dbl, trunc), text


def test_calendar_and_grid(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2013, 3, 31, 1, 30),), (dt.datetime(2013, 1, 6, 23, 59, 59),), (dt.datetime(2014, 6, 30, 0, 0, 0, 1),)],
        "ts timestamp_ntz",
    )
    out = df.select(
        *[c.alias(n) for n, c in calendar_fields("ts").items()],
        half_hour_of_day("ts").alias("hh"),
        is_half_hour_grid("ts").alias("grid"),
        hour_start("ts").alias("hour"),
    ).collect()
    first = out[0].asDict()
    assert first == {
        "year": 2013, "month": 3, "day_of_week": 1, "day_of_month": 31, "weekday_name": "Sunday",
        "month_name": "March", "hh": 3, "grid": True, "hour": dt.datetime(2013, 3, 31, 1),
    }
    assert out[1]["hh"] == 47 and out[1]["grid"] is False and out[1]["day_of_week"] == 1
    assert out[2]["grid"] is False and out[2]["hour"] == dt.datetime(2014, 6, 30)


@pytest.mark.parametrize("zone", ["UTC", "Europe/London", "America/New_York"])
def test_time_arithmetic_is_zone_free(spark, zone):
    from meterlab.functions import epoch_micros, from_epoch_micros

    times = [dt.datetime(2013, 3, 31, 1, 30, 5, 123456), dt.datetime(2013, 1, 15, 10, 0), dt.datetime(2013, 10, 27, 1, 30), dt.datetime(1969, 12, 31, 23, 0)]
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame([(t,) for t in times], "ts timestamp_ntz")
        rows = df.select(epoch_micros("ts").alias("us"), from_epoch_micros(epoch_micros("ts")).alias("back"), hour_start("ts").alias("h")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    for t, r in zip(times, rows):
        assert r.us == (t - dt.datetime(1970, 1, 1)) // dt.timedelta(microseconds=1)
        assert r.back == t
        assert r.h == t.replace(minute=0, second=0, microsecond=0)


def test_energy_text_may_be_surrounded_by_any_white_space(spark):
    df = spark.createDataFrame([("\t0.5\n",), (" \r1.25 ",)], "e string")
    assert [r[0] for r in df.select(parse_energy("e")).collect()] == [0.5, 1.25]
