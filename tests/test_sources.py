"""CSV shard readers and the load step on a small hand-made set of block files.

All rows are made up for the test. They include a year outside the filter, a padded
number, two pooled Januaries, a tied peak, a junk energy value, an unrequested segment at
a daylight-saving gap, a meter with no household and a condition with no temperature.
"""

import pytest
from pyspark.sql import functions as F

from meterlab.jobs import charts, loading, segments, weather
from meterlab.plans import profiles as P
from meterlab.plans import readings as R
from meterlab.plans import summary as S
from meterlab.plans import weather as Wp
from meterlab.sources import storage
from meterlab.sources import HOUSEHOLDS_SCHEMA, READINGS_SCHEMA, csv_multi_scan, csv_scan

BLOCKS = {
    "block_0": [
        ("M1", "2012-12-31 23:30:00.0000000", "4.0"),
        ("M1", "2013-01-06 00:00:00.0000000", " 0.75"),
        ("M1", "2013-01-06 00:30:00.0000000", "0.75"),
        ("M1", "2013-02-04 10:00:00.0000000", "1.0"),
        ("M1", "2013-02-04 10:30:00.0000000", "0.25"),
    ],
    "block_1": [
        ("M2", "2013-07-02 12:30:00.0000000", "0.25"),
        ("M2", "2014-01-05 00:00:00.0000000", "0.5"),
        ("M3", "2013-01-06 00:00:00.0000000", "2.0"),
        ("M3", "2013-02-04 10:00:00.0000000", "2.0"),
        ("M3", "2013-03-06 08:30:00.0000000", "Null"),
        ("M4", "2013-03-31 01:30:00.0000000", "1.5"),
        ("M9", "2013-07-02 12:00:00.0000000", "0.75"),
    ],
}
HOUSEHOLDS = [
    ("M1", "Std", "ACORN-A", "tier1", "block_0"),
    ("M2", "Std", "ACORN-A", "tier1", "block_1"),
    ("M3", "ToU", "ACORN-B", "tier1", "block_1"),
    ("M4", "Std", "ACORN-E", "tier2", "block_1"),
    ("M5", "Std", "ACORN-E", "tier2", "block_2"),
]
WEATHER = [
    ("2013-01-06 00:00:00", "2.0", "Foggy"),
    ("2013-02-04 10:00:00", "6.0", "Clear"),
    ("2013-03-06 08:00:00", "4.0", "Foggy"),
    ("2013-03-31 01:00:00", "3.0", "Clear"),
    ("2013-07-02 12:00:00", "21.0", "Clear"),
    ("2014-01-05 00:00:00", "", "Windy"),
]


def _csv(path, header, rows):
    with open(path, "w") as f:
        f.write(",".join(header) + "\n")
        for r in rows:
            f.write(",".join(r) + "\n")


@pytest.fixture
def files(tmp_path):
    paths = {}
    for name, rows in BLOCKS.items():
        p = tmp_path / f"{name}.csv"
        _csv(p, ["lclid", "tstp", "energy_kwh_hh", "block", "received_at"], [(*r, name, "2014-07-01 00:00:00") for r in rows])
        paths[name] = str(p)
    _csv(tmp_path / "households.csv", ["lclid", "stdortou", "acorn", "acorn_grouped", "file"], HOUSEHOLDS)
    _csv(tmp_path / "weather.csv", ["time", "temperature", "summary"], WEATHER)
    return tmp_path, paths


def _load(spark, files, segments=("ACORN-A", "ACORN-B")):
    folder, paths = files
    households = csv_scan(spark, str(folder / "households.csv"), HOUSEHOLDS_SCHEMA)
    shards = P.filter_cohort(households, segments).select("file").distinct()
    wanted = [paths[r.file] for r in shards.collect() if r.file in paths]
    return csv_multi_scan(spark, wanted, READINGS_SCHEMA), households


def _means(df, key):
    return {(r.segment, r[key]): round(r.avg_kwh, 6) for r in df.collect()}


def test_shard_pruned_load_reads_only_named_blocks(spark, files):
    raw, _ = _load(spark, files)
    assert raw.count() == 12
    assert sorted(r[0] for r in raw.select("block").distinct().collect()) == ["block_0", "block_1"]


@pytest.mark.parametrize("truncate", [False, True])
def test_profiles_on_golden_blocks(spark, files, truncate):
    raw, households = _load(spark, files)
    usage = R.usage(raw, households, truncate)
    assert usage.count() == 12
    filled = [r.kwh for r in usage.where("lclid = 'M3' AND month = 3").collect()]
    assert filled == ([0] if truncate else [1.25])
    rows = S.with_segments(S.usage_summary(raw), households, truncate)
    weekdays, months = S.weekday_profile(rows), S.monthly_profile(rows)
    wk, mo = _means(weekdays, "weekday_name"), _means(months, "month_name")
    q1 = _means(S.selected_months_profile(rows), "month_name")
    if truncate:
        assert wk == {("ACORN-A", "Sunday"): 0, ("ACORN-A", "Monday"): 0.5, ("ACORN-A", "Tuesday"): 0,
                      ("ACORN-B", "Sunday"): 2, ("ACORN-B", "Monday"): 2, ("ACORN-B", "Wednesday"): 0}
        assert mo[("ACORN-A", "February")] == 0.5 and mo[("ACORN-B", "March")] == 0
    else:
        assert wk == {("ACORN-A", "Sunday"): 0.666667, ("ACORN-A", "Monday"): 0.625, ("ACORN-A", "Tuesday"): 0.25,
                      ("ACORN-B", "Sunday"): 2, ("ACORN-B", "Monday"): 2, ("ACORN-B", "Wednesday"): 1.25}
        assert mo == {("ACORN-A", "January"): 0.75, ("ACORN-A", "February"): 0.625, ("ACORN-A", "July"): 0.25,
                      ("ACORN-B", "January"): 2, ("ACORN-B", "February"): 2, ("ACORN-B", "March"): 1.25}
        assert q1 == {("ACORN-A", "January"): 0.666667, ("ACORN-A", "February"): 0.625, ("ACORN-B", "January"): 2,
                      ("ACORN-B", "February"): 2, ("ACORN-B", "March"): 1.25}
    peak_wk = {r.segment: r.weekday_name for r in P.peak_of_weekday_profile(weekdays).collect()}
    peak_mo = {r.segment: r.month_name for r in P.peak_of_monthly_profile(months).collect()}
    assert peak_wk == {"ACORN-A": "Monday" if truncate else "Sunday", "ACORN-B": "Sunday"}
    assert peak_mo == {"ACORN-A": "February" if truncate else "January", "ACORN-B": "January"}


@pytest.mark.parametrize("align, want", [
    ("exact", {"Foggy": (2, 1.375, 2.0), "Clear": (3, 1.25, 11.0), "Windy": (1, 0.5, None), None: (6, 1.333333, None)}),
    ("hour", {"Foggy": (4, 1.1875, 2.5), "Clear": (6, 0.958333, 10.5), "Windy": (1, 0.5, None), None: (1, 4.0, None)}),
])
def test_weather_means_on_golden_blocks(spark, files, align, want):
    folder, paths = files
    households = csv_scan(spark, str(folder / "households.csv"), HOUSEHOLDS_SCHEMA)
    raw = csv_multi_scan(spark, list(paths.values()), READINGS_SCHEMA)
    weather = Wp.prepare_weather(
        csv_scan(spark, str(folder / "weather.csv")).selectExpr(
            "CAST(time AS STRING) AS time", "CAST(temperature AS DOUBLE) AS temperature",
            *[f"CAST(NULL AS {t}) AS {c}" for c, t in [("apparent_temperature", "DOUBLE"), ("dew_point", "DOUBLE"),
              ("humidity", "DOUBLE"), ("pressure", "DOUBLE"), ("wind_speed", "DOUBLE"), ("wind_bearing", "INT"),
              ("visibility", "DOUBLE"), ("precip_type", "STRING"), ("icon", "STRING")]],
            "summary",
        )
    )
    uw = Wp.usage_with_weather(R.usage(raw, households, truncate=False), weather, align)
    got = {}
    for r in uw.groupBy("summary").agg({"kwh": "avg", "temperature": "avg", "*": "count"}).collect():
        got[r.summary] = (r["count(1)"], round(r["avg(kwh)"], 6), r["avg(temperature)"])
    assert got == want
    kept = {r.summary for r in Wp.condition_profile(uw).collect()}
    assert kept == {"Foggy", "Clear"}
    assert Wp.condition_ranking(uw).first().summary == "Foggy"


def test_reordered_header_fails(spark, tmp_path):
    p = tmp_path / "block_x.csv"
    _csv(p, ["tstp", "lclid", "energy_kwh_hh", "block", "received_at"], [("2013-01-01 00:00:00", "M1", "1", "block_x", "2013-01-02 00:00:00")])
    with pytest.raises(Exception, match="CSV header does not conform to the schema"):
        csv_multi_scan(spark, [str(p)], READINGS_SCHEMA).collect()


def test_charts_can_be_read_after_the_usage_table_is_stored_again(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    segments.segment_report(spark, root)
    charts.published_charts(spark, root)
    names = [charts.view_name(c) for c in charts.CHARTS] + [weather.USAGE_CHART_VIEW, weather.TEMPERATURE_CHART_VIEW]
    before = [sorted(map(str, spark.table(n).collect())) for n in names]
    segments.usage_table(spark, root)
    assert all(before) and [sorted(map(str, spark.table(n).collect())) for n in names] == before


def test_rollup_of_no_readings_still_has_its_total(spark, data_dir):
    households = loading.read_households(spark, f"{data_dir}/sf0.001")
    rows = S.segment_rollup(S.with_segments(S.usage_summary(spark.createDataFrame([], READINGS_SCHEMA)), households, False, ("acorn_grouped", "acorn"))).collect()
    assert [tuple(r) for r in rows] == [("all", None, None, 0, None)]


def test_the_work_folder_stays_the_same(spark):
    assert storage.work_dir(spark, "/data/meters") == storage.work_dir(spark, "/data/meters/")


def test_a_large_month_is_written_by_several_tasks(spark, tmp_path):
    setting = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(setting, None)
    # Digests hardly compress: one month of about 30 MB.
    digest = F.sha2(F.col("id").cast("string"), 256)
    time, none = F.lit("2013-01-01 00:00:00.0000000"), F.lit(None)
    rows = spark.range(0, 600_000, 1, 8).select(digest.alias("lclid"), time.alias("tstp"), F.lit("1").alias("energy_kwh_hh"), F.lit("b").alias("block"), none.cast("timestamp_ntz").alias("received_at"))
    rows.write.parquet(str(tmp_path / "meter_readings.parquet"))
    spark.createDataFrame(HOUSEHOLDS, HOUSEHOLDS_SCHEMA).write.parquet(str(tmp_path / "households.parquet"))
    stored = segments.store_usage(spark, str(tmp_path))
    assert stored.count() == 600_000 and 2 <= len(stored.inputFiles()) <= 6
    assert spark.conf.get(setting, None) == before
