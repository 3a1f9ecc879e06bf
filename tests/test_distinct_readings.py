"""The table of distinct readings has few files, however many tasks write it."""

from meterlab.streaming import jobs as S


def test_an_arrival_date_is_not_scattered_over_files(spark, data_dir, tmp_path):
    merge_small = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(merge_small, "false")  # as with much data, every task has rows of every date
    try:
        assert S.stream_dedup_readings(spark, f"{data_dir}/odd", str(tmp_path)).count() > 0
    finally:
        spark.conf.unset(merge_small)
    dates = list((tmp_path / "stream_distinct_readings").glob("received_date=*"))
    assert sum(len(list(d.glob("*.parquet"))) for d in dates) < 1.5 * len(dates)
