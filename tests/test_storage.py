"""How tables are stored: counts while writing, searches by meter, joins without a shuffle. All rows are made up."""

import pytest

from meterlab.jobs import loading
from meterlab.sources import storage


def _scanned_rows(df):
    """Rows that the scan of ``df`` hands on when the query runs."""
    plan = df._jdf.queryExecution().executedPlan()
    plan.executeCollect()
    return plan.collectLeaves().head().metrics().apply("numOutputRows").value()


def test_a_search_by_meter_skips_files_without_it(spark, tmp_path):
    rows = spark.range(0, 4000, 1, 8).selectExpr("format_string('M%05d', (id * 7919) % 4000 * 2) AS lclid", "id AS kwh")
    plain = storage.write_table(rows, str(tmp_path / "plain"))
    found = storage.write_table(rows, str(tmp_path / "filtered"), find_by="lclid")
    assert found.where("lclid = 'M00840'").count() == 1
    assert _scanned_rows(plain.where("lclid = 'M00840'")) == 4000
    assert _scanned_rows(found.where("lclid = 'M00840'")) <= 1000
    assert _scanned_rows(found.where("lclid = 'M00841'")) <= 500


def test_tables_stored_by_meter_join_without_a_shuffle(spark, tmp_path):
    readings = spark.range(900).selectExpr("concat('M', id % 90) AS lclid", "id AS kwh")
    houses = spark.range(80).selectExpr("concat('M', id) AS lclid", "'ACORN-A' AS acorn")
    for _ in range(2):  # a rerun replaces the tables
        a = storage.store_by_meter(readings, str(tmp_path / "a"), "readings_for_test")
        b = storage.store_by_meter(houses, str(tmp_path / "b"), "houses_for_test")
    joined = a.join(b.hint("merge"), "lclid")
    assert joined.count() == 800
    assert "Exchange" not in joined._jdf.queryExecution().executedPlan().toString()
    assert _scanned_rows(a.where("lclid = 'M7'")) < 450 and a.where("lclid = 'M7'").count() == 10


def test_a_load_reports_its_rows_and_nulls(spark, data_dir):
    root = f"{data_dir}/odd"
    stored = loading.ingest_readings(spark, root)
    report = {r["column_name"]: (r["n_rows"], r["n_null"]) for r in spark.read.parquet(storage.stored_path(spark, root, "readings_report")).collect()}
    assert list(report) and report == {c: (stored.count(), stored.where(f"{c} IS NULL").count()) for c in stored.columns}
