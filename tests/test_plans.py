"""Physical plans stay JVM-side, prune columns, and avoid unbounded broadcasts and windows."""

from __future__ import annotations

import os

from quarry.operators.duplicates import keep_first
from quarry.operators.fill import fill_from_peers
from quarry.plans import cars, housing, panel


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _folder(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_reports_run_no_python_per_row(spark, data_dir):
    folder = _folder(data_dir)
    for job in (
        panel.vaccination_coverage,
        panel.panel_correlation,
        housing.housing_cleaning,
        housing.sale_price_box_summary,
        cars.car_correlation_matrix,
        cars.car_box_summary,
    ):
        plan = _plan(job(spark, folder))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_coverage_windows_only_the_per_day_totals(spark, data_dir):
    df = panel.vaccination_coverage(spark, _folder(data_dir))
    optimized = df._jdf.queryExecution().optimizedPlan().toString()
    window_section = optimized[optimized.find("Window"):]
    assert "Aggregate" in window_section, "the running total window must read pre-aggregated rows"
    assert "new_vaccinations" in optimized


def test_scans_read_only_needed_columns(spark, data_dir):
    df = panel.death_count_by_location(spark, _folder(data_dir))
    plan = _plan(df)
    assert "ReadSchema: struct<continent:string,location:string,total_deaths:double>" in plan
    assert "PushedFilters: [IsNotNull(continent)]" in plan


def test_first_per_key_limits_before_the_shuffle(spark, data_dir):
    sales = spark.read.parquet(os.path.join(_folder(data_dir), "property_sales.parquet"))
    plan = _plan(keep_first(sales, housing.SALE_KEY, "unique_id"))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_address_fill_does_not_window_every_row(spark, data_dir):
    sales = spark.read.parquet(os.path.join(_folder(data_dir), "property_sales.parquet"))
    plan = _plan(fill_from_peers(sales, "parcel_id", "property_address"))
    assert "Window" not in plan
    assert "Aggregate" in plan


def test_coverage_shuffles_each_panel_once(spark, data_dir):
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(panel.vaccination_coverage(spark, _folder(data_dir)))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
    exchanges = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    # two raw-row shuffles (one per panel), two pre-aggregated per-day shuffles,
    # one for the window over per-day totals and one for the totals joined back
    assert len(exchanges) == 6
    raw = [line for line in plan.splitlines() if "FileScan parquet" in line and "Exchange" not in line]
    assert len(raw) == 4


def test_cleaning_shuffles_all_rows_once(spark, data_dir):
    sales = spark.read.parquet(os.path.join(_folder(data_dir), "property_sales.parquet"))
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(housing.clean_sales(sales, preview=None).rows)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
    exchanges = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    # donor values per parcel, the rows with a gap, and one shuffle of every row for the duplicate key
    assert len(exchanges) == 3
    assert "WindowGroupLimit" in plan
