"""Panel updates and studies against DuckDB over the same tables, and the price index against plain least squares."""

from __future__ import annotations

import os

import numpy as np
import pytest

from oracle import compare
from quarry.plans import housing_studies, panel_studies, panel_updates, studies_sql

STUDIES = {
    "merge_panel_restatements": (panel_updates.merge_panel_restatements, studies_sql.MERGE_PANEL_RESTATEMENTS_SQL),
    "panel_revision_history": (panel_updates.panel_revision_history, studies_sql.PANEL_REVISION_HISTORY_SQL),
    "panel_join_gaps": (panel_studies.panel_join_gaps, studies_sql.PANEL_JOIN_GAPS_SQL),
    "death_lag_correlation": (panel_studies.death_lag_correlation, studies_sql.DEATH_LAG_CORRELATION_SQL),
    "publish_dashboard_views": (panel_studies.publish_dashboard_views, studies_sql.PUBLISH_DASHBOARD_VIEWS_SQL),
    "assessment_ratio_study": (housing_studies.assessment_ratio_study, studies_sql.ASSESSMENT_RATIO_STUDY_SQL),
}


@pytest.mark.parametrize("name", STUDIES)
def test_study_matches_sql(spark, data_dir, name):
    job, sql = STUDIES[name]
    folder = os.path.join(data_dir, "sf0.001")
    assert compare(job(spark, folder), folder, sql, rel=1e-7) is None


def test_merging_again_changes_nothing(spark):
    stored = spark.createDataFrame([("A", "1", 1.0), ("A", "1", 2.0), ("B", "1", 3.0), (None, "1", 4.0)], "location string, date string, x double")
    updates = spark.createDataFrame(
        [(1, 2, "A", "1", None), (2, 1, "A", "1", 9.0), (3, 1, "C", "1", 5.0), (4, 1, None, "1", 6.0)],
        "revision_no long, report_date int, location string, date string, x double",
    )
    once = panel_updates.merge_updates(stored, updates)
    expected = {("A", None), ("B", 3.0), ("C", 5.0), (None, 6.0)}
    for merged in (once, panel_updates.merge_updates(once, updates)):
        rows = merged.select("location", "x").collect()
        assert len(rows) == 4 and {tuple(row) for row in rows} == expected


def test_price_index_is_the_least_squares_fit(spark):
    random = np.random.default_rng(5)
    rows = []
    for parcel in range(60):
        for year in sorted(random.choice([2013, 2014, 2016, 2017], size=random.integers(1, 4))):
            rows.append((len(rows), f"p{parcel}", f"{year}-0{random.integers(1, 9)}-01", int(random.integers(90, 500_000))))
    rows += [(1000, "alone", "2019-01-01", 5000), (1001, "alone", "2019-05-01", 6000)]
    sales = spark.createDataFrame(rows, "unique_id long, parcel_id string, sale_date string, sale_price long")
    found = {r["sale_year"]: r for r in housing_studies.price_index_rows(sales.selectExpr("unique_id", "parcel_id", "to_timestamp_ntz(sale_date) AS sale_date", "sale_price")).collect()}

    years, design, change = [2013, 2014, 2016, 2017], [], []
    kept = sorted((r for r in rows if r[3] > 100), key=lambda r: (r[1], r[2], r[0]))
    for a, b in zip(kept, kept[1:]):
        if a[1] == b[1] != "alone":
            design.append([(int(b[2][:4]) == y) - (int(a[2][:4]) == y) for y in years[1:]])
            change.append(np.log(b[3] / a[3]))
    fit = np.linalg.lstsq(np.array(design, dtype=float), np.array(change), rcond=None)[0]
    assert np.allclose([found[y]["price_index"] for y in years], 100 * np.exp([0, *fit]))
    assert found[2019]["price_index"] is None and found[2019]["pairs"] == 0
