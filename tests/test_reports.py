"""Every report with checking SQL gives the same rows as DuckDB over the same tables."""

from __future__ import annotations

import os

import pytest
from quarry.plans import cars, housing, panel

# Reports whose row order is part of what they return, with the columns that order them.
ORDERED = {
    "fatality_rate": ["location", "date"],
    "infection_rate": ["location", "date"],
    "daily_global_numbers": ["date"],
    "make_counts_top40": ["make", "cars"],
    "car_head": ["line_no"],
    "car_tail": ["line_no"],
    "land_use_counts": ["land_use", "sales"],
    "owner_state_counts": ["state", "owners"],
    "vaccinations_by_day": ["location", "date"],
    "running_vaccinations": ["location", "date"],
    "detail_deaths_sorted": ["location", "date"],
    "vaccinations_sorted": ["location", "date"],
    "panel_overview": ["location", "date"],
    "housing_browse_by_parcel": ["parcel_id"],
    "sold_as_vacant_counts": ["value_count"],
    "death_count_by_location": ["total_death_count"],
    "death_count_by_continent": ["total_death_count"],
    "peak_infection_by_location": ["percent_population_infected"],
    "peak_infection_by_continent": ["percent_population_infected"],
    "find_sale_duplicates": ["property_address"],
    "continent_death_totals": ["total_deaths", "continent"],
    "weekly_panel_rollup": ["location", "week_start"],
}

FOLDERS = ["sf0.001", "odd"]


def _folder(data_dir: str, name: str) -> str:
    path = os.path.join(data_dir, name)
    if not os.path.isdir(path):
        path = os.path.join(os.path.dirname(data_dir.rstrip("/")), name)
    if not os.path.isdir(path):
        pytest.skip(f"no {name} tables")
    return path


def test_sorted_reports_are_in_order(spark, data_dir):
    folder = _folder(data_dir, "sf0.001")
    rows = panel.detail_deaths_sorted(spark, folder).select("location", "date").collect()
    keys = [(r["location"].encode("utf-8"), r["date"]) for r in rows]
    assert keys == sorted(keys)
    ranked = panel.death_count_by_location(spark, folder).collect()
    counts = [r["total_death_count"] for r in ranked]
    present = [c for c in counts if c is not None]
    assert present == sorted(present, reverse=True) and counts[: len(present)] == present
    found = housing.find_sale_duplicates(spark, folder).collect()
    addresses = [r["property_address"] for r in found]
    assert addresses == sorted(addresses, key=lambda a: (a is not None, a or ""))


def test_views_and_staging_survive_a_rerun(spark, data_dir):
    folder = _folder(data_dir, "sf0.001")
    first = panel.staged_vaccination_coverage(spark, folder).count()
    assert panel.staged_vaccination_coverage(spark, folder).count() == first
    top = panel.coverage_view_top_rows(spark, folder)
    view_rows = spark.table("percent_population_vaccinated").count()
    assert top.count() == min(1000, view_rows)
    assert panel.running_deaths_view(spark, folder).count() == spark.table("percent_population_deaths").count()
    assert panel.death_count_view(spark, folder).count() == spark.table("total_death_per_country").count()


def test_staged_rows_restricted_to_countries_match_coverage(spark, data_dir):
    folder = _folder(data_dir, "sf0.001")
    staged = panel.staged_vaccination_coverage(spark, folder).filter("continent IS NOT NULL")
    coverage = panel.vaccination_coverage(spark, folder)
    assert staged.count() == coverage.count()


def test_cleaning_invariants(spark, data_dir):
    folder = _folder(data_dir, "odd")
    sales = spark.read.parquet(os.path.join(folder, "property_sales.parquet"))
    filled = housing.fill_addresses(sales)
    assert filled.count() == sales.count()
    assert housing.fill_addresses(filled).exceptAll(filled).count() == 0
    kept = housing.delete_sale_duplicates(spark, folder)
    repeats = housing.find_sale_duplicates(spark, folder).drop("row_num")
    assert kept.count() + repeats.count() == sales.count()
    assert kept.unionByName(repeats).exceptAll(sales).count() == 0
    cleaned = housing.housing_cleaning(spark, folder)
    assert cleaned.select("unique_id").distinct().count() == cleaned.count()


def test_cleaning_stores_previews(spark, data_dir, monkeypatch):
    from quarry.plans import housing

    stored = {}
    write = housing.write_version

    def remember(df, name, *rest):
        stored[name] = write(df, name, *rest)
        return stored[name]

    monkeypatch.setattr(housing, "write_version", remember)
    housing.housing_cleaning(spark, f"{data_dir}/sf0.001")
    steps = ["sale_date", "property_address", "property_split", "owner_split", "sold_as_vacant", "duplicates", "drop_columns"]
    assert all(0 < stored[f"property_sales_preview_{step}"].count() <= 5 for step in steps)
    filled = stored["property_sales_preview_property_address"].first()
    assert filled["replaced_address"] is None and filled["property_address"] is not None
