"""Car exploration jobs without checking SQL, checked by brute force and by held-out accuracy."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from quarry.plans import cars, price_model
from quarry.plans.cars import MEASURES


def _complete_pandas(spark, folder):
    complete = cars.complete_rows(cars.deduplicated(cars.renamed(spark.read.parquet(os.path.join(folder, "car_models.parquet")))))
    return complete.toPandas()


def _fences(pdf, columns):
    q1 = pdf[columns].astype(float).quantile(0.25)
    q3 = pdf[columns].astype(float).quantile(0.75)
    iqr = q3 - q1
    return q1 - 1.5 * iqr, q3 + 1.5 * iqr


def _one_pass(pdf, columns):
    low, high = _fences(pdf, columns)
    values = pdf[columns].astype(float)
    return pdf[~((values < low) | (values > high)).any(axis=1)]


def test_outlier_fixpoint_matches_brute_force(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    pdf = _complete_pandas(spark, folder)
    current = pdf
    while True:
        nxt = _one_pass(current, MEASURES)
        if len(nxt) == len(current):
            break
        current = nxt
    got = cars.outlier_removal_to_fixpoint(spark, folder)
    assert sorted(r["line_no"] for r in got.collect()) == sorted(current["line_no"])
    again = _one_pass(current, MEASURES)
    assert len(again) == len(current)


def test_fixpoint_reports_passes(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    complete = cars.complete_rows(cars.deduplicated(cars.renamed(spark.read.parquet(os.path.join(folder, "car_models.parquet")))))
    rows, passes = cars.remove_outliers_to_fixpoint(complete, MEASURES)
    assert passes[-1][1] == rows.count()
    assert [left for _, left in passes] == sorted((left for _, left in passes), reverse=True)
    cleaned = cars.explore_cars(spark.read.parquet(os.path.join(folder, "car_models.parquet"))).cleaned
    assert passes[0][1] == cleaned.count()


def test_fixpoint_counts_the_values_of_each_row_once(spark, monkeypatch):
    """Later passes count only the values of the rows that they remove."""
    rows = [(i, float(i % 100), float(i % 7)) for i in range(700)] + [(700 + i, 200.0 * 2**i, 3.0) for i in range(12)] + [(800, 50.0, 1e6)]
    counted = []

    def count(df, columns, once=cars.value_counts_by_column):
        counted.append(df.count())
        return once(df, columns)

    monkeypatch.setattr(cars, "value_counts_by_column", count)
    kept, passes = cars.remove_outliers_to_fixpoint(spark.createDataFrame(rows, "line_no long, a double, b double"), ["a", "b"])
    assert sorted(r.line_no for r in kept.collect()) == list(range(700))
    assert counted[0] == 713 and sum(counted[1:]) == 13
    assert passes[-1][1] == 700


def _lowest_allowed(values, q, n):
    """A value no larger than any quantile that is within 1% of n in rank."""
    return values[max(0, int(np.floor((q - 0.01) * n)) - 1)]


def _highest_allowed(values, q, n):
    """A value no smaller than any quantile that is within 1% of n in rank."""
    return values[min(n - 1, int(np.ceil((q + 0.01) * n)))]


def test_approximate_outlier_removal_within_bounds(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    pdf = _complete_pandas(spark, folder)
    n = len(pdf)
    kept = {r["line_no"] for r in cars.approx_car_drop_outliers(spark, folder).select("line_no").collect()}
    must_keep = np.ones(n, dtype=bool)
    must_drop = np.zeros(n, dtype=bool)
    for c in MEASURES:
        values = np.sort(pdf[c].astype(float).to_numpy())
        q1_range = (_lowest_allowed(values, 0.25, n), _highest_allowed(values, 0.25, n))
        q3_range = (_lowest_allowed(values, 0.75, n), _highest_allowed(values, 0.75, n))
        lower = [q1 - 1.5 * (q3 - q1) for q1 in q1_range for q3 in q3_range]
        upper = [q3 + 1.5 * (q3 - q1) for q1 in q1_range for q3 in q3_range]
        column = pdf[c].astype(float).to_numpy()
        must_keep &= (column >= max(lower)) & (column <= min(upper))
        must_drop |= (column < min(lower)) | (column > max(upper))
    ids = pdf["line_no"].to_numpy()
    assert set(ids[must_keep]) <= kept
    assert not (set(ids[must_drop]) & kept)


def test_approximate_quartiles_are_values_within_rank_error(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    pdf = _complete_pandas(spark, folder)
    n = len(pdf)
    for r in cars.approx_car_quantiles(spark, folder).collect():
        values = pdf[r["column_name"]].astype(float).to_numpy()
        for q, v in ((0.25, r["q1"]), (0.75, r["q3"])):
            assert v in set(values)
            assert (values < v).sum() <= (q + 0.01) * n and (values <= v).sum() >= (q - 0.01) * n
        assert r["q1"] <= r["q3"]


def test_price_model_quality_on_held_out_rows(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    cleaned = cars.explore_cars(spark.read.parquet(os.path.join(folder, "car_models.parquet"))).cleaned
    run = price_model.run_price_model(cleaned)
    quality = run.quality.first()
    assert quality["r_squared"] >= 0.6 and quality["median_relative_error"] <= 0.25
    predictions = run.predictions
    assert predictions.filter(F.col("predicted_price") <= 0).count() == 0
    assert predictions.filter(F.col("line_no") % 5 != 0).count() == 0
    held = cleaned.filter(F.col("line_no") % 5 == 0).count()
    assert predictions.count() == held


def test_price_model_never_reads_held_out_prices(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    cleaned = cars.explore_cars(spark.read.parquet(os.path.join(folder, "car_models.parquet"))).cleaned
    # multiply held-out prices by 10: predictions must not move
    altered = cleaned.withColumn("price", F.when(F.col("line_no") % 5 == 0, F.col("price") * 10).otherwise(F.col("price")))
    a = {r["line_no"]: r["predicted_price"] for r in price_model.run_price_model(cleaned).predictions.collect()}
    b = {r["line_no"]: r["predicted_price"] for r in price_model.run_price_model(altered).predictions.collect()}
    assert a.keys() == b.keys()
    for key in a:
        assert a[key] == pytest.approx(b[key], rel=1e-9)


def test_impute_keeps_means(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    if not os.path.isdir(folder):
        folder = os.path.join(os.path.dirname(data_dir.rstrip("/")), "odd")
    filled = cars.impute_missing_with_mean(spark, folder).toPandas()
    unique = cars.deduplicated(cars.renamed(spark.read.parquet(os.path.join(folder, "car_models.parquet")))).toPandas()
    assert len(filled) == len(unique)
    for c in ("hp", "cylinders"):
        assert filled[c].isna().sum() == 0
        assert filled[c].mean() == pytest.approx(pd.to_numeric(unique[c]).mean(), rel=1e-9)


def _assert_group_quantiles(rows, pdf, group_columns, value_column, count_name):
    for r in rows:
        mask = np.ones(len(pdf), dtype=bool)
        for g, name in group_columns:
            mask &= (pdf[g] == r[name]).to_numpy() if r[name] is not None else pdf[g].isna().to_numpy()
        values = pdf.loc[mask, value_column].dropna().astype(float).to_numpy()
        n = len(values)
        assert r[count_name] == n
        for q, name in ((0.25, "q1_price"), (0.5, "median_price"), (0.75, "q3_price")):
            v = float(r[name])
            assert v in set(values)
            assert (values < v).sum() <= (q + 0.01) * n and (values <= v).sum() >= (q - 0.01) * n


def test_sale_price_quartiles_per_year_and_land_use(spark, data_dir):
    from quarry.plans import housing

    folder = os.path.join(data_dir, "sf0.01")
    sales = spark.read.parquet(os.path.join(folder, "property_sales.parquet")).toPandas()
    sales["sale_year"] = pd.to_datetime(sales["sale_date"]).dt.year
    rows = housing.sale_price_by_year_and_land_use(spark, folder).collect()
    assert sum(r["sales"] for r in rows) == sales["sale_price"].notna().sum()
    _assert_group_quantiles(rows, sales, [("sale_year", "sale_year"), ("land_use", "land_use")], "sale_price", "sales")


def test_car_price_quartiles_per_make_and_year(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    cleaned = cars.cleaned_cars(spark, folder).toPandas()
    rows = cars.car_price_by_make_year(spark, folder).collect()
    assert sum(r["cars"] for r in rows) == len(cleaned)
    _assert_group_quantiles(rows, cleaned, [("make", "make"), ("year", "year")], "price", "cars")
