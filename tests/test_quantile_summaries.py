"""Quantiles from stored summaries, within their stated rank error."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest

from quarry.plans import housing_studies
from quarry.plans.housing_studies import monthly_price_summaries, rolling_quartile_rows


def check(rows, prices):
    """``prices`` maps (year, month) to the counted prices of that month."""
    first, last = min(prices), max(prices)
    months = [(y, m) for y in range(first[0], last[0] + 1) for m in range(1, 13) if first <= (y, m) <= last]
    assert [(r.month.year, r.month.month, r.month.day) for r in sorted(rows)] == [(*m, 1) for m in months]
    for row in rows:
        end = 12 * row.month.year + row.month.month
        counted = sorted(p for (y, m), some in prices.items() if end - 12 < 12 * y + m <= end for p in some)
        assert row.sales == len(counted)
        found = [row.lower_quartile, row.median_price, row.upper_quartile]
        if not counted:
            assert found == [None] * 3
            continue
        assert found == sorted(found)
        for q, value in zip((0.25, 0.5, 0.75), found):
            assert value in counted
            assert sum(p < value for p in counted) <= (q + 0.01) * len(counted)
            assert sum(p <= value for p in counted) >= (q - 0.01) * len(counted)


def by_month(rows):
    prices = {}
    for day, price in rows:
        if price > 100:
            prices.setdefault((day.year, day.month), []).append(price)
    return prices


def test_deliveries_add_their_summaries(spark):
    rng = random.Random(1)
    day = lambda years: dt.datetime(2015 + rng.choice(years), rng.randrange(1, 13), 28, 23)
    deliveries = [[(day([0, 3]), rng.choice([100, 101, 5000, rng.randrange(10**6)])) for _ in range(n)] for n in (900, 40, 3)]
    deliveries[1] += [(dt.datetime(2015, 6, 1), 250_000)] * 2000
    stored = None
    for rows in deliveries:
        new = monthly_price_summaries(spark.createDataFrame(rows, "sale_date timestamp_ntz, sale_price long"))
        stored = new if stored is None else stored.unionByName(new)
    check(rolling_quartile_rows(stored).collect(), by_month(sum(deliveries, [])))
    assert rolling_quartile_rows(stored.where("false")).collect() == []


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_rolling_price_quartiles(spark, data_dir, scale):
    folder = os.path.join(data_dir, scale)
    sales = spark.read.parquet(f"{folder}/property_sales.parquet").select("sale_date", "sale_price").collect()
    check(housing_studies.rolling_price_quartiles(spark, folder).collect(), by_month(sales))
