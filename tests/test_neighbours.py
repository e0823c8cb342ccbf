"""Comparable sales against comparing all pairs."""

from __future__ import annotations

import datetime as dt
import math
import os
import random
import statistics

import pytest

from quarry.operators import neighbours
from quarry.plans.housing_studies import comparable_sale_rows

COLUMNS = ["unique_id", "parcel_id", "land_use", "sale_price", "acreage", "total_value", "sale_date"]
SCHEMA = "unique_id long, parcel_id string, land_use string, sale_price long, acreage double, total_value long, sale_date timestamp_ntz"


def expected(rows):
    counted = [r for r in rows if r[3] > 100 and r[4] and r[4] > 0 and r[5] and r[5] > 0]
    place = {r[0]: (math.log(r[4]), math.log(r[5]), (r[6].date() - dt.date(1970, 1, 1)).days / 365) for r in counted}
    found = {}
    for r in counted:
        others = [(sum((a - b) ** 2 for a, b in zip(place[r[0]], place[o[0]])), o[0], o[3]) for o in counted if o[2] == r[2] and o[1] != r[1]]
        prices = [price for _, _, price in sorted(others)[:5]]
        found[r[0]] = (len(prices), statistics.median(prices) if prices else None)
    return found


def made_up_sales():
    rng = random.Random(12)
    rows = []
    for i in range(500):
        size = math.exp(rng.gauss(0, 1)) if i % 50 else 1e6
        day = dt.datetime(2013, 1, 1) + dt.timedelta(days=rng.randrange(2500), hours=rng.randrange(24))
        rows.append((i, f"p{rng.randrange(300)}", rng.choice(["HOME"] * 9 + ["LAND"]), rng.choice([100, 50_000, rng.randrange(10**6)]), rng.choice([size, size, None, 0.0, float("nan")]), rng.randrange(10**5), day))
    same_place = [(1000 + i, "big owner" if i < 20 else f"q{i}", "HOME", 1000 + i, 1.0, 5000, dt.datetime(2015, 5, 5)) for i in range(60)]
    return rows + same_place + [(2000, "only", "RARE", 500, 1.0, 10, dt.datetime(2015, 5, 5))]


@pytest.mark.parametrize("source", ["made up", "sf0.001"])
def test_comparable_sales_against_all_pairs(spark, data_dir, source):
    if source == "made up":
        rows = made_up_sales()
        sales = spark.createDataFrame(rows, SCHEMA)
    else:
        sales = spark.read.parquet(os.path.join(data_dir, source, "property_sales.parquet"))
        rows = [tuple(r) for r in sales.select(*COLUMNS).collect()]
    found = comparable_sale_rows(sales).collect()
    assert len(found) == len({r.unique_id for r in found})
    assert {r.unique_id: (r.comparables, r.estimated_price) for r in found} == expected(rows)
    assert comparable_sale_rows(sales.where("false")).collect() == []


def test_no_rows_are_broadcast(spark, monkeypatch):
    plans = []

    def stored(df, name, write=neighbours.write_version):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return write(df, name)

    monkeypatch.setattr(neighbours, "write_version", stored)
    comparable_sale_rows(spark.createDataFrame(made_up_sales(), SCHEMA))
    assert any("Join" in plan for plan in plans)
    assert not [plan for plan in plans if "Broadcast" in plan]
