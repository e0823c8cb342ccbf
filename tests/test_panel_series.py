"""Repairs and readings of location series, against brute force on small rows and DuckDB on the tables."""

from __future__ import annotations

import datetime as dt
import os
import random
from itertools import combinations

import numpy as np
import pytest

from oracle import compare
from quarry.operators.as_of import latest_known
from quarry.operators.day_series import never_falling, steady_periods
from quarry.plans import panel_series, studies_sql

DAY = dt.datetime(2021, 1, 1)


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def matches(own: dict, other: dict) -> set:
    """Closest counterparts of the names that only ``own`` has; both map names to sets of days."""
    found = set()
    for name in own.keys() - other.keys():
        near = {o: edits(name, o) for o in other}
        fewest = min(near.values(), default=9)
        found |= {(name, o, n, len(own[name] & other[o])) for o, n in near.items() if n == fewest <= 2}
    return found


def test_misspelt_locations_against_all_pairs(spark):
    rng = random.Random(4)
    names = ["Peru", "peru", "Perú", "Per", "Pe", "", " ", "Peru ", "Cuba", "Cubba", "Abuc", "漢字", "漢子", "Åland", "Aland", "United Kingdom", "Untied Kingdom", "🙂a", "🙂"]
    names += ["".join(rng.choice("ab") for _ in range(rng.randrange(1, 9))) for _ in range(40)]
    panels = [{n: {rng.randrange(9) for _ in range(5)} for n in rng.sample(names, 35)} for _ in range(2)]
    frames = [
        spark.createDataFrame([(n, DAY + dt.timedelta(d)) for n, days in p.items() for d in days for _ in range(2)], "location string, date timestamp_ntz")
        for p in panels
    ]
    expected = {("covid_vaccinations", *m) for m in matches(*panels)} | {("covid_deaths", *m) for m in matches(*panels[::-1])}
    found = [tuple(r) for r in panel_series.misspelt_location_rows(*frames).collect()]
    assert len(found) == len(set(found)) and set(found) == expected


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_people_vaccinated_matches_sql(spark, data_dir, scale):
    folder = os.path.join(data_dir, scale)
    assert compare(panel_series.people_vaccinated_as_of(spark, folder), folder, studies_sql.PEOPLE_VACCINATED_AS_OF_SQL) is None


def test_latest_known_against_a_loop(spark):
    rng = random.Random(8)
    moment = lambda: DAY + dt.timedelta(days=rng.randrange(200), hours=rng.randrange(3))
    left = [(rng.choice(["hot", "hot", "b", None]), rng.choice([moment(), None]) if i % 9 == 0 else moment(), i // 2) for i in range(400)]
    right = [(rng.choice(["hot", "b", "c", None]), moment(), rng.choice([None, *range(5)])) for _ in range(120)]
    frames = [spark.createDataFrame(rows, "who string, at timestamp_ntz, x int") for rows in (left, right)]
    found = latest_known(*frames, "who", "at", frames[1]["x"], "known_at", "known").collect()

    def known(who, at):
        return max(((t, x) for w, t, x in right if w == who and x is not None and who and at and t <= at), default=(None, None))

    assert sorted(map(tuple, found), key=repr) == sorted(((w, t, x, *known(w, t)) for w, t, x in left), key=repr)


def closest(values, weights):
    """The min-max formula of the best series that never falls."""
    mean = lambda a, b: np.average(values[a : b + 1], weights=weights[a : b + 1])
    n = range(len(values))
    return [max(min(mean(a, b) for b in n if b >= i) for a in n if a <= i) for i in n]


def test_never_falling_is_the_closest_series():
    rng = np.random.default_rng(6)
    for n in range(1, 25):
        values, weights = rng.integers(0, 12, n).astype(float), rng.integers(1, 4, n)
        repaired = never_falling(values, weights)
        assert np.allclose(repaired, closest(values, weights))
        assert (never_falling(repaired, weights) == repaired).all()
        assert (never_falling(np.sort(values), weights) == np.sort(values)).all()


def test_repaired_totals(spark):
    day = lambda i: DAY + dt.timedelta(i)
    nan = float("nan")
    rows = [("A", day(0), 5.0, 1.0), ("A", day(1), 9.0, None), ("A", day(2), 7.0, 0.0), ("A", day(2), 7.0, 0.0), ("A", day(3), None, nan)]
    rows += [("B", day(0), 10.0, None), ("B", day(1), 4.0, None), ("B", day(1), 1.0, None)]
    df = spark.createDataFrame(rows, "location string, date timestamp_ntz, total_cases double, total_deaths double")
    found = sorted(map(tuple, panel_series.repaired_total_rows(df).collect()))
    assert found == [
        ("A", day(0), 5.0, 0.5), ("A", day(1), 8.0, None), ("A", day(2), 8.0, 0.5), ("A", day(3), None, None), ("B", day(0), 5.0, None), ("B", day(1), 5.0, None),
    ]
    assert panel_series.repaired_total_rows(df.where("false")).collect() == []


def cheapest(values, penalty):
    """Cost and number of periods of the best division, out of all of them."""
    spread = lambda v: float(((v - v.mean()) ** 2).sum())
    divisions = []
    for n in range(len(values)):
        for cuts in combinations(range(1, len(values)), n):
            edges = [0, *cuts, len(values)]
            divisions.append((sum(spread(values[a:b]) for a, b in zip(edges, edges[1:])) + (n + 1) * penalty * spread(values), n + 1))
    best = min(divisions)[0]
    return best, min(n for cost, n in divisions if cost <= best + 1e-9)


def test_steady_periods_against_all_divisions():
    rng = np.random.default_rng(9)
    for n in [1, 2, 3, 5, 8, 11] * 4:
        values = rng.choice([0.0, 1.0, 5.0, 6.0, 40.0], n)
        starts = steady_periods(values, 0.02)
        assert starts[0] == 0 and steady_periods(values * 1e9, 0.02) == starts
        edges = [*starts, n]
        cost = sum(((values[a:b] - values[a:b].mean()) ** 2).sum() for a, b in zip(edges, edges[1:]))
        cost += len(starts) * 0.02 * ((values - values.mean()) ** 2).sum()
        best, fewest = cheapest(values, 0.02)
        assert np.isclose(cost, best) and len(starts) == fewest


def test_periods_cover_every_known_day(spark, data_dir):
    deaths = spark.read.parquet(os.path.join(data_dir, "sf0.01", "covid_deaths.parquet"))
    periods = panel_series.case_period_rows(deaths).groupBy("location").agg({"days": "sum", "*": "count"}).collect()
    known = deaths.where("continent <> '' AND new_cases_smoothed IS NOT NULL AND NOT isnan(new_cases_smoothed)").select("location", "date").distinct()
    assert {r["location"]: r["sum(days)"] for r in periods} == {r["location"]: r["count"] for r in known.groupBy("location").count().collect()}
    assert sum(r["count(1)"] for r in periods) > 2 * len(periods)
