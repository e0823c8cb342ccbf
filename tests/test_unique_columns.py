"""Smallest unique column sets, against trying every set."""

from __future__ import annotations

import os
import random
from itertools import combinations

import pytest

from quarry.operators import unique_columns
from quarry.operators.unique_columns import unique_column_sets
from quarry.plans import housing_studies


def smallest_keys(rows, columns):
    rows, keys = set(rows), []
    for size in range(len(columns) + 1):
        for places in combinations(range(len(columns)), size):
            names = {columns[i] for i in places}
            if not any(k <= names for k in keys) and len({tuple(r[i] for i in places) for r in rows}) == len(rows):
                keys.append(names)
    return {frozenset(k) for k in keys}


@pytest.mark.parametrize("sets_at_once", [128, 3])
def test_keys_against_every_set(spark, monkeypatch, sets_at_once):
    monkeypatch.setattr(unique_columns, "SETS_AT_ONCE", sets_at_once)
    rng = random.Random(11)
    columns = ["a", "b.c", "d", "e", "f"]
    rows = [tuple(rng.choice([None, "", "x", "y", "z"][: 2 + i]) for i in range(5)) for _ in range(40)]
    rows += rows[:10]
    found = unique_column_sets(spark.createDataFrame(rows, ", ".join(f"`{c}` string" for c in columns)))
    assert len(found) == len({frozenset(k) for k in found}) and {frozenset(k) for k in found} == smallest_keys(rows, columns)


def test_missing_numbers_are_equal(spark):
    nan = float("nan")
    df = spark.createDataFrame([(nan, 1), (nan, 2), (None, 1), (None, 2), (None, 2)], "x double, y int")
    assert [sorted(k) for k in unique_column_sets(df)] == [["x", "y"]]
    assert unique_column_sets(df.where("x IS NULL AND y = 2")) == [[]] == unique_column_sets(df.where("false"))


def test_sale_keys(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    found = {r.key_columns: r.column_count for r in housing_studies.find_sale_keys(spark, folder).collect()}
    sales = spark.read.parquet(f"{folder}/property_sales.parquet").drop("unique_id").distinct()
    rows = [tuple("NaN" if v != v else v for v in r) for r in sales.collect()]
    place = {c: i for i, c in enumerate(sales.columns)}
    sets = [frozenset(k.split(", ")) for k in found]
    distinct = lambda names: len({tuple(r[place[c]] for c in names) for r in rows}) == len(rows)
    for names, (text, n) in zip(sets, found.items()):
        assert text == ", ".join(sorted(names)) and n == len(names)
        assert distinct(names) and not any(distinct(names - {c}) for c in names)
    small = [set(names) for size in range(1, 4) for names in combinations(place, size) if distinct(names)]
    assert small and all(any(k <= names for k in sets) for names in small)
