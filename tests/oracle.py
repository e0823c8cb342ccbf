"""Compare a Spark DataFrame with the rows a DuckDB query returns over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

PROJECT_TABLES = ("covid_deaths", "covid_vaccinations", "property_sales", "car_models", "covid_deaths_updates", "covid_vaccinations_updates")


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in PROJECT_TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cursor = con.execute(sql)
    names = [d[0] for d in cursor.description]
    return names, cursor.fetchall()


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return value
    if isinstance(value, decimal.Decimal):
        return float(value)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def _key(row):
    return tuple((v is None, "" if v is None else (str(v) if not isinstance(v, (int, float)) else v)) for v in row)


def _close(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is b
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, str) or isinstance(b, str):
            return a == b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=rel)
    return a == b


def _round_key(row):
    return tuple(
        (v is None, "" if v is None else (round(v, 6) if isinstance(v, float) else str(v) if not isinstance(v, int) else v))
        for v in row
    )


def compare(spark_df, folder: str, sql: str, rel: float = 1e-9, order_columns: list[str] | None = None) -> str | None:
    """Return None when the rows match as multisets, else a message.

    With ``order_columns``, the sequence of those columns' values must also be
    the same in both results (rows that tie on them may come in any order).
    """
    names, expected = duckdb_rows(folder, sql)
    actual_rows = spark_df.collect()
    columns = spark_df.columns
    if [c.lower() for c in columns] != [n.lower() for n in names]:
        return f"columns differ: spark {columns} vs oracle {names}"
    actual = [tuple(_norm(v) for v in r) for r in actual_rows]
    expected = [tuple(_norm(v) for v in r) for r in expected]
    if len(actual) != len(expected):
        return f"row count differs: spark {len(actual)} vs oracle {len(expected)}"
    if order_columns:
        lowered = [c.lower() for c in columns]
        positions = [lowered.index(c.lower()) for c in order_columns]
        for i, (a, e) in enumerate(zip(actual, expected)):
            if not all(_close(a[p], e[p], rel) for p in positions):
                return f"order differs at row {i}: spark {[a[p] for p in positions]} vs oracle {[e[p] for p in positions]}"
    actual = sorted(actual, key=_round_key)
    expected = sorted(expected, key=_round_key)
    for i, (a, e) in enumerate(zip(actual, expected)):
        if len(a) != len(e) or not all(_close(x, y, rel) for x, y in zip(a, e)):
            return f"row {i} differs: spark {a} vs oracle {e}"
    return None
