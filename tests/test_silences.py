"""Countries that stop reporting: the stream's alerts, with reports arriving in several deliveries."""

from __future__ import annotations

from datetime import datetime, timedelta

from quarry.streaming.silences import silent_reporters_stream

SCHEMA = "iso_code string, date timestamp_ntz, new_vaccinations string"


def day(n):
    return datetime(2021, 1, 1) + timedelta(days=n)


def test_silences_over_deliveries(spark, scratch):
    reports = {
        "AAA": [0, 1, 4, 8, 15, 23, 24],  # gaps of 3, 4, 7 and 8 days
        "BBB": [2, 3],  # forgotten
        "CCC": [21],  # three days before the end: not silent yet
        "DDD": [20],  # silent at the end
        "aaa": [10, 14],
    }
    rows = [(code, day(n), "0") for code, days in reports.items() for n in days]
    rows += [("AAA", day(2), " "), ("BBB", day(9), None), ("EEE", day(5), None), ("AAA", day(8), "0")]
    landing, state = f"{scratch}/landing", f"{scratch}/state"
    silences = {}
    for name, wanted in {
        "early": lambda code, n: n < 8 or (n == 8 and code > "AAA"),
        "same day": lambda code, n: n == 8 and code == "AAA" or n == 9,
        "late": lambda code, n: n > 9,
    }.items():
        part = [row for row in rows if wanted(row[0], (row[1] - day(0)).days)]
        spark.createDataFrame(part, SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        found = silent_reporters_stream(spark, landing, state, spark.read.parquet(landing).schema)
        silences[name] = sorted(map(tuple, found.collect()), key=repr)
    assert silences["early"] == []
    assert silences["same day"] == [("AAA", day(4), day(8)), ("BBB", day(3), None)]
    expected = [("AAA", 4, 8), ("AAA", 8, 15), ("AAA", 15, None), ("BBB", 3, None), ("DDD", 20, None), ("aaa", 10, 14), ("aaa", 14, None)]
    assert set(silences["late"]) == {(code, day(a), None if b is None else day(b)) for code, a, b in expected}
    assert len(silences["late"]) == len(expected)

    again = silent_reporters_stream(spark, landing, state, spark.read.parquet(landing).schema)
    assert sorted(map(tuple, again.collect()), key=repr) == silences["late"]
