"""Every generic operator accepts column names with spaces, hyphens, trailing spaces and dots."""

from __future__ import annotations

from pyspark.sql import functions as F

from quarry.functions.text import column
from quarry.operators.columns import drop_columns, rename_columns
from quarry.operators.correlation import correlation_matrix, trend_line
from quarry.operators.duplicates import first_of_equal_rows, keep_first, key_repeat_profile, ranked_repeats, repeats_after_first
from quarry.operators.fill import fill_from_peers, peer_pairs
from quarry.operators.frequency import head, scatter_points, tail, value_counts
from quarry.operators.profile import missing_counts, text_number_profile
from quarry.operators.quantiles import box_summary, drop_outliers, exact_quantiles
from quarry.operators.running import joined_running_total, running_total

ID, KEY, X, Y = "UniqueID ", "Drive Mode", "MPG-H", "a.b"


def _frame(spark):
    rows = [(1, "p", 1.0, None), (2, "p", 2.0, "B"), (3, "q", 3.0, "A"), (4, "q", 4.0, None), (5, "q", 100.0, "A"), (6, "p", 2.0, "B")]
    return spark.createDataFrame(rows, [ID, KEY, X, Y])


def test_profiles_and_statistics(spark):
    df = _frame(spark)
    assert {r["column_name"] for r in missing_counts(df).collect()} == {ID, KEY, X, Y}
    assert {r["column_name"] for r in text_number_profile(df, "t").collect()} == {KEY, Y}
    assert len(exact_quantiles(df, [X], [0.5]).collect()) == 1
    assert box_summary(df, [X]).first()["outliers"] == 1
    assert drop_outliers(df, [X]).count() == 5
    assert len(correlation_matrix(df, [ID, X]).collect()) == 4
    assert trend_line(df, ID, X).first()["n"] == 6


def test_duplicates_and_gaps(spark):
    df = _frame(spark)
    assert keep_first(df, [KEY, Y], ID).count() == 4
    assert repeats_after_first(df, [KEY, Y], ID).count() == 2
    assert ranked_repeats(df, [KEY, Y], ID, "rank").count() == 2
    assert first_of_equal_rows(df.drop(X), ID).count() == 4
    assert key_repeat_profile(df, [KEY]).count() == 2
    filled = fill_from_peers(df, KEY, Y)
    assert filled.filter(column(Y).isNull()).count() == 0
    assert peer_pairs(df, KEY, ID, Y).count() == 4


def test_running_totals_and_frequencies(spark):
    df = _frame(spark)
    assert running_total(df, KEY, ID, column(X), "run").count() == 6
    assert joined_running_total(df.select(KEY, ID), df.select(KEY, ID, X), KEY, ID, column(X), "right", "run").count() == 6
    assert [r[Y] for r in value_counts(df, Y, "n").collect()] == ["A", "B"]
    assert scatter_points(df, KEY, Y).count() == 4
    assert [r[ID] for r in head(df, 2, ID).collect()] == [1, 2]
    assert [r[ID] for r in tail(df, 2, ID).collect()] == [5, 6]
    assert drop_columns(df, [Y]).columns == [ID, KEY, X]
    assert rename_columns(df, {Y: "ab"}).columns[-1] == "ab"
    assert df.select(F.sum(column(X))).first()[0] == 112.0
