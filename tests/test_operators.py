"""Operators on small hand-built frames, checked against plain Python or pandas."""

from __future__ import annotations

import math
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from quarry.operators.columns import MissingColumnError, drop_columns, rename_columns
from quarry.operators.correlation import correlation_matrix, trend_line
from quarry.operators.duplicates import (
    first_of_equal_rows,
    keep_first,
    key_repeat_profile,
    ranked_repeats,
    repeats_after_first,
)
from quarry.operators.fill import fill_from_peers, peer_pairs
from quarry.operators.frequency import head, scatter_points, tail, top_k, value_counts
from quarry.operators.profile import missing_counts, present_counts, text_number_profile
from quarry.operators.quantiles import (
    approx_quantiles,
    box_summary,
    drop_outliers,
    exact_quantiles,
    fences,
    quartiles,
)
from quarry.operators.running import joined_running_total, running_total


def _order(value):
    return (value is None, "" if value is None else value)


def rows(df, *columns):
    return sorted((tuple(r[c] for c in columns) for r in df.collect()), key=lambda row: tuple(_order(v) for v in row))


# ---------------------------------------------------------------- running totals


def test_running_total_shares_equal_dates_and_skips_nulls(spark):
    df = spark.createDataFrame([("a", 1, None), ("a", 2, 5), ("a", 2, 7), ("a", 3, None), ("b", 1, 1)], "k string, d int, x int")
    got = rows(running_total(df, "k", "d", F.col("x"), "run"), "k", "d", "run")
    assert got == [("a", 1, None), ("a", 2, 12), ("a", 2, 12), ("a", 3, 12), ("b", 1, 1)]


def test_joined_running_total_matches_window_over_join(spark):
    random.seed(3)
    left_rows = [(random.choice("abc"), random.randint(1, 6), random.randint(0, 9)) for _ in range(60)]
    right_rows = [(random.choice("abc"), random.randint(1, 6), random.choice([None, "1", " 2", "", "30"])) for _ in range(60)]
    left = spark.createDataFrame(left_rows, "k string, d int, p int")
    right = spark.createDataFrame(right_rows, "k string, d int, v string")
    value = F.when(F.trim("v") == "", F.lit(0)).otherwise(F.trim("v").cast("long"))
    got = joined_running_total(left, right, "k", "d", value, "right", "run")
    joined = left.join(right, ["k", "d"])
    from pyspark.sql import Window

    expected = joined.withColumn("run", F.sum(value).over(Window.partitionBy("k").orderBy("d")))
    assert rows(got, "k", "d", "p", "v", "run") == rows(expected, "k", "d", "p", "v", "run")


def test_joined_running_total_is_64_bit(spark):
    left = spark.createDataFrame([("a", 1), ("a", 2)], "k string, d int")
    right = spark.createDataFrame([("a", 1, 2147483647), ("a", 2, 1)], "k string, d int, v int")
    got = rows(joined_running_total(left, right, "k", "d", F.col("v").cast("long"), "right", "run"), "d", "run")
    assert got == [(1, 2147483647), (2, 2147483648)]


# ---------------------------------------------------------------- filling gaps


def test_fill_from_peers_takes_smallest_and_keeps_rows(spark):
    df = spark.createDataFrame([(1, "p", None), (2, "p", "B"), (3, "p", "A"), (4, "q", None), (5, None, None), (6, None, "A")], "id int, k string, a string")
    got = rows(fill_from_peers(df, "k", "a"), "id", "a")
    assert got == [(1, "A"), (2, "B"), (3, "A"), (4, None), (5, None), (6, "A")]


def test_fill_from_peers_is_idempotent(spark):
    df = spark.createDataFrame([(1, "p", None), (2, "p", "B")], "id int, k string, a string")
    once = fill_from_peers(df, "k", "a")
    assert rows(fill_from_peers(once, "k", "a"), "id", "a") == rows(once, "id", "a")


def test_peer_pairs_counts_gaps_times_peers(spark):
    df = spark.createDataFrame([(1, "p", None), (2, "p", None), (3, "p", "A"), (4, "q", None), (5, None, None), (6, None, "B")], "id int, k string, a string")
    pairs = peer_pairs(df, "k", "id", "a", "peer_id", "peer_value", "fill")
    assert rows(pairs, "id", "peer_id", "fill") == [(1, 2, None), (1, 3, "A"), (2, 1, None), (2, 3, "A")]


# ---------------------------------------------------------------- duplicates


def test_keep_first_and_repeats_partition_the_rows(spark):
    df = spark.createDataFrame([(1, "a", None), (2, "a", None), (3, "a", None), (4, "b", 1.0), (5, "b", 2.0)], "id int, k string, x double")
    first = keep_first(df, ["k", "x"], "id")
    repeats = repeats_after_first(df, ["k", "x"], "id")
    assert rows(first, "id") == [(1,), (4,), (5,)]
    assert rows(repeats, "id") == [(2,), (3,)]
    ranked = ranked_repeats(df, ["k", "x"], "id", "rank")
    assert rows(ranked, "id", "rank") == [(2, 2), (3, 3)]


def test_first_of_equal_rows_treats_nan_as_null(spark):
    nan = float("nan")
    df = spark.createDataFrame([(3, "a", nan), (1, "a", None), (2, "a", nan), (4, "b", 1.0), (5, "b", 1.0)], "n int, k string, x double")
    got = first_of_equal_rows(df, "n").collect()
    by_n = {r["n"]: r["x"] for r in got}
    assert sorted(by_n) == [1, 4]
    assert by_n[1] is None and by_n[4] == 1.0
    again = first_of_equal_rows(first_of_equal_rows(df, "n"), "n")
    assert sorted(r["n"] for r in again.collect()) == [1, 4]


def test_first_of_equal_rows_keeps_original_nan(spark):
    df = spark.createDataFrame([(2, float("nan")), (5, None)], "n int, x double")
    got = first_of_equal_rows(df, "n").first()
    assert got["n"] == 2 and math.isnan(got["x"])


def test_key_repeat_profile_tells_repeats_from_restatements(spark):
    df = spark.createDataFrame([("a", 1, 1.0), ("a", 1, 1.0), ("b", 1, 1.0), ("b", 1, 2.0), ("c", 1, None)], "l string, d int, v double")
    assert rows(key_repeat_profile(df, ["l", "d"]), "l", "row_count", "distinct_rows") == [("a", 2, 1), ("b", 2, 2)]


def test_duplicates_match_pandas(spark):
    random.seed(11)
    data = [(i, random.choice(["x", "y", None]), random.choice([1.0, 2.0, None])) for i in range(200)]
    df = spark.createDataFrame(data, "n int, a string, b double")
    pdf = pd.DataFrame(data, columns=["n", "a", "b"])
    expected_first = sorted(pdf[~pdf[["a", "b"]].duplicated()]["n"])
    assert sorted(r["n"] for r in first_of_equal_rows(df, "n").collect()) == expected_first
    expected_repeats = sorted(pdf[pdf[["a", "b"]].duplicated()]["n"])
    assert sorted(r["n"] for r in repeats_after_first(df, ["a", "b"], "n").collect()) == expected_repeats


# ---------------------------------------------------------------- quantiles and outliers


@pytest.mark.parametrize("buckets", [None, 3])
def test_exact_quartiles_interpolate(spark, buckets):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,), (None,), (float("nan"),)], "x double")
    got = {r["q"]: r["value"] for r in exact_quantiles(df, ["x"], [0.25, 0.75], buckets=buckets).collect()}
    assert got == {0.25: 1.75, 0.75: 3.25}


@pytest.mark.parametrize("buckets", [1, 8, 100])
def test_exact_quantiles_match_pandas(spark, buckets):
    rng = np.random.default_rng(5)
    values = np.concatenate([rng.integers(0, 50, 700), rng.normal(100, 30, 300).round(1), np.full(400, 7)])
    df = spark.createDataFrame([(float(v),) for v in values], "x double")
    probs = [0.0, 0.1, 0.25, 0.5, 0.75, 0.9, 1.0]
    got = {r["q"]: r["value"] for r in exact_quantiles(df, ["x"], probs, buckets=buckets).collect()}
    expected = pd.Series(values).quantile(probs)
    for p in probs:
        assert got[p] == pytest.approx(expected[p], rel=1e-12, abs=1e-12)


def test_exact_quantiles_of_empty_column_are_null(spark):
    df = spark.createDataFrame([(None, 1.0)], "x double, y double")
    got = {(r["column_name"], r["q"]): r["value"] for r in exact_quantiles(df, ["x", "y"], [0.5]).collect()}
    assert got == {("x", 0.5): None, ("y", 0.5): 1.0}


def test_approx_quantiles_stay_within_rank_error(spark):
    rng = np.random.default_rng(9)
    values = rng.lognormal(10, 1, 5000).round()
    df = spark.createDataFrame([(float(v),) for v in values], "x double")
    n = len(values)
    for r in approx_quantiles(df, ["x"], [0.25, 0.5, 0.75]).collect():
        below = int((values < r["value"]).sum())
        at_or_below = int((values <= r["value"]).sum())
        assert r["value"] in set(values)
        assert below <= (r["q"] + 0.01) * n and at_or_below >= (r["q"] - 0.01) * n


def test_drop_outliers_keeps_missing_and_fence_values(spark):
    # fences from 1, 2, 3, 4, 100 are -1 and 7; values on a fence stay
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,), (100.0,), (None,), (-1.0,), (7.0,)], "x double")
    base = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,), (100.0,), (None,)], "x double")
    fence_frame = fences(quartiles(base, ["x"]))
    kept = drop_outliers(df, ["x"], fence_frame=fence_frame)
    values = [r["x"] for r in kept.collect()]
    assert 100.0 not in values and None in values and -1.0 in values and 7.0 in values


def test_drop_outliers_with_zero_iqr(spark):
    df = spark.createDataFrame([(5.0,)] * 10 + [(6.0,), (float("nan"),)], "x double")
    kept = [r["x"] for r in drop_outliers(df, ["x"]).collect()]
    assert kept.count(5.0) == 10 and 6.0 not in kept and len(kept) == 11


def test_box_summary(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,), (100.0,)], "x double")
    r = box_summary(df, ["x"]).first()
    assert (r["n"], r["q1"], r["median"], r["q3"]) == (5, 2.0, 3.0, 4.0)
    assert (r["lower_whisker"], r["upper_whisker"], r["outliers"]) == (1.0, 4.0, 1)


def test_box_summary_without_values(spark):
    df = spark.createDataFrame([(None,)], "x double")
    r = box_summary(df, ["x"]).first()
    assert r["n"] == 0 and r["outliers"] == 0 and r["q1"] is None and r["upper_whisker"] is None


# ---------------------------------------------------------------- correlation


def test_correlation_pairwise_complete_and_constant(spark):
    df = spark.createDataFrame([(1.0, 2.0, 3.0), (2.0, 4.0, 3.0), (3.0, None, 3.0), (4.0, 8.0, 3.0)], "a double, b double, c double")
    got = {(r["column_a"], r["column_b"]): r["r"] for r in correlation_matrix(df, ["a", "b", "c"]).collect()}
    assert len(got) == 9
    assert got[("a", "b")] == pytest.approx(1.0) and got[("b", "a")] == got[("a", "b")]
    assert got[("a", "c")] is None and got[("c", "c")] is None and got[("a", "a")] == 1.0


def test_correlation_matches_pandas(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=300)
    y = 0.5 * x + rng.normal(size=300)
    z = np.where(rng.random(300) < 0.2, np.nan, -x + rng.normal(size=300))
    pdf = pd.DataFrame({"x": x, "y": y, "z": z})
    df = spark.createDataFrame([tuple(float(v) for v in row) for row in pdf.itertuples(index=False)], "x double, y double, z double")
    got = {(r["column_a"], r["column_b"]): r["r"] for r in correlation_matrix(df, ["x", "y", "z"]).collect()}
    expected = pdf.corr()
    for a in "xyz":
        for b in "xyz":
            assert got[(a, b)] == pytest.approx(expected.loc[a, b], rel=1e-9, abs=1e-12)


def test_trend_line_matches_numpy(spark):
    rng = np.random.default_rng(4)
    x = rng.uniform(100, 500, 400)
    y = 30 * x + rng.normal(0, 500, 400)
    df = spark.createDataFrame([(float(a), float(b)) for a, b in zip(x, y)], "x double, y double")
    r = trend_line(df, "x", "y").first()
    slope, intercept = np.polyfit(x, y, 1)
    assert r["n"] == 400
    assert r["slope"] == pytest.approx(slope, rel=1e-9)
    assert r["intercept"] == pytest.approx(intercept, rel=1e-9)
    assert r["r_squared"] == pytest.approx(np.corrcoef(x, y)[0, 1] ** 2, rel=1e-9)


def test_trend_line_constant_x(spark):
    df = spark.createDataFrame([(1.0, 2.0), (1.0, 3.0)], "x double, y double")
    r = trend_line(df, "x", "y").first()
    assert r["slope"] is None and r["intercept"] is None and r["r_squared"] is None


# ---------------------------------------------------------------- profiles, frequencies, columns


def test_missing_and_present_counts(spark):
    df = spark.createDataFrame([(None, "", 1.0), ("a", None, float("nan")), ("b", "c", None)], "s string, t string, x double")
    got = rows(missing_counts(df), "column_name", "rows", "missing")
    assert got == [("s", 3, 1), ("t", 3, 1), ("x", 3, 2)]
    assert rows(present_counts(df), "column_name", "present") == [("s", 2), ("t", 2), ("x", 1)]


def test_missing_counts_of_empty_table(spark):
    df = spark.createDataFrame([], "s string, x double")
    assert rows(missing_counts(df), "column_name", "rows", "missing") == [("s", 0, 0), ("x", 0, 0)]


def test_text_number_profile(spark):
    df = spark.createDataFrame([("1", "1.5", "a"), (" 2", "", None), ("", "3", "b")], "i string, d string, s string")
    got = {r["column_name"]: (r["present"], r["blank"], r["integer"], r["numeric"], r["number_type"]) for r in text_number_profile(df, "t").collect()}
    assert got == {"i": (3, 1, 2, 2, "bigint"), "d": (3, 1, 1, 2, "double"), "s": (2, 0, 0, 0, "string")}


def test_value_counts_top_k_and_scatter(spark):
    df = spark.createDataFrame([("a", 1), ("b", 1), ("b", 2), (None, 2), ("c", 2), ("c", 2)], "m string, y int")
    counts = value_counts(df, "m", "n").collect()
    assert [(r["m"], r["n"]) for r in counts] == [("b", 2), ("c", 2), ("a", 1)]
    top = top_k(value_counts(df, "m", "n"), 2, [F.desc("n"), F.asc("m")]).collect()
    assert [r["m"] for r in top] == ["b", "c"]
    assert rows(scatter_points(df, "m", "y"), "m", "y", "points")[0] == ("a", 1, 1)


def test_head_and_tail_follow_order(spark):
    df = spark.createDataFrame([(i, str(i)) for i in [5, 3, 9, 1, 7, 2]], "n int, s string")
    assert [r["n"] for r in head(df, 3, "n").collect()] == [1, 2, 3]
    assert [r["n"] for r in tail(df, 3, "n").collect()] == [5, 7, 9]


def test_checked_column_operations(spark):
    df = spark.createDataFrame([(1, 2)], "`a b` int, `MPG-H` int")
    assert drop_columns(df, ["a b"]).columns == ["MPG-H"]
    assert rename_columns(df, {"MPG-H": "mpg_h"}).columns == ["a b", "mpg_h"]
    with pytest.raises(MissingColumnError):
        drop_columns(df, ["missing"])
    with pytest.raises(MissingColumnError):
        rename_columns(df, {"missing": "x"})


def test_ranked_repeats_splits_hot_keys_exactly(spark):
    random.seed(21)
    ids = random.sample(range(100_000), 3000)
    data = [(i, "hot" if n < 2000 else random.choice(["a", "b", None]), random.choice([1, None])) for n, i in enumerate(ids)]
    df = spark.createDataFrame(data, "id int, k string, v int")
    split = ranked_repeats(df, ["k", "v"], "id", "rank", hot_rows=100, splits=7)
    single = ranked_repeats(df, ["k", "v"], "id", "rank", hot_rows=10**9)
    from pyspark.sql import Window

    window = Window.partitionBy("k", "v").orderBy("id")
    expected = df.withColumn("rank", F.row_number().over(window)).filter("rank >= 2")
    assert rows(split, "id", "rank") == rows(expected, "id", "rank")
    assert rows(single, "id", "rank") == rows(expected, "id", "rank")


def test_constant_columns_have_no_correlation_or_line(spark):
    df = spark.range(0, 10_007, 1, 16).where("id % 16 < id / 700").selectExpr("100000.0D AS same", "rand(3) AS other")
    df = df.unionByName(df.limit(7)).repartition(13)
    got = {(r["column_a"], r["column_b"]): r["r"] for r in correlation_matrix(df, ["same", "other"]).collect()}
    assert got["same", "same"] is got["same", "other"] is None and got["other", "other"] == 1.0
    line = trend_line(df, "same", "other").first()
    assert line["slope"] is line["intercept"] is line["r_squared"] is None
    assert trend_line(df, "other", "same").first()["r_squared"] is None


def test_text_number_profile_without_text_columns(spark):
    df = spark.createDataFrame([(1, 2.0)], "a bigint, b double")
    profile = text_number_profile(df, "t")
    assert profile.count() == 0
    assert profile.columns == ["table_name", "column_name", "present", "blank", "integer", "numeric", "number_type"]


def test_correlation_in_several_passes_matches_one_pass(spark):
    rng = np.random.default_rng(8)
    data = rng.normal(size=(200, 5))
    data[rng.random((200, 5)) < 0.1] = np.nan
    df = spark.createDataFrame([tuple(float(v) for v in row) for row in data], "a double, b double, c double, d double, e double")
    one = {(r["column_a"], r["column_b"]): r["r"] for r in correlation_matrix(df, list("abcde")).collect()}
    many = {(r["column_a"], r["column_b"]): r["r"] for r in correlation_matrix(df, list("abcde"), max_pairs_per_pass=4).collect()}
    assert one.keys() == many.keys() and len(one) == 25
    for key in one:
        assert many[key] == pytest.approx(one[key], rel=1e-12)
