"""Column expressions on hand-built rows, including the awkward ones."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from quarry.functions import (
    contains_ignoring_case,
    integer_text,
    numeric_text,
    part_from_right,
    percent,
    recode_yes_no,
    split_at_first_comma,
    to_day,
    truncate_to_int,
    whole_number,
)


def test_percent_guards_zero_and_null(spark):
    df = spark.createDataFrame([(1.0, 4.0), (1.0, 0.0), (None, 4.0), (3.0, None)], "a double, b double")
    got = [r[0] for r in df.select(percent("a", "b")).collect()]
    assert got == [25.0, None, None, None]


def test_whole_number_reads_digit_text(spark):
    df = spark.createDataFrame([(" 12 ",), ("",), ("-7",), (None,), ("  ",)], "t string")
    assert [r[0] for r in df.select(whole_number("t")).collect()] == [12, 0, -7, None, 0]


def test_whole_number_strict_and_lenient(spark):
    df = spark.createDataFrame([("12.5",)], "t string")
    assert df.select(whole_number("t", strict=False)).first()[0] is None
    with pytest.raises(PySparkException):
        df.select(whole_number("t")).collect()


def test_whole_number_is_64_bit(spark):
    df = spark.createDataFrame([("2147483647",), ("1",)], "t string")
    assert df.agg(F.sum(whole_number("t"))).first()[0] == 2147483648


def test_truncate_to_int_cuts_toward_zero(spark):
    df = spark.createDataFrame([(12.9,), (-2.9,), (None,), (float("nan"),)], "x double")
    assert [r[0] for r in df.select(truncate_to_int("x")).collect()] == [12, -2, None, None]


def test_split_at_first_comma(spark):
    df = spark.createDataFrame([("1 A ST, X, Y",), ("LOT",), (None,), (",",), ("A,",)], "a string")
    street, city = split_at_first_comma("a")
    got = [tuple(r) for r in df.select(street, city).collect()]
    assert got == [("1 A ST", " X, Y"), ("LOT", None), (None, None), ("", ""), ("A", "")]


@pytest.mark.parametrize(
    "text, expected",
    [
        ("a,b,c", ("a", "b", "c")),
        ("b,c", (None, "b", "c")),
        ("a,,c", ("a", None, "c")),
        ("s.a,b,c", ("a", "b", "c")),
        ("p.o.a,b,c", (None, None, None)),
        (None, (None, None, None)),
        ("", (None, None, None)),
    ],
)
def test_part_from_right(spark, text, expected):
    df = spark.createDataFrame([(text,)], "a string")
    got = df.select(part_from_right("a", 3), part_from_right("a", 2), part_from_right("a", 1)).first()
    assert tuple(got) == expected


def test_recode_yes_no(spark):
    df = spark.createDataFrame([("Y",), ("n ",), ("Yes",), (None,), (" Yes",), ("No ",), ("y",)], "f string")
    got = [r[0] for r in df.select(recode_yes_no("f")).collect()]
    assert got == ["Yes", "No", "Yes", None, " Yes", "No ", "Yes"]


def test_contains_ignoring_case_is_literal(spark):
    df = spark.createDataFrame([("South Aldor",), ("NORTH_SOUTH",), ("Sou%th",), ("Nowhere",)], "l string")
    assert [r[0] for r in df.filter(contains_ignoring_case("l", "south")).collect()] == ["South Aldor", "NORTH_SOUTH"]
    assert [r[0] for r in df.filter(contains_ignoring_case("l", "%")).collect()] == ["Sou%th"]
    assert df.filter(contains_ignoring_case("l", "_")).count() == 1


def test_number_text_tests(spark):
    values = ["12", " -3 ", "+4", "1.5", "1e5", ".5", "abc", "", "99999999999999999999", "1.2.3", "5.", "2.5E-3"]
    df = spark.createDataFrame([(v,) for v in values], "t string")
    rows = df.select(integer_text("t"), numeric_text("t"), numeric_text("t", loose=True)).collect()
    assert [r[0] for r in rows] == [True, True, True, False, False, False, False, False, False, False, False, False]
    assert [r[1] for r in rows] == [True, True, True, True, True, False, False, False, True, False, False, True]
    assert [r[2] for r in rows] == [True, True, True, True, True, True, False, False, True, False, True, True]


def test_to_day_drops_time_without_shift(spark):
    df = spark.sql("SELECT TIMESTAMP_NTZ'2019-12-31 23:59:00' AS t")
    assert str(df.select(to_day("t")).first()[0]) == "2019-12-31"


def test_text_options(spark):
    df = spark.createDataFrame([("p.o. box 4, City, ST",), ("1 A ST , X",)], "a string")
    got = df.select(part_from_right("a", 3, commas_only=True), part_from_right("a", 1, commas_only=True)).collect()
    assert [tuple(r) for r in got] == [("p.o. box 4", " ST"), (None, " X")]
    street, city = split_at_first_comma("a", trim=True)
    assert [tuple(r) for r in df.select(street, city).collect()] == [("p.o. box 4", "City, ST"), ("1 A ST", "X")]
    flags = spark.createDataFrame([("y",), ("Y ",), ("n",)], "f string")
    assert [r[0] for r in flags.select(recode_yes_no("f", ignore_case=False)).collect()] == ["y", "Yes", "n"]
    names = spark.createDataFrame([("South",), ("south",)], "l string")
    assert names.filter(contains_ignoring_case("l", "South", ignore_case=False)).count() == 1
