"""CSV reading: missing-value tokens, quoting, type inference, a given schema, and a round trip."""

from __future__ import annotations

import math
import os

from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from quarry.operators.frequency import head, tail
from quarry.sources.csv import read_csv


def _write(folder, text):
    path = os.path.join(folder, "cars.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)
    return path


def test_tokens_quotes_and_inferred_types(spark, scratch):
    # made-up rows for the test, with every missing-value token and awkward quoting
    text = (
        "Make,Engine HP,Doors,Market Category,MSRP\n"
        'Alpha,250,4,"Luxury,Performance",30000\n'
        "Beta,N/A,2,N/A,25000\n"
        'Gamma,,NA,"He said ""fast""",\n'
        "Delta,NaN,null,None,#N/A\n"
        "Eps,300.5,<NA>,n/a,40000\n"
    )
    df = read_csv(spark, _write(scratch, text))
    types = {f.name: f.dataType for f in df.schema.fields}
    assert types == {
        "Make": StringType(),
        "Engine HP": DoubleType(),
        "Doors": LongType(),
        "Market Category": StringType(),
        "MSRP": LongType(),
    }
    rows = [tuple(r) for r in df.orderBy("Make").collect()]
    assert rows[0] == ("Alpha", 250.0, 4, "Luxury,Performance", 30000)
    assert rows[1] == ("Beta", None, 2, None, 25000)
    assert rows[2] == ("Delta", None, None, None, None)
    assert rows[3] == ("Eps", 300.5, None, None, 40000)
    assert rows[4] == ("Gamma", None, None, 'He said "fast"', None)


def test_given_schema_skips_inference(spark, scratch):
    text = "a,b\n1,x\nN/A,y\n"
    schema = StructType([StructField("a", DoubleType()), StructField("b", StringType())])
    df = read_csv(spark, _write(scratch, text), schema=schema)
    assert df.schema["a"].dataType == DoubleType()
    assert [tuple(r) for r in df.orderBy("b").collect()] == [(1.0, "x"), (None, "y")]


def test_all_missing_column_is_text(spark, scratch):
    df = read_csv(spark, _write(scratch, "a,b\n1,\n2,NA\n"))
    assert df.schema["b"].dataType == StringType()
    assert [r["b"] for r in df.collect()] == [None, None]


def test_round_trip_of_car_table(spark, data_dir, scratch):
    cars = spark.read.parquet(os.path.join(data_dir, "sf0.001", "car_models.parquet"))
    target = os.path.join(scratch, "cars_csv")
    cars.write.option("header", True).option("escape", '"').option("ignoreLeadingWhiteSpace", False).option(
        "ignoreTrailingWhiteSpace", False
    ).csv(target)
    back = read_csv(spark, target)
    assert back.schema == cars.schema
    original = {r["line_no"]: r for r in cars.collect()}
    for row in back.collect():
        before = original[row["line_no"]]
        for name in cars.columns:
            value, expected = row[name], before[name]
            if isinstance(expected, float) and math.isnan(expected):
                assert value is None
            elif expected == "N/A":
                assert value is None
            else:
                assert value == expected


def test_order_column_gives_file_order(spark, scratch):
    target = os.path.join(scratch, "numbers_csv")
    spark.range(0, 500).select((F.col("id") * 7 % 500).alias("id")).repartitionByRange(5, "id").sortWithinPartitions("id").write.option(
        "header", True
    ).csv(target)
    df = read_csv(spark, target, order_column="file_order")
    assert [r["id"] for r in head(df, 5, "file_order").collect()] == [0, 1, 2, 3, 4]
    assert [r["id"] for r in tail(df, 3, "file_order").collect()] == [497, 498, 499]
    assert df.columns == ["id", "file_order"]
