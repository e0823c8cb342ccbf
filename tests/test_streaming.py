"""Stream jobs: stopped after some files and started again, they end where the batch reports end."""

from __future__ import annotations

import os

from oracle import compare
from quarry.plans import cars_sql, housing_sql
from quarry.streaming import cars as car_streams
from quarry.streaming import housing as housing_streams


def _split(spark, table, folder, parts):
    """Write ``table`` as ``parts`` separate file sets, returned as folders to move into a landing folder."""
    chunks = table.randomSplit([1.0] * parts, seed=17)
    names = []
    for i, chunk in enumerate(chunks):
        path = os.path.join(folder, f"chunk{i}")
        chunk.write.parquet(path)
        names.append(path)
    return names


def _land(chunk_folder, landing):
    """Copy a chunk's Parquet files into the landing folder (new files appear to the stream)."""
    os.makedirs(landing, exist_ok=True)
    for name in sorted(os.listdir(chunk_folder)):
        if name.endswith(".parquet"):
            with open(os.path.join(chunk_folder, name), "rb") as src, open(os.path.join(landing, f"{os.path.basename(chunk_folder)}-{name}"), "wb") as dst:
                dst.write(src.read())


def _tables(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_make_counts_stream(spark, data_dir, scratch):
    folder = _tables(data_dir)
    cars = spark.read.parquet(os.path.join(folder, "car_models.parquet"))
    chunks = _split(spark, cars, os.path.join(scratch, "chunks"), 3)
    landing, state = os.path.join(scratch, "landing"), os.path.join(scratch, "state")
    _land(chunks[0], landing)
    car_streams.make_counts_stream(spark, landing, state, cars.schema).count()
    for chunk in chunks[1:]:
        _land(chunk, landing)
    result = car_streams.make_counts_stream(spark, landing, state, cars.schema)
    assert compare(result, folder, cars_sql.MAKE_LISTINGS_SQL) is None


def test_sale_dedupe_stream_emits_each_key_once(spark, data_dir, scratch):
    folder = os.path.join(data_dir, "sf0.01")
    sales = spark.read.parquet(os.path.join(folder, "property_sales.parquet"))
    chunks = _split(spark, sales, os.path.join(scratch, "chunks"), 2)
    landing, state = os.path.join(scratch, "landing"), os.path.join(scratch, "state")
    _land(chunks[0], landing)
    housing_streams.sale_dedupe_stream(spark, landing, state, sales.schema).count()
    _land(chunks[1], landing)
    result = housing_streams.sale_dedupe_stream(spark, landing, state, sales.schema)
    key = ["parcel_id", "property_address", "sale_price", "sale_date", "legal_reference"]
    assert result.count() == sales.select(*key).distinct().count()
    assert result.select(*key).distinct().count() == result.count()
    assert result.exceptAll(sales).count() == 0


def test_housing_cleaning_stream_corrects_stored_rows(spark, data_dir, scratch):
    folder = _tables(data_dir)
    sales = spark.read.parquet(os.path.join(folder, "property_sales.parquet"))
    # sales with an address arrive after the gaps they fill, and larger ids before smaller ones
    first = sales.filter("property_address IS NULL OR unique_id % 2 = 1")
    second = sales.exceptAll(first)
    first.write.parquet(os.path.join(scratch, "first"))
    second.write.parquet(os.path.join(scratch, "second"))
    landing, state = os.path.join(scratch, "landing"), os.path.join(scratch, "state")
    _land(os.path.join(scratch, "first"), landing)
    housing_streams.housing_cleaning_stream(spark, landing, state, sales.schema, buckets=8).count()
    _land(os.path.join(scratch, "second"), landing)
    result = housing_streams.housing_cleaning_stream(spark, landing, state, sales.schema, buckets=8)
    assert compare(result, folder, housing_sql.HOUSING_CLEANING_SQL) is None
