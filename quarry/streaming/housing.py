"""Property-sale cleaning over streams of sale files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quarry.sources.literals import flat_schema

from quarry.plans.housing import SALE_KEY, clean_sales
from quarry.streaming.sinks import BucketedRebuild, checkpoint_path, file_stream, run_available

DEFAULT_BUCKETS = 64
CLEANED_SCHEMA = flat_schema(
    "unique_id bigint, parcel_id string, land_use string, sale_date date, sale_price bigint, legal_reference string, "
    "sold_as_vacant string, owner_name string, acreage double, land_value bigint, building_value bigint, "
    "total_value bigint, year_built int, bedrooms int, full_bath int, half_bath int, property_split_address string, "
    "property_split_city string, owner_split_address string, owner_split_city string, owner_split_state string"
)


def _schema(spark: SparkSession, folder: str, schema: StructType | None) -> StructType:
    return schema if schema is not None else spark.read.parquet(folder).schema


def sale_dedupe_stream(
    spark: SparkSession, sales_folder: str, state: str, schema: StructType | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """Emit each sale business key once as sale files arrive; keys already emitted are stream state.

    Output goes to a Parquet file sink, whose commit log together with the
    checkpoint makes each key appear once even across a stop and restart.
    """
    sales = file_stream(spark, sales_folder, _schema(spark, sales_folder, schema), files_per_batch)
    unique = sales.dropDuplicates(SALE_KEY)
    output = f"{state}/unique_sales"
    writer = (
        unique.writeStream.format("parquet")
        .outputMode("append")
        .option("path", output)
        .option("checkpointLocation", checkpoint_path(state, "unique_sales"))
    )
    run_available(writer)
    return spark.read.schema(sales.schema).parquet(output)


def housing_cleaning_stream(
    spark: SparkSession,
    sales_folder: str,
    state: str,
    schema: StructType | None = None,
    files_per_batch: int | None = None,
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Clean sales as they arrive and merge them into the stored cleaned table.

    A new sale can fill the address gap of a stored sale of its parcel (which
    changes that row and its split columns), and a duplicate with a smaller
    ``unique_id`` supersedes a stored copy. Address filling and the duplicate
    key both stay within one parcel, so each batch stores its raw sales by parcel
    bucket and rebuilds the cleaned rows of the buckets it touched: updated rows
    replace their old versions by ``unique_id``, superseded rows disappear.
    """
    sales = file_stream(spark, sales_folder, _schema(spark, sales_folder, schema), files_per_batch)
    columns = sales.columns
    sink = BucketedRebuild(
        root=f"{state}/cleaned_sales",
        key="parcel_id",
        buckets=buckets,
        sides={"sales": columns},
        rebuild=lambda frames: clean_sales(frames["sales"], preview=None).rows,
    )
    tagged = sales.select(F.lit("sales").alias("side"), *columns)
    writer = tagged.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint_path(state, "cleaned_sales"))
    run_available(writer)
    return sink.read_result(spark, CLEANED_SCHEMA).select(*CLEANED_SCHEMA.fieldNames())
