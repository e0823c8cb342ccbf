"""Car listing counts over streams of spec files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quarry.streaming.sinks import KeyedUpdates, checkpoint_path, file_stream, latest_per_key, run_available


def make_counts_stream(
    spark: SparkSession, cars_folder: str, state: str, schema: StructType | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """Keep the number of listings per make current as car files arrive; counts are stream state."""
    schema = schema if schema is not None else spark.read.parquet(cars_folder).schema
    cars = file_stream(spark, cars_folder, schema, files_per_batch)
    counts = cars.groupBy("make").agg(F.count(F.lit(1)).alias("listings"))
    output = f"{state}/make_counts"
    writer = (
        counts.writeStream.outputMode("update")
        .foreachBatch(KeyedUpdates(output))
        .option("checkpointLocation", checkpoint_path(state, "make_counts"))
    )
    run_available(writer)
    return latest_per_key(spark, output, ["make"], counts.schema)
