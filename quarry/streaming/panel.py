"""Epidemic panel reports over streams of panel files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quarry.sources.literals import flat_schema

from quarry.functions import percent, whole_number
from quarry.plans.panel import coverage_rows
from quarry.streaming.sinks import (
    BucketedRebuild,
    KeyedUpdates,
    checkpoint_path,
    file_stream,
    latest_per_key,
    run_available,
)

DEFAULT_BUCKETS = 64


def _schema(spark: SparkSession, folder: str, schema: StructType | None) -> StructType:
    return schema if schema is not None else spark.read.parquet(folder).schema


def daily_global_numbers_stream(
    spark: SparkSession, deaths_folder: str, state: str, schema: StructType | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """Keep worldwide daily new cases and deaths current as death-panel files arrive.

    Per-date sums are streaming aggregation state; each batch's updated dates go
    to the output table, and the newest row per date is the current figure.
    """
    deaths = file_stream(spark, deaths_folder, _schema(spark, deaths_folder, schema), files_per_batch)
    reporting = deaths.filter(
        F.col("continent").isNotNull() & F.col("new_cases").isNotNull() & F.col("new_deaths").isNotNull()
    )
    totals = reporting.groupBy("date").agg(
        F.sum("new_cases").alias("total_new_cases"),
        F.sum(whole_number("new_deaths")).alias("total_new_deaths"),
    )
    output = f"{state}/daily_totals"
    writer = (
        totals.writeStream.outputMode("update")
        .foreachBatch(KeyedUpdates(output))
        .option("checkpointLocation", checkpoint_path(state, "daily_totals"))
    )
    run_available(writer)
    current = latest_per_key(spark, output, ["date"], totals.schema)
    return current.withColumn("death_percentage", percent("total_new_deaths", "total_new_cases")).orderBy("date")


def running_vaccinations_stream(
    spark: SparkSession,
    vaccinations_folder: str,
    deaths: DataFrame,
    state: str,
    schema: StructType | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Keep each country's dose total current as vaccination files arrive against the stored death panel.

    Each batch is joined to the stored country rows of the death panel on exact
    location and date (repeated keys multiply), and per-location totals are
    streaming aggregation state.
    """
    vaccinations = file_stream(spark, vaccinations_folder, _schema(spark, vaccinations_folder, schema), files_per_batch)
    countries = deaths.filter(F.col("continent").isNotNull()).select("location", "date")
    joined = vaccinations.select("location", "date", "new_vaccinations").join(countries, ["location", "date"], "inner")
    totals = joined.groupBy("location").agg(
        F.max("date").alias("last_date"),
        F.sum(whole_number("new_vaccinations")).alias("doses"),
        F.count(F.lit(1)).alias("joined_rows"),
    )
    output = f"{state}/location_doses"
    writer = (
        totals.writeStream.outputMode("update")
        .foreachBatch(KeyedUpdates(output))
        .option("checkpointLocation", checkpoint_path(state, "location_doses"))
    )
    run_available(writer)
    return latest_per_key(spark, output, ["location"], totals.schema)


def vaccination_coverage_stream(
    spark: SparkSession,
    deaths_folder: str,
    vaccinations_folder: str,
    state: str,
    deaths_schema: StructType | None = None,
    vaccinations_schema: StructType | None = None,
    files_per_batch: int | None = None,
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Keep the coverage report current while both panels arrive as files, late days included.

    Rows of one batch join rows of earlier batches, and a late day changes the
    running totals of every later day of its location. Every dependency of a
    coverage row stays within its location, so each batch stores its raw rows by
    location bucket and rebuilds the report for the buckets it touched only.
    """
    d = file_stream(spark, deaths_folder, _schema(spark, deaths_folder, deaths_schema), files_per_batch).select(
        F.lit("deaths").alias("side"),
        "continent",
        "location",
        "date",
        "population",
        F.lit(None).cast("string").alias("new_vaccinations"),
    )
    v = file_stream(
        spark, vaccinations_folder, _schema(spark, vaccinations_folder, vaccinations_schema), files_per_batch
    ).select(
        F.lit("vaccinations").alias("side"),
        F.lit(None).cast("string").alias("continent"),
        "location",
        "date",
        F.lit(None).cast("double").alias("population"),
        "new_vaccinations",
    )
    sink = BucketedRebuild(
        root=f"{state}/coverage",
        key="location",
        buckets=buckets,
        sides={
            "deaths": ["continent", "location", "date", "population"],
            "vaccinations": ["location", "date", "new_vaccinations"],
        },
        rebuild=lambda frames: coverage_rows(frames["deaths"], frames["vaccinations"]),
    )
    writer = d.unionByName(v).writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint_path(state, "coverage"))
    run_available(writer)
    schema = flat_schema(
        "continent string, location string, date timestamp_ntz, population double, new_vaccinations string, "
        "rolling_people_vaccinated bigint, pct_population_vaccinated double"
    )
    return sink.read_result(spark, schema).select(*schema.fieldNames())
