"""Stream sinks that survive restarts.

Every micro-batch is written under its batch id, and a replayed batch (after a
failure, Spark reruns the same batch id over the same input files) overwrites
exactly what its first attempt wrote. Together with the stream's checkpoint this
gives each input file exactly one effect, across stops and restarts.

* ``KeyedUpdates`` stores the updated rows of a stateful aggregation in
  ``update`` mode; ``latest_per_key`` reads the newest row of each key.
* ``BucketedRebuild`` keeps the raw rows of each batch, hash-bucketed by an
  entity key, and rebuilds the result of the buckets a batch touches. It is for
  reports where a late row changes earlier results (a late day changes later
  running totals; a new sale fills an earlier sale's address gap), as long as
  every dependency stays within one entity.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import LongType, StructField, StructType

log = logging.getLogger(__name__)

BATCH_COLUMN = "batch_id"
BUCKET_COLUMN = "key_bucket"


def run_available(writer: DataStreamWriter) -> None:
    """Process every file available now, in as many batches as the source allows, then stop."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"stream {query.name or query.id} failed: {error}")


def _read_if_written(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame | None:
    """The Parquet data under ``path``, or None if nothing has been written there yet."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    try:
        df = reader.parquet(path)
        if schema is not None:
            df.inputFiles()
        return df
    except AnalysisException as error:
        if "PATH_NOT_FOUND" in str(error) or "UNABLE_TO_INFER_SCHEMA" in str(error):
            return None
        raise


class KeyedUpdates:
    """``foreachBatch`` sink for an ``update``-mode aggregation: rows stored under their batch id."""

    def __init__(self, path: str) -> None:
        self.path = path

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        target = f"{self.path}/{BATCH_COLUMN}={batch_id}"
        batch.write.mode("overwrite").parquet(target)


def latest_per_key(spark: SparkSession, path: str, keys: Sequence[str], schema: StructType) -> DataFrame:
    """The newest stored row of each key (the row from the largest batch id)."""
    stored = _read_if_written(spark, path, StructType([*schema.fields, StructField(BATCH_COLUMN, LongType())]))
    if stored is None:
        return spark.createDataFrame([], schema)
    newest = Window.partitionBy(*keys).orderBy(F.desc(BATCH_COLUMN))
    ranked = stored.withColumn("__newest", F.row_number().over(newest))
    return ranked.filter(F.col("__newest") == 1).drop("__newest", BATCH_COLUMN)


class BucketedRebuild:
    """``foreachBatch`` sink that rebuilds the result for the entity buckets a batch touches.

    ``sides`` names the kinds of input rows (a ``side`` column in the batch tells
    them apart) and the columns kept for each. Raw rows are stored under
    ``<root>/raw/<side>/key_bucket=b/batch_id=n``, so a rebuild reads only the
    touched buckets (partition pruning), and the result under
    ``<root>/result/key_bucket=b`` is replaced bucket by bucket with dynamic
    partition overwrite. The set of touched buckets is at most ``buckets`` numbers.
    """

    def __init__(
        self,
        root: str,
        key: str,
        buckets: int,
        sides: dict[str, list[str]],
        rebuild: Callable[[dict[str, DataFrame]], DataFrame],
    ) -> None:
        self.root = root
        self.key = key
        self.buckets = buckets
        self.sides = sides
        self.rebuild = rebuild

    def bucket(self, column: str):
        return F.pmod(F.xxhash64(F.col(column)), F.lit(self.buckets)).cast("int")

    def raw_path(self, side: str) -> str:
        return f"{self.root}/raw/{side}"

    @property
    def result_path(self) -> str:
        return f"{self.root}/result"

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        keyed = batch.withColumn(BUCKET_COLUMN, self.bucket(self.key)).withColumn(BATCH_COLUMN, F.lit(batch_id).cast("long"))
        for side, columns in self.sides.items():
            rows = keyed.filter(F.col("side") == F.lit(side)).select(*columns, BUCKET_COLUMN, BATCH_COLUMN)
            (
                rows.write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy(BUCKET_COLUMN, BATCH_COLUMN)
                .parquet(self.raw_path(side))
            )
        touched = [r[0] for r in keyed.select(BUCKET_COLUMN).distinct().collect()]
        if not touched:
            return
        frames = {}
        for side, columns in self.sides.items():
            stored = _read_if_written(spark, self.raw_path(side))
            frames[side] = None if stored is None else stored.filter(F.col(BUCKET_COLUMN).isin(touched)).select(*columns)
        if any(frame is None for frame in frames.values()):
            return
        result = self.rebuild(frames).withColumn(BUCKET_COLUMN, self.bucket(self.key))
        (
            result.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(BUCKET_COLUMN)
            .parquet(self.result_path)
        )
        log.info("batch %d rebuilt %d buckets", batch_id, len(touched))

    def read_result(self, spark: SparkSession, schema: StructType) -> DataFrame:
        """The current result (empty with ``schema`` before the first rebuild)."""
        stored = _read_if_written(spark, self.result_path)
        if stored is None:
            return spark.createDataFrame([], schema)
        return stored.drop(BUCKET_COLUMN)


def file_stream(spark: SparkSession, folder: str, schema: StructType, files_per_batch: int | None = None) -> DataFrame:
    """Parquet files arriving in ``folder`` as a stream.

    By default a micro-batch takes every file that arrived since the last one, so
    catching up on a backlog costs one batch; ``files_per_batch`` caps it.
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def checkpoint_path(root: str, name: str) -> str:
    """Where the stream ``name`` keeps its progress (source offsets and state) under ``root``."""
    return f"{root.rstrip('/')}/checkpoints/{name}"
