"""Tables on shared storage.

Reports and cleaning steps never update a table in place: each writes a new
version under the session's shared work folder and reads it back. The work folder
is the cluster's checkpoint folder (``spark.checkpoint.dir``), read from the
session, so every executor sees the same files and a lost executor's output is
recomputed rather than lost. Writing and reading back also cuts the lineage of a
long pipeline.
"""

from __future__ import annotations

import logging
import tempfile
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger(__name__)

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SESSION_SETTING = "quarry.session"
"""Session setting that holds the suffix of the session's private tables."""


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def work_root(spark: SparkSession) -> str:
    """The shared folder for written tables, staging tables and stream state.

    Taken from ``spark.checkpoint.dir`` (or the context's checkpoint folder). Only
    a local-mode session without either gets a fresh local folder, which is then
    also set as its checkpoint folder; on a cluster the setting is required.
    """
    configured = spark.conf.get(CHECKPOINT_SETTING, None) or spark.sparkContext.getConf().get(CHECKPOINT_SETTING, None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_SETTING} to a folder on shared storage before running on {master}")
    folder = tempfile.mkdtemp(prefix="quarry-work-")
    spark.sparkContext.setCheckpointDir(folder)
    spark.conf.set(CHECKPOINT_SETTING, folder)
    log.warning("no %s set; using local folder %s", CHECKPOINT_SETTING, folder)
    return folder


def new_location(spark: SparkSession, kind: str, name: str) -> str:
    """A fresh, never reused folder ``<work root>/quarry/<kind>/<name>/<stamp>``."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime()) + "-" + uuid.uuid4().hex[:12]
    return f"{work_root(spark)}/quarry/{kind}/{name}/{stamp}"


def write_version(df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as a new version of table ``name`` and return the stored rows.

    Each call writes to a new folder, so a version is never written over the table
    it was read from, and a rerun after a failure never appends to a half-written one.
    """
    path = new_location(df.sparkSession, "tables", name)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    log.info("wrote %s to %s", name, path)
    return df.sparkSession.read.parquet(path)


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Create or replace the session view ``name`` over ``df`` and return the view."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def publish_lasting_view(df: DataFrame, name: str) -> None:
    """Store ``df`` and create or replace the catalog view ``name`` over its files, for every session of the catalog.

    A session view of the same name hides it in the session that has it.
    """
    spark = df.sparkSession
    path = new_location(spark, "views", name)
    df.write.parquet(path)
    spark.sql(f"CREATE OR REPLACE VIEW `{spark.catalog.currentDatabase()}`.`{name}` AS SELECT * FROM parquet.`{path}`")


def private_name(spark: SparkSession, name: str) -> str:
    """``name`` with a suffix that belongs to this session, for tables that no other session may touch."""
    suffix = spark.conf.get(SESSION_SETTING, None)
    if suffix is None:
        suffix = uuid.uuid4().hex[:12]
        spark.conf.set(SESSION_SETTING, suffix)
    return f"{name}_{suffix}"


def recreate_staging_table(spark: SparkSession, name: str, columns_ddl: str) -> str:
    """Drop the staging table ``name`` if it exists and create it empty with declared types.

    The table is a Parquet table in a fresh folder under the work root, so a rerun
    after a stop starts from an empty table instead of appending to an old one.
    Returns the table's folder.
    """
    location = new_location(spark, "staging", name)
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    quoted = location.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(f"CREATE TABLE {name} ({columns_ddl}) USING parquet LOCATION '{quoted}'")
    return location


def insert_by_position(df: DataFrame, table: str) -> DataFrame:
    """Insert ``df`` into ``table`` by column position, casting to the declared types.

    Values that do not fit the declared types raise instead of being truncated.
    Returns the table as stored.
    """
    spark = df.sparkSession
    target = spark.table(table).schema
    if len(target.fields) != len(df.columns):
        raise ValueError(f"{table} has {len(target.fields)} columns, the rows have {len(df.columns)}")
    cast = df.select(*[df[c].cast(f.dataType).alias(f.name) for c, f in zip(df.columns, target.fields)])
    cast.write.insertInto(table, overwrite=True)
    return spark.table(table)
