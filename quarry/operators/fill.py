"""Filling gaps in a column from other rows that share a key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.text import column as named


def fill_from_peers(df: DataFrame, key: str, column: str) -> DataFrame:
    """Fill NULLs in ``column`` with the smallest non-NULL value among rows of the same key.

    The row count is unchanged and non-NULL values never change; a NULL key
    matches nothing. Instead of windowing every row by key (a full shuffle of all
    columns, and one task for a hot key), the donors are pre-aggregated to one
    value per key and joined only to the rows that have a gap. Rows without a gap
    are never shuffled.
    """
    value, group = named(column), named(key)
    donors = (
        df.filter(value.isNotNull() & group.isNotNull())
        .groupBy(group.alias("__donor_key"))
        .agg(F.min(value).alias("__donor"))
    )
    complete = df.filter(value.isNotNull())
    gaps = df.filter(value.isNull())
    filled = gaps.join(donors, group == F.col("__donor_key"), "left").withColumn(column, F.col("__donor"))
    return complete.unionByName(filled.select(*[named(c) for c in df.columns]))


def peer_pairs(
    df: DataFrame,
    key: str,
    row_id: str,
    column: str,
    peer_id_name: str = "peer_id",
    peer_value_name: str = "peer_value",
    fill_name: str = "fill",
) -> DataFrame:
    """Pair each row with a NULL ``column`` with every other row of its key.

    One output row per (gap row, other row of the same key): the gap row's key, id
    and value, the other row's id and value, and the value the gap would take. The
    gap side is filtered before the join, so only gaps are shuffled with their peers.
    """
    gaps = df.filter(named(column).isNull()).select(
        named(key).alias("__key"), named(row_id).alias("__id"), named(column).alias("__value")
    )
    peers = df.select(
        named(key).alias("__peer_key"),
        named(row_id).alias("__peer_id"),
        named(column).alias("__peer_value"),
    )
    joined = gaps.join(
        peers,
        (F.col("__key") == F.col("__peer_key")) & (F.col("__id") != F.col("__peer_id")),
        "inner",
    )
    return joined.select(
        F.col("__key").alias(key),
        F.col("__id").alias(row_id),
        F.col("__value").alias(column),
        F.col("__peer_id").alias(peer_id_name),
        F.col("__peer_value").alias(peer_value_name),
        F.coalesce(F.col("__value"), F.col("__peer_value")).alias(fill_name),
    )
