"""As-of joins: each row with the latest value that was known by its time.

Only one row for each entity and time takes part in the search. These rows are cut into
calendar months. Within a month the latest value is carried forward; what a month ends with
is handed over to the months after it, which is a step over one row for each entity and
month. So an entity with most of the rows, or a history of any length, is spread over tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.text import column as named


def latest_known(left: DataFrame, right: DataFrame, entity: str, time: str, value: Column, time_name: str, value_name: str) -> DataFrame:
    """``left`` with the latest ``value`` of ``right`` at or before each row's ``time``, and the time of that value.

    Rows meet within an ``entity``; of several values at one time the largest counts, and
    rows of ``right`` whose value is NULL do not. Both new columns are NULL where nothing
    was known yet, or where ``entity`` or ``time`` is NULL. Rows of ``left`` stay as they are,
    repeated ones too.
    """
    keys = [named(entity).alias("__entity"), named(time).alias("__time")]
    known = right.select(*keys, value.alias("__value")).filter("__value IS NOT NULL")
    asked = left.select(*keys, F.lit(None).cast(known.schema["__value"].dataType).alias("__value"))
    points = asked.unionByName(known).filter("__entity IS NOT NULL AND __time IS NOT NULL")
    points = points.groupBy("__entity", "__time").agg(F.max("__value").alias("__value"))
    month = F.year("__time") * 12 + F.month("__time")
    found = F.when(F.col("__value").isNotNull(), F.struct("__time", "__value"))
    points = points.select("__entity", "__time", month.alias("__month"), found.alias("__found"))

    in_month = Window.partitionBy("__entity", "__month").orderBy("__time").rowsBetween(Window.unboundedPreceding, 0)
    months = points.groupBy("__entity", "__month").agg(F.max("__found").alias("__last"))  # the latest: structs compare by time first
    before = Window.partitionBy("__entity").orderBy("__month").rowsBetween(Window.unboundedPreceding, -1)
    handed_over = months.select("__entity", "__month", F.last("__last", ignorenulls=True).over(before).alias("__before"))
    carried = points.withColumn("__carried", F.last("__found", ignorenulls=True).over(in_month)).join(handed_over, ["__entity", "__month"])
    carried = carried.select("__entity", "__time", F.coalesce("__carried", "__before").alias("__found"))

    joined = left.join(carried, (named(entity) == F.col("__entity")) & (named(time) == F.col("__time")), "left")
    return joined.select(*map(named, left.columns), F.col("__found.__time").alias(time_name), F.col("__found.__value").alias(value_name))
