"""Small literal frames built inside the JVM.

Labels such as column names and probabilities are attached to results as literal
rows. Building them from ``spark.range(1)`` keeps them a local JVM relation that
Catalyst can fold, instead of shipping Python objects through a separate job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def literal_rows(spark: SparkSession, rows: Sequence[Sequence], names: Sequence[str], types: Sequence[str]) -> DataFrame:
    """A frame of the given rows with the given column names and Spark SQL types."""
    if not rows:
        return spark.range(0).select(*[F.lit(None).cast(t).alias(n) for n, t in zip(names, types)])
    structs = [
        F.struct(*[F.lit(value).cast(t).alias(n) for value, n, t in zip(row, names, types)]) for row in rows
    ]
    return spark.range(1).select(F.inline(F.array(*structs)))


_TYPES = {
    "string": StringType,
    "bigint": LongType,
    "int": IntegerType,
    "double": DoubleType,
    "date": DateType,
    "timestamp_ntz": TimestampNTZType,
}


def flat_schema(ddl: str) -> StructType:
    """A flat schema from ``"name type, name type"`` text, without a running session.

    Only the simple types the reports produce are understood.
    """
    fields = []
    for part in ddl.split(","):
        name, type_name = part.split()
        fields.append(StructField(name, _TYPES[type_name.lower()](), True))
    return StructType(fields)
