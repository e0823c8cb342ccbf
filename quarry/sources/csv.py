"""Headered CSV files with several missing-value tokens and type inference.

Spark's CSV reader accepts one NULL token and infers a numeric column as text as
soon as one field says ``N/A``. This reader loads every field as text, turns the
usual missing-value tokens into NULL, infers each column's type with one
distributed aggregation over the non-missing fields, and casts. Passing a schema
skips the inference pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quarry.functions.numbers import integer_text, numeric_text

# Field texts read as missing values, as common CSV readers treat them.
MISSING_TOKENS = ("", "NA", "N/A", "n/a", "NaN", "nan", "NULL", "null", "None", "#N/A", "<NA>")


def _as_text(spark: SparkSession, path: str, order_column: str | None) -> DataFrame:
    text = spark.read.options(header=True, inferSchema=False, escape='"', quote='"', multiLine=False).csv(path)
    if order_column is None:
        return text
    # Taken at the scan, before any shuffle: within one file split the row id rises
    # with the line, and splits sort by file path and offset.
    order = F.struct(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("offset"),
        F.monotonically_increasing_id().alias("row"),
    )
    return text.select(*[F.col(f"`{c}`") for c in text.columns], order.alias(order_column))


def _missing_to_null(df: DataFrame, data: list[str], keep: list[str], tokens) -> DataFrame:
    """Turn missing-value tokens in the ``data`` columns into NULL; ``keep`` columns pass through."""
    token_list = F.array(*[F.lit(t) for t in tokens])
    return df.select(
        *[F.when(F.array_contains(token_list, F.col(f"`{c}`")), F.lit(None)).otherwise(F.col(f"`{c}`")).alias(c) for c in data],
        *[F.col(f"`{c}`") for c in keep],
    )


def infer_types(df: DataFrame) -> dict[str, str]:
    """Type per text column from its non-missing fields: 'bigint', 'double' or 'string'.

    All 64-bit integer text gives bigint, all decimal numbers give double, anything
    else (or no value at all) gives string. One aggregation over the data.
    """
    aggs = []
    for i, c in enumerate(df.columns):
        v = F.col(f"`{c}`")
        integer = integer_text(v)
        aggs += [
            F.count(v).alias(f"p{i}"),
            F.count_if(v.isNotNull() & integer).alias(f"i{i}"),
            # integers are numbers: the decimal pattern only runs where the integer test fails
            F.count_if(v.isNotNull() & (integer | numeric_text(v, loose=True))).alias(f"n{i}"),
        ]
    counts = df.agg(*aggs).first()
    types = {}
    for i, c in enumerate(df.columns):
        present, integers, numbers = counts[f"p{i}"], counts[f"i{i}"], counts[f"n{i}"]
        if present and integers == present:
            types[c] = "bigint"
        elif present and numbers == present:
            types[c] = "double"
        else:
            types[c] = "string"
    return types


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    missing_tokens=MISSING_TOKENS,
    order_column: str | None = None,
) -> DataFrame:
    """Read headered CSV at ``path`` (a file or a folder of part files).

    Missing-value tokens become NULL. Column types come from ``schema`` when
    given (columns matched by name), otherwise from ``infer_types``. With
    ``order_column``, a sortable column of that name records each line's place
    in the files (file path, split offset, row id), so a file without a key
    still has a head, a tail and a first row among repeats.
    """
    raw = _as_text(spark, path, order_column)
    keep = [order_column] if order_column is not None else []
    data = [c for c in raw.columns if c not in keep]
    text = _missing_to_null(raw, data, keep, missing_tokens)
    if schema is not None:
        types = {f.name: f.dataType.simpleString() for f in schema.fields}
    else:
        types = infer_types(text.select(*[F.col(f"`{c}`") for c in data]))
    typed = [F.trim(F.col(f"`{c}`")).cast(types[c]).alias(c) if types[c] != "string" else F.col(f"`{c}`") for c in data]
    return text.select(*typed, *[F.col(f"`{c}`") for c in keep])
