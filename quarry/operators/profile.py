"""Per-column profiles: missing and present counts, stored types, numbers kept as text.

Each profile is a single aggregation over the table (one scan, partial aggregates
per task) that is then unpivoted to one row per column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from quarry.functions.numbers import integer_text, is_missing, numeric_text
from quarry.functions.text import column
from quarry.sources.literals import literal_rows


def _types(df: DataFrame) -> dict[str, object]:
    return {f.name: f.dataType for f in df.schema.fields}


def missing_counts(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per column: ``column_name``, ``rows`` (table rows) and ``missing``.

    Missing means NULL, or NaN in a floating-point column; empty text is a value.
    """
    columns = list(columns or df.columns)
    types = _types(df)
    aggs = [F.count(F.lit(1)).alias("__rows")] + [
        F.count_if(is_missing(column(c), types[c])).alias(f"m{i}") for i, c in enumerate(columns)
    ]
    wide = df.agg(*aggs)
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"m{i}").alias("missing")) for i, c in enumerate(columns)])
    return wide.select(F.col("__rows").alias("rows"), F.inline(pairs)).select("column_name", "rows", "missing")


def present_counts(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per column: ``column_name`` and ``present`` (neither NULL nor NaN)."""
    counts = missing_counts(df, columns)
    return counts.select("column_name", (F.col("rows") - F.col("missing")).alias("present"))


def column_types(spark: SparkSession, df: DataFrame) -> DataFrame:
    """One row per column of ``df``: 1-based ``position``, ``column_name`` and ``data_type``.

    Read from the table's schema, so no data is scanned.
    """
    rows = [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)]
    return literal_rows(spark, rows, ["position", "column_name", "data_type"], ["int", "string", "string"])


def text_number_profile(df: DataFrame, table_name: str) -> DataFrame:
    """For each string column, how many values are blank, integer text or decimal text.

    ``number_type`` says what the column could be converted to: 'bigint' when
    every non-blank value is an integer (and one exists), 'double' when every
    non-blank value is a number but not all are integers, else 'string'.
    """
    text_columns = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
    aggs = []
    for i, c in enumerate(text_columns):
        value = column(c)
        blank = value.isNotNull() & (F.trim(value) == F.lit(""))
        solid = value.isNotNull() & (F.trim(value) != F.lit(""))
        aggs += [
            F.count(value).alias(f"p{i}"),
            F.count_if(blank).alias(f"b{i}"),
            F.count_if(solid & integer_text(value)).alias(f"i{i}"),
            F.count_if(solid & numeric_text(value)).alias(f"n{i}"),
        ]
    if not text_columns:
        return literal_rows(
            df.sparkSession,
            [],
            ["table_name", "column_name", "present", "blank", "integer", "numeric", "number_type"],
            ["string", "string", "bigint", "bigint", "bigint", "bigint", "string"],
        )
    wide = df.agg(*aggs)
    entries = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"p{i}").alias("present"),
                F.col(f"b{i}").alias("blank"),
                F.col(f"i{i}").alias("integer"),
                F.col(f"n{i}").alias("numeric"),
            )
            for i, c in enumerate(text_columns)
        ]
    )
    profile = wide.select(F.inline(entries))
    solid_count = F.col("present") - F.col("blank")
    number_type = (
        F.when((F.col("present") > F.col("blank")) & (F.col("integer") == solid_count), F.lit("bigint"))
        .when(F.col("numeric") == solid_count, F.lit("double"))
        .otherwise(F.lit("string"))
    )
    return profile.select(
        F.lit(table_name).alias("table_name"),
        "column_name",
        "present",
        "blank",
        "integer",
        "numeric",
        number_type.alias("number_type"),
    )
