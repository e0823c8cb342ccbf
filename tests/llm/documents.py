"""Documents that tests build, and sorted rows to compare."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark: SparkSession, texts: dict[int | None, str | None] | list[tuple], source: str | None = "a") -> DataFrame:
    """One row for each (doc_id, text) or (doc_id, text, source)."""
    rows = [row if len(row) == 3 else (*row, source) for row in (texts.items() if isinstance(texts, dict) else texts)]
    return spark.createDataFrame([(i, t, "en", s, None if t is None else len(t)) for i, t, s in rows], SCHEMA)


def sorted_rows(df: DataFrame) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=repr)
