"""Column-level table rewrites: checked drops and renames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame


class MissingColumnError(ValueError):
    """Raised when an operator is asked to touch a column the table does not have."""


def require_columns(df: DataFrame, columns: Iterable[str]) -> None:
    """Raise ``MissingColumnError`` unless every named column exists (exact names)."""
    present = set(df.columns)
    absent = [c for c in columns if c not in present]
    if absent:
        raise MissingColumnError(f"columns not in table: {absent}; table has {df.columns}")


def drop_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Drop columns, failing on a name the table does not have.

    ``DataFrame.drop`` silently ignores unknown names; a cleaning step that drops
    the wrong column should stop instead.
    """
    columns = list(columns)
    require_columns(df, columns)
    return df.drop(*columns)


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns by mapping, failing on a name the table does not have."""
    require_columns(df, mapping.keys())
    return df.withColumnsRenamed(dict(mapping))
