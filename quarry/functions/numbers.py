"""Numeric column expressions.

All of them are built-in Spark expressions, so they stay inside whole-stage code
generation and behave the same with ANSI mode on or off.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType

ColumnLike = Column | str

# An optional sign and digits: the text a 64-bit integer column would hold.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
# A decimal number: optional sign, digits, an optional fraction (a period and
# digits) and an optional exponent.
DECIMAL_PATTERN = r"^[+-]?[0-9]+([.][0-9]+)?([eE][+-]?[0-9]+)?$"
# Number text as CSV readers accept it: also a bare fraction (".5") or a
# trailing period ("5.").
LOOSE_NUMBER_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def _col(c: ColumnLike) -> Column:
    return F.col("`" + c.replace("`", "``") + "`") if isinstance(c, str) else c


def percent(numerator: ColumnLike, denominator: ColumnLike) -> Column:
    """``numerator / denominator * 100`` as a double.

    NULL when either side is NULL or the denominator is zero, instead of the
    division error ANSI mode raises.
    """
    ratio = F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double"))
    return ratio * F.lit(100.0)


def whole_number(text: ColumnLike, strict: bool = True) -> Column:
    """Read digit text as a 64-bit integer.

    Surrounding spaces are ignored and empty text counts as 0, as an integer
    conversion in the source reports does. Other text that is not a whole number
    raises an error when ``strict`` (the default) and gives NULL otherwise.
    NULL stays NULL.
    """
    trimmed = F.trim(_col(text))
    parsed = trimmed.cast("long") if strict else trimmed.try_cast("long")
    return F.when(trimmed == F.lit(""), F.lit(0).cast("long")).otherwise(parsed)


def truncate_to_int(value: ColumnLike) -> Column:
    """Cast a number to a 32-bit integer, cutting the fraction toward zero.

    NaN becomes NULL rather than failing the cast.
    """
    c = _col(value)
    return F.when(F.isnan(c), F.lit(None)).otherwise(c).cast("int")


def nan_to_null(value: ColumnLike) -> Column:
    """Turn a floating-point NaN into NULL so that statistics skip it."""
    c = _col(value)
    return F.when(F.isnan(c), F.lit(None)).otherwise(c)


def is_missing(value: ColumnLike, data_type: DataType | None = None) -> Column:
    """True where the value is NULL, or NaN for a floating-point column."""
    c = _col(value)
    if isinstance(data_type, (DoubleType, FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def integer_text(text: ColumnLike) -> Column:
    """True where trimmed text is an optional sign and digits within 64-bit range."""
    trimmed = F.trim(_col(text))
    # the pattern rejects text cheaply; only digit text reaches the range check
    return trimmed.rlike(INTEGER_PATTERN) & trimmed.try_cast("long").isNotNull()


def numeric_text(text: ColumnLike, loose: bool = False) -> Column:
    """True where trimmed text is a decimal number (integers included).

    ``loose`` also accepts a bare fraction and a trailing period, as CSV readers do.
    """
    return F.trim(_col(text)).rlike(LOOSE_NUMBER_PATTERN if loose else DECIMAL_PATTERN)
