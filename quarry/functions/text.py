"""Text and date column expressions used by the cleaning steps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnLike = Column | str


def column(name: str) -> Column:
    """The column called exactly ``name``, even if it holds dots, spaces or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def _col(c: ColumnLike) -> Column:
    return column(c) if isinstance(c, str) else c


def to_day(value: ColumnLike) -> Column:
    """Calendar date of a timestamp without time zone; the time of day is dropped."""
    return F.to_date(_col(value))


def contains_ignoring_case(text: ColumnLike, needle: str, ignore_case: bool = True) -> Column:
    """True where ``text`` contains ``needle`` as a literal substring, ignoring case by default.

    Unlike a LIKE pattern, ``%`` and ``_`` in the needle match themselves.
    """
    if not ignore_case:
        return _col(text).contains(F.lit(needle))
    return F.lower(_col(text)).contains(F.lower(F.lit(needle)))


def split_at_first_comma(text: ColumnLike, trim: bool = False) -> tuple[Column, Column]:
    """Split at the first comma into (before, after), keeping spaces unless ``trim``.

    With no comma the result is (whole text, NULL); NULL gives two NULLs. Later
    commas stay in the second part.
    """
    c = _col(text)
    position = F.instr(c, ",")
    before = F.substring_index(c, ",", 1)
    after = F.when(position > 0, F.substr(c, position + F.lit(1)))
    if trim:
        return F.trim(before), F.trim(after)
    return before, after


def part_from_right(text: ColumnLike, n: int, max_parts: int | None = 4, commas_only: bool = False) -> Column:
    """The n-th part counted from the right, after turning commas into periods.

    The text is cut at every period (so existing periods split too). A part that
    does not exist or is empty gives NULL, and text with more than ``max_parts``
    parts gives NULL for every n, like a four-part object-name parser. With
    ``commas_only`` the text is cut at commas alone, so periods stay in their part.
    """
    if commas_only:
        parts = F.split(_col(text), ",", -1)
    else:
        parts = F.split(F.replace(_col(text), F.lit(","), F.lit(".")), r"\.", -1)
    part = F.nullif(F.try_element_at(parts, F.lit(-n)), F.lit(""))
    if max_parts is None:
        return part
    return F.when(F.size(parts) <= max_parts, part)


def recode_yes_no(flag: ColumnLike, ignore_case: bool = True) -> Column:
    """Spell out 'Y' and 'N' flags as 'Yes' and 'No'.

    Matching ignores trailing spaces and, by default, case; every other value,
    NULL included, passes through unchanged.
    """
    c = _col(flag)
    key = F.lower(F.rtrim(c)) if ignore_case else F.rtrim(c)
    yes, no = ("y", "n") if ignore_case else ("Y", "N")
    return F.when(key == F.lit(yes), F.lit("Yes")).when(key == F.lit(no), F.lit("No")).otherwise(c)
