"""Column expressions over raw text whose rules are stated for ASCII: white space, letter case and words."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

ASCII_WHITE = " \t\n\x0b\f\r"
WORD = r"[^\x20\x09-\x0D]+"


def trim_ascii(text: Column) -> Column:
    """``text`` without ASCII white space at its ends."""
    return F.btrim(text, F.lit(ASCII_WHITE))


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character kept.

    ``lower`` would also change other letters, so it serves only texts that are all ASCII.
    """
    changed = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(changed)


def word_count(text: Column) -> Column:
    """Number of words (runs without ASCII white space) as long; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")
