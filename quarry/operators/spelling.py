"""Joining names that differ by a few typing errors.

Names that are one or two edits apart have a text in common that is left when up to as many
characters are deleted from each. So every name is indexed under these remains, and only
names that share one are compared. Unlike a comparison of all pairs, this grows with the
number of names; it also grows with the square of their length, which is small for names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.text import column as named


def deletions(text: Column, most: int) -> Column:
    """All texts that are left when up to ``most`` characters are deleted from ``text``, itself included."""

    def one_less(word: Column) -> Column:
        places = F.filter(F.sequence(F.lit(0), F.char_length(word)), lambda i: i > 0)
        return F.transform(places, lambda i: F.concat(word.substr(F.lit(1), i - 1), word.substr(i + 1, F.char_length(word))))

    latest = every = F.array(text)
    for _ in range(most):
        latest = F.array_distinct(F.flatten(F.transform(latest, one_less)))
        every = F.concat(every, latest)
    return F.array_distinct(every)


def closest_spellings(names: DataFrame, others: DataFrame, name: str, counterpart: str, most: int = 2) -> DataFrame:
    """For each of ``names``, the ``others`` that the fewest edits turn it into, at most ``most``: name, counterpart, edits.

    Both frames have one text column, without repeats. An edit inserts, deletes or replaces
    a character; all that need the same number of edits are returned. Equal names are 0
    edits apart. NULL matches nothing.
    """
    sides = [df.select(named(df.columns[0]).alias(alias)) for df, alias in ((names, name), (others, counterpart))]
    indexed = [df.withColumn("__left", F.explode(F.transform(deletions(named(alias), most), lambda text: F.xxhash64(text)))) for df, alias in zip(sides, (name, counterpart))]
    pairs = indexed[0].join(indexed[1], "__left").select(name, counterpart).distinct()
    # Texts that share a remain may still be up to twice as far apart.
    edits = F.levenshtein(named(name), named(counterpart), most)
    measured = pairs.withColumn("edits", edits).filter(F.col("edits") >= 0)
    fewest = measured.groupBy(F.col(name).alias("__name")).agg(F.min("edits").alias("__fewest"))
    found = measured.join(fewest, (F.col(name) == F.col("__name")) & (F.col("edits") == F.col("__fewest")))
    return found.select(name, counterpart, "edits")
