"""Finding the smallest sets of columns that tell all rows of a table apart.

Two rows that agree in some columns rule out every set within these columns. So a key must
hold, for each such pair, a column in which the pair differs. The search goes back and forth:
from the pairs seen so far follow the smallest sets that tell them apart; the table is
searched for rows that agree in one of these sets; such rows are further pairs. It ends when
no set finds any. Only sets of columns are kept on the driver. Each search covers all rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.text import column as named
from quarry.sources.tables import write_version

SETS_AT_ONCE = 128
"""Sets that one pass over the rows searches for."""

PAIRS_OF_A_SET = 100
"""Pairs that a pass returns for each set, to rule out other sets as well. One would do."""


def smallest_sets(differences: list[int]) -> list[int]:
    """All smallest sets that share a column with every one of ``differences``. Sets are bit masks."""
    found = [0]
    for difference in sorted(set(differences), key=int.bit_count):
        hit = [s for s in found if s & difference]
        bits = [1 << i for i in range(difference.bit_length()) if difference >> i & 1]
        grown = {s | bit for s in found if not s & difference for bit in bits}
        # A grown set is needed only if it contains none that hits already. Grown sets never contain each other.
        found = hit + [s for s in grown if not any(h & s == h for h in hit)]
    return found


def largest_sets(sets: set[int]) -> list[int]:
    """The sets that no other one contains."""
    kept: list[int] = []
    for s in sorted(sets, key=int.bit_count, reverse=True):
        if not any(s & k == s for k in kept):
            kept.append(s)
    return kept


def _agreeing(rows: DataFrame, sets: list[int], columns: int) -> dict[int, set[int]]:
    """For each of the sets in which rows agree, the columns in which some of these rows agree.

    ``rows`` has a number for each row and the hashes of its values.
    """
    members = F.array(*[F.array(*[F.lit(i) for i in range(columns) if s >> i & 1]).cast("array<int>") for s in sets])

    def key(places, i):
        values = F.transform(places, lambda place: F.get("hashes", place))
        return F.struct(i.alias("set"), F.xxhash64(values).alias("k1"), F.xxhash64(F.lit(1), values).alias("k2"))

    keyed = rows.select("row", F.explode(F.transform(members, key)).alias("key")).select("row", "key.*")
    alike = keyed.groupBy("set", "k1", "k2").agg(F.min("row").alias("row"), F.max("row").alias("other")).filter("row < other")
    rank = F.row_number().over(Window.partitionBy("set").orderBy("k1"))
    pairs = alike.withColumn("rank", rank).filter(F.col("rank") <= PAIRS_OF_A_SET).select("set", "row", "other")
    others = rows.select(F.col("row").alias("other"), F.col("hashes").alias("other_hashes"))
    same = F.zip_with("hashes", "other_hashes", lambda a, b: (a == b).cast("string"))
    found: dict[int, set[int]] = {}
    for i, agreement in pairs.join(rows, "row").join(others, "other").select("set", F.array_join(same, " ")).distinct().collect():
        found.setdefault(sets[i], set()).add(sum(1 << place for place, equal in enumerate(agreement.split()) if equal == "true"))
    return found


def unique_column_sets(df: DataFrame) -> list[list[str]]:
    """All smallest sets of columns in which no two different rows of ``df`` agree.

    Rows that are equal in all columns count once. NULL equals NULL, and NaN equals NaN. A
    table with fewer than two different rows has the empty set alone. Values are compared by
    two 64-bit hashes of each set. The number of such sets may grow exponentially with the
    columns, whatever the rows.
    """
    hashes = F.array(*[F.xxhash64(named(c)) for c in df.columns])
    rows = write_version(df.distinct().select(hashes.alias("hashes"), F.monotonically_increasing_id().alias("row")), "row_hashes")
    every = (1 << len(df.columns)) - 1
    agreed: list[int] = []
    unique: set[int] = set()
    open_sets = [1 << i for i in range(len(df.columns))] if df.columns else []
    while True:
        found = _agreeing(rows, open_sets[:SETS_AT_ONCE], len(df.columns)) if open_sets else {}
        unique |= set(open_sets[:SETS_AT_ONCE]) - found.keys()
        agreed = largest_sets({*agreed, *(s for sets in found.values() for s in sets)})
        candidates = smallest_sets([every & ~s for s in agreed])
        open_sets = sorted((s for s in candidates if s not in unique), key=int.bit_count)
        if not open_sets:
            return [[c for i, c in enumerate(df.columns) if s >> i & 1] for s in candidates]
