"""Hash trees over a table, which prove that a row belongs to the table and is unchanged.

Rows are leaves. Each group of rows has a tree of its own, and a tree over the groups gives
the one root that stands for the table. Every three neighbouring nodes have a parent: the
SHA-256 of their digests, joined as text.

Aligned blocks of 729 leaves are hashed on their own. A block keeps each of its levels as
one string of digests, so a parent is the hash of a substring of fixed width, and a node's
siblings are the substrings beside it. The blocks' roots are the leaves of the next round.
A group of any size is spread over its blocks, and only digests are shuffled, never texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.sources.tables import write_version

FANOUT = 3
LEVELS = 6
BLOCK = FANOUT**LEVELS
DIGEST = 64
"""Characters of a digest in hexadecimal."""

PARTITION_BITS = 33
"""``monotonically_increasing_id`` counts rows in the lower bits and partitions above them."""


def leaf_digest(*values: Column | str) -> Column:
    """SHA-256 of the values in a row: each as its length in bytes, a colon and itself, or ``-`` if NULL.

    The lengths keep rows apart whose values only join to the same text.
    """

    def written(value: Column | str) -> Column:
        text = (F.col(value) if isinstance(value, str) else value).cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(written, values)), 256)


def folded_root(leaf: Column, path: Column) -> Column:
    """The root that ``leaf`` leads to when hashed with the siblings on its ``path``."""
    return F.aggregate(path, leaf, lambda digest, beside: F.sha2(F.concat(beside["left"], digest, beside["right"]), 256))


def sibling_digests(path: Column) -> Column:
    """All siblings on a ``path`` as one text, from the leaf's level up, left to right."""
    return F.array_join(F.transform(path, lambda beside: F.concat(beside["left"], beside["right"])), "")


def _placed(nodes: DataFrame, order: list[str]) -> DataFrame:
    """``nodes`` with their place in their tree (from 0) and the tree's number of nodes.

    The nodes are sorted over all tasks and numbered within each; a tree's places follow
    from its number of nodes in the tasks before.
    """
    keys = [F.col(name).asc_nulls_first() for name in ("tree", *order, "digest")]
    at = F.monotonically_increasing_id()
    nodes = write_version(nodes.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("at", at), "merkle_nodes")
    part = F.shiftright("at", PARTITION_BITS)
    runs = nodes.groupBy(F.col("tree").alias("_tree"), part.alias("_part")).agg(F.min("at").alias("first"), F.count("*").alias("n"))
    tree = Window.partitionBy("_tree")
    before = F.sum("n").over(tree.orderBy("_part")) - F.col("n")
    runs = runs.select("_tree", "_part", (before - F.col("first")).alias("shift"), F.sum("n").over(tree).alias("total"))
    placed = nodes.join(runs, nodes["tree"].eqNullSafe(F.col("_tree")) & (part == F.col("_part")))
    return placed.withColumn("place", F.col("at") + F.col("shift")).drop("_tree", "_part", "shift", "at")


def _is_top(level: Column) -> Column:
    """Whether a level is its tree's single node. Above it nothing is hashed."""
    return (F.col("total") <= BLOCK) & (F.octet_length(level) == DIGEST)


def _parents(level: Column) -> Column:
    width = FANOUT * DIGEST
    runs = F.sequence(F.lit(0), ((F.octet_length(level) - 1) / width).cast("int"))
    hashed = F.transform(runs, lambda i: F.sha2(level.substr(i * width + 1, F.lit(width)), 256))
    return F.when(_is_top(level), level).otherwise(F.array_join(hashed, "").cast("binary"))


def _blocks(nodes: DataFrame) -> DataFrame:
    """Aligned blocks of ``nodes``, stored with the digests of all their levels: tree, block, total, rows, levels."""
    node = F.struct("place", "digest", "row")
    rows = F.sort_array(F.collect_list(node))  # places differ
    blocks = nodes.groupBy("tree", F.floor(F.col("place") / BLOCK).alias("block")).agg(F.first("total").alias("total"), rows.alias("rows"))
    leaves = F.array_join(F.col("rows.digest"), "").cast("binary")
    grown = F.aggregate(
        F.sequence(F.lit(1), F.lit(LEVELS)),
        F.array(leaves),
        lambda levels, _: F.concat(levels, F.array(_parents(F.element_at(levels, -1)))),
    )
    return write_version(blocks.withColumn("levels", grown), "merkle_blocks")


def _grow(nodes: DataFrame) -> list[DataFrame]:
    """Blocks over ``nodes``, then over these blocks' roots, until each tree has one block."""
    tables = [_blocks(nodes)]
    most = tables[0].agg(F.max("total")).first()[0] or 0
    while most > BLOCK:
        most = -(-most // BLOCK)
        root = F.element_at("levels", -1).cast("string")
        total = F.ceil(F.col("total") / BLOCK)
        tables.append(_blocks(tables[-1].select("tree", F.col("block").alias("place"), total.alias("total"), root.alias("digest"), F.lit(0).alias("row"))))
    return tables


def _tops(tables: list[DataFrame]) -> DataFrame:
    """Every tree's root: tree, top."""
    return tables[-1].select("tree", F.element_at("levels", -1).cast("string").alias("top"))


def _path(place: Column) -> Column:
    """Siblings of the node at ``place`` of a block on each of the block's levels, as an array of (left, right)."""
    widths = F.array(*[F.lit(FANOUT**k) for k in range(LEVELS)])

    def beside(k: Column) -> Column:
        level, node = F.get("levels", k), (place / F.get(widths, k)).cast("int")
        first = node - node % FANOUT
        left = level.substr(first * DIGEST + 1, (node - first) * DIGEST)
        right = level.substr((node + 1) * DIGEST + 1, (first + FANOUT - 1 - node) * DIGEST)
        return F.struct(left.cast("string").alias("left"), right.cast("string").alias("right"))

    hashed = F.filter(F.sequence(F.lit(0), F.lit(LEVELS - 1)), lambda k: ~_is_top(F.get("levels", k)))
    return F.transform(hashed, beside)


def _descend(tables: list[DataFrame], above: DataFrame) -> DataFrame:
    """The lowest nodes with their paths up to the root: tree, place, row, path and ``above``'s struct ``known``.

    ``above`` has a row for each tree: tree, place (0), path from the tree's top on, known.
    """
    for blocks in reversed(tables):
        above = above.select(F.col("tree").alias("_tree"), F.col("place").alias("_place"), F.col("path").alias("_path"), "known")
        joined = blocks.join(above, blocks["tree"].eqNullSafe(F.col("_tree")) & (F.col("block") == F.col("_place")))
        nodes = F.transform("rows", lambda node, i: F.struct(node["place"].alias("place"), node["row"].alias("row"), F.concat(_path(i), "_path").alias("path")))
        above = joined.select("tree", "known", F.explode(nodes).alias("node")).select("tree", "known", "node.*")
    return above


def with_proofs(leaves: DataFrame, group: str, order: str) -> DataFrame:
    """``leaves`` with subroot (their group's root), root (of all groups) and path, the siblings up to the root.

    ``leaves`` has a column ``leaf`` with each row's digest; its other columns stay, but for
    any of these three names. Leaves are ordered by ``order`` within their group, groups by
    name in bytes, NULL first in both; rows that share an ``order`` follow by digest. A
    group of one has its leaf as subroot. An empty table has no rows and no root.
    """
    leaves = leaves.drop("subroot", "root", "path")
    nodes = leaves.select(F.col(group).alias("tree"), F.col("leaf").alias("digest"), F.struct(*leaves.columns).alias("row"))
    trees = _grow(_placed(nodes, [f"row.{order}"]))
    groups = _tops(trees).select(F.lit(0).alias("tree"), F.col("top").alias("digest"), F.struct(F.col("tree").alias("group"), "top").alias("row"))
    over_groups = _grow(_placed(groups, ["row.group"]))
    no_path = F.array().cast("array<struct<left: string, right: string>>")
    start = _tops(over_groups).select("tree", F.lit(0).alias("place"), no_path.alias("path"), F.struct("top").alias("known"))
    known = F.struct(F.col("row.top").alias("subroot"), F.col("known.top").alias("root"))
    above = _descend(over_groups, start).select(F.col("row.group").alias("tree"), F.lit(0).alias("place"), "path", known.alias("known"))
    return _descend(trees, above).select("row.*", "known.*", "path")
