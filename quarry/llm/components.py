"""Connected components of a link table, for links of any number and groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.sources.tables import write_version


def _to_smallest(edges: DataFrame) -> DataFrame:
    """Each edge (a, b) as (a, smallest b of this a), and each b linked to that smallest one."""
    smallest = edges.groupBy("a").agg(F.min("b").alias("smallest"))
    moved = edges.join(smallest, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("smallest").alias("b"))
    return moved.where("a > b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from every linked node: node, component_id.

    ``links`` has two long columns, one row for each link; direction, repeats and links of
    a node with itself do not matter. Nodes without links are absent. Every round moves
    links to smaller nodes, first those of larger neighbours, then those of smaller ones,
    until each node is linked to its component's smallest alone; the number of rounds
    grows with the logarithm of the longest chain. Links are stored after every round.
    """
    a, b = links.columns
    edges = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a > b").distinct()
    edges, before = write_version(edges, "component_links"), None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component_id")).union(edges.select("b", "b").distinct())
        before = state
        both = edges.union(edges.select("b", "a"))
        smallest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("smallest"))
        larger = edges.join(smallest.withColumnRenamed("a", "b"), "b").select("a", F.col("smallest").alias("b"))
        edges = write_version(_to_smallest(larger.where("a > b").distinct()), "component_links")
