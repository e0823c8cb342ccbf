"""Finding documents whose sets of word shingles are nearly equal.

Sets are compared by signature trees. A tree's leaves are documents, each with its set
size and a bitmap of its hashed shingles; inner nodes hold the combined bitmap and the
size range of what lies below. Two trees are walked together from the top: common bits
bound the shingles that any two documents below can share, and node pairs that cannot
reach the wanted similarity are left out with everything beneath them. So are nodes
whose documents are linked already. The pairs left over are compared exactly.

A tree holds a bounded group of documents. Equal sets are merged first. Then groups come
from min-hashes, cut into bands: two documents with equal min-hashes in any band meet.
The bands are chosen so that of links at the least similarity, one in a billion meets
nowhere. In the
first pass each document goes to one group, which joins up most copies; the second
examines every group whose documents are not joined yet, and there only documents of
different components, so that a large group of copies costs no more than its size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from quarry.llm.components import connected_components
from quarry.sources.tables import write_version

MIN_HASHES = 320
LARGEST_LOSS = 1e-9
TREE_DOCUMENTS = 1000
PAIR_WORDS = 1 << 20
"""Bitmap words of node pairs that are compared in one step."""
COMPARED_AT_ONCE = 256
MIXED = -1
"""Stands for the component of a node whose documents belong to several."""

_SEEDS = np.random.default_rng(20).integers(1, 2**32, size=(2, MIN_HASHES), dtype=np.uint32)
_STEP = np.uint64(0x9E3779B97F4A7C15)


def _mixed(values: np.ndarray) -> np.ndarray:
    """64-bit finaliser: every input bit changes every output bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def shingles(text: str | None, length: int = 3) -> np.ndarray:
    """Sorted distinct hashes (uint64) of the text's runs of ``length`` words.

    Words are runs without ASCII white space, A-Z in lower case. A text with fewer words
    is one shingle; without words there is none.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return np.zeros(0, dtype=np.uint64)
    hashes = np.fromiter(map(xxh3_64_intdigest, words), dtype=np.uint64, count=len(words))
    length = min(length, len(words))
    runs = np.full(len(words) - length + 1, length, dtype=np.uint64)
    for i in range(length):
        runs = _mixed(runs * _STEP + hashes[i : i + len(runs)])
    return np.unique(runs)


def rows_in_band(percent: int) -> int:
    """The most min-hashes in a band with which links at the least similarity are practically never lost."""
    lost = {rows: (1 - (percent / 100) ** rows) ** (MIN_HASHES // rows) for rows in range(1, 33)}
    return max((rows for rows, loss in lost.items() if loss <= LARGEST_LOSS), default=1)


def band_keys(found: np.ndarray, rows: int) -> np.ndarray:
    """A key for each band of ``rows`` min-hashes of a non-empty set."""
    low = (found >> np.uint64(32)).astype(np.uint32)
    smallest = np.full(MIN_HASHES, 2**32 - 1, dtype=np.uint32)
    for start in range(0, len(low), 512):
        part = (low[start : start + 512, None] ^ _SEEDS[0]) * (_SEEDS[1] | np.uint32(1))
        smallest = np.minimum(smallest, (part ^ (part >> np.uint32(15))).min(axis=0))
    bands = MIN_HASHES // rows
    keys = np.arange(bands, dtype=np.uint64)
    for row in smallest[: bands * rows].reshape(bands, rows).T.astype(np.uint64):
        keys = _mixed(keys * _STEP + row)
    return keys


def _sketches(batches: Iterator[pa.RecordBatch], length: int, band: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text in batch.column("text"):
            found = shingles(text.as_py(), length)
            total = int(_mixed(found).sum(dtype=np.uint64)) if len(found) else 0
            first = int(np.bitwise_xor.reduce(found)) if len(found) else 0
            keys = band_keys(found, band).view(np.int64) if len(found) else np.zeros(0, dtype=np.int64)
            rows.append((len(found), total - 2**63, first - 2**63, keys))
        sizes, totals, firsts, keys = zip(*rows) if rows else ((), (), (), ())
        columns = [pa.array(sizes, pa.int64()), pa.array(totals, pa.int64()), pa.array(firsts, pa.int64()), pa.array(keys, pa.list_(pa.int64()))]
        kept = [batch.column("doc_id"), batch.column("text_hash")]
        yield pa.RecordBatch.from_arrays([*kept, *columns], ["doc_id", "text_hash", "n_shingles", "f1", "f2", "keys"])


class SignatureTree:
    """A binary tree over documents; node i has the children 2i and 2i + 1, and the leaves start at ``width``."""

    def __init__(self, sets: list[np.ndarray], members: np.ndarray, component: np.ndarray, width: int, bits: int):
        self.members = members
        self.bitmaps = np.zeros((2 * width, bits // 64), dtype=np.uint64)
        self.low = np.full(2 * width, np.iinfo(np.int32).max, dtype=np.int64)
        self.high = np.zeros(2 * width, dtype=np.int64)
        self.excess = np.zeros(2 * width, dtype=np.int64)
        self.component = np.full(2 * width, MIXED)
        for leaf, member in enumerate(members, width):
            at = np.unique(sets[member] % np.uint64(bits))
            np.bitwise_or.at(self.bitmaps[leaf], (at // 64).astype(np.int64), np.uint64(1) << at % np.uint64(64))
            self.low[leaf] = self.high[leaf] = len(sets[member])
            self.excess[leaf] = len(sets[member]) - len(at)  # shingles that share a bit with another
            self.component[leaf] = component[member]
        while width > 1:
            left, right = slice(width, 2 * width, 2), slice(width + 1, 2 * width, 2)
            level = slice(width // 2, width)
            self.bitmaps[level] = self.bitmaps[left] | self.bitmaps[right]
            self.low[level] = np.minimum(self.low[left], self.low[right])
            self.high[level] = np.maximum(self.high[left], self.high[right])
            self.excess[level] = np.maximum(self.excess[left], self.excess[right])
            self.component[level] = np.where(self.component[left] == self.component[right], self.component[left], MIXED)
            width //= 2

    def may_link(self, nodes: np.ndarray, other: SignatureTree, at: np.ndarray, percent: int) -> np.ndarray:
        """For each of ``nodes`` and the other's node ``at`` the same place: can documents below them form a new link?"""
        low, high = np.maximum(self.low[nodes], other.low[at]), np.minimum(self.high[nodes], other.high[at])
        joined = (self.component[nodes] == other.component[at]) & (self.component[nodes] != MIXED)
        possible = (high > 0) & (100 * high >= percent * low) & ~joined
        left = np.flatnonzero(possible)
        step = max(1, PAIR_WORDS // self.bitmaps.shape[1])
        for start in range(0, len(left), step):
            i = left[start : start + step]
            a, b = nodes[i], at[i]
            common = np.bitwise_count(self.bitmaps[a] & other.bitmaps[b]).sum(axis=1, dtype=np.int64)
            common += np.minimum(self.excess[a], other.excess[b])
            possible[i] = (100 + percent) * common >= percent * (self.low[a] + other.low[b])
        return possible


def linked_pairs(sets: list[np.ndarray], group: np.ndarray, component: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that join up all sets with an intersection of at least ``percent`` % of the union.

    ``group`` is 0 or 1 for each set. If both occur, only links between the two groups are
    sought, else links within the one. A link between sets that are joined already, to
    begin with those of the same ``component``, is left out.
    """
    sizes = np.array([len(s) for s in sets])
    _, joined, held = np.unique(component, return_inverse=True, return_counts=True)
    order = np.lexsort((sizes, np.where(held[joined] > 1, joined, MIXED)))  # components side by side, single sets before them
    bits = 1 << int(np.clip(16 * np.median(sizes), 256, 1 << 18)).bit_length() - 1
    members = [order[group[order] == g] for g in np.unique(group)]
    width = 1 << (max(map(len, members)) - 1).bit_length()
    trees = [SignatureTree(sets, own, joined, width, bits) for own in members]
    first, second = trees[0], trees[-1]

    a = b = np.ones(1, dtype=np.int64)
    while True:
        possible = first.may_link(a, second, b, percent)
        a, b = a[possible], b[possible]
        if width == 1:
            break
        a, b = np.concatenate([2 * a, 2 * a, 2 * a + 1, 2 * a + 1]), np.concatenate([2 * b, 2 * b + 1, 2 * b, 2 * b + 1])
        if first is second:
            a, b = a[a <= b], b[a <= b]
        width //= 2

    x, y = first.members[a - len(first.low) // 2], second.members[b - len(second.low) // 2]
    found = []
    while len(x):
        for i, j in zip(x[:COMPARED_AT_ONCE].tolist(), y[:COMPARED_AT_ONCE].tolist()):
            if joined[i] == joined[j]:
                continue
            common = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
            if 100 * common >= percent * (len(sets[i]) + len(sets[j]) - common):
                found.append((i, j))
                joined[joined == joined[j]] = joined[i]
        x, y = x[COMPARED_AT_ONCE:], y[COMPARED_AT_ONCE:]
        apart = joined[x] != joined[y]
        x, y = x[apart], y[apart]
    return found


def _links(groups: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links within every group of ``groups`` (g1, g2, g3, part, row, component): a, b."""

    def compare(table: pa.Table) -> pa.Table:
        rows = table.column("row").to_pylist()
        found = [np.frombuffer(s.as_py(), dtype="<u8") for s in table.column("shingles")]
        pairs = linked_pairs(found, table.column("part").to_numpy(), table.column("component").to_numpy(), percent)
        return pa.table({name: pa.array([rows[pair[i]] for pair in pairs], pa.int64()) for i, name in enumerate("ab")})

    return groups.join(sets, "row").groupBy("g1", "g2", "g3").applyInArrow(compare, "a long, b long")


def open_groups(members: DataFrame, joined: DataFrame) -> DataFrame:
    """Groups in which all documents of different components meet: g1, g2, g3, part, row, component.

    ``members`` (key, row) holds what to compare, ``joined`` (node, component_id) what is
    joined already. Keys with a single component need no group. A component too large for
    one tree is cut into tiles of its own, which meet the key's other tiles but not each
    other; the smaller components share tiles, and every two of these meet.
    """
    named = members.join(joined, members["row"] == joined["node"], "left")
    named = named.select("key", "row", F.coalesce("component_id", "row").alias("component"))
    still_open = named.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    named = write_version(named.join(still_open.select("key"), "key"), "open_shingle_groups")

    sizes = named.groupBy("key", "component").agg(F.count("*").alias("n"))
    sizes = sizes.withColumn("owner", F.when(F.col("n") > TREE_DOCUMENTS, F.col("component")).otherwise(-1))
    owners = sizes.groupBy("key", "owner").agg(F.ceil(F.sum("n") / TREE_DOCUMENTS).alias("tiles"))
    tiles = owners.select("key", F.explode(F.transform(F.sequence(F.lit(0), F.col("tiles") - 1), lambda i: F.struct(F.col("owner"), i.alias("tile")))).alias("at"))
    pairs = tiles.withColumnRenamed("at", "g2").join(tiles.withColumnRenamed("at", "g3"), "key")
    pairs = pairs.where("g2 <= g3 AND (g2.owner = -1 OR g2.owner <> g3.owner)")
    sides = F.explode(F.array_distinct(F.array("g2", "g3"))).alias("at")
    meetings = pairs.select("key", "g2", "g3", sides).withColumn("part", F.when(F.col("at") == F.col("g2"), 0).otherwise(1))

    placed = named.join(sizes.select("key", "component", "owner"), ["key", "component"]).join(owners, ["key", "owner"])
    placed = placed.withColumn("at", F.struct("owner", F.pmod(F.xxhash64("row"), "tiles").alias("tile")))
    return placed.join(meetings, ["key", "at"]).select(F.col("key").alias("g1"), "g2", "g3", "part", "row", "component")


def similar_documents(documents: DataFrame, length: int = 5, percent: int = 80) -> DataFrame:
    """Group documents linked by similar shingle sets: doc_id, n_shingles, component_id.

    Two documents link if their sets' intersection is at least ``percent`` % of the union;
    ``component_id`` is the smallest doc_id reachable by links, the document's own
    included. Texts without words have no shingles and link with nothing. There is a row
    for each input row, and every row is a document of its own, also where a doc_id
    repeats or is NULL (a component without any doc_id has none).
    """
    rows = documents.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    schema = "doc_id long, text_hash long, n_shingles long, f1 long, f2 long, keys array<long>"
    sketches = rows.withColumn("doc_id", F.col("doc_id").cast("long")).mapInArrow(lambda batches: _sketches(batches, length, rows_in_band(percent)), schema)
    sketches = write_version(sketches.withColumn("row", F.monotonically_increasing_id()), "shingle_sketches")

    # Equal sets are merged: the first row stands for all.
    equal = sketches.where("n_shingles > 0").groupBy("f1", "f2").agg(F.min("row").alias("row"), F.min("doc_id").alias("smallest"))
    equal = write_version(equal, "equal_shingle_sets")
    chosen = sketches.join(equal.select("row"), "row")
    keyed = chosen.select("row", F.explode("keys").alias("key"))
    shared = keyed.groupBy("key").agg(F.min("row").alias("leader"), F.max("row").alias("last")).where("leader < last")
    members = write_version(keyed.join(shared.drop("last"), "key"), "shingle_groups")

    def sets_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shingles(text.as_py(), length).astype("<u8").tobytes() for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(found, pa.binary())], ["row", "shingles"])

    wanted = chosen.join(members.select("row").distinct(), "row").select("row", F.col("doc_id").alias("_doc"), F.col("text_hash").alias("_hash"))
    texts = rows.join(wanted, rows["doc_id"].eqNullSafe(F.col("_doc")) & (rows["text_hash"] == F.col("_hash"))).select("row", "text")
    sets = write_version(texts.mapInArrow(sets_of, "row long, shingles binary").dropDuplicates(["row"]), "shingle_sets")

    # First pass: each document beside the first one that it shares a key with.
    homes = members.groupBy("row").agg(F.min("leader").alias("g1")).where("g1 < row")
    sizes = homes.groupBy("g1").agg(F.ceil(F.count("*") / TREE_DOCUMENTS).alias("parts"))
    homes = homes.join(sizes, "g1").withColumn("g2", F.pmod(F.xxhash64("row"), "parts"))
    leaders = sizes.select(F.col("g1").alias("row"), "g1", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("g2"))
    groups = homes.select("row", "g1", "g2").union(leaders).withColumns({"g3": F.lit(0), "part": F.lit(0), "component": F.col("row")})
    links = write_version(_links(groups, sets, percent), "shingle_links")
    joined = connected_components(links)

    # Second pass: groups that still hold documents of different components.
    links = links.union(_links(open_groups(members, joined), sets, percent))
    joined = connected_components(links)

    label = F.coalesce("component_id", "row").alias("label")
    labelled = equal.join(joined, equal["row"] == joined["node"], "left").select("f1", "f2", "smallest", label)
    smallest = labelled.groupBy("label").agg(F.min("smallest").alias("component_id"))
    labelled = labelled.join(smallest, "label").select(F.col("f1").alias("_f1"), F.col("f2").alias("_f2"), "component_id")
    same = (F.col("n_shingles") > 0) & (F.col("f1") == F.col("_f1")) & (F.col("f2") == F.col("_f2"))
    alone = F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.col("component_id"))
    return sketches.join(labelled, same, "left").select("doc_id", "n_shingles", alone.alias("component_id"))


def without_near_copies(documents: DataFrame, length: int = 5, percent: int = 80) -> DataFrame:
    """One document of each group of ``similar_documents``: the one with the smallest doc_id.

    Columns stay as they are. Rows that share a doc_id stay or go together, and rows
    without a doc_id stay.
    """
    grouped = similar_documents(documents, length, percent)
    copies = grouped.where("doc_id <> component_id").select(F.col("doc_id").alias("_copy")).distinct()
    return documents.join(copies, documents["doc_id"] == copies["_copy"], "left_anti")
