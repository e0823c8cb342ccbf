"""Mixing the sources of a corpus to target weights.

The mix is a schedule of equal blocks of words. Each source has as many slots as it takes
to reach its target; a part-filled last block takes up a slot too. Laid end to end, the
sources' slots are places on a circle. Steps of the golden ratio around it fall evenly into
any stretch, and with a length that shares no factor with the number of places they reach
each place once. So every source gets all its slots, and every stretch of the schedule is
close to the wanted mixture. A source's slots are numbered, and the n-th takes the
source's n-th block, starting again after the last; the last slot takes only the words
still missing. The blocks cut the source's documents, shuffled by hash, into equal runs of
words, across document boundaries.

Positions within a source (of documents and of slots) are running counts. A source may
hold much of the corpus, so they are counted in parts and the parts' totals added up.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.text import word_count
from quarry.sources.tables import write_version

BLOCK_WORDS = 256
HASH_BUCKETS = 1024
SLOT_RUN = 16_384
CELL_PLACES = 256
GOLDEN_RATIO = (1 + math.sqrt(5)) / 2


def document_sizes(documents: DataFrame) -> DataFrame:
    """One stored row for each document: row (unique), doc_id, source, size in words (0 for NULL)."""
    sizes = documents.select("doc_id", "source", word_count(F.col("text")).alias("size"))
    return write_version(sizes.withColumn("row", F.monotonically_increasing_id()), "document_sizes")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (3, 1, 2), share: float = 1.5, repeats: int = 2) -> DataFrame:
    """Words that the mix should take from each source: source, source_no, source_size, target.

    Sources, in code point order with NULL last, have the ``weights`` in turn. Together
    they are to give ``share`` times all words, but none more than ``repeats`` times its
    own words; what a full source cannot give, the others give by weight. With sources
    ordered by how soon they are full, the common factor on the weights is the largest
    of (words still to give) / (weights still open).
    """
    by_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    in_order = Window.orderBy(F.col("source").asc_nulls_last())  # a row for each source
    turn = F.array(*map(F.lit, weights))
    numbered = by_source.withColumn("source_no", F.row_number().over(in_order) - 1)
    numbered = numbered.withColumn("weight", F.get(turn, F.col("source_no") % len(weights)))
    full_at = F.col("source_size") * repeats
    soonest = Window.orderBy(full_at / F.col("weight"), "source_no")
    given = F.coalesce(F.sum(full_at).over(soonest.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    open_weight = F.sum("weight").over(soonest.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.partitionBy()
    rate = (F.sum("source_size").over(everything) * share - given) / open_weight
    rated = numbered.withColumn("rate", rate).withColumn("factor", F.max("rate").over(everything))
    target = F.least(F.col("factor") * F.col("weight"), full_at.cast("double"))
    return rated.select("source", "source_no", "source_size", target.alias("target"))


def golden_step(places: int) -> int:
    """The first whole number from ``places`` / golden ratio on that shares no factor with ``places``."""
    step = round(places / GOLDEN_RATIO)
    while math.gcd(step, places) != 1:
        step += 1
    return step


def source_schedule(targets: DataFrame) -> DataFrame:
    """The slots of the mix: slot, source_no, block (the source's block to take) and limit (words to take from its start).

    The slots of a source take its target, rounded to whole words.
    """
    words, size = F.round("target").cast("long"), F.col("source_size")
    sources = targets.where(words > 0).select(
        "source_no",
        F.ceil(size / BLOCK_WORDS).alias("blocks"),
        F.expr("CAST(round(target) AS BIGINT) DIV source_size").alias("rounds"),
        (words % size).alias("rest"),
    )
    sources = sources.withColumn("slots", F.col("rounds") * F.col("blocks") + F.ceil(F.col("rest") / BLOCK_WORDS))
    total = sources.agg(F.sum("slots")).first()[0] or 0
    end = F.sum("slots").over(Window.orderBy("source_no"))  # a row for each source
    intervals = sources.withColumn("high", end).withColumn("low", F.col("high") - F.col("slots"))
    cells = F.sequence(F.floor(F.col("low") / CELL_PLACES), F.floor((F.col("high") - 1) / CELL_PLACES))
    intervals = intervals.withColumn("cell", F.explode(cells))

    places = max(total, 1)
    step = golden_step(places)
    upper, lower = F.floor(F.col("id") / 2**20), F.col("id") % 2**20  # slot * step alone could exceed a long
    place = (upper * (step * 2**20 % places) + lower * step) % places
    slots = targets.sparkSession.range(total).select(F.col("id").alias("slot"), place.alias("place"))
    slots = slots.withColumn("cell", F.floor(F.col("place") / CELL_PLACES)).join(intervals, "cell")
    slots = slots.where("place >= low AND place < high").withColumn("run", F.floor(F.col("slot") / SLOT_RUN))

    in_run = Window.partitionBy("source_no", "run").orderBy("slot")
    earlier = Window.partitionBy("source_no").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    runs = slots.groupBy("source_no", "run").count()
    runs = runs.select("source_no", "run", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("offset"))
    ranked = slots.withColumn("rank", F.row_number().over(in_run) - 1).join(runs, ["source_no", "run"])
    rank = F.col("rank") + F.col("offset")
    block = rank % F.col("blocks")
    missing = F.when(rank >= F.col("rounds") * F.col("blocks"), F.col("rest") - block * BLOCK_WORDS).otherwise(BLOCK_WORDS)
    return ranked.select("slot", "source_no", block.alias("block"), F.least(missing, F.lit(BLOCK_WORDS)).alias("limit"))


def document_blocks(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """The blocks that each document's words lie in: row, source_no, block, at (words of the block before), first_word (in the document), words."""
    shuffled = sizes.where("size > 0").join(targets, sizes["source"].eqNullSafe(targets["source"]))
    hashed = F.xxhash64("doc_id", "size")
    shuffled = shuffled.select("row", "source_no", "size", hashed.alias("hash"), F.pmod(hashed, F.lit(HASH_BUCKETS)).alias("bucket"))
    in_bucket = Window.partitionBy("source_no", "bucket").orderBy("hash", "row").rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("source_no").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    buckets = shuffled.groupBy("source_no", "bucket").agg(F.sum("size").alias("words"))
    buckets = buckets.select("source_no", "bucket", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("offset"))
    placed = shuffled.withColumn("end", F.sum("size").over(in_bucket)).join(buckets, ["source_no", "bucket"])
    placed = placed.withColumn("end", F.col("end") + F.col("offset")).withColumn("start", F.col("end") - F.col("size"))
    first, last = F.floor(F.col("start") / BLOCK_WORDS), F.floor((F.col("end") - 1) / BLOCK_WORDS)
    pieces = placed.withColumn("block", F.explode(F.sequence(first, last)))
    low = F.greatest("start", F.col("block") * BLOCK_WORDS)
    high = F.least("end", (F.col("block") + 1) * BLOCK_WORDS)
    at = low - F.col("block") * BLOCK_WORDS
    return pieces.select("row", "source_no", "block", at.alias("at"), (low - F.col("start")).alias("first_word"), (high - low).alias("words"))


def mix_sources(documents: DataFrame, weights: tuple[int, ...] = (3, 1, 2), share: float = 1.5, repeats: int = 2) -> tuple[DataFrame, DataFrame]:
    """Schedule the mix; returns (mix, taken).

    ``mix`` holds what each slot takes: slot, doc_id, first_word and words, to be read in
    slot order. ``taken`` has a row for each document, in no order: doc_id, source, size,
    source_size, target (of its source) and taken, its words in the mix with repeats, at
    most ``repeats`` times its size. Documents without words have size and taken 0. The
    same rows give the same mix again. Rows sharing a doc_id are documents of their own.
    """
    sizes = document_sizes(documents)
    targets = write_version(source_targets(sizes, weights, share, repeats), "source_targets")
    pieces = document_blocks(sizes, targets).join(source_schedule(targets), ["source_no", "block"]).where("at < limit")
    words = F.least(F.col("words"), F.col("limit") - F.col("at")).alias("words")
    pieces = write_version(pieces.select("slot", "row", "first_word", words), "source_mix")
    mix = pieces.join(sizes.select("row", "doc_id"), "row").select("slot", "doc_id", "first_word", "words")
    by_row = pieces.groupBy("row").agg(F.sum("words").alias("taken"))
    taken = sizes.join(targets.withColumnRenamed("source", "_source"), sizes["source"].eqNullSafe(F.col("_source"))).join(by_row, "row", "left")
    return mix, taken.select("doc_id", "source", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"))


def mixed_documents(documents: DataFrame, weights: tuple[int, ...] = (3, 1, 2), share: float = 1.5, repeats: int = 2) -> DataFrame:
    """Whole documents in the proportions of the mix, with the columns of ``documents``.

    A document comes as often as the mix takes its words, rounded up or down by a hash of
    its id so that a source's sum is kept; it may be left out or come ``repeats`` times.
    Rows sharing a doc_id come equally often; documents without words are left out.
    """
    _, taken = mix_sources(documents, weights, share, repeats)
    times = taken.groupBy(F.col("doc_id").alias("_doc_id")).agg(F.try_divide(F.sum("taken"), F.sum("size")).alias("times")).where("times > 0")
    rounding = F.pmod(F.xxhash64(F.lit("times"), "_doc_id"), F.lit(2**20)) / 2**20
    copies = times.select("_doc_id", F.floor(F.col("times") + rounding).cast("int").alias("_copies")).where("_copies > 0")
    joined = documents.join(copies, documents["doc_id"].eqNullSafe(copies["_doc_id"]))
    return joined.withColumn("_copy", F.explode(F.sequence(F.lit(1), "_copies"))).select(*documents.columns)
