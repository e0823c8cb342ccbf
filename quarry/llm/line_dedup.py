"""Dropping lines that many documents repeat, keeping each such line in one document.

Lines travel as hashes, never as text. They are range-partitioned by hash and read in
order of document (latest first) and position, so the first rows of a hash are the
occurrence to keep. A line that a large part of all documents holds would fill one
task, so every hash is first cut into slices by document: a slice passes on its first
document and the number of its documents, which is enough to settle the rest, and at
most a few rows for each slice meet in the second pass. The verdict comes back as a
bitmap for each document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.text import lower_ascii, trim_ascii

SLICES = 256
WORD_BITS = 64


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def _row_keys(doc_id: Column, text: Column) -> list[Column]:
    """Identify a document also where ids are missing or repeat: equal rows may share a bitmap."""
    return [doc_id.alias("_doc"), F.xxhash64(text).alias("_text")]


def repeated_line_bitmaps(documents: DataFrame, min_length: int = 40, min_documents: int = 5) -> DataFrame:
    """Bitmaps of the lines to drop, for documents that lose any: _doc, _text (hash), dropped (array of long).

    Bit ``i % 64`` of element ``i // 64`` is set if line ``i`` goes; the array ends with
    the last line that goes. A line is compared without ASCII white space at its ends
    and with A-Z lower-cased, and counts from ``min_length`` characters on. If at least
    ``min_documents`` documents (rows) hold it, it stays only in the one with the largest
    ``doc_id`` (all its occurrences there; rows sharing that id all keep it).
    """
    line = lower_ascii(trim_ascii(F.col("line")))
    occurrences = (
        documents.select(*_row_keys(F.col("doc_id"), F.col("text")), F.posexplode(_lines(F.col("text"))).alias("position", "line"))
        .where(F.char_length("line") >= min_length)
        .select("_doc", "_text", "position", line.alias("line"))
        .where(F.char_length("line") >= min_length)
        # Two hashes: among trillions of lines, 64 bits alone would confuse some.
        .select(
            F.xxhash64("line").alias("h1"),
            F.xxhash64(F.lit(min_length), "line").alias("h2"),
            F.pmod(F.xxhash64("_doc", "_text"), F.lit(SLICES)).cast("int").alias("slice"),
            "_doc",
            "_text",
            "position",
        )
    )

    # First pass: the documents of a slice, latest first. dense_rank counts each document once.
    in_slice = Window.partitionBy("h1", "h2", "slice")
    latest_first = in_slice.orderBy(F.col("_doc").desc_nulls_last(), "_text")
    sliced = (
        occurrences.repartitionByRange("h1", "h2", "slice")
        .withColumn("place", F.dense_rank().over(latest_first))
        .withColumn("documents", F.max("place").over(in_slice))
        .withColumn("latest", F.first("_doc").over(latest_first))
    )
    # Enough documents in the slice alone: all but its latest are settled. The others are few for each slice.
    settled = (F.col("documents") >= min_documents) & ~F.col("_doc").eqNullSafe(F.col("latest"))
    lines = ["_doc", "_text", "position"]

    in_line = Window.partitionBy("h1", "h2")
    counted_once = F.when(F.col("place") == 1, F.col("documents"))
    open_rows = (
        sliced.where(~settled)
        .groupBy("h1", "h2", "slice", "_doc", "_text")
        .agg(F.collect_list("position").alias("positions"), F.min("place").alias("place"), F.first("documents").alias("documents"))
        .withColumn("all_documents", F.sum(counted_once).over(in_line))
        .withColumn("last_doc", F.max("_doc").over(in_line))
        .where((F.col("all_documents") >= min_documents) & ~F.col("_doc").eqNullSafe(F.col("last_doc")))
        .select("_doc", "_text", F.explode("positions").alias("position"))
    )
    dropped = sliced.where(settled).select(lines).unionByName(open_rows)

    word = (F.col("position") / WORD_BITS).cast("int")
    bit = F.expr(f"shiftleft(1L, position % {WORD_BITS})")
    words = dropped.repartition("_doc", "_text").groupBy("_doc", "_text", word.alias("word")).agg(F.bit_or(bit).alias("bits"))
    by_word = words.groupBy("_doc", "_text").agg(F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias("bits"))
    last = F.array_max(F.map_keys("bits"))
    dense = F.transform(F.sequence(F.lit(0), last), lambda w: F.coalesce(F.try_element_at("bits", w), F.lit(0).cast("long")))
    return by_word.select("_doc", "_text", dense.alias("dropped"))


def drop_repeated_lines(documents: DataFrame, min_length: int = 40, min_documents: int = 5) -> DataFrame:
    """Documents without their repeated lines, as ``repeated_line_bitmaps`` finds them.

    All rows and columns stay. ``text`` has the remaining lines, joined by line breaks
    ('' if none is left; a NULL text counts as one empty line and becomes ''), and two
    columns are added: n_lines (before dropping) and n_dropped. Columns of these names
    in the input are replaced.
    """
    bitmaps = repeated_line_bitmaps(documents, min_length, min_documents)
    doc, text = _row_keys(documents["doc_id"], documents["text"])
    keyed = documents.drop("n_lines", "n_dropped").withColumns({"_key_doc": doc, "_key_text": text})
    same = F.col("_key_doc").eqNullSafe(F.col("_doc")) & (F.col("_key_text") == F.col("_text"))
    joined = keyed.join(bitmaps, same, "left")

    def stays(_: Column, i: Column) -> Column:
        bits = F.try_element_at("dropped", (i / WORD_BITS).cast("int") + 1)
        return F.coalesce(F.getbit(bits, i % WORD_BITS), F.lit(0)) == 0

    lines = _lines(F.col("text"))
    kept = F.when(F.col("dropped").isNull(), lines).otherwise(F.filter(lines, stays))
    return (
        joined.withColumn("n_lines", F.size(lines).cast("long"))
        .withColumn("_kept", kept)
        .withColumn("n_dropped", F.col("n_lines") - F.size("_kept"))
        .withColumn("text", F.array_join("_kept", "\n"))
        .select(*[c for c in documents.columns if c not in ("n_lines", "n_dropped")], "n_lines", "n_dropped")
    )
