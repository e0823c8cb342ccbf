"""Prepare a corpus for training: reject poor documents, drop repeated lines and near copies, mix the sources, encode.

Every stage takes the session, the documents that the stage before it kept, and the
folder of the tables. ``run`` stores the rows after each stage on shared storage, so a
lost executor costs no more than the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import bpe_codec, host_rules, line_dedup, mixing, shingle_join
from quarry.llm.bpe_pieces import read_tokenizer
from quarry.sources.tables import read_table, write_version

TOKENIZER = "byte_bpe_50k.json"


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules, their hosts' records considered."""
    return host_rules.acceptable_documents(docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the long lines that five or more of them hold, but for one document each."""
    kept = line_dedup.drop_repeated_lines(docs).select(*docs.columns)
    return kept.withColumn("n_chars", F.char_length("text").cast("long"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares four fifths of its five-word shingles."""
    return shingle_join.without_near_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents left out or repeated so that the sources have their target weights."""
    return mixing.mixed_documents(docs)


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with their token ids, and the text as decoded from these."""
    both = bpe_codec.encode_and_decode("text", read_tokenizer(TOKENIZER))
    return docs.select("doc_id", "lang", "source", both.alias("both")).select("doc_id", "lang", "source", "both.ids", "both.text")


STAGES = [
    ("quality rules", apply_quality_rules),
    ("line dedup", drop_repeated_lines),
    ("near copies", drop_near_copies),
    ("source mix", mix_sources),
    ("token ids", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` under ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_version(stage(spark, docs, sf_dir), "corpus_" + name.replace(" ", "_"))
    return docs
