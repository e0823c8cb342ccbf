"""Quality rules whose borderline cases the document's host decides.

Two rules reject a document by itself: too few words, or mostly repeated passages. Two
weaker ones, many symbols and many repeated lines, also catch good pages such as price
lists. Whether they count depends on the company a page keeps: failures are counted by
host, a beta distribution is fitted to the hosts' rates, and each rate is drawn towards
it, strongly for hosts with few documents. Weak failures are excused at hosts that stand
out as clean: their drawn rate is low in itself, or less than half the distribution's mean.
Where all hosts fail alike, no host speaks for its pages, and weak failures count. A
document that fails no rule stays wherever it comes from.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.document_measures import measures
from quarry.sources.tables import write_version

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
MAX_SYMBOL_PERCENT = 4
MAX_DUPLICATE_LINE_PERCENT = 40
CLEAN_HOST_RATE = 0.05
CLEAN_SHARE_OF_MEAN = 0.5


def strongly_failed(m: Column) -> Column:
    """Too short, or too much of the text repeats."""
    return (m["n_words"] < MIN_WORDS) | (100 * m["n_repeat_words"] > MAX_REPEATED_PERCENT * m["n_words"])


def weakly_failed(m: Column) -> Column:
    """Many symbols among the characters, or many repeated lines among the lines."""
    many_symbols = 100 * m["n_symbols"] > MAX_SYMBOL_PERCENT * m["word_chars"]
    return many_symbols | (100 * m["n_dup_lines"] > MAX_DUPLICATE_LINE_PERCENT * m["n_lines"])


def host_rates(measured: DataFrame, host: str = "source") -> DataFrame:
    """Failure rate of every host after shrinkage: host, documents, failures, rate, bad (no clean host).

    The prior's mean is the share of all documents that fail; its strength follows, by
    moments, from how much the hosts' rates differ beyond chance. With one host, or no
    such difference, every host gets nearly the mean. NULL is a host of its own.
    """
    failed = (strongly_failed(F.col("measures")) | weakly_failed(F.col("measures"))).cast("long")
    hosts = measured.groupBy(F.col(host).alias("host")).agg(F.count("*").alias("documents"), F.sum(failed).alias("failures"))
    n, k = F.col("documents"), F.col("failures")
    total = hosts.agg(F.count("*").alias("hosts"), F.sum(n).alias("n"), F.sum(k).alias("k"), F.sum(n * n).alias("n2"), F.sum(k * k / n).alias("k2")).first()
    mean = total.k / total.n if total.n else 0.0
    chance = mean * (1 - mean)
    between = (total.k2 - total.n * mean**2 - (total.hosts - 1) * chance) / (total.n - total.n2 / total.n) if total.hosts > 1 else 0.0
    strength = chance / between - 1 if between > 0 else 1e6
    strength = min(max(strength, 1.0), 1e6)
    rated = hosts.withColumn("rate", (k + mean * strength) / (n + strength))
    return rated.withColumn("bad", F.col("rate") > max(CLEAN_HOST_RATE, CLEAN_SHARE_OF_MEAN * mean))


def judge(measured: DataFrame, hosts: DataFrame, host: str = "source") -> DataFrame:
    """``measured`` with base_failed and kept: False for strong failures, and for weak ones at bad hosts."""
    bad = hosts.where("bad").select(F.col("host").alias("_bad_host"), F.lit(True).alias("_bad"))
    joined = measured.join(bad, measured[host].eqNullSafe(F.col("_bad_host")), "left")
    m = F.col("measures")
    rejected = strongly_failed(m) | (weakly_failed(m) & F.coalesce("_bad", F.lit(False)))
    return joined.withColumns({"base_failed": strongly_failed(m), "kept": ~rejected}).drop("_bad_host", "_bad")


def with_measures(documents: DataFrame) -> DataFrame:
    """``documents`` with the struct ``measures`` of their texts, in place of any column of that name."""
    return documents.withColumn("measures", measures("text"))


def acceptable_documents(documents: DataFrame) -> DataFrame:
    """The documents that the rules and the failure rates of their hosts let pass, with their own columns.

    Texts are measured once; the documents without a strong failure are stored with their
    measures, and only those with a weak failure are joined with their hosts. Repeated
    rows are judged, and kept, each on its own.
    """
    document, m = F.struct(*documents.columns), F.col("measures")
    measured = documents.select(document.alias("document"), "source", measures("text").alias("measures"))
    measured = write_version(measured.withColumn("document", F.when(~strongly_failed(m), F.col("document"))), "measured_documents")
    clean = host_rates(measured).where("NOT bad").select("host")
    weak = measured.where(~strongly_failed(m) & weakly_failed(m))
    excused = weak.join(clean, weak["source"].eqNullSafe(clean["host"]), "left_semi")
    return measured.where(~strongly_failed(m) & ~weakly_failed(m)).union(excused).select("document.*")
