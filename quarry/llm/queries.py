"""The corpus operators applied to stored tables: each takes a session and the folder of the tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import bpe_codec, host_rules, lexical_search, line_dedup, main_text, merkle_manifest, mixing, personal_data, quality_classifier, shingle_join, token_counts, token_files, vector_join
from quarry.llm.bpe_pieces import read_tokenizer
from quarry.sources.tables import new_location, read_table, write_version

BYTE_BPE = "byte_bpe_50k.json"
CONTEXT_LENGTH = 512


def token_id_files(spark: SparkSession, folder: str) -> DataFrame:
    """Store all documents as token ids and summarise what the files give back: place, length and checksum."""
    location = new_location(spark, "token_files", "documents")
    token_files.write_token_files(read_table(spark, folder, "documents"), location, read_tokenizer(BYTE_BPE), end_id=2)
    stored = token_files.read_token_files(spark, location)
    return stored.select(
        "doc_id",
        "start",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Size of every document in bytes and tokens, and whether it exceeds the context length."""
    documents = read_table(spark, folder, "documents")
    counted = documents.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        token_counts.token_count("text", read_tokenizer(BYTE_BPE)).alias("n_tokens"),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > CONTEXT_LENGTH)


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode every document; digests of the ids and of the decoded text."""
    both = bpe_codec.encode_and_decode("text", read_tokenizer(BYTE_BPE))
    decoded = read_table(spark, folder, "documents").select("doc_id", both.alias("both")).select("doc_id", "both.ids", F.col("both.text").alias("decoded"))
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Drop long lines that five or more documents hold; line counts and a digest of what stays."""
    kept = line_dedup.drop_repeated_lines(read_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Mix all documents to the weights of their sources; the words that the mix takes from each document."""
    _, taken = mixing.mix_sources(read_table(spark, folder, "documents"))
    return taken.select("doc_id", "size", "source_size", "target", "taken")


def host_rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Judge all documents by the quality rules and by the failure rates of their hosts."""
    documents = host_rules.with_measures(read_table(spark, folder, "documents"))
    measured = write_version(documents.select("doc_id", "source", "measures"), "document_measures")
    judged = host_rules.judge(measured, host_rules.host_rates(measured))
    return judged.select("doc_id", "measures.*", "base_failed", "kept").drop("n_lines")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents by the weakly supervised classifier; those more likely poor than good are not kept."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    score = quality_classifier.fit_quality_model(documents).score("text")
    return documents.select("doc_id", score.alias("score")).withColumn("kept", F.col("score") >= 0.5)


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Group all documents that share nine tenths of their three-word shingles."""
    return shingle_join.similar_documents(read_table(spark, folder, "documents"), length=3, percent=90)


def near_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Link all embeddings with a cosine of 0.95 or more; one of each linked group is kept."""
    return vector_join.similar_vectors(read_table(spark, folder, "embeddings"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Find personal data in all documents; counts and digest of the certain spans, a list of all, and the number of secrets."""
    found = personal_data.find_personal_data(read_table(spark, folder, "documents"))
    certain = F.filter("spans", lambda s: s["certain"])
    kinds = F.transform(certain, lambda s: s["kind"])
    counts = [
        (F.size(kinds) - F.size(F.array_remove(kinds, i))).cast("long").alias(f"n_{kind}")
        for i, kind in enumerate(personal_data.KINDS)
        if kind != "secret"
    ]
    digest = F.sha2(personal_data.span_list(certain), 256).alias("base_sha256")
    secrets = F.size(F.filter("spans", lambda s: s["kind"] == personal_data.KINDS.index("secret"))).cast("long")
    return found.select("doc_id", *counts, digest, personal_data.span_list(F.col("spans")).alias("spans"), secrets.alias("n_secret"))


def document_proofs(spark: SparkSession, folder: str) -> DataFrame:
    """Prove all documents against one root, and show that the proofs catch texts whose line breaks were deleted.

    Half of the texts, by the checksum of ``doc_id``, are checked in that damaged form.
    """
    documents = read_table(spark, folder, "documents")
    damaged = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 2 == 0, F.lit(False))
    text = F.when(damaged, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    leaf, found = [merkle_manifest.leaf_digest("doc_id", "source", "lang", "n_chars", t) for t in ("text", text)]
    leaves = write_version(documents.select("doc_id", "source", leaf.alias("leaf"), found.alias("found")), "document_digests")
    proofs = merkle_manifest.with_proofs(leaves, group="source", order="doc_id")
    siblings = F.sha2(merkle_manifest.sibling_digests(F.col("path")), 256)
    folded = merkle_manifest.folded_root(F.col("found"), F.col("path"))
    checked = proofs.select("doc_id", "leaf", "subroot", "root", siblings.alias("proof_sha256"), folded.alias("folded_root"))
    return checked.withColumn("verified", F.col("folded_root") == F.col("root"))


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that best match each benchmark item by their words, to find items that the corpus gives away."""
    return lexical_search.best_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page, without menus, adverts and what else its site repeats."""
    pages = read_table(spark, folder, "pages").select("page_id", "url", "html")
    return main_text.with_main_text(pages).withColumn("n_chars", F.char_length("text").cast("long"))
