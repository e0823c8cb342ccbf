from __future__ import annotations

import os
import random
from collections import Counter

import pytest

from documents import documents, sorted_rows
from quarry.llm import document_measures, host_rules, quality_classifier

ODD_TEXTS = [None, "", " \n ", "one", "a b c d e f g h " * 2, "same line\nsame line\n\n\nsame line ", "é" * 100_000, "x # $ y|z \x0b<>&"]


def expected(text):
    text = text or ""
    for white in "\t\x0b\f\r":
        text = text.replace(white, " ")
    words = text.replace("\n", " ").split(" ")
    words = [w for w in words if w]
    runs = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    often = {run for run, n in Counter(runs).items() if n > 1}
    covered = {j for i, run in enumerate(runs) if run in often for j in range(i, i + 8)}
    lines = [line for line in text.split("\n") if line.strip(" ")]
    return len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(covered)


def test_measures_against_counting():
    rng = random.Random(1)
    texts = ODD_TEXTS + [" ".join(rng.choice("abc") for _ in range(rng.randrange(90))) for _ in range(60)]
    for text in texts:
        assert document_measures.measure(text) == expected(text)


def test_host_rates_decide_weak_failures(spark):
    short = "too short"
    plain = " ".join(f"word{i}" for i in range(40))
    pipes = " ".join(f"|w{i}|" for i in range(40))
    rows = [(i, plain, "fine") for i in range(200)] + [(200, pipes, "fine"), (201, short, "fine")]
    rows += [(300 + i, pipes if i % 2 else plain, "messy") for i in range(60)] + [(400, None, None), (401, "", None)]
    df = documents(spark, rows).selectExpr("*", "'x' AS measures", "1 AS kept", "2 AS host")
    measured = host_rules.with_measures(df)
    judged = host_rules.judge(measured, host_rules.host_rates(measured))
    kept = {r.doc_id for r in judged.collect() if r.kept}
    assert kept == {*range(201), *(300 + i for i in range(0, 60, 2))}
    rates = {r.host: r for r in host_rules.host_rates(measured).collect()}
    assert rates[None].failures == 2 and rates[None].rate < 1 and 0.45 < rates["messy"].rate <= 0.5


def test_hosts_are_judged_by_the_rates_of_all(spark):
    plain = " ".join(f"word{i}" for i in range(40))
    pipes = " ".join(f"|w{i}|" for i in range(40))
    cleaner = [(i, pipes if i < 14 else plain, "cleaner") for i in range(200)]
    others = [(1000 * h + i, pipes if i < 40 else plain, f"host {h}") for h in range(1, 5) for i in range(100)]
    kept = host_rules.acceptable_documents(documents(spark, cleaner + others)).groupBy("source").count().collect()
    assert dict(map(tuple, kept)) == {"cleaner": 200} | {f"host {h}": 60 for h in range(1, 5)}


def test_repeated_lines_count_by_their_share(spark):
    lines = [" ".join(f"word{i}x{j}" for j in range(50)) for i in range(400)]
    long = "\n".join(lines + lines[:300:50])
    menu = "\n".join(f"item{i} text{i}\nread more" for i in range(12))
    pipes = " ".join(f"|w{i}|" for i in range(40))
    rows = [(1, long, "messy"), (2, menu, "messy")] + [(10 + i, pipes, "messy") for i in range(20)]
    kept = host_rules.acceptable_documents(documents(spark, rows)).select("doc_id").collect()
    assert [r.doc_id for r in kept] == [1]


def test_host_rates_of_an_empty_table(spark):
    measured = host_rules.with_measures(documents(spark, {}))
    assert host_rules.judge(measured, host_rules.host_rates(measured)).collect() == []


def test_classifier_on_labels_it_has_not_seen(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    df = spark.read.parquet(f"{folder}/documents.parquet")
    scored = df.select("doc_id", quality_classifier.fit_quality_model(df).score("text").alias("score"))
    rows = scored.join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").where("quality IS NOT NULL").collect()
    right = [(r.score >= 0.5) == bool(r.quality) for r in rows]
    assert sum(right) >= 0.95 * len(right)
    good = [r.score >= 0.5 for r in rows if r.quality]
    assert sum(good) >= 0.98 * len(good)


@pytest.mark.parametrize("texts", [{}, dict(enumerate(ODD_TEXTS)), {1: "same", 2: "same"}])
def test_classifier_on_odd_texts(spark, texts):
    df = documents(spark, texts)
    scores = sorted_rows(df.select("doc_id", quality_classifier.fit_quality_model(df).score("text")))
    assert len(scores) == len(texts) and all(0 <= score <= 1 for _, score in scores)
