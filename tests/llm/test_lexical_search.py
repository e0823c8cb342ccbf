from __future__ import annotations

import math
import random
import re

import pytest

from documents import documents
from quarry.llm import lexical_search, queries

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def terms(text):
    return [re.sub("[A-Z]", lambda c: c[0].lower(), t) for t in TERM.findall(text or "")]


def expected(docs, items, best=10):
    """Every document's score for every item, straight from the formula."""
    held = {i: terms(text) for i, text in docs if terms(text)}
    n_docs, n_terms = len(held), sum(map(len, held.values()))
    rows = []
    for item_id, text in items:
        scores = []
        for doc_id, words in held.items():
            m = 25 + 75 * len(words) * n_docs // n_terms
            score = 0
            for term in terms(text):
                df, tf = sum(term in w for w in held.values()), words.count(term)
                score += math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) * (10**9 * tf // (1000 * tf + 8 * m))
            if score > 0:
                scores.append((-score, doc_id))
        rows += [(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:best], 1)]
    return sorted(rows)


def test_terms_of_odd_texts():
    for text in [None, "", "A-b_c\x85d É\xa0x 9\x7f\x00z", "'\n\t", "ÀB" * 3, "漢字 K"]:
        assert [t.decode() for t in lexical_search.terms(text)] == terms(text)


@pytest.mark.parametrize("index_terms, cells", [(500_000, 2_000_000), (40, 30)])
def test_ranking_against_every_pair(spark, scratch, monkeypatch, index_terms, cells):
    monkeypatch.setattr(lexical_search, "INDEX_TERMS", index_terms)
    monkeypatch.setattr(lexical_search, "CELLS", cells)
    rng = random.Random(3)
    words = ["the", "The", "of", "é", "漢字", "x-y", "rare1", "rare2", *(f"w{i}" for i in range(30))]
    text = lambda most: " ".join(rng.choice(words) for _ in range(rng.randrange(most)))
    docs = [(i, text(60)) for i in range(150)] + [(200, None), (201, ""), (202, "the " * 5000), (203, "--")]
    docs += [(300 + i, "copied text of rare3 words") for i in range(25)]
    items = [(i, text(25)) for i in range(12)] + [(20, None), (21, ""), (22, "rare3 rare3"), (23, "absent")]
    documents(spark, docs).repartition(4).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    assert sorted(map(tuple, queries.benchmark_matches(spark, scratch).collect())) == expected(docs, items)


def test_empty_tables_and_repeated_rows(spark):
    docs = documents(spark, [(None, "a b"), (5, "a b"), (5, "a b")]).selectExpr("*", "1 AS score", "2 AS n")
    items = spark.createDataFrame([(1, "b"), (None, "A")], "item_id long, text string")
    found = lexical_search.best_documents(docs, items).collect()
    assert sorted((r.item_id or 0, r.rank, r.doc_id) for r in found) == [(i, *row) for i in (0, 1) for row in ((1, None), (2, 5), (3, 5))]
    assert lexical_search.best_documents(docs, items.where("false")).collect() == []
    assert lexical_search.best_documents(docs.where("false"), items).collect() == []
