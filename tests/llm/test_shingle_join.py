from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from documents import documents, sorted_rows
from quarry.llm import shingle_join
from quarry.llm.components import connected_components


def find(parent, x):
    while parent[x] != x:
        x = parent[x]
    return x


def expected(rows, length, percent):
    """All pairs compared."""
    sets = []
    for _, text in rows:
        words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
        runs = {tuple(words[i : i + length]) for i in range(max(1, len(words) - length + 1))}
        sets.append(runs if words else set())
    parent = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                parent[find(parent, i)] = find(parent, j)
    smallest = {}
    for i, (doc_id, _) in enumerate(rows):
        root = find(parent, i)
        if doc_id is not None:
            smallest[root] = min(doc_id, smallest.get(root, doc_id))
    return sorted([(rows[i][0], len(sets[i]), smallest.get(find(parent, i))) for i in range(len(rows))], key=repr)


def varied_copies(rng, words, n, most):
    for _ in range(n):
        copy = list(words)
        for _ in range(rng.randrange(most)):
            copy[rng.randrange(len(copy))] = f"new{rng.random()}"
        yield " ".join(copy)


@pytest.mark.parametrize("tree, length, percent", [(1000, 3, 90), (7, 3, 90), (1000, 5, 80)])
def test_against_comparing_all_pairs(spark, monkeypatch, tree, length, percent):
    monkeypatch.setattr(shingle_join, "TREE_DOCUMENTS", tree)
    rng = random.Random(tree + length)
    vocabulary = [f"w{i}" for i in range(300)]
    texts = [" ".join(rng.choice(vocabulary) for _ in range(rng.randrange(1, 80))) for _ in range(40)]
    for size, n in ((200, 30), (60, 20), (400, 4), (120, 2)):
        texts += varied_copies(rng, [rng.choice(vocabulary) for _ in range(size)], n, size // 20)
    texts += [None, "", " \n", "One two", "one  TWO", "É a b", "é a b", texts[0], texts[0].upper(), "a " * 50_000]
    rng.shuffle(texts)
    rows = list(enumerate(texts)) + [(5, texts[5]), (5, "another text of this id"), (None, texts[7]), (None, "alone and without id")]
    got = shingle_join.similar_documents(documents(spark, rows).selectExpr("*", "1 AS row", "2 AS keys"), length, percent)
    assert sorted_rows(got) == expected(rows, length, percent)


@pytest.mark.parametrize("copies", [5_000, 20_000])
def test_joined_copies_do_not_meet_again(spark, copies):
    """One stranger among copies that are joined already: each tile of copies meets the stranger's tile only."""
    members = spark.range(copies + 1).selectExpr("7L AS key", "id AS row").union(spark.range(copies).selectExpr("8L", "id"))
    joined = spark.range(copies).selectExpr("id AS node", "0L AS component_id")
    groups = shingle_join.open_groups(members, joined).groupBy("g1", "g2", "g3").agg(F.count("*").alias("n"), F.max("row").alias("last")).collect()
    assert len(groups) == copies // shingle_join.TREE_DOCUMENTS + 1
    assert sum(g.n for g in groups) == copies + len(groups)
    assert {(g.g1, g.last) for g in groups} == {(7, copies)}


def test_empty_table(spark):
    assert shingle_join.similar_documents(documents(spark, {})).collect() == []


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(100, 140)] + [(7, i) for i in range(20, 60)] + [(3, 7), (9, 9), (500, 400), (400, 500)]
    got = dict(map(tuple, connected_components(spark.createDataFrame(edges, "a long, b long")).collect()))
    assert got == {i: 100 for i in range(100, 141)} | {i: 3 for i in (3, 7, *range(20, 60))} | {400: 400, 500: 400}
