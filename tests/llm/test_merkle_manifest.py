from __future__ import annotations

import zlib
from hashlib import sha256

import pytest

from documents import SCHEMA, documents
from quarry.llm import merkle_manifest, queries


def digest(*texts):
    return sha256("".join(texts).encode()).hexdigest()


def leaf(row):
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row])


def grow(level):
    """All levels of a tree, leaves first."""
    levels = [level]
    while len(levels[-1]) > 1:
        levels.append([digest(*levels[-1][i : i + 3]) for i in range(0, len(levels[-1]), 3)])
    return levels


def siblings(levels, at):
    found = []
    for level in levels[:-1]:
        first = at - at % 3
        found.append((level[first:at], level[at + 1 : first + 3]))
        at //= 3
    return found


def expected(rows):
    """Every row's columns as the query returns them, from whole trees in memory; doc_ids differ."""
    rows = sorted(rows, key=lambda r: ((r[1] or "").encode(), r[0]))
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: grow([leaf((i, g, lang, n, text)) for i, g, lang, n, text in rows if g == s]) for s in sources}
    top = grow([trees[s][-1][0] for s in sources])
    result, places = {}, dict.fromkeys(sources, 0)
    for i, source, lang, n, text in rows:
        path = siblings(trees[source], places[source]) + siblings(top, sources.index(source))
        places[source] += 1
        if text is not None and zlib.crc32(str(i).encode()) % 2 == 0:
            text = text.replace("\n", "")
        folded = leaf((i, source, lang, n, text))
        for left, right in path:
            folded = digest(*left, folded, *right)
        own = trees[source][0][places[source] - 1]
        proof = digest(*[d for left, right in path for d in left + right])
        result[i] = (i, own, trees[source][-1][0], top[-1][0], proof, folded, folded == top[-1][0])
    return result


@pytest.mark.parametrize("block_levels", [1, 2, 6])
def test_proofs_against_whole_trees(spark, scratch, monkeypatch, block_levels):
    monkeypatch.setattr(merkle_manifest, "LEVELS", block_levels)
    monkeypatch.setattr(merkle_manifest, "BLOCK", 3**block_levels)
    sizes = {"hot": 800 if block_levels == 6 else 100, "b": 3, "é": 4, "Z": 1, None: 10, "": 2, "c": 9}
    rows, i = [], 0
    for source, size in sizes.items():
        for _ in range(size):
            i += 7
            text = [None, "", "plain", "two\nlines", "é\n漢\n"][i % 5]
            rows.append((i, source, None if i % 3 else "en", None if text is None else len(text), text))
    table = spark.createDataFrame([(i, text, lang, source, n) for i, source, lang, n, text in rows], SCHEMA)
    table.repartition(5).write.parquet(f"{scratch}/documents.parquet")
    found = {r.doc_id: tuple(r) for r in queries.document_proofs(spark, scratch).collect()}
    assert found == expected(rows)


def test_repeated_rows_and_an_empty_table(spark):
    df = documents(spark, [(1, "same"), (1, "same"), (None, "x"), (1, "other")]).selectExpr("*", "'x' AS root", "1 AS place")
    leaves = df.withColumn("leaf", merkle_manifest.leaf_digest("doc_id", "text"))
    rows = merkle_manifest.with_proofs(leaves, "source", "doc_id")
    folded = rows.select("place", "root", merkle_manifest.folded_root(rows["leaf"], rows["path"]).alias("folded")).collect()
    assert len(folded) == 4 and len({r.root for r in folded}) == 1 and all(r.folded == r.root and r.place == 1 for r in folded)
    assert merkle_manifest.with_proofs(leaves.where("false"), "source", "doc_id").collect() == []
