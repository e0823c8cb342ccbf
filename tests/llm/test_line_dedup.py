from __future__ import annotations

import random
import string
from collections import defaultdict

import pytest

from documents import documents, sorted_rows
from quarry.llm import line_dedup

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def expected(rows, min_length, min_documents):
    """The rule, line by line."""
    holders = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            holders[line.strip(" \t\n\x0b\f\r").translate(LOWER)].add(doc_id)
    out = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept = []
        for line in lines:
            key = line.strip(" \t\n\x0b\f\r").translate(LOWER)
            if len(key) < min_length or len(holders[key]) < min_documents or doc_id == max(holders[key]):
                kept.append(line)
        out.append((doc_id, "\n".join(kept), len(lines), len(lines) - len(kept)))
    return sorted(out, key=repr)


@pytest.mark.parametrize("slices", [1, 3, 256])
def test_against_the_rule(spark, monkeypatch, slices):
    monkeypatch.setattr(line_dedup, "SLICES", slices)
    rng = random.Random(5)
    pool = [f"shared line number {i} É" for i in range(12)] + ["short", "", "  "]
    rows = []
    for i in range(60):
        lines = ["a very common line in most documents"] * rng.choice([0, 1, 1, 3])
        lines += [rng.choice([str.upper, str.title, " {}\t".format, str])(rng.choice(pool)) for _ in range(rng.randrange(150 if i == 7 else 9))]
        rows.append((i, "\n".join(rng.sample(lines, len(lines)))))
    rows += [(60, None), (61, ""), (62, "\n\n"), (63, "x" * 200_000)]
    got = line_dedup.drop_repeated_lines(documents(spark, rows), min_length=10, min_documents=5)
    assert sorted_rows(got.select("doc_id", "text", "n_lines", "n_dropped")) == expected(rows, 10, 5)


def test_rows_without_or_with_equal_ids_and_clashing_columns(spark):
    line = "this line stands in every document"
    rows = [(None, line), (1, line), (1, line), (1, line + "\nown"), (2, line), (3, line), (4, line)]
    df = documents(spark, rows).selectExpr("*", "'x' AS n_lines", "1 AS dropped_before")
    got = sorted_rows(line_dedup.drop_repeated_lines(df, 10, 5).select("doc_id", "text", "n_dropped"))
    assert got == sorted([(None, "", 1), (1, "", 1), (1, "", 1), (1, "own", 1), (2, "", 1), (3, "", 1), (4, line, 0)], key=repr)


def test_empty_table(spark):
    assert line_dedup.drop_repeated_lines(documents(spark, {})).collect() == []
