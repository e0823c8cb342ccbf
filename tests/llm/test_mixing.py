from __future__ import annotations

import random

import pytest

from documents import documents, sorted_rows
from quarry.llm import mixing


def filled(sizes, weights, share, repeats):
    """Targets by repeatedly sharing out what full sources cannot give."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    target, left, still = dict.fromkeys(sizes, 0.0), share * sum(sizes.values()), set(sizes)
    while left > 1e-9 and still:
        per_weight = left / sum(weight[s] for s in still)
        for s in list(still):
            target[s] += per_weight * weight[s]
            if target[s] >= repeats * sizes[s]:
                target[s] = repeats * sizes[s]
                still.remove(s)
        left = share * sum(sizes.values()) - sum(target.values())
    return target


def corpus(spark):
    rng = random.Random(3)
    rows = []
    for i in range(400):
        source = rng.choice(["big", "big", "big", "b", "c", "É", None, "tiny"])
        rows.append((i, " ".join(["w"] * rng.choice([0, 1, 50, 400, 3000])), source))
    rows += [(7, "twice " * 90, "b"), (7, "twice " * 90, "b"), (None, "no id", "b"), (500, None, "only null"), (501, "", "c"), (501, "", "c")]
    return rows


def test_targets_and_taken_words(spark):
    rows = corpus(spark)
    mix, taken = mixing.mix_sources(documents(spark, rows).selectExpr("*", "1 AS size", "2 AS taken"))
    sizes = {}
    for _, text, source in rows:
        sizes[source] = sizes.get(source, 0) + len((text or "").split())
    target = filled(sizes, (3, 1, 2), 1.5, 2)
    got = taken.collect()
    assert sorted((r.doc_id is None, r.doc_id or 0) for r in got) == sorted((i is None, i or 0) for i, _, _ in rows)
    sums = dict.fromkeys(sizes, 0)
    for r in got:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(target[r.source])
        assert 0 <= r.taken <= 2 * r.size
        sums[r.source] += r.taken
    for source, words in sums.items():
        assert abs(words - target[source]) <= 6 * mixing.BLOCK_WORDS
    assert sum(r.words for r in mix.collect()) == sum(sums.values())


def test_sources_of_any_size_reach_their_targets(spark):
    rng = random.Random(5)
    rows = [(i, "w " * rng.randrange(20, 501), f"small {i}") for i in range(300)]
    rows += [(1000 + i, "w " * 700, rng.choice(["large", "larger", "larger"])) for i in range(60)]
    mix, taken = mixing.mix_sources(documents(spark, rows))
    sums = {r.source: r for r in taken.groupBy("source").agg({"taken": "sum", "target": "max"}).toDF("source", "taken", "target").collect()}
    assert len(sums) == 302
    for r in sums.values():
        assert abs(r.taken - r.target) <= 0.5, r
    slots = sorted(r.slot for r in mix.select("slot").distinct().collect())
    assert slots == list(range(len(slots)))


def test_documents_of_full_small_sources_come_twice(spark):
    rows = [(i, "w " * 50, f"small {i}") for i in range(40)] + [(100 + i, "w " * 900, "large") for i in range(50)]
    counts = mixing.mixed_documents(documents(spark, rows)).where("source <> 'large'").groupBy("doc_id").count().collect()
    assert sorted(map(tuple, counts)) == [(i, 2) for i in range(40)]


@pytest.mark.parametrize("places", [1, 2, 6, 30, 587, 2310, 30030])
def test_steps_reach_every_place(places):
    step = mixing.golden_step(places)
    assert len({i * step % places for i in range(places)}) == places


def test_reruns_agree_and_slots_alternate(spark):
    df = documents(spark, corpus(spark))
    runs = [mixing.mix_sources(x) for x in (df, df.repartition(5))]
    assert sorted_rows(runs[0][1]) == sorted_rows(runs[1][1])
    targets = spark.createDataFrame([("a", 0, 100_000, 100_000.0), ("b", 1, 100_000, 50_000.0)], "source string, source_no int, source_size long, target double")
    order = [r.source_no for r in mixing.source_schedule(targets).orderBy("slot").collect()]
    for start in range(0, len(order) - 30, 30):
        assert 7 <= sum(order[start : start + 30]) <= 13


def test_tables_without_words(spark):
    assert mixing.mix_sources(documents(spark, {}))[1].collect() == []
    assert sorted_rows(mixing.mix_sources(documents(spark, {1: None, 2: " "}))[1]) == [(1, "a", 0, 0, 0.0, 0), (2, "a", 0, 0, 0.0, 0)]
