"""Ranked search by words, with many search texts at once against every document.

The search texts are indexed instead of the documents: for each of their terms, the texts
that hold it. This index is small and goes to every task, and each document's term counts
stream through it once. A task keeps a heap of the best documents for each search text;
the tasks' heaps are merged at the end. Search texts come in blocks of bounded size, so
their number is not limited.

Scores follow the BM25 formula in whole numbers, so that they are the same on every machine.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.sources.tables import write_version

TERM_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32 for c in range(256))
"""For each byte, itself if it belongs to a term, in lower case for A-Z; else a space."""

INDEX_TERMS = 500_000
"""Terms of the search texts, repeats included, that one index holds. A longer text has an index of its own."""

CELLS = 2_000_000
"""Scores that a task computes at once."""

NO_ID = np.iinfo(np.int64).min
"""Stands for a NULL ``doc_id``, which comes first among equal scores."""


def terms(text: str | None) -> list[bytes]:
    """The terms of a text in order: runs of letters, digits and characters outside ASCII, with A-Z in lower case."""
    return (text or "").encode().translate(TERM_BYTES).split()


class Index(NamedTuple):
    """The terms of some search texts and where they occur."""

    item_ids: list[int | None]
    numbers: dict[bytes, int]
    """Each term's number."""
    items: list[np.ndarray]
    """For each term number, the places in ``item_ids`` of the texts that hold it."""
    repeats: list[np.ndarray]
    """How often each of these texts holds it."""


def build_index(items: list[tuple[int | None, list[bytes]]]) -> Index:
    """An index of search texts, given as (item_id, terms)."""
    found: dict[bytes, list[tuple[int, int]]] = {}
    for place, (_, words) in enumerate(items):
        for word, n in Counter(words).items():
            found.setdefault(word, []).append((place, n))
    held = [np.array(places, dtype=np.int64) for places in found.values()]
    return Index([i for i, _ in items], {word: i for i, word in enumerate(found)}, [h[:, 0] for h in held], [h[:, 1] for h in held])


def index_blocks(rows: Iterable[tuple[int | None, str | None]]) -> Iterator[Index]:
    """Indexes over all search texts, each of about ``INDEX_TERMS`` terms or one text."""
    block, size = [], 0
    for item_id, text in rows:
        words = terms(text)
        if block and size + len(words) > INDEX_TERMS:
            yield build_index(block)
            block, size = [], 0
        block.append((item_id, words))
        size += len(words) + 1
    if block:
        yield build_index(block)


def _term_counts(documents: DataFrame, index: Index) -> DataFrame:
    """For every document with a term: doc_id, n (its terms), and the indexed terms among them with their counts."""
    numbers = index.numbers

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id"), batch.column("text")):
                words = terms(text.as_py())
                if words:
                    held = [(numbers[w], tf) for w, tf in Counter(words).items() if w in numbers]
                    rows.append((doc_id.as_py(), len(words), [t for t, _ in held], [tf for _, tf in held]))
            types = {"doc_id": pa.int64(), "n": pa.int64(), "terms": pa.list_(pa.int32()), "counts": pa.list_(pa.int64())}
            columns = zip(*rows) if rows else [[]] * 4
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types.values())], list(types))

    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return documents.mapInArrow(count, "doc_id long, n long, terms array<int>, counts array<long>")


def term_weights(index: Index, documents: int, held_by: dict[int, int]) -> np.ndarray:
    """What each term is worth: the more, the fewer of the ``documents`` hold it."""
    return np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * held_by.get(t, 0) + 1))) for t in range(len(index.numbers))], dtype=np.int64)


class Heaps:
    """The best documents for each search text of an index, as far as seen."""

    def __init__(self, index: Index, weights: np.ndarray, documents: int, all_terms: int, best: int):
        self.index, self.weights, self.documents, self.all_terms, self.best = index, weights, documents, all_terms, best
        self.heaps: list[list[tuple[int, int]]] = [[] for _ in index.item_ids]
        self.least = np.ones(len(index.item_ids), dtype=np.int64)

    def _scores(self, n: np.ndarray, ends: np.ndarray, held: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Scores of some documents, in rows, for all search texts, in columns."""
        lengths = 25 + 75 * n * self.documents // self.all_terms
        rows = np.repeat(np.arange(len(n)), np.diff(ends))
        worth = self.weights[held] * (1_000_000_000 * counts // (1000 * counts + 8 * lengths[rows]))
        scores = np.zeros((len(n), len(self.heaps)), dtype=np.int64)
        order = np.argsort(held, kind="stable")
        cuts = np.flatnonzero(np.diff(held[order])) + 1
        for same in np.split(order, cuts) if len(order) else []:
            term = held[same[0]]
            scores[rows[same][:, None], self.index.items[term]] += worth[same][:, None] * self.index.repeats[term]
        return scores

    def add(self, doc_ids: np.ndarray, n: np.ndarray, ends: np.ndarray, held: np.ndarray, counts: np.ndarray) -> None:
        """Take in documents: their ids and sizes, and where their indexed terms and counts end, after a leading 0."""
        step = max(1, CELLS // len(self.heaps))
        for a in range(0, len(n), step):
            at = ends[a : a + step + 1]
            scores = self._scores(n[a : a + step], at - at[0], held[at[0] : at[-1]], counts[at[0] : at[-1]])
            if len(scores) > self.best:
                self.least = np.maximum(self.least, np.partition(scores, -self.best, axis=0)[-self.best])
            for row, item in zip(*np.nonzero(scores >= self.least)):
                entry, heap = (int(scores[row, item]), -int(doc_ids[a + row])), self.heaps[item]
                if len(heap) < self.best:
                    heapq.heappush(heap, entry)
                elif entry > heap[0]:
                    heapq.heapreplace(heap, entry)
            full = [heap[0][0] if len(heap) == self.best else 1 for heap in self.heaps]
            self.least = np.maximum(self.least, full)


def _ranked(documents: DataFrame, index: Index, best: int) -> DataFrame:
    """The best documents for the search texts of one index."""
    counted = write_version(_term_counts(documents, index), "term_counts")
    totals = counted.agg(F.count("*").alias("documents"), F.sum("n").alias("terms")).first()
    held_by = dict(map(tuple, counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect()))  # at most the index's terms
    weights = term_weights(index, totals.documents, held_by)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        heaps = Heaps(index, weights, totals.documents, totals.terms, best)
        for batch in batches:
            held, counts = batch.column("terms"), batch.column("counts")
            ends = np.concatenate([[0], np.cumsum(held.value_lengths().to_numpy())])
            doc_ids = batch.column("doc_id").fill_null(NO_ID).to_numpy()
            heaps.add(doc_ids, batch.column("n").to_numpy(), ends, held.flatten().to_numpy(), counts.flatten().to_numpy())
        rows = [(place, index.item_ids[place], -negative, score) for place, heap in enumerate(heaps.heaps) for score, negative in heap]
        places, item_ids, doc_ids, scores = zip(*rows) if rows else [[]] * 4
        doc_ids = [None if i == NO_ID else i for i in doc_ids]
        names = ["place", "item_id", "doc_id", "score"]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (places, item_ids, doc_ids, scores)], names)

    found = counted.where(F.size("terms") > 0).mapInArrow(search, "place long, item_id long, doc_id long, score long")
    rank = F.row_number().over(Window.partitionBy("place").orderBy(F.desc("score"), F.asc_nulls_first("doc_id")))
    return found.withColumn("rank", rank).where(F.col("rank") <= best).select("item_id", "rank", "doc_id", "score")


def best_documents(documents: DataFrame, items: DataFrame, best: int = 10) -> DataFrame:
    """The ``best`` highest-scoring ``documents`` (doc_id, text) for each row of ``items`` (item_id, text).

    Returns item_id, rank (from 1), doc_id and score. Only scores above 0 count; equal ones
    follow by ``doc_id``. NULL and empty texts have no terms, so they find nothing and are
    never found. Repeated rows count as rows of their own on both sides. Documents are read
    once for every ``INDEX_TERMS`` terms of the items.
    """
    rows = items.select(F.col("item_id").cast("long").alias("item_id"), "text").toLocalIterator()
    found = [write_version(_ranked(documents, index, best), "ranked_documents") for index in index_blocks(map(tuple, rows))]
    if not found:
        return documents.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    return reduce(DataFrame.union, found)
