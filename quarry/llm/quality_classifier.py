"""A quality classifier trained without labelled documents.

Several heuristics speak up on documents that look poor to them. They overlap and err.
Expectation-maximisation over the counts of all vote patterns estimates how often
each one does so on poor and on good documents, and so the probability that a
document with a given pattern is poor. These probabilities are the training labels of a
linear scorer on hashed text features, which also judges what no heuristic looks at.
"""

from __future__ import annotations

from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.llm.document_measures import measure

FAMILIES = np.array([[1, 0, 1, 1, 0], [0, 1, 0, 0, 1]])
"""Which heuristics look for the two kinds of poor text: repetitive ones, and ones that are not prose."""

HEURISTICS = FAMILIES.shape[1]
N_FEATURES = 1 << 14
TRAINING_DOCUMENTS = 4000
"""About so many documents train the scorer, whatever the size of the corpus."""


def votes(text: str | None) -> tuple[int, ...]:
    """Which heuristics (1 or 0) take the text for poor: repetition, symbols, repeated lines, few different words, odd word lengths."""
    n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words = measure(text)
    text = text or ""
    return (
        int(10 * n_repeat_words > 3 * n_words),
        int(25 * n_symbols > word_chars),
        int(5 * n_dup_lines > text.count("\n") + 1),
        int(n_words >= 50 and 4 * len(set(text.split())) < n_words),
        int(not 2 * n_words <= word_chars <= 15 * n_words),
    )


@F.arrow_udf(T.ArrayType(T.IntegerType()))
def _votes(texts: pa.Array) -> pa.Array:
    return pa.array([votes(text.as_py()) for text in texts], pa.list_(pa.int32()))


def features(text: str | None) -> np.ndarray:
    """Hashed features of a text: its words, their endings, and how much of it repeats or is symbols; sorted, without repeats."""
    n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words = measure(text)
    words = set((text or "").lower().encode().split())
    found = set(map(crc32, words)) | {crc32(b"end " + word[-3:]) for word in words}
    found.add(crc32(b"repeats %d" % (10 * n_repeat_words // max(1, n_words))))
    found.add(crc32(b"symbols %d" % (50 * n_symbols // max(1, word_chars))))
    found.add(crc32(b"same lines %d" % min(5, n_dup_lines)))
    return np.unique(np.fromiter(found, dtype=np.int64, count=len(found)) % N_FEATURES).astype(np.int32)


@F.arrow_udf(T.ArrayType(T.IntegerType()))
def _features(texts: pa.Array) -> pa.Array:
    return pa.array([features(text.as_py()) for text in texts], pa.list_(pa.int32()))


def poor_probabilities(patterns: np.ndarray, counts: np.ndarray, rounds: int = 100) -> np.ndarray:
    """Probability that documents with each vote pattern (a row) are poor, by expectation-maximisation.

    Documents are good or poor in one of two ways. In each class a heuristic speaks up at
    a rate of its own. The start, which takes every heuristic at its word, fixes which
    class is which.
    """
    spoken = np.column_stack([0.1 + 0 * patterns[:, 0], patterns @ FAMILIES.T])
    share = spoken / spoken.sum(axis=1, keepdims=True)
    for _ in range(rounds):
        size = counts @ share
        rate = ((share * counts[:, None]).T @ patterns + 0.01) / (size[:, None] + 0.02)
        fit = np.log(size + 0.01) + patterns @ np.log(rate).T + (1 - patterns) @ np.log(1 - rate).T
        share = np.exp(fit - fit.max(axis=1, keepdims=True))
        share /= share.sum(axis=1, keepdims=True)
    return 1 - share[:, 0]


def fit_linear(rows: list[np.ndarray], labels: np.ndarray, steps: int = 300) -> tuple[np.ndarray, float]:
    """Weights and bias of a logistic scorer on rows of feature numbers, for soft labels between 0 and 1."""
    weights, bias = np.zeros(N_FEATURES), 0.0
    if not rows:
        return weights, bias
    lengths = np.array([len(row) for row in rows])
    columns, owner = np.concatenate(rows), np.repeat(np.arange(len(rows)), lengths)
    value = 1 / np.sqrt(np.maximum(lengths, 1))[owner]
    squared, squared_bias = np.full(N_FEATURES, 1e-8), 1e-8
    for _ in range(steps):
        score = np.bincount(owner, weights[columns] * value, len(rows)) + bias
        error = (1 / (1 + np.exp(-score)) - labels) / len(rows)
        slope = np.bincount(columns, error[owner] * value, N_FEATURES) + 1e-6 * weights
        squared += slope**2
        squared_bias += error.sum() ** 2
        weights -= 2 * slope / np.sqrt(squared)
        bias -= 2 * error.sum() / np.sqrt(squared_bias)
    return weights, bias


@dataclass(frozen=True)
class QualityModel:
    """A fitted scorer: ``score(text)`` is the probability of a good document, 0.5 for texts without words."""

    weights: np.ndarray
    bias: float

    def score(self, text: Column | str) -> Column:
        weights, bias = self.weights, self.bias

        @F.arrow_udf("double")
        def scores(texts: pa.Array) -> pa.Array:
            found = []
            for text in texts:
                text = text.as_py()
                at = features(text) if text and text.split() else ()
                odds = weights[at].sum() / np.sqrt(len(at)) + bias if len(at) else 0.0
                found.append(1 / (1 + np.exp(odds)))
            return pa.array(found, pa.float64())

        return scores(text)


def fit_quality_model(documents: DataFrame, training_documents: int = TRAINING_DOCUMENTS) -> QualityModel:
    """Estimate the heuristics on all ``documents`` and train the scorer on about ``training_documents`` of them.

    The training documents are chosen by a hash of id and text, so they are the same in each run.
    """
    counted = documents.groupBy(_votes("text").alias("votes")).count().collect()  # 2^5 rows at most
    patterns = np.array([row["votes"] for row in counted]).reshape(-1, HEURISTICS)
    counts = np.array([row["count"] for row in counted], dtype=float)
    poor = {tuple(p): s for p, s in zip(patterns.tolist(), poor_probabilities(patterns, counts))}
    share = min(1.0, training_documents / max(1.0, counts.sum()))
    chosen = documents.where(F.pmod(F.xxhash64("doc_id", "text"), F.lit(2**53)) < round(share * 2**53))
    rows = chosen.select(_votes("text").alias("votes"), _features("text").alias("features")).collect()
    labels = np.array([poor[tuple(row["votes"])] for row in rows])
    return QualityModel(*fit_linear([np.array(row["features"], dtype=np.int32) for row in rows], labels))
