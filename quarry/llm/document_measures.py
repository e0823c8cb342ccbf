"""Plain measures of a text's make-up: words, symbols, repeated lines and repeated passages."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

ASCII_WHITE = b" \t\n\x0b\f\r"
SYMBOLS = b"#*$%&|<>"
WINDOW = 8

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def repeated_words(words: list[bytes], window: int = WINDOW) -> int:
    """Words that lie in a run of ``window`` words found twice or more in the list, first finds included."""
    n = len(words) - window + 1
    if n < 2:
        return 0
    hashes = np.fromiter(map(hash, words), dtype=np.int64, count=len(words)).view(np.uint64)
    runs = np.zeros(n, dtype=np.uint64)
    for i in range(window):
        runs = runs * np.uint64(0x9E3779B97F4A7C15) + (hashes[i : i + n] ^ (hashes[i : i + n] >> np.uint64(29)))
    order = np.argsort(runs, kind="stable")
    same = runs[order[1:]] == runs[order[:-1]]
    if not same.any():
        return 0
    repeated = np.zeros(n, dtype=bool)
    repeated[order[1:][same]] = repeated[order[:-1][same]] = True
    covered = np.zeros(len(words) + 1, dtype=np.int64)
    covered[:n] += repeated
    covered[window : window + n] -= repeated
    return int((np.cumsum(covered) > 0).sum())


def measure(text: str | None) -> tuple[int, ...]:
    """The ``MEASURES`` of one text; all 0 for None."""
    raw = (text or "").encode()
    words = raw.split()
    white = len(raw) - len(raw.translate(None, ASCII_WHITE))
    lines = [line for line in raw.split(b"\n") if line.strip(ASCII_WHITE)]
    return (
        len(words),
        len(text or "") - white,
        len(raw) - len(raw.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(words),
    )


def line_count(text: str | None) -> int:
    """The lines of one text that hold a word; 0 for None."""
    return sum(1 for line in (text or "").encode().split(b"\n") if line.strip(ASCII_WHITE))


@F.arrow_udf(T.StructType([T.StructField(name, T.LongType()) for name in (*MEASURES, "n_lines")]))
def _measures(texts: pa.Array) -> pa.Array:
    values = [(*measure(text), line_count(text)) for text in (value.as_py() for value in texts)]
    rows = np.array(values, dtype=np.int64).reshape(-1, len(MEASURES) + 1)
    return pa.StructArray.from_arrays([pa.array(column) for column in rows.T], names=[*MEASURES, "n_lines"])


def measures(text: Column | str) -> Column:
    """Struct of longs: n_words, word_chars (code points in words), n_symbols (of ``#*$%&|<>``), n_dup_lines
    (lines with a word that equal an earlier line), n_repeat_words (in 8-word runs found twice or more) and
    n_lines (lines with a word).

    Words are runs without ASCII white space. Whole texts count; NULL measures 0 throughout.
    """
    return _measures(text)
