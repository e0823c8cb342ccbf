"""Byte-level BPE encoding and decoding with a segment tree over adjacent pair ranks.

A word starts as one symbol per byte. Each leaf of its tree holds the merge rank of a
symbol and its right neighbour, together with the position, so the root is the
leftmost pair of the lowest rank. That pair is merged, three leaves change, and their
paths to the root are updated, until no pair can be merged. Words of similar length
share one array of trees and advance together, a merge of each word per step.
"""

from __future__ import annotations

import functools
import json
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from quarry.llm.bpe_pieces import SPLIT_PATTERN, PieceMemory, added_tokens, byte_characters, cut_out_pattern, encode_texts, text_groups

NEVER = np.iinfo(np.int64).max

WORK_CELLS = 1 << 18
"""Symbols that are merged at once, which bounds the memory for their trees."""


class MergeTable:
    """The merges of a byte-level BPE vocabulary, for looking up many symbol pairs at once."""

    def __init__(self, tokenizer_json: str):
        model = json.loads(tokenizer_json)["model"]
        vocabulary: dict[str, int] = model["vocab"]
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self.size = max(vocabulary.values()) + 1
        keys = np.array([vocabulary[a] * self.size + vocabulary[b] for a, b in pairs], dtype=np.int64)
        self.merged = np.array([vocabulary[a + b] for a, b in pairs], dtype=np.int64)
        self.ranks = np.argsort(keys, kind="stable")
        self.keys = keys[self.ranks]
        self.of_byte = np.array([vocabulary[c] for _, c in sorted(byte_characters().items())], dtype=np.int64)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge rank of each pair, -1 where a pair is no merge or a side is missing (-1)."""
        wanted = left * self.size + right
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return np.where((self.keys[at] == wanted) & (left >= 0) & (right >= 0), self.ranks[at], -1)


def merge_words(words: list[bytes], table: MergeTable) -> list[bytes]:
    """Token ids of each word (no empty ones), merged on its own, as little-endian 32-bit integers."""
    lengths = np.array([len(w) for w in words])
    results: list[bytes] = [b""] * len(words)
    widths = 1 << np.maximum(1, np.ceil(np.log2(np.maximum(lengths, 2))).astype(int))
    for width in np.unique(widths):
        members = np.flatnonzero(widths == width)
        step = max(1, WORK_CELLS // int(width))
        for start in range(0, len(members), step):
            part = members[start : start + step]
            for i, ids in zip(part, _merge_equal_width([words[i] for i in part], int(width), table)):
                results[i] = ids
    return results


def _merge_equal_width(words: list[bytes], width: int, table: MergeTable) -> list[bytes]:
    raw = np.frombuffer(b"".join(w.ljust(width, b"\0") for w in words), dtype=np.uint8).reshape(-1, width)
    lengths = np.array([len(w) for w in words])
    # One more symbol at the end, always missing, so that every position has a right neighbour.
    symbols = np.full((len(words), width + 1), -1, dtype=np.int64)
    symbols[:, :width] = np.where(np.arange(width) < lengths[:, None], table.of_byte[raw], -1)
    after = np.tile(np.minimum(np.arange(1, width + 2), width), (len(words), 1))
    before = np.tile(np.arange(-1, width), (len(words), 1))
    before[:, 0] = width

    def leaf(rank: np.ndarray, position: np.ndarray) -> np.ndarray:
        return np.where(rank >= 0, rank * width + position, NEVER)

    tree = np.full((len(words), 2 * width), NEVER, dtype=np.int64)
    tree[:, width:] = leaf(table.rank(symbols[:, :-1], symbols[:, 1:]), np.arange(width))
    level = width
    while level > 1:
        level //= 2
        tree[:, level : 2 * level] = np.minimum(tree[:, 2 * level : 4 * level : 2], tree[:, 2 * level + 1 : 4 * level : 2])

    rows = np.flatnonzero(tree[:, 1] != NEVER)
    while len(rows):
        rank, left = np.divmod(tree[rows, 1], width)
        right = after[rows, left]
        beyond = after[rows, right]
        merged = table.merged[rank]
        symbols[rows, left] = merged
        symbols[rows, right] = -1
        after[rows, left] = beyond
        before[rows, beyond] = left
        ahead = before[rows, left]
        tree[rows, width + right] = NEVER
        tree[rows, width + left] = leaf(table.rank(merged, symbols[rows, beyond]), left)
        has_ahead = ahead < width
        r, a = rows[has_ahead], ahead[has_ahead]
        tree[r, width + a] = leaf(table.rank(symbols[r, a], merged[has_ahead]), a)
        r, nodes = np.concatenate([rows, rows, r]), width + np.concatenate([right, left, a])
        while nodes[0] > 1:
            nodes = nodes >> 1
            tree[r, nodes] = np.minimum(tree[r, 2 * nodes], tree[r, 2 * nodes + 1])
        rows = rows[tree[rows, 1] != NEVER]
    kept = symbols >= 0
    ids, ends = symbols[kept].astype("<u4").tobytes(), (4 * np.cumsum(kept.sum(axis=1))).tolist()
    return [ids[a:b] for a, b in zip([0, *ends], ends)]


#: A piece that the split pattern leaves whole: a word, number or punctuation, perhaps after a space.
ONE_WORD = re.compile(rb" ?(?:[A-Za-z]+|[0-9]+|[!-/:-@\[-`{-~]+)")


class Encoder:
    """Encodes texts by one tokenizer's merges and added tokens."""

    def __init__(self, tokenizer_json: str):
        self.table = MergeTable(tokenizer_json)
        self.added = added_tokens(tokenizer_json)
        self.cut_out = cut_out_pattern(self.added)
        self.split = regex.compile(SPLIT_PATTERN)
        self.memory = PieceMemory(self._encode_pieces)

    def _words(self, piece: bytes) -> list[bytes]:
        return [piece] if ONE_WORD.fullmatch(piece) else [w.encode() for w in self.split.findall(piece.decode())]

    def _encode_pieces(self, pieces: list[bytes]) -> list[bytes]:
        split = [[] if piece in self.added else self._words(piece) for piece in pieces]
        words = list({word for found in split for word in found})
        ids = dict(zip(words, merge_words(words, self.table))) if words else {}
        return [
            b"".join([ids[w] for w in found]) if found else np.array([self.added[piece]], dtype="<u4").tobytes()
            for piece, found in zip(pieces, split)
        ]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts in a row, and where each text's ids end, after a leading 0."""
        return encode_texts(texts, self.memory, self.cut_out)


class Decoder:
    """Turns token ids back into texts."""

    def __init__(self, tokenizer_json: str):
        byte_of = {c: b for b, c in byte_characters().items()}
        vocabulary = json.loads(tokenizer_json)["model"]["vocab"]
        known = {i: bytes(byte_of[c] for c in token) for token, i in vocabulary.items()}
        known |= {i: token for token, i in added_tokens(tokenizer_json).items()}
        self.tokens = [known.get(i, b"") for i in range(max(known) + 1)]

    def decode(self, ids: np.ndarray) -> str:
        """The text of the ids; bytes that are not UTF-8 become replacement characters, unknown ids nothing."""
        ids = ids[(ids >= 0) & (ids < len(self.tokens))]
        return b"".join(map(self.tokens.__getitem__, ids.tolist())).decode("utf-8", "replace")


@functools.lru_cache(maxsize=1)
def encoder(tokenizer_json: str) -> Encoder:
    return Encoder(tokenizer_json)


@functools.lru_cache(maxsize=1)
def decoder(tokenizer_json: str) -> Decoder:
    return Decoder(tokenizer_json)


def _encoded(batch: pa.Array, own: Encoder) -> pa.Array:
    ids, ends = [np.zeros(0, dtype="<u4")], [np.zeros(1, dtype=np.int64)]
    for texts in text_groups(batch):
        some, at = own.encode(texts)
        ids.append(some)
        ends.append(at[1:] + ends[-1][-1])
    return pa.ListArray.from_arrays(pa.array(np.concatenate(ends).astype(np.int32)), pa.array(np.concatenate(ids).view("<i4")))


def _decoded(batch: pa.Array, own: Decoder) -> pa.Array:
    rows = batch.fill_null([])
    ends = np.concatenate([[0], np.cumsum(rows.value_lengths().to_numpy())])
    values = rows.flatten().fill_null(-1).to_numpy()
    return pa.array([own.decode(values[a:b]) for a, b in zip(ends, ends[1:])], pa.string())


def encode(text: Column | str, tokenizer_json: str) -> Column:
    """Token ids (array of int) of ``text`` by the byte-level BPE tokenizer; empty for NULL and ''.

    Whole texts of any length are encoded. An added token's string inside a text
    becomes that token; no other special tokens are added.
    """

    @F.arrow_udf("array<int>")
    def encoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield _encoded(batch, encoder(tokenizer_json))

    return encoded(text)


def decode(ids: Column | str, tokenizer_json: str) -> Column:
    """The text that ``ids`` stand for, added tokens included; '' for NULL and no ids."""

    @F.arrow_udf("string")
    def decoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield _decoded(batch, decoder(tokenizer_json))

    return decoded(ids)


def encode_and_decode(text: Column | str, tokenizer_json: str) -> Column:
    """What ``encode`` and then ``decode`` give, as a struct of ids and text.

    Both run in one Python process. Apart, each task would keep two at once.
    """

    @F.arrow_udf("struct<ids: array<int>, text: string>")
    def both(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            ids = _encoded(batch, encoder(tokenizer_json))
            yield pa.StructArray.from_arrays([ids, _decoded(ids, decoder(tokenizer_json))], names=["ids", "text"])

    return both(text)
