"""Cutting texts into pieces that byte-level BPE encodes independently, and remembering their encodings.

A byte-level BPE tokenizer first splits a text by a pattern and never merges across the
splits. Between most pairs of neighbouring ASCII characters it is certain whether a split
falls there: after a word, before punctuation, before a space that a word follows. Whole
batches of texts are cut at these places at once, equal pieces are found by Arrow, and
each different piece is encoded once. Words repeat far more often than they are new, which
makes this several times faster than encoding every text from scratch.
"""

from __future__ import annotations

import functools
import json
import os
import re
from collections.abc import Callable, Iterable, Iterator
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

WHITE = r"\t-\r \x85\xa0  -     　"
"""Unicode white space, as a character class: what the split pattern's ``\\s`` stands for."""

SPLIT_PATTERN = (
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{WHITE}\p{{L}}\p{{N}}]+|[{WHITE}]+(?![^{WHITE}])|[{WHITE}]+"
)
"""The published split pattern of byte-level BPE vocabularies of this family."""

#: Longer pieces are encoded each time; remembering them would cost memory and save little.
REMEMBERED_LENGTH = 48

#: Texts are cut and encoded in groups of about this many bytes, or one text, to bound memory.
GROUP_BYTES = 1_000_000

SPACE = 0x20


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of tokenizer file ``name``; ``folder`` defaults to the environment's ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_tokenizer(name: str, folder: str | None = None) -> str:
    """The tokenizer's JSON text (a few MB), to be sent to the executors with the tasks."""
    with open(tokenizer_file(name, folder), encoding="utf-8") as file:
        return file.read()


@functools.cache
def byte_characters() -> dict[int, str]:
    """The printable character that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves; the other bytes take, in order,
    the characters from U+0100 on.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(printable)]
    return {b: chr(b) for b in printable} | {b: chr(0x100 + i) for i, b in enumerate(others)}


def library_tokenizer(tokenizer_json: str) -> Tokenizer:
    """The tokenizers library's own tokenizer, for whole texts.

    It keeps to one thread unless the environment says otherwise: every core has a task of its own.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def added_tokens(tokenizer_json: str) -> dict[bytes, int]:
    """Strings that are cut out of a text before splitting, in UTF-8, with their ids."""
    return {token["content"].encode(): token["id"] for token in json.loads(tokenizer_json)["added_tokens"]}


def cut_out_pattern(tokens: Iterable[bytes]) -> re.Pattern | None:
    """A pattern that finds any of the added tokens, or None without any."""
    return re.compile(b"|".join(map(re.escape, sorted(tokens, key=len, reverse=True)))) if tokens else None


@functools.cache
def _sure_splits() -> np.ndarray:
    """Whether a split is certain between two bytes, by ``first * 256 + second``.

    Letters, digits, punctuation and white space split from each other, with two
    exceptions: a space joins what follows it, and an apostrophe may join letters. Nothing
    is certain next to a character outside ASCII.
    """
    kinds = np.zeros(256, dtype=np.int8)
    kinds[0x00:0x80] = 3
    kinds[[*range(0x30, 0x3A)]] = 2
    kinds[[*range(0x41, 0x5B), *range(0x61, 0x7B)]] = 1
    kinds[[*range(0x09, 0x0E), SPACE]] = 4
    known = kinds > 0
    sure = known[:, None] & known & (kinds[:, None] != kinds)
    sure[SPACE] = False
    sure[ord("'"), kinds == 1] = False
    return sure.ravel()


@functools.cache
def _is_ascii_white() -> np.ndarray:
    white = np.zeros(256, dtype=bool)
    white[[*range(0x09, 0x0E), SPACE]] = True
    return white


def _white_follows(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Whether white space starts at each place; ``data`` has three more bytes behind the last place."""
    first, second, third = data[at], data[at + 1], data[at + 2]
    white = _is_ascii_white()[first]
    if (first >= 0xC2).any():
        white |= (first == 0xC2) & ((second == 0x85) | (second == 0xA0))
        white |= (first == 0xE1) & (second == 0x9A) & (third == 0x80)
        general = (third <= 0x8A) | (third == 0xA8) | (third == 0xA9) | (third == 0xAF)
        white |= (first == 0xE2) & (((second == 0x80) & general) | ((second == 0x81) & (third == 0x9F)))
        white |= (first == 0xE3) & (second == 0x80) & (third == 0x80)
    return white


class Pieces(NamedTuple):
    """The pieces of a group of texts."""

    different: list[bytes]
    """Each different piece once."""
    order: np.ndarray
    """The pieces of all texts in order, as places in ``different``."""
    ends: np.ndarray
    """Where each text's pieces end in ``order``, after a leading 0."""


def cut(texts: pa.Array, cut_out: re.Pattern | None) -> Pieces:
    """Cut texts (strings; None counts as empty) at places where the tokenizer certainly splits them.

    An added token is a piece of its own.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, raw = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    size = int(offsets[-1] - offsets[0])
    if not size:
        return Pieces([], np.zeros(0, dtype=np.int64), np.zeros(len(texts) + 1, dtype=np.int64))
    data = np.zeros(size + 3, dtype=np.uint8)
    data[:size] = np.frombuffer(raw, dtype=np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]

    starts = np.zeros(size + 1, dtype=bool)
    starts[1:size] = _sure_splits()[data[: size - 1].astype(np.uint16) << 8 | data[1:size]]
    # The last character of white space splits off from the others, unless it ends the text.
    white = np.flatnonzero(_is_ascii_white()[data[:size]])
    at_end = np.zeros(size + 1, dtype=bool)
    at_end[offsets] = True
    starts[white[~_white_follows(data, white + 1) & ~at_end[white + 1]]] = True
    if cut_out is not None and cut_out.search(data[:size]):
        _cut_out(data[:size].tobytes(), offsets, cut_out, starts)
    starts[offsets] = True

    places = np.flatnonzero(starts[:size])
    ends = np.searchsorted(places, offsets)
    places = np.append(places, size)
    pieces = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(places) - 1, [None, pa.py_buffer(places), pa.py_buffer(data)])
    coded = pieces.dictionary_encode()
    return Pieces(coded.dictionary.to_pylist(), coded.indices.to_numpy(), ends)


def _cut_out(data: bytes, offsets: np.ndarray, pattern: re.Pattern, starts: np.ndarray) -> None:
    """Make every added token a piece, in the texts that hold one."""
    found = np.array([match.span() for match in pattern.finditer(data)])
    first = np.searchsorted(offsets, found[:, 0], side="right") - 1
    last = np.searchsorted(offsets, found[:, 1], side="left")
    for text in sorted({i for a, b in zip(first, last) for i in range(a, b)}):
        begin, end = int(offsets[text]), int(offsets[text + 1])
        spans = [(begin + m.start(), begin + m.end()) for m in pattern.finditer(data[begin:end])]
        for a, b in spans:
            # White space before the token ends there, so its last character stays with it.
            if data[a - 2 : a].isspace():
                starts[a - 1] = False
            starts[a + 1 : b] = False
        for a, b in spans:
            starts[[a, b]] = True


class PieceMemory:
    """Looks up the encodings of pieces, encoding new ones in groups.

    ``encode`` maps a list of pieces to a list of encodings (any value but None). Pieces
    met in a second group are held longest, at most ``limit`` of them; beyond that the
    older half goes. Half as many are held that were met in one group
    only. What is forgotten is encoded again, which costs time but changes no result. The
    encodings in ``lasting`` are known from the start and stay.
    """

    def __init__(self, encode: Callable[[list[bytes]], list], limit: int = 250_000, lasting: dict[bytes, object] | None = None):
        self.encode = encode
        self.limit = limit
        self.lasting = lasting or {}
        self.known: dict[bytes, object] = {}
        self.met_once: dict[bytes, object] = {}

    def look_up(self, pieces: list[bytes]) -> list:
        """The encodings of different pieces."""
        found = list(map(self.known.get, pieces))
        new = []
        for i in [i for i, value in enumerate(found) if value is None]:
            piece = pieces[i]
            found[i] = self.lasting.get(piece)
            if found[i] is None and (value := self.met_once.pop(piece, None)) is not None:
                found[i] = self.known[piece] = value
            elif found[i] is None:
                new.append(i)
        if len(self.known) > self.limit:
            self.known = dict(islice(self.known.items(), len(self.known) // 2, None))
        if new:
            fresh = [pieces[i] for i in new]
            for i, piece, value in zip(new, fresh, self.encode(fresh)):
                found[i] = value
                if len(piece) <= REMEMBERED_LENGTH:
                    self.met_once[piece] = value
            if len(self.met_once) > self.limit // 2:
                self.met_once = dict(islice(self.met_once.items(), len(self.met_once) - self.limit // 4, None))
        return found


def encode_texts(texts: pa.Array, memory: PieceMemory, cut_out: re.Pattern | None) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all texts in a row, and where each text's ids end, after a leading 0.

    ``memory`` holds ids as bytes of little-endian 32-bit integers.
    """
    pieces = cut(texts, cut_out)
    known = memory.look_up(pieces.different)
    ids = np.frombuffer(b"".join(known), dtype="<u4")
    lengths = np.fromiter(map(len, known), dtype=np.int64, count=len(known)) // 4
    firsts = np.cumsum(lengths) - lengths
    counts = lengths[pieces.order]
    ends = np.concatenate([[0], np.cumsum(counts)])
    places = np.repeat(firsts[pieces.order] - ends[:-1], counts) + np.arange(ends[-1])
    return ids[places], ends[pieces.ends]


def text_groups(texts: pa.Array, size: int = GROUP_BYTES) -> Iterator[pa.Array]:
    """The texts of an Arrow batch in order, in slices of about ``size`` bytes or one text."""
    texts = texts.cast(pa.large_string())
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    start = 0
    while start < len(texts):
        end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + size, side="right")) - 1)
        yield texts.slice(start, end - start)
        start = end
