from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from documents import documents, sorted_rows
from quarry.llm import bpe_codec, bpe_pieces, token_counts, token_files
from quarry.llm.bpe_pieces import read_tokenizer

TEXTS = [None, "", " ", " a", "a  b \n c\n\n", "don't we'll 12.5", "x<|endoftext|> y<|endoftext|>", "ab" * 5000, "é 漢字 🙂 \x1c a\x85 b", "word " * 300]


@pytest.fixture(scope="module")
def tokenizer_json():
    return read_tokenizer("byte_bpe_50k.json")


@pytest.fixture(scope="module")
def expected(tokenizer_json):
    tokenizer = Tokenizer.from_str(tokenizer_json)
    return [x.ids for x in tokenizer.encode_batch([t or "" for t in TEXTS], add_special_tokens=False)]


def test_codec_and_counts_agree_with_the_library(spark, tokenizer_json, expected):
    df = documents(spark, list(enumerate(TEXTS)))
    rows = df.select("doc_id", bpe_codec.encode("text", tokenizer_json).alias("ids"), token_counts.token_count("text", tokenizer_json).alias("n"))
    rows = rows.withColumn("decoded", bpe_codec.decode("ids", tokenizer_json)).collect()
    both = df.select("doc_id", bpe_codec.encode_and_decode("text", tokenizer_json).alias("both")).select("doc_id", "both.*").collect()
    assert {r.doc_id: (r.ids, r.text) for r in both} == {r.doc_id: (r.ids, r.decoded) for r in rows}
    assert len(rows) == len(TEXTS)
    for row in rows:
        assert row.ids == expected[row.doc_id] and row.n == len(row.ids)
        assert row.decoded == (TEXTS[row.doc_id] or "")


def test_random_texts_agree_with_the_library(tokenizer_json):
    rng = random.Random(7)
    parts = ["a", "Z", "re", "'", "'s", "n't", " ", "  ", "\n", "\t", ",", "_", "5", "é", "漢", "²", "»", "\xa0", "\u2003", "\u3000", "\x85", "\x1c", "🙂", "<|endoftext|>", "<|end"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randrange(14))) for _ in range(20_000)]
    tokenizer = Tokenizer.from_str(tokenizer_json)
    wanted = [x.ids for x in tokenizer.encode_batch(texts, add_special_tokens=False)]
    memory, cut_out = token_files._encoder(tokenizer_json)
    for ids, ends in (bpe_codec.Encoder(tokenizer_json).encode(pa.array(texts)), bpe_pieces.encode_texts(pa.array(texts), memory, cut_out)):
        assert [ids[a:b].tolist() for a, b in zip(ends, ends[1:])] == wanted


def test_memory_keeps_what_comes_back():
    encoded = []
    memory = bpe_pieces.PieceMemory(lambda pieces: encoded.extend(pieces) or [len(p) for p in pieces], limit=100, lasting={b"the": 1})
    for i in range(200):
        assert memory.look_up([b"the", b"often", b"once %d" % i]) == [1, 5, len("once %d" % i)]
        assert len(memory.known) <= 101 and len(memory.met_once) <= 51
    assert encoded.count(b"often") == 1 and b"the" not in encoded and len(encoded) == 201


def test_token_files_give_back_single_documents(spark, scratch, tokenizer_json, expected):
    rows = list(enumerate(TEXTS)) + [(None, TEXTS[3]), (4, TEXTS[4])]
    token_files.write_token_files(documents(spark, rows), f"{scratch}/tokens", tokenizer_json, end_id=2)
    stored = token_files.read_token_files(spark, f"{scratch}/tokens").collect()
    place = 0
    for row in sorted(stored, key=lambda r: r.start):
        ids = np.frombuffer(row.ids, dtype="<u4").tolist()
        assert ids == expected[3 if row.doc_id is None else row.doc_id] + [2] and row.start == place
        place += len(ids)
    order = [r.doc_id for r in sorted(stored, key=lambda r: r.start)]
    assert order == [None, *sorted([*range(len(TEXTS)), 4])]
    wanted = token_files.read_token_files(spark, f"{scratch}/tokens", wanted={4, 7})
    assert sorted_rows(wanted.select("doc_id")) == [(4,), (4,), (7,)]
