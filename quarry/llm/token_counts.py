"""Counting the tokens of texts without building the tokens.

Most words of a text are themselves entries of the tokenizer's vocabulary. Which
entries encode alone as one token is established once per process, by encoding the
vocabulary itself; words found there count 1 without any merging. Only the other
pieces are merged, and their counts remembered.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quarry.llm.bpe_pieces import PieceMemory, added_tokens, cut, cut_out_pattern, library_tokenizer, text_groups


def whole_tokens(tokenizer: Tokenizer) -> dict[bytes, int]:
    """The vocabulary's entries, in UTF-8, that encode alone as exactly one token, each with the count 1.

    An entry may be cut by the split pattern, or unreachable by the merges; such
    entries are left out, and so are parts of characters.
    """
    ids = range(tokenizer.get_vocab_size(with_added_tokens=False))
    texts = [tokenizer.decode([i], skip_special_tokens=False) for i in ids]
    encoded = tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    return {text.encode(): 1 for i, text, encoding in zip(ids, texts, encoded) if encoding.ids == [i]}


@functools.lru_cache(maxsize=1)
def _counter(tokenizer_json: str) -> tuple[PieceMemory, object]:
    tokenizer = library_tokenizer(tokenizer_json)

    def merge(pieces: list[bytes]) -> list[int]:
        found = tokenizer.encode_batch_fast([piece.decode() for piece in pieces], add_special_tokens=False)
        return [len(x.ids) for x in found]

    return PieceMemory(merge, lasting=whole_tokens(tokenizer)), cut_out_pattern(added_tokens(tokenizer_json))


def token_count(text: Column | str, tokenizer_json: str) -> Column:
    """Number of tokens (long) that the byte-level BPE tokenizer gives for ``text``; 0 for NULL and ''.

    No begin, end or padding tokens are added and nothing is cut off. An added token's
    string inside a text counts as that one token, as the tokenizers library has it.
    """

    @F.arrow_udf("long")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        memory, cut_out = _counter(tokenizer_json)
        for batch in batches:
            counts = [np.zeros(0, dtype=np.int64)]
            for texts in text_groups(batch):
                pieces = cut(texts, cut_out)
                of_piece = np.array(memory.look_up(pieces.different), dtype=np.int64)
                totals = np.concatenate([[0], np.cumsum(of_piece[pieces.order])])
                counts.append(np.diff(totals[pieces.ends]))
            yield pa.array(np.concatenate(counts), pa.int64())

    return count(text)
