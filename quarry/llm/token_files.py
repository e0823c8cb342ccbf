"""Token id files from which single documents can be read.

A file is a series of independent zstandard frames, one for each document, in the
published seekable format: after the frames come a skippable frame with the document
ids and one with the seek table (compressed size, size and checksum of every frame).
Any zstandard tool can decompress the whole; ``read_documents`` decompresses only the
frames asked for. Ids are little-endian unsigned 32-bit integers, each document ending
with the end id.

Documents lie in ascending order of ``doc_id`` over the files. Every task attempt
writes a file of its own name, and the Parquet index, which Spark commits, lists the
files that count, so a lost executor or a repeated task never leaves half a file in use.
"""

from __future__ import annotations

import functools
import struct
import uuid
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.bpe_pieces import PieceMemory, added_tokens, cut_out_pattern, encode_texts, library_tokenizer, text_groups

SKIPPABLE_DOCUMENTS = 0x184D2A50
SKIPPABLE_SEEK_TABLE = 0x184D2A5E
SEEKABLE_MAGIC = 0x8F92EAB1
CHECKSUM_FLAG = 0x80
SEEK_ENTRY = np.dtype([("compressed", "<u4"), ("size", "<u4"), ("checksum", "<u4")])
NO_ID = np.iinfo(np.int64).min
"""Stands for a NULL ``doc_id`` in a file."""


@functools.lru_cache(maxsize=1)
def _encoder(tokenizer_json: str) -> tuple[PieceMemory, object]:
    tokenizer = library_tokenizer(tokenizer_json)

    def encode(pieces: list[bytes]) -> list[bytes]:
        found = tokenizer.encode_batch_fast([piece.decode() for piece in pieces], add_special_tokens=False)
        return [array("I", x.ids).tobytes() for x in found]

    return PieceMemory(encode), cut_out_pattern(added_tokens(tokenizer_json))


def _open(path: str) -> tuple[fs.FileSystem, str]:
    """The file system and inner path of ``path``, a URI or an absolute local path."""
    if path.startswith("file:"):
        path = "/" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(path)


def write_file(path: str, documents: Iterator[tuple[int | None, bytes]]) -> tuple[int, int]:
    """Write (doc_id, ids) pairs to a new file; returns the numbers of documents and ids."""
    system, inner = _open(path)
    system.create_dir(inner.rpartition("/")[0], recursive=True)
    compressor = zstandard.ZstdCompressor(level=1, write_checksum=True)
    doc_ids, entries, size = [], [], 0
    with system.open_output_stream(inner, compression=None) as out:
        for doc_id, ids in documents:
            frame = compressor.compress(ids)
            out.write(frame)
            doc_ids.append(NO_ID if doc_id is None else doc_id)
            entries.append((len(frame), len(ids), xxhash.xxh64_intdigest(ids) & 0xFFFFFFFF))
            size += len(ids)
        names = np.array(doc_ids, dtype="<i8").tobytes()
        table = np.array(entries, dtype=SEEK_ENTRY).tobytes()
        out.write(struct.pack("<II", SKIPPABLE_DOCUMENTS, len(names)) + names)
        out.write(struct.pack("<II", SKIPPABLE_SEEK_TABLE, len(table) + 9) + table)
        out.write(struct.pack("<IBI", len(entries), CHECKSUM_FLAG, SEEKABLE_MAGIC))
    return len(entries), size // 4


def read_documents(path: str, wanted: set[int] | None = None) -> Iterator[tuple[int | None, int, bytes]]:
    """(doc_id, ids before it in the file, ids) of the wanted documents, or of all, in file order.

    Only the seek table, the document ids and the wanted frames are read. A frame whose
    checksum differs raises ValueError.
    """
    system, inner = _open(path)
    decompressor = zstandard.ZstdDecompressor()
    with system.open_input_file(inner) as file:
        end = file.size()
        frames, _, magic = struct.unpack("<IBI", file.read_at(9, end - 9))
        if magic != SEEKABLE_MAGIC:
            raise ValueError(f"{path} has no seek table")
        at = end - 9 - frames * SEEK_ENTRY.itemsize
        table = np.frombuffer(file.read_at(frames * SEEK_ENTRY.itemsize, at), dtype=SEEK_ENTRY)
        doc_ids = np.frombuffer(file.read_at(frames * 8, at - 8 - frames * 8), dtype="<i8").tolist()
        offsets = np.cumsum(table["compressed"], dtype=np.int64) - table["compressed"]
        before = (np.cumsum(table["size"], dtype=np.int64) - table["size"]) // 4
        for i, doc_id in enumerate(doc_ids):
            if wanted is None or doc_id in wanted:
                ids = decompressor.decompress(file.read_at(int(table["compressed"][i]), int(offsets[i])))
                if xxhash.xxh64_intdigest(ids) & 0xFFFFFFFF != table["checksum"][i]:
                    raise ValueError(f"frame {i} of {path} is damaged")
                yield None if doc_id == NO_ID else doc_id, int(before[i]), ids


def write_token_files(documents: DataFrame, folder: str, tokenizer_json: str, end_id: int) -> None:
    """Encode ``text`` of every document and write the ids under ``folder``, in ascending ``doc_id`` order.

    NULL and empty texts have the end id alone. Rows without a ``doc_id`` come first;
    rows that share one lie side by side, in text order. No document, no file. ``folder``
    must not hold token files yet, and be on storage that all executors reach.
    """
    end = struct.pack("<I", end_id)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memory, cut_out = _encoder(tokenizer_json)

        def encoded() -> Iterator[tuple[int | None, bytes]]:
            for batch in batches:
                doc_ids = iter(batch.column("doc_id").to_pylist())
                for texts in text_groups(batch.column("text")):
                    ids, ends = encode_texts(texts, memory, cut_out)
                    for start, stop in zip(ends, ends[1:]):
                        yield next(doc_ids), ids[start:stop].tobytes() + end

        rows = encoded()
        if (first := next(rows, None)) is not None:
            part = TaskContext.get().partitionId()
            path = f"{folder}/ids/part-{part:06d}-{uuid.uuid4().hex}.zst"
            n_documents, n_tokens = write_file(path, (row for some in ([first], rows) for row in some))
            yield pa.RecordBatch.from_pylist([{"part": part, "path": path, "n_documents": n_documents, "n_tokens": n_tokens}])

    (
        documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(write, "part long, path string, n_documents long, n_tokens long")
        .write.parquet(f"{folder}/index")
    )


def read_token_files(spark: SparkSession, folder: str, wanted: set[int] | None = None) -> DataFrame:
    """Documents stored by ``write_token_files``: doc_id, start (ids of all documents before it) and ids (binary).

    ``wanted`` restricts the rows to some doc_ids; other documents are not decompressed.
    """
    files = spark.read.parquet(f"{folder}/index")
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # a row for each file
    files = files.withColumn("start", F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0)))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file in batch.to_pylist():
                rows, size = [], 0
                for doc_id, before, ids in read_documents(file["path"], wanted):
                    rows.append((doc_id, file["start"] + before, ids))
                    size += len(ids)
                    if size > 8_000_000:
                        yield _rows(rows)
                        rows, size = [], 0
                if rows:
                    yield _rows(rows)

    tasks = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    return files.repartition(tasks, "path").mapInArrow(read, "doc_id long, start long, ids binary")


def _rows(rows: list[tuple[int | None, int, bytes]]) -> pa.RecordBatch:
    doc_ids, starts, ids = zip(*rows)
    return pa.RecordBatch.from_arrays(
        [pa.array(doc_ids, pa.int64()), pa.array(starts, pa.int64()), pa.array(ids, pa.binary())], ["doc_id", "start", "ids"]
    )
