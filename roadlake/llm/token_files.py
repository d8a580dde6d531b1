"""Token ids of documents in compressed blocks, each document readable on its own.

Documents are short, so they are compressed one by one with a zstandard
dictionary that is trained on serialized id arrays and shared by all blocks.

A block is one byte string:

    4 bytes    magic "IDS1"
    1 byte     width of an id in bytes
    8 bytes    hash of the dictionary that the block needs
    4 bytes    number of documents n
    n bytes    1 where the document has an id, else 0
    8 n bytes  document ids
    4 n bytes  token counts
    8 n bytes  where each document's frame ends in the payload
    the rest   payload: one zstandard frame per document

All numbers are little-endian.  A dataset is a folder with ``blocks`` and
``dictionary``.  Blocks are the rows of a Parquet table, so that every store
that Spark writes to will do and a repeated task leaves no half-written file.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlake.llm.common import excerpt, hashed_sample
from roadlake.llm.encoding import checksum, default_tokenizer, encoder

MAGIC = b"IDS1"
HEAD = struct.Struct("<4sB8sI")

#: part: the task that wrote the block, in order of doc_id; before: tokens in that part's earlier blocks.
BLOCKS = "part int, before bigint, n_tokens bigint, content binary"


def train_dictionary(samples: list[bytes], size: int = 1 << 16) -> bytes:
    """A zstandard dictionary for serialized id arrays; raw sample bytes where there are too few to train on."""
    try:
        return zstandard.train_dictionary(size, samples).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b"".join(samples)[-size:]


def _dictionary(data: bytes) -> zstandard.ZstdCompressionDict | None:
    return zstandard.ZstdCompressionDict(data) if data else None


class BlockWriter:
    """Gathers compressed documents and turns them into a block."""

    def __init__(self, dictionary: bytes, width: int, level: int = 3):
        self.hash, self.width = xxhash.xxh64_digest(dictionary), width
        self.compressor = zstandard.ZstdCompressor(level=level, dict_data=_dictionary(dictionary))
        self.clear()

    def clear(self) -> None:
        self.ids: list[int | None] = []
        self.counts: list[int] = []
        self.frames: list[bytes] = []
        self.bytes = 0

    def add(self, doc_id: int | None, tokens: np.ndarray) -> None:
        frame = self.compressor.compress(tokens.tobytes())
        self.ids.append(doc_id)
        self.counts.append(len(tokens))
        self.frames.append(frame)
        self.bytes += len(frame)

    def block(self) -> bytes:
        return b"".join(
            [
                HEAD.pack(MAGIC, self.width, self.hash, len(self.ids)),
                bytes(x is not None for x in self.ids),
                np.array([x or 0 for x in self.ids], "<i8").tobytes(),
                np.array(self.counts, "<u4").tobytes(),
                np.cumsum([len(x) for x in self.frames], dtype="<u8").tobytes(),
                *self.frames,
            ]
        )


class BlockReader:
    """Random access to the documents of a block."""

    def __init__(self, block: bytes, dictionary: bytes):
        magic, width, own, n = HEAD.unpack_from(block)
        if magic != MAGIC or own != xxhash.xxh64_digest(dictionary):
            raise ValueError("not a block of token ids, or written with another dictionary")
        at = HEAD.size
        known = np.frombuffer(block, np.uint8, n, at)
        ids = np.frombuffer(block, "<i8", n, at + n)
        self.ids = [int(x) if k else None for x, k in zip(ids, known)]
        self.counts = np.frombuffer(block, "<u4", n, at + 9 * n).astype(np.int64)
        self.ends = np.frombuffer(block, "<u8", n, at + 13 * n).astype(np.int64)
        self.payload = memoryview(block)[at + 21 * n :]
        self.dtype = np.dtype(f"<u{width}")
        self.decompressor = zstandard.ZstdDecompressor(dict_data=_dictionary(dictionary))

    def __len__(self) -> int:
        return len(self.ids)

    def tokens(self, i: int) -> np.ndarray:
        """The ids of the i-th document; no other document is read."""
        start = self.ends[i - 1] if i else 0
        return np.frombuffer(self.decompressor.decompress(self.payload[start : self.ends[i]]), self.dtype)


def write_token_files(docs: DataFrame, path: str, tokenizer: str | None = None, sample_docs: int = 2000, sample_chars: int = 8192, block_bytes: int = 1 << 22) -> None:
    """Encode every row's text, end it with id 0 and write the ids to ``path`` in ascending order of ``doc_id``.

    A NULL text counts as empty.  Rows with equal ``doc_id`` stand in order of
    their text, rows without one come first.  The dictionary is trained on about
    ``sample_docs`` documents chosen by hash, long ones with ``sample_chars``
    characters from all their parts; every document is written whole.
    """
    tokenizer = tokenizer or default_tokenizer()
    spark = docs.sparkSession
    rows = docs.select("doc_id", "text")

    def serialize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            samples = [ids.tobytes() for ids in encoder(tokenizer).documents(batch["text"])]
            yield pa.RecordBatch.from_arrays([pa.array(samples, pa.binary())], names=["ids"])

    cut = hashed_sample(rows, sample_docs).select(excerpt("text", sample_chars).alias("text"))
    dictionary = train_dictionary([bytes(r["ids"]) for r in cut.mapInArrow(serialize, "ids binary").collect()])
    spark.createDataFrame([(bytearray(dictionary),)], "content binary").coalesce(1).write.parquet(f"{path}/dictionary")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(tokenizer)
        writer, part, before = BlockWriter(dictionary, own.dtype.itemsize), TaskContext.get().partitionId(), 0

        def flush() -> pa.RecordBatch:
            nonlocal before
            row = [part, before, sum(writer.counts), writer.block()]
            before += row[2]
            writer.clear()
            return pa.RecordBatch.from_arrays([pa.array([x], t) for x, t in zip(row, (pa.int32(), pa.int64(), pa.int64(), pa.binary()))], names=["part", "before", "n_tokens", "content"])

        for batch in batches:
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), own.documents(batch["text"])):
                writer.add(doc_id, ids)
                if writer.bytes >= block_bytes:
                    yield flush()
        if writer.ids:
            yield flush()

    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(write, BLOCKS).write.parquet(f"{path}/blocks")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of every document in the files at ``path``.

    ``start`` counts the ids of all documents before it; ``ids_crc32`` is the
    CRC-32 of the ids as little-endian unsigned 32-bit integers.  The driver
    gathers one number per task that wrote blocks.
    """
    dictionary = bytes(spark.read.parquet(f"{path}/dictionary").first()["content"])
    blocks = spark.read.schema(BLOCKS).parquet(f"{path}/blocks")
    parts = blocks.groupBy("part").agg(F.sum("n_tokens").alias("n")).orderBy("part").collect()
    starts = dict(zip([r["part"] for r in parts], accumulate([0, *(r["n"] for r in parts)])))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, before, block in zip(batch["part"].to_pylist(), batch["before"].to_pylist(), batch["content"]):
                own = BlockReader(block.as_py(), dictionary)
                start = starts[part] + before + np.cumsum(own.counts) - own.counts
                sums = [checksum(own.tokens(i)) for i in range(len(own))]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(own.ids, pa.int64()), pa.array(start), pa.array(own.counts), pa.array(sums, pa.int64())], names=["doc_id", "start", "n_tokens", "ids_crc32"]
                )

    return blocks.select("part", "before", "content").mapInArrow(read, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")
