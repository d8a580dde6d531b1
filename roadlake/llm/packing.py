"""Packing of documents into training sequences, related documents together.

A document first fills whole sequences of its own.  What remains of it is
packed with its lexical neighbours: pieces that share heavy terms are gathered
in one shard, where a piece asks for others with its 16 heaviest terms; each shard builds a BM25 inverted index over the token ids of its
pieces, and a piece that starts a sequence retrieves unused neighbours, best
first, until the sequence is full.  What a piece is about is judged by the terms
of its whole document.  The last neighbour is cut to fit and its rest starts the next
sequence.  Term statistics cover the documents of all shards.

What is left at a shard's end goes into sequences whose lengths are powers of
two, which need no padding.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadlake.llm.clusters import WIDTH, Node, direction, learn_clusters
from roadlake.llm.common import map_batches, stored
from roadlake.llm.encoding import checksum, default_tokenizer, encoder

K1, B = 1.2, 0.75


def bm25(idf: np.ndarray, counts: np.ndarray, lengths: np.ndarray | int, mean_length: float) -> np.ndarray:
    """The weight of terms that occur ``counts`` times in documents of these lengths."""
    return idf * counts * (K1 + 1) / (counts + K1 * (1 - B + B * lengths / mean_length))


def _counted(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ids in order and how often each occurs; for short arrays in less time than ``np.unique``."""
    if not len(ids):
        return ids, np.zeros(0, np.int64)
    ids = np.sort(ids)
    ends = np.flatnonzero(np.append(ids[1:] != ids[:-1], True))
    return ids[ends], np.diff(ends, prepend=-1)


def document_terms(rest: pa.Scalar, terms: pa.Scalar, dtype: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    """The distinct token ids of a whole document and how often each occurs.

    ``terms`` holds both as 32-bit numbers if the document fills whole
    sequences; if not, it is empty and ``rest`` holds all ids.
    """
    known = np.frombuffer(terms.as_buffer(), np.uint32)
    return (known[: len(known) // 2].astype(dtype), known[len(known) // 2 :]) if len(known) else _counted(np.frombuffer(rest.as_buffer(), dtype))


def _heaviest(weights: np.ndarray, most: int) -> np.ndarray:
    """Indexes of the ``most`` largest weights in descending order, ties in order of index."""
    near = np.flatnonzero(weights >= np.partition(weights, -most)[-most]) if len(weights) > most else np.arange(len(weights))
    return near[np.argsort(-weights[near], kind="stable")[:most]]


class ShardIndex:
    """BM25 over the documents of one shard's pieces: each term's postings, heaviest terms per piece."""

    def __init__(self, found: list[tuple[np.ndarray, np.ndarray]], idf: np.ndarray, mean_length: float, query_terms: int = 16):
        n, lengths = len(found), np.array([counts.sum() for _, counts in found])
        owners = np.repeat(np.arange(n), [len(terms) for terms, _ in found])
        terms, counts = (np.concatenate(x) for x in zip(*found))
        weights = bm25(idf[terms], counts, lengths[owners], mean_length)
        ends = np.cumsum([0, *(len(own) for own, _ in found)])
        self.queries = [terms[a:b][_heaviest(weights[a:b], query_terms)] for a, b in zip(ends[:-1], ends[1:])]
        order = np.argsort(terms, kind="stable")
        self.docs, self.weights = owners[order], weights[order]
        self.first = np.concatenate([[0], np.cumsum(np.bincount(terms, minlength=len(idf)))])
        self.size = n

    def scores(self, piece: int) -> np.ndarray:
        """BM25 score of every piece for the heaviest terms of ``piece``."""
        spans = [slice(self.first[t], self.first[t + 1]) for t in self.queries[piece]]
        return np.bincount(np.concatenate([self.docs[s] for s in spans]), np.concatenate([self.weights[s] for s in spans]), self.size)


def _best_first(scores: np.ndarray, first: int = 32) -> Iterator[int]:
    """Indexes in descending order of score; the sort of the long tail waits until it is needed."""
    if len(scores) > first:
        top = np.argpartition(-scores, first)[:first]
        yield from top[np.lexsort((top, -scores[top]))].tolist()
        scores = scores.copy()
        scores[top] = -np.inf
        yield from np.argsort(-scores, kind="stable")[: len(scores) - first].tolist()
    else:
        yield from np.argsort(-scores, kind="stable").tolist()


def fill(index: ShardIndex, lengths: np.ndarray, window: int) -> Iterator[list[tuple[int, int, int]]]:
    """Sequences of (piece, start, length) that hold every token once; all but the last are full.

    A sequence starts with the piece that the last one cut, or else with the
    first unused one, and goes on with that piece's best unused neighbours.
    """
    packed, cut, following = np.zeros(len(lengths), np.int64), None, 0
    while True:
        while following < len(lengths) and packed[following]:
            following += 1
        seed = following if cut is None else cut
        if seed == len(lengths):
            return
        neighbours = _best_first(np.where(packed == 0, index.scores(seed), -1.0))
        sequence, room = [], window
        for piece in chain([seed], neighbours):
            if piece != seed and packed[piece] or not room:
                break
            if piece == seed and sequence:
                continue
            length = min(int(lengths[piece] - packed[piece]), room)
            sequence.append((piece, int(packed[piece]), length))
            packed[piece] += length
            room -= length
        last = sequence[-1][0]
        cut = last if packed[last] < lengths[last] else None
        yield sequence


def split_by_powers(sequence: list[tuple[int, int, int]]) -> Iterator[list[tuple[int, int, int]]]:
    """A sequence cut into sequences whose lengths are the powers of two that sum to its length."""
    total, pieces = sum(x[2] for x in sequence), sequence[::-1]
    for power in [1 << i for i in reversed(range(total.bit_length())) if total >> i & 1]:
        part = []
        while power:
            piece, start, length = pieces.pop()
            taken = min(length, power)
            part.append((piece, start, taken))
            power -= taken
            if taken < length:
                pieces.append((piece, start + taken, length - taken))
        yield part


def _encode(docs: DataFrame, tokenizer: str, window: int) -> DataFrame:
    """Per row: its token count, the checksums of the whole sequences it fills alone, its term counts if there are any, and the ids that remain."""

    def encode(batch: pa.RecordBatch) -> dict:
        counts, full, terms, rest = [], [], [], []
        for ids in encoder(tokenizer).documents(batch["text"]):
            whole = len(ids) // window * window
            counts.append(len(ids))
            full.append([checksum(ids[i : i + window]) for i in range(0, whole, window)])
            terms.append(np.array(_counted(ids), np.uint32).tobytes() if whole else b"")
            rest.append(ids[whole:].tobytes())
        return {"doc_id": batch["doc_id"], "place": range(len(counts)), "doc_tokens": counts, "full": full, "terms": terms, "rest": rest}

    fields = T.StructType.fromDDL("place int, doc_tokens bigint, full array<bigint>, terms binary, rest binary")
    return map_batches(docs.select("doc_id", "text"), encode, T.StructType([docs.schema["doc_id"], *fields]))


def _term_counts(rows: DataFrame, dtype: np.dtype, size: int) -> np.ndarray:
    """In how many documents each token id occurs; at most one number per id leaves a batch."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.zeros(size, np.int64)
            for rest, terms in zip(batch["rest"], batch["terms"]):
                known = np.frombuffer(terms.as_buffer(), np.uint32)
                # an id that occurs more than once in the index is counted once
                found[known[: len(known) // 2] if len(known) else np.frombuffer(rest.as_buffer(), dtype)] += 1
            held = np.flatnonzero(found)
            yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(found[held])], names=["term", "n"])

    holders = np.zeros(size)
    for row in rows.select("rest", "terms").mapInArrow(count, "term bigint, n bigint").groupBy("term").agg(F.sum("n").alias("n")).collect():
        holders[row["term"]] = row["n"]
    return holders


#: Rows from which the clusters are learned at most: 64 MB of vectors on the Spark driver.
SAMPLE_ROWS = 1 << 18


def _gathered(rows: DataFrame, total: int, shard_docs: int, idf: np.ndarray, mean_length: float, dtype: np.dtype) -> DataFrame:
    """``rows`` with the column ``shard``: pieces with the same heavy terms share one of about ``shard_docs`` rows or fewer.

    The shards are learned from 16 rows for each, and 20,000 at least, but never
    more than ``SAMPLE_ROWS``.  Beyond 16,000 shards the sample tells groups of
    shards apart, and pieces are dealt out by chance within a group.
    """

    def directions(batch: pa.RecordBatch) -> np.ndarray:
        vectors = np.zeros((len(batch), WIDTH), np.float32)
        for i, (rest, known) in enumerate(zip(batch["rest"], batch["terms"])):
            terms, counts = document_terms(rest, known, dtype)
            vectors[i] = direction(terms, bm25(idf[terms], counts, counts.sum(), mean_length), len(idf))
        return vectors

    rows = rows.withColumn("chance", F.xxhash64("doc_id", "place").bitwiseAND((1 << 62) - 1))
    clusters = Node()
    if total > shard_docs:
        share = min(1.0, min(SAMPLE_ROWS, max(20_000, 16 * total / shard_docs)) / total)
        sample = rows.where(F.pmod(F.xxhash64("chance"), F.lit(1 << 30)) < int(share * (1 << 30))).select("chance", "rest", "terms")
        found = map_batches(sample, lambda b: {"chance": b["chance"], "vector": [x.tobytes() for x in directions(b)]}, "chance bigint, vector binary").toArrow().sort_by("chance")
        vectors = np.frombuffer(b"".join(found["vector"].to_pylist()), np.float32).reshape(-1, WIDTH)
        clusters = learn_clusters(vectors, total / max(len(vectors), 1), shard_docs)
    columns = [c for c in rows.columns if c != "chance"]
    schema = T.StructType([*rows.select(columns).schema, T.StructField("shard", T.LongType())])
    return map_batches(rows, lambda b: {c: b[c] for c in columns} | {"shard": clusters.place(directions(b), b["chance"].to_numpy())}, schema)


def pack(docs: DataFrame, tokenizer: str | None = None, window: int = 1024, shard_docs: int = 4096) -> DataFrame:
    """One row per piece: doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset.

    Every row's text is encoded and ended with id 0 (NULL counts as empty, so
    that each row has at least one token).  Each token lies in exactly one
    piece: ``length`` tokens from ``start`` of its document, at ``offset`` of
    sequence ``sequence_id``.  Sequences have ``window`` tokens (a power of
    two) or a smaller power of two, so none needs padding.  Rows that share a
    ``doc_id`` are packed as separate documents.
    """
    if window & (window - 1):
        raise ValueError("window must be a power of two")
    tokenizer = tokenizer or default_tokenizer()
    dtype, vocabulary = encoder(tokenizer).dtype, encoder(tokenizer).size
    rows = stored(_encode(docs, tokenizer, window), "encoded")
    size = rows.agg(F.count("*").alias("rows"), F.sum("doc_tokens").alias("tokens")).first()
    holders = _term_counts(rows, dtype, vocabulary)
    idf = np.log1p((size["rows"] - holders + 0.5) / (holders + 0.5)).astype(np.float32)
    mean_length = (size["tokens"] or 1) / max(size["rows"], 1)
    kind = docs.schema["doc_id"].dataType
    schema = T.StructType([T.StructField("doc_id", kind), *T.StructType.fromDDL("start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, sequence_id bigint, offset bigint")])

    def pack_shard(key: tuple, table: pa.Table) -> pa.Table:
        table = table.sort_by([("doc_id", "ascending"), ("place", "ascending")])
        first_id, out = key[0].as_py() << 32, []
        sequences = 0
        for row, full in enumerate(table["full"].to_pylist()):
            for i, crc in enumerate(full):
                out.append((row, i * window, window, crc, first_id + sequences, 0))
                sequences += 1
        rest = [np.frombuffer(x.as_buffer(), dtype) for x in table["rest"]]
        owners = [row for row, ids in enumerate(rest) if len(ids)]
        pieces = [rest[row] for row in owners]
        if pieces:
            starts = [len(full) * window for full in table["full"].to_pylist()]
            found = [document_terms(table["rest"][row], table["terms"][row], dtype) for row in owners]
            packed = fill(ShardIndex(found, idf, mean_length), np.array([len(p) for p in pieces]), window)
            for sequence in (part for whole in packed for part in split_by_powers(whole)):
                offset = 0
                for piece, start, length in sequence:
                    row = owners[piece]
                    out.append((row, starts[row] + start, length, checksum(pieces[piece][start : start + length]), first_id + sequences, offset))
                    offset += length
                sequences += 1
        row, start, length, crc, sequence, offset = (np.array(x, np.int64) for x in (zip(*out) if out else [[]] * 6))
        own = table.take(pa.array(row))
        return pa.table([own["doc_id"], start, length, crc, own["doc_tokens"], sequence, offset], names=schema.names)

    return _gathered(rows, size["rows"], shard_docs, idf, mean_length, dtype).groupBy("shard").applyInArrow(pack_shard, schema)
