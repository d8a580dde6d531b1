"""Removal of lines that repeat across documents: menus, licence lines, copied passages.

A line's key is the line without white space at its ends and with A-Z in lower
case.  Each document sends the 128-bit hashes of its distinct keys; a key found
in enough documents stays only in the document with the largest id and its
lines are dropped everywhere else.  Texts are shuffled once, to meet the list
of keys that each document has to drop.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadlake.llm.common import map_batches, stored

BLANKS = b" \t\n\v\f\r"


def _key(line: bytes, min_chars: int) -> bytes | None:
    """The hash of a line's key, or None for a key that is too short to count."""
    key = line.strip(BLANKS).lower()
    if len(key) < min_chars or (len(key) < 4 * min_chars and len(key.decode("utf-8", "replace")) < min_chars):
        return None
    return xxhash.xxh3_128_digest(key)


def _line_keys(docs: DataFrame, min_chars: int) -> DataFrame:
    """(doc_id, h1, h2) for every distinct line key of every document."""

    def keys(batch: pa.RecordBatch) -> dict:
        ids, counts, found = batch["doc_id"], [], []
        for text in batch["text"].to_pylist():
            own = {_key(line, min_chars) for line in (text or b"").split(b"\n")}
            own.discard(None)
            counts.append(len(own))
            found.extend(own)
        halves = np.frombuffer(b"".join(found), "<i8").reshape(-1, 2)
        return {"doc_id": ids.take(pa.array(np.repeat(np.arange(len(ids)), counts))), "h1": halves[:, 0], "h2": halves[:, 1]}

    rows = docs.where("doc_id IS NOT NULL").select("doc_id", F.col("text").cast("binary").alias("text"))
    return map_batches(rows, keys, T.StructType([docs.schema["doc_id"], *T.StructType.fromDDL("h1 bigint, h2 bigint")]))


def drop_repeated_lines(docs: DataFrame, min_docs: int = 3, min_chars: int = 20) -> DataFrame:
    """``docs`` with repeated lines removed from ``text``, plus ``n_lines`` and ``n_dropped``.

    A key of at least ``min_chars`` characters held by at least ``min_docs``
    documents loses all its lines except in the document with the largest
    ``doc_id`` holding it, which keeps every one of them.  The other lines
    stay in order, joined by a line feed.  ``n_lines`` counts the lines before
    dropping.

    A NULL or empty text is one empty line.  Rows that share a ``doc_id``
    count as one document and are treated alike.  Rows with a NULL ``doc_id``
    are not counted and keep their lines.  Other columns pass through; existing
    columns named ``n_lines`` or ``n_dropped`` are replaced.
    """
    keys = _line_keys(docs, min_chars)
    holders = keys.groupBy("h1", "h2").agg(F.count_distinct("doc_id").alias("holders"), F.max("doc_id").alias("keeper"))
    # read back from files, so that the join below is free to split a very common line's partition
    repeated = stored(holders.where(F.col("holders") >= min_docs).drop("holders"), "repeated-lines")
    drops = (
        keys.join(repeated, ["h1", "h2"])
        .where("doc_id <> keeper")
        .groupBy("doc_id")
        .agg(F.collect_set(F.struct("h1", "h2")).alias("__drops"))
        .select("doc_id", "__drops.h1", "__drops.h2")
        .toDF("__doc_id", "__h1", "__h2")
    )
    docs = docs.drop("n_lines", "n_dropped")
    columns = docs.columns
    schema = T.StructType([*docs.schema, *T.StructType.fromDDL("n_lines bigint, n_dropped bigint")])

    def rebuild(batch: pa.RecordBatch) -> dict:
        texts, lines, dropped = [], [], []
        for text, h1, h2 in zip(batch["text"].to_pylist(), batch["__h1"], batch["__h2"]):
            parts = (text or "").split("\n")
            kept = parts
            if h1.is_valid:
                gone = np.stack([h1.values.to_numpy(), h2.values.to_numpy()], 1).astype("<i8").tobytes()
                gone = {gone[i : i + 16] for i in range(0, len(gone), 16)}
                kept = [x for x in parts if _key(x.encode("utf-8", "replace"), min_chars) not in gone]
            texts.append("\n".join(kept))
            lines.append(len(parts))
            dropped.append(len(parts) - len(kept))
        own = {name: batch[name] for name in columns}
        return own | {"text": texts, "n_lines": lines, "n_dropped": dropped}

    return map_batches(docs.join(drops, F.col("doc_id") == F.col("__doc_id"), "left"), rebuild, schema)
