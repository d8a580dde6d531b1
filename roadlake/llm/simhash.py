"""Near-duplicate documents by SimHash.

Every text gets a 64-bit fingerprint of its word shingles; documents whose
fingerprints differ in few bits are linked, and links are followed to groups.

Linked fingerprints are found with an inverted index over byte positions.  Two
fingerprints that differ in k bits agree in at least 8 - k of their 8 bytes.
One byte alone is shared by a 256th of the corpus, so a posting list is kept
for each combination of positions of which k differing bits must leave one
whole.  Pairs that meet in a list have their equal bytes counted, and those
that reach the guaranteed minimum have their differing bits counted.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadlake.llm.common import map_batches, same_as, stored
from roadlake.operators.graph import connected_components

BYTES = 8


def fingerprint(text: bytes | None, width: int = 3, seed: int = 42) -> int:
    """SimHash of a text's word shingles as a signed 64-bit integer; 0 without words.

    A-Z count as lower case.  With fewer words than ``width`` the whole
    sequence is the one shingle.  A bit is set if more than half of the
    shingles' XXH64 hashes have it.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    width = min(width, len(words))
    hashes = b"".join([xxhash.xxh64_digest(x, seed) for x in map(b" ".join, zip(*(words[i:] for i in range(width))))])
    bits = np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, 8), axis=1)
    half = len(bits) / 2
    return int.from_bytes(np.packbits(bits.sum(0, dtype=np.int64) > half).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, width: int = 3, seed: int = 42) -> DataFrame:
    """(doc_id, fp): the fingerprint of every row's text."""
    return map_batches(
        docs.select("doc_id", F.col("text").cast("binary").alias("text")),
        lambda b: {"doc_id": b["doc_id"], "fp": [fingerprint(t, width, seed) for t in b["text"].to_pylist()]},
        T.StructType([docs.schema["doc_id"], T.StructField("fp", T.LongType())]),
    )


def _long(value: int) -> int:
    """A 64-bit pattern as Spark's signed long."""
    return value - (1 << 64) if value >> 63 else value


def _masks(max_bits: int) -> list[int]:
    """Byte positions in max_bits + 2 blocks; every pair of blocks is a key, as two blocks stay whole."""
    blocks = [sum(0xFF << (8 * p) for p in range(BYTES) if p % (max_bits + 2) == i) for i in range(max_bits + 2)]
    return [_long(a | b) for a, b in combinations(blocks, 2)]


def _equal_bytes(a: str, b: str) -> Column:
    differing = F.col(a).bitwiseXOR(F.col(b))
    return sum((differing.bitwiseAND(F.lit(_long(0xFF << (8 * p)))) == 0).cast("int") for p in range(BYTES))


def _meeting_points(max_bits: int) -> Column:
    """Points that two fingerprints share exactly if they differ in at most ``max_bits`` (1 or 2) bits.

    For two bits: the fingerprint and its 64 one-bit changes.  For one bit: the
    fingerprint with each bit cleared, marked with that bit.
    """
    bits = [_long(1 << i) for i in range(64)]
    if max_bits == 2:
        points = [F.struct(F.lit(0).alias("bit"), F.col("fp").bitwiseXOR(F.lit(b)).alias("at")) for b in [0, *bits]]
    else:
        points = [F.struct(F.lit(i).alias("bit"), F.col("fp").bitwiseAND(F.lit(~b)).alias("at")) for i, b in enumerate(bits)]
    return F.explode(F.array(*points))


def close_fingerprints(fps: DataFrame, max_bits: int = 2, long_list: int = 64) -> DataFrame:
    """Links (a, b) between the ``id`` of distinct fingerprints (fp, id) that differ in 1 to ``max_bits`` bits.

    Connects exactly the fingerprints that a chain of such differences
    connects.  Pairs are formed in posting lists of up to ``long_list``
    fingerprints.  Members of longer lists meet at shared points instead, each
    of which at most 65 fingerprints can share, so that a large group of
    similar texts costs in proportion to its size.
    """
    if max_bits not in (1, 2):
        raise ValueError("max_bits must be 1 or 2")
    keys = [F.struct(F.lit(i).alias("i"), F.col("fp").bitwiseAND(F.lit(m)).alias("key")) for i, m in enumerate(_masks(max_bits))]
    postings = fps.select("fp", "id", F.explode(F.array(*keys)).alias("k")).select("k.i", "k.key", "fp", "id")
    sizes = postings.groupBy("i", "key").agg(F.count("*").alias("size")).where("size > 1")
    shared = stored(postings.join(sizes, ["i", "key"]), "postings")
    lists = shared.where(F.col("size") <= long_list).groupBy("i", "key").agg(F.collect_list(F.struct("fp", "id")).alias("x"))
    pairs = (
        lists.select("x", F.explode("x").alias("l"))
        .select("l", F.explode("x").alias("r"))
        .where("l.fp < r.fp")
        .select(F.col("l.fp").alias("fa"), F.col("r.fp").alias("fb"), F.col("l.id").alias("a"), F.col("r.id").alias("b"))
        .where(_equal_bytes("fa", "fb") >= BYTES - max_bits)
        .where(F.bit_count(F.col("fa").bitwiseXOR(F.col("fb"))) <= max_bits)
        .select("a", "b")
    )
    met = (
        shared.where(F.col("size") > long_list)
        .select("fp", "id")
        .distinct()
        .select("id", _meeting_points(max_bits).alias("p"))
        .groupBy("p")
        .agg(F.min("id").alias("a"), F.collect_list("id").alias("ids"))
        .where(F.size("ids") > 1)
        .select("a", F.explode("ids").alias("b"))
        .where("a <> b")
    )
    return pairs.unionAll(met)


def near_duplicates(docs: DataFrame, width: int = 3, max_bits: int = 2, seed: int = 42) -> DataFrame:
    """(doc_id, fp, component_id) for every row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` that can be reached over
    fingerprints differing in at most ``max_bits`` bits, the row's own
    included.  Texts without words have fingerprint 0 and are linked like any
    other.  Rows that share a ``doc_id`` each get a row.  A NULL ``doc_id`` is
    never a component's name: its row takes the name of the group that its
    text belongs to, or NULL if no row there has an id.
    """
    rows = stored(fingerprints(docs, width, seed), "fingerprints")
    groups = stored(rows.groupBy("fp").agg(F.min("doc_id").alias("id")), "groups")
    links = close_fingerprints(groups.where("id IS NOT NULL"), max_bits)
    merged = connected_components(links)
    named = groups.join(merged, F.col("id") == F.col("node"), "left").select(
        F.col("fp").alias("__fp"), F.coalesce("component", "id").alias("component_id")
    )
    return rows.join(named, same_as("fp", "__fp")).select("doc_id", "fp", "component_id")
