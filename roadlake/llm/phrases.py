"""Phrases whose words occur together more often than apart, mined with suffix trees.

The suffixes of all texts, cut to the longest phrase, are dealt out by their
first words (vertical partitioning).  A group of prefixes holds as many
suffixes as a task's memory allows; a word that starts too many is divided by
the word after it.  Each group builds its own part of the suffix tree, and the
count of a phrase is the total of the leaves below it.

Only words that are frequent themselves can be part of a frequent phrase.  They
are known from a bitmap of their hashes, whose size is fixed: as it fills up,
more suffixes are sent than needed, and the result stays the same.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadlake.llm.common import stored

#: Bits of a bitmap of words.
BITS = 1 << 24

#: Ids of what is no word: nothing between two spaces, and the end of a piece.
NOTHING, END = 0, 1

_PLAIN = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t.,;:!?\v\f\r", b"abcdefghijklmnopqrstuvwxyz \n\n\n\n\n\n\n\n\n")


def numbered_words(texts: list[bytes]) -> tuple[list[bytes], np.ndarray]:
    """The distinct words of ``texts``, and the texts as their numbers, with ``END`` between pieces."""
    numbers = defaultdict(count().__next__, {b"": NOTHING, b"\n": END})
    numbers.default_factory = count(2).__next__
    words = b"\n".join(texts).translate(_PLAIN).replace(b"\n", b" \n ").split(b" ")
    found = np.fromiter(map(numbers.__getitem__, words), np.int64, len(words))
    return list(numbers), found[found != NOTHING]


def _slices(batch: pa.RecordBatch, most: int) -> Iterator[tuple[str, list[bytes]]]:
    """The batch's texts by language, about ``most`` bytes at a time."""
    for lang in batch["lang"].unique():
        texts, size = [], 0
        for text in batch["text"].filter(pa.compute.equal(batch["lang"], lang)):
            texts.append(text.as_py())
            size += len(texts[-1])
            if size >= most:
                yield lang.as_py(), texts
                texts, size = [], 0
        if texts:
            yield lang.as_py(), texts


def _table(lang: str, columns: dict) -> pa.RecordBatch:
    size = len(next(iter(columns.values())))
    return pa.RecordBatch.from_pydict({"lang": pa.array([lang]).take(pa.array(np.zeros(size, np.int32))), **columns})


def _hashes(lang: str, words: list[bytes]) -> np.ndarray:
    """Hashes of (lang, word), as Spark's xxhash64 gives them."""
    seed = xxhash.xxh64_intdigest(lang.encode(), 42)
    return np.fromiter((xxhash.xxh64_intdigest(w, seed) for w in words), np.uint64, len(words))


def _bitmap(words: DataFrame) -> np.ndarray:
    """Which hashes modulo ``BITS`` belong to a word of (lang, word), packed in bytes; its size is fixed."""
    place = F.xxhash64("lang", "word").bitwiseAND(F.lit(BITS - 1)) + F.lit(1)  # Spark numbers bits from 1
    parts = words.select(place.alias("at")).groupBy(F.bitmap_bucket_number("at").alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("at")).alias("bits"))
    out = np.zeros(BITS // 8, np.uint8)
    for row in parts.collect():
        start = (row["part"] - 1) * 4096
        out[start : start + 4096] = np.frombuffer(bytes(row["bits"]), np.uint8)
    return out


def _held(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    at = (hashes & np.uint64(BITS - 1)).astype(np.int64)
    return (bitmap[at // 8] >> (at % 8).astype(np.uint8) & 1).astype(bool)


def _word_counts(texts: DataFrame, slice_bytes: int) -> DataFrame:
    """(lang, word, f): how often each word occurs."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, own in _slices(batch, slice_bytes):
                words, found = numbered_words(own)
                yield _table(lang, {"word": pa.array(words[2:], pa.binary()), "f": np.bincount(found, minlength=len(words))[2:]})

    counted = texts.mapInArrow(count_words, "lang string, word binary, f bigint")
    return counted.groupBy("lang", "word").agg(F.sum("f").alias("f"))


def _suffixes(texts: DataFrame, frequent: np.ndarray, heavy: np.ndarray, groups: int, slice_bytes: int) -> DataFrame:
    """(lang, group, whole, first, second, third, n): suffixes of two or three frequent words, equal ones of a slice together.

    All suffixes with the same first word share a group; if the word is heavy,
    those with the same first two; if the second is heavy too, those with the
    same three.  Only then is a pair not ``whole`` in its group.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, own in _slices(batch, slice_bytes):
                words, found = numbered_words(own)
                hashes = np.concatenate([np.zeros(2, np.uint64), _hashes(lang, words[2:])])
                usable, large = _held(frequent, hashes), _held(heavy, hashes)
                usable[:2] = large[:2] = False
                found = np.concatenate([np.where(usable[found], found, END), [END, END]])
                first, second, third = found[:-2], found[1:-1], found[2:]
                pairs = (first != END) & (second != END)
                first, second, third = first[pairs], second[pairs], third[pairs]
                order = np.lexsort((third, second, first))
                first, second, third = first[order], second[order], third[order]
                new = np.flatnonzero(np.r_[True, (np.diff(first) != 0) | (np.diff(second) != 0) | (np.diff(third) != 0)][: len(first)])
                total = np.diff(np.r_[new, len(first)])
                first, second, third = first[new], second[new], third[new]
                by_second = large[first]
                by_third = by_second & large[second]
                key = hashes[first] ^ np.where(by_second, hashes[second] * np.uint64(3), 0) ^ np.where(by_third, hashes[third] * np.uint64(5), 0)
                text = pa.array(words, pa.binary())
                yield _table(
                    lang,
                    {
                        "group": ((key >> np.uint64(24)) % np.uint64(groups)).astype(np.int32),
                        "whole": ~by_third,
                        "first": text.take(pa.array(first)),
                        "second": text.take(pa.array(second)),
                        "third": text.take(pa.array(third, mask=third == END)),
                        "n": total,
                    },
                )

    return texts.mapInArrow(cut, "lang string, group int, whole boolean, first binary, second binary, third binary, n bigint")


def _subtree(suffixes: pa.Table, least: int) -> pa.Table:
    """The phrases of two and three words with their counts, read from the leaves of a part of the suffix tree.

    Phrases that occur fewer than ``least`` times are left out, unless other
    parts may hold more of them.
    """
    pair = ["lang", "first", "second", "whole"]
    leaves = suffixes.group_by([*pair, "third"]).aggregate([("n", "sum")]).rename_columns([*pair, "third", "n"])
    nodes = leaves.group_by(pair).aggregate([("n", "sum")]).rename_columns([*pair, "n"])
    enough = pa.compute.greater_equal
    nodes = nodes.filter(pa.compute.or_(enough(nodes["n"], least), pa.compute.invert(nodes["whole"])))
    leaves = leaves.filter(pa.compute.and_(enough(leaves["n"], least), pa.compute.is_valid(leaves["third"])))
    nodes = nodes.append_column("third", pa.nulls(len(nodes), pa.binary()))
    columns = ["lang", "first", "second", "third", "n"]
    return pa.concat_tables([nodes.select(columns), leaves.select(columns)])


def frequent_phrases(texts: DataFrame, words: DataFrame, least: int, subtree_rows: int, slice_bytes: int) -> DataFrame:
    """(lang, first, second, third, a): phrases of two words (``third`` is NULL) or three that occur ``least`` times or more."""
    size = words.agg(F.sum("f")).first()[0] or 0
    shuffles = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tasks = max(shuffles, -(-size // subtree_rows))
    frequent, heavy = (_bitmap(words.where(F.col("f") >= most)) for most in (least, max(least, size // (8 * tasks))))

    def count_phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = list(batches)
        if held:
            yield from _subtree(pa.Table.from_batches(held), least).to_batches(max_chunksize=1 << 16)

    # groups are many more than tasks, so that every task gets about as much
    suffixes = _suffixes(texts, frequent, heavy, 64 * tasks, slice_bytes).repartition(tasks, "group").drop("group")
    counted = suffixes.mapInArrow(count_phrases, "lang string, first binary, second binary, third binary, n bigint")
    return counted.groupBy("lang", "first", "second", "third").agg(F.sum("n").alias("a")).where(F.col("a") >= least)


def _cut(k: int, left: str, right: str) -> Column:
    """The score of a phrase cut after ``k`` words, in exact integers."""
    a, l, r = (F.col(c).cast("decimal(15,0)") for c in ("a", left, right))
    score = F.call_function("div", F.lit(1_000_000).cast("decimal(7,0)") * (a * a), l * r)
    return F.struct(score.alias("score"), F.lit(k).alias("k"), F.col(left).alias("l"), F.col(right).alias("r"))


def collocations(docs: DataFrame, least: int = 10, most_ranks: int = 2000, subtree_rows: int = 1 << 20, slice_bytes: int = 1 << 22) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): the phrases of each language that are most tightly bound.

    Texts, with A-Z in lower case, are cut into pieces at ``.,;:!?`` and line
    ends, and those into words at spaces and tabs.  A phrase has two or three
    words of one piece and occurs ``a`` times, ``least`` or more.  Cut in two,
    its parts occur ``l`` and ``r`` times: it scores a * a / (l * r) in
    millionths, at the cut where that is least.  A pair is left out if a
    phrase of three words that holds it occurs at least half as often.  ``n``
    is the language's number of words.

    Equal scores go to the more frequent phrase, then to the first in byte
    order.  A NULL text has no words, a NULL ``lang`` is ``und``, repeated rows
    count as often as they occur, other columns are ignored, and an empty
    table gives an empty one.
    """
    texts = docs.where("text IS NOT NULL").select(F.coalesce("lang", F.lit("und")).alias("lang"), F.col("text").cast("binary").alias("text"))
    words = stored(_word_counts(texts, slice_bytes), "words")
    totals = words.groupBy("lang").agg(F.sum("f").alias("n"))
    phrases = stored(frequent_phrases(texts, words, least, subtree_rows, slice_bytes), "phrases")
    known = words.where(F.col("f") >= least)
    starts = phrases.join(known.select("lang", F.col("word").alias("first"), F.col("f").alias("f_first")), ["lang", "first"])
    last = F.coalesce("third", "second")
    ends = stored(starts.withColumn("last", last).join(known.select("lang", F.col("word").alias("last"), F.col("f").alias("f_last")), ["lang", "last"]), "phrases")
    pairs = ends.where("third IS NULL")
    tails = pairs.select("lang", F.col("first").alias("second"), F.col("second").alias("third"), F.col("a").alias("f_tail"))
    heads = pairs.select("lang", "first", "second", F.col("a").alias("f_head"))
    triples = ends.where("third IS NOT NULL").join(heads, ["lang", "first", "second"]).join(tails, ["lang", "second", "third"])
    inside = triples.select("lang", "a", F.explode(F.array(F.struct("first", "second"), F.struct(F.col("second").alias("first"), F.col("third").alias("second")))).alias("p"))
    longest = inside.groupBy("lang", "p.first", "p.second").agg(F.max("a").alias("longer"))
    alone = pairs.join(longest, ["lang", "first", "second"], "left").where("longer IS NULL OR 100 * longer < 50 * a")
    text = lambda *cols: F.concat_ws(" ", *[F.col(c).cast("string") for c in cols]).alias("phrase")
    scored = alone.select("lang", text("first", "second"), "a", _cut(1, "f_first", "f_last").alias("cut")).unionAll(
        triples.select("lang", text("first", "second", "third"), "a", F.least(_cut(1, "f_first", "f_tail"), _cut(2, "f_head", "f_last")).alias("cut"))
    )
    order = [F.desc("cut.score"), F.desc("a"), "phrase"]
    # the best of each slice first, so that no task sorts a whole language
    part = F.pmod(F.xxhash64("phrase"), F.lit(64))
    best = scored.withColumn("place", F.row_number().over(Window.partitionBy("lang", part).orderBy(*order))).where(F.col("place") <= most_ranks)
    ranked = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).where(F.col("rank") <= most_ranks)
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
