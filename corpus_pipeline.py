"""From raw documents to packed training sequences.

Each stage is a function of (spark, docs, base): it takes the documents that the
stage before it kept and returns those that it keeps, in the same columns.  The
last stage returns where each piece of each document lies in the sequences.
``run`` writes every stage's result to the shared work folder before the next
one reads it, so a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlake.llm.common import stored
from roadlake.llm.line_dedup import drop_repeated_lines
from roadlake.llm.mixing import mix
from roadlake.llm.packing import pack
from roadlake.llm.quality import fit_quality_model, score_quality
from roadlake.llm.simhash import near_duplicates
from roadlake.sources.tables import read_table

def _row_key() -> Column:
    """Tells rows apart that have no id or share one, by their text; rows with an id come first, in its order."""
    return F.struct(F.col("doc_id").isNull().alias("unnamed"), F.col("doc_id").alias("id"), F.xxhash64("text").alias("text"))


def _as_one(columns: list[str]) -> Column:
    """``columns`` as one column, its fields named by position, so that no name can clash."""
    return F.struct(F.lit(0).alias("own"), *[F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(columns)])


def _apart(carried: str, columns: list[str]) -> dict[str, Column]:
    """The columns that ``_as_one`` put together, by name."""
    return {c: F.col(carried).getField(f"c{i}").alias(c) for i, c in enumerate(columns)}


def _beside(docs: DataFrame, operator: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Apply ``operator`` to ``doc_id`` and ``text``, with all other columns carried along."""
    others = [c for c in docs.columns if c not in ("doc_id", "text")]
    back = _apart("others", others)
    return operator(docs.select("doc_id", "text", _as_one(others).alias("others"))).select(*[back.get(c, c) for c in docs.columns])


def good_documents(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """The documents whose text is more likely good than bad, judged by the labelled ones."""
    model = fit_quality_model(docs, read_table(spark, base, "labels"))
    return _beside(docs, lambda rows: score_quality(rows, model).where("score >= 0.5"))


def without_repeated_lines(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Every document, without the lines that it shares with two or more others; the last holder keeps them."""
    return _beside(docs, drop_repeated_lines)


def one_of_each_group(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """The document with the smallest id of every group of near duplicates; one without an id stays only if none has one."""
    found = near_duplicates(docs.select(_row_key().alias("doc_id"), "text"))
    kept = found.where("doc_id = component_id").select(F.col("doc_id").alias("key"))
    rows = docs.select(_row_key().alias("key"), _as_one(docs.columns).alias("doc"))
    return rows.join(kept, "key", "left_semi").dropDuplicates(["key"]).select(*_apart("doc", docs.columns).values())


def mixed_sources(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """The documents that the mix takes, each as often as it takes them."""
    mixed = mix(docs.select(_row_key().alias("doc_id"), "text", "source"))
    copies = mixed.groupBy(F.col("doc_id").alias("key")).agg(F.max("copies").alias("copies")).where("copies > 0")
    rows = docs.select(_row_key().alias("key"), _as_one(docs.columns).alias("doc")).join(copies, "key")
    return rows.select("doc", F.explode(F.sequence(F.lit(1), "copies"))).select(*_apart("doc", docs.columns).values())


def packed_sequences(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Every token of every document placed in training sequences of up to 1,024 tokens."""
    return pack(docs)


STAGES = [
    ("quality classifier", good_documents),
    ("line dedup", without_repeated_lines),
    ("near-duplicate removal", one_of_each_group),
    ("source mix", mixed_sources),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Apply all stages to the ``documents`` in the folder ``base``."""
    docs = read_table(spark, base, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, base), name.replace(" ", "-"))
    return docs
