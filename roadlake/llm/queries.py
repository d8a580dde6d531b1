"""The operators applied to whole tables of a folder, one function of (spark, base) per operator."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlake.llm.common import held_out
from roadlake.llm.language import detect_language, fit_language_model
from roadlake.llm.line_dedup import drop_repeated_lines
from roadlake.llm.main_text import extract_main_text
from roadlake.llm.mixing import mix
from roadlake.llm.packing import pack
from roadlake.llm.phrases import collocations
from roadlake.llm.quality import fit_quality_model, score_quality
from roadlake.llm.rules import apply_rules
from roadlake.llm.simhash import near_duplicates
from roadlake.llm.token_counts import count_tokens
from roadlake.llm.token_files import read_token_files, write_token_files
from roadlake.llm.top_k import nearest
from roadlake.session import work_dir
from roadlake.sources.tables import read_table


def repeated_lines(spark: SparkSession, base: str) -> DataFrame:
    """Per document: lines, lines dropped because other documents hold them too, and the hash of the text that stays."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    return drop_repeated_lines(docs).select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def near_duplicate_groups(spark: SparkSession, base: str) -> DataFrame:
    """Per document: its SimHash in hexadecimal and the smallest document of its near-duplicate group."""
    found = near_duplicates(read_table(spark, base, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def packed_sequences(spark: SparkSession, base: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of up to 1,024 tokens."""
    return pack(read_table(spark, base, "documents"))


def token_id_files(spark: SparkSession, base: str) -> DataFrame:
    """All documents written as compressed token-id files in order of id, and read back."""
    path = work_dir(spark, "token-ids")
    write_token_files(read_table(spark, base, "documents"), path)
    return read_token_files(spark, path)


def source_mix(spark: SparkSession, base: str) -> DataFrame:
    """Per document: its words, its source's words and target, and the words that the mix takes."""
    mixed = mix(read_table(spark, base, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def page_texts(spark: SparkSession, base: str) -> DataFrame:
    """Per page: its main text without markup, menus and other boilerplate."""
    pages = read_table(spark, base, "pages").select("page_id", "url", "html")
    return extract_main_text(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """Per document: the language of its text, as learned from four fifths of the documents."""
    docs = read_table(spark, base, "documents").select("doc_id", "text", "lang").withColumn("held_out", held_out(0, 5))
    model = fit_language_model(docs.where("NOT held_out"))
    return detect_language(docs.select("doc_id", "held_out", "text"), model).select("doc_id", "held_out", "lang_pred", "score")


def text_quality(spark: SparkSession, base: str) -> DataFrame:
    """Per document: the probability that its text is good, as learned from two thirds of the labels."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    model = fit_quality_model(docs, read_table(spark, base, "labels").where(~held_out(1, 3)))
    scored = score_quality(docs, model).withColumn("held_out", held_out(1, 3))
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def rule_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Per document: statistics of its text, and whether fixed limits and learned rules keep it."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    found = apply_rules(docs, read_table(spark, base, "labels"))
    return found.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def nearest_vectors(spark: SparkSession, base: str) -> DataFrame:
    """The ten vectors with the highest inner product for every hundredth vector."""
    return nearest(read_table(spark, base, "embeddings"), "vec_id % 100 = 0")


def token_counts(spark: SparkSession, base: str) -> DataFrame:
    """Per document: bytes and tokens of its text, and whether it has more than 4,096 tokens."""
    return count_tokens(read_table(spark, base, "documents").select("doc_id", "text")).drop("text")


def bound_phrases(spark: SparkSession, base: str) -> DataFrame:
    """Per language: the 2,000 phrases of two or three words that are most tightly bound."""
    return collocations(read_table(spark, base, "documents"))
