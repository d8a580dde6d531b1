"""Token counts of texts, without keeping the tokens.

Texts go to the tokenizer in batches of about equal size in bytes, so that a
task's memory does not depend on how long its texts are.  A text longer than a
batch is cut where no token can span the cut: at a single space between two
letters or digits.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadlake.llm.common import map_batches

SPACE = re.compile(r"(?<=\w) (?=\w)")

#: How SentencePiece writes a space.
MARK = "▁"


def default_tokenizer() -> str:
    """The SentencePiece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


class PieceCounter:
    """Counts with a SentencePiece model."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_file=path)
        pieces = map(self.model.id_to_piece, range(self.model.get_piece_size()))
        # a part gets its space back as the mark that the model puts before every text
        marked = self.model.encode("a b") == self.model.encode("a") + self.model.encode("b")
        self.can_cut = marked and not any(MARK in piece.lstrip(MARK) for piece in pieces)
        self.skip = 1

    def counts(self, texts: list[str]) -> list[int]:
        return [len(ids) for ids in self.model.encode(texts, num_threads=1)]


class JsonCounter:
    """Counts with a tokenizer file of the tokenizers library."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.model = Tokenizer.from_file(path)
        self.model.no_truncation()
        self.model.no_padding()
        spec = json.loads(self.model.to_str())
        split = spec["pre_tokenizer"] or {}
        self.can_cut = (
            spec["normalizer"] is None
            and split.get("type") == "ByteLevel"
            and bool(split.get("use_regex"))
            and not split.get("add_prefix_space")
            and not any(" " in token["content"] or token["lstrip"] or token["rstrip"] for token in spec["added_tokens"])
        )
        self.skip = 0

    def counts(self, texts: list[str]) -> list[int]:
        return [len(found) for found in self.model.encode_batch_fast(texts, add_special_tokens=False)]


@lru_cache(maxsize=2)
def counter(path: str) -> PieceCounter | JsonCounter:
    """One counter per file and Python worker."""
    return (PieceCounter if path.endswith(".model") else JsonCounter)(path)


def parts(text: str, most: int, skip: int) -> Iterator[str]:
    """``text`` cut at the first safe space after every ``most`` characters; ``skip`` is 1 to leave that space out."""
    start = 0
    while len(text) - start > most and (found := SPACE.search(text, start + most)):
        yield text[start : found.start()]
        start = found.start() + skip
    yield text[start:] if start else text


def batches(texts: list[str | None], most: int, own: PieceCounter | JsonCounter) -> Iterator[tuple[list[int], list[str]]]:
    """The texts' parts in batches of about ``most`` characters, each part with its text's place."""
    places, batch, size = [], [], 0
    for place, text in enumerate(texts):
        for part in parts(text or "", most if own.can_cut else len(text or ""), own.skip):
            places.append(place)
            batch.append(part)
            size += len(part)
            if size >= most:
                yield places, batch
                places, batch, size = [], [], 0
    if batch:
        yield places, batch


def count_tokens(docs: DataFrame, tokenizer: str | None = None, limit: int = 4096, batch_chars: int = 1 << 18) -> DataFrame:
    """``docs`` with ``n_bytes`` (of the text's UTF-8), ``n_tokens`` and ``over_limit``, whether there are more than ``limit``.

    Counts are those of the whole text, as the tokenizer's own library encodes
    it without added special tokens.  ``tokenizer`` is a SentencePiece
    ``.model`` or a ``.json`` file of the tokenizers library that every worker
    can read.

    A NULL or empty text has 0 bytes and 0 tokens.  Repeated rows each get
    their counts, an empty table gives an empty one, other columns pass
    through, and existing columns with the three names are replaced.  A long
    text without a safe space, or a tokenizer whose tokens may span spaces, is
    encoded in one piece.
    """
    tokenizer = tokenizer or default_tokenizer()
    docs = docs.drop("n_bytes", "n_tokens", "over_limit")
    columns = docs.columns

    def count(batch: pa.RecordBatch) -> dict:
        own, total = counter(tokenizer), np.zeros(len(batch), np.int64)
        for places, texts in batches(batch["text"].to_pylist(), batch_chars, own):
            np.add.at(total, places, own.counts(texts))
        return {name: batch[name] for name in columns} | {"n_tokens": total}

    counted = map_batches(docs, count, T.StructType([*docs.schema, T.StructField("n_tokens", T.LongType())]))
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return counted.select(*[F.col(f"`{c}`") for c in columns], size.alias("n_bytes"), "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
