"""Token counts compared with what each library gives for the whole text."""

import os

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from roadlake.llm.queries import token_counts
from roadlake.llm.token_counts import count_tokens, default_tokenizer

# made up for the test
TEXTS = [
    None,
    "",
    " ",
    "  two  spaces ",
    "▁marked ▁ text",
    "<s> begin </s> <|endoftext|> end",
    "one word " * 4000,
    "x" * 30_000,
    "Grüße, señor! 中文 текст 12 34\n\n\tEnd. " * 500,
    "\x00 ́a é  b",
]


def _whole(path: str, text: str | None) -> int:
    if path.endswith(".model"):
        return len(SentencePieceProcessor(model_file=path).encode(text or ""))
    return len(Tokenizer.from_file(path).encode(text or "", add_special_tokens=False).ids)


@pytest.mark.parametrize("name", ["piece_bpe_32k.model", "byte_bpe_50k.json", "word_bpe_49k.json"])
@pytest.mark.parametrize("batch_chars", [7, 100_000])
def test_counts_equal_the_library(spark, name, batch_chars):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    rows = [(i, t, "kept") for i, t in enumerate([*TEXTS, *TEXTS[:4]])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens string").withColumnRenamed("n_tokens", "a.b")
    found = {r["doc_id"]: r for r in count_tokens(docs, path, limit=1000, batch_chars=batch_chars).collect()}
    assert len(found) == len(rows)
    for i, text, kept in rows:
        expected = _whole(path, text)
        assert found[i].asDict() == {
            "doc_id": i, "text": text, "a.b": kept, "n_bytes": len((text or "").encode()), "n_tokens": expected, "over_limit": expected > 1000
        }


def test_document_counts(spark, odd):
    found = token_counts(spark, odd)
    assert found.dtypes == [("doc_id", "bigint"), ("n_bytes", "bigint"), ("n_tokens", "bigint"), ("over_limit", "boolean")]
    texts = spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text").collect()
    model = SentencePieceProcessor(model_file=default_tokenizer())
    expected = sorted((r["doc_id"] or 0, len((r["text"] or "").encode()), len(model.encode(r["text"] or ""))) for r in texts)
    assert sorted((r["doc_id"] or 0, r["n_bytes"], r["n_tokens"]) for r in found.collect()) == expected


def test_empty_table(spark):
    assert count_tokens(spark.createDataFrame([], "doc_id long, text string")).count() == 0
