"""Phrases compared with plain counts over all texts at once."""

import random
import re
from collections import Counter, defaultdict

import pytest

from roadlake.llm.phrases import collocations
from roadlake.llm.queries import bound_phrases

COLUMNS = ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]


def expected(rows, least, ranks):
    """(lang, rank, phrase, a, l, r, n, score) from plain counters."""
    words, counts = Counter(), defaultdict(Counter)
    for text, lang in rows:
        lang = "und" if lang is None else lang
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            own = re.findall(r"[^\x20\x09]+", piece)
            words[lang] += len(own)
            for size in (1, 2, 3):
                counts[lang].update(tuple(own[i : i + size]) for i in range(len(own) - size + 1))
    out = []
    for lang, f in counts.items():
        found = []
        for p, a in f.items():
            if len(p) < 2 or a < least:
                continue
            if len(p) == 2 and any(100 * n >= 50 * a and p in (q[:2], q[1:]) for q, n in f.items() if len(q) == 3 and n >= least):
                continue
            score, _, l, r = min((1_000_000 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            found.append((-score, -a, " ".join(p).encode(), l, r))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(found)[:ranks], 1):
            out.append((lang, rank, phrase.decode(), -a, l, r, words[lang], -score))
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    """Made up for the test: few words, so that phrases repeat, overlap and tie; one word makes up half of all."""
    rng = random.Random(5)
    words = ["a"] * 12 + ["New", "york", "city", "É", "b#", "\x1c", "\x85x", "of", "the", "THE", "日本", "a.b", "end,", "x\ny", "t\tu", " "]
    texts = [" ".join(rng.choices(words, k=rng.randint(0, 60))) for _ in range(250)]
    return [(t, rng.choice(["en", "en", "de", None])) for t in texts] + [(None, "en"), ("", "fr"), ("a a a a " * 400, "en"), ("only once", "xx")]


@pytest.mark.parametrize("subtree_rows, slice_bytes", [(1 << 20, 1 << 22), (50, 300)])
def test_equals_plain_counts(spark, rows, subtree_rows, slice_bytes):
    docs = spark.createDataFrame([(*r, 1) for r in rows], "text string, lang string, word int")
    found = collocations(docs, 5, 40, subtree_rows, slice_bytes)
    assert sorted(tuple(r[c] for c in COLUMNS) for r in found.collect()) == expected(rows, 5, 40)


def test_document_phrases(spark, odd, sf):
    for base in (odd, sf):
        texts = [(r["text"], r["lang"]) for r in spark.read.parquet(f"{base}/documents.parquet").collect()]
        found = bound_phrases(spark, base)
        assert found.dtypes == [(c, "string" if c in ("lang", "phrase") else "bigint") for c in COLUMNS]
        assert sorted(map(tuple, found.collect())) == expected(texts, 10, 2000)


def test_empty_table(spark):
    assert collocations(spark.createDataFrame([], "text string, lang string")).count() == 0
