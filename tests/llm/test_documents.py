"""Operators over documents, each compared with a plain Python version on small rows made up for the test."""

import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from roadlake.llm.clusters import learn_clusters
from roadlake.llm.encoding import Encoder, default_tokenizer
from roadlake.llm.line_dedup import drop_repeated_lines
from roadlake.llm.mixing import fit_budget, mix, share_out
from roadlake.llm.packing import pack
from roadlake.llm.rules import apply_rules, base_failed, text_statistics
from roadlake.llm.simhash import close_fingerprints, fingerprint, near_duplicates
from roadlake.llm.token_files import BlockReader, BlockWriter, read_token_files, write_token_files

SCHEMA = "doc_id long, text string, lang string, source string, n_lines string, size string, key string"


def made_up(seed: int = 1, n: int = 60) -> list[tuple]:
    """Documents with shared lines, copies, near copies, odd white space, NULLs and one very long text."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdeéßÄ") for _ in range(rng.randint(1, 9)))
    lines = [" ".join(word() for _ in range(rng.randint(1, 12))) for _ in range(40)]
    texts = ["\n".join(rng.choice([*lines, lines[0], "  " + lines[1].upper() + "\t"]) for _ in range(rng.randint(1, 9))) for _ in range(n)]
    texts += [None, "", " \t\n\v ", "one", texts[0], texts[0], texts[0] + " end", "a  b   c\n\n d\x1ce  f", "x y z " * 400, " ".join(word() for _ in range(30_000)), "日本語 текст 😀"]
    return [(i * 7 % 997, t, "en", None if i % 11 == 0 else f"s{i % 4}", "own", "own", "own") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def rows():
    return made_up()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def none(docs):
    return docs.limit(0)


def test_repeated_lines(docs, rows, none):
    key = lambda line: line.encode().strip(b" \t\n\v\f\r").lower().decode()
    holders = defaultdict(set)
    for doc_id, text, *_ in rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add(doc_id)
    gone = lambda line, doc_id: len(key(line)) >= 20 and len(holders[key(line)]) >= 3 and max(holders[key(line)]) != doc_id
    expected = {}
    for doc_id, text, *_ in rows:
        lines = (text or "").split("\n")
        kept = [line for line in lines if not gone(line, doc_id)]
        expected[doc_id] = ("\n".join(kept), len(lines), len(lines) - len(kept), "own")
    found = drop_repeated_lines(docs)
    assert {r["doc_id"]: (r["text"], r["n_lines"], r["n_dropped"], r["key"]) for r in found.collect()} == expected
    assert any(x[2] for x in expected.values()) and drop_repeated_lines(none).count() == 0


def test_repeated_rows_count_as_one_document(spark):
    line = "a line that is long enough to count"
    docs = spark.createDataFrame([(1, line), (1, line), (2, line), (None, line), (None, line)], "doc_id long, text string")
    assert all(r["n_dropped"] == 0 for r in drop_repeated_lines(docs).collect())
    more = docs.unionAll(spark.createDataFrame([(3, line)], docs.schema))
    assert sorted((r["doc_id"] or 0, r["n_dropped"]) for r in drop_repeated_lines(more).collect()) == [(0, 0), (0, 0), (1, 1), (1, 1), (2, 1), (3, 0)]


def _groups(prints: dict[int, int], bits: int) -> dict[int, int]:
    names = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= bits and names[b] < names[a]:
                    names[a], changed = names[b], True
    return names


def test_near_duplicates(docs, rows, none):
    prints = {}
    for doc_id, text, *_ in rows:
        words = (text or "").encode().lower().split()
        hashes = [xxhash.xxh64_intdigest(b" ".join(words[i : i + 3]), 42) for i in range(max(1, len(words) - 2))] if words else []
        prints[doc_id] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert fingerprint((text or "").encode()) & (1 << 64) - 1 == prints[doc_id]
    found = near_duplicates(docs).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == _groups(prints, 2)
    assert len(found) == len(rows) and near_duplicates(none).count() == 0


@pytest.mark.parametrize("long_list", [0, 64])
@pytest.mark.parametrize("bits", [1, 2])
def test_links_of_short_and_long_posting_lists(spark, long_list, bits):
    from roadlake.operators.graph import connected_components

    rng = random.Random(bits)
    prints = {0: rng.getrandbits(64)}
    for i in range(1, 150):
        near = prints[rng.randrange(i)]
        for _ in range(rng.randint(1, 4)):
            near ^= 1 << rng.randrange(64)
        prints[i] = near
    prints = {i: p for p, i in {p: i for i, p in reversed(prints.items())}.items()}
    signed = [(p - (1 << 64) if p >> 63 else p, i) for i, p in prints.items()]
    links = close_fingerprints(spark.createDataFrame(signed, "fp long, id long"), bits, long_list)
    names = {i: i for i in prints} | {r["node"]: r["component"] for r in connected_components(links).collect()}
    assert names == _groups(prints, bits)


def test_encoder_equals_the_library(rows):
    tokenizer = Tokenizer.from_file(default_tokenizer())
    texts = [r[1] or "" for r in rows] + ["\x1c a\x85 b", "it's  we'll\n\n  x", " lead", "trail ", "  a", "<|endoftext|> x", "½² 12ab"]
    for own in (Encoder(default_tokenizer()), Encoder(default_tokenizer(), keep_words=5)):
        for text in texts:
            assert np.frombuffer(own.encode(text), own.dtype).tolist() == tokenizer.encode(text, add_special_tokens=False).ids
    words = Encoder(os.path.join(os.path.dirname(default_tokenizer()), "word_bpe_49k.json"))
    assert not words.by_word and len(words.document("Two words")) == 3


def test_encoder_cuts_texts_where_the_library_does():
    tokenizer, rng = Tokenizer.from_file(default_tokenizer()), random.Random(8)
    # made-up texts with all kinds of white space, letters and signs side by side
    parts = [" ", " ", "\n", "\t", "\xa0", "\x85", "\x1c", "\u2003", "a", "The", "é", "漢", "12", "²", ",", "...", "'s", "»", "ɐ", "\u0301", "<|endoftext|>"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 8))) for _ in range(5000)]
    own = Encoder(default_tokenizer(), keep_words=50, slice_bytes=2000)
    for text, ids in zip(texts, own.encode_all(pa.array(texts)), strict=True):
        assert np.frombuffer(ids, own.dtype).tolist() == tokenizer.encode(text, add_special_tokens=False).ids, text


def test_encoder_gives_the_library_each_word_once_for_many_texts():
    own, given = Encoder(default_tokenizer(), keep_words=1), Counter()
    make = own.words.make
    own.words.make = lambda word: given.update([word]) or make(word)
    assert len({bytes(ids) for ids in own.encode_all(pa.array(["red green, blue\nred. green  blue, (green)"] * 50))}) == 1
    assert given["green"] == given["blue"] == 1 and set(given.values()) == {1}


def _ids(rows) -> dict[int, np.ndarray]:
    own = Encoder(default_tokenizer())
    return {r[0]: own.document(r[1]).astype("<u4") for r in rows}


def test_token_files_round_trip(spark, docs, rows, none, tmp_path):
    ids, start = _ids(rows), 0
    write_token_files(docs, f"{tmp_path}/ids", sample_docs=20, block_bytes=5000)
    found = {r["doc_id"]: r for r in read_token_files(spark, f"{tmp_path}/ids").collect()}
    for doc_id in sorted(ids):
        r = found[doc_id]
        assert (r["start"], r["n_tokens"], r["ids_crc32"]) == (start, len(ids[doc_id]), zlib.crc32(ids[doc_id].tobytes()))
        start += len(ids[doc_id])
    write_token_files(none, f"{tmp_path}/none")
    assert read_token_files(spark, f"{tmp_path}/none").count() == 0


def test_one_document_of_a_block_is_read_alone():
    writer = BlockWriter(b"", 2)
    for i in (5, None, 7):
        writer.add(i, np.arange(i or 0, dtype="<u2"))
    block = BlockReader(writer.block(), b"")
    assert block.ids == [5, None, 7] and block.tokens(2).tolist() == list(range(7)) and len(block.tokens(1)) == 0
    with pytest.raises(ValueError):
        BlockReader(writer.block(), b"another dictionary")


@pytest.mark.parametrize("window,shard_docs", [(1024, 4096), (64, 7)])
def test_packing_places_every_token_once(docs, rows, none, window, shard_docs):
    ids, pieces, sequences = _ids(rows), defaultdict(list), defaultdict(list)
    for r in pack(docs, window=window, shard_docs=shard_docs).collect():
        own = ids[r["doc_id"]]
        assert r["doc_tokens"] == len(own) and r["ids_crc32"] == zlib.crc32(own[r["start"] : r["start"] + r["length"]].tobytes())
        pieces[r["doc_id"]].append((r["start"], r["length"]))
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for parts, sizes in ((pieces, {i: len(x) for i, x in ids.items()}), (sequences, None)):
        for key, spans in parts.items():
            end = 0
            for start, length in sorted(spans):
                assert start == end and length > 0
                end += length
            assert end == sizes[key] if sizes else end <= window and end & (end - 1) == 0
    assert set(pieces) == set(ids) and pack(none).count() == 0


def test_packing_prefers_related_documents(spark):
    rng = random.Random(4)
    words = [["".join(rng.choice(letters) for _ in range(6)) for _ in range(40)] for letters in ("abcde", "vwxyz")]
    docs = [(i, " ".join(rng.choice(words[i % 2]) for _ in range(60))) for i in range(60)]
    found = pack(spark.createDataFrame(docs, "doc_id long, text string")).groupBy("sequence_id").agg(F.count_distinct(F.col("doc_id") % 2).alias("kinds")).collect()
    assert sum(r["kinds"] == 1 for r in found) >= len(found) - 4


def test_packing_finds_related_documents_in_a_corpus_of_many_shards(spark):
    rng = random.Random(5)
    topics = [["".join(rng.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(6)) for _ in range(40)] for _ in range(60)]
    docs = spark.createDataFrame([(i, " ".join(rng.choice(topics[i % 60]) for _ in range(60))) for i in range(1200)], "doc_id long, text string")
    found = defaultdict(list)
    for r in pack(docs, shard_docs=50).collect():
        found[r["sequence_id"]].append(r["doc_id"] % 60)
    assert len({i >> 32 for i in found}) >= 24
    together = sum(max(Counter(x).values()) for x in found.values())
    assert together > 0.8 * sum(map(len, found.values()))


def test_what_remains_of_a_long_document_joins_documents_like_the_whole(spark):
    rng = random.Random(6)
    topics = [["".join(rng.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(6)) for _ in range(40)] for _ in range(8)]
    # each text is a topic's words, and then the same few words in all of them
    docs = [(i, " ".join(rng.choice(topics[i % 8]) for _ in range(50)) + " the end" * 60) for i in range(160)]
    found = defaultdict(list)
    for r in pack(spark.createDataFrame(docs, "doc_id long, text string"), window=256).collect():
        if r["length"] < 256:
            found[r["sequence_id"]].append(r["doc_id"] % 8)
    together = sum(max(Counter(x).values()) for x in found.values())
    assert together > 0.8 * sum(map(len, found.values()))


def test_copies_are_dealt_over_clusters_of_bounded_size():
    rng = np.random.default_rng(1)
    vectors = np.vstack([np.tile(rng.normal(size=64), (700, 1)), rng.normal(size=(300, 64))]).astype("f4")
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    sizes = Counter(learn_clusters(vectors, 1, 50).place(vectors, np.arange(1000)).tolist())
    assert max(sizes.values()) <= 50 and len(sizes) <= 40
    assert learn_clusters(vectors[:0], 1, 50).place(vectors[:2], np.arange(2)).tolist() == [0, 0]


def test_mix_meets_targets(docs, rows, none):
    found = mix(docs).collect()
    assert sorted(map(tuple, found)) == sorted(map(tuple, mix(docs.repartition(5)).collect())) if all(r["source"] for r in found) else len(found) == len(rows)
    sizes = {r[0]: len((r[1] or "").encode().split()) for r in rows}
    taken, sources = Counter(), {}
    for r in found:
        assert r["size"] == sizes[r["doc_id"]] and 0 <= r["copies"] <= 3
        taken[r["source"]] += r["copies"] * r["size"]
        sources[r["source"]] = (r["source_size"], r["target"])
    assert sum(size for size, _ in sources.values()) == sum(sizes.values())
    for source, (size, target) in sources.items():
        assert target <= 3 * size and target - 150 <= taken[source] <= target + 1 or size > 25_000
    assert mix(none).count() == 0


def test_budgets():
    assert [float(x) for x in share_out([10, 100, 0], [5, 2, 1])] == [30.0, 80.0, 0.0]
    histogram = {3: 5, 7: 2, 10: 4}
    reachable = {3 * a + 7 * b + 10 * c for a in range(6) for b in range(3) for c in range(5)}
    for budget in range(70):
        picks = fit_budget(histogram, budget, window=20)
        total = sum(length * n for length, n in picks.items())
        assert total <= budget and all(n <= histogram[x] for x, n in picks.items())
        assert total == max(x for x in reachable if x <= budget) or budget > 20


def test_windows_are_told_apart_by_all_bits_of_their_hashes(spark, monkeypatch):
    whole = F.xxhash64
    monkeypatch.setattr(F, "xxhash64", lambda *words: F.call_function("shiftleft", whole(*words), F.lit(60)))
    # the last four bits of the hashes of these three windows differ
    docs = spark.createDataFrame([("a b c d e",)], "text string")
    assert text_statistics(docs).first()["n_repeat_words"] == 0


def test_text_statistics(docs, rows, none):
    found = {r["doc_id"]: r for r in text_statistics(docs).withColumn("failed", base_failed()).collect()}
    for doc_id, text, *_ in rows:
        words = [w.decode() for w in (text or "").encode().split()]
        windows, covered = Counter(zip(words, words[1:], words[2:])), set()
        for i in range(len(words) - 2):
            if windows[tuple(words[i : i + 3])] > 1:
                covered |= {i, i + 1, i + 2}
        lines = [x for x in (text or "").split("\n") if x.encode().split()]
        r = found[doc_id]
        assert (r["n_words"], r["word_chars"], r["n_repeat_words"]) == (len(words), sum(map(len, words)), len(covered))
        assert (r["n_symbols"], r["n_dup_lines"]) == (len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)))
        assert r["failed"] == (len(words) < 50 or 2 * len(covered) > len(words))
    assert text_statistics(none).count() == 0


def test_learned_rules_reject_what_labels_reject(spark):
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 8)))
    texts = [" ".join(word() + ("%%%" if i % 4 == 0 else "") for _ in range(80)) for i in range(400)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = docs.selectExpr("doc_id", "int(doc_id % 4 <> 0) AS quality").where("doc_id < 300")
    found = apply_rules(docs, labels).collect()
    assert all(r["kept"] == (r["doc_id"] % 4 != 0) for r in found) and len(found) == 400
    assert all(r["kept"] for r in apply_rules(docs, labels.limit(0)).collect())


def test_hash_column_states_the_kept_text(docs):
    r = drop_repeated_lines(docs).select("text", F.sha2("text", 256).alias("h")).first()
    assert r["h"] == hashlib.sha256(r["text"].encode()).hexdigest()
