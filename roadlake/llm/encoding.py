"""Token ids of texts, by a public tokenizer's file.

Byte-level BPE joins no two words across a single space or line feed, so a
text's ids are the ids of its words in a row.  Many texts are encoded at once:
their distinct words are found, and only those that the Python worker has not
met lately go through the tokenizers library.  So do whole texts with longer
white space, and all texts of tokenizers of other kinds.
"""

from __future__ import annotations

import json
import os
import zlib
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

END_ID = 0

SPACE = r"[\s\x0b\x1c-\x1f\x{85}\pZ]"

#: White space that belongs together: a text that holds it is not cut into words.
RUN = rf"{SPACE}[ \n](?:{SPACE}|\z)|\A{SPACE}(?:{SPACE}|\z)"

#: A word that ends in a Latin letter or a digit, and the punctuation after it.
PUNCTUATED = r"(?s)^(?P<word>.*[0-9A-Za-z\x{C0}-\x{D6}\x{D8}-\x{F6}\x{F8}-\x{24F}])(?P<signs>[!-/:-@\[-`{-~]+)$"

#: Words beyond Latin letters are split by the library, whose Unicode tables decide there.
LATIN_END = "ɐ"


def default_tokenizer() -> str:
    """The byte-level BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _byte_letters() -> dict[int, str]:
    """The letter that stands for each byte: itself if visible, else the next free one from U+0100."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    return {b: chr(b) for b in visible} | {b: chr(0x100 + i) for i, b in enumerate(hidden)}


class Kept:
    """Ids of words already met, as two columns; when they are full, only the words met last stay."""

    def __init__(self, make: Callable[[str], bytes], most: int):
        self.make, self.most = make, most
        self.words, self.ids = pa.array([], pa.string()), pa.array([], pa.large_binary())

    def of(self, words: pa.Array) -> pa.Array:
        """The ids of each of these distinct words."""
        place = pc.index_in(words, value_set=self.words)
        met = place.is_valid().to_numpy(zero_copy_only=False)
        place = place.fill_null(0).to_numpy().astype(np.int64)
        if not met.all():
            new = words.filter(pa.array(~met))
            if len(self.words) + len(new) > self.most:
                self.words, self.ids = (x.take(pa.array(place[met])) for x in (self.words, self.ids))
                place[met] = np.arange(met.sum())
            place[~met] = len(self.words) + np.arange(len(new))
            made = pa.array([self.make(word) for word in new.to_pylist()], pa.large_binary())
            self.words, self.ids = pa.concat_arrays([self.words, new]), pa.concat_arrays([self.ids, made])
        return self.ids.take(pa.array(place))


class Encoder:
    """Encodes texts as little-endian id arrays of the smallest width that holds the vocabulary.

    The ids are those of the library's ``encode`` without added special
    tokens; a special token's own text, where a text holds it, is that token.
    """

    def __init__(self, path: str, keep_words: int = 1_000_000, slice_bytes: int = 1 << 24):
        self.tokenizer = Tokenizer.from_file(path)
        self.size = self.tokenizer.get_vocab_size()
        self.dtype = np.dtype("<u2" if self.size <= 1 << 16 else "<u4")
        self.code = "H" if self.dtype.itemsize == 2 else "I"
        self.end = np.array([END_ID], self.dtype)
        self.slice_bytes = slice_bytes
        spec = json.loads(self.tokenizer.to_str())
        split = spec["pre_tokenizer"] or {}
        self.letters = _byte_letters()
        self.by_word = (
            spec["model"]["type"] == "BPE"
            and spec["normalizer"] is None
            and split.get("type") == "ByteLevel"
            and split.get("use_regex")
            and not split.get("add_prefix_space")
            and self.tokenizer.token_to_id(self.letters[0x0A]) is not None
        )
        self.special = [t["content"] for t in spec["added_tokens"]]
        self.model = self.tokenizer.model
        self.words, self.signs = Kept(self._word, keep_words), Kept(self._whole, keep_words // 8)

    def _merge(self, part: str) -> bytes:
        return array(self.code, [t.id for t in self.model.tokenize(part)]).tobytes()

    def _letters(self, text: str) -> str:
        """The letters that stand for the text's UTF-8 bytes."""
        return text if text.isascii() else text.encode().decode("latin-1").translate(self.letters)

    def _whole(self, text: str) -> bytes:
        return array(self.code, self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def _word(self, word: str) -> bytes:
        """The ids of a word with the line feed that it begins with, or else with a space before it."""
        if word.isalpha() and max(word) < LATIN_END:
            return self._merge(self.letters[0x20] + self._letters(word))
        return self._whole(word if word.startswith("\n") else " " + word)

    def _slice(self, texts: pa.Array) -> Iterator[bytes]:
        """The ids of each text; a line feed put before it makes its first word like those of other lines."""
        whole = pc.match_substring_regex(texts, RUN)
        for special in self.special:
            whole = pc.or_(whole, pc.match_substring(texts, special))
        lines = pc.replace_substring(pc.if_else(whole, "", texts), "\n", " \n")
        split = pc.split_pattern(pc.binary_join_element_wise("\n", lines, ""), " ")
        words = split.flatten().dictionary_encode()
        parts = pc.extract_regex(words.dictionary, PUNCTUATED)
        bare = pc.coalesce(pc.struct_field(parts, "word"), words.dictionary).dictionary_encode()
        signs = pc.coalesce(pc.struct_field(parts, "signs"), "").dictionary_encode()
        found = [kept.of(x.dictionary).take(x.indices) for kept, x in ((self.words, bare), (self.signs, signs))]
        ids = pc.binary_join_element_wise(*found, pa.scalar(b"", pa.large_binary())).take(words.indices)
        ends = np.frombuffer(ids.buffers()[1], np.int64)[split.offsets.to_numpy()]
        data = memoryview(ids.buffers()[2] or b"")
        for i, library in enumerate(whole.to_pylist()):
            yield self._whole(texts[i].as_py()) if library else data[ends[i] + self.dtype.itemsize : ends[i + 1]]

    def encode_all(self, texts: pa.Array) -> Iterator[bytes]:
        """The ids of each text; NULL counts as empty."""
        if not self.by_word:
            yield from (self._whole(text or "") for text in texts.to_pylist())
            return
        texts = texts.cast(pa.string()).fill_null("")
        part = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64) // self.slice_bytes
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(texts)]
        for start, end in zip(cuts[:-1], cuts[1:]):
            if end > start:
                yield from self._slice(texts.slice(start, end - start))

    def encode(self, text: str | None) -> bytes:
        """The text's ids; NULL counts as empty."""
        return bytes(next(self.encode_all(pa.array([text], pa.string()))))

    def documents(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text with the end id."""
        return (np.concatenate([np.frombuffer(ids, self.dtype), self.end]) for ids in self.encode_all(texts))

    def document(self, text: str | None) -> np.ndarray:
        """The text's ids with the end id."""
        return next(self.documents(pa.array([text], pa.string())))


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """One encoder per file and Python worker."""
    return Encoder(path)


def checksum(ids: np.ndarray) -> int:
    """CRC-32 of ids written as little-endian unsigned 32-bit integers."""
    return zlib.crc32(ids.astype("<u4").tobytes())
