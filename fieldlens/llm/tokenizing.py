"""Token ids of a word-level BPE tokenizer, several times faster than encoding whole texts.

A tokenizer whose pre-tokenizer drops white space encodes what stands between it on its own. Texts
repeat their words, so each worker keeps the ids of those it has met. Texts outside the Latin
ranges, or with the tokenizer's special tokens in them, go through the tokenizer as a whole;
either way the ids are those of ``Tokenizer.encode(text, add_special_tokens=False)``.
"""

from __future__ import annotations

import re
import unicodedata
from array import array
from functools import cache

import numpy as np
from tokenizers import Tokenizer

# Words, alone and with what is written around them, kept per worker; with their ids this is about 130 MB.
MOST_CHUNKS = 550_000
# Up to here case, normal form and character classes are the same in Python and in the tokenizer.
_LAST = 0x24F


@cache
def _word_pattern() -> re.Pattern:
    """Contractions, runs of letters, single digits, and runs of other marks, among the first characters."""
    of = {"L": "", "N": ""}
    for i in range(_LAST + 1):
        kind = unicodedata.category(chr(i))[0]
        if kind in of:
            of[kind] += re.escape(chr(i))
    space = r"\t-\r \x85\xa0"
    return re.compile(rf"'s|'t|'re|'ve|'m|'ll|'d|[{of['L']}]+|[{of['N']}]|[^{space}{of['L']}{of['N']}]+")


class _Chunks(dict):
    """What stands between white space, to its ids as unsigned 32-bit integers.

    The words within are kept too, so that other marks or capitals cost no new encoding.
    """

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer
        self.pattern = _word_pattern()

    def __missing__(self, chunk: str) -> bytes:
        if len(self) >= MOST_CHUNKS:
            self.clear()
        low = chunk.lower()
        words = [low] if low.isascii() and low.isalpha() else self.pattern.findall(low)
        packed = self._encode(chunk) if words == [chunk] else b"".join([self[w] for w in words])
        self[chunk] = packed
        return packed

    def _encode(self, word: str) -> bytes:
        if not (word.isascii() and word.isprintable()):
            word = self.tokenizer.pre_tokenizer.pre_tokenize_str(word)[0][0]
        return array("I", [t.id for t in self.tokenizer.model.tokenize(word)]).tobytes()


class WordEncoder:
    """Encodes texts with the tokenizer in the file ``path``."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            self.tokenizer = Tokenizer.from_str(f.read())
        self._special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        # 0x1C to 0x1F are white space to Python but not to the tokenizer.
        self._strange = re.compile(rf"[^\x00-\x1b\x20-{chr(_LAST)}]")
        self._chunks = _Chunks(self.tokenizer)

    def encode(self, text: str | None) -> np.ndarray:
        """The ids of a text; none for null and empty texts."""
        if not text:
            return np.zeros(0, "<u4")
        if self._strange.search(text) or any(token in text for token in self._special):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4")
        plain = text if text.isascii() else unicodedata.normalize("NFC", text)
        return np.frombuffer(b"".join(map(self._chunks.__getitem__, plain.split())), "<u4")


@cache
def encoder(path: str) -> WordEncoder:
    """One encoder per worker and file."""
    return WordEncoder(path)
