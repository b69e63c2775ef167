"""Token ids of whole texts, with each distinct word encoded once per worker.

The tokenizer splits at white space and lower-cases, so a text's ids are the
ids of its words in a row. Workers remember the ids of the words they have
met; only new words go through the tokenizer.
"""

from __future__ import annotations

import re
import unicodedata

import numpy as np
from tokenizers import Tokenizer

LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
SPECIAL = b"<|"
#: Letters, which may be non-ASCII, then one run of marks or none. An apostrophe may start a contraction.
LETTERS = re.compile(rb"([a-z\x80-\xff]+)([!-&(-/:-@\[-`{-~]*)")
PRINTED = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
#: Byte-level vocabularies write a printable byte as itself and the others, in order, from character 256 on.
BYTE_CHARACTERS = {b: b if b in PRINTED else 256 + b - sum(p < b for p in PRINTED) for b in range(256)}


class WordIds(dict):
    """Ids of words as little-endian unsigned 32-bit integers, filled as words are asked for."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self.tokenizer = tokenizer
        self.model = tokenizer.model

    def __missing__(self, word: bytes) -> bytes:
        if word.isalpha() and word.islower():
            self[word] = found = self._look_up(word)
            return found
        parts = LETTERS.fullmatch(word)
        if parts and self._is_one_piece(parts[1]) and SPECIAL not in word:
            if parts[2]:
                found = self[parts[1]] + self[parts[2]]
            else:
                found = self._look_up(word)
        else:
            ids = self.tokenizer.encode(word.decode(errors="replace"), add_special_tokens=False).ids
            found = np.array(ids, "<u4").tobytes()
        self[word] = found
        return found

    def _look_up(self, letters: bytes) -> bytes:
        tokens = self.model.tokenize(letters.decode("latin-1").translate(BYTE_CHARACTERS))
        return np.array([token.id for token in tokens], "<u4").tobytes()

    @staticmethod
    def _is_one_piece(letters: bytes) -> bool:
        """Whether the tokenizer neither changes nor splits these letters before it looks them up."""
        if letters.isascii():
            return True
        text = letters.decode(errors="replace")
        return text.isalpha() and text == text.lower() and unicodedata.is_normalized("NFC", text)


class WordTokenizer:
    """Encodes texts of a lower-casing tokenizer that drops white space.

    Special tokens are matched with their case, so a text that may hold one
    keeps its capitals.
    """

    def __init__(self, definition: str, max_words: int = 600_000):
        self.ids = WordIds(Tokenizer.from_str(definition))
        self.max_words = max_words

    def encode(self, text: bytes) -> bytes:
        """The ids of a text as little-endian unsigned 32-bit integers."""
        if len(self.ids) > self.max_words:
            self.ids.clear()
        plain = text if SPECIAL in text else text.translate(LOWER)
        return b"".join(map(self.ids.__getitem__, plain.split()))


_tokenizers: dict[tuple[int, int], WordTokenizer] = {}


def shared_tokenizer(definition: str, max_words: int = 600_000) -> WordTokenizer:
    """One tokenizer per worker process, kept between tasks; it remembers about ``max_words`` words."""
    key = hash(definition), max_words
    if key not in _tokenizers:
        _tokenizers.clear()
        _tokenizers[key] = WordTokenizer(definition, max_words)
    return _tokenizers[key]
