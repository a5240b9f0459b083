"""Token ids of whole texts with a tokenizer file of the ``tokenizers`` library."""

from __future__ import annotations

import struct
from functools import lru_cache
from string import ascii_letters, ascii_lowercase, punctuation
from unicodedata import is_normalized

import numpy as np

IDS = np.dtype("<u4")


class Encoder(dict):
    """Encodes UTF-8 texts as little-endian unsigned 32-bit ids, without special tokens.

    Where the tokenizer drops white space, the ids of a text are those of its words one
    after another, so each distinct word is encoded once and remembered.  After
    ``remembered`` new words, those not met since as many words before are forgotten.
    Other tokenizers get whole texts.
    """

    def __init__(self, tokenizer_file: str, remembered: int = 500_000):
        from tokenizers import Tokenizer

        super().__init__()
        self.remembered, self.older = remembered, {}
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        parts = [self._whole(x) for x in ("spark", "plain.", "It's", "a,b", "Äther")]
        self.by_word = self._whole(" spark\n plain. It's\ta,b  Äther") == b"".join(parts)
        if self.by_word:
            self.letters = _Letters(self.tokenizer)
            self.tokenize = self.tokenizer.model.tokenize
            self.by_letters = self._letters("Spark") == parts[0] and self._letters("Äther") == parts[4]
            letters = [self.letters[c] for c in ascii_letters]
            closing = [m for m in punctuation if self._whole(f"spark{m}") == parts[0] + self._whole(m)]
            self.marks = "".join(closing).encode()
            self.plain_letters = self.by_letters and letters == [*ascii_lowercase, *ascii_lowercase]

    def encode(self, text: bytes) -> bytes:
        if not self.by_word:
            return self._whole(text.decode())
        return b"".join(map(self.__getitem__, text.split()))

    def _whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, IDS).tobytes()

    def _letters(self, word: str) -> bytes:
        """Ids of a word of letters, which the tokenizer's model takes as one piece."""
        ids = [t.id for t in self.tokenize("".join(map(self.letters.__getitem__, word)))]
        return struct.pack(f"<{len(ids)}I", *ids)

    def __missing__(self, word: bytes) -> bytes:
        ids = self.older.get(word) or self._word(word)
        if len(self) >= self.remembered:
            self.older = self.copy()
            self.clear()
        self[word] = ids
        return ids

    def _word(self, word: bytes) -> bytes:
        """Words of letters, with or without closing marks, take a short way to their ids."""
        if self.plain_letters and word.isalpha():
            # letters of ASCII, which the tokenizer reads in lower case and leaves as they are
            lower = word.lower()
            if lower != word:
                return self[lower]
            found = [t.id for t in self.tokenize(word.decode())]
            return struct.pack(f"<{len(found)}I", *found)
        stem = word.rstrip(self.marks)
        text = stem.decode()
        if self.by_letters and text.isalpha() and text.lower().isalpha() and is_normalized("NFC", text):
            return self._letters(text) if stem == word else self[stem] + self[word[len(stem) :]]
        return self._whole(word.decode())


class _Letters(dict):
    """Each letter as the tokenizer's model reads it, normalised and in its alphabet."""

    def __init__(self, tokenizer):
        super().__init__()
        self.tokenizer = tokenizer

    def __missing__(self, letter: str) -> str:
        normal = self.tokenizer.normalizer.normalize_str(letter)
        self[letter] = "".join(piece for piece, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(normal))
        return self[letter]


@lru_cache(maxsize=2)
def encoder(tokenizer_file: str) -> Encoder:
    """One encoder for each Python worker."""
    return Encoder(tokenizer_file)
