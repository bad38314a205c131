"""Token ids of whole texts, with every distinct word encoded once.

A word-level BPE tokenizer cuts a text into words first and merges letters
only inside a word, so the ids of a text are the ids of its words in order.
``WordPieces`` cuts texts as the tokenizer file says and remembers the ids of
the words it has met, which spares most of the merging work.
"""

from __future__ import annotations

import os
import re
import unicodedata
from collections.abc import Callable
from functools import lru_cache

import numpy as np

WORD_TOKENIZER = "word_bpe_49k.json"
# Latin text and common punctuation: cut by a plain regular expression. Other
# scripts, and the dotted capital I whose lower case has two characters, go
# through the tokenizer's own normalizer and splitter.
_LATIN = "\x00-įı-ſ‐-‧‰-⁞"
_SPACE = "\t\n\x0b\x0c\r \x85\xa0"
_MAX_WORDS = 200_000


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file; the folder defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _of_kind(kind: str) -> str:
    codes = [*range(0x130), *range(0x131, 0x180), *range(0x2010, 0x2028), *range(0x2030, 0x205F)]
    return "".join(re.escape(chr(c)) for c in codes if unicodedata.category(chr(c))[0] == kind)


def byte_letters() -> dict[int, str]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


class Known(dict):
    """What ``look_up`` returns for each word; it is asked once per word."""

    def __init__(self, look_up: Callable[[str], bytes]):
        super().__init__()
        self._look_up = look_up

    def __missing__(self, word: str) -> bytes:
        found = self[word] = self._look_up(word)
        return found


class WordPieces:
    """Encodes texts with one lower-casing word-level BPE tokenizer file."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._model = self._tokenizer.model
        added = self._tokenizer.get_added_tokens_decoder()
        self._special = {t.content: np.array([i], "<u4").tobytes() for i, t in added.items()}
        self._cut = re.compile("(" + "|".join(map(re.escape, sorted(self._special, key=len, reverse=True))) + ")")
        letters, digits = _of_kind("L"), _of_kind("N")
        self._word = re.compile(f"[{letters}]+|'(?:s|t|re|ve|m|ll|d)|[{digits}]|[^{_SPACE}{letters}{digits}]+")
        self._not_latin = re.compile(f"[^{_LATIN}]")
        self._letters = byte_letters()
        self._known = Known(self._encode)

    def words(self, text: str) -> list[str]:
        """The words of a text, in order; special strings are words of their own."""
        if "<" not in text or len(parts := self._cut.split(text)) == 1:
            return self._plain_words(text)
        return [w for i, part in enumerate(parts) for w in ([part] if i % 2 else self._plain_words(part))]

    def _plain_words(self, text: str) -> list[str]:
        if not self._not_latin.search(text):
            return self._word.findall(text.lower())
        normal = self._tokenizer.normalizer.normalize_str(text)
        return [normal[a:b] for _, (a, b) in self._tokenizer.pre_tokenizer.pre_tokenize_str(normal)]

    def _encode(self, word: str) -> bytes:
        if word in self._special:
            return self._special[word]
        spelled = word.encode().decode("latin-1").translate(self._letters)
        return b"".join([t.id.to_bytes(4, "little") for t in self._model.tokenize(spelled)])

    def pieces(self) -> Known:
        """The ids (little-endian, 32 bits) of any word; ask anew for each text, which keeps the dictionary small."""
        if len(self._known) > _MAX_WORDS:
            self._known.clear()
        return self._known

    def ids(self, text: str | None) -> np.ndarray:
        """The ids of a whole text; null counts as empty."""
        return np.frombuffer(b"".join(map(self.pieces().__getitem__, self.words(text or ""))), "<u4")


@lru_cache(maxsize=2)
def word_pieces(path: str) -> WordPieces:
    """The encoder of a tokenizer file, kept for the life of a Python worker."""
    return WordPieces(path)
