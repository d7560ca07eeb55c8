"""Exact, fast encoding of whole texts with the ``tokenizers`` library."""

from __future__ import annotations

import re
import string
import struct
from collections.abc import Iterator

import pyarrow as pa
from tokenizers import Tokenizer

# Unicode white space, as the tokenizers' split patterns see it.
_WHITE = "\t-\r \x85\xa0  -     　"
_UNIT = re.compile(f"[{_WHITE}]*[^{_WHITE}]+|[{_WHITE}]+")
# Runs and kinds of white space that need the pattern above; all other texts split at single characters.
_IRREGULAR = ("  ", "\n\n", " \n", "\n ", "\0", *(c for c in map(chr, range(0x3001)) if c.isspace() and c not in " \n"))
_MARKS = "".join(c for c in string.punctuation if c != "'")
_LATIN1_END = "Ā"


class _LetterPieces(dict):
    """How the tokenizer spells each letter for its vocabulary, by code point, as ``str.translate`` takes it."""

    def __init__(self, spell):
        super().__init__()
        self._spell = spell

    def __missing__(self, letter: int) -> str:
        self[letter] = piece = "".join(p for p, _ in self._spell(chr(letter)))
        return piece


class WordCacheEncoder(dict):
    """Encodes texts to little-endian unsigned 32-bit ids, keeping the ids of words already met.

    Works for tokenizers that never join characters across the start of a
    run of white space, as byte-level and word-level BPE do: a text's ids
    are then those of its words, each with the white space before it. The
    memory is bounded: beyond ``max_words`` words it starts afresh.
    """

    def __init__(self, path: str, max_words: int = 1_000_000):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.max_words = max_words
        self._letters = _LetterPieces(self._pieces)
        self._leads = {lead: self._lead(lead) for lead in (" ", "\n")}
        self._marks = {}

    def _pieces(self, text: str) -> list:
        normalizer = self.tokenizer.normalizer
        return self.tokenizer.pre_tokenizer.pre_tokenize_str(normalizer.normalize_str(text) if normalizer else text)

    def _ids(self, piece: str) -> list[int]:
        return [t.id for t in self.tokenizer.model.tokenize(piece)]

    @staticmethod
    def _bytes(ids: list[int]) -> bytes:
        return struct.pack(f"<{len(ids)}I", *ids)

    def _lead(self, lead: str) -> tuple[list[int], str]:
        """Ids that white space before a word gives by itself, and what it adds to the word's own piece."""
        *own, last = [p for p, _ in self._pieces(lead + "x")]
        return [i for p in own for i in self._ids(p)], last[:-1]

    def __missing__(self, unit: str) -> bytes:
        if len(self) >= self.max_words:
            self.clear()
        self[unit] = out = self._encoded(unit)
        return out

    def _encoded(self, unit: str) -> bytes:
        word = unit[1:]
        if word.isalpha() and unit[0] in self._leads and (word.isascii() or max(word) < _LATIN1_END):
            before, prefix = self._leads[unit[0]]
            return self._bytes(before + self._ids(prefix + word.translate(self._letters)))
        stem = unit.rstrip(_MARKS)
        if len(stem) < len(unit) and stem[1:].isalpha() and max(stem) < _LATIN1_END:
            # Marks after letters are a piece of their own.
            marks = unit[len(stem):]
            if marks not in self._marks:
                self._marks[marks] = self._bytes(self._ids(self._pieces("x" + marks)[-1][0]))
            return (self.get(stem) or self._encoded(stem)) + self._marks[marks]
        return self._bytes(self.tokenizer.encode(unit, add_special_tokens=False).ids)

    def encode(self, text: str | None) -> bytes:
        """Ids of the whole text without special tokens; empty for null."""
        if not text:
            return b""
        if any(run in text for run in _IRREGULAR):
            units = _UNIT.findall(text)
        else:
            units = text.replace(" ", "\0 ").replace("\n", "\0\n").split("\0")
        return b"".join(map(self.__getitem__, units))

    def decode(self, ids) -> str:
        return self.tokenizer.decode(list(ids), skip_special_tokens=False)


def slices(batches: Iterator[pa.RecordBatch], rows: int = 512) -> Iterator[pa.RecordBatch]:
    """The batches in smaller ones, so that only a few texts are held in several forms at once."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


_ENCODERS: dict[str, WordCacheEncoder] = {}


def encoder(path: str) -> WordCacheEncoder:
    """The encoder for a tokenizer file, one per Python worker, so that its words outlive a task."""
    if path not in _ENCODERS:
        _ENCODERS[path] = WordCacheEncoder(path)
    return _ENCODERS[path]
