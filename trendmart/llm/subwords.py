"""Exact encoding with the tokenizers library, one word at a time.

Byte-level and word-end vocabularies never join text across a single space that
stands between two other characters. A text is therefore cut there, each
distinct word is encoded once and remembered, and the ids of a text are the ids
of its words in turn. Corpora repeat most of their words, which makes this
several times faster than encoding whole texts, with the same ids.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Callable
from functools import lru_cache

import numpy as np

# Words and parts of words remembered at once; the stores start afresh when they are full.
REMEMBERED = 800_000
_LONE_SPACE = re.compile(r"(?<=\S) (?=\S)")
# Signs that both kinds of vocabulary keep together when they follow letters.
_TAIL = ".,;:!?$&*%#"


class _UnevenSpace(Exception):
    """White space at a word's edge shows that a cut at every space was wrong."""


class _Words(dict):
    """Ids of words, worked out by ``encode`` when first asked for."""

    def __init__(self, encode: Callable[[str], bytes]):
        self.encode = encode

    def __missing__(self, word: str) -> bytes:
        if not word or word[0].isspace() or word[-1].isspace():
            raise _UnevenSpace
        ids = self[word] = self.encode(word)
        return ids


class WordwiseEncoder:
    """Encodes texts to arrays of token ids, without special tokens added.

    ``space_joins_word``: whether a leading space is part of a word's tokens
    (byte-level vocabularies) or white space is dropped (word-end vocabularies).
    """

    def __init__(self, vocabulary_file: str, space_joins_word: bool):
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_file(vocabulary_file)
        self.tokenizer.model._resize_cache(0)  # this class remembers words itself
        self.bytes_as_letters = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.before = " " if space_joins_word else ""
        self.space = self.bytes_as_letters.pre_tokenize_str(" ")[0][0] if space_joins_word else ""
        self.line_end = self._whole("\n")
        self.known = _Words(self._word_ids)
        self.firsts = _Words(self._whole)
        self.parts: dict[str, bytes] = {}
        self.tails: dict[str, bytes] = {}

    @property
    def vocabulary_size(self) -> int:
        return self.tokenizer.get_vocab_size(with_added_tokens=True)

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """Ids of each text (unsigned 32-bit), in order; a null text has none."""
        stores = (self.known, self.firsts, self.parts, self.tails)
        if sum(map(len, stores)) > REMEMBERED:
            for store in stores:
                store.clear()
        return [np.frombuffer(self._text_ids(text) if text else b"", dtype=np.uint32) for text in texts]

    def _text_ids(self, text: str) -> bytes:
        first, *words = text.split(" ")
        try:
            return b"".join((self.firsts[first], *map(self.known.__getitem__, words)))
        except _UnevenSpace:
            first, *words = _LONE_SPACE.split(text)
            last = [self._whole(self.before + words.pop())] if words else []  # may end in white space
            return b"".join((self._whole(first), *map(self.known.__getitem__, words), *last))

    def _whole(self, text: str) -> bytes:
        (encoded,) = self.tokenizer.encode_batch_fast([text], add_special_tokens=False)
        return array("I", encoded.ids).tobytes()

    def _word_ids(self, word: str) -> bytes:
        """Ids of a word that follows a space."""
        if (ids := self._plain_word_ids(word, self.space)) is not None:
            return ids
        above, line_end, below = word.partition("\n")
        if line_end and (ids := self._plain_word_ids(above, self.space)) is not None:
            if (more := self._plain_word_ids(below, "")) is not None:
                return ids + self.line_end + more
        return self._whole(self.before + word)

    def _plain_word_ids(self, word: str, space: str) -> bytes | None:
        """Ids of letters followed by a run of signs, the common case, straight
        from the vocabulary's merges in two parts; None for any other word."""
        letters = word.rstrip(_TAIL)
        if not letters.isalpha():
            return None
        if (ids := self.parts.get(space + letters)) is None:
            mapped = letters
            if self.tokenizer.normalizer:
                mapped = letters.lower() if letters.isascii() else self.tokenizer.normalizer.normalize_str(letters)
                if not mapped.isalpha():
                    return None
            if not mapped.isascii():
                ((mapped, _),) = self.bytes_as_letters.pre_tokenize_str(mapped)
            ids = self.parts[space + letters] = self._merge(space + mapped)
        if tail := word[len(letters) :]:
            if tail not in self.tails:
                self.tails[tail] = self._merge(tail)
            return ids + self.tails[tail]
        return ids

    def _merge(self, mapped: str) -> bytes:
        return array("I", [token.id for token in self.tokenizer.model.tokenize(mapped)]).tobytes()


@lru_cache(maxsize=2)
def shared_encoder(vocabulary_file: str, space_joins_word: bool) -> WordwiseEncoder:
    """One encoder for all tasks that a Python worker runs in turn, so that later
    ones find most words remembered."""
    return WordwiseEncoder(vocabulary_file, space_joins_word)
