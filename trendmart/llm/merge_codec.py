"""Byte-pair encoding of short words by contiguous arrays of ranks.

A word's parts lie side by side in an array, and beside each boundary stands the
rank of the merge that would remove it. The array is scanned for the smallest
rank, that boundary is deleted, and the ranks of its two neighbours are looked up
anew, until no merge is left. The words that a batch of texts uses for the first
time are rows of one array, so that numpy takes each step for all of them at once.
A word of more than ``SHORT`` parts uses a queue, with the same outcome.

Texts are normalised and split into words by the rules of the vocabulary file, and
each distinct stretch without white space is encoded once. Decoding gives the
tokens of the ids joined by spaces, as the library does for vocabularies without
a decoder.

Null texts are empty and have no ids. Rows that repeat a doc_id are encoded one by
one. An empty table gives an empty one.
"""

from __future__ import annotations

import heapq
import json
import re
from array import array
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

SHORT = 128
REMEMBERED = 1_000_000  # stretches and words; the stores start afresh when they are full
NONE = np.int32(2**31 - 1)  # the rank of a pair that never merges
SIGNS = ".,;:!?$&*%#"  # stay together after letters
LAST_LATIN = "\u024f"
# Byte-level vocabularies write a printable byte as itself in Latin-1, and number
# the letters for all others from 256 on.
_HIDDEN = [b for b in range(256) if not chr(b).isprintable() or b == 0x20]
BYTE_LETTERS = {b: 256 + i for i, b in enumerate(_HIDDEN)}


class MergeCodec:
    """Encodes texts to ids and decodes ids, by a tokenizers vocabulary file."""

    def __init__(self, vocabulary_file: str):
        from tokenizers import Tokenizer

        with open(vocabulary_file, encoding="utf-8") as f:
            rules = json.load(f)
        model = rules["model"]
        if model["type"] != "BPE" or rules["decoder"] or model["continuing_subword_prefix"] or model["ignore_merges"]:
            raise ValueError("the file must hold a plain byte-pair vocabulary without a decoder")
        library = Tokenizer.from_file(vocabulary_file)
        self.normalise, self.split = library.normalizer.normalize_str, library.pre_tokenizer.pre_tokenize_str
        if [word for word, _ in self.split(self.normalise("a b\nc"))] != ["a", "b", "c"]:
            raise ValueError("white space must stand between words and belong to none")
        added = {t["content"]: t["id"] for t in rules["added_tokens"]}
        self.special = re.compile("(" + "|".join(map(re.escape, sorted(added, key=len, reverse=True))) + ")")
        self.added = {text: array("I", [i]).tobytes() for text, i in added.items()}
        vocabulary = model["vocab"]
        tokens = {i: t for t, i in vocabulary.items()} | {i: t for t, i in added.items()}
        self.tokens = [tokens.get(i, "") for i in range(max(tokens) + 1)]
        # In the arrays a part is its id plus one, and 0 is no part.
        self.base = len(self.tokens) + 1
        end = model["end_of_word_suffix"] or ""
        letters = [t for t in vocabulary if len(t) == 1]
        self.letter = np.zeros((2, max(map(ord, letters)) + 1), dtype=np.int64)
        for t in letters:
            self.letter[:, ord(t)] = vocabulary[t] + 1, vocabulary[t + end] + 1
        pairs = [(vocabulary[a] + 1, vocabulary[b] + 1, vocabulary[a + b] + 1) for a, b in model["merges"]]
        left, right, self.merged = np.array(pairs, dtype=np.int64).T
        keys = left * self.base + right
        self.rank_order = np.argsort(keys).astype(np.int32)
        self.keys = keys[self.rank_order]
        self.ranks = dict(zip(keys.tolist(), range(len(keys))))
        self.words: dict[str, bytes] = {}
        self.stretches: dict[str, bytes] = {}

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        if len(self.stretches) + len(self.words) > REMEMBERED:
            self.words, self.stretches = {}, {}
        # Special tokens stand at odd places, the texts around them at even ones.
        parts = [self.special.split(t) if self.added and any(s in t for s in self.added) else [t] for t in (t or "" for t in texts)]
        cut = [[p.replace("\n", " ").split(" ") for p in text[::2]] for text in parts]
        self._learn(list(set(chain.from_iterable(chain.from_iterable(cut))) - self.stretches.keys()))
        look, out = self.stretches.__getitem__, []
        for text, plain in zip(parts, cut):
            ids = [b"".join(map(look, stretches)) for stretches in plain]
            for i, token in enumerate(text[1::2]):
                ids[i] += self.added[token]
            out.append(b"".join(ids))
        return out

    def decode(self, ids: bytes) -> str:
        return " ".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))

    def _words_of(self, stretch: str) -> list[str]:
        """The words of a text without white space, as letters that stand for bytes."""
        letters = stretch.rstrip(SIGNS)
        if not letters.isalpha() or max(letters) > LAST_LATIN or "İ" in letters:
            return [word for word, _ in self.split(self.normalise(stretch))]
        # Latin letters, perhaps with signs behind them, need no rules but lower case.
        word, signs = letters.lower(), stretch[len(letters) :]
        if not word.isascii():
            word = word.encode().decode("latin-1").translate(BYTE_LETTERS)
        return [word, signs] if signs else [word]

    def _learn(self, stretches: list[str]) -> None:
        """Split new stretches into words and encode the words that are new."""
        split = list(map(self._words_of, stretches))
        by_size = defaultdict(list)
        for word in set(chain.from_iterable(split)) - self.words.keys():
            size = len(word)
            by_size[0 if size > SHORT else -(-size // 4) * 4].append(word)
        for word in by_size.pop(0, []):
            self.words[word] = self._merge_long(word)
        for words in by_size.values():
            self._merge_short(words)
        look = self.words.__getitem__
        self.stretches.update((s, b"".join(map(look, words))) for s, words in zip(stretches, split))

    def _letters(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The letters of all words as parts, and how many each word has."""
        sizes = np.array(list(map(len, words)))
        codes = np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
        last = np.zeros(len(codes), dtype=np.int64)
        last[np.cumsum(sizes) - 1] = 1
        return self.letter[last, codes], sizes

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left * self.base + right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.rank_order[at], NONE)

    def _merge_short(self, words: list[str]) -> None:
        letters, sizes = self._letters(words)
        columns = np.arange(sizes.max() + 1)  # the last one stays empty
        parts = np.zeros((len(words), len(columns)), dtype=np.int64)
        parts[columns < sizes[:, None]] = letters
        ranks = np.full(parts.shape, NONE, dtype=np.int32)  # of joining a part with the next
        ranks[:, :-1] = self._rank(parts[:, :-1], parts[:, 1:])
        done, rows = np.zeros_like(parts), np.arange(len(words))
        while len(rows):
            at = ranks.argmin(1)
            every = np.arange(len(rows))
            least = ranks[every, at]
            going = least != NONE
            if not going.all():
                done[rows[~going], : parts.shape[1]] = parts[~going]
                rows, parts, ranks, at, least = rows[going], parts[going], ranks[going], at[going], least[going]
                every = every[: len(rows)]
            parts[every, at] = self.merged[least]
            # Delete the boundary: what lies behind it moves up by one place.
            kept = columns[:-1] + (columns[:-1] > at[:, None])
            parts, ranks = np.take_along_axis(parts, kept, 1), np.take_along_axis(ranks, kept, 1)
            columns = columns[:-1]
            if len(columns) == 1:
                done[rows, :1] = parts
                break
            following = np.minimum(at + 1, len(columns) - 1)
            ranks[every, at] = np.where(following > at, self._rank(parts[every, at], parts[every, following]), NONE)
            inner = np.flatnonzero(at)
            ranks[inner, at[inner] - 1] = self._rank(parts[inner, at[inner] - 1], parts[inner, at[inner]])
        used = done > 0
        ids = (done[used] - 1).astype("<u4").tobytes()
        ends = (4 * np.cumsum(used.sum(1))).tolist()
        self.words.update((word, ids[start:end]) for word, start, end in zip(words, [0, *ends], ends))

    def _merge_long(self, word: str) -> bytes:
        """The same for one long word, with a queue of merges and links over the gaps."""
        parts = self._letters([word])[0].tolist()
        n, base, ranks = len(parts), self.base, self.ranks
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        queue = [(ranks[key], i, key) for i in range(n - 1) if (key := parts[i] * base + parts[i + 1]) in ranks]
        heapq.heapify(queue)
        while queue:
            rank, i, key = heapq.heappop(queue)
            j = after[i]
            if not parts[i] or j == n or parts[i] * base + parts[j] != key:
                continue  # one of the two has changed meanwhile
            parts[i], parts[j], after[i] = int(self.merged[rank]), 0, after[j]
            if after[i] < n:
                before[after[i]] = i
            for left in (before[i], i):
                if left >= 0 and after[left] < n and (key := parts[left] * base + parts[after[left]]) in ranks:
                    heapq.heappush(queue, (ranks[key], left, key))
        return array("I", [p - 1 for p in parts if p]).tobytes()


@lru_cache(maxsize=2)
def shared_codec(vocabulary_file: str) -> MergeCodec:
    """One codec for all tasks that a Python worker runs in turn."""
    return MergeCodec(vocabulary_file)


def encode_words(docs: DataFrame, vocabulary_file: str) -> DataFrame:
    """Per row of (doc_id, text): its ids, little-endian unsigned 32-bit."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = shared_codec(vocabulary_file)
        for batch in batches:
            for at in range(0, batch.num_rows, 1024):
                part = batch.slice(at, 1024)
                ids = codec.encode(part[1].to_pylist())
                yield pa.RecordBatch.from_arrays([part[0], pa.array(ids, pa.binary())], names=["doc_id", "ids"])

    return docs.select("doc_id", "text").mapInArrow(encode, "doc_id long, ids binary")


def decode_words(encoded: DataFrame, vocabulary_file: str) -> DataFrame:
    """Per row of (doc_id, ids): the ids and the text that they decode to."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = shared_codec(vocabulary_file)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                texts = [codec.decode(ids) for ids in part[1].to_pylist()]
                yield pa.RecordBatch.from_arrays([part[0], part[1], pa.array(texts, pa.string())], names=["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids binary, text string")
