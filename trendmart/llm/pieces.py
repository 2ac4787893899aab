"""SentencePiece encoding that keeps every piece's place in the original text.

Texts are normalised here, by the longest prefix that the model's compiled
character map knows at each position, recording the source byte that each
normalised byte came from. Words of the normalised text are segmented by the
sentencepiece library, once per distinct word, and every piece is projected
through the record to its bytes in the original text.

Null texts are empty and have no pieces. Rows that repeat a doc_id are encoded
one by one. An empty table gives an empty one.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

REMEMBERED = 600_000  # words; the store starts afresh when it is full
SPACE_MARK = "▁"
_CUT = re.compile(r"(?<=[^ ]) ")


class CharacterMap:
    """The model's map of byte sequences to replacements: a double-array trie
    (each unit holds a label, a leaf mark and an offset, or a value), then the
    replacements, each ended by a zero byte."""

    def __init__(self, compiled: bytes):
        size = int.from_bytes(compiled[:4], "little") if compiled else 0
        self.units = np.frombuffer(compiled[4 : 4 + size], dtype="<u4").tolist() if size else []
        self.replacements = compiled[4 + size :]

    def longest(self, data: bytes, at: int) -> tuple[int, bytes] | None:
        """Length of the longest known prefix of data[at:], and its replacement."""
        units, found = self.units, None
        node = self._child(0, units[0])
        for i in range(at, len(data)):
            node ^= data[i]
            unit = units[node]
            if unit & 0x800000FF != data[i]:
                break
            node = self._child(node, unit)
            if unit >> 8 & 1:
                found = i + 1 - at, units[node] & 0x7FFFFFFF
        if found is None:
            return None
        return found[0], self.replacements[found[1] : self.replacements.index(b"\0", found[1])]

    @staticmethod
    def _child(node: int, unit: int) -> int:
        return node ^ (unit >> 10 << (8 if unit & 0x200 else 0))


class PieceCodec:
    """Encodes texts to ids and source spans, and decodes ids."""

    def __init__(self, model_file: str):
        import sentencepiece
        from sentencepiece import sentencepiece_model_pb2

        model = sentencepiece_model_pb2.ModelProto()
        with open(model_file, "rb") as f:
            model.ParseFromString(f.read())
        rules = model.normalizer_spec
        self.map = CharacterMap(rules.precompiled_charsmap)
        self.squeeze = rules.remove_extra_whitespaces
        if not (rules.add_dummy_prefix and rules.escape_whitespaces):
            raise ValueError("the model must mark the start of every word with a space")
        if any(SPACE_MARK in p.piece.lstrip(SPACE_MARK) for p in model.pieces):
            raise ValueError("the model has pieces that span words")
        self.library = sentencepiece.SentencePieceProcessor(model_file=model_file)
        rules.precompiled_charsmap, rules.remove_extra_whitespaces = b"", False
        self.segmenter = sentencepiece.SentencePieceProcessor(model_proto=model.SerializeToString())
        self.unknown = self.segmenter.unk_id()
        self.mark = self.segmenter.piece_to_id(SPACE_MARK)
        self.bytes_of = np.array(
            [1 if p.type == p.BYTE else len(p.piece.replace(SPACE_MARK, " ").encode()) for p in model.pieces],
            dtype=np.int32,
        )
        self.known: dict[str, bytes] = {}

    def normalise(self, text: str) -> tuple[str, np.ndarray | None]:
        """The normalised text, and for each of its bytes (and its end) the
        source byte; None where both are the same."""
        if not self.map.units and not self.squeeze and SPACE_MARK not in text:
            return text, None
        data, out, source = text.encode(), bytearray(), []
        at = 0
        while at < len(data):
            if self.map.units and (match := self.map.longest(data, at)):
                length, new = match
            else:
                length = 1 + (data[at] >= 0xC0) + (data[at] >= 0xE0) + (data[at] >= 0xF0)
                new = data[at : at + length]
            new = new.replace(SPACE_MARK.encode(), b" ")  # the model takes them for the same
            if self.squeeze and (not out or out.endswith(b" ")):
                new = new.lstrip(b" ")
            out += new
            source += [at] * len(new)
            at += length
        while self.squeeze and out.endswith(b" "):
            out.pop()
            at = source.pop()
        return out.decode(), np.array([*source, at], dtype=np.int32)

    def encode(self, texts: list[str | None]) -> list[tuple[np.ndarray, np.ndarray]]:
        """Per text its ids and where each piece ends in the source, in UTF-8
        bytes; a piece starts where the one before it ends."""
        if len(self.known) > REMEMBERED:
            self.known = {}
        plain = [self.normalise(text or "") for text in texts]
        words = [_CUT.split(t) if "  " in t or t[:1] == " " else t.split(" ") for t, _ in plain]
        new = list(set(chain.from_iterable(words)) - self.known.keys())
        for word, ids in zip(new, self.segmenter.encode(new, num_threads=1)):
            self.known[word] = array("i", ids).tobytes()
        self.known[""] = array("i", [self.mark]).tobytes()  # a space with nothing after it
        look = self.known.__getitem__
        out = []
        for (text, source), parts in zip(plain, words):
            if not text:
                out.append((np.empty(0, np.int32), np.empty(0, np.int32)))
                continue
            ids = np.frombuffer(b"".join(map(look, parts)), dtype=np.int32)
            ends = np.cumsum(self._sizes(ids, parts)) - 1  # the first space is not in the text
            out.append((ids, ends.astype(np.int32) if source is None else source[ends]))
        return out

    def _sizes(self, ids: np.ndarray, words: list[str]) -> np.ndarray:
        sizes = self.bytes_of[ids]
        if (ids == self.unknown).any():  # stands for whatever its word holds besides known pieces
            surfaces = (
                p.surface if i else p.surface or " "
                for word in words
                for i, p in enumerate(self.segmenter.encode(word, return_type="proto").pieces or [None])
                if p is not None
            )
            starts = [len(x.encode()) for x in surfaces]
            if len(starts) == len(sizes):
                unknown = ids == self.unknown
                sizes = np.where(unknown, np.array(starts), sizes)
        return sizes

    def decode(self, ids: np.ndarray) -> str:
        return self.library.decode(ids.tolist())


@lru_cache(maxsize=2)
def shared_codec(model_file: str) -> PieceCodec:
    """One codec for all tasks that a Python worker runs in turn."""
    return PieceCodec(model_file)


def encode_pieces(docs: DataFrame, model_file: str) -> DataFrame:
    """Per document of (doc_id, text): n_tokens, ids and ends (where each piece
    ends in the text's UTF-8 bytes), both little-endian signed 32-bit."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = shared_codec(model_file)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                rows = codec.encode(part[1].to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [
                        part[0],
                        pa.array([len(ids) for ids, _ in rows], pa.int64()),
                        pa.array([ids.tobytes() for ids, _ in rows], pa.binary()),
                        pa.array([ends.tobytes() for _, ends in rows], pa.binary()),
                    ],
                    names=["doc_id", "n_tokens", "ids", "ends"],
                )

    return docs.select("doc_id", "text").mapInArrow(encode, "doc_id long, n_tokens long, ids binary, ends binary")


def decode_pieces(encoded: DataFrame, model_file: str) -> DataFrame:
    """Per row of (doc_id, ids): the ids as decimal numbers joined by commas, and
    the text they decode to."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = shared_codec(model_file)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                ids = [np.frombuffer(x, dtype=np.int32) for x in part[1].to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [
                        part[0],
                        pa.array([",".join(map(str, x.tolist())) for x in ids], pa.string()),
                        pa.array([codec.decode(x) for x in ids], pa.string()),
                    ],
                    names=["doc_id", "numbers", "text"],
                )

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, numbers string, text string")
