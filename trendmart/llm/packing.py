"""Packing documents into fixed windows by the sum-of-squares rule.

Documents come one at a time. Full windows are cut off a long one; its rest goes
into the partly filled window, or a new one, after which the squared counts of
windows at each fill level sum to the least. That keeps the levels even, so some
window nearly always fits the next document exactly. An array holds the count of
each level. When a task ends, what its partly filled windows hold is laid out
anew, cut freely; the last window is cut at powers of two, which need no padding.

Each task packs the rows it reads, in their order, without a shuffle. Give it a
written table: a task that runs again then packs the same way. Null texts count
as empty and hold the end id alone; rows that repeat a doc_id are packed as
documents of their own; an empty table gives no pieces.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from trendmart.llm.subwords import shared_encoder

PIECES = (
    "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
)
# Windows left open at once; beyond it, all are laid out anew, to bound memory.
OPEN_WINDOWS = 4096

Piece = tuple  # (doc_id, start, ids, doc_tokens)


class SumOfSquares:
    """Windows of ``size`` tokens; ``place`` returns the windows that fill up."""

    def __init__(self, size: int):
        self.size = size
        self.counts = np.zeros(size + 1, dtype=np.int64)  # windows at each fill level
        self.windows: list[list[list[Piece]]] = [[] for _ in range(size)]
        self.open = 0

    def place(self, doc_id: int, ids: np.ndarray) -> Iterator[list[Piece]]:
        n, size = len(ids), self.size
        full = n - n % size
        for at in range(0, full, size):
            yield [(doc_id, at, ids[at : at + size], n)]
        rest = n - full
        if not rest:
            return
        piece = (doc_id, full, ids[full:], n)
        level = self._best_level(rest)
        if level:
            window = self.windows[level].pop()
            self.counts[level] -= 1
            self.open -= 1
        else:
            window = []
        window.append(piece)
        if level + rest == size:
            yield window
            return
        self.windows[level + rest].append(window)
        self.counts[level + rest] += 1
        self.open += 1
        if self.open > OPEN_WINDOWS:
            yield from self.lay_out(last=False)

    def _best_level(self, rest: int) -> int:
        """The fill level (0: a new window) whose choice adds least to the sum of
        squared counts; the fullest of equals."""
        counts = self.counts  # the last level, full windows, always counts 0
        after = 2 * counts[rest:] + 1
        after[-1] = 0
        gain = after - np.where(np.arange(len(after)) > 0, 2 * counts[: len(after)] - 1, 0)
        gain[1:][counts[1 : len(after)] == 0] = np.iinfo(np.int64).max
        return len(gain) - 1 - int(np.argmin(gain[::-1]))

    def lay_out(self, last: bool = True) -> Iterator[list[Piece]]:
        """Fill windows from the pieces of all open ones, cutting where one ends."""
        pieces = [piece for level in self.windows for window in level for piece in window]
        left = sum(len(p[2]) for p in pieces)
        self.__init__(self.size)
        window, room = [], min(self.size, left)
        for doc_id, start, ids, n in pieces:
            while len(ids):
                if not window:
                    # the part below a whole window ends at a power of two
                    room = self.size if left >= self.size or not last else 1 << (left.bit_length() - 1)
                taken = ids[:room]
                window.append((doc_id, start, taken, n))
                ids, start = ids[len(taken) :], start + len(taken)
                room, left = room - len(taken), left - len(taken)
                if not room:
                    yield window
                    window = []
        if window:  # only when documents are still to come
            level = self.size - room
            self.windows[level].append(window)
            self.counts[level] += 1
            self.open += 1


def pack_documents(docs: DataFrame, vocabulary_file: str, end_id: int, size: int = 4096) -> DataFrame:
    """Pieces of every document of (doc_id, text), encoded and closed by
    ``end_id``: where each lies in its document and in its sequence, and its ids
    (little-endian unsigned 32-bit)."""

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(vocabulary_file, space_joins_word=False)
        end = np.array([end_id], dtype=np.uint32)
        packer = SumOfSquares(size)
        sequence = TaskContext.get().partitionId() << 40
        rows: list[tuple] = []

        def add(windows: Iterator[list[Piece]]) -> None:
            nonlocal sequence
            for window in windows:
                offset = 0
                for doc_id, start, ids, n in window:
                    rows.append((doc_id, start, len(ids), ids.tobytes(), n, sequence, offset))
                    offset += len(ids)
                sequence += 1

        def flush() -> pa.RecordBatch:
            columns = [pa.array(c, kind) for c, kind in zip(zip(*rows), _KINDS)]
            rows.clear()
            return pa.RecordBatch.from_arrays(columns, names=_NAMES)

        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                for doc_id, ids in zip(part[0].to_pylist(), encoder.encode(part[1].to_pylist())):
                    add(packer.place(doc_id, np.concatenate([ids, end])))
                if len(rows) >= 1000:
                    yield flush()
        add(packer.lay_out())
        if rows:
            yield flush()

    return docs.select("doc_id", "text").mapInArrow(pieces, PIECES)


_NAMES = [column.split()[0] for column in PIECES.split(", ")]
_KINDS = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
