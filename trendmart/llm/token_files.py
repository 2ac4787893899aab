"""Token ids of a corpus in fixed-width bit-packed files.

Every id takes the fewest bits that hold the whole vocabulary. A file is Parquet
whose rows are blocks of whole documents in ascending document order:

* ``file``, ``first``: the file's place in the corpus, ids in it before the block
* ``width``: bits of an id
* ``doc_ids``, ``ends``: the documents, and where each ends, in ids from the block's start
* ``packed``: the ids, bit after bit, lowest bit first

Fixed widths give the bit of any id by one multiplication, so a reader unpacks
any range of a block with numpy without touching the rest, and Parquet's column
statistics lead it to the block. Spark's commit protocol writes the files, so a
lost executor leaves no partial one.

Null texts count as empty and hold only the end id. Documents that repeat an id
are kept, one after the other. An empty table gives no blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendmart.llm.subwords import shared_encoder

BLOCK_IDS = 1 << 17  # a block closes at so many ids; one longer document is a block
_STEP = 1 << 15  # ids (un)packed at once, a multiple of 8 so that steps end on bytes
BLOCKS = (
    "file int, first long, width int, n_ids long, doc_ids array<long>, ends array<long>, packed binary"
)


def pack_ids(ids: np.ndarray, width: int) -> bytes:
    """Ids as ``width`` bits each, lowest bit first."""
    out = []
    for at in range(0, len(ids), _STEP):
        step = np.ascontiguousarray(ids[at : at + _STEP], dtype="<u4")
        bits = np.unpackbits(step.view(np.uint8), bitorder="little").reshape(-1, 32)[:, :width]
        out.append(np.packbits(bits, bitorder="little").tobytes())
    return b"".join(out)


def unpack_ids(packed: bytes, width: int, start: int, count: int) -> np.ndarray:
    """``count`` ids from the ``start``-th on, reading only their own bytes."""
    out = np.empty(count, dtype="<u4")
    data = np.frombuffer(packed, dtype=np.uint8)
    for at in range(0, count, _STEP):
        n = min(_STEP, count - at)
        bit = (start + at) * width
        part = data[bit // 8 : (bit + n * width + 7) // 8]
        bits = np.unpackbits(part, bitorder="little")[bit % 8 : bit % 8 + n * width].reshape(n, width)
        whole = np.zeros((n, 32), dtype=np.uint8)
        whole[:, :width] = bits
        out[at : at + n] = np.packbits(whole, axis=1, bitorder="little").view("<u4")[:, 0]
    return out


def write_token_files(docs: DataFrame, vocabulary_file: str, end_id: int, path: str) -> None:
    """Encode every document of (doc_id, text), append ``end_id``, and write the
    ids to a new folder ``path`` in ascending ``doc_id`` order."""

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(vocabulary_file, space_joins_word=True)
        width = max(encoder.vocabulary_size - 1, end_id).bit_length()
        end = np.array([end_id], dtype=np.uint32)
        file, first = TaskContext.get().partitionId(), 0
        names, parts, held = [], [], 0

        def block() -> pa.RecordBatch:
            ends = np.cumsum([len(p) for p in parts])
            row = {
                "file": file, "first": first, "width": width, "n_ids": held, "doc_ids": names,
                "ends": ends.tolist(), "packed": pack_ids(np.concatenate(parts), width),
            }
            return pa.RecordBatch.from_pylist([row], schema=_ARROW_BLOCKS)

        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                for doc_id, ids in zip(part[0].to_pylist(), encoder.encode(part[1].to_pylist())):
                    if held and held + len(ids) >= BLOCK_IDS:
                        yield block()
                        first, names, parts, held = first + held, [], [], 0
                    names.append(doc_id)
                    parts.append(np.concatenate([ids, end]))
                    held += len(ids) + 1
        if held:
            yield block()

    (
        docs.select("doc_id", "text")
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
        .mapInArrow(blocks, BLOCKS)
        .write.parquet(path)
    )


_ARROW_BLOCKS = pa.schema(
    [
        ("file", pa.int32()), ("first", pa.int64()), ("width", pa.int32()), ("n_ids", pa.int64()),
        ("doc_ids", pa.list_(pa.int64())), ("ends", pa.list_(pa.int64())), ("packed", pa.binary()),
    ]
)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents of a folder of token files: doc_id, start (ids of all
    documents before it), n_tokens, ids (little-endian unsigned 32-bit)."""
    files = spark.read.schema(BLOCKS).parquet(path)
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    # One row per file: a window over them and a broadcast stay small at any size.
    bases = files.groupBy("file").agg(F.sum("n_ids").alias("n")).select(
        "file", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base")
    )

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                block = batch.slice(row, 1).to_pylist()[0]
                ends = np.array(block["ends"], dtype=np.int64)
                starts = np.concatenate([[0], ends[:-1]])
                ids = [
                    unpack_ids(block["packed"], block["width"], s, e - s).tobytes()
                    for s, e in zip(starts.tolist(), ends.tolist())
                ]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(block["doc_ids"], pa.int64()),
                        pa.array(starts + block["first"] + block["base"]),
                        pa.array(ends - starts),
                        pa.array(ids, pa.binary()),
                    ],
                    names=["doc_id", "start", "n_tokens", "ids"],
                )

    return files.join(F.broadcast(bases), "file").mapInArrow(
        documents, "doc_id long, start long, n_tokens long, ids binary"
    )
