"""Token files: ids of a corpus in document order, as compressed byte planes.

A file is a Parquet table whose rows are chunks of whole documents. A chunk cuts
its 32-bit ids into blocks of ``BLOCK`` ids. Each block is transposed into four
byte planes, so that bytes of one significance follow each other, and each
plane is compressed with zstandard by itself: the planes of id ``i`` of a chunk
are those from number ``4 * (i // BLOCK)`` on, so a reader needn't decompress the
rest. Beside the planes a chunk has its place and its documents: the chunk
index, which a reader can use without touching any plane.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from starmart.llm.tables import pieces, utf8
from starmart.llm.tokens import encoder

BLOCK = 32_768
# A chunk is closed at this many ids; a longer document is a chunk of its own.
CHUNK_IDS = 262_144
PLANES = 4
LEVEL = 1

CHUNKS = (
    "part int, chunk int, first long, n_ids long, doc_ids array<long>, lengths array<long>, planes array<binary>"
)


def to_planes(ids: bytes) -> list[bytes]:
    """The compressed byte planes of each block of little-endian 32-bit ids: four per block, lowest byte first."""
    press = zstandard.ZstdCompressor(level=LEVEL)
    table = np.frombuffer(ids, np.uint8).reshape(-1, PLANES)
    blocks = (table[start : start + BLOCK] for start in range(0, len(table), BLOCK))
    return [press.compress(plane.tobytes()) for block in blocks for plane in block.T]


def from_planes(planes: list[bytes]) -> bytes:
    """The ids of any whole blocks, given by their planes."""
    press = zstandard.ZstdDecompressor()
    bytes_of = [np.frombuffer(press.decompress(p), np.uint8) for p in planes]
    return b"".join(np.stack(bytes_of[i : i + PLANES], axis=1).tobytes() for i in range(0, len(bytes_of), PLANES))


def _encode_chunks(tokenizer: str, end_id: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    end = np.array([end_id], "<u4").tobytes()

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, chunk, first = TaskContext.get().partitionId(), 0, 0
        doc_ids: list[int | None] = []
        held: list[bytes] = []
        size = 0

        def close() -> pa.RecordBatch:
            nonlocal chunk, first, size
            lengths = [len(x) // 4 for x in held]
            row = (part, chunk, first, size, list(doc_ids), lengths, to_planes(b"".join(held)))
            types = (pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.list_(pa.binary()))
            names = ["part", "chunk", "first", "n_ids", "doc_ids", "lengths", "planes"]
            chunk, first, size = chunk + 1, first + size, 0
            doc_ids.clear()
            held.clear()
            return pa.record_batch([pa.array([v], t) for v, t in zip(row, types)], names)

        for batch in pieces(batches):
            texts = [t.decode("utf-8", "replace") for t in batch["bytes"].to_pylist()]
            for doc_id, ids in zip(batch["id"].to_pylist(), encoder(tokenizer).encode(texts)):
                if held and size + len(ids) // 4 + 1 > CHUNK_IDS:
                    yield close()
                doc_ids.append(doc_id)
                held.append(ids + end)
                size += len(ids) // 4 + 1
        if held:
            yield close()

    return work


def write_token_files(documents: DataFrame, path: str, tokenizer: str, end_id: int = 1) -> None:
    """Encodes all texts with the tokenizer file and writes them to ``path``.

    Each document is its ids without special tokens, then ``end_id``; a null
    text has only that. Documents follow each other by doc_id, rows without
    one first and rows that repeat one in any order. Takes doc_id and text and
    ignores other columns.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("id"), utf8(F.col("text")).alias("bytes"))
    ordered = texts.repartitionByRange("id").sortWithinPartitions("id")
    ordered.mapInArrow(_encode_chunks(tokenizer, end_id), CHUNKS).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, ids) of every document: its place in the corpus and its ids' bytes."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                data = from_planes(row["planes"])
                ends = np.cumsum([0, *row["lengths"]])
                ids = [data[4 * a : 4 * b] for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())]
                yield pa.record_batch(
                    [pa.array(row["doc_ids"], pa.int64()), pa.array(ends[:-1] + row["start"]), pa.array(ids, pa.binary())],
                    ["doc_id", "start", "ids"],
                )

    chunks = spark.read.schema(CHUNKS).parquet(path)
    # One row per written file: where its first id stands in the whole corpus.
    parts = chunks.groupBy("part").agg(F.sum("n_ids").alias("n"))
    ahead = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("n").over(ahead), F.lit(0)).alias("ahead"))
    placed = chunks.join(parts, "part").select((F.col("ahead") + F.col("first")).alias("start"), "doc_ids", "lengths", "planes")
    return placed.mapInArrow(work, "doc_id long, start long, ids binary")
