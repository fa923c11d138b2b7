"""Compressing vectors to one small code for each of their parts, in whole numbers.

Vectors are cut into equal parts, and each part is replaced by the index of
the nearest entry of that part's codebook. Ball k-means fits the codebooks: the
parts that share an entry form a ball around it. An entry can only win a part
from a ball if it is at most twice as far from the ball's centre as the part
is. Entries beyond twice the ball's radius are therefore no neighbours, parts
in the stable core of the ball need no comparison at all, and parts further out
are compared ring by ring with the neighbours that reach them.

All values are whole numbers, so results don't depend on how Spark spreads
the work.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, functions as F

from starmart.llm.hot_groups import join_group_values
from starmart.llm.tables import stored, temporary_tables

PARTS = 8
ENTRIES = 16
ROUNDS = 6
# A component x counts as floor(SCALE * x), within these limits: distances then fit 64 bits.
SCALE = 4096
LARGEST = 1 << 27
# Vectors that are packed into one row, which a task compares at once.
BLOCK_ROWS = 4096

# Stands for a missing label: the smallest 64-bit number.
NO_LABEL = -(1 << 63)

BLOCK = "ids binary, labels binary, parts binary, codes binary"


def finite(vector: Column) -> Column:
    """Whether a vector is there and all its components are finite."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))


def squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return ((a - b) ** 2).sum(-1)


def reassign(parts: np.ndarray, codes: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """The nearest entry of each part, ties to the smaller index, given an earlier choice.

    ``parts`` are those of one position, and ``codes`` say in which ball each is.
    """
    between = squared(entries[:, None], entries[None])
    own = squared(parts, entries[codes])
    out = codes.copy()
    for ball in np.unique(codes):
        members = np.flatnonzero(codes == ball)
        radius = own[members].max()
        # Nearest first; squared distances turn "twice as far" into a factor of four.
        neighbours = [int(e) for e in np.argsort(between[ball], kind="stable") if e != ball and between[ball, e] <= 4 * radius]
        best, chosen = own[members], codes[members]
        for entry in neighbours:
            ring = np.flatnonzero(between[ball, entry] <= 4 * own[members])
            distance = squared(parts[members[ring]], entries[entry])
            nearer = (distance < best[ring]) | ((distance == best[ring]) & (entry < chosen[ring]))
            best[ring[nearer]], chosen[ring[nearer]] = distance[nearer], entry
        out[members] = chosen
    return out


def _matrix(values: bytes, rows: int) -> np.ndarray:
    """The components of a block: vectors, parts, places within a part."""
    return np.frombuffer(values, np.int32).reshape(rows, PARTS, -1).astype(np.int64)


def pack_blocks(size: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Vectors as whole numbers, many to a row; ``size`` components each, zeros where one is shorter."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK_ROWS):
                rows = batch.slice(start, BLOCK_ROWS)
                lengths = pa.compute.list_value_length(rows["vector"]).to_numpy()
                whole = np.floor(SCALE * rows["vector"].flatten().to_numpy())
                values = np.zeros((rows.num_rows, size), np.int32)
                values[np.arange(size) < lengths[:, None]] = np.clip(whole, -LARGEST, LARGEST)
                empty = b"\0" * (rows.num_rows * PARTS)
                columns = [[rows[c].to_numpy().tobytes()] for c in ("id", "label_key")] + [[values.tobytes()], [empty]]
                yield pa.record_batch([pa.array(c, pa.binary()) for c in columns], ["ids", "labels", "parts", "codes"])

    return work


def assign(codebooks: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Blocks with the codes that ``codebooks`` (part, entry, place) give, found from the codes before."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = []
            for parts, before in zip(batch["parts"].to_pylist(), batch["codes"].to_pylist()):
                old = np.frombuffer(before, np.uint8).reshape(-1, PARTS)
                values = _matrix(parts, len(old))
                codes.append(np.stack([reassign(values[:, p], old[:, p], codebooks[p]) for p in range(PARTS)], 1).tobytes())
            yield pa.record_batch([*(batch[c] for c in ("ids", "labels", "parts")), pa.array(codes, pa.binary())], batch.schema.names)

    return work


def cell_sums(width: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Of each part position and entry: how many parts have it, and their sum; once for all blocks of a task."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, sums = np.zeros((PARTS, ENTRIES), np.int64), np.zeros((PARTS, ENTRIES, width), np.int64)
        for batch in batches:
            for parts, codes in zip(batch["parts"].to_pylist(), batch["codes"].to_pylist()):
                codes = np.frombuffer(codes, np.uint8).reshape(-1, PARTS)
                values = _matrix(parts, len(codes))
                for p in range(PARTS):
                    n[p] += np.bincount(codes[:, p], minlength=ENTRIES)
                    for place in range(width):
                        # Sums of one block are exact as doubles.
                        sums[p, :, place] += np.bincount(codes[:, p], values[:, p, place], ENTRIES).astype(np.int64)
        part, entry, place = np.indices(sums.shape)
        columns = [part.ravel(), entry.ravel(), place.ravel(), np.repeat(n.ravel(), width), sums.ravel()]
        yield pa.record_batch([pa.array(c, pa.int64()) for c in columns], ["part", "entry", "place", "n", "total"])

    return work


def mean_entries(blocks: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Codebooks whose entries are the means, rounded down, of the parts that have them; others stay."""
    cells = blocks.mapInArrow(cell_sums(codebooks.shape[2]), "part long, entry long, place long, n long, total long")
    # Totals of very many parts can be longer than 64 bits.
    totals = cells.groupBy("part", "entry", "place").agg(F.sum("n").alias("n"), F.sum(F.col("total").cast("decimal(38,0)")).alias("total"))
    out = codebooks.copy()
    for r in totals.where("n > 0").collect():  # one row for each component of the codebooks
        out[r["part"], r["entry"], r["place"]] = int(r["total"]) // r["n"]
    return out


def _coded(codebooks: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, labels, parts, codes in zip(*(c.to_pylist() for c in batch.columns)):
                ids, labels = np.frombuffer(ids, np.int64), np.frombuffer(labels, np.int64)
                codes = np.frombuffer(codes, np.uint8).reshape(-1, PARTS)
                error = squared(_matrix(parts, len(ids)), codebooks[np.arange(PARTS), codes]).sum(1)
                text = [c.tobytes().hex() for c in codes]
                yield pa.record_batch([*map(pa.array, (ids, labels, text, error))], ["vec_id", "label_key", "code", "error"])

    return work


@temporary_tables()
def compress_vectors(vectors: DataFrame) -> tuple[DataFrame, np.ndarray]:
    """The code of every vector, and the codebooks (part, entry, place) that decode it.

    Takes vec_id, embedding and label, a whole number, and ignores other
    columns. Returns vec_id, code (two hex digits for each of the eight parts),
    error (the squared distance between the vector and what its code stands
    for) and label_error, the sum of error over all vectors with the same
    label; those without a label count together.

    The codebooks start as the parts of the 16 vectors with the smallest ids,
    fewer if there are fewer, and are fitted in six rounds. Vectors that are
    null or have null or infinite components, and rows without vec_id are left
    out. Shorter vectors count as if zeros followed, and so does a length
    that eight doesn't divide. Rows that repeat a vec_id count one by one; among
    the first 16 the smaller vector, by its components in order, comes first.
    Components beyond 32768 count as 32768.
    """
    spark = vectors.sparkSession
    usable = vectors.where(finite(F.col("embedding")) & F.col("vec_id").isNotNull()).select(
        F.col("vec_id").cast("long").alias("id"), F.col("embedding").cast("array<double>").alias("vector"),
        F.coalesce(F.col("label").cast("long"), F.lit(NO_LABEL)).alias("label_key"),
    )
    longest = usable.agg(F.max(F.size("vector")).alias("n")).first()["n"]
    if longest is None:
        empty = spark.createDataFrame([], "vec_id long, code string, error long, label_error long")
        return empty, np.zeros((PARTS, 0, 0), np.int64)
    size = -(-max(longest, 1) // PARTS) * PARTS
    starts = usable.orderBy("id", "vector").limit(ENTRIES).collect()
    first = np.zeros((len(starts), size), np.int64)
    for row, r in zip(first, starts):
        row[: len(r["vector"])] = np.clip(np.floor(SCALE * np.array(r["vector"])), -LARGEST, LARGEST)
    codebooks = first.reshape(len(starts), PARTS, -1).transpose(1, 0, 2).copy()

    blocks = stored(usable.mapInArrow(pack_blocks(size), BLOCK), "vector-blocks")
    held: DataFrame | None = None
    for turn in range(ROUNDS + 1):
        # Each round starts from the codes of the one before; a lost block is worked out again.
        blocks = blocks.mapInArrow(assign(codebooks), BLOCK).persist(StorageLevel.MEMORY_AND_DISK)
        if turn < ROUNDS:
            codebooks = mean_entries(blocks, codebooks)
            if held:
                held.unpersist()
            held = blocks
    coded = stored(blocks.mapInArrow(_coded(codebooks), "vec_id long, label_key long, code string, error long"), "vector-codes")
    for used in (held, blocks):
        used.unpersist()
    totals = stored(coded.groupBy("label_key").agg(F.sum("error").alias("label_error"), F.count("*").alias("n")), "label-errors")
    out = join_group_values(coded, totals, ["label_key"], "n").select("vec_id", "code", "error", "label_error")
    return stored(out, "compressed-vectors", lasting=True), codebooks
