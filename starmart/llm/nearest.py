"""Nearest neighbours through randomly rotated one-bit codes.

A vector is coded by the signs of its randomly rotated offset from the nearest
of a few centres: one bit per dimension, and two numbers that correct for what
the signs lose. From them follow an estimate of its distance to any query and
a bound on the estimate's error. Only vectors that the bound leaves in question
are compared with their original values.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from starmart.llm.tables import stored

# The centres are fitted on this many vectors, chosen by a hash of their ids.
SAMPLE = 10_000
CENTRES = 32
# Width of the error bound in standard deviations of the estimate.
DEVIATIONS = 5.0
# Vectors and queries that one comparison task holds.
BLOCK_VECTORS = 8_192
BLOCK_QUERIES = 4_096


def usable(vector: Column) -> Column:
    """Whether a vector is there, finite in all components and not zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


class Codes:
    """The centres and the rotation that all codes of an index share."""

    def __init__(self, sample: np.ndarray, seed: int = 0) -> None:
        random = np.random.default_rng(seed)
        size = sample.shape[1]
        self.rotation = np.linalg.qr(random.normal(size=(size, size)))[0].astype(np.float32)
        different = np.unique(sample, axis=0)
        self.centres = different[random.permutation(len(different))[:CENTRES]]
        for _ in range(10):
            near = self.nearest_centre(different)
            self.centres = np.stack([different[near == c].mean(0) if (near == c).any() else self.centres[c] for c in range(len(self.centres))])

    def nearest_centre(self, vectors: np.ndarray) -> np.ndarray:
        return ((self.centres**2).sum(1) - 2 * vectors @ self.centres.T).argmin(1)

    def encode(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Centre, packed signs, distance to the centre and how well the signs point to the vector."""
        centre = self.nearest_centre(vectors)
        offset = vectors - self.centres[centre]
        length = np.linalg.norm(offset, axis=1)
        turned = (offset / np.maximum(length, 1e-30)[:, None]) @ self.rotation
        aligned = np.abs(turned).sum(1) / math.sqrt(vectors.shape[1])
        return centre, np.packbits(turned > 0, axis=1), length, aligned


def index_vectors(vectors: DataFrame, codes: Codes) -> DataFrame:
    """(id, vector, asks, centre, signs, length, aligned) of every vector."""
    shared = vectors.sparkSession.sparkContext.broadcast(codes)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                values = batch["vector"].flatten().to_numpy().reshape(batch.num_rows, -1).astype(np.float64)
                centre, signs, length, aligned = shared.value.encode(values)
                yield pa.record_batch(
                    [batch["id"], batch["vector"], batch["asks"], pa.array(centre, pa.int32()), pa.array([s.tobytes() for s in signs], pa.binary()),
                     pa.array(length), pa.array(aligned)],
                    ["id", "vector", "asks", "centre", "signs", "length", "aligned"],
                )

    return vectors.mapInArrow(work, "id long, vector array<double>, asks boolean, centre int, signs binary, length double, aligned double")


def _matrix(table: pa.Table, column: str) -> np.ndarray:
    return table[column].combine_chunks().flatten().to_numpy().reshape(table.num_rows, -1)


def search_block(shared, k: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """The k nearest vectors of one block for each query of another."""

    def work(rows: pa.Table, queries: pa.Table) -> pa.Table:
        found: list[tuple[int, int, float]] = []
        if rows.num_rows and queries.num_rows:
            codes = shared.value
            ids, vectors, asked = rows["id"].to_numpy(), _matrix(rows, "vector"), _matrix(queries, "vector")
            size = vectors.shape[1]
            packed = np.frombuffer(b"".join(rows["signs"].to_pylist()), np.uint8).reshape(len(ids), -1)
            signs = np.unpackbits(packed, axis=1, count=size).astype(np.float32) * 2 - 1
            centre, length, aligned = (rows[c].to_numpy() for c in ("centre", "length", "aligned"))
            slack = DEVIATIONS * np.sqrt(np.maximum(1 - aligned**2, 0)) / np.maximum(aligned, 1e-9) / math.sqrt(max(size - 1, 1))
            turned = asked @ codes.rotation, codes.centres @ codes.rotation
            dots = (signs @ turned[0].T.astype(np.float32)) - (signs * turned[1][centre]).sum(1)[:, None]
            from_centre = np.sqrt(np.maximum(((asked[:, None, :] - codes.centres[None]) ** 2).sum(2), 0))
            for q, query_id in enumerate(queries["id"].to_pylist()):
                away = from_centre[q][centre]
                inner = dots[:, q] / math.sqrt(size) / np.maximum(aligned, 1e-9) * length
                error = slack * length * away
                middle = length**2 + away**2 - 2 * inner
                others = ids != query_id
                high = np.where(others, middle + 2 * error, np.inf)
                bar = np.partition(high, k - 1)[k - 1] if len(high) > k else np.inf
                near = np.flatnonzero(others & (middle - 2 * error <= bar * (1 + 1e-5) + 1e-9))
                exact = np.sqrt(((vectors[near] - asked[q]) ** 2).sum(1))
                for j in np.lexsort((ids[near], exact))[:k].tolist():
                    found.append((query_id, int(ids[near[j]]), float(exact[j])))
        columns = list(zip(*found)) or [(), (), ()]
        types = (pa.int64(), pa.int64(), pa.float64())
        return pa.table([pa.array(c, t) for c, t in zip(columns, types)], ["query_id", "vec_id", "score"])

    return work


def nearest_neighbours(vectors: DataFrame, queries: Column, k: int = 10) -> DataFrame:
    """The k nearest other vectors of each query, by Euclidean distance.

    ``vectors`` has vec_id and embedding; ``queries`` is the condition on them
    that picks the queries. Returns query_id, rank (from 1), vec_id and score,
    the exact distance; of equally near vectors the smaller vec_id comes first.

    Vectors that are null or zero, have null or infinite components, have no
    vec_id or another length than most take no part. Rows that repeat a vec_id
    count as one vector, the smallest of theirs by its components in order; it
    is a query if one of the rows is.
    """
    rows = vectors.where(usable(F.col("embedding")) & F.col("vec_id").isNotNull()).select(
        F.col("vec_id").cast("long").alias("id"), F.col("embedding").cast("array<double>").alias("vector"), queries.alias("asks")
    )
    sizes = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").limit(1).collect()
    result = "query_id long, vec_id long, score double"
    if not sizes:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    rows = rows.where(F.size("vector") == sizes[0]["size"])
    sample = rows.select("id", "vector").orderBy(F.xxhash64("id"), "id").limit(SAMPLE).toArrow()
    codes = Codes(_matrix(sample, "vector"))
    shared = vectors.sparkSession.sparkContext.broadcast(codes)
    # Copies would take up places among the k nearest of a block.
    different = rows.groupBy("id").agg(F.min("vector").alias("vector"), F.max("asks").alias("asks"))
    index = stored(index_vectors(different, codes), "index")
    asked = index.where("asks").select("id", "vector")

    blocks = max(1, math.ceil(index.count() / BLOCK_VECTORS))
    turns = max(1, math.ceil(asked.count() / BLOCK_QUERIES))
    block = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = index.drop("asks").withColumn("block", block(blocks)).withColumn("turn", every(turns))
    right = asked.withColumn("turn", block(turns)).withColumn("block", every(blocks))
    found = left.groupBy("block", "turn").cogroup(right.groupBy("block", "turn")).applyInArrow(search_block(shared, k), result)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id")).cast("int")
    return (
        found.withColumn("rank", rank).where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
